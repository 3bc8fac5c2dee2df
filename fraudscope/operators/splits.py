"""Time and class splits, expanding folds and their summaries.

Splits are predicates or integer block columns, never physical copies of the data.
Positions in time order come from the distributed global order in ``ordering``, seeded
positions within a class from a hash, so no split depends on partitioning or file order.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions import percent
from fraudscope.operators.ordering import ordered_positions

HASH_PARTS = 4096  # parts of the hash range, each put in order by itself


def time_order() -> list:
    """Time order used by every temporal split: ts ascending, null ts last, ties by id."""
    return [F.col("ts").asc_nulls_last(), F.col("id").asc()]


def time_split(df: DataFrame, cutoff_year: int = 2018, ts: str = "ts") -> DataFrame:
    """Adds split: 'train' before ``cutoff_year``, 'test' from it on; null ts rows are dropped.

    The predicate is a plain comparison on the timestamp, which the scan can use to skip
    files or row groups when the table is stored by time.
    """
    cutoff = F.make_timestamp_ntz(F.lit(cutoff_year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return df.where(F.col(ts).isNotNull()).withColumn(
        "split", F.when(F.col(ts) < cutoff, F.lit("train")).otherwise(F.lit("test"))
    )


def chronological_rank(df: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """Adds rank: the 0-based position in time order (ts, null last, then id)."""
    return ordered_positions(df, time_order(), num_buckets=num_buckets, position_col="rank")


def expanding_folds(train: DataFrame, k: int = 5, num_buckets: int | None = None) -> DataFrame:
    """Adds block 0..k for expanding-window folds over rows in time order.

    With n rows and t = n div (k + 1), blocks 1..k hold the last k*t rows, t each, and
    block 0 the first n - k*t. Fold f trains on blocks < f and validates on block f. A day's
    place follows from the number of rows of each day, so only the days in which a block ends
    are put in order row by row.
    """
    day = F.coalesce(F.date_diff(F.to_date("ts"), F.lit("1970-01-01").cast("date")), F.lit(2**31 - 1))  # null ts last
    dated = train.withColumn("_day", day)
    days = sorted(dated.groupBy("_day").count().collect())  # one row a day
    n = sum(size for _, size in days)
    if n < k + 1:
        raise ValueError(f"expanding folds need at least {k + 1} rows, got {n}")
    t = n // (k + 1)
    block_at = lambda i: max(0, k - (n - 1 - i) // t)
    first, shift, start, inside = {}, {}, 0, 0  # first whole day of each block; how far a cut day's rows lie behind their place
    for name, size in days:
        if block_at(start) == block_at(start + size - 1):
            first.setdefault(block_at(start), name)
        else:
            shift[name] = start - inside
            inside += size
        start += size
    block = F.lit(0)
    for b, name in sorted(first.items()):
        block = F.when(F.col("_day") >= name, F.lit(b)).otherwise(block)
    whole = dated.where(~F.col("_day").isin(*shift)).withColumn("block", block.cast("int")).drop("_day")
    if not shift:
        return whole
    ranked = ordered_positions(dated.where(F.col("_day").isin(*shift)), time_order(), num_buckets=num_buckets, position_col="_i")
    place = F.col("_i") + _by_value("_day", shift)
    block = F.greatest(F.lit(0), F.lit(k) - F.floor((F.lit(n - 1) - place) / F.lit(t)))
    return whole.unionByName(ranked.withColumn("block", block.cast("int")).drop("_i", "_day"))


def _by_value(column: str, values: dict) -> Column:
    """The value listed for what the column holds, else 0."""
    out = F.lit(0)
    for key, value in values.items():
        out = F.when(F.col(column) == F.lit(key), F.lit(value)).otherwise(out)
    return out


def split_summary(df: DataFrame, label: str = "is_fraud", ts: str = "ts") -> DataFrame:
    """Per split: n, n_fraud, fraud_pct, first_ts and last_ts."""
    return (
        df.groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(label) == 1).alias("n_fraud"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
        )
        .select("split", "n", "n_fraud", percent("n_fraud", "n").alias("fraud_pct"), "first_ts", "last_ts")
    )


def fold_summary(blocks: DataFrame, k: int = 5, label: str = "is_fraud", ts: str = "ts") -> DataFrame:
    """Per fold 1..k and role: n, n_fraud, fraud_pct, first_ts, last_ts.

    Each block is aggregated once; the train parts are running totals over the k + 1
    block rows, so the table is scanned once whatever k is.
    """
    per_block = blocks.groupBy("block").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 1).alias("n_fraud"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )
    # k + 1 rows: a window over them is tiny.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    running = per_block.select(
        "block",
        "n",
        "n_fraud",
        "first_ts",
        "last_ts",
        F.sum("n").over(before).alias("tn"),
        F.sum("n_fraud").over(before).alias("tf"),
        F.min("first_ts").over(before).alias("tfirst"),
        F.max("last_ts").over(before).alias("tlast"),
    ).where((F.col("block") >= 1) & (F.col("block") <= k))
    rows = running.select(
        F.col("block").alias("fold"),
        F.inline(
            F.array(
                F.struct(
                    F.lit("train").alias("role"),
                    F.col("tn").alias("n"),
                    F.col("tf").alias("n_fraud"),
                    F.col("tfirst").alias("first_ts"),
                    F.col("tlast").alias("last_ts"),
                ),
                F.struct(
                    F.lit("validation").alias("role"),
                    F.col("n"),
                    F.col("n_fraud"),
                    F.col("first_ts"),
                    F.col("last_ts"),
                ),
            )
        ),
    )
    return rows.select(
        F.col("fold").cast("int").alias("fold"),
        "role",
        F.col("n").cast("long").alias("n"),
        F.col("n_fraud").cast("long").alias("n_fraud"),
        percent("n_fraud", "n").alias("fraud_pct"),
        "first_ts",
        "last_ts",
    )


def seeded_hash(seed: int, key: str = "id"):
    """A 64-bit hash of (seed, key): the random order used by seeded splits."""
    return F.xxhash64(F.lit(seed), F.col(key))


def _hash_parts(df: DataFrame, label: str, seed: int, parts: int) -> tuple[DataFrame, dict]:
    """Adds the seeded hash _h and the part _part of its range, and gives the size of each (class, part)."""
    part = F.floor((F.col("_h") / F.lit(2.0**64) + 0.5) * parts)
    cut = df.withColumn("_h", seeded_hash(seed)).withColumn("_part", part)
    sizes = cut.groupBy(label, "_part").agg(F.count(F.lit(1)).alias("n")).collect()
    return cut, {(r[label], r["_part"]): r["n"] for r in sorted(sizes)}


def _in_part(label: str) -> Column:
    """0-based position of a row among those of its class and part, in seeded random order."""
    return F.row_number().over(Window.partitionBy(label, "_part").orderBy("_h", "id")) - 1


def test_quotas(counts: dict, test_size: float) -> dict:
    """Test rows per class: ceil(test_size * n) in total, split by largest remainder."""
    n = sum(counts.values())
    n_test = math.ceil(test_size * n)
    shares = {c: n_test * m / n for c, m in counts.items()}
    quotas = {c: math.floor(s) for c, s in shares.items()}
    left = n_test - sum(quotas.values())
    for c in sorted(shares, key=lambda c: (-(shares[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame, label: str = "is_fraud", test_size: float = 0.2, seed: int = 42, num_buckets: int | None = None
) -> DataFrame:
    """Adds split 'train'/'test': ceil(test_size * n) test rows with class shares kept.

    Within each class the rows are ordered by a seeded hash of id and the first quota
    rows go to test, so membership depends only on seed and id. The hash range is cut into
    parts, and only the one in which a class's quota ends is put in order.
    """
    cut, sizes = _hash_parts(df, label, seed, num_buckets or HASH_PARTS)
    counts = defaultdict(int)
    for (c, _), n in sizes.items():
        counts[c] += n
    left = test_quotas(counts, test_size)
    last = {}  # the part in which the quota of a class ends; what is left of the quota is taken from it
    for (c, part), n in sizes.items():
        if c not in last:
            if n > left[c]:
                last[c] = part
            else:
                left[c] -= n
    end = _by_value(label, {c: last.get(c, 2**62) for c in counts})
    side = lambda is_test: F.when(is_test, F.lit("test")).otherwise(F.lit("train"))
    whole = cut.where(F.col("_part") != end).withColumn("split", side(F.col("_part") < end))
    ended = cut.where(F.col("_part") == end).withColumn("split", side(_in_part(label) < _by_value(label, left)))
    return whole.unionByName(ended).drop("_h", "_part")


def stratified_folds(
    df: DataFrame, label: str = "is_fraud", k: int = 5, seed: int = 42, num_buckets: int | None = None
) -> DataFrame:
    """Adds fold 0..k-1: within each class, seeded hash order dealt round-robin."""
    cut, sizes = _hash_parts(df, label, seed + 1, num_buckets or HASH_PARTS)
    before, rows = defaultdict(int), []
    for (c, part), n in sizes.items():
        rows.append((c, part, before[c]))
        before[c] += n
    known = cut.select(label, "_part", F.lit(0).cast("long").alias("_before")).schema
    starts = F.broadcast(df.sparkSession.createDataFrame(rows, known))  # one row a class and part
    placed = cut.withColumn("_in_part", _in_part(label)).join(starts, [label, "_part"])
    fold = F.pmod(F.col("_before") + F.col("_in_part"), F.lit(k)).cast("int")
    return placed.select(*df.columns, fold.alias("fold"))
