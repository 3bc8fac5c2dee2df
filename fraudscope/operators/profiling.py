"""Exploratory reports over the labelled or enriched table.

Each report is one or two aggregations over the whole table. Per-column statistics use
one pass with many aggregates, or stack the columns into (column, value) pairs so that
a single shuffle serves all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions import month_start, percent, weekday_monday0, weekday_name
from fraudscope.operators.ordering import exact_quantiles

NUMERIC_TYPES = ("bigint", "int", "double", "smallint", "tinyint", "float")


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in NUMERIC_TYPES and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in exclude]


def _stack_as_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value) pairs with every value as text, one pair per row and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(F.explode(pairs).alias("_kv")).select("_kv.column", "_kv.value")


def dataset_summary(df: DataFrame, label: str = "is_fraud", n_cols: int | None = None) -> DataFrame:
    """One row: n_rows, n_cols, n_fraud and fraud_pct (percent)."""
    cols = len(df.columns) if n_cols is None else n_cols
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label) == 1).alias("n_fraud"))
    return agg.select(
        "n_rows", F.lit(cols).cast("int").alias("n_cols"), "n_fraud", percent("n_fraud", "n_rows").alias("fraud_pct")
    )


def class_counts(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Exactly two rows, label 0 and 1, with their row counts (an empty class gives 0)."""
    agg = df.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"))
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("label"), F.col("n0").alias("n")),
                F.struct(F.lit(1).alias("label"), F.col("n1").alias("n")),
            )
        )
    )


def fraud_rate_interval(df: DataFrame, label: str = "is_fraud", z: float = 1.96) -> DataFrame:
    """Fraud rate with its Wilson score interval; all doubles null when there are no rows."""
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n_fraud"))
    n = F.col("n").cast("double")
    p = F.try_divide(F.col("n_fraud").cast("double"), n)
    z2 = z * z
    centre = p + F.try_divide(F.lit(z2), 2.0 * n)
    spread = F.lit(z) * F.sqrt(p * (1.0 - p) / n + F.try_divide(F.lit(z2), 4.0 * n * n))
    denom = 1.0 + F.try_divide(F.lit(z2), n)
    return agg.select(
        "n",
        "n_fraud",
        p.alias("rate"),
        ((centre - spread) / denom).alias("ci_lo"),
        ((centre + spread) / denom).alias("ci_hi"),
    )


def monthly_fraud(df: DataFrame, ts: str = "ts", label: str = "is_fraud") -> DataFrame:
    """Per calendar month with rows: total, fraud and fraud_rate; null ts left out."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(month_start(ts).alias("month"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(label) == 1).alias("fraud"))
        .withColumn("fraud_rate", percent("fraud", "total"))
    )


def hourly_fraud(df: DataFrame, ts: str = "ts", label: str = "is_fraud") -> DataFrame:
    """Per hour of day with rows: n and fraud_rate (percent)."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.hour(ts).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("_fraud"))
        .select("hour", "n", percent("_fraud", "n").alias("fraud_rate"))
    )


def weekday_fraud(df: DataFrame, ts: str = "ts", label: str = "is_fraud") -> DataFrame:
    """Per day of week (0 Monday .. 6 Sunday) with rows: name, n and fraud_rate."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(weekday_monday0(ts).alias("dayofweek"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("_fraud"))
        .select("dayofweek", weekday_name("dayofweek").alias("day"), "n", percent("_fraud", "n").alias("fraud_rate"))
    )


def refund_summary(df: DataFrame, amount: str = "amount") -> DataFrame:
    """One row: n, n_refund (amount < 0) and refund_pct."""
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(amount) < 0).alias("n_refund"))
    return agg.select("n", "n_refund", percent("n_refund", "n").alias("refund_pct"))


def missing_counts(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Null count per column, in column order; with ``only_missing`` only counts above 0."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).alias("n_missing"), F.lit(i).alias("_pos"))
                    for i, c in enumerate(df.columns)
                ]
            )
        )
    )
    if only_missing:
        stacked = stacked.where(F.col("n_missing") > 0)
    return stacked.orderBy("_pos").drop("_pos")


def missing_share(df: DataFrame) -> DataFrame:
    """Percent missing per column, only for columns with any missing value."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = agg.select(
        "_rows",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("_nulls")) for c in df.columns])),
    )
    return stacked.where(F.col("_nulls") > 0).select(
        "column", (F.col("_nulls") * 100.0 / F.col("_rows")).alias("missing_pct")
    ).orderBy(F.desc("missing_pct"), "column")


def column_profile(
    df: DataFrame,
    order_by: list,
    masked: tuple[str, ...] = (),
) -> DataFrame:
    """Per column: type name, exact distinct non-null count and the first row's value as text.

    The example comes from the first row in ``order_by`` order (a top-1, not a sort of the
    table); examples of ``masked`` columns are null.
    """
    cols = df.columns
    dtypes = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    pairs = _stack_as_text(df, cols).where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("n_unique"))
    first = df.orderBy(*order_by).limit(1)
    example = first.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        (F.lit(None).cast("string") if c in masked else F.col(c).cast("string")).alias("example"),
                    )
                    for c in cols
                ]
            )
        )
    )
    # The columns come from the schema, so an empty table has a row for each of them too.
    listed = df.sparkSession.createDataFrame([(c, dtypes[c], i) for i, c in enumerate(cols)], "column string, dtype string, _pos int")
    return (
        listed.join(example, "column", "left").join(distinct, "column", "left")
        .select("column", "dtype", F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"), "example", "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def string_cardinality(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per text column: distinct count, most frequent value (ties to the smallest) and its count."""
    pairs = _stack_as_text(df, cols).where(F.col("value").isNotNull())
    counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_unique"),
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("_top"),
    )
    listed = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _pos int")
    return (
        F.broadcast(listed)
        .join(per_col, "column", "left")
        .select(
            "column",
            F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"),
            F.col("_top.value").alias("top_value"),
            F.col("_top.n").alias("top_freq"),
            "_pos",
        )
        .orderBy(F.desc("n_unique"), "_pos")
        .drop("_pos")
    )


def approx_cardinality(df: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Estimated distinct non-null count per column with HyperLogLog++.

    The columns are stacked into (column, value) pairs and grouped by column, so there is
    one fixed-size sketch per column and task whatever the number of distinct values.
    With ``rsd`` 0.015 an estimate lies within 5% of the exact count in well over 95% of
    runs; an all-null column gives 0.
    """
    cols = df.columns
    counted = (
        _stack_as_text(df, cols)
        .groupBy("column")
        .agg(F.approx_count_distinct("value", rsd).cast("long").alias("n_unique_approx"))
    )
    listed = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _pos int")
    return (
        F.broadcast(listed)
        .join(counted, "column", "left")
        .select("column", F.coalesce("n_unique_approx", F.lit(0)).cast("long").alias("n_unique_approx"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def approx_quantiles(
    df: DataFrame, value: str, group: str, probs: tuple[float, ...], accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles per group with a fixed-size sketch; values are data values."""
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.percentile_approx(value, F.array(*[F.lit(p) for p in probs]), accuracy).alias("_v")
    )
    return agg.select(
        F.col(group),
        F.inline(
            F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_v").cast("array<double>").alias("value"))
        ),
    )


def describe_numeric(df: DataFrame, cols: list[str], num_buckets: int | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per numeric column, as doubles."""
    agg = df.agg(
        *[
            F.struct(
                F.count(c).alias("count"),
                F.avg(F.col(c).cast("double")).alias("mean"),
                F.stddev_samp(F.col(c).cast("double")).alias("std"),
                F.min(F.col(c).cast("double")).alias("min"),
                F.max(F.col(c).cast("double")).alias("max"),
            ).alias(c)
            for c in cols
        ]
    )
    moments = agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.lit(i).alias("_pos"), F.col(f"`{c}`").alias("s"))
                    for i, c in enumerate(cols)
                ]
            )
        )
    ).select("column", "_pos", "s.*")
    quart = exact_quantiles(df, cols, [0.25, 0.5, 0.75], num_buckets=num_buckets)
    wide = quart.groupBy("column").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value"))
    wide = wide.select(
        "column",
        F.col("`0.25`").alias("q25"),
        F.col("`0.5`").alias("q50"),
        F.col("`0.75`").alias("q75"),
    )
    return (
        moments.join(wide, "column", "left")
        .select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max", "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def category_fraud_rates(df: DataFrame, cols: list[str], label: str = "is_fraud") -> DataFrame:
    """Per column and non-null value: n and fraud_rate (percent), no minimum support."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]
    )
    stacked = df.select(F.col(label).alias("_label"), F.explode(pairs).alias("_kv")).select(
        "_kv.column", "_kv.value", "_label"
    )
    return (
        stacked.where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_label") == 1).alias("_fraud"))
        .select("column", "value", "n", percent("_fraud", "n").alias("fraud_rate"))
    )


def top_categories(rates: DataFrame, k: int = 15) -> DataFrame:
    """The k highest fraud rates per column, ties to the smaller value; rank 1..k.

    Spark turns the rank filter into a per-partition group limit, so each column keeps
    only k candidates before the final sort.
    """
    w = Window.partitionBy("column").orderBy(F.desc("fraud_rate"), F.asc("value"))
    ranked = rates.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "column", F.col("rank").cast("int").alias("rank"), "value", "n", "fraud_rate"
    )


PAIR_MOMENTS = ["pair", "n", "x", "y", "sxx", "sxy", "syy", "xmin", "xmax", "ymin", "ymax"]


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for each pair (col_a at or before col_b), over rows where both are present.

    Each batch of rows is reduced to one row of moments per pair, which are then merged by
    pair. r is null with fewer than two such rows or when either column is constant over
    them; constancy is tested with min = max, never with a computed variance, which can be a
    tiny non-zero number after merging partial results.
    """
    def pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]  # null as NaN
            known = [~np.isnan(x) for x in columns]
            rows = []
            for k, (i, j) in enumerate(combinations_with_replacement(range(len(columns)), 2)):
                both = known[i] & known[j]
                if n := int(both.sum()):
                    x, y = columns[i][both], columns[j][both]
                    dx, dy = x - x.mean(), y - y.mean()
                    squares = [float(a @ b) for a, b in ((dx, dx), (dx, dy), (dy, dy))]
                    rows.append((k, n, *map(float, (x.mean(), y.mean())), *squares, *map(float, (x.min(), x.max(), y.min(), y.max()))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*rows)], PAIR_MOMENTS)

    pairs = list(combinations_with_replacement(cols, 2))
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    schema = "pair bigint, n bigint, " + ", ".join(f"{name} double" for name in PAIR_MOMENTS[2:])
    total = F.sum("n").cast("double")
    merged = lambda s, a, b: (F.sum(F.col(s) + F.col("n") * F.col(a) * F.col(b)) - F.sum(F.col("n") * F.col(a)) * F.sum(F.col("n") * F.col(b)) / total).alias(s)
    stats = values.mapInArrow(pair_moments, schema).groupBy("pair").agg(
        F.sum("n").alias("n"),
        merged("sxx", "x", "x"),
        merged("sxy", "x", "y"),
        merged("syy", "y", "y"),
        *[F.min(c).alias(c) for c in ("xmin", "ymin")],
        *[F.max(c).alias(c) for c in ("xmax", "ymax")],
    )
    names = df.sparkSession.createDataFrame(
        [(k, a, b) for k, (a, b) in enumerate(pairs)], "pair bigint, col_a string, col_b string"
    )
    ok = (F.col("n") >= 2) & (F.col("xmin") < F.col("xmax")) & (F.col("ymin") < F.col("ymax"))
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    return (
        F.broadcast(names)
        .join(stats, "pair", "left")
        .select("col_a", "col_b", F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r"), "pair")
        .orderBy("pair")
        .drop("pair")
    )


def log_histogram(
    df: DataFrame, value: str, label: str = "is_fraud", edges: int = 60, offset: float = 0.01
) -> DataFrame:
    """Positive values per class on ``edges - 1`` shared logarithmic bins, with densities.

    Bins span [min + offset, max] over both classes; bin k is [e(k-1), e(k)), the last one
    also holding the maximum, and values below the first edge are not binned. Empty bins
    are emitted. density = n / (binned rows of the class * bin width); class_n counts all
    positive rows of the class. Empty when the range is empty.

    The two bounds are scalars: they are computed first and enter the plan as literals.
    """
    bins = edges - 1
    pos = df.where(F.col(value) > 0).select(F.col(label).cast("int").alias("label"), F.col(value).cast("double").alias("v"))
    lo_hi = pos.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = df.sparkSession
    schema = "label int, bin int, lo double, hi double, n bigint, density double, class_n bigint"
    if lo_hi is None or lo_hi["lo"] is None or lo_hi["lo"] + offset >= lo_hi["hi"]:
        return spark.createDataFrame([], schema)
    a = lo_hi["lo"] + offset
    b = lo_hi["hi"]
    la = math.log10(a)
    step = (math.log10(b) - la) / bins

    def edge(k: Column) -> Column:
        return F.pow(F.lit(10.0), F.lit(la) + k * F.lit(step))

    placed = pos.where(F.col("v") >= F.lit(a))
    raw_bin = F.floor((F.log10("v") - F.lit(la)) / F.lit(step)).cast("int") + 1
    placed = placed.withColumn("bin", F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)))
    # Guard floating error next to an edge: the edge values themselves decide.
    placed = placed.withColumn(
        "bin",
        F.when((F.col("bin") > 1) & (F.col("v") < edge(F.col("bin") - 1)), F.col("bin") - 1)
        .when((F.col("bin") < bins) & (F.col("v") >= edge(F.col("bin"))), F.col("bin") + 1)
        .otherwise(F.col("bin")),
    )
    counts = placed.groupBy("label", "bin").agg(F.count(F.lit(1)).alias("n"))
    per_class = pos.groupBy("label").agg(
        F.count(F.lit(1)).alias("class_n"), F.count_if(F.col("v") >= F.lit(a)).alias("_binned")
    )
    grid = per_class.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = grid.join(counts, ["label", "bin"], "left").select(
        "label",
        "bin",
        edge(F.col("bin") - 1).alias("lo"),
        F.when(F.col("bin") == bins, F.lit(b)).otherwise(edge(F.col("bin"))).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "_binned",
        "class_n",
    )
    return out.select(
        "label",
        "bin",
        "lo",
        "hi",
        "n",
        F.try_divide(F.col("n").cast("double"), F.col("_binned") * (F.col("hi") - F.col("lo"))).alias("density"),
        "class_n",
    )


def class_histograms(df: DataFrame, cols: list[str], label: str = "is_fraud", bins: int = 30) -> DataFrame:
    """``bins`` equal-width bins per column and class over that class's own [min, max].

    A constant range is widened to [v - 0.5, v + 0.5]; the last bin is closed; empty bins
    are emitted. density = n / (values of the column and class * bin width).
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])
    stacked = df.select(F.col(label).cast("int").alias("label"), F.explode(pairs).alias("_kv")).select(
        "_kv.column", "label", "_kv.v"
    ).where(F.col("v").isNotNull())
    ranges = stacked.groupBy("column", "label").agg(
        F.min("v").alias("_min"), F.max("v").alias("_max"), F.count(F.lit(1)).alias("_total")
    )
    ranges = ranges.select(
        "column",
        "label",
        "_total",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo0"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi0"),
    ).withColumn("width", (F.col("hi0") - F.col("lo0")) / F.lit(bins))
    # One row per (column, class): small enough to broadcast to the stacked values.
    placed = stacked.join(F.broadcast(ranges), ["column", "label"])
    raw_bin = F.floor((F.col("v") - F.col("lo0")) / F.col("width")).cast("int") + 1
    placed = placed.withColumn("bin", F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)))
    # Guard floating error next to an edge: the edge values themselves decide.
    edge = lambda k: F.col("lo0") + k * F.col("width")
    placed = placed.withColumn(
        "bin",
        F.when((F.col("bin") > 1) & (F.col("v") < edge(F.col("bin") - 1)), F.col("bin") - 1)
        .when((F.col("bin") < bins) & (F.col("v") >= edge(F.col("bin"))), F.col("bin") + 1)
        .otherwise(F.col("bin")),
    )
    counts = placed.groupBy("column", "label", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    out = grid.join(counts, ["column", "label", "bin"], "left").select(
        "column",
        "label",
        "bin",
        (F.col("lo0") + (F.col("bin") - 1) * F.col("width")).alias("lo"),
        F.when(F.col("bin") == bins, F.col("hi0")).otherwise(F.col("lo0") + F.col("bin") * F.col("width")).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "_total",
    )
    return out.select(
        "column", "label", "bin", "lo", "hi", "n",
        (F.col("n") / (F.col("_total") * (F.col("hi") - F.col("lo")))).alias("density"),
    )


def earliest_rows(df: DataFrame, n: int, order_by: list) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with position 1..n (a top-n, not a full sort)."""
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    # The window runs over at most n rows after the limit.
    return top.withColumn("position", F.row_number().over(w).cast("int"))
