"""Global order without a single-partition window.

``Window.orderBy`` without ``partitionBy`` sends every row to one task, and
partitioning by the label is no better when nearly all rows share one class. The
operators here instead

1. range-partition the rows on the full sort key (a unique key such as ``(ts, id)``
   lets a hot timestamp spread over several partitions),
2. number and sum the rows inside each range partition with a window partitioned by
   that partition's id,
3. write the result to the working folder and read it back, so the sampled range boundaries
   are fixed once and for all (they are not deterministic across re-executions), and
4. add each partition's offset, computed from the per-partition totals (one row per
   partition) and joined back by broadcast.

The result is exact wherever the boundaries fall, so it does not depend on
partitioning, file order or the number of buckets.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.session import work_dir

# Target rows per range partition.
ROWS_PER_BUCKET = 2_000_000


def bucket_count(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    return max(1, math.ceil(n_rows / max(1, rows_per_bucket)))


def ordered_positions(
    df: DataFrame,
    order_by: list[Column],
    weights: dict[str, Column] | None = None,
    num_buckets: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    position_col: str = "position",
) -> DataFrame:
    """Adds the 0-based global position of each row in ``order_by`` order.

    ``order_by`` must make the order total (end it with a unique column) for positions to
    be deterministic. For each ``weights`` entry ``name -> expr`` the result also holds
    ``cum_<name>``: the sum of ``expr`` over this row and every row before it.
    """
    weights = weights or {}
    spark = df.sparkSession
    # The row count and the order both read the input: compute it once.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if num_buckets is None:
        num_buckets = bucket_count(df.count(), rows_per_bucket)
    weighted = df.withColumns({f"_w_{k}": v for k, v in weights.items()}) if weights else df
    ranged = weighted.repartitionByRange(num_buckets, *order_by).withColumn("_bucket", F.spark_partition_id())
    within = Window.partitionBy("_bucket").orderBy(*order_by)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("_bucket")
    local = ranged.withColumns(
        {
            "_local": F.row_number().over(within) - 1,
            "_bucket_rows": F.count(F.lit(1)).over(whole),
            **{f"_lcum_{k}": F.sum(f"_w_{k}").over(running) for k in weights},
            **{f"_btot_{k}": F.sum(f"_w_{k}").over(whole) for k in weights},
        }
    )
    # Fix the sampled range boundaries: the per-bucket totals and the rows must agree.
    path = work_dir(spark, "ordered", fresh=True)
    local.write.parquet(path)
    local = spark.read.schema(local.schema).parquet(path)
    df.unpersist()
    totals = local.select("_bucket", "_bucket_rows", *[f"_btot_{k}" for k in weights]).dropDuplicates(["_bucket"])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: this window is over a table as small as the partition count.
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_row_offset"),
        *[F.coalesce(F.sum(f"_btot_{k}").over(before), F.lit(0)).alias(f"_off_{k}") for k in weights],
    )
    joined = local.join(F.broadcast(offsets), "_bucket")
    result = joined.withColumns(
        {
            position_col: (F.col("_row_offset") + F.col("_local")).cast("long"),
            **{f"cum_{k}": F.col(f"_off_{k}") + F.col(f"_lcum_{k}") for k in weights},
        }
    )
    keep = set(df.columns) | {position_col} | {f"cum_{k}" for k in weights}
    return result.drop(*[c for c in result.columns if c not in keep])


def exact_quantiles(
    df: DataFrame,
    value_cols: list[str],
    probs: list[float],
    group_cols: list[str] | None = None,
    num_buckets: int | None = None,
    count: str | None = None,
) -> DataFrame:
    """Exact linearly interpolated quantiles of several columns at once.

    Returns ``(*group_cols, column, p, value)``: the value at position (count - 1) * p of
    the sorted non-null values, interpolated between neighbours (so the median of
    1, 2, 3, 10 is 2.5). Values are first collapsed to (value, count) pairs, so a hot
    value costs one row, and the order is found with ``ordered_positions`` rather than
    buffering every value of a column in one task. A row stands for as many equal ones as its
    column ``count`` says, if that is given.
    """
    group_cols = list(group_cols or [])
    rows = F.lit(1).cast("long") if count is None else F.col(count)
    stacked = df.select(
        *group_cols,
        rows.alias("_rows"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                    for c in value_cols
                ]
            )
        ).alias("_kv"),
    ).select(*group_cols, "_rows", "_kv.column", "_kv.value")
    counted = stacked.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy(
        *group_cols, "column", "value"
    ).agg(F.sum("_rows").alias("cnt"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + [F.col("column").asc(), F.col("value").asc()]
    placed = ordered_positions(counted, keys, {"cnt": F.col("cnt")}, num_buckets=num_buckets)
    placed = placed.withColumn("_end", F.col("cum_cnt") - 1)
    groups = placed.groupBy(*group_cols, "column").agg(
        F.min(F.col("cum_cnt") - F.col("cnt")).alias("_base"), F.sum("cnt").alias("_n")
    )
    # One row per group and column, like the targets below: a join by shuffle would send all
    # values of a column to one task.
    ranges = placed.join(F.broadcast(groups), [*group_cols, "column"]).select(
        *group_cols,
        "column",
        "value",
        (F.col("cum_cnt") - F.col("cnt") - F.col("_base")).alias("_lo"),
        (F.col("_end") - F.col("_base")).alias("_hi"),
    )
    # One target per (group, column, p): the table has as many rows as groups x probs.
    targets = (
        groups.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .select(*group_cols, "column", "p", ((F.col("_n") - 1) * F.col("p")).alias("_t"))
        .withColumns({"_k0": F.floor("_t").cast("long"), "_k1": F.ceil("_t").cast("long")})
    )

    def value_at(k: str, name: str) -> DataFrame:
        tg = targets.select(
            *[F.col(c).alias(f"_g_{c}") for c in group_cols],
            F.col("column").alias("_t_column"),
            F.col("p").alias("_t_p"),
            F.col(k).alias("_t_k"),
        )
        cond = [F.col(f"_g_{c}").eqNullSafe(F.col(c)) for c in group_cols] + [
            F.col("_t_column") == F.col("column"),
            F.col("_lo") <= F.col("_t_k"),
            F.col("_t_k") <= F.col("_hi"),
        ]
        return ranges.join(F.broadcast(tg), cond).select(
            *[F.col(f"_g_{c}").alias(c) for c in group_cols],
            F.col("_t_column").alias("column"),
            F.col("_t_p").alias("p"),
            F.col("value").alias(name),
        )

    low = value_at("_k0", "_v0")
    high = value_at("_k1", "_v1")
    t = targets.select(*group_cols, "column", "p", "_t", "_k0")
    out = t.join(low, [*group_cols, "column", "p"]).join(high, [*group_cols, "column", "p"])
    return out.select(
        *group_cols,
        "column",
        "p",
        (F.col("_v0") + (F.col("_t") - F.col("_k0")) * (F.col("_v1") - F.col("_v0"))).alias("value"),
    )
