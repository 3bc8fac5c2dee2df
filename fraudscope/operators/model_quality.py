"""How well scored rows (label, score) tell fraud apart: at each threshold, and in each segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions import safe_ratio
from fraudscope.operators.metrics import predict, score_steps

ALL = "all"


def threshold_table(scored: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall and F1 at every distinct score taken as the threshold.

    Rows that score the threshold or more count as fraud. Undefined ratios are 0; without rows
    the result is empty.
    """
    steps = score_steps(scored)
    total = steps.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("pos"), F.coalesce(F.sum("neg"), F.lit(0)).alias("neg")).first()
    tp, fp, fn = F.col("cum_tp"), F.col("cum_fp"), total["pos"] - F.col("cum_tp")
    return steps.select(
        F.col("score").alias("threshold"),
        (total["neg"] - fp).alias("tn"),
        fp.alias("fp"),
        fn.alias("fn"),
        tp.alias("tp"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def segment_table(scored: DataFrame, segments: list[str]) -> DataFrame:
    """Detection quality for each value of the text columns ``segments``, and for all rows together.

    Null values form no segment. Average precision is null where a segment has no fraud, other
    undefined ratios are 0. The row of all rows is there even if there are none.
    """
    pair = lambda name, value: F.struct(F.lit(name).alias("column"), value.alias("value"))
    pairs = F.array(pair(ALL, F.lit(ALL)), *[pair(name, F.col(name)) for name in segments])
    rows = scored.select("label", "score", F.explode(pairs).alias("s")).select("label", "score", "s.column", "s.value")
    steps = score_steps(rows.where("value is not null"), by=["column", "value"])
    flagged = predict("score") == 1
    counts = steps.groupBy("column", "value").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        F.sum("pos").alias("n_fraud"),
        F.sum(F.when(flagged, F.col("pos") + F.col("neg")).otherwise(0)).alias("flagged"),
        F.sum(F.when(flagged, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.col("pos") * F.col("cum_tp") / (F.col("cum_tp") + F.col("cum_fp"))).alias("gains"),
    )
    every = scored.sparkSession.range(1).select(F.lit(ALL).alias("column"), F.lit(ALL).alias("value"))
    counts = counts.join(every, ["column", "value"], "full").fillna(0, ["n", "n_fraud", "flagged", "tp"])
    return counts.select(
        "column",
        "value",
        *["n", "n_fraud", "flagged", "tp"],
        safe_ratio("tp", "flagged").alias("precision"),
        safe_ratio("tp", "n_fraud").alias("recall"),
        F.try_divide("gains", F.col("n_fraud").cast("double")).alias("average_precision"),
    )


def daily_top(scored: DataFrame, capacity: int) -> DataFrame:
    """The ``capacity`` highest scores of each ``day`` with their position from 1, ties to the smaller id."""
    order = Window.partitionBy("day").orderBy(F.desc("score"), "id")
    return scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= capacity)
