"""Drift of features between two parts of a table, as a population stability index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.operators.ordering import ordered_positions

LEAST_SHARE = 0.0001  # stands for a share of 0


def stability(split: DataFrame, features: list[str] | tuple[str, ...], categorical: set[str] | frozenset[str], bins: int = 10) -> DataFrame:
    """(feature, position, psi) of the test rows against the train rows of ``split``.

    Categorical features have a bin for every value, others ``bins`` quantile bins of the
    train values, equal edges merged; nulls form one more. ``psi`` sums (q - p) * ln(q / p)
    over the bins' shares p of train and q of test rows; null where either part is empty.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    values = split.select("split", F.inline(pairs)).groupBy("feature", "value").agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test")
    )
    placed = ordered_positions(values, [F.col("feature").asc(), F.col("value").asc_nulls_last()], {"train": F.col("train")})
    known = F.when(F.col("value").isNotNull(), F.col("train")).otherwise(0)
    # a row per feature: its first running total, and its number of train values
    sizes = placed.groupBy("feature").agg(F.min(F.col("cum_train") - F.col("train")).alias("start"), F.sum(known).alias("known"))
    below = F.col("cum_train") - F.col("train") - F.col("start")
    # quantiles that the smaller values have reached: equal for two values unless an edge lies between them
    quantile = F.least(F.lit(bins - 1), F.floor(F.lit(bins) * below / F.col("known")))
    coded = F.col("feature").isin(*categorical) if categorical else F.lit(False)
    bin_of = F.when(F.col("value").isNull(), F.lit(None)).when(coded, F.col("value")).when(F.col("known") > 0, quantile).otherwise(0)
    counts = placed.join(F.broadcast(sizes), "feature").groupBy("feature", bin_of.cast("double").alias("bin")).agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    whole = Window.partitionBy("feature")
    share = lambda part: F.try_divide(F.col(part), F.sum(part).over(whole))
    shares = counts.select("feature", share("train").alias("p"), share("test").alias("q"))
    shares = shares.select("feature", *[F.when(F.col(c) == 0, LEAST_SHARE).otherwise(F.col(c)).alias(c) for c in "pq"])
    psi = shares.groupBy("feature").agg(F.sum((F.col("q") - F.col("p")) * F.ln(F.col("q") / F.col("p"))).alias("psi"))
    listed = split.sparkSession.createDataFrame([(f, i + 1) for i, f in enumerate(features)], "feature string, position int")
    return listed.join(psi, "feature", "left").select("feature", "position", "psi")
