"""Metrics for rare-event classifiers over scored rows (label, score, prediction).

Confusion counts are one aggregation. Average precision and ROC-AUC collapse the rows
to one row per distinct score with positive and negative counts, then take running
sums in descending score order with the distributed global order, so neither sorts the
scored table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.functions import round_half_even, safe_ratio
from fraudscope.operators.ordering import ordered_positions


def predict(score: str = "score", threshold: float = 0.5):
    """Hard label: 1 when the score is strictly above the threshold (0.5 gives 0)."""
    return F.when(F.col(score) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """tn, fp, fn, tp (optionally per group)."""
    by = by or []
    y = F.col(label)
    p = F.col(prediction)
    aggs = [
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    ]
    return scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)


def threshold_metrics(counts: DataFrame) -> DataFrame:
    """precision, recall, f1 and accuracy from confusion counts; 0 where undefined."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    keep = [c for c in counts.columns if c not in ("tn", "fp", "fn", "tp")]
    return counts.select(
        *keep,
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        safe_ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
    )


def class_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, f1, support, plus accuracy, macro and weighted averages."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    f1_1 = safe_ratio(2 * tp, 2 * tp + fp + fn)
    f1_0 = safe_ratio(2 * tn, 2 * tn + fn + fp)
    s1 = F.col("tp") + F.col("fn")
    s0 = F.col("tn") + F.col("fp")
    acc = safe_ratio(tp + tn, n)
    w0 = safe_ratio(s0, s0 + s1)
    w1 = safe_ratio(s1, s0 + s1)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("row"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    return counts.select(
        F.inline(
            F.array(
                row("0", p0, r0, f1_0, s0),
                row("1", p1, r1, f1_1, s1),
                row("accuracy", F.lit(None), F.lit(None), acc, s0 + s1),
                row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, s0 + s1),
                row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1_0 * w0 + f1_1 * w1, s0 + s1),
            )
        )
    )


def score_steps(
    scored: DataFrame,
    label: str = "label",
    score: str = "score",
    num_buckets: int | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """One row per (group and) distinct score, descending, with pos, neg and running tp, fp.

    The running counts include the row's own score and restart in each group of ``by``.
    """
    by = list(by or [])
    grouped = scored.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    order = [F.col(c).asc() for c in by] + [F.col(score).desc()]
    steps = ordered_positions(grouped, order, {"tp": F.col("pos"), "fp": F.col("neg")}, num_buckets=num_buckets)
    if not by:
        return steps
    base = steps.groupBy(*by).agg(
        F.min(F.col("cum_tp") - F.col("pos")).alias("_btp"), F.min(F.col("cum_fp") - F.col("neg")).alias("_bfp")
    )
    return (
        steps.join(F.broadcast(base), by)
        .withColumns({"cum_tp": F.col("cum_tp") - F.col("_btp"), "cum_fp": F.col("cum_fp") - F.col("_bfp")})
        .drop("_btp", "_bfp")
    )


def average_precision(scored: DataFrame, label: str = "label", score: str = "score", num_buckets: int | None = None) -> DataFrame:
    """(n, n_pos, average_precision): step sum of recall gains times precision.

    Rows with equal scores form one step; null without positives.
    """
    steps = score_steps(scored, label, score, num_buckets)
    agg = steps.agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        F.sum("pos").alias("n_pos"),
        F.sum(F.col("pos") * F.col("cum_tp") / (F.col("cum_tp") + F.col("cum_fp"))).alias("_s"),
    )
    return agg.select(
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.try_divide(F.col("_s"), F.col("n_pos").cast("double")).alias("average_precision"),
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", num_buckets: int | None = None) -> DataFrame:
    """(n_pos, n_neg, roc_auc): P(random positive scores above random negative), ties half."""
    steps = score_steps(scored, label, score, num_buckets)
    above = F.col("cum_tp") - F.col("pos")
    agg = steps.agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("neg").cast("double") * (above + F.col("pos") / 2.0)).alias("_s"),
    )
    pn = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        F.when(pn > 0, F.col("_s") / pn).alias("roc_auc"),
    )


def rounded(df: DataFrame, cols: list[str], digits: int = 4) -> DataFrame:
    """Round the listed metric columns half to even."""
    return df.withColumns({c: round_half_even(c, digits) for c in cols})
