"""Metric jobs over fixed scoring rules.

A fixed rule (score = min(1, max(0, amount) / 1000)) needs no fitting, so these jobs
exercise the metric operators on the whole labelled table with results that SQL can
state exactly: confusion counts, threshold metrics, average precision, ROC-AUC, the
class report, per-fold metrics and a rounded model comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import metrics
from fraudscope.operators import splits
from fraudscope.plans import preparation, tables
from fraudscope.plans.sql_fragments import LABELLED_CLEAN_CTE
from fraudscope.session import work_dir
from fraudscope.sources import write_report


def amount_rule(amount: str = "amount") -> Column:
    """Rule score: least(1, greatest(0, amount) / 1000), 0 for a missing amount."""
    return F.coalesce(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col(amount)) / F.lit(1000.0)), F.lit(0.0))


def rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label, score, prediction) of the amount rule over the labelled transactions."""
    df = tables.labelled_clean(spark, data_dir)
    scored = df.select("id", F.col("is_fraud").alias("label"), amount_rule().alias("score"))
    return scored.withColumn("prediction", metrics.predict("score"))


def rule_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp of the amount rule."""
    return metrics.confusion_counts(rule_scored(spark, data_dir))


def rule_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and accuracy of the amount rule."""
    return metrics.threshold_metrics(metrics.confusion_counts(rule_scored(spark, data_dir)))


def rule_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of the amount rule's score."""
    return metrics.average_precision(rule_scored(spark, data_dir))


def rule_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC of the amount rule's score, ties counting half."""
    return metrics.roc_auc(rule_scored(spark, data_dir))


def rule_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report of the amount rule."""
    return metrics.class_report(metrics.confusion_counts(rule_scored(spark, data_dir)))


def fold_metrics(blocks: DataFrame, k: int = 5) -> DataFrame:
    """Per validation block 1..k: size, fraud, skipped flag and rule metrics; then the mean row."""
    scored = blocks.select(
        "block", F.col("is_fraud").alias("label"), amount_rule().alias("score")
    ).withColumn("prediction", metrics.predict("score"))
    valid = scored.where((F.col("block") >= 1) & (F.col("block") <= k))
    counts = metrics.threshold_metrics(metrics.confusion_counts(valid, by=["block"]))
    sizes = valid.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_fraud"))
    steps = metrics.score_steps(valid, score="score", label="label", by=["block"])
    ap = steps.groupBy("block").agg(
        F.try_divide(
            F.sum(F.col("pos") * F.col("cum_tp") / (F.col("cum_tp") + F.col("cum_fp"))), F.sum("pos").cast("double")
        ).alias("average_precision")
    )
    grid = blocks.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("block"))
    per_fold = (
        grid.join(sizes, "block", "left")
        .join(counts, "block", "left")
        .join(ap, "block", "left")
        .select(
            F.col("block").cast("int").alias("fold"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            F.coalesce("n_fraud", F.lit(0)).cast("long").alias("n_fraud"),
            F.col("precision"),
            F.col("recall"),
            F.col("f1"),
            F.col("average_precision"),
        )
        .withColumn("skipped", F.col("n_fraud") == 0)
    )
    metric_cols = ["precision", "recall", "f1", "average_precision"]
    per_fold = per_fold.withColumns({c: F.when(~F.col("skipped"), F.col(c)) for c in metric_cols})
    mean = per_fold.where(~F.col("skipped")).agg(*[F.avg(c).alias(c) for c in metric_cols])
    mean_row = mean.select(
        F.lit(None).cast("int").alias("fold"),
        F.lit(None).cast("long").alias("n"),
        F.lit(None).cast("long").alias("n_fraud"),
        F.lit(None).cast("boolean").alias("skipped"),
        *metric_cols,
    )
    cols = ["fold", "n", "n_fraud", "skipped", *metric_cols]
    return per_fold.select(*cols).unionByName(mean_row.select(*cols))


def rule_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount-rule metrics on each expanding-fold validation block and their mean."""
    return fold_metrics(preparation.train_blocks(spark, data_dir), preparation.FOLDS)


def compare_rule_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded test metrics of two fixed rules on the 2018-on rows, in run order, written out."""
    prepared, prep, folder = preparation.temporal_features(spark, data_dir)
    test = splits.time_split(prepared, preparation.CUTOFF_YEAR).where(F.col("split") == "test")
    online = prep.codebook.where((F.col("column") == "use_chip") & (F.col("value") == "Online Transaction")).select("code").first()
    online_code = online["code"] if online else -1
    rules = [
        ("amount_rule", amount_rule()),
        ("online_rule", F.when(F.col("use_chip") == F.lit(online_code), F.lit(1.0)).otherwise(F.lit(0.0))),
    ]
    rows = []
    for run, (name, score) in enumerate(rules, start=1):
        scored = test.select("id", F.col("is_fraud").alias("label"), score.alias("score")).withColumn(
            "prediction", metrics.predict("score")
        )
        m = metrics.threshold_metrics(metrics.confusion_counts(scored)).first()
        ap = metrics.average_precision(scored).first()["average_precision"]
        rows.append((run, name, m["precision"], m["recall"], m["f1"], ap))
    result = metrics.rounded(
        spark.createDataFrame(
            rows, "run int, model string, precision double, recall double, f1 double, average_precision double"
        ),
        ["precision", "recall", "f1", "average_precision"],
    )
    write_report(result, work_dir(spark, "reports", "compare_rule_models", fresh=True), ["run"])
    return result


# --- reference SQL -----------------------------------------------------------------

_RULE_CTE = f"""{LABELLED_CLEAN_CTE},
s AS (
    SELECT id, is_fraud AS label, coalesce(least(1.0, greatest(0.0, amount_num) / 1000.0), 0.0) AS score FROM lc
),
p AS (SELECT *, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction FROM s),
cm AS (
    SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
    FROM p
),
steps AS (SELECT score, sum(label) AS pos, count(*) - sum(label) AS neg FROM p GROUP BY score),
cum AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM steps)"""

RULE_CONFUSION_COUNTS_SQL = f"WITH {_RULE_CTE}\nSELECT tn, fp, fn, tp FROM cm"

RULE_THRESHOLD_METRICS_SQL = f"""WITH {_RULE_CTE}
SELECT coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0) AS precision,
       coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0) AS recall,
       coalesce(2 * tp / nullif(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0) AS f1,
       coalesce((tp + tn) / nullif(CAST(tp + tn + fp + fn AS DOUBLE), 0), 0) AS accuracy
FROM cm"""

RULE_AVERAGE_PRECISION_SQL = f"""WITH {_RULE_CTE}
SELECT CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS n_pos,
       sum(pos * tp / CAST(tp + fp AS DOUBLE)) / nullif(CAST(sum(pos) AS DOUBLE), 0) AS average_precision
FROM cum"""

RULE_ROC_AUC_SQL = f"""WITH {_RULE_CTE}
SELECT CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (tp - pos + pos / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS roc_auc
FROM cum"""

RULE_CLASS_REPORT_SQL = f"""WITH {_RULE_CTE},
k AS (
    SELECT coalesce(tn / nullif(CAST(tn + fn AS DOUBLE), 0), 0) AS p0, coalesce(tn / nullif(CAST(tn + fp AS DOUBLE), 0), 0) AS r0,
           coalesce(2 * tn / nullif(CAST(2 * tn + fn + fp AS DOUBLE), 0), 0) AS f0,
           coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0) AS p1, coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0) AS r1,
           coalesce(2 * tp / nullif(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0) AS f1,
           tn + fp AS s0, tp + fn AS s1,
           coalesce((tp + tn) / nullif(CAST(tp + tn + fp + fn AS DOUBLE), 0), 0) AS acc
    FROM cm
)
SELECT '0' AS "row", p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM k
UNION ALL SELECT '1', p1, r1, f1, s1 FROM k
UNION ALL SELECT 'accuracy', NULL, NULL, acc, s0 + s1 FROM k
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM k
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(s0 + s1, 0), 0),
                 coalesce((r0 * s0 + r1 * s1) / nullif(s0 + s1, 0), 0),
                 coalesce((f0 * s0 + f1 * s1) / nullif(s0 + s1, 0), 0), s0 + s1 FROM k"""
