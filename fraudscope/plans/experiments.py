"""Model jobs: the temporal and the stratified experiment, their parts, and scoring.

Temporal experiment: enrich, prepare the 27 features, split by year, cross-validate
each model over five expanding folds, fit on all train rows, save, and score the test
rows. Stratified experiment: label, prepare the 13 archive features, split 80/20 by
class, then an isolation forest, a random forest and a logistic regression, the last
two also with out-of-fold predictions over five class folds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import anomaly, splits
from fraudscope.operators import features as feat
from fraudscope.operators.metrics import (
    class_report,
    confusion_counts,
    rounded,
    roc_auc,
    threshold_metrics,
)
from fraudscope.operators.models import (
    BOOSTED_TEMPORAL,
    FOREST_STRATIFIED,
    FOREST_TEMPORAL,
    LOGISTIC_STRATIFIED,
    LOGISTIC_TEMPORAL,
    FittedModel,
    ModelSpec,
    fit_model,
)
from fraudscope.operators.ordering import exact_quantiles
from fraudscope.operators.validation import (
    CV_SCHEMA,
    cross_validate_over_time,
    evaluate_scores,
    out_of_fold_scores,
    pooled_f1,
)
from fraudscope.plans import preparation, tables
from fraudscope.plans.reporting import log_report
from fraudscope.session import work_dir
from fraudscope.sources import write_report
from fraudscope.sources.releases import current_release, release

TEMPORAL_MODELS = (LOGISTIC_TEMPORAL, FOREST_TEMPORAL, BOOSTED_TEMPORAL)
STRATIFIED_MODELS = (FOREST_STRATIFIED, LOGISTIC_STRATIFIED)


# --- temporal experiment ----------------------------------------------------------


def temporal_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, str]:
    """(train rows with expanding-fold blocks, test rows, working folder)."""
    prepared, _, folder = preparation.temporal_features(spark, data_dir)
    split = splits.time_split(prepared, preparation.CUTOFF_YEAR)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    blocks = splits.expanding_folds(train, preparation.FOLDS)
    path = f"{folder}/train_blocks"
    blocks.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), test, folder


def run_temporal_model(
    spec: ModelSpec, blocks: DataFrame, test: DataFrame, data_dir: str, folder: str
) -> tuple[DataFrame, DataFrame, FittedModel]:
    """Cross-validate, fit on all train rows, save the model and score the test rows."""
    cv = cross_validate_over_time(spec, blocks, feat.TEMPORAL_FEATURES, preparation.FOLDS)
    model = fit_model(spec, blocks.drop("block"), feat.TEMPORAL_FEATURES)
    save_temporal_model(model, data_dir, folder)
    return model.transform(test), cv, model


def _temporal_model_job(spec: ModelSpec):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        blocks, test, folder = temporal_parts(spark, data_dir)
        scored, cv, _ = run_temporal_model(spec, blocks, test, data_dir, folder)
        log_report(f"{spec.name} cross-validation", cv)
        return scored

    job.__name__ = f"{spec.name}_temporal"
    job.__doc__ = f"Scores of the 2018-on rows from {spec.name.replace('_', ' ')} fitted on earlier rows."
    return job


def logistic_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted logistic regression on standardized features, fitted before 2018."""
    return _temporal_model_job(LOGISTIC_TEMPORAL)(spark, data_dir)


def forest_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted random forest of 100 trees, depth at most 20, fitted before 2018."""
    return _temporal_model_job(FOREST_TEMPORAL)(spark, data_dir)


def boosted_trees_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, depth 6), fraud rows up-weighted, fitted before 2018."""
    return _temporal_model_job(BOOSTED_TEMPORAL)(spark, data_dir)


def temporal_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-fold cross-validation of the three temporal models."""
    blocks, _, _ = temporal_parts(spark, data_dir)
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    out = None
    for spec in TEMPORAL_MODELS:
        cv = cross_validate_over_time(spec, blocks, feat.TEMPORAL_FEATURES, preparation.FOLDS)
        out = cv if out is None else out.unionByName(cv)
    return out


def compare(rows: list[tuple], schema: str, metric_cols: list[str], spark: SparkSession) -> DataFrame:
    df = spark.createDataFrame(rows, schema)
    return rounded(df, metric_cols)


def temporal_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the three temporal models, in run order, rounded to 4 places."""
    blocks, test, folder = temporal_parts(spark, data_dir)
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    log_report("split summary", splits.split_summary(blocks.withColumn("split", F.lit("train")).unionByName(
        test.withColumn("split", F.lit("test")), allowMissingColumns=True)))
    log_report("fold summary", splits.fold_summary(blocks, preparation.FOLDS))
    rows = []
    for run, spec in enumerate(TEMPORAL_MODELS, start=1):
        scored, cv, _ = run_temporal_model(spec, blocks, test, data_dir, folder)
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
        log_report(f"{spec.name} cross-validation", cv)
        log_report(f"{spec.name} confusion counts", confusion_counts(scored))
        log_report(f"{spec.name} class report", class_report(confusion_counts(scored)))
        m = evaluate_scores(scored)
        rows.append((run, spec.name, m["precision"], m["recall"], m["f1"], m["average_precision"]))
        scored.unpersist()
    result = compare(
        rows,
        "run int, model string, precision double, recall double, f1 double, average_precision double",
        ["precision", "recall", "f1", "average_precision"],
        spark,
    )
    write_report(result, f"{folder}/comparison", ["run"])
    return result


# --- scoring with a saved model ----------------------------------------------------


def saved_temporal_model(spark: SparkSession, data_dir: str, spec: ModelSpec = LOGISTIC_TEMPORAL) -> str:
    """Folder of the newest saved model of this kind for ``data_dir``, with its preparation.

    Any earlier job or session may have saved it. Only where none has, one is fitted on the
    train rows and saved first.
    """
    folder = current_release(spark, spec.name, data_dir)
    if folder is None:
        prepared, _, folder = preparation.temporal_features(spark, data_dir)
        train = splits.time_split(prepared, preparation.CUTOFF_YEAR).where(F.col("split") == "train")
        save_temporal_model(fit_model(spec, train, feat.TEMPORAL_FEATURES), data_dir, folder)
    return folder


def save_temporal_model(model: FittedModel, data_dir: str, folder: str) -> None:
    """Save a model beside the preparation it was fitted with and release it for scoring."""
    model.save(f"{folder}/models/{model.spec.name}")
    release(model.stats.sparkSession, model.spec.name, data_dir, folder)


def score_with_saved(enriched: DataFrame, folder: str, spec: ModelSpec = LOGISTIC_TEMPORAL) -> DataFrame:
    """Prepare rows with the saved codes and medians and score them with the saved model."""
    spark = enriched.sparkSession
    prep = feat.Preparation.load(spark, f"{folder}/preparation")
    model = FittedModel.load(spark, f"{folder}/models/{spec.name}")
    return model.transform(feat.apply_temporal(enriched, prep))


def score_transactions(spark: SparkSession, data_dir: str, spec: ModelSpec = LOGISTIC_TEMPORAL) -> DataFrame:
    """Scores of all labelled transactions from the saved model and preparation, written out."""
    folder = saved_temporal_model(spark, data_dir, spec)
    scored = score_with_saved(tables.enriched(spark, data_dir), folder, spec)
    path = work_dir(spark, "scores", fresh=True)
    scored.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- stratified experiment ---------------------------------------------------------


def stratified_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, str]:
    """(train rows with their class fold, test rows, working folder) of the archive preset."""
    prepared, _, folder = preparation.archive_features(spark, data_dir)
    split = splits.stratified_split(prepared, "is_fraud", 0.2, preparation.SEED)
    path = f"{folder}/split"
    split.write.mode("errorifexists").parquet(path)
    split = spark.read.parquet(path)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    folds = splits.stratified_folds(train, "is_fraud", preparation.FOLDS, preparation.SEED)
    fpath = f"{folder}/train_folds"
    folds.write.mode("errorifexists").parquet(fpath)
    return spark.read.parquet(fpath), test, folder


def run_stratified_model(spec: ModelSpec, train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(test scores, out-of-fold train scores) of one supervised archive model."""
    oof = out_of_fold_scores(spec, train, feat.ARCHIVE_FEATURES, preparation.FOLDS)
    model = fit_model(spec, train.drop("fold"), feat.ARCHIVE_FEATURES)
    return model.transform(test), oof


def logistic_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted logistic regression on the stratified archive split."""
    train, test, _ = stratified_parts(spark, data_dir)
    scored, oof = run_stratified_model(LOGISTIC_STRATIFIED, train, test)
    log_line_f1("logistic_regression", oof)
    return scored


def forest_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted random forest of 20 deep trees on the stratified archive split."""
    train, test, _ = stratified_parts(spark, data_dir)
    scored, oof = run_stratified_model(FOREST_STRATIFIED, train, test)
    log_line_f1("random_forest", oof)
    return scored


def log_line_f1(name: str, oof: DataFrame) -> None:
    from fraudscope.plans.reporting import log_line

    log_line("%s pooled out-of-fold F1: %s", name, pooled_f1(oof))


def stratified_out_of_fold_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled F1 of out-of-fold predictions for the random forest and the logistic regression."""
    train, _, _ = stratified_parts(spark, data_dir)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for spec in STRATIFIED_MODELS:
        oof = out_of_fold_scores(spec, train, feat.ARCHIVE_FEATURES, preparation.FOLDS)
        rows.append((spec.name, oof.count(), pooled_f1(oof)))
    return spark.createDataFrame(rows, "model string, n bigint, pooled_f1 double")


def isolation_forest_scores(train: DataFrame, test: DataFrame, trees: int = 100, seed: int = 42) -> DataFrame:
    """(id, label, score, is_anomaly) of the test rows from an isolation forest fitted on train."""
    feats = list(feat.ARCHIVE_FEATURES)
    nodes, psi = anomaly.fit_isolation_forest(train, feats, trees=trees, psi=256, seed=seed)
    contamination = test.agg(F.avg(F.col("is_fraud").cast("double"))).first()[0] or 0.0
    train_s = anomaly.score_isolation_forest(train, nodes, psi, feats, ["id"])
    q = 1.0 - contamination
    cut = exact_quantiles(train_s, ["s"], [q]).first()["value"]
    test_s = anomaly.score_isolation_forest(test, nodes, psi, feats, ["id", "is_fraud"]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    lo_hi = test_s.agg(F.min("s").alias("lo"), F.max("s").alias("hi")).first()
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    span = (hi - lo) if hi is not None and hi > lo else None
    score = (F.col("s") - F.lit(lo)) / F.lit(span) if span else F.lit(0.0)
    return test_s.select(
        "id",
        F.col("is_fraud").cast("int").alias("label"),
        score.alias("score"),
        F.when(F.col("s") > F.lit(cut), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("is_anomaly"),
    )


def isolation_forest_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest anomaly flags of the stratified test rows at their fraud share."""
    train, test, _ = stratified_parts(spark, data_dir)
    return isolation_forest_scores(train.drop("fold"), test)


def stratified_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the isolation forest, random forest and logistic regression."""
    train, test, folder = stratified_parts(spark, data_dir)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    log_report(
        "split sizes and class counts",
        train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")), allowMissingColumns=True)
        .groupBy("split", "is_fraud").count(),
    )
    runs = []
    iso = isolation_forest_scores(train.drop("fold"), test).withColumnRenamed("is_anomaly", "prediction")
    runs.append(("isolation_forest", iso))
    for spec in STRATIFIED_MODELS:
        scored, oof = run_stratified_model(spec, train, test)
        log_line_f1(spec.name, oof)
        runs.append((spec.name, scored))
    rows = []
    for run, (name, scored) in enumerate(runs, start=1):
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
        counts = confusion_counts(scored)
        log_report(f"{name} confusion counts", counts)
        log_report(f"{name} class report", class_report(counts))
        m = threshold_metrics(counts).first()
        auc = roc_auc(scored).first()["roc_auc"]
        rows.append((run, name, m["accuracy"], m["precision"], m["recall"], m["f1"], auc))
        scored.unpersist()
    result = compare(
        rows,
        "run int, model string, accuracy double, precision double, recall double, f1 double, roc_auc double",
        ["accuracy", "precision", "recall", "f1", "roc_auc"],
        spark,
    )
    write_report(result, f"{folder}/comparison", ["run"])
    return result


__all__ = [
    "CV_SCHEMA",
    "boosted_trees_temporal",
    "forest_stratified",
    "forest_temporal",
    "isolation_forest_detection",
    "logistic_stratified",
    "logistic_temporal",
    "score_transactions",
    "stratified_experiment",
    "stratified_out_of_fold_f1",
    "temporal_cross_validation",
    "temporal_experiment",
]
