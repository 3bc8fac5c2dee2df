"""Jobs that put a saved temporal model to use, without refitting anything.

Each loads the newest saved model of the given kind with the preparation it was fitted with; one
is fitted and saved first only where there is none.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions import parse_timestamp
from fraudscope.operators.cleaning import clean_transactions, distinct_transactions
from fraudscope.operators.enrich import enrich
from fraudscope.operators.model_quality import daily_top, segment_table, threshold_table
from fraudscope.operators.models import BOOSTED_TEMPORAL, LOGISTIC_TEMPORAL, ModelSpec
from fraudscope.plans import experiments, tables
from fraudscope.plans.preparation import CUTOFF_YEAR
from fraudscope.plans.reporting import log_report
from fraudscope.plans.reports import RATE_COLUMNS
from fraudscope.session import work_dir
from fraudscope.sources import write_table


def _later(rows: DataFrame) -> DataFrame:
    """Raw transactions of the years that no model was fitted on."""
    return rows.where(F.year(parse_timestamp("date")) >= CUTOFF_YEAR)


def threshold_sweep(spark: SparkSession, data_dir: str, spec: ModelSpec = LOGISTIC_TEMPORAL) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the rows from 2018 on at every possible threshold."""
    folder = experiments.saved_temporal_model(spark, data_dir, spec)
    return threshold_table(experiments.score_with_saved(_later(tables.enriched(spark, data_dir)), folder, spec))


def segment_metrics(spark: SparkSession, data_dir: str, spec: ModelSpec = BOOSTED_TEMPORAL) -> DataFrame:
    """Detection quality from 2018 on for each channel, category, card kind and gender."""
    folder = experiments.saved_temporal_model(spark, data_dir, spec)
    rows = _later(tables.enriched(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    scored = experiments.score_with_saved(rows, folder, spec)
    segments = segment_table(scored.join(rows.select("id", *RATE_COLUMNS), "id"), list(RATE_COLUMNS))
    path = write_table(segments, work_dir(spark, "segments", fresh=True))
    rows.unpersist()
    return spark.read.parquet(path)


def daily_alert_queue(spark: SparkSession, data_dir: str, capacity: int = 10, spec: ModelSpec = BOOSTED_TEMPORAL) -> DataFrame:
    """The most suspicious transactions of each day from 2018 on, as many as analysts can review.

    Transactions without a label are scored and ranked like all others. How much of the known
    fraud the alerts catch, in number and money, is logged.
    """
    folder = experiments.saved_temporal_model(spark, data_dir, spec)
    raw = _later(tables.transactions(spark, data_dir))
    known = distinct_transactions(raw, ["id"]).join(tables.labels(spark, data_dir), "id", "left")
    wide = enrich(raw, known, tables.users(spark, data_dir), tables.cards(spark, data_dir), tables.mcc_lookup(spark, data_dir))
    scored = experiments.score_with_saved(wide, folder, spec)
    details = clean_transactions(raw).select("id", F.to_date("ts").alias("day"), "client_id", "card_id", "merchant_id", "amount")
    ranked = scored.select("id", "score", F.col("label").alias("is_fraud")).join(details, "id").persist(StorageLevel.MEMORY_AND_DISK)
    columns = ["day", "position", "id", "client_id", "card_id", "merchant_id", "amount", "score", "is_fraud"]
    path = write_table(daily_top(ranked, capacity).select(columns), work_dir(spark, "alerts", fresh=True))
    alerts = spark.read.parquet(path)
    caught = lambda rows: rows.where("is_fraud = 1").agg(F.count("*").alias("frauds"), F.sum("amount").alias("money"))
    shares = caught(alerts).crossJoin(caught(ranked).toDF("all_frauds", "all_money"))  # one row each
    log_report("fraud caught by the alerts", shares.select(F.try_divide("frauds", "all_frauds").alias("frauds"), F.try_divide("money", "all_money").alias("money")))
    ranked.unpersist()
    return alerts
