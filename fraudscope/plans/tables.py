"""Loading the five inputs from one folder.

A folder holds ``card_transactions``, ``fraud_labels``, ``users``, ``cards`` and
``mcc_codes`` as ``<name>.parquet``. Every job in ``plans`` takes ``(spark, data_dir)``
and builds on these helpers, so it reads whole tables and its work grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope.operators.cleaning import distinct_transactions, timed_columns
from fraudscope.operators.enrich import attach_labels, enrich
from fraudscope.sources import (
    read_cards,
    read_fraud_labels,
    read_label_answers,
    read_mcc_lookup,
    read_transactions,
    read_users,
)

TABLES = ("card_transactions", "fraud_labels", "users", "cards", "mcc_codes")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(data_dir, "card_transactions"))


def label_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_label_answers(spark, table_path(data_dir, "fraud_labels"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fraud_labels(spark, table_path(data_dir, "fraud_labels"))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_users(spark, table_path(data_dir, "users"))


def cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cards(spark, table_path(data_dir, "cards"))


def mcc_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_mcc_lookup(spark, table_path(data_dir, "mcc_codes"))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions with a label: raw columns plus is_fraud."""
    return attach_labels(transactions(spark, data_dir), labels(spark, data_dir))


def labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, is_fraud) of the distinct labelled transactions; only ids are read and shuffled."""
    ids = distinct_transactions(transactions(spark, data_dir), ["id"])
    return ids.join(labels(spark, data_dir), "id", "inner")


def labelled_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled distinct transactions as (id, ts, amount, use_chip, is_fraud), parsed."""
    return attach_labels(transactions(spark, data_dir), labels(spark, data_dir)).select(*timed_columns(), "is_fraud")


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 39-column enriched table over the whole inputs."""
    return enrich(
        transactions(spark, data_dir),
        labels(spark, data_dir),
        users(spark, data_dir),
        cards(spark, data_dir),
        mcc_lookup(spark, data_dir),
    )
