"""Typed, cleaned versions of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.functions import (
    month_year_to_year,
    parse_money,
    parse_timestamp,
    refund_flag,
    zip_code,
)

# Transaction columns in their raw order.
TRANSACTION_COLUMNS = (
    "id",
    "date",
    "client_id",
    "card_id",
    "amount",
    "use_chip",
    "merchant_id",
    "merchant_city",
    "merchant_state",
    "zip",
    "mcc",
    "errors",
)

# Money columns of the user table.
USER_MONEY_COLUMNS = ("per_capita_income", "yearly_income", "total_debt")


def distinct_transactions(tx: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per transaction id.

    Rows that share an id are identical copies, so removing repeated whole rows leaves
    one row per id, and a subset of columns that includes ``id`` may be de-duplicated the
    same way (the scan then reads only those columns). ``distinct`` is a hash aggregate
    that first drops copies inside each input partition and only then shuffles, so even
    an id repeated across a third of all rows sends at most one row per input partition
    to its reducer. Shuffling on ``id`` before removing copies would instead move every
    copy of a hot id into a single task.
    """
    rows = tx.select(*columns) if columns else tx
    return rows.distinct()


def clean_transactions(tx: DataFrame, lenient: bool = False) -> DataFrame:
    """Distinct transactions with a timestamp, signed amount, refund flag and integer ZIP.

    No row is dropped: a bad date gives a null ``ts`` and a null amount stays null.
    """
    amount = parse_money("amount", lenient)
    return distinct_transactions(tx).select(*_clean_columns(amount))


def _clean_columns(amount):
    return (
        "id",
        parse_timestamp("date").alias("ts"),
        "client_id",
        "card_id",
        amount.alias("amount"),
        refund_flag(amount).alias("is_refund"),
        "use_chip",
        "merchant_id",
        "merchant_city",
        "merchant_state",
        zip_code("zip").alias("zip"),
        "mcc",
        "errors",
    )


def clean_transaction_times(tx: DataFrame, lenient: bool = False) -> DataFrame:
    """(id, ts, amount, use_chip) of distinct transactions: what label-level reports need."""
    return distinct_transactions(tx, ["id", "date", "amount", "use_chip"]).select(*timed_columns(lenient))


def timed_columns(lenient: bool = False) -> tuple:
    return "id", parse_timestamp("date").alias("ts"), parse_money("amount", lenient).alias("amount"), "use_chip"


def parse_faults(tx: DataFrame) -> DataFrame:
    """Counts of null or unparseable dates and amounts over distinct transactions."""
    distinct = distinct_transactions(tx)
    return distinct.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("date").isNull()).alias("null_date"),
        F.count_if(F.col("date").isNotNull() & parse_timestamp("date").isNull()).alias("bad_date"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("amount").isNotNull() & parse_money("amount", lenient=True).isNull()).alias("bad_amount"),
    )


def clean_users(users: DataFrame, lenient: bool = False) -> DataFrame:
    """Users with the three money columns as doubles; everything else unchanged."""
    return users.withColumns({c: parse_money(c, lenient) for c in USER_MONEY_COLUMNS})


def clean_cards(cards: DataFrame, lenient: bool = False) -> DataFrame:
    """Cards with a numeric credit limit and the years of expiry and account opening."""
    return cards.select(
        "id",
        "client_id",
        "card_brand",
        "card_type",
        "card_number",
        month_year_to_year("expires").alias("expires_year"),
        "cvv",
        "has_chip",
        "num_cards_issued",
        parse_money("credit_limit", lenient).alias("credit_limit"),
        month_year_to_year("acct_open_date").alias("acct_open_year"),
        "year_pin_last_changed",
        "card_on_dark_web",
    )
