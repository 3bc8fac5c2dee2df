"""Labelling and enrichment joins: the star schema flattened into one wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions import UNKNOWN
from fraudscope.operators.cleaning import TRANSACTION_COLUMNS
from fraudscope.operators.joins import join_dimension

USER_COLUMNS = (
    "current_age",
    "retirement_age",
    "birth_year",
    "birth_month",
    "gender",
    "address",
    "latitude",
    "longitude",
    "per_capita_income",
    "yearly_income",
    "total_debt",
    "credit_score",
    "num_credit_cards",
)

CARD_COLUMNS = (
    "card_brand",
    "card_type",
    "card_number",
    "expires",
    "cvv",
    "has_chip",
    "num_cards_issued",
    "credit_limit",
    "acct_open_date",
    "year_pin_last_changed",
    "card_on_dark_web",
)

FREQUENT = 0.005  # share of all rows from which the copies of one id are counted
MOST_COPIES = 1_000_000  # copies of one id that a task takes

# The 39 enriched columns in order.
ENRICHED_COLUMNS = (
    *TRANSACTION_COLUMNS,
    "mcc_description",
    "is_fraud",
    *[f"user_{c}" for c in USER_COLUMNS],
    "card_client_id",
    *[f"card_{c}" for c in CARD_COLUMNS],
)


def attach_labels(tx: DataFrame, labels: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Inner join of distinct transactions to decoded labels (id, is_fraud) on ``id``.

    Unlabelled transactions and labels without a transaction drop out. Both sides grow
    with the data, so this is a shuffle join on ``id``. Rows that share an id are identical
    copies. The join puts them side by side, in order of ``id``, so all but the first are
    dropped there, without another sort or shuffle. A stream that removes repeated deliveries
    itself passes ``deduplicate=False``.
    """
    rows = thin_out(tx) if deduplicate else tx
    joined = rows.join(labels.select("id", "is_fraud"), "id", "inner")
    if not deduplicate:
        return joined
    copy = F.count("*").over(Window.partitionBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def thin_out(tx: DataFrame) -> DataFrame:
    """The transactions, with one row for each id that has very many copies.

    A shuffle on ``id`` sends all copies of an id to one task. Ids with more copies than a task
    should take are looked for first; only their rows are grouped before that shuffle.
    """
    ids = tx.select("id")
    often = ids.stat.freqItems(["id"], FREQUENT).first()[0]
    counts = ids.where(F.col("id").isin(often)).groupBy("id").count()
    copied = [row["id"] for row in counts.where(F.col("count") > MOST_COPIES).collect()]
    if not copied:
        return tx
    is_copied = F.coalesce(F.col("id").isin(copied), F.lit(False))
    return tx.where(~is_copied).unionByName(tx.where(is_copied).dropDuplicates(["id"]))


def label_transactions(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """The twelve raw transaction columns of labelled transactions, plus is_fraud."""
    return attach_labels(tx, labels).select(*TRANSACTION_COLUMNS, "is_fraud")


def prefix_users(users: DataFrame) -> DataFrame:
    """User columns renamed for the wide table: id becomes client_id, the rest get 'user_'."""
    return users.select(
        F.col("id").alias("client_id"), *[F.col(c).alias(f"user_{c}") for c in USER_COLUMNS]
    )


def prefix_cards(cards: DataFrame) -> DataFrame:
    """Card columns renamed: id becomes card_id, client_id card_client_id, the rest 'card_'."""
    return cards.select(
        F.col("id").alias("card_id"),
        F.col("client_id").alias("card_client_id"),
        *[F.col(c).alias(f"card_{c}") for c in CARD_COLUMNS],
    )


def describe_mcc(tx: DataFrame, mcc_lookup: DataFrame) -> DataFrame:
    """Adds mcc_description: the text whose code text equals the mcc as text, else 'Unknown'.

    ``mcc_lookup`` holds the raw (mcc text, description) pairs with unique codes.
    """
    lookup = mcc_lookup.select(F.col("mcc").alias("_mcc_text"), F.col("description").alias("mcc_description"))
    keyed = tx.withColumn("_mcc_text", F.col("mcc").cast("string"))
    joined = join_dimension(keyed, lookup, "_mcc_text", "left")
    return joined.drop("_mcc_text").withColumn(
        "mcc_description", F.coalesce(F.col("mcc_description"), F.lit(UNKNOWN))
    )


def enrich(
    tx: DataFrame,
    labels: DataFrame,
    users: DataFrame,
    cards: DataFrame,
    mcc_lookup: DataFrame,
    salt_buckets: int = 0,
    deduplicate: bool = True,
) -> DataFrame:
    """One row per labelled distinct transaction with category text, user and card columns.

    Users join on client_id and cards on card_id alone (the card's owner is not checked).
    A missing user or card leaves its columns null; null keys never match. Texts stay raw.
    """
    labelled = attach_labels(tx, labels, deduplicate)
    with_mcc = describe_mcc(labelled, mcc_lookup)
    with_users = join_dimension(
        with_mcc, prefix_users(users), "client_id", "left", salt_buckets, salt_key="id"
    )
    with_cards = join_dimension(
        with_users, prefix_cards(cards), "card_id", "left", salt_buckets, salt_key="id"
    )
    return with_cards.select(*ENRICHED_COLUMNS)
