"""Explicit schemas of the raw inputs.

Every reader applies one of these instead of inferring types, so a malformed file fails
loudly and the scan never needs an extra pass over the data.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRANSACTIONS = _schema(
    ("id", LongType()),
    ("date", StringType()),
    ("client_id", LongType()),
    ("card_id", LongType()),
    ("amount", StringType()),
    ("use_chip", StringType()),
    ("merchant_id", LongType()),
    ("merchant_city", StringType()),
    ("merchant_state", StringType()),
    ("zip", DoubleType()),
    ("mcc", IntegerType()),
    ("errors", StringType()),
)

USERS = _schema(
    ("id", LongType()),
    ("current_age", IntegerType()),
    ("retirement_age", IntegerType()),
    ("birth_year", IntegerType()),
    ("birth_month", IntegerType()),
    ("gender", StringType()),
    ("address", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("per_capita_income", StringType()),
    ("yearly_income", StringType()),
    ("total_debt", StringType()),
    ("credit_score", IntegerType()),
    ("num_credit_cards", IntegerType()),
)

CARDS = _schema(
    ("id", LongType()),
    ("client_id", LongType()),
    ("card_brand", StringType()),
    ("card_type", StringType()),
    ("card_number", LongType()),
    ("expires", StringType()),
    ("cvv", IntegerType()),
    ("has_chip", StringType()),
    ("num_cards_issued", IntegerType()),
    ("credit_limit", StringType()),
    ("acct_open_date", StringType()),
    ("year_pin_last_changed", IntegerType()),
    ("card_on_dark_web", StringType()),
)

FRAUD_LABELS = _schema(("id", LongType()), ("answer", StringType()))

MCC_CODES = _schema(("mcc", StringType()), ("description", StringType()))
