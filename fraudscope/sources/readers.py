"""Readers for the five raw inputs.

Each reader takes a path and a format and applies an explicit schema. Parquet is the
default; CSV follows the usual export conventions (header row, doubled quotes inside
quoted fields, ``NA``/``None``/empty as missing); the two JSON lookups can also be read
from their original single-object files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudscope.functions import decode_label
from fraudscope.sources import schemas

# Field texts that CSV exports use for a missing value.
DEFAULT_NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "None", "null", "NULL")


def _null_tokens_to_null(df: DataFrame, tokens: tuple[str, ...]) -> DataFrame:
    string_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not string_cols or not tokens:
        return df
    token_list = F.array(*[F.lit(t) for t in tokens])
    return df.withColumns(
        {c: F.when(F.array_contains(token_list, F.col(c)), F.lit(None)).otherwise(F.col(c)) for c in string_cols}
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Read one input with an explicit schema.

    Parquet columns are matched by name, so extra columns in the file are ignored and
    the projection reaches the scan. CSV columns are matched by name against the header.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", False)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .csv(path)
        )
        return _null_tokens_to_null(df, null_tokens)
    raise ValueError(f"unsupported format {fmt!r}")


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The card transaction fact table, raw: money and dates stay text."""
    return read_table(spark, path, schemas.TRANSACTIONS, fmt)


def read_users(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The card holders, raw."""
    return read_table(spark, path, schemas.USERS, fmt)


def read_cards(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The cards, raw."""
    return read_table(spark, path, schemas.CARDS, fmt)


def read_mcc_lookup(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Merchant category lookup as raw text: (mcc text, description).

    ``fmt='json'`` reads one flat JSON object ``{"5411": "Grocery Stores", ...}``; the file
    is a small fixed lookup, so it is read whole.
    """
    if fmt == "json":
        text = spark.read.text(path, wholetext=True)
        return text.select(
            F.explode(F.from_json("value", "map<string,string>")).alias("mcc", "description")
        )
    return read_table(spark, path, schemas.MCC_CODES, fmt)


def read_mcc_codes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Merchant categories as (mcc int, mcc_description).

    The code text is read as a base-10 integer; a code that is not a number is dropped.
    The description is kept unchanged, commas and quotes included.
    """
    raw = read_mcc_lookup(spark, path, fmt)
    return raw.select(
        F.col("mcc").try_cast("int").alias("mcc"), F.col("description").alias("mcc_description")
    ).where(F.col("mcc").isNotNull())


def read_label_answers(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw fraud labels as (id, answer).

    ``fmt='json'`` reads the single-object form ``{"target": {"123": "Yes", ...}}``. That
    object can hold millions of entries, so it is not parsed as one JSON row: the text is
    split on commas (the values are 'Yes'/'No' and hold none) and each piece is matched
    with a pattern, which lets Spark spread the file over many tasks.
    """
    if fmt == "json":
        pieces = spark.read.option("lineSep", ",").text(path)
        pattern = r'"\s*(-?\d+)\s*"\s*:\s*"([^"]*)"'
        return pieces.where(F.col("value").rlike(pattern)).select(
            F.regexp_extract("value", pattern, 1).cast("long").alias("id"),
            F.regexp_extract("value", pattern, 2).alias("answer"),
        )
    return read_table(spark, path, schemas.FRAUD_LABELS, fmt)


def read_fraud_labels(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Fraud labels decoded to (id, is_fraud): one row per input row."""
    raw = read_label_answers(spark, path, fmt)
    return raw.select("id", decode_label("answer").alias("is_fraud"))
