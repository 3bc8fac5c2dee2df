"""Fitted feature preparation: category codes, median imputation and standardization.

Fitting and applying are separate, so a preparation fitted on one set of rows can be
saved and applied to later data. Fitted state is small (one row per category value,
per imputed column or per feature) and is stored as Parquet next to a model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions import (
    fill_unknown,
    month_year_to_year,
    parse_money,
    parse_timestamp,
    refund_flag,
    weekday_monday0,
    zip_or_zero,
)
from fraudscope.operators.ordering import exact_quantiles, ordered_positions

# Categorical columns of the current preset, coded 0..k-1 in binary order.
TEMPORAL_CATEGORICAL = (
    "use_chip",
    "merchant_state",
    "user_gender",
    "card_card_brand",
    "card_card_type",
    "card_has_chip",
    "card_card_on_dark_web",
)

# Columns whose missing values get the median of the fitted rows.
MEDIAN_COLUMNS = (
    "user_per_capita_income",
    "user_yearly_income",
    "user_total_debt",
    "card_credit_limit",
    "card_expires_year",
    "card_acct_open_year",
)

# The 27 model features of the current preset, in order.
TEMPORAL_FEATURES = (
    "amount",
    "use_chip",
    "merchant_state",
    "zip",
    "mcc",
    "user_current_age",
    "user_retirement_age",
    "user_gender",
    "user_latitude",
    "user_longitude",
    "user_per_capita_income",
    "user_yearly_income",
    "user_total_debt",
    "user_credit_score",
    "user_num_credit_cards",
    "card_card_brand",
    "card_card_type",
    "card_has_chip",
    "card_num_cards_issued",
    "card_credit_limit",
    "card_year_pin_last_changed",
    "card_card_on_dark_web",
    "tx_year",
    "tx_month",
    "tx_day",
    "card_expires_year",
    "card_acct_open_year",
)

# Categorical columns of the archive preset.
ARCHIVE_CATEGORICAL = ("use_chip", "merchant_city", "merchant_state", "errors")

# The 13 model features of the archive preset, in order.
ARCHIVE_FEATURES = (
    "amount",
    "use_chip",
    "merchant_city",
    "merchant_state",
    "zip",
    "mcc",
    "errors",
    "year",
    "month",
    "day",
    "hour",
    "dayofweek",
    "is_refund",
)


def fit_codebook(df: DataFrame, cols: list[str] | tuple[str, ...], num_buckets: int | None = None) -> DataFrame:
    """(column, value, code): each distinct value, missing as 'Unknown', coded by binary order.

    Codes run 0..k-1 per column. The distinct values are numbered with the distributed
    global order, so even a large vocabulary (city names) never sits in one task. Rows that
    agree in all columns are taken once before their values are listed.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), fill_unknown(c).alias("value")) for c in cols])
    distinct = df.select(*cols).distinct().select(F.explode(pairs).alias("_kv")).select("_kv.column", "_kv.value").distinct()
    placed = ordered_positions(distinct, [F.col("column").asc(), F.col("value").asc()], num_buckets=num_buckets)
    base = placed.groupBy("column").agg(F.min("position").alias("_base"))
    return placed.join(F.broadcast(base), "column").select(
        "column", "value", (F.col("position") - F.col("_base")).cast("int").alias("code")
    )


def apply_codebook(df: DataFrame, codebook: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Replace each listed column by its code; a value unseen when fitting gets code k.

    The codebook is joined per column: by broadcast when its size is proven small, else
    by a shuffle join.
    """
    sizes = {r["column"]: r["k"] for r in codebook.groupBy("column").agg(F.count(F.lit(1)).alias("k")).collect()}
    out = df
    for c in cols:
        codes = codebook.where(F.col("column") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}")
        )
        side = codes
        out = out.withColumn(f"_v_{c}", fill_unknown(c)).join(side, f"_v_{c}", "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_code_{c}"), F.lit(int(sizes.get(c, 0)))).cast("int")).drop(
            f"_v_{c}", f"_code_{c}"
        )
    return out


def fit_medians(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """(column, median): exact median of each column's non-null values (mean of the middle two).

    The columns describe card holders and cards, so rows that agree in all of them are counted
    before their values are listed.
    """
    alike = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_alike"))
    found = exact_quantiles(alike, list(cols), [0.5], count="_alike").select("column", F.col("value").alias("median"))
    listed = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _pos int")
    return F.broadcast(listed).join(found, "column", "left").orderBy("_pos").select("column", "median")


def apply_medians(df: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill nulls with the fitted medians; the filled columns become doubles."""
    values = {r["column"]: r["median"] for r in medians.collect()}
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(v).cast("double")) for c, v in values.items()}
    )


def temporal_base(enriched: DataFrame) -> DataFrame:
    """Parsed columns of the current preset before coding and imputation."""
    return enriched.select(
        "id",
        parse_timestamp("date").alias("ts"),
        parse_money("amount").alias("amount"),
        "use_chip",
        "merchant_state",
        zip_or_zero("zip").alias("zip"),
        "mcc",
        "user_current_age",
        "user_retirement_age",
        "user_gender",
        "user_latitude",
        "user_longitude",
        parse_money("user_per_capita_income").alias("user_per_capita_income"),
        parse_money("user_yearly_income").alias("user_yearly_income"),
        parse_money("user_total_debt").alias("user_total_debt"),
        "user_credit_score",
        "user_num_credit_cards",
        "card_card_brand",
        "card_card_type",
        "card_has_chip",
        "card_num_cards_issued",
        parse_money("card_credit_limit").alias("card_credit_limit"),
        "card_year_pin_last_changed",
        "card_card_on_dark_web",
        month_year_to_year("card_expires").alias("card_expires_year"),
        month_year_to_year("card_acct_open_date").alias("card_acct_open_year"),
        "is_fraud",
    )


@dataclass
class Preparation:
    """Fitted state of a feature preset: category codes and (optionally) medians."""

    codebook: DataFrame
    medians: DataFrame | None = None

    def save(self, path: str) -> None:
        self.codebook.write.mode("errorifexists").parquet(f"{path}/codebook")
        if self.medians is not None:
            self.medians.write.mode("errorifexists").parquet(f"{path}/medians")

    @staticmethod
    def load(spark: SparkSession, path: str, with_medians: bool = True) -> "Preparation":
        codebook = spark.read.parquet(f"{path}/codebook")
        medians = spark.read.parquet(f"{path}/medians") if with_medians else None
        return Preparation(codebook, medians)


def fit_temporal(base: DataFrame) -> Preparation:
    """Fit codes and medians of the current preset on rows of ``temporal_base``."""
    return Preparation(fit_codebook(base, TEMPORAL_CATEGORICAL), fit_medians(base, MEDIAN_COLUMNS))


def apply_temporal(enriched: DataFrame, prep: Preparation) -> DataFrame:
    """The 27 features with id, ts and is_fraud, using fitted codes and medians."""
    return encode_temporal(temporal_base(enriched), prep)


def encode_temporal(base: DataFrame, prep: Preparation) -> DataFrame:
    """The same from rows of ``temporal_base``."""
    coded = apply_codebook(base, prep.codebook, TEMPORAL_CATEGORICAL)
    filled = apply_medians(coded, prep.medians)
    dated = filled.withColumns(
        {
            "tx_year": F.year("ts").cast("int"),
            "tx_month": F.month("ts").cast("int"),
            "tx_day": F.dayofmonth("ts").cast("int"),
        }
    )
    return dated.select("id", "ts", *TEMPORAL_FEATURES, F.col("is_fraud").cast("int").alias("is_fraud"))


def archive_base(labelled: DataFrame) -> DataFrame:
    """Parsed columns of the archive preset before coding."""
    ts = parse_timestamp("date")
    amount = parse_money("amount")
    return labelled.select(
        "id",
        amount.alias("amount"),
        "use_chip",
        "merchant_city",
        "merchant_state",
        zip_or_zero("zip").alias("zip"),
        "mcc",
        "errors",
        F.year(ts).cast("int").alias("year"),
        F.month(ts).cast("int").alias("month"),
        F.dayofmonth(ts).cast("int").alias("day"),
        F.hour(ts).cast("int").alias("hour"),
        weekday_monday0(ts).alias("dayofweek"),
        refund_flag(amount).alias("is_refund"),
        F.col("is_fraud").cast("int").alias("is_fraud"),
    )


def fit_archive(base: DataFrame) -> Preparation:
    """Fit the archive preset's category codes on rows of ``archive_base``."""
    return Preparation(fit_codebook(base, ARCHIVE_CATEGORICAL))


def apply_archive(base: DataFrame, prep: Preparation) -> DataFrame:
    """The 13 archive features with id and is_fraud from rows of ``archive_base``."""
    coded = apply_codebook(base, prep.codebook, ARCHIVE_CATEGORICAL)
    return coded.select("id", *ARCHIVE_FEATURES, "is_fraud")


def standardization_stats(train: DataFrame, features: list[str] | tuple[str, ...]) -> DataFrame:
    """(feature, position, mean, std, constant): train mean and population std per feature.

    ``constant`` is decided by min = max, never by a computed deviation of zero.
    """
    pairs = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"), F.col(f).cast("double").alias("x"))
          for i, f in enumerate(features)]
    )
    stacked = train.select(F.explode(pairs).alias("_kv")).select("_kv.*")
    return (
        stacked.groupBy("feature", "position")
        .agg(
            F.avg("x").alias("mean"),
            F.stddev_pop("x").alias("std"),
            (F.min("x") == F.max("x")).alias("constant"),
        )
        .select("feature", F.col("position").cast("int").alias("position"), "mean", "std", "constant")
        .orderBy("position")
    )


def standardize(df: DataFrame, stats: DataFrame, features: list[str] | tuple[str, ...]) -> DataFrame:
    """(x - mean) / std per feature, 0 for a constant feature; stats are scalars per feature."""
    rows = {r["feature"]: r for r in stats.collect()}
    exprs = {}
    for f in features:
        r = rows[f]
        if r["mean"] is None or r["constant"] or not r["std"]:
            exprs[f] = F.lit(0.0)
        else:
            exprs[f] = (F.col(f).cast("double") - F.lit(r["mean"])) / F.lit(r["std"])
    return df.withColumns(exprs)
