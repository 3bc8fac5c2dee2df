"""Feature preparation, split and fold jobs.

The prepared tables are written under the working folder and read back, which cuts the
lineage (joins, fitted codes, medians) before the splits and models use them.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import features as feat
from fraudscope.operators import profiling, splits
from fraudscope.plans import tables
from fraudscope.plans.reporting import log_line, log_report
from fraudscope.plans.sql_fragments import (
    ENRICHED_CTE,
    LABELLED_CTE,
    TS_SQL,
    money_sql,
    year_sql,
)
from fraudscope.session import work_dir
from fraudscope.sources import write_table
from fraudscope.sources.releases import release

CUTOFF_YEAR = 2018
FOLDS = 5
SEED = 42


# --- fitting and writing the presets -----------------------------------------------


def temporal_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, feat.Preparation, str]:
    """Prepared rows of the current preset, written and read back, with the fitted state."""
    folder = work_dir(spark, "temporal", fresh=True)
    base = spark.read.parquet(write_table(feat.temporal_base(tables.enriched(spark, data_dir)), f"{folder}/parsed"))
    prep = feat.fit_temporal(base)
    prep.save(f"{folder}/preparation")
    prep = feat.Preparation.load(spark, f"{folder}/preparation")
    prepared = feat.encode_temporal(base, prep)
    path = f"{folder}/features"
    write_table(prepared, path)
    release(spark, "temporal_features", data_dir, path)
    return spark.read.parquet(path), prep, folder


def archive_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, feat.Preparation, str]:
    """Prepared rows of the archive preset, written and read back, with the fitted state."""
    folder = work_dir(spark, "archive", fresh=True)
    base = spark.read.parquet(write_table(feat.archive_base(tables.labelled(spark, data_dir)), f"{folder}/parsed"))
    prep = feat.fit_archive(base)
    prep.save(f"{folder}/preparation")
    prep = feat.Preparation.load(spark, f"{folder}/preparation", with_medians=False)
    prepared = feat.apply_archive(base, prep)
    path = f"{folder}/features"
    write_table(prepared, path)
    return spark.read.parquet(path), prep, folder


def prepare_temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 model features of the current preset with id, ts and is_fraud.

    The written table becomes the current release of ``temporal_features``.
    """
    prepared, _, _ = temporal_features(spark, data_dir)
    log_line("features in order: %s", ", ".join(feat.TEMPORAL_FEATURES))
    log_report("missing counts of the prepared table", profiling.missing_counts(prepared))
    return prepared


def prepare_archive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's 13 features with id and is_fraud, also written as text with a header."""
    prepared, _, folder = archive_features(spark, data_dir)
    write_table(prepared, f"{folder}/features_csv", fmt="csv")
    release(spark, "archive_features", data_dir, f"{folder}/features_csv")
    log_report("refunds", profiling.refund_summary(prepared.withColumn("amount", F.col("amount"))))
    log_report("missing counts of the archive table", profiling.missing_counts(prepared, only_missing=False))
    return prepared


def category_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted code table of the current preset, saved for scoring later data."""
    base = feat.temporal_base(tables.enriched(spark, data_dir))
    codebook = feat.fit_codebook(base, feat.TEMPORAL_CATEGORICAL)
    path = work_dir(spark, "codebook", fresh=True)
    codebook.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians of the imputed money columns and card years over the enriched rows."""
    base = feat.temporal_base(tables.enriched(spark, data_dir))
    return feat.fit_medians(base, feat.MEDIAN_COLUMNS)


def feature_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per column of the prepared table, non-zero counts only."""
    prepared, _, _ = temporal_features(spark, data_dir)
    return profiling.missing_counts(prepared, only_missing=True)


def assemble(prepared: DataFrame, features: tuple[str, ...], skip_invalid: bool = False) -> DataFrame:
    """Pack the features into one vector column; a null feature fails unless skipped."""
    assembler = VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid="skip" if skip_invalid else "error"
    )
    return assembler.transform(prepared)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 27-value feature array per row next to id, ts and is_fraud (rows with nulls skipped)."""
    prepared, _, _ = temporal_features(spark, data_dir)
    packed = assemble(prepared, feat.TEMPORAL_FEATURES, skip_invalid=True)
    return packed.select("id", "ts", vector_to_array("features").alias("features"), "is_fraud")


# --- splits ------------------------------------------------------------------------


def split_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows with their time split (null ts rows dropped)."""
    prepared, _, _ = temporal_features(spark, data_dir)
    return splits.time_split(prepared, CUTOFF_YEAR)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (before 2018) and test (2018 on) membership of each prepared row."""
    return split_temporal(spark, data_dir).select("id", "ts", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, fraud count and date range of the train and test parts."""
    return splits.split_summary(split_temporal(spark, data_dir))


def chronological_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of each prepared row in time order."""
    prepared, _, _ = temporal_features(spark, data_dir)
    return splits.chronological_rank(prepared.select("id", "ts")).select("id", "ts", "rank")


def train_blocks(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Train rows of the time split with their expanding-fold block."""
    train = split_temporal(spark, data_dir).where(F.col("split") == "train").drop("split")
    return splits.expanding_folds(train, k)


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block 0..5 of each train row for five expanding-window folds."""
    return train_blocks(spark, data_dir).select("id", "ts", "block")


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, fraud count and date range of each fold's train and validation parts."""
    return splits.fold_summary(train_blocks(spark, data_dir), FOLDS)


def standardization_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train mean and population deviation of each of the 27 features."""
    train = split_temporal(spark, data_dir).where(F.col("split") == "train")
    return feat.standardization_stats(train, feat.TEMPORAL_FEATURES)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight N / (2 n) per class over the train rows."""
    train = split_temporal(spark, data_dir).where(F.col("split") == "train")
    return class_weights(train)


def class_weights(train: DataFrame, label: str = "is_fraud") -> DataFrame:
    """(label, n, weight) with weight = N / (2 n) for each class present."""
    counts = train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = train.agg(F.count(F.lit(1)).alias("N"))
    total_n = total.first()["N"]
    return counts.select("label", "n", (F.lit(float(total_n)) / (2.0 * F.col("n"))).alias("weight"))


def positive_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_legit / n_fraud over the train rows (null without fraud)."""
    train = split_temporal(spark, data_dir).where(F.col("split") == "train")
    return positive_weight(train)


def positive_weight(train: DataFrame, label: str = "is_fraud") -> DataFrame:
    agg = train.agg(F.count_if(F.col(label) == 0).alias("n_legit"), F.count_if(F.col(label) == 1).alias("n_fraud"))
    return agg.select("n_legit", "n_fraud", F.try_divide(F.col("n_legit").cast("double"), F.col("n_fraud")).alias("weight"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the archive rows keeping the fraud share."""
    prepared, _, _ = archive_features(spark, data_dir)
    return splits.stratified_split(prepared, "is_fraud", 0.2, SEED).select("id", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded five-fold assignment of the archive train rows."""
    prepared, _, _ = archive_features(spark, data_dir)
    train = splits.stratified_split(prepared, "is_fraud", 0.2, SEED).where(F.col("split") == "train")
    return splits.stratified_folds(train, "is_fraud", FOLDS, SEED).select("id", "fold")


# --- reference SQL -----------------------------------------------------------------

TEMPORAL_BASE_SQL = f"""{ENRICHED_CTE},
base AS (
    SELECT id, {TS_SQL} AS ts, {money_sql('amount')} AS amount, use_chip, merchant_state,
           coalesce(CAST(zip AS INTEGER), 0) AS zip, mcc, user_current_age, user_retirement_age, user_gender,
           user_latitude, user_longitude, {money_sql('user_per_capita_income')} AS user_per_capita_income,
           {money_sql('user_yearly_income')} AS user_yearly_income, {money_sql('user_total_debt')} AS user_total_debt,
           user_credit_score, user_num_credit_cards, card_card_brand, card_card_type, card_has_chip,
           card_num_cards_issued, {money_sql('card_credit_limit')} AS card_credit_limit, card_year_pin_last_changed,
           card_card_on_dark_web, CAST({year_sql('card_expires')} AS DOUBLE) AS card_expires_year,
           CAST({year_sql('card_acct_open_date')} AS DOUBLE) AS card_acct_open_year, is_fraud
    FROM enriched
)"""

IMPUTATION_MEDIANS_SQL = f"""
WITH {TEMPORAL_BASE_SQL}
SELECT * FROM (VALUES
    ('user_per_capita_income', (SELECT median(user_per_capita_income) FROM base)),
    ('user_yearly_income', (SELECT median(user_yearly_income) FROM base)),
    ('user_total_debt', (SELECT median(user_total_debt) FROM base)),
    ('card_credit_limit', (SELECT median(card_credit_limit) FROM base)),
    ('card_expires_year', (SELECT median(card_expires_year) FROM base)),
    ('card_acct_open_year', (SELECT median(card_acct_open_year) FROM base))
) v("column", median)
"""

CATEGORY_CODEBOOK_SQL = f"""
WITH {TEMPORAL_BASE_SQL},
s AS ("""+ "\n    UNION ".join(
    f"SELECT DISTINCT '{c}' AS \"column\", coalesce({c}, 'Unknown') AS value FROM base" for c in feat.TEMPORAL_CATEGORICAL
) + """)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code FROM s
"""

_MEDIAN_FILL = ", ".join(
    f"coalesce({c}, (SELECT median({c}) FROM base)) AS {c}" for c in feat.MEDIAN_COLUMNS
)
PREPARE_TEMPORAL_FEATURES_SQL = f"""
WITH {TEMPORAL_BASE_SQL},
s AS ("""+ "\n    UNION ".join(
    f"SELECT DISTINCT '{c}' AS \"column\", coalesce({c}, 'Unknown') AS value FROM base" for c in feat.TEMPORAL_CATEGORICAL
) + f"""),
codes AS (SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code FROM s),
filled AS (SELECT base.* REPLACE ({_MEDIAN_FILL}) FROM base)
SELECT id, ts, amount,
       (SELECT code FROM codes WHERE "column" = 'use_chip' AND value = coalesce(f.use_chip, 'Unknown')) AS use_chip,
       (SELECT code FROM codes WHERE "column" = 'merchant_state' AND value = coalesce(f.merchant_state, 'Unknown')) AS merchant_state,
       zip, mcc, user_current_age, user_retirement_age,
       (SELECT code FROM codes WHERE "column" = 'user_gender' AND value = coalesce(f.user_gender, 'Unknown')) AS user_gender,
       user_latitude, user_longitude, user_per_capita_income, user_yearly_income, user_total_debt,
       user_credit_score, user_num_credit_cards,
       (SELECT code FROM codes WHERE "column" = 'card_card_brand' AND value = coalesce(f.card_card_brand, 'Unknown')) AS card_card_brand,
       (SELECT code FROM codes WHERE "column" = 'card_card_type' AND value = coalesce(f.card_card_type, 'Unknown')) AS card_card_type,
       (SELECT code FROM codes WHERE "column" = 'card_has_chip' AND value = coalesce(f.card_has_chip, 'Unknown')) AS card_has_chip,
       card_num_cards_issued, card_credit_limit, card_year_pin_last_changed,
       (SELECT code FROM codes WHERE "column" = 'card_card_on_dark_web' AND value = coalesce(f.card_card_on_dark_web, 'Unknown')) AS card_card_on_dark_web,
       CAST(year(ts) AS INTEGER) AS tx_year, CAST(month(ts) AS INTEGER) AS tx_month, CAST(day(ts) AS INTEGER) AS tx_day,
       card_expires_year, card_acct_open_year, is_fraud
FROM filled f
"""

def _with_prepared(body: str) -> str:
    """A query over the prepared temporal rows, named ``prepared``."""
    inner = PREPARE_TEMPORAL_FEATURES_SQL.strip()
    assert inner.startswith("WITH ")
    ctes, final = inner[5:].rsplit("\nSELECT id, ts, amount,", 1)
    return f"WITH {ctes},\nprepared AS (SELECT id, ts, amount,{final})\n{body}"


TIME_SPLIT_SQL = _with_prepared(
    f"SELECT id, ts, CASE WHEN year(ts) < {CUTOFF_YEAR} THEN 'train' ELSE 'test' END AS split "
    "FROM prepared WHERE ts IS NOT NULL"
)

SPLIT_SUMMARY_SQL = _with_prepared(
    f"""SELECT CASE WHEN year(ts) < {CUTOFF_YEAR} THEN 'train' ELSE 'test' END AS split, count(*) AS n,
       CAST(sum(is_fraud) AS BIGINT) AS n_fraud, 100.0 * sum(is_fraud) / count(*) AS fraud_pct,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM prepared WHERE ts IS NOT NULL GROUP BY 1"""
)

CHRONOLOGICAL_RANK_SQL = _with_prepared(
    "SELECT id, ts, row_number() OVER (ORDER BY ts ASC NULLS LAST, id) - 1 AS rank FROM prepared"
)

_BLOCKS = f"""train AS (SELECT * FROM prepared WHERE ts IS NOT NULL AND year(ts) < {CUTOFF_YEAR}),
ranked AS (SELECT *, row_number() OVER (ORDER BY ts, id) - 1 AS i, count(*) OVER () AS n FROM train),
blocks AS (
    SELECT *, CAST(greatest(0, {FOLDS} - floor((n - 1 - i) / floor(n / {FOLDS + 1}))) AS INTEGER) AS block FROM ranked
)"""

EXPANDING_FOLDS_SQL = _with_prepared(f", {_BLOCKS}\nSELECT id, ts, block FROM blocks").replace(
    "\n, train AS", ",\ntrain AS"
)

FOLD_SUMMARY_SQL = _with_prepared(
    f""", {_BLOCKS},
folds AS (SELECT range AS fold FROM range(1, {FOLDS + 1})),
parts AS (
    SELECT f.fold, 'train' AS role, b.* FROM folds f JOIN blocks b ON b.block < f.fold
    UNION ALL SELECT f.fold, 'validation' AS role, b.* FROM folds f JOIN blocks b ON b.block = f.fold
)
SELECT CAST(fold AS INTEGER) AS fold, role, count(*) AS n, CAST(sum(is_fraud) AS BIGINT) AS n_fraud,
       100.0 * sum(is_fraud) / count(*) AS fraud_pct, min(ts) AS first_ts, max(ts) AS last_ts
FROM parts GROUP BY 1, 2"""
).replace("\n, train AS", ",\ntrain AS")

STANDARDIZATION_STATS_SQL = _with_prepared(
    f", train AS (SELECT * FROM prepared WHERE ts IS NOT NULL AND year(ts) < {CUTOFF_YEAR})\n"
    + "\nUNION ALL ".join(
        f"SELECT '{f}' AS feature, {i + 1} AS position, avg(CAST({f} AS DOUBLE)) AS mean, "
        f"stddev_pop(CAST({f} AS DOUBLE)) AS std, min({f}) = max({f}) AS constant FROM train"
        for i, f in enumerate(feat.TEMPORAL_FEATURES)
    )
).replace("\n, train AS", ",\ntrain AS")

BALANCED_CLASS_WEIGHTS_SQL = _with_prepared(
    f""", train AS (SELECT * FROM prepared WHERE ts IS NOT NULL AND year(ts) < {CUTOFF_YEAR})
SELECT is_fraud AS label, count(*) AS n, (SELECT count(*) FROM train) / (2.0 * count(*)) AS weight
FROM train GROUP BY 1"""
).replace("\n, train AS", ",\ntrain AS")

POSITIVE_CLASS_WEIGHT_SQL = _with_prepared(
    f""", train AS (SELECT * FROM prepared WHERE ts IS NOT NULL AND year(ts) < {CUTOFF_YEAR})
SELECT count(*) FILTER (WHERE is_fraud = 0) AS n_legit, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       CASE WHEN count(*) FILTER (WHERE is_fraud = 1) > 0
            THEN count(*) FILTER (WHERE is_fraud = 0) / CAST(count(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) END AS weight
FROM train"""
).replace("\n, train AS", ",\ntrain AS")

FEATURE_MISSING_COUNTS_SQL = _with_prepared(
    "SELECT * FROM (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS n_missing FROM prepared"
        for c in ("id", "ts", *feat.TEMPORAL_FEATURES, "is_fraud")
    )
    + "\n) WHERE n_missing > 0"
)

_ARCHIVE_CODES = "\n    UNION ".join(
    f"SELECT DISTINCT '{c}' AS \"column\", coalesce({c}, 'Unknown') AS value FROM labelled" for c in feat.ARCHIVE_CATEGORICAL
)

PREPARE_ARCHIVE_FEATURES_SQL = f"""
WITH {LABELLED_CTE},
s AS ({_ARCHIVE_CODES}),
codes AS (SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code FROM s),
t AS (SELECT *, {TS_SQL} AS ts, {money_sql('amount')} AS amount_num FROM labelled)
SELECT id, amount_num AS amount,
       (SELECT code FROM codes WHERE "column" = 'use_chip' AND value = coalesce(t.use_chip, 'Unknown')) AS use_chip,
       (SELECT code FROM codes WHERE "column" = 'merchant_city' AND value = coalesce(t.merchant_city, 'Unknown')) AS merchant_city,
       (SELECT code FROM codes WHERE "column" = 'merchant_state' AND value = coalesce(t.merchant_state, 'Unknown')) AS merchant_state,
       coalesce(CAST(zip AS INTEGER), 0) AS zip, mcc,
       (SELECT code FROM codes WHERE "column" = 'errors' AND value = coalesce(t.errors, 'Unknown')) AS errors,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek,
       CASE WHEN amount_num < 0 THEN 1 ELSE 0 END AS is_refund, is_fraud
FROM t
"""
