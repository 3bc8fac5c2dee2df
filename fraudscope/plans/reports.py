"""Loading, cleaning, enrichment and exploratory report jobs.

Every job takes ``(spark, data_dir)``, reads the whole input tables from that folder and
returns a DataFrame. The ``*_SQL`` constants state the same result in SQL over views
named after the input tables; the tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions import parse_money, parse_timestamp, valid_month_year
from fraudscope.operators import cleaning, profiling
from fraudscope.operators.enrich import ENRICHED_COLUMNS, label_transactions as _label_transactions
from fraudscope.plans import tables
from fraudscope.plans.reporting import log_report
from fraudscope.plans.sql_fragments import (
    DISTINCT_TX_CTE,
    ENRICHED_CTE,
    IS_FRAUD_SQL,
    LABELLED_CLEAN_CTE,
    LABELLED_CTE,
    ENRICHED_TYPES,
    TS_SQL,
    money_sql,
    stacked_sql,
    values_table,
    year_sql,
)
from fraudscope.session import work_dir
from fraudscope.sources import read_mcc_codes, write_table

# Categorical columns whose fraud rates are reported.
RATE_COLUMNS = ("use_chip", "mcc_description", "user_gender", "card_card_brand", "card_card_type", "card_has_chip")

# Numeric columns whose per-class histograms are reported.
HISTOGRAM_COLUMNS = (
    "amount",
    "user_current_age",
    "user_credit_score",
    "user_yearly_income",
    "user_total_debt",
    "user_num_credit_cards",
)

# Money columns of the enriched table that are still text.
ENRICHED_MONEY_COLUMNS = ("amount", "user_per_capita_income", "user_yearly_income", "user_total_debt", "card_credit_limit")

# Columns of the correlation report, in order (identifiers and birth fields are left out).
CORRELATION_COLUMNS = (
    "zip",
    "is_fraud",
    "user_current_age",
    "user_retirement_age",
    "user_latitude",
    "user_longitude",
    "user_credit_score",
    "user_num_credit_cards",
    "card_num_cards_issued",
    "card_year_pin_last_changed",
    "amount_num",
)

# Sensitive columns whose example values the column profile never shows.
MASKED_EXAMPLES = ("user_address", "card_card_number", "card_cvv")

# Percentiles of the approximate amount report.
AMOUNT_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _time_order() -> list:
    return [F.col("ts").asc_nulls_last(), F.col("id").asc()]


# --- inputs -------------------------------------------------------------------------


def read_fraud_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels decoded to one integer flag per transaction id."""
    return tables.labels(spark, data_dir)


READ_FRAUD_LABELS_SQL = f"SELECT id, {IS_FRAUD_SQL} AS is_fraud FROM fraud_labels"


def read_mcc_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant category lookup as (mcc int, mcc_description)."""
    return read_mcc_codes(spark, tables.table_path(data_dir, "mcc_codes"))


READ_MCC_CODES_SQL = """
SELECT TRY_CAST(mcc AS INTEGER) AS mcc, description AS mcc_description
FROM mcc_codes WHERE TRY_CAST(mcc AS INTEGER) IS NOT NULL
"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions with timestamp, signed amount, refund flag and integer ZIP."""
    tx = tables.transactions(spark, data_dir)
    log_report("transaction parse faults", cleaning.parse_faults(tx))
    return cleaning.clean_transactions(tx)


CLEAN_TRANSACTIONS_SQL = f"""
WITH {DISTINCT_TX_CTE}
SELECT id, {TS_SQL} AS ts, client_id, card_id, {money_sql('amount')} AS amount,
       CASE WHEN {money_sql('amount')} < 0 THEN 1 ELSE 0 END AS is_refund,
       use_chip, merchant_id, merchant_city, merchant_state, CAST(zip AS INTEGER) AS zip, mcc, errors
FROM tx
"""


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with money as numbers."""
    return cleaning.clean_users(tables.users(spark, data_dir))


CLEAN_USERS_SQL = f"""
SELECT id, current_age, retirement_age, birth_year, birth_month, gender, address, latitude, longitude,
       {money_sql('per_capita_income')} AS per_capita_income, {money_sql('yearly_income')} AS yearly_income,
       {money_sql('total_debt')} AS total_debt, credit_score, num_credit_cards
FROM users
"""


def clean_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with a numeric credit limit and the years of expiry and account opening."""
    return cleaning.clean_cards(tables.cards(spark, data_dir))


CLEAN_CARDS_SQL = f"""
SELECT id, client_id, card_brand, card_type, card_number, {year_sql('expires')} AS expires_year, cvv, has_chip,
       num_cards_issued, {money_sql('credit_limit')} AS credit_limit, {year_sql('acct_open_date')} AS acct_open_year,
       year_pin_last_changed, card_on_dark_web
FROM cards
"""


def label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled distinct transactions: the twelve raw columns plus is_fraud."""
    tx = tables.transactions(spark, data_dir)
    labels = tables.labels(spark, data_dir)
    out = _label_transactions(tx, labels)
    log_report("transaction input rows", tx.agg(F.count(F.lit(1)).alias("input_rows")))
    log_report("label input rows", labels.agg(F.count(F.lit(1)).alias("label_rows")))
    log_report("label join output", profiling.dataset_summary(out))
    return out


LABEL_TRANSACTIONS_SQL = f"""
WITH {LABELLED_CTE}
SELECT id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city, merchant_state, zip, mcc,
       errors, is_fraud
FROM labelled
"""


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 39-column enriched table, written under the working folder and read back."""
    enriched = tables.enriched(spark, data_dir)
    path = work_dir(spark, "enriched", fresh=True)
    write_table(enriched, path)
    written = spark.read.parquet(path)
    log_report("enriched table", profiling.dataset_summary(written))
    return written


ENRICH_TRANSACTIONS_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"


# --- label-level reports ------------------------------------------------------------


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled transactions per class (both classes always listed)."""
    return profiling.class_counts(tables.labelled_ids(spark, data_dir))


CLASS_COUNTS_SQL = f"""
WITH {LABELLED_CTE}
SELECT v.label, (SELECT count(*) FROM labelled WHERE is_fraud = v.label) AS n
FROM (VALUES (0), (1)) v(label)
"""


def fraud_rate_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall fraud rate with its 95% Wilson interval."""
    return profiling.fraud_rate_interval(tables.labelled_ids(spark, data_dir))


FRAUD_RATE_INTERVAL_SQL = f"""
WITH {LABELLED_CTE},
s AS (SELECT count(*) AS n, CAST(sum(is_fraud) AS BIGINT) AS n_fraud FROM labelled),
p AS (SELECT n, n_fraud, n_fraud / CAST(n AS DOUBLE) AS rate, CAST(n AS DOUBLE) AS nd FROM s)
SELECT n, n_fraud, rate,
       (rate + 1.96*1.96/(2*nd) - 1.96*sqrt(rate*(1-rate)/nd + 1.96*1.96/(4*nd*nd))) / (1 + 1.96*1.96/nd) AS ci_lo,
       (rate + 1.96*1.96/(2*nd) + 1.96*sqrt(rate*(1-rate)/nd + 1.96*1.96/(4*nd*nd))) / (1 + 1.96*1.96/nd) AS ci_hi
FROM p
"""


def monthly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled transactions, frauds and fraud rate per calendar month."""
    return profiling.monthly_fraud(tables.labelled_clean(spark, data_dir))


MONTHLY_FRAUD_SQL = f"""
WITH {LABELLED_CLEAN_CTE}
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS total, CAST(sum(is_fraud) AS BIGINT) AS fraud,
       100.0 * sum(is_fraud) / count(*) AS fraud_rate
FROM lc WHERE ts IS NOT NULL GROUP BY 1
"""


def hourly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate by hour of day."""
    return profiling.hourly_fraud(tables.labelled_clean(spark, data_dir))


HOURLY_FRAUD_SQL = f"""
WITH {LABELLED_CLEAN_CTE}
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n, 100.0 * sum(is_fraud) / count(*) AS fraud_rate
FROM lc WHERE ts IS NOT NULL GROUP BY 1
"""


def weekday_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate by day of week, Monday = 0."""
    return profiling.weekday_fraud(tables.labelled_clean(spark, data_dir))


WEEKDAY_FRAUD_SQL = f"""
WITH {LABELLED_CLEAN_CTE}
SELECT CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow(ts)] AS day,
       count(*) AS n, 100.0 * sum(is_fraud) / count(*) AS fraud_rate
FROM lc WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of refunds among labelled transactions."""
    return profiling.refund_summary(tables.labelled_clean(spark, data_dir))


REFUND_SUMMARY_SQL = f"""
WITH {LABELLED_CLEAN_CTE}
SELECT count(*) AS n, count(*) FILTER (WHERE amount_num < 0) AS n_refund,
       100.0 * count(*) FILTER (WHERE amount_num < 0) / count(*) AS refund_pct
FROM lc
"""


def amount_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive amounts per class on 59 shared logarithmic bins."""
    df = tables.labelled_clean(spark, data_dir)
    return profiling.log_histogram(df, "amount", "is_fraud", edges=60, offset=0.01)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount percentiles per class, with a fixed-size sketch per class."""
    df = tables.labelled_clean(spark, data_dir).select(F.col("is_fraud").alias("label"), "amount")
    return profiling.approx_quantiles(df, "amount", "label", AMOUNT_PERCENTILES)


# --- enriched-table reports ---------------------------------------------------------


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the enriched table with its fraud count and rate.

    Enrichment adds columns to the labelled transactions but no rows, so ids and labels suffice.
    """
    return profiling.dataset_summary(tables.labelled_ids(spark, data_dir), n_cols=len(ENRICHED_COLUMNS))


DATASET_SUMMARY_SQL = f"""
WITH {ENRICHED_CTE}
SELECT count(*) AS n_rows, 39 AS n_cols, CAST(sum(is_fraud) AS BIGINT) AS n_fraud,
       100.0 * sum(is_fraud) / count(*) AS fraud_pct
FROM enriched
"""


def _enriched_with_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.enriched(spark, data_dir).withColumn("ts", parse_timestamp("date"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, exact distinct count and earliest-row example of every enriched column."""
    enriched = _enriched_with_ts(spark, data_dir)
    profile = profiling.column_profile(enriched, _time_order(), masked=MASKED_EXAMPLES)
    return profile.where(F.col("column") != "ts")


def string_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count and most frequent value of each text column (date and amount aside)."""
    enriched = tables.enriched(spark, data_dir)
    cols = profiling.string_columns(enriched, exclude=("date", "amount"))
    return profiling.string_cardinality(enriched, cols)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each numeric enriched column and the amount."""
    enriched = tables.enriched(spark, data_dir).withColumn("amount_num", parse_money("amount"))
    cols = profiling.numeric_columns(enriched)
    return profiling.describe_numeric(enriched, cols)


def missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent missing per enriched column (date as ts, amount parsed), where above 0."""
    enriched = tables.enriched(spark, data_dir)
    cols = [
        parse_timestamp("date").alias("ts")
        if c == "date"
        else parse_money("amount").alias("amount")
        if c == "amount"
        else F.col(c)
        for c in ENRICHED_COLUMNS
    ]
    return profiling.missing_share(enriched.select(*cols))


def category_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and row count for every value of six categorical columns."""
    return profiling.category_fraud_rates(tables.enriched(spark, data_dir), list(RATE_COLUMNS))


CATEGORY_FRAUD_RATES_SQL = f"""
WITH {ENRICHED_CTE},
stacked AS (
    SELECT 'use_chip' AS "column", use_chip AS value, is_fraud FROM enriched
    UNION ALL SELECT 'mcc_description', mcc_description, is_fraud FROM enriched
    UNION ALL SELECT 'user_gender', user_gender, is_fraud FROM enriched
    UNION ALL SELECT 'card_card_brand', card_card_brand, is_fraud FROM enriched
    UNION ALL SELECT 'card_card_type', card_card_type, is_fraud FROM enriched
    UNION ALL SELECT 'card_has_chip', card_has_chip, is_fraud FROM enriched
)
SELECT "column", value, count(*) AS n, 100.0 * sum(is_fraud) / count(*) AS fraud_rate
FROM stacked WHERE value IS NOT NULL GROUP BY 1, 2
"""


def top_fraud_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen highest fraud rates per categorical column, written as one small file."""
    rates = profiling.category_fraud_rates(tables.enriched(spark, data_dir), list(RATE_COLUMNS))
    top = profiling.top_categories(rates, 15)
    from fraudscope.sources import write_report

    write_report(top, work_dir(spark, "reports", "top_fraud_categories", fresh=True), ["column", "rank"])
    return top


TOP_FRAUD_CATEGORIES_SQL = f"""
WITH rates AS ({CATEGORY_FRAUD_RATES_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY fraud_rate DESC, value COLLATE "binary") AS rank
    FROM rates
)
SELECT "column", CAST(rank AS INTEGER) AS rank, value, n, fraud_rate FROM ranked WHERE rank <= 15
"""


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric enriched columns and the amount."""
    enriched = tables.enriched(spark, data_dir).withColumn("amount_num", parse_money("amount"))
    return profiling.correlations(enriched, list(CORRELATION_COLUMNS))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins per class for six numeric columns."""
    enriched = tables.enriched(spark, data_dir)
    parsed = enriched.withColumns(
        {c: parse_money(c) for c in ("amount", "user_yearly_income", "user_total_debt")}
    )
    return profiling.class_histograms(parsed, list(HISTOGRAM_COLUMNS), "is_fraud", bins=30)


def earliest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five enriched rows in time order."""
    enriched = _enriched_with_ts(spark, data_dir)
    top = profiling.earliest_rows(enriched, 5, _time_order())
    return top.select("position", "ts", *ENRICHED_COLUMNS)


EARLIEST_TRANSACTIONS_SQL = f"""
WITH {ENRICHED_CTE},
t AS (SELECT {TS_SQL} AS ts, * FROM enriched)
SELECT CAST(row_number() OVER (ORDER BY ts ASC NULLS LAST, id) AS INTEGER) AS position, *
FROM t ORDER BY ts ASC NULLS LAST, id LIMIT 5
"""


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct count of every enriched column in fixed memory."""
    return profiling.approx_cardinality(tables.enriched(spark, data_dir))


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the raw-data faults the jobs meet, one row per check."""
    tx = tables.transactions(spark, data_dir)
    labels = tables.label_answers(spark, data_dir)
    users = tables.users(spark, data_dir)
    cards = tables.cards(spark, data_dir)
    lookup = tables.mcc_lookup(spark, data_dir)
    return quality_audit(tx, labels, users, cards, lookup)


def quality_audit(
    tx: DataFrame, labels: DataFrame, users: DataFrame, cards: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Fault counts over the five raw inputs.

    Key checks are semi/anti joins (no row multiplication); the dimension sides are
    reduced to their keys first.
    """
    distinct = cleaning.distinct_transactions(tx)
    user_ids = users.select(F.col("id").alias("client_id")).distinct()
    card_keys = cards.select(F.col("id").alias("card_id"), F.col("client_id").alias("_owner")).dropDuplicates(["card_id"])
    codes = lookup.select(F.col("mcc").alias("_code")).distinct()
    label_ids = labels.select("id").distinct()
    checked = (
        distinct.select("id", "date", "amount", "client_id", "card_id", F.col("mcc").cast("string").alias("_code"))
        .join(user_ids.withColumn("_has_user", F.lit(True)), "client_id", "left")
        .join(card_keys.withColumn("_has_card", F.lit(True)), "card_id", "left")
        .join(codes.withColumn("_has_code", F.lit(True)), "_code", "left")
        .join(label_ids.withColumn("_has_label", F.lit(True)), "id", "left")
    )
    per_id = tx.groupBy("id").agg(F.count(F.lit(1)).alias("_copies"))

    def one(name: str, frame: DataFrame, expr) -> DataFrame:
        return frame.agg(expr.cast("long").alias("n")).select(F.lit(name).alias("check"), "n")

    # The transaction checks share one scan and one aggregation, stacked into rows.
    tx_checks = {
        "bad_date": F.count_if(parse_timestamp("date").isNull()),
        "null_amount": F.count_if(F.col("amount").isNull()),
        "orphan_client": F.count_if(F.col("_has_user").isNull()),
        "orphan_card": F.count_if(F.col("_has_card").isNull()),
        "owner_mismatch": F.count_if(F.col("_has_card") & (F.col("_owner") != F.col("client_id"))),
        "unknown_mcc": F.count_if(F.col("_has_code").isNull()),
        "unlabelled": F.count_if(F.col("_has_label").isNull()),
    }
    stacked = checked.agg(*[e.alias(k) for k, e in tx_checks.items()]).select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("check"), F.col(k).cast("long").alias("n")) for k in tx_checks]))
    )
    parts = [
        one("repeated_rows", per_id, F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0))),
        stacked,
        one("stray_label", labels.join(distinct.select("id"), "id", "left_anti"), F.count(F.lit(1))),
        one("odd_answer", labels, F.count_if(~F.coalesce(F.col("answer").isin("Yes", "No"), F.lit(False)))),
        one("null_yearly_income", users, F.count_if(F.col("yearly_income").isNull())),
        one("bad_expires", cards, F.count_if(~valid_month_year("expires"))),
        one("null_credit_limit", cards, F.count_if(F.col("credit_limit").isNull())),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


DATA_QUALITY_AUDIT_SQL = f"""
WITH {DISTINCT_TX_CTE},
t AS (
    SELECT tx.*, {TS_SQL} AS ts,
           u.id AS uid, c.id AS cid, c.client_id AS owner, m.mcc AS code, l.id AS lid
    FROM tx
    LEFT JOIN users u ON tx.client_id = u.id
    LEFT JOIN cards c ON tx.card_id = c.id
    LEFT JOIN mcc_codes m ON CAST(tx.mcc AS VARCHAR) = m.mcc
    LEFT JOIN fraud_labels l ON tx.id = l.id
)
SELECT * FROM (VALUES
    ('repeated_rows', (SELECT count(*) FROM card_transactions) - (SELECT count(*) FROM tx)),
    ('bad_date', (SELECT count(*) FROM t WHERE ts IS NULL)),
    ('null_amount', (SELECT count(*) FROM t WHERE amount IS NULL)),
    ('orphan_client', (SELECT count(*) FROM t WHERE uid IS NULL)),
    ('orphan_card', (SELECT count(*) FROM t WHERE cid IS NULL)),
    ('owner_mismatch', (SELECT count(*) FROM t WHERE cid IS NOT NULL AND owner <> client_id)),
    ('unknown_mcc', (SELECT count(*) FROM t WHERE code IS NULL)),
    ('unlabelled', (SELECT count(*) FROM t WHERE lid IS NULL)),
    ('stray_label', (SELECT count(*) FROM fraud_labels WHERE id NOT IN (SELECT id FROM tx))),
    ('odd_answer', (SELECT count(*) FROM fraud_labels WHERE answer IS NULL OR answer NOT IN ('Yes', 'No'))),
    ('null_yearly_income', (SELECT count(*) FROM users WHERE yearly_income IS NULL)),
    ('bad_expires', (SELECT count(*) FROM cards
                     WHERE expires IS NULL OR NOT regexp_full_match(expires, '(0?[1-9]|1[0-2])/[0-9]{{4}}'))),
    ('null_credit_limit', (SELECT count(*) FROM cards WHERE credit_limit IS NULL))
) v("check", n)
"""


# --- reference SQL of the per-column reports ----------------------------------------

_STRING_COLS = [c for c, t in ENRICHED_TYPES if t == "string"]
_NUMERIC_COLS = [c for c, t in ENRICHED_TYPES if t != "string"]
_CARDINALITY_COLS = [c for c in _STRING_COLS if c not in ("date", "amount")]

COLUMN_PROFILE_SQL = f"""
WITH {ENRICHED_CTE},
t AS (SELECT {TS_SQL} AS ts, * FROM enriched),
first_row AS (SELECT * FROM t ORDER BY ts ASC NULLS LAST, id LIMIT 1),
s AS ({stacked_sql('enriched', [c for c, _ in ENRICHED_TYPES], 'VARCHAR')}),
d AS (SELECT "column", count(DISTINCT value) AS n_unique FROM s GROUP BY 1),
ex AS ({stacked_sql('first_row', [c for c, _ in ENRICHED_TYPES], 'VARCHAR', 'example')}),
types AS (SELECT * FROM {values_table(list(ENRICHED_TYPES), ['column', 'dtype'])})
SELECT types."column", types.dtype, coalesce(d.n_unique, 0) AS n_unique,
       CASE WHEN types."column" IN ('user_address', 'card_card_number', 'card_cvv') THEN NULL ELSE ex.example END AS example
FROM types LEFT JOIN d USING ("column") LEFT JOIN ex USING ("column")
"""

STRING_CARDINALITY_SQL = f"""
WITH {ENRICHED_CTE},
s AS ({stacked_sql('enriched', _CARDINALITY_COLS, 'VARCHAR')}),
counts AS (SELECT "column", value, count(*) AS n FROM s WHERE value IS NOT NULL GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS r,
           count(*) OVER (PARTITION BY "column") AS n_unique
    FROM counts
),
cols AS (SELECT * FROM {values_table([(c,) for c in _CARDINALITY_COLS], ['column'])})
SELECT cols."column", coalesce(ranked.n_unique, 0) AS n_unique, ranked.value AS top_value, ranked.n AS top_freq
FROM cols LEFT JOIN ranked ON ranked."column" = cols."column" AND ranked.r = 1
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH {ENRICHED_CTE},
e AS (SELECT *, {money_sql('amount')} AS amount_num FROM enriched),
s AS ({stacked_sql('e', _NUMERIC_COLS + ['amount_num'], 'DOUBLE')}),
stats AS (
    SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
           quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
           max(value) AS max
    FROM s GROUP BY 1
)
SELECT "column", count, mean, std, min, q25, q50, q75, max FROM stats
"""

_MISSING_COLS = [c for c, _ in ENRICHED_TYPES]
MISSING_SHARE_SQL = f"""
WITH {ENRICHED_CTE},
e AS (SELECT * REPLACE ({TS_SQL} AS date, {money_sql('amount')} AS amount) FROM enriched),
s AS ({stacked_sql('e', _MISSING_COLS, 'VARCHAR')}),
shares AS (
    SELECT CASE WHEN "column" = 'date' THEN 'ts' ELSE "column" END AS "column",
           100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS missing_pct
    FROM s GROUP BY 1
)
SELECT * FROM shares WHERE missing_pct > 0
"""

_PAIRS = [(a, b) for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i:]]
CORRELATIONS_SQL = f"""
WITH {ENRICHED_CTE},
e AS (SELECT *, {money_sql('amount')} AS amount_num FROM enriched)
""" + "\nUNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
             AND min({a}) FILTER (WHERE {b} IS NOT NULL) < max({a}) FILTER (WHERE {b} IS NOT NULL)
             AND min({b}) FILTER (WHERE {a} IS NOT NULL) < max({b}) FILTER (WHERE {a} IS NOT NULL)
            THEN corr(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) END AS r
FROM e"""
    for a, b in _PAIRS
)

CLASS_HISTOGRAMS_SQL = f"""
WITH {ENRICHED_CTE},
e AS (SELECT * REPLACE ({money_sql('amount')} AS amount, {money_sql('user_yearly_income')} AS user_yearly_income,
                        {money_sql('user_total_debt')} AS user_total_debt) FROM enriched),
s AS ({stacked_sql('e', list(HISTOGRAM_COLUMNS), 'DOUBLE', 'v', ', is_fraud AS label')}),
vals AS (SELECT * FROM s WHERE v IS NOT NULL),
r0 AS (SELECT "column", label, min(v) AS mn, max(v) AS mx, count(*) AS total FROM vals GROUP BY 1, 2),
r AS (
    SELECT "column", label, total,
           CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo0,
           CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi0
    FROM r0
),
rw AS (SELECT *, (hi0 - lo0) / 30 AS width FROM r),
placed AS (
    SELECT vals."column", vals.label,
           least(greatest(CAST(floor((v - lo0) / width) AS INTEGER) + 1, 1), 30) AS bin
    FROM vals JOIN rw USING ("column", label)
),
counts AS (SELECT "column", label, bin, count(*) AS n FROM placed GROUP BY 1, 2, 3),
grid AS (SELECT rw.*, CAST(b.bin AS INTEGER) AS bin FROM rw, range(1, 31) b(bin))
SELECT grid."column", grid.label, grid.bin,
       lo0 + (grid.bin - 1) * width AS lo,
       CASE WHEN grid.bin = 30 THEN hi0 ELSE lo0 + grid.bin * width END AS hi,
       coalesce(counts.n, 0) AS n,
       coalesce(counts.n, 0) / (total * ((CASE WHEN grid.bin = 30 THEN hi0 ELSE lo0 + grid.bin * width END)
                                        - (lo0 + (grid.bin - 1) * width))) AS density
FROM grid LEFT JOIN counts USING ("column", label, bin)
"""

AMOUNT_LOG_HISTOGRAM_SQL = f"""
WITH {LABELLED_CLEAN_CTE},
pos AS (SELECT is_fraud AS label, amount_num AS v FROM lc WHERE amount_num > 0),
b AS (SELECT min(v) + 0.01 AS a, max(v) AS hi FROM pos),
e AS (SELECT a, hi, log10(a) AS la, (log10(hi) - log10(a)) / 59 AS step FROM b WHERE a < hi),
placed0 AS (
    SELECT label, v, la, step, least(greatest(CAST(floor((log10(v) - la) / step) AS INTEGER) + 1, 1), 59) AS bin
    FROM pos, e WHERE v >= a
),
placed AS (
    SELECT label,
           CASE WHEN bin > 1 AND v < pow(10, la + (bin - 1) * step) THEN bin - 1
                WHEN bin < 59 AND v >= pow(10, la + bin * step) THEN bin + 1 ELSE bin END AS bin
    FROM placed0
),
counts AS (SELECT label, bin, count(*) AS n FROM placed GROUP BY 1, 2),
per_class AS (SELECT label, count(*) AS class_n, count(*) FILTER (WHERE v >= (SELECT a FROM b)) AS binned
              FROM pos GROUP BY 1),
grid AS (SELECT per_class.*, e.*, CAST(g.bin AS INTEGER) AS bin FROM per_class, e, range(1, 60) g(bin))
SELECT grid.label, grid.bin, pow(10, la + (grid.bin - 1) * step) AS lo,
       CASE WHEN grid.bin = 59 THEN hi ELSE pow(10, la + grid.bin * step) END AS hi,
       coalesce(counts.n, 0) AS n,
       coalesce(counts.n, 0) / (binned * ((CASE WHEN grid.bin = 59 THEN hi ELSE pow(10, la + grid.bin * step) END)
                                         - pow(10, la + (grid.bin - 1) * step))) AS density,
       class_n
FROM grid LEFT JOIN counts USING (label, bin)
"""
