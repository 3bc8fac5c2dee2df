"""Reference SQL pieces shared by the jobs' reference queries.

The reference queries state in plain SQL what a job returns, over views named after
the input tables. They run in DuckDB in the tests, as an independent check of the
Spark plans. The pieces below are the common definitions: one row per transaction id,
decoded labels, parsed timestamps and money, and the enriched table.
"""

# Decoded label: 'yes' after trimming white space and lower-casing.
IS_FRAUD_SQL = (
    "CASE WHEN lower(regexp_replace(answer, '^\\s+|\\s+$', '', 'g')) = 'yes' THEN 1 ELSE 0 END"
)

# 'yyyy-MM-dd HH:mm:ss' text as a timestamp, null when malformed or impossible.
TS_SQL = (
    "CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END"
)


def money_sql(col: str) -> str:
    """Money text without '$' and ',' as a double."""
    return f"CAST(replace(replace({col}, '$', ''), ',', '') AS DOUBLE)"


def year_sql(col: str) -> str:
    """Year of 'M/YYYY' or 'MM/YYYY' text with a month 1..12."""
    return (
        f"CASE WHEN regexp_full_match({col}, '(0?[1-9]|1[0-2])/[0-9]{{4}}') "
        f"THEN CAST(split_part({col}, '/', 2) AS INTEGER) END"
    )


DISTINCT_TX_CTE = """tx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY date, amount) AS rn FROM card_transactions
    ) WHERE rn = 1
)"""

LABELS_CTE = f"""lab AS (SELECT id, {IS_FRAUD_SQL} AS is_fraud FROM fraud_labels)"""

LABELLED_CTE = f"""{DISTINCT_TX_CTE},
{LABELS_CTE},
labelled AS (SELECT tx.*, lab.is_fraud FROM tx JOIN lab USING (id))"""

LABELLED_CLEAN_CTE = f"""{LABELLED_CTE},
lc AS (
    SELECT *, {TS_SQL} AS ts, {money_sql('amount')} AS amount_num FROM labelled
)"""

ENRICHED_CTE = f"""{LABELLED_CTE},
enriched AS (
    SELECT l.id, l.date, l.client_id, l.card_id, l.amount, l.use_chip, l.merchant_id, l.merchant_city,
           l.merchant_state, l.zip, l.mcc, l.errors,
           coalesce(m.description, 'Unknown') AS mcc_description, l.is_fraud,
           u.current_age AS user_current_age, u.retirement_age AS user_retirement_age,
           u.birth_year AS user_birth_year, u.birth_month AS user_birth_month, u.gender AS user_gender,
           u.address AS user_address, u.latitude AS user_latitude, u.longitude AS user_longitude,
           u.per_capita_income AS user_per_capita_income, u.yearly_income AS user_yearly_income,
           u.total_debt AS user_total_debt, u.credit_score AS user_credit_score,
           u.num_credit_cards AS user_num_credit_cards,
           c.client_id AS card_client_id, c.card_brand AS card_card_brand, c.card_type AS card_card_type,
           c.card_number AS card_card_number, c.expires AS card_expires, c.cvv AS card_cvv,
           c.has_chip AS card_has_chip, c.num_cards_issued AS card_num_cards_issued,
           c.credit_limit AS card_credit_limit, c.acct_open_date AS card_acct_open_date,
           c.year_pin_last_changed AS card_year_pin_last_changed, c.card_on_dark_web AS card_card_on_dark_web
    FROM labelled l
    LEFT JOIN mcc_codes m ON CAST(l.mcc AS VARCHAR) = m.mcc
    LEFT JOIN users u ON l.client_id = u.id
    LEFT JOIN cards c ON l.card_id = c.id
)"""


# Spark type names of the 39 enriched columns, in order.
ENRICHED_TYPES = (
    ("id", "bigint"), ("date", "string"), ("client_id", "bigint"), ("card_id", "bigint"), ("amount", "string"),
    ("use_chip", "string"), ("merchant_id", "bigint"), ("merchant_city", "string"), ("merchant_state", "string"),
    ("zip", "double"), ("mcc", "int"), ("errors", "string"), ("mcc_description", "string"), ("is_fraud", "int"),
    ("user_current_age", "int"), ("user_retirement_age", "int"), ("user_birth_year", "int"),
    ("user_birth_month", "int"), ("user_gender", "string"), ("user_address", "string"), ("user_latitude", "double"),
    ("user_longitude", "double"), ("user_per_capita_income", "string"), ("user_yearly_income", "string"),
    ("user_total_debt", "string"), ("user_credit_score", "int"), ("user_num_credit_cards", "int"),
    ("card_client_id", "bigint"), ("card_card_brand", "string"), ("card_card_type", "string"),
    ("card_card_number", "bigint"), ("card_expires", "string"), ("card_cvv", "int"), ("card_has_chip", "string"),
    ("card_num_cards_issued", "int"), ("card_credit_limit", "string"), ("card_acct_open_date", "string"),
    ("card_year_pin_last_changed", "int"), ("card_card_on_dark_web", "string"),
)


def values_table(rows: list[tuple], names: list[str]) -> str:
    """A literal VALUES table."""
    def lit(v):
        return str(v) if isinstance(v, (int, float)) else "'" + str(v).replace("'", "''") + "'"

    body = ", ".join("(" + ", ".join(lit(v) for v in r) + ")" for r in rows)
    cols = ", ".join(f'"{n}"' for n in names)
    return f"(VALUES {body}) AS v({cols})"


def stacked_sql(source: str, cols: list[str], cast: str, value: str = "value", extra: str = "") -> str:
    """One (column, value) row per row of ``source`` and listed column, nulls included."""
    parts = [f"SELECT '{c}' AS \"column\", CAST({c} AS {cast}) AS {value}{extra} FROM {source}" for c in cols]
    return "\n    UNION ALL ".join(parts)
