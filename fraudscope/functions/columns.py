"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and behave the same in ANSI mode and in any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names for weekday numbers 0 (Monday) .. 6 (Sunday).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Text put in place of a missing category before coding it.
UNKNOWN = "Unknown"

_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"
_MONTH_YEAR_TEXT = r"^(0?[1-9]|1[0-2])/(\d{4})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_label(answer: str | Column) -> Column:
    """1 when the answer, stripped of surrounding white space and lower-cased, is 'yes'.

    Any other text, the empty string and null give 0.
    """
    cleaned = F.lower(F.regexp_replace(_col(answer), r"^\s+|\s+$", ""))
    return F.when(cleaned == F.lit("yes"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def parse_money(text: str | Column, lenient: bool = False) -> Column:
    """Money text such as '$-1,234.56' as a double; null stays null.

    Every '$' and ',' is removed before the cast. Malformed text raises an error
    (ANSI cast) unless ``lenient`` is set, in which case it becomes null. A literal
    'nan' never survives as NaN: it becomes null.
    """
    stripped = F.translate(_col(text), "$,", "")
    value = stripped.try_cast("double") if lenient else stripped.cast("double")
    return F.nanvl(value, F.lit(None).cast("double"))


def parse_timestamp(text: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as a zone-free timestamp.

    Empty, malformed or impossible text (a 30 February, hour 25) gives null. The result never
    depends on the session time zone (no daylight-saving shifts).
    """
    t = _col(text)
    return F.when(t.rlike(_TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def month_year_to_year(text: str | Column) -> Column:
    """Year of 'M/YYYY' or 'MM/YYYY' text with a month in 1..12, else null."""
    t = _col(text)
    return F.when(t.rlike(_MONTH_YEAR_TEXT), F.substring_index(t, "/", -1).cast("int"))


def valid_month_year(text: str | Column) -> Column:
    """True when the text is a month 1..12 and four-digit year as 'M/YYYY' or 'MM/YYYY'."""
    return F.coalesce(_col(text).rlike(_MONTH_YEAR_TEXT), F.lit(False))


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def weekday_monday0(ts: str | Column) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6."""
    return F.weekday(_col(ts)).cast("int")


def weekday_name(day: str | Column, names: tuple[str, ...] = WEEKDAY_NAMES) -> Column:
    """Name of a 0-based weekday number."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), _col(day) + 1)


def fill_unknown(value: str | Column) -> Column:
    """A missing category becomes 'Unknown'."""
    return F.coalesce(_col(value).cast("string"), F.lit(UNKNOWN))


def zip_code(value: str | Column) -> Column:
    """ZIP stored as a double ('58523.0') as an integer; null stays null."""
    return _col(value).cast("double").cast("int")


def zip_or_zero(value: str | Column) -> Column:
    """ZIP as an integer with 0 for a missing one, as the models expect."""
    return F.coalesce(zip_code(value), F.lit(0))


def refund_flag(amount: str | Column) -> Column:
    """1 for a negative amount; zero and null give 0."""
    return F.when(_col(amount) < 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def round_half_even(value: str | Column, digits: int = 4) -> Column:
    """Round half to even, as Python's round(): 0.03125 gives 0.0312."""
    return F.bround(_col(value), digits)


def safe_ratio(num: str | Column, den: str | Column, default: float | None = 0.0) -> Column:
    """num / den as a double, ``default`` when the denominator is zero or null."""
    ratio = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(float(default)))


def percent(num: str | Column, den: str | Column) -> Column:
    """100 * num / den, null when den is zero."""
    return F.try_divide(_col(num).cast("double") * F.lit(100.0), _col(den).cast("double"))


def event_second(ts: str | Column) -> Column:
    """Seconds from 1970 to a zone-free timestamp, in any session time zone."""
    t = _col(ts)
    days = F.date_diff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60 + F.second(t)


def to_cents(amount: str | Column) -> Column:
    """An amount as a whole number of cents, so that sums are exact in any order."""
    return F.round(_col(amount) * 100).cast("long")


def from_cents(cents: str | Column) -> Column:
    return _col(cents) / F.lit(100.0)
