"""Column expressions: label decoding, money and date parsing, codes and rounding."""

from fraudscope.functions.columns import (
    UNKNOWN,
    WEEKDAY_NAMES,
    decode_label,
    event_second,
    fill_unknown,
    from_cents,
    month_start,
    month_year_to_year,
    parse_money,
    parse_timestamp,
    percent,
    refund_flag,
    round_half_even,
    safe_ratio,
    to_cents,
    valid_month_year,
    weekday_monday0,
    weekday_name,
    zip_code,
    zip_or_zero,
)

__all__ = [
    "UNKNOWN",
    "WEEKDAY_NAMES",
    "decode_label",
    "event_second",
    "fill_unknown",
    "from_cents",
    "month_start",
    "month_year_to_year",
    "parse_money",
    "parse_timestamp",
    "percent",
    "refund_flag",
    "round_half_even",
    "safe_ratio",
    "to_cents",
    "valid_month_year",
    "weekday_monday0",
    "weekday_name",
    "zip_code",
    "zip_or_zero",
]
