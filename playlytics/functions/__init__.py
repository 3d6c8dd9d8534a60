"""Column expressions shared by the jobs: date parsing, calendar labels, text helpers."""

from playlytics.functions.dates import (
    parse_mdy_date,
    parse_mdy_timestamp,
    two_digit,
    time_of_day,
    year_month,
    week_start,
    weekday_label,
    month_index,
)
from playlytics.functions.text import (
    first_parts,
    before_first,
    decimal_label,
    normalize_codes,
    fill_null_text,
)

__all__ = [
    "parse_mdy_date",
    "parse_mdy_timestamp",
    "two_digit",
    "time_of_day",
    "year_month",
    "week_start",
    "weekday_label",
    "month_index",
    "first_parts",
    "before_first",
    "decimal_label",
    "normalize_codes",
    "fill_null_text",
]
