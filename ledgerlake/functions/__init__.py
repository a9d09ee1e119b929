"""Column expressions shared by the jobs: parsing staged text, calendar buckets, ratios, display text."""

from ledgerlake.functions.expressions import (
    count_text,
    currency_text,
    date_of,
    instant_date,
    fraud_flag,
    is_exactly,
    iso_timestamp_text,
    month_start,
    month_start_date,
    one_line,
    parse_date,
    parse_money,
    parse_timestamp,
    percent_change,
    percent_of,
    python_bool_text,
    wall_clock_instant,
)

__all__ = [
    "count_text", "currency_text", "date_of", "fraud_flag", "is_exactly", "iso_timestamp_text",
    "month_start", "month_start_date", "one_line", "parse_date", "parse_money", "parse_timestamp",
    "percent_change", "percent_of", "python_bool_text", "instant_date", "wall_clock_instant",
]
