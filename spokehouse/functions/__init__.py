"""Column expressions: calendar, duration and text helpers."""

from spokehouse.functions.temporal import (
    WEEKEND_DAYS,
    age_in_years,
    elapsed_days,
    elapsed_minutes,
    elapsed_seconds,
    is_weekend,
    month_start,
    parse_user_date,
    quarter_of,
    round_half_away,
    strip_blanks,
    to_calendar_date,
    weekday_name,
    whole_minutes,
)
from spokehouse.functions.text import as_key_text, length_without_trailing_blanks, too_long

__all__ = [
    "WEEKEND_DAYS",
    "age_in_years",
    "as_key_text",
    "elapsed_days",
    "elapsed_minutes",
    "elapsed_seconds",
    "is_weekend",
    "length_without_trailing_blanks",
    "month_start",
    "parse_user_date",
    "quarter_of",
    "round_half_away",
    "strip_blanks",
    "to_calendar_date",
    "too_long",
    "weekday_name",
    "whole_minutes",
]
