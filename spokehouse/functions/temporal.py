"""Calendar and duration expressions.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  Timestamps are wall-clock ``timestamp_ntz`` values: differences
are taken between the wall-clock readings, never through a time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day numbers of Spark's dayofweek (Sunday = 1) that the warehouse calls the
# weekend: 6 and 7, which are Friday and Saturday.
WEEKEND_DAYS = (6, 7)

# Raw user dates are month first with two-digit month and day, or ISO.
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Java regex with Unicode classes: \s matches every Unicode white-space character.
_BLANK_EDGES = r"(?U)^\s+|\s+$"


def col_(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: str | Column) -> Column:
    """Remove white space (including Unicode spaces) at both ends of a text."""
    return F.regexp_replace(col_(c), _BLANK_EDGES, "")


def parse_user_date(c: str | Column) -> Column:
    """Text to date: ``MM/DD/YYYY`` or ``YYYY-MM-DD`` after trimming blanks.

    Anything else, including impossible dates such as 31 April, gives NULL.
    """
    t = strip_blanks(c)
    return (
        F.when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "MM/dd/yyyy"))
        .when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        .otherwise(F.lit(None).cast("date"))
    )


def to_calendar_date(c: str | Column) -> Column:
    """The calendar date of a timestamp (time of day dropped)."""
    return col_(c).cast("date")


def quarter_of(c: str | Column) -> Column:
    """Quarter of the year, 1 for January to March up to 4."""
    return F.quarter(col_(c))


def weekday_name(c: str | Column) -> Column:
    """English day name padded with trailing blanks to 9 characters."""
    return F.rpad(F.date_format(col_(c), "EEEE"), 9, " ")


def is_weekend(c: str | Column, weekend_days: tuple[int, ...] = WEEKEND_DAYS) -> Column:
    """True when the day number (Sunday = 1) is one of ``weekend_days``; never NULL
    for a non-NULL date."""
    return F.dayofweek(col_(c)).isin(*weekend_days)


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Exact wall-clock seconds from start to end as decimal(20,6); NULL if either is NULL.

    Negative when the end precedes the start.
    """
    diff = col_(end) - col_(start)
    return diff.cast("interval second").cast("decimal(20,6)")


def elapsed_minutes(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed minutes as a decimal (no rounding)."""
    return elapsed_seconds(start, end) / F.lit(60)


def round_half_away(c: Column) -> Column:
    """Round a decimal to a whole number, halves away from zero (44.5 -> 45, -2.5 -> -3)."""
    return F.round(c, 0)


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Elapsed minutes rounded half away from zero, as a long."""
    return round_half_away(elapsed_minutes(start, end)).cast("long")


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from start date to end date; the same day gives 0."""
    return F.datediff(col_(end), col_(start))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(col_(c), "month")


def age_in_years(birth: str | Column, on: str | Column) -> Column:
    """Whole years from ``birth`` to ``on``.

    A 29 February birthday is reached on 1 March in common years: the birthday
    has passed when (month, day) of ``on`` is at or after (month, day) of birth,
    comparing 29 February as later than 28 February.
    """
    b, d = col_(birth), col_(on)
    years = F.year(d) - F.year(b)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b))
    )
    return years - F.when(before_birthday, 1).otherwise(0)
