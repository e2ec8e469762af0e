"""Interval joins without comparing every pair of a key.

Joining two sets of intervals on a key alone and filtering on overlap
compares every pair within the key, which explodes for a busy bike.  Here
each interval is expanded into the calendar days it touches and the join is
an equi-join on (key, day): only intervals that share a day meet.  Each
matching pair is emitted once, on the day where the later one starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def days_covered(start_date: Column, end_date: Column) -> Column:
    """Array of dates from start to end inclusive; empty when end is before start."""
    return F.when(end_date >= start_date, F.sequence(start_date, end_date, F.expr("INTERVAL 1 DAY"))) \
        .otherwise(F.array().cast("array<date>"))


def explode_days(df: DataFrame, start_date: Column, end_date: Column, out: str = "_day") -> DataFrame:
    """One row per calendar day from start to end date (none when the end is earlier)."""
    return df.withColumn(out, F.explode(days_covered(start_date, end_date)))


def overlapping_pairs(df: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """Pairs (a, b) of rows with the same key, id_a < id_b, whose half-open intervals share an instant.

    Returns key, id_a, id_b, start/end of both.  Zero-length intervals
    overlap nothing.
    """
    rows = df.filter(F.col(end) > F.col(start)).select(key, id_col, start, end)
    # An interval [s, e) touches days date(s) .. date(e - 1 microsecond).
    last_day = (F.col(end) - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    days = explode_days(rows, F.col(start).cast("date"), last_day)
    a = days.select(*[F.col(c).alias(f"{c}_a") for c in (key, id_col, start, end)], F.col("_day").alias("_day_a"))
    b = days.select(*[F.col(c).alias(f"{c}_b") for c in (key, id_col, start, end)], F.col("_day").alias("_day_b"))
    later_start_day = F.greatest(F.col(f"{start}_a"), F.col(f"{start}_b")).cast("date")
    pairs = a.join(b, (F.col(f"{key}_a") == F.col(f"{key}_b")) & (F.col("_day_a") == F.col("_day_b")))
    pairs = pairs.filter(
        (F.col(f"{id_col}_a") < F.col(f"{id_col}_b"))
        & (F.col(f"{start}_a") < F.col(f"{end}_b"))
        & (F.col(f"{start}_b") < F.col(f"{end}_a"))
        & (F.col("_day_a") == later_start_day)
    )
    return pairs.select(F.col(f"{key}_a").alias(key), f"{id_col}_a", f"{id_col}_b", f"{start}_a", f"{end}_a",
                        f"{start}_b", f"{end}_b")
