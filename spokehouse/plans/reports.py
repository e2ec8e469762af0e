"""Year / quarter / station reports over the warehouse.

Both return one row per quarter and station with at least one fact row in
the year and filters.  They count fact rows and average the per-row
durations; the ``total_*`` columns of the facts repeat lifetime totals on
every row and are never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_FACT_MEASURES = ("time_id", "station_id", "user_id", "bike_id", "duration_minutes", "duration_days")


def _by_quarter_station(fact: DataFrame, dim_time: DataFrame, dim_stations: DataFrame, year: int,
                        quarters, stations) -> DataFrame:
    t = dim_time.filter(F.col("year") == F.lit(year)).select("time_id", "year", "quarter")
    if quarters:
        t = t.filter(F.col("quarter").isin(*quarters))
    s = dim_stations.select(F.col("station_id").alias("_sid"), "station_name")
    fact = fact.select(*[c for c in fact.columns if c in _FACT_MEASURES])
    df = fact.join(t, "time_id").join(s, fact["station_id"] == s["_sid"], "left")
    if stations:
        df = df.filter(F.col("station_name").isin(*stations))
    return df


def report_rentals(fact_rentals: DataFrame, dim_time: DataFrame, dim_stations: DataFrame, year: int = 2024,
                   quarters=None, stations=None) -> DataFrame:
    """Rentals, distinct riders, total and mean minutes per quarter and station."""
    df = _by_quarter_station(fact_rentals, dim_time, dim_stations, year, quarters, stations)
    return df.groupBy("year", "quarter", "station_name").agg(
        F.count(F.lit(1)).alias("rental_count"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.sum("duration_minutes").cast("long").alias("total_minutes"),
        F.avg("duration_minutes").cast("double").alias("mean_minutes"),
    ).select(F.col("year").cast("int"), F.col("quarter").cast("int"), "station_name", "rental_count",
             "distinct_users", "total_minutes", "mean_minutes")


def report_maintenance(fact_maintenance: DataFrame, dim_time: DataFrame, dim_stations: DataFrame, year: int = 2024,
                       quarters=None, stations=None) -> DataFrame:
    """Jobs, distinct bikes, total and mean days per quarter and station."""
    df = _by_quarter_station(fact_maintenance, dim_time, dim_stations, year, quarters, stations)
    return df.groupBy("year", "quarter", "station_name").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("bike_id").alias("distinct_bikes"),
        F.sum("duration_days").cast("long").alias("total_days"),
        F.avg("duration_days").cast("double").alias("mean_days"),
    ).select(F.col("year").cast("int"), F.col("quarter").cast("int"), "station_name", "job_count",
             "distinct_bikes", "total_days", "mean_days")
