"""Fleet, maintenance and rider feedback."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import elapsed_days, strip_blanks, to_calendar_date
from spokehouse.operators.intervals import explode_days
from spokehouse.operators.ordered import running
from spokehouse.plans.inputs import accepted

MONEY_SUM = "decimal(20,2)"


def fleet_status_summary(bikes: DataFrame) -> DataFrame:
    """Bikes per bike type and recorded status (status text as stored)."""
    return bikes.groupBy("bike_type", "status").agg(F.count(F.lit(1)).alias("bikes"))


def maintenance_backlog_as_of(maintenance: DataFrame, as_of: dt.date) -> DataFrame:
    """Per workshop station: jobs open on ``as_of``, their oldest start and committed cost."""
    d = F.lit(as_of).cast("date")
    open_jobs = maintenance.filter((F.col("date_start") <= d) & (F.col("date_end").isNull() | (F.col("date_end") > d)))
    return open_jobs.groupBy("station_name").agg(
        F.count(F.lit(1)).alias("open_jobs"), F.min("date_start").alias("oldest_start"),
        F.sum("cost").cast(MONEY_SUM).alias("total_cost"))


def maintenance_cost_by_bike_type(maintenance: DataFrame, bikes: DataFrame) -> DataFrame:
    """Per bike type and year of start: jobs, cost, open jobs and mean days of closed jobs."""
    j = maintenance.join(bikes.select("bike_serial_number", "bike_type"), "bike_serial_number")
    days = F.when(F.col("date_end").isNotNull(), elapsed_days("date_start", "date_end"))
    return j.groupBy("bike_type", F.year("date_start").alias("year")).agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("cost").cast(MONEY_SUM).alias("total_cost"),
        F.count(F.when(F.col("date_end").isNull(), 1)).alias("open_jobs"),
        F.avg(days).cast("double").alias("mean_days"),
    ).select("bike_type", F.col("year").cast("int"), "jobs", "total_cost", "open_jobs", "mean_days")


def bike_time_between_failures(maintenance: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per bike with two or more jobs: count and mean / min / max days between consecutive starts.

    The previous start is the running max of earlier starts in
    (date_start, maintenance_id) order; the mean of consecutive gaps is
    computed from the gaps themselves.
    """
    m = maintenance.select("bike_serial_number", "maintenance_id", "date_start")
    prev = running(m, ["bike_serial_number"], ["date_start", "maintenance_id"], "date_start", "max", out="_prev",
                   partitions=partitions)
    gap = elapsed_days("_prev", "date_start")
    return prev.groupBy("bike_serial_number").agg(
        F.count(F.lit(1)).alias("jobs"), F.avg(gap).cast("double").alias("mean_gap_days"),
        F.min(gap).cast("int").alias("min_gap_days"), F.max(gap).cast("int").alias("max_gap_days"),
    ).filter(F.col("jobs") >= 2)


def rentals_during_maintenance(rentals: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Rental / job pairs of one bike where the rental starts on a day the job covers.

    Closed jobs are expanded into the days they cover and joined on (bike,
    day), so only pairs that share a day are compared.  An open job covers
    every later day, so it joins on the bike alone: each pair that isn't
    earlier is part of the result.
    """
    all_jobs = maintenance.select("maintenance_id", "bike_serial_number", "date_start", "date_end")
    jobs = explode_days(all_jobs.filter(F.col("date_end").isNotNull()), F.col("date_start"), F.col("date_end"), "_day")
    still_open = all_jobs.filter(F.col("date_end").isNull())
    r = rentals.select("rental_id", "bike_serial_number", "start_time", to_calendar_date("start_time").alias("_day"))
    columns = ["rental_id", "maintenance_id", "bike_serial_number", "start_time", "date_start", "date_end"]
    return r.join(jobs, ["bike_serial_number", "_day"]).select(*columns).unionByName(
        r.join(still_open, "bike_serial_number").filter(F.col("_day") >= F.col("date_start")).select(*columns))


def feedback_by_station(feedbacks: DataFrame, rentals: DataFrame) -> DataFrame:
    """Per start station: feedback, rated feedback, mean rating and share of ratings 1 or 2."""
    j = feedbacks.join(rentals.select("rental_id", "station_name"), "rental_id")
    rated = F.count("rate")
    low = F.count(F.when(F.col("rate").isin(1, 2), 1))
    return j.groupBy("station_name").agg(
        F.count(F.lit(1)).alias("feedbacks"), rated.alias("rated"), F.avg("rate").cast("double").alias("mean_rate"),
        F.when(rated > 0, low / rated).cast("double").alias("low_share"))


def feedback_by_bike_type(feedbacks: DataFrame, rentals: DataFrame, bikes: DataFrame) -> DataFrame:
    """Per bike type: rated feedback, mean rating and feedback with a non-blank comment."""
    r = rentals.select("rental_id", "bike_serial_number").join(
        bikes.select("bike_serial_number", "bike_type"), "bike_serial_number")
    j = feedbacks.join(r, "rental_id")
    has_text = F.length(strip_blanks("comment")) > 0
    return j.groupBy("bike_type").agg(
        F.count("rate").alias("rated"), F.avg("rate").cast("double").alias("mean_rate"),
        F.count(F.when(has_text, 1)).alias("comments"))


# ------------------------------------------------------------ job entry points

BACKLOG_AS_OF = dt.date(2024, 6, 30)


def fleet_status_summary_job(spark, base_dir):
    """Fleet counts by type and status over the accepted bikes."""
    return fleet_status_summary(accepted(spark, base_dir, ("bikes",))["bikes"])


def maintenance_backlog_as_of_job(spark, base_dir, as_of: dt.date = BACKLOG_AS_OF):
    """Open maintenance per station on ``as_of`` (default 2024-06-30)."""
    return maintenance_backlog_as_of(accepted(spark, base_dir, ("maintenance",))["maintenance"], as_of)


def maintenance_cost_by_bike_type_job(spark, base_dir):
    """Maintenance cost and job lengths per bike type and year."""
    a = accepted(spark, base_dir, ("maintenance",))
    return maintenance_cost_by_bike_type(a["maintenance"], a["bikes"])


def bike_time_between_failures_job(spark, base_dir):
    """Days between consecutive maintenance starts per bike."""
    return bike_time_between_failures(accepted(spark, base_dir, ("maintenance",))["maintenance"])


def rentals_during_maintenance_job(spark, base_dir):
    """Rentals that started on a day their bike was in a maintenance job."""
    a = accepted(spark, base_dir, ("rentals", "maintenance"), materialise=True)
    return rentals_during_maintenance(a["rentals"], a["maintenance"])


def feedback_by_station_job(spark, base_dir):
    """Rider ratings per start station over the accepted feedback."""
    a = accepted(spark, base_dir, ("feedbacks",))
    return feedback_by_station(a["feedbacks"], a["rentals"])


def feedback_by_bike_type_job(spark, base_dir):
    """Rider ratings and comments per bike type over the accepted feedback."""
    a = accepted(spark, base_dir, ("feedbacks",))
    return feedback_by_bike_type(a["feedbacks"], a["rentals"], a["bikes"])


# ---------------------------------------------------------------- equivalent DuckDB SQL, used by the tests

def _sql():
    from spokehouse.plans.loads import ACCEPTED_TABLES_SQL as A

    q = {}
    q["fleet_status_summary"] = A + """
SELECT bike_type, status, count(*)::BIGINT AS bikes FROM acc_bikes GROUP BY ALL"""
    q["maintenance_backlog_as_of"] = A + """
SELECT station_name, count(*)::BIGINT AS open_jobs, min(date_start) AS oldest_start,
  sum(cost)::DECIMAL(20,2) AS total_cost
FROM acc_maintenance WHERE date_start <= DATE '2024-06-30' AND (date_end IS NULL OR date_end > DATE '2024-06-30')
GROUP BY ALL"""
    q["maintenance_cost_by_bike_type"] = A + """
SELECT b.bike_type, year(m.date_start)::INT AS year, count(*)::BIGINT AS jobs, sum(m.cost)::DECIMAL(20,2) AS total_cost,
  count(*) FILTER (WHERE m.date_end IS NULL)::BIGINT AS open_jobs, avg(m.date_end - m.date_start)::DOUBLE AS mean_days
FROM acc_maintenance m JOIN acc_bikes b USING (bike_serial_number) GROUP BY ALL"""
    q["bike_time_between_failures"] = A + """
, g AS (SELECT bike_serial_number, date_start - lag(date_start) OVER (PARTITION BY bike_serial_number
          ORDER BY date_start, maintenance_id) AS gap FROM acc_maintenance)
SELECT bike_serial_number, count(*)::BIGINT AS jobs, avg(gap)::DOUBLE AS mean_gap_days, min(gap)::INT AS min_gap_days,
  max(gap)::INT AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2"""
    q["rentals_during_maintenance"] = A + """
SELECT r.rental_id, m.maintenance_id, r.bike_serial_number, r.start_time, m.date_start, m.date_end
FROM acc_rentals r JOIN acc_maintenance m ON r.bike_serial_number = m.bike_serial_number
WHERE r.start_time::DATE >= m.date_start AND (m.date_end IS NULL OR r.start_time::DATE <= m.date_end)"""
    q["feedback_by_station"] = A + """
SELECT r.station_name, count(*)::BIGINT AS feedbacks, count(f.rate)::BIGINT AS rated, avg(f.rate)::DOUBLE AS mean_rate,
  CASE WHEN count(f.rate) > 0 THEN count(*) FILTER (WHERE f.rate IN (1, 2)) / count(f.rate) END::DOUBLE AS low_share
FROM acc_feedbacks f JOIN acc_rentals r USING (rental_id) GROUP BY 1"""
    q["feedback_by_bike_type"] = A + """
SELECT b.bike_type, count(f.rate)::BIGINT AS rated, avg(f.rate)::DOUBLE AS mean_rate,
  count(*) FILTER (WHERE length(regexp_replace(f.comment, '^[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}]+|[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}]+$', '', 'g')) > 0)::BIGINT AS comments
FROM acc_feedbacks f JOIN acc_rentals r USING (rental_id) JOIN acc_bikes b USING (bike_serial_number) GROUP BY 1"""
    return q


DUCKDB_SQL = _sql()
