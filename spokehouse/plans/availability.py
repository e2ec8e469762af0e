"""Whether riders find a bike: spells without any at a station, and how much of the fleet is in use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions import elapsed_seconds
from spokehouse.operators.intervals import explode_days
from spokehouse.operators.ordered import running
from spokehouse.plans.inputs import accepted
from spokehouse.plans.loads import ACCEPTED_TABLES_SQL
from spokehouse.sources.raw import table_path

YEAR = 2024


def station_stockouts(requests: DataFrame, stations: DataFrame, least: int = 3,
                      partitions: int | None = None) -> DataFrame:
    """Spells of ``least`` or more requests in a row at a station that released no bike.

    Repeated exports of a request count once; requests without a time or an
    outcome, or at an unknown station, are left out.  Refusals belong to one
    spell if as many bikes were released at the station before each of them,
    and the release that ends the spell has that number too.
    """
    asked = requests.select("request_id", "station_name", "requested_at", "released").filter(
        F.col("requested_at").isNotNull() & F.col("released").isNotNull()).distinct().join(
        stations.select("station_name"), "station_name")
    asked = running(asked, ["station_name"], ["requested_at", "request_id"], F.col("released").cast("long"), "sum",
                    out="_released_before", partitions=partitions)
    refused = lambda value: F.when(~F.col("released"), value)
    return asked.groupBy("station_name", "_released_before").agg(
        F.min(refused(F.struct("requested_at", "request_id"))).alias("_first"),
        F.max(refused(F.col("requested_at"))).alias("last_refused"), F.count_if(~F.col("released")).alias("refused"),
        F.max(F.when(F.col("released"), F.col("requested_at"))).alias("next_release"),
    ).filter(F.col("refused") >= least).select(
        F.col("_first.request_id").alias("first_request_id"), "station_name",
        F.col("_first.requested_at").alias("first_refused"), "last_refused", "refused", "next_release")


def fleet_utilisation_daily(bikes: DataFrame, rentals: DataFrame, maintenance: DataFrame, year: int = YEAR,
                            partitions: int | None = None) -> DataFrame:
    """Per bike type and day of ``year``: bikes ridden, in maintenance and idle, and the share of time ridden.

    Rides are cut at midnight.  Where rides of one bike overlap, each counts
    from the latest end of those that began before it, so no time counts twice.
    """
    first, last = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))
    begin, end = (F.lit(dt.datetime(y, 1, 1)).cast("timestamp_ntz") for y in (year, year + 1))
    rides = rentals.filter((F.col("end_time") > F.col("start_time")) & (F.col("start_time") < end)
                           & (F.col("end_time") > begin)).select(
        "bike_serial_number", "rental_id", F.greatest("start_time", begin).alias("start_time"),
        F.least("end_time", end).alias("end_time"))
    last_moment = F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND")
    pieces = explode_days(rides, F.col("start_time").cast("date"), last_moment.cast("date"), "date").select(
        "bike_serial_number", "date", "rental_id",
        F.greatest("start_time", F.col("date").cast("timestamp_ntz")).alias("from"),
        F.least("end_time", F.date_add("date", 1).cast("timestamp_ntz")).alias("to"))
    pieces = running(pieces, ["bike_serial_number", "date"], ["from", "rental_id"], "to", "max", out="_covered",
                     partitions=partitions)
    seconds = F.greatest(elapsed_seconds(F.greatest("from", "_covered"), "to"), F.lit(0))
    jobs = maintenance.select("bike_serial_number", F.greatest("date_start", first).alias("from"),
                              F.least(F.coalesce("date_end", last), last).alias("to"))
    states = pieces.select("bike_serial_number", "date", seconds.cast("decimal(20,6)").alias("seconds"),
                           F.lit(True).alias("ridden"), F.lit(False).alias("repaired")).unionByName(
        explode_days(jobs, F.col("from"), F.col("to"), "date").select(
            "bike_serial_number", "date", F.lit(0).cast("decimal(20,6)").alias("seconds"), F.lit(False).alias("ridden"),
            F.lit(True).alias("repaired")))
    by_bike = states.groupBy("bike_serial_number", "date").agg(
        F.sum("seconds").alias("seconds"), F.bool_or("ridden").alias("ridden"), F.bool_or("repaired").alias("repaired"))
    by_type = by_bike.join(bikes.select("bike_serial_number", "bike_type"), "bike_serial_number").groupBy(
        "bike_type", "date").agg(F.sum("seconds").alias("seconds"), F.count_if("ridden").alias("ridden"),
                                 F.count_if("repaired").alias("in_maintenance"), F.count(F.lit(1)).alias("busy"))
    days = bikes.groupBy("bike_type").agg(F.count(F.lit(1)).alias("bikes")).select(
        "*", F.explode(F.sequence(first, last)).alias("date"))
    known = lambda name: F.coalesce(name, F.lit(0))
    return days.join(by_type, ["bike_type", "date"], "left").select(
        "bike_type", "date", "bikes", known("ridden").alias("ridden"), known("in_maintenance").alias("in_maintenance"),
        (F.col("bikes") - known("busy")).alias("idle"),
        (known("seconds").cast("double") / (F.col("bikes") * 86400)).alias("ridden_share"))


# ------------------------------------------------------------ job entry points


def station_stockouts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spells in which a station released no bike to three or more people in a row."""
    requests = spark.read.parquet(table_path(base_dir, "unlock_requests"))
    return station_stockouts(requests, accepted(spark, base_dir, ("stations",))["stations"])


def fleet_utilisation_daily_job(spark: SparkSession, base_dir: str, year: int = YEAR) -> DataFrame:
    """Use of the fleet per bike type and day over the accepted bikes, rentals and jobs."""
    tables = accepted(spark, base_dir, ("bikes", "rentals", "maintenance"), materialise=True)
    return fleet_utilisation_daily(tables["bikes"], tables["rentals"], tables["maintenance"], year)


# ---------------------------------------------------------------- equivalent DuckDB SQL, used by the tests

STATION_STOCKOUTS_SQL = ACCEPTED_TABLES_SQL + """
, asked AS (
  SELECT DISTINCT request_id, station_name, requested_at, released FROM unlock_requests
  WHERE requested_at IS NOT NULL AND released IS NOT NULL AND station_name IN (SELECT station_name FROM acc_stations)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY station_name ORDER BY requested_at, request_id)
    - row_number() OVER (PARTITION BY station_name, released ORDER BY requested_at, request_id) AS spell,
    min(requested_at) FILTER (WHERE released) OVER (PARTITION BY station_name ORDER BY requested_at, request_id
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_release
  FROM asked)
SELECT arg_min(request_id, (requested_at, request_id)) AS first_request_id, station_name,
  min(requested_at) AS first_refused, max(requested_at) AS last_refused, count(*)::BIGINT AS refused,
  min(next_release) AS next_release
FROM numbered WHERE NOT released GROUP BY station_name, spell HAVING count(*) >= 3
"""

FLEET_UTILISATION_DAILY_SQL = ACCEPTED_TABLES_SQL + f"""
, days AS (SELECT unnest(generate_series(DATE '{YEAR}-01-01', DATE '{YEAR}-12-31', INTERVAL 1 DAY))::DATE AS date),
pieces AS (
  SELECT bike_serial_number, date, rental_id, epoch_us(greatest(start_time, date::TIMESTAMP)) AS a,
    epoch_us(least(end_time, date::TIMESTAMP + INTERVAL 1 DAY)) AS b
  FROM acc_rentals JOIN days ON start_time < date::TIMESTAMP + INTERVAL 1 DAY AND end_time > date::TIMESTAMP
  WHERE end_time > start_time),
edges AS (  -- how many rides of a bike are on between one start or end and the next
  SELECT bike_serial_number, date, t, sum(sum(d)) OVER w AS riding, lead(t) OVER w AS until
  FROM (SELECT bike_serial_number, date, a AS t, 1 AS d FROM pieces
        UNION ALL SELECT bike_serial_number, date, b, -1 FROM pieces)
  GROUP BY bike_serial_number, date, t WINDOW w AS (PARTITION BY bike_serial_number, date ORDER BY t)),
ridden AS (SELECT bike_serial_number, date, sum(until - t) FILTER (WHERE riding > 0) AS us FROM edges GROUP BY ALL),
repaired AS (
  SELECT DISTINCT bike_serial_number, date FROM acc_maintenance
  JOIN days ON date >= date_start AND (date_end IS NULL OR date <= date_end))
SELECT bike_type, date, count(*)::BIGINT AS bikes, count(r.us)::BIGINT AS ridden,
  count(m.bike_serial_number)::BIGINT AS in_maintenance,
  count(*) FILTER (WHERE r.us IS NULL AND m.bike_serial_number IS NULL)::BIGINT AS idle,
  coalesce(sum(r.us), 0) / (count(*) * 86400e6) AS ridden_share
FROM acc_bikes b CROSS JOIN days LEFT JOIN ridden r USING (bike_serial_number, date)
LEFT JOIN repaired m USING (bike_serial_number, date)
GROUP BY bike_type, date
"""
