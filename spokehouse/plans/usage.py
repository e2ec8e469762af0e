"""Rental usage: riders, stations, bikes and time of day.

All take accepted operational rows.  Durations are exact wall-clock
differences (negative allowed); sums of minutes are rounded once, half away
from zero, after adding exact seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions import (
    age_in_years,
    elapsed_days,
    elapsed_seconds,
    is_weekend,
    month_start,
    round_half_away,
)
from spokehouse.operators.intervals import overlapping_pairs
from spokehouse.operators.ordered import positions, running
from spokehouse.plans.inputs import accepted

MONEY_SUM = "decimal(20,2)"


def _closed_seconds():
    return F.when(F.col("end_time").isNotNull(), elapsed_seconds("start_time", "end_time"))


def _sum_minutes(seconds) -> F.Column:
    return round_half_away(F.sum(seconds) / F.lit(60)).cast("long")


def _exact_minutes_double():
    return (elapsed_seconds("start_time", "end_time") / F.lit(60)).cast("double")


# ------------------------------------------------------------ riders

def user_lifetime_totals(rentals: DataFrame) -> DataFrame:
    """Per rider: rentals, closed rentals, minutes, spend, first and last start."""
    return rentals.groupBy("user_phone").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count("end_time").alias("closed_rentals"),
        _sum_minutes(_closed_seconds()).alias("total_minutes"),
        F.sum("total_price").cast(MONEY_SUM).alias("total_price"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def user_station_affinity(rentals: DataFrame) -> DataFrame:
    """Each rider's most used start station (ties: smallest name) and its share of their rentals."""
    per = rentals.groupBy("user_phone", "station_name").agg(F.count(F.lit(1)).alias("n"))
    best = per.groupBy("user_phone").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("station_name").alias("name"))).alias("top"),
        F.sum("n").alias("total"),
    )
    return best.select(
        "user_phone", F.col("top.name").alias("home_station"), (-F.col("top.neg")).alias("rentals_there"),
        ((-F.col("top.neg")) / F.col("total")).cast("double").alias("share"),
    )


def time_to_first_rental(users: DataFrame, rentals: DataFrame) -> DataFrame:
    """Per rider with a rental: registration date, first start and the days between."""
    first = rentals.groupBy("user_phone").agg(F.min("start_time").alias("first_start"))
    u = users.select("user_phone", "registration_date")
    return u.join(first, "user_phone").select(
        "user_phone", "registration_date", "first_start",
        elapsed_days("registration_date", F.col("first_start").cast("date")).alias("days_to_first"),
    )


def inactive_users_as_of(users: DataFrame, rentals: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Riders with no rental start in the ``days`` up to ``as_of`` (or none at all)."""
    last = rentals.groupBy("user_phone").agg(F.max("start_time").alias("last_start"))
    df = users.select("user_phone").join(last, "user_phone", "left")
    gap = elapsed_days(F.col("last_start").cast("date"), F.lit(as_of).cast("date"))
    return df.filter(F.col("last_start").isNull() | (gap >= days)).select(
        "user_phone", "last_start", gap.alias("days_inactive"))


def registration_trend(users: DataFrame) -> DataFrame:
    """New riders per registration month with the running total."""
    per = users.groupBy(month_start("registration_date").alias("month")).agg(F.count(F.lit(1)).alias("new_users"))
    # One row per month: a small table, ordered in one task.
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("month", "new_users", F.sum("new_users").over(w).alias("cumulative_users"))


def user_cohort_retention(users: DataFrame, rentals: DataFrame) -> DataFrame:
    """Active riders per registration-month cohort and months since registration."""
    cohorts = users.select("user_phone", month_start("registration_date").alias("cohort_month"))
    size = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = rentals.select("user_phone", month_start("start_time").alias("active_month")).distinct()
    j = active.join(cohorts, "user_phone")
    months = ((F.year("active_month") - F.year("cohort_month")) * 12
              + F.month("active_month") - F.month("cohort_month"))
    per = (j.select("cohort_month", months.alias("months_since"), "user_phone")
           .filter(F.col("months_since") >= 0)
           .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_users")))
    return per.join(size, "cohort_month").select(
        "cohort_month", F.col("months_since").cast("int"), "active_users", "cohort_size")


# Age bands of riders at the time of the ride: (label, lowest age included).
AGE_BANDS = (("under 18", None), ("18-24", 18), ("25-34", 25), ("35-44", 35), ("45-54", 45), ("55-64", 55),
             ("65+", 65))


def age_band(age: F.Column) -> F.Column:
    """The age band label of an age in whole years."""
    expr = None
    for label, low in reversed(AGE_BANDS):
        cond = F.lit(True) if low is None else age >= low
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def user_age_band_usage(users: DataFrame, rentals: DataFrame) -> DataFrame:
    """Rentals, riders and mean exact minutes of closed rides per age band at ride time."""
    u = users.select("user_phone", "birth_date")
    r = rentals.join(u, "user_phone")
    band = age_band(age_in_years("birth_date", F.col("start_time").cast("date")))
    closed = F.when(F.col("end_time").isNotNull(), _exact_minutes_double())
    return r.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("rentals"), F.count_distinct("user_phone").alias("riders"),
        F.avg(closed).alias("mean_minutes"))


def user_trip_chains(rentals: DataFrame, gap_minutes: int = 30, partitions: int | None = None) -> DataFrame:
    """Chains of a rider's rides, each starting at most ``gap_minutes`` after the largest reach so far.

    A ride's reach is its end, or its start when the end is missing or
    earlier.  Since every reach is at least its start, the largest reach of
    all earlier rides equals that of the current chain whenever it decides a
    break, so a running max over the rider's rides is enough.
    """
    reach = F.when(F.col("end_time").isNull() | (F.col("end_time") < F.col("start_time")), F.col("start_time")) \
        .otherwise(F.col("end_time"))
    r = rentals.select("user_phone", "rental_id", "start_time", reach.alias("reach"))
    order = ["start_time", "rental_id"]
    prior = running(r, ["user_phone"], order, "reach", "max", out="_prior", partitions=partitions)
    new_chain = F.col("_prior").isNull() | (
        F.col("start_time") > F.col("_prior") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes)))
    flagged = prior.withColumn("_new", F.when(new_chain, 1).otherwise(0).cast("long"))
    numbered = running(flagged, ["user_phone"], order, "_new", "sum", inclusive=True, out="_chain",
                       partitions=partitions)
    return numbered.groupBy("user_phone", "_chain").agg(
        F.min("start_time").alias("chain_start"), F.max("reach").alias("chain_end"),
        F.count(F.lit(1)).alias("rentals")).drop("_chain")


# ------------------------------------------------------------ stations

def station_daily_activity(rentals: DataFrame) -> DataFrame:
    """Per start station and day: rentals, distinct riders, open rides and priced revenue."""
    return rentals.groupBy("station_name", F.col("start_time").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_distinct("user_phone").alias("distinct_users"),
        F.count(F.when(F.col("end_time").isNull(), 1)).alias("open_rentals"),
        F.sum("total_price").cast(MONEY_SUM).alias("revenue"),
    )


def stations_without_rentals(stations: DataFrame, rentals: DataFrame, year: int) -> DataFrame:
    """Stations with no rental starting in ``year``, with their last rental ever."""
    per = rentals.groupBy("station_name").agg(
        F.max("start_time").alias("last_start"),
        F.max(F.when(F.year("start_time") == year, 1).otherwise(0)).alias("_in_year"))
    df = stations.select("station_name", "capacity").join(per, "station_name", "left")
    return df.filter(F.coalesce(F.col("_in_year"), F.lit(0)) == 0).select("station_name", "capacity", "last_start")


def top_stations_per_quarter(rentals: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest start stations of each quarter (ties: smaller name first)."""
    per = rentals.groupBy(F.year("start_time").alias("year"), F.quarter("start_time").alias("quarter"),
                          "station_name").agg(F.count(F.lit(1)).alias("rentals"))
    # Ranked within (year, quarter): groups hold one row per station, a bounded size.
    w = Window.partitionBy("year", "quarter").orderBy(F.col("rentals").desc(), F.col("station_name").asc())
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top).select(
        F.col("year").cast("int"), F.col("quarter").cast("int"), F.col("rank").cast("int"), "station_name",
        "rentals")


def station_peak_concurrency(rentals: DataFrame, stations: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per station and start date: the most of that day's rides in progress at one instant.

    A sweep over start (+1) and end (-1) events in time order, ends before
    starts at the same instant (half-open intervals); the peak is the largest
    running total.
    """
    rides = rentals.filter(F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time"))).select(
        "rental_id", "station_name", F.col("start_time").cast("date").alias("date"), "start_time", "end_time")
    events = rides.select("station_name", "date", "rental_id", F.explode(F.array(
        F.struct(F.col("start_time").alias("t"), F.lit(1).alias("kind"), F.lit(1).cast("long").alias("delta")),
        F.struct(F.col("end_time").alias("t"), F.lit(0).alias("kind"), F.lit(-1).cast("long").alias("delta")),
    )).alias("e")).select("station_name", "date", "rental_id", "e.*")
    run = running(events, ["station_name", "date"], ["t", "kind", "rental_id"], "delta", "sum", inclusive=True,
                  out="_open", partitions=partitions)
    peak = run.groupBy("station_name", "date").agg(F.greatest(F.max("_open"), F.lit(0)).alias("peak"))
    cap = stations.select("station_name", "capacity")
    return peak.join(cap, "station_name", "left").select(
        "station_name", "date", F.col("peak").cast("long"), "capacity",
        F.when(F.col("capacity") != 0, F.col("peak") / F.col("capacity")).cast("double").alias("peak_ratio"))


def hourly_demand_profile(rentals: DataFrame) -> DataFrame:
    """Rentals per weekday (1 Monday) and hour, with each cell's share of all rentals."""
    per = rentals.groupBy((F.weekday("start_time") + 1).alias("weekday"), F.hour("start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("rentals"))
    # At most 168 cells: the grand total is taken over the aggregated table.
    total = Window.partitionBy()
    return per.select(F.col("weekday").cast("int"), F.col("hour").cast("int"), "rentals",
                      (F.col("rentals") / F.sum("rentals").over(total)).cast("double").alias("share"))


def weekend_weekday_split(rentals: DataFrame) -> DataFrame:
    """Rentals and mean exact minutes per quarter, split by the Friday-Saturday weekend flag."""
    closed = F.when(F.col("end_time").isNotNull(), _exact_minutes_double())
    d = F.col("start_time").cast("date")
    return rentals.groupBy(F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                           is_weekend(d).alias("is_weekend")).agg(
        F.count(F.lit(1)).alias("rentals"), F.avg(closed).alias("mean_minutes")
    ).select(F.col("year").cast("int"), F.col("quarter").cast("int"), "is_weekend", "rentals", "mean_minutes")


def rental_duration_histogram(rentals: DataFrame, width: int = 5, cap: int = 240) -> DataFrame:
    """Closed rides per five-minute bin of exact minutes, 240 minutes and more pooled."""
    minutes = elapsed_seconds("start_time", "end_time") / F.lit(60)
    bin_start = F.when(minutes >= cap, F.lit(cap)).otherwise((F.floor(minutes / width) * width))
    return (rentals.filter(F.col("end_time").isNotNull())
            .groupBy(bin_start.cast("int").alias("bin_start")).agg(F.count(F.lit(1)).alias("rentals")))


# (name, numerator, denominator): percentile p = numerator / denominator.
PERCENTILES = (("p50", 50, 100), ("p90", 90, 100), ("p99", 99, 100))


def duration_percentiles_by_station(rentals: DataFrame, partitions: int | None = None) -> DataFrame:
    """Exact percentiles: the smallest minute value whose 1-based position is at least p * n.

    Positions come from a range-partitioned running count, so a busy
    station is not sorted in one task; the target position ceil(p * n) is
    integer arithmetic.
    """
    m = rentals.filter(F.col("end_time").isNotNull()).select(
        "station_name", "rental_id", _exact_minutes_double().alias("minutes"))
    pos = positions(m, ["station_name"], ["minutes", "rental_id"], "_pos", partitions)
    n = m.groupBy("station_name").agg(F.count(F.lit(1)).alias("rides"))
    j = pos.join(n, "station_name")
    aggs = []
    for name, num, den in PERCENTILES:
        target = F.greatest(F.lit(1), F.floor((F.col("rides") * num + den - 1) / den))
        aggs.append(F.max(F.when(F.col("_pos") == target, F.col("minutes"))).alias(name))
    return j.groupBy("station_name", "rides").agg(*aggs)


# ------------------------------------------------------------ bikes

def bike_usage_monthly(rentals: DataFrame) -> DataFrame:
    """Per bike and month of start: rentals and minutes ridden (rounded once)."""
    return rentals.groupBy("bike_serial_number", F.year("start_time").alias("year"),
                           F.month("start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals"), _sum_minutes(_closed_seconds()).alias("ridden_minutes"),
    ).select("bike_serial_number", F.col("year").cast("int"), F.col("month").cast("int"), "rentals",
             "ridden_minutes")


def bike_idle_days(bikes: DataFrame, rentals: DataFrame, as_of: dt.date) -> DataFrame:
    """Per bike: the last end of a closed ride and the days from it to ``as_of``."""
    last = rentals.filter(F.col("end_time").isNotNull()).groupBy("bike_serial_number").agg(
        F.max("end_time").alias("last_end"))
    return bikes.select("bike_serial_number").join(last, "bike_serial_number", "left").select(
        "bike_serial_number", "last_end",
        elapsed_days(F.col("last_end").cast("date"), F.lit(as_of).cast("date")).alias("idle_days"))


def overlapping_bike_rentals(rentals: DataFrame) -> DataFrame:
    """Pairs of closed rides of one bike whose intervals overlap, with the overlap in seconds."""
    closed = rentals.filter(F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time")))
    pairs = overlapping_pairs(closed, "bike_serial_number", "rental_id", "start_time", "end_time")
    overlap = elapsed_seconds(F.greatest("start_time_a", "start_time_b"), F.least("end_time_a", "end_time_b"))
    return pairs.select("bike_serial_number", F.col("rental_id_a"), F.col("rental_id_b"),
                        overlap.cast("long").alias("overlap_seconds"))


def open_rentals_as_of(rentals: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rentals in progress at the wall-clock moment ``as_of``."""
    # Built from text, so the wall-clock moment never passes through a time zone.
    t = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return rentals.filter((F.col("start_time") <= t) & (F.col("end_time").isNull() | (F.col("end_time") > t))).select(
        "rental_id", "user_phone", "bike_serial_number", "station_name", "start_time", "end_time")


def station_flow_matrix(rentals: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rides between each pair of stations, and their share of the rides that leave the first.

    A ride ends where its bike's next rental starts; a bike's last ride has no
    end and isn't counted.  The latest earlier rental of a bike is a running
    max in start order, so a bike with very many rentals is no single task.
    """
    start = F.struct("start_time", "rental_id", "station_name")
    r = rentals.select("bike_serial_number", "start_time", "rental_id", "station_name")
    moves = running(r, ["bike_serial_number"], ["start_time", "rental_id"], start, "max", out="_before",
                    partitions=partitions).filter(F.col("_before").isNotNull())
    rides = moves.groupBy(F.col("_before.station_name").alias("from_station"), F.col("station_name").alias("to_station")
                          ).agg(F.count(F.lit(1)).alias("rides"))
    leaving = F.sum("rides").over(Window.partitionBy("from_station"))
    return rides.withColumn("share", F.col("rides").cast("double") / leaving)


# ------------------------------------------------------------ job entry points

AS_OF_DATE = dt.date(2024, 12, 31)
AS_OF_MOMENT = dt.datetime(2024, 7, 1, 8, 0, 0)


def _acc(spark, base_dir, *tables):
    return accepted(spark, base_dir, tables)


def user_lifetime_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime rentals, minutes, spend and first and last ride per rider."""
    return user_lifetime_totals(_acc(spark, base_dir, "rentals")["rentals"])


def user_station_affinity_job(spark, base_dir):
    """Each rider's home station and its share of their rentals."""
    return user_station_affinity(_acc(spark, base_dir, "rentals")["rentals"])


def time_to_first_rental_job(spark, base_dir):
    """Days from registration to the first rental per rider."""
    a = _acc(spark, base_dir, "rentals")
    return time_to_first_rental(a["users"], a["rentals"])


def inactive_users_as_of_job(spark, base_dir, as_of: dt.date = AS_OF_DATE):
    """Riders without a rental start in the 90 days up to ``as_of`` (default 2024-12-31)."""
    a = _acc(spark, base_dir, "rentals")
    return inactive_users_as_of(a["users"], a["rentals"], as_of)


def registration_trend_job(spark, base_dir):
    """New riders per month with the running total."""
    return registration_trend(_acc(spark, base_dir, "users")["users"])


def user_cohort_retention_job(spark, base_dir):
    """Monthly retention of registration cohorts."""
    a = _acc(spark, base_dir, "rentals")
    return user_cohort_retention(a["users"], a["rentals"])


def user_age_band_usage_job(spark, base_dir):
    """Usage per rider age band at the time of the ride."""
    a = _acc(spark, base_dir, "rentals")
    return user_age_band_usage(a["users"], a["rentals"])


def user_trip_chains_job(spark, base_dir):
    """Each rider's rides grouped into chains at most 30 minutes apart."""
    return user_trip_chains(_acc(spark, base_dir, "rentals")["rentals"])


def station_daily_activity_job(spark, base_dir):
    """Daily activity per start station."""
    return station_daily_activity(_acc(spark, base_dir, "rentals")["rentals"])


def stations_without_rentals_job(spark, base_dir, year: int = 2024):
    """Stations without a rental in ``year`` (default 2024)."""
    a = _acc(spark, base_dir, "rentals")
    return stations_without_rentals(a["stations"], a["rentals"], year)


def top_stations_per_quarter_job(spark, base_dir):
    """The ten busiest start stations per quarter."""
    return top_stations_per_quarter(_acc(spark, base_dir, "rentals")["rentals"])


def station_peak_concurrency_job(spark, base_dir):
    """Peak rides in progress per station and day against dock capacity."""
    a = _acc(spark, base_dir, "rentals")
    return station_peak_concurrency(a["rentals"], a["stations"])


def hourly_demand_profile_job(spark, base_dir):
    """Demand by weekday and hour over the whole history."""
    return hourly_demand_profile(_acc(spark, base_dir, "rentals")["rentals"])


def weekend_weekday_split_job(spark, base_dir):
    """Rentals and ride length per quarter, weekend against weekday."""
    return weekend_weekday_split(_acc(spark, base_dir, "rentals")["rentals"])


def rental_duration_histogram_job(spark, base_dir):
    """Ride lengths in five-minute bins."""
    return rental_duration_histogram(_acc(spark, base_dir, "rentals")["rentals"])


def duration_percentiles_by_station_job(spark, base_dir):
    """Exact median, 90th and 99th percentile ride minutes per station."""
    return duration_percentiles_by_station(_acc(spark, base_dir, "rentals")["rentals"])


def bike_usage_monthly_job(spark, base_dir):
    """Rentals and minutes ridden per bike and month."""
    return bike_usage_monthly(_acc(spark, base_dir, "rentals")["rentals"])


def bike_idle_days_job(spark, base_dir, as_of: dt.date = AS_OF_DATE):
    """Days each bike has stood since its last completed ride, as of ``as_of``."""
    a = _acc(spark, base_dir, "rentals")
    return bike_idle_days(a["bikes"], a["rentals"], as_of)


def overlapping_bike_rentals_job(spark, base_dir):
    """Overlapping rides of the same bike, a sign of bad dock data."""
    return overlapping_bike_rentals(_acc(spark, base_dir, "rentals")["rentals"])


def open_rentals_as_of_job(spark, base_dir, as_of: dt.datetime = AS_OF_MOMENT):
    """Rentals in progress at ``as_of`` (default 2024-07-01 08:00:00)."""
    return open_rentals_as_of(_acc(spark, base_dir, "rentals")["rentals"], as_of)


def station_flow_matrix_job(spark, base_dir):
    """Where bikes go: rides between each pair of stations, to plan rebalancing."""
    return station_flow_matrix(_acc(spark, base_dir, "rentals")["rentals"])


# ---------------------------------------------------------------- equivalent DuckDB SQL, used by the tests

def _sql():
    from spokehouse.plans.loads import ACCEPTED_TABLES_SQL as A
    from spokehouse.plans.warehouse_jobs import round_us_to_minutes_sql as rnd

    r = ", r AS (SELECT *, epoch_us(end_time) - epoch_us(start_time) AS _us FROM acc_rentals)\n"
    closed_min = "(CASE WHEN end_time IS NOT NULL THEN _us / 60000000.0 END)"
    age = ("(year(start_time::DATE) - year(birth_date) - CASE WHEN month(start_time::DATE) < month(birth_date) "
           "OR (month(start_time::DATE) = month(birth_date) AND day(start_time::DATE) < day(birth_date)) "
           "THEN 1 ELSE 0 END)")
    band = (f"CASE WHEN {age} >= 65 THEN '65+' WHEN {age} >= 55 THEN '55-64' WHEN {age} >= 45 THEN '45-54' "
            f"WHEN {age} >= 35 THEN '35-44' WHEN {age} >= 25 THEN '25-34' WHEN {age} >= 18 THEN '18-24' "
            "ELSE 'under 18' END")
    q = {}
    q["user_lifetime_totals"] = A + r + f"""
SELECT user_phone, count(*)::BIGINT AS rentals, count(end_time)::BIGINT AS closed_rentals,
  {rnd("sum(_us)")}::BIGINT AS total_minutes, sum(total_price)::DECIMAL(20,2) AS total_price,
  min(start_time) AS first_start, max(start_time) AS last_start
FROM r GROUP BY user_phone"""
    q["user_station_affinity"] = A + """
, per AS (SELECT user_phone, station_name, count(*) AS n FROM acc_rentals GROUP BY ALL),
ranked AS (SELECT *, sum(n) OVER (PARTITION BY user_phone) AS total,
  row_number() OVER (PARTITION BY user_phone ORDER BY n DESC, station_name) AS rn FROM per)
SELECT user_phone, station_name AS home_station, n::BIGINT AS rentals_there, (n / total)::DOUBLE AS share
FROM ranked WHERE rn = 1"""
    q["time_to_first_rental"] = A + """
SELECT u.user_phone, u.registration_date, min(r.start_time) AS first_start,
  (min(r.start_time)::DATE - u.registration_date)::INT AS days_to_first
FROM acc_users u JOIN acc_rentals r USING (user_phone) GROUP BY u.user_phone, u.registration_date"""
    q["inactive_users_as_of"] = A + """
SELECT u.user_phone, max(r.start_time) AS last_start, (DATE '2024-12-31' - max(r.start_time)::DATE)::INT AS days_inactive
FROM acc_users u LEFT JOIN acc_rentals r USING (user_phone) GROUP BY u.user_phone
HAVING max(r.start_time) IS NULL OR DATE '2024-12-31' - max(r.start_time)::DATE >= 90"""
    q["registration_trend"] = A + """
SELECT month, new_users, (sum(new_users) OVER (ORDER BY month))::BIGINT AS cumulative_users
FROM (SELECT date_trunc('month', registration_date)::DATE AS month, count(*)::BIGINT AS new_users
      FROM acc_users GROUP BY 1)"""
    q["user_cohort_retention"] = A + """
, c AS (SELECT user_phone, date_trunc('month', registration_date)::DATE AS cohort_month FROM acc_users),
sz AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM c GROUP BY 1),
act AS (SELECT DISTINCT user_phone, date_trunc('month', start_time)::DATE AS m FROM acc_rentals),
j AS (SELECT c.cohort_month, ((year(m) - year(c.cohort_month)) * 12 + month(m) - month(c.cohort_month))::INT
        AS months_since, act.user_phone FROM act JOIN c USING (user_phone))
SELECT cohort_month, months_since, count(DISTINCT user_phone)::BIGINT AS active_users, cohort_size
FROM j JOIN sz USING (cohort_month) WHERE months_since >= 0 GROUP BY ALL"""
    q["user_age_band_usage"] = A + r + f"""
SELECT {band} AS age_band, count(*)::BIGINT AS rentals, count(DISTINCT user_phone)::BIGINT AS riders,
  avg({closed_min})::DOUBLE AS mean_minutes
FROM r JOIN acc_users USING (user_phone) GROUP BY 1"""
    q["user_trip_chains"] = A + """
, r AS (SELECT user_phone, rental_id, start_time,
          CASE WHEN end_time IS NULL OR end_time < start_time THEN start_time ELSE end_time END AS reach
        FROM acc_rentals),
p AS (SELECT *, max(reach) OVER (PARTITION BY user_phone ORDER BY start_time, rental_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r),
f AS (SELECT *, sum(CASE WHEN prior IS NULL OR start_time > prior + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_phone ORDER BY start_time, rental_id ROWS UNBOUNDED PRECEDING) AS chain FROM p)
SELECT user_phone, min(start_time) AS chain_start, max(reach) AS chain_end, count(*)::BIGINT AS rentals
FROM f GROUP BY user_phone, chain"""
    q["station_daily_activity"] = A + """
SELECT station_name, start_time::DATE AS date, count(*)::BIGINT AS rentals,
  count(DISTINCT user_phone)::BIGINT AS distinct_users, count(*) FILTER (WHERE end_time IS NULL)::BIGINT AS open_rentals,
  sum(total_price)::DECIMAL(20,2) AS revenue
FROM acc_rentals GROUP BY ALL"""
    q["stations_without_rentals"] = A + """
SELECT s.station_name, s.capacity, max(r.start_time) AS last_start
FROM acc_stations s LEFT JOIN acc_rentals r USING (station_name)
GROUP BY s.station_name, s.capacity HAVING count(*) FILTER (WHERE year(r.start_time) = 2024) = 0"""
    q["top_stations_per_quarter"] = A + """
SELECT year, quarter, rank, station_name, rentals FROM (
  SELECT *, (row_number() OVER (PARTITION BY year, quarter ORDER BY rentals DESC, station_name))::INT AS rank
  FROM (SELECT year(start_time)::INT AS year, quarter(start_time)::INT AS quarter, station_name,
          count(*)::BIGINT AS rentals FROM acc_rentals GROUP BY ALL)) WHERE rank <= 10"""
    q["station_peak_concurrency"] = A + """
, rides AS (SELECT rental_id, station_name, start_time::DATE AS date, start_time, end_time FROM acc_rentals
            WHERE end_time IS NOT NULL AND end_time >= start_time),
ev AS (SELECT station_name, date, rental_id, start_time AS t, 1 AS kind, 1 AS delta FROM rides
       UNION ALL SELECT station_name, date, rental_id, end_time, 0, -1 FROM rides),
run AS (SELECT station_name, date, sum(delta) OVER (PARTITION BY station_name, date ORDER BY t, kind, rental_id
          ROWS UNBOUNDED PRECEDING) AS open_now FROM ev),
pk AS (SELECT station_name, date, greatest(max(open_now), 0)::BIGINT AS peak FROM run GROUP BY ALL)
SELECT pk.station_name, pk.date, pk.peak, s.capacity,
  CASE WHEN s.capacity <> 0 THEN pk.peak / s.capacity END::DOUBLE AS peak_ratio
FROM pk LEFT JOIN acc_stations s USING (station_name)"""
    q["hourly_demand_profile"] = A + """
SELECT isodow(start_time)::INT AS weekday, hour(start_time)::INT AS hour, count(*)::BIGINT AS rentals,
  (count(*) / sum(count(*)) OVER ())::DOUBLE AS share
FROM acc_rentals GROUP BY ALL"""
    q["weekend_weekday_split"] = A + r + f"""
SELECT year(start_time::DATE)::INT AS year, quarter(start_time::DATE)::INT AS quarter,
  isodow(start_time::DATE) IN (5, 6) AS is_weekend, count(*)::BIGINT AS rentals, avg({closed_min})::DOUBLE AS mean_minutes
FROM r GROUP BY ALL"""
    q["rental_duration_histogram"] = A + r + """
SELECT (CASE WHEN _us >= 14400000000 THEN 240 ELSE floor(_us / 300000000.0) * 5 END)::INT AS bin_start,
  count(*)::BIGINT AS rentals
FROM r WHERE end_time IS NOT NULL GROUP BY 1"""
    q["duration_percentiles_by_station"] = A + r + """
, m AS (SELECT station_name, rental_id, _us / 60000000.0 AS minutes FROM r WHERE end_time IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY station_name ORDER BY minutes, rental_id) AS pos,
        count(*) OVER (PARTITION BY station_name) AS n FROM m)
SELECT station_name, n::BIGINT AS rides,
  max(minutes) FILTER (WHERE pos = greatest(1, (n * 50 + 99) // 100))::DOUBLE AS p50,
  max(minutes) FILTER (WHERE pos = greatest(1, (n * 90 + 99) // 100))::DOUBLE AS p90,
  max(minutes) FILTER (WHERE pos = greatest(1, (n * 99 + 99) // 100))::DOUBLE AS p99
FROM p GROUP BY station_name, n"""
    q["bike_usage_monthly"] = A + r + f"""
SELECT bike_serial_number, year(start_time)::INT AS year, month(start_time)::INT AS month, count(*)::BIGINT AS rentals,
  {rnd("sum(CASE WHEN end_time IS NOT NULL THEN _us END)")}::BIGINT AS ridden_minutes
FROM r GROUP BY ALL"""
    q["bike_idle_days"] = A + """
SELECT b.bike_serial_number, max(r.end_time) AS last_end, (DATE '2024-12-31' - max(r.end_time)::DATE)::INT AS idle_days
FROM acc_bikes b LEFT JOIN acc_rentals r ON r.bike_serial_number = b.bike_serial_number AND r.end_time IS NOT NULL
GROUP BY b.bike_serial_number"""
    q["overlapping_bike_rentals"] = A + """
, c AS (SELECT * FROM acc_rentals WHERE end_time IS NOT NULL AND end_time >= start_time)
SELECT a.bike_serial_number, a.rental_id AS rental_id_a, b.rental_id AS rental_id_b,
  ((epoch_us(least(a.end_time, b.end_time)) - epoch_us(greatest(a.start_time, b.start_time))) // 1000000)::BIGINT
    AS overlap_seconds
FROM c a JOIN c b ON a.bike_serial_number = b.bike_serial_number AND a.rental_id < b.rental_id
WHERE a.start_time < b.end_time AND b.start_time < a.end_time"""
    q["open_rentals_as_of"] = A + """
SELECT rental_id, user_phone, bike_serial_number, station_name, start_time, end_time FROM acc_rentals
WHERE start_time <= TIMESTAMP '2024-07-01 08:00:00' AND (end_time IS NULL OR end_time > TIMESTAMP '2024-07-01 08:00:00')"""
    q["station_flow_matrix"] = A + """
, m AS (SELECT station_name AS from_station,
          lead(station_name) OVER (PARTITION BY bike_serial_number ORDER BY start_time, rental_id) AS to_station
        FROM acc_rentals)
SELECT from_station, to_station, count(*)::BIGINT AS rides,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY from_station) AS share
FROM m WHERE to_station IS NOT NULL GROUP BY from_station, to_station"""
    return q


DUCKDB_SQL = _sql()
