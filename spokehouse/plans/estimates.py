"""Approximate answers and samples for cheap dashboards and audits.

Sketches are mergeable aggregates: each task builds a partial sketch and only
sketches cross the shuffle, so a hot station or rider costs one sketch, not
its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import elapsed_seconds, month_start
from spokehouse.operators.ordered import positions
from spokehouse.plans.inputs import accepted

# Theta sketch size (log2 of nominal entries): exact up to 16,384 distinct
# values per group, about 0.8% relative standard error beyond.
THETA_LG_ENTRIES = 14

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_by_station_month(rentals: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated distinct riders per start station and month (exact below the sketch size)."""
    sketch = F.theta_sketch_agg(F.col("user_phone"), lg_entries)
    return rentals.groupBy("station_name", month_start("start_time").alias("month")).agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("approx_users"))


def approx_duration_quantiles_by_station(rentals: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile ride minutes per station, with exact ride counts."""
    minutes = (elapsed_seconds("start_time", "end_time") / F.lit(60)).cast("double")
    closed = rentals.filter(F.col("end_time").isNotNull()).select("station_name", minutes.alias("m"))
    q = F.percentile_approx("m", [0.5, 0.9, 0.99], accuracy)
    return closed.groupBy("station_name").agg(F.count(F.lit(1)).alias("rides"), q.alias("q")).select(
        "station_name", "rides", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_users(rentals: DataFrame, share: float = 0.01) -> DataFrame:
    """Riders holding at least ``share`` of all rentals.

    Counts per rider are combined map-side (one partial count per task and
    rider), so the shuffle carries at most one row per rider and task.  The
    per-rider counts are written once; the grand total is summed from them.
    Counts are exact, well inside any stated error bound.
    """
    from spokehouse.sources.store import stage

    per = stage(rentals.groupBy("user_phone").agg(F.count(F.lit(1)).alias("n")), "rentals-per-user")
    total = per.agg(F.sum("n")).first()[0] or 0
    return per.filter(F.col("n") >= F.lit(share * total)).select(
        "user_phone", F.col("n").cast("double").alias("approx_rentals"))


def stratified_rental_sample(rentals: DataFrame, seed: int = 42, per_hundred: int = 1,
                             partitions: int | None = None) -> DataFrame:
    """Exactly ceil(n * per_hundred / 100) rentals of each station, drawn uniformly.

    Every rental gets a pseudo-random key from a hash of (seed, rental_id);
    the lowest keys of each station form the sample, which is a uniformly
    random subset of that size and repeatable for the same seed.  Positions
    come from a range-partitioned running count, so a busy station is not
    ranked in one task.
    """
    keyed = rentals.select("rental_id", "station_name",
                           F.xxhash64(F.lit(seed), F.col("rental_id")).alias("_key"))
    ranked = positions(keyed, ["station_name"], ["_key", "rental_id"], "_pos", partitions)
    n = keyed.groupBy("station_name").agg(F.count(F.lit(1)).alias("_n"))
    quota = F.floor((F.col("_n") * per_hundred + 99) / 100)
    return ranked.join(n, "station_name").filter(F.col("_pos") <= quota).select("rental_id", "station_name")


# ------------------------------------------------------------ job entry points

def _rentals(spark, base_dir):
    return accepted(spark, base_dir, ("rentals",))["rentals"]


def approx_distinct_users_by_station_month_job(spark, base_dir):
    """Estimated distinct riders per station and month over the accepted rentals."""
    return approx_distinct_users_by_station_month(_rentals(spark, base_dir))


def approx_duration_quantiles_by_station_job(spark, base_dir):
    """Approximate ride-length percentiles per station over the accepted rentals."""
    return approx_duration_quantiles_by_station(_rentals(spark, base_dir))


def heavy_hitter_users_job(spark, base_dir):
    """Riders with at least 1% of the accepted rentals."""
    return heavy_hitter_users(_rentals(spark, base_dir))


def stratified_rental_sample_job(spark, base_dir, seed: int = 42):
    """A repeatable one-percent sample of each station's accepted rentals."""
    return stratified_rental_sample(_rentals(spark, base_dir), seed)


# ---------------------------------------------------------------- equivalent DuckDB SQL, used by the tests
# The exact answers the estimates approximate; the tests check the stated
# error bounds against them rather than equality.

def _sql():
    from spokehouse.plans.loads import ACCEPTED_TABLES_SQL as A

    return {
        "exact_distinct_users_by_station_month": A + """
SELECT station_name, date_trunc('month', start_time)::DATE AS month, count(DISTINCT user_phone)::BIGINT AS users
FROM acc_rentals GROUP BY ALL""",
        "exact_rentals_per_user": A + """
SELECT user_phone, count(*)::BIGINT AS rentals, sum(count(*)) OVER ()::BIGINT AS total FROM acc_rentals GROUP BY 1""",
    }


DUCKDB_SQL = _sql()
