"""Fact rows for one year, with lifetime totals.

The order of steps decides the result:

1. Totals over **all** accepted rows, every year and status: per user for
   rentals, per bike for maintenance.  They are aggregates joined back on the
   key (combined map-side, so a hot user or bike is no single-task window).
   A refresh passes the sums that ``lifetime`` keeps; else all rows are summed.
2. Surrogate ids are looked up in the dimensions.
3. Rows are kept for the target year (and, for rentals, bike statuses as
   recorded in ``dim_bikes``, case-sensitive).
4. An optional guard skips candidates already loaded (``skip_loaded``).

The ``total_*`` columns repeat the whole key's totals on every row; they
must never be summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import elapsed_days, elapsed_minutes, round_half_away, to_calendar_date
from spokehouse.operators.constraints import failure_reasons
from spokehouse.operators.joins import lookup_keys, skip_loaded
from spokehouse.plans import lifetime
from spokehouse.plans.loads import IGNORED, REJECTED, STATUS
from spokehouse.specs import MAINTENANCE, MONEY, RENTALS

DEFAULT_YEAR = 2024
DEFAULT_STATUSES = ("available",)

RENTAL_MATCH = ["user_id", "bike_id", "station_id", "time_id", "duration_minutes"]
MAINTENANCE_MATCH = ["bike_id", "station_id", "time_id", "duration_days"]


def _in_year(column: str, year: int, kind: str) -> Column:
    """A range of values, which Parquet scans can use to skip data."""
    first = lambda y: F.lit(f"{y:04d}-01-01").cast(kind)
    return (F.col(column) >= first(year)) & (F.col(column) < first(year + 1))


def rider_totals(sums: DataFrame) -> DataFrame:
    """Lifetime totals per rider, whose phone is ``_tu``, from sums of rentals."""
    return sums.select(
        F.col("user_phone").alias("_tu"),
        F.col("rows").cast("int").alias("total_rentals_count"),
        round_half_away(lifetime.total("seconds") / F.lit(60)).cast("int").alias("total_rentals_duration"),
        lifetime.total("price").cast(MONEY).alias("total_rentals_price"),
    )


def bike_totals(sums: DataFrame) -> DataFrame:
    """Lifetime totals per bike, whose serial is ``_tb``, from sums of maintenance jobs."""
    return sums.select(
        F.col("bike_serial_number").alias("_tb"),
        F.col("rows").cast("int").alias("total_bikes_in_maintenance"),
        lifetime.total("cost").cast(MONEY).alias("total_maintenance_cost"),
        lifetime.total("days").cast("int").alias("total_maintenance_duration"),
    )


def rental_candidates(rentals: DataFrame, dims: dict[str, DataFrame], year: int = DEFAULT_YEAR,
                      statuses: tuple[str, ...] = DEFAULT_STATUSES, with_totals: bool = True,
                      sums: DataFrame | None = None) -> DataFrame:
    """Rental fact candidates with natural keys, ids, and ``duration_exact`` (unrounded minutes).

    Without a user dimension, riders are told apart by their phones.
    With ``sums`` of all rentals, or without totals, other years aren't read.
    Without totals, the lifetime columns are null.
    """
    in_year = rentals.filter(_in_year("start_time", year, "timestamp_ntz")).select(
        F.col("rental_id").alias("source_rental_id"), "user_phone", "bike_serial_number", "station_name",
        to_calendar_date("start_time").alias("date"),
        elapsed_minutes("start_time", "end_time").alias("duration_exact"),
    )
    bikes = dims["dim_bikes"].filter(F.col("status").isin(*statuses))
    df = in_year.join(bikes.select(F.col("bike_serial_number").alias("_bs"), "bike_id"),
                      in_year["bike_serial_number"] == F.col("_bs"), "inner").drop("_bs")
    df = lookup_keys(df, dims["dim_users"], "user_phone", "user_id") if "dim_users" in dims else df.withColumn(
        "user_id", F.col("user_phone"))
    df = lookup_keys(df, dims["dim_stations"], "station_name", "station_id")
    df = lookup_keys(df, dims["dim_time"], "date", "time_id")
    if with_totals:
        totals = rider_totals(lifetime.sums(rentals, RENTALS.name) if sums is None else sums)
        df = df.join(totals, df["user_phone"].eqNullSafe(totals["_tu"]), "left").drop("_tu")
    else:
        df = df.withColumns({"total_rentals_count": F.lit(None).cast("int"),
                             "total_rentals_duration": F.lit(None).cast("int"),
                             "total_rentals_price": F.lit(None).cast(MONEY)})
    return df.select(
        "user_id", "bike_id", "station_id", "time_id", "user_phone", "bike_serial_number", "station_name", "date",
        round_half_away(F.col("duration_exact")).cast("int").alias("duration_minutes"),
        "total_rentals_count", "total_rentals_duration", "total_rentals_price", "source_rental_id", "duration_exact",
    )


def new_rental_facts(rentals: DataFrame, dims: dict[str, DataFrame], existing: DataFrame | None = None,
                     year: int = DEFAULT_YEAR, statuses: tuple[str, ...] = DEFAULT_STATUSES,
                     strict: bool = False, sums: DataFrame | None = None) -> DataFrame:
    """Rental facts to append to the year's ``existing`` ones.

    The default guard compares stored whole minutes with the candidate's
    unrounded minutes using ``=``, so a half-minute or open rental is added
    again on every run.  ``strict`` compares rounded minutes, NULL equal to
    NULL, so a rerun adds nothing.
    """
    cand = rental_candidates(rentals, dims, year, statuses, sums=sums)
    if existing is not None:
        cmp = {} if strict else {"duration_minutes": "duration_exact"}
        cand = skip_loaded(cand, existing, RENTAL_MATCH, cmp, null_safe=strict)
    return cand.drop("duration_exact")


def rental_outcomes(classified: DataFrame, bikes: DataFrame, year: int = DEFAULT_YEAR,
                    statuses: tuple[str, ...] = DEFAULT_STATUSES) -> DataFrame:
    """Per station name as exported and outcome: how many exported rentals had it, and their prices.

    ``classified`` is the export as ``loads.classify`` returns it, ``bikes``
    the accepted bikes.  A row that reaches the year's facts is 'reported'.
    """
    status = bikes.select(F.col("bike_serial_number").alias("_bs"), F.col("status").alias("_bike_status"))
    rows = classified.join(status, classified["bike_serial_number"] == F.col("_bs"), "left")
    outcome = (F.when(failure_reasons(RENTALS).isNotNull(), "invalid")
               .when(F.col(STATUS) == IGNORED, "repeated")
               .when(F.col(STATUS) == REJECTED, "unknown reference")
               .when(~_in_year("start_time", year, "timestamp_ntz"), "other year")
               .when(~F.col("_bike_status").isin(*statuses), "bike not available")
               .otherwise("reported"))
    return rows.groupBy("station_name", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("exported_rows"), F.sum("total_price").cast("decimal(20,2)").alias("price"))


def maintenance_candidates(maintenance: DataFrame, dims: dict[str, DataFrame], year: int = DEFAULT_YEAR,
                           with_totals: bool = True, sums: DataFrame | None = None) -> DataFrame:
    """Maintenance fact candidates for one year with natural keys, ids and, as for rentals, lifetime totals."""
    in_year = maintenance.filter(_in_year("date_start", year, "date")).select(
        "bike_serial_number", "station_name", to_calendar_date("date_start").alias("date"),
        elapsed_days("date_start", "date_end").alias("duration_days"),
    )
    df = lookup_keys(in_year, dims["dim_bikes"], "bike_serial_number", "bike_id")
    df = lookup_keys(df, dims["dim_stations"], "station_name", "station_id")
    df = lookup_keys(df, dims["dim_time"], "date", "time_id").filter(F.col("time_id").isNotNull())
    if with_totals:
        totals = bike_totals(lifetime.sums(maintenance, MAINTENANCE.name) if sums is None else sums)
        df = df.join(totals, df["bike_serial_number"].eqNullSafe(totals["_tb"]), "left").drop("_tb")
    else:
        df = df.withColumns({"total_bikes_in_maintenance": F.lit(None).cast("int"),
                             "total_maintenance_cost": F.lit(None).cast(MONEY),
                             "total_maintenance_duration": F.lit(None).cast("int")})
    return df.select(
        "bike_id", "station_id", "time_id", "bike_serial_number", "station_name", "date",
        F.col("duration_days").cast("int").alias("duration_days"),
        "total_bikes_in_maintenance", "total_maintenance_cost", "total_maintenance_duration",
    )


def new_maintenance_facts(maintenance: DataFrame, dims: dict[str, DataFrame], existing: DataFrame | None = None,
                          year: int = DEFAULT_YEAR, strict: bool = False, sums: DataFrame | None = None) -> DataFrame:
    """Maintenance facts to append, for any bike status; the guard works as for rentals."""
    cand = maintenance_candidates(maintenance, dims, year, sums=sums)
    if existing is not None:
        cand = skip_loaded(cand, existing, MAINTENANCE_MATCH, null_safe=strict)
    return cand
