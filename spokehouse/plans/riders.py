"""Distinct riders for any choice of quarters and stations, from bitmaps that add up.

Distinct counts of single quarters can't be added: a rider may be in several.
Sets of riders can.  Each stored batch of rental facts gets, once, a bitmap of
its riders' ids for each quarter and station; a report merges the bitmaps it
needs and counts their bits, and never reads the facts again.  Ids are cut
into ranges, so that a bitmap has a fixed size however many riders there are.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.sources.store import TableStore
from spokehouse.specs import DIM_STATIONS, DIM_TIME, FACT_RENTALS

QUARTERS = (1, 2, 3, 4)
ALL_CHOICES = tuple(choice for size in QUARTERS for choice in combinations(QUARTERS, size))


def rider_sets(facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """(quarter, station_id, id_range, rentals, riders): rental facts and a bitmap of their riders' ids."""
    return facts.select("time_id", "station_id", "user_id").join(dim_time.select("time_id", "quarter"), "time_id").groupBy(
        F.col("quarter").cast("int").alias("quarter"), "station_id", F.bitmap_bucket_number("user_id").alias("id_range")
    ).agg(F.count(F.lit(1)).alias("rentals"), F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("riders"))


def merged(sets: DataFrame, *by: str) -> DataFrame:
    """The sets' union for each value of the columns ``by`` and range of ids."""
    return sets.groupBy(*by, "id_range").agg(F.sum("rentals").alias("rentals"), F.bitmap_or_agg("riders").alias("riders"))


def counted(sets: DataFrame, *by: str) -> DataFrame:
    """Rentals and distinct riders for each value of the columns ``by``, which have one set for each range of ids."""
    return sets.groupBy(*by).agg(F.sum("rentals").alias("rental_count"),
                                 F.sum(F.bitmap_count("riders")).alias("distinct_users"))


def stored_rider_sets(warehouse: TableStore, year: int) -> DataFrame | None:
    """The rider sets of one year's rental facts; batches that have none yet get theirs first."""
    dates = warehouse.read(DIM_TIME)
    return warehouse.summaries(FACT_RENTALS, lambda facts: rider_sets(facts, dates), "fact_rentals_riders", part=year)


def report_distinct_riders(warehouse: TableStore, year: int, choices=ALL_CHOICES, stations=None) -> DataFrame:
    """(quarters, station_name, rental_count, distinct_users) per choice of quarters: each station, and all together.

    ``stations`` limits the report to some stations, also in the rows for all
    together, which have no station name.
    """
    spark = warehouse.spark
    sets = stored_rider_sets(warehouse, year)
    if sets is None:
        return spark.createDataFrame([], "quarters string, station_name string, rental_count long, distinct_users long")
    names = warehouse.read(DIM_STATIONS).select("station_id", "station_name")
    if stations:
        sets = sets.join(names.filter(F.col("station_name").isin(*stations)), "station_id", "left_semi")
    chosen = F.explode(F.array(*(F.struct(F.lit(",".join(map(str, choice))).alias("quarters"),
                                          F.array(*map(F.lit, choice)).alias("members")) for choice in choices)))

    def by_choice(sets: DataFrame, *by: str) -> DataFrame:
        sets = sets.select("*", chosen.alias("choice")).filter(F.array_contains("choice.members", F.col("quarter")))
        return counted(merged(sets.withColumn("quarters", F.col("choice.quarters")), "quarters", *by), "quarters", *by)

    by_station = by_choice(merged(sets, "quarter", "station_id"), "station_id").join(names, "station_id", "left")
    together = by_choice(merged(sets, "quarter")).withColumn("station_name", F.lit(None).cast("string"))
    columns = ["quarters", "station_name", "rental_count", "distinct_users"]
    return by_station.select(*columns).unionByName(together.select(*columns))
