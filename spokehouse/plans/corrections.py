"""Keeping loaded rental facts in line with rentals that were closed or corrected later.

A load keeps the first exported row of a rental, and a refresh only appends.
So a ride that was open when its fact was loaded keeps a null duration, and
its rider's totals grow stale.  The job here rewrites one year's facts from
the corrected rentals; the files of other years stay as they are.  Each fact
knows its source rental, which gives it its id back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import round_half_away
from spokehouse.operators.keys import with_new_keys
from spokehouse.plans import lifetime
from spokehouse.plans.dimensions import new_dim_time
from spokehouse.plans.facts import DEFAULT_STATUSES, DEFAULT_YEAR, rental_candidates
from spokehouse.plans.history import latest_rentals, upsert
from spokehouse.plans.loads import load_sources
from spokehouse.sources.store import TableStore, stage
from spokehouse.specs import DIM_TIME, DIMENSIONS, FACT_RENTALS, OPERATIONAL_BY_NAME, RENTALS

_CONTENT = ["user_id", "bike_id", "station_id", "time_id", "duration_minutes"]
_TOTALS = ["total_rentals_count", "total_rentals_duration", "total_rentals_price"]


def latest_accepted(exported: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """The latest exported version of each rental whose references match accepted parents in that version."""
    latest = latest_rentals(exported)
    for key in RENTALS.foreign_keys:
        parent = accepted[key.parent].select(F.col(key.parent_column).alias(key.column))
        latest = latest.join(parent, key.column, "left_semi")
    return latest


def corrected_rentals(exported: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """Accepted rentals, each in its latest exported version if that version's references match accepted parents."""
    return upsert(accepted["rentals"], latest_accepted(exported, accepted), "rental_id")


def totals_by_delivery(deliveries: list[DataFrame], corrections: DataFrame, store: TableStore) -> DataFrame:
    """Each rider's lifetime totals after every delivery of rentals, and after corrections at the end.

    ``store`` holds the rentals' parents.  A delivery's rentals are loaded and
    summed once; totals build on the sums stored before.  Returns (delivery,
    user_phone, rentals, total_minutes, total_price), deliveries counted from 1.
    """
    after = []
    for rentals in deliveries:
        load_sources({RENTALS.name: rentals}, store, "delivery", specs=[RENTALS])
        after.append(lifetime.current(store, RENTALS))
    parents = {key.parent: store.read(OPERATIONAL_BY_NAME[key.parent]) for key in RENTALS.foreign_keys}
    lifetime.replace_corrected(store, RENTALS, latest_accepted(corrections, parents))
    after.append(lifetime.current(store, RENTALS))
    return reduce(DataFrame.unionByName, [sums.select(
        F.lit(number).alias("delivery"), "user_phone", F.col("rows").alias("rentals"),
        round_half_away(lifetime.total("seconds") / F.lit(60)).cast("long").alias("total_minutes"),
        lifetime.total("price").cast("decimal(20,2)").alias("total_price")) for number, sums in enumerate(after, 1)])


def sync_rental_facts(rentals: DataFrame, maintenance: DataFrame, warehouse: TableStore, run_id: str,
                      year: int = DEFAULT_YEAR, statuses: tuple[str, ...] = DEFAULT_STATUSES) -> DataFrame:
    """Turn the year's rental facts into what a first load of ``rentals`` gives, and report each rental's change.

    Returns (rental_id, change, minutes_before, minutes_after,
    total_rentals_price) per rental with a fact before or after.  Facts that
    stay keep their ids; the files of other years aren't touched.  If a rental
    has several facts, the one with the smallest id stays.  A fact without a
    known source is replaced.  The new facts appear all at once, and a table
    in which nothing changed isn't written again.  The result is published.
    """
    dates = new_dim_time(rentals, maintenance, warehouse.read(DIM_TIME))
    warehouse.append(with_new_keys(dates, DIM_TIME.id_column, warehouse.read(DIM_TIME)), DIM_TIME, run_id)
    dims = {spec.name: warehouse.read(spec) for spec in DIMENSIONS}
    old = warehouse.read(FACT_RENTALS, part=year)
    before = old.filter(F.col("source_rental_id").isNotNull()).groupBy(F.col("source_rental_id").alias("_source")).agg(
        F.min(F.struct("rental_id", *_CONTENT, *_TOTALS)).alias("_old"))
    after = rental_candidates(rentals, dims, year, statuses).select("source_rental_id", *_CONTENT, *_TOTALS)

    equal = lambda names: F.forall(F.array(*(F.col(n).eqNullSafe(F.col(f"_old.{n}")) for n in names)), lambda x: x)
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("source_rental_id").isNull(), "removed")
              .when(equal(_CONTENT), "same").otherwise("changed"))
    both = after.join(before, F.col("source_rental_id") == F.col("_source"), "full").select(
        "*", change.alias("change"), equal(_TOTALS).alias("_same_totals"))
    both = stage(both, "rental-fact-changes")

    stale = both.filter((F.col("change") != "same") | ~F.col("_same_totals")).limit(1).count()
    if stale or old.count() != both.count():
        columns = [c for c in FACT_RENTALS.names if c != "rental_id"]
        kept = both.filter(F.col("change").isin("same", "changed")).select(F.col("_old.rental_id"), *columns)
        added = with_new_keys(both.filter(F.col("change") == "added").select(*columns), "rental_id",
                              warehouse.read(FACT_RENTALS))
        warehouse.replace(kept.unionByName(added), FACT_RENTALS, part=year)
    warehouse.publish()
    return both.select(F.coalesce("source_rental_id", "_source").alias("rental_id"), "change",
                       F.col("_old.duration_minutes").alias("minutes_before"),
                       F.col("duration_minutes").alias("minutes_after"), "total_rentals_price")
