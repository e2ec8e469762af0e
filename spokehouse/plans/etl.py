"""The warehouse refresh.

One run loads the raw exports into the operational store, then appends to
the warehouse: the five dimensions first, then the two facts, which are kept by
year.  Tables that don't need each other are written side by side.  Every append
is one batch named by the run id, so

* a table already written by this run is detected and not written again,
  which is how a stopped run resumes;
* a batch that stopped half-way is never visible (see ``TableStore``);
* dimensions are written before facts, so a resumed run never leaves fact
  rows pointing at missing dimension rows;
* a run that wrote every table publishes them together, so those who read the
  published version see all tables before the run or all after it.

Facts read the fact table before writing to it: the candidates are
materialised before the append, so the guard never sees its own output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.keys import with_new_keys
from spokehouse.plans import lifetime
from spokehouse.plans.dimensions import (
    new_dim_bike_types,
    new_dim_bikes,
    new_dim_stations,
    new_dim_time,
    new_dim_users,
)
from spokehouse.plans.facts import DEFAULT_STATUSES, DEFAULT_YEAR, new_maintenance_facts, new_rental_facts
from spokehouse.plans.loads import LoadCounts, load_sources
from spokehouse.session import run_together
from spokehouse.sources.store import TableStore
from spokehouse.specs import (
    DIM_BIKE_TYPES,
    DIM_BIKES,
    DIM_STATIONS,
    DIM_TIME,
    DIM_USERS,
    DIMENSIONS,
    FACT_MAINTENANCE,
    FACT_RENTALS,
    FACTS,
    MAINTENANCE,
    OPERATIONAL,
    RENTALS,
    WAREHOUSE,
    TableSpec,
)

STEPS = ("dim_users", "dim_bike_types", "dim_bikes", "dim_stations", "dim_time", "fact_rentals", "fact_maintenance")


#: Ids of runs that wrote every table.
FINISHED = "finished_runs"


@dataclass
class RefreshResult:
    run_id: str
    loads: list[LoadCounts] = field(default_factory=list)
    added: dict[str, int] = field(default_factory=dict)  # rows appended by this run
    skipped: list[str] = field(default_factory=list)  # tables this run had already written


def _append_keyed(store: TableStore, spec: TableSpec, rows: Callable[[], DataFrame], run_id: str,
                  part: int | None = None) -> int | None:
    """Append ``rows`` with new ids; return their number, or None if this run had written the table before."""
    if store.has_batch(spec.name, run_id):
        return None
    keyed = with_new_keys(rows(), spec.id_column, store.read(spec)).select(*spec.names)
    return store.count_batch(store.append(keyed, spec, run_id, part=part))


def refresh_warehouse(ops: dict[str, DataFrame], warehouse: TableStore, run_id: str,
                      year: int = DEFAULT_YEAR, statuses: tuple[str, ...] = DEFAULT_STATUSES,
                      as_of: dt.date | None = None, strict: bool = False,
                      steps: tuple[str, ...] = STEPS, sums: dict[str, DataFrame] | None = None) -> RefreshResult:
    """Append this run's rows to the warehouse tables from accepted operational rows.

    A run that stopped resumes under its own id; the id of a finished run is
    refused.  Missing warehouse tables are created.  ``steps`` limits the run to some
    tables (in their fixed order); ``strict`` switches the fact guard to
    rounded, NULL-safe comparison so a rerun adds nothing.  ``sums`` holds the
    lifetime sums of rentals and jobs, if they are kept; else all rows are summed.
    """
    if warehouse.has_batch(FINISHED, run_id):
        raise ValueError(f"run {run_id} has finished; a new run needs a new id")
    for spec in WAREHOUSE:
        if spec.name not in steps:
            warehouse.ensure(spec)
    read, sums = warehouse.read, sums or {}
    dims = lambda: {s.name: read(s) for s in DIMENSIONS}
    # Each function is called after the tables it reads are written.
    builders = {
        DIM_USERS: lambda: new_dim_users(ops["users"], read(DIM_USERS)),
        DIM_BIKE_TYPES: lambda: new_dim_bike_types(ops["bike_types"], read(DIM_BIKE_TYPES)),
        DIM_BIKES: lambda: new_dim_bikes(ops["bikes"], read(DIM_BIKE_TYPES), read(DIM_BIKES), as_of),
        DIM_STATIONS: lambda: new_dim_stations(ops["stations"], read(DIM_STATIONS)),
        DIM_TIME: lambda: new_dim_time(ops["rentals"], ops["maintenance"], read(DIM_TIME)),
        FACT_RENTALS: lambda: new_rental_facts(
            ops["rentals"], dims(), read(FACT_RENTALS, part=year), year, statuses, strict, sums.get("rentals")),
        FACT_MAINTENANCE: lambda: new_maintenance_facts(
            ops["maintenance"], dims(), read(FACT_MAINTENANCE, part=year), year, strict, sums.get("maintenance")),
    }
    waits = {DIM_BIKES: (DIM_BIKE_TYPES.name,), **dict.fromkeys(FACTS, tuple(s.name for s in DIMENSIONS))}
    added = run_together(warehouse.spark, {spec.name: (waits.get(spec, ()), partial(
        _append_keyed, warehouse, spec, rows, run_id, year if spec in FACTS else None))
        for spec, rows in builders.items() if spec.name in steps})
    if set(steps) == set(STEPS):
        warehouse.append(warehouse.spark.createDataFrame([(run_id,)], "run_id string"), None, run_id, name=FINISHED)
        warehouse.publish()
    return RefreshResult(run_id, added={name: added[name] or 0 for name in STEPS if name in added},
                         skipped=[name for name in STEPS if name in added and added[name] is None])


def run_refresh(raw: dict[str, DataFrame], operational: TableStore, warehouse: TableStore, run_id: str,
                year: int = DEFAULT_YEAR, statuses: tuple[str, ...] = DEFAULT_STATUSES,
                as_of: dt.date | None = None, strict: bool = False, steps: tuple[str, ...] = STEPS) -> RefreshResult:
    """Load the raw exports, then refresh the warehouse from the operational tables."""
    loads = load_sources(raw, operational, run_id)
    ops = {s.name: operational.read(s) for s in OPERATIONAL}
    sums = run_together(operational.spark, {
        spec.name: ((), partial(lifetime.current, operational, spec))
        for spec, fact in ((RENTALS, FACT_RENTALS), (MAINTENANCE, FACT_MAINTENANCE)) if fact.name in steps})
    result = refresh_warehouse(ops, warehouse, run_id, year, statuses, as_of, strict, steps, sums)
    result.loads = loads
    return result


def orphan_counts(warehouse: TableStore) -> DataFrame:
    """Per warehouse table: row count and rows whose foreign ids match no dimension row."""
    rows = []
    for spec in WAREHOUSE:
        df = warehouse.read(spec)
        missing = F.lit(False)
        for fk in spec.foreign_keys:
            parent = warehouse.read(WAREHOUSE_SPECS[fk.parent])
            ids = parent.select(F.col(fk.parent_column).alias(f"_p_{fk.column}"), F.lit(True).alias(f"_f_{fk.column}"))
            df = df.join(ids.distinct(), df[fk.column] == F.col(f"_p_{fk.column}"), "left")
            missing = missing | (F.col(fk.column).isNotNull() & F.col(f"_f_{fk.column}").isNull())
        rows.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                           F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias("orphan_rows"))
                    .select(F.lit(spec.name).alias("table_name"), "row_count", "orphan_rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("table_name", F.col("row_count").cast("long"), F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"))


WAREHOUSE_SPECS = {s.name: s for s in WAREHOUSE}


def added_table(spark: SparkSession, first: RefreshResult, second: RefreshResult) -> DataFrame:
    """Rows added per warehouse table by two runs."""
    data = [(s.name, int(first.added.get(s.name, 0)), int(second.added.get(s.name, 0))) for s in WAREHOUSE]
    return spark.createDataFrame(data, "table_name string, first_run_added bigint, second_run_added bigint")
