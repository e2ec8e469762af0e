"""Runnable warehouse jobs: each takes a session and the folder of raw exports.

Loads and refreshes write to a fresh folder inside the session's shared
checkpoint folder and return what they wrote.  Dimension and fact jobs append
to a warehouse that the caller may pass; reports build their rows from the
accepted operational rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.plans import corrections, etl, loads, reports, riders
from spokehouse.plans.dimensions import calendar_rows
from spokehouse.plans.etl import WAREHOUSE_SPECS, refresh_warehouse
from spokehouse.plans.facts import (
    DEFAULT_STATUSES,
    DEFAULT_YEAR,
    maintenance_candidates,
    rental_candidates,
    rental_outcomes,
)
from spokehouse.plans.inputs import FIXED_AS_OF, accepted, raw
from spokehouse.session import scratch_path
from spokehouse.sources.store import TableStore, stage
from spokehouse.specs import OPERATIONAL, OPERATIONAL_BY_NAME

# ------------------------------------------------------------------ loads


def _ancestors(name: str) -> list[str]:
    seen: list[str] = []

    def walk(n):
        for p in OPERATIONAL_BY_NAME[n].parents:
            walk(p)
            if p not in seen:
                seen.append(p)

    walk(name)
    return seen


def load_one(spark: SparkSession, base_dir: str, table: str, strict: bool = False) -> DataFrame:
    """Load one raw export (after its parents) into a fresh operational store; return the table."""
    store = TableStore(spark, scratch_path(spark, "operational"))
    tables = raw(spark, base_dir, tuple(_ancestors(table)) + (table,))
    order = [s for s in OPERATIONAL if s.name in tables]
    loads.load_sources(tables, store, "load", strict=strict, specs=order)
    return store.read(OPERATIONAL_BY_NAME[table])


def load_bike_types(spark, base_dir):
    """Load the tariff export into a fresh operational store; return the accepted types."""
    return load_one(spark, base_dir, "bike_types")


def load_stations(spark, base_dir):
    """Load the station export (unique locations enforced); return the accepted stations."""
    return load_one(spark, base_dir, "stations")


def load_users(spark, base_dir):
    """Load the user export (dates parsed, unique e-mail enforced); return the accepted users."""
    return load_one(spark, base_dir, "users")


def load_bikes(spark, base_dir):
    """Load bike types, then the fleet export; return the accepted bikes."""
    return load_one(spark, base_dir, "bikes")


def load_rentals(spark, base_dir):
    """Load the rentals' parents, then the rental export; return the accepted rentals."""
    return load_one(spark, base_dir, "rentals")


def load_maintenance(spark, base_dir):
    """Load the jobs' parents, then the maintenance export; return the accepted jobs."""
    return load_one(spark, base_dir, "maintenance")


def load_payments(spark, base_dir):
    """Load the payments' ancestors, then the payment export; return the accepted payments."""
    return load_one(spark, base_dir, "payments")


def load_feedbacks(spark, base_dir):
    """Load the feedback's ancestors, then the feedback export; return the accepted feedback."""
    return load_one(spark, base_dir, "feedbacks")


def load_counts_frame(spark: SparkSession, counts: list[loads.LoadCounts]) -> DataFrame:
    """Load counts as a DataFrame: table_name, accepted, ignored, rejected."""
    data = [(c.table_name, int(c.accepted), int(c.ignored), int(c.rejected)) for c in counts]
    return spark.createDataFrame(data, "table_name string, accepted bigint, ignored bigint, rejected bigint")


def load_all_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all exports, parents first, into a fresh store: accepted / ignored / rejected per table."""
    store = TableStore(spark, scratch_path(spark, "operational"))
    counts = loads.load_sources(raw(spark, base_dir), store, "load")
    return load_counts_frame(spark, counts)


# Tables whose free text may hold line breaks: their CSV exports are read as multi-line records.
MULTILINE_CSV = ("maintenance", "feedbacks")


def read_csv_exports(spark: SparkSession, csv_dir: str, optional: tuple[str, ...] = ("feedbacks",)
                     ) -> dict[str, DataFrame]:
    """Raw rows of the CSV exports ``<csv_dir>/<table>.csv`` (files or folders of parts); optional ones may be missing."""
    from spokehouse.session import path_exists
    from spokehouse.sources.csv import read_csv_export

    out = {}
    for spec in OPERATIONAL:
        path = f"{csv_dir.rstrip('/')}/{spec.name}.csv"
        if spec.name in optional and not path_exists(spark, path):
            continue
        out[spec.name] = read_csv_export(spark, path, spec, multiline=spec.name in MULTILINE_CSV)
    return out


def csv_line_audit(spark: SparkSession, csv_dir: str) -> DataFrame:
    """(table_name, row_key, problem, records): every record of the CSV exports that would make a load fail."""
    from functools import reduce

    from spokehouse.session import path_exists
    from spokehouse.sources.csv import damaged_records

    paths = {spec: f"{csv_dir.rstrip('/')}/{spec.name}.csv" for spec in OPERATIONAL}
    return reduce(DataFrame.unionByName, [
        damaged_records(spark, path, spec, spec.name in MULTILINE_CSV).select(F.lit(spec.name).alias("table_name"), "*")
        for spec, path in paths.items() if path_exists(spark, path)])


def load_all_csv_sources(spark: SparkSession, csv_dir: str, strict: bool = False,
                         store: TableStore | None = None) -> DataFrame:
    """Load CSV exports, parents first, into a store: accepted / ignored / rejected per table.

    A damaged record fails the load.  A strict load checks all exports first, so that it then stores nothing.
    """
    if strict:
        damaged = csv_line_audit(spark, csv_dir).limit(1).collect()
        if damaged:
            raise loads.LoadRejected("{table_name} {row_key}: {problem}".format(**damaged[0].asDict()))
    store = store or TableStore(spark, scratch_path(spark, "operational"))
    counts = loads.load_sources(read_csv_exports(spark, csv_dir), store, "load")
    return load_counts_frame(spark, counts)


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all exports into a fresh store, then count quarantined rows per table and reason.

    A row failing several rules carries all its reasons, joined by '; '.
    """
    from functools import reduce

    store = TableStore(spark, scratch_path(spark, "operational"))
    loads.load_sources(raw(spark, base_dir), store, "load")
    parts = []
    for spec in OPERATIONAL:
        q = store.read_any(f"{spec.name}_rejected")
        if q is not None:
            parts.append(q.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(spec.name).alias("table_name"), "reason", "rows"))
    if not parts:
        return spark.createDataFrame([], "table_name string, reason string, rows bigint")
    return reduce(lambda a, b: a.unionByName(b), parts)


def import_operational_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the operational store, then read every table back with declared types as temp views.

    Reports row count and distinct first-column values per registered table.
    """
    from spokehouse.sources.snapshot import import_sources, snapshot_counts

    store = TableStore(spark, scratch_path(spark, "operational"))
    loads.load_sources(raw(spark, base_dir), store, "load")
    tables = import_sources(spark, lambda spec: store.read(spec), OPERATIONAL)
    return snapshot_counts(spark, tables)


# ------------------------------------------------------------- dimensions


def _refresh(spark, base_dir, inputs: tuple[str, ...], steps: tuple[str, ...], warehouse: TableStore | None,
             **settings) -> tuple[TableStore, DataFrame]:
    """Append to some warehouse tables; return the store and the rows added to the last of them."""
    warehouse = warehouse or TableStore(spark, scratch_path(spark, "warehouse"))
    run_id = uuid.uuid4().hex
    refresh_warehouse(accepted(spark, base_dir, inputs, materialise=len(steps) > 1), warehouse, run_id, steps=steps,
                      strict=True, **settings)
    return warehouse, warehouse.read_batch(WAREHOUSE_SPECS[steps[-1]], run_id)


def dim_users(spark, base_dir, warehouse: TableStore | None = None):
    """Append unseen users to the user dimension of ``warehouse`` (a new one by default); return the rows added."""
    return _refresh(spark, base_dir, ("users",), ("dim_users",), warehouse)[1]


def dim_bike_types(spark, base_dir, warehouse: TableStore | None = None):
    """Append unseen types to the bike type dimension; return the rows added."""
    return _refresh(spark, base_dir, ("bike_types",), ("dim_bike_types",), warehouse)[1]


def dim_bikes(spark, base_dir, as_of: dt.date = FIXED_AS_OF, warehouse: TableStore | None = None):
    """Append unseen bikes, linked to their types' ids and stamped ``as_of``; return the rows added."""
    return _refresh(spark, base_dir, ("bikes",), ("dim_bike_types", "dim_bikes"), warehouse, as_of=as_of)[1]


def dim_stations(spark, base_dir, warehouse: TableStore | None = None):
    """Append unseen stations to the station dimension; return the rows added."""
    return _refresh(spark, base_dir, ("stations",), ("dim_stations",), warehouse)[1]


def dim_time(spark, base_dir, warehouse: TableStore | None = None):
    """Append unseen start dates of rentals and jobs to the sparse calendar; return the rows added."""
    return _refresh(spark, base_dir, ("rentals", "maintenance"), ("dim_time",), warehouse)[1]


# ------------------------------------------------------------------ facts


_WAREHOUSE_INPUTS = ("users", "bike_types", "bikes", "stations", "rentals", "maintenance")
_DIMENSIONS = ("dim_users", "dim_bike_types", "dim_bikes", "dim_stations", "dim_time")


def _with_natural_keys(facts: DataFrame, warehouse: TableStore) -> DataFrame:
    """Fact rows with the keys that their dimension ids stand for."""
    for table, key, name in (("dim_users", "user_id", "user_phone"), ("dim_bikes", "bike_id", "bike_serial_number"),
                             ("dim_stations", "station_id", "station_name"), ("dim_time", "time_id", "date")):
        if key in facts.columns:
            facts = facts.join(warehouse.read(WAREHOUSE_SPECS[table]).select(key, name), key, "left")
    return facts


def fact_rentals(spark, base_dir, year: int = DEFAULT_YEAR, statuses=DEFAULT_STATUSES,
                 warehouse: TableStore | None = None):
    """Append one year's new rental facts, dimensions first; return the rows added, with natural keys."""
    warehouse, added = _refresh(spark, base_dir, _WAREHOUSE_INPUTS, (*_DIMENSIONS, "fact_rentals"), warehouse,
                                year=year, statuses=statuses, as_of=FIXED_AS_OF)
    return _with_natural_keys(added, warehouse).select(
        "rental_id", "user_id", "bike_id", "station_id", "time_id", "user_phone", "bike_serial_number", "station_name",
        "date", "duration_minutes", "total_rentals_count", "total_rentals_duration", "total_rentals_price")


def fact_maintenance(spark, base_dir, year: int = DEFAULT_YEAR, warehouse: TableStore | None = None):
    """Append one year's new maintenance facts, dimensions first; return the rows added, with natural keys."""
    warehouse, added = _refresh(spark, base_dir, _WAREHOUSE_INPUTS, (*_DIMENSIONS, "fact_maintenance"), warehouse,
                                year=year, as_of=FIXED_AS_OF)
    return _with_natural_keys(added, warehouse).select(
        "maintenance_id", "bike_id", "station_id", "time_id", "bike_serial_number", "station_name", "date",
        "duration_days", "total_bikes_in_maintenance", "total_maintenance_cost", "total_maintenance_duration")


def sync_rental_facts(spark, base_dir, year: int = DEFAULT_YEAR, statuses=DEFAULT_STATUSES,
                      warehouse: TableStore | None = None):
    """Bring rental facts in line with rentals closed or corrected after their first load; return what changed.

    Without a warehouse, a new one first gets the facts of the rentals as first exported.
    """
    ops = accepted(spark, base_dir, _WAREHOUSE_INPUTS, materialise=True)
    if warehouse is None:
        warehouse = TableStore(spark, scratch_path(spark, "warehouse"))
        refresh_warehouse(ops, warehouse, uuid.uuid4().hex, year, statuses, FIXED_AS_OF, strict=True,
                          steps=(*_DIMENSIONS, "fact_rentals"))
    exported = raw(spark, base_dir, ("rentals",))["rentals"]
    rentals = stage(corrections.corrected_rentals(exported, ops), "corrected-rentals")
    return corrections.sync_rental_facts(rentals, ops["maintenance"], warehouse, uuid.uuid4().hex, year, statuses)


def rental_facts_reconciliation(spark, base_dir, year: int = DEFAULT_YEAR, statuses=DEFAULT_STATUSES):
    """Account for every exported rental: how many reach the year's facts, and why the others don't."""
    parents = accepted(spark, base_dir, ("users", "bikes", "stations"))
    classified = loads.classify(raw(spark, base_dir, ("rentals",))["rentals"], OPERATIONAL_BY_NAME["rentals"], parents)
    return rental_outcomes(classified, parents["bikes"], year, statuses)


# ---------------------------------------------------------------- reports


def _report_dimensions(ops: dict[str, DataFrame], year: int) -> dict[str, DataFrame]:
    """What a report on one year needs of the dimensions, with natural keys as ids; nothing is written."""
    first, last = (F.lit(dt.date(year, *day)) for day in ((1, 1), (12, 31)))
    days = ops["stations"].sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("date"))
    return {"dim_bikes": ops["bikes"].withColumn("bike_id", F.col("bike_serial_number")),
            "dim_stations": ops["stations"].withColumn("station_id", F.col("station_name")),
            "dim_time": calendar_rows(days).withColumn("time_id", F.col("date"))}


def report_rentals(spark, base_dir, year: int = DEFAULT_YEAR, quarters=None, stations=None,
                   warehouse: TableStore | None = None):
    """Quarter / station rental report on the facts of ``warehouse``, or on those that a first refresh would store."""
    if warehouse is not None:
        dims = {name: warehouse.read(WAREHOUSE_SPECS[name]) for name in ("dim_time", "dim_stations")}
        facts = warehouse.read(WAREHOUSE_SPECS["fact_rentals"], part=year)
    else:
        ops = accepted(spark, base_dir, ("rentals", "bikes", "stations"))
        dims = _report_dimensions(ops, year)
        facts = rental_candidates(ops["rentals"], dims, year, DEFAULT_STATUSES, with_totals=False)
    return reports.report_rentals(facts, dims["dim_time"], dims["dim_stations"], year, quarters, stations)


def report_distinct_riders(spark, base_dir, year: int = DEFAULT_YEAR, warehouse: TableStore | None = None):
    """Rentals and distinct riders for every choice of quarters, per station and overall.

    Reads the facts of ``warehouse``; without one, a first refresh fills a new one.
    """
    if warehouse is None:
        warehouse = _refresh(spark, base_dir, _WAREHOUSE_INPUTS, (*_DIMENSIONS, "fact_rentals"), None, year=year,
                             as_of=FIXED_AS_OF)[0]
    return riders.report_distinct_riders(warehouse, year)


def report_maintenance(spark, base_dir, year: int = DEFAULT_YEAR, quarters=None, stations=None,
                       warehouse: TableStore | None = None):
    """Quarter / station maintenance report on the facts of ``warehouse``, or on those of a first refresh."""
    if warehouse is not None:
        dims = {name: warehouse.read(WAREHOUSE_SPECS[name]) for name in ("dim_time", "dim_stations")}
        facts = warehouse.read(WAREHOUSE_SPECS["fact_maintenance"], part=year)
    else:
        ops = accepted(spark, base_dir, ("maintenance", "bikes", "stations"))
        dims = _report_dimensions(ops, year)
        facts = maintenance_candidates(ops["maintenance"], dims, year, with_totals=False)
    return reports.report_maintenance(facts, dims["dim_time"], dims["dim_stations"], year, quarters, stations)


# -------------------------------------------------------------- refreshes


def _two_runs(spark, base_dir, strict: bool, year=DEFAULT_YEAR, statuses=DEFAULT_STATUSES, as_of=FIXED_AS_OF):
    root = scratch_path(spark, "refresh")
    ops_store, wh = TableStore(spark, f"{root}/operational"), TableStore(spark, f"{root}/warehouse")
    tables = raw(spark, base_dir)
    first = etl.run_refresh(tables, ops_store, wh, "run1", year, statuses, as_of, strict)
    second = etl.run_refresh(tables, ops_store, wh, "run2", year, statuses, as_of, strict)
    return etl.added_table(spark, first, second)


def etl_incremental_run(spark, base_dir):
    """Two refreshes over the same exports with the lenient guard: rows added per table and run."""
    return _two_runs(spark, base_dir, strict=False)


def etl_strict_rerun(spark, base_dir):
    """Two refreshes with the strict guard: the second adds nothing."""
    return _two_runs(spark, base_dir, strict=True)


def etl_resume_after_stop(spark, base_dir, stop_after: str = "fact_rentals"):
    """A strict refresh stopped after ``stop_after`` is restarted; final counts and orphans per table."""
    root = scratch_path(spark, "refresh")
    ops_store, wh = TableStore(spark, f"{root}/operational"), TableStore(spark, f"{root}/warehouse")
    tables = raw(spark, base_dir)
    done = etl.STEPS[: etl.STEPS.index(stop_after) + 1]
    etl.run_refresh(tables, ops_store, wh, "run1", as_of=FIXED_AS_OF, strict=True, steps=done)
    etl.run_refresh(tables, ops_store, wh, "run1", as_of=FIXED_AS_OF, strict=True)
    return etl.orphan_counts(wh)


# ---------------------------------------------------------------- equivalent DuckDB SQL, used by the tests
# Surrogate ids are open, so only id-free results get DuckDB SQL.  Minutes
# are rounded half away from zero with integer arithmetic on microseconds.

def round_us_to_minutes_sql(us: str) -> str:
    """DuckDB SQL rounding microseconds to minutes, halves away from zero."""
    return (f"(CASE WHEN {us} IS NULL THEN NULL WHEN {us} >= 0 THEN ({us} + 30000000) // 60000000 "
            f"ELSE -((-({us}) + 30000000) // 60000000) END)")


_KEPT_FACTS_SQL = loads.ACCEPTED_TABLES_SQL + f"""
, kept_rentals AS (
  SELECT r.*, epoch_us(r.end_time) - epoch_us(r.start_time) AS _us
  FROM acc_rentals r JOIN acc_bikes b USING (bike_serial_number)
  WHERE year(r.start_time) = {DEFAULT_YEAR} AND b.status IN ('available')),
kept_jobs AS (
  SELECT m.*, (m.date_end - m.date_start) AS _days FROM acc_maintenance m WHERE year(m.date_start) = {DEFAULT_YEAR}),
all_dates AS (
  SELECT DISTINCT start_time::DATE AS d FROM acc_rentals UNION SELECT DISTINCT date_start FROM acc_maintenance)
"""

REPORT_RENTALS_SQL = _KEPT_FACTS_SQL + f"""
SELECT {DEFAULT_YEAR} AS year, quarter(start_time)::INT AS quarter, station_name,
       count(*)::BIGINT AS rental_count, count(DISTINCT user_phone)::BIGINT AS distinct_users,
       sum({round_us_to_minutes_sql("_us")})::BIGINT AS total_minutes,
       avg({round_us_to_minutes_sql("_us")})::DOUBLE AS mean_minutes
FROM kept_rentals GROUP BY ALL
"""

REPORT_DISTINCT_RIDERS_SQL = _KEPT_FACTS_SQL + """
, choices AS (
  SELECT DISTINCT list_sort(list_distinct([a, b, c, d])) AS members
  FROM (SELECT unnest([1, 2, 3, 4]) AS a), (SELECT unnest([1, 2, 3, 4]) AS b), (SELECT unnest([1, 2, 3, 4]) AS c),
       (SELECT unnest([1, 2, 3, 4]) AS d))
SELECT array_to_string(members, ',') AS quarters, station_name, count(*)::BIGINT AS rental_count,
       count(DISTINCT user_phone)::BIGINT AS distinct_users
FROM kept_rentals JOIN choices ON list_contains(members, quarter(start_time))
GROUP BY GROUPING SETS ((members, station_name), (members))
"""

REPORT_MAINTENANCE_SQL = _KEPT_FACTS_SQL + f"""
SELECT {DEFAULT_YEAR} AS year, quarter(date_start)::INT AS quarter, station_name,
       count(*)::BIGINT AS job_count, count(DISTINCT bike_serial_number)::BIGINT AS distinct_bikes,
       sum(_days)::BIGINT AS total_days, avg(_days)::DOUBLE AS mean_days
FROM kept_jobs GROUP BY ALL
"""

RENTAL_FACTS_RECONCILIATION_SQL = loads.ACCEPTED_TABLES_SQL + f"""
, o AS (
  SELECT r.station_name, r.total_price, CASE
    WHEN r.rental_id IS NULL OR r.user_phone IS NULL OR r.bike_serial_number IS NULL OR r.station_name IS NULL
      OR r.start_time IS NULL OR length(rtrim(r.user_phone)) > 12 OR length(rtrim(r.station_name)) > 255 THEN 'invalid'
    WHEN r._pos NOT IN (SELECT _pos FROM first_rentals) THEN 'repeated'
    WHEN r.rental_id NOT IN (SELECT rental_id FROM acc_rentals) THEN 'unknown reference'
    WHEN year(r.start_time) <> {DEFAULT_YEAR} THEN 'other year'
    WHEN b.status <> 'available' THEN 'bike not available'
    ELSE 'reported' END AS outcome
  FROM raw_rentals r LEFT JOIN acc_bikes b USING (bike_serial_number))
SELECT station_name, outcome, count(*)::BIGINT AS exported_rows, sum(total_price)::DECIMAL(20,2) AS price
FROM o GROUP BY ALL
"""

_RENTAL_MINUTES = round_us_to_minutes_sql("epoch_us(r.end_time) - epoch_us(r.start_time)")
CORRECTED_RENTALS_SQL = loads.ACCEPTED_TABLES_SQL + """
, latest AS (
  SELECT * FROM raw_rentals
  WHERE rental_id IS NOT NULL AND user_phone IS NOT NULL AND bike_serial_number IS NOT NULL
    AND station_name IS NOT NULL AND start_time IS NOT NULL
    AND length(rtrim(user_phone)) <= 12 AND length(rtrim(station_name)) <= 255
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY _pos DESC) = 1),
good AS (
  SELECT * EXCLUDE (_pos) FROM latest
  WHERE user_phone IN (SELECT user_phone FROM acc_users)
    AND bike_serial_number IN (SELECT bike_serial_number FROM acc_bikes)
    AND station_name IN (SELECT station_name FROM acc_stations)),
corrected AS (
  SELECT * FROM good UNION ALL SELECT * FROM acc_rentals WHERE rental_id NOT IN (SELECT rental_id FROM good))
"""
SYNC_RENTAL_FACTS_SQL = CORRECTED_RENTALS_SQL + f"""
, before AS (
  SELECT r.*, {_RENTAL_MINUTES}::INT AS minutes FROM acc_rentals r JOIN acc_bikes b USING (bike_serial_number)
  WHERE year(r.start_time) = {DEFAULT_YEAR} AND b.status = 'available'),
after AS (
  SELECT r.*, {_RENTAL_MINUTES}::INT AS minutes FROM corrected r JOIN acc_bikes b USING (bike_serial_number)
  WHERE year(r.start_time) = {DEFAULT_YEAR} AND b.status = 'available'),
totals AS (SELECT user_phone, sum(total_price)::DECIMAL(10,2) AS price FROM corrected GROUP BY 1)
SELECT coalesce(a.rental_id, b.rental_id) AS rental_id,
  CASE WHEN b.rental_id IS NULL THEN 'added' WHEN a.rental_id IS NULL THEN 'removed'
    WHEN (a.user_phone, a.bike_serial_number, a.station_name, a.start_time::DATE) =
      (b.user_phone, b.bike_serial_number, b.station_name, b.start_time::DATE)
      AND a.minutes IS NOT DISTINCT FROM b.minutes THEN 'same' ELSE 'changed' END AS change,
  b.minutes AS minutes_before, a.minutes AS minutes_after, t.price AS total_rentals_price
FROM after a FULL JOIN before b ON a.rental_id = b.rental_id LEFT JOIN totals t ON t.user_phone = a.user_phone
"""

_FIRST_RUN_SQL = """
, first_run AS (
  SELECT 'dim_users' AS table_name, (SELECT count(*) FROM acc_users) AS n, 1 AS o UNION ALL
  SELECT 'dim_bike_types', (SELECT count(*) FROM acc_bike_types), 2 UNION ALL
  SELECT 'dim_bikes', (SELECT count(*) FROM acc_bikes), 3 UNION ALL
  SELECT 'dim_stations', (SELECT count(*) FROM acc_stations), 4 UNION ALL
  SELECT 'dim_time', (SELECT count(*) FROM all_dates), 5 UNION ALL
  SELECT 'fact_rentals', (SELECT count(*) FROM kept_rentals), 6 UNION ALL
  SELECT 'fact_maintenance', (SELECT count(*) FROM kept_jobs), 7)
"""

ETL_INCREMENTAL_RUN_SQL = _KEPT_FACTS_SQL + _FIRST_RUN_SQL + """
SELECT table_name, n::BIGINT AS first_run_added,
  (CASE table_name
     WHEN 'fact_rentals' THEN (SELECT count(*) FROM kept_rentals WHERE _us IS NULL OR _us % 60000000 <> 0)
     WHEN 'fact_maintenance' THEN (SELECT count(*) FROM kept_jobs WHERE _days IS NULL)
     ELSE 0 END)::BIGINT AS second_run_added
FROM first_run
"""

ETL_STRICT_RERUN_SQL = _KEPT_FACTS_SQL + _FIRST_RUN_SQL + """
SELECT table_name, n::BIGINT AS first_run_added, 0::BIGINT AS second_run_added FROM first_run
"""

ETL_RESUME_AFTER_STOP_SQL = _KEPT_FACTS_SQL + _FIRST_RUN_SQL + """
SELECT table_name, n::BIGINT AS row_count, 0::BIGINT AS orphan_rows FROM first_run
"""

IMPORT_OPERATIONAL_SNAPSHOT_SQL = loads.ACCEPTED_TABLES_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, count(*)::BIGINT AS row_count, "
    f"count(DISTINCT {s.columns[0].name})::BIGINT AS distinct_keys FROM acc_{s.name}" for s in OPERATIONAL)
