"""Every query with DuckDB SQL gives the same rows in Spark and DuckDB over the same Parquet files."""

import pytest
from compare import data_dir, diff, duckdb_rows

from spokehouse.plans import availability, fleet, history, loads, profiling, revenue, usage, warehouse_jobs

CASES = {
    "load_bike_types": (warehouse_jobs.load_bike_types, loads.LOAD_SQL["bike_types"]),
    "load_stations": (warehouse_jobs.load_stations, loads.LOAD_SQL["stations"]),
    "load_users": (warehouse_jobs.load_users, loads.LOAD_SQL["users"]),
    "load_bikes": (warehouse_jobs.load_bikes, loads.LOAD_SQL["bikes"]),
    "load_rentals": (warehouse_jobs.load_rentals, loads.LOAD_SQL["rentals"]),
    "load_maintenance": (warehouse_jobs.load_maintenance, loads.LOAD_SQL["maintenance"]),
    "load_payments": (warehouse_jobs.load_payments, loads.LOAD_SQL["payments"]),
    "load_feedbacks": (warehouse_jobs.load_feedbacks, loads.LOAD_SQL["feedbacks"]),
    "load_all_sources": (warehouse_jobs.load_all_sources, loads.LOAD_ALL_SOURCES_SQL),
    "import_operational_snapshot": (warehouse_jobs.import_operational_snapshot,
                                    warehouse_jobs.IMPORT_OPERATIONAL_SNAPSHOT_SQL),
    "report_rentals": (warehouse_jobs.report_rentals, warehouse_jobs.REPORT_RENTALS_SQL),
    "report_distinct_riders": (warehouse_jobs.report_distinct_riders, warehouse_jobs.REPORT_DISTINCT_RIDERS_SQL),
    "report_maintenance": (warehouse_jobs.report_maintenance, warehouse_jobs.REPORT_MAINTENANCE_SQL),
    "rental_facts_reconciliation": (warehouse_jobs.rental_facts_reconciliation,
                                    warehouse_jobs.RENTAL_FACTS_RECONCILIATION_SQL),
    "sync_rental_facts": (warehouse_jobs.sync_rental_facts, warehouse_jobs.SYNC_RENTAL_FACTS_SQL),
    "etl_incremental_run": (warehouse_jobs.etl_incremental_run, warehouse_jobs.ETL_INCREMENTAL_RUN_SQL),
    "etl_strict_rerun": (warehouse_jobs.etl_strict_rerun, warehouse_jobs.ETL_STRICT_RERUN_SQL),
    "etl_resume_after_stop": (warehouse_jobs.etl_resume_after_stop, warehouse_jobs.ETL_RESUME_AFTER_STOP_SQL),
    "null_violations": (profiling.null_violations_job, profiling.NULL_VIOLATIONS_SQL),
    "type_bound_violations": (profiling.type_bound_violations_job, profiling.TYPE_BOUND_VIOLATIONS_SQL),
    "user_date_parse": (profiling.user_date_parse_job, profiling.USER_DATE_PARSE_SQL),
    "unique_violations": (profiling.unique_violations_job, profiling.UNIQUE_VIOLATIONS_SQL),
    "orphan_rows": (profiling.orphan_rows_job, profiling.ORPHAN_ROWS_SQL),
    "feedback_rate_violations": (profiling.feedback_rate_violations_job, profiling.FEEDBACK_RATE_VIOLATIONS_SQL),
    "exact_duplicate_rows": (profiling.exact_duplicate_rows_job, profiling.EXACT_DUPLICATE_ROWS_SQL),
    "conflicting_key_versions": (profiling.conflicting_key_versions_job, profiling.CONFLICTING_KEY_VERSIONS_SQL),
    "merge_rental_corrections": (history.merge_rental_corrections_job, history.DUCKDB_SQL["merge_rental_corrections"]),
    "station_stockouts": (availability.station_stockouts_job, availability.STATION_STOCKOUTS_SQL),
    "fleet_utilisation_daily": (availability.fleet_utilisation_daily_job, availability.FLEET_UTILISATION_DAILY_SQL),
    "late_arrivals": (history.late_arrivals_job, history.DUCKDB_SQL["late_arrivals"]),
}
for _name, _sql in usage.DUCKDB_SQL.items():
    CASES[_name] = (getattr(usage, f"{_name}_job"), _sql)
for _name, _sql in revenue.DUCKDB_SQL.items():
    CASES[_name] = (getattr(revenue, f"{_name}_job"), _sql)
for _name, _sql in fleet.DUCKDB_SQL.items():
    CASES[_name] = (getattr(fleet, f"{_name}_job"), _sql)

# Queries run over the small tables with NULLs, repeated rows and repeated keys; the refreshes,
# which load and write everything twice, run over the smallest regular tables.
SLOW = {"etl_incremental_run", "etl_strict_rerun", "etl_resume_after_stop", "import_operational_snapshot"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name):
    scale = "sf0.001" if name in SLOW else "odd"
    fn, sql = CASES[name]
    base = data_dir(scale)
    df = fn(spark, base)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(sql, base)
    assert list(df.columns) == cols
    problem = diff(got, want)
    assert not problem, problem
