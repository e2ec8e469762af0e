"""Plan shape: no Python on the data path, no cartesian products or nested-loop joins, pruned scans."""

import pytest
from compare import data_dir

from spokehouse.plans import fleet, revenue, usage, warehouse_jobs

QUERIES = {
    "report_rentals": warehouse_jobs.report_rentals,
    "fact_maintenance": warehouse_jobs.fact_maintenance,
    "user_lifetime_totals": usage.user_lifetime_totals_job,
    "user_trip_chains": usage.user_trip_chains_job,
    "duration_percentiles_by_station": usage.duration_percentiles_by_station_job,
    "station_peak_concurrency": usage.station_peak_concurrency_job,
    "overlapping_bike_rentals": usage.overlapping_bike_rentals_job,
    "payment_reconciliation": revenue.payment_reconciliation_job,
    "rentals_during_maintenance": fleet.rentals_during_maintenance_job,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_stays_in_the_jvm_and_partitioned(spark, name):
    plan = _plan(QUERIES[name](spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_raw_scan_prunes_columns(spark):
    df = usage.rental_duration_histogram_job(spark, data_dir("sf0.001"))
    formatted = df._jdf.queryExecution().simpleString()
    rental_scans = [ln for ln in formatted.splitlines() if "rentals.parquet" in ln]
    assert rental_scans
    assert all("total_price" not in ln.split("ReadSchema")[-1] for ln in rental_scans if "ReadSchema" in ln)
