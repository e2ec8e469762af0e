import datetime as dt
import os
from decimal import Decimal as D

import fixtures as fx
from pyspark.sql import functions as F
from rawdata import raw_tables, write_raw

from spokehouse.plans import etl, reports, warehouse_jobs
from spokehouse.sources.store import TableStore
from spokehouse.specs import (
    DIM_STATIONS,
    DIM_TIME,
    DIM_USERS,
    FACT_MAINTENANCE,
    FACT_RENTALS,
    WAREHOUSE,
)

AS_OF = dt.date(2024, 12, 31)


def _run(spark, tmp_dir, strict=False, runs=2):
    raw = raw_tables(spark, f"{tmp_dir}/raw", fx.TABLES)
    ops, wh = TableStore(spark, f"{tmp_dir}/ops"), TableStore(spark, f"{tmp_dir}/wh")
    results = [etl.run_refresh(raw, ops, wh, f"run{i}", 2024, ("available",), AS_OF, strict) for i in range(runs)]
    return ops, wh, results


def _rental_facts(wh):
    f = wh.read(FACT_RENTALS).join(wh.read(DIM_USERS).select("user_id", "user_phone"), "user_id")
    return sorted([(r.user_phone, r.duration_minutes, r.total_rentals_count, r.total_rentals_duration,
                    r.total_rentals_price) for r in f.collect()], key=repr)


def test_first_run_matches_hand_traced_values(spark, tmp_dir):
    _, wh, results = _run(spark, tmp_dir, runs=1)
    assert _rental_facts(wh) == fx.EXPECTED_RENTAL_FACTS
    jobs = sorted([(r.duration_days, r.total_bikes_in_maintenance, r.total_maintenance_cost,
                    r.total_maintenance_duration) for r in wh.read(FACT_MAINTENANCE).collect()], key=repr)
    assert jobs == fx.EXPECTED_JOB_FACTS
    times = wh.read(DIM_TIME).collect()
    assert len(times) == 10
    assert {r.date for r in times if r.is_weekend} == fx.WEEKEND_DATES
    assert results[0].added == {"dim_users": 3, "dim_bike_types": 1, "dim_bikes": 3, "dim_stations": 2,
                                "dim_time": 10, "fact_rentals": 5, "fact_maintenance": 3}


def test_surrogate_ids_are_unique_and_stable(spark, tmp_dir):
    _, wh, _ = _run(spark, tmp_dir, runs=1)
    before = {s.name: sorted(wh.read(s).collect()) for s in WAREHOUSE}
    etl.run_refresh(raw_tables(spark, f"{tmp_dir}/raw2", fx.TABLES), TableStore(spark, f"{tmp_dir}/ops"), wh,
                    "again", 2024, ("available",), AS_OF, strict=True)
    for spec in WAREHOUSE:
        rows = wh.read(spec).collect()
        ids = [r[spec.id_column] for r in rows]
        assert len(ids) == len(set(ids)), spec.name
        assert sorted(rows) == before[spec.name], spec.name


def test_default_rerun_repeats_half_minutes_and_open_rows(spark, tmp_dir):
    _, wh, results = _run(spark, tmp_dir, runs=2)
    second = results[1].added
    assert {k: v for k, v in second.items() if k.startswith("dim_")} == {
        "dim_users": 0, "dim_bike_types": 0, "dim_bikes": 0, "dim_stations": 0, "dim_time": 0}
    assert second["fact_rentals"] == 3  # rentals 2 and 4 (half minutes) and 7 (open)
    assert second["fact_maintenance"] == 1  # job 4 (open)


def test_strict_rerun_adds_nothing(spark, tmp_dir):
    _, _, results = _run(spark, tmp_dir, strict=True, runs=2)
    assert results[0].added["fact_rentals"] == 5  # look-alike rentals 5 and 6 both load
    assert all(v == 0 for v in results[1].added.values())


def test_resume_skips_written_tables_and_leaves_no_orphans(spark, tmp_dir):
    raw = raw_tables(spark, f"{tmp_dir}/raw", fx.TABLES)
    ops, wh = TableStore(spark, f"{tmp_dir}/ops"), TableStore(spark, f"{tmp_dir}/wh")
    etl.run_refresh(raw, ops, wh, "r1", as_of=AS_OF, strict=True, steps=etl.STEPS[:3])
    users_before = sorted(wh.read(DIM_USERS).collect())
    res = etl.run_refresh(raw, ops, wh, "r1", as_of=AS_OF, strict=True)
    assert set(res.skipped) == {"dim_users", "dim_bike_types", "dim_bikes"}
    assert sorted(wh.read(DIM_USERS).collect()) == users_before
    counts = {r.table_name: (r.row_count, r.orphan_rows) for r in etl.orphan_counts(wh).collect()}
    assert counts["fact_rentals"] == (5, 0) and counts["fact_maintenance"] == (3, 0)
    assert all(o == 0 for _, o in counts.values())


def test_incomplete_batch_is_invisible(spark, tmp_dir):
    _, wh, _ = _run(spark, tmp_dir, runs=1)
    n = wh.read(FACT_RENTALS).count()
    # A batch folder without the commit marker, as left by a write that stopped.
    stray = f"{wh.table_path('fact_rentals')}/b-stopped--0123456789ab"
    wh.read(FACT_RENTALS).write.parquet(stray)
    import os

    os.remove(os.path.join(stray.replace("file:", ""), "_SUCCESS"))
    assert wh.read(FACT_RENTALS).count() == n


def test_reports_count_fact_rows_and_filter(spark, tmp_dir):
    _, wh, _ = _run(spark, tmp_dir, runs=1)
    facts, t, s = wh.read(FACT_RENTALS), wh.read(DIM_TIME), wh.read(DIM_STATIONS)
    rep = reports.report_rentals(facts, t, s, 2024)
    assert rep.agg(F.sum("rental_count")).first()[0] == 5
    rows = {(r.quarter, r.station_name): r for r in rep.collect()}
    assert rows[(1, "N")].total_minutes == 45 and rows[(1, "S")].total_minutes == 11
    assert rows[(2, "N")].distinct_users == 1 and rows[(2, "N")].mean_minutes == 30.0
    assert rows[(3, "S")].total_minutes is None
    only = reports.report_rentals(facts, t, s, 2024, quarters=[2], stations=["N"]).collect()
    assert [(r.quarter, r.station_name, r.rental_count) for r in only] == [(2, "N", 2)]
    jobs = reports.report_maintenance(wh.read(FACT_MAINTENANCE), t, s, 2024)
    assert jobs.agg(F.sum("job_count")).first()[0] == 3


def test_facts_follow_corrected_rentals_and_keep_their_ids(spark, tmp_dir):
    tables = dict(fx.TABLES)
    closed = (7, fx.U3, 1, "S", fx.ts("2024-07-01 12:00:00"), fx.ts("2024-07-01 12:20:00"), D("4.00"))
    moved = (5, fx.U2, 1, "N", fx.ts("2023-04-01 08:00:00"), fx.ts("2023-04-01 08:30:00"), D("5.00"))
    unknown = (6, "79999999999", *fx.RENTALS[5][2:])
    swapped = (3, fx.U1, 1, *fx.RENTALS[2][3:])
    for name, rows in tables.items():
        write_raw(tmp_dir, name, rows + [closed, moved, unknown, swapped] if name == "rentals" else rows)
    warehouse = TableStore(spark, os.path.join(tmp_dir, "warehouse"))
    first = warehouse_jobs.fact_rentals(spark, tmp_dir, warehouse=warehouse)
    ids = {r.source_rental_id: r.rental_id for r in warehouse.read(FACT_RENTALS).collect()}
    assert first.count() == len(ids) == 5
    changes = warehouse_jobs.sync_rental_facts(spark, tmp_dir, warehouse=warehouse)
    assert sorted(tuple(r) for r in changes.collect()) == [
        (2, "same", 45, 45, D("40.00")), (3, "added", None, 60, D("40.00")), (4, "same", 11, 11, D("40.00")),
        (5, "removed", 30, None, None), (6, "same", 30, 30, D("14.00")), (7, "changed", None, 20, D("4.00"))]
    now = {r.source_rental_id: r.rental_id for r in warehouse.read(FACT_RENTALS).collect()}
    assert set(now) == {2, 3, 4, 6, 7} and all(now[i] == ids[i] for i in (2, 4, 6, 7)) and now[3] not in ids.values()
    again = warehouse_jobs.sync_rental_facts(spark, tmp_dir, warehouse=warehouse)
    assert {r.change for r in again.collect()} == {"same"}
