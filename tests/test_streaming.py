"""Streaming jobs: results equal the batch answer in DuckDB SQL, and a restart neither loses nor repeats rows."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import fixtures as fx
import pyarrow.parquet as pq
import pytest
from compare import data_dir, diff, duckdb_rows
from rawdata import write_raw

from spokehouse.plans.inputs import accepted, raw
from spokehouse.plans.loads import load_sources
from spokehouse.sources.store import TableStore
from spokehouse.specs import BIKE_TYPES, BIKES, DIM_USERS, MAINTENANCE, STATIONS, USERS
from spokehouse.streaming import jobs

SIMPLE = {
    "stream_payment_dedup": jobs.stream_payment_dedup,
    "stream_station_hourly_counts": jobs.stream_station_hourly_counts,
    "stream_rental_enrichment": jobs.stream_rental_enrichment,
    "stream_bike_last_state": jobs.stream_bike_last_state,
    "stream_open_rentals": jobs.stream_open_rentals,
}


@pytest.mark.parametrize("name", sorted(SIMPLE))
def test_stream_matches_duckdb_sql(spark, name):
    base = data_dir("odd")
    df = SIMPLE[name](spark, base)
    cols, want = duckdb_rows(jobs.DUCKDB_SQL[name], base)
    assert list(df.columns) == cols
    problem = diff([tuple(r) for r in df.collect()], want)
    assert not problem, problem


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Cut one export into ``parts`` files named in file order but written last part first."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        os.utime(p, (1_700_000_000 - i * 3600,) * 2)
        paths.append(p)
    return paths


def _runner(spark, name, base):
    """The stream ``name`` as a function of (folder, state, checkpoint)."""
    if name == "stream_rental_enrichment":
        masters = accepted(spark, base, ("bikes", "stations"))
        return lambda *where: jobs.rental_enrichment(spark, where[0], masters, *where[1:])
    job = {"stream_payment_dedup": jobs.dedup_payments, "stream_station_hourly_counts": jobs.station_hourly_counts,
           "stream_bike_last_state": jobs.bike_last_state, "stream_open_rentals": jobs.open_rentals}[name]
    return lambda *where: job(spark, *where)


@pytest.mark.parametrize("name", sorted(SIMPLE))
def test_files_count_by_name_and_a_restart_repeats_nothing(spark, tmp_dir, name):
    base = data_dir("odd")
    table = "payments" if name == "stream_payment_dedup" else "rentals"
    staging, inbox = os.path.join(tmp_dir, "staging"), os.path.join(tmp_dir, "in", f"{table}.parquet")
    os.makedirs(staging)
    os.makedirs(inbox)
    parts = _split(os.path.join(base, f"{table}.parquet"), staging, 4)
    run = _runner(spark, name, base)
    where = os.path.join(tmp_dir, "in"), TableStore(spark, f"{tmp_dir}/state"), f"{tmp_dir}/checkpoint"
    for p in parts[:2]:
        shutil.copy2(p, inbox)
    assert run(*where).count() > 0
    for p in parts[2:]:
        shutil.copy(p, inbox)
        os.utime(os.path.join(inbox, os.path.basename(p)), (1_800_000_000 - int(p[-9]) * 3600,) * 2)
    run(*where)
    again = run(*where)  # nothing new: a no-op
    _, want = duckdb_rows(jobs.DUCKDB_SQL[name], base)
    problem = diff([tuple(r) for r in again.collect()], want)
    assert not problem, problem


def test_rentals_stream_into_facts(spark):
    base = data_dir("sf0.001")
    facts = jobs.stream_rentals_to_warehouse(spark, base)
    ops = accepted(spark, base, ("rentals",))
    kept = ops["rentals"].join(ops["bikes"], "bike_serial_number").filter(
        "year(start_time) = 2024 AND status = 'available'")
    assert facts.count() == kept.count()
    assert facts.select("rental_id").distinct().count() == facts.count()


def test_facts_of_a_stopped_stream_equal_one_refresh(spark, tmp_dir):
    folder = f"{tmp_dir}/raw"
    for table, rows in fx.TABLES.items():
        write_raw(folder, table, rows if table != "rentals" else [])
    ops, warehouse = TableStore(spark, f"{tmp_dir}/ops"), TableStore(spark, f"{tmp_dir}/warehouse")
    parents = [BIKE_TYPES, STATIONS, USERS, BIKES, MAINTENANCE]
    load_sources(raw(spark, folder, [s.name for s in parents]), ops, "parents", specs=parents)
    # Ride 9 looks like ride 5 in all but its id, and arrives later.
    rides = [*fx.RENTALS, (9, *fx.RENTALS[4][1:])]
    inbox = f"{tmp_dir}/in/rentals.parquet"
    for part in (rides[:5], rides[5:]):
        os.makedirs(inbox, exist_ok=True)
        shutil.copy(write_raw(f"{tmp_dir}/staging", "rentals", part), f"{inbox}/part-{part[0][0]}.parquet")
        facts = jobs.rentals_to_warehouse(spark, f"{tmp_dir}/in", ops, warehouse, f"{tmp_dir}/checkpoint",
                                          as_of=dt.date(2024, 12, 31))
    found = facts.join(warehouse.read(DIM_USERS).select("user_id", "user_phone"), "user_id").select(
        "user_phone", "duration_minutes", "total_rentals_count", "total_rentals_duration", "total_rentals_price")
    # U2's totals over all four rides: 30 + 30 + 15 + 30 minutes.
    others = [f for f in fx.EXPECTED_RENTAL_FACTS if f[0] != fx.U2]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [*others, *[(fx.U2, 30, 4, 105, Decimal("19.00"))] * 3], key=repr)
