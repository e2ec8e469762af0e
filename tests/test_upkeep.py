"""What a warehouse keeps from one load to the next: lifetime sums, facts by year, and loads side by side."""

import datetime as dt
import glob
import os
import threading
from decimal import Decimal as D

import fixtures as fx
import pytest
from pyspark.sql import functions as F
from rawdata import raw_tables

from spokehouse.plans import lifetime, replay, riders, warehouse_jobs
from spokehouse.plans.corrections import sync_rental_facts
from spokehouse.plans.etl import run_refresh
from spokehouse.plans.facts import bike_totals, rider_totals
from spokehouse.plans.loads import LoadRejected, load_sources
from spokehouse.session import run_together
from spokehouse.sources.raw import SRC_POS
from spokehouse.sources.store import TableStore
from spokehouse.specs import DIM_STATIONS, DIM_TIME, FACT_RENTALS, MAINTENANCE, RENTALS

AS_OF = dt.date(2024, 12, 31)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_totals_equal_a_recount_after_three_loads_and_a_correction(spark, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/ops")

    def recounted():
        return _rows(rider_totals(lifetime.sums(store.read(RENTALS), "rentals")))

    for name, rentals in (("a", fx.RENTALS[:3]), ("b", fx.RENTALS[3:5]), ("c", fx.RENTALS)):
        tables = raw_tables(spark, f"{tmp_dir}/raw-{name}", fx.TABLES | {"rentals": rentals})
        load_sources(tables, store, name)
        assert _rows(rider_totals(lifetime.current(store, RENTALS))) == recounted()
    assert _rows(bike_totals(lifetime.current(store, MAINTENANCE))) == _rows(
        bike_totals(lifetime.sums(store.read(MAINTENANCE), "maintenance")))
    before = _files(store.table_path("rentals_sums"))

    # One ride closes, one loses its price, one goes to another rider and one is new.
    fixed = [(7, fx.U3, 1, "S", fx.ts("2024-07-01 12:00:00"), fx.ts("2024-07-01 12:20:00"), D("4.00")),
             (8, fx.U2, 3, "N", fx.ts("2024-10-01 12:00:00"), fx.ts("2024-10-01 12:15:00"), None),
             (2, fx.U3, *fx.RENTALS[1][2:]), (9, fx.U2, 1, "N", fx.ts("2024-11-01 12:00:00"), None, None)]
    lifetime.replace_corrected(store, RENTALS, spark.createDataFrame(fixed, RENTALS.schema))
    assert store.read(RENTALS).count() == 9
    stored = store.committed_batches("rentals_sums")
    now = _rows(rider_totals(lifetime.current(store, RENTALS)))
    assert now == recounted() and store.committed_batches("rentals_sums") == stored  # nothing was summed again
    assert {k: v for k, v in _files(store.table_path("rentals_sums")).items() if k in before} == before


def test_totals_without_any_value_are_null_again(spark, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/ops")
    row = lambda price: spark.createDataFrame([(1, fx.U1, 1, "N", fx.ts("2024-01-01 00:00:00"), None, price)], RENTALS.schema)
    store.append(row(D("2.00")), RENTALS, "load")
    lifetime.replace_corrected(store, RENTALS, row(None))
    assert _rows(rider_totals(lifetime.current(store, RENTALS))) == [(fx.U1, 1, None, None)]


def test_a_correction_leaves_other_years_files_alone(spark, tmp_dir):
    raw = raw_tables(spark, f"{tmp_dir}/raw", fx.TABLES)
    ops, warehouse = TableStore(spark, f"{tmp_dir}/ops"), TableStore(spark, f"{tmp_dir}/wh")
    for year in (2023, 2024):
        run_refresh(raw, ops, warehouse, f"y{year}", year, as_of=AS_OF, strict=True)
    assert warehouse.parts("fact_rentals") == ["2023", "2024"]
    assert [warehouse.read(FACT_RENTALS, part=year).count() for year in (2023, 2024)] == [1, 5]
    table = warehouse.table_path("fact_rentals")
    old, others = _files(f"{table}/part=2023"), _rows(warehouse.read(FACT_RENTALS, part=2023))
    closed = (7, fx.U3, 1, "S", fx.ts("2024-07-01 12:00:00"), fx.ts("2024-07-01 12:20:00"), D("4.00"))
    rentals = spark.createDataFrame([*(r for r in fx.RENTALS if r[0] != 7), closed], RENTALS.schema)
    changes = {r.rental_id: r.change for r in sync_rental_facts(rentals, ops.read(MAINTENANCE), warehouse, "fix").collect()}
    assert changes[7] == "changed" and set(changes.values()) == {"same", "changed"}
    assert _files(f"{table}/part=2023") == old and _rows(warehouse.read(FACT_RENTALS, part=2023)) == others
    assert warehouse.read(FACT_RENTALS).count() == 6 and warehouse.has_batch("fact_rentals", "y2023")
    with pytest.raises(ValueError, match="parts"):
        warehouse.replace(warehouse.read(FACT_RENTALS), FACT_RENTALS)


def test_reports_agree_with_and_without_a_warehouse(spark, tmp_dir, test_data_dir):
    base, warehouse = f"{test_data_dir}/sf0.001", TableStore(spark, f"{tmp_dir}/wh")
    warehouse_jobs.fact_rentals(spark, base, warehouse=warehouse)
    warehouse_jobs.fact_maintenance(spark, base, warehouse=warehouse)
    for report in (warehouse_jobs.report_rentals, warehouse_jobs.report_maintenance):
        assert _rows(report(spark, base, warehouse=warehouse)) == _rows(report(spark, base)) != []


def test_a_load_caches_nothing_and_a_strict_one_stores_nothing(spark, tmp_dir):
    cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    bad = fx.TABLES | {"bike_types": [*fx.BIKE_TYPES, ("x" * 60, D("1.00")), fx.BIKE_TYPES[0]]}
    raw = raw_tables(spark, f"{tmp_dir}/raw", bad)
    store = TableStore(spark, f"{tmp_dir}/ops")
    with pytest.raises(LoadRejected, match="bike_types: 1 rejected"):
        load_sources(raw, store, "strict", strict=True)
    assert not store.exists("bike_types") and not store.exists("rentals")
    counts = {c.table_name: (c.accepted, c.ignored, c.rejected) for c in load_sources(raw, store, "load")}
    assert counts["bike_types"] == (1, 1, 1) and counts["rentals"] == (8, 0, 0)
    rejected = store.read_any("bike_types_rejected").collect()
    assert [(r.bike_type, r.reason) for r in rejected] == [("x" * 60, rejected[0].reason)] and SRC_POS in rejected[0]
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == cached


def test_tasks_run_side_by_side_after_what_they_wait_for(spark):
    both, done = threading.Barrier(2, timeout=30), []
    task = lambda name, meet=False: lambda: (meet and both.wait(), done.append(name), name.upper())[-1]
    out = run_together(spark, {"a": ((), task("a", True)), "b": (("unlisted",), task("b", True)), "c": (("a", "b"), task("c"))})
    assert out == {"a": "A", "b": "B", "c": "C"} and done[-1] == "c"

    def fail():
        raise ValueError("no")

    with pytest.raises(ValueError, match="no"):
        run_together(spark, {"a": ((), fail), "b": (("a",), task("never"))})
    assert "never" not in done


def test_rows_refused_for_a_missing_parent_load_once_it_arrives(spark, tmp_dir, monkeypatch):
    store = TableStore(spark, f"{tmp_dir}/ops")
    rental = (20, fx.U1, 9, "N", fx.ts("2024-05-01 10:00:00"), None, None)
    nameless = (21, None, 9, "N", fx.ts("2024-05-01 10:00:00"), None, None)
    elsewhere = (22, fx.U1, 8, "N", fx.ts("2024-05-01 10:00:00"), None, None)
    paid = (90, 20, D("1.00"), fx.ts("2024-05-01 11:00:00"), "Cash")
    rows = fx.TABLES | {"rentals": [*fx.RENTALS, rental, nameless, elsewhere], "payments": [*fx.PAYMENTS, paid]}
    load_sources(raw_tables(spark, f"{tmp_dir}/raw-1", rows), store, "first")
    # The same rental is delivered once more, with another price, while its bike is still unknown.
    again = {"rentals": [(*rental[:5], fx.ts("2024-05-01 10:30:00"), D("3.00"))]}
    load_sources(raw_tables(spark, f"{tmp_dir}/raw-2", fx.TABLES | again), store, "second")
    assert replay.replay(store) == dict.fromkeys(fx.TABLES, 0)

    bikes = {"bikes": [(9, "City", "M9", "available")]}
    load_sources(raw_tables(spark, f"{tmp_dir}/raw-3", fx.TABLES | bikes), store, "third")
    with monkeypatch.context() as patch:  # the job stops after a table was appended to, before its quarantine is tidied
        patch.setattr(TableStore, "replace", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            replay.replay(store)
    assert store.read(RENTALS).filter("rental_id = 20").count() == 1
    assert replay.replay(store) == dict.fromkeys(fx.TABLES, 0) | {"payments": 1}
    assert _rows(store.read(RENTALS).filter("rental_id = 20").select("end_time", "total_price")) == [(None, None)]
    assert _rows(store.read_any("rentals_rejected").select("rental_id", "reason").distinct()) == [
        (21, "null user_phone"), (22, "unknown bike_serial_number")]
    assert store.read_any("payments_rejected").count() == 0
    before = _files(store.root)
    assert replay.replay(store) == dict.fromkeys(fx.TABLES, 0) and _files(store.root) == before


def test_distinct_riders_of_any_choice_come_from_stored_bitmaps(spark, tmp_dir):
    warehouse = TableStore(spark, f"{tmp_dir}/wh")
    day = lambda month: dt.date(2024, month, 1)
    dates = [(q, day(3 * q - 2), q) for q in riders.QUARTERS]
    warehouse.append(spark.createDataFrame(dates, "time_id long, date date, quarter int").select(
        *(F.col(c.name) if c.name in ("time_id", "date", "quarter") else F.lit(None).alias(c.name) for c in DIM_TIME.columns)),
        DIM_TIME, "d")
    warehouse.append(spark.createDataFrame([(1, "N"), (2, "S")], "station_id long, station_name string").select(
        *(F.col(c.name) if c.name in ("station_id", "station_name") else F.lit(None).alias(c.name)
          for c in DIM_STATIONS.columns)), DIM_STATIONS, "s")
    far = 5 << 33  # ids of different ranges
    batches = [[(1, 1, 1), (1, 1, far), (2, 1, 1), (2, 2, None)], [(1, 1, 1), (3, 2, 32768), (3, 2, 32769), (4, 1, far)]]
    for number, rows in enumerate(batches):
        facts = spark.createDataFrame(rows, "time_id long, station_id long, user_id long")
        warehouse.append(facts.select(*(F.col(c.name) if c.name in facts.columns else F.lit(None).alias(c.name)
                                        for c in FACT_RENTALS.columns)), FACT_RENTALS, f"f{number}", part=2024)
        riders.report_distinct_riders(warehouse, 2024).collect()
    assert len(warehouse.committed_batches("fact_rentals_riders")) == 2
    every = [row for batch in batches for row in batch]
    for stations in (None, ["S"]):
        want = set()
        for choice in riders.ALL_CHOICES:
            for name, ids in (("N", [1]), ("S", [2]), (None, [1, 2] if stations is None else [2])):
                found = [u for q, s, u in every if q in choice and s in ids]
                if found and not (stations and name == "N"):
                    want.add((",".join(map(str, choice)), name, len(found), len(set(found) - {None})))
        got = [tuple(r) for r in riders.report_distinct_riders(warehouse, 2024, stations=stations).collect()]
        assert len(got) == len(want) and set(got) == want
