"""Reruns, replacements and odd inputs that must neither lose nor repeat rows."""

import datetime as dt
from decimal import Decimal

import pytest

from spokehouse import session
from spokehouse.operators.graph import components
from spokehouse.plans.fleet import rentals_during_maintenance
from spokehouse.plans.history import merge_rental_corrections_job, user_identity_clusters
from spokehouse.plans.loads import load_sources
from spokehouse.plans.warehouse_jobs import dim_bikes, dim_users, fact_rentals
from spokehouse.sources.raw import SRC_POS
from spokehouse.sources.store import TableStore
from spokehouse.specs import BIKE_TYPES, DIM_BIKES, FACT_RENTALS, RENTALS


def test_a_chain_of_a_thousand_phones_is_one_person(spark):
    rows = [(f"7{i:010d}", f"{(i + k) // 2}@example.com") for i in range(1000) for k in (0, 1)]
    out = user_identity_clusters(spark.createDataFrame(rows, "user_phone string, email string")).collect()
    assert len(out) == 1000
    assert {(r.cluster_id, r.cluster_size) for r in out} == {("70000000000", 1000)}


def test_components_of_loops_repeats_and_nulls(spark):
    links = spark.createDataFrame([(5, 3), (3, 5), (5, 3), (7, 7), (3, 4), (9, 8), (None, 1)], "a int, b int")
    found = {r["node"]: r["component"] for r in components(links, "a", "b").collect()}
    assert found == {3: 3, 4: 3, 5: 3, 7: 7, 8: 8, 9: 8}
    assert components(links.filter("a > 100"), "a", "b").count() == 0


def test_a_later_load_under_the_same_name_stores_its_new_rows(spark, tmp_dir):
    store = TableStore(spark, tmp_dir + "/ops")
    day = lambda *types: {"bike_types": spark.createDataFrame(
        [(t, 1, i) for i, t in enumerate(types)], f"bike_type string, hourly_rate int, {SRC_POS} long")}
    load_sources(day("city"), store, "2024-12-31", specs=[BIKE_TYPES])
    counts = load_sources(day("city", "cargo"), store, "2024-12-31", specs=[BIKE_TYPES])[0]
    assert (counts.accepted, counts.ignored) == (1, 1)
    assert {r.bike_type for r in store.read(BIKE_TYPES).collect()} == {"city", "cargo"}


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(Session)


def test_a_batch_without_its_marker_is_an_error(spark, tmp_dir):
    setting = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set(setting, "false")
    try:
        with pytest.raises(RuntimeError, match="_SUCCESS"):
            TableStore(spark, tmp_dir + "/t").append(spark.range(1), None, "one", name="t")
    finally:
        hadoop.unset(setting)


def test_a_second_run_adds_nothing_and_keeps_ids(spark, tmp_dir, test_data_dir):
    base, warehouse = f"{test_data_dir}/sf0.001", TableStore(spark, tmp_dir + "/warehouse")
    assert dim_users(spark, base, warehouse=warehouse).count() > 0
    assert dim_users(spark, base, warehouse=warehouse).count() == 0
    assert dim_bikes(spark, base, warehouse=warehouse).count() > 0
    before = {r.bike_serial_number: r.bike_id for r in warehouse.read(DIM_BIKES).collect()}
    added = fact_rentals(spark, base, warehouse=warehouse).count()
    assert added == warehouse.read(FACT_RENTALS).count() > 0
    assert fact_rentals(spark, base, warehouse=warehouse).count() == 0
    assert {r.bike_serial_number: r.bike_id for r in warehouse.read(DIM_BIKES).collect()} == before


def test_a_corrected_rental_is_updated_in_the_rentals_table(spark, tmp_dir):
    row = lambda i, price, start=dt.datetime(2024, 5, 1, 8): (i, "70000000001", 1, "A", start, None, price)
    store = TableStore(spark, tmp_dir + "/ops")
    frame = lambda *rows: spark.createDataFrame(rows, RENTALS.schema)
    store.append(frame(row(1, None), row(2, None)), RENTALS, "load")
    frame(row(1, None), row(3, None)).write.parquet(tmp_dir + "/raw/rentals.parquet")
    frame(row(1, Decimal(5))).write.mode("append").parquet(tmp_dir + "/raw/rentals.parquet")
    for _ in range(2):
        out = {r.rental_id: r for r in merge_rental_corrections_job(spark, tmp_dir + "/raw", store).collect()}
        assert {r.rental_id for r in store.read(RENTALS).collect()} == {1, 2, 3}
        assert set(out) == {1, 3} and out[1].versions == 2


def test_an_open_job_isnt_expanded_into_days(spark):
    rentals = spark.createDataFrame([(1, 7, dt.datetime(9999, 1, 1)), (2, 7, dt.datetime(2024, 1, 1))],
                                    "rental_id long, bike_serial_number long, start_time timestamp_ntz")
    jobs = spark.createDataFrame([(i, 7, dt.date(2024, 1, 2), None) for i in range(3)],
                                 "maintenance_id long, bike_serial_number long, date_start date, date_end date")
    out = rentals_during_maintenance(rentals, jobs)
    assert {(r.rental_id, r.maintenance_id) for r in out.collect()} == {(1, 0), (1, 1), (1, 2)}
    closed = jobs.filter("maintenance_id < 0")
    assert rentals_during_maintenance(rentals, closed).count() == 0
