"""Deletions that write keys alone, and versions that show all tables of a store at one moment."""

import datetime as dt
import glob
import os

import fixtures as fx
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from rawdata import raw_tables

from spokehouse.plans import cascade, lifetime
from spokehouse.plans.etl import run_refresh
from spokehouse.plans.facts import rider_totals
from spokehouse.plans.loads import load_sources
from spokehouse.sources.store import TableStore
from spokehouse.specs import FACT_RENTALS, OPERATIONAL, RENTALS, WAREHOUSE


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _ids(store):
    return [r[0] for r in _rows(store.read(RENTALS))]


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


@pytest.fixture()
def loaded(spark, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/ops")
    load_sources(raw_tables(spark, f"{tmp_dir}/raw", fx.TABLES), store, "load")
    return store


def test_a_deletion_writes_keys_alone_until_the_table_is_replaced(spark, loaded):
    table = loaded.table_path("rentals")
    before = _files(table)
    loaded.delete(spark.createDataFrame([(1,), (2,), (99,), (2,)], "rental_id int"), RENTALS)
    after = _files(table)
    assert {f: t for f, t in after.items() if f in before} == before
    assert {name for f in after.keys() - before.keys() for name in pq.read_schema(f).names} == {"rental_id"}
    assert _ids(loaded) == [3, 4, 5, 6, 7, 8]

    # A rental that comes back after its deletion stays, until it is deleted once more.
    loaded.append(spark.createDataFrame(fx.RENTALS[:2], RENTALS.schema), RENTALS, "again")
    assert _ids(loaded) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert loaded.read_batch(RENTALS, "again").count() == 2 and loaded.has_batch("rentals", "again")
    loaded.delete(spark.createDataFrame([(2,), (3,)], "rental_id int"), RENTALS)
    assert _ids(loaded) == [1, 4, 5, 6, 7, 8] and loaded.read_batch(RENTALS, "again").count() == 1

    loaded.replace(loaded.read(RENTALS), RENTALS)
    assert _ids(loaded) == [1, 4, 5, 6, 7, 8]
    assert "Join" not in loaded.read(RENTALS)._jdf.queryExecution().optimizedPlan().toString()


def test_an_unfinished_deletion_deletes_nothing(spark, loaded):
    folder = loaded.delete(spark.createDataFrame([(1,)], "rental_id int"), RENTALS)
    os.rename(f"{folder}/_SUCCESS", f"{folder}/_stopped")
    assert len(_ids(loaded)) == 8
    loaded.append(spark.createDataFrame([(9, *fx.RENTALS[0][1:])], RENTALS.schema), RENTALS, "later")
    loaded.delete(spark.createDataFrame([(2,)], "rental_id int"), RENTALS)
    assert _ids(loaded) == [1, 3, 4, 5, 6, 7, 8, 9]


def test_lifetime_totals_follow_a_deletion(spark, loaded):
    lifetime.current(loaded, RENTALS)
    loaded.delete(spark.createDataFrame([(1,), (7,)], "rental_id int"), RENTALS)
    totals = _rows(rider_totals(lifetime.current(loaded, RENTALS)))
    assert totals == _rows(rider_totals(lifetime.sums(loaded.read(RENTALS), "rentals")))
    assert {r[0]: r[1] for r in totals} == {fx.U1: 3, fx.U2: 3}


def test_parts_have_deletions_of_their_own(spark, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/wh")
    for year in (2023, 2024):
        fact = [(1,)] if year == 2023 else [(1,), (2,)]
        store.append(spark.createDataFrame(fact, "rental_id long").select(
            *(F.col(c) if c == "rental_id" else F.lit(None).alias(c) for c in FACT_RENTALS.names)), FACT_RENTALS, f"y{year}", part=year)
    one = spark.createDataFrame([(1,)], "rental_id long")
    with pytest.raises(ValueError, match="parts"):
        store.delete(one, FACT_RENTALS)
    store.delete(one, FACT_RENTALS, part=2024)
    store.publish()
    for reader in (store, store.published()):
        assert [r.rental_id for r in reader.read(FACT_RENTALS).collect()].count(1) == 1
        assert [reader.read(FACT_RENTALS, part=year).count() for year in (2023, 2024)] == [1, 1]


def test_a_stopped_cascade_leaves_the_published_version_and_can_be_finished(loaded, monkeypatch):
    loaded.publish()
    counts = lambda store: {s.name: store.read(s).count() for s in OPERATIONAL}
    before, delete = counts(loaded), TableStore.delete

    def stop_at_rentals(self, keys, spec, part=None):
        return 1 / 0 if spec is RENTALS else delete(self, keys, spec, part)

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "delete", stop_at_rentals)
        with pytest.raises(ZeroDivisionError):
            cascade.delete_stored(loaded, "users", F.col("user_phone") == fx.U1)
    assert counts(loaded.published()) == before and loaded.read(OPERATIONAL[0]).count() == before[OPERATIONAL[0].name]
    cascade.delete_stored(loaded, "users", F.col("user_phone") == fx.U1)
    after = counts(loaded.published())
    assert after == counts(loaded)
    assert {name: before[name] - n for name, n in after.items() if n != before[name]} == {
        "users": 1, "rentals": 4, "payments": 4, "feedbacks": 4}


def test_readers_see_all_tables_of_one_refresh(spark, tmp_dir):
    raw = raw_tables(spark, f"{tmp_dir}/raw", fx.TABLES)
    ops, warehouse = TableStore(spark, f"{tmp_dir}/ops"), TableStore(spark, f"{tmp_dir}/wh")
    with pytest.raises(ValueError, match="nothing was published"):
        warehouse.published()
    refresh = lambda run, year, **options: run_refresh(raw, ops, warehouse, run, year, as_of=dt.date(2024, 12, 31), strict=True, **options)
    refresh("a", 2024)
    seen = lambda: {s.name: _rows(warehouse.published().read(s)) for s in WAREHOUSE}
    first, early = seen(), warehouse.published()
    assert len(first["fact_rentals"]) == 5
    refresh("b", 2023, steps=("fact_rentals",))  # stops before the other tables
    assert warehouse.read(FACT_RENTALS).count() == 6 and seen() == first
    refresh("b", 2023)
    assert len(seen()["fact_rentals"]) == 6 and early.read(FACT_RENTALS).count() == 5
    with pytest.raises(PermissionError):
        early.append(early.read(FACT_RENTALS), FACT_RENTALS, "c", part=2024)
