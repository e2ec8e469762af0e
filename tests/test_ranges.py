"""Ranges of keys that let a load skip stored rows."""

import fixtures as fx
from hypothesis import given
from hypothesis import strategies as st
from rawdata import raw_tables

from pyspark.sql import functions as F

from spokehouse.operators.ranges import joined, value_ranges, within
from spokehouse.plans.loads import load_sources, within_reach
from spokehouse.sources.store import TableStore
from spokehouse.specs import PAYMENTS, RENTALS


@given(st.sets(st.integers(0, 60), min_size=1), st.integers(1, 9), st.integers(1, 5), st.integers(-50, 50))
def test_joined_blocks_lose_no_value(blocks, width, most, low):
    high = low + (max(blocks) + 1) * width - 1
    ranges = joined(list(blocks), low, high, width, most)
    assert len(ranges) <= most and all(a <= b for a, b in ranges) and all(b < c for (_, b), (c, _) in zip(ranges, ranges[1:]))
    for block in blocks:
        for value in (low + block * width, low + (block + 1) * width - 1):
            assert any(a <= value <= b for a, b in ranges)


def test_ranges_of_far_values_and_nulls(spark):
    ends = [-2 ** 63, 2 ** 63 - 1]
    rows = spark.createDataFrame([(5, None, x) for x in (*ends, 7, None)], "a long, b long, c long")
    ranges = value_ranges(rows, ["a", "b", "c"])
    assert ranges["a"] == [(5, 5)] and ranges["b"] == [] and len(ranges["c"]) == 3
    assert rows.filter(within(F.col("c"), ranges["c"])).count() == 3 and rows.filter(within(F.col("b"), [])).count() == 0


def _rows_scanned(df):
    df.collect()
    leaf = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return leaf.metrics().apply("numOutputRows").value()


def test_a_batch_of_new_ids_skips_stored_rows_but_finds_old_ones(spark, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/ops")
    load_sources(raw_tables(spark, f"{tmp_dir}/raw", fx.TABLES), store, "load")
    many = spark.range(1000, 9000, numPartitions=8).select(
        F.col("id").alias("rental_id"), *(F.lit(v).cast(c.dtype).alias(c.name) for v, c in zip(fx.RENTALS[0][1:], RENTALS.columns[1:])))
    store.append(many, RENTALS, "many")

    def batch(name, *ids):
        return raw_tables(spark, f"{tmp_dir}/{name}", {"rentals": [(i, *fx.RENTALS[0][1:]) for i in ids],
                                                      "payments": [(i + 90_000, i, *fx.PAYMENTS[0][2:]) for i in ids]})

    new = batch("new", 20_000, 20_001)
    assert _rows_scanned(within_reach(new["rentals"], RENTALS, store.read(RENTALS), {})[0]) == 0
    resent = batch("resent", 1500, 20_000)  # one old id among new ones
    found, _ = within_reach(resent["rentals"], RENTALS, store.read(RENTALS), {})
    assert 0 < _rows_scanned(found) <= 1000 and found.filter("rental_id = 1500").count() == 1
    parents = within_reach(resent["payments"], PAYMENTS, store.read(PAYMENTS), {"rentals": store.read(RENTALS)})[1]
    assert _rows_scanned(parents["rentals"]) <= 1000
    counts = {c.table_name: (c.accepted, c.ignored, c.rejected) for c in load_sources(resent, store, "resent")}
    assert counts == {"rentals": (1, 1, 0), "payments": (2, 0, 0)}
