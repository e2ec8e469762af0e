"""Surrogate keys and the batch store."""
from spokehouse.sources.store import TableStore
from spokehouse.specs import BIKE_TYPES


def test_store_batches_are_written_once(spark, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/store")
    assert store.ensure(BIKE_TYPES) and not store.ensure(BIKE_TYPES)
    df = spark.createDataFrame([("City", 5)], "bike_type string, hourly_rate int")
    assert store.append(df, BIKE_TYPES, "b1") is not None
    assert store.append(df, BIKE_TYPES, "b1") is None
    rows = store.read(BIKE_TYPES).collect()
    assert [(r.bike_type, str(r.hourly_rate)) for r in rows] == [("City", "5.00")]
    assert dict(store.read(BIKE_TYPES).dtypes)["hourly_rate"] == "decimal(10,2)"
