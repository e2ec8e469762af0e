import os

import fixtures as fx
import pytest
from spokehouse.plans.loads import LoadRejected
from spokehouse.sources.snapshot import import_sources, snapshot_counts
from spokehouse.specs import BIKE_TYPES, OPERATIONAL_BY_NAME, RENTALS, STATIONS, USERS


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_snapshot_registration_replaces_views(spark):
    tables = import_sources(spark, lambda spec: spark.createDataFrame(fx.TABLES[spec.name], spec.schema),
                            [RENTALS, BIKE_TYPES])
    counts = {r.table_name: (r.row_count, r.distinct_keys) for r in snapshot_counts(spark, tables).collect()}
    assert counts == {"rentals": (8, 8), "bike_types": (1, 1)}
    assert dict(spark.table("rentals").dtypes)["start_time"] == "timestamp_ntz"
    import_sources(spark, lambda spec: spark.createDataFrame(fx.TABLES[spec.name][:3], spec.schema), [RENTALS])
    assert spark.table("rentals").count() == 3
