"""Data-quality reports on small made-up exports."""

import fixtures as fx
from rawdata import raw_tables

from spokehouse.plans import profiling


def test_orphans_are_counted_in_tasks_of_limited_size(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(profiling, "ROWS_A_TASK", 1)
    bike = fx.TABLES["bikes"][0]
    # Made-up bikes of types that nobody declared; one differs by a blank, one has none.
    bikes = [(n, kind, *bike[2:]) for n, kind in enumerate(["ghost", "ghost", f"{bike[1]} ", None, bike[1]])]
    raw = raw_tables(spark, f"{tmp_dir}/raw", {"bike_types": fx.TABLES["bike_types"], "bikes": bikes})
    orphans = profiling.orphan_rows(raw)
    assert orphans.rdd.getNumPartitions() > len(bikes)
    assert sorted(map(tuple, orphans.collect())) == sorted([
        ("bikes", "bike_type", "ghost", 2), ("bikes", "bike_type", f"{bike[1]} ", 1)])
