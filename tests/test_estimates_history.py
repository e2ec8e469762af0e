"""Sketch error bounds, samples, versioned dimensions, identity clusters and cascade deletes."""

import datetime as dt
import math

import fixtures as fx
from compare import data_dir, duckdb_rows
from pyspark.sql import functions as F
from rawdata import raw_tables

from spokehouse.plans import cascade, estimates, history
from spokehouse.plans.inputs import accepted
from spokehouse.specs import OPERATIONAL


def test_distinct_user_estimates_within_bounds(spark):
    base = data_dir("sf0.01")
    got = {(r.station_name, r.month): r.approx_users
           for r in estimates.approx_distinct_users_by_station_month_job(spark, base).collect()}
    _, exact = duckdb_rows(estimates.DUCKDB_SQL["exact_distinct_users_by_station_month"], base)
    assert len(got) == len(exact)
    for station, month, n in exact:
        est = got[(station, month)]
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    base = data_dir("sf0.01")
    approx = {r.station_name: r for r in estimates.approx_duration_quantiles_by_station_job(spark, base).collect()}
    rentals = accepted(spark, base, ("rentals",))["rentals"].filter("end_time IS NOT NULL")
    minutes = rentals.select("station_name", ((F.unix_micros(F.col("end_time").cast("timestamp"))
                                               - F.unix_micros(F.col("start_time").cast("timestamp"))) / 6e7)
                             .alias("m"))
    values = {}
    for r in minutes.collect():
        values.setdefault(r.station_name, []).append(r.m)
    for station, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[station].rides == n
        slack = math.ceil(0.01 * n)
        for p, got in ((0.5, approx[station].p50), (0.9, approx[station].p90), (0.99, approx[station].p99)):
            exact_pos = max(1, math.ceil(p * n - 1e-9))
            ok = {vals[i - 1] for i in range(max(1, exact_pos - slack), min(n, exact_pos + slack) + 1)}
            assert any(abs(got - v) < 1e-9 for v in ok), (station, p)


def test_heavy_hitters_thresholds(spark):
    base = data_dir("sf0.01")
    got = {r.user_phone: r.approx_rentals for r in estimates.heavy_hitter_users_job(spark, base).collect()}
    _, rows = duckdb_rows(estimates.DUCKDB_SQL["exact_rentals_per_user"], base)
    for phone, n, total in rows:
        if n >= 0.01 * total:
            assert phone in got and abs(got[phone] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert phone not in got


def test_stratified_sample_sizes_and_repeatability(spark):
    base = data_dir("sf0.01")
    rentals = accepted(spark, base, ("rentals",))["rentals"]
    s1 = estimates.stratified_rental_sample(rentals, seed=11)
    s2 = estimates.stratified_rental_sample(rentals, seed=11)
    s3 = estimates.stratified_rental_sample(rentals, seed=12)
    sizes = {r.station_name: r.n for r in s1.groupBy("station_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    per_station = {r.station_name: r.n for r in
                   rentals.groupBy("station_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sizes == {s: math.ceil(n / 100) for s, n in per_station.items()}
    a, b, c = (sorted(r.rental_id for r in s.collect()) for s in (s1, s2, s3))
    assert a == b and a != c
    assert s1.join(rentals, ["rental_id", "station_name"], "left_anti").count() == 0


def test_user_history_closes_changed_versions(spark, tmp_dir):
    # Made-up re-sent rows: a new name for U1 (twice; the last counts), an unchanged U2, U3's e-mail added.
    users = fx.USERS + [
        (fx.U1, "Ann B", "ann@example.com", "01/15/2020", "05/05/1990"),
        (fx.U1, "Ann C", "ann@example.com", "01/15/2020", "05/05/1990"),
        (fx.U2, "Bob", "bob@example.com", "2021-06-01", "07/04/1985"),
        (fx.U3, "Cy", "cy@example.com", "03/01/2022", "12/31/2001"),
    ]
    raw = raw_tables(spark, tmp_dir, {"users": users})
    h = history.dim_users_history(raw["users"], dt.date(2024, 6, 30)).collect()
    by = {}
    for r in h:
        by.setdefault(r.user_phone, []).append(r)
    assert len({r.user_id for r in h}) == len(h) == 5
    ann = sorted(by[fx.U1], key=lambda r: r.start_date)
    assert [(r.name, r.is_current, r.end_date) for r in ann] == [
        ("Ann", False, dt.date(2024, 6, 30)), ("Ann C", True, None)]
    assert ann[1].start_date == dt.date(2024, 6, 30)
    assert len(by[fx.U2]) == 1 and by[fx.U2][0].is_current
    assert {(r.email, r.is_current) for r in by[fx.U3]} == {(None, False), ("cy@example.com", True)}
    assert all(sum(r.is_current for r in rs) == 1 for rs in by.values())


def test_identity_clusters_match_union_find(spark, tmp_dir):
    # Made-up addresses: chains through shared e-mails, case and blanks differ, empty and NULL link nothing.
    users = [
        ("70000000001", "A", "a@x.org", "01/01/2020", "01/01/1990"),
        ("70000000002", "B", " A@X.org ", "01/01/2020", "01/01/1990"),
        ("70000000002", "B", "b@x.org", "01/01/2020", "01/01/1990"),
        ("70000000003", "C", "B@x.org", "01/01/2020", "01/01/1990"),
        ("70000000004", "D", "", "01/01/2020", "01/01/1990"),
        ("70000000005", "E", "", "01/01/2020", "01/01/1990"),
        ("70000000006", "F", None, "01/01/2020", "01/01/1990"),
        ("70000000007", "G", "g@x.org", "01/01/2020", "01/01/1990"),
        ("70000000008", "H", "G@X.ORG", "01/01/2020", "01/01/1990"),
    ]
    raw = raw_tables(spark, tmp_dir, {"users": users})
    got = {r.user_phone: (r.cluster_id, r.cluster_size) for r in history.user_identity_clusters(raw["users"]).collect()}
    assert got == {
        "70000000001": ("70000000001", 3), "70000000002": ("70000000001", 3), "70000000003": ("70000000001", 3),
        "70000000007": ("70000000007", 2), "70000000008": ("70000000007", 2)}


def test_cascade_delete_reaches_grandchildren(spark, tmp_dir):
    raw = raw_tables(spark, tmp_dir, fx.TABLES)
    from spokehouse.plans.loads import accept_all

    tables = accept_all(raw)
    remaining, deleted = cascade.cascade_delete(tables, "users", F.col("user_phone") == fx.U1)
    counts = {n: (deleted[n].count(), remaining[n].count()) for n in remaining}
    assert counts["users"] == (1, 2)
    assert counts["rentals"] == (4, 4)
    assert counts["payments"] == (4, 3)
    assert counts["feedbacks"] == (4, 4)
    assert counts["bikes"] == (0, 3) and counts["maintenance"] == (0, 4)
    for spec in OPERATIONAL:
        for fk in spec.foreign_keys:
            parent = remaining[fk.parent].select(F.col(fk.parent_column).alias("_p"))
            child = remaining[spec.name].filter(F.col(fk.column).isNotNull())
            assert child.join(parent, child[fk.column] == parent["_p"], "left_anti").count() == 0


def test_cascade_delete_job_reports_per_table(spark):
    base = data_dir("sf0.001")
    rows = {r.table_name: (r.deleted, r.remaining) for r in cascade.cascade_delete_bike_type_job(spark, base).collect()}
    a = accepted(spark, base)
    assert rows["bike_types"][0] == a["bike_types"].filter("bike_type = 'City Cruiser'").count()
    assert set(rows) == {s.name for s in OPERATIONAL}
    for name, (d, r) in rows.items():
        assert d + r == a[name].count()


def test_rentals_without_an_id_make_no_others_late(spark, tmp_dir):
    row = lambda key, start: (key, fx.U1, 1, "N", fx.ts(start), None, None)
    rentals = [row(None, "2030-01-01 00:00:00"), row(1, "2024-01-05 00:00:00"), row(2, "2024-01-01 00:00:00"),
               row(3, "2024-01-06 00:00:00"), row(None, "2020-01-01 00:00:00")]
    raw = raw_tables(spark, f"{tmp_dir}/raw", fx.TABLES | {"rentals": rentals})["rentals"]
    assert [(r.rental_id, r.lag_hours) for r in history.late_arrivals(raw).collect()] == [(2, 96.0)]


def test_only_repeated_rentals_are_compared_by_version(spark, tmp_dir):
    import fixtures as fx
    from rawdata import raw_tables

    from spokehouse.plans import history

    # Made-up rentals: 2 is sent twice unchanged, then with a new price.
    row = fx.TABLES["rentals"][0]
    rentals = [(n, *row[1:-1], price) for n, price in [(1, 5), (2, 5), (2, 5), (3, None), (2, 7)]]
    raw = raw_tables(spark, f"{tmp_dir}/raw", {"rentals": rentals})["rentals"]
    once, repeated = history.by_repetition(raw, "rental_id")
    assert sorted(r.rental_id for r in once.collect()) == [1, 3]
    latest = history.latest_rental_versions(once, repeated).select("rental_id", "total_price", "versions").collect()
    assert sorted(map(tuple, latest)) == [(1, 5, 1), (2, 7, 2), (3, None, 1)]
