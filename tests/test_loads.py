from decimal import Decimal as D

import fixtures as fx
import pytest
from rawdata import raw_tables

from spokehouse.plans import loads
from spokehouse.sources.raw import read_raw_tables
from spokehouse.sources.store import TableStore
from spokehouse.specs import FEEDBACKS, OPERATIONAL, RENTALS, STATIONS, USERS

U9, U10, U11, U12 = "70000000009", "70000000010", "70000000011", "70000000012"


def _load(spark, tmp_dir, tables, store=None, batch="b1", strict=False):
    store = store or TableStore(spark, f"{tmp_dir}/ops")
    raw = raw_tables(spark, f"{tmp_dir}/raw-{batch}", tables)
    counts = {c.table_name: c for c in loads.load_sources(raw, store, batch, strict=strict)}
    return store, counts


def test_fixture_loads_everything(spark, tmp_dir):
    store, counts = _load(spark, tmp_dir, fx.TABLES)
    assert {n: (c.accepted, c.ignored, c.rejected) for n, c in counts.items()} == {
        n: (len(rows), 0, 0) for n, rows in fx.TABLES.items()}


def test_users_rules(spark, tmp_dir):
    # Made-up riders: a re-sent phone with a new name, a reused e-mail, two without e-mail,
    # a 13-character phone, impossible and padded dates.
    users = fx.USERS + [
        (fx.U1, "Ann Renamed", "ann@example.com", "01/15/2020", "05/05/1990"),
        (U9, "Eve", "ann@example.com", "01/01/2021", "01/01/1991"),
        (U10, "Dan", None, "01/01/2021", "01/01/1991"),
        (U11, "Flo", None, " 03/04/2021 ", "1991-01-01"),
        ("+7000000001234", "Gus", None, "01/01/2021", "01/01/1991"),
        (U12, "Hal", None, "02/30/2021", "01/01/1991"),
    ]
    store, counts = _load(spark, tmp_dir, {"users": users})
    c = counts["users"]
    assert (c.accepted, c.ignored, c.rejected) == (5, 1, 3)
    got = {r.user_phone: r for r in store.read(USERS).collect()}
    assert got[fx.U1].name == "Ann"
    assert U9 not in got and U12 not in got
    assert str(got[U11].registration_date) == "2021-03-04"
    reasons = {r.user_phone: r.reason for r in store.read_any("users_rejected").collect()}
    assert reasons[U9] == "duplicate email" and "bad date" in reasons[U12] and "too long" in reasons["+7000000001234"]


def test_station_location_must_be_unique(spark, tmp_dir):
    stations = fx.STATIONS + [("W", "1 North Road, Town", 3), ("N", "another", 1)]
    store, counts = _load(spark, tmp_dir, {"stations": stations})
    c = counts["stations"]
    assert (c.accepted, c.ignored, c.rejected) == (2, 1, 1)
    assert sorted(r.station_name for r in store.read(STATIONS).collect()) == ["N", "S"]


def test_rentals_need_parents_and_start(spark, tmp_dir):
    tables = dict(fx.TABLES)
    tables["rentals"] = fx.RENTALS + [
        (20, fx.U1, 99, "N", fx.ts("2024-05-01 10:00:00"), None, None),
        (21, fx.U1, 1, "N", None, None, None),
        (22, fx.U1, 1, "n", fx.ts("2024-05-01 10:00:00"), None, None),
        (2, fx.U2, 1, "S", fx.ts("2024-05-01 10:00:00"), None, None),
    ]
    store, counts = _load(spark, tmp_dir, tables)
    c = counts["rentals"]
    assert (c.accepted, c.ignored, c.rejected) == (8, 1, 3)
    assert store.read(RENTALS).filter("rental_id = 2").first().user_phone == fx.U1


def test_feedback_rating_range(spark, tmp_dir):
    tables = dict(fx.TABLES)
    tables["feedbacks"] = [(1, 2, fx.U1, 0, None), (2, 2, fx.U1, 6, None), (3, 2, fx.U1, None, " ok "),
                           (4, 2, fx.U2, 5, "отлично \U0001F6B2")]
    store, counts = _load(spark, tmp_dir, tables)
    assert (counts["feedbacks"].accepted, counts["feedbacks"].rejected) == (2, 2)
    assert sorted(r.feedback_id for r in store.read(FEEDBACKS).collect()) == [3, 4]


def test_second_load_accepts_nothing_new(spark, tmp_dir):
    store, first = _load(spark, tmp_dir, fx.TABLES)
    _, second = _load(spark, tmp_dir, fx.TABLES, store=store, batch="b2")
    for name, c in second.items():
        assert c.accepted == 0
        assert c.ignored == len(fx.TABLES[name]) - c.rejected


def test_strict_load_fails_and_writes_nothing(spark, tmp_dir):
    users = fx.USERS + [("70000000099", "Zed", "ann@example.com", "01/01/2021", "01/01/1991")]
    store = TableStore(spark, f"{tmp_dir}/ops")
    with pytest.raises(loads.LoadRejected):
        _load(spark, tmp_dir, {"bike_types": fx.BIKE_TYPES, "users": users}, store=store, strict=True)
    assert store.read(USERS).count() == 0
    assert store.read(loads.OPERATIONAL_BY_NAME["bike_types"]).count() == 1


def test_money_is_never_double(spark, tmp_dir):
    store, _ = _load(spark, tmp_dir, fx.TABLES)
    assert store.read(RENTALS).filter("rental_id = 2").first().total_price == D("8.00")


def test_first_accepted_rows_are_those_of_a_load(spark, test_data_dir):
    tables = read_raw_tables(spark, f"{test_data_dir}/odd")
    accepted = loads.accept_all(tables, materialise=True)
    for spec in OPERATIONAL:
        want = loads.accepted_rows(loads.classify(tables[spec.name], spec, accepted), spec)
        got = accepted[spec.name]
        assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_exceptions_are_what_a_full_classification_finds(spark, tmp_dir):
    # Made-up rentals: a re-sent one, one without an id, and references to nobody and nowhere.
    first = fx.TABLES["rentals"][0]
    rentals = [*fx.TABLES["rentals"], first, (None, *first[1:]), (901, U9, *first[2:]),
               (902, U9, first[2], "Nowhere", *first[4:]), (902, *first[1:])]
    raw = raw_tables(spark, f"{tmp_dir}/raw", fx.TABLES | {"rentals": rentals})
    parents = loads.accept_all(raw)
    columns = ["_src_pos", loads.STATUS, loads.REASON]
    told = lambda rows: sorted(map(tuple, rows.select(*columns).collect()))
    full = told(loads.classify(raw["rentals"], RENTALS, parents))
    assert [status for _, status, _ in full[-5:]] == ["ignored", "rejected", "rejected", "rejected", "ignored"]
    assert told(loads.exceptions(raw["rentals"], RENTALS, parents)) == full
    # Once stored, only rows that didn't load are looked at again.
    left = loads.not_in(raw["rentals"], RENTALS, parents["rentals"]).select("_src_pos").collect()
    assert sorted(r[0] for r in left) == [len(rentals) - n for n in (4, 3, 2, 1)]


def test_many_rows_without_a_known_parent_are_not_shuffled(spark, tmp_dir, monkeypatch, large_tables):
    # Rentals of one unknown bike; the list of them is longer than any that is sent to all executors.
    lost = [(1000 + n, fx.TABLES["rentals"][0][1], 77, *fx.TABLES["rentals"][0][3:]) for n in range(20)]
    raw = raw_tables(spark, f"{tmp_dir}/raw", fx.TABLES | {"rentals": [*fx.TABLES["rentals"], *lost]})
    plans, append = {}, TableStore.append

    def seen(store, df, spec, batch_id, name=None, part=None):
        plans[name or spec.name] = df._jdf.queryExecution().executedPlan().toString()
        return append(store, df, spec, batch_id, name, part)

    monkeypatch.setattr(TableStore, "append", seen)
    monkeypatch.setattr(loads, "SHORT_LIST", 10)
    monkeypatch.setattr("spokehouse.sources.store.SHORT_LIST", 10)
    store = TableStore(spark, f"{tmp_dir}/ops")
    counts = {c.table_name: (c.accepted, c.ignored, c.rejected) for c in loads.load_sources(raw, store, "load")}
    assert counts["rentals"] == (len(fx.TABLES["rentals"]), 0, 20)
    assert store.read(RENTALS).count() == len(fx.TABLES["rentals"])
    refused = store.read_any("rentals_rejected").select("rental_id", "reason").collect()
    assert sorted(map(tuple, refused)) == [(row[0], "unknown bike_serial_number") for row in lost]
    for name in ("rentals", "rentals_rejected"):
        assert "Exchange hashpartitioning" not in plans[name], plans[name]


def test_rows_that_are_not_stored_are_found_once(spark, tmp_dir, monkeypatch, large_tables):
    monkeypatch.setattr("spokehouse.sources.store.SHORT_LIST", 0)
    raw = raw_tables(spark, f"{tmp_dir}/raw", fx.TABLES)["rentals"]
    left = loads.not_in(raw, RENTALS, raw.filter("rental_id > 2"))
    assert sorted(r.rental_id for r in left.collect()) == sorted(row[0] for row in fx.TABLES["rentals"] if row[0] <= 2)
    assert "Exchange" not in left._jdf.queryExecution().executedPlan().toString()
