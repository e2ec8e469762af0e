"""Answers worked out by hand for small made-up tables."""

import datetime as dt
from decimal import Decimal as D
from types import SimpleNamespace

import fixtures as fx
from rawdata import write_raw

from spokehouse.plans import availability, history, revenue, usage
from spokehouse.plans.warehouse_jobs import quarantine_summary
from spokehouse.sources.jdbc import read_jdbc
from spokehouse.sources.raw import SRC_POS


def _at(clock, day="2024-05-01"):
    return dt.datetime.fromisoformat(f"{day} {clock}") if clock else None


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_trip_chains_break_after_more_than_half_an_hour(spark):
    rides = [(1, "A", "08:00", "08:20"), (2, "A", "08:50", None),   # 30 minutes later: the same chain
             (3, "A", "09:21", "09:10"),                             # 31 minutes later; ends before it starts
             (4, "B", "10:00", "12:00"), (5, "B", "10:10", "10:20"), (6, "B", "12:30", "12:40")]
    rentals = spark.createDataFrame([(i, u, _at(s), _at(e)) for i, u, s, e in rides],
                                    "rental_id long, user_phone string, start_time timestamp_ntz, end_time timestamp_ntz")
    assert _rows(usage.user_trip_chains(rentals)) == sorted([
        ("A", _at("08:00"), _at("08:50"), 2), ("A", _at("09:21"), _at("09:21"), 1),
        ("B", _at("10:00"), _at("12:40"), 3)], key=repr)


def test_peak_concurrency_counts_half_open_rides(spark):
    rides = [(1, "N", "08:00", "09:00"), (2, "N", "08:30", "09:00"), (3, "N", "09:00", "10:00"), (4, "N", "08:40", None),
             (5, "N", "08:50", "08:45"), (6, "S", "08:00", "08:00")]
    rentals = spark.createDataFrame([(i, n, _at(s), _at(e)) for i, n, s, e in rides],
                                    "rental_id long, station_name string, start_time timestamp_ntz, end_time timestamp_ntz")
    stations = spark.createDataFrame([("N", 4), ("S", 0)], "station_name string, capacity int")
    day = dt.date(2024, 5, 1)
    assert _rows(usage.station_peak_concurrency(rentals, stations)) == [("N", day, 2, 4, 0.5), ("S", day, 0, 0, None)]


def test_payments_are_reconciled_with_prices(spark):
    rentals = spark.createDataFrame([(1, D(10)), (2, D(8)), (3, None), (4, None), (5, D(5)), (6, D(3))],
                                    "rental_id long, total_price decimal(10,2)")
    payments = spark.createDataFrame([(1, 1, D(10)), (2, 2, D(10)), (3, 2, D(-5)), (4, 3, D(4)), (5, 6, D(4))],
                                     "payment_id long, rental_id long, amount decimal(10,2)")
    assert sorted(tuple(r) for r in revenue.payment_reconciliation(rentals, payments).collect()) == [
        (1, D(10), D(10), 1, D(0), "match"), (2, D(8), D(5), 2, D(-3), "under"), (3, None, D(4), 1, None, "unpriced"),
        (5, D(5), D(0), 0, D(-5), "under"), (6, D(3), D(4), 1, D(1), "over")]


def test_tariffs_are_rounded_half_away_from_zero(spark):
    rides = [(1, "10:00:00", "10:44:30", D(8)),    # 44.5 minutes at 5.00 an hour: 3.71
             (2, "09:00:00", "09:10:30", D(2)),    # 10.5 minutes: 0.875, so 0.88
             (3, "09:00:00", None, D(9)), (4, "09:00:00", "09:30:00", None), (5, "09:00:00", "08:30:00", D(9))]
    rentals = spark.createDataFrame([(i, 1, _at(s), _at(e), p) for i, s, e, p in rides], "rental_id long, "
                                    "bike_serial_number long, start_time timestamp_ntz, end_time timestamp_ntz, "
                                    "total_price decimal(10,2)")
    bikes = spark.createDataFrame([(1, "City"), (2, "Cargo")], "bike_serial_number long, bike_type string")
    types = spark.createDataFrame([("City", D(5)), ("Cargo", D(9))], "bike_type string, hourly_rate decimal(10,2)")
    (row,) = revenue.tariff_price_audit(rentals, bikes, types).collect()
    assert tuple(row)[:4] == ("City", 2, D("10.00"), D("4.59"))
    assert abs(row.mean_difference - 2.705) < 1e-9


def test_retention_counts_months_since_registration(spark):
    users = spark.createDataFrame([("A", dt.date(2024, 1, 15)), ("B", dt.date(2024, 1, 31)), ("C", dt.date(2024, 3, 1))],
                                  "user_phone string, registration_date date")
    rides = [("A", "2024-01-20"), ("A", "2024-01-25"), ("A", "2024-03-01"), ("B", "2024-03-31"),
             ("C", "2024-02-28"), ("C", "2025-03-02")]
    rentals = spark.createDataFrame([(u, _at("12:00", day)) for u, day in rides],
                                    "user_phone string, start_time timestamp_ntz")
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert sorted(tuple(r) for r in usage.user_cohort_retention(users, rentals).collect()) == [
        (january, 0, 1, 2), (january, 2, 2, 2), (march, 12, 1, 1)]


def test_a_bikes_next_start_is_where_its_ride_ended(spark):
    rides = [(1, 7, "N", "08:00"), (2, 7, "S", "09:00"), (3, 7, "N", "09:00"), (4, 7, "S", "10:00"), (5, 8, "N", "08:00")]
    rentals = spark.createDataFrame([(i, b, n, _at(t)) for i, b, n, t in rides],
                                    "rental_id long, bike_serial_number long, station_name string, start_time timestamp_ntz")
    for partitions in (1, 3):
        assert _rows(usage.station_flow_matrix(rentals, partitions)) == [("N", "S", 2, 1.0), ("S", "N", 1, 1.0)]


def test_a_riders_balance_is_carried_forward(spark):
    rides = [(1, "A", "2024-01-31", D(10)), (2, "A", "2024-03-01", D(0)), (3, "A", "2024-03-02", None), (4, "B", "2024-01-01", None)]
    rentals = spark.createDataFrame([(i, u, _at("12:00", day), p) for i, u, day, p in rides], "rental_id long, "
                                    "user_phone string, start_time timestamp_ntz, total_price decimal(10,2)")
    paid = [(1, 1, "2024-02-01", D(12)), (2, 1, "2024-03-05", D(-3)), (3, 3, "2023-12-31", D(4))]
    payments = spark.createDataFrame([(i, r, _at("12:00", day), a) for i, r, day, a in paid],
                                     "payment_id long, rental_id long, date timestamp_ntz, amount decimal(10,2)")
    month = lambda y, m: dt.date(y, m, 1)
    got = revenue.rider_monthly_statement(rentals, payments).orderBy("month").collect()
    assert [tuple(r) for r in got] == [  # opening balance, charged, paid, refunded, closing balance
        ("A", month(2023, 12), D(0), D(0), D(4), D(0), D(-4)), ("A", month(2024, 1), D(-4), D(10), D(0), D(0), D(6)),
        ("A", month(2024, 2), D(6), D(0), D(12), D(0), D(-6)), ("A", month(2024, 3), D(-6), D(0), D(0), D(3), D(-3))]


def test_bikes_are_ranked_by_margin_within_their_type(spark):
    bikes = spark.createDataFrame([(1, "City"), (2, "City"), (3, "City"), (4, "Cargo")],
                                  "bike_serial_number long, bike_type string")
    rentals = spark.createDataFrame([(1, 1), (2, 1), (3, 4)], "rental_id long, bike_serial_number long")
    payments = spark.createDataFrame([(1, D(9)), (1, D(-2)), (3, D(5))], "rental_id long, amount decimal(10,2)")
    jobs = spark.createDataFrame([(1, D(8)), (4, D(1)), (4, D(1))], "bike_serial_number long, cost decimal(10,2)")
    assert _rows(revenue.bike_lifetime_margin(bikes, rentals, payments, jobs)) == [
        (1, "City", 2, D("7.00"), 1, D("8.00"), D("-1.00"), 1), (2, "City", 0, D("0.00"), 0, D("0.00"), D("0.00"), 2),
        (3, "City", 0, D("0.00"), 0, D("0.00"), D("0.00"), 2), (4, "Cargo", 1, D("5.00"), 2, D("2.00"), D("3.00"), 1)]


def test_a_changed_bike_gets_a_new_version(spark):
    bikes = [(1, "City", "M1", "available"), (2, "City", "M2", "available"), (1, "City", "M1", "repair"),
             (1, "City", "M1", "broken"), (2, "City", "M2", "available"), (4, "Boat", "M4", "available")]
    raw = spark.createDataFrame([(*b, i) for i, b in enumerate(bikes)], "bike_serial_number long, bike_type string, "
                                f"model string, status string, {SRC_POS} long")
    types = spark.createDataFrame([("City", D(5), 0)], f"bike_type string, hourly_rate decimal(10,2), {SRC_POS} long")
    versions = history.dim_bikes_status_history(raw, types)
    start, change = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
    assert _rows(versions.select("bike_serial_number", "status", "is_current", "start_date", "end_date")) == [
        (1, "available", False, start, change), (1, "broken", True, change, None), (2, "available", True, start, None)]
    assert versions.select("bike_id").distinct().count() == 3


def test_quarantine_counts_rows_by_all_their_reasons(spark, tmp_dir):
    tables = dict(fx.TABLES)
    tables["bikes"] = [*fx.BIKES, (8, "Boat", "M8", "available"), (9, "Boat", "M9", "available")]
    tables["users"] = [*fx.USERS, ("70000000009", "Dee", "ann@example.com", "01/01/2023", "01/01/1990"),
                       ("7000000000999", "Eve", None, "soon", "01/01/1990")]
    for name, rows in tables.items():
        write_raw(tmp_dir, name, rows)
    assert _rows(quarantine_summary(spark, tmp_dir)) == [
        ("bikes", "unknown bike_type", 2), ("users", "duplicate email", 1),
        ("users", "too long user_phone; bad date registration_date", 1)]


def test_a_database_answers_the_bounds_of_a_parallel_read(spark):
    calls = []

    class Reader:
        def option(self, *_):
            return self

        def jdbc(self, url, table, **options):
            calls.append((table, options))
            return spark.createDataFrame([(3, 90)], "lo long, hi long") if "min(" in table else spark.range(1)

    read_jdbc(SimpleNamespace(read=Reader()), "jdbc:any", "rentals", partition_column="rental_id", num_partitions=4)
    (bounds, _), (table, ranges) = calls
    assert bounds == "(SELECT min(rental_id) AS lo, max(rental_id) AS hi FROM rentals) bounds"
    assert table == "rentals"
    assert ranges == {"column": "rental_id", "lowerBound": 3, "upperBound": 91, "numPartitions": 4, "properties": {}}


def test_refusals_in_a_row_make_a_stockout(spark):
    asked = [(1, "N", "08:00", True), (5, "N", "08:10", False), (3, "N", "08:20", False), (4, "N", "08:20", False),
             (4, "N", "08:20", False), (6, "N", "08:30", None), (7, "N", "08:40", True), (8, "N", "09:00", False),
             (9, "N", "09:10", False), (10, "N", "09:10", True), (11, "n", "09:20", False), (12, "S", None, False),
             (13, "S", "10:00", False), (14, "S", "10:01", False), (15, "S", "10:01", False)]
    requests = spark.createDataFrame([(i, n, _at(t), r) for i, n, t, r in asked],
                                     "request_id long, station_name string, requested_at timestamp_ntz, released boolean")
    stations = spark.createDataFrame([("N",), ("S",)], "station_name string")
    assert _rows(availability.station_stockouts(requests, stations)) == sorted([
        (5, "N", _at("08:10"), _at("08:20"), 3, _at("08:40")), (13, "S", _at("10:00"), _at("10:01"), 3, None)], key=repr)


def test_fleet_use_counts_overlapping_time_once(spark):
    night = _at("06:00", "2024-05-02")
    rides = [(1, 1, _at("12:00"), _at("18:00")), (2, 1, _at("13:00"), _at("14:00")), (3, 1, _at("17:00"), _at("20:00")),
             (4, 2, _at("22:00"), night), (5, 3, _at("08:00"), None), (6, 3, _at("08:00"), _at("08:00"))]
    rentals = spark.createDataFrame(rides, "rental_id long, bike_serial_number long, start_time timestamp_ntz, "
                                           "end_time timestamp_ntz")
    bikes = spark.createDataFrame([(n, "City") for n in (1, 2, 3, 4)], "bike_serial_number long, bike_type string")
    jobs = spark.createDataFrame([(2, dt.date(2024, 5, 1), dt.date(2024, 5, 1)), (3, dt.date(2024, 5, 2), None),
                                  (4, dt.date(2024, 5, 2), dt.date(2024, 5, 1))],
                                 "bike_serial_number long, date_start date, date_end date")
    days = {r.date: tuple(r)[2:] for r in availability.fleet_utilisation_daily(bikes, rentals, jobs).collect()}
    assert len(days) == 366
    assert days[dt.date(2024, 4, 30)] == (4, 0, 0, 4, 0.0)
    assert days[dt.date(2024, 5, 1)] == (4, 2, 1, 2, 10 / 96)
    assert days[dt.date(2024, 5, 2)] == (4, 1, 1, 2, 6 / 96)
    assert days[dt.date(2024, 12, 31)] == (4, 0, 1, 3, 0.0)
