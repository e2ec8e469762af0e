import datetime as dt
import decimal

from pyspark.sql import functions as F

from spokehouse.functions import (
    age_in_years,
    elapsed_minutes,
    is_weekend,
    parse_user_date,
    weekday_name,
    whole_minutes,
)


def test_parse_user_date_forms(spark):
    rows = [("03/04/2024",), ("2024-02-29",), (" 12/31/2023\t",), ("02/30/2024",), ("13/01/2024",),
            ("3/4/2024",), ("31.12.2023",), ("",), (None,), ("2023-02-29",)]
    got = dict((r[0], r[1]) for r in spark.createDataFrame(rows, "t string")
               .select("t", parse_user_date(F.col("t")).alias("d")).collect())
    assert got["03/04/2024"] == dt.date(2024, 3, 4)  # month first, never 3 April
    assert got["2024-02-29"] == dt.date(2024, 2, 29)
    assert got[" 12/31/2023\t"] == dt.date(2023, 12, 31)
    for bad in ("02/30/2024", "13/01/2024", "3/4/2024", "31.12.2023", "", None, "2023-02-29"):
        assert got[bad] is None, bad


def test_weekday_names_are_padded_and_weekend_is_friday_saturday(spark):
    days = [dt.date(2024, 3, 4) + dt.timedelta(days=i) for i in range(7)]  # Monday .. Sunday
    rows = spark.createDataFrame([(d,) for d in days], "d date").select(
        "d", weekday_name(F.col("d")).alias("n"), is_weekend(F.col("d")).alias("w")).collect()
    names = {r.d: r.n for r in rows}
    assert names[dt.date(2024, 3, 8)] == "Friday   "
    assert names[dt.date(2024, 3, 6)] == "Wednesday"
    assert all(len(r.n) == 9 for r in rows)
    assert sorted(r.d.weekday() for r in rows if r.w) == [4, 5]


def test_minutes_round_half_away_from_zero(spark):
    rows = [("2024-03-08 10:00:00", "2024-03-08 10:44:30"), ("2024-03-08 10:02:30", "2024-03-08 10:00:00"),
            ("2024-03-10 09:00:00", "2024-03-10 09:10:30"), ("2024-03-10 09:00:00", None)]
    df = spark.createDataFrame(rows, "s string, e string").select(
        F.col("s").cast("timestamp_ntz").alias("s"), F.col("e").cast("timestamp_ntz").alias("e"))
    got = df.select(elapsed_minutes("s", "e").alias("x"), whole_minutes("s", "e").alias("m")).collect()
    assert got[0].x == decimal.Decimal("44.5") and got[0].m == 45
    assert got[1].m == -3
    assert got[2].m == 11
    assert got[3].m is None


def test_minutes_ignore_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00", "2024-03-10 04:00:00")], "s string, e string").select(
            F.col("s").cast("timestamp_ntz").alias("s"), F.col("e").cast("timestamp_ntz").alias("e"))
        assert df.select(whole_minutes("s", "e")).first()[0] == 90
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_age_with_leap_day_birthday(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2023, 2, 28)), (dt.date(2000, 2, 29), dt.date(2023, 3, 1)),
            (dt.date(2000, 2, 29), dt.date(2024, 2, 29)), (dt.date(1990, 6, 15), dt.date(2024, 6, 14))]
    got = [r[0] for r in spark.createDataFrame(rows, "b date, d date").select(age_in_years("b", "d")).collect()]
    assert got == [22, 23, 24, 33]


def test_open_rentals_moment_is_wall_clock(spark):
    from spokehouse.plans.usage import open_rentals_as_of

    rows = [(1, "7", 1, "N", dt.datetime(2024, 7, 1, 7, 0), None),
            (2, "7", 1, "N", dt.datetime(2024, 7, 1, 7, 0), dt.datetime(2024, 7, 1, 8, 0)),
            (3, "7", 1, "N", dt.datetime(2024, 7, 1, 8, 0), dt.datetime(2024, 7, 1, 8, 1))]
    df = spark.createDataFrame(rows, "rental_id long, user_phone string, bike_serial_number long, "
                                     "station_name string, start_time timestamp_ntz, end_time timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(r.rental_id for r in open_rentals_as_of(df, dt.datetime(2024, 7, 1, 8, 0)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1, 3]
