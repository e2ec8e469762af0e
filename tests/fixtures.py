"""A small hand-traced bike-hire data set (made up for the tests) with its expected warehouse.

Users U1-U3, stations N and S.  Bike 1 is 'available', bike 2 'repair' and
bike 3 'Available' (status is case-sensitive).  Target year 2024.
"""

import datetime as dt
from decimal import Decimal as D

U1, U2, U3 = "70000000001", "70000000002", "70000000003"


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def day(s):
    return dt.date.fromisoformat(s) if s else None


USERS = [
    (U1, "Ann", "ann@example.com", "01/15/2020", "05/05/1990"),
    (U2, "Bob", "bob@example.com", "2021-06-01", "07/04/1985"),
    (U3, "Cy", None, "03/01/2022", "12/31/2001"),
]
BIKE_TYPES = [("City", D("5.00"))]
BIKES = [(1, "City", "M1", "available"), (2, "City", "M2", "repair"), (3, "City", "M3", "Available")]
STATIONS = [("N", "1 North Road, Town", 10), ("S", "2 South Road, Town", 5)]
RENTALS = [
    (1, U1, 1, "N", ts("2023-12-31 23:30:00"), ts("2024-01-01 00:30:00"), D("10.00")),
    (2, U1, 1, "N", ts("2024-03-08 10:00:00"), ts("2024-03-08 10:44:30"), D("8.00")),
    (3, U1, 2, "S", ts("2024-03-09 10:00:00"), ts("2024-03-09 11:00:00"), D("20.00")),
    (4, U1, 1, "S", ts("2024-03-10 09:00:00"), ts("2024-03-10 09:10:30"), D("2.00")),
    (5, U2, 1, "N", ts("2024-04-01 08:00:00"), ts("2024-04-01 08:30:00"), D("5.00")),
    (6, U2, 1, "N", ts("2024-04-01 18:00:00"), ts("2024-04-01 18:30:00"), D("6.00")),
    (7, U3, 1, "S", ts("2024-07-01 12:00:00"), None, None),
    (8, U2, 3, "N", ts("2024-10-01 12:00:00"), ts("2024-10-01 12:15:00"), D("3.00")),
]
MAINTENANCE = [
    (1, 2, "S", "brakes", day("2023-12-30"), day("2024-01-02"), D("30.00")),
    (2, 2, "S", "chain", day("2024-03-09"), day("2024-03-09"), D("10.00")),
    (3, 2, "N", "tyre", day("2024-02-28"), day("2024-03-01"), D("5.50")),
    (4, 1, "N", "light", day("2024-07-02"), None, D("7.00")),
]
PAYMENTS = [(10 + r[0], r[0], r[6], r[5], "Cash") for r in RENTALS if r[5] is not None]
FEEDBACKS = [(100 + r[0], r[0], r[1], 4, None) for r in RENTALS]

TABLES = {
    "bike_types": BIKE_TYPES, "stations": STATIONS, "users": USERS, "bikes": BIKES, "rentals": RENTALS,
    "maintenance": MAINTENANCE, "payments": PAYMENTS, "feedbacks": FEEDBACKS,
}

# (user, duration_minutes, total_rentals_count, total_rentals_duration, total_rentals_price) per kept rental
EXPECTED_RENTAL_FACTS = sorted([
    (U1, 45, 4, 175, D("40.00")),
    (U1, 11, 4, 175, D("40.00")),
    (U2, 30, 3, 75, D("14.00")),
    (U2, 30, 3, 75, D("14.00")),
    (U3, None, 1, None, None),
], key=repr)

# (duration_days, total_bikes_in_maintenance, total_maintenance_cost, total_maintenance_duration) per kept job
EXPECTED_JOB_FACTS = sorted([
    (0, 3, D("45.50"), 5),
    (2, 3, D("45.50"), 5),
    (None, 1, D("7.00"), None),
], key=repr)

WEEKEND_DATES = {day("2023-12-30"), day("2024-03-08"), day("2024-03-09")}
