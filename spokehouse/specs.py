"""Declared schemas of the operational and warehouse tables.

A ``TableSpec`` carries what a relational database would enforce on its own:
column types, text length limits, required columns, the primary key, secondary
unique keys, foreign keys and row checks.  Parquet enforces none of these, so
the load and validation jobs read them from here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = True
    max_len: int | None = None  # characters, trailing blanks not counted
    text_date: bool = False  # stored as text in the raw export, parsed on load


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: str
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    rate_range: tuple[str, int, int] | None = None  # column, low, high (NULL passes)
    id_column: str | None = None  # surrogate key of a warehouse table

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def parents(self) -> list[str]:
        return sorted({fk.parent for fk in self.foreign_keys})


def _c(name, dtype, nullable=True, max_len=None, text_date=False):
    return Column(name, dtype, nullable, max_len, text_date)


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()

# ---------------------------------------------------------------- operational

BIKE_TYPES = TableSpec(
    "bike_types",
    (_c("bike_type", S, False, 50), _c("hourly_rate", MONEY, False)),
    key="bike_type",
)

STATIONS = TableSpec(
    "stations",
    (_c("station_name", S, False, 255), _c("location", S, False, 255), _c("capacity", I, False)),
    key="station_name",
    unique=("location",),
)

USERS = TableSpec(
    "users",
    (
        _c("user_phone", S, False, 12),
        _c("name", S, False, 40),
        _c("email", S, True, 100),
        _c("registration_date", D, False, text_date=True),
        _c("birth_date", D, False, text_date=True),
    ),
    key="user_phone",
    unique=("email",),
)

BIKES = TableSpec(
    "bikes",
    (
        _c("bike_serial_number", L, False),
        _c("bike_type", S, False, 50),
        _c("model", S, False, 50),
        _c("status", S, False, 11),
    ),
    key="bike_serial_number",
    foreign_keys=(ForeignKey("bike_type", "bike_types", "bike_type"),),
)

RENTALS = TableSpec(
    "rentals",
    (
        _c("rental_id", L, False),
        _c("user_phone", S, False, 12),
        _c("bike_serial_number", L, False),
        _c("station_name", S, False, 255),
        _c("start_time", TS, False),
        _c("end_time", TS),
        _c("total_price", MONEY),
    ),
    key="rental_id",
    foreign_keys=(
        ForeignKey("user_phone", "users", "user_phone"),
        ForeignKey("bike_serial_number", "bikes", "bike_serial_number"),
        ForeignKey("station_name", "stations", "station_name"),
    ),
)

MAINTENANCE = TableSpec(
    "maintenance",
    (
        _c("maintenance_id", L, False),
        _c("bike_serial_number", L, False),
        _c("station_name", S, False, 255),
        _c("description", S, False),
        _c("date_start", D, False),
        _c("date_end", D),
        _c("cost", MONEY, False),
    ),
    key="maintenance_id",
    foreign_keys=(
        ForeignKey("bike_serial_number", "bikes", "bike_serial_number"),
        ForeignKey("station_name", "stations", "station_name"),
    ),
)

PAYMENTS = TableSpec(
    "payments",
    (
        _c("payment_id", L, False),
        _c("rental_id", L, False),
        _c("amount", MONEY, False),
        _c("date", TS, False),
        _c("method", S, False, 50),
    ),
    key="payment_id",
    foreign_keys=(ForeignKey("rental_id", "rentals", "rental_id"),),
)

FEEDBACKS = TableSpec(
    "feedbacks",
    (
        _c("feedback_id", L, False),
        _c("rental_id", L, False),
        _c("user_phone", S, False, 12),
        _c("rate", I),
        _c("comment", S),
    ),
    key="feedback_id",
    foreign_keys=(
        ForeignKey("rental_id", "rentals", "rental_id"),
        ForeignKey("user_phone", "users", "user_phone"),
    ),
    rate_range=("rate", 1, 5),
)

# Parents before children: every table's parents appear earlier in this list.
OPERATIONAL = (BIKE_TYPES, STATIONS, USERS, BIKES, RENTALS, MAINTENANCE, PAYMENTS, FEEDBACKS)
OPERATIONAL_BY_NAME = {s.name: s for s in OPERATIONAL}

# ------------------------------------------------------------------ warehouse

DIM_USERS = TableSpec(
    "dim_users",
    (
        _c("user_id", L, False),
        _c("user_phone", S, False, 12),
        _c("name", S, False, 40),
        _c("email", S, True, 100),
        _c("registration_date", D, False),
        _c("birth_date", D, False),
        _c("is_current", T.BooleanType()),
        _c("start_date", D),
        _c("end_date", D),
    ),
    key="user_phone",
    id_column="user_id",
)

DIM_BIKE_TYPES = TableSpec(
    "dim_bike_types",
    (_c("bike_type_id", L, False), _c("bike_type", S, False, 50), _c("hourly_rate", MONEY, False)),
    key="bike_type",
    id_column="bike_type_id",
)

DIM_BIKES = TableSpec(
    "dim_bikes",
    (
        _c("bike_id", L, False),
        _c("bike_serial_number", L),
        _c("bike_type_id", L, False),
        _c("model", S, True, 50),
        _c("status", S, True, 11),
        _c("is_current", T.BooleanType()),
        _c("start_date", D),
        _c("end_date", D),
    ),
    key="bike_serial_number",
    foreign_keys=(ForeignKey("bike_type_id", "dim_bike_types", "bike_type_id"),),
    id_column="bike_id",
)

DIM_STATIONS = TableSpec(
    "dim_stations",
    (
        _c("station_id", L, False),
        _c("station_name", S, False, 255),
        _c("location", S, True, 255),
        _c("capacity", I),
    ),
    key="station_name",
    id_column="station_id",
)

DIM_TIME = TableSpec(
    "dim_time",
    (
        _c("time_id", L, False),
        _c("date", D),
        _c("day", I),
        _c("month", I),
        _c("year", I),
        _c("quarter", I),
        _c("day_of_week", S),
        _c("is_weekend", T.BooleanType()),
    ),
    key="date",
    id_column="time_id",
)

FACT_RENTALS = TableSpec(
    "fact_rentals",
    (
        _c("rental_id", L, False),
        _c("user_id", L),
        _c("bike_id", L),
        _c("station_id", L),
        _c("time_id", L),
        _c("duration_minutes", I),
        _c("total_rentals_count", I),
        _c("total_rentals_duration", I),
        _c("total_rentals_price", MONEY),
        _c("source_rental_id", L),  # the operational rental, so that a later correction finds its fact
    ),
    key="rental_id",
    foreign_keys=(
        ForeignKey("user_id", "dim_users", "user_id"),
        ForeignKey("bike_id", "dim_bikes", "bike_id"),
        ForeignKey("station_id", "dim_stations", "station_id"),
        ForeignKey("time_id", "dim_time", "time_id"),
    ),
    id_column="rental_id",
)

FACT_MAINTENANCE = TableSpec(
    "fact_maintenance",
    (
        _c("maintenance_id", L, False),
        _c("bike_id", L),
        _c("station_id", L),
        _c("time_id", L, False),
        _c("duration_days", I),
        _c("total_bikes_in_maintenance", I),
        _c("total_maintenance_cost", MONEY),
        _c("total_maintenance_duration", I),
    ),
    key="maintenance_id",
    foreign_keys=(
        ForeignKey("bike_id", "dim_bikes", "bike_id"),
        ForeignKey("station_id", "dim_stations", "station_id"),
        ForeignKey("time_id", "dim_time", "time_id"),
    ),
    id_column="maintenance_id",
)

DIMENSIONS = (DIM_USERS, DIM_BIKE_TYPES, DIM_BIKES, DIM_STATIONS, DIM_TIME)
FACTS = (FACT_RENTALS, FACT_MAINTENANCE)
WAREHOUSE = DIMENSIONS + FACTS
WAREHOUSE_BY_NAME = {s.name: s for s in WAREHOUSE}
