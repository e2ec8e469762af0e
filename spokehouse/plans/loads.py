"""Loading raw exports into the operational tables.

A load classifies every raw row as accepted, ignored or rejected:

1. Row rules on the whole batch: required columns, text lengths (trailing
   blanks not counted), readable dates, the rating range.  A failing row is
   rejected with a reason.
2. Of the remaining rows, the first per primary key in file order is kept;
   later rows with that key, and rows whose key is already in the target,
   are ignored (the existing row wins, nothing is updated).
3. Secondary unique keys (email, location): a kept row whose value equals
   that of an earlier kept row or of an existing row is rejected.
4. Foreign keys: a kept row whose reference matches no parent row exactly is
   rejected.

The kept rows are appended; rejected rows go to a quarantine table with
their reasons.  In strict mode any rejection fails the load before anything
is written.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokehouse.functions import parse_user_date
from spokehouse.operators.constraints import failure_reasons
from spokehouse.operators.ranges import is_ranged, value_ranges, within
from spokehouse.session import run_together
from spokehouse.sources.raw import SRC_POS
from spokehouse.sources.store import SHORT_LIST, TableStore, stage, stage_list
from spokehouse.specs import OPERATIONAL, OPERATIONAL_BY_NAME, TableSpec

STATUS, REASON = "_status", "_reason"
ACCEPTED, IGNORED, REJECTED = "accepted", "ignored", "rejected"


class LoadRejected(Exception):
    """A strict load found rows that break a rule; nothing was written."""


def typed(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """The spec's columns in declared types; text dates parsed."""
    cols = []
    for c in spec.columns:
        v = parse_user_date(F.col(c.name)) if c.text_date else F.col(c.name).cast(c.dtype)
        cols.append(v.alias(c.name))
    return raw.select(*cols)


def _add_reason(current: F.Column, cond: F.Column, reason: str) -> F.Column:
    """Append ``reason`` to a '; '-separated reason list where ``cond`` holds."""
    msg = F.lit(reason)
    return F.when(cond, F.when(current.isNull(), msg).otherwise(F.concat_ws("; ", current, msg))).otherwise(current)


def classify(raw: DataFrame, spec: TableSpec, parents: dict[str, DataFrame] | None = None,
             existing: DataFrame | None = None) -> DataFrame:
    """Every raw row with ``_status`` (accepted/ignored/rejected) and ``_reason``.

    ``raw`` carries the file-order column; ``parents`` maps a parent table
    name to its accepted rows; ``existing`` is the target's current content.
    Both hold unique keys, as every load leaves them.

    One pipeline of left joins flags every row, so the export is scanned once
    in full width (plus a narrow scan of key and position for the
    first-per-key aggregate); every join is on a unique right side.
    """
    parents = parents or {}
    key = spec.key
    rows = raw.withColumn(REASON, failure_reasons(spec))
    passes = F.col(REASON).isNull()

    # Keys already in the target: those rows are ignored, the existing row wins.
    if existing is not None:
        known = existing.select(F.col(key).alias("_known"), F.lit(True).alias("_in_target"))
        rows = rows.join(known, rows[key] == known["_known"], "left").drop("_known")
    else:
        rows = rows.withColumn("_in_target", F.lit(None).cast("boolean"))
    candidate = passes & F.col("_in_target").isNull()

    # The first candidate per key in file order is kept; later ones are ignored.
    firsts = (rows.filter(candidate).groupBy(key).agg(F.min(SRC_POS).alias("_fp"))
              .select("_fp", F.lit(True).alias("_is_first")))
    rows = rows.join(firsts, rows[SRC_POS] == firsts["_fp"], "left").drop("_fp")
    kept = candidate & F.col("_is_first").isNotNull()

    extra = F.lit(None).cast("string")
    # Secondary unique keys: the first kept holder in file order keeps the value;
    # a value already in the target is taken.
    for ucol in spec.unique:
        holders = (rows.filter(kept & F.col(ucol).isNotNull()).groupBy(ucol).agg(F.min(SRC_POS).alias("_up"))
                   .select("_up", F.lit(True).alias(f"_holds_{ucol}")))
        rows = rows.join(holders, rows[SRC_POS] == holders["_up"], "left").drop("_up")
        dup = kept & F.col(ucol).isNotNull() & F.col(f"_holds_{ucol}").isNull()
        if existing is not None:
            taken = existing.filter(F.col(ucol).isNotNull()).select(
                F.col(ucol).alias(f"_taken_{ucol}"), F.lit(True).alias(f"_in_use_{ucol}"))
            rows = rows.join(taken, rows[ucol] == taken[f"_taken_{ucol}"], "left").drop(f"_taken_{ucol}")
            dup = dup | (kept & F.col(f"_in_use_{ucol}").isNotNull())
        extra = _add_reason(extra, dup, f"duplicate {ucol}")

    # Foreign keys: every non-NULL reference of a kept row must match an accepted parent exactly.
    for i, fk in enumerate(spec.foreign_keys):
        parent = parents.get(fk.parent)
        if parent is None:
            continue
        pk = parent.select(F.col(fk.parent_column).alias(f"_pk{i}"), F.lit(True).alias(f"_found{i}"))
        rows = rows.join(pk, rows[fk.column] == pk[f"_pk{i}"], "left").drop(f"_pk{i}")
        extra = _add_reason(extra, kept & F.col(fk.column).isNotNull() & F.col(f"_found{i}").isNull(),
                            f"unknown {fk.column}")

    status = (F.when(~passes, F.lit(REJECTED))
              .when(~kept, F.lit(IGNORED))
              .when(extra.isNotNull(), F.lit(REJECTED))
              .otherwise(F.lit(ACCEPTED)))
    reason = F.when(~passes, F.col(REASON)).when(kept, extra)
    return rows.select(*raw.columns, reason.alias(REASON), status.alias(STATUS))


def first_accepted(raw: DataFrame, spec: TableSpec, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """The rows that ``classify`` accepts into an empty target, in the table's declared types.

    Without a status for every other row, whole rows are shuffled once by key,
    repeated ones merged before that, and only the first of each key meets
    the parents.
    """
    def first(rows: DataFrame, column: str) -> DataFrame:
        # One aggregate for each column, so that Spark reads and shuffles only those that are used later.
        others = [c for c in rows.columns if c != column]
        return rows.groupBy(column).agg(*(F.min_by(c, SRC_POS).alias(c) for c in others))

    rows = first(raw.filter(failure_reasons(spec).isNull()), spec.key)
    for column in spec.unique:
        rows = first(rows.filter(F.col(column).isNotNull()), column).unionByName(rows.filter(F.col(column).isNull()))
    for i, fk in enumerate(spec.foreign_keys):
        if fk.parent in (parents or {}):
            known = parents[fk.parent].select(F.col(fk.parent_column).alias(f"_pk{i}"))
            rows = rows.join(known, rows[fk.column] == known[f"_pk{i}"], "left").filter(
                F.col(fk.column).isNull() | F.col(f"_pk{i}").isNotNull()).drop(f"_pk{i}")
    return typed(rows, spec)


def accepted_rows(classified: DataFrame, spec: TableSpec) -> DataFrame:
    """The accepted rows of a classified export, in the table's declared types."""
    return typed(classified.filter(F.col(STATUS) == ACCEPTED), spec)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """The rejected rows of a classified export, with their reasons."""
    return classified.filter(F.col(STATUS) == REJECTED)


@dataclass
class LoadCounts:
    table_name: str
    accepted: int
    ignored: int
    rejected: int


def accept_all(raw: dict[str, DataFrame], specs=OPERATIONAL, materialise: bool = False) -> dict[str, DataFrame]:
    """Accepted rows of every raw export against an empty store.

    Each table's foreign keys are checked against its parents' accepted rows.
    By default the result is lazy and Spark plans each consumer's query as a
    whole; with ``materialise`` each table is written once to the shared
    checkpoint folder (parents first), for jobs that read them many times.
    """
    accepted: dict[str, DataFrame] = {}
    for spec in specs:
        if spec.name not in raw:
            continue
        parents = {p: accepted[p] for p in spec.parents if p in accepted}
        rows = first_accepted(raw[spec.name], spec, parents)
        accepted[spec.name] = stage(rows, f"accepted-{spec.name}") if materialise else rows
    return accepted


def within_reach(raw: DataFrame, spec: TableSpec, existing: DataFrame, parents: dict[str, DataFrame]
                 ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The stored rows and parents that a batch can meet by its numeric keys, so that their scans skip most others."""
    # A row may meet any stored one by its other unique columns.
    own = [spec.key] if not spec.unique and is_ranged(raw, spec.key) else []
    references = {fk.parent: fk for fk in spec.foreign_keys if is_ranged(raw, fk.column)}
    columns = sorted({*own, *(fk.column for fk in references.values())})
    if columns:
        ranges = value_ranges(raw, columns)
        if own:
            existing = existing.filter(within(F.col(spec.key), ranges[spec.key]))
        parents = parents | {name: parents[name].filter(within(F.col(fk.parent_column), ranges[fk.column]))
                             for name, fk in references.items() if name in parents}
    return existing, parents


def not_in(raw: DataFrame, spec: TableSpec, existing: DataFrame) -> DataFrame:
    """The rows of an export that break a rule or whose key isn't stored yet; a load ignores all others.

    They are written once, since a load reads them several times.
    """
    known = existing.select(F.col(spec.key).alias("_known"))
    rows = raw.select(SRC_POS, F.col(spec.key).alias("_key"), failure_reasons(spec).isNull().alias("_passes"))
    fresh = stage_list(rows.join(known, F.col("_passes") & (F.col("_key") == F.col("_known")), "left_anti").select(SRC_POS),
                  f"fresh-{spec.name}")
    return stage(raw.join(fresh, SRC_POS, "left_semi"), f"unstored-{spec.name}")


def exceptions(raw: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """What ``classify`` returns for rows with keys that aren't stored yet, for tables without other unique columns.

    Repeated keys and unknown references are mostly few.  They are written
    down first, so that rows are compared with them where they are read,
    and not shuffled to meet every key and parent.
    """
    rows = raw.withColumn(REASON, failure_reasons(spec))
    passes = F.col(REASON).isNull()
    valid = rows.filter(passes)
    repeated = stage_list(valid.groupBy(F.col(spec.key).alias("_repeated")).agg(
        F.min(SRC_POS).alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"), f"repeated-{spec.name}")
    missing = [(fk.column, stage_list(valid.select(F.col(fk.column).alias("_value")).filter("_value IS NOT NULL").distinct().join(
        parents[fk.parent].select(F.col(fk.parent_column).alias("_parent")), F.col("_value") == F.col("_parent"), "left_anti"),
        f"unknown-{fk.column}")) for fk in spec.foreign_keys if fk.parent in parents]

    rows = rows.join(repeated, passes & (F.col(spec.key) == F.col("_repeated")), "left")
    kept = passes & (F.col("_first").isNull() | (F.col("_first") == F.col(SRC_POS)))
    extra = F.lit(None).cast("string")
    for i, (column, values) in enumerate(missing):
        rows = rows.join(values.select(F.col("_value").alias(f"_unknown{i}")), F.col(column) == F.col(f"_unknown{i}"), "left")
        extra = _add_reason(extra, F.col(f"_unknown{i}").isNotNull(), f"unknown {column}")
    status = (F.when(~passes, F.lit(REJECTED)).when(~kept, F.lit(IGNORED)).when(extra.isNotNull(), F.lit(REJECTED))
              .otherwise(F.lit(ACCEPTED)))
    return rows.select(*raw.columns, F.when(~passes, F.col(REASON)).when(kept, extra).alias(REASON), status.alias(STATUS))


def load_table(raw: DataFrame, spec: TableSpec, store: TableStore, batch_id: str,
               strict: bool = False) -> LoadCounts:
    """Load one raw export into ``store``: append accepted rows, quarantine rejected ones.

    Rows whose keys are stored are left out first, so that sending an export
    again costs little.  The others are classified by their position, keys and
    reasons alone.  What is
    written down first is the list of rows that don't load, mostly few, while
    all are counted by status.  Whole rows are then read once and written
    where they belong, without being shuffled.  If that list is long, they
    are compared with repeated keys and unknown references again instead,
    which are fewer: a missing bike keeps out all its rentals.
    ``batch_id`` must be new to the table: a batch is written once.
    """
    if store.has_batch(spec.name, batch_id):
        raise ValueError(f"{spec.name} already has a batch {batch_id}")
    parents = {p: store.read(OPERATIONAL_BY_NAME[p]) for p in spec.parents}
    existing = store.read(spec) if store.exists(spec.name) else None
    if existing is not None:
        existing, parents = within_reach(raw, spec, existing, parents)
    known = 0
    if existing is not None and not existing.isEmpty():
        known, raw = raw.count(), not_in(raw, spec, existing)
    classified = classify(raw, spec, parents, existing) if spec.unique else exceptions(raw, spec, parents)
    seen = Observation()
    observed = classified.select(SRC_POS, STATUS, REASON).observe(
        seen, *(F.count_if(F.col(STATUS) == status).alias(status) for status in (ACCEPTED, IGNORED, REJECTED)))
    others = stage_list(observed.filter(F.col(STATUS) != ACCEPTED), f"not-loaded-{spec.name}")
    counts = LoadCounts(spec.name, *(seen.get[status] for status in (ACCEPTED, IGNORED, REJECTED)))
    by_position = bool(spec.unique) or counts.ignored + counts.rejected <= SHORT_LIST
    if known:
        counts.ignored = known - counts.accepted - counts.rejected
    if strict and counts.rejected:
        raise LoadRejected(f"{spec.name}: {counts.rejected} rejected rows")
    if counts.rejected:
        rejected = raw.join(rejected_rows(others), SRC_POS) if by_position else rejected_rows(classified)
        store.append(rejected.select(*raw.columns, F.col(REASON).alias("reason")), None, batch_id, name=f"{spec.name}_rejected")
    if not counts.accepted:
        accepted = raw.limit(0)
    elif by_position:
        accepted = raw.join(others.select(SRC_POS), SRC_POS, "left_anti")
    else:
        accepted = classified.filter(F.col(STATUS) == ACCEPTED)
    store.append(typed(accepted, spec), spec, batch_id)
    return counts


def load_sources(raw: dict[str, DataFrame], store: TableStore, batch_id: str, strict: bool = False,
                 specs=OPERATIONAL) -> list[LoadCounts]:
    """Load every raw export found in ``raw``, parents before children and others side by side.

    Creates missing operational tables.  Each attempt writes batches of its
    own, named after ``batch_id``, so a stopped load can be rerun and a later
    load may use the same name: rows already in the target are ignored.  In
    strict mode tables are loaded one by one, and the first with a rejection
    stops the load; later tables stay unloaded.
    """
    batch_id = f"{batch_id}.{uuid.uuid4().hex[:12]}"
    tasks = {spec.name: (spec.parents, partial(load_table, raw[spec.name], spec, store, batch_id, strict)
                         if spec.name in raw else partial(store.ensure, spec)) for spec in specs}
    done = run_together(store.spark, tasks, at_once=1 if strict else 4)
    return [done[spec.name] for spec in specs if spec.name in raw]


# Equivalent DuckDB SQL for the accepted rows of every export, as CTEs named
# acc_<table>.  The raw exports are views named after their tables; file order
# is the scan order, numbered with row_number() OVER ().  Queries append their
# own SELECT (or further CTEs) to this WITH list.
_USER_DATE = """CASE
      WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
        THEN try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%m/%d/%Y')::DATE
      WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d')::DATE
    END"""

ACCEPTED_TABLES_SQL = f"""
WITH
raw_bike_types AS (SELECT *, row_number() OVER () AS _pos FROM bike_types),
acc_bike_types AS (
  SELECT bike_type, hourly_rate FROM raw_bike_types
  WHERE bike_type IS NOT NULL AND hourly_rate IS NOT NULL AND length(rtrim(bike_type)) <= 50
  QUALIFY row_number() OVER (PARTITION BY bike_type ORDER BY _pos) = 1),
raw_stations AS (SELECT *, row_number() OVER () AS _pos FROM stations),
first_stations AS (
  SELECT * FROM raw_stations
  WHERE station_name IS NOT NULL AND location IS NOT NULL AND capacity IS NOT NULL
    AND length(rtrim(station_name)) <= 255 AND length(rtrim(location)) <= 255
  QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY _pos) = 1),
acc_stations AS (
  SELECT station_name, location, capacity FROM first_stations
  QUALIFY row_number() OVER (PARTITION BY location ORDER BY _pos) = 1),
raw_users AS (
  SELECT *, row_number() OVER () AS _pos,
    {_USER_DATE.format(c="registration_date")} AS _reg,
    {_USER_DATE.format(c="birth_date")} AS _birth
  FROM users),
first_users AS (
  SELECT * FROM raw_users
  WHERE user_phone IS NOT NULL AND name IS NOT NULL AND _reg IS NOT NULL AND _birth IS NOT NULL
    AND length(rtrim(user_phone)) <= 12 AND length(rtrim(name)) <= 40
    AND (email IS NULL OR length(rtrim(email)) <= 100)
  QUALIFY row_number() OVER (PARTITION BY user_phone ORDER BY _pos) = 1),
acc_users AS (
  SELECT user_phone, name, email, _reg AS registration_date, _birth AS birth_date FROM first_users
  QUALIFY email IS NULL OR row_number() OVER (PARTITION BY email ORDER BY _pos) = 1),
raw_bikes AS (SELECT *, row_number() OVER () AS _pos FROM bikes),
first_bikes AS (
  SELECT * FROM raw_bikes
  WHERE bike_serial_number IS NOT NULL AND bike_type IS NOT NULL AND model IS NOT NULL AND status IS NOT NULL
    AND length(rtrim(bike_type)) <= 50 AND length(rtrim(model)) <= 50 AND length(rtrim(status)) <= 11
  QUALIFY row_number() OVER (PARTITION BY bike_serial_number ORDER BY _pos) = 1),
acc_bikes AS (
  SELECT bike_serial_number, bike_type, model, status FROM first_bikes
  WHERE bike_type IN (SELECT bike_type FROM acc_bike_types)),
raw_rentals AS (SELECT *, row_number() OVER () AS _pos FROM rentals),
first_rentals AS (
  SELECT * FROM raw_rentals
  WHERE rental_id IS NOT NULL AND user_phone IS NOT NULL AND bike_serial_number IS NOT NULL
    AND station_name IS NOT NULL AND start_time IS NOT NULL
    AND length(rtrim(user_phone)) <= 12 AND length(rtrim(station_name)) <= 255
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY _pos) = 1),
acc_rentals AS (
  SELECT rental_id, user_phone, bike_serial_number, station_name, start_time, end_time, total_price
  FROM first_rentals
  WHERE user_phone IN (SELECT user_phone FROM acc_users)
    AND bike_serial_number IN (SELECT bike_serial_number FROM acc_bikes)
    AND station_name IN (SELECT station_name FROM acc_stations)),
raw_maintenance AS (SELECT *, row_number() OVER () AS _pos FROM maintenance),
first_maintenance AS (
  SELECT * FROM raw_maintenance
  WHERE maintenance_id IS NOT NULL AND bike_serial_number IS NOT NULL AND station_name IS NOT NULL
    AND description IS NOT NULL AND date_start IS NOT NULL AND cost IS NOT NULL
    AND length(rtrim(station_name)) <= 255
  QUALIFY row_number() OVER (PARTITION BY maintenance_id ORDER BY _pos) = 1),
acc_maintenance AS (
  SELECT maintenance_id, bike_serial_number, station_name, description, date_start, date_end, cost
  FROM first_maintenance
  WHERE bike_serial_number IN (SELECT bike_serial_number FROM acc_bikes)
    AND station_name IN (SELECT station_name FROM acc_stations)),
raw_payments AS (SELECT *, row_number() OVER () AS _pos FROM payments),
first_payments AS (
  SELECT * FROM raw_payments
  WHERE payment_id IS NOT NULL AND rental_id IS NOT NULL AND amount IS NOT NULL AND date IS NOT NULL
    AND method IS NOT NULL AND length(rtrim(method)) <= 50
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _pos) = 1),
acc_payments AS (
  SELECT payment_id, rental_id, amount, date, method FROM first_payments
  WHERE rental_id IN (SELECT rental_id FROM acc_rentals)),
raw_feedbacks AS (SELECT *, row_number() OVER () AS _pos FROM feedbacks),
first_feedbacks AS (
  SELECT * FROM raw_feedbacks
  WHERE feedback_id IS NOT NULL AND rental_id IS NOT NULL AND user_phone IS NOT NULL
    AND length(rtrim(user_phone)) <= 12 AND (rate IS NULL OR rate BETWEEN 1 AND 5)
  QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY _pos) = 1),
acc_feedbacks AS (
  SELECT feedback_id, rental_id, user_phone, rate, comment FROM first_feedbacks
  WHERE rental_id IN (SELECT rental_id FROM acc_rentals)
    AND user_phone IN (SELECT user_phone FROM acc_users))
"""

# Per-table DuckDB SQL of the loads.
LOAD_SQL = {name: ACCEPTED_TABLES_SQL + f"SELECT * FROM acc_{name}" for name in
            ("bike_types", "stations", "users", "bikes", "rentals", "maintenance", "payments", "feedbacks")}

LOAD_ALL_SOURCES_SQL = ACCEPTED_TABLES_SQL + """
, counts AS (
  SELECT 'bike_types' AS table_name,
    (SELECT count(*) FROM acc_bike_types) AS accepted,
    (SELECT count(*) FROM raw_bike_types WHERE bike_type IS NOT NULL AND hourly_rate IS NOT NULL
       AND length(rtrim(bike_type)) <= 50) - (SELECT count(DISTINCT bike_type) FROM raw_bike_types
       WHERE bike_type IS NOT NULL AND hourly_rate IS NOT NULL AND length(rtrim(bike_type)) <= 50) AS ignored,
    (SELECT count(*) FROM raw_bike_types) AS total
  UNION ALL
  SELECT 'stations', (SELECT count(*) FROM acc_stations),
    (SELECT count(*) FROM raw_stations WHERE station_name IS NOT NULL AND location IS NOT NULL AND capacity IS NOT NULL
       AND length(rtrim(station_name)) <= 255 AND length(rtrim(location)) <= 255) - (SELECT count(*) FROM first_stations),
    (SELECT count(*) FROM raw_stations)
  UNION ALL
  SELECT 'users', (SELECT count(*) FROM acc_users),
    (SELECT count(*) FROM raw_users WHERE user_phone IS NOT NULL AND name IS NOT NULL AND _reg IS NOT NULL
       AND _birth IS NOT NULL AND length(rtrim(user_phone)) <= 12 AND length(rtrim(name)) <= 40
       AND (email IS NULL OR length(rtrim(email)) <= 100)) - (SELECT count(*) FROM first_users),
    (SELECT count(*) FROM raw_users)
  UNION ALL
  SELECT 'bikes', (SELECT count(*) FROM acc_bikes),
    (SELECT count(*) FROM raw_bikes WHERE bike_serial_number IS NOT NULL AND bike_type IS NOT NULL
       AND model IS NOT NULL AND status IS NOT NULL AND length(rtrim(bike_type)) <= 50
       AND length(rtrim(model)) <= 50 AND length(rtrim(status)) <= 11) - (SELECT count(*) FROM first_bikes),
    (SELECT count(*) FROM raw_bikes)
  UNION ALL
  SELECT 'rentals', (SELECT count(*) FROM acc_rentals),
    (SELECT count(*) FROM raw_rentals WHERE rental_id IS NOT NULL AND user_phone IS NOT NULL
       AND bike_serial_number IS NOT NULL AND station_name IS NOT NULL AND start_time IS NOT NULL
       AND length(rtrim(user_phone)) <= 12 AND length(rtrim(station_name)) <= 255)
       - (SELECT count(*) FROM first_rentals),
    (SELECT count(*) FROM raw_rentals)
  UNION ALL
  SELECT 'maintenance', (SELECT count(*) FROM acc_maintenance),
    (SELECT count(*) FROM raw_maintenance WHERE maintenance_id IS NOT NULL AND bike_serial_number IS NOT NULL
       AND station_name IS NOT NULL AND description IS NOT NULL AND date_start IS NOT NULL AND cost IS NOT NULL
       AND length(rtrim(station_name)) <= 255) - (SELECT count(*) FROM first_maintenance),
    (SELECT count(*) FROM raw_maintenance)
  UNION ALL
  SELECT 'payments', (SELECT count(*) FROM acc_payments),
    (SELECT count(*) FROM raw_payments WHERE payment_id IS NOT NULL AND rental_id IS NOT NULL
       AND amount IS NOT NULL AND date IS NOT NULL AND method IS NOT NULL AND length(rtrim(method)) <= 50)
       - (SELECT count(*) FROM first_payments),
    (SELECT count(*) FROM raw_payments)
  UNION ALL
  SELECT 'feedbacks', (SELECT count(*) FROM acc_feedbacks),
    (SELECT count(*) FROM raw_feedbacks WHERE feedback_id IS NOT NULL AND rental_id IS NOT NULL
       AND user_phone IS NOT NULL AND length(rtrim(user_phone)) <= 12 AND (rate IS NULL OR rate BETWEEN 1 AND 5))
       - (SELECT count(*) FROM first_feedbacks),
    (SELECT count(*) FROM raw_feedbacks))
SELECT table_name, accepted::BIGINT AS accepted, ignored::BIGINT AS ignored,
       (total - accepted - ignored)::BIGINT AS rejected
FROM counts
"""
