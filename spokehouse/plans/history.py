"""Versions and corrections: dated histories, upserts, late rows and identities.

The operational load keeps the first row of each key; later exports often
carry newer versions (a new name, a changed status, a closed ride).  These
jobs keep that information instead of ignoring it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import elapsed_seconds, strip_blanks
from spokehouse.operators.constraints import failure_reasons
from spokehouse.operators.dedup import flag_first
from spokehouse.operators.graph import bipartite_components
from spokehouse.operators.keys import with_new_keys
from spokehouse.operators.ordered import running
from spokehouse.operators.scd import scd2_merge
from spokehouse.plans.loads import ACCEPTED, STATUS, classify, typed
from spokehouse.sources.raw import SRC_POS, drop_order
from spokehouse.sources.store import stage, stage_list
from spokehouse.specs import BIKE_TYPES, BIKES, RENTALS, USERS, TableSpec

CHANGE_DATE = dt.date(2024, 6, 30)
BIKES_VALID_FROM = dt.date(2024, 1, 1)


def passes_row_rules(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows that break none of the table's per-row rules (file position kept)."""
    return raw.filter(failure_reasons(spec).isNull())


def later_versions(classified: DataFrame, valid: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key, the last valid raw row in file order that is not the key's accepted row."""
    accepted_pos = classified.filter(F.col(STATUS) == ACCEPTED).select(F.col(SRC_POS).alias("_ap"))
    others = valid.join(accepted_pos, valid[SRC_POS] == accepted_pos["_ap"], "left_anti")
    last = flag_first(others, [spec.key], "_last", last=True).filter(F.col("_last"))
    return typed(last, spec)


def _with_version_ids(history: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Give every version a unique id (existing ids kept, new versions numbered after them)."""
    old = history.filter(~F.col("_new"))
    fresh = history.filter(F.col("_new")).drop(id_col, "_new")
    keyed = with_new_keys(fresh, id_col, old)
    return old.drop("_new").select(*columns).unionByName(keyed.select(*columns))


def dim_users_history(users_raw: DataFrame, as_of: dt.date = CHANGE_DATE) -> DataFrame:
    """User versions: accepted users valid from registration, then the later raw versions as of ``as_of``."""
    classified = classify(users_raw, USERS)
    accepted = typed(classified.filter(F.col(STATUS) == ACCEPTED), USERS)
    cols = ["user_id", "user_phone", "name", "email", "is_current", "start_date", "end_date"]
    initial = with_new_keys(accepted.select(
        "user_phone", "name", "email", F.lit(True).alias("is_current"),
        F.col("registration_date").alias("start_date"), F.lit(None).cast("date").alias("end_date")),
        "user_id", None).select(*cols)
    initial = stage(initial, "history-users")
    changes = later_versions(classified, passes_row_rules(users_raw, USERS), USERS)
    merged = scd2_merge(initial, changes, "user_phone", ["name", "email"], as_of)
    return _with_version_ids(merged, "user_id", cols)


def dim_bikes_status_history(bikes_raw: DataFrame, bike_types_raw: DataFrame,
                             as_of: dt.date = CHANGE_DATE, valid_from: dt.date = BIKES_VALID_FROM) -> DataFrame:
    """Bike versions: accepted bikes valid from ``valid_from``, then changed type, model or status as of ``as_of``."""
    types = typed(classify(bike_types_raw, BIKE_TYPES).filter(F.col(STATUS) == ACCEPTED), BIKE_TYPES)
    classified = classify(bikes_raw, BIKES, {"bike_types": types})
    accepted = typed(classified.filter(F.col(STATUS) == ACCEPTED), BIKES)
    cols = ["bike_id", "bike_serial_number", "bike_type", "model", "status", "is_current", "start_date", "end_date"]
    initial = with_new_keys(accepted.select(
        "bike_serial_number", "bike_type", "model", "status", F.lit(True).alias("is_current"),
        F.lit(valid_from).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date")),
        "bike_id", None).select(*cols)
    initial = stage(initial, "history-bikes")
    known_types = types.select(F.col("bike_type").alias("_t"))
    valid = passes_row_rules(bikes_raw, BIKES)
    valid = valid.join(known_types, valid["bike_type"] == known_types["_t"], "left_semi")
    changes = later_versions(classified, valid, BIKES)
    merged = scd2_merge(initial, changes, "bike_serial_number", ["bike_type", "model", "status"], as_of)
    return _with_version_ids(merged, "bike_id", cols)


def latest_rentals(rentals_raw: DataFrame) -> DataFrame:
    """Per rental_id the last raw row (in file order) that passes the row rules."""
    valid = passes_row_rules(rentals_raw, RENTALS)
    return typed(flag_first(valid, ["rental_id"], "_last", last=True).filter(F.col("_last")), RENTALS)


def by_repetition(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose key no other row has, and all others.

    Only keys are shuffled to tell them apart, unless very many repeat.
    """
    repeated = stage_list(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(key), f"repeated-{key}")
    return rows.join(repeated, key, "left_anti"), rows.join(repeated, key, "left_semi").select(*rows.columns)


def latest_rental_versions(once: DataFrame, repeated: DataFrame) -> DataFrame:
    """The latest version of each rental with the number of versions exported, from what ``by_repetition`` returns."""
    others = [c for c in RENTALS.names if c != RENTALS.key]
    versions = repeated.groupBy(*RENTALS.names).agg(F.max(SRC_POS).alias(SRC_POS))
    last = versions.groupBy(RENTALS.key).agg(F.max_by(F.struct(*others), SRC_POS).alias("_last"),
                                             F.count(F.lit(1)).alias("versions")).select(RENTALS.key, "_last.*", "versions")
    both = once.select(*RENTALS.names, F.lit(1).cast("long").alias("versions")).unionByName(last)
    return both.select(*(F.col(c.name).cast(c.dtype).alias(c.name) for c in RENTALS.columns), "versions")


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not updated, plus every update row (update or insert)."""
    return target.join(updates.select(key), key, "left_anti").unionByName(updates.select(*target.columns))


def late_arrivals(rentals_raw: DataFrame, hours: int = 24, partitions: int | None = None) -> DataFrame:
    """Rentals whose start is more than ``hours`` before the latest start among smaller ids.

    A rental without an id or a start is not compared.

    The latest earlier start is a running max in rental_id order, computed
    over range partitions (no single-task global window).
    """
    dated = rentals_raw.filter(F.col("rental_id").isNotNull() & F.col("start_time").isNotNull())
    firsts = flag_first(dated, ["rental_id"], "_f").filter(F.col("_f"))
    r = firsts.select("rental_id", "start_time")
    prior = running(r, [], ["rental_id"], "start_time", "max", out="_prior", partitions=partitions)
    lag = elapsed_seconds("start_time", "_prior")
    return prior.filter(lag > F.lit(hours * 3600)).select(
        "rental_id", "start_time", (lag / F.lit(3600)).cast("double").alias("lag_hours"))


def user_identity_clusters(users_raw: DataFrame) -> DataFrame:
    """Phones sharing a normalised e-mail, directly or through a chain; clusters of two or more."""
    email = F.lower(strip_blanks("email"))
    links = users_raw.filter(F.col("user_phone").isNotNull()).select("user_phone", email.alias("_email")).filter(
        F.col("_email").isNotNull() & (F.length("_email") > 0))
    comp = bipartite_components(links, "user_phone", "_email")
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(size, "component").filter(F.col("cluster_size") >= 2).select(
        "user_phone", F.col("component").alias("cluster_id"), "cluster_size")


# ------------------------------------------------------------ job entry points

def _raw(spark, base_dir, *names):
    from spokehouse.plans.inputs import raw

    return raw(spark, base_dir, names)


def dim_users_history_job(spark, base_dir):
    """Dated versions of each rider's name and e-mail from the raw user exports."""
    return dim_users_history(_raw(spark, base_dir, "users")["users"])


def dim_bikes_status_history_job(spark, base_dir):
    """Dated versions of each bike's type, model and status from the raw exports."""
    r = _raw(spark, base_dir, "bikes", "bike_types")
    return dim_bikes_status_history(r["bikes"], r["bike_types"])


def merge_rental_corrections_job(spark, base_dir, store=None):
    """Upsert the latest version of every rental into the operational rentals of ``store``; return those rentals.

    A new store, the default, first gets each rental's first exported version, as a load leaves it.
    """
    from spokehouse.plans import lifetime
    from spokehouse.session import scratch_path
    from spokehouse.sources.store import TableStore

    exported = _raw(spark, base_dir, "rentals")["rentals"]
    once, repeated = by_repetition(passes_row_rules(exported, RENTALS), RENTALS.key)
    latest = stage(latest_rental_versions(once, repeated), "latest-rentals")
    if store is None:
        store = TableStore(spark, scratch_path(spark, "operational"))
        firsts = flag_first(repeated, ["rental_id"], "_f").filter("_f").drop("_f")
        store.append(typed(once.unionByName(firsts), RENTALS), RENTALS, "load")
    lifetime.replace_corrected(store, RENTALS, latest)
    return store.read(RENTALS).join(latest.select("rental_id", "versions"), "rental_id")


def late_arrivals_job(spark, base_dir):
    """Rentals that reached the export more than a day after rentals that started later."""
    return late_arrivals(_raw(spark, base_dir, "rentals")["rentals"])


def user_identity_clusters_job(spark, base_dir):
    """Phones that share an e-mail address, directly or through a chain."""
    return user_identity_clusters(_raw(spark, base_dir, "users")["users"])


# ---------------------------------------------------------------- equivalent DuckDB SQL, used by the tests

def _sql():
    from spokehouse.plans.loads import ACCEPTED_TABLES_SQL as A

    ok = ("rental_id IS NOT NULL AND user_phone IS NOT NULL AND bike_serial_number IS NOT NULL "
          "AND station_name IS NOT NULL AND start_time IS NOT NULL AND length(rtrim(user_phone)) <= 12 "
          "AND length(rtrim(station_name)) <= 255")
    q = {}
    q["merge_rental_corrections"] = A + f"""
, v AS (SELECT * FROM raw_rentals WHERE {ok}),
last AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY _pos DESC) = 1),
nv AS (SELECT rental_id, count(*)::BIGINT AS versions FROM (SELECT DISTINCT * EXCLUDE (_pos) FROM v) GROUP BY 1)
SELECT rental_id, user_phone, bike_serial_number, station_name, start_time, end_time, total_price, versions
FROM last JOIN nv USING (rental_id)"""
    q["late_arrivals"] = A + """
, f AS (SELECT rental_id, start_time FROM raw_rentals WHERE rental_id IS NOT NULL AND start_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY _pos) = 1),
p AS (SELECT *, max(start_time) OVER (ORDER BY rental_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM f)
SELECT rental_id, start_time, ((epoch_us(prior) - epoch_us(start_time)) / 3600000000.0)::DOUBLE AS lag_hours
FROM p WHERE epoch_us(prior) - epoch_us(start_time) > 24 * 3600000000"""
    return q


DUCKDB_SQL = _sql()
