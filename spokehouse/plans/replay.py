"""Second chances for quarantined rows whose parent arrived after them.

A load quarantines a row that refers to an unknown parent.  When a later
delivery brings the parent, ``replay`` loads such rows from the quarantine,
parents before children, so that an accepted bike lets in its rentals and
these their payments.  Rows refused for any other reason stay where they are.
"""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.plans.loads import accepted_rows, classify, exceptions, load_sources
from spokehouse.session import run_together
from spokehouse.sources.raw import SRC_POS, with_file_position
from spokehouse.sources.store import TableStore, stage, stage_list
from spokehouse.specs import OPERATIONAL, OPERATIONAL_BY_NAME, TableSpec

#: Reasons of rows that lack nothing but parents.
_WAITS = r"^unknown [^;]+(; unknown [^;]+)*$"


def _quarantine(spec: TableSpec) -> str:
    return f"{spec.name}_rejected"


def replay_table(store: TableStore, spec: TableSpec) -> int:
    """Load the quarantined rows of one table whose parents are all known by now; return how many were accepted.

    Of rows with one key, the earliest delivered is taken.  Accepted rows are
    first appended to the table and then leave the quarantine, together with
    all waiting rows whose key the table has: a load ignores those.  If a run
    stops in between, the next one finds the keys in the table and only tidies
    the quarantine.

    Rows are compared with lists of keys where they are read: parents still
    unknown, keys the table has, and keys that go on waiting.  Only a long
    list makes Spark shuffle the rows.
    """
    deliveries = store.by_arrival(_quarantine(spec))
    if not spec.foreign_keys or not deliveries:
        return 0
    refused = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), [
        store.spark.read.parquet(folder).withColumn("_delivery", F.lit(number)) for number, folder in enumerate(deliveries)])
    waits = F.col("reason").rlike(_WAITS) & F.col(spec.key).isNotNull()
    waiting = ready = refused.filter(waits)
    for fk in spec.foreign_keys:
        known = store.read(OPERATIONAL_BY_NAME[fk.parent]).select(F.col(fk.parent_column).alias(fk.column))
        unknown = waiting.select(fk.column).dropna().distinct().join(known, fk.column, "left_anti")
        ready = ready.join(stage_list(unknown, f"unknown-{fk.column}"), fk.column, "left_anti")
    ready = stage(ready.withColumnRenamed(SRC_POS, "_row"), f"ready-{spec.name}")
    if ready.isEmpty():
        return 0
    # Rows of one delivery may share a position once the quarantine was tidied; their place in the file then decides.
    ordered = with_file_position(ready).withColumn(SRC_POS, F.struct("_delivery", "_row", SRC_POS))
    existing = store.read(spec)
    if spec.unique:
        classified = classify(ordered, spec, existing=existing)
    else:
        stored = stage_list(ordered.select(spec.key).join(existing, spec.key, "left_semi").distinct(), f"stored-{spec.name}")
        classified = exceptions(ordered.join(stored, spec.key, "left_anti"), spec, {})
    accepted, count = accepted_rows(classified, spec), 0
    if not accepted.isEmpty():
        count = store.count_batch(store.append(accepted, spec, f"replay.{uuid.uuid4().hex[:12]}"))
    still = stage_list(waiting.select(spec.key).distinct().join(store.read(spec), spec.key, "left_anti"), f"waiting-{spec.name}")
    left = refused.filter(~F.coalesce(waits, F.lit(False))).unionByName(waiting.join(still, spec.key, "left_semi"))
    store.replace(left.drop("_delivery"), None, name=_quarantine(spec))
    return count


def replay(store: TableStore, specs=OPERATIONAL) -> dict[str, int]:
    """Replay the quarantine of every table, parents before children; return the rows accepted per table.

    One pass is enough: when a table's turn comes, its parents have all rows they can get.
    """
    return run_together(store.spark, {spec.name: (spec.parents, partial(replay_table, store, spec)) for spec in specs})


def rows_by_delivery(first: dict[str, DataFrame], later: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Load two deliveries into an empty store and replay the quarantine after the second.

    Returns (table_name, accepted_first, accepted_later, still_rejected) per table.
    """
    at_first = {c.table_name: c.accepted for c in load_sources(first, store, "first")}
    load_sources(later, store, "later")
    replay(store)
    rows = []
    for spec in OPERATIONAL:
        quarantine = store.read_any(_quarantine(spec))
        rows.append((spec.name, at_first.get(spec.name, 0), store.read(spec).count() - at_first.get(spec.name, 0),
                     0 if quarantine is None else quarantine.count()))
    return store.spark.createDataFrame(
        rows, "table_name string, accepted_first long, accepted_later long, still_rejected long")
