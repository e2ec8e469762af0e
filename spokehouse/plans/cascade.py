"""Deleting rows together with everything that refers to them.

Foreign keys cascade: deleting a parent deletes the child rows that refer
to it, transitively (bike type -> bikes -> rentals -> payments).  Tables are
visited parents first; each child drops rows whose reference matches a
deleted parent key (a semi join against the deleted keys, which adaptive
execution broadcasts when small).

In a stored table only the keys of deleted rows are written, not the rows that
stay.  All tables then change at once for those who read the published version;
a failure leaves that version as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.plans.inputs import raw
from spokehouse.plans.loads import load_sources
from spokehouse.session import scratch_path
from spokehouse.sources.store import TableStore, stage
from spokehouse.specs import OPERATIONAL


def cascade_delete(tables: dict[str, DataFrame], root: str, predicate: Column,
                   specs=OPERATIONAL) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(remaining, deleted) rows per table after deleting ``predicate`` rows of table ``root``."""
    remaining: dict[str, DataFrame] = {}
    deleted: dict[str, DataFrame] = {}
    for spec in specs:
        if spec.name not in tables:
            continue
        df = tables[spec.name]
        gone = F.lit(False)
        if spec.name == root:
            gone = F.coalesce(predicate, F.lit(False))
        marked = df
        for i, fk in enumerate(spec.foreign_keys):
            if fk.parent not in deleted:
                continue
            keys = deleted[fk.parent].select(F.col(fk.parent_column).alias(f"_dk{i}")).distinct() \
                .withColumn(f"_hit{i}", F.lit(True))
            marked = marked.join(keys, marked[fk.column] == keys[f"_dk{i}"], "left").drop(f"_dk{i}")
            gone = gone | F.coalesce(F.col(f"_hit{i}"), F.lit(False))
        marked = marked.withColumn("_gone", gone)
        remaining[spec.name] = marked.filter(~F.col("_gone")).select(*df.columns)
        deleted[spec.name] = marked.filter(F.col("_gone")).select(*df.columns)
    return remaining, deleted


def delete_stored(store: TableStore, root: str, predicate: Column, specs=OPERATIONAL) -> dict[str, DataFrame]:
    """Delete ``predicate`` rows of table ``root`` and all that depends on them; return the deleted keys per table.

    Children go before their parents, so a deletion that stopped half-way finds
    the rest when it is run again, and no row ever refers to a missing one.
    The result is published as a new version of the store.
    """
    keys: dict[str, DataFrame] = {}
    for spec in specs:
        rows = store.read(spec)
        gone = [rows.filter(predicate)] if spec.name == root else []
        for fk in spec.foreign_keys:
            if fk.parent in keys:
                parents = keys[fk.parent].select(F.col(fk.parent_column).alias("_parent"))
                gone.append(rows.join(parents, rows[fk.column] == parents["_parent"], "left_semi"))
        if gone:
            found = reduce(DataFrame.union, [rows.select(spec.key) for rows in gone]).distinct()
            found = stage(found, f"deleted-{spec.name}")
            if not found.isEmpty():
                keys[spec.name] = found
    for spec in reversed(specs):
        if spec.name in keys:
            store.delete(keys[spec.name], spec)
    store.publish()
    return keys


def delete_counts(remaining: dict[str, DataFrame], deleted: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows deleted and rows remaining."""
    parts = []
    for name in remaining:
        rows = (deleted[name].select(F.lit(1).alias("_d"), F.lit(0).alias("_r"))
                .unionByName(remaining[name].select(F.lit(0).alias("_d"), F.lit(1).alias("_r"))))
        parts.append(rows.agg(F.sum("_d").alias("deleted"), F.sum("_r").alias("remaining")).select(
            F.lit(name).alias("table_name"), F.coalesce("deleted", F.lit(0)).cast("long").alias("deleted"),
            F.coalesce("remaining", F.lit(0)).cast("long").alias("remaining")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _delete_job(spark: SparkSession, base_dir: str, root: str, predicate: Column) -> DataFrame:
    """Load the operational store, cascade-delete in it, and count what its new version holds."""
    store = TableStore(spark, scratch_path(spark, "operational"))
    load_sources(raw(spark, base_dir), store, "load")
    keys = delete_stored(store, root, predicate)
    after = store.published()
    remaining = {s.name: after.read(s) for s in OPERATIONAL}
    return delete_counts(remaining, {name: keys.get(name, rows.limit(0)) for name, rows in remaining.items()})


def cascade_delete_user_job(spark: SparkSession, base_dir: str, phones=("78000000017",)) -> DataFrame:
    """Delete the given phones' users with their rentals, payments and feedback; counts per table."""
    return _delete_job(spark, base_dir, "users", F.col("user_phone").isin(*phones))


def cascade_delete_bike_type_job(spark: SparkSession, base_dir: str, bike_types=("City Cruiser",)) -> DataFrame:
    """Delete the given bike types with their bikes, rentals, jobs, payments and feedback; counts per table."""
    return _delete_job(spark, base_dir, "bike_types", F.col("bike_type").isin(*bike_types))
