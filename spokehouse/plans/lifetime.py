"""Lifetime totals per rider and bike, kept up to date from one load to the next.

Totals over all rentals or jobs ever loaded would mean reading all history on
each refresh.  Instead, the sums of every stored batch are stored beside it,
once: a refresh sums only the batches that have none yet, and adds the stored
sums up.  They have one row per key and batch, so history is never read again.

When corrected rows replace a table, only the rows that went and those that
came are summed.  Values that may be missing carry their number, so that a
total without any value is null and not zero, also after a correction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import elapsed_days, elapsed_seconds
from spokehouse.sources.store import TableStore, batch_mark, stage
from spokehouse.specs import MAINTENANCE, RENTALS, TableSpec

#: What the totals are kept for, by table.
KEYS = {RENTALS.name: "user_phone", MAINTENANCE.name: "bike_serial_number"}
_SUM = "decimal(30,6)"


def _measures(table: str) -> dict[str, Column]:
    if table == RENTALS.name:
        return {"seconds": elapsed_seconds("start_time", "end_time"), "price": F.col("total_price")}
    return {"days": elapsed_days("date_start", "date_end"), "cost": F.col("cost")}


def sums(rows: DataFrame, table: str) -> DataFrame:
    """Per key: number of rows, and each measure's sum and number of values."""
    measures = _measures(table)
    return rows.groupBy(KEYS[table]).agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.coalesce(F.sum(value), F.lit(0)).cast(_SUM).alias(name) for name, value in measures.items()),
        *(F.count(value).alias(f"{name}_values") for name, value in measures.items()))


def add_up(parts: DataFrame, table: str) -> DataFrame:
    """One row per key from the sums of several sets of rows."""
    columns = [c for c in parts.columns if c != KEYS[table]]
    return parts.groupBy(KEYS[table]).agg(*(F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in columns)).filter(
        F.col("rows") != 0)


def total(name: str) -> Column:
    """A measure's total, null if no row had a value."""
    return F.when(F.col(f"{name}_values") > 0, F.col(name))


def _sums_table(spec: TableSpec) -> str:
    return f"{spec.name}_sums"


def current(store: TableStore, spec: TableSpec) -> DataFrame:
    """The stored table's sums per key; batches that have none yet are summed and stored first."""
    parts = store.summaries(spec, lambda rows: sums(rows, spec.name), _sums_table(spec))
    return sums(store.read(spec), spec.name) if parts is None else add_up(parts, spec.name)


def replace_corrected(store: TableStore, spec: TableSpec, corrected: DataFrame) -> None:
    """Put corrected rows, which may be new ones, in place of those with the same key, and keep the sums right.

    ``corrected`` has each key once.  Readers see the old table until the new one is complete.
    """
    before, old = store.read(spec), current(store, spec)
    corrected = stage(corrected.select(*spec.names), f"corrected-{spec.name}")
    keys = corrected.select(spec.key)
    folder = store.replace(before.join(keys, spec.key, "left_anti").unionByName(corrected), spec)
    gone = sums(before.join(keys, spec.key, "left_semi"), spec.name)
    gone = gone.select(KEYS[spec.name], *((-F.col(c)).cast(gone.schema[c].dataType).alias(c) for c in gone.columns[1:]))
    parts = reduce(DataFrame.unionByName, [old, gone, sums(corrected, spec.name)])
    store.append(add_up(parts, spec.name), None, batch_mark(folder), name=_sums_table(spec))
