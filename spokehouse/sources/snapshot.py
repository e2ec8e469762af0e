"""Registering the operational tables as one snapshot for a warehouse refresh.

The tables may come from another database (``read_jdbc``) or from files; a
reader function returns each table in its declared types.  Registration
replaces earlier views of the same names.  Each table is written once to the
shared folder, so every later step of the refresh sees the same rows even if
the source changes meanwhile, and reads only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.sources.jdbc import read_jdbc
from spokehouse.sources.store import stage
from spokehouse.specs import OPERATIONAL, TableSpec


def import_sources(spark: SparkSession, reader: Callable[[TableSpec], DataFrame], specs=OPERATIONAL,
                   materialise: bool = True) -> dict[str, DataFrame]:
    """Read each table, (optionally) pin it, and register it as a temp view under its name.

    Views are registered once all tables are read, so a failure leaves the old ones.
    """
    out = {}
    for spec in specs:
        df = reader(spec).select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])
        if materialise:
            df = stage(df, f"snapshot-{spec.name}")
        out[spec.name] = df
    for name, df in out.items():
        df.createOrReplaceTempView(name)
    return out


def jdbc_reader(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                num_partitions: int = 8) -> Callable[[TableSpec], DataFrame]:
    """A reader for ``import_sources`` that reads over JDBC, in key ranges for integer keys."""
    from pyspark.sql import types as T

    def read(spec: TableSpec) -> DataFrame:
        key_type = spec.column(spec.key).dtype
        part = spec.key if isinstance(key_type, (T.LongType, T.IntegerType)) else None
        return read_jdbc(spark, url, spec.name, properties, spec, part, num_partitions)

    return read


def snapshot_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per registered table: rows and distinct values of its first column."""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.col(first)).alias("distinct_keys"))
                     .select(F.lit(name).alias("table_name"), "row_count", "distinct_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
