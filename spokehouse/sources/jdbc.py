"""Reading tables that live in another database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.specs import TableSpec


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              spec: TableSpec | None = None, partition_column: str | None = None,
              num_partitions: int = 8) -> DataFrame:
    """Read a table over JDBC, in parallel ranges of an integer key when given.

    Range bounds come from the table's own min and max of that key (one
    query that the database answers), so every row falls in exactly one
    range whatever the split.  Timestamps are read as wall-clock
    ``timestamp_ntz``.  With a spec, columns are cast to the declared types.
    """
    props = dict(properties or {})
    reader = spark.read.option("preferTimestampNTZ", True)
    if partition_column:
        key = partition_column
        bounds = f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {table}) bounds"
        lo, hi = reader.jdbc(url, bounds, properties=props).first()
        if lo is None:
            df = reader.jdbc(url, table, properties=props)
        else:
            df = reader.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=max(1, num_partitions), properties=props)
    else:
        df = reader.jdbc(url, table, properties=props)
    if spec is None:
        return df
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[c.name.lower()]).cast(c.dtype).alias(c.name) for c in spec.columns])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append") -> None:
    """Write a table to another database over JDBC."""
    df.write.mode(mode).jdbc(url, table, properties=dict(properties or {}))
