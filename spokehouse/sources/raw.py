"""Raw exports as they arrive, with their file order.

Several rules depend on the order rows arrive in ("the first row per key in
file order").  File order means files by name, then rows as stored.  Parquet's
hidden ``_metadata`` column gives each row's index inside its file, so the
order is known on every executor without numbering rows centrally.  The
position is packed into one long, ``file ordinal * 2^40 + row index``, where
the file ordinal is the file's rank by name in the listing the driver already
holds; a long keeps "first per key" a map-side-combinable hash aggregate.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SRC_POS = "_src_pos"
ORDER_COLS = (SRC_POS,)
ROW_BITS = 40

RAW_TABLES = ("bike_types", "stations", "users", "bikes", "rentals", "maintenance", "payments", "feedbacks")


def table_path(base_dir: str, name: str) -> str:
    """The path of a table's export under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _norm_path(p: str) -> str:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/+", "/", p)


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_src_pos`` to a DataFrame read straight from Parquet files."""
    files = sorted(df.inputFiles(), key=lambda p: (p.rsplit("/", 1)[-1], _norm_path(p)))
    row = F.col("_metadata.row_index")
    if len(files) <= 1:
        return df.select("*", row.alias(SRC_POS))
    spark = df.sparkSession
    ranks = spark.createDataFrame([(_norm_path(p), i) for i, p in enumerate(files)], "_fp string, _ord long")
    tagged = df.select("*", F.regexp_replace(F.col("_metadata.file_path"), r"^[A-Za-z][A-Za-z0-9+.-]*:/+", "/")
                       .alias("_fp"), row.alias("_ri"))
    return (tagged.join(F.broadcast(ranks), "_fp")
            .select(*[F.col(c) for c in df.columns],
                    (F.shiftleft(F.col("_ord"), ROW_BITS) + F.col("_ri")).alias(SRC_POS)))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw export and tag each row with its position in file order."""
    return with_file_position(spark.read.parquet(path))


def read_raw_tables(spark: SparkSession, base_dir: str, names=RAW_TABLES, optional=("feedbacks",)) -> dict[str, DataFrame]:
    """Read the raw exports found under ``base_dir``; missing optional ones are left out."""
    out = {}
    for n in names:
        p = table_path(base_dir, n)
        try:
            out[n] = read_raw(spark, p)
        except Exception as exc:  # a missing optional export
            if n in optional and "PATH_NOT_FOUND" in str(exc):
                continue
            raise
    return out



def drop_order(df: DataFrame) -> DataFrame:
    """The rows without the file-order column."""
    return df.drop(*[c for c in ORDER_COLS if c in df.columns])
