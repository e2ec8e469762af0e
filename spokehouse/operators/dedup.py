"""Choosing one row per key, and exact duplicates.

"First per key" is computed with an aggregate (the smallest file position per
key, combined map-side before the shuffle) and a join back on the position,
which is unique per row.  Unlike a window partitioned by the key, neither
step sends all rows of one hot key to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.sources.raw import ORDER_COLS, SRC_POS


def flag_first(df: DataFrame, keys: list[str], flag: str = "_first", last: bool = False,
               nulls_first: bool = True) -> DataFrame:
    """Add boolean ``flag``: true on the first (or last) row of each key in file order.

    Rows whose key has a NULL part are flagged ``nulls_first`` (NULL never
    conflicts with anything when that is True).
    """
    pick = F.max if last else F.min
    firsts = (
        df.groupBy(*keys)
        .agg(pick(F.col(SRC_POS)).alias("_p"))
        .select(F.col("_p"), F.lit(True).alias("_hit"))
    )
    joined = df.join(firsts, df[SRC_POS] == firsts["_p"], "left")
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    flag_col = F.when(any_null, F.lit(nulls_first)).otherwise(F.coalesce(F.col("_hit"), F.lit(False)))
    return joined.select(*[df[c] for c in df.columns], flag_col.alias(flag))


def first_per_key(df: DataFrame, keys: list[str], last: bool = False) -> DataFrame:
    """One row per key: the first (or last) in file order, all columns kept."""
    return flag_first(df, keys, "_first", last=last).filter(F.col("_first")).drop("_first")


def version_counts(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, the number of rows and of different rows (NULLs equal to NULLs)."""
    per_row = df.groupBy(*keys, *[c for c in value_cols if c not in keys]).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(*keys).agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))


def drop_exact_duplicates(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per set of identical rows (every column equal, NULLs equal)."""
    cols = cols or [c for c in df.columns if c not in ORDER_COLS]
    return df.select(*cols).distinct()
