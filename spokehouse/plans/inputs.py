"""Raw exports and their accepted rows, as inputs of the jobs.

``accepted(spark, base_dir)`` gives every operational table as the loads
would accept it from an empty store, lazily: a job that uses only rentals
plans only rentals and their parents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spokehouse.plans.loads import accept_all
from spokehouse.sources.raw import RAW_TABLES, read_raw_tables

# The run date stamped on dimension rows when a job needs a repeatable result.
FIXED_AS_OF = dt.date(2024, 12, 31)


def raw(spark: SparkSession, base_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """The raw exports under ``base_dir`` with their file order."""
    return read_raw_tables(spark, base_dir, names)


def accepted(spark: SparkSession, base_dir: str, tables: tuple[str, ...] | None = None,
             materialise: bool = False) -> dict[str, DataFrame]:
    """Accepted rows of the named tables (and their ancestors), lazily or materialised once."""
    from spokehouse.specs import OPERATIONAL_BY_NAME

    names = set(tables or RAW_TABLES)
    frontier = list(names)
    while frontier:
        for p in OPERATIONAL_BY_NAME[frontier.pop()].parents:
            if p not in names:
                names.add(p)
                frontier.append(p)
    wanted = tuple(n for n in RAW_TABLES if n in names)
    return accept_all(raw(spark, base_dir, wanted), materialise=materialise)
