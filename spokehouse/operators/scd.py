"""Dated version history (slowly changing dimension, type 2).

A change batch holds at most one row per natural key.  When its tracked
values differ from the key's current version (exact comparison, NULL equal
to NULL), the current version is closed on the change date and a new current
version starts that day.  Keys without a current version are left alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differs(tracked: list[str], left: str = "_old_", right: str = "") -> F.Column:
    """True when any tracked column differs between old and new values (NULL equal to NULL)."""
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def scd2_merge(history: DataFrame, changes: DataFrame, key: str, tracked: list[str], as_of: dt.date) -> DataFrame:
    """All versions after applying ``changes``; new versions carry no id yet (``_new`` is true).

    ``history`` has the natural key, tracked columns, is_current, start_date
    and end_date (plus any id column).
    """
    cur = history.filter(F.col("is_current")).select(key, *[F.col(c).alias(f"_old_{c}") for c in tracked])
    j = changes.select(key, *tracked).join(cur, key)
    changed = j.filter(differs(tracked)).select(key, *tracked)
    changed_keys = changed.select(F.col(key).alias("_ck"), F.lit(True).alias("_changed"))
    d = F.lit(as_of).cast("date")
    h = history.join(changed_keys, history[key] == changed_keys["_ck"], "left")
    closing = F.col("is_current") & F.coalesce(F.col("_changed"), F.lit(False))
    kept = h.select(
        *[F.when(closing, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
          else F.when(closing, d).otherwise(F.col(c)).alias(c) if c == "end_date"
          else F.col(c) for c in history.columns],
        F.lit(False).alias("_new"),
    )
    fresh = changed.select(
        *[F.col(c) if c in tracked or c == key
          else F.lit(True).alias(c) if c == "is_current"
          else d.alias(c) if c == "start_date"
          else F.lit(None).cast(history.schema[c].dataType).alias(c)
          for c in history.columns],
        F.lit(True).alias("_new"),
    )
    return kept.unionByName(fresh)
