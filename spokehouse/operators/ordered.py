"""Running aggregates in a total order, without one task per key.

A window ``PARTITION BY key ORDER BY ...`` sends all rows of a key to one
task; a hot key (a fleet account, a busy station) then makes one straggler,
and a window without PARTITION BY runs in a single task.  ``running`` instead:

1. range-partitions the rows on (segment, order) and materialises them, so a
   hot segment is split over many partitions and each partition holds one
   contiguous slice of the order;
2. computes each row's running aggregate inside its partition (a window
   partitioned by partition id and segment: bounded by a partition's size);
3. computes, per partition and segment, the aggregate of the slice, and
   carries it forward over earlier partitions of the same segment: that table
   has at most (segments + partitions) rows, and each segment spans at most
   all partitions;
4. combines the two.

Order columns must make the order total (end with a unique column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.sources.store import stage

_PID = "_range_pid"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def range_staged(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on ``keys``, materialised, with the partition id as a column."""
    parted = df.repartitionByRange(_partitions(df, partitions), *keys).withColumn(_PID, F.spark_partition_id())
    return stage(parted, "ordered")


def running(df: DataFrame, segment: list[str], order: list[str], value: str | Column, how: str = "max",
            inclusive: bool = False, out: str = "_running", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the max or sum of ``value`` over earlier rows of the same segment.

    ``inclusive`` also counts the row itself.  Rows with no earlier row get
    NULL for max and 0 for sum.
    """
    if how not in ("max", "sum"):
        raise ValueError(how)
    val = F.col(value) if isinstance(value, str) else value
    base = df.withColumn("_value", val)
    parted = range_staged(base, [*segment, *order], partitions)
    agg = F.max if how == "max" else F.sum

    per_part = parted.groupBy(_PID, *segment).agg(agg("_value").alias("_slice"))
    earlier = Window.partitionBy(*segment).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select(
        *[F.col(c).alias(f"_c_{c}") for c in segment], F.col(_PID).alias("_c_pid"),
        agg("_slice").over(earlier).alias("_carry"),
    )

    upto = 0 if inclusive else -1
    inside = Window.partitionBy(_PID, *segment).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    within = parted.withColumn("_within", agg("_value").over(inside))

    cond = within[_PID] == carry["_c_pid"]
    for c in segment:
        cond = cond & within[c].eqNullSafe(carry[f"_c_{c}"])
    joined = within.join(carry, cond, "left")
    if how == "max":
        combined = F.greatest(F.col("_within"), F.col("_carry"))
    else:
        combined = F.coalesce(F.col("_within"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    return joined.select(*[F.col(c) for c in df.columns], combined.alias(out))


def positions(df: DataFrame, segment: list[str], order: list[str], out: str = "_pos",
              partitions: int | None = None) -> DataFrame:
    """1-based position of each row inside its segment in the given total order."""
    return running(df, segment, order, F.lit(1).cast("long"), "sum", inclusive=True, out=out,
                   partitions=partitions)
