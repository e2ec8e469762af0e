"""Few ranges that hold every value of a column, to read only matching parts of another table.

Parquet keeps the smallest and largest value of each group of rows.  Ids are
issued in order, so a new batch mostly lies beyond the stored rows or next to
few of them.  A scan that is told the batch's ranges skips all other groups,
while one wide range would take them all in as soon as a single old id is sent
again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Blocks of equal width that a column's span is cut into, and ranges that those in use are joined to.
BLOCKS, RANGES = 1000, 32

Ranges = list[tuple[int, int]]


def is_ranged(rows: DataFrame, column: str) -> bool:
    """Whether a column holds whole numbers, the only values that ranges are made for."""
    return isinstance(rows.schema[column].dataType, (T.IntegerType, T.LongType))


def joined(blocks: list[int], low: int, high: int, width: int, most: int = RANGES) -> Ranges:
    """At most ``most`` ranges over the blocks in use, apart at the widest gaps between them."""
    blocks = sorted(blocks)
    gaps = sorted((i for i in range(1, len(blocks)) if blocks[i] - blocks[i - 1] > 1),
                  key=lambda i: blocks[i - 1] - blocks[i])[:most - 1]
    starts = [0, *sorted(gaps)]
    return [(low + blocks[a] * width, min(high, low + (blocks[b - 1] + 1) * width - 1))
            for a, b in zip(starts, [*starts[1:], len(blocks)])]


def value_ranges(rows: DataFrame, columns: list[str]) -> dict[str, Ranges]:
    """For each column, ranges that hold all its values; none if all are null.

    Two passes over these columns alone; the driver gets at most ``BLOCKS``
    numbers for each.
    """
    bounds = rows.agg(*(F.array(F.min(c), F.max(c)).alias(c) for c in columns)).first()
    spans = {c: (bounds[c][0], bounds[c][1], (bounds[c][1] - bounds[c][0]) // BLOCKS + 1)
             for c in columns if bounds[c][0] is not None}
    if not spans:
        return {c: [] for c in columns}
    exact = lambda value: value.cast("decimal(20,0)")  # differences of longs may not fit a long
    used = rows.agg(*(F.collect_set(F.floor((exact(F.col(c)) - exact(F.lit(low))) / exact(F.lit(width))).cast("int")).alias(c)
                      for c, (low, _, width) in spans.items())).first()
    return {c: joined(used[c], *spans[c]) if c in spans else [] for c in columns}


def within(column: Column, ranges: Ranges) -> Column:
    """Whether a value lies in one of the ranges."""
    return reduce(lambda a, b: a | b, (column.between(low, high) for low, high in ranges)) if ranges else F.lit(False)
