"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it if their cosine reaches a limit, so
a filter keeps a cap of the sphere.  Vectors that are close pass the same
filters.  Directions form a random product code: the dimensions are cut into
two blocks, and each pair of a random vector for the first and one for the
second is a direction.  A vector's filters are then listed without trying all
directions: only vectors of the first block that the best of the second could
still lift over the limit are paired.

Vectors that share a filter are compared in double precision.  Each filter's
rows are cut into chunks of bounded size and compared chunk by chunk.  A pair
counts at the smallest filter that both pass, so it counts once.  What leaves a
comparison is a count for each vector and the links of a spanning forest, never
all pairs.

How wide the caps are follows from the number of vectors: they hold about the
same number at every size.  Codes, each turned at random, are added until
simulated pairs at exactly the least cosine almost never lack a shared filter.
Closer pairs share more.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.vectors import matrix, unit, usable
from spokehouse.operators.graph import components
from spokehouse.sources.store import stage

MIN_COSINE = 0.9
#: Vectors that a filter keeps on average, and the most that are compared at once with as many others.
CAP_ROWS, CHUNK_ROWS = 1000, 1500
#: Filters of one code that two vectors at the least cosine share on average.
SHARED = 3
#: Share of pairs at exactly the least cosine that may go without a shared filter, and pairs simulated to measure it.
MISSED, SIMULATED = 0.0005, 20_000
SEED = 11


def _tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _both(z: float, r: float) -> float:
    """Chance that two standard normal values with correlation ``r`` both exceed ``z``."""
    x = np.linspace(z, z + 12, 4001)
    rest = np.array([_tail((z - r * v) / math.sqrt(1 - r * r)) for v in x])
    return float(np.sum(np.exp(-x * x / 2) * rest) * (x[1] - x[0]) / math.sqrt(2 * math.pi))


@dataclass
class Code:
    """Directions made of one vector of ``first`` and one of ``second``, after a turn of the whole space."""

    turn: np.ndarray
    first: np.ndarray
    second: np.ndarray
    limit: float

    def passed(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, direction) for every direction whose cosine with a unit vector is at least ``limit``."""
        rows, cut = rows @ self.turn, self.first.shape[1]
        a, b = rows[:, :cut] @ self.first.T, rows[:, cut:] @ self.second.T
        row, one = np.nonzero(a >= self.limit - b.max(axis=1, keepdims=True))
        at, two = np.nonzero(b[row] >= (self.limit - a[row, one])[:, None])
        return row[at], one[at] * len(self.second) + two


def passed_filters(codes: list[Code], rows: np.ndarray) -> list[np.ndarray]:
    """For each unit vector the sorted numbers of the filters that it passes."""
    found = [code.passed(rows) for code in codes]
    row = np.concatenate([r for r, _ in found])
    number = np.concatenate([f + i * len(c.first) * len(c.second) for i, (c, (_, f)) in enumerate(zip(codes, found))])
    order = np.lexsort((number, row))
    return np.split(number[order], np.searchsorted(row[order], np.arange(1, len(rows))))


def filters_for(vectors: int, width: int, min_cosine: float = MIN_COSINE, cap_rows: int = CAP_ROWS) -> list[Code]:
    """Codes whose caps hold about ``cap_rows`` of the vectors if these lie evenly on the sphere."""
    share = min(0.25, cap_rows / max(vectors, 1))
    low, high = 0.0, 12.0
    while high - low > 1e-6:  # the normal value that this share exceeds
        z = (low + high) / 2
        low, high = (z, high) if _tail(z) > share else (low, z)
    close = min(min_cosine, 0.999999)
    size = math.ceil(math.sqrt(SHARED / _both(low, close)))
    rng = np.random.default_rng(SEED)
    cut = (width + 1) // 2
    part = lambda n: unit(rng.normal(size=(size, n))) * math.sqrt(n / width) if n else np.zeros((size, 0))
    one = unit(rng.normal(size=(SIMULATED, width)))
    other = rng.normal(size=(SIMULATED, width))
    if width > 1:
        other = unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    other = close * one + math.sqrt(1 - close * close) * other if width > 1 else one
    codes, apart = [], np.arange(SIMULATED)
    while len(apart) > MISSED * SIMULATED:
        code = Code(np.linalg.qr(rng.normal(size=(width, width)))[0], part(cut), part(width - cut), low / math.sqrt(width))
        codes.append(code)
        (r, f), (s, g) = code.passed(one[apart]), code.passed(other[apart])
        shared = np.intersect1d(r * size * size + f, s * size * size + g) // (size * size)
        apart = np.delete(apart, shared)
    return codes


def _forest(linked: np.ndarray, ids: np.ndarray) -> list[tuple]:
    """Links (vector, smallest vector of its group) that connect what ``linked`` connects."""
    out, left = [], np.flatnonzero(linked.any(axis=1))
    left = left[np.argsort(ids[left], kind="stable")]
    todo = np.zeros(len(ids), bool)
    todo[left] = True
    for root in left:
        if todo[root]:
            group = np.zeros(len(ids), bool)
            edge = np.array([root])
            while len(edge):
                group[edge] = True
                edge = np.flatnonzero(linked[edge].any(axis=0) & ~group)
            todo &= ~group
            out += [(ids[i], ids[root]) for i in np.flatnonzero(group) if i != root]
    return out


def _counted_here(codes: list[Code], units: np.ndarray, linked: np.ndarray, here: int) -> np.ndarray:
    """The links for which filter ``here`` is the smallest that both vectors pass."""
    rows = np.flatnonzero(linked.any(axis=1))
    if not len(rows):
        return linked
    before = [f[f < here] for f in passed_filters(codes, units[rows])]
    names, column = np.unique(np.concatenate(before), return_inverse=True)
    passes = np.zeros((len(rows), len(names)), np.float32)
    passes[np.repeat(np.arange(len(rows)), [len(f) for f in before]), column] = 1
    out = np.zeros_like(linked)
    out[np.ix_(rows, rows)] = linked[np.ix_(rows, rows)] & (passes @ passes.T == 0)
    return out


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    min_cosine: float = MIN_COSINE, cap_rows: int = CAP_ROWS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """(id_col, n_links, component_id, kept) for every row.

    Two rows link if their vectors' cosine is ``min_cosine`` or more, which must
    be positive.  ``component_id`` is the smallest id reachable over links;
    ``kept`` marks the row that has it.  Vectors without a direction (see
    ``vectors.usable``) link with nothing, and so do rows without an id, whose
    component is null.  Rows that repeat a vector are copies and link with each
    other.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    good = F.col("id").isNotNull() & usable(F.col("vector"))
    distinct = stage(rows.filter(good).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
                     .withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")
    size = distinct.agg(F.count(F.lit(1)), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if size[1] != size[2]:
        raise ValueError(f"vectors have between {size[1]} and {size[2]} components")
    filters = filters_for(size[0], size[1] or 1, min_cosine, cap_rows)

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                lists = passed_filters(filters, unit(matrix(part.column(0))))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(lists, pa.list_(pa.int64()))],
                                                 [*part.schema.names, "filters"])

    # Different vectors may share an id, so they are told apart by a key of their own.
    passed = stage(distinct.select("vector", "key", "copies").mapInArrow(
        listed, f"vector {dict(distinct.dtypes)['vector']}, key long, copies long, filters array<long>"), "passed-filters")
    # A filter that keeps many rows is cut into chunks; a row meets every chunk of its filter.
    pairs = passed.select("key", F.explode("filters").alias("filter"))
    chunks = pairs.groupBy("filter").agg(F.ceil(F.count(F.lit(1)) / chunk_rows).cast("int").alias("chunks"))
    wide = pairs.join(chunks.filter("chunks > 1"), "filter").groupBy(F.col("key").alias("_key")).agg(
        F.map_from_entries(F.collect_list(F.struct("filter", "chunks"))).alias("wide"))
    each = passed.join(wide, F.col("key") == F.col("_key"), "left").select(
        "vector", "key", "copies", "wide", F.explode("filters").alias("filter")).select(
        "vector", "key", "copies", "filter", F.coalesce(F.try_element_at("wide", "filter"), F.lit(1)).alias("chunks"))
    cells = each.withColumn("own", F.pmod(F.xxhash64("key"), F.col("chunks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "vector", "key", "copies", "filter", "own", F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        here, low, high = (table[c][0].as_py() for c in ("filter", "low", "high"))
        keys, copies, side = (table[c].to_numpy() for c in ("key", "copies", "own"))
        units = unit(matrix(table["vector"]))
        linked = units @ units.T >= min_cosine
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= side[:, None] != side[None]
        linked = _counted_here(filters, units, linked, here)
        counts = linked @ copies
        some = np.flatnonzero(counts)
        links = _forest(linked, keys)
        return pa.table({"key": pa.array([*keys[some], *(x for x, _ in links)], pa.int64()),
                         "links": pa.array([*counts[some], *[0] * len(links)], pa.int64()),
                         "root": pa.array([*[None] * len(some), *(r for _, r in links)], pa.int64())})

    found = stage(cells.groupBy("filter", "low", "high").applyInArrow(
        compare, "key long, links long, root long"), "vector-links")
    groups = components(found.filter(F.col("root").isNotNull()), "key", "root")
    smallest = groups.join(distinct, F.col("node") == F.col("key")).groupBy("component").agg(F.min("id").alias("component_id"))
    groups = groups.join(smallest, "component").select("node", "component_id")
    counts = found.groupBy(F.col("key").alias("_counted")).agg(F.sum("links").alias("others"))
    known = distinct.join(counts, F.col("key") == F.col("_counted"), "left").join(
        groups, F.col("key") == F.col("node"), "left").select(
        F.col("vector").alias("_vector"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    linked = rows.filter(good).join(known, F.col("vector") == F.col("_vector")).select("id", "n_links", "component_id")
    alone = rows.filter(~good).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                            F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
