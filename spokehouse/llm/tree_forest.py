"""Nearest neighbours by a forest of random-projection trees.

Each tree halves the vectors again and again along random directions.  A query
puts the branches of all trees into one priority queue, ordered by how far it
would have to cross a cut to get there, and visits the best leaves of the whole
forest.  What lies in them is ranked by the exact cosine.

Cuts are fitted on a bounded sample, but every vector is filed in every tree.
Leaves are read in chunks of bounded size, so neither many vectors nor many
queries meet in one task, and a leaf passes on only its best for each query.

How many leaves a query must visit depends on the data.  Vectors without any
structure in 64 dimensions are the hardest: there, the default finds over 95%
of the true neighbours and ranks about half of all vectors for it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.vectors import matrix, unit, usable
from spokehouse.sources.store import stage

NEIGHBOURS = 5
#: Trees, and halvings from root to leaf.
TREES, DEPTH = 8, 6
#: Share of all leaves that a query visits.
VISITED = 0.2
#: Least vectors that the visited leaves of one tree hold, if there are so many: smaller tables are searched in full.
LEAST_VECTORS = 100
#: Most vectors that cuts are fitted on.
SAMPLE_ROWS = 8_192
#: Most vectors, and most queries, of a leaf that meet in one task.
CHUNK_ROWS, CHUNK_QUERIES = 4_000, 2_000
SEED = 5


@dataclass
class Tree:
    """Node ``i`` sends vectors beyond ``cuts[i]`` along ``directions[i]`` to node ``2i + 2``, others to ``2i + 1``."""

    directions: np.ndarray
    cuts: np.ndarray

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), int)
        while len(node) and node[0] < len(self.cuts):
            beyond = np.einsum("ij,ij->i", rows, self.directions[node]) > self.cuts[node]
            node = 2 * node + 1 + beyond
        return node - len(self.cuts)


def grow(sample: np.ndarray, width: int, trees: int = TREES, depth: int = DEPTH) -> list[Tree]:
    """Trees whose cuts are the sample's medians along random directions."""
    rng, forest = np.random.default_rng(SEED), []
    for _ in range(trees):
        directions, cuts = unit(rng.normal(size=(2 ** depth - 1, width))), np.zeros(2 ** depth - 1)
        inside = {0: sample}
        for node in range(len(cuts)):
            rows = inside.pop(node)
            along = rows @ directions[node]
            cuts[node] = np.median(along) if len(rows) else 0
            inside[2 * node + 1], inside[2 * node + 2] = rows[along <= cuts[node]], rows[along > cuts[node]]
        forest.append(Tree(directions, cuts))
    return forest


def visited(forest: list[Tree], query: np.ndarray, leaves: int, sizes: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """The best (tree, leaf) pairs for a query, from one queue over all trees.

    At least ``leaves`` pairs, and so many that those of one tree, which share
    no vectors, hold ``enough`` of them by ``sizes[tree, leaf]``, or all.
    """
    enough, held = min(enough, sizes[0].sum()), np.zeros(len(forest), int)
    margins = [tree.directions @ query - tree.cuts for tree in forest]
    queue, out = [(-np.inf, t, 0) for t in range(len(forest))], []
    while queue and (len(out) < leaves or held.max() < enough):
        far, t, node = heapq.heappop(queue)  # ``far``: the largest distance across a cut on the way, negative inside
        if node >= len(forest[t].cuts):
            out.append((t, node - len(forest[t].cuts)))
            held[t] += sizes[out[-1]]
            continue
        margin = margins[t][node]
        heapq.heappush(queue, (max(far, margin), t, 2 * node + 1))
        heapq.heappush(queue, (max(far, -margin), t, 2 * node + 2))
    return out


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
            neighbours: int = NEIGHBOURS, trees: int = TREES, depth: int = DEPTH, share: float = VISITED) -> DataFrame:
    """(query_id, rank, id_col, score): the nearest rows found for each row that ``is_query`` selects.

    Nearness is the cosine; ties go to the smaller id.  A query isn't its own
    neighbour.  Rows without an id or whose vector has no direction (see
    ``vectors.usable``) take no part.  A repeated id counts once, with its
    first vector in order.  Other columns are ignored.
    """
    rows = vectors.filter(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = stage(rows.groupBy("id").agg(F.min(F.struct("vector", "asks")).alias("r")).select("id", "r.*"), "vectors")
    count, asking, least, most = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.min(F.size("vector")),
                                          F.max(F.size("vector"))).first()
    if least != most:
        raise ValueError(f"vectors have between {least} and {most} components")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    forest = vectors.sparkSession.sparkContext.broadcast(
        grow(unit(matrix(sample["vector"])) if count else np.empty((0, 1)), least or 1, trees, depth))
    leaves = max(1, round(share * trees * 2 ** depth))
    row_chunks = count // (2 ** depth * CHUNK_ROWS) + 1

    kind = dict(rows.dtypes)
    schema = f"id {kind['id']}, vector {kind['vector']}, tree int, leaf int"

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit(matrix(batch.column(1)))
            for t, tree in enumerate(forest.value):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([t] * len(units), pa.int32()), pa.array(
                    tree.leaves(units), pa.int32())], ["id", "vector", "tree", "leaf"])

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros((trees, 2 ** depth), int)
        for batch in batches:
            units = unit(matrix(batch.column(0)))
            for t, tree in enumerate(forest.value):
                sizes[t] += np.bincount(tree.leaves(units), minlength=2 ** depth)
        tree, leaf = np.nonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(tree, pa.int32()), pa.array(leaf, pa.int32()), pa.array(
            sizes[tree, leaf], pa.int64())], ["tree", "leaf", "size"])

    # Of rows with equal vectors, only the smallest ids can be among the nearest.
    equal = Window.partitionBy("vector").orderBy("id")
    candidates = rows.drop("asks").withColumn("nth", F.row_number().over(equal)).filter(
        F.col("nth") <= neighbours + 1).select("id", "vector")
    sizes, enough = np.zeros((trees, 2 ** depth), int), max(LEAST_VECTORS, neighbours + 1)
    for r in candidates.select("vector").mapInArrow(measure, "tree int, leaf int, size long").groupBy("tree", "leaf").agg(
            F.sum("size").alias("size")).collect():
        sizes[r["tree"], r["leaf"]] = r["size"]
    query_chunks = int(asking * max(share, min(1, enough / max(1, sizes[0].sum())))) // CHUNK_QUERIES + 1

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = [visited(forest.value, q, leaves, sizes, enough) for q in unit(matrix(part.column(1)))]
                row = np.repeat(np.arange(len(found)), [len(f) for f in found])
                tree, leaf = np.array([x for f in found for x in f], int).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in part.columns), pa.array(
                    tree, pa.int32()), pa.array(leaf, pa.int32())], ["id", "vector", "tree", "leaf"])

    def rank(cell: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if cell.num_rows and queries.num_rows:
            ids, asked = cell["id"].to_numpy(), queries["id"].to_numpy()
            own, other = unit(matrix(cell["vector"])), unit(matrix(queries["vector"]))
            for i, scores in enumerate(other @ own.T):
                scores[ids == asked[i]] = -np.inf
                limit = np.partition(scores, -neighbours)[-neighbours] if len(scores) > neighbours else -2.0
                near = np.flatnonzero(scores >= max(limit, -2.0) - 1e-9)
                # Summed in one order for all rows, so that equal vectors get equal scores.
                exact = (own[near] * other[i]).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:neighbours]
                out += [(asked[i], ids[near[b]], exact[b]) for b in best]
        return pa.table({"query_id": pa.array([x for x, _, _ in out], cell["id"].type),
                         "id": pa.array([x for _, x, _ in out], cell["id"].type),
                         "score": pa.array([x for _, _, x in out], pa.float64())})

    queries = rows.filter("asks").select("id", "vector")
    cell = ["tree", "leaf", "row_chunk", "query_chunk"]
    chunk = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    filed = candidates.mapInArrow(file, schema).withColumn("row_chunk", chunk(row_chunks)).withColumn(
        "query_chunk", every(query_chunks))
    asked = queries.mapInArrow(ask, schema).withColumn("query_chunk", chunk(query_chunks)).withColumn(
        "row_chunk", every(row_chunks))
    found = filed.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(
        rank, f"query_id {kind['id']}, id {kind['id']}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(best)).filter(F.col("rank") <= neighbours).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
