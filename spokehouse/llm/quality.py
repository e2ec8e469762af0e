"""Text quality learned from labelled documents.

Words get vectors by random indexing: each word has a fixed sparse random index
vector, and its context vector is the sum of its neighbours' index vectors over
the whole corpus.  A document is the mean of its words' context vectors.  A
small two-layer network turns that into a score, and one temperature, fitted on
rows that the network didn't see, makes the score a calibrated probability.

Words share a table of fixed size by hash, so context sums are a few megabytes
for each task whatever the corpus holds.  The network is fitted on the driver
on a bounded number of labelled documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of the word table, its columns, and index positions that a word sets.
WORDS, WIDTH, SET = 8192, 64, 2
#: The table's rows are summed in blocks.
BLOCK = 256
#: Most labelled documents that the network is fitted on.
TRAINING_ROWS = 20_000
HIDDEN, EPOCHS, SEED = 32, 60, 7
#: Documents pooled at once.
POOLED = 64
#: Rows of a batch that are returned together.
RETURNED = 512
#: Features of a text: its pooled vector and three figures.
FEATURES = WIDTH + 3
_PARTS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


class Words:
    """Numbers words of texts; remembers a bounded number of them."""

    def __init__(self, most: int = 50_000):
        self.known: dict[str, tuple[int, ...]] = {}
        self.most = most

    def __call__(self, text: str | None) -> np.ndarray:
        """The table rows of the text's words, digits and signs, in order."""
        if len(self.known) > self.most:
            self.known.clear()
        parts = (text or "").split()
        for part in set(parts):
            if part not in self.known:
                self.known[part] = tuple(zlib.crc32(x.encode()) % WORDS for x in _PARTS.findall(part))
        return np.fromiter(chain.from_iterable(map(self.known.__getitem__, parts)), np.int64)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each word, the positions that its index vector sets, and their signs."""
    rng = np.random.default_rng(SEED)
    return rng.integers(0, WIDTH, (SET, WORDS)), rng.choice([-1.0, 1.0], (SET, WORDS))


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Context vectors of unit length, from all texts of ``docs``."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, sign = _index_vectors()
        words, sums = Words(), np.zeros(WORDS * WIDTH)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = [words(text.as_py()) for text in batch.column(0)[at:at + 256]]
                row = np.concatenate(rows)
                inside = np.ones(len(row) + 1, bool)
                inside[np.cumsum([0, *map(len, rows)])] = False  # the last word of one text and the first of the next
                left, right = row[:-1][inside[1:-1]], row[1:][inside[1:-1]]
                for word, neighbour in ((left, right), (right, left)):
                    for k in range(SET):
                        sums += np.bincount(word * WIDTH + place[k][neighbour], sign[k][neighbour], WORDS * WIDTH)
        blocks = sums.astype(np.float32).reshape(WORDS // BLOCK, -1)
        yield pa.RecordBatch.from_pydict({"block": list(range(len(blocks))), "sums": [b.tobytes() for b in blocks]})

    def total(table: pa.Table) -> pa.Table:
        sums = sum((np.frombuffer(x.as_py(), np.float32).astype(float) for x in table["sums"]), np.zeros(1))
        return pa.table({"block": table["block"][:1], "sums": [sums.astype(np.float32).tobytes()]})

    schema = "block long, sums binary"
    blocks = docs.select(text_col).mapInArrow(add_up, schema).groupBy("block").applyInArrow(total, schema).collect()
    table = np.zeros((WORDS // BLOCK, BLOCK * WIDTH), np.float32)
    for block in blocks:
        table[block["block"]] = np.frombuffer(block["sums"], np.float32)
    table = table.reshape(WORDS, WIDTH)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def _pooled(texts: pa.Array, words: Words, vectors: np.ndarray) -> np.ndarray:
    """For each text: the mean of its words' vectors, the mean's length, the number of words (logarithm), and the
    share of them that are distinct.  Only ``POOLED`` texts are Python strings at a time."""
    out = []
    for at in range(0, len(texts), POOLED):
        rows = [words(t) for t in texts[at:at + POOLED].to_pylist()]
        n = np.array([len(r) for r in rows], np.float32)[:, None]
        counts = np.stack([np.bincount(r, minlength=WORDS) for r in rows]).astype(np.float32)
        mean = counts @ vectors / np.maximum(n, 1)
        out.append(np.hstack([mean, np.linalg.norm(mean, axis=1, keepdims=True), np.log1p(n),
                              (counts > 0).sum(axis=1, keepdims=True) / np.maximum(n, 1)]))
    return np.vstack(out) if out else np.empty((0, FEATURES), np.float32)


@dataclass
class Network:
    """Two layers over standardised features; ``temperature`` divides the score before it becomes a probability."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def margin(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum((features - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def score(self, features: np.ndarray) -> np.ndarray:
        return _probability(self.margin(features.astype(float)) / self.temperature)


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def fit(features: np.ndarray, labels: np.ndarray) -> Network:
    """A network fitted by Adam on four fifths of the rows, and its temperature on the rest.

    With fewer than ten rows, or one label only, it gives every text the same
    score: the share of label 1, or one half without rows.
    """
    rng = np.random.default_rng(SEED)
    features, labels = features.astype(float), labels.astype(float)
    width = FEATURES
    if len(labels) < 10 or labels.min() == labels.max():
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.001, 0.999)
        return Network(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)),
                                                         np.array([np.log(share / (1 - share))])])
    order = rng.permutation(len(labels))
    check, train = order[:len(order) // 5], order[len(order) // 5:]
    x, y = features[train], labels[train]
    net = Network(x.mean(0), x.std(0) + 1e-6, [rng.normal(0, (2 / width) ** 0.5, (width, HIDDEN)), np.zeros(HIDDEN),
                                               rng.normal(0, (2 / HIDDEN) ** 0.5, (HIDDEN, 1)), np.zeros(1)])
    x = (x - net.mean) / net.scale
    first, second, step = [np.zeros_like(w) for w in net.layers], [np.zeros_like(w) for w in net.layers], 0
    for _ in range(max(EPOCHS, 200_000 // len(x))):
        for rows in np.array_split(rng.permutation(len(x)), len(x) // 256 + 1):
            w1, b1, w2, b2 = net.layers
            hidden = np.maximum(x[rows] @ w1 + b1, 0)
            error = (_probability((hidden @ w2 + b2)[:, 0]) - y[rows])[:, None] / len(rows)
            back = error @ w2.T * (hidden > 0)
            slopes = [x[rows].T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(0)]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope * slope
                net.layers[i] = net.layers[i] - 0.003 * first[i] / (1 - 0.9 ** step) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    margin = net.margin(features[check])

    def loss(temperature: float) -> float:
        p = np.clip(_probability(margin / temperature), 1e-9, 1 - 1e-9)
        return float(-(labels[check] * np.log(p) + (1 - labels[check]) * np.log(1 - p)).mean())

    net.temperature = min(np.geomspace(0.5, 20, 60), key=loss)
    return net


def scorer(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           label_col: str = "quality", training_rows: int = TRAINING_ROWS) -> Callable[[pa.Array], np.ndarray]:
    """A function that scores texts from 0 to 1; higher means that label 1 is likelier.

    Word vectors come from all of ``docs``.  The network is fitted on the
    documents of at most ``training_rows`` rows of ``labels``, chosen by a hash
    of their id; rows with a null id or label are left out.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs, text_col))
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label")).dropna()
    known = known.orderBy(F.xxhash64(F.col("_id").cast("string")), "_label").limit(training_rows)

    def pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            features = _pooled(batch.column(0), words, vectors.value).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([f.tobytes() for f in features], pa.binary()), batch.column(1)],
                                             ["features", "label"])

    # ``known`` is bounded by ``training_rows``.
    rows = docs.join(F.broadcast(known), docs[id_col] == known["_id"]).select(docs[text_col], "_label").mapInArrow(
        pool, "features binary, label double").toPandas()
    rows = rows.sort_values(["features", "label"])
    features = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, FEATURES)
    network = docs.sparkSession.sparkContext.broadcast(fit(features, rows["label"].to_numpy(float)))
    words = []

    def score(texts: pa.Array) -> np.ndarray:
        if not words:
            words.append(Words())
        return network.value.score(_pooled(texts, words[0], vectors.value))

    return score


def scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           label_col: str = "quality", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(id_col, score) for every row of ``docs``.

    A null text scores as an empty one.  Null and repeated ids are kept as they
    are, and other columns are ignored.
    """
    score = scorer(docs, labels, id_col, text_col, label_col, training_rows)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(batch.column(1)), pa.float64())],
                                             ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"id {kind}, score double").withColumnRenamed(
        "id", id_col)


def keep_good(docs: DataFrame, labels: DataFrame, least: float, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    score = scorer(docs, labels, id_col, text_col, label_col, training_rows)
    at = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Whole rows go back in small batches, so that neither side holds a second copy of a large one.
            for first in range(0, batch.num_rows, RETURNED):
                part = batch.slice(first, RETURNED)
                yield part.filter(pa.array(score(part.column(at)) >= least))

    return docs.mapInArrow(run, docs.schema)
