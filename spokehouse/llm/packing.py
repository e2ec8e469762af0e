"""Packing of tokenised documents into sequences of one length with little padding.

Each document is cut at every full sequence.  Full pieces are sequences of
their own; the rest of each document is cut into a few even parts, which are
packed with others'.  Smaller parts leave less padding but spread a document
over more sequences.  The parts are dealt out in even blocks, and each block is split by the Karmarkar-Karp
differencing method: partial partitions are merged, the most uneven two first,
so that the fullest windows of one meet the emptiest of the other.  The windows
come out nearly equal.  Whenever the fullest exceeds a sequence's length, the
block is split again into more windows.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm import tokens
from spokehouse.sources.store import stage

VOCABULARY = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
#: Most tokens in a part of a document's rest.  With 256, about 0.5% of the tokens are padding; with 1,024, 4%.
PART_TOKENS = 256
#: Parts that are balanced against each other.
BLOCK_PIECES = 1000


def difference(lengths: list[int], windows: int) -> list[list[int]]:
    """Items split into ``windows`` groups of nearly equal sums (Karmarkar-Karp differencing)."""
    # A partial partition lists its non-empty groups, fullest first; the others are empty.
    heap = [(-n, i, [(n, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - windows)
        apart = len(a) - shared, len(b) - shared
        merged = a[:apart[0]] + b[:apart[1]]
        merged += [(x + y, p + q) for (x, p), (y, q) in zip(a[apart[0]:], reversed(b[apart[1]:]))]
        merged.sort(key=lambda group: -group[0])
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heappush(heap, (-spread, order, merged))
        order += 1
    return [items for _, items in heap[0][2]] if heap else []


def windows_for(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items in near-equal windows, none over ``capacity``; no item may exceed it."""
    total = sum(lengths)
    windows = -(-total // capacity)
    while True:
        groups = difference(lengths, windows)
        fullest = max((sum(lengths[i] for i in g) for g in groups), default=0)
        if fullest <= capacity:
            return groups
        # Leave room in the mean window for what the fullest has above it.
        room = capacity - max(1, int(fullest - total / windows))
        windows = min(len(lengths), max(windows + 1, -(-total // room) if room > 0 else 0))


def _cuts(tokens_in_document: int, length: int, part: int) -> list[int]:
    """Where pieces start, and the document's end."""
    whole = tokens_in_document // length * length
    rest = tokens_in_document - whole
    parts = -(-rest // part)
    return [*range(0, whole, length), *(whole + rest * i // parts for i in range(parts)), tokens_in_document]


def cut(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str = VOCABULARY,
        folder: str | None = None, length: int = SEQUENCE_TOKENS, part: int = PART_TOKENS,
        with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``length`` tokens: (id_col, start, length, ids_crc32, doc_tokens[, ids]).

    A document's tokens end with an end mark, so a null or empty text has one.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(tokens.vocabulary_file(vocabulary, folder))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.ordinary_encoder(ranks.value)
        for batch in batches:
            owner, start, size, crc, total, pieces = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
                cuts = _cuts(len(ids), length, part)
                for at, end in zip(cuts, cuts[1:]):
                    piece = ids[at:end]
                    owner.append(row)
                    start.append(at)
                    size.append(len(piece))
                    crc.append(zlib.crc32(piece.tobytes()))
                    total.append(len(ids))
                    if with_ids:
                        pieces.append(piece.astype(np.int32))
            columns = [batch.column(0).take(pa.array(owner, pa.int64())), *(
                pa.array(x, pa.int64()) for x in (start, size, crc, total))]
            if with_ids:
                columns.append(pa.array(pieces, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    ).withColumnRenamed("id", id_col)


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str = VOCABULARY,
         folder: str | None = None, length: int = SEQUENCE_TOKENS, part: int = PART_TOKENS,
         with_ids: bool = True) -> DataFrame:
    """The pieces of ``cut`` with their place: sequence_id, and offset in that sequence.

    Every row of ``docs`` is packed whole, repeated rows and null ids included;
    other columns are ignored.
    """
    pieces = stage(cut(docs, id_col, text_col, vocabulary, folder, length, part, with_ids).withColumn(
        "piece", F.monotonically_increasing_id()), "pieces")
    whole = pieces.filter(F.col("length") == length).withColumns(
        {"sequence_id": F.col("piece") * 2, "offset": F.lit(0).cast("long")}).drop("piece")
    parts = pieces.filter(F.col("length") < length)
    blocks = parts.count() // BLOCK_PIECES + 1

    def place(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("piece", ignore_index=True)
        lengths, keys = block["length"].tolist(), block["piece"].tolist()
        sequence, offset = [0] * len(block), [0] * len(block)
        for group in windows_for(lengths, length):
            at = 0
            for i in group:
                sequence[i], offset[i] = 2 * keys[group[0]] + 1, at
                at += lengths[i]
        return block.assign(sequence_id=sequence, offset=offset).drop(columns=["piece", "block"])

    packed = parts.withColumn("block", F.pmod(F.xxhash64("piece"), F.lit(blocks))).groupBy("block").applyInPandas(
        place, whole.schema)
    return whole.unionByName(packed)
