"""Byte-level BPE over a corpus in which every distinct word is encoded once.

Texts are split into words by the vocabulary's pattern.  Each chunk of
documents lists its distinct words, the lists are dealt out by word over the
whole corpus, and each distinct word is encoded once there.  Its ids return to
the chunks that hold it, where the texts are put together by position.

What is shuffled is small: a word travels once for each chunk it occurs in,
not once for each occurrence, and a position is a number in its chunk's list,
where most frequent words have small numbers.  No word is hot, however frequent.
Decoding looks ids up in the table of token bytes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm import tokens

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Characters of text whose words are listed together.
CHUNK_SIZE = 4 << 20
#: Chunks of text for each group of words.  Every chunk sends a list to every group, so there should be few groups;
#: what one holds, less than a tenth of this much text, has to fit in a task.
CHUNKS_PER_GROUP = 4


def _pack(numbers: np.ndarray) -> bytes:
    """Unsigned numbers, first all lowest bytes, then the next ones: the high bytes are mostly zero."""
    return zlib.compress(np.ascontiguousarray(np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _chunks(batches: Iterable[pa.RecordBatch], chunk_size: int) -> Iterator[tuple[int, list, list[str]]]:
    """(chunk number, ids, texts), unique over all tasks and the same whenever a partition is read again."""
    number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            ids.append(key)
            texts.append(text)
            size += len(text)
            if size >= chunk_size:
                yield number, ids, texts
                number, ids, texts, size = number + 1, [], [], 0
    if ids:
        yield number, ids, texts


def _gather(values: np.ndarray, start: np.ndarray, length: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``values[start[i]:start[i] + length[i]]`` for each ``i`` of ``at``, joined."""
    n = length[at]
    ends = np.cumsum(n)
    return values[np.repeat(start[at] - ends + n, n) + np.arange(ends[-1] if len(n) else 0)]


def _words(units: Iterable) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of distinct units, by first appearance, which puts most frequent words first.

    Also the numbers of all units' words, joined, and where each unit's begin
    and how many they are.
    """
    number, places, lengths = defaultdict(count().__next__), [], []
    for unit in units:
        words = tokens.split_unit(unit)
        places += map(number.__getitem__, words)
        lengths.append(len(words))
    lengths = np.array(lengths, int)
    return list(number), np.array(places, int), np.cumsum(lengths) - lengths, lengths


def _groups(words: list[str], groups: int) -> tuple[list[bytes], np.ndarray]:
    """The words' bytes and the group that encodes each."""
    raw = [w.encode() for w in words]
    return raw, np.fromiter((zlib.crc32(w) % groups for w in raw), np.int64, len(raw))


def _checksum(raw: list[bytes]) -> int:
    """Tells whether two reads of a chunk gave the same words in the same order."""
    return zlib.crc32(b"\0".join(raw))


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str = VOCABULARY,
           folder: str | None = None, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """(id_col, ids) for every row: the token ids of the whole text.

    A null text has no ids.  Null and repeated ids are kept as they are, and
    other columns are ignored.  ``docs`` is read twice and must hold the same
    rows in the same partitions each time, as tables read from files do.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(tokens.vocabulary_file(vocabulary, folder))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(size // (chunk_size * CHUNKS_PER_GROUP)) + 1

    def list_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, texts in _chunks(batches, chunk_size):
            units = {}
            for text in texts:
                units.update(dict.fromkeys(tokens.units(text)))
            raw, group = _groups(_words(units)[0], groups)
            order, checksum = np.argsort(group, kind="stable"), _checksum(raw)
            ends = np.searchsorted(group[order], np.arange(groups), "right")
            for g, own in enumerate(np.split(order, ends[:-1])):
                if len(own):
                    data = [raw[i] for i in own]
                    yield pa.RecordBatch.from_pydict({
                        "word_group": [g], "chunk": [number], "checksum": [checksum], "lengths": [_pack([len(w) for w in data])],
                        "words": [zlib.compress(b"".join(data), 1)]})

    def encode_words(table: pa.Table) -> pa.Table:
        encoder, known, out = tokens.word_encoder(ranks.value), {}, []
        for lengths, words in zip(table["lengths"], table["words"]):
            data, at, found = zlib.decompress(words.as_py()), 0, []
            for end in np.cumsum(_unpack(lengths.as_py())).tolist():
                word, at = data[at:end], end
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = encoder.encode_ordinary(word.decode())
                found.append(ids)
            out.append((_pack([len(x) for x in found]), _pack(list(chain.from_iterable(found)))))
        return pa.table({"chunk": table["chunk"], "word_group": table["word_group"], "checksum": table["checksum"],
                         "lengths": pa.array([a for a, _ in out], pa.binary()),
                         "ids": pa.array([b for _, b in out], pa.binary())})

    def place_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids, texts in _chunks(batches, chunk_size):
            number = defaultdict(count().__next__)
            numbers = [np.fromiter(map(number.__getitem__, tokens.units(t)), np.int32) for t in texts]
            words, *places = _words(number)
            texts = [_pack(_gather(*places, at)) for at in numbers]
            raw, group = _groups(words, groups)
            head = _pack([_checksum(raw), *group])
            for at in range(0, len(ids), 1000):
                part = ids[at:at + 1000]
                yield pa.RecordBatch.from_arrays([
                    pa.array([chunk] * len(part)), pa.array(part, id_type), pa.array(texts[at:at + 1000], pa.binary()),
                    pa.array([None if at or i else head for i in range(len(part))], pa.binary())],
                    ["chunk", "id", "places", "word_groups"])

    def reassemble(placed: pa.Table, encoded: pa.Table) -> pa.Table:
        head = _unpack(next(x for x in placed["word_groups"].to_pylist() if x is not None))
        checksum, group = int(head[0]), head[1:]
        encoded = encoded.sort_by("word_group")
        read = lambda name: np.concatenate([np.empty(0, "<u4"), *(_unpack(x.as_py()) for x in encoded[name])]).astype(int)
        lengths, ids = read("lengths"), read("ids")
        if len(lengths) != len(group) or set(encoded["checksum"].to_pylist()) - {checksum}:
            raise RuntimeError("a second read of the documents gave other rows; write them to a table first")
        # The lists come group by group; words of one group keep their order.
        order = np.argsort(group, kind="stable")
        start, length = np.empty(len(group), int), np.empty(len(group), int)
        start[order], length[order] = np.cumsum(lengths) - lengths, lengths
        ends, out = [0], []
        for places in placed["places"]:
            out.append(_gather(ids, start, length, _unpack(places.as_py())).astype(np.int32))
            ends.append(ends[-1] + len(out[-1]))
        values = pa.array(np.concatenate(out))
        return pa.table({"id": placed["id"], "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)})

    from pyspark.sql.pandas.types import to_arrow_type

    kind, id_type = rows.schema["id"].dataType.simpleString(), to_arrow_type(rows.schema["id"].dataType)
    encoded = rows.mapInArrow(list_words, "word_group long, chunk long, checksum long, lengths binary, words binary").groupBy(
        "word_group").applyInArrow(encode_words, "chunk long, word_group long, checksum long, lengths binary, ids binary")
    placed = rows.mapInArrow(place_words, f"chunk long, id {kind}, places binary, word_groups binary")
    return placed.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(
        reassemble, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, id_col: str = "doc_id", vocabulary: str = VOCABULARY,
           folder: str | None = None) -> DataFrame:
    """(id_col, ids, decoded): the bytes that each row's ``ids`` stand for; null ids stand for none."""
    ranks = encoded.sparkSession.sparkContext.broadcast(tokens.vocabulary_file(vocabulary, folder))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {i: b for b, i in tokens.token_bytes(ranks.value).items()}
        for batch in batches:
            flat, ends = batch.column(1).flatten().to_numpy(), np.cumsum(
                batch.column(1).value_lengths().fill_null(0).to_numpy()).tolist()
            decoded = [b"".join(map(table.__getitem__, flat[a:b].tolist())) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(decoded, pa.binary())],
                                             ["id", "ids", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(F.col(id_col).alias("id"), "ids").mapInArrow(
        run, f"id {kind}, ids array<int>, decoded binary").withColumnRenamed("id", id_col)
