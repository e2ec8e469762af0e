"""Near-duplicate texts by SimHash, with pigeonring filtering.

A text's fingerprint has 64 bits; a bit is set if more than half of the hashes
of its word shingles set it.  Texts link if their fingerprints differ in at
most ``max_bits`` bits.

Pairs are found without comparing all fingerprints.  The 64 bits lie on a ring
of ``max_bits + 1`` segments.  If two fingerprints differ in at most
``max_bits`` bits, the ring has a segment from which on every chain of ``n``
consecutive segments differs in at most ``n - 1`` bits, its proportional share.
So the first segment is equal and the next differs in at most one bit: a join
on both segments, with one side listing each one-bit change, finds every pair.
Longer chains are then checked before the whole distance.

Equal fingerprints are merged before the join.  A fingerprint has no more than
2,080 others within two bits, so a large group of copies can't make all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.graph import components
from spokehouse.sources.store import stage

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint, unsigned.

    A to Z are lower-cased and words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle; a text without words is 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    for part in np.array_split(hashes, n // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) for every row; the fingerprint is a signed long with the same bits."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64,
                               batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"id {kind}, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment of the ring."""
    cuts = [round(i * 64 / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:])]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _keys(fp: Column, max_bits: int, changes: bool) -> Column:
    """One (start, bits of two consecutive segments) for each start on the ring.

    With ``changes``, also each with one bit of the second segment changed.
    """
    ring = _segments(max_bits)
    out = []
    for start, (lo, width) in enumerate(ring):
        next_lo, next_width = ring[(start + 1) % len(ring)]
        mask = ((1 << width) - 1) << lo | ((1 << next_width) - 1) << next_lo
        both = fp.bitwiseAND(F.lit(_signed(mask)))
        flips = [0, *(1 << (next_lo + i) for i in range(next_width if changes else 0))]
        out += [F.struct(F.lit(start).alias("start"), both.bitwiseXOR(F.lit(_signed(f))).alias("bits")) for f in flips]
    return F.explode(F.array(*out))


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` has one row (id, fingerprint) per distinct fingerprint.  A pair
    may come more than once.
    """
    left = prints.select(F.col("id").alias("a"), F.col("fingerprint").alias("fa"),
                         _keys(F.col("fingerprint"), max_bits, True).alias("k")).select("a", "fa", "k.*")
    right = prints.select(F.col("id").alias("b"), F.col("fingerprint").alias("fb"),
                          _keys(F.col("fingerprint"), max_bits, False).alias("k")).select("b", "fb", "k.*")
    differ = F.col("fa").bitwiseXOR(F.col("fb"))
    close = (F.col("fa") < F.col("fb")) & (F.bit_count(differ) <= max_bits)
    ring = _segments(max_bits)
    for chain in range(3, len(ring)):
        masks = []
        for start in range(len(ring)):
            parts = [ring[(start + i) % len(ring)] for i in range(chain)]
            masks.append(F.lit(_signed(sum(((1 << w) - 1) << lo for lo, w in parts))))
        here = F.element_at(F.array(*masks), F.col("start") + 1)
        close = (F.bit_count(differ.bitwiseAND(here)) < chain) & close
    return left.join(right, ["start", "bits"]).filter(close).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id_col, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest id
    reachable over links, the row's own included.  Null and empty texts share
    fingerprint 0.  A repeated row is a copy of itself.  A row without an id
    gets the component of its fingerprint, which is null if no row with an id
    shares it.  Other columns of ``docs`` are ignored.
    """
    if not 1 <= max_bits <= 15:
        raise ValueError("max_bits must lie between 1 and 15")
    prints = stage(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "simhash-distinct")
    groups = components(similar_fingerprints(distinct.dropna(), max_bits), "a", "b")
    known = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(known, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id.

    Of rows that repeat that id, one stays.  Rows without an id stay as they are.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    keep = groups.filter(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("_keep")).distinct()
    row = docs.select(F.col(id_col).alias("_id"), F.struct("*").alias("_row"))
    kept = row.join(keep, F.col("_id") == F.col("_keep"), "left_semi").groupBy("_id").agg(F.first("_row").alias("_row"))
    return kept.select("_row.*").unionByName(docs.filter(F.col(id_col).isNull()))
