"""Periodic runs of words: passages that repeat themselves at once, over and over.

A run is a longest stretch of words in which every word equals the one
``period`` words before it, for at least two periods.  Loops of a broken
generator, repeated menu entries and stuck templates are such runs.

The words are read once, one by one.  Each time a block of a power of two of
words is complete, a catcher waits at its end for the block to come back within
four times its length.  When it does, the words before it are compared with
those before the block, to find how far back the copy goes.  That tells at which
word the copy will have covered a whole period if it goes on.  If it has by
then, it is a square: something written twice.  From there every appended word
is compared with the one a period before, and all squares met on the way merge
into one run.  The copies of any run hold such a block, whatever its period, so
none is missed.

Long stretches are compared by checksums, and a square is confirmed word by
word.  So a text of n words takes about n log n steps, however repetitive it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run that counts, in words.
LEAST_WORDS = 12
_PRIME = (1 << 61) - 1
_BASE = 1_000_000_007


class Squares:
    """Reads words one after the other and keeps the runs that have ended."""

    def __init__(self, least: int = LEAST_WORDS):
        self.least = least
        # A run has two copies or ``least`` words, so at least half of these equal the word a period before.
        # Any such stretch holds a whole aligned block of this size.
        self.block = 1
        while 4 * self.block - 1 <= (least + 1) // 2:
            self.block *= 2
        self.words: list[bytes] = []
        #: Under a block's last word: where the block ends, and until where it may come back.
        self.waiting: dict[bytes, list[tuple[int, int]]] = {}
        #: First word of each copy that isn't a square yet, by period, and the copies to look at again at each word.
        self.begun: dict[int, int] = {}
        self.due: dict[int, list[int]] = {}
        #: Runs that go on: period, and the first word that equals the one a period before.
        self.open: dict[int, int] = {}
        self.ended: dict[tuple[int, int], int] = {}
        self._hashes, self._powers = [0], [1]

    def append(self, words: Iterable[bytes]) -> None:
        """Read on."""
        text, waiting, going, due, block = self.words, self.waiting, self.open, self.due, self.block
        for at, word in enumerate(words, len(text)):
            text.append(word)
            if going:
                for period in [p for p in going if text[at - p] != word]:
                    self._end(period, at)
            if due and at in due:
                for period in due.pop(at):
                    self._confirm(period, at)
            blocks = waiting.get(word)
            if blocks:
                for end, until in blocks:
                    if at <= until and (block == 1 or text[end - 1] == text[at - 1]):
                        self._compare(end, at)
                if blocks[0][1] < at or len(blocks) > 64:
                    blocks[:] = [b for b in blocks if b[1] > at]
            if not (at + 1) % block:
                size = at + 1 & -at - 1  # of the largest block that ends here
                if blocks is None:
                    waiting[word] = [(at, at + 4 * size - 1)]
                else:
                    blocks.append((at, at + 4 * size - 1))

    def _compare(self, end: int, at: int) -> None:
        """See whether the block that ends at ``end`` has come back, and when its copy would make a square."""
        period = at - end
        for other, first in self.open.items():
            if period % other == 0 and first - other <= end:
                return  # inside a run of this period or a shorter one
        block = self.block
        while block * 4 <= period:
            block *= 2
        begun = self.begun.get(period)
        if begun is not None and self._equal(at, at - begun + 1, period) or not self._equal(at, block, period):
            return
        first = at + 1 - self._copied(at, block, period)
        self.begun[period] = first
        square = first + max(period, self.least - period) - 1
        if square <= at:
            self._confirm(period, at)
        else:
            self.due.setdefault(square, []).append(period)

    def _confirm(self, period: int, at: int) -> None:
        """Open a run if a copy has covered its period."""
        first = self.begun.get(period)
        if first is None or first + max(period, self.least - period) - 1 > at:
            return  # another copy has begun since
        del self.begun[period]
        if self.words[first:at + 1] == self.words[first - period:at + 1 - period]:
            self.open[period] = first

    def _equal(self, end: int, length: int, period: int) -> bool:
        """Whether the ``length`` words up to ``end`` equal those a period before, by checksum if they are many."""
        text, start = self.words, end + 1 - length
        if start < period:
            return False
        if length <= 16:
            return text[start:end + 1] == text[start - period:end + 1 - period]
        hashes, powers = self._hashes, self._powers
        for word in text[len(hashes) - 1:]:
            hashes.append((hashes[-1] * _BASE + hash(word)) % _PRIME)
        while len(powers) <= length:
            powers.append(powers[-1] * _BASE % _PRIME)
        return (hashes[end + 1] - hashes[end + 1 - period]
                - (hashes[start] - hashes[start - period]) * powers[length]) % _PRIME == 0

    def _copied(self, end: int, known: int, period: int) -> int:
        """How many words up to ``end`` equal those a period before; at least ``known`` do."""
        step = 1
        while self._equal(end - known, step, period):
            known += step
            step *= 2
        while step > 1:
            step //= 2
            if self._equal(end - known, step, period):
                known += step
        return known

    def _end(self, period: int, at: int) -> None:
        start = self.open.pop(period) - period
        # What repeats after a period also does after two; the shortest one counts.
        self.ended[start, at] = min(period, self.ended.get((start, at), period))

    def finish(self) -> list[tuple[int, int, int]]:
        """End with the last word read: (start, length, period) of all runs, by start and period."""
        for period in list(self.open):
            self._end(period, len(self.words))
        return sorted(((start, end - start, period) for (start, end), period in self.ended.items()),
                      key=lambda run: (run[0], run[2]))


def find_runs(words: Iterable[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` words, by start and period."""
    squares = Squares(least)
    squares.append(words)
    return squares.finish()


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that only repeat: of each run, the first period stays unless another run drops it."""
    if not runs:
        return words
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        if end > at:
            kept += words[at:max(at, start)]
            at = end
    return kept + words[at:]


def mark_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """(id_col, runs, collapsed) for every row: the text's runs, and its words without their repetitions.

    ``runs`` lists (start, length, period) in words, by start and period.
    Words are parted by ASCII white space and joined by one space in
    ``collapsed``.  A null text has no words.  Null and repeated ids are kept
    as they are, and other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").split()  # bytes are split at ASCII white space only
                runs = find_runs(words, least)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(b" ".join(collapse(words, runs)).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind), pa.array(texts, pa.string())],
                                             ["id", "runs", "collapsed"])

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, runs array<struct<start:long, length:long, period:long>>, collapsed string"
    ).withColumnRenamed("id", id_col)
