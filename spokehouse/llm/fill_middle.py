"""Fill-in-the-middle training texts: the middle of a document moves to its end.

A model that reads the prefix and the suffix first learns to write what lies
between them.  Each document is cut in two places between units, which are
whole words of A to Z and single other characters.  The cuts and the order are
drawn from a checksum of the document's id, so that a rerun gives the same texts.

Texts are kept as UTF-8 bytes.  Most characters take one byte, so only the
others are recorded: their places and how many more bytes they take.  Between
them, places in characters and in bytes run in step, and a binary search gives
the difference.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.  A text that holds one of them stays as it is.
MARKS = ("<P>", "<S>", "<M>")
#: Of 100 documents, how many are cut, and of 100 of those, how many start with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class Places:
    """Places of a UTF-8 text in characters and in bytes, from an index of its multibyte characters."""

    def __init__(self, data: np.ndarray):
        heads = np.flatnonzero(data >= 0xC0)
        head = data[heads]
        more = 1 + (head >= 0xE0) + (head >= 0xF0)
        #: Bytes beyond one for each character, up to and with each multibyte character.
        self.excess = np.concatenate([[0], np.cumsum(more)])
        self.in_bytes = heads
        self.in_characters = heads - self.excess[:-1]

    def characters(self, at):
        """How many characters begin before the bytes ``at``, which lie between characters."""
        return at - self.excess[np.searchsorted(self.in_bytes, at)]

    def bytes(self, at):
        """Where the characters ``at`` begin, in bytes."""
        return at + self.excess[np.searchsorted(self.in_characters, at)]


def unit_starts(data: np.ndarray, places: Places) -> np.ndarray:
    """The first character of each unit of a text."""
    if not len(data):
        return np.empty(0, int)
    letter = _LETTER[data]
    start = ~letter
    start[0] = True
    start[1:] |= ~letter[:-1]
    start &= (data & 0xC0) != 0x80  # no unit begins inside a character
    return places.characters(np.flatnonzero(start))


def rearrange(text: bytes, first: int, second: int, suffix_first: bool | None,
              marks: tuple[str, str, str] = MARKS) -> tuple[int, str, int | None, int | None, bytes]:
    """(units, form, characters in the prefix, in the middle, new text).

    ``first`` and ``second`` are draws: a text of n units is cut at their
    remainders modulo n + 1.  ``suffix_first`` of None leaves the text as it
    is, and so does an empty text or one that holds a mark; its form is plain.
    """
    data = np.frombuffer(text, np.uint8)
    places = Places(data)
    starts = unit_starts(data, places)
    units = len(starts)
    prefix, suffix, middle = (m.encode() for m in marks)
    if suffix_first is None or not text or any(m in text for m in (prefix, suffix, middle)):
        return units, "plain", None, None, text
    cuts = np.sort([first % (units + 1), second % (units + 1)])
    a, b = np.append(starts, places.characters(len(data)))[cuts].tolist()
    at, end = places.bytes(np.array([a, b])).tolist()
    before, between, after = text[:at], text[at:end], text[end:]
    if suffix_first:
        return units, "spm", a, b - a, b"".join([suffix, after, prefix, before, middle, between])
    return units, "psm", a, b - a, b"".join([prefix, before, suffix, after, middle, between])


def draws(id_col: str = "doc_id", seed: int = 1, cut: int = CUT_PERCENT,
          suffix_first: int = SUFFIX_FIRST_PERCENT) -> tuple[Column, Column, Column]:
    """Two draws for the cuts, and whether the suffix comes first; null: no cut.

    All are unsigned numbers from one checksum of the seed and the id, eight hexadecimal digits each.
    """
    checksum = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring(checksum, 8 * i + 1, 8), 16, 10).cast("long")
    return number(0), number(1), F.when(number(2) % 100 < cut, number(3) % 100 < suffix_first)


def fill_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                cut: int = CUT_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT,
                marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """(id_col, units, form, prefix_chars, middle_chars, output) for every row.

    The form is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or
    plain.  A null text counts as an empty one.  Repeated rows and null ids are
    kept, and other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            rows = [rearrange(text.as_py() or b"", *drawn, marks) for text, *drawn in zip(
                texts, *(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            units, form, before, middle, output = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(units, pa.int64()), pa.array(form, pa.string()), pa.array(before, pa.int64()),
                pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["id", "units", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[id_col].dataType.simpleString()
    first, second, order = draws(id_col, seed, cut, suffix_first)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), first.alias("first"),
                       second.alias("second"), order.alias("suffix_first")).mapInArrow(
        run, f"id {kind}, units long, form string, prefix_chars long, middle_chars long, output string"
    ).withColumnRenamed("id", id_col)


def restored(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of a rearranged one."""
    text = F.col(output)
    prefix, suffix, middle = marks

    def between(start: str, end: str | None) -> Column:
        at = F.instr(text, start) + len(start)
        return F.substring(text, at, F.instr(text, end) - at if end else F.length(text))

    return (F.when(F.col(form) == "psm", F.concat(between(prefix, suffix), between(middle, None), between(suffix, middle)))
            .when(F.col(form) == "spm", F.concat(between(prefix, middle), between(middle, None), between(suffix, prefix)))
            .otherwise(text))
