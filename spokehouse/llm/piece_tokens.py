"""Encoding with a merge-type piece vocabulary through a table of prefixes, and decoding.

Such a vocabulary joins neighbouring characters, and then pieces, best score
first.  The result for a text can be had without replaying the merges: two
tokens may stand side by side in a result exactly if their own text gives just
these two.  So each prefix of a text has one possible last token: the one that
ends there and may follow the last token of the prefix before it.  An automaton
finds the pieces that end at each place, the table keeps one token for each
prefix, and the tokens are read off backwards.  This takes time in proportion to
the text, however long a word is.

No piece goes on after the end of a word, so words are encoded apart, and
frequent ones are remembered from one task to the next.  Characters outside the
vocabulary are spelled in bytes.
"""

from __future__ import annotations

import codecs
import functools
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.tokens import vocabulary_file

VOCABULARY = "piece_bpe_32k.model"
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
#: Words that a Python worker remembers before it drops those that it hasn't met for as many others.
REMEMBERED = 100_000
#: Pairs of tokens that it remembers to fit together or not.
REMEMBERED_PAIRS = 500_000
#: Longest word worth remembering.
LONGEST_REMEMBERED = 100
#: Ids in one batch of results, unless a single text has more.
BATCH_IDS = 250_000
#: Texts decoded at once.
DECODED = 256

_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_LAST = float("inf")

# Bytes that form no character decode to one mark each.
codecs.register_error("mark_each_byte", lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1))


class Contents:
    """What each id stands for; all that decoding needs."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        ids = range(processor.get_piece_size())
        self.bytes = {int(processor.id_to_piece(i)[1:-1], 16): i for i in ids if processor.is_byte(i)}
        self.content = [b"" if processor.is_control(i) or processor.is_unknown(i)
                        else processor.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, i in self.bytes.items():
            self.content[i] = bytes([byte])

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space before its first word."""
        text = b"".join(map(self.content.__getitem__, ids)).decode(errors="mark_each_byte")
        # A space that is spelled as a byte was not put there by the encoder.
        return text[1:] if text.startswith(" ") and next(i for i in ids if self.content[i]) != self.bytes.get(32) else text


class Pieces(dict):
    """The ids of each word asked for, by the prefix table."""

    def __init__(self, model: bytes):
        super().__init__()
        self.older: dict[str, tuple[int, ...]] = {}
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        special = lambda i: processor.is_control(i) or processor.is_unknown(i)
        contents = Contents(processor)
        self.bytes, self.decode = contents.bytes, contents.decode
        ids = {processor.id_to_piece(i): i for i in range(size) if not special(i) and not processor.is_byte(i)}
        if any(re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", piece) for piece in ids):
            raise ValueError("the vocabulary has pieces that go on after the end of a word")
        if not set("".join(ids)) <= set(ids):
            raise ValueError("the vocabulary lacks a character of one of its pieces")
        # Merges are done in ascending order of cost.
        self.cost = {piece: -processor.get_score(i) for piece, i in ids.items()}
        self.length, self.steps, self.automaton = [0] * size, [None] * size, ahocorasick.Automaton()
        for piece, i in ids.items():
            steps = self._merge(piece)
            if steps:  # a piece that its own text never gives is no token of any text
                self.length[i], self.steps[i] = len(piece), steps
                self.automaton.add_word(piece, (i, len(piece), {}))  # with the tokens that were tried before it
        self.automaton.make_automaton()

    def _merge(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """The costs of the merges that build a piece, in order, and its first and last part before each of them."""
        parts, costs, first, last = list(piece), [], [], []
        while True:
            first.append(parts[0])
            last.append(parts[-1])
            merges = [(self.cost[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.cost]
            if not merges:
                break
            cost, at = min(merges)
            costs.append(cost)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (costs + [_LAST], first, last) if len(parts) == 1 else None

    def _fit(self, before: int, after: int) -> bool:
        """Whether the text of two tokens gives these two: no merge joins them while each is built."""
        (costs, _, ends), (next_costs, starts, _) = self.steps[before], self.steps[after]
        at = next_at = 0
        while True:
            own, next_own = costs[at], next_costs[next_at]
            across = self.cost.get(ends[at] + starts[next_at])
            # Of equal costs, the leftmost merge comes first.
            if across is not None and across < own and across <= next_own:
                return False
            if own is _LAST and next_own is _LAST:
                return True
            if own <= next_own:
                at += 1
            else:
                next_at += 1

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The ids of one word of any length."""
        table, length = [-1] * (len(word) + 1), self.length
        for end, (token, size, fits) in self.automaton.iter(word):  # by end
            if table[end + 1] < 0:
                before = table[end + 1 - size]
                if before >= 0:
                    fit = fits.get(before)
                    if fit is None:
                        fit = fits[before] = self._fit(before, token)
                    if not fit:
                        continue
                table[end + 1] = token
        ids, at = [], len(word)
        while at:
            token = table[at]
            if token >= 0:
                ids.append(token)
                at -= length[token]
            else:
                at -= 1
                ids += [self.bytes[b] for b in reversed(word[at].encode())]
        return tuple(reversed(ids))

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.older.pop(word, None) or self.encode_word(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
                pairs = [fits for _, _, fits in self.automaton.values()]
                if sum(map(len, pairs)) > REMEMBERED_PAIRS:
                    for fits in pairs:
                        fits.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, which gets a space before its first word."""
        ids: list[int] = []
        if text:
            for word in _WORD.findall(SPACE + text.replace(" ", SPACE)):
                ids += self[word]
        return ids


@functools.lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    """The vocabulary's pieces; a Python worker keeps them and their words from one task to the next."""
    return Pieces(model)


@functools.lru_cache(maxsize=2)
def contents(model: bytes) -> Contents:
    """What the vocabulary's ids stand for, without the tables that only encoding needs."""
    return Contents(sentencepiece.SentencePieceProcessor(model_proto=model))


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str = VOCABULARY,
           folder: str | None = None) -> DataFrame:
    """(id_col, ids) for every row: the token ids of the whole text, without marks for its begin and end.

    A null or empty text has no ids.  Null and repeated ids are kept as they
    are, and other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(vocabulary_file(vocabulary, folder))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces(model.value)
        for batch in batches:
            done, found, ends = 0, [], [0]
            for row, text in enumerate(batch.column(1), 1):
                found.append(np.array(table.encode(text.as_py()), np.int32))
                ends.append(ends[-1] + len(found[-1]))
                if ends[-1] >= BATCH_IDS or row == batch.num_rows:
                    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, row - done), ids], ["id", "ids"])
                    done, found, ends = row, [], [0]

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, id_col: str = "doc_id", vocabulary: str = VOCABULARY,
           folder: str | None = None) -> DataFrame:
    """(id_col, ids, decoded): the text that each row's ``ids`` stand for; null ids stand for none."""
    model = encoded.sparkSession.sparkContext.broadcast(vocabulary_file(vocabulary, folder))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = contents(model.value).decode
        for batch in batches:
            for first in range(0, batch.num_rows, DECODED):
                keys, ids = batch.slice(first, DECODED).columns
                flat, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().fill_null(0).to_numpy()).tolist()
                texts = [text_of(flat[a:b].tolist()) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([keys, ids, pa.array(texts, pa.string())], ["id", "ids", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(F.col(id_col).alias("id"), "ids").mapInArrow(
        run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)
