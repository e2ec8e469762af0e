"""Token counts of documents under a unigram model, computed once for each shared prefix.

A text's tokens are its likeliest split into pieces of the vocabulary.  The
likeliest split of a word's prefix is the same in every word that begins with
it.  So each Python worker puts the distinct words it meets into a trie, which it
keeps from one task to the next, and every node holds the forward score and
token count of its prefix: a new word costs only the characters that no earlier
word had.  Repeated words are looked up.  Very long words are scored by the same
rule without being stored.

The vocabulary lists its pieces by rank, and a piece's probability follows its
rank by Zipf's law.  Characters outside the vocabulary are spelled in bytes.
"""

from __future__ import annotations

import functools
import math
import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.tokens import vocabulary_file

VOCABULARY = "piece_bpe_32k.model"
#: Nodes of a worker's trie before it starts afresh.
MOST_NODES = 2_000_000
#: Characters of the longest word that is put into the trie.
LONGEST_STORED = 200
SPACE = "▁"
#: No piece has a space after another character, or a line end.
_WORD = re.compile(r"\n| *[^ \n]+| +")


@functools.lru_cache(maxsize=2)
def piece_scores(model: bytes) -> tuple[dict[str, float], float]:
    """Log-probability of each piece, and of a byte."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = processor.get_piece_size()
    total = math.log(sum(1 / rank for rank in range(1, size + 1)))
    score = lambda i: -math.log(i + 1) - total
    plain = (i for i in range(size) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i)))
    scores = {processor.id_to_piece(i).replace(SPACE, " "): score(i) for i in plain}
    return scores, min((score(i) for i in range(size) if processor.is_byte(i)), default=score(size))


class Trie(dict):
    """(tokens, log-probability) of each word asked for; a new word is put into the trie first.

    A node is [score, tokens, children]: of the likeliest split of its prefix,
    and of splits equally likely the one with the fewest tokens.
    """

    def __init__(self, pieces: dict[str, float], byte: float, most_nodes: int = MOST_NODES):
        super().__init__()
        self.byte, self.most_nodes = byte, most_nodes
        self.longest = max(map(len, pieces), default=0)
        # Every ending of a piece, with the score of those that are pieces themselves.
        self.endings = dict.fromkeys(piece[i:] for piece in pieces for i in range(len(piece))) | pieces
        self.root, self.nodes = [0.0, 0, None], 0

    def __missing__(self, word: str) -> tuple[int, float]:
        if len(word) > LONGEST_STORED:
            return self._slide(word)
        if self.nodes > self.most_nodes:
            self.clear()
            self.root, self.nodes = [0.0, 0, None], 0
        found = self[word] = self._insert(word)
        return found

    def _next(self, word: str, end: int, before: Sequence[list]) -> list:
        """The node of the first ``end`` characters; those of shorter prefixes come ``before``, the longest last."""
        endings, (score, tokens, _) = self.endings, before[-1]
        size = 1 if word[end - 1] < "\x80" else len(word[end - 1].encode())
        best, count = score + size * self.byte, tokens + size
        for length in range(1, end + 1):
            piece = endings.get(word[end - length:end], False)
            if piece is False:  # no piece ends like this, nor with more before it
                break
            if piece is not None:
                score, tokens, _ = before[-length]
                score += piece
                if score > best or score == best and tokens + 1 < count:
                    best, count = score, tokens + 1
        return [best, count, None]

    def _insert(self, word: str) -> tuple[int, float]:
        node = self.root
        path = [node]
        for end, character in enumerate(word, 1):
            children = node[2]
            if children is None:
                children = node[2] = {}
            node = children.get(character)
            if node is None:
                node = children[character] = self._next(word, end, path)
                self.nodes += 1
            path.append(node)
        return node[1], node[0]

    def _slide(self, word: str) -> tuple[int, float]:
        """The same for a long word, of which only the prefixes within a piece's length are kept."""
        path = deque([[0.0, 0, None]], maxlen=self.longest + 1)
        for end in range(1, len(word) + 1):
            path.append(self._next(word, end, path))
        return path[-1][1], path[-1][0]


@functools.lru_cache(maxsize=2)
def trie(model: bytes) -> Trie:
    """The worker's trie."""
    return Trie(*piece_scores(model))


def token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str = VOCABULARY,
                 folder: str | None = None) -> DataFrame:
    """(id_col, n_tokens, log_probability) for every row, over the whole text.

    A null or empty text has no tokens and probability 1.  Null and repeated
    ids are kept as they are, and other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(vocabulary_file(vocabulary, folder))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = trie(model.value)
        for batch in batches:
            counts, scores = [], []
            for text in batch.column(1):
                text = text.as_py()
                # The vocabulary expects a space before the first word.
                words = map(known.__getitem__, _WORD.findall(" " + text)) if text else [(0, 0.0)]
                tokens, parts = zip(*words)
                counts.append(sum(tokens))
                scores.append(math.fsum(parts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(scores, pa.float64())],
                                             ["id", "n_tokens", "log_probability"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"id {kind}, n_tokens long, log_probability double").withColumnRenamed("id", id_col)
