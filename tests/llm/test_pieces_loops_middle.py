"""Piece encoding against the library that defines it; runs and rearranged texts against plain versions."""

import random
import re
import tracemalloc

import pytest
import sentencepiece

from spokehouse.llm import fill_middle, periodic_runs, piece_tokens
from spokehouse.llm.tokens import vocabulary_file

SCHEMA = "doc_id long, text string, id string, ids int, runs string, output string"
# Made up for the tests; the extra columns clash with names the operators use.
TEXTS = ["", None, " ", "one", "  two  words ", "a\tb\n\nc\r\n", "▁x ▁▁", "\x1c\x85 é 日本語 🙂 don't", "x" * 30_000,
         "ab " * 5_000, "<s> <0x0A> <unk>", "keep <S> as it is", "so it goes " * 9]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1, "r", "o") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary_file(piece_tokens.VOCABULARY))


def test_pieces_equal_the_library(docs, empty, library):
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    out = piece_tokens.decode(piece_tokens.encode(docs)).collect()
    assert len(out) == docs.count()
    for row in out:
        assert row.ids == library.encode(text[row.doc_id])
        assert row.decoded == (library.decode(row.ids) if row.ids else "")
    assert piece_tokens.decode(piece_tokens.encode(empty)).count() == 0


def test_pieces_of_random_texts(library):
    pieces, rng = piece_tokens.pieces(vocabulary_file(piece_tokens.VOCABULARY)), random.Random(1)
    parts = [*"aeinrst \n\t.0é日한🙂\x00", "   ", "the", "ing", " th", "    "]
    for _ in range(10_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert pieces.encode(text) == library.encode(text)
        ids = rng.choices(range(3, 3000), k=5)
        assert pieces.decode(ids) == library.decode(ids)
    for text in ("a" * 400_000, " " * 400_003):  # one word each
        assert pieces.encode(text) == library.encode(text)


def test_pieces_remember_few_words_at_a_time(library):
    pieces = piece_tokens.Pieces(vocabulary_file(piece_tokens.VOCABULARY))
    texts = [" ".join(f"{i}x{j}" for j in range(1_000)) for i in range(450)]  # 450,000 distinct words
    tracemalloc.start()
    try:
        for text in texts:
            ids = pieces.encode(text)
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()
    assert ids == library.encode(texts[-1])


def _runs(words, least):
    shortest = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            if at - start >= max(least, 2 * period):
                shortest.setdefault((start, at), period)
            at += 1
    return sorted(((start, end - start, p) for (start, end), p in shortest.items()), key=lambda r: (r[0], r[2]))


def _collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


@pytest.mark.parametrize("least", [2, 5, 12, 30])
def test_every_run_is_found(least):
    rng = random.Random(least)
    for trial in range(1500):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.randint(0, 90))]
        for _ in range(trial % 3 if words else 0):  # repeat a part of the words
            start = rng.randrange(len(words))
            period = 1 + rng.randrange(max(1, (len(words) - start) // 2))
            for i in range(start + period, rng.randint(start, len(words))):
                words[i] = words[i - period]
        runs = periodic_runs.find_runs(words, least)
        assert runs == _runs(words, least)
        assert periodic_runs.collapse(words, runs) == _collapsed(words, runs)


def test_long_periods_and_words_read_in_parts():
    rng = random.Random(9)
    passage = [b"%d" % rng.randrange(500) for _ in range(1700)]
    words = [b"start", *passage * 3, b"end"]
    squares = periodic_runs.Squares()
    for at in range(0, len(words), 100):
        squares.append(words[at:at + 100])
    assert squares.finish() == [(1, 5100, 1700)]


def test_very_repetitive_texts_take_little_time():
    stretches = ([b"0"] * 3000 + [b"1"]) * 10
    assert [r for r in periodic_runs.find_runs(stretches) if r[2] > 1] == [(0, 30010, 3001)]
    assert periodic_runs.find_runs([b"a"] * 100_000) == [(0, 100_000, 1)]


def test_runs_of_documents(docs, empty):
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    out = periodic_runs.mark_runs(docs).collect()
    assert len(out) == docs.count()
    for row in out:
        words = re.findall(r"[^\x20\x09-\x0D]+", text[row.doc_id])
        if len(words) < 1000:
            runs = _runs(words, 12)
            assert [tuple(r) for r in row.runs] == runs and row.collapsed == " ".join(_collapsed(words, runs))
    runs = {r.doc_id: [tuple(x) for x in r.runs] for r in out}
    assert runs[9] == [(0, 5000, 1)] and runs[12] == [(0, 27, 3)]
    assert periodic_runs.mark_runs(empty).count() == 0


def test_middles_move_to_the_end_and_back(docs, empty):
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    every = fill_middle.fill_middle(docs, cut=100, suffix_first=50)
    out = every.withColumn("restored", fill_middle.restored()).collect()
    assert len(out) == docs.count() and {r.form for r in out} == {"plain", "psm", "spm"}
    for row in out:
        whole = text[row.doc_id]
        units = re.findall("[A-Za-z]+|[^A-Za-z]", whole, re.S)
        assert row.units == len(units) and row.restored == whole
        if row.form == "plain":
            assert row.output == whole and row.prefix_chars is None and (not whole or "<S>" in whole)
            continue
        at, end = row.prefix_chars, row.prefix_chars + row.middle_chars
        starts = {0, *(sum(map(len, units[:i + 1])) for i in range(len(units)))} if len(units) < 1000 else {at, end}
        assert {at, end} <= starts
        parts = {"<P>": whole[:at], "<M>": whole[at:end], "<S>": whole[end:]}
        order = "<P> <S> <M>" if row.form == "psm" else "<S> <P> <M>"
        assert row.output == "".join(mark + parts[mark] for mark in order.split())
    assert {r.form for r in fill_middle.fill_middle(docs, cut=0).collect()} == {"plain"}
    assert fill_middle.fill_middle(empty).count() == 0


def test_places_in_characters_and_bytes():
    text = "aé日🙂b" * 3 + "plain"
    data = text.encode()
    places = fill_middle.Places(fill_middle.np.frombuffer(data, "u1"))
    for at in range(len(text) + 1):
        in_bytes = len(text[:at].encode())
        assert places.bytes(at) == in_bytes and places.characters(in_bytes) == at
