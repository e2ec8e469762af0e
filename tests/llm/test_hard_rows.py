"""Texts and ids that once broke an operator: endless white space, endless words, one id for several rows."""

import random

import tokenizers

import corpus_pipeline
from spokehouse.llm import cap_filters, packing, tokens, trie_counts
from spokehouse.llm.tokens import vocabulary_file


def test_very_long_white_space_is_packed(spark):
    text = "a" + " " * 2_000_000 + "b\n" + "\n \t" * 30_000 + "é 12"
    encoder = tokenizers.Tokenizer.from_str(vocabulary_file("byte_bpe_50k.json").decode())
    short = "x" + " " * 60_000 + "y " + "\n" * 60_000 + "z"
    ids = tokens.ordinary_encoder(vocabulary_file(packing.VOCABULARY))(short)
    assert ids == encoder.encode(short, add_special_tokens=False).ids
    docs = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    packed = packing.pack(docs, with_ids=False).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert all(r["sum(length)"] == r["max(doc_tokens)"] for r in packed) and len(packed) == 2


def test_a_word_of_five_million_characters_is_counted():
    trie = trie_counts.trie(vocabulary_file(trie_counts.VOCABULARY))
    nodes = trie.nodes
    count, _ = trie["ab3" * 1_700_000]
    assert count >= 1_700_000 and trie.nodes == nodes


def test_long_words_are_scored_like_short_ones(monkeypatch):
    trie, rng = trie_counts.Trie(*trie_counts.piece_scores(vocabulary_file(trie_counts.VOCABULARY))), random.Random(4)
    for _ in range(200):
        word = "".join(rng.choices(["the", "ing", "a", "é", "日", "q", "🙂"], k=rng.randint(1, 40)))
        assert trie._insert(word) == trie._slide(word)


def test_different_vectors_may_share_an_id(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (3, [-1.0, 0.0]), (3, [-1.0, 0.0])]
    out = cap_filters.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in out) == [(1, 0, 1), (1, 1, 1), (2, 1, 1), (3, 1, 3), (3, 1, 3)]


def test_the_pipeline_takes_odd_and_empty_tables(spark, tmp_dir, test_data_dir):
    base = f"{test_data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(60)
    odd = docs.withColumns({"secrets": docs.doc_id, "score": docs.doc_id})  # names that stages use
    odd = odd.unionByName(odd.limit(5)).unionByName(spark.createDataFrame([(None,) * 7, (-1, "", *[None] * 5)], odd.schema))
    spark.read.parquet(f"{base}/labels.parquet").write.parquet(f"{tmp_dir}/labels.parquet")
    for name, rows in (("odd", odd), ("empty", odd.limit(0))):
        kept = rows
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, tmp_dir)
            assert kept.columns == odd.columns
        packed = corpus_pipeline.pack(spark, kept, tmp_dir)
        assert (packed.count() > 0) == (name == "odd")
