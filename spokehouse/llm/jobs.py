"""Jobs over the corpus tables.

Each takes a session and the folder that holds the tables, and returns one row
per document, page, vector or match.
"""

from __future__ import annotations

from secrets import token_bytes

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import (
    cap_filters,
    fill_middle,
    packing,
    periodic_runs,
    piece_tokens,
    quality,
    secrets,
    simhash,
    surrogates,
    tree_forest,
    trie_counts,
    warc,
    word_bpe,
)
from spokehouse.session import scratch_path


#: A document is accepted if its quality score reaches this.
GOOD = 0.7


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: each document's fingerprint and its group's smallest id."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: counts of the known forms, and the place of every span."""
    found = secrets.find_secrets(_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    kinds = F.array(*map(F.lit, secrets.KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] < secrets.KINDS.index("random"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them."""
    decoded = word_bpe.decode(word_bpe.encode(_table(spark, base_dir, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's ids in a vocabulary of pieces, and of the text decoded from them."""
    decoded = piece_tokens.decode(piece_tokens.encode(_table(spark, base_dir, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_loops(docs: DataFrame) -> DataFrame:
    """Periodic runs in each text: how many, the longest one, and digests of all and of the text without repetitions."""
    longest = F.element_at(F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"])
                                        .when(a["start"] != b["start"], a["start"] - b["start"])
                                        .otherwise(a["period"] - b["period"]).cast("int")), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.mark_runs(docs).withColumn("longest", F.when(F.size("runs") > 0, longest))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length",
                        "longest.period", F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_fill_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill-in-the-middle form of each document: its cuts, and digests of the new text and of the one restored from it."""
    texts = fill_middle.fill_middle(_table(spark, base_dir, "documents"))
    return texts.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restored(), 256).alias("restored_sha256"))


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return packing.pack(_table(spark, base_dir, "documents"), with_ids=False)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labels that a classifier may learn from.

    A quarter of the documents, chosen by a checksum of the id, never lends its
    labels to a fit, so that scores can be judged on it.
    """
    return _table(spark, base_dir, "labels").filter(~_held_out())


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document, and whether its label was kept from the fit."""
    scored = quality.scores(_table(spark, base_dir, "documents"), training_labels(spark, base_dir))
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def vector_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors whose cosine is 0.9 or more, with each vector's number of links."""
    return cap_filters.near_duplicates(_table(spark, base_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return tree_forest.nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives without repeated payloads, read them back and list the records."""
    path = scratch_path(spark, "archives")
    pages = _table(spark, base_dir, "pages")
    warc.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.resolved(warc.read_archives(spark, path)).select(
        warc.page_id(F.col("record_id")).cast(kind).alias("page_id"), F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type",
        warc.page_id(F.col("refers_to")).cast(kind).alias("refers_to"))


def documents_without_personal_data(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents with made-up values in place of personal data.

    Without a key, a new one is drawn and forgotten, so nobody can undo it.
    """
    return surrogates.replace_personal_data(_table(spark, base_dir, "documents"), key or token_bytes(32))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document under a unigram model, for budgets and mixing weights."""
    return trie_counts.token_counts(_table(spark, base_dir, "documents"))
