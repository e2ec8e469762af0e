"""Training corpus from raw documents: keep good ones, one of each group of copies, without secrets, packed.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is
written to the session's shared folder and read again as the next stage's docs.
All but the last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.llm import packing, quality, secrets, simhash
from spokehouse.llm.jobs import GOOD, training_labels
from spokehouse.sources.store import stage


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, training_labels(spark, base_dir), GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secrets.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' token ids, cut and placed in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, one after the other, over the table ``documents``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, base_dir), name)
    return docs
