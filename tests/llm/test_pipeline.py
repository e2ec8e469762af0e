"""The corpus pipeline over the smallest tables."""

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, test_data_dir):
    base = f"{test_data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, base)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and 0 < docs.count() <= before
    packed = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}
