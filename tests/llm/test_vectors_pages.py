"""Vector and archive operators against brute force and round trips."""

import glob
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm import cap_filters, tree_forest, warc

SCHEMA = "vec_id long, embedding array<float>, id string, vector int, filter int"


@pytest.fixture(scope="module")
def vectors(spark):
    """300 vectors: random ones, a large group of close ones, copies, and some without a direction."""
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 16))
    rows[100:200] = rows[0] + rng.normal(size=(100, 16)) * 0.25
    rows[200:230] = rows[1] * 2
    data = [(i, [float(x) for x in r], "clash", None, None) for i, r in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    return spark.createDataFrame([*data, *((1000 + i, v, None, None, None) for i, v in enumerate(odd)),
                                  (None, data[5][1], None, None, None)], SCHEMA)


def _cosines(vectors):
    rows = [(r.vec_id, r.embedding) for r in vectors.collect() if r.vec_id is not None and r.vec_id < 1000]
    units = np.array([v for _, v in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    return [i for i, _ in rows], units @ units.T


@pytest.mark.parametrize("cap_rows, chunk_rows", [(1000, 1500), (20, 15)])
def test_links_equal_brute_force(vectors, cap_rows, chunk_rows):
    ids, cosines = _cosines(vectors)
    linked = cosines >= 0.9
    group = np.arange(len(ids))
    for _ in ids:
        group = np.array([group[row].min() for row in linked])
    out = {r.vec_id: r for r in cap_filters.near_duplicates(vectors, cap_rows=cap_rows, chunk_rows=chunk_rows).collect()}
    assert len(out) == 307
    for i, row, g in zip(ids, linked, group):
        assert (out[i].n_links, out[i].component_id, out[i].kept) == (row.sum() - 1, ids[g], g == i)
    assert all((out[i].n_links, out[i].component_id) == (0, i) for i in range(1000, 1006))
    assert not out[None].kept
    assert cap_filters.near_duplicates(vectors.limit(0)).count() == 0


def test_nearest_equal_brute_force_when_all_leaves_are_visited(vectors):
    ids, cosines = _cosines(vectors)
    out = tree_forest.nearest(vectors, vectors["vec_id"] % 50 == 0, trees=2, depth=3, share=1.0).collect()
    found = {(r.query_id, r["rank"]): r for r in out}
    for q in range(0, 300, 50):
        order = sorted((i for i in ids if i != q), key=lambda i: (-round(cosines[q, i], 12), i))[:5]
        assert [found[q, k].vec_id for k in range(1, 6)] == order
        assert [found[q, k].score for k in range(1, 6)] == pytest.approx([cosines[q, i] for i in order])
    assert len(out) == 30
    assert tree_forest.nearest(vectors.limit(0), vectors["vec_id"] % 50 == 0).count() == 0


def test_default_search_finds_most_neighbours(spark):
    rng = np.random.default_rng(2)
    frame = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rng.normal(size=(1500, 32)))],
                                  "vec_id long, embedding array<float>")
    ids, cosines = _cosines(frame.filter("vec_id < 1000"))
    out = tree_forest.nearest(frame.filter("vec_id < 1000"), frame["vec_id"] % 10 == 0).collect()
    np.fill_diagonal(cosines, -1)
    true = {(q, int(i)) for q in range(0, 1000, 10) for i in np.argsort(-cosines[q])[:5]}
    assert len(true & {(r.query_id, r.vec_id) for r in out}) >= 0.9 * len(true)


@pytest.mark.parametrize("count", [3, 6, 10])
def test_default_search_finds_all_neighbours_in_small_tables(spark, count):
    rows = np.random.default_rng(count).normal(size=(count, 64))
    frame = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], "vec_id long, embedding array<float>")
    _, cosines = _cosines(frame)
    np.fill_diagonal(cosines, -2)
    true = {(q, k + 1, int(i)) for q in range(count) for k, i in enumerate(np.argsort(-cosines[q])[:min(5, count - 1)])}
    assert {(r.query_id, r["rank"], r.vec_id) for r in tree_forest.nearest(frame, F.lit(True)).collect()} == true


def test_archives_keep_every_payload(spark, tmp_dir):
    # Made up; some payloads look like record headers.
    long, tricky = "é" * 60, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
    html = [long, "short", "short", long, None, "", tricky, tricky, "x" * 3_000_000]
    rows = [(i, f"http://example.com/{i}\r\nX: y", h, "clash") for i, h in enumerate(html)] + [(20, None, long, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    warc.write_archives(pages, tmp_dir + "/archives")
    records = warc.read_archives(spark, tmp_dir + "/archives")
    out = {int(r.page): r for r in warc.resolved(records).withColumn("page", warc.page_id(F.col("record_id"))).withColumn(
        "original", warc.page_id(F.col("refers_to"))).collect()}
    assert {i: int(r.original) for i, r in out.items() if r.record_type == "revisit"} == {3: 0, 7: 6, 20: 0}
    for i, _, text, _ in rows:
        payload = (text or "").encode()
        assert (out[i].bytes, out[i].digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    warc.write_archives(pages.limit(0), tmp_dir + "/none")
    assert warc.read_archives(spark, tmp_dir + "/none").count() == 0


def test_a_revisit_of_a_repeated_id_keeps_its_own_payload(spark, tmp_dir):
    pages = spark.createDataFrame([(1, None, "a" * 200), (1, None, "b" * 300), (2, None, "a" * 200)],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, tmp_dir + "/archives")
    out = warc.resolved(warc.read_archives(spark, tmp_dir + "/archives")).collect()
    assert sorted((r.record_type, r.bytes) for r in out) == [("response", 200), ("response", 300), ("revisit", 200)]


def test_archives_are_bounded_in_bytes(spark, tmp_dir):
    sizes = [0, 50, 900, 1000, 1001, 5000, 5001, 16000, 20000, 300000] * 3
    pages = spark.createDataFrame([(i, "http://a", f"{i:05}" + "x" * (n - 5) if n else "") for i, n in enumerate(sizes)],
                                  "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, tmp_dir + "/archives", archive_bytes=20_000, short_payload=1000)
    files = glob.glob(tmp_dir + "/archives/**/*.gz", recursive=True)
    for file in files:
        with open(file, "rb") as archive:
            held = [len(r["payload"]) for r in warc._records(archive.read())]
        assert sum(held) <= 20_000 or len(held) == 1
    assert len(files) > 6
    records = warc.read_archives(spark, tmp_dir + "/archives").select(F.octet_length("payload")).collect()
    assert sorted(r[0] for r in records) == sorted(sizes)
