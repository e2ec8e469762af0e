"""Every column of the corpus jobs against plain Python, over tables with nulls and repeated rows."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from spokehouse.llm import jobs, packing, piece_tokens, tokens, word_bpe
from spokehouse.llm.tokens import vocabulary_file


@pytest.fixture(scope="module")
def odd(test_data_dir):
    return f"{test_data_dir}/odd"


@pytest.fixture(scope="module")
def texts(spark, odd):
    return [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def _digest(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def _same(df, want):
    assert sorted((tuple(r) for r in df.collect()), key=repr) == sorted(want, key=repr)


def test_token_ids(spark, odd, texts):
    encoder = tokens.text_encoder(vocabulary_file(word_bpe.VOCABULARY))
    want = []
    for key, text in texts:
        ids = encoder.encode_ordinary(text or "")
        want.append((key, len(ids), _digest(",".join(map(str, ids))), _digest(text or "")))
    _same(jobs.document_token_ids(spark, odd), want)


def test_piece_ids(spark, odd, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary_file(piece_tokens.VOCABULARY))
    want = []
    for key, text in texts:
        ids = library.encode(text or "")
        want.append((key, len(ids), _digest(",".join(map(str, ids))), _digest(library.decode(ids) if ids else "")))
    _same(jobs.document_piece_ids(spark, odd), want)


def test_fill_middle(spark, odd, texts):
    want = []
    for key, text in texts:
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
        checksum = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
        a, b, cut, order = (int(checksum[8 * i:8 * i + 8], 16) for i in range(4))
        if not text or re.search("<[PSM]>", text) or cut % 100 >= 90:
            want.append((key, len(units), "plain", None, None, _digest(text), _digest(text)))
            continue
        a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        before, middle, after = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form, new = (("spm", f"<S>{after}<P>{before}<M>{middle}") if order % 100 < 20
                     else ("psm", f"<P>{before}<S>{after}<M>{middle}"))
        want.append((key, len(units), form, len(before), len(middle), _digest(new), _digest(text)))
    _same(jobs.document_fill_middle(spark, odd), want)


def test_sequences(spark, odd, texts):
    encoder = tokenizers.Tokenizer.from_str(vocabulary_file("byte_bpe_50k.json").decode())
    encoder.encode_special_tokens = True
    whole = defaultdict(list)
    for key, text in texts:
        whole[key].append([*encoder.encode(text or "", add_special_tokens=False).ids, 0])
    rows = jobs.document_sequences(spark, odd).collect()
    for r in rows:
        assert any(len(ids) == r.doc_tokens and zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
                   == r.ids_crc32 for ids in whole[r.doc_id])
    assert sum(r.length for r in rows) == sum(len(ids) for copies in whole.values() for ids in copies)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert ends[-1] <= 1024 and [at for at, _ in sorted(pieces)] == [0, *ends[:-1]]


def test_known_secrets(spark, odd, texts):
    # Plain searches for the forms that are always reported; other spans may be added.
    forms = {"assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    long_enough = {"assign": lambda m: len(m[1]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    want, spans = [], {}
    for key, text in texts:
        found = [(m.start(), kind, m.end()) for kind, form in forms.items()
                 for m in re.finditer(form, text or "") if long_enough[kind](m)]
        found.sort(key=lambda s: (s[0], list(forms).index(s[1])))
        known = [f"{kind}:{start}:{end}" for start, kind, end in found]
        counts = Counter(kind for _, kind, _ in found)
        want.append((key, *(counts[kind] for kind in forms), _digest(",".join(known))))
        spans[key, want[-1][-1]] = set(known)
    out = jobs.document_secrets(spark, odd)
    _same(out.drop("spans"), want)
    for r in out.collect():
        listed = [s for s in r.spans.split(",") if s]
        assert spans[r.doc_id, r.base_sha256] <= set(listed)
        assert listed == sorted(listed, key=lambda s: int(s.split(":")[1]))


def test_quality_of_all_documents(spark, odd, texts):
    rows = jobs.document_quality(spark, odd).collect()
    assert Counter(r.doc_id for r in rows) == Counter(key for key, _ in texts)
    for r in rows:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)


def test_archived_pages(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "html").collect()
    payloads = [(r.page_id, (r.html or "").encode()) for r in pages]
    first = {}
    for key, data in payloads:
        if key is not None and len(data) >= 100:
            first[data] = min(key, first.get(data, key))
    out = {(r.page_id, r.payload_digest): r for r in jobs.archived_pages(spark, odd).collect()}
    for key, data in payloads:
        r = out[key, _digest(data)]
        assert r.payload_bytes == len(data)
        if key is not None and len(data) >= 100 and key != first[data]:
            assert (r.record_type, r.refers_to) == ("revisit", first[data])
        elif key is not None and len(data) < 100:
            assert (r.record_type, r.refers_to) == ("response", None)


def _units(spark, base):
    good = []
    for r in spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding").collect():
        v = r.embedding
        if r.vec_id is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            good.append((r.vec_id, np.array(v, float) / np.linalg.norm(np.array(v, float))))
    return good


def test_nearest_vectors(spark, test_data_dir):
    base = f"{test_data_dir}/sf0.001"
    good = _units(spark, base)
    ids, units = np.array([i for i, _ in good]), np.array([v for _, v in good])
    rows = defaultdict(list)
    for r in jobs.nearest_vectors(spark, base).collect():
        rows[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert set(rows) == {i for i in ids.tolist() if i % 50 == 0}
    found = 0
    for query, nearest in rows.items():
        score = units @ units[ids == query][0]
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:5]
        nearest.sort()
        assert [rank for rank, _, _ in nearest] == [1, 2, 3, 4, 5]
        assert all(math.isclose(s, score[ids == i][0], abs_tol=1e-9) for _, i, s in nearest)
        found += len({i for _, i, _ in nearest} & set(ids[best].tolist()))
    assert found >= 0.9 * 5 * len(rows)
