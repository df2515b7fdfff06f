"""The corpus jobs as they are called: on a data folder, with their own settings and digests.
The tables are made up for the test, but for the last one."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import brute_force as plain
import numpy as np
import pytest
from tokenizers import Tokenizer

from campaign_analytics.llm import jobs


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def remainder(doc_id: int, n: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n


@pytest.fixture(scope="module")
def folder(spark, corpus, texts, tmp_path_factory) -> str:
    """Documents, and labels of all but every tenth: every third is good, every fourth toxic."""
    path = str(tmp_path_factory.mktemp("corpus"))
    corpus.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 3 == 0), int(i % 4 == 0)) for i in texts if i % 10]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_quality_trusts_the_documents_labelled_good(spark, folder, texts):
    found = jobs.document_quality(spark, folder)
    assert found.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert {r[0]: tuple(r[1:6]) for r in found.collect()} == {i: plain.surface_counts(t) for i, t in texts.items()}
    trusted = spark.createDataFrame([(i,) for i in texts if i % 10 and i % 3 == 0], "doc_id long")
    assert set(found.collect()) == set(jobs.score_quality(jobs.table(spark, folder, "documents"), trusted).collect())


def test_lines_of_ten_documents_go(spark, folder, texts):
    expected = {(i, n, dropped, digest(kept)) for i, (kept, n, dropped) in plain.without_shared_lines(texts, 10).items()}
    assert any(dropped for _, _, dropped, _ in expected)
    assert {tuple(r) for r in jobs.shared_line_removal(spark, folder).collect()} == expected


def test_thirteen_repeated_words_go(spark, folder, texts):
    expected = {(i, n, gone, digest(kept)) for i, (kept, n, gone) in plain.without_repeated_spans(texts, 13).items()}
    assert any(gone for _, _, gone, _ in expected)
    assert {tuple(r) for r in jobs.repeated_span_removal(spark, folder).collect()} == expected


def test_groups_of_both_searches(spark, folder, texts):
    found = jobs.near_duplicate_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain.near_duplicates(texts, 80, 5)
    found = jobs.near_duplicate_removal(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain.near_duplicates(texts, 85, 3)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_toxicity_does_not_learn_from_what_is_held_out(spark, folder, texts, tmp_path):
    found = {r.doc_id: r for r in jobs.document_toxicity(spark, folder).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: remainder(i, 3) == 1 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in found.values())
    jobs.table(spark, folder, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    turned = [(r.doc_id, 1 - r.toxic if remainder(r.doc_id, 3) == 1 else r.toxic) for r in jobs.table(spark, folder, "labels").collect()]
    spark.createDataFrame(turned, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    again = jobs.document_toxicity(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.score for r in again} == pytest.approx({i: r.score for i, r in found.items()})


def test_likelihood_does_not_learn_from_what_is_held_out(spark, folder, texts):
    tokens = {i: [*plain.words(plain.lower(t or "")), None] for i, t in texts.items()}
    seen = Counter(w for i, ws in tokens.items() if remainder(i, 5) != 1 for w in ws)
    total, distinct = sum(seen.values()), len(seen)
    found = jobs.text_likelihood(spark, folder)
    assert found.columns[:7] == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    for r in found.collect():
        ws = tokens.pop(r.doc_id)
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws)
        assert tuple(r[1:5]) == (remainder(r.doc_id, 5) == 1, len(ws), sum(seen[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0
    assert not tokens


def test_licences_are_joined_by_commas(spark, tmp_path):
    texts = [(1, "MIT License or the Apache License; mit LICENSE"), (2, "no notice"), (3, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.document_licenses(spark, str(tmp_path)).collect()}
    one = found[1]
    assert (one.n_words, one.n_base, one.first_word, one.last_word, one.base_labels) == (8, 3, 0, 6, "apache,mit")
    assert {"apache", "mit"} <= set(one.labels.split(",")) and one.labels.split(",") == sorted(set(one.labels.split(",")))
    assert all((r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == (0, None, None, "", "") for i, r in found.items() if i > 1)


def test_mix_of_all_sources(spark, folder, texts):
    rows = jobs.source_mix(spark, folder).collect()
    sizes = {i: len(plain.words(t)) for i, t in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(sizes.values()), rel=0.01)


def test_sequences_of_2048_tokens(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    held, packed = defaultdict(list), Counter()
    for r in jobs.packed_sequences(spark, folder).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        held[r.sequence_id].append((r.offset, r.length))
        packed[r.doc_id] += r.length
    assert packed == {i: len(x) for i, x in ids.items()}
    for pieces in held.values():
        ends = np.cumsum([0, *[n for _, n in sorted(pieces)]]).tolist()
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048


def test_twenty_nearest_of_every_twentieth_vector(spark, tmp_path):
    held = np.random.default_rng(2).normal(size=(200, 8))
    spark.createDataFrame(list(enumerate(held.tolist())), "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = defaultdict(list)
    for r in jobs.similar_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert sorted(found) == list(range(0, 200, 20))
    true = {q: [i for i in np.argsort(-(held @ held[q])) if i != q][:20] for q in found}
    assert all(len(ids) == 20 for ids in found.values())
    assert np.mean([len(set(ids) & set(true[q])) / 20 for q, ids in found.items()]) >= 0.9


def test_toxicity_of_held_out_documents(spark, data_root):
    """On the given documents: most toxic ones are found, and nearly no clean one is blamed."""
    folder = str(data_root / "sf0.1")
    toxic = {r.doc_id: r.toxic for r in jobs.table(spark, folder, "labels").collect()}
    found = [(toxic[r.doc_id], r.score, r.predicted) for r in jobs.document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in toxic]
    bad, clean = (np.array([x[1:] for x in found if x[0] == label]) for label in (1, 0))
    assert len(bad) > 100 and len(clean) > 1000
    assert np.mean(bad[:, None, 0] > clean[:, 0]) > 0.95
    assert bad[:, 1].mean() > 0.8 and clean[:, 1].mean() < 0.01
