"""Near duplicates by sketches against a comparison of all pairs."""

from __future__ import annotations

import brute_force as plain
import numpy as np
import pytest

from campaign_analytics.llm import sketched_duplicates as sketched


def groups(df) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_groups_are_all_that_links_reach(corpus, texts):
    rows = sketched.sketched_duplicate_groups(corpus).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain.near_duplicates(texts, 85, 3)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and not all(r.kept for r in rows)


def test_groups_in_given_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    expected = plain.near_duplicates({r.doc_id: r.text for r in docs.collect()}, 85, 3)
    assert groups(sketched.sketched_duplicate_groups(docs)) == expected


def test_a_long_chain_and_rows_without_an_id(spark):
    """Each text shares most of its shingles only with its neighbours in the chain."""
    texts = {i: " ".join(f"w{j}" for j in range(i, i + 40)) for i in range(1, 60)}
    docs = spark.createDataFrame([*texts.items(), (None, "w1 w2 w3 w4"), (3, texts[3])], "doc_id long, text string")
    found = sketched.sketched_duplicate_groups(docs)
    rows = found.where("doc_id is not null").collect()
    assert len(rows) == 60 and {r.component_id for r in rows} == {1}
    assert found.where("doc_id is null and kept").count() == 1


@pytest.mark.parametrize("size", [1, 5, 60, 700, 5000])
def test_sketches_fill_and_estimate_the_similarity(size):
    rng = np.random.default_rng(size)
    pairs, similarity = [], size // 2 / (size + (size - size // 2))
    for _ in range(60):
        shingles = rng.integers(0, 2 ** 63, 2 * size - size // 2).astype(np.uint64)
        pairs += [shingles[:size], shingles[size - size // 2:]]
    made = sketched.similarity_sketches(pairs)
    assert (made != np.iinfo(np.uint64).max).all()
    assert (made[::2] == made[1::2]).mean() == pytest.approx(similarity, abs=0.03)


def test_similarities_that_the_bands_do_not_suit(spark, no_documents):
    with pytest.raises(ValueError):
        sketched.sketched_duplicate_groups(no_documents, percent=60)
    assert sketched.sketched_duplicate_groups(no_documents).count() == 0
