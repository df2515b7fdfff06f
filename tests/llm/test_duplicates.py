"""Near duplicates, shared lines and repeated spans against plain restatements."""

from __future__ import annotations

import brute_force as plain
import pytest
from pyspark.sql import functions as F

from campaign_analytics.llm import near_duplicates as near
from campaign_analytics.llm.components import connected_components
from campaign_analytics.llm.line_dedup import drop_shared_lines
from campaign_analytics.llm.repeated_spans import drop_repeated_spans


@pytest.fixture(scope="module")
def given(spark, odd_dir):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


def groups(df) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_groups_are_all_that_links_reach(corpus, texts):
    assert groups(near.near_duplicate_groups(corpus)) == plain.near_duplicates(texts)


def test_groups_in_given_documents(spark, odd_dir, given):
    found = groups(near.near_duplicate_groups(spark.read.parquet(f"{odd_dir}/documents.parquet")))
    assert found == plain.near_duplicates(given)


def test_a_tile_larger_than_its_parts_loses_no_link(spark, monkeypatch):
    """Each text shares four fifths of its shingles only with its neighbours in a long chain."""
    monkeypatch.setattr(near, "PART_ROWS", 3)
    texts = {i: " ".join(f"w{j}" for j in range(i * 2, i * 2 + 40)) for i in range(1, 25)}
    found = groups(near.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert found == plain.near_duplicates(texts) and {c for _, c in found.values()} == {1}


def test_repeated_rows_each_keep_their_group(spark):
    docs = spark.createDataFrame([(2, "a b c d e f"), (2, "a b c d e f"), (1, "A b c d e f"), (None, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in near.near_duplicate_groups(docs).collect())
    assert found == [(0, 0, 0), (1, 2, 1), (2, 2, 1), (2, 2, 1)]


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 30) if i != 11] + [(5, 5)], "a long, b long")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {i: 0 if i < 12 else 12 for i in range(31)}


@pytest.mark.parametrize("min_docs", [2, 10])
def test_shared_lines(corpus, texts, min_docs):
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(corpus, min_docs, carry=["carried", "times"]).collect()}
    assert found == plain.without_shared_lines(texts, min_docs)
    assert any(n for _, _, n in found.values())


def test_a_line_that_is_everywhere_and_a_text_of_many_lines(spark):
    texts = {i: f"menu\nown {i}\n" for i in range(200)} | {500: "\n".join(f"line {i % 7000}" for i in range(30_000)) + "\nMenu "}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(docs).collect()} == plain.without_shared_lines(texts, 10)


def test_shared_lines_in_given_documents(spark, odd_dir, given):
    found = drop_shared_lines(spark.read.parquet(f"{odd_dir}/documents.parquet"))
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == plain.without_shared_lines(given, 10)


@pytest.mark.parametrize("k", [3, 13])
def test_repeated_spans(corpus, texts, k):
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_spans(corpus, k).collect()}
    assert found == plain.without_repeated_spans(texts, k)


def test_repeated_spans_in_given_documents(spark, odd_dir, given):
    found = drop_repeated_spans(spark.read.parquet(f"{odd_dir}/documents.parquet"))
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found.collect()} == plain.without_repeated_spans(given, 13)


def test_no_documents(no_documents):
    for result in (near.near_duplicate_groups(no_documents), drop_shared_lines(no_documents), drop_repeated_spans(no_documents)):
        assert result.select(F.count(F.lit(1))).first()[0] == 0
