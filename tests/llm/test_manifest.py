"""The Merkle manifest against a plain tree over all rows."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaign_analytics.llm import manifest as merkle

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings on the way there."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            proofs[i] += [nodes[place ^ 1]] if place ^ 1 < len(nodes) else []
        nodes, at = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [p // 2 for p in at]
    return nodes[0], proofs


def plain_manifest(rows) -> dict:
    groups = defaultdict(list)
    for r in rows:
        groups[r["lang"]].append((r["doc_id"], leaf(r)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = {g: tree([d for _, d in sorted(groups[g])]) for g in names}
    root, above = tree([subtrees[g][0] for g in names])
    return {i: (d, subtrees[g][0], root, "".join(proof + up))
            for g, up in zip(names, above) for (i, d), proof in zip(sorted(groups[g]), subtrees[g][1])}


def found(df) -> dict:
    return {r["id"]: (r.leaf.hex(), r.subroot.hex(), r.root.hex(), r.siblings.hex()) for r in df.collect()}


@pytest.mark.parametrize("height", [2, 9])
def test_manifest_equals_a_plain_tree(corpus, height):
    """Low blocks make trees of several levels of blocks out of few documents."""
    langs = F.when(F.col("doc_id") % 7 == 0, "é").when(F.col("doc_id") == 11, "").otherwise(F.col("lang"))
    docs = corpus.withColumn("lang", langs)
    made = merkle.build_manifest(docs, "doc_id", "lang", COLUMNS, height)
    checked = merkle.verify(made, docs.repartition(3), "doc_id", COLUMNS).cache()
    assert found(checked) == plain_manifest(docs.collect())
    assert checked.where("not verified or folded_root != root").count() == 0


def test_changed_lost_and_new_rows_are_found(spark):
    docs = spark.createDataFrame([(i, "web", "en", i if i % 3 else None, f"text {i}") for i in range(40)], "doc_id long, source string, lang string, n_chars long, text string")
    made = merkle.build_manifest(docs, "doc_id", "lang", COLUMNS)
    now = docs.where("doc_id != 5").withColumn("n_chars", F.when(F.col("doc_id") < 8, F.col("n_chars") + 1).otherwise(F.col("n_chars"))) \
        .union(docs.where("doc_id = 9").withColumn("doc_id", F.lit(99).cast("long")))
    rows = merkle.verify(made, now, "doc_id", COLUMNS).collect()
    assert sorted(r["id"] for r in rows if not r.verified) == [1, 2, 4, 5, 7, 99]


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a"), (None, "a"), (1, "b"), (1, None), (2, "")]
    docs = spark.createDataFrame([(i, None, None, None, t) for i, t in rows], "doc_id long, source string, lang string, n_chars long, text string")
    checked = merkle.verify(merkle.build_manifest(docs, "doc_id", "lang", COLUMNS), docs, "doc_id", COLUMNS).collect()
    assert len(checked) == 5 and all(r.verified for r in checked)


def test_nodes_of_a_subtree_are_stored_together():
    for height in (1, 2, 3, 6, 10):
        assert sorted(np.concatenate(merkle.places(height)).tolist()) == list(range(2 ** height - 1))
    leaves, parents, grandparents, root = merkle.places(4)
    assert root.tolist() == [0] and grandparents.tolist() == [1, 2]
    assert parents.tolist() == [3, 6, 9, 12] and leaves.tolist() == [4, 5, 7, 8, 10, 11, 13, 14]


def test_no_documents(no_documents):
    made = merkle.build_manifest(no_documents, "doc_id", "lang", COLUMNS)
    assert merkle.verify(made, no_documents, "doc_id", COLUMNS).count() == 0
