"""Mixing of sources, packing of sequences, vector search, and the pipeline that joins the stages."""

from __future__ import annotations

import os

import brute_force as plain
import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campaign_analytics.llm.mixing import apportion, mix_sources, source_targets
from campaign_analytics.llm.nearest_neighbours import nearest
from campaign_analytics.llm.packing import RANKS, best_fit_plan, pack_documents, token_ids


def seats_by_quotients(votes: list[int], seats: int) -> list[int]:
    quota = [0] * len(votes)
    for _ in range(seats):
        best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * quota[i] + 1), -i))
        quota[best] += 1
    return quota


def test_seats_go_to_the_highest_quotients(spark):
    rng = np.random.default_rng(4)
    cases = [([1], 5), ([7, 7, 7], 4), ([100, 1, 1], 3), ([5, 0, 3], 9), ([1000, 10, 10, 10], 7)]
    cases += [(rng.integers(1, 10 ** rng.integers(1, 6), 12).tolist(), int(rng.integers(0, 300))) for _ in range(20)]
    rows = [(g, i, v, seats) for g, (votes, seats) in enumerate(cases) for i, v in enumerate(votes)]
    found = apportion(spark.createDataFrame(rows, "g int, cell int, votes long, seats long"), ["g"], "cell", "votes", "seats")
    quotas = {(r.g, r.cell): r.quota for r in found.collect()}
    for g, (votes, seats) in enumerate(cases):
        assert [quotas[g, i] for i in range(len(votes))] == seats_by_quotients(votes, seats)


def test_excess_over_a_sources_limit_is_shared_anew(spark):
    sizes = {"a": 10, "b": 500, "c": 300, "d": 5, None: 185}
    found = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights, left, open_ = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), 1500.0, set(sizes)
    expected = {}
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            break
        expected |= {s: 2.0 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
    assert found == pytest.approx(expected | share)


def test_mix_reaches_its_targets_and_repeats_itself(corpus, texts):
    rows = mix_sources(corpus, block_words=8, shard_words=5_000).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(plain.words(t)) for i, t in texts.items()}
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken, target = {}, {}
    for r in rows:
        key = (r.source_size, r.target)
        taken[key], target[key] = taken.get(key, 0) + r.taken, r.target
    assert sum(r.target for r in {(r.source_size, r.target): r for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(abs(taken[k] - target[k]) <= 8 * 16 for k in taken)
    again = mix_sources(corpus.repartition(3), block_words=8, shard_words=5_000).collect()
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in again}


def test_packing_is_a_round_trip(corpus, texts):
    """Ids come from another library's reading of the same vocabulary."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(corpus, capacity=256, keep_ids=True).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == r.length <= 256 and (r.piece == 0 or r.length == 256)
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in texts.items():
        ids = []
        for n, (piece, start, held) in enumerate(sorted(pieces[i])):
            assert (piece, start) == (n, len(ids))
            ids += held
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for held in sequences.values():
        ends = 0
        for offset, length in sorted(held):
            assert offset == ends
            ends += length
        assert ends <= 256
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 256 + 1


@pytest.mark.parametrize("text", ["<|endoftext|>", "a  <|endoftext|> b<|endoftext|><|endoftext|>\n", "<|endoftext", "x\u0085\u2003 \ufeffy  ", "½ Ⅷ 一二 e\u0301", " " * 1_000_000 + "x"])
def test_ids_of_marks_and_rare_characters(text):
    folder = os.environ["TOKENIZER_DIR"]
    expected = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert token_ids(text, os.path.join(folder, RANKS)).tolist() == expected


def test_plan_is_as_good_as_packing_piece_by_piece():
    rng = np.random.default_rng(6)
    for capacity in (10, 64, 500):
        lengths = sorted(rng.integers(1, capacity + 1, 400).tolist(), reverse=True)
        room: list[int] = []
        for n in lengths:
            best = min((i for i, r in enumerate(room) if r >= n), key=lambda i: room[i], default=None)
            if best is None:
                room.append(capacity)
                best = len(room) - 1
            room[best] -= n
        plan, opened = best_fit_plan({n: lengths.count(n) for n in set(lengths)}, capacity)
        assert opened == len(room)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 16))
    vectors = {i: (centres[i % 30] + 0.4 * rng.normal(size=16)).tolist() for i in range(3000)}
    vectors |= {3000: vectors[0], 3001: vectors[0]}
    odd = {4000: None, 4020: [0.0] * 16, 4001: [float("nan")] * 16, 4002: [None] * 16, 4003: [float("inf")] * 16, 4004: [1.0], 4040: []}
    df = spark.createDataFrame([(i, v, 1) for i, v in (vectors | odd).items()], "vec_id long, embedding array<double>, shard int")
    rows = nearest(df, F.col("vec_id") % 20 == 0, k=20, shard_rows=700).collect()
    ids, held = np.array(list(vectors)), np.array(list(vectors.values()))
    hits = 0
    for q in (i for i in vectors if i % 20 == 0):
        scores = held @ np.array(vectors[q])
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:20]
        found = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in found] == list(range(1, 21))
        assert [(r.score, -r.vec_id) for r in found] == sorted(((r.score, -r.vec_id) for r in found), reverse=True)
        assert all(r.score == pytest.approx(float(np.dot(vectors[r.vec_id], vectors[q]))) for r in found)
        hits += len({r.vec_id for r in found} & set(ids[best]))
    assert {r.query_id for r in rows} == {i for i in vectors if i % 20 == 0}
    assert hits >= 0.9 * len(rows)


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    found = nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 1), (2, 2)]
    assert nearest(df.where("vec_id > 5"), F.col("vec_id") == 0).count() == 0


def test_no_documents(no_documents):
    assert mix_sources(no_documents).count() == 0
    assert pack_documents(no_documents).count() == 0


def test_stages_hand_on_whole_documents(spark, small_dir, corpus):
    docs = corpus
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, small_dir)
        assert docs.schema.names == before.schema.names, name
        assert {r.doc_id for r in docs.select("doc_id").collect()} <= {r.doc_id for r in before.select("doc_id").collect()}
    assert docs.count() > 0


def test_pipeline_packs_what_the_stages_keep(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.count() > 0 and packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048


def test_stages_without_documents(spark, small_dir, no_documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, small_dir).count() == 0
