"""Approximate nearest neighbours by multi-index hashing of binary codes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A code has this many substrings of eight bits; each has an index of its own.
SUBSTRINGS = 8
BITS = 8 * SUBSTRINGS

#: Standard deviation of the number of differing bits at a right angle: sqrt(BITS) / 2.
SPREAD = 4

#: The 256 differences of two substrings, by the number of bits that differ.
DIFFERENCES = [np.array([d for d in range(256) if d.bit_count() == n]) for n in range(9)]


def usable(vector: Column, size: Column) -> Column:
    """Whether a vector has ``size`` finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors with one more component; among them the nearest has the largest inner product."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]) / longest


def learn_rotation(sample: np.ndarray, steps: int = 30, seed: int = 3) -> np.ndarray:
    """Directions whose signs are the bits: principal axes, turned until signs distort the sample least."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, :BITS]
    random = np.random.default_rng(seed)
    turn = np.linalg.qr(random.normal(size=(axes.shape[1],) * 2))[0]
    flat = sample @ axes
    for _ in range(steps):
        u, _, v = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (u @ v).T
    more = random.normal(size=(axes.shape[0], BITS - axes.shape[1]))
    return np.column_stack([axes @ turn, more])


def codes_of(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotation > 0, axis=1)


class SubstringIndex:
    """The codes and, for every substring and value, the rows that have it."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes.view(np.uint64).ravel()
        self.order = [np.argsort(codes[:, i], kind="stable") for i in range(SUBSTRINGS)]
        self.start = [np.searchsorted(codes[o, i], np.arange(257)) for i, o in enumerate(self.order)]

    def probe(self, code: np.ndarray, differing: int) -> np.ndarray:
        """Rows of which some substring differs from the code's in exactly ``differing`` bits."""
        return np.concatenate([
            order[start[v]:start[v + 1]]
            for order, start, byte in zip(self.order, self.start, code) for v in DIFFERENCES[differing] ^ byte])


def search(ids: np.ndarray, vectors: np.ndarray, index: SubstringIndex, query_id: int, query: np.ndarray, code: np.ndarray,
           k: int, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows for a query, best first, and their inner products.

    Codes within a radius of 8 * s + 7 bits agree in some substring up to s bits, so
    probing finds them all; those within the radius are ranked by their vectors. The
    radius grows until the k-th inner product found is one that codes beyond it are
    not expected to reach. The share of differing bits tells the angle, give or take
    ``SPREAD`` bits.
    """
    candidate, ranked = np.zeros(len(ids), bool), ids == query_id
    rows, scores = np.zeros(0, np.int64), np.zeros(0)
    reach = longest * np.sqrt((query ** 2).sum())
    for differing in range(9):
        radius = 8 * differing + 7
        candidate[index.probe(code, differing)] = True
        near = np.flatnonzero(candidate & ~ranked)
        near = near[np.bitwise_count(index.codes[near] ^ code.view(np.uint64)) <= radius]
        ranked[near] = True
        if len(near) > k:
            # A matrix product may round equal vectors differently; what it leaves out is surely no match.
            rough = vectors[near] @ query
            near = near[rough >= np.partition(rough, len(rough) - k)[len(rough) - k] - 1e-9 * reach]
        rows = np.concatenate([rows, near])
        scores = np.concatenate([scores, (vectors[near] * query).sum(axis=1)])
        if len(rows) >= k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            if least >= reach * np.cos(np.pi * min(1.0, (radius + 1 - SPREAD) / BITS)):
                break
    best = np.lexsort((ids[rows], -scores))[:k]
    return ids[rows[best]], scores[best]


def nearest(vectors: DataFrame, queries: Column, k: int = 20, sample: int = 10_000, shard_rows: int = 16_384,
            block_rows: int = 16_384) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``. A rotation learned from at most
    ``sample`` vectors turns each into a 64-bit code. All rows are dealt into shards
    of about ``shard_rows``, each with its own substring indexes, and the queries
    into blocks; every block meets every shard, and the best of all shards are
    ranked. No task holds more than a shard and a block.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties going to
    the smaller id; all other rows if fewer than ``k``. Vectors that are null, zero,
    of another length than most, or hold a null or non-finite component take no
    part. Rows that repeat a ``vec_id`` count once. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    size = rows.agg(F.mode(F.size("embedding"))).first()[0]
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"), F.lit(size)))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    n, longest, n_queries = rows.agg(F.count(F.lit(1)), F.max(norm), F.count(F.when(queries, 1))).first()
    schema = "query_id long, vec_id long, score double"
    if not n_queries:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()["embedding"].combine_chunks()
    rotation = learn_rotation(lifted(picked.flatten().to_numpy().reshape(-1, size), longest))
    shards, parts = -(-n // shard_rows), -(-n_queries // block_rows)

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
        return ids, table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, size)[first]

    def cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if shard.num_rows and block.num_rows:
            ids, held = matrix(shard)
            index = SubstringIndex(codes_of(lifted(held, longest), rotation))
            query_ids, asked = matrix(block)
            codes = codes_of(np.column_stack([asked, np.zeros(len(asked))]), rotation)
            for query_id, query, code in zip(query_ids, asked, codes):
                found, scores = search(ids, held, index, query_id, query, code, k, longest)
                out.append((np.full(len(found), query_id), found, scores))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    hashed = F.xxhash64("vec_id")
    left = rows.withColumn("shard", F.pmod(hashed, F.lit(shards)).cast("int")).withColumn("block", every(parts))
    right = rows.where(queries).withColumn("block", F.pmod(hashed, F.lit(parts)).cast("int")).withColumn("shard", every(shards))
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(cell, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
