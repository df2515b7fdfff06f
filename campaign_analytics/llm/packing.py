"""Packing tokenized documents into sequences of fixed length with little padding."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campaign_analytics.llm.staging import staged

#: How byte-level BPE of this vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"

#: A text that holds this mark has the vocabulary's last id there.
END_MARK = "<|endoftext|>"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, with ``END_MARK`` as the id after the ranks."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_MARK: len(ranks)})


@lru_cache(maxsize=2)
def patient_encoder(path: str) -> Tokenizer:
    """A slower reader of the same vocabulary, from the file beside the rank file."""
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text. Runs of very many blanks exceed what the fast reader can split; the other one takes those texts."""
    try:
        return encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(patient_encoder(path).encode(text, add_special_tokens=False).ids, np.uint32)


def best_fit_plan(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Places for ``counts[length]`` pieces of each length, and the number of sequences.

    Longest first, each piece goes to the sequence with the least room that still
    holds it. Sequences with equal room are handled together, so the work depends
    on the number of lengths, not of pieces. A row (length, rank, sequence,
    per_sequence, offset) places the pieces of that length from that rank on:
    ``per_sequence`` of them side by side from ``offset`` in each sequence, one
    sequence after another.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        at = length
        while left:
            while at <= capacity and not room[at]:
                at += 1
            if at > capacity:
                fit = capacity // length
                n = -(-left // fit)
                room[capacity].append((opened, n))
                opened += n
                at = capacity
            first, n = room[at].pop()
            fit = at // length
            used = min(n, left // fit)
            if not used:
                fit, used = left, 1
            plan.append((length, rank, first, fit, capacity - at))
            room[at - fit * length].append((first, used))
            if used < n:
                room[at].append((first + used, n - used))
            rank += fit * used
            left -= fit * used
    return np.array(plan, np.int64).reshape(-1, 5), opened


def tokenized_pieces(docs: DataFrame, capacity: int, tokenizer: str, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Every document's token ids and a closing ``end_id``, cut where longer than ``capacity``.

    Only the first piece of a cut document may be shorter. ``part`` and ``place``
    number the pieces of one length within a task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows: list[tuple] = []
            held: list[np.ndarray] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(token_ids(text.as_py() or "", tokenizer), end_id).astype("<u4")
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), part, seen[b - a]))
                    seen[b - a] += 1
                    if keep_ids:
                        held.append(ids[a:b].astype(np.int32))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)]
            if keep_ids:
                columns.append(pa.array(held, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"] + ["ids"] * keep_ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids array<int>" * keep_ids)


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, end_id: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Places every document in sequences of at most ``capacity`` tokens.

    Documents are tokenized once and written as pieces. Only the histogram of
    their lengths, at most ``capacity`` numbers, comes to the driver, where
    ``best_fit_plan`` fills sequences by counts. A piece then finds its slot by its
    rank among those of its length: the pieces of earlier parts and its place in
    its own, so pieces of one frequent length need not meet in a task.

    ``tokenizer`` is a rank file, by default ``byte_bpe_50k.tiktoken`` in the folder
    that TOKENIZER_DIR names; the same vocabulary as ``.json`` lies beside it. Returns one row per piece: ``doc_id``, ``piece`` (from
    0), ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of
    the ids as little-endian unsigned 32-bit numbers), ``sequence_id``, ``offset``
    and, with ``keep_ids``, ``ids``. A null or empty text is the end token alone;
    repeated rows are packed each; other columns are ignored.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    pieces = staged(tokenized_pieces(docs, capacity, tokenizer, end_id, keep_ids), "pieces")
    counts = staged(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece_lengths")
    plan, _ = best_fit_plan({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}, capacity)
    order = np.lexsort((plan[:, 1], plan[:, 0]))
    plan = plan[order]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One number orders the plan by length and rank; ranks stay below 2**50.
        keys = (plan[:, 0] << 50) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, from_rank, sequence, fit, offset = plan[np.searchsorted(keys, (length << 50) + rank, "right") - 1].T
            beyond = rank - from_rank
            out = batch.drop_columns(["rank"])
            yield out.append_column("sequence_id", pa.array(sequence + beyond // fit)) \
                .append_column("offset", pa.array(offset + beyond % fit * length))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, " + "ids array<int>, " * keep_ids
    return (
        pieces.join(before, ["length", "part"])
        .select(*columns, (F.col("before") + F.col("place")).alias("rank"))
        .mapInArrow(place, schema + "sequence_id long, offset long")
    )
