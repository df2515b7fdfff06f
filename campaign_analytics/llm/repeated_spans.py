"""Removal of long word sequences that repeat an earlier document.

The windows of ``k`` words are the edges of a De Bruijn graph, from their first to
their last ``k - 1`` words. Edges that two documents share are found in buckets,
compacted to paths along the document and its source, and joined across buckets to
spans. The words at a span's source are then compared before it is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_analytics.llm.language_model import counted, lookup
from campaign_analytics.llm.staging import staged
from campaign_analytics.llm.text import Words, blocks, rolling, windows
from campaign_analytics.operators.broadcast import broadcast_small

#: Words in the part of a window whose smallest hash chooses its bucket. Neighbouring
#: windows mostly agree in it, so they travel and are compacted together.
ANCHOR_WORDS = 5

#: Text per bucket; about a million windows.
BUCKET_BYTES = 6_000_000

#: A window in more than this share of the documents is settled apart from the buckets.
COMMON_SHARE = 0.002
SAMPLE_DOCUMENTS = 5_000


def edges(words: Words, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every window of ``k`` words in one text."""
    hashes = words.hashes()
    first, value = windows(words, hashes, k)
    if not len(first):
        return first, value, value
    part = min(ANCHOR_WORDS, k)
    parts = rolling(hashes, part)
    anchor = parts[first]
    for i in range(1, k - part + 1):
        anchor = np.minimum(anchor, parts[first + i])
    return first, value, anchor


def common_windows(docs: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that a sample shows to be in very many documents, and the smallest document of each.

    There are at most 1 / ``COMMON_SHARE`` times as many as windows in an average
    document. Which ones are found decides where they are settled, not the result.
    """
    n = docs.count()
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, n // SAMPLE_DOCUMENTS))) == 0)

    def once_per_text(block: pa.RecordBatch) -> np.ndarray:
        words = Words(block.column("text"))
        first, value = windows(words, words.hashes(), k)
        order = np.lexsort((value, words.row[first]))
        value, row = value[order], words.row[first][order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
        return value[new].view(np.int64)

    least = max(10.0, min(n, SAMPLE_DOCUMENTS) * COMMON_SHARE)
    common = np.sort(sample.mapInArrow(counted(once_per_text, "window"), "window long, n long").groupBy("window")
                     .agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow()["window"].to_numpy().view(np.uint64))
    if not len(common):
        return common, np.zeros(0, np.int64)

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.full(len(common), np.iinfo(np.int64).max)
        for batch in batches:
            for block in blocks(batch):
                words = Words(block.column("text"))
                first, value = windows(words, words.hashes(), k)
                at = lookup(common, value)
                np.minimum.at(least, at[at >= 0], block.column("doc_id").to_numpy()[words.row[first[at >= 0]]])
        seen = np.flatnonzero(least < np.iinfo(np.int64).max)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(least[seen])], ["at", "doc_id"])

    found = docs.mapInArrow(owners, "at long, doc_id long").groupBy("at").agg(F.min("doc_id").alias("doc_id")).toArrow()
    owner = np.full(len(common), np.iinfo(np.int64).max)
    owner[found["at"].to_numpy()] = found["doc_id"].to_numpy()
    return common, owner


def runs(*steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs in which each entry follows from the one before.

    The first arrays of ``steps`` must stay equal, the last two must rise by one.
    """
    n = len(steps[0])
    new = np.ones(n, bool)
    new[1:] = np.any([np.diff(s) != 0 for s in steps[:-2]] + [np.diff(s) != 1 for s in steps[-2:]], axis=0)
    start = np.flatnonzero(new)
    return start, np.diff(np.append(start, n))


def repeated_paths(docs: DataFrame, k: int, common: np.ndarray) -> DataFrame:
    """Windows that a smaller document has too, compacted within their bucket.

    Returns ``doc_id``, ``start`` (a word), ``n`` (windows), ``source`` (the smallest
    document with them) and ``source_start``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(1, -(-size // BUCKET_BYTES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, size=4_000_000):
                words = Words(block.column("text"))
                first, value, anchor = edges(words, k)
                rare = lookup(common, value) < 0
                first, value = first[rare], value[rare]
                bucket = (anchor[rare] % np.uint64(n_buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                bucket, first, value = bucket[order], first[order], value[order]
                row = words.row[first]
                start, n = runs(bucket, row, first, first)
                ids = block.column("doc_id").to_numpy()[row[start]]
                places = (first - words.first[row]).astype(np.int32)[start]
                numbers, at = np.unique(bucket[start], return_index=True)
                ends = np.append(at[1:], len(start))
                cut = np.append(start, len(first))
                yield pa.RecordBatch.from_arrays([
                    pa.array(numbers, pa.int32()),
                    pa.array([value[cut[a]:cut[b]].tobytes() for a, b in zip(at, ends)], pa.binary()),
                    *[pa.array([x[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()) for x in (ids, places, n.astype(np.int32))],
                ], ["bucket", "windows", "ids", "starts", "lengths"])

    def compact(bucket: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(bucket[name].to_pylist()), kind)
        value, length = join("windows", np.uint64), join("lengths", np.int32)
        doc = np.repeat(join("ids", np.int64), length)
        place = np.repeat(join("starts", np.int32), length) + np.arange(len(value)) - np.repeat(np.cumsum(length) - length, length)
        order = np.argsort(value)
        same = value[order][1:] == value[order][:-1]
        twin = np.zeros(len(value), bool)
        twin[order[1:]] |= same
        twin[order[:-1]] |= same
        value, doc, place = value[twin], doc[twin], place[twin]
        order = np.lexsort((place, doc, value))
        value, doc, place = value[order], doc[order], place[order]
        head = np.flatnonzero(np.append(True, value[1:] != value[:-1])) if len(value) else np.zeros(0, np.int64)
        head = np.repeat(head, np.diff(np.append(head, len(value))))
        later = np.flatnonzero(doc > doc[head])
        source, source_place, doc, place = doc[head[later]], place[head[later]], doc[later], place[later]
        order = np.lexsort((place, doc))
        doc, source, place, source_place = (x[order] for x in (doc, source, place, source_place))
        start, n = runs(doc, source, place, source_place)
        return pa.table([doc[start], place[start].astype(np.int32), n.astype(np.int32), source[start], source_place[start].astype(np.int32)],
                        names=["doc_id", "start", "n", "source", "source_start"])

    return docs.mapInArrow(deal, "bucket int, windows binary, ids binary, starts binary, lengths binary") \
        .groupBy("bucket").applyInArrow(compact, "doc_id long, start int, n int, source long, source_start int")


def joined_paths(paths: DataFrame) -> DataFrame:
    """Paths of different buckets that continue each other, in the document and in its source, as one span."""
    in_text = Window.partitionBy("doc_id").orderBy("start")
    follows = (F.lag(F.col("start") + F.col("n")).over(in_text) == F.col("start")) & (F.lag("source").over(in_text) == F.col("source")) \
        & (F.lag(F.col("source_start") + F.col("n")).over(in_text) == F.col("source_start"))
    return (
        paths.withColumn("new", F.when(follows, 0).otherwise(1))
        .withColumn("span", F.sum("new").over(in_text))
        .groupBy("doc_id", "span").agg(F.min("start").alias("start"), F.sum("n").cast("int").alias("n"), F.first("source").alias("source"),
                                       F.min("source_start").alias("source_start"))
        .drop("span")
    )


def with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """``docs`` with the array ``spans`` of each document's (start, n)."""
    grouped = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n")).alias("spans"))
    return docs.join(broadcast_small(staged(grouped, "document_spans")), "doc_id", how)


def verified(docs: DataFrame, spans: DataFrame, k: int) -> DataFrame:
    """The spans whose words are those at their source."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                words = (text or "").encode().split()
                for s in wanted:
                    held = b" ".join(words[s["start"]:s["start"] + s["n"] + k - 1])
                    out.append((doc_id, s["start"], s["n"], hashlib.blake2b(held, digest_size=16).digest()))
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n", "digest"])

    at_source = spans.select(F.col("source").alias("doc_id"), F.col("source_start").alias("start"), "n")
    wanted = spans.select("doc_id", "start", "n").union(at_source)
    digests = staged(with_spans(docs, wanted, "inner").mapInArrow(digest, "doc_id long, start int, n int, digest binary").distinct(), "span_digests")
    of_source = digests.select(F.col("doc_id").alias("source"), F.col("start").alias("source_start"), "n", "digest")
    return spans.join(digests, ["doc_id", "start", "n"]).join(of_source, ["source", "source_start", "n", "digest"], "left_semi") \
        .select("doc_id", "start", "n")


def drop_repeated_spans(docs: DataFrame, k: int = 13) -> DataFrame:
    """Documents without the words that lie in a ``k``-word window which a document with a smaller id has too.

    Windows are judged on the input, not on what is left of it. Very common windows
    are looked up in memory; all others meet in buckets (see ``repeated_paths``).

    Returns ``doc_id``, ``text`` (the kept words, joined by one space), ``n_words``
    (before) and ``n_removed``. A null text has no words. Rows that repeat a
    ``doc_id`` are one document and do not repeat each other. Rows without a
    ``doc_id`` are left out. Other columns are ignored.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    common, owner = common_windows(docs, k)
    spans = staged(joined_paths(staged(repeated_paths(docs, k, common), "repeated_paths")), "repeated_spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words = Words(block.column("text"))
                change = np.zeros(len(words.start) + 1, np.int64)
                if len(common):
                    first, value = windows(words, words.hashes(), k)
                    at = lookup(common, value)
                    ids = block.column("doc_id").to_numpy()[words.row[first]]
                    hit = first[(at >= 0) & (ids > owner[at])]
                    change += np.bincount(hit, minlength=len(change)) - np.bincount(hit + k, minlength=len(change))
                for row, found in enumerate(block.column("spans").to_pylist()):
                    for s in found or ():
                        change[words.first[row] + s["start"]] += 1
                        change[words.first[row] + s["start"] + s["n"] + k - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                removed = np.bincount(words.row[gone], minlength=block.num_rows)
                texts = []
                for row, text in enumerate(block.column("text").to_pylist()):
                    kept = (text or "").encode().split()
                    if removed[row]:
                        stay = np.flatnonzero(~gone[words.first[row]:words.first[row + 1]])
                        kept = [kept[i] for i in stay]
                    texts.append(b" ".join(kept).decode())
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(texts, pa.string()), pa.array(words.count), pa.array(removed)],
                    ["doc_id", "text", "n_words", "n_removed"])

    return with_spans(docs, verified(docs, spans, k), "left") \
        .mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long")
