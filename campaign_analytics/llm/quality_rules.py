"""Quality rules for documents: surface counts and likeness to trusted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_analytics.llm.text import SPACE, Words, blocks, mix, span_hashes, sums_by_row, windows
from campaign_analytics.operators.broadcast import broadcast_small

#: The n-grams, single words and pairs, fall into this many buckets.
BUCKETS = 1 << 16

#: Occurrences that each bucket is given beforehand, in the proportion of all text,
#: so that an n-gram seen a few times says little.
PRIOR = 200.0

#: Documents below this mean log ratio are rejected. Trusted text lies around 0;
#: garbled text and symbol runs lie below -0.1.
THRESHOLD = -0.06

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True


def ngram_buckets(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every word and every pair of neighbouring words."""
    first, pairs = windows(words, hashes, 2)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    return (np.concatenate([hashes, pairs]) >> shift).astype(np.int64), np.concatenate([words.row, words.row[first]])


def ngram_counts(docs: DataFrame) -> DataFrame:
    """Per bucket, its n-grams in ``trusted`` documents and in all; one row per bucket and task at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in blocks(batch):
                words = Words(block.column("text"))
                bucket, row = ngram_buckets(words, words.hashes())
                every += np.bincount(bucket, minlength=BUCKETS)
                good = block.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
                trusted += np.bincount(bucket[good[row]], minlength=BUCKETS)
        seen = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(trusted[seen]), pa.array(every[seen])], ["bucket", "trusted", "every"])

    counted = docs.select("text", "trusted").mapInArrow(count, "bucket long, trusted long, every long")
    return counted.groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("every").alias("every"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """log(share in trusted text / share in all text) of each bucket; at most ``BUCKETS`` rows come to the driver."""
    trusted, every = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, t, e in counts.collect():
        trusted[bucket], every[bucket] = t, e
    if not trusted.sum():
        return np.zeros(BUCKETS)
    share = trusted.sum() / every.sum()
    # The n-gram being scored is one of ``every``; without it, a document's own words do not count against it.
    return np.log((trusted + PRIOR * share) / (np.maximum(every - 1, 0) + PRIOR) / share)


def repeats_in_row(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have a twin with the same value in their row, and which of those are not its first."""
    key = mix(value + mix(row.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twin, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    twin[order[1:]] |= same
    later[order[1:]] = same
    twin[order[:-1]] |= same
    return twin, later


def surface_counts(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per text: characters in words, symbols, repeated lines, words in repeated five-word windows."""
    data, at, n = words.data, words.offsets, len(words.count)
    between = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
    # Lines that hold a word, without the line feed.
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    edge[1:][data == 10] = True
    line_start = np.flatnonzero(edge[:-1])
    line_end = np.append(line_start[1:], len(data))[:len(line_start)]
    line_end = line_end - ((line_end > line_start) & (data[line_end - 1] == 10) if len(line_end) else 0)
    held = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end = line_start[held], line_end[held]
    line_row = np.searchsorted(at, line_start, "right") - 1
    _, repeated_line = repeats_in_row(line_row, span_hashes(data, line_start, line_end))
    first, value = windows(words, hashes, 5)
    twin, _ = repeats_in_row(words.row[first], value)
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, first[twin], 1)
    np.add.at(cover, first[twin] + 5, -1)
    return {
        "word_chars": between(~SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": between(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_row[repeated_line], minlength=n),
        "n_repeat_words": np.bincount(words.row[np.cumsum(cover[:-1]) > 0], minlength=n),
    }


def score_quality(docs: DataFrame, trusted: DataFrame, min_words: int = 10, max_repeat_percent: int = 20,
                  threshold: float = THRESHOLD) -> DataFrame:
    """A verdict on every document.

    ``trusted`` holds the ``doc_id`` of documents known to be good. Words and word
    pairs of those and of all documents are counted in hashed buckets. A
    document's ``score`` is the mean log ratio of the two distributions over its
    n-grams; it is kept from ``threshold`` up, unless it has fewer than
    ``min_words`` words or more than ``max_repeat_percent`` of its words lie in
    five-word windows that it repeats.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``score``. A null text has no
    words and fails; without trusted documents every score is 0. Repeated rows are
    judged each and count each; other columns are ignored.
    """
    marked = trusted.where(F.col("doc_id").isNotNull()).select("doc_id").distinct().withColumn("trusted", F.lit(True))
    ratios = log_ratios(ngram_counts(
        docs.select("doc_id", "text").join(broadcast_small(marked), "doc_id", "left")
        .withColumn("trusted", F.coalesce("trusted", F.lit(False))))).astype(np.float32)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                words = Words(block.column("text"))
                hashes = words.hashes()
                found = {"n_words": words.count} | surface_counts(words, hashes)
                bucket, row = ngram_buckets(words, hashes)
                mean = sums_by_row(ratios[bucket], row, block.num_rows) / np.maximum(1, np.bincount(row, minlength=block.num_rows))
                failed = (found["n_words"] < min_words) | (100 * found["n_repeat_words"] > max_repeat_percent * found["n_words"])
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), *[pa.array(found[c].astype(np.int64)) for c in counts],
                     pa.array(failed), pa.array(~failed & (mean >= threshold)), pa.array(mean)],
                    ["doc_id", *counts, "base_failed", "kept", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, " + ", ".join(f"{c} long" for c in counts) + ", base_failed boolean, kept boolean, score double")
