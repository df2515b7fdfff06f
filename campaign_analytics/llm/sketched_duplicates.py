"""Near duplicates by fast similarity sketching, banding and exact verification.

A sketch has ``BINS`` coordinates. In each of up to ``2 * BINS`` rounds every
shingle of a set is hashed to a bin and offers it a value that grows with the round;
a bin keeps the least. In the first half of the rounds the bin is random, in the
second half all shingles go to the bin of that round, so no coordinate stays empty.
A set with many shingles fills all bins in the first round or two. The share of
equal coordinates of two sketches estimates the Jaccard similarity of the sets, as
closely as that many independent draws do.

Sets whose sketches agree in a whole band are compared: first by the number of equal
coordinates, whose distribution bounds the chance to lose a link, then by bitmaps, which
bound their overlap from above, and last exactly.
With 42 bands of six, a pair at a similarity of 0.85 shares none with probability
(1 - 0.85 ** 6) ** 42, below 1e-8, and few pairs below 0.5 share any.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_analytics.llm.near_duplicates import bitmap, linked_groups, most_overlap, shingle_sets
from campaign_analytics.llm.staging import staged
from campaign_analytics.llm.text import blocks, mix

BINS = 256
BANDS = 42
BAND_WIDTH = 6

#: Chance that the number of equal coordinates rules out a pair that reaches the similarity.
LOST = 1e-9

_ROUNDS = mix(np.arange(11, 11 + 2 * BINS, dtype=np.uint64))
_BAND_SALT = mix(np.arange(3001, 3001 + BANDS, dtype=np.uint64))
#: A value holds its round above this many bits of hash.
_HASH_BITS = np.uint64(52)


def similarity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` coordinates for each set of shingle hashes; none of the sets is empty."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    held = np.full((len(sets), BINS), np.iinfo(np.uint64).max, np.uint64)
    for i, salt in enumerate(_ROUNDS):
        if not len(rows):
            break
        value = mix(shingles ^ salt)
        place = (value & np.uint64(BINS - 1)).astype(np.int64) if i < BINS else np.full(len(rows), i - BINS)
        offered = (np.uint64(i) << _HASH_BITS) | (value >> (np.uint64(64) - _HASH_BITS))
        np.minimum.at(held.reshape(-1), rows * BINS + place, offered)
        open_rows = (held == np.iinfo(np.uint64).max).any(axis=1)[rows]
        rows, shingles = rows[open_rows], shingles[open_rows]
    return held


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A hash of every band of coordinates."""
    key = np.broadcast_to(_BAND_SALT, (len(sketches), BANDS))
    for part in np.moveaxis(sketches[:, :BANDS * BAND_WIDTH].reshape(-1, BANDS, BAND_WIDTH), 2, 0):
        key = mix(key + part)
    return key.view(np.int64)


def fewest_equal(percent: int, lost: float = LOST) -> int:
    """Equal coordinates that sets of that similarity fall short of with a chance of ``lost`` at most (Chernoff's bound)."""
    share = percent / 100
    for n in range(int(BINS * share), 0, -1):
        q = n / BINS
        distance = q * math.log(q / share) + ((1 - q) * math.log((1 - q) / (1 - share)) if share < 1 else 0)
        if math.exp(-BINS * distance) < lost:
            return n
    return 0


def overlap_bounds(pairs: np.ndarray, n: np.ndarray, maps: list[bytes]) -> np.ndarray:
    """Upper bound of the overlap of each pair of sets, from the bits in which their bitmaps differ.

    Bitmaps of one length are compared at a time; one of twice the length is folded first.
    """
    width, out = np.array([len(m) for m in maps]), np.zeros(len(pairs), np.int64)
    shorter = width[pairs].min(axis=1) if len(pairs) else np.zeros(0, np.int64)
    for w in np.unique(shorter):
        rows, at = np.unique(pairs[shorter == w], return_inverse=True)
        held = np.zeros((len(rows), w // 8), np.uint64)
        for i, row in enumerate(rows):
            held[i] = np.bitwise_xor.reduce(np.frombuffer(maps[row], np.uint64).reshape(-1, w // 8))
        at, differing = at.reshape(-1, 2), []
        for i in range(0, len(at), 1 << 14):
            a, b = at[i:i + (1 << 14)].T
            differing.append(np.bitwise_count(held[a] ^ held[b]).sum(axis=1, dtype=np.int64))
        out[shorter == w] = most_overlap(np.concatenate(differing), *n[pairs[shorter == w]].T)
    return out


def agreeing_pairs(n: np.ndarray, component: np.ndarray, part: np.ndarray, keys: np.ndarray, tile: int, bits: list[bytes],
                   percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of different components in a band's bucket that may reach the similarity, and the highest they can have.

    ``bits`` has a byte for each coordinate of a set's sketch and then its bitmap. With two parts, only rows of different parts are paired. Of all buckets that two
    rows share, that of their first common band gives the pair.
    """
    held, across = np.frombuffer(b"".join(b[:BINS] for b in bits), np.uint8).reshape(len(bits), BINS), part.min() != part.max()
    maps = [b[BINS:] for b in bits]
    found, likeness, step = [np.zeros((0, 2), np.int64)], [np.zeros(0)], max(1, (1 << 22) // held.size)
    # Rows of the largest component are not compared with each other.
    _, which, size = np.unique(component, return_inverse=True, return_counts=True)
    largest = which == size.argmax()
    others = np.flatnonzero(~largest)
    for i in range(0, len(others), step):
        one = others[i:i + step]
        equal = (held[one, None] == held[None]).sum(axis=2)
        near = (equal >= fewest_equal(percent)) & (largest | (one[:, None] < np.arange(len(held)))) & (component[one, None] != component)
        # A set has at most 100 / percent times as many shingles as one that it is similar to.
        near &= 100 * np.minimum(n[one, None], n) >= percent * np.maximum(n[one, None], n)
        if across:
            near &= part[one, None] != part
        x, y = np.nonzero(near)
        pairs = np.column_stack([one[x], y])
        same = keys[pairs[:, 0]] == keys[pairs[:, 1]]
        here = keys[pairs[:, 0], same.argmax(axis=1)] == tile
        pairs = pairs[here]
        overlap, total = overlap_bounds(pairs, n, maps), n[pairs].sum(axis=1)
        near = 100 * overlap >= percent * (total - overlap)
        found.append(pairs[near])
        likeness.append((overlap / (total - overlap))[near])
    return np.concatenate(found), np.concatenate(likeness)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document the size of its set, a 128-bit name of the set, its band keys, and a byte of every coordinate ahead of its bitmap."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                sets = list(shingle_sets(block.column("text"), words))
                filled = [i for i, s in enumerate(sets) if len(s)]
                made = similarity_sketches([sets[i] for i in filled])
                tiles, bits = [[]] * len(sets), [b""] * len(sets)
                for i, keys, coordinates in zip(filled, band_keys(made), mix(made).astype(np.uint8)):
                    tiles[i], bits[i] = keys, coordinates.tobytes() + bitmap(sets[i], doublings=2)
                names = [[int(f(mix(s + np.uint64(salt))).view(np.int64)) if len(s) else 0 for s in sets]
                         for f, salt in ((np.sum, 0), (np.bitwise_xor.reduce, 99))]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *[pa.array(x, pa.int64()) for x in names],
                     pa.array(tiles, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                    ["doc_id", "n_shingles", "name_a", "name_b", "tiles", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, name_a long, name_b long, tiles array<long>, bits binary")


def sketched_duplicate_groups(docs: DataFrame, percent: int = 85, words: int = 3) -> DataFrame:
    """The group of near duplicates of every document, and the one document of each group to keep.

    Two documents are linked when their sets of distinct ``words``-word shingles
    (A-Z lower-cased) have a Jaccard similarity of ``percent`` / 100 or more,
    confirmed on the sets; a group is all that links reach. ``percent`` is 85 at least,
    as less similar pairs may share no band.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` of the group) and ``kept``, whether that is the document
    itself. Documents without words, and null texts, have no shingles and no links;
    those without an id are kept. Rows that repeat a ``doc_id`` must repeat its text.
    Other columns are ignored.
    """
    if percent < 85:
        raise ValueError(f"the bands suit a similarity of 85 percent or more, not {percent}")
    groups = linked_groups(docs, staged(sketches(docs, words), "similarity_sketches"), agreeing_pairs, percent, words)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
