"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Documents become sets of hashed five-word shingles. Equal sets are one class.
Classes meet in tiles, made of those that share a key of three minimum hashes;
within a tile only size bands in reach of each other are paired. Each set has a
bitmap signature: comparing two by bit counts gives an upper bound of their
overlap, and only pairs that pass it are intersected exactly as sorted arrays.

With 40 keys a pair at a similarity of 0.8 is missed with probability
(1 - 0.8 ** 3) ** 40, below 1e-12, and a more similar pair less often.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_analytics.llm.components import connected_components
from campaign_analytics.llm.staging import staged
from campaign_analytics.llm.text import Words, blocks, mix, windows
from campaign_analytics.operators.broadcast import broadcast_small
from campaign_analytics.operators.skew import salted_join

KEYS = 40
HASHES_PER_KEY = 3

_FACTORS = mix(np.arange(1, KEYS * HASHES_PER_KEY + 1, dtype=np.uint64)) | np.uint64(1)
_KEY_SALT = mix(np.arange(7001, 7001 + KEYS, dtype=np.uint64))

#: Likeliest partners that a document is compared with before all remaining pairs are tried.
PARTNERS = 8

#: Rows of a tile that are compared with as many others at a time.
PART_ROWS = 1000


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a text of fewer than ``k`` words is one shingle."""
    words = Words(column, lower=True)
    hashes = words.hashes()
    first, value = windows(words, hashes, k)
    at = np.searchsorted(words.row[first], np.arange(len(words.count) + 1))
    for row, n in enumerate(words.count):
        if n >= k:
            yield np.unique(value[at[row]:at[row + 1]])
        elif n:
            short = np.uint64(n)
            for h in hashes[words.first[row]:words.first[row + 1]]:
                short = mix(np.array([short]) + h)[0]
            yield np.array([short], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def tile_keys(shingles: np.ndarray) -> np.ndarray:
    """``KEYS`` hashes, each of the set's minima under ``HASHES_PER_KEY`` hash functions."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[None, i:i + 2048] * _FACTORS[:, None]).min(axis=1), out=least)
    key = _KEY_SALT
    for part in least.reshape(KEYS, HASHES_PER_KEY).T:
        key = mix(key + part)
    return key.view(np.int64)


def bitmap(shingles: np.ndarray, doublings: int = 1) -> bytes:
    """Per bit, whether an odd number of shingles falls on it; two to four bits for each shingle, 64 at least.

    Further ``doublings`` give each shingle twice as many.

    A bitmap of half the length is the first half xor the second.
    """
    bits = 1 << max(6, int(len(shingles) - 1).bit_length() + doublings)
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def most_overlap(differing, n_a, n_b):
    """Upper bound of the overlap of two sets: every differing bit takes a shingle that only one of them has."""
    return (n_a + n_b - differing) // 2


def close_pairs(n: np.ndarray, component: np.ndarray, part: np.ndarray, keys: np.ndarray, tile: int, bits: list[bytes],
                percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of different components in a tile that the bit counts allow to reach the similarity.

    Sets fall into bands by the length of their bitmap. Sets in reach of each other
    are in one band or in neighbouring ones. With two parts, only rows of different
    parts are paired. Of all tiles that two rows share, the one of their first common
    key gives the pair. Returns the pairs and the highest similarity that each can have.
    """
    size, found, likeness = np.array([len(b) for b in bits]), [np.zeros((0, 2), np.int64)], [np.zeros(0)]
    across = part.min() != part.max()
    for width in np.unique(size):
        own, longer = np.flatnonzero(size == width), np.flatnonzero(size == 2 * width)
        rows = np.concatenate([own, longer])
        if len(rows) < 2:
            continue
        maps = np.frombuffer(b"".join(bits[i] for i in own), np.uint64).reshape(len(own), -1)
        if len(longer):
            halves = np.frombuffer(b"".join(bits[i] for i in longer), np.uint64).reshape(len(longer), 2, -1)
            maps = np.concatenate([maps, halves[:, 0] ^ halves[:, 1]])
        step = max(1, (1 << 21) // maps.size)
        for i in range(0, len(own), step):
            one = np.arange(i, min(i + step, len(own)))
            differing = np.bitwise_count(maps[one, None] ^ maps[None]).sum(axis=2, dtype=np.int64)
            n_a, n_b = n[rows[one], None], n[rows]
            near = linked(most_overlap(differing, n_a, n_b), n_a, n_b, percent) & (one[:, None] < np.arange(len(rows))) \
                & (component[rows[one], None] != component[rows])
            if across:
                near &= part[rows[one], None] != part[rows]
            x, y = np.nonzero(near)
            pairs = np.column_stack([rows[one[x]], rows[y]])
            same = keys[pairs[:, 0]] == keys[pairs[:, 1]]
            here = keys[pairs[:, 0], same.argmax(axis=1)] == tile
            pairs, overlap = pairs[here], most_overlap(differing[x, y], n_a[x, 0], n_b[y])[here]
            found.append(pairs)
            likeness.append(overlap / (n[pairs].sum(axis=1) - overlap))
    return np.concatenate(found), np.concatenate(likeness)


def linked(overlap, n_a, n_b, percent: int):
    return 100 * overlap >= percent * (n_a + n_b - overlap)


def sketches(docs: DataFrame, k: int) -> DataFrame:
    """Per document the size of its set, a 128-bit name of the set, tile keys and bitmap."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                rows = [
                    (len(s), int(mix(s).sum().view(np.int64)), int(np.bitwise_xor.reduce(mix(s + np.uint64(99))).view(np.int64)), tile_keys(s), bitmap(s))
                    if len(s) else (0, 0, 0, [], b"") for s in shingle_sets(block.column("text"), k)]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), *[pa.array(c, t) for c, t in zip(zip(*rows), kinds)]],
                    ["doc_id", "n_shingles", "name_a", "name_b", "tiles", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, name_a long, name_b long, tiles array<long>, bits binary")


def sorted_sets(docs: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """The sorted shingles of the documents whose id is a ``class_id`` of ``wanted``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                held = pa.array([s.tobytes() for s in shingle_sets(block.column("text"), k)], pa.binary())
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), held], ["class_id", "shingles"])

    ids = broadcast_small(wanted.select(F.col("class_id").alias("doc_id")))
    return docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi") \
        .mapInArrow(build, "class_id long, shingles binary").dropDuplicates(["class_id"])


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets reach the similarity.

    The set of a class with very many pairs is copied to several tasks, and its pairs are dealt to them.
    """
    def intersected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both_have = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(linked(both_have, len(x), len(y), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of_a, of_b = (sets.select(F.col("class_id").alias(s), F.col("shingles").alias(f"shingles_{s}")) for s in "ab")
    met = salted_join(salted_join(pairs, of_a, "a", "b", "inner"), of_b, "b", "a", "inner", hot_from=pairs)
    return met.mapInArrow(intersected, "a long, b long")


def leader_pairs(tiles: DataFrame) -> DataFrame:
    """Each class with the leader of another component that it meets in most tiles; one pair per class at most."""
    leaders = tiles.groupBy("tile").agg(F.min(F.struct("class_id", "component")).alias("leader"))
    return (
        tiles.join(leaders, "tile").where(F.col("component") != F.col("leader.component"))
        .groupBy("class_id", F.col("leader.class_id").alias("b")).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("class_id").agg(F.max(F.struct("n", (-F.col("b")).alias("negated"))).alias("best"))
        .select(F.col("class_id").alias("a"), (-F.col("best.negated")).alias("b"))
    )


def likeliest(pairs: np.ndarray, likeness: np.ndarray, most: int) -> np.ndarray:
    """Numbers of the pairs that are among the ``most`` likeliest of their first row."""
    order = np.lexsort((-likeness, pairs[:, 0]))
    first = pairs[order, 0]
    return order[np.arange(len(order)) - np.searchsorted(first, first) < most]


def open_pairs(tiles: DataFrame, sketches_met: DataFrame, percent: int, most: int | None = None,
               close: Callable = close_pairs) -> DataFrame:
    """Pairs of different components that share a tile and pass the bound of their sketches (see ``close_pairs``).

    A large tile is dealt into parts; each pair of parts is a cell of its own, so no
    task holds more than two parts. Pairs are formed and tested inside a cell, and
    only those that pass become rows, each once. With ``most``, a class is given no
    more than that many partners, the likeliest.
    """
    mixed = tiles.groupBy("tile").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high")) \
        .where(F.col("low") != F.col("high")).select("tile", F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts"))
    cells = (
        tiles.select("tile", "class_id", "component").join(mixed, "tile").join(sketches_met, "class_id")
        .withColumn("part", F.pmod(F.xxhash64("class_id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.xxhash64("tile", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
                "tile", "class_id", "component", "part", "n_shingles", "tiles", "bits")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: pa.Table) -> pa.RecordBatch:
            ids, component, part, n, tile, cell = (rows[c].to_numpy() for c in ("class_id", "component", "part", "n_shingles", "tile", "cell"))
            keys = rows["tiles"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
            bits, cut = rows["bits"].to_pylist(), np.flatnonzero(np.diff(cell)) + 1
            found, likeness = [np.zeros((0, 2), np.int64)], [np.zeros(0)]
            for i, j in zip(np.append(0, cut), np.append(cut, len(cell))):
                if j - i > 1:
                    near, alike = close(n[i:j], component[i:j], part[i:j], keys[i:j], tile[i], bits[i:j], percent)
                    if most:
                        near, alike = np.concatenate([near, near[:, ::-1]]), np.concatenate([alike, alike])
                        chosen = likeliest(near, alike, most)
                        near, alike = near[chosen], alike[chosen]
                    found.append(ids[i:j][near])
                    likeness.append(alike)
            both = np.concatenate(found)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(np.concatenate(likeness))], ["a", "b", "likeness"])

        # A cell can go on in the next batch: its rows wait for it.
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
            cell = rows["cell"].to_numpy()
            last = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if last:
                yield pairs(rows.slice(0, last))
            waiting = rows.slice(last)
        if waiting is not None and waiting.num_rows:
            yield pairs(waiting)

    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long, likeness double")
    if most:
        rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("likeness"), "b"))
        found = found.withColumn("rank", rank).where(F.col("rank") <= most)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """The group of near duplicates of every document.

    Two documents are linked when their sets of distinct ``words``-word shingles
    (A-Z lower-cased) have a Jaccard similarity of ``percent`` / 100 or more; a
    group is all that links reach. Copies are settled by their class. For the
    rest, classes are first compared with a leader of their tiles, then with their
    likeliest partners; by then a large group hangs together and need not be expanded
    into all its pairs. Last, every pair that shares a tile and is not yet in one
    group is compared, so no link between groups is left out.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest ``doc_id`` of the group. Documents without words, and null texts,
    have no shingles and no links. Rows that repeat a ``doc_id`` must repeat its
    text. Other columns are ignored. ``percent`` is 80 at least, as less similar sets
    may share no tile.
    """
    if percent < 80:
        raise ValueError(f"the tiles suit a similarity of 80 percent or more, not {percent}")
    return linked_groups(docs, staged(sketches(docs, words), "sketches"), close_pairs, percent, words)


def linked_groups(docs: DataFrame, sketched: DataFrame, close: Callable, percent: int, words: int) -> DataFrame:
    """The groups of ``near_duplicate_groups`` for any kind of sketch: documents whose sets may reach the
    similarity share a number in ``tiles``, and ``close`` bounds the similarity of two by their ``bits``."""
    filled = sketched.where(F.col("n_shingles") > 0)
    names = ["name_a", "name_b", "n_shingles"]
    # Written first, so that the join below can split the rows of a set that very many documents have.
    least = staged(filled.groupBy(*names).agg(F.min("doc_id").alias("class_id")), "classes")
    members = staged(filled.select("doc_id", *names).join(least, names).select("doc_id", "class_id"), "members")
    classes = filled.join(least.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi") \
        .dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "class_id")

    dealt = classes.select("class_id", "n_shingles", F.explode("tiles").alias("tile"))
    shared = dealt.groupBy("tile").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    tiles = staged(dealt.join(shared, "tile", "left_semi"), "tiles")
    met = staged(tiles.select("class_id").distinct(), "met_classes")
    met_classes = staged(classes.join(broadcast_small(met), "class_id", "left_semi").select("class_id", "n_shingles", "tiles", "bits"), "met_sketches")
    sets = staged(sorted_sets(docs, met, words), "shingle_sets")

    groups = met.sparkSession.createDataFrame([], "node long, component long")
    for search in (leader_pairs, lambda t: open_pairs(t, met_classes, percent, PARTNERS, close), lambda t: open_pairs(t, met_classes, percent, None, close)):
        grouped = tiles.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left") \
            .withColumn("component", F.coalesce("component", "class_id"))
        pairs = staged(search(grouped), "pairs")
        if pairs.isEmpty():
            break
        links = verified(pairs, sets, percent)
        groups = connected_components(links.union(groups.where("node != component")))
    return (
        sketched.select("doc_id", "n_shingles")
        .join(members.distinct(), "doc_id", "left")
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
    )
