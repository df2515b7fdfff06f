"""A Merkle manifest of a dataset: one digest that stands for every row, and proofs for each.

Rows are leaves; those of one group (a language, say) form a tree, and the groups'
roots form the tree above them. In a tree every two nodes in a row have the SHA-256
of their digests as parent, a last node without a partner that of its own, until
one node remains.

Trees are stored as blocks, aligned subtrees of up to 512 leaves, and the roots of
blocks are the leaves of the blocks above. Within a block, nodes lie in van Emde Boas
order: the upper half of its levels first, then the subtrees below, each stored the
same way, so a path from leaf to root stays in few places at any size of memory page.
Digests are hashed as lowercase hex.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_analytics.llm.staging import staged
from campaign_analytics.operators.broadcast import broadcast_small

#: Bytes of a digest.
WIDTH = 32

BLOCKS = "tree string, block long, size long, nodes binary, root binary"


def position(height: int, depth: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Places in van Emde Boas order of the nodes ``index`` at ``depth`` of a full tree with ``height`` levels."""
    depth, index = np.asarray(depth), np.asarray(index)
    if height == 1:
        return np.zeros(index.shape, np.int64)
    top = height // 2
    below = depth >= top
    first = np.where(below, 0, position(top, np.where(below, 0, depth), np.where(below, 0, index)))
    under = np.where(below, depth - top, 0)
    subtree, inner = index >> under, np.where(below, index & ((1 << under) - 1), 0)
    later = (1 << top) - 1 + subtree * ((1 << (height - top)) - 1) + position(height - top, under, inner)
    return np.where(below, later, first)


@lru_cache(maxsize=None)
def places(height: int) -> list[np.ndarray]:
    """For each level from the leaves up, where its nodes are stored in a block with ``height`` levels."""
    return [position(height, np.full(1 << d, d), np.arange(1 << d)) for d in reversed(range(height))]


def levels(size: int, height: int) -> int:
    """Levels of a block in a tree of ``size`` leaves: up to the tree's root, or ``height`` above the leaves."""
    return min(height, int(size - 1).bit_length()) + 1


def parent(*digests: bytes) -> bytes:
    return hashlib.sha256(b"".join(d.hex().encode() for d in digests)).digest()


def stored_block(leaves: list[bytes], height: int) -> tuple[bytes, bytes]:
    """A block's nodes in their stored order, absent ones as zeros, and its root."""
    held = np.zeros(((1 << height) - 1, WIDTH), np.uint8)
    for at in places(height):
        held[at[:len(leaves)]] = np.frombuffer(b"".join(leaves), np.uint8).reshape(-1, WIDTH)
        root = leaves[0]
        leaves = [parent(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
    return held.tobytes(), root


@dataclass(frozen=True)
class Manifest:
    """``leaves`` (``id``, ``tree``, ``size``, ``rank``, ``digest``), the ``blocks`` of the groups' trees by level, from the
    leaves up, those of the tree above them (``top``), and that tree's leaves (``groups``). A block has up to
    ``2 ** height`` leaves."""

    leaves: DataFrame
    blocks: list[DataFrame]
    top: list[DataFrame]
    groups: DataFrame
    height: int


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row: for each column ``-`` if null, else its length in bytes, a colon and the value."""
    parts = []
    for c in columns:
        value = F.col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Every row's ``rank``, from 0, within its ``tree`` by ``order``, and the tree's ``size``; no task gathers a tree."""
    spread = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = staged(spread.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "ordered_leaves")
    # A tree's rows within a part follow one another, so one offset per tree and part places them all.
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("tree", "part", F.sum("n").over(Window.partitionBy("tree")).alias("size"),
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("offset"))
    return rows.join(broadcast_small(offsets), ["tree", "part"]).withColumn("rank", F.col("at") + F.col("offset")).drop("part", "at", "offset")


def built(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The blocks of all trees over ``nodes`` (``tree``, ``size``, ``rank``, ``digest``), level by level until each has one root."""
    def build(key: tuple, group: pa.Table) -> pa.Table:
        order = np.argsort(group["rank"].to_numpy())
        size = group["size"][0].as_py()
        held, root = stored_block(group["digest"].take(order).to_pylist(), levels(size, height))
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "size": [size], "nodes": [held], "root": [root]})

    found = []
    while True:
        grouped = nodes.select("tree", "size", "rank", "digest", F.shiftright("rank", height).alias("block"))
        blocks = staged(grouped.groupBy("tree", "block").applyInArrow(build, BLOCKS), "manifest_blocks")
        found.append(blocks)
        nodes = blocks.where(F.col("size") > 1 << height).select(
            "tree", F.ceil(F.col("size") / (1 << height)).alias("size"), F.col("block").alias("rank"), F.col("root").alias("digest"))
        if nodes.isEmpty():
            return found


def roots(blocks: list[DataFrame], height: int) -> DataFrame:
    """``tree`` and ``root`` of every tree: the blocks that have all nodes of their level."""
    whole = [b.where(F.col("size") <= 1 << height).select("tree", F.col("root").alias("digest")) for b in blocks]
    out = whole[0]
    for b in whole[1:]:
        out = out.union(b)
    return out


def build_manifest(docs: DataFrame, id_column: str, group: str, columns: tuple[str, ...], height: int = 9) -> Manifest:
    """The manifest of ``docs``: leaves digest ``columns``, ordered by ``id_column`` within each ``group``.

    Groups are ordered by their UTF-8 bytes, null first. Nulls in ``id_column`` come
    first too, and rows that repeat an id are ordered by their digest. Of no rows the
    manifest is empty and has no root. Other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = staged(docs.select(F.col(id_column).alias("id"), tree.alias("tree"), row_digest(*columns).alias("digest")), "leaves")
    leaves = staged(ranked(leaves, "id", "digest"), "ranked_leaves")
    blocks = built(leaves, height)
    groups = staged(ranked(roots(blocks, height).select(F.lit("top").alias("tree"), F.col("tree").alias("name"), "digest"), "name"), "group_roots")
    return Manifest(leaves, blocks, built(groups, height), groups, height)


def stored_siblings(nodes: bytes, height: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For leaves of a block, the siblings on their way to its root and the side of each: ``L``, ``R`` or ``-`` for none."""
    held = np.frombuffer(nodes, np.uint8).reshape(-1, WIDTH)
    found, sides = [], []
    for at in places(height)[:-1]:
        other = held[at[ranks ^ 1]]
        found.append(other)
        sides.append(np.where(other.any(axis=1), np.where(ranks & 1, ord("L"), ord("R")), ord("-")))
        ranks = ranks >> 1
    if not found:
        return np.zeros((len(ranks), 0, WIDTH), np.uint8), np.zeros((len(ranks), 0), np.uint8)
    return np.stack(found, axis=1), np.stack(sides, axis=1).astype(np.uint8)


def with_proofs(nodes: DataFrame, blocks: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """``nodes`` (``tree``, ``rank`` and others) with their ``siblings`` up to the root and the ``sides`` of these.

    ``above`` has the siblings and sides from each tree's own root on. Blocks get
    theirs first, as leaves of the blocks above them, and hand them on to their nodes.
    """
    own, *upper = blocks
    one = F.col("size") <= 1 << height
    ends = own.where(one).select("tree", "block").join(above.select("tree", "siblings", "sides"), "tree")
    if upper:
        inner = own.where(~one).select("tree", F.col("block").alias("rank"))
        ends = ends.unionByName(with_proofs(inner, upper, above, height).withColumnRenamed("rank", "block"))
    ends = own.join(ends, ["tree", "block"])

    def look_up(key: tuple, group: pa.Table, block: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        siblings, sides = stored_siblings(row["nodes"], levels(row["size"], height), group["rank"].to_numpy() & ((1 << height) - 1))
        present = sides != ord("-")
        return group.drop_columns(["block"]) \
            .append_column("siblings", pa.array([s[p].tobytes() + row["siblings"] for s, p in zip(siblings, present)], pa.binary())) \
            .append_column("sides", pa.array([s.tobytes().decode() + row["sides"] for s in sides], pa.string()))

    schema = ", ".join(f"{n} {t}" for n, t in nodes.dtypes)
    return nodes.withColumn("block", F.shiftright("rank", height)).groupBy("tree", "block") \
        .cogroup(ends.groupBy("tree", "block")).applyInArrow(look_up, f"{schema}, siblings binary, sides string")


def folded(leaf: bytes, siblings: bytes, sides: str) -> bytes:
    """The root that a leaf and its siblings lead to."""
    at = 0
    for side in sides:
        other = [siblings[at:at + WIDTH]] if side != "-" else []
        leaf = parent(*other, leaf) if side == "L" else parent(leaf, *other)
        at += WIDTH * len(other)
    return leaf


def verify(manifest: Manifest, docs: DataFrame, id_column: str, columns: tuple[str, ...]) -> DataFrame:
    """Checks the rows of ``docs``, as they are now, against the manifest.

    Returns per id of either side ``id``, ``leaf`` and ``siblings`` as the manifest
    has them, ``sides``, ``subroot`` (its group's root), ``root``, ``folded_root``
    (from the row as it is now) and ``verified``: whether that is the root. Rows
    that the manifest lacks, and rows that are gone, are not verified. Rows that
    repeat an id are matched in the order of their digests. Digests are binary.
    """
    empty = manifest.groups.sparkSession.range(1).select(F.lit("top").alias("tree"), F.lit(b"").alias("siblings"), F.lit("").alias("sides"))
    groups = with_proofs(manifest.groups, manifest.top, empty, manifest.height)
    above = staged(groups.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "siblings", "sides"), "group_proofs")

    copy = F.row_number().over(Window.partitionBy("id").orderBy("digest"))
    now = docs.select(F.col(id_column).alias("id"), row_digest(*columns).alias("digest")).withColumn("copy", copy) \
        .select(F.col("id").alias("id_now"), F.col("copy").alias("copy_now"), F.col("digest").alias("leaf_now"))
    known = manifest.leaves.withColumn("copy", copy)
    both = known.join(now, F.col("id").eqNullSafe(F.col("id_now")) & (F.col("copy") == F.col("copy_now")), "full")
    rows = both.select(F.coalesce("id", "id_now").alias("id"), "tree", "rank", F.col("digest").alias("leaf"), "leaf_now")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [folded(*row) if row[0] else None for row in zip(*(batch[c].to_pylist() for c in ("leaf_now", "siblings", "sides")))]
            yield batch.append_column("folded_root", pa.array(ends, pa.binary()))

    inside = with_proofs(rows.where(F.col("tree").isNotNull()), manifest.blocks, above, manifest.height)
    schema = ", ".join(f"{n} {t}" for n, t in inside.dtypes)
    found = (
        inside.mapInArrow(fold, f"{schema}, folded_root binary")
        .join(broadcast_small(above.select("tree", "subroot")), "tree")
        .withColumn("root", roots(manifest.top, manifest.height).select("digest").scalar())
        .select("id", "leaf", "siblings", "sides", "subroot", "root", "folded_root",
                F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
    )
    unknown = rows.where(F.col("tree").isNull()).select("id", F.lit(False).alias("verified"))
    return found.unionByName(unknown, allowMissingColumns=True)
