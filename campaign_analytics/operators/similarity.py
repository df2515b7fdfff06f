"""Products with similar text embeddings, found among all products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_analytics.operators.products import embedding_columns, quoted

NEIGHBOURS = "product_id long, similar_product_id long, similarity double"


def mean_vectors(features: DataFrame, key: str) -> DataFrame:
    """``key`` and ``vector``: the mean of every embedding column over the rows of the key.

    NULL, NaN and infinite values are skipped. Keys without a value in some column, or with zeros only, are left out.
    """
    finite = lambda c: F.when(~F.isnan(quoted(c)) & (F.abs(quoted(c)) != float("inf")), quoted(c))
    vector = F.array(*[F.avg(finite(c)) for c in embedding_columns(features)]).cast("array<double>")
    return features.groupBy(key).agg(vector.alias("vector")) \
        .where(~F.exists("vector", lambda x: x.isNull()) & F.exists("vector", lambda x: x != 0))


def product_vectors(features: DataFrame, variants: DataFrame) -> DataFrame:
    """The mean vector of each product over the features of its SKUs (see ``mean_vectors``)."""
    owners = variants.where(F.col("product_id").isNotNull()).select("sku", "product_id").distinct()
    return mean_vectors(features.join(owners, "sku"), "product_id")


def similar_products(vectors: DataFrame, k: int = 10, cell_products: int = 1000, probes: int = 16) -> DataFrame:
    """For each product the ``k`` others whose vectors have the largest cosine with its own.

    One product in ``cell_products``, picked by a hash, is the centre of a cell, and
    every product lies in the cell of its nearest centre; where vectors crowd, so do
    centres. A product is compared with all in the ``probes`` nearest cells, so the work
    grows with the products and not with their square, and a neighbour beyond those
    cells can be missed. Centres that are equally near take turns, which spreads
    products with equal vectors. A product with fewer than ``k`` others in its cells is
    compared with all products.

    ``vectors`` holds ``product_id`` and ``vector``, is read several times, and should be a written table.
    """
    n = vectors.count()
    count = -(-n // cell_products)
    if n < 2:
        return vectors.sparkSession.createDataFrame([], NEIGHBOURS)
    picked = vectors.orderBy(F.xxhash64("product_id"), "product_id").limit(count).collect()
    centres = np.array([r.vector for r in picked])
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)

    def deal(cells: int):
        def into_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                step = max(1, (1 << 22) // len(centres))
                for batch in (whole.slice(i, step) for i in range(0, whole.num_rows, step)):
                    ids = batch["product_id"].to_numpy()
                    held = batch["vector"].flatten().to_numpy().reshape(len(ids), -1)
                    held = held / np.linalg.norm(held, axis=1, keepdims=True)
                    turn = (ids[:, None] * 2654435761 + np.arange(len(centres)) * 40503) % 65536
                    order = np.argsort(-(held @ centres.T + turn * 1e-14), axis=1, kind="stable")[:, :cells]
                    rows = np.repeat(np.arange(len(ids)), order.shape[1])
                    own = np.arange(len(rows)) % order.shape[1] == 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(order.ravel()), pa.array(ids[rows]), pa.array(own), pa.array(list(held[rows]), pa.list_(pa.float64()))],
                        ["cell", "product_id", "own", "vector"])
        return into_cells

    def nearest(cell: pa.Table) -> pa.Table:
        ids, own = cell["product_id"].to_numpy(), cell["own"].to_numpy()
        held = cell["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        others, other_ids = held[own], ids[own]
        out = [np.zeros((0,), np.int64)] * 2 + [np.zeros(0)]
        step = max(1, (1 << 22) // max(1, len(others)))
        for i in range(0, len(ids) if len(others) else 0, step):
            cosine = np.clip(held[i:i + step] @ others.T, -1, 1)
            cosine[ids[i:i + step, None] == other_ids] = -np.inf
            best = np.argpartition(-cosine, min(k, len(others)) - 1, axis=1)[:, :k]
            found = np.take_along_axis(cosine, best, axis=1)
            real = np.isfinite(found)
            rows = np.broadcast_to(ids[i:i + step, None], best.shape)
            out = [np.concatenate([a, b]) for a, b in zip(out, (rows[real], other_ids[best][real], found[real]))]
        return pa.table(out, names=["product_id", "similar_product_id", "similarity"])

    def search(rows: DataFrame) -> DataFrame:
        best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "similar_product_id")
        return rows.groupBy("cell").applyInArrow(nearest, NEIGHBOURS).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")

    dealt = "cell long, product_id long, own boolean, vector array<double>"
    found = search(vectors.mapInArrow(deal(probes), dealt))
    if probes >= count:
        return found
    served = found.groupBy("product_id").count().where(F.col("count") >= min(k, n - 1)).select("product_id")
    rest = vectors.join(served, "product_id", "left_anti")
    if rest.isEmpty():
        return found
    everywhere = rest.mapInArrow(deal(count), dealt).union(vectors.join(served, "product_id", "left_semi").mapInArrow(deal(1), dealt))
    return found.join(served, "product_id", "left_semi").union(search(everywhere).join(served, "product_id", "left_anti"))
