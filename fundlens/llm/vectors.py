"""Near-duplicate vectors by cosine, compared in tiles of 8-bit integers.

Vectors are scaled to length one and rounded to 8-bit components.  A tile's
rounded vectors are multiplied as one matrix product; the rounding error of
each vector bounds how far each product can be off.  Only pairs whose cosine
could lie on either side of the threshold are computed again in double
precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.components import connected_components, root
from fundlens.llm.tables import keep, read, tiles

#: Vectors in one part of a label, about.
TILE_VECTORS = 4000
#: Rows of a tile multiplied at once, and pairs computed again at once.
STRIP, RECOMPUTED = 500, 50_000
#: Components whose 8-bit products add up exactly in single precision.
EXACT_COMPONENTS = (1 << 24) // (127 * 127)


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit components, each vector's step, and the length of its rounding error."""
    step = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / step[:, None])
    return small.astype(np.float32), step, np.linalg.norm(vectors - small * step[:, None], axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], EXACT_COMPONENTS):
        total += a[:, k:k + EXACT_COMPONENTS] @ b[:, k:k + EXACT_COMPONENTS].T
    return total


def _linker(threshold: float):
    def link(table: pa.Table) -> pa.Table:
        """For each vector of the tile: its links there, and the first one it reaches by them."""
        ids, part = table.column("vec_id").to_numpy(), table.column("part").to_numpy()
        flat = pc.list_flatten(table.column("embedding").combine_chunks())
        vectors = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        small, step, error = _rounded(vectors)
        first, last = table.column("tile_a")[0].as_py(), table.column("tile_b")[0].as_py()
        rows, columns = np.flatnonzero(part == first), np.flatnonzero(part == last)
        links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for k in range(0, len(rows), STRIP):
            strip = rows[k:k + STRIP]
            near = _products(small[strip], small[columns]) * step[strip, None] * step[columns]
            # x.y - x'.y' = (x - x').y + x'.(y - y'), and |x'| <= 1 + |x - x'|
            slack = error[strip, None] + (1 + error[strip, None]) * error[columns] + 1e-9
            linked = near - slack >= threshold
            unsure = np.argwhere(~linked & (near + slack >= threshold))
            for u in range(0, len(unsure), RECOMPUTED):
                i, j = unsure[u:u + RECOMPUTED].T
                linked[i, j] = np.einsum("ij,ij->i", vectors[strip[i]], vectors[columns[j]]) >= threshold
            if first == last:
                linked &= strip[:, None] != columns
            links[strip] += linked.sum(axis=1)
            if first != last:
                links[columns] += linked.sum(axis=0)
            for i in np.flatnonzero(linked.any(axis=1)):
                # Partners under one parent are joined already: one of them will do.
                for j in np.unique(parent[columns[linked[i]]]):
                    a, b = root(parent, strip[i]), root(parent, j)
                    parent[max(a, b)] = min(a, b)
        roots = np.array([root(parent, i) for i in range(len(ids))], np.int64)
        return pa.table({"vec_id": pa.array(ids, pa.int64()), "links": pa.array(links),
                         "near_id": pa.array(ids[roots], pa.int64())})
    return link


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Returns one row for each ``vec_id``: ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether that is the vector itself).

    A vector links with nothing if its label is null, if it is null, empty or
    all zero, or if it holds a null or non-finite component; nor do vectors of
    different lengths.  Rows without an id are ignored.  Rows that repeat an id
    give one row, and each counts as a linked vector.
    """
    usable = (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    vectors = vectors.where("vec_id is not null")
    sound = (vectors.where(F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
             .withColumn("length", F.size("embedding")))
    groups = ["label", "length"]
    found = keep(tiles(sound, groups, "vec_id", F.lit(1), TILE_VECTORS)
                 .groupBy(*groups, "tile_a", "tile_b")
                 .applyInArrow(_linker(threshold), "vec_id long, links long, near_id long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    joined = connected_components(found.select("vec_id", "near_id"))
    return (vectors.select("vec_id").distinct().join(counts, "vec_id", "left")
            .join(joined.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_duplicate_vectors(read(spark, tables_dir, "embeddings"))
