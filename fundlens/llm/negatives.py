"""Hard negatives: vectors of another label that score just below an anchor's positives.

Scores are exact integer products.  Most of them are never worked out: every
vector's angles to a few reference directions are stored, and by the triangle
inequality two vectors' own angle lies between the difference and the sum of
their angles to any reference.  Times the lengths, that bounds the scores between
an anchor and a strip of similar vectors.  Strips whose bounds miss all of the
anchor's windows are left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.tables import keep

#: Directions, and the vectors (least hashes of the id) that they are chosen from.
REFERENCES, SAMPLE = 16, 2000
#: Vectors of one strip; vectors and anchors that one task compares at once, about.
STRIP, TILE_VECTORS, TILE_ANCHORS = 256, 20_000, 2000
#: Vectors are scaled by this and rounded down.
SCALE = 256
#: Products up to here are exact in double precision.
EXACT = 1 << 53
SLACK = 1e-6  # radians; far above the rounding error of an angle
FOUND = "anchor_id long, window int, other_id long, score long"


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles in radians; a zero vector counts as at a right angle to everything."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ directions.T / np.where(lengths > 0, lengths, 1), -1, 1))


def _spread(sample: np.ndarray) -> np.ndarray:
    """Directions far apart: each is the vector farthest from those before it."""
    sample = sample[np.any(sample != 0, axis=1)]
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    chosen = sample[:1]
    while 0 < len(chosen) < min(REFERENCES, len(sample)):
        chosen = np.vstack([chosen, sample[np.argmin((sample @ chosen.T).max(axis=1))]])
    return chosen


def _measure(references: dict[int, np.ndarray]):
    """Store each vector's angles to the references, and which is nearest."""
    def run(batches):
        for batch in batches:
            sizes = np.array(batch.column("size").to_pylist(), np.int64)
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                directions = references.get(size, np.zeros((0, size)))
                angles = _angles(_matrix(part.column("vector")), directions)
                near = angles.argmin(axis=1) if len(directions) else np.zeros(part.num_rows, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(near, pa.int32()), pa.array(list(angles), pa.list_(pa.float64()))],
                    [*part.schema.names, "near", "angles"])
    return run


class _Best:
    """The first ``k`` rows found so far for each anchor and window."""

    def __init__(self, low: np.ndarray, k: int):
        self.k, self.windows = k, low.shape[1]
        self.least = low.copy()  # a score below this can't be among the first k
        self.found = np.zeros((3, 0), np.int64)  # anchor and window, score, id

    def add(self, owner: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        owner, score, ids = np.hstack([self.found, np.vstack([owner, score, ids])])
        order = np.lexsort((ids, -score, owner))
        owner, score, ids = owner[order], score[order], ids[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        last = rank == self.k - 1
        self.least.reshape(-1)[owner[last]] = score[last]
        self.found = np.vstack([owner, score, ids])[:, rank < self.k]


def _search(k: int, same_label: bool):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        """For each anchor and score window, the first ``k`` of the rows in it."""
        if not anchors.num_rows or not rows.num_rows:
            return pa.table({n: pa.array([], t) for n, t in zip(
                ("anchor_id", "window", "other_id", "score"), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))})
        ids, labels = (anchors.column(c).to_numpy() for c in ("vec_id", "label_no"))
        vectors, angles = _matrix(anchors.column("vector")), _matrix(anchors.column("angles"))
        low, high = _matrix(anchors.column("low")), _matrix(anchors.column("high"))
        lengths, best = np.linalg.norm(vectors, axis=1), _Best(low, k)
        other_ids, other_labels = (rows.column(c).to_numpy() for c in ("vec_id", "label_no"))
        others, other_angles = _matrix(rows.column("vector")), _matrix(rows.column("angles"))
        other_lengths = np.linalg.norm(others, axis=1)
        order = np.lexsort((other_angles[:, rows.column("near")[0].as_py()], other_labels)) \
            if other_angles.shape[1] else np.arange(len(others))
        for at in range(0, len(order), STRIP):
            strip = order[at:at + STRIP]
            nearest, farthest = other_angles[strip].min(axis=0), other_angles[strip].max(axis=0)
            apart = np.maximum(angles - farthest, nearest - angles).max(axis=1, initial=0) - SLACK
            reach = np.minimum(angles + farthest, 2 * math.pi - angles - nearest).min(axis=1, initial=math.pi) + SLACK
            cosines = np.cos(np.clip([apart, reach], 0, math.pi))
            bounds = cosines[:, :, None] * lengths[:, None] * [other_lengths[strip].min(), other_lengths[strip].max()]
            slack = 1 + 1e-9 * np.abs(bounds).max(axis=(0, 2))
            above, below = bounds[0].max(axis=1) + slack, bounds[1].min(axis=1) - slack
            open_ = np.flatnonzero(((above[:, None] >= best.least) & (below[:, None] <= high)).any(axis=1))
            if same_label:
                open_ = open_[np.isin(labels[open_], other_labels[strip])]
            if not len(open_):
                continue
            scores = _products(vectors[open_], others[strip])
            fits = (labels[open_, None] == other_labels[strip]) == same_label
            fits &= ids[open_, None] != other_ids[strip]
            for w in range(best.windows):
                i, j = np.nonzero(fits & (scores >= best.least[open_, w, None]) & (scores <= high[open_, w, None]))
                best.add(open_[i] * best.windows + w, scores[i, j], other_ids[strip[j]])
        owner, score, found = best.found
        return pa.table({"anchor_id": ids[owner // best.windows], "window": pa.array(owner % best.windows, pa.int32()),
                         "other_id": found, "score": score})
    return search


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _first(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` over all tiles, with their rank."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _compare(anchors: DataFrame, rows: DataFrame, near: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Search all rows for every anchor, in tiles of some anchors and some rows.

    ``near`` has one row for each reference and length of vectors: how many tiles
    the vectors near it fill, and how many all anchors do.
    """
    def number(count: str):
        return F.pmod(F.xxhash64("vec_id"), count).cast("int")

    def each(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    tile = ["size", "near", "tile", "anchor_tile"]
    asking = (anchors.drop("near").join(F.broadcast(near), "size")
              .withColumn("anchor_tile", number("anchor_tiles")).withColumn("tile", each("tiles")))
    near = near.toDF(*near.columns)  # columns of its own, as both sides come from one table
    asked = (rows.toDF(*rows.columns).join(F.broadcast(near), ["size", "near"])
             .withColumn("tile", number("tiles")).withColumn("anchor_tile", each("anchor_tiles")))
    return _first(asking.groupBy(*tile).cogroup(asked.groupBy(*tile)).applyInArrow(_search(k, same_label), FOUND), k)


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """For every anchor and positive, the best rows of other labels that score no more.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Components are multiplied by 256 and rounded down; a score is the integer
    product of two vectors.  Higher scores come first, then smaller ids.  Anchors
    are the rows whose ``vec_id`` is divisible by ``every``; an anchor's positives are the
    first other rows of its label.  A row of another label is a hard negative of
    a positive if it scores ``percent`` to 100 per cent of the positive's score, so
    a positive that scores below zero has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id, label or vector take no
    part, nor do those with a null or non-finite component.  Vectors are compared
    only with those of their length.  Of rows that repeat an id, the one with the
    least label and vector counts.  Components must be below 2^20 in size, so that
    scores fit 64 bits.

    The driver gets 2,000 vectors at most, to choose the reference directions.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.struct(
        F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")).alias("row"))
            .where("vec_id is not null").groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
            .where(F.col("label").isNotNull() & (F.size("embedding") > 0) & sound)
            .select("vec_id", F.xxhash64("label").alias("label_no"), F.size("embedding").alias("size"),
                    F.transform("embedding", lambda x: F.floor(x * SCALE).cast("double")).alias("vector")))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("size", "vector").limit(SAMPLE).collect()
    references = {size: _spread(np.array([r.vector for r in sample if r["size"] == size]))
                  for size in {r["size"] for r in sample}}
    rows = keep(rows.mapInArrow(_measure(references), "vec_id long, label_no long, size int, vector array<double>, "
                                "near int, angles array<double>"), "measured-vectors")
    is_anchor, per_size = F.col("vec_id") % every == 0, Window.partitionBy("size")
    near = (rows.groupBy("size", "near").agg(F.count("*").alias("n"), F.count_if(is_anchor).alias("anchors"))
            .select("size", "near", F.ceil(F.col("n") / TILE_VECTORS).cast("int").alias("tiles"),
                    F.ceil((F.sum("anchors").over(per_size) + 1) / TILE_ANCHORS).cast("int").alias("anchor_tiles")))
    anchors, endless = rows.where(is_anchor), 1 << 62
    first = keep(_compare(anchors.withColumn("low", F.array(F.lit(-endless))).withColumn("high", F.array(F.lit(endless))),
                          rows, near, positives, True), "positives")
    # One window of scores for each positive, in order; missing ones stay empty.
    score = F.col("score")
    window = F.struct("rank", F.when(score >= 0, F.expr(f"(score * {percent} + 99) div 100")).otherwise(1).alias("low"),
                      F.greatest(score, F.lit(0)).alias("high"))
    windows = first.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(window)).alias("w"))
    missing = [F.array_repeat(F.lit(empty).cast("long"), positives - F.size("w")) for empty in (1, 0)]
    anchors = anchors.join(windows, "vec_id").select(
        anchors["*"], F.concat("w.low", missing[0]).alias("low"), F.concat("w.high", missing[1]).alias("high"))
    found = _compare(anchors, rows, near, negatives, False)
    chosen = first.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("other_id").alias("positive_id"),
                          F.col("score").alias("positive_score"))
    return found.join(chosen, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
