"""Near-duplicate documents by MinHash bands and odd sketches.

1. Each document's set of word shingles gives ``bands * rows`` MinHash
   samples.  The samples are folded into an odd sketch: a bitmap in which each
   sample flips one bit, so that the set bits of two sketches' XOR tell how
   many samples differ, most precisely for very similar sets.
2. Documents with equal sets are one class and go on as one document.
3. In each band, documents with equal samples are linked to the smallest and
   the largest id among them, and their sketches drop links between
   dissimilar ones.  Those like neither of the two are compared with each
   other, again by sketches.  What stays connected is a family.
4. Families are compared inside tiles of bounded size: sketches propose pairs,
   the full shingle sets confirm them, and a tile returns only as many links
   as connect its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import words
from fundlens.llm.components import connected_components, root
from fundlens.llm.tables import keep, read, tiles

SKETCH_BITS = 1024
#: Members of a family are at least this similar to a document they share a band with.
FAMILY_SIMILARITY = 0.5
#: Proposed pairs may look this much less similar than asked: five standard deviations.
SKETCH_MARGIN = 0.1
#: Shingles in one part of a family, at most about.
TILE_SHINGLES = 1_000_000
#: Documents in one part of a band bucket, about, where sketches alone are compared.
TILE_SKETCHES = 4000


def differing_bits(similarity: float, samples: int) -> float:
    """Bits expected to differ between the odd sketches of sets this similar."""
    return SKETCH_BITS / 2 * (1 - np.exp(-4 * samples * (1 - similarity) / SKETCH_BITS))


def minhash(sets: np.ndarray, at: np.ndarray, samples: int) -> np.ndarray:
    """``samples`` minima for each non-empty set, as a (set, sample) table."""
    starts = at[:-1][np.diff(at) > 0]
    out = np.zeros((samples, len(starts)), np.uint32)
    if not len(starts):
        return out.T
    short = (sets >> np.uint64(32)).astype(np.uint32)
    seeds = words.mix(np.arange(1, samples + 1, dtype=np.uint64) * words.STEP)
    for k, seed in enumerate(seeds):
        permuted = (short ^ np.uint32(seed & np.uint64(0xFFFFFFFF))) * np.uint32((seed >> np.uint64(32)) | np.uint64(1))
        out[k] = np.minimum.reduceat(permuted, starts)
    return np.ascontiguousarray(out.T)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold each row of samples into a parity bitmap of 64-bit words."""
    n, k = samples.shape
    named = samples.astype(np.uint64) | (np.arange(k, dtype=np.uint64) << np.uint64(32))
    place = (words.mix(named) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.bincount((np.arange(n)[:, None] * SKETCH_BITS + place).ravel(), minlength=n * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(n, SKETCH_BITS), axis=1).view(np.uint64)


def _lists(rows: np.ndarray, filled: np.ndarray) -> pa.Array:
    """One list of signed integers for each row, empty where not ``filled``."""
    at = np.concatenate(([0], np.cumsum(np.where(filled, rows.shape[1], 0))))
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(rows.ravel().view(np.int64)))


def _sketcher(shingle_words: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                sets, at = words.shingle_sets(part.column("text"), shingle_words)
                size = np.diff(at)
                samples = minhash(sets, at, bands * rows)
                keys = np.tile(np.arange(bands, dtype=np.uint64), (len(samples), 1))
                for r in range(rows):
                    keys = words.mix(keys * words.STEP + samples[:, r::rows])
                full, finger = size > 0, np.zeros((2, len(size)), np.uint64)
                if full.any():
                    starts = at[:-1][full]
                    finger[0, full] = np.add.reduceat(words.mix(sets ^ words.STEP), starts)
                    finger[1, full] = np.add.reduceat(words.mix(sets + words.STEP), starts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(size, pa.int64()), pa.array(finger[0].view(np.int64)),
                     pa.array(finger[1].view(np.int64)), _lists(keys, full), _lists(odd_sketches(samples), full)],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "odd"])
    return sketch


def _connect(tile: pa.Table, sketches: np.ndarray, most: float, alike) -> pa.Table:
    """Links that connect the tile's documents just as all its similar pairs would.

    Pairs whose sketches differ in up to ``most`` bits are tried, the nearest
    first, if nothing connects them yet; ``alike`` confirms them by their places.
    """
    ids, part = tile.column("doc_id").to_numpy(), tile.column("part").to_numpy()
    across = tile.column("tile_a")[0].as_py() != tile.column("tile_b")[0].as_py()
    parent = list(range(len(ids)))
    for i in range(len(ids) - 1):
        apart = np.bitwise_count(sketches[i + 1:] ^ sketches[i]).sum(axis=1)
        near = apart <= most
        if across:
            near &= part[i + 1:] != part[i]
        found = np.flatnonzero(near)
        for j in (found[np.argsort(apart[found])] + i + 1).tolist():
            a, b = root(parent, i), root(parent, j)
            if a != b and alike(i, j):
                parent[max(a, b)] = min(a, b)
    roots = np.array([root(parent, i) for i in range(len(ids))], np.int64)
    linked = roots != np.arange(len(ids))
    return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[roots[linked]], pa.int64())})


def _sketch_linker(most: float):
    def link(tile: pa.Table) -> pa.Table:
        sketches = pc.list_flatten(tile.column("odd").combine_chunks()).to_numpy().view(np.uint64)
        loose = tile.column("loose").to_pylist()
        return _connect(tile, sketches.reshape(len(tile), -1), most, lambda i, j: loose[i] or loose[j])
    return link


def _linker(shingle_words: int, percent: int, samples: int, most: float):
    def link(tile: pa.Table) -> pa.Table:
        sets, at = words.shingle_sets(tile.column("text").combine_chunks(), shingle_words)
        size = np.diff(at).tolist()

        def alike(i: int, j: int) -> bool:
            if 100 * min(size[i], size[j]) < percent * max(size[i], size[j]):
                return False
            both = len(np.intersect1d(sets[at[i]:at[i + 1]], sets[at[j]:at[j + 1]], assume_unique=True))
            return 100 * both >= percent * (size[i] + size[j] - both)
        return _connect(tile, odd_sketches(minhash(sets, at, samples)), most, alike)
    return link


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    bands: int = 48, rows: int = 7) -> DataFrame:
    """Groups of near-duplicate documents.

    Two documents are linked when their sets of ``shingle_words``-word shingles
    share at least ``percent`` percent of their union.  With the default bands
    a pair at 80 percent shares no band, and may be missed, once in 80,000.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included)
    and ``kept`` (whether that is the document itself).  A null or blank text
    has an empty set and is linked with nothing.  Rows without an id are
    ignored.  Rows that repeat an id belong to one group, so all are ``kept``
    or none is.
    """
    samples = bands * rows
    most = float(differing_bits(percent / 100 - SKETCH_MARGIN, samples))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    sketches = keep(docs.mapInArrow(
        _sketcher(shingle_words, bands, rows),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, odd array<long>"), "sketches")

    # One document stands for all with an equal set.
    same = ["n_shingles", "set_a", "set_b"]
    classes = keep(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    # Documents in one band bucket are linked to its smallest and largest id.
    buckets = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    hubs = (buckets.groupBy("bucket").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
            .where("lo < hi"))
    met = keep(buckets.join(hubs, "bucket"), "met")
    shared = (met.select("doc_id", F.explode(F.array("lo", "hi")).alias("hub"))
              .where("doc_id <> hub")
              .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct())
    odd = firsts.select("doc_id", "odd")
    apart = F.aggregate(F.zip_with("odd_a", "odd_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                        F.lit(0), lambda total, n: total + n)
    similar = keep(shared.join(odd.toDF("a", "odd_a"), "a").join(odd.toDF("b", "odd_b"), "b")
                   .where(apart <= float(differing_bits(FAMILY_SIMILARITY, samples))).select("a", "b"), "similar")

    # Those in the bucket that are like neither may still be like any other document there.
    loose = keep(met.where("lo < doc_id and doc_id < hi")
                 .join(similar.toDF("lo", "doc_id"), ["lo", "doc_id"], "left_anti")
                 .join(similar.toDF("doc_id", "hi"), ["doc_id", "hi"], "left_anti")
                 .select("bucket", "doc_id", F.lit(True).alias("loose")), "loose")
    around = (met.select("bucket", "doc_id").join(loose.select("bucket").distinct(), "bucket", "left_semi")
              .join(loose, ["bucket", "doc_id"], "left").withColumn("loose", F.col("loose").isNotNull()))
    alike = (tiles(around.join(odd, "doc_id"), ["bucket"], "doc_id", F.lit(1), TILE_SKETCHES)
             .groupBy("bucket", "tile_a", "tile_b").applyInArrow(_sketch_linker(most), "a long, b long"))
    families = connected_components(similar.union(alike)).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))

    # Every pair of a family is compared in one of its tiles.
    members = keep(tiles(families.join(firsts.select("doc_id", "n_shingles"), "doc_id"),
                         ["family"], "doc_id", F.col("n_shingles"), TILE_SHINGLES), "families")
    links = (docs.join(members.drop("n_shingles"), "doc_id").groupBy("family", "tile_a", "tile_b")
             .applyInArrow(_linker(shingle_words, percent, samples, most), "a long, b long"))
    groups = connected_components(links)

    named = classes.join(groups, classes.first_id == groups.node, "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id"))
    return (sketches.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree to 85 percent or more."""
    return near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, percent=85)
