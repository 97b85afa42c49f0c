"""Key-aware table operations: first/last row per key, surrogate ids.

Parquet enforces no keys, so these operators supply what a database's
primary keys and sequences would: insert-if-absent, last-wins upsert and
increasing surrogate ids that never change existing rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import checkpoint


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  last: bool = False) -> DataFrame:
    """Keep one row per key: the first (or last) under ``order``.

    Uses ``min_by``/``max_by`` over a struct of the row, an aggregate with a
    map-side partial step, so a key holding a large share of the rows is
    reduced before the shuffle instead of landing whole in one task.
    ``order`` must be a total order within a key for a stable choice.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    rank_key = F.struct(*order)
    pick = F.max_by(row, rank_key) if last else F.min_by(row, rank_key)
    return (df.groupBy(*keys).agg(pick.alias("_row"))
            .select(*keys, *[F.col("_row").getField(c).alias(c) for c in others])
            .select(*df.columns))


def anti_join_keys(batch: DataFrame, target: DataFrame,
                   keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is absent from ``target``.

    An anti-join ignores repeated target keys, so no distinct step is
    needed; only the key columns of ``target`` are read.
    """
    return batch.join(target.select(*keys), list(keys), "left_anti")


def number_rows(df: DataFrame, order: Sequence[Column], start: int = 0,
                name: str = "row_number") -> DataFrame:
    """Number the rows start+1, start+2, ... following ``order``.

    A distributed replacement for a global ``row_number()`` window, which
    would move every row into one task.  The rows are range-sorted and
    checkpointed to the shared checkpoint folder, so partition contents and
    order are fixed even if executors are lost; each partition's count then
    gives its offset (a table with one row per partition, which is safe to
    broadcast), and rows are numbered inside their partition.
    """
    ordered = checkpoint(df.orderBy(*order))
    with_pos = (ordered.withColumn("_pos", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright(F.col("_pos"), 33)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (with_pos.groupBy("_part")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .drop("_n"))
    numbered = with_pos.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.lit(start) + F.col("_before") + F.col("_pos") - F.col("_first")
               + F.lit(1)).cast("bigint"))
    return numbered.drop("_pos", "_part", "_first", "_before")


def max_value(df: DataFrame, column: str) -> int:
    """Largest value of an integer column (0 for an empty table)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def number_rows_by_key(df: DataFrame, keys: Sequence[str], start: int = 0,
                       name: str = "row_number", buckets: int | None = None) -> DataFrame:
    """Dense numbers start+1 ... start+n for rows with a unique ``keys``.

    Cheaper than :func:`number_rows` when no global order is needed: rows
    are hashed by key into buckets (uniform, since keys are unique), each
    bucket's count gives its offset (one row per bucket, safe to
    broadcast), and rows are numbered by key inside their bucket.  The
    numbering depends only on the keys, so recomputation after a lost
    executor gives the same numbers.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n))
    tagged = df.withColumn("_bucket", bucket)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .drop("_n"))
    inside = Window.partitionBy("_bucket").orderBy(*[F.col(k) for k in keys])
    numbered = tagged.join(F.broadcast(offsets), "_bucket").withColumn(
        name, (F.lit(start) + F.col("_before") + F.row_number().over(inside)).cast("bigint"))
    return numbered.drop("_bucket", "_before")
