"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.session import new_run_dir
from fundlens.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later jobs start from the written files, also after executors are lost,
    and the planner knows their size, so it broadcasts only what is small.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tiles(df: DataFrame, group: list[str], id_col: str, weight, limit: int) -> DataFrame:
    """Deal the rows of each group to tiles in which every pair of rows meets once.

    A group whose summed ``weight`` is over ``limit`` is cut by a hash of the
    id into parts of about that weight.  Tile (p, q) gets the rows of parts p
    and q: pairs inside a part are compared in tile (p, p), others in (p, q).
    Adds ``part``, ``tile_a`` and ``tile_b``; no task holds a whole group.
    """
    sizes = df.groupBy(*group).agg(
        F.ceil(F.sum(weight) / F.lit(limit)).cast("int").alias("parts"))
    parted = df.join(sizes, group).withColumn(
        "part", F.pmod(F.xxhash64(id_col), F.greatest("parts", F.lit(1))).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.greatest("parts", F.lit(1)) - 1))
    return (parted.withColumn("other", other)
            .withColumn("tile_a", F.least("part", "other"))
            .withColumn("tile_b", F.greatest("part", "other"))
            .drop("other", "parts"))
