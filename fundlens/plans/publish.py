"""Publishing result tables so readers never see a half-written version.

Each write goes to a staging folder; once Spark has committed it, the
folder is renamed into place as ``v=<sequence>`` and then marked with an
empty ``_PUBLISHED`` file.  Readers pick the highest marked version, so they
see either the previous or the new result, never a partial one -- also on
stores where a folder rename copies files one by one.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from fundlens.sources import fs

PUBLISHED = "_PUBLISHED"


def _versions(spark: SparkSession, root: str) -> list[str]:
    return [d for d in fs.list_dirs(spark, root)
            if d.startswith("v=") and is_published(spark, os.path.join(root, d))]


def is_published(spark: SparkSession, folder: str) -> bool:
    return fs.exists(spark, os.path.join(folder, PUBLISHED))


def publish_folder(spark: SparkSession, staging: str, final: str) -> str:
    """Move a committed staging folder into place and mark it published."""
    fs.rename(spark, staging, final)
    fs.touch(spark, os.path.join(final, PUBLISHED))
    return final


def publish(spark: SparkSession, df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the new version of the table at ``root``; its path."""
    staging = os.path.join(root, "_staging", uuid.uuid4().hex)
    df.write.mode("error").format(fmt).save(staging)
    version = f"v={time.time_ns():020d}"
    return publish_folder(spark, staging, os.path.join(root, version))


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = _versions(spark, root)
    return os.path.join(root, versions[-1]) if versions else None


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The current version of a published table (empty when none yet)."""
    path = latest_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class LayeredTable:
    """An append-only table: an optional stored base plus appended batches.

    Each append is first written to its own batch folder, then added to
    ``appended``, and the rows returned are read back from the batch
    folder, so callers see exactly what was written.
    """

    def __init__(self, schema, appended: str, base: str | None = None):
        self.schema = schema
        self.appended = appended
        self.base = base

    def read(self, spark: SparkSession) -> DataFrame:
        parts = []
        if self.base:
            parts.append(spark.read.schema(self.schema).parquet(self.base))
        if fs.exists(spark, self.appended):
            parts.append(spark.read.schema(self.schema).parquet(self.appended))
        if not parts:
            return spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        cols = [f.name for f in self.schema.fields]
        batch = os.path.join(os.path.dirname(self.appended.rstrip("/")), "_batches",
                             uuid.uuid4().hex)
        rows.select(*cols).write.mode("error").parquet(batch)
        written = spark.read.schema(self.schema).parquet(batch)
        written.write.mode("append").parquet(self.appended)
        return written
