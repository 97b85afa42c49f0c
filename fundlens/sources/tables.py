"""Stored tables, read with their declared schemas.

A table folder holds one Parquet dataset per table, ``<name>.parquet``.
Reading with the declared schema (instead of inferring it) keeps types
stable across files and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fundlens.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``tables_dir``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored holdings snapshot, unchanged, with its declared types."""
    return read_table(spark, tables_dir, "holdings")


# Expected-result SQL (DuckDB dialect): the snapshot, unchanged.
SCAN_TABLE_SQL = """
SELECT holding_id, etf_id, stock_id, dt, num_shares, weight, market_value, average_price
FROM holdings
"""
