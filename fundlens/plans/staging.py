"""Line-level views of the landed files, one step of the load at a time.

Each job shows the holdings lines after one more step of cleaning, so a
data engineer can inspect what the load sees: the scan, the stamp of fund
and date, NULL tokens, the cash test, the ticker lookup, the staging
schema, the lot filter and number parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import lines as L
from fundlens.sources.landing import (REQUIRED_COLUMNS, scan_holdings_csv,
                                      scan_landing_dir, scan_lines)
from fundlens.sources.tables import read_table

LINE_COLUMNS = ["file_id", "line_no", *REQUIRED_COLUMNS]


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holding_files")


def _stamped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = scan_landing_dir(_files(spark, tables_dir))
    return scan_lines(landed, keep=["etf_id", "dt"])


def _resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    securities = read_table(spark, tables_dir, "securities")
    return L.resolve_stock_ids(L.flag_cash_and_fx(_stamped_lines(spark, tables_dir)),
                               securities)


def scan_holdings_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_holdings_csv(_files(spark, tables_dir))


def scan_landing_dir_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = scan_landing_dir(_files(spark, tables_dir).drop("body"))
    return landed.select("file_id", "file_name", "etf_id", "dt", "landed_at")


def stamp_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.stamp_snapshot(_stamped_lines(spark, tables_dir)).select(
        "file_id", "line_no", "etf_id", "dt")


def normalize_nulls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.normalize_nulls(scan_holdings_csv(_files(spark, tables_dir)))


def drop_missing_ticker_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.drop_missing_ticker(scan_holdings_csv(_files(spark, tables_dir)))


def flag_cash_and_fx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = L.flag_cash_and_fx(scan_holdings_csv(_files(spark, tables_dir)))
    return lines.select("file_id", "line_no", "name", "is_cash")


def resolve_stock_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    resolved = L.drop_missing_ticker(_resolved(spark, tables_dir))
    return resolved.select("file_id", "line_no", "ticker", "stock_id")


def conform_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.conform_columns(_resolved(spark, tables_dir))


def drop_incomplete_lots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.drop_incomplete_lots(L.conform_columns(_resolved(spark, tables_dir)))


def parse_grouped_numbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = L.normalize_nulls(scan_holdings_csv(_files(spark, tables_dir)))
    return L.parse_grouped_numbers(lines).select(
        "file_id", "line_no", "shares", "market_value", "price", "bad")


def percent_to_fraction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = L.normalize_nulls(scan_holdings_csv(_files(spark, tables_dir)))
    return L.percent_to_fraction(lines).select(
        "file_id", "line_no", F.col("weight").cast("decimal(24,8)"))


# Expected-result SQL (DuckDB dialect) for the landing-folder view.
SCAN_LANDING_DIR_SQL = r"""
SELECT file_id, file_name,
       CASE WHEN regexp_matches(split_part(file_name, '.', 1), '^[0-9]+$')
            THEN TRY_CAST(split_part(file_name, '.', 1) AS BIGINT) END AS etf_id,
       TRY_CAST(nullif(regexp_extract(folder, '(?:^|/)dt=(\d{4}-\d{2}-\d{2})/', 1), '')
                AS DATE) AS dt,
       landed_at
FROM (SELECT file_id, landed_at, regexp_extract(path, '[^/]*$') AS file_name,
             regexp_replace(path, '[^/]*$', '') AS folder
      FROM holding_files)
"""
