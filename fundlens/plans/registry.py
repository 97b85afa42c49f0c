"""URL registry jobs: find each fund's holdings download link and register it.

Saved product pages are searched for the link whose text contains
``Download Holdings``; the fund is resolved from the ticker in the link
(retrying with the dotted class-share form) and registered once.  The
registry feeds the download manifest, which names the landing file each
fund's holdings must get.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions import text as T
from fundlens.operators import registry as R
from fundlens.plans.publish import LayeredTable, publish
from fundlens.schemas import FUND_URLS
from fundlens.session import new_run_dir
from fundlens.sources.tables import read_table, table_path

# Host of the fund site whose product paths are rebuilt into page URLs.
DEFAULT_SITE = "https://www.fundhouse.example"

DOWNLOAD_MANIFEST_SQL = """
SELECT etf_id, csv_url,
       CASE WHEN position('_holding' IN t) > 0 THEN substr(t, 1, position('_holding' IN t) - 1)
            ELSE t END AS symbol,
       CAST(etf_id AS VARCHAR) || '.csv' AS file_name
FROM (SELECT etf_id, csv_url,
             CASE WHEN position('fileName=' IN csv_url) > 0
                  THEN regexp_extract(csv_url, '.*fileName=(.*)$', 1) ELSE csv_url END AS t
      FROM fund_urls)
"""

TICKER_FROM_URL_SQL = DOWNLOAD_MANIFEST_SQL.replace("_holding'", "_holdings'").replace(
    "SELECT etf_id, csv_url,\n       CASE", "SELECT etf_id,\n       CASE").replace(
    " AS symbol,\n       CAST(etf_id AS VARCHAR) || '.csv' AS file_name", " AS ticker")


def write_url_pairs(links: DataFrame, root: str) -> str:
    """Publish headerless ``base_url,csv_url`` lines as the new version at ``root``.

    The new folder replaces the previous one for readers (see
    :func:`fundlens.plans.publish.latest_version`) in one rename; earlier
    versions are left in place.
    """
    return publish(links.sparkSession, R.url_pair_lines(links), root, fmt="text")


def build_url_registry(spark: SparkSession, registry: LayeredTable, pages: DataFrame,
                       securities: DataFrame, pairs_path: str) -> DataFrame:
    """Register new funds found in saved pages; return the added rows."""
    links = R.extract_download_links(pages).cache()
    write_url_pairs(links, pairs_path)
    resolved = R.resolve_fund_ids(links, securities)
    fresh = R.new_registry_rows(resolved, registry.read(spark))
    added = registry.append(spark, fresh)
    links.unpersist()
    return added


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fund_pages")


def build_url_registry_job(spark: SparkSession, tables_dir: str,
                           store_root: str | None = None) -> DataFrame:
    root = store_root or new_run_dir(spark, "registry")
    registry = LayeredTable(FUND_URLS, os.path.join(root, "fund_urls"),
                            base=table_path(tables_dir, "fund_urls"))
    return build_url_registry(spark, registry, _pages(spark, tables_dir),
                              read_table(spark, tables_dir, "securities"),
                              os.path.join(root, "url_pairs"))


def extract_download_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.extract_download_links(_pages(spark, tables_dir)).select(
        "page_id", "url", "csv_url")


def write_url_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = os.path.join(new_run_dir(spark, "url-pairs"), "url_pairs")
    path = write_url_pairs(R.extract_download_links(_pages(spark, tables_dir)), root)
    return spark.read.text(path).withColumnRenamed("value", "line")


def build_page_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.build_page_urls(_pages(spark, tables_dir), DEFAULT_SITE)


def resolve_fund_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = R.extract_download_links(_pages(spark, tables_dir))
    resolved = R.resolve_fund_ids(links, read_table(spark, tables_dir, "securities"))
    return resolved.select("page_id", "ticker", "etf_id")


def ticker_from_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.with_ticker(read_table(spark, tables_dir, "fund_urls")).select("etf_id", "ticker")


def dotted_ticker_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = R.with_ticker(read_table(spark, tables_dir, "fund_urls"))
    return t.select("etf_id", "ticker", T.dotted_ticker(F.col("ticker")).alias("dotted"))


def download_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.download_manifest(read_table(spark, tables_dir, "fund_urls"))


DOTTED_TICKER_SQL = """
SELECT etf_id, ticker,
       CASE WHEN length(ticker) = 0 THEN ''
            ELSE substr(ticker, 1, length(ticker) - 1) || '.' || substr(ticker, length(ticker))
       END AS dotted
FROM (""" + TICKER_FROM_URL_SQL + """)
"""

BUILD_PAGE_URLS_SQL = r"""
SELECT page_id, path,
       'https://www.fundhouse.example' || path || '?switchLocale=y&siteEntryPassthrough=true'
       AS page_url
FROM (SELECT page_id,
             regexp_replace(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*', ''),
                            '\?[\s\S]*$', '') AS path
      FROM fund_pages)
"""
