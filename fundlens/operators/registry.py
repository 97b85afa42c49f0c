"""URL registry operators: download links in saved product pages.

Each fund's product page links to its holdings file; the link carries the
fund ticker after ``fileName=``.  Tickers of class shares appear without
their dot, so a lookup that misses retries once with the dotted form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import text as T
from fundlens.operators.keys import first_per_key
from fundlens.operators.lines import symbol_ids

LINK_TEXT = "Download Holdings"
LOCALE_QUERY = "?switchLocale=y&siteEntryPassthrough=true"


def extract_download_links(pages: DataFrame, text: str = LINK_TEXT) -> DataFrame:
    """Pages with a holdings link: ``csv_url`` decoded and made absolute."""
    href = T.first_link_with_text(F.col("html"), text)
    return (pages.where(F.col("html").isNotNull())
            .withColumn("_href", href).where(F.col("_href").isNotNull())
            .withColumn("csv_url", T.resolve_link(F.col("_href"), F.col("url")))
            .drop("_href"))


def build_page_urls(pages: DataFrame, site: str) -> DataFrame:
    """Rebuild each page's fetch URL from its site path."""
    path = T.url_path(F.col("url"))
    return pages.select("page_id", path.alias("path"),
                        F.concat(F.lit(site), path, F.lit(LOCALE_QUERY)).alias("page_url"))


def page_urls_from_paths(paths: DataFrame, site: str) -> DataFrame:
    """Fetch URLs from a list of site paths (one ``path`` per row)."""
    return paths.select("path", F.concat(F.lit(site), F.col("path"), F.lit(LOCALE_QUERY))
                        .alias("page_url"))


def url_pair_lines(links: DataFrame) -> DataFrame:
    """``base_url,csv_url`` text lines, unquoted."""
    return links.select(F.concat_ws(",", F.col("url"), F.col("csv_url")).alias("line"))


def with_ticker(df: DataFrame, suffix: str = "_holdings") -> DataFrame:
    return df.withColumn("ticker", T.ticker_from_url(F.col("csv_url"), suffix))


def resolve_fund_ids(links: DataFrame, securities: DataFrame) -> DataFrame:
    """Fund id of each link's ticker; the dotted form when the exact one misses."""
    lookup = symbol_ids(securities)
    exact = lookup.select(F.col("symbol").alias("ticker"), F.col("stock_id").alias("_exact"))
    dotted = lookup.select(F.col("symbol").alias("_dotted"), F.col("stock_id").alias("_dot_id"))
    t = with_ticker(links).withColumn("_dotted", T.dotted_ticker(F.col("ticker")))
    joined = t.join(exact, "ticker", "left").join(dotted, "_dotted", "left")
    return (joined.withColumn("etf_id", F.coalesce("_exact", "_dot_id"))
            .where(F.col("etf_id").isNotNull())
            .withColumn("ticker", F.when(F.col("_exact").isNull(), F.col("_dotted"))
                        .otherwise(F.col("ticker")))
            .drop("_exact", "_dot_id", "_dotted"))


def new_registry_rows(resolved: DataFrame, registry: DataFrame,
                      order: tuple[str, ...] = ("fetched_at", "page_id")) -> DataFrame:
    """One row per newly resolved fund, the first by ``order``: the earliest fetch, then the lowest page."""
    rows = resolved.select("etf_id", "csv_url", F.col("url").alias("base_url"), *order)
    first = first_per_key(rows, ["etf_id"], [F.col(c) for c in order])
    return (first.join(registry.select("etf_id"), "etf_id", "left_anti")
            .select("etf_id", "csv_url", "base_url"))


def download_manifest(registry: DataFrame) -> DataFrame:
    """Every registered fund's URL, ticker and landing file name."""
    return registry.select(
        "etf_id", "csv_url", T.ticker_from_url(F.col("csv_url"), "_holding").alias("symbol"),
        F.concat(F.col("etf_id").cast("string"), F.lit(".csv")).alias("file_name"))
