"""Set up an empty store from the feed files as delivered."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import registry as R
from fundlens.plans.master import DEFAULT_FUND_EXCHANGE, build_securities_master
from fundlens.plans.publish import LayeredTable
from fundlens.schemas import FUND_URLS, SECURITIES
from fundlens.sources import feeds


def bootstrap_store(spark: SparkSession, root: str, exchange_listing: str, fund_listing: str,
                    broker_assets: str, url_pairs: str) -> DataFrame:
    """Fill the securities master and the fund registry under ``root`` from files.

    The last four arguments are paths: the two listings as CSV, the broker's
    records as JSON lines, and ``page URL,download URL`` lines.  A pair whose
    ticker is not in the master is dropped, and a fund's first pair wins.
    Running it again with the same files adds nothing.  Returns the master's
    securities with the URLs of those that are registered funds.
    """
    master = LayeredTable(SECURITIES, os.path.join(root, "securities"))
    registry = LayeredTable(FUND_URLS, os.path.join(root, "fund_urls"))
    build_securities_master(
        spark, master, feeds.load_broker_assets(feeds.read_broker_assets(spark, broker_assets)),
        feeds.load_exchange_listing(feeds.read_exchange_listing(spark, exchange_listing)),
        feeds.load_fund_listing(feeds.read_fund_listing(spark, fund_listing), DEFAULT_FUND_EXCHANGE))
    securities = master.read(spark)
    resolved = R.resolve_fund_ids(feeds.read_url_pairs(spark, url_pairs), securities)
    registry.append(spark, R.new_registry_rows(resolved, registry.read(spark), order=("place",)))
    urls = registry.read(spark).withColumnRenamed("etf_id", "id")
    return securities.join(urls, "id", "left").select(
        "symbol", "name", "exchange", "country", "ipo_year", "csv_url", "base_url")
