"""Securities master operators: feed union, overrides, inserts and merges.

The master is keyed by ``symbol`` (exact, case-sensitive) and carries a
surrogate ``id`` that never changes once given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.keys import anti_join_keys, first_per_key, max_value, number_rows

MASTER_COLUMNS = ["id", "symbol", "name", "exchange", "country", "ipo_year"]
ATTRIBUTES = ["name", "exchange", "country", "ipo_year"]

# Feed priority: the first feed to supply a symbol wins.
FEED_ORDER = {"broker": 1, "exchange": 2, "fund": 3}


def override_symbol(rows: DataFrame, overrides: dict[str, str]) -> DataFrame:
    """Replace ``symbol`` for companies named exactly in ``overrides``."""
    symbol = F.col("symbol")
    expr = None
    for name, value in overrides.items():
        cond = F.col("name") == F.lit(name)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return rows
    return rows.withColumn("symbol", expr.otherwise(symbol))


def union_security_feeds(broker: DataFrame, exchange: DataFrame,
                         fund: DataFrame) -> DataFrame:
    """Stack the feeds with their name, priority and in-feed order.

    ``seq`` is the listing line number (NULL for the broker feed, whose
    order is ``asset_id``).  Nothing is deduplicated.
    """
    cols = ["symbol", "name", "exchange", "country", "ipo_year"]
    b = broker.select(F.lit("broker").alias("feed"), F.lit(1).alias("priority"),
                      F.lit(None).cast("bigint").alias("seq"), "asset_id", *cols)
    e = exchange.select(F.lit("exchange").alias("feed"), F.lit(2).alias("priority"),
                        F.col("row_no").alias("seq"),
                        F.lit(None).cast("string").alias("asset_id"), *cols)
    f = fund.select(F.lit("fund").alias("feed"), F.lit(3).alias("priority"),
                    F.col("row_no").alias("seq"),
                    F.lit(None).cast("string").alias("asset_id"), *cols)
    return b.unionByName(e).unionByName(f)


def feed_order() -> list[F.Column]:
    return [F.col("priority"), F.col("seq"), F.col("asset_id")]


def feed_symbol_conflicts(feeds: DataFrame) -> DataFrame:
    """Symbols that two or more feeds supply under different names.

    Distinct (symbol, feed) and (symbol, name) pairs are formed first, so
    only distinct values are ever gathered per symbol.
    """
    rows = feeds.where(F.col("symbol").isNotNull())
    by_feed = (rows.select("symbol", "feed").distinct().groupBy("symbol")
               .agg(F.count(F.lit(1)).alias("_nf"),
                    F.sort_array(F.collect_list("feed")).alias("feeds")))
    by_name = (rows.where(F.col("name").isNotNull()).select("symbol", "name").distinct()
               .groupBy("symbol")
               .agg(F.count(F.lit(1)).alias("_nn"),
                    F.sort_array(F.collect_list("name")).alias("names")))
    return (by_feed.join(by_name, "symbol")
            .where((F.col("_nf") >= 2) & (F.col("_nn") >= 2))
            .select("symbol", "feeds", "names"))


def insert_if_absent(candidates: DataFrame, master: DataFrame,
                     order: list[F.Column]) -> DataFrame:
    """Candidates whose symbol is new, the first under ``order`` winning."""
    fresh = anti_join_keys(candidates.where(F.col("symbol").isNotNull()), master, ["symbol"])
    return first_per_key(fresh, ["symbol"], order)


def assign_surrogate_ids(rows: DataFrame, master: DataFrame,
                         order: list[F.Column]) -> DataFrame:
    """Give ``rows`` ids max(id)+1, max(id)+2, ... following ``order``."""
    return number_rows(rows, order, start=max_value(master, "id"), name="id")


def feed_is_complete(rows: DataFrame) -> bool:
    """A feed loads only when no row lacks a symbol, name or exchange."""
    missing = (F.col("symbol").isNull() | F.col("name").isNull()
               | F.col("exchange").isNull())
    return rows.where(missing).limit(1).count() == 0


def upsert(updates: DataFrame, master: DataFrame) -> DataFrame:
    """The whole master after merging ``updates``, the last row per symbol winning.

    Known symbols keep their id and take the update's attributes (NULLs
    included); new symbols get new ids above every existing id.
    """
    last = first_per_key(updates.where(F.col("symbol").isNotNull()), ["symbol"],
                         [F.col("row_no")], last=True)
    merged = master.alias("m").join(last.alias("u"), "symbol", "full_outer").select(
        F.col("m.id").alias("id"), "symbol",
        *[F.when(F.col("u.row_no").isNotNull(), F.col(f"u.{a}"))
          .otherwise(F.col(f"m.{a}")).alias(a) for a in ATTRIBUTES],
        F.col("u.row_no").alias("row_no"))
    new = merged.where(F.col("id").isNull()).drop("id")
    new = assign_surrogate_ids(new, master, [F.col("row_no")])
    return (merged.where(F.col("id").isNotNull()).select(*MASTER_COLUMNS)
            .unionByName(new.select(*MASTER_COLUMNS)))


def unregistered_funds(fund_listing: DataFrame, master: DataFrame,
                       fund_urls: DataFrame) -> DataFrame:
    """Listed funds in the master without a registered download URL."""
    tickers = (fund_listing.where(F.col("ticker").isNotNull())
               .select(F.col("ticker").alias("symbol")).distinct())
    funds = master.join(tickers, "symbol", "left_semi").select(
        F.col("id").alias("etf_id"), "symbol")
    return funds.join(fund_urls.select("etf_id"), "etf_id", "left_anti").distinct()
