"""Operators over holdings lines: the rows parsed out of landed files.

They take the output of :func:`fundlens.sources.landing.scan_lines` and
bring it, step by step, to consolidated positions at the stored precision.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import text as T
from fundlens.sources.landing import MEASURES

POSITION_KEY = ["etf_id", "stock_id", "dt"]


def stamp_snapshot(lines: DataFrame, run_date: _dt.date | None = None) -> DataFrame:
    """Set ``dt`` to ``run_date`` when given; otherwise keep the folder date."""
    if run_date is None:
        return lines
    return lines.withColumn("dt", F.lit(run_date).cast("date"))


def normalize_nulls(lines: DataFrame) -> DataFrame:
    """Missing-value tokens in the four measure cells become NULL.

    Tickers and names are left alone, so the real ticker ``NA`` survives.
    """
    return lines.withColumns({c: T.normalize_null(F.col(c)) for c in MEASURES})


def flag_cash_and_fx(lines: DataFrame) -> DataFrame:
    """Add ``is_cash``: the line is a cash balance or a currency pair."""
    return lines.withColumn("is_cash", T.flag_cash(F.col("name")))


def drop_missing_ticker(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("ticker").isNotNull())


def symbol_ids(securities: DataFrame) -> DataFrame:
    """Symbol -> id lookup with one row per symbol (lowest id if repeated)."""
    return (securities.where(F.col("symbol").isNotNull())
            .groupBy("symbol").agg(F.min("id").alias("stock_id")))


def resolve_stock_ids(lines: DataFrame, securities: DataFrame) -> DataFrame:
    """Add ``stock_id``: the id whose symbol equals the ticker exactly.

    Cash lines and unknown tickers keep a NULL id.  The lookup is an
    equi-join on the ticker of non-cash lines; Spark broadcasts the lookup
    when it is measured small and shuffles otherwise.  Lines without a
    ticker to look up then spread by file and line, not to one task.
    """
    if "is_cash" not in lines.columns:
        lines = flag_cash_and_fx(lines)
    ticker = F.when(~F.col("is_cash"), F.col("ticker"))
    probe = lines.withColumns({
        "_lookup": F.coalesce(ticker, F.concat_ws(":", "file_id", "line_no")),
        "_has_ticker": ticker.isNotNull()})
    lookup = symbol_ids(securities).select(
        F.col("symbol").alias("_lookup"), F.lit(True).alias("_has_ticker"), "stock_id")
    return probe.join(lookup, ["_lookup", "_has_ticker"], "left").drop("_lookup", "_has_ticker")


def conform_columns(lines: DataFrame) -> DataFrame:
    """The staging schema: fund, security, date and the four raw measures."""
    return lines.select("file_id", "line_no", "etf_id", "stock_id", "dt",
                        "shares", "weight_pct", "market_value", "price")


def drop_incomplete_lots(conformed: DataFrame) -> DataFrame:
    """Keep lines with fund, security, date and all four measures present.

    Missing-value tokens count as missing; ``-`` does not.  This is what
    removes cash lines, unknown tickers and lots without a price.
    """
    return normalize_nulls(conformed).na.drop(
        how="any", subset=["etf_id", "stock_id", "dt", *MEASURES])


def parse_grouped_numbers(lines: DataFrame) -> DataFrame:
    """Exact decimals for shares, market value and price, plus ``bad``.

    ``bad`` is true when one of the three has text that is not a number.
    """
    cols = ["shares", "market_value", "price"]
    bad = F.lit(False)
    for c in cols:
        bad = bad | T.unparseable(F.col(c))
    return lines.withColumns({
        **{c: T.parse_decimal(F.col(c)) for c in cols},
        "bad": bad,
    })


def percent_to_fraction(lines: DataFrame) -> DataFrame:
    """``weight`` as a fraction of the fund from the ``Weight (%)`` cell."""
    return lines.withColumn("weight", T.percent_to_fraction(F.col("weight_pct")))


def lot_columns(normal: DataFrame) -> DataFrame:
    """Mark lots and parse their measures, keeping every line.

    ``lot`` is true for a line with a ticker, not cash, resolved to a
    security and with all four measures.  Measures are parsed for lots
    only and ``stock_id`` is NULL for other lines, so grouping by
    ``(file, lot, stock_id)`` folds a file's non-lot lines into one row.
    ``bad`` marks a lot with a measure that is not a number.
    """
    is_lot = (F.col("ticker").isNotNull() & ~F.col("is_cash")
              & F.col("stock_id").isNotNull())
    for c in MEASURES:
        is_lot = is_lot & F.col(c).isNotNull()
    is_lot = F.coalesce(is_lot, F.lit(False))
    lot = F.col("lot")
    parsed = normal.withColumn("lot", is_lot).withColumns({
        "stock_id": F.when(lot, F.col("stock_id")),
        "weight": F.when(lot, T.percent_to_fraction(F.col("weight_pct"))),
        **{c: F.when(lot, T.parse_decimal(F.col(c))) for c in MEASURES},
    })
    bad = F.lit(False)
    for c in MEASURES:
        bad = bad | F.col(c).isNull()  # a lot has text in each
    return parsed.withColumn("bad", lot & bad)


def consolidate_lots(lots: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Sum the lots of one security in one file into one position.

    Shares, market value and weight are exact sums; the price is the plain
    mean of the lots' prices (each lot counts once, whatever its size),
    kept as the exact sum and count so rounding can be exact.  Lots with a
    ``sector`` give the position the first one, in line order.
    """
    group = group or ["file_id", *POSITION_KEY]
    sector = []
    if "sector" in lots.columns:
        first = F.min_by("sector", F.when(F.col("sector").isNotNull(), F.col("line_no")))
        sector = [first.alias("sector")]
    return lots.groupBy(*group).agg(
        F.sum("shares").cast("decimal(30,6)").alias("num_shares"),
        F.sum("weight").cast("decimal(30,8)").alias("weight"),
        F.sum("market_value").cast("decimal(30,6)").alias("market_value"),
        F.sum("price").alias("_price_sum"),
        F.count("price").alias("_price_n"),
        F.bool_or("bad").alias("bad"), *sector)


def mean_price(consolidated: DataFrame) -> DataFrame:
    """Unrounded mean price as a double (for inspection)."""
    return consolidated.withColumn(
        "average_price",
        (F.col("_price_sum") / F.col("_price_n").cast("decimal(20,0)")).cast("double"))


def round_measures(consolidated: DataFrame) -> DataFrame:
    """Round to the stored precision, half-even on the exact values.

    Weight to six places; shares, market value and mean price to two.
    """
    mean = F.col("_price_sum") / F.col("_price_n").cast("decimal(20,0)")
    return consolidated.withColumns({
        "num_shares": F.bround("num_shares", 2).cast("decimal(24,2)"),
        "weight": F.bround("weight", 6).cast("decimal(18,6)"),
        "market_value": F.bround("market_value", 2).cast("decimal(24,2)"),
        "average_price": F.bround(mean, 2).cast("decimal(24,2)"),
    }).drop("_price_sum", "_price_n")


def reject_reason(etf_id, dt, fund_known, header_ok, bad) -> F.Column:
    """The first reason that applies, in order; NULL for an accepted file."""
    return (F.when(etf_id.isNull() | dt.isNull(), F.lit("no_fund_id"))
            .when(~F.coalesce(fund_known, F.lit(False)), F.lit("unknown_fund"))
            .when(~F.coalesce(header_ok, F.lit(False)), F.lit("missing_column"))
            .when(F.coalesce(bad, F.lit(False)), F.lit("bad_number")))
