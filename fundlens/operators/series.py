"""Histories per position, security and fund pair, from the daily snapshot."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Funds and positions in one block of funds, about; two blocks are compared at a time.
BLOCK_FUNDS, BLOCK_POSITIONS = 1000, 200_000
#: Shared positions that are summed at once.
STRIP = 2_000_000


def position_intervals(holdings: DataFrame) -> DataFrame:
    """Periods in which a position's share count stays the same.

    A period goes on over days on which the whole fund is missing, and ends
    when only this position is.  Repeating each period for every day of its fund
    gives back the daily share counts.
    """
    by_fund = Window.partitionBy("etf_id").orderBy("dt")
    days = (holdings.select("etf_id", "dt").distinct()
            .withColumn("day_no", F.row_number().over(by_fund)))
    by_position = Window.partitionBy("etf_id", "stock_id").orderBy("dt")
    goes_on = ((F.lag("day_no").over(by_position) == F.col("day_no") - 1)
               & F.lag("num_shares").over(by_position).eqNullSafe(F.col("num_shares")))
    begins = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    runs = (holdings.select("etf_id", "stock_id", "dt", "num_shares").join(days, ["etf_id", "dt"])
            .withColumn("begins", begins).withColumn("run", F.sum("begins").over(by_position)))
    return (runs.groupBy("etf_id", "stock_id", "run", "num_shares")
            .agg(F.min("dt").alias("valid_from"), F.max("dt").alias("valid_to"), F.count("*").alias("n_days"))
            .select("etf_id", "stock_id", "valid_from", "valid_to", "num_shares", "n_days"))


def security_price_bars(holdings: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price per day, week and month.

    A day's price is what all funds' shares of the security are worth, by share.
    """
    prices = (holdings.where((F.col("num_shares") > 0) & F.col("market_value").isNotNull())
              .groupBy("stock_id", "dt")
              .agg((F.sum("market_value").cast("double") / F.sum("num_shares").cast("double")).alias("price")))
    periods = F.explode(F.array(*[
        F.struct(F.lit(name).alias("frequency"), F.trunc("dt", name).alias("period_start")) if name != "day"
        else F.struct(F.lit(name).alias("frequency"), F.col("dt").alias("period_start"))
        for name in ("day", "week", "month")]))
    return (prices.withColumn("period", periods).groupBy("stock_id", "period.frequency", "period.period_start")
            .agg(F.min_by("price", "dt").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", "dt").alias("close"), F.count("*").alias("n_days")))


def _best_overlaps(k: int):
    """Compare two blocks of funds; for each fund, the ``k`` largest overlaps and those equal to the last."""
    def run(rows: pa.Table) -> pa.Table:
        block, etf_id, stock_id, weight = (rows.column(c).to_numpy() for c in ("block", "etf_id", "stock_id", "weight"))
        first, second = (np.flatnonzero(block == rows.column(c)[0].as_py()) for c in ("block_a", "block_b"))
        second = second[np.argsort(stock_id[second], kind="stable")]
        (funds, fund), (others, other) = (np.unique(etf_id[x], return_inverse=True) for x in (first, second))
        begin, end = (np.searchsorted(stock_id[second], stock_id[first], side) for side in ("left", "right"))
        # Sums that 64 bits can't hold are made with Python's integers.
        fits = int(np.abs(weight).max()) * len(weight) ** 2 < 1 << 63
        overlap = np.zeros(len(funds) * len(others), np.int64 if fits else object)
        total, at = np.cumsum(end - begin), 0
        while at < len(first):
            stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + STRIP, "right")))
            size = (end - begin)[at:stop]
            left = np.repeat(np.arange(at, stop), size)
            right = np.arange(len(left)) + np.repeat(begin[at:stop] - np.cumsum(size) + size, size)
            np.add.at(overlap, fund[left] * len(others) + other[right],
                      np.minimum(weight[first[left]], weight[second[right]]).astype(overlap.dtype))
            at = stop
        overlap = overlap.reshape(len(funds), len(others))
        overlap[funds[:, None] == others] = 0
        found = [_largest(overlap, funds, others, k)]
        if not np.array_equal(funds, others):
            found.append(_largest(overlap.T, others, funds, k))
        ids, other_ids, units = map(np.concatenate, zip(*found))
        units = pa.array(list(map(Decimal, units.tolist())), pa.decimal128(28, 0))
        return pa.table([pa.array(ids), pa.array(other_ids), units], ["etf_id", "other_etf_id", "units"])
    return run


def _largest(overlap: np.ndarray, funds: np.ndarray, others: np.ndarray, k: int):
    last = max(overlap.shape[1] - k, 0)
    least = np.partition(overlap, last, axis=1)[:, last]
    row, column = np.nonzero((overlap > 0) & (overlap >= least[:, None]))
    return funds[row], others[column], overlap[row, column]


def similar_funds(holdings: DataFrame, latest: _dt.date | None, k: int = 5) -> DataFrame:
    """The ``k`` other funds whose portfolios on ``latest`` overlap most with each fund's.

    The overlap of two funds is the sum, over what both hold, of the smaller
    weight.  All pairs are compared, two blocks of funds at a time, and only each
    fund's best of a block are kept: a task's memory depends on the size of a
    block, not on the number of pairs.
    """
    held = holdings.where((F.col("dt") == F.lit(latest)) & F.col("etf_id").isNotNull() & F.col("stock_id").isNotNull()).select(
        "etf_id", "stock_id", (F.coalesce("weight", F.lit(0)).cast("decimal(18,6)") * 1_000_000).cast("long").alias("weight"))
    size = held.groupBy("etf_id").count().agg(F.count("*").alias("funds"), F.sum("count").alias("positions")).first()
    blocks = 1 + max(size.funds // BLOCK_FUNDS, (size.positions or 0) // BLOCK_POSITIONS)
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = held.withColumn("block", F.pmod(F.xxhash64("etf_id"), F.lit(blocks)).cast("int")).withColumn("other", other).select(
        "*", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b")).drop("other")
    pairs = dealt.groupBy("block_a", "block_b").applyInArrow(
        _best_overlaps(k), "etf_id long, other_etf_id long, units decimal(28,0)")
    best = Window.partitionBy("etf_id").orderBy(F.desc("units"))
    return pairs.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= k).select(
        "etf_id", "other_etf_id", (F.col("units") * F.lit(Decimal("0.000001"))).cast("decimal(28,6)").alias("overlap"), "rank")


def trades_net_of_flows(holdings: DataFrame) -> DataFrame:
    """How far each position moved against its fund since the snapshot date before.

    Units created or redeemed scale all of a fund's positions alike, so the
    median ratio of share counts is taken as the fund's flow, and what is left
    of a position's own ratio is a trade: over 1 bought, below 1 sold.  Only
    positions above zero on both dates count.  The median gathers one fund's
    positions on one date, at most as many as there are securities.
    """
    # One row per snapshot date: ordered in one task and broadcast.
    calendar = (holdings.where("dt is not null").select("dt").distinct()
                .withColumn("prev_dt", F.lag("dt").over(Window.orderBy("dt"))))
    by_position = Window.partitionBy("etf_id", "stock_id").orderBy("dt")
    ratios = (holdings.select("etf_id", "stock_id", "dt", "num_shares",
                              F.lag(F.struct("dt", "num_shares")).over(by_position).alias("before"))
              .join(F.broadcast(calendar), "dt")
              .where("before.dt = prev_dt and before.num_shares > 0 and num_shares > 0")
              .withColumn("ratio", F.col("num_shares").cast("double") / F.col("before.num_shares").cast("double")))
    flow = F.median("ratio").over(Window.partitionBy("etf_id", "dt"))
    return (ratios.withColumn("flow_factor", flow)
            .select("etf_id", "stock_id", "dt", "flow_factor", (F.col("ratio") / F.col("flow_factor")).alias("trade_factor")))
