"""What moved funds and prices: value changes explained, returns after trades, and risk.

A security's price on a date is what all funds' shares of it are worth, by share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SOUND = "coalesce(num_shares > 0 and market_value > 0, false)"


def calendar(holdings: DataFrame) -> DataFrame:
    """The snapshot dates in order, each with its neighbours: few rows, safe to broadcast."""
    by_date = Window.orderBy("dt")
    return (holdings.where("dt is not null").select("dt").distinct()
            .select("dt", F.lag("dt").over(by_date).alias("prev_dt"), F.lead("dt").over(by_date).alias("next_dt"),
                    F.row_number().over(by_date).alias("day_no")))


def daily_prices(holdings: DataFrame) -> DataFrame:
    """Each security's price on every date on which a fund reports both shares and value."""
    return (holdings.where(SOUND).groupBy("stock_id", "dt")
            .agg((F.sum("market_value").cast("double") / F.sum("num_shares").cast("double")).alias("price")))


def _both_days(holdings: DataFrame, *measures: Column) -> DataFrame:
    """Every position's measures on a date (``now``) and the date before (``before``).

    Each row serves its own date and the next one, so a single shuffle brings both
    sides together.  Without a row on a date, that side is null.
    """
    side = F.explode(F.array(F.struct(F.col("dt").alias("dt"), F.lit(True).alias("is_now")),
                             F.struct(F.col("next_dt").alias("dt"), F.lit(False).alias("is_now"))))
    sides = (holdings.join(F.broadcast(calendar(holdings)), "dt").withColumn("side", side)
             .where("side.dt is not null and (prev_dt is not null or not side.is_now)"))
    values = F.struct(*measures)
    grouped = sides.groupBy("etf_id", "stock_id", "side.dt")
    return grouped.agg(F.max(F.when(F.col("side.is_now"), values)).alias("now"),
                       F.max(F.when(~F.col("side.is_now"), values)).alias("before"))


def value_change_drivers(holdings: DataFrame) -> DataFrame:
    """Each fund's change in value since the date before, by what caused it.

    Prices moved (``price_effect``), units were created or redeemed, which scales all
    positions alike (``flow_effect``, from the median ratio of share counts), or the fund
    traded (``trade_effect``).  All are shares of the earlier value and add up to
    ``value_change``.  Positions whose shares or value are missing or not above zero on
    either date are left out; of rows that repeat a position, the largest counts.

    The effects are linear in the flow, so one aggregation finds it and all sums.
    """
    positions = _both_days(holdings, F.expr(SOUND).alias("sound"), F.col("num_shares").cast("double").alias("n"),
                           F.col("market_value").cast("double").alias("v"))
    counts = F.expr("coalesce(now.sound, true) and coalesce(before.sound, true)")
    kept = lambda value: F.when(counts, F.expr(value))
    total = lambda value: F.coalesce(F.sum(kept(value)), F.lit(0.0))
    funds = positions.groupBy("etf_id", "dt").agg(
        F.count("now").alias("n_now"), F.count("before").alias("n_before"),
        F.sum(kept("before.v")).alias("base"), total("now.v").alias("value"),
        F.coalesce(F.median(kept("now.n / before.n")), F.lit(1.0)).alias("flow"),
        total("before.n * now.v / now.n").alias("repriced"),
        total("if(now is not null, before.v, null)").alias("held"))
    share = lambda value, name: F.round(F.expr(f"({value}) / base"), 8).alias(name)
    return funds.where("n_now > 0 and n_before > 0 and base is not null").select(
        "etf_id", "dt", share("value - base", "value_change"), share("repriced - held", "price_effect"),
        share("(flow - 1) * repriced", "flow_effect"),
        share("value - flow * repriced - (base - held)", "trade_effect"))


def returns_after_trades(holdings: DataFrame, horizons: tuple[int, ...] = (1, 5, 20)) -> DataFrame:
    """Mean returns of securities after funds, taken together, bought or sold them.

    A horizon counts snapshot dates.  Funds without rows on either of two dates
    traded nothing then; a missing position has zero shares, and one with an
    unknown number of shares is left out.
    """
    positions = _both_days(holdings, F.col("num_shares").alias("n"))
    fund_days = (positions.groupBy("etf_id", "dt").agg(F.count("now").alias("n_now"), F.count("before").alias("n_before"))
                 .where("n_now > 0 and n_before > 0").select("etf_id", "dt"))
    shares = lambda side: F.when(F.col(side).isNull(), F.lit(0).cast("decimal(24,2)")).otherwise(F.col(f"{side}.n"))
    trades = (positions.join(fund_days, ["etf_id", "dt"], "left_semi")
              .groupBy("stock_id", "dt").agg(F.sum(shares("now") - shares("before")).alias("net"))
              .where("net is not null")
              .select("stock_id", "dt", F.expr("case when net > 0 then 'bought' when net < 0 then 'sold' "
                                               "else 'unchanged' end").alias("side")))
    prices = daily_prices(holdings).join(F.broadcast(calendar(holdings).select("dt", "day_no")), "dt")
    later = (prices.withColumn("horizon", F.explode(F.array(*map(F.lit, horizons))))
             .select("stock_id", (F.col("day_no") - F.col("horizon")).alias("day_no"), "horizon",
                     F.col("price").alias("later")))
    return (trades.join(prices, ["stock_id", "dt"]).join(later, ["stock_id", "day_no"])
            .groupBy("side", "horizon").agg(F.count("*").alias("observations"),
                                            F.avg(F.col("later") / F.col("price") - 1).alias("mean_return")))


def portfolio_risk(holdings: DataFrame) -> DataFrame:
    """How far each fund's latest portfolio would have swung over the stored prices.

    Gives the standard deviation of its returns between snapshot dates, the worst
    one, and the one that a twentieth of them don't exceed.  A security without a
    price on one of two dates returns zero.  A fund's series has one number a date.
    """
    latest, n_dates = holdings.agg(F.max("dt"), F.count_distinct("dt")).first()
    n = max(n_dates - 1, 0)
    before = F.lag(F.struct("dt", "price")).over(Window.partitionBy("stock_id").orderBy("dt"))
    returns = (daily_prices(holdings).withColumn("before", before)
               .join(F.broadcast(calendar(holdings).select("dt", "prev_dt")), "dt").where("before.dt = prev_dt")
               .select("stock_id", "dt", (F.col("price") / F.col("before.price") - 1).alias("change")))
    held = holdings.where((F.col("dt") == F.lit(latest)) & F.expr(SOUND)).select(
        "etf_id", "stock_id", F.col("market_value").cast("double").alias("value"))
    moves = (held.join(returns, "stock_id").groupBy("etf_id", "dt")
             .agg(F.sum(F.col("value") * F.col("change")).alias("move"))
             .groupBy("etf_id").agg(F.collect_list("move").alias("moves")))
    funds = held.groupBy("etf_id").agg(F.sum("value").alias("total")).join(moves, "etf_id", "left").where(F.lit(n > 0))
    known = F.transform(F.coalesce("moves", F.array().cast("array<double>")), lambda m: m / F.col("total"))
    series = F.sort_array(F.concat(known, F.array_repeat(F.lit(0.0), F.lit(n) - F.size(known))))
    mean = F.aggregate("series", F.lit(0.0), lambda a, x: a + x) / n if n else F.lit(None)
    squares = F.aggregate("series", F.lit(0.0), lambda a, x: a + (x - F.col("mean")) * (x - F.col("mean")))
    return funds.select("etf_id", series.alias("series")).withColumn("mean", mean).select(
        "etf_id", (F.sqrt(squares / (n - 1)) if n > 1 else F.lit(None).cast("double")).alias("volatility"),
        F.get("series", F.lit(0)).alias("worst_return"), F.get("series", F.lit(max(-(-n // 20), 1) - 1)).alias("tail_return"))
