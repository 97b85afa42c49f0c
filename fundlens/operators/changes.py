"""Day-over-day change operators over the holdings snapshot.

Snapshot dates are global: the latest date of the whole table and the
latest date before it, whether or not a given fund has rows on them.  The
two dates are read as scalars and applied as literal filters, which Spark
pushes into the Parquet scan (and prunes to two partitions when the table
is partitioned by ``dt``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.schemas import CHANGE
from fundlens.session import checkpoint

POSITION = ["etf_id", "stock_id"]


def snapshot_date_values(holdings: DataFrame) -> tuple[_dt.date | None, _dt.date | None]:
    """(latest, previous) snapshot dates of the whole table, as scalars.

    Only the distinct dates travel: a partial aggregate per task, then a
    two-row top-k.
    """
    rows = (holdings.where(F.col("dt").isNotNull()).select("dt").distinct()
            .orderBy(F.col("dt").desc()).limit(2).collect())
    dates = [r[0] for r in rows] + [None, None]
    return dates[0], dates[1]


def snapshot_dates(spark: SparkSession, holdings: DataFrame) -> DataFrame:
    """One row: ``latest_dt`` and ``previous_dt`` (NULL when missing)."""
    latest, previous = snapshot_date_values(holdings)
    return spark.createDataFrame([(latest, previous)],
                                 "latest_dt date, previous_dt date")


def _dates_filter(dates: list) -> Column:
    dates = [d for d in dates if d is not None]
    if not dates:
        return F.lit(False)
    return F.col("dt").isin(dates)


def latest_two_snapshots(holdings: DataFrame, latest, previous) -> DataFrame:
    """Rows dated on the two given snapshot dates, unchanged."""
    return holdings.where(_dates_filter([latest, previous]))


def lag_positions(two_days: DataFrame) -> DataFrame:
    """Attach the previous shares and market value of each position.

    ``two_days`` holds the rows of the two latest dates only, so the lag
    never reaches earlier history.  The window is keyed by position
    (fund and security), which holds at most two rows: no hot key.
    """
    w = Window.partitionBy(*POSITION).orderBy("dt")
    return two_days.select(
        *POSITION, "dt", "num_shares", "market_value",
        F.lag("num_shares").over(w).alias("prev_shares"),
        F.lag("market_value").over(w).alias("prev_market_value"))


def position_deltas(holdings: DataFrame, latest, previous) -> DataFrame:
    """Change in shares and market value of every position on ``latest``.

    NULL when the position had no row on ``previous`` or an operand is NULL.
    Positions sold out by ``latest`` have no row.
    """
    lagged = lag_positions(latest_two_snapshots(holdings, latest, previous))
    return (lagged.where(F.col("dt") == F.lit(latest))
            .select(*POSITION, "dt",
                    (F.col("num_shares") - F.col("prev_shares")).cast(CHANGE)
                    .alias("shares_change"),
                    (F.col("market_value") - F.col("prev_market_value")).cast(CHANGE)
                    .alias("market_val_change")))


def position_change_history(holdings: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Change of every position on every date against the previous date.

    The previous date is global: the latest table date below ``dt``.  A
    per-position lag is kept only when it is exactly that date, so a fund
    that skipped the previous date shows its positions as new.  The date
    calendar has one row per snapshot day; it is joined by broadcast.  Give it
    (``dt`` and ``prev_dt``) where ``holdings`` is only a part of the table.
    """
    if calendar is None:
        calendar = (holdings.where(F.col("dt").isNotNull()).select("dt").distinct()
                    .withColumn("prev_dt", F.lag("dt").over(Window.orderBy("dt"))))
    w = Window.partitionBy(*POSITION).orderBy("dt")
    lagged = holdings.select(
        *POSITION, "dt", "num_shares", "market_value",
        F.lag("dt").over(w).alias("_lag_dt"),
        F.lag("num_shares").over(w).alias("_lag_shares"),
        F.lag("market_value").over(w).alias("_lag_value"))
    joined = lagged.join(F.broadcast(calendar), "dt").where(F.col("prev_dt").isNotNull())
    has_prev = F.col("_lag_dt") == F.col("prev_dt")
    return joined.select(
        *POSITION, "dt", "prev_dt",
        F.when(has_prev, F.col("num_shares") - F.col("_lag_shares")).cast(CHANGE)
        .alias("shares_change"),
        F.when(has_prev, F.col("market_value") - F.col("_lag_value")).cast(CHANGE)
        .alias("market_val_change"),
        has_prev.alias("had_previous"),
        "num_shares")


def fund_labels(securities: DataFrame) -> DataFrame:
    return securities.select(F.col("id").alias("etf_id"), F.col("symbol").alias("etf"),
                             F.col("name").alias("etf_name"))


def stock_labels(securities: DataFrame) -> DataFrame:
    return securities.select(F.col("id").alias("stock_id"), F.col("symbol").alias("stock"),
                             F.col("name").alias("stock_name"))


def label_holdings(holdings: DataFrame, securities: DataFrame) -> DataFrame:
    """Attach fund and security symbol and name; NULL when the id is unknown.

    ``securities.id`` is unique, so the left joins never repeat a row.  The
    master is a dimension table: Spark broadcasts it when its measured size
    is under the broadcast threshold and shuffles otherwise.
    """
    return (holdings.join(fund_labels(securities), "etf_id", "left")
            .join(stock_labels(securities), "stock_id", "left"))


def _change_order(nulls_first: bool) -> Column:
    c = F.col("shares_change")
    return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def rank_changes(labelled: DataFrame, group: list[str] | None = None,
                 nulls_first: bool = True) -> DataFrame:
    """Rank every change within its fund by signed share change, largest first.

    Ties share a rank and leave gaps: a row's rank is one plus the number
    of rows of its fund ordered strictly before it.  Rows are first counted
    per (fund, change value) -- most changes are zero, so a large fund
    collapses to few distinct values.  The distinct values are then
    range-sorted by (fund, change) and checkpointed, so even a fund with a
    third of all values is spread over many tasks; each partition's total
    per fund gives the offset of the partitions after it (a small table,
    one row per fund per partition), and a running count inside each
    (partition, fund) slice gives the rest.  Ranks are joined back on
    (fund, value) with null-safe equality (NULL fund and NULL change are
    values of their own).
    """
    group = group or ["etf"]
    order = _change_order(nulls_first)
    counts = labelled.groupBy(*group, "shares_change").agg(F.count(F.lit(1)).alias("_n"))
    ordered = checkpoint(counts.orderBy(*[F.col(g).asc_nulls_first() for g in group], order))
    sliced = ordered.withColumn("_part", F.spark_partition_id())
    totals = sliced.groupBy("_part", *group).agg(F.sum("_n").alias("_s"))
    earlier = (Window.partitionBy(*group).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_s").over(earlier), F.lit(0))) \
        .drop("_s").alias("_o")
    slice_cond = [F.col("_v._part") == F.col("_o._part")] + \
        [F.col(f"_v.{g}").eqNullSafe(F.col(f"_o.{g}")) for g in group]
    with_off = sliced.alias("_v").join(offsets, slice_cond).select(
        *[F.col(f"_v.{c}") for c in sliced.columns], F.col("_o._off"))
    within = (Window.partitionBy("_part", *group).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = with_off.withColumn(
        "rank", (F.col("_off") + F.coalesce(F.sum("_n").over(within), F.lit(0)) + 1)
        .cast("int")).select(*group, "shares_change", "rank")
    keys = [*group, "shares_change"]
    left, right = labelled.alias("_l"), ranks.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    return left.join(right, cond, "inner").select(
        *[F.col(f"_l.{c}") for c in labelled.columns], F.col("_r.rank"))


def top_k_per_fund(labelled: DataFrame, k: int = 5, group: list[str] | None = None,
                   nulls_first: bool = True, by: str = "shares_change") -> DataFrame:
    """Changes ranked ``k`` or better that are neither zero nor NULL.

    Same ranks as :func:`rank_changes`, computed without moving a fund's
    full position list: NULL and zero changes are never reported, so they
    are only counted per fund (a partial aggregate).  The reported rows are
    ranked among the non-zero changes with ``rank() <= k``, which Spark
    plans as a per-task group limit before the shuffle; the counts of rows
    that sort ahead (NULLs when they come first, zeros ahead of every sale)
    are added back afterwards.  ``by`` names the change to rank on.
    """
    group = group or ["etf"]
    change = F.col(by)
    ahead = (labelled.groupBy(*group)
             .agg(F.count_if(change.isNull()).alias("_nulls"),
                  F.count_if(change == 0).alias("_zeros")))
    moved = labelled.where(change.isNotNull() & (change != 0))
    w = Window.partitionBy(*group).orderBy(change.desc())
    local = moved.withColumn("_r", F.rank().over(w)).where(F.col("_r") <= k)
    left, right = local.alias("_l"), ahead.alias("_a")
    cond = [F.col(f"_l.{g}").eqNullSafe(F.col(f"_a.{g}")) for g in group]
    joined = left.join(right, cond, "left").select(
        *[F.col(f"_l.{c}") for c in local.columns], F.col("_a._nulls"), F.col("_a._zeros"))
    rank = (F.col("_r")
            + F.when(change < 0, F.coalesce(F.col("_zeros"), F.lit(0))).otherwise(0)
            + (F.coalesce(F.col("_nulls"), F.lit(0)) if nulls_first else F.lit(0)))
    return (joined.withColumn("rank", rank.cast("int"))
            .where(F.col("rank") <= k)
            .drop("_r", "_nulls", "_zeros"))


def order_by_magnitude(report: DataFrame) -> list[Column]:
    """Report order: fund, then absolute share change descending, then stock."""
    return [F.col("etf").asc_nulls_last(), F.abs(F.col("shares_change")).desc(),
            F.col("stock").asc_nulls_last()]

