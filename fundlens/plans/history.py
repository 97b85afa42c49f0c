"""The published history of top-changes reports, kept current as the store changes.

The history remembers which version of the store it covers.  An update compares
that with the present version and works out only the reports that can differ:
those of each fund on the days of its new data and the days after them.  It appears in
one step, and also makes up for updates that were missed.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.plans.replay import landing_days, load_day, store_and_inputs
from fundlens.plans.report import ranked_history
from fundlens.plans.store import HoldingsStore, days_of, on_days
from fundlens.plans.versions import DatedTable, Version
from fundlens.schemas import REPORT_HISTORY
from fundlens.session import checkpoint

MEASURES = ["stock_id", "shares_change", "market_val_change"]


def report_history(store: HoldingsStore) -> DatedTable:
    """The history kept beside a store."""
    return DatedTable(os.path.join(store.root, "report_history"), REPORT_HISTORY)


def _changed_reports(spark: SparkSession, store: HoldingsStore, securities: DataFrame, before: list[_dt.date],
                     old: Version, new: Version) -> tuple[set[_dt.date], DataFrame | None, list[_dt.date]]:
    """Days and reports (day and fund) that can differ between two versions, and the new calendar.

    No reports means all of these days: a day has lost data, or follows another day than before.
    """
    touched = {_dt.date.fromisoformat(d) for d in {*old.parts, *new.parts} if old.parts.get(d) != new.parts.get(d)}
    after = sorted({*before} - touched | {*days_of(store.holdings(spark, new.number).where(on_days(touched)))})
    follows, followed = dict(zip(after[1:], after)), dict(zip(before[1:], before))
    moved = {day for day in after if day in before and follows.get(day) != followed.get(day)}
    days = touched | moved | {day for day, last in follows.items() if last in touched}
    if moved or any(set(folders) - set(new.parts.get(d, [])) for d, folders in old.parts.items()):
        return days, None, after
    fresh = {d: [f for f in folders if f not in old.parts.get(d, [])] for d, folders in new.parts.items()}
    # New rows count on their day and on the next, and for all funds of the same symbol, which are ranked together.
    funds = securities.select(F.col("id").alias("etf_id"), "symbol")
    reports = _on_days_too(store.read(spark, Version(parts=fresh)).select("dt", "etf_id").distinct(), zip(after, after[1:]))
    ranked = reports.join(funds, "etf_id").select("dt", "symbol").distinct().join(funds, "symbol").select("dt", "etf_id")
    return days, checkpoint(reports.unionByName(ranked).distinct()), after


def _on_days_too(reports: DataFrame, others: Iterable[tuple[_dt.date, _dt.date]]) -> DataFrame:
    """``reports``, and those of the same funds on the day that ``others`` gives for theirs."""
    other = reports.sparkSession.createDataFrame([*others], "dt date, other date")
    more = reports.join(F.broadcast(other), "dt").select(F.col("other").alias("dt"), "etf_id")
    return reports.unionByName(more).distinct()


def update_history(spark: SparkSession, history: DatedTable, store: HoldingsStore, securities: DataFrame,
                   run_day: _dt.date | None) -> Version:
    """Bring the history up to the store's present version, as of ``run_day``."""
    target = store.version(spark)
    calendar: list[_dt.date] = []

    def make(seen: Version) -> dict[str, list[str]] | None:
        nonlocal calendar
        if seen.notes.get("store", -1) >= target.number:
            return None
        holdings, reports = store.holdings(spark, target.number), None
        if seen.number:
            old = store.version(spark, seen.notes["store"])
            known = seen.notes.get("days")
            before = days_of(store.holdings(spark, old.number)) if known is None else [*map(_dt.date.fromisoformat, known)]
            days, reports, calendar = _changed_reports(spark, store, securities, before, old, target)
            needed = days | {a for a, b in zip(calendar, calendar[1:]) if b in days}
            holdings = holdings.where(on_days(sorted(needed)))
        else:
            calendar = days_of(holdings)
            days = set(calendar)
        previous = list(zip(calendar[1:], calendar))
        kept = others = history.read(spark, seen, sorted(days))
        if reports is not None:
            on = ["dt", "etf_id"]
            holdings = holdings.join(F.broadcast(_on_days_too(reports, previous)), on, "left_semi")
            kept, others = (kept.join(F.broadcast(reports), on, how) for how in ("left_semi", "left_anti"))
        rows = F.sort_array(F.collect_list(F.struct(*MEASURES)))  # a report has few rows
        now = ranked_history(holdings, securities, reports=reports,
                             calendar=spark.createDataFrame(previous, "dt date, prev_dt date"))
        now = now.where(on_days(sorted(days))).groupBy("dt", "etf_id").agg(rows.alias("now"))
        was = kept.groupBy("dt", "etf_id").agg(rows.alias("was"), F.max("revised_on").alias("revised_on"))
        same = F.col("now").eqNullSafe(F.col("was"))
        current = now.join(was, ["dt", "etf_id"], "left").select(
            "dt", "etf_id", F.inline("now"), F.when(same, F.col("revised_on")).otherwise(F.lit(run_day)).alias("revised_on"))
        if reports is not None:
            current = current.unionByName(others)
        written = history.write(current.hint("rebalance", F.col("dt")), days)
        return {str(day): [written[str(day)]] if str(day) in written else [] for day in days}

    return history.change(spark, "update", make,
                          lambda notes: {"store": target.number, "days": [str(day) for day in calendar]})


def maintain_report_history_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every landing day and update the history after each; the history at the end."""
    store, files, securities, ignore = store_and_inputs(spark, tables_dir, store_root, "history")
    history = report_history(store)
    if not history.version(spark).number:
        update_history(spark, history, store, securities, None)
    for day in landing_days(files):
        load_day(spark, store, files, securities, ignore, day)
        update_history(spark, history, store, securities, day)
    return history.read(spark, history.version(spark))
