"""Reports as they were published day by day, and those that late files alter."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators.changes import POSITION
from fundlens.plans.ingest import HoldingsStore, load_holdings
from fundlens.plans.publish import latest_version, publish
from fundlens.plans.report import ranked_history, top_changes
from fundlens.schemas import REPORT
from fundlens.session import new_run_dir
from fundlens.sources import fs
from fundlens.sources.tables import read_table, table_path


def _reports(store: HoldingsStore) -> str:
    return os.path.join(store.root, "reports")


def landing_days(files: DataFrame) -> list[_dt.date]:
    """The calendar dates on which files landed, in order."""
    days = files.select(F.col("landed_at").cast("date").alias("day")).where("day is not null").distinct()
    return sorted(r.day for r in days.collect())


def load_day(spark: SparkSession, store: HoldingsStore, files: DataFrame, securities: DataFrame,
             ignore: DataFrame, day: _dt.date) -> DataFrame:
    """Load the files that landed on ``day`` as a load of that name; the rows it adds."""
    landed = files.where(F.col("landed_at").cast("date") == F.lit(day))
    return load_holdings(spark, store, landed, securities, ignore, batch=day.isoformat())


def run_day(spark: SparkSession, store: HoldingsStore, files: DataFrame, securities: DataFrame,
            ignore: DataFrame, day: _dt.date) -> None:
    """Load the files that landed on ``day`` and publish that day's report.

    The report covers the loads up to that day, also if later ones are there
    already.  Repeating a day adds nothing, and publishes the same report again.
    """
    load_day(spark, store, files, securities, ignore, day)
    known = store.holdings_of_batches(spark, lambda batch: batch <= day.isoformat())
    publish(spark, top_changes(known, securities), os.path.join(_reports(store), f"run_date={day}"))


def published_reports(spark: SparkSession, store: HoldingsStore) -> DataFrame:
    """Every day's report as last published, with its ``run_date``."""
    root = _reports(store)
    days = [latest_version(spark, os.path.join(root, day)) for day in fs.list_dirs(spark, root)]
    found = [path for path in days if path]
    if not found:
        return spark.createDataFrame([], REPORT).select(F.lit(None).cast("date").alias("run_date"), "*")
    reports = spark.read.schema(REPORT).option("basePath", root).parquet(*found)
    return reports.select(F.col("run_date").cast("date"), *REPORT.fieldNames())


def replay_daily_runs(spark: SparkSession, store: HoldingsStore, files: DataFrame, securities: DataFrame,
                      ignore: DataFrame) -> DataFrame:
    """Run every landing day in order against one store; all days' reports."""
    for day in landing_days(files):
        run_day(spark, store, files, securities, ignore, day)
    return published_reports(spark, store)


def _dates(holdings: DataFrame) -> list[_dt.date]:
    return sorted(r.dt for r in holdings.where("dt is not null").select("dt").distinct().collect())


def _reported(holdings: DataFrame, securities: DataFrame, calendar: list[_dt.date],
              wanted: set[_dt.date], side: str) -> DataFrame:
    """Report rows of the ``wanted`` dates, reading only these and the dates before them."""
    needed = wanted.intersection(calendar) | {a for a, b in zip(calendar, calendar[1:]) if b in wanted}
    rows = ranked_history(holdings.where(F.col("dt").isin(sorted(needed))), securities)
    return rows.where(F.col("dt").isin(sorted(wanted))).select(
        "dt", *POSITION, F.lit(True).alias(side), F.col("shares_change").alias(f"{side}_shares_change"),
        F.col("market_val_change").alias(f"{side}_market_val_change"))


def restated_changes(holdings: DataFrame, appended: DataFrame, securities: DataFrame) -> DataFrame:
    """Rows of past top-changes reports that ``appended`` holdings add, remove or change.

    New rows alter the report of their own date and of the next one, so only
    those are computed again.  Dates after the latest in ``holdings`` had no report.
    """
    before, late = _dates(holdings), _dates(appended)
    after = sorted({*before, *late})
    touched = {*late, *(b for a, b in zip(after, after[1:]) if a in late)}
    touched = {day for day in touched if before and day <= before[-1]}
    old = _reported(holdings, securities, before, touched, "old")
    new = _reported(holdings.unionByName(appended), securities, after, touched, "new")
    same = (F.col("old_shares_change").eqNullSafe(F.col("new_shares_change"))
            & F.col("old_market_val_change").eqNullSafe(F.col("new_market_val_change")))
    status = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~same, "changed"))
    return (old.join(new, ["dt", *POSITION], "full_outer").withColumn("status", status)
            .where("status is not null")
            .select("dt", *POSITION, "status", "old_shares_change", "new_shares_change",
                    "old_market_val_change", "new_market_val_change"))


# --- jobs over a folder of stored tables ------------------------------------

def store_and_inputs(spark: SparkSession, tables_dir: str, store_root: str | None, label: str):
    store = HoldingsStore(root=store_root or new_run_dir(spark, label), base=table_path(tables_dir, "holdings"))
    return store, *(read_table(spark, tables_dir, n) for n in ("holding_files", "securities", "ignore_list"))


def replay_daily_runs_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Replay all landing days over the stored snapshot; each day's report."""
    return replay_daily_runs(spark, *store_and_inputs(spark, tables_dir, store_root, "replay"))


def restated_changes_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the landed files, and find the past reports that they alter."""
    store, files, securities, ignore = store_and_inputs(spark, tables_dir, store_root, "restated")
    before = store.holdings(spark)
    return restated_changes(before, load_holdings(spark, store, files, securities, ignore), securities)
