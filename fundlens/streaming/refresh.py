"""Refresh the top-changes report once a day's load has completed.

A load's rows and its completion record appear in one step, so a reader never
sees a half-loaded day.  The new
report is published as one versioned folder, so readers see either the
previous report or the new one.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.plans import publish as pub
from fundlens.plans.ingest import HoldingsStore, load_holdings
from fundlens.plans.report import top_changes
from fundlens.schemas import REPORT
from fundlens.session import new_run_dir
from fundlens.sources.tables import read_table, table_path


def is_loaded(spark: SparkSession, store: HoldingsStore, dt) -> bool:
    return store.completed_dates(spark).where(F.col("dt") == F.lit(dt)).limit(1).count() > 0


def wait_for_load(spark: SparkSession, store: HoldingsStore, dt,
                  timeout_s: float = 0, poll_s: float = 60) -> bool:
    """Wait until ``dt`` has a completion record (or the timeout passes)."""
    deadline = time.monotonic() + timeout_s
    while True:
        if is_loaded(spark, store, dt):
            return True
        if time.monotonic() >= deadline:
            return False
        time.sleep(poll_s)


def refresh_report(spark: SparkSession, store: HoldingsStore, securities: DataFrame,
                   report_root: str) -> DataFrame:
    """Recompute and publish the report over the current snapshot."""
    report = top_changes(store.holdings(spark), securities)
    path = pub.publish(spark, report, report_root)
    return spark.read.schema(REPORT).parquet(path)


def refresh_on_completion_job(spark: SparkSession, tables_dir: str,
                              store_root: str | None = None) -> DataFrame:
    """Load the landed files, then refresh the report once the load is recorded."""
    root = store_root or new_run_dir(spark, "refresh")
    store = HoldingsStore(root=root, base=table_path(tables_dir, "holdings"))
    securities = read_table(spark, tables_dir, "securities")
    appended = load_holdings(spark, store, read_table(spark, tables_dir, "holding_files"),
                             securities, read_table(spark, tables_dir, "ignore_list"))
    latest = appended.agg(F.max("dt")).first()[0]
    if latest is not None and not wait_for_load(spark, store, latest):
        raise RuntimeError(f"load of {latest} has no completion record")
    return refresh_report(spark, store, securities, os.path.join(root, "report"))


def start_refresh_stream(spark: SparkSession, store: HoldingsStore, securities: DataFrame,
                         report_root: str, checkpoint_dir: str,
                         available_now: bool = True):
    """Republish the report whenever the store has changed.

    The store's change records are read as a file stream; each micro-batch with
    new ones, compactions aside, recomputes the report and publishes it.  The stream
    checkpoint remembers which records were handled, so a restart without
    new loads publishes nothing.
    """
    records = spark.readStream.schema("operation string").json(store.versions).where("operation <> 'compact'")

    def on_completion(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            refresh_report(spark, store, securities, report_root)

    writer = (records.writeStream.foreachBatch(on_completion)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="10 minutes")
    return writer.start()
