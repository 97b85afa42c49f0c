"""Loads that run at once, are taken back, and leave few files behind."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.plans.ingest import load_holdings
from fundlens.plans.replay import landing_days, load_day, store_and_inputs
from fundlens.plans.store import FILE_BYTES, HOLDING_COLUMNS, HoldingsStore


def load_at_once(spark: SparkSession, store: HoldingsStore, shares: dict[str, DataFrame],
                 securities: DataFrame, ignore: DataFrame) -> None:
    """Load several shares of the landed files at the same time, each as a writer of its own.

    If some fail, the others' rows stay and the first error is raised; running it again is safe.
    """
    errors: list[Exception] = []

    def write(batch: str, files: DataFrame) -> None:
        try:
            load_holdings(spark, store, files, securities, ignore, batch=batch)
        except Exception as error:
            errors.append(error)

    writers = [InheritableThread(target=write, args=share, session=spark) for share in shares.items()]
    for writer in writers:
        writer.start()
    for writer in writers:
        writer.join()
    if errors:
        raise errors[0]


def concurrent_loads_job(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Load files with even and odd numbers by two writers at once; the rows they add, with their file."""
    store, files, securities, ignore = store_and_inputs(spark, tables_dir, store_root, "concurrent")
    odd = F.col("file_id") % 2 == 1
    load_at_once(spark, store, {"even": files.where(~odd), "odd": files.where(odd)}, securities, ignore)
    return store.loaded(spark).select(*HOLDING_COLUMNS, "file_id")


def withdraw_load_job(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                      places: Iterable[int] = (0, -2)) -> DataFrame:
    """Load every landing day, then take some back (first and last but one); the added rows that stay."""
    store, files, securities, ignore = store_and_inputs(spark, tables_dir, store_root, "withdraw")
    days = landing_days(files)
    for day in days:
        load_day(spark, store, files, securities, ignore, day)
    store.withdraw(spark, {str(days[p]) for p in places if -len(days) <= p < len(days)})
    return store.loaded(spark).select(*HOLDING_COLUMNS)


def compact_store_job(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                      file_bytes: int = FILE_BYTES) -> DataFrame:
    """Load every landing day, then merge the small files; each date's totals and numbers of files."""
    store, files, securities, ignore = store_and_inputs(spark, tables_dir, store_root, "compact")
    for day in landing_days(files):
        load_day(spark, store, files, securities, ignore, day)
    before = store.version(spark)
    after = store.compact(spark, file_bytes)
    totals = store.holdings(spark, after.number).groupBy("dt").agg(
        F.count("*").alias("positions"), F.sum("num_shares").cast("decimal(34,2)").alias("total_shares"),
        F.sum("market_value").cast("decimal(34,2)").alias("total_market_value"))
    for name, version in (("files_before", before), ("files_after", after)):
        totals = totals.join(store.day_files(spark, version).select("dt", F.col("files").alias(name)), "dt")
    return totals
