"""Daily holdings load: landed files -> validated, consolidated snapshot rows.

One pass parses every landed file, resolves tickers against the
securities master and aggregates lots per file and position.  That staged
result is checkpointed to the shared folder, and everything else is
derived from it:

* file outcomes (accepted, or the first reason for rejection),
* accepted positions rounded to the stored precision,
* rows to append: keys absent from the snapshot, the earliest landed file
  winning (see :mod:`fundlens.plans.store`),
* corrections (upsert): landed values replace stored ones, the latest
  landed file winning.

A rejected file is rejected whole and never affects other files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import lines as L
from fundlens.operators.keys import anti_join_keys, first_per_key, max_value, number_rows_by_key
from fundlens.plans.staging import SCAN_LANDING_DIR_SQL
from fundlens.plans.store import HOLDING_COLUMNS, HoldingsStore, days_of, on_days
from fundlens.session import checkpoint, new_run_dir
from fundlens.sources.landing import NAMED_COLUMNS, scan_landed_folder, scan_landing_dir, scan_lines
from fundlens.sources.tables import read_table, table_path

KEY = L.POSITION_KEY


def ignored_fund_ids(ignore: DataFrame) -> DataFrame:
    return ignore.where(F.col("etf_id").isNotNull()).select("etf_id").distinct()


def exclude_ignored_funds(landed: DataFrame, ignore: DataFrame,
                          securities: DataFrame | None = None) -> DataFrame:
    """Drop files of funds on the ignore list.

    A file is dropped when its fund id is listed, or -- when ``securities``
    is given -- when the symbol of its fund is listed.  Files without a
    fund id are kept.
    """
    kept = landed.join(ignored_fund_ids(ignore), "etf_id", "left_anti")
    if securities is not None:
        symbols = ignore.where(F.col("symbol").isNotNull()).select("symbol").distinct()
        by_symbol = (securities.join(symbols, "symbol", "left_semi")
                     .select(F.col("id").alias("etf_id")).distinct())
        kept = kept.join(by_symbol, "etf_id", "left_anti")
    return kept


def stage_files(files: DataFrame, securities: DataFrame,
                ignore: DataFrame | None = None,
                run_date: _dt.date | None = None) -> DataFrame:
    """Parse, resolve and aggregate every landed file in one pass.

    One row per file and position (``lot`` true), plus one row per file
    for its non-lot lines (``lot`` false, ``stock_id`` NULL), so files
    without lots still report their header check.  Sums cover lots only.
    """
    landed = L.stamp_snapshot(scan_landing_dir(files), run_date)
    if ignore is not None:
        landed = exclude_ignored_funds(landed, ignore)
    lines = scan_lines(landed, keep=["etf_id", "dt", "landed_at"], every_file=True)
    return stage_lines(lines, securities)


def stage_lines(lines: DataFrame, securities: DataFrame) -> DataFrame:
    """Resolve, mark and aggregate scanned lines (with one row per file).

    ``lines`` carries ``file_id, etf_id, dt, landed_at, header_ok`` and the
    named cells, as :func:`scan_lines` gives with ``every_file``.
    """
    return L.consolidate_lots(
        checked_lines(lines, securities), group=["file_id", "etf_id", "dt", "landed_at", "header_ok", "lot",
                       "stock_id"])


def checked_lines(lines: DataFrame, securities: DataFrame) -> DataFrame:
    """Lines with their security, whether they are lots, and whether they are bad."""
    lines = L.resolve_stock_ids(L.flag_cash_and_fx(lines), securities)
    return L.lot_columns(L.normalize_nulls(lines))


def validate_files(files: DataFrame, securities: DataFrame) -> DataFrame:
    """The outcome of every landed file, aggregated straight from its lines."""
    lines = scan_lines(L.stamp_snapshot(scan_landing_dir(files)),
                       keep=["etf_id", "dt", "landed_at"], every_file=True)
    return file_outcomes(checked_lines(lines, securities), securities)


def stage_files_once(files: DataFrame, securities: DataFrame,
                     ignore: DataFrame | None = None,
                     run_date: _dt.date | None = None) -> DataFrame:
    """:func:`stage_files`, checkpointed once so both results reuse it.

    File outcomes and position rows both read the staged result; without
    the checkpoint each would parse the bodies again.  The checkpoint goes
    to the shared checkpoint folder and survives executor loss.
    """
    return checkpoint(stage_files(files, securities, ignore, run_date))


def file_outcomes(staged: DataFrame, securities: DataFrame) -> DataFrame:
    """One row per file: accepted, or the first reason for rejection.

    The fund check joins one row per file (not the file bodies) with the
    master's ids.
    """
    fund_ids = (securities.select(F.col("id").alias("etf_id")).distinct()
                .withColumn("fund_known", F.lit(True)))
    per_file = staged.groupBy("file_id", "etf_id", "dt").agg(
        F.max("header_ok").alias("header_ok"),
        F.bool_or("bad").alias("bad")).join(fund_ids, "etf_id", "left")
    reason = L.reject_reason(F.col("etf_id"), F.col("dt"), F.col("fund_known"),
                             F.col("header_ok"), F.col("bad"))
    return per_file.select("file_id", "etf_id", "dt", reason.isNull().alias("accepted"),
                           reason.alias("reason"))


def accepted_positions(staged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Positions of accepted files, one per file and key, rounded."""
    ok = outcomes.where("accepted").select("file_id")
    rows = staged.where(F.col("lot")).join(ok, "file_id", "left_semi")
    return L.round_measures(rows).select(
        "file_id", "landed_at", *KEY, "num_shares", "weight", "market_value",
        "average_price", "sector")


def rows_to_append(positions: DataFrame, holdings: DataFrame) -> DataFrame:
    """Keys absent from ``holdings``; across files the earliest landing wins.

    The stored snapshot is only read on the days of the landed files.
    """
    winners = first_per_key(positions, KEY, [F.col("landed_at"), F.col("file_id")])
    return anti_join_keys(winners, holdings.where(on_days(days_of(positions))), KEY)


def with_holding_ids(rows: DataFrame, holdings: DataFrame) -> DataFrame:
    """New, unique ``holding_id`` values above every stored one."""
    start = max_value(holdings, "holding_id")
    return number_rows_by_key(rows, KEY, start=start, name="holding_id").select(
        *HOLDING_COLUMNS)


def upsert_holdings(positions: DataFrame, holdings: DataFrame) -> DataFrame:
    """The whole table after applying landed rows as corrections.

    Per key the latest landed file wins.  Stored keys keep their ``holding_id``;
    new keys get new ids above every stored one.  Only the dates the landed files
    touch are joined; other dates pass through unchanged.
    """
    winners = first_per_key(positions, KEY, [F.col("landed_at"), F.col("file_id")], last=True)
    touched = on_days(days_of(winners))
    stored = holdings.where(touched)
    found = winners.join(stored.select(*KEY, "holding_id"), KEY, "left")
    return (holdings.where(~touched).unionByName(stored.join(winners.select(*KEY), KEY, "left_anti"))
            .unionByName(found.where("holding_id is not null").select(*HOLDING_COLUMNS))
            .unionByName(with_holding_ids(found.where("holding_id is null").drop("holding_id"), holdings)))


def unresolved_tickers(files: DataFrame, securities: DataFrame) -> DataFrame:
    """Tickers in landed files that match no security (cash lines aside)."""
    lines = scan_lines(files)
    lines = L.resolve_stock_ids(L.flag_cash_and_fx(lines), securities)
    misses = lines.where(F.col("ticker").isNotNull() & ~F.col("is_cash")
                         & F.col("stock_id").isNull())
    return misses.groupBy("ticker").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("name").alias("example_name"))


def missing_fund_files(outcomes: DataFrame, fund_urls: DataFrame,
                       ignore: DataFrame) -> DataFrame:
    """Registered, non-ignored funds with no accepted file for a landed date."""
    dates = sorted(r[0] for r in outcomes.where(F.col("dt").isNotNull())
                   .select("dt").distinct().collect())
    if not dates:
        return outcomes.sparkSession.createDataFrame([], "etf_id bigint, dt date, status string")
    funds = (fund_urls.select("etf_id").distinct()
             .join(ignored_fund_ids(ignore), "etf_id", "left_anti"))
    grid = funds.withColumn("dt", F.explode(F.array(*[F.lit(d) for d in dates])))
    landed = outcomes.groupBy("etf_id", "dt").agg(F.bool_or("accepted").alias("any_ok"))
    return (grid.join(landed, ["etf_id", "dt"], "left")
            .where(~F.coalesce(F.col("any_ok"), F.lit(False)))
            .select("etf_id", "dt",
                    F.when(F.col("any_ok").isNull(), "absent").otherwise("rejected")
                    .alias("status")))


# --- the load with its writes -------------------------------------------------

def load_holdings(spark: SparkSession, store: HoldingsStore, files: DataFrame,
                  securities: DataFrame, ignore: DataFrame,
                  batch: str = "batch") -> DataFrame:
    """Run the daily load and return the rows it appended.

    New rows, rejected files with their reasons and the loaded dates are
    recorded in one step: a load that stops before has no effect.  Rerunning the
    same files appends nothing.  ``batch`` names the load, to withdraw it later.
    """
    return _load_staged(spark, store, stage_files_once(files, securities, ignore),
                        securities, batch)


def load_holdings_from_folder(spark: SparkSession, store: HoldingsStore, folder: str,
                              securities: DataFrame, ignore: DataFrame,
                              batch: str = "batch") -> DataFrame:
    """The daily load over a landing folder of CSV files, read line by line.

    Same rules and writes as :func:`load_holdings`; files are never held
    whole in one task, so very large files load too.
    """
    lines = L.stamp_snapshot(scan_landing_dir(scan_landed_folder(spark, folder,
                                                                 every_file=True)))
    lines = exclude_ignored_funds(lines, ignore).select(
        "file_id", "line_no", "etf_id", "dt", "landed_at", "header_ok",
        *NAMED_COLUMNS)
    staged = checkpoint(stage_lines(lines, securities))
    return _load_staged(spark, store, staged, securities, batch)


def _load_staged(spark: SparkSession, store: HoldingsStore, staged: DataFrame,
                 securities: DataFrame, batch: str) -> DataFrame:
    outcomes = checkpoint(file_outcomes(staged, securities))
    return store.add(spark, checkpoint(accepted_positions(staged, outcomes)), outcomes, batch)


def apply_corrections(spark: SparkSession, store: HoldingsStore, files: DataFrame,
                      securities: DataFrame, ignore: DataFrame) -> list:
    """Apply landed files as corrections, rewriting only the dates they touch.

    Readers see the dates either before or after the whole correction.  Returns
    the corrected dates.
    """
    staged = stage_files_once(files, securities, ignore)
    return store.correct(spark, accepted_positions(staged, file_outcomes(staged, securities)))


# --- jobs over a folder of stored tables ------------------------------------

def _tables(spark: SparkSession, tables_dir: str, *names: str):
    return [read_table(spark, tables_dir, n) for n in names]


def _store(spark: SparkSession, tables_dir: str, store_root: str | None, label: str) -> HoldingsStore:
    return HoldingsStore(root=store_root or new_run_dir(spark, label),
                         base=table_path(tables_dir, "holdings"))


def ingest_holdings_job(spark: SparkSession, tables_dir: str,
                        store_root: str | None = None) -> DataFrame:
    """Load all landed files against the stored snapshot; the appended rows.

    With ``store_root`` the rows stay in that store, and a second run adds none.
    """
    files, securities, ignore = _tables(spark, tables_dir, "holding_files",
                                        "securities", "ignore_list")
    store = _store(spark, tables_dir, store_root, "ingest")
    return load_holdings(spark, store, files, securities, ignore)


def validate_batch_job(spark: SparkSession, tables_dir: str,
                       store_root: str | None = None) -> DataFrame:
    """Every landed file's outcome; rejected files are recorded in the store."""
    files, securities = _tables(spark, tables_dir, "holding_files", "securities")
    outcomes = checkpoint(validate_files(files, securities))
    _store(spark, tables_dir, store_root, "validate").record_outcomes(spark, outcomes, "validation")
    return outcomes


def rejection_summary(outcomes: DataFrame) -> DataFrame:
    """Rejected files per landed date and reason, with the funds affected."""
    return (outcomes.where(~F.col("accepted")).groupBy("dt", "reason")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_distinct("etf_id").alias("funds")))


def rejection_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, securities = _tables(spark, tables_dir, "holding_files", "securities")
    return rejection_summary(validate_files(files, securities))


def missing_fund_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, securities, fund_urls, ignore = _tables(
        spark, tables_dir, "holding_files", "securities", "fund_urls", "ignore_list")
    outcomes = checkpoint(validate_files(files, securities))
    return missing_fund_files(outcomes, fund_urls, ignore)


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, securities, ignore = _tables(spark, tables_dir, "holding_files",
                                        "securities", "ignore_list")
    staged = stage_files_once(files, securities, ignore)
    return accepted_positions(staged, file_outcomes(staged, securities))


def upsert_holdings_job(spark: SparkSession, tables_dir: str,
                        store_root: str | None = None) -> DataFrame:
    """Apply the landed files as corrections; the whole table afterwards."""
    files, securities, ignore = _tables(spark, tables_dir, "holding_files",
                                        "securities", "ignore_list")
    store = _store(spark, tables_dir, store_root, "upsert-holdings")
    apply_corrections(spark, store, files, securities, ignore)
    return store.holdings(spark)


def consolidate_lots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, securities, ignore = _tables(spark, tables_dir, "holding_files",
                                        "securities", "ignore_list")
    staged = stage_files_once(files, securities, ignore)
    ok = file_outcomes(staged, securities).where("accepted").select("file_id")
    rows = L.mean_price(staged.where(F.col("lot")).join(ok, "file_id", "left_semi"))
    return rows.select("file_id", *KEY, "num_shares", "weight", "market_value",
                       "average_price")


def round_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _accepted(spark, tables_dir).select(
        "file_id", *KEY, "num_shares", "weight", "market_value", "average_price")


def unresolved_tickers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, securities = _tables(spark, tables_dir, "holding_files", "securities")
    return unresolved_tickers(files, securities)


def exclude_ignored_funds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, ignore, securities = _tables(spark, tables_dir, "holding_files",
                                        "ignore_list", "securities")
    landed = scan_landing_dir(files.drop("body"))
    return exclude_ignored_funds(landed, ignore, securities).select("file_id", "etf_id", "dt")


EXCLUDE_IGNORED_FUNDS_SQL = """
WITH landed AS (SELECT * FROM (""" + SCAN_LANDING_DIR_SQL + """))
SELECT file_id, etf_id, dt FROM landed
WHERE etf_id IS NULL OR (
  etf_id NOT IN (SELECT etf_id FROM ignore_list WHERE etf_id IS NOT NULL)
  AND etf_id NOT IN (SELECT s.id FROM securities s JOIN ignore_list i ON i.symbol = s.symbol))
"""
