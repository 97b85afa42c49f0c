"""Jobs over many loads against one load of the same files."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlens.plans import history, ingest, loads, replay, report
from fundlens.schemas import HOLDING_FILES, HOLDINGS, IGNORE_LIST, SECURITIES
from fundlens.sources.tables import read_table, table_path
from tests.conftest import tables_dir

SCALES = ["sf0.001", "odd"]


def plain(df):
    """Rows without their number, which loads may give out differently."""
    rows = df.select(*ingest.HOLDING_COLUMNS).collect()
    assert len({r.holding_id for r in rows}) == len(rows)
    return sorted(tuple(r)[1:] for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_two_writers_at_once_equal_one_load(spark, tmp_path, scale):
    d = tables_dir(scale)
    want = plain(ingest.ingest_holdings_job(spark, d))
    for _ in range(2):
        assert plain(loads.concurrent_loads_job(spark, d, str(tmp_path))) == want


@pytest.mark.parametrize("scale", SCALES)
def test_withdrawn_days_leave_no_trace(spark, tmp_path, scale):
    d = tables_dir(scale)
    files, securities, ignore = (read_table(spark, d, n) for n in ("holding_files", "securities", "ignore_list"))
    days = replay.landing_days(files)
    gone = [days[0], days[-2]]
    left = files.where(~F.col("landed_at").cast("date").isin(gone))
    store = ingest.HoldingsStore(root=str(tmp_path), base=table_path(d, "holdings"))
    assert plain(loads.withdraw_load_job(spark, d)) == plain(ingest.load_holdings(spark, store, left, securities, ignore))


def test_compaction_leaves_one_file_a_day(spark, tmp_path):
    d = tables_dir("sf0.001")
    got = {r.dt: r for r in loads.compact_store_job(spark, d, str(tmp_path)).collect()}
    whole = read_table(spark, d, "holdings").unionByName(ingest.ingest_holdings_job(spark, d))
    want = {r.dt: tuple(r)[1:] for r in whole.groupBy("dt").agg(
        F.count("*"), F.sum("num_shares"), F.sum("market_value")).collect()}
    assert {day: tuple(r)[1:4] for day, r in got.items()} == want
    assert {r.files_after for r in got.values()} == {1} and max(r.files_before for r in got.values()) > 1


def test_history_equals_a_full_run_after_every_load(spark, tmp_path):
    d = tables_dir("sf0.001")
    store, files, securities, ignore = replay.store_and_inputs(spark, d, str(tmp_path), "history")
    kept, want, seen = history.report_history(store), {}, {}

    def full():
        found = {}
        for r in report.ranked_history(store.holdings(spark), securities).collect():
            found.setdefault((r.dt, r.etf_id), set()).add((r.stock_id, r.shares_change, r.market_val_change))
        return found
    history.update_history(spark, kept, store, securities, None)
    seen = full()
    revised = dict.fromkeys(seen)
    for day in replay.landing_days(files):
        replay.load_day(spark, store, files, securities, ignore, day)
        now = full()
        revised = {k: revised.get(k) if seen.get(k) == rows else day for k, rows in now.items()}
        seen = now
        for _ in range(2):
            history.update_history(spark, kept, store, securities, day)
        want = {(*k, *row, revised[k]) for k, rows in now.items() for row in rows}
        assert {tuple(r) for r in kept.read(spark, kept.version(spark)).collect()} == want
    assert any(isinstance(r[-1], dt.date) for r in want) and any(r[-1] is None for r in want)


def test_late_files_renew_only_their_own_reports(spark, tmp_path, monkeypatch):
    """The holdings and files are made up for the test: two funds with one security on six days."""
    days = [dt.date(2026, 1, d) for d in range(1, 7)]
    stored = [(10 * f + d.day, f, 10, d, Decimal(d.day), None, Decimal(1), None) for f in (1, 2) for d in days]
    spark.createDataFrame(stored, HOLDINGS).write.parquet(str(tmp_path / "base"))
    securities = spark.createDataFrame([(i, s, s, "X", None, None) for i, s in [(1, "F"), (2, "G"), (10, "A"), (11, "B")]], SECURITIES)
    store = ingest.HoldingsStore(root=str(tmp_path / "store"), base=str(tmp_path / "base"))
    kept = history.report_history(store)
    history.update_history(spark, kept, store, securities, None)
    body = 'Ticker,Name,Shares,Weight (%),Market Value,Price\nB,Some Name,"5",1.5,100,10\n'
    files = [(f, f"dt={d}/{f}.csv", dt.datetime(2026, 1, 9), body) for f, d in ((1, days[1]), (2, days[4]))]
    ingest.load_holdings(spark, store, spark.createDataFrame(files, HOLDING_FILES), securities,
                         spark.createDataFrame([], IGNORE_LIST))
    read, ranked = set(), history.ranked_history

    def watched(holdings, *args, **kwargs):
        read.update((r.etf_id, r.dt) for r in holdings.collect())
        return ranked(holdings, *args, **kwargs)
    monkeypatch.setattr(history, "ranked_history", watched)
    history.update_history(spark, kept, store, securities, days[5])
    assert read == {*((1, d) for d in days[:3]), *((2, d) for d in days[3:])}
    found = {(r.dt, r.etf_id, r.stock_id, r.shares_change) for r in kept.read(spark, kept.version(spark)).collect()}
    want = report.ranked_history(store.holdings(spark), securities).collect()
    assert found == {(r.dt, r.etf_id, r.stock_id, r.shares_change) for r in want} and len(found) == 10


def test_a_repeated_day_reports_only_what_had_landed(spark, tmp_path):
    d = tables_dir("sf0.001")
    store, files, securities, ignore = replay.store_and_inputs(spark, d, str(tmp_path), "replay")
    first, second = replay.landing_days(files)[-2:]
    replay.run_day(spark, store, files, securities, ignore, first)
    before = sorted(map(str, replay.published_reports(spark, store).collect()))
    replay.load_day(spark, store, files, securities, ignore, second)
    replay.run_day(spark, store, files, securities, ignore, first)
    assert sorted(map(str, replay.published_reports(spark, store).collect())) == before
