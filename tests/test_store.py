"""A holdings store over several loads, corrections and interrupted runs.

The files are made up for the test: two funds, two securities.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlens.functions import text as T
from fundlens.plans import ingest, registry
from fundlens.plans.publish import latest_version
from fundlens.schemas import FUND_PAGES, HOLDING_FILES, IGNORE_LIST, SECURITIES
from fundlens.sources.landing import read_landed_files, scan_landed_folder
from tests.conftest import tables_dir

HEADER = "Ticker,Name,Shares,Weight (%),Market Value,Price\n"
DAY1, DAY2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)


@pytest.fixture
def tables(spark):
    rows = [(i, s, s, "X", None, None) for i, s in [(1, "FUND"), (2, "FUNDB"), (10, "AAA"), (11, "BBB")]]
    return spark.createDataFrame(rows, SECURITIES), spark.createDataFrame([], IGNORE_LIST)


def landed(spark, *files):
    rows = [(i, f"landing/dt={day}/{fund}.csv", dt.datetime(2026, 1, 5, 0, i), HEADER + lots)
            for i, (fund, day, lots) in enumerate(files)]
    return spark.createDataFrame(rows, HOLDING_FILES)


def lot(ticker, shares):
    return f'{ticker},Some Name,"{shares}",1.5,100,10\n'


def shares(df):
    return {(r.etf_id, r.stock_id, r.dt): r.num_shares for r in df.collect()}


def test_each_load_records_its_dates_and_rejects(spark, tmp_path, tables):
    store = ingest.HoldingsStore(root=str(tmp_path))
    ingest.load_holdings(spark, store, landed(spark, (1, DAY1, lot("AAA", 5)), (9, DAY1, lot("AAA", 5))), *tables)
    ingest.load_holdings(spark, store, landed(spark, (1, DAY2, lot("AAA", 6)), (8, DAY2, lot("AAA", 5))), *tables)
    assert {r.dt for r in store.completed_dates(spark).collect()} == {DAY1, DAY2}
    assert {(r.etf_id, r.reason) for r in store.rejected_files(spark).collect()} == {
        (9, "unknown_fund"), (8, "unknown_fund")}


@pytest.mark.parametrize("step", ["_write_files", "reserve_ids", "write", "change"])
def test_load_stopped_at_any_step_shows_nothing(spark, tmp_path, tables, monkeypatch, step):
    store, files = ingest.HoldingsStore(root=str(tmp_path)), landed(spark, (1, DAY1, lot("AAA", 5)), (9, DAY1, lot("AAA", 5)))

    def stopped(*args, **kwargs):
        raise InterruptedError
    with monkeypatch.context() as patch:
        patch.setattr(ingest.HoldingsStore, step, stopped)
        with pytest.raises(InterruptedError):
            ingest.load_holdings(spark, store, files, *tables)
    for table in (store.holdings(spark), store.completed_dates(spark), store.rejected_files(spark)):
        assert table.isEmpty()
    assert ingest.load_holdings(spark, store, files, *tables).count() == 1
    assert store.holdings(spark).count() == store.completed_dates(spark).count() == store.rejected_files(spark).count() == 1


def test_earliest_landed_file_counts_whichever_load_brings_it(spark, tmp_path, tables):
    store = ingest.HoldingsStore(root=str(tmp_path))
    files = landed(spark, (1, DAY1, lot("AAA", 5)), (1, DAY1, lot("AAA", 6) + lot("BBB", 7)), (1, DAY1, lot("AAA", 8)))
    early, middle, late = (files.where(F.col("file_id") == i) for i in range(3))
    for batch, part, want in (("b", middle, {6, 7}), ("c", late, {6, 7}), ("a", early, {5, 7}), ("a", early, {5, 7})):
        ingest.load_holdings(spark, store, part, *tables, batch=batch)
        assert {int(r.num_shares) for r in store.holdings(spark).collect()} == want
    assert {int(r.num_shares) for r in store.holdings(spark, version=1).collect()} == {6, 7}
    assert {int(r.num_shares) for r in store.holdings_of_batches(spark, lambda b: b > "b").collect()} == {8}
    ids = {r.num_shares: r.holding_id for r in store.holdings(spark).collect()}
    before = store.version(spark).number
    for _ in range(2):
        store.withdraw(spark, ["a", "unknown"])
        assert {int(r.num_shares) for r in store.holdings(spark).collect()} == {6, 7}
        assert store.version(spark).number == before + 1
    assert {r.num_shares: r.holding_id for r in store.holdings(spark).collect()}[Decimal(7)] == ids[Decimal(7)]
    store.withdraw(spark, ["b", "c"])
    assert store.holdings(spark).isEmpty() and store.completed_dates(spark).isEmpty()
    assert store.holdings(spark, version=before).count() == 2


def test_a_change_is_worked_out_again_if_another_writer_was_first(spark, tmp_path, tables, monkeypatch):
    store, other = (ingest.HoldingsStore(root=str(tmp_path)) for _ in range(2))
    mine, theirs = (landed(spark, (1, DAY1, lot("AAA", 5)), (1, DAY1, lot("AAA", 6) + lot("BBB", 7))).where(
        F.col("file_id") == i) for i in range(2))
    write = ingest.HoldingsStore.write

    def overtaken(self, *args):
        monkeypatch.setattr(ingest.HoldingsStore, "write", write)
        ingest.load_holdings(spark, other, theirs, *tables, batch="theirs")
        return write(self, *args)
    monkeypatch.setattr(ingest.HoldingsStore, "write", overtaken)
    assert ingest.load_holdings(spark, store, mine, *tables, batch="mine").count() == 1
    rows = store.holdings(spark).collect()
    assert {int(r.num_shares) for r in rows} == {5, 7} and len({r.holding_id for r in rows}) == 2
    assert {r.batch for r in store.completed_dates(spark).collect()} == {"mine", "theirs"}


def test_compaction_keeps_rows_and_bounds_files(spark, tmp_path, tables):
    base = str(tmp_path / "base")
    first = ingest.HoldingsStore(root=str(tmp_path / "first"))
    ingest.load_holdings(spark, first, landed(spark, (1, DAY1, lot("AAA", 1)), (1, DAY2, lot("AAA", 1))), *tables)
    first.holdings(spark).coalesce(1).write.parquet(base)
    store = ingest.HoldingsStore(root=str(tmp_path / "store"), base=base)
    files = landed(spark, (1, DAY1, lot("BBB", 2)), (2, DAY1, lot("AAA", 3)), (2, DAY1, lot("BBB", 4)))
    for i in range(2):
        ingest.load_holdings(spark, store, files.where(F.col("file_id") == i), *tables, batch=str(i))
    rows, old = sorted(map(tuple, store.holdings(spark).collect())), store.version(spark)
    compacted = store.compact(spark)
    assert {r.dt: r.files for r in store.day_files(spark, old).collect()} == {DAY1: 3, DAY2: 1}
    assert {r.dt: r.files for r in store.day_files(spark, compacted).collect()} == {DAY1: 1, DAY2: 1}
    assert str(DAY2) not in compacted.parts and store.compact(spark) == compacted
    assert sorted(map(tuple, store.holdings(spark).collect())) == rows
    assert sorted(map(tuple, store.holdings(spark, old.number).collect())) == rows
    ingest.load_holdings(spark, store, files, *tables, batch="later")
    assert store.holdings(spark).count() == len(rows) + 1
    store.withdraw(spark, ["0", "1", "later"])
    assert store.holdings(spark).count() == 2


def test_a_load_looks_up_only_its_own_funds_and_days(spark, tmp_path, tables):
    store = ingest.HoldingsStore(root=str(tmp_path))
    files = landed(spark, *[(fund, day, lot("AAA", 1)) for fund in (1, 2) for day in (DAY1, DAY2)])
    ingest.load_holdings(spark, store, files, *tables)
    late = spark.createDataFrame([(1, DAY2), (2, DAY1)], "etf_id long, dt date")
    held = store._held(spark, store.version(spark), late, [DAY1, DAY2]).collect()
    assert {(r.etf_id, r.dt) for r in held} == {(1, DAY2), (2, DAY1)}


def test_rows_loaded_after_a_correction_are_seen(spark, tmp_path, tables):
    store = ingest.HoldingsStore(root=str(tmp_path))
    ingest.load_holdings(spark, store, landed(spark, (1, DAY1, lot("AAA", 10))), *tables)
    ingest.apply_corrections(spark, store, landed(spark, (1, DAY1, lot("AAA", 11))), *tables)
    later = landed(spark, (2, DAY1, lot("BBB", 7)))
    assert ingest.load_holdings(spark, store, later, *tables).count() == 1
    assert ingest.load_holdings(spark, store, later, *tables).count() == 0
    assert shares(store.holdings(spark)) == {(1, 10, DAY1): Decimal("11.00"), (2, 11, DAY1): Decimal("7.00")}


def test_number_too_large_to_store_rejects_the_file(spark, tables):
    files = landed(spark, (1, DAY1, lot("AAA", "1234567890123456789012")))
    assert [r.reason for r in ingest.validate_files(files, tables[0]).collect()] == ["bad_number"]


def test_empty_landed_file_is_rejected(spark, tmp_path, tables):
    day = tmp_path / "dt=2026-01-01"
    day.mkdir()
    (day / "1.csv").write_text("")
    outcomes = ingest.validate_files(read_landed_files(spark, str(tmp_path)), tables[0])
    assert [r.reason for r in outcomes.collect()] == ["missing_column"]
    assert [r.header_ok for r in scan_landed_folder(spark, str(tmp_path), every_file=True).collect()] == [False]


@pytest.mark.parametrize("job", [ingest.ingest_holdings_job,
                                 registry.build_url_registry_job])
def test_second_run_on_one_store_adds_nothing(spark, tmp_path, job):
    d = tables_dir("sf0.01")
    assert job(spark, d, store_root=str(tmp_path)).count() > 0
    assert job(spark, d, store_root=str(tmp_path)).count() == 0


@pytest.mark.parametrize("anchor, link", [
    ('<a data-href="/wrong" href="/right.csv">Download Holdings</a>', "/right.csv"),
    ('<a href="/a?x=1&#43;2&amp;y=3">Download Holdings</a>', "/a?x=1+2&y=3"),
    ('<a href="/a?x=&#38;lt;&#x2F;">Download Holdings</a>', "/a?x=&lt;/"),
    ('<a title="a > b" href="/x.csv">Download Holdings</a>', "/x.csv"),
    ("<!-- <a href='/old.csv'>Download Holdings</a> --><a href='/x.csv'>Download Holdings</a>", "/x.csv"),
    ('<a-b href="/no.csv">Download Holdings</a-b><A\nHREF = /x.csv >Download <b title="</a>">Holdings</b></A>', "/x.csv"),
    ('<script>"<a href=/no>Holdings</a>"</script><img alt="<a href=/no>Holdings</a>"><a href="/x">Holdings</a>', "/x"),
    ('<a name=top><a href="/other">Facts<a title=\'href="/no"\' href="/x">Holdings', "/x"),
    ('<a href="/caf&eacute;&nosuch;&amp;copy=1&copy=2">Download Holdings</a>', "/café&nosuch;&copy=1&copy=2"),
    ("<p>" + "<i a='>'>x</i> " * 50_000 + '<a href="/x">' + "<b>y</b>" * 50_000 + "Holdings</a>", "/x"),
    ("<a " + "x='1' " * 50_000 + 'href="/x">Holdings</a>', "/x"),
])
def test_links_are_found_as_browsers_do(spark, anchor, link):
    df = spark.createDataFrame([(anchor,)], "html string")
    found = df.select(T.decode_entities(T.first_link_with_text(F.col("html"), "Holdings"))).first()[0]
    assert found == link


def test_url_pair_lines(spark, tmp_path):
    link = '<a href="/f1.csv?a=1&amp;b=2">Download Holdings</a>'
    pages = spark.createDataFrame(
        [(1, "https://a.example/f1?x=1", None, link), (2, "https://a.example/f2", None, "<a href='/f2'>Facts</a>")],
        FUND_PAGES)
    path = registry.write_url_pairs(registry.R.extract_download_links(pages), str(tmp_path / "pairs"))
    assert [r.value for r in spark.read.text(path).collect()] == [
        "https://a.example/f1?x=1,https://a.example/f1.csv?a=1&b=2"]
