"""Daily replays and restated reports against the plain jobs over the same tables."""

import pytest

from fundlens.plans import ingest, replay, report, series
from fundlens.sources.tables import read_table
from fundlens.streaming.refresh import refresh_on_completion_job
from tests.conftest import duck_rows, rows_of, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trades_net_of_flows(spark, scale):
    got = rows_of(series.trades_net_of_flows_job(spark, tables_dir(scale)))
    want = duck_rows(tables_dir(scale), series.TRADES_NET_OF_FLOWS_SQL)
    assert [r[:3] for r in got] == [r[:3] for r in want] and got
    assert [r[3:] for r in got] == [pytest.approx(r[3:]) for r in want]


def test_replay_ends_with_the_refreshed_report_and_repeats_to_nothing(spark, tmp_path):
    d = tables_dir("sf0.001")
    first = rows_of(replay.replay_daily_runs_job(spark, d, str(tmp_path)))
    store = ingest.HoldingsStore(root=str(tmp_path))
    stored = store.holdings(spark).count()
    assert stored == ingest.ingest_holdings_job(spark, d).count()
    last = max(r[0] for r in first)
    assert [r[1:] for r in first if r[0] == last] == rows_of(refresh_on_completion_job(spark, d))
    assert rows_of(replay.replay_daily_runs_job(spark, d, str(tmp_path))) == first
    assert store.holdings(spark).count() == stored


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_restated_changes_match_two_whole_histories(spark, scale):
    d = tables_dir(scale)
    holdings, securities = (read_table(spark, d, n) for n in ("holdings", "securities"))
    latest = max(r.dt for r in holdings.select("dt").distinct().collect())

    def reported(table):
        return {(r.dt, r.etf_id, r.stock_id): (r.shares_change, r.market_val_change)
                for r in report.ranked_history(table, securities).collect() if r.dt <= latest}
    old = reported(holdings)
    new = reported(holdings.unionByName(ingest.ingest_holdings_job(spark, d)))
    want = {k: (old.get(k), new.get(k)) for k in {*old, *new} if old.get(k) != new.get(k)}
    got = replay.restated_changes_job(spark, d).collect()
    assert {tuple(r)[:3] for r in got} == set(want) and len(got) == len(want)
    for r in got:
        before, after = want[tuple(r)[:3]]
        assert r.status == ("added" if before is None else "removed" if after is None else "changed")
        assert (r.old_shares_change, r.old_market_val_change) == (before or (None, None))
        assert (r.new_shares_change, r.new_market_val_change) == (after or (None, None))
