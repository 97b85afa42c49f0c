"""Value changes, returns after trades and risk: against SQL, and on small made-up holdings."""

import datetime

import pytest

from fundlens.operators import performance as operators
from fundlens.plans import performance
from tests.conftest import duck_rows, tables_dir

CASES = [(performance.value_change_drivers_job, performance.VALUE_CHANGE_DRIVERS_SQL, 2),
         (performance.returns_after_trades_job, performance.RETURNS_AFTER_TRADES_SQL, 2),
         (performance.portfolio_risk_job, performance.PORTFOLIO_RISK_SQL, 1)]


@pytest.mark.parametrize("job, sql, n_keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_agrees_with_sql(spark, job, sql, n_keys, scale):
    d = tables_dir(scale)
    got = {tuple(r)[:n_keys]: tuple(r)[n_keys:] for r in job(spark, d).collect()}
    want = {tuple(r)[:n_keys]: tuple(r)[n_keys:] for r in duck_rows(d, sql)}
    assert got.keys() == want.keys() and got
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=2e-8), key


def holdings(spark, rows):
    rows = [(f, s, datetime.date(2026, 1, d), n, v) for f, s, d, n, v in rows]
    return spark.createDataFrame(rows, "etf_id long, stock_id long, dt date, num_shares int, market_value int").selectExpr(
        "etf_id", "stock_id", "dt", "cast(num_shares as decimal(24,2)) num_shares",
        "cast(market_value as decimal(24,2)) market_value")


def test_drivers_of_one_fund(spark):
    # Made-up: units double, security 2 is also sold by half, 3 is closed, 4 opened, 5 has no value.
    rows = [(1, 1, 5, 10, 100), (1, 2, 5, 10, 100), (1, 6, 5, 10, 100), (1, 3, 5, 1, 100), (1, 5, 5, 1, None),
            (1, 1, 6, 20, 400), (1, 2, 6, 10, 100), (1, 6, 6, 20, 200), (1, 4, 6, 1, 50), (1, 5, 6, 1, 9), (2, 1, 6, 1, 20)]
    got = operators.value_change_drivers(holdings(spark, rows)).collect()
    assert [tuple(r)[2:] for r in got] == [(0.875, 0.25, 1.0, -0.375)]


def test_few_dates(spark):
    one = holdings(spark, [(1, 1, 5, 10, 100)])
    two = holdings(spark, [(1, 1, 5, 10, 100), (1, 1, 6, 10, 90), (2, 2, 6, 1, 1), (3, 3, 6, None, 1)])
    for operator in (operators.value_change_drivers, operators.returns_after_trades, operators.portfolio_risk):
        assert operator(one).count() == operator(one.limit(0)).count() == 0
    risk = {r.etf_id: tuple(r)[1:] for r in operators.portfolio_risk(two).collect()}
    assert risk == {1: (None, pytest.approx(-0.1), pytest.approx(-0.1)), 2: (None, 0.0, 0.0)}
