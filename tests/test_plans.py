"""Physical plans: filters reach the scan, top-k is limited before the shuffle,
and no plan runs Python per row."""

import pytest

from fundlens.operators import changes
from fundlens.plans import ingest, report, staging
from fundlens.sources.tables import read_table
from tests.conftest import tables_dir


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_changes_plan(spark):
    d = tables_dir()
    holdings = read_table(spark, d, "holdings")
    plan = _plan(report.top_changes(holdings, read_table(spark, d, "securities")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "holdings.parquet" not in plan  # the changes are computed once, before
    plan = _plan(changes.position_deltas(holdings, *changes.snapshot_date_values(holdings)))
    assert plan.count("Exchange hashpartitioning(etf_id") == plan.count("Initial Plan") + 1
    assert "DataFilters: [dt#" in plan or "PushedFilters: [In(dt" in plan
    scan = [line for line in plan.splitlines() if "holdings.parquet" in line][0]
    assert "average_price" not in scan and "holding_id" not in scan


@pytest.mark.parametrize("job", [
    report.top_changes_history_job, staging.scan_holdings_csv_job,
    ingest.validate_batch_job,
])
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert node not in plan
