"""The refreshed report equals the report SQL over the stored plus appended rows."""

import duckdb
import pandas as pd

from fundlens.plans import ingest, report
from fundlens.streaming.refresh import refresh_on_completion_job
from tests.conftest import tables_dir


def test_refresh_matches_sql_over_combined_snapshot(spark):
    d = tables_dir("sf0.01")
    appended = ingest.ingest_holdings_job(spark, d).toPandas()
    con = duckdb.connect()
    con.register("appended_rows", appended)
    con.execute(f"""CREATE VIEW holdings AS
        SELECT * FROM read_parquet('{d}/holdings.parquet')
        UNION ALL SELECT holding_id, etf_id, stock_id, CAST(dt AS DATE), num_shares, weight,
                         market_value, average_price FROM appended_rows""")
    con.execute(f"CREATE VIEW securities AS SELECT * FROM read_parquet('{d}/securities.parquet')")
    want = sorted(map(tuple, con.execute(report.TOP_CHANGES_SQL).fetchall()), key=repr)
    got = sorted(map(tuple, refresh_on_completion_job(spark, d).collect()), key=repr)
    assert got == want and got
    assert {r[4] for r in got} == {pd.Timestamp(appended["dt"].max()).date()}


def test_refresh_stream_publishes_once_per_completion(spark, tmp_path):
    from fundlens.plans import publish
    from fundlens.schemas import REPORT
    from fundlens.sources.tables import read_table, table_path
    from fundlens.streaming.refresh import start_refresh_stream

    d = tables_dir("sf0.001")
    store = ingest.HoldingsStore(root=str(tmp_path / "store"), base=table_path(d, "holdings"))
    secs = read_table(spark, d, "securities")
    ingest.load_holdings(spark, store, read_table(spark, d, "holding_files"), secs,
                         read_table(spark, d, "ignore_list"), batch="b1")
    root, ckpt = str(tmp_path / "report"), str(tmp_path / "ckpt")
    start_refresh_stream(spark, store, secs, root, ckpt).awaitTermination()
    first = publish.latest_version(spark, root)
    assert first is not None
    start_refresh_stream(spark, store, secs, root, ckpt).awaitTermination()
    assert publish.latest_version(spark, root) == first
    report_rows = publish.read_latest(spark, root, REPORT).collect()
    assert report_rows
