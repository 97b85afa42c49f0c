"""Raw landed CSV files read from a folder parse like the stored landing table."""

import os

import duckdb

from fundlens.plans import ingest
from fundlens.sources.landing import read_landed_files, scan_holdings_csv
from fundlens.sources.tables import read_table, table_path
from fundlens.streaming.ingest_stream import run_incremental_ingest
from tests.conftest import tables_dir


def _land(tmp_path, scale="sf0.001"):
    """Write the stored file bodies as CSV files, one per unique path."""
    d = tables_dir(scale)
    rows = duckdb.sql(f"select file_id, path, body from '{d}/holding_files.parquet' "
                      f"order by landed_at, file_id").fetchall()
    root = tmp_path / "landing"
    seen = {}
    for file_id, path, body in rows:
        if path in seen:
            continue
        seen[path] = file_id
        target = root / path.split("landing/", 1)[-1]
        os.makedirs(target.parent, exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    return d, str(root), seen


def test_folder_parse_matches_table(spark, tmp_path):
    d, root, seen = _land(tmp_path)
    from_folder = read_landed_files(spark, root)
    got = sorted((r.path.split("landing/", 1)[-1], r.line_no, r.ticker, r.shares)
                 for r in scan_holdings_csv(from_folder).join(
                     from_folder.select("file_id", "path"), "file_id").collect())
    table = read_table(spark, d, "holding_files")
    keep = table.where(table.file_id.isin(list(seen.values())))
    want = sorted((r.path.split("landing/", 1)[-1], r.line_no, r.ticker, r.shares)
                  for r in scan_holdings_csv(keep).join(
                      keep.select("file_id", "path"), "file_id").collect())
    assert got == want and got


def test_stream_over_raw_csv_loads_new_keys(spark, tmp_path):
    d, root, _ = _land(tmp_path)
    store = ingest.HoldingsStore(root=str(tmp_path / "store"), base=table_path(d, "holdings"))
    secs, ignore = read_table(spark, d, "securities"), read_table(spark, d, "ignore_list")
    run_incremental_ingest(spark, root, store, secs, ignore, str(tmp_path / "ckpt"),
                           raw_csv=True)
    total = store.holdings(spark)
    assert total.count() > read_table(spark, d, "holdings").count()
    assert total.count() == total.select("etf_id", "stock_id", "dt").distinct().count()


def test_stream_rejects_empty_files_once(spark, tmp_path):
    d = tables_dir("sf0.001")
    store = ingest.HoldingsStore(root=str(tmp_path / "store"), base=table_path(d, "holdings"))
    secs, ignore = read_table(spark, d, "securities"), read_table(spark, d, "ignore_list").limit(0)
    root = tmp_path / "landing"
    # Made-up files: two broken downloads, landed one after the other.
    for day in ("2026-01-05", "2026-01-06"):
        (root / f"dt={day}").mkdir(parents=True)
        (root / f"dt={day}" / "1.csv").touch()
        run_incremental_ingest(spark, str(root), store, secs, ignore, str(tmp_path / "ckpt"), raw_csv=True)
    loads = store.version(spark).notes.values()
    recorded = [spark.read.parquet(os.path.join(store.root, f)).count() for load in loads for f in load["files"]]
    assert recorded == [1, 1]
    rejected = sorted((r.etf_id, str(r.dt), r.reason) for r in store.rejected_files(spark).collect())
    want = ingest.validate_files(read_landed_files(spark, str(root)), secs)
    assert rejected == sorted((r.etf_id, str(r.dt), r.reason) for r in want.collect())
    assert [r[:2] for r in rejected] == [(1, "2026-01-05"), (1, "2026-01-06")]


def test_split_reading_matches_whole_files(spark, tmp_path):
    from fundlens.sources.landing import scan_landed_folder, scan_lines

    _, root, _ = _land(tmp_path, "sf0.01")
    whole = read_landed_files(spark, root)
    want = sorted(map(tuple, scan_lines(whole, keep=["path"]).select(
        "path", "line_no", "ticker", "name", "shares", "weight_pct", "market_value",
        "price").collect()))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        split = scan_landed_folder(spark, root)
        assert split.rdd.getNumPartitions() >= 1
        got = sorted(map(tuple, split.select(
            "path", "line_no", "ticker", "name", "shares", "weight_pct", "market_value",
            "price").collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == want and got


def test_folder_load_matches_whole_file_load(spark, tmp_path):
    d, root, _ = _land(tmp_path, "sf0.01")
    secs, ignore = read_table(spark, d, "securities"), read_table(spark, d, "ignore_list")
    base = table_path(d, "holdings")
    whole = ingest.load_holdings(spark, ingest.HoldingsStore(str(tmp_path / "a"), base),
                                 read_landed_files(spark, root), secs, ignore)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = ingest.load_holdings_from_folder(
            spark, ingest.HoldingsStore(str(tmp_path / "b"), base), root, secs, ignore)
        got = sorted(tuple(r)[1:] for r in split.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted(tuple(r)[1:] for r in whole.collect())
    assert got == want and got
