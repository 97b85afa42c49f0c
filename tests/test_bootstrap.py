"""An empty store set up from feed files; the files are made up for the test."""

import json

from fundlens.plans.bootstrap import bootstrap_store


def test_store_from_files(spark, tmp_path):
    (tmp_path / "exchange.csv").write_text(
        'Symbol,Name,Country,IPO Date,Exchange,Cleaned Symbol\n'
        'AB-C," A ""b"",\nInc ",Canada,1999,MAPLE,AB.C\nNA,Nay,,,MAPLE,NA\nAB-C,Second,,,MAPLE,AB.C\n')
    (tmp_path / "fund.csv").write_text("Ticker,Name,Inception Date,IPO Date\nFND.U,Fund U,2020-01-01,2020\n")
    (tmp_path / "broker.json").write_text("\n".join(json.dumps(
        {"id": i, "symbol": s, "name": n, "exchange": "HARBOR", "status": status})
        for i, s, n, status in [("b", "NA", "Broker's", "active"), ("a", "OFF", "Off", "inactive")]))
    link = "https://x.example/f?fileName={}_holdings"
    (tmp_path / "pairs.txt").write_text("".join(f"https://x.example/{page},{link.format(ticker)}\n" for page, ticker in [
        ("z", "FNDU"), ("a", "FNDU"), ("b", "NONE")]))
    paths = [str(tmp_path / name) for name in ("exchange.csv", "fund.csv", "broker.json", "pairs.txt")]
    want = [("AB.C", ' A "b",\nInc ', "MAPLE", "Canada", 1999, None, None),
            ("FND.U", "Fund U", "MAPLE", None, 2020, link.format("FNDU"), "https://x.example/z"),
            ("NA", "Broker's", "HARBOR", None, None, None, None)]
    for _ in range(2):
        assert sorted(map(tuple, bootstrap_store(spark, str(tmp_path / "store"), *paths).collect())) == want
    ids = [r.id for r in spark.read.parquet(str(tmp_path / "store" / "securities")).collect()]
    assert sorted(ids) == [1, 2, 3]
