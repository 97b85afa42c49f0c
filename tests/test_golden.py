"""Hand-worked cases for the load and the report, on small made-up rows."""

import datetime as dt
from decimal import Decimal

from fundlens.plans import ingest, report
from fundlens.schemas import HOLDING_FILES, HOLDINGS, SECURITIES

# A made-up holdings file: preamble, an earlier section with its own
# header, repeated lots, a lot without a price, cash and FX lines, an
# unknown ticker and a line without a ticker.
BODY = "\r\n".join([
    "\ufeffFund Holdings as of,\"Aug 3, 2021\"",
    "Ticker,Name,Market Value,Weight (%),Shares,Price",
    "BBB,EARLIER SECTION,1.00,1.00,1,1.00",
    "   ",
    "Ticker,Name,Sector,Market Value,Weight (%),Shares,Price",
    'AAA,"ALPHA, INC",Tech,"10,000.00",1.25,"1,000.00",10.00',
    'AAA,"ALPHA, INC",Tech,"6,000.00",0.75,500.00,12.00',
    'BBB,BETA CORP,Energy,"2,500.50",0.50,100.00,25.01',
    "BBB,BETA CORP,Energy,10.00,0.01,1.00,",
    "NA,NATIONAL BANK,Financials,900.00,0.10,10.00,90.00",
    "USD,USD CASH,Cash,50.00,0.01,50.00,1.00",
    "USD,CAD/USD,FX,5.00,0.00,5.00,1.00",
    "ZZZ,UNKNOWN LTD,Tech,70.00,0.01,7.00,10.00",
    ",NO TICKER,Other,1.00,0.00,1.00,1.00",
    "",
])

SECS = [(1, "AAA", "Alpha", "X", None, None), (2, "BBB", "Beta", "X", None, None),
        (3, "NA", "National Bank", "X", None, None), (4, "USD", "Uplands", "X", None, None),
        (100, "F1", "Fund one", "X", None, None), (101, "F2", "Fund two", "X", None, None)]


def _files(spark, rows):
    return spark.createDataFrame(rows, HOLDING_FILES)


def test_golden_load(spark):
    landed = dt.datetime(2021, 8, 4, 8, 0)
    files = _files(spark, [(1, "landing/dt=2021-08-03/100.csv", landed, BODY)])
    secs = spark.createDataFrame(SECS, SECURITIES)
    ignore = spark.createDataFrame([], "etf_id bigint, symbol string")
    staged = ingest.stage_files_once(files, secs, ignore)
    out = ingest.accepted_positions(staged, ingest.file_outcomes(staged, secs))
    got = sorted((r.stock_id, r.num_shares, r.weight, r.market_value, r.average_price)
                 for r in out.collect())
    assert got == [
        (1, Decimal("1500.00"), Decimal("0.020000"), Decimal("16000.00"), Decimal("11.00")),
        (2, Decimal("100.00"), Decimal("0.005000"), Decimal("2500.50"), Decimal("25.01")),
        (3, Decimal("10.00"), Decimal("0.001000"), Decimal("900.00"), Decimal("90.00")),
    ]


def test_golden_rejections(spark):
    landed = dt.datetime(2021, 8, 4, 8, 0)
    bad_number = BODY.replace('"1,000.00"', "-")
    no_header = "\n".join(BODY.split("\r\n")[5:])
    files = _files(spark, [
        (1, "landing/dt=2021-08-03/100.csv", landed, bad_number),
        (2, "landing/dt=2021-08-03/101.csv", landed, no_header),
        (3, "landing/dt=2021-08-03/999.csv", landed, BODY),
        (4, "landing/x/100.csv", landed, BODY),
        (5, "landing/dt=2021-08-03/101.v2.csv", landed, BODY),
    ])
    secs = spark.createDataFrame(SECS, SECURITIES)
    outcomes = ingest.file_outcomes(ingest.stage_files_once(files, secs), secs)
    got = {r.file_id: r.reason for r in outcomes.collect()}
    assert got == {1: "bad_number", 2: "missing_column", 3: "unknown_fund",
                   4: "no_fund_id", 5: None}


def _holdings(spark, rows):
    out = []
    for i, (fund, stock, day, shares, value) in enumerate(rows):
        out.append((i, fund, stock, day, Decimal(shares), Decimal("0.01"), Decimal(value),
                    Decimal("1.00")))
    return spark.createDataFrame(out, HOLDINGS)


def test_golden_top_changes(spark):
    d1, d2, d3 = dt.date(2021, 8, 2), dt.date(2021, 8, 3), dt.date(2021, 8, 4)
    # Made-up fund 100 (F1) and 101 (F2) over three days; ids 1-9 are securities.
    rows = [(100, 9, d1, 5, 50), (100, 9, d3, 10, 100),
            (100, 1, d1, 1, 1), (100, 1, d2, 100, 1000), (100, 1, d3, 150, 1650),
            (100, 2, d2, 200, 4000), (100, 2, d3, 250, 5250),
            (100, 3, d2, 50, 500), (100, 3, d3, 50, 550),
            (100, 4, d2, 300, 3000), (100, 4, d3, 220, 2200),
            (100, 5, d2, 900, 900), (100, 5, d3, 400, 400),
            (100, 6, d2, 70, 700),
            (101, 1, d3, 10, 110)]
    names = {9: "N", 1: "A", 2: "B", 3: "C", 4: "D", 5: "E", 6: "G"}
    secs = spark.createDataFrame(
        [(k, v, v, "X", None, None) for k, v in names.items()]
        + [(100, "F1", "F1", "X", None, None), (101, "F2", "F2", "X", None, None)], SECURITIES)
    holdings = _holdings(spark, rows)

    def run(nulls_first):
        out = report.top_changes(holdings, secs, nulls_first=nulls_first).collect()
        return sorted((r.etf, r.stock, r.shares_change, r.market_val_change) for r in out)

    assert run(True) == [("F1", "A", Decimal(50), Decimal(650)),
                         ("F1", "B", Decimal(50), Decimal(1250)),
                         ("F1", "D", Decimal(-80), Decimal(-800))]
    assert run(False) == [("F1", "A", Decimal(50), Decimal(650)),
                          ("F1", "B", Decimal(50), Decimal(1250)),
                          ("F1", "D", Decimal(-80), Decimal(-800)),
                          ("F1", "E", Decimal(-500), Decimal(-500))]
    ordered = report.positioned_report(report.top_changes(holdings, secs)).orderBy("position")
    assert [r.stock for r in ordered.collect()] == ["D", "A", "B"]


def test_single_date_gives_no_rows(spark):
    day = dt.date(2021, 8, 2)
    holdings = _holdings(spark, [(100, 1, day, 5, 50)])
    secs = spark.createDataFrame(SECS, SECURITIES)
    assert report.top_changes(holdings, secs).count() == 0
