"""Column expressions on small hand-made rows, including odd ones."""

from decimal import Decimal

from pyspark.sql import functions as F

from fundlens.functions import text as T
from fundlens.operators import keys, lines, master, registry


def _col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_cash_and_fx(spark):
    assert _col(spark, ["USD CASH", "CAD/USD", "CASHCORP", " USD CASH "],
                T.flag_cash) == [True, True, True, True]
    assert _col(spark, ["CASH COLLATERAL", "CA/DUSD", "usd cash", None],
                T.flag_cash) == [False, False, False, False]


def test_grouped_numbers(spark):
    got = _col(spark, ["-1,234.50", "-", "1,000", ".5", "12.", "1e5", None], T.parse_decimal)
    assert got == [Decimal("-1234.500000"), None, Decimal("1000.000000"),
                   Decimal("0.500000"), Decimal("12.000000"), None, None]
    assert _col(spark, ["-", "1.0", None, "  "], T.unparseable) == [True, False, False, True]
    assert _col(spark, ["1.25", "0.0001"], T.percent_to_fraction) == [
        Decimal("0.01250000"), Decimal("0.00000100")]


def test_null_tokens_keep_dash(spark):
    assert _col(spark, ["NA", " n/a ", "", "-", "0", "null"], T.normalize_null) == [
        None, None, None, "-", "0", None]


def test_half_even_rounding(spark):
    df = spark.createDataFrame(
        [(1, Decimal("2.665")), (2, Decimal("2.675")), (3, Decimal("1.015")),
         (4, Decimal("1.00")), (4, Decimal("1.03"))],
        "stock_id int, price decimal(24,6)")
    lots = df.withColumns({"file_id": F.lit(1), "etf_id": F.lit(1), "dt": F.current_date(),
                           "shares": F.col("price"), "weight": F.col("price"),
                           "market_value": F.col("price"), "bad": F.lit(False)})
    out = lines.round_measures(lines.consolidate_lots(lots))
    got = {r.stock_id: r.average_price for r in out.collect()}
    assert got == {1: Decimal("2.66"), 2: Decimal("2.68"), 3: Decimal("1.02"),
                   4: Decimal("1.02")}


def test_ticker_parsing(spark):
    urls = ["https://h/x?fileType=csv&fileName=XUSU_holdings&d=f", "https://h/none",
            "a?fileName=X_holdings&fileName=Y_holdingsZ", "q?fileName=ABC"]
    assert _col(spark, urls, T.ticker_from_url) == ["XUSU", "https://h/none", "Y", "ABC"]
    assert _col(spark, ["XUSU", "A", ""], T.dotted_ticker) == ["XUS.U", ".A", ""]


def test_csv_cells(spark):
    got = _col(spark, ['a,"b, c",,"d""e",""'], T.csv_cells)
    assert got == [["a", "b, c", "", 'd"e', ""]]


def test_dotted_retry(spark):
    # Made-up master rows and links for the lookup rules.
    secs = spark.createDataFrame([(1, "XUS.U"), (2, "ABC"), (3, "ABC.D"), (4, "ABCD")],
                                 "id bigint, symbol string")
    links = spark.createDataFrame(
        [(10, "u?fileName=XUSU_holdings"), (11, "u?fileName=ABCD_holdings"),
         (12, "u?fileName=ZZZ_holdings")], "page_id bigint, csv_url string")
    got = sorted(tuple(r) for r in registry.resolve_fund_ids(links, secs)
                 .select("page_id", "ticker", "etf_id").collect())
    assert got == [(10, "XUS.U", 1), (11, "ABCD", 4)]


def test_first_new_row_wins(spark):
    secs = spark.createDataFrame([(1, "OLD")], "id bigint, symbol string")
    cands = spark.createDataFrame([(1, "NEW", "first"), (2, "NEW", "second"), (3, "OLD", "x")],
                                  "row_no bigint, symbol string, name string")
    out = master.insert_if_absent(cands, secs, [F.col("row_no")]).collect()
    assert [(r.symbol, r.name, r.row_no) for r in out] == [("NEW", "first", 1)]


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000).repartition(7)
    out = keys.number_rows(df, [F.col("k")], start=41).collect()
    pairs = sorted((r.k, r.row_number) for r in out)
    assert [n for _, n in pairs] == list(range(42, 1042))


def test_number_rows_by_key_is_dense_and_stable(spark):
    df = spark.range(0, 3000).select((F.col("id") * 31 % 3000).alias("k"),
                                     (F.col("id") % 7).alias("g")).repartition(5)
    one = {(r.k, r.g): r.n for r in keys.number_rows_by_key(df, ["k", "g"], 100, "n").collect()}
    two = {(r.k, r.g): r.n for r in keys.number_rows_by_key(df.repartition(3), ["k", "g"], 100,
                                                            "n").collect()}
    assert sorted(one.values()) == list(range(101, 3101))
    assert one == two


def test_fund_view_filters_and_relabels(spark):
    from fundlens.plans.report import fund_changes_view

    rows = spark.createDataFrame([("F1", "n", "A", "a", None, 1, 2), ("F2", "m", "B", "b", None, 3, 4)],
                                 "etf string, etf_name string, stock string, stock_name string, "
                                 "dt date, shares_change int, market_val_change int")
    assert fund_changes_view(rows, "").count() == 0
    one = fund_changes_view(rows, "F2").collect()
    assert [r["Stock Symbol"] for r in one] == ["B"]
    assert fund_changes_view(rows).count() == 2


def test_link_entities(spark):
    got = _col(spark, ["a?x=1&amp;y=2", "a&#38;b&#x26;c&#X26;d", "p&#x3D;q&#47;r&#63;s",
                       "&amp;lt;", "&#37;20"], T.decode_entities)
    assert got == ["a?x=1&y=2", "a&b&c&d", "p=q/r?s", "&lt;", "%20"]
