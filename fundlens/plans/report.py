"""The top-changes report and the queries around it.

For each fund, the report lists the five largest day-over-day share
changes between the two latest snapshot dates of the whole table, ranked
by *signed* change with new positions (NULL change) ranked first.  New
positions and zero changes use up places but are not shown, and ties can
give more than five rows.  ``nulls_first=False`` ranks new positions last,
so funds with many new positions still show their largest changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import changes as ch
from fundlens.operators.keys import number_rows
from fundlens.plans import publish as pub
from fundlens.schemas import REPORT
from fundlens.session import checkpoint, new_run_dir, stored
from fundlens.sources.tables import read_table

REPORT_COLUMNS = [f.name for f in REPORT.fields]

# Expected-result SQL for the top-changes report (DuckDB dialect); the rank
# direction for new positions is written out as NULLS FIRST.
TOP_CHANGES_SQL = """
WITH d1 AS (SELECT max(dt) AS d1 FROM holdings),
d0 AS (SELECT max(h.dt) AS d0 FROM holdings h, d1 WHERE h.dt < d1.d1),
cur AS (SELECT h.* FROM holdings h, d1 WHERE h.dt = d1.d1),
prv AS (SELECT h.* FROM holdings h, d0 WHERE h.dt = d0.d0),
chg AS (
  SELECT c.etf_id, c.stock_id, c.dt,
         c.num_shares - p.num_shares AS shares_change,
         c.market_value - p.market_value AS market_val_change
  FROM cur c LEFT JOIN prv p ON c.etf_id = p.etf_id AND c.stock_id = p.stock_id),
lab AS (
  SELECT f.symbol AS etf, f.name AS etf_name, s.symbol AS stock, s.name AS stock_name,
         chg.dt, chg.shares_change, chg.market_val_change
  FROM chg LEFT JOIN securities f ON f.id = chg.etf_id
           LEFT JOIN securities s ON s.id = chg.stock_id),
rk AS (SELECT *, rank() OVER (PARTITION BY etf ORDER BY shares_change DESC NULLS FIRST) AS rnk
       FROM lab)
SELECT etf, etf_name, stock, stock_name, dt,
       CAST(shares_change AS DECIMAL(25,2)) AS shares_change,
       CAST(market_val_change AS DECIMAL(25,2)) AS market_val_change
FROM rk WHERE rnk <= 5 AND shares_change <> 0
"""

TOP_CHANGES_NULLS_LAST_SQL = TOP_CHANGES_SQL.replace("DESC NULLS FIRST", "DESC NULLS LAST")

# The report ranked by market-value change instead of share change.
TOP_CHANGES_BY_VALUE_SQL = TOP_CHANGES_SQL.replace(
    "ORDER BY shares_change DESC NULLS FIRST", "ORDER BY market_val_change DESC NULLS FIRST"
).replace("WHERE rnk <= 5 AND shares_change <> 0", "WHERE rnk <= 5 AND market_val_change <> 0")

# Expected-result SQL for the report backfilled over every snapshot date.
TOP_CHANGES_HISTORY_SQL = """
WITH cal AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt
             FROM (SELECT DISTINCT dt FROM holdings)),
chg AS (
  SELECT c.etf_id, c.stock_id, c.dt,
         c.num_shares - p.num_shares AS shares_change,
         c.market_value - p.market_value AS market_val_change
  FROM holdings c JOIN cal ON c.dt = cal.dt AND cal.prev_dt IS NOT NULL
  LEFT JOIN holdings p ON p.etf_id = c.etf_id AND p.stock_id = c.stock_id
                      AND p.dt = cal.prev_dt),
lab AS (
  SELECT f.symbol AS etf, f.name AS etf_name, s.symbol AS stock, s.name AS stock_name,
         chg.dt, chg.shares_change, chg.market_val_change
  FROM chg LEFT JOIN securities f ON f.id = chg.etf_id
           LEFT JOIN securities s ON s.id = chg.stock_id),
rk AS (SELECT *, rank() OVER (PARTITION BY dt, etf ORDER BY shares_change DESC NULLS FIRST)
       AS rnk FROM lab)
SELECT dt, etf, etf_name, stock, stock_name,
       CAST(shares_change AS DECIMAL(25,2)) AS shares_change,
       CAST(market_val_change AS DECIMAL(25,2)) AS market_val_change
FROM rk WHERE rnk <= 5 AND shares_change <> 0
"""


def _report(ranked: DataFrame, securities: DataFrame, dt_first: bool = False) -> DataFrame:
    labelled = ranked.join(ch.stock_labels(securities), "stock_id", "left")
    cols = REPORT_COLUMNS if not dt_first else ["dt"] + [c for c in REPORT_COLUMNS if c != "dt"]
    return labelled.select(*cols)


def top_changes(holdings: DataFrame, securities: DataFrame, k: int = 5,
                nulls_first: bool = True, by: str = "shares_change") -> DataFrame:
    """Each fund's top ``k`` share changes between the two latest dates.

    Plan: two literal date filters at the scan, one shuffle by position for
    the lag, whose result is checkpointed as both the ranking and the counts
    of NULL and zero changes read it, the fund label joined before ranking
    (the rank groups by fund symbol), a per-task group limit before the rank
    shuffle, and the security label joined to the few surviving rows.
    """
    latest, previous = ch.snapshot_date_values(holdings)
    deltas = checkpoint(ch.position_deltas(holdings, latest, previous))
    with_fund = deltas.join(ch.fund_labels(securities), "etf_id", "left")
    top = ch.top_k_per_fund(with_fund, k=k, nulls_first=nulls_first, by=by)
    return _report(top, securities)


def ranked_history(holdings: DataFrame, securities: DataFrame, k: int = 5,
                   nulls_first: bool = True, calendar: DataFrame | None = None,
                   reports: DataFrame | None = None) -> DataFrame:
    """The report's rows on every snapshot date, still with fund and security ids.

    The change history is stored once: the ranked rows and the per-fund counts
    of NULL and zero changes both read it, and otherwise each would shuffle the
    whole table for the lag again.  Few positions change, so the ranking reads
    little of it.  ``reports`` (``dt``, ``etf_id``) names the only reports wanted;
    ``holdings`` then needs their rows on these days and the days before, and
    ``calendar`` the days of the whole table.
    """
    changes = ch.position_change_history(holdings, calendar).select(
        "etf_id", "stock_id", "dt", "shares_change", "market_val_change")
    if reports is not None:
        changes = changes.join(F.broadcast(reports), ["dt", "etf_id"], "left_semi")
    history = stored(changes)
    with_fund = history.join(ch.fund_labels(securities), "etf_id", "left")
    return ch.top_k_per_fund(with_fund, k=k, group=["dt", "etf"], nulls_first=nulls_first)


def top_changes_history(holdings: DataFrame, securities: DataFrame, k: int = 5,
                        nulls_first: bool = True) -> DataFrame:
    """The report for every snapshot date against the date before it."""
    return _report(ranked_history(holdings, securities, k, nulls_first), securities, dt_first=True)


def funds_with_changes(report: DataFrame) -> DataFrame:
    """Sorted distinct fund symbols of a report, with their 1-based place."""
    funds = report.where(F.col("etf").isNotNull()).select("etf").distinct()
    return number_rows(funds, [F.col("etf")], name="position").select(
        "etf", F.col("position").cast("int"))


def positioned_report(report: DataFrame) -> DataFrame:
    """The report with its 1-based place in display order."""
    numbered = number_rows(report, ch.order_by_magnitude(report), name="position")
    return numbered.select(F.col("position").cast("int"), "etf", "stock",
                           "shares_change", "market_val_change")


def fund_changes_view(report: DataFrame, etf: str | None = None) -> DataFrame:
    """Report rows with display labels, for a report page.

    With ``etf`` only that fund's rows are kept (an empty choice keeps
    none, as a page with nothing selected); without it every fund's rows.
    """
    rows = report if etf is None else report.where(F.col("etf") == F.lit(etf))
    return rows.select(
        F.col("etf").alias("ETF Symbol"), F.col("etf_name").alias("ETF Name"),
        F.col("stock").alias("Stock Symbol"), F.col("stock_name").alias("Stock Name"),
        F.col("shares_change").alias("Change in Shares"),
        F.col("market_val_change").alias("Change in Market Value (USD)"),
        F.col("dt").alias("Date Of Change"))


# --- jobs over a folder of stored tables ------------------------------------

def _inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "holdings"), read_table(spark, tables_dir, "securities")


def top_changes_job(spark: SparkSession, tables_dir: str, k: int = 5,
                    nulls_first: bool = True, report_root: str | None = None) -> DataFrame:
    """Compute the report, publish it as the new result table, return it."""
    holdings, securities = _inputs(spark, tables_dir)
    report = top_changes(holdings, securities, k=k, nulls_first=nulls_first)
    root = report_root or new_run_dir(spark, "top-changes")
    path = pub.publish(spark, report, root)
    return spark.read.schema(REPORT).parquet(path)


def top_changes_nulls_last_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    holdings, securities = _inputs(spark, tables_dir)
    return top_changes(holdings, securities, nulls_first=False)


def top_changes_by_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fund's five largest market-value changes (price moves included)."""
    holdings, securities = _inputs(spark, tables_dir)
    return top_changes(holdings, securities, by="market_val_change")


def top_changes_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    holdings, securities = _inputs(spark, tables_dir)
    return top_changes_history(holdings, securities)


def funds_with_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    holdings, securities = _inputs(spark, tables_dir)
    return funds_with_changes(top_changes(holdings, securities))


def order_by_magnitude_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    holdings, securities = _inputs(spark, tables_dir)
    return positioned_report(top_changes(holdings, securities))


def fund_changes_view_job(spark: SparkSession, tables_dir: str,
                          etf: str | None = None) -> DataFrame:
    holdings, securities = _inputs(spark, tables_dir)
    return fund_changes_view(top_changes(holdings, securities), etf)


def snapshot_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.snapshot_dates(spark, read_table(spark, tables_dir, "holdings"))


def latest_two_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    holdings = read_table(spark, tables_dir, "holdings")
    return ch.latest_two_snapshots(holdings, *ch.snapshot_date_values(holdings))


def lag_positions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    holdings = read_table(spark, tables_dir, "holdings")
    return ch.lag_positions(
        ch.latest_two_snapshots(holdings, *ch.snapshot_date_values(holdings)))


def position_deltas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    holdings = read_table(spark, tables_dir, "holdings")
    return ch.position_deltas(holdings, *ch.snapshot_date_values(holdings))


def position_change_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.position_change_history(read_table(spark, tables_dir, "holdings")).select(
        "etf_id", "stock_id", "dt", "prev_dt", "shares_change", "market_val_change")


def label_holdings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    holdings, securities = _inputs(spark, tables_dir)
    return ch.label_holdings(holdings, securities).select(
        "etf_id", "stock_id", "dt", "etf", "etf_name", "stock", "stock_name",
        "num_shares", "market_value")


def _labelled_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    holdings, securities = _inputs(spark, tables_dir)
    deltas = ch.position_deltas(holdings, *ch.snapshot_date_values(holdings))
    return ch.label_holdings(deltas, securities)


def rank_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = ch.rank_changes(_labelled_deltas(spark, tables_dir))
    return ranked.select("etf", "stock", "shares_change", "rank")


def top_k_per_fund_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    top = ch.top_k_per_fund(_labelled_deltas(spark, tables_dir), k=k)
    return top.select("etf", "stock", "shares_change", "rank")


# Expected-result SQL (DuckDB dialect) for the report's building blocks.
_DATES_CTE = """
d1 AS (SELECT max(dt) AS d1 FROM holdings),
d0 AS (SELECT max(h.dt) AS d0 FROM holdings h, d1 WHERE h.dt < d1.d1)"""

SNAPSHOT_DATES_SQL = """
WITH""" + _DATES_CTE + """
SELECT d1.d1 AS latest_dt, d0.d0 AS previous_dt FROM d1, d0
"""

LATEST_TWO_SNAPSHOTS_SQL = """
WITH""" + _DATES_CTE + """
SELECT h.* FROM holdings h, d1, d0 WHERE h.dt = d1.d1 OR h.dt = d0.d0
"""

LAG_POSITIONS_SQL = """
WITH two AS (""" + LATEST_TWO_SNAPSHOTS_SQL + """)
SELECT etf_id, stock_id, dt, num_shares, market_value,
       lag(num_shares) OVER w AS prev_shares, lag(market_value) OVER w AS prev_market_value
FROM two WINDOW w AS (PARTITION BY etf_id, stock_id ORDER BY dt)
"""

POSITION_DELTAS_SQL = """
WITH lagged AS (""" + LAG_POSITIONS_SQL + """)
SELECT etf_id, stock_id, dt,
       CAST(num_shares - prev_shares AS DECIMAL(25,2)) AS shares_change,
       CAST(market_value - prev_market_value AS DECIMAL(25,2)) AS market_val_change
FROM lagged WHERE dt = (SELECT max(dt) FROM holdings)
"""

LABEL_HOLDINGS_SQL = """
SELECT h.etf_id, h.stock_id, h.dt, f.symbol AS etf, f.name AS etf_name,
       s.symbol AS stock, s.name AS stock_name, h.num_shares, h.market_value
FROM holdings h LEFT JOIN securities f ON f.id = h.etf_id
                LEFT JOIN securities s ON s.id = h.stock_id
"""

POSITION_CHANGE_HISTORY_SQL = """
WITH cal AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt
             FROM (SELECT DISTINCT dt FROM holdings WHERE dt IS NOT NULL))
SELECT c.etf_id, c.stock_id, c.dt, cal.prev_dt,
       CAST(c.num_shares - p.num_shares AS DECIMAL(25,2)) AS shares_change,
       CAST(c.market_value - p.market_value AS DECIMAL(25,2)) AS market_val_change
FROM holdings c JOIN cal ON c.dt = cal.dt AND cal.prev_dt IS NOT NULL
LEFT JOIN holdings p ON p.etf_id = c.etf_id AND p.stock_id = c.stock_id AND p.dt = cal.prev_dt
"""

RANK_CHANGES_SQL = """
WITH deltas AS (""" + POSITION_DELTAS_SQL + """)
SELECT f.symbol AS etf, s.symbol AS stock, d.shares_change,
       CAST(rank() OVER (PARTITION BY f.symbol ORDER BY d.shares_change DESC NULLS FIRST)
            AS INTEGER) AS rank
FROM deltas d LEFT JOIN securities f ON f.id = d.etf_id
              LEFT JOIN securities s ON s.id = d.stock_id
"""

TOP_K_PER_FUND_SQL = """
SELECT * FROM (""" + RANK_CHANGES_SQL + """) WHERE rank <= 5 AND shares_change <> 0
"""

FUNDS_WITH_CHANGES_SQL = """
SELECT etf, CAST(row_number() OVER (ORDER BY etf) AS INTEGER) AS position
FROM (SELECT DISTINCT etf FROM (""" + TOP_CHANGES_SQL + """) WHERE etf IS NOT NULL)
"""

FUND_CHANGES_VIEW_SQL = """
SELECT etf AS "ETF Symbol", etf_name AS "ETF Name", stock AS "Stock Symbol",
       stock_name AS "Stock Name", shares_change AS "Change in Shares",
       market_val_change AS "Change in Market Value (USD)", dt AS "Date Of Change"
FROM (""" + TOP_CHANGES_SQL + """)
"""

ORDER_BY_MAGNITUDE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY etf ASC NULLS LAST, abs(shares_change) DESC,
                                        stock ASC NULLS LAST) AS INTEGER) AS position,
       etf, stock, shares_change, market_val_change
FROM (""" + TOP_CHANGES_SQL + """)
"""
