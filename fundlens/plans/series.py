"""Jobs for histories per position, security and fund pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import series
from fundlens.operators.changes import snapshot_date_values
from fundlens.sources.tables import read_table

# Expected-result SQL (DuckDB dialect).
POSITION_INTERVALS_SQL = """
WITH days AS (SELECT etf_id, dt, row_number() OVER (PARTITION BY etf_id ORDER BY dt) AS n
              FROM (SELECT DISTINCT etf_id, dt FROM holdings)),
marked AS (
  SELECT h.etf_id, h.stock_id, h.dt, h.num_shares,
         n - row_number() OVER (PARTITION BY h.etf_id, h.stock_id, h.num_shares ORDER BY h.dt) AS island
  FROM holdings h JOIN days USING (etf_id, dt))
SELECT etf_id, stock_id, min(dt) AS valid_from, max(dt) AS valid_to, num_shares, count(*) AS n_days
FROM marked GROUP BY etf_id, stock_id, num_shares, island
"""

SECURITY_PRICE_BARS_SQL = """
WITH p AS (SELECT stock_id, dt, CAST(sum(market_value) AS DOUBLE) / CAST(sum(num_shares) AS DOUBLE) AS price
           FROM holdings WHERE num_shares > 0 AND market_value IS NOT NULL GROUP BY stock_id, dt)
SELECT stock_id, frequency, CAST(date_trunc(frequency, dt) AS DATE) AS period_start,
       arg_min(price, dt) AS open, max(price) AS high, min(price) AS low, arg_max(price, dt) AS close,
       count(*) AS n_days
FROM p, (VALUES ('day'), ('week'), ('month')) f(frequency) GROUP BY ALL
"""

SIMILAR_FUNDS_SQL = """
WITH h AS (SELECT etf_id, stock_id, coalesce(weight, 0) AS weight FROM holdings
           WHERE dt = (SELECT max(dt) FROM holdings)),
o AS (SELECT a.etf_id, b.etf_id AS other_etf_id,
             CAST(sum(least(a.weight, b.weight)) AS DECIMAL(28,6)) AS overlap
      FROM h a JOIN h b ON a.stock_id = b.stock_id AND a.etf_id <> b.etf_id GROUP BY ALL)
SELECT etf_id, other_etf_id, overlap,
       CAST(rank() OVER (PARTITION BY etf_id ORDER BY overlap DESC) AS INTEGER) AS rank
FROM o WHERE overlap > 0 QUALIFY rank <= 5
"""

TRADES_NET_OF_FLOWS_SQL = """
WITH cal AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt FROM (SELECT DISTINCT dt FROM holdings)),
r AS (SELECT c.etf_id, c.stock_id, c.dt, CAST(c.num_shares AS DOUBLE) / CAST(p.num_shares AS DOUBLE) AS ratio
      FROM holdings c JOIN cal ON c.dt = cal.dt
      JOIN holdings p ON p.etf_id = c.etf_id AND p.stock_id = c.stock_id AND p.dt = cal.prev_dt
      WHERE c.num_shares > 0 AND p.num_shares > 0),
f AS (SELECT etf_id, dt, median(ratio) AS flow_factor FROM r GROUP BY etf_id, dt)
SELECT etf_id, stock_id, dt, flow_factor, ratio / flow_factor AS trade_factor FROM r JOIN f USING (etf_id, dt)
"""


def position_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.position_intervals(read_table(spark, tables_dir, "holdings"))


def security_price_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.security_price_bars(read_table(spark, tables_dir, "holdings"))


def similar_funds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    holdings = read_table(spark, tables_dir, "holdings")
    return series.similar_funds(holdings, snapshot_date_values(holdings)[0])


def trades_net_of_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.trades_net_of_flows(read_table(spark, tables_dir, "holdings"))
