"""Jobs that explain value changes and measure returns and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import performance
from fundlens.sources.tables import read_table

# Expected-result SQL (DuckDB dialect).
VALUE_CHANGE_DRIVERS_SQL = """
WITH cal AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt FROM (SELECT DISTINCT dt FROM holdings)),
p AS (SELECT etf_id, stock_id, dt, CAST(num_shares AS DOUBLE) AS n, CAST(market_value AS DOUBLE) AS v,
             coalesce(num_shares > 0 AND market_value > 0, false) AS sound FROM holdings),
a AS (SELECT p.* FROM p JOIN cal USING (dt) WHERE prev_dt IS NOT NULL),
b AS (SELECT p.* REPLACE (cal.dt AS dt) FROM p JOIN cal ON p.dt = cal.prev_dt),
both_days AS (SELECT etf_id, dt FROM a INTERSECT SELECT etf_id, dt FROM b),
j AS (SELECT etf_id, dt, b.n AS n0, b.v AS v0, a.n AS n1, a.v AS v1
      FROM a FULL JOIN b USING (etf_id, stock_id, dt) SEMI JOIN both_days USING (etf_id, dt)
      WHERE coalesce(a.sound, true) AND coalesce(b.sound, true)),
f AS (SELECT etf_id, dt, coalesce(median(n1 / n0), 1) AS f, sum(v0) AS total FROM j GROUP BY ALL),
e AS (SELECT etf_id, dt, total, coalesce(v1, 0) - coalesce(v0, 0) AS change,
             coalesce(n0 * v1 / n1 - v0, 0) AS price, coalesce((f - 1) * n0 * v1 / n1, 0) AS flow,
             CASE WHEN n0 IS NULL THEN v1 WHEN n1 IS NULL THEN -v0 ELSE (n1 - f * n0) * v1 / n1 END AS trade
      FROM j JOIN f USING (etf_id, dt) WHERE total IS NOT NULL)
SELECT etf_id, dt, round(sum(change) / total, 8) AS value_change, round(sum(price) / total, 8) AS price_effect,
       round(sum(flow) / total, 8) AS flow_effect, round(sum(trade) / total, 8) AS trade_effect
FROM e GROUP BY etf_id, dt, total
"""

RETURNS_AFTER_TRADES_SQL = """
WITH cal AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt, row_number() OVER (ORDER BY dt) AS day_no
             FROM (SELECT DISTINCT dt FROM holdings)),
p AS (SELECT stock_id, day_no, CAST(sum(market_value) AS DOUBLE) / CAST(sum(num_shares) AS DOUBLE) AS price
      FROM holdings JOIN cal USING (dt) WHERE num_shares > 0 AND market_value > 0 GROUP BY ALL),
a AS (SELECT etf_id, stock_id, day_no, num_shares AS n, true AS here FROM holdings JOIN cal USING (dt)),
b AS (SELECT * REPLACE (day_no + 1 AS day_no) FROM a),
both_days AS (SELECT etf_id, day_no FROM a INTERSECT SELECT etf_id, day_no FROM b),
t AS (SELECT stock_id, day_no, sum(CASE WHEN a.here THEN a.n ELSE 0 END - CASE WHEN b.here THEN b.n ELSE 0 END) AS net
      FROM a FULL JOIN b USING (etf_id, stock_id, day_no) SEMI JOIN both_days USING (etf_id, day_no) GROUP BY ALL)
SELECT CASE WHEN net > 0 THEN 'bought' WHEN net < 0 THEN 'sold' ELSE 'unchanged' END AS side,
       horizon, count(*) AS observations, avg(q.price / p.price - 1) AS mean_return
FROM t JOIN p USING (stock_id, day_no) CROSS JOIN (VALUES (1), (5), (20)) h(horizon)
JOIN p q ON q.stock_id = t.stock_id AND q.day_no = t.day_no + horizon WHERE net IS NOT NULL GROUP BY ALL
"""

PORTFOLIO_RISK_SQL = """
WITH cal AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt FROM (SELECT DISTINCT dt FROM holdings)),
h AS (SELECT * FROM holdings WHERE num_shares > 0 AND market_value > 0),
p AS (SELECT stock_id, dt, CAST(sum(market_value) AS DOUBLE) / CAST(sum(num_shares) AS DOUBLE) AS price
      FROM h GROUP BY ALL),
f AS (SELECT etf_id, stock_id, CAST(market_value AS DOUBLE) AS w FROM h WHERE dt = (SELECT max(dt) FROM holdings)),
r AS (SELECT etf_id, cal.dt, sum(w * coalesce(a.price / b.price - 1, 0)) / sum(w) AS r
      FROM f JOIN cal ON prev_dt IS NOT NULL
      LEFT JOIN p a ON a.stock_id = f.stock_id AND a.dt = cal.dt
      LEFT JOIN p b ON b.stock_id = f.stock_id AND b.dt = cal.prev_dt GROUP BY ALL)
SELECT etf_id, stddev_samp(r) AS volatility, min(r) AS worst_return,
       list_sort(list(r))[CAST(ceil(count(*) / 20) AS INTEGER)] AS tail_return
FROM r GROUP BY etf_id
"""


def value_change_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.value_change_drivers(read_table(spark, tables_dir, "holdings"))


def returns_after_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.returns_after_trades(read_table(spark, tables_dir, "holdings"))


def portfolio_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.portfolio_risk(read_table(spark, tables_dir, "holdings"))
