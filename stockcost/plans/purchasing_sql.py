"""Reference SQL for the purchasing reports, for DuckDB over the raw tables."""

from __future__ import annotations

from stockcost.plans.costing_sql import LOTS_CTE, exact_ratio

# Spend by unit, month and item with all subtotals.
PURCHASE_SPEND_CUBE_SQL = f"""WITH {LOTS_CTE},
m AS (SELECT *, CAST(date_trunc('month', business_date) AS DATE) AS month FROM lots)
SELECT unit_id, month, item_id, count(DISTINCT header_id) AS documents, count(*) AS lines,
       CAST(sum(quantity) AS DECIMAL(38,2)) AS quantity, CAST(sum(quantity * cost) AS DECIMAL(38,4)) AS value
FROM m GROUP BY CUBE (unit_id, month, item_id)"""

# Average price per item and purchase day against the 90 days before.
ITEM_PRICE_TREND_SQL = f"""WITH {LOTS_CTE},
d AS (SELECT item_id, business_date, sum(quantity) AS q, sum(quantity * cost) AS v FROM lots WHERE quantity > 0 GROUP BY ALL),
t AS (SELECT a.item_id, a.business_date, a.q, a.v, sum(b.q) AS tq, sum(b.v) AS tv
      FROM d a LEFT JOIN d b ON b.item_id = a.item_id AND b.business_date BETWEEN a.business_date - 90 AND a.business_date - 1
      GROUP BY ALL),
p AS (SELECT item_id, business_date, {exact_ratio("v", "q")} AS day_cost, {exact_ratio("tv", "tq")} AS trend_cost FROM t)
SELECT *, CASE WHEN trend_cost <> 0 THEN CAST(day_cost AS DOUBLE) / CAST(trend_cost AS DOUBLE) END AS ratio FROM p"""
