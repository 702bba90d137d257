"""Reference SQL for the review reports, for DuckDB over the raw tables."""

from __future__ import annotations

from stockcost.plans.analytics_sql import IMPLIED_CONSUMPTION_SQL
from stockcost.plans.costing_sql import LOTS_CTE, all_counts_ctes, exact_ratio

# Counts above what the previous count and purchases explain.
NEGATIVE_STOCK_COUNTS_SQL = f"""WITH c AS ({IMPLIED_CONSUMPTION_SQL})
SELECT unit_id, CAST(date_trunc('month', business_date) AS DATE) AS month, count(*) AS counts,
       CAST(sum(-consumed) AS DECIMAL(38,2)) AS excess_quantity
FROM c WHERE consumed < 0 GROUP BY ALL"""

# Each document against the monthly average cost of its items.
PRICE_VARIANCE_BY_SUPPLIER_DOCUMENT_SQL = f"""WITH {LOTS_CTE},
good AS (SELECT *, date_trunc('month', business_date) AS month FROM lots WHERE quantity > 0),
m AS (SELECT item_id, month, sum(quantity) AS q, sum(quantity * cost) AS v FROM good GROUP BY ALL),
a AS (SELECT item_id, month, CAST({exact_ratio("v", "q")} AS DECIMAL(18,6)) AS average FROM m),
d AS (
  SELECT header_id, unit_id, business_date, count(*) AS lines, CAST(sum(quantity * cost) AS DECIMAL(38,4)) AS purchase_value,
         CAST(round(sum(quantity * average), 4) AS DECIMAL(38,4)) AS average_value
  FROM good JOIN a USING (item_id, month) GROUP BY ALL)
SELECT *, purchase_value - average_value AS variance FROM d"""

# Documents with the same lots at most a week apart.
REPEATED_PURCHASE_DOCUMENTS_SQL = f"""WITH {LOTS_CTE},
d AS (
  SELECT header_id, unit_id, business_date, count(*) AS lines, CAST(sum(quantity * cost) AS DECIMAL(38,4)) AS value,
         list_sort(list(concat_ws('|', item_id, quantity, cost))) AS content
  FROM lots GROUP BY ALL),
e AS (
  SELECT *, lag(header_id) OVER w AS earlier_id, lag(business_date) OVER w AS earlier_date
  FROM d WINDOW w AS (PARTITION BY unit_id, content ORDER BY business_date, header_id))
SELECT header_id, unit_id, business_date, lines, value, earlier_id, earlier_date
FROM e WHERE date_diff('day', earlier_date, business_date) <= 7"""

# Stock whose latest price is below its FIFO cost.
STOCK_WRITE_DOWN_SQL = f"""WITH {LOTS_CTE},{all_counts_ctes()},
p AS (
  SELECT unit_id, count_date, b, CAST(fifo_cost AS DECIMAL(18,6)) AS fifo_cost,
         (SELECT l.cost FROM lots l WHERE l.unit_id = c.unit_id AND l.item_id = c.item_id AND l.business_date < c.count_date
            AND l.quantity > 0 AND l.cost > 0 ORDER BY l.business_date DESC, l.line_id DESC LIMIT 1) AS price
  FROM costs c WHERE b > 0 AND fifo_cost IS NOT NULL),
t AS (
  SELECT unit_id, count_date AS business_date, count(*) AS items, count(*) FILTER (WHERE price < fifo_cost) AS items_written_down,
         CAST(round(sum(b * fifo_cost), 2) AS DECIMAL(38,2)) AS cost_value,
         CAST(round(coalesce(sum(b * (fifo_cost - price)) FILTER (WHERE price < fifo_cost), 0), 2) AS DECIMAL(38,2)) AS write_down
  FROM p GROUP BY ALL)
SELECT *, cost_value - write_down AS carrying_value FROM t"""

_AMOUNT = "CAST(q * 100 AS HUGEINT) * CAST(a * 1000000 AS HUGEINT) + CAST(v * 10000 AS HUGEINT) * 10000"

# Stock values under FIFO and periodic weighted-average costing.
FIFO_AGAINST_AVERAGE_COST_SQL = f"""WITH RECURSIVE {LOTS_CTE},{all_counts_ctes()},
n AS (
  SELECT unit_id, item_id, count_date, b, fifo_cost, row_number() OVER w AS no, lag(count_date) OVER w AS since
  FROM costs WINDOW w AS (PARTITION BY unit_id, item_id ORDER BY count_date)),
bought AS (
  SELECT n.unit_id, n.item_id, n.count_date, n.b, n.fifo_cost, n.no,
         CAST(coalesce(sum(l.quantity), 0) AS DECIMAL(16,2)) AS n, CAST(coalesce(sum(l.quantity * l.cost), 0) AS DECIMAL(22,4)) AS v
  FROM n LEFT JOIN lots l ON l.unit_id = n.unit_id AND l.item_id = n.item_id AND l.business_date < n.count_date
    AND (n.since IS NULL OR l.business_date >= n.since)
  GROUP BY ALL),
averages AS (
  SELECT unit_id, item_id, CAST(0 AS BIGINT) AS no, CAST(NULL AS DATE) AS count_date, CAST(0 AS DECIMAL(12,2)) AS b,
         CAST(NULL AS DECIMAL(38,6)) AS fifo_cost, CAST(NULL AS DECIMAL(16,6)) AS average
  FROM bought WHERE no = 1
  UNION ALL
  SELECT unit_id, item_id, no, count_date, b, fifo_cost,
         CASE WHEN q + n > 0 THEN CAST(CAST(sign({_AMOUNT}) * ((2 * abs({_AMOUNT}) + CAST((q + n) * 100 AS HUGEINT))
           // (2 * CAST((q + n) * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6)) ELSE old END
  FROM (
    SELECT x.*, w.average AS old, coalesce(w.average, 0) AS a,
           CAST(CASE WHEN w.average IS NULL THEN 0 ELSE w.b END AS DECIMAL(12,2)) AS q
    FROM bought x JOIN averages w ON w.unit_id = x.unit_id AND w.item_id = x.item_id AND x.no = w.no + 1)),
t AS (
  SELECT unit_id, count_date AS business_date, count(*) FILTER (WHERE average IS NOT NULL AND fifo_cost IS NOT NULL) AS items,
         CAST(round(coalesce(sum(b * CAST(fifo_cost AS DECIMAL(16,6))) FILTER (WHERE average IS NOT NULL), 0), 2) AS DECIMAL(38,2)) AS fifo_value,
         CAST(round(coalesce(sum(b * average) FILTER (WHERE fifo_cost IS NOT NULL), 0), 2) AS DECIMAL(38,2)) AS average_value
  FROM averages WHERE no > 0 GROUP BY ALL)
SELECT *, fifo_value - average_value AS difference FROM t"""
