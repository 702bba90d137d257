"""Reference SQL for the analytics jobs, for DuckDB over the raw tables.

Count valuations come from the brute-force costing CTEs of
``costing_sql``; everything else is restated directly."""

from __future__ import annotations

from stockcost.plans.costing_sql import LOTS_CTE, all_counts_ctes, exact_ratio

_COSTED = f"WITH {LOTS_CTE},{all_counts_ctes()}"

# Kept lots of every count.
FIFO_LAYERS_ALL_COUNTS_SQL = f"""{_COSTED}
SELECT unit_id, count_date AS business_date, item_id, line_id, lot_date, cost,
       CAST(taken AS DECIMAL(22,2)) AS taken
FROM kept"""

# Kept stock per count and age band.
STOCK_AGING_SQL = f"""{_COSTED},
aged AS (
  SELECT *, date_diff('day', lot_date, count_date) AS age FROM kept)
SELECT unit_id, count_date AS business_date,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
            WHEN age <= 365 THEN '181-365' ELSE '366+' END AS band,
       CAST(sum(taken) AS DECIMAL(22,2)) AS quantity, CAST(sum(taken * cost) AS DECIMAL(38,4)) AS value,
       count(*) AS layers
FROM aged GROUP BY ALL"""

# Newest lot before each count.
LAST_COST_AT_EACH_COUNT_SQL = f"""WITH {LOTS_CTE},
ranked AS (
  SELECT i.unit_id, i.business_date, i.item_id, l.business_date AS last_date, l.cost AS last_cost,
         row_number() OVER (PARTITION BY i.unit_id, i.business_date, i.item_id
                            ORDER BY l.business_date DESC, l.line_id DESC) AS rn
  FROM inventory i LEFT JOIN lots l
    ON l.unit_id = i.unit_id AND l.item_id = i.item_id AND l.business_date < i.business_date)
SELECT unit_id, business_date, item_id, last_date, last_cost FROM ranked WHERE rn = 1"""

# Purchases per unit, day and item.
DAILY_PURCHASE_TOTALS_SQL = f"""WITH {LOTS_CTE}
SELECT unit_id, business_date, item_id, count(*) AS lines, CAST(sum(quantity) AS DECIMAL(22,2)) AS quantity,
       CAST(sum(quantity * cost) AS DECIMAL(38,4)) AS value
FROM lots GROUP BY ALL"""

# Weighted average purchase cost per item and month.
MONTHLY_ITEM_COST_SQL = f"""WITH {LOTS_CTE},
m AS (
  SELECT item_id, CAST(date_trunc('month', business_date) AS DATE) AS month, count(*) AS lines,
         sum(quantity) AS q, sum(quantity * cost) AS v
  FROM lots WHERE quantity > 0 GROUP BY ALL)
SELECT item_id, month, lines, CAST(q AS DECIMAL(22,2)) AS quantity, {exact_ratio("v", "q")} AS avg_cost FROM m"""

_CONSUMPTION = f"""WITH {LOTS_CTE},
cnt AS (
  SELECT *, lag(business_date) OVER w AS prev_date, lag(quantity) OVER w AS prev_quantity
  FROM inventory WINDOW w AS (PARTITION BY unit_id, item_id ORDER BY business_date)),
cons AS (
  SELECT c.unit_id, c.business_date, c.item_id, c.prev_date, c.prev_quantity, c.quantity,
         CAST(coalesce((SELECT sum(l.quantity) FROM lots l WHERE l.unit_id = c.unit_id AND l.item_id = c.item_id
                        AND l.business_date >= c.prev_date AND l.business_date < c.business_date), 0) AS DECIMAL(22,2)) AS purchased,
         CAST(coalesce((SELECT sum(l.quantity * l.cost) FROM lots l WHERE l.unit_id = c.unit_id AND l.item_id = c.item_id
                        AND l.business_date >= c.prev_date AND l.business_date < c.business_date), 0) AS DECIMAL(38,4)) AS purchased_value
  FROM cnt c WHERE c.prev_date IS NOT NULL)"""

# Quantity used between consecutive counts.
IMPLIED_CONSUMPTION_SQL = f"""{_CONSUMPTION}
SELECT unit_id, business_date, item_id, prev_date, prev_quantity, purchased, quantity,
       CAST(prev_quantity + purchased - quantity AS DECIMAL(23,2)) AS consumed
FROM cons"""

# Totals of stock value per unit and count date.
STOCK_VALUATION_BY_COUNT_SQL = f"""{_COSTED}
SELECT unit_id, count_date AS business_date, count(*) AS items_counted, count(fifo_cost) AS items_costed,
       CAST(sum(b) AS DECIMAL(22,2)) AS total_quantity,
       CAST(round(coalesce(sum(b * fifo_cost) FILTER (WHERE fifo_cost IS NOT NULL), 0), 2) AS DECIMAL(38,2)) AS stock_value,
       CAST(coalesce(sum(b) FILTER (WHERE fifo_cost IS NULL), 0) AS DECIMAL(22,2)) AS uncosted_quantity
FROM costs GROUP BY ALL"""

_BOTH = f"WITH {LOTS_CTE},{all_counts_ctes('ledger', 'l_')},{all_counts_ctes('period', 'p_')}"

# Items per costing branch, per unit, count date and rule.
COST_METHOD_SUMMARY_SQL = f"""{_BOTH}
SELECT unit_id, count_date AS business_date, 'ledger' AS rule, method, count(*) AS items FROM l_costs GROUP BY ALL
UNION ALL
SELECT unit_id, count_date, 'period', method, count(*) FROM p_costs GROUP BY ALL"""

# Counts whose cost differs between the two rules.
RULE_DIFFERENCES_SQL = f"""{_BOTH}
SELECT a.unit_id, a.count_date AS business_date, a.item_id, a.fifo_cost AS ledger_cost, a.method AS ledger_method,
       b.fifo_cost AS period_cost, b.method AS period_method
FROM l_costs a JOIN p_costs b ON a.unit_id = b.unit_id AND a.item_id = b.item_id AND a.count_date = b.count_date
WHERE a.fifo_cost IS DISTINCT FROM b.fifo_cost"""

# Counts whose cost depends on the order of same-day lots.
SAME_DAY_LOT_TIES_SQL = f"""WITH {LOTS_CTE},{all_counts_ctes('ledger', 'd_')},
{all_counts_ctes('ledger', 'a_', 'l.business_date DESC, l.line_id ASC')}
SELECT d.unit_id, d.count_date AS business_date, d.item_id, d.fifo_cost AS cost_desc, a.fifo_cost AS cost_asc
FROM d_costs d JOIN a_costs a ON a.unit_id = d.unit_id AND a.item_id = d.item_id AND a.count_date = d.count_date
WHERE d.fifo_cost IS DISTINCT FROM a.fifo_cost"""

# Ten largest stock values per unit and count date.
TOP_VALUE_ITEMS_SQL = f"""{_COSTED},
v AS (
  SELECT unit_id, count_date AS business_date, item_id, CAST(round(b * fifo_cost, 2) AS DECIMAL(38,2)) AS stock_value
  FROM costs WHERE fifo_cost IS NOT NULL),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY unit_id, business_date ORDER BY stock_value DESC, item_id) AS INTEGER) AS rank
  FROM v)
SELECT unit_id, business_date, rank, item_id, stock_value FROM r WHERE rank <= 10"""

# Cost movement from one count to the next.
COST_CHANGE_BETWEEN_COUNTS_SQL = f"""{_COSTED},
c AS (
  SELECT unit_id, count_date AS business_date, item_id, fifo_cost,
         lag(count_date) OVER w AS prev_date, lag(fifo_cost) OVER w AS prev_cost
  FROM costs WINDOW w AS (PARTITION BY unit_id, item_id ORDER BY count_date))
SELECT unit_id, business_date, item_id, prev_date, prev_cost, fifo_cost,
       CAST(fifo_cost - prev_cost AS DECIMAL(38,6)) AS change
FROM c WHERE prev_date IS NOT NULL AND prev_cost IS NOT NULL AND fifo_cost IS NOT NULL"""

# Opening value plus purchases minus closing value between consecutive counts.
CONSUMPTION_COST_SQL = f"""{_CONSUMPTION},{all_counts_ctes()}
SELECT c.unit_id, c.business_date, c.item_id,
       CAST(c.prev_quantity * o.fifo_cost AS DECIMAL(38,6)) AS opening_value,
       c.purchased_value,
       CAST(c.quantity * k.fifo_cost AS DECIMAL(38,6)) AS closing_value,
       CAST(round(CAST(c.prev_quantity * o.fifo_cost AS DECIMAL(38,6)) + c.purchased_value
                  - CAST(c.quantity * k.fifo_cost AS DECIMAL(38,6)), 2) AS DECIMAL(38,2)) AS used_cost
FROM cons c
JOIN costs k ON k.unit_id = c.unit_id AND k.item_id = c.item_id AND k.count_date = c.business_date
JOIN costs o ON o.unit_id = c.unit_id AND o.item_id = c.item_id AND o.count_date = c.prev_date
WHERE k.fifo_cost IS NOT NULL AND o.fifo_cost IS NOT NULL"""

# Cost of goods used per unit and month of the closing count.
MONTHLY_COST_OF_GOODS_USED_SQL = f"""WITH u AS ({CONSUMPTION_COST_SQL})
SELECT unit_id, CAST(date_trunc('month', business_date) AS DATE) AS month, count(*) AS items,
       CAST(sum(used_cost) AS DECIMAL(38,2)) AS used_cost
FROM u GROUP BY ALL"""

# Days of stock on hand at each count at the rate consumed since the previous one.
STOCK_TURNOVER_SQL = f"""{_CONSUMPTION},
t AS (SELECT unit_id, business_date, item_id, quantity,
             CAST(prev_quantity + purchased - quantity AS DECIMAL(23,2)) AS consumed,
             CAST(date_diff('day', prev_date, business_date) AS INTEGER) AS days
      FROM cons)
SELECT unit_id, business_date, item_id, quantity, consumed, days,
       CASE WHEN consumed > 0 THEN CAST(CAST(
         (2 * CAST(quantity * 100 AS HUGEINT) * days * 100 + CAST(consumed * 100 AS HUGEINT))
         // (2 * CAST(consumed * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS days_of_stock
FROM t"""
