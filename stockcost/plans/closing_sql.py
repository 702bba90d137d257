"""Reference SQL for the closing jobs, for DuckDB over the raw tables."""

from __future__ import annotations

from stockcost.plans.analytics_sql import CONSUMPTION_COST_SQL, FIFO_LAYERS_ALL_COUNTS_SQL
from stockcost.plans.costing_sql import LOTS_CTE

# Documents dated before a count and recorded after the day that follows it began.
UNRECORDED_DELIVERIES_SQL = f"""WITH {LOTS_CTE},
dates AS (SELECT DISTINCT unit_id, business_date FROM inventory),
worth AS (SELECT header_id, sum(quantity * cost) AS v FROM lin GROUP BY ALL)
SELECT d.unit_id, d.business_date, count(*) AS documents, min(h.business_date) AS oldest_date,
       CAST(coalesce(sum(w.v), 0) AS DECIMAL(38,4)) AS value
FROM dates d JOIN hdr h ON h.unit_id = d.unit_id AND h.business_date < d.business_date
     AND h.entered_at > CAST(d.business_date + INTERVAL 1 DAY AS TIMESTAMP)
LEFT JOIN worth w USING (header_id) GROUP BY ALL"""

# Items by their share of all goods used.
CYCLE_COUNT_CLASSES_SQL = f"""WITH c AS ({CONSUMPTION_COST_SQL}),
u AS (SELECT unit_id, item_id, greatest(sum(used_cost), 0) AS used FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER w AS position, sum(used) OVER w AS upto, sum(used) OVER () AS total
      FROM u WINDOW w AS (ORDER BY used DESC, unit_id, item_id ROWS UNBOUNDED PRECEDING))
SELECT unit_id, item_id, CAST(used AS DECIMAL(38,2)) AS used_value, position,
       CASE WHEN total > 0 THEN CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN used = 0 THEN 'C' WHEN 100 * (upto - used) < 80 * total THEN 'A'
            WHEN 100 * (upto - used) < 95 * total THEN 'B' ELSE 'C' END AS class
FROM r"""

# Every lot with its last count in stock, the count that no longer has it, and what is left.
TRACE_PURCHASE_LOTS_SQL = f"""WITH layers AS ({FIFO_LAYERS_ALL_COUNTS_SQL}),{LOTS_CTE},
stay AS (SELECT line_id, max(business_date) AS last_in_stock, max_by(taken, business_date) AS taken FROM layers GROUP BY ALL),
seen AS (
  SELECT l.line_id, l.unit_id, l.item_id, l.business_date, l.quantity, s.last_in_stock, s.taken,
         min(i.business_date) FILTER (WHERE i.business_date > coalesce(s.last_in_stock, l.business_date)) AS gone_by,
         max(i.business_date) AS latest
  FROM lots l LEFT JOIN stay s ON s.line_id = l.line_id
  LEFT JOIN inventory i ON i.unit_id = l.unit_id AND i.item_id = l.item_id AND i.business_date > l.business_date
  WHERE l.quantity > 0 GROUP BY ALL)
SELECT line_id, unit_id, item_id, business_date, quantity, last_in_stock, gone_by,
       CAST(CASE WHEN latest IS NULL THEN NULL WHEN latest = last_in_stock THEN taken ELSE 0 END AS DECIMAL(22,2)) AS remaining
FROM seen"""
