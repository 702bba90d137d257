"""Reference SQL for the data-quality reports, for DuckDB over the raw tables."""

from __future__ import annotations

from stockcost.plans.costing_sql import LOTS_CTE

# One row per lower-cased document id, earliest entry winning.
DEDUPE_PURCHASE_HEADERS_SQL = f"WITH {LOTS_CTE} SELECT header_id, unit_id, business_date, entered_at FROM hdr"

# One row per lower-cased line id.
DEDUPE_PURCHASE_LINES_SQL = f"WITH {LOTS_CTE} SELECT line_id, header_id, item_id, quantity, cost FROM lin"

# Lines whose document id matches no document.
ORPHAN_PURCHASE_LINES_SQL = f"""WITH {LOTS_CTE}
SELECT line_id, header_id, item_id, quantity, cost FROM lin
WHERE header_id NOT IN (SELECT lower(header_id) FROM purchase_header WHERE header_id IS NOT NULL)"""

# Documents with no line.
HEADERS_WITHOUT_LINES_SQL = f"""WITH {LOTS_CTE}
SELECT header_id, unit_id, business_date, entered_at FROM hdr
WHERE header_id NOT IN (SELECT lower(header_id) FROM purchase_line WHERE header_id IS NOT NULL)"""

# Counts with no lot of the unit and item before the count date.
COUNTS_WITHOUT_PURCHASES_SQL = f"""WITH {LOTS_CTE}
SELECT i.unit_id, i.business_date, i.item_id, i.quantity FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM lots l WHERE l.unit_id = i.unit_id AND l.item_id = i.item_id
                  AND l.business_date < i.business_date)"""

# Unit and item pairs bought but never counted.
PURCHASES_WITHOUT_COUNTS_SQL = f"""WITH {LOTS_CTE}
SELECT unit_id, item_id, count(*) AS lots, CAST(sum(quantity) AS DECIMAL(22,2)) AS quantity,
       min(business_date) AS first_date, max(business_date) AS last_date
FROM lots l
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.unit_id = l.unit_id AND i.item_id = l.item_id)
GROUP BY unit_id, item_id"""

# Returns, zero quantities and free goods, one row per reason.
UNUSUAL_LOTS_SQL = f"""WITH {LOTS_CTE}
SELECT line_id, 'negative_quantity' AS reason, unit_id, business_date, item_id, quantity, cost FROM lots WHERE quantity < 0
UNION ALL
SELECT line_id, 'zero_quantity', unit_id, business_date, item_id, quantity, cost FROM lots WHERE quantity = 0
UNION ALL
SELECT line_id, 'zero_cost', unit_id, business_date, item_id, quantity, cost FROM lots WHERE cost = 0"""

# Documents recorded after the next count at their unit.
LATE_DOCUMENTS_SQL = f"""WITH {LOTS_CTE},
nxt AS (
  SELECT h.*, (SELECT min(i.business_date) FROM inventory i
               WHERE i.unit_id = h.unit_id AND i.business_date > h.business_date) AS next_count
  FROM hdr h)
SELECT header_id, unit_id, business_date, entered_at, next_count,
       CAST(date_diff('day', next_count, CAST(entered_at AS DATE)) AS INTEGER) AS days_late
FROM nxt WHERE next_count IS NOT NULL AND CAST(entered_at AS DATE) > next_count"""

# Requests per question and whether a count answers it.
DUPLICATE_COST_REQUESTS_SQL = """
SELECT r.unit_id, r.count_date, r.item_id, count(*) AS requests, min(r.request_id) AS first_request_id,
       EXISTS (SELECT 1 FROM inventory i WHERE i.unit_id = r.unit_id AND i.business_date = r.count_date
               AND i.item_id = r.item_id) AS counted
FROM cost_requests r GROUP BY r.unit_id, r.count_date, r.item_id"""

# Rows breaking keys, NOT NULL rules and links, per table and check.
VALIDATE_LEDGER_SQL = """
SELECT 'purchase_header' AS table_name, 'null_required' AS "check",
       count(*) FILTER (WHERE header_id IS NULL OR unit_id IS NULL OR business_date IS NULL OR entered_at IS NULL) AS bad_rows
FROM purchase_header
UNION ALL SELECT 'purchase_header', 'duplicate_key', coalesce(sum(n) FILTER (WHERE n > 1), 0)
FROM (SELECT count(*) AS n FROM purchase_header GROUP BY lower(header_id))
UNION ALL SELECT 'purchase_line', 'null_required',
       count(*) FILTER (WHERE line_id IS NULL OR header_id IS NULL OR item_id IS NULL OR quantity IS NULL OR cost IS NULL)
FROM purchase_line
UNION ALL SELECT 'purchase_line', 'duplicate_key', coalesce(sum(n) FILTER (WHERE n > 1), 0)
FROM (SELECT count(*) AS n FROM purchase_line GROUP BY lower(line_id))
UNION ALL SELECT 'purchase_line', 'orphan_line', count(*) FROM purchase_line l
WHERE NOT EXISTS (SELECT 1 FROM purchase_header h WHERE lower(h.header_id) = lower(l.header_id))
UNION ALL SELECT 'purchase_line', 'non_positive_quantity', count(*) FILTER (WHERE quantity <= 0) FROM purchase_line
UNION ALL SELECT 'inventory', 'null_required',
       count(*) FILTER (WHERE unit_id IS NULL OR business_date IS NULL OR item_id IS NULL OR quantity IS NULL OR cost IS NULL)
FROM inventory
UNION ALL SELECT 'inventory', 'duplicate_key', coalesce(sum(n) FILTER (WHERE n > 1), 0)
FROM (SELECT count(*) AS n FROM inventory GROUP BY unit_id, business_date, item_id)
UNION ALL SELECT 'inventory', 'non_positive_quantity', count(*) FILTER (WHERE quantity <= 0) FROM inventory"""
