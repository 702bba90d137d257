"""Reference SQL for the costing jobs, for DuckDB over the raw ledger tables.

The statements restate the costing rules in the most direct form: every
request walks all of its earlier lots with a window of its own.  That is
quadratic and only fit for small test data, which is the point -- it is an
independent check of the Spark plans, not a way to run them.  DuckDB divides
decimals as doubles, so unit costs use an exact integer half-up formula.
"""

from __future__ import annotations

import re

# Clean documents and lines, then lots: lines joined to documents by id,
# letter case ignored, exact repeats once.
LOTS_CTE = """
hdr AS (
  SELECT header_id, unit_id, business_date, entered_at FROM (
    SELECT lower(header_id) AS header_id, unit_id, business_date, entered_at,
           row_number() OVER (PARTITION BY lower(header_id)
                              ORDER BY entered_at, business_date, unit_id) AS rn
    FROM purchase_header) WHERE rn = 1),
lin AS (
  SELECT line_id, header_id, item_id, quantity, cost FROM (
    SELECT lower(line_id) AS line_id, lower(header_id) AS header_id, item_id, quantity, cost,
           row_number() OVER (PARTITION BY lower(line_id)
                              ORDER BY lower(header_id), item_id, quantity, cost) AS rn
    FROM purchase_line) WHERE rn = 1),
lots AS (
  SELECT lin.line_id, lin.header_id, hdr.unit_id, hdr.business_date, hdr.entered_at,
         lin.item_id, lin.quantity, lin.cost
  FROM lin JOIN hdr USING (header_id))"""


def exact_ratio(num: str, den: str) -> str:
    """``num / den`` rounded half away from zero to 6 places, exactly.

    ``num`` has at most 4 decimal places, ``den`` at most 2."""
    n = f"CAST(({num}) * 10000 AS HUGEINT)"
    q = f"CAST(({den}) * 100 AS HUGEINT)"
    return (
        f"CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(CAST(sign({n}) * sign({q}) * "
        f"((2 * abs({n}) * 10000 + abs({q})) // (2 * abs({q}))) AS DECIMAL(38,0)) * 0.000001 "
        f"AS DECIMAL(38,6)) END"
    )


_CTE_NAMES = ("req", "prev", "base", "walk", "kept", "tot", "lastc", "calc", "meth", "costs")


def _costs_sql(
    requests: str,
    rule: str,
    order: str = "l.business_date DESC, l.line_id DESC",
    lot_filter: str = "",
    prefix: str = "",
) -> str:
    """Costs for the distinct requests ``req(unit_id, item_id, count_date)``.

    ``lot_filter`` adds a condition on lot ``l`` and request ``r``/``b``;
    ``prefix`` renames the statement's CTEs so two can share one query."""
    body = _costs_body(requests, rule, order, lot_filter)
    # None of the CTE names is also a column name.
    return re.sub(rf"\b({'|'.join(_CTE_NAMES)})\b", rf"{prefix}\1", body) if prefix else body


def _costs_body(requests: str, rule: str, order: str, lot_filter: str) -> str:
    period = rule == "period"
    floor = "AND (b.prev_date IS NULL OR l.business_date > b.prev_date)" if period else ""
    floor += f" AND {lot_filter.replace('r.', 'b.')}" if lot_filter else ""
    last_filter = f" AND {lot_filter}" if lot_filter else ""
    t = "coalesce(t, 0)" if period else "t"
    v = "coalesce(v, 0)" if period else "v"
    x = f"CASE WHEN prev_quantity < b - {t} THEN prev_quantity ELSE b - {t} END"
    if period:
        method = f"""CASE
      WHEN b IS NULL OR b <= 0 OR (t IS NULL AND prev_date IS NULL)
        THEN CASE WHEN last_cost IS NOT NULL THEN 'last_cost' ELSE 'no_purchase' END
      WHEN {t} = b THEN 'purchases'
      WHEN {t} > b THEN 'over_allocated'
      WHEN prev_date IS NOT NULL THEN CASE WHEN {t} + {x} = 0 THEN 'zero_quantity' ELSE 'topped_up' END
      WHEN {t} = 0 THEN 'zero_quantity'
      ELSE 'purchases_short' END"""
    else:
        method = f"""CASE
      WHEN t IS NULL THEN CASE WHEN last_cost IS NOT NULL THEN 'last_cost' ELSE 'no_purchase' END
      WHEN t = b THEN CASE WHEN t = 0 THEN 'zero_quantity' ELSE 'purchases' END
      WHEN t > b THEN 'over_allocated'
      WHEN prev_date IS NULL THEN 'no_prior_count'
      WHEN t + {x} = 0 THEN 'zero_quantity'
      ELSE 'topped_up' END"""
    return f"""
req AS ({requests}),
prev AS (
  SELECT unit_id, item_id, count_date, prev_date, prev_quantity, prev_cost FROM (
    SELECT r.unit_id, r.item_id, r.count_date, i.business_date AS prev_date,
           i.quantity AS prev_quantity, i.cost AS prev_cost,
           row_number() OVER (PARTITION BY r.unit_id, r.item_id, r.count_date
                              ORDER BY i.business_date DESC) AS rn
    FROM req r JOIN inventory i
      ON i.unit_id = r.unit_id AND i.item_id = r.item_id AND i.business_date < r.count_date)
  WHERE rn = 1),
base AS (
  SELECT r.unit_id, r.item_id, r.count_date, i.quantity AS b,
         p.prev_date, p.prev_quantity, p.prev_cost
  FROM req r
  LEFT JOIN inventory i
    ON i.unit_id = r.unit_id AND i.item_id = r.item_id AND i.business_date = r.count_date
  LEFT JOIN prev p
    ON p.unit_id = r.unit_id AND p.item_id = r.item_id AND p.count_date = r.count_date),
walk AS (
  SELECT b.unit_id, b.item_id, b.count_date, b.b, l.quantity, l.cost,
         l.line_id, l.business_date AS lot_date,
         sum(l.quantity) OVER (PARTITION BY b.unit_id, b.item_id, b.count_date
                               ORDER BY {order}
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rq
  FROM base b JOIN lots l
    ON l.unit_id = b.unit_id AND l.item_id = b.item_id AND l.business_date < b.count_date {floor}
  WHERE b.b IS NOT NULL),
kept AS (
  SELECT unit_id, item_id, count_date, cost, line_id, lot_date, b,
         CASE WHEN quantity < b - (rq - quantity) THEN quantity ELSE b - (rq - quantity) END AS taken
  FROM walk WHERE rq - quantity < b),
tot AS (
  SELECT unit_id, item_id, count_date, sum(taken) AS t, sum(taken * cost) AS v
  FROM kept GROUP BY unit_id, item_id, count_date),
lastc AS (
  SELECT unit_id, item_id, count_date, last_cost FROM (
    SELECT r.unit_id, r.item_id, r.count_date, l.cost AS last_cost,
           row_number() OVER (PARTITION BY r.unit_id, r.item_id, r.count_date
                              ORDER BY {order}) AS rn
    FROM req r JOIN lots l
      ON l.unit_id = r.unit_id AND l.item_id = r.item_id AND l.business_date < r.count_date{last_filter})
  WHERE rn = 1),
calc AS (
  SELECT b.*, tot.t, tot.v, lastc.last_cost
  FROM base b
  LEFT JOIN tot ON tot.unit_id = b.unit_id AND tot.item_id = b.item_id AND tot.count_date = b.count_date
  LEFT JOIN lastc ON lastc.unit_id = b.unit_id AND lastc.item_id = b.item_id AND lastc.count_date = b.count_date),
meth AS (SELECT *, {method} AS method FROM calc),
costs AS (
  SELECT unit_id, item_id, count_date, b, method,
    CASE method
      WHEN 'last_cost' THEN CAST(last_cost AS DECIMAL(38,6))
      WHEN 'purchases' THEN {exact_ratio(v, t)}
      WHEN 'purchases_short' THEN {exact_ratio(v, t)}
      WHEN 'topped_up' THEN {exact_ratio(f"{v} + ({x}) * prev_cost", f"{t} + ({x})")}
    END AS fifo_cost
  FROM meth)"""


def _work_list_sql(rule: str, unit: int = 1, count_date: str = "2024-01-01") -> str:
    requests = (
        f"SELECT DISTINCT {unit} AS unit_id, item_id, DATE '{count_date}' AS count_date "
        "FROM work_items WHERE item_id IS NOT NULL"
    )
    return f"""WITH {LOTS_CTE},{_costs_sql(requests, rule)}
SELECT w.item_id, c.fifo_cost, coalesce(c.method, 'no_purchase') AS method
FROM work_items w LEFT JOIN costs c ON c.item_id = w.item_id"""


ALL_COUNTS = "SELECT unit_id, item_id, business_date AS count_date FROM inventory"


def all_counts_ctes(rule: str = "ledger", prefix: str = "", order: str = "l.business_date DESC, l.line_id DESC") -> str:
    """CTEs valuing every count; ``{prefix}costs`` holds the results and
    ``{prefix}kept`` the kept layers.  Follows ``LOTS_CTE``."""
    return _costs_sql(ALL_COUNTS, rule, order, prefix=prefix)


def _all_counts_sql(rule: str, order: str = "l.business_date DESC, l.line_id DESC") -> str:
    requests = ALL_COUNTS
    return f"""WITH {LOTS_CTE},{_costs_sql(requests, rule, order)}
SELECT unit_id, count_date AS business_date, item_id, b AS quantity, fifo_cost, method FROM costs"""


def _batch_sql(rule: str) -> str:
    requests = "SELECT DISTINCT unit_id, item_id, count_date FROM cost_requests WHERE item_id IS NOT NULL"
    return f"""WITH {LOTS_CTE},{_costs_sql(requests, rule)}
SELECT r.request_id, r.unit_id, r.count_date, r.item_id, c.fifo_cost,
       coalesce(c.method, 'no_purchase') AS method
FROM cost_requests r LEFT JOIN costs c
  ON c.unit_id = r.unit_id AND c.item_id = r.item_id AND c.count_date = r.count_date"""


# FIFO cost of the work list at unit 1 on 2024-01-01, costing query's rule.
FIFO_COST_SQL = _work_list_sql("ledger")
# The same under the written method.
FIFO_COST_PERIOD_SQL = _work_list_sql("period")
# Every stock count valued, under each rule.
FIFO_COST_ALL_COUNTS_SQL = _all_counts_sql("ledger")
FIFO_COST_PERIOD_ALL_COUNTS_SQL = _all_counts_sql("period")
# Every stock count valued with same-day lots walked in ascending line id.
FIFO_COST_ALL_COUNTS_ASC_TIES_SQL = _all_counts_sql("ledger", "l.business_date DESC, l.line_id ASC")
# One answer per costing request, under each rule.
FIFO_COST_BATCH_SQL = _batch_sql("ledger")
FIFO_COST_BATCH_PERIOD_SQL = _batch_sql("period")


def _restatement_sql() -> str:
    requests = "SELECT unit_id, item_id, business_date AS count_date FROM inventory"
    cutoff = "l.entered_at <= CAST(r.count_date + INTERVAL 1 DAY AS TIMESTAMP)"
    return f"""WITH {LOTS_CTE},{_costs_sql(requests, "ledger", lot_filter=cutoff, prefix="then_")},
{_costs_sql(requests, "ledger", prefix="now_")}
SELECT t.unit_id, t.count_date AS business_date, t.item_id,
       t.fifo_cost AS cost_then, t.method AS method_then, n.fifo_cost AS cost_now, n.method AS method_now
FROM then_costs t JOIN now_costs n
  ON n.unit_id = t.unit_id AND n.item_id = t.item_id AND n.count_date = t.count_date
WHERE t.fifo_cost IS DISTINCT FROM n.fifo_cost OR t.method IS DISTINCT FROM n.method"""


# Counts whose cost as computed the day after the count differs from now.
RESTATEMENT_AFTER_LATE_DOCUMENTS_SQL = _restatement_sql()


def _all_units_sql(count_date: str = "2024-01-01") -> str:
    requests = (
        f"SELECT DISTINCT u.unit_id, w.item_id, DATE '{count_date}' AS count_date "
        "FROM (SELECT unit_id FROM purchase_header UNION SELECT unit_id FROM inventory) u, work_items w "
        "WHERE w.item_id IS NOT NULL"
    )
    return f"""WITH {LOTS_CTE},{_costs_sql(requests, "ledger")},
units AS (SELECT unit_id FROM purchase_header UNION SELECT unit_id FROM inventory)
SELECT u.unit_id, w.item_id, c.fifo_cost, coalesce(c.method, 'no_purchase') AS method
FROM units u CROSS JOIN work_items w
LEFT JOIN costs c ON c.unit_id = u.unit_id AND c.item_id = w.item_id"""


def _as_known_at_sql(unit: int = 1, count_date: str = "2024-01-01", known_at: str = "2024-01-02 00:00:00") -> str:
    requests = (
        f"SELECT DISTINCT {unit} AS unit_id, item_id, DATE '{count_date}' AS count_date "
        "FROM work_items WHERE item_id IS NOT NULL"
    )
    cutoff = f"l.entered_at <= TIMESTAMP '{known_at}'"
    return f"""WITH {LOTS_CTE},{_costs_sql(requests, "ledger", lot_filter=cutoff)}
SELECT w.item_id, c.fifo_cost, coalesce(c.method, 'no_purchase') AS method
FROM work_items w LEFT JOIN costs c ON c.item_id = w.item_id"""


# The work list costed at every unit on 2024-01-01.
FIFO_COST_ALL_UNITS_SQL = _all_units_sql()
# The work list at unit 1 on 2024-01-01 with documents recorded by 2024-01-02 00:00.
FIFO_COST_AS_KNOWN_AT_SQL = _as_known_at_sql()
