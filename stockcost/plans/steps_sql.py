"""Reference SQL for the step-by-step costing jobs at unit 1 on 2024-01-01,
for DuckDB over the raw tables."""

from __future__ import annotations

from stockcost.plans.costing_sql import LOTS_CTE, _costs_sql, exact_ratio

_UNIT, _DATE = 1, "DATE '2024-01-01'"
_COUNTS = f"SELECT unit_id, item_id, business_date AS count_date FROM inventory WHERE unit_id = {_UNIT} AND business_date = {_DATE}"
_WALKED = f"WITH {LOTS_CTE},{_costs_sql(_COUNTS, 'ledger')}"

# The unit's lots before the date.
PURCHASE_LOTS_SQL = f"""WITH {LOTS_CTE}
SELECT line_id, header_id, item_id, business_date, quantity, cost FROM lots
WHERE unit_id = {_UNIT} AND business_date < {_DATE}"""

# The counted quantity per item on the date.
COUNT_ON_DATE_SQL = f"SELECT item_id, quantity AS base_quantity FROM inventory WHERE unit_id = {_UNIT} AND business_date = {_DATE}"

# Every lot of a counted item with the newest-first running total.
RUNNING_QUANTITY_SQL = f"""{_WALKED}
SELECT line_id, item_id, lot_date AS business_date, quantity, cost, b AS base_quantity,
       CAST(rq AS DECIMAL(22,2)) AS running_quantity
FROM walk"""

# The kept lots and what each contributes.
FIFO_LAYERS_SQL = f"""{_WALKED}
SELECT line_id, item_id, lot_date AS business_date, cost, b AS base_quantity, CAST(taken AS DECIMAL(22,2)) AS taken
FROM kept"""

_TOTALS = f"""{_WALKED},
lt AS (SELECT item_id, b, sum(taken) AS t, sum(taken * cost) AS v FROM kept GROUP BY item_id, b)"""

# Quantity and value explained per counted item.
LAYER_TOTALS_SQL = f"""{_TOTALS}
SELECT item_id, b AS base_quantity, CAST(t AS DECIMAL(22,2)) AS total_quantity, CAST(v AS DECIMAL(38,4)) AS total_value FROM lt"""

# Newest lot per item before the date.
LAST_PURCHASE_COST_SQL = f"""WITH {LOTS_CTE},
r AS (SELECT item_id, business_date, cost,
             row_number() OVER (PARTITION BY item_id ORDER BY business_date DESC, line_id DESC) AS rn
      FROM lots WHERE unit_id = {_UNIT} AND business_date < {_DATE})
SELECT item_id, business_date AS last_date, cost AS last_cost FROM r WHERE rn = 1"""

_PREVIOUS = f"""r AS (SELECT item_id, business_date, quantity, cost,
             row_number() OVER (PARTITION BY item_id ORDER BY business_date DESC) AS rn
      FROM inventory WHERE unit_id = {_UNIT} AND business_date < {_DATE}),
pc AS (SELECT item_id, business_date AS prev_date, quantity AS prev_quantity, cost AS prev_cost FROM r WHERE rn = 1)"""

# Latest earlier count per item.
PREVIOUS_COUNT_SQL = f"WITH {_PREVIOUS} SELECT * FROM pc"

# Cost of items the lots explain exactly.
COVERED_COST_SQL = f"""{_TOTALS}
SELECT item_id, {exact_ratio("v", "t")} AS fifo_cost FROM lt WHERE t = b"""

_X = "CASE WHEN pc.prev_quantity < lt.b - lt.t THEN pc.prev_quantity ELSE lt.b - lt.t END"

# Cost of items topped up from the previous count.
TOPPED_UP_COST_SQL = f"""{_TOTALS},
{_PREVIOUS}
SELECT lt.item_id, CAST({_X} AS DECIMAL(22,2)) AS topped_up,
       {exact_ratio(f"lt.v + ({_X}) * pc.prev_cost", f"lt.t + ({_X})")} AS fifo_cost
FROM lt JOIN pc ON pc.item_id = lt.item_id WHERE lt.t < lt.b"""

# Items whose kept lots explain more than was counted.
OVER_ALLOCATIONS_SQL = f"""{_TOTALS}
SELECT item_id, b AS base_quantity, CAST(t AS DECIMAL(22,2)) AS total_quantity, CAST(t - b AS DECIMAL(22,2)) AS excess
FROM lt WHERE t > b"""
