"""Counts valued in date order, each topped up from the cost just computed
for the previous count.

Under the costing rule a shortfall is filled from the previous count at that
count's recorded cost.  Rolling valuation uses the previous count's computed
FIFO cost instead (its recorded cost only when the computed one is NULL), so
each count depends on the one before: a recurrence with rounding at every
step, which no built-in expression states.  It runs as a grouped pandas
function per unit and item over count-level rows -- one row per stock count,
so a group is bounded by the number of count dates, never by purchase volume.
Everything else (layers, totals, branches) comes from the Spark costing plan.
"""

from __future__ import annotations

import sys
from decimal import ROUND_HALF_UP, Context, Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcost.plans.costing import all_count_costs
from stockcost.schema import read_ledger

OUTPUT = (
    "unit_id int, business_date date, item_id int, recorded_cost decimal(8,2), "
    "computed_cost decimal(38,6), method string"
)
_EXACT = Context(prec=60)
_SIX = Decimal("0.000001")

# Ship the grouped function with its module's values, so Python workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def roll_costs(group: pd.DataFrame) -> pd.DataFrame:
    """Value one unit and item's counts in date order."""
    group = group.sort_values("count_date")
    computed = []
    previous = None
    for row in group.itertuples(index=False):
        cost = row.fifo_cost
        if row.method == "topped_up":
            base = previous if previous is not None else row.prev_cost
            x = min(row.prev_quantity, row.base_quantity - row.explained)
            cost = _EXACT.divide(row.explained_value + x * base, row.explained + x).quantize(_SIX, rounding=ROUND_HALF_UP)
        cost = None if cost is None or pd.isna(cost) else cost
        computed.append(cost)
        previous = cost
    return pd.DataFrame(
        {
            "unit_id": group["unit_id"].to_numpy(),
            "business_date": group["count_date"].to_numpy(),
            "item_id": group["item_id"].to_numpy(),
            "recorded_cost": group["recorded_cost"].to_numpy(),
            "computed_cost": computed,
            "method": group["method"].to_numpy(),
        }
    )


def rolling_count_valuation(spark: SparkSession, path: str) -> DataFrame:
    """Every count valued in date order per unit and item, topping up from the
    previous count's computed cost."""
    ledger = read_ledger(spark, path)
    recorded = ledger.inventory.select(
        "unit_id", "item_id", F.col("business_date").alias("count_date"), F.col("cost").alias("recorded_cost")
    )
    rows = all_count_costs(ledger).join(recorded, ["unit_id", "item_id", "count_date"]).select(
        "unit_id", "item_id", "count_date", "method", "fifo_cost",
        F.col("_T").alias("explained"), F.col("_V").alias("explained_value"),
        "base_quantity", "prev_quantity", "prev_cost", "recorded_cost",
    )
    return rows.groupBy("unit_id", "item_id").applyInPandas(roll_costs, OUTPUT)
