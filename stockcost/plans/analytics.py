"""Analytics over the whole ledger: layers, aging, cost movement, consumption
and valuation of every stock count.

All jobs value counts with the same engine as the costing jobs, so a number
here always agrees with what ``fifo_cost`` gives for that unit, date and item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcost.functions.columns import money2, null_safe_differs, ratio6, stock_value
from stockcost.operators.clean import purchase_lots
from stockcost.operators.layers import TAKEN, VALUE, fifo_layers, index_lots, lot_positions, store_lots
from stockcost.operators.valuation import cost_counts, cost_counts_by_both_rules
from stockcost.plans.costing import all_count_costs, count_requests_of
from stockcost.schema import RESULT_COST, read_ledger

COUNT_KEY = ["unit_id", "business_date", "item_id"]


def _as_counts(costs: DataFrame) -> DataFrame:
    return costs.withColumnRenamed("count_date", "business_date").withColumnRenamed("base_quantity", "quantity")


def layers_all_counts(spark: SparkSession, path: str) -> DataFrame:
    """Kept lots of every stock count, keyed by count: the input of aging and
    layer-level reporting."""
    ledger = read_ledger(spark, path)
    _, layers = fifo_layers(index_lots(purchase_lots(ledger)), count_requests_of(ledger.inventory))
    return layers.withColumnRenamed("count_date", "business_date")


def fifo_layers_all_counts(spark: SparkSession, path: str) -> DataFrame:
    """The purchase lots still in stock at every count, with the quantity each
    contributes."""
    return layers_all_counts(spark, path).select(*COUNT_KEY, "line_id", "lot_date", "cost", "taken")


# Age bands in days (lower bound, upper bound or None, label).
DEFAULT_AGE_BANDS: tuple[tuple[int, int | None, str], ...] = (
    (0, 30, "0-30"),
    (31, 90, "31-90"),
    (91, 180, "91-180"),
    (181, 365, "181-365"),
    (366, None, "366+"),
)


def stock_aging(spark: SparkSession, path: str, bands: Sequence[tuple[int, int | None, str]] = DEFAULT_AGE_BANDS) -> DataFrame:
    """How much of each count comes from purchases of each age band.

    Stock explained by topping up from a previous count has no lot and so no
    band."""
    layers = layers_all_counts(spark, path)
    age = F.datediff("business_date", "lot_date")
    band = None
    for low, high, label in bands:
        test = (age >= low) if high is None else age.between(low, high)
        band = F.when(test, label) if band is None else band.when(test, label)
    return (
        layers.withColumn("band", band)
        .where(F.col("band").isNotNull())
        .groupBy("unit_id", "business_date", "band")
        .agg(
            F.sum("taken").cast(TAKEN).alias("quantity"),
            F.sum(F.col("taken") * F.col("cost")).cast(VALUE).alias("value"),
            F.count(F.lit(1)).alias("layers"),
        )
    )


def count_costs(spark: SparkSession, path: str, rule: str = "ledger", same_day: str = "desc") -> DataFrame:
    """Every count's FIFO cost with its quantity, keyed by unit, date and item."""
    return _as_counts(all_count_costs(read_ledger(spark, path), rule=rule, same_day=same_day))


def cost_change_between_counts(spark: SparkSession, path: str) -> DataFrame:
    """How each item's FIFO unit cost moved from one count to the next at the
    same unit; pairs where either cost is NULL are left out."""
    c = count_costs(spark, path)
    w = Window.partitionBy("unit_id", "item_id").orderBy("business_date")
    return (
        c.select(
            *COUNT_KEY,
            "fifo_cost",
            F.lag("business_date").over(w).alias("prev_date"),
            F.lag("fifo_cost").over(w).alias("prev_cost"),
        )
        .where(F.col("prev_date").isNotNull() & F.col("prev_cost").isNotNull() & F.col("fifo_cost").isNotNull())
        .select(
            *COUNT_KEY,
            "prev_date",
            "prev_cost",
            "fifo_cost",
            (F.col("fifo_cost") - F.col("prev_cost")).cast(RESULT_COST).alias("change"),
        )
    )


def last_cost_at_each_count(spark: SparkSession, path: str) -> DataFrame:
    """For every stock count, the newest purchase of the item at the unit
    before the count date: its date and cost (NULL when there is none)."""
    ledger = read_ledger(spark, path)
    requests = ledger.inventory.select("unit_id", "item_id", F.col("business_date").alias("count_date"))
    pos = lot_positions(index_lots(purchase_lots(ledger)), requests)
    return pos.select(
        "unit_id",
        F.col("count_date").alias("business_date"),
        "item_id",
        F.col("_last_date").alias("last_date"),
        F.col("_last_cost").alias("last_cost"),
    )


def daily_purchase_totals(spark: SparkSession, path: str) -> DataFrame:
    """Purchases per unit, day and item: lines, quantity and exact value."""
    lots = purchase_lots(read_ledger(spark, path))
    return lots.groupBy("unit_id", "business_date", "item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast(TAKEN).alias("quantity"),
        F.sum(F.col("quantity") * F.col("cost")).cast(VALUE).alias("value"),
    )


def monthly_averages(lots: DataFrame) -> DataFrame:
    """Quantity-weighted average cost of lots per item and calendar month."""
    return (
        lots.groupBy("item_id", F.trunc("business_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast(TAKEN).alias("quantity"),
            F.sum(F.col("quantity") * F.col("cost")).alias("_v"),
        )
        .select("item_id", "month", "lines", "quantity", ratio6(F.col("_v"), F.col("quantity")).alias("avg_cost"))
    )


def monthly_item_cost(spark: SparkSession, path: str) -> DataFrame:
    """Quantity-weighted average purchase unit cost per item and calendar
    month, across units; only lots with a positive quantity."""
    return monthly_averages(purchase_lots(read_ledger(spark, path)).where(F.col("quantity") > 0))


def since_previous(total: str) -> Column:
    """What a running total over the lots before each count gained since the
    previous count of the unit and item; no count is joined to its lots."""
    counts = Window.partitionBy("unit_id", "item_id").orderBy("count_date")
    return F.col(total) - F.coalesce(F.lag(total).over(counts), F.lit(0))


def implied_consumption(spark: SparkSession, path: str) -> DataFrame:
    """Quantity used between consecutive counts: previous count plus purchases
    in between minus the current count (negative when stock appeared)."""
    ledger = read_ledger(spark, path)
    counts = lot_positions(index_lots(purchase_lots(ledger)), count_requests_of(ledger.inventory))
    counts = counts.withColumn("purchased", since_previous("_total").cast(TAKEN)).where(F.col("prev_date").isNotNull())
    return _as_counts(counts).select(
        *COUNT_KEY,
        "prev_date",
        "prev_quantity",
        "purchased",
        "quantity",
        (F.col("prev_quantity") + F.col("purchased") - F.col("quantity")).cast("decimal(23,2)").alias("consumed"),
    )


def consumption_cost(spark: SparkSession, path: str) -> DataFrame:
    """Cost of goods used between consecutive counts: opening stock value plus
    purchases minus closing stock value, at the counts' FIFO costs."""
    ledger = read_ledger(spark, path)
    requests = count_requests_of(ledger.inventory)
    costs = cost_counts(index_lots(purchase_lots(ledger)), requests, on_error="null", keep=["_value"])
    counts = Window.partitionBy("unit_id", "item_id").orderBy("count_date")
    costs = costs.withColumns({"purchased_value": since_previous("_value").cast(VALUE), "_open_cost": F.lag("fifo_cost").over(counts)})
    return (
        _as_counts(costs)
        .where(F.col("prev_date").isNotNull() & F.col("fifo_cost").isNotNull() & F.col("_open_cost").isNotNull())
        .select(
            *COUNT_KEY,
            (F.col("prev_quantity") * F.col("_open_cost")).cast(RESULT_COST).alias("opening_value"),
            "purchased_value",
            (F.col("quantity") * F.col("fifo_cost")).cast(RESULT_COST).alias("closing_value"),
        )
        .withColumn(
            "used_cost",
            money2(F.col("opening_value") + F.col("purchased_value") - F.col("closing_value")),
        )
    )


def top_value_items(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """The ``k`` items with the largest stock value at each unit and count
    date; ties by item id.  The per-group limit plans as a window group limit,
    so each count keeps only ``k`` rows before the final window."""
    c = count_costs(spark, path).where(F.col("fifo_cost").isNotNull())
    w = Window.partitionBy("unit_id", "business_date").orderBy(F.desc("stock_value"), F.asc("item_id"))
    return (
        c.select("unit_id", "business_date", "item_id", money2(stock_value(F.col("quantity"), F.col("fifo_cost"))).alias("stock_value"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("unit_id", "business_date", F.col("rank").cast("int").alias("rank"), "item_id", "stock_value")
    )


def stock_valuation_by_count(spark: SparkSession, path: str) -> DataFrame:
    """Total value of stock on hand per unit and count date."""
    c = count_costs(spark, path)
    costed = F.col("fifo_cost").isNotNull()
    return c.groupBy("unit_id", "business_date").agg(
        F.count(F.lit(1)).alias("items_counted"),
        F.count("fifo_cost").alias("items_costed"),
        F.sum("quantity").cast(TAKEN).alias("total_quantity"),
        money2(F.coalesce(F.sum(F.when(costed, stock_value(F.col("quantity"), F.col("fifo_cost")))), F.lit(0))).alias("stock_value"),
        F.coalesce(F.sum(F.when(~costed, F.col("quantity"))), F.lit(0)).cast(TAKEN).alias("uncosted_quantity"),
    )


def _costs_by_both_rules(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Every count's cost under the costing query's rule and under the written method."""
    ledger = read_ledger(spark, path)
    both = cost_counts_by_both_rules(index_lots(purchase_lots(ledger)), count_requests_of(ledger.inventory))
    return _as_counts(both[0]), _as_counts(both[1])


def cost_method_summary(spark: SparkSession, path: str) -> DataFrame:
    """How many counted items each costing branch handled, per unit, count
    date and rule."""
    ledger, period = _costs_by_both_rules(spark, path)
    both = ledger.withColumn("rule", F.lit("ledger")).unionByName(period.withColumn("rule", F.lit("period")))
    return both.groupBy("unit_id", "business_date", "rule", "method").agg(F.count(F.lit(1)).alias("items"))


def rule_differences(spark: SparkSession, path: str) -> DataFrame:
    """Counted items whose FIFO cost differs between the costing query's rule
    and the written method."""
    ledger, period = (
        costs.select(*COUNT_KEY, F.col("fifo_cost").alias(f"{rule}_cost"), F.col("method").alias(f"{rule}_method"))
        for rule, costs in zip(("ledger", "period"), _costs_by_both_rules(spark, path))
    )
    return ledger.join(period, COUNT_KEY).where(null_safe_differs(F.col("ledger_cost"), F.col("period_cost")))


def same_day_lot_ties(spark: SparkSession, path: str) -> DataFrame:
    """Counts whose FIFO cost depends on how same-day purchases are ordered:
    the default walk (line id descending) against line id ascending."""
    ledger = read_ledger(spark, path)
    lots = store_lots(purchase_lots(ledger))
    desc, asc = (
        _as_counts(all_count_costs(ledger, index=index_lots(lots, same_day=order))).select(*COUNT_KEY, F.col("fifo_cost").alias(f"cost_{order}"))
        for order in ("desc", "asc")
    )
    return desc.join(asc, COUNT_KEY).where(null_safe_differs(F.col("cost_desc"), F.col("cost_asc")))


def monthly_cost_of_goods_used(spark: SparkSession, path: str) -> DataFrame:
    """Cost of goods used per unit and calendar month of the closing count,
    summed over items from ``consumption_cost``."""
    c = consumption_cost(spark, path)
    return c.groupBy("unit_id", F.trunc("business_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("used_cost").cast("decimal(38,2)").alias("used_cost"),
    )


def stock_turnover(spark: SparkSession, path: str) -> DataFrame:
    """Days of stock on hand at each count: the counted quantity divided by
    the average daily consumption since the previous count.  NULL when nothing
    was consumed."""
    c = implied_consumption(spark, path)
    days = F.datediff("business_date", "prev_date")
    cover = F.col("quantity") * days / F.col("consumed")
    return c.select(
        *COUNT_KEY,
        "quantity",
        "consumed",
        days.alias("days"),
        F.when(F.col("consumed") > 0, F.round(cover, 2).cast("decimal(38,2)")).alias("days_of_stock"),
    )
