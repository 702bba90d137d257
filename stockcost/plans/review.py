"""Reports that question stock and prices: counts above what purchases explain,
documents dearer than usual or entered twice, and stock worth less than its cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcost.functions.columns import average_with, money2, stock_value
from stockcost.operators.asof import asof
from stockcost.operators.clean import purchase_lots
from stockcost.operators.layers import KEY, TAKEN, VALUE, index_lots, store_lots
from stockcost.operators.valuation import cost_counts
from stockcost.plans.analytics import implied_consumption, monthly_averages, since_previous
from stockcost.plans.costing import count_requests_of
from stockcost.schema import read_ledger


def negative_stock_counts(spark: SparkSession, path: str) -> DataFrame:
    """Counts higher than the previous count and the purchases since then
    explain, per unit and month; counts that fall short never offset them."""
    above = implied_consumption(spark, path).where(F.col("consumed") < 0)
    return above.groupBy("unit_id", F.trunc("business_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("counts"), F.sum(-F.col("consumed")).cast("decimal(38,2)").alias("excess_quantity")
    )


def price_variance_by_supplier_document(spark: SparkSession, path: str) -> DataFrame:
    """What each purchase document cost against the average cost of its items
    in the same month; above 0 where the document was dearer."""
    lots = purchase_lots(read_ledger(spark, path)).where(F.col("quantity") > 0)
    average = monthly_averages(lots).select("item_id", "month", F.col("avg_cost"))
    priced = lots.withColumn("month", F.trunc("business_date", "month")).join(average, ["item_id", "month"])
    return (
        priced.groupBy("header_id", "unit_id", "business_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("quantity") * F.col("cost")).cast(VALUE).alias("purchase_value"),
            F.round(F.sum(stock_value(F.col("quantity"), F.col("avg_cost"))), 4).cast(VALUE).alias("average_value"),
        )
        .withColumn("variance", (F.col("purchase_value") - F.col("average_value")).cast(VALUE))
    )


def repeated_purchase_documents(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    """Documents that repeat the lots of another document of the same unit at
    most ``days`` days after it: deliveries probably entered twice.

    Documents are matched by their number of lots and two sums of 64-bit hashes
    over them, which do not depend on the order and keep a document of any
    length to one small row."""
    lots = purchase_lots(read_ledger(spark, path))

    def content(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), "item_id", "quantity", "cost").cast("decimal(20,0)"))

    documents = lots.groupBy("header_id", "unit_id", "business_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity") * F.col("cost")).cast(VALUE).alias("value"),
        content(1).alias("_one"),
        content(2).alias("_two"),
    )
    same = Window.partitionBy("unit_id", "lines", "_one", "_two").orderBy("business_date", "header_id")
    earlier = documents.withColumns(
        {"earlier_id": F.lag("header_id").over(same), "earlier_date": F.lag("business_date").over(same)}
    )
    return earlier.where(F.datediff("business_date", "earlier_date") <= days).drop("_one", "_two")


def stock_write_down(spark: SparkSession, path: str) -> DataFrame:
    """How much to write down per unit and count date where the latest purchase
    price is below the FIFO cost; gains on other items do not offset it."""
    ledger = read_ledger(spark, path)
    index = index_lots(store_lots(purchase_lots(ledger)))
    costs = cost_counts(index, count_requests_of(ledger.inventory), on_error="null").select(
        *KEY, "count_date", F.col("base_quantity").alias("quantity"), "fifo_cost"
    )
    # One price per day, so no item's whole history is sorted in one task.
    prices = (
        index.lots.where((F.col("quantity") > 0) & (F.col("cost") > 0))
        .groupBy(*KEY, "business_date")
        .agg(F.max_by("cost", "line_id").alias("price"))
    )
    counted = costs.where((F.col("quantity") > 0) & F.col("fifo_cost").isNotNull())
    priced = asof(counted, prices, KEY, "count_date", "business_date", ["price"])
    loss = F.when(F.col("price") < F.col("fifo_cost"), stock_value(F.col("quantity"), F.col("fifo_cost") - F.col("price")))
    return (
        priced.groupBy("unit_id", F.col("count_date").alias("business_date"))
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count(loss).alias("items_written_down"),
            money2(F.sum(stock_value(F.col("quantity"), F.col("fifo_cost")))).alias("cost_value"),
            money2(F.coalesce(F.sum(loss), F.lit(0))).alias("write_down"),
        )
        .withColumn("carrying_value", (F.col("cost_value") - F.col("write_down")).cast("decimal(38,2)"))
    )


def _average_costs(counts: DataFrame) -> DataFrame:
    """Periodic weighted-average cost of every count.

    Each average builds on the one before, rounded, so the counts of a unit and
    item are folded in date order.  There is one per count date, however many
    purchases lie in between."""
    done = "array<struct<count_date:date,quantity:decimal(12,2),fifo_cost:decimal(38,6),average:decimal(38,6)>>"
    state = f"struct<quantity:decimal(12,2),average:decimal(38,6),done:{done}>"

    def step(before: Column, count: Column) -> Column:
        known = F.when(before["average"].isNotNull(), before["quantity"]).otherwise(0).cast("decimal(12,2)")
        new = average_with(count["purchased_value"], count["purchased"], known, F.coalesce(before["average"], F.lit(0)))
        average = F.when(known + count["purchased"] > 0, new).otherwise(before["average"])
        row = F.struct(count["count_date"], count["quantity"], count["fifo_cost"], average)
        return F.struct(count["quantity"], average, F.concat(before["done"], F.array(row).cast(done))).cast(state)

    start = F.struct(F.lit(None), F.lit(None), F.array()).cast(state)
    history = counts.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("count_date", "quantity", "fifo_cost", "purchased", "purchased_value"))).alias("counts")
    )
    return history.select(*KEY, F.inline(F.aggregate("counts", start, step, lambda end: end["done"])))


def fifo_against_average_cost(spark: SparkSession, path: str) -> DataFrame:
    """Value of counted stock per unit and count date under FIFO and under
    periodic weighted-average costing, over the items that have both costs."""
    ledger = read_ledger(spark, path)
    index = index_lots(purchase_lots(ledger))
    counts = cost_counts(index, count_requests_of(ledger.inventory), on_error="null", keep=["_total", "_value"]).select(
        *KEY,
        "count_date",
        F.col("base_quantity").alias("quantity"),
        "fifo_cost",
        since_previous("_total").cast(TAKEN).alias("purchased"),
        since_previous("_value").cast(VALUE).alias("purchased_value"),
    )
    both = F.col("average").isNotNull() & F.col("fifo_cost").isNotNull()

    def value(cost: str) -> Column:
        return money2(F.coalesce(F.sum(F.when(both, stock_value(F.col("quantity"), F.col(cost)))), F.lit(0)))

    return (
        _average_costs(counts)
        .groupBy("unit_id", F.col("count_date").alias("business_date"))
        .agg(F.count(F.when(both, 1)).alias("items"), value("fifo_cost").alias("fifo_value"), value("average").alias("average_value"))
        .withColumn("difference", (F.col("fifo_value") - F.col("average_value")).cast("decimal(38,2)"))
    )
