"""Purchase spend and prices: subtotals of every kind, price trends, and stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcost.functions.columns import ratio6
from stockcost.operators.clean import purchase_lots
from stockcost.schema import read_ledger
from stockcost.session import store

# Accuracy of the stored summaries: rank errors far below 1 % and item counts within about 1 %.
QUANTILE_SIZE = 1000
DISTINCT_BITS = 14


def purchase_spend_cube(spark: SparkSession, path: str) -> DataFrame:
    """Documents, lines, quantity and value by unit, month and item with all subtotals.

    A document has one unit and one date, so documents add up over units and months, and
    documents per item do so too.  Subtotals with and without items therefore come from
    two small tables of sums, and no document is counted twice or kept apart."""
    value = F.sum(F.col("quantity") * F.col("cost")).alias("value")
    month = F.trunc("business_date", "month").alias("month")
    lots = purchase_lots(read_ledger(spark, path))
    of_document = lots.groupBy("header_id", "unit_id", month, "item_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), value)
    sums = [F.sum(c).alias(c) for c in ("lines", "quantity", "value")]
    items = of_document.groupBy("unit_id", "month", "item_id").agg(F.count(F.lit(1)).alias("documents"), *sums)
    months = of_document.groupBy("header_id", "unit_id", "month").agg(*sums).groupBy("unit_id", "month").agg(F.count(F.lit(1)).alias("documents"), *sums)

    u, m, i = (F.col(c) for c in ("unit_id", "month", "item_id"))
    totals = [F.sum("documents").alias("documents"), F.sum("lines").alias("lines"), F.sum("quantity").cast("decimal(38,2)").alias("quantity"), F.sum("value").cast("decimal(38,4)").alias("value")]
    by_item = items.groupingSets([[u, m, i], [u, i], [m, i], [i]], u, m, i).agg(*totals)
    without = months.groupingSets([[u, m], [u], [m], []], u, m).agg(*totals).where(F.col("lines") > 0)
    columns = ["unit_id", "month", "item_id", "documents", "lines", "quantity", "value"]
    return by_item.select(*columns).unionByName(without.withColumn("item_id", F.lit(None).cast("int")).select(*columns))


def item_price_trend(spark: SparkSession, path: str, days: int = 90) -> DataFrame:
    """Each item's average price on a purchase day against that of the ``days`` days before.

    The frame spans calendar days over daily sums, so a window holds an item's days, not its lots."""
    lots = purchase_lots(read_ledger(spark, path)).where(F.col("quantity") > 0)
    daily = lots.groupBy("item_id", "business_date").agg(F.sum("quantity").alias("_q"), F.sum(F.col("quantity") * F.col("cost")).alias("_v"))
    before = Window.partitionBy("item_id").orderBy(F.unix_date("business_date")).rangeBetween(-days, -1)
    priced = daily.select(
        "item_id", "business_date", ratio6(F.col("_v"), F.col("_q")).alias("day_cost"),
        ratio6(F.sum("_v").over(before), F.sum("_q").over(before)).alias("trend_cost"),
    )
    return priced.withColumn("ratio", F.when(F.col("trend_cost") != 0, F.col("day_cost").cast("double") / F.col("trend_cost").cast("double")))


def summarise_days(lots: DataFrame) -> DataFrame:
    """One summary per business day: number of lots and mergeable sketches of their values and items."""
    value = (F.col("quantity") * F.col("cost")).cast("double")
    return lots.where(F.col("quantity") > 0).groupBy("business_date").agg(
        F.count(F.lit(1)).alias("lots"),
        F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias("order_values"),
        F.hll_sketch_agg("item_id", DISTINCT_BITS).alias("items"),
    )


def answer_periods(days: DataFrame, period: str = "quarter") -> DataFrame:
    """Lots, number of items and quantiles of lot values per calendar period, from daily summaries alone."""
    merged = days.groupBy(F.trunc("business_date", period).alias(period)).agg(
        F.sum("lots").alias("lots"), F.hll_union_agg("items").alias("items"), F.kll_merge_agg_double("order_values").alias("order_values")
    )
    quantiles = [F.kll_sketch_get_quantile_double("order_values", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))]
    return merged.select(period, "lots", F.hll_sketch_estimate("items").alias("items_estimate"), *quantiles)


def purchase_summary_store(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Store a small summary of every business day's purchases and answer the quarters from them."""
    if folder is None:
        days = store(summarise_days(purchase_lots(read_ledger(spark, path))), "purchase_days")
    else:
        summarise_days(purchase_lots(read_ledger(spark, path))).write.mode("overwrite").parquet(folder)
        days = spark.read.parquet(folder)
    return answer_periods(days)
