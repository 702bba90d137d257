"""Forecasts and scores built on the ledger.

``purchase_cost_forecast`` predicts next month's purchase unit cost per unit
and item by exponentially weighted averaging of the monthly average costs.
``count_anomaly_scores`` flags stock counts whose quantity is out of line with
the unit and item's history of implied consumption.  Both are plain
aggregations and windows over per-month or per-count rows, bounded by the
calendar per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcost.functions.columns import ratio6
from stockcost.operators.clean import purchase_lots
from stockcost.plans.analytics import implied_consumption
from stockcost.schema import read_ledger


def monthly_unit_cost(lots: DataFrame) -> DataFrame:
    """Quantity-weighted average unit cost per unit, item and month (positive
    quantities only)."""
    return (
        lots.where(F.col("quantity") > 0)
        .groupBy("unit_id", "item_id", F.trunc("business_date", "month").alias("month"))
        .agg(F.sum("quantity").alias("_q"), F.sum(F.col("quantity") * F.col("cost")).alias("_v"))
        .select("unit_id", "item_id", "month", ratio6(F.col("_v"), F.col("_q")).alias("avg_cost"))
    )


def forecast_costs(monthly: DataFrame, alpha: float = 0.5, through: str | None = None) -> DataFrame:
    """Exponentially weighted forecast of the month after the last month of all
    series (or after ``through``, using only months up to it).

    Weight of a month ``k`` months before the last observed one is
    ``(1 - alpha) ** k``."""
    if through is not None:
        monthly = monthly.where(F.col("month") <= F.lit(through).cast("date"))
    last_month = monthly.agg(F.max("month")).first()[0]
    w = Window.partitionBy("unit_id", "item_id")
    age = F.months_between(F.max("month").over(w), F.col("month"))
    weighted = monthly.withColumn("_w", F.pow(F.lit(1.0 - alpha), age))
    return weighted.groupBy("unit_id", "item_id").agg(
        F.add_months(F.lit(last_month).cast("date"), 1).alias("forecast_month"),
        (F.sum(F.col("_w") * F.col("avg_cost").cast("double")) / F.sum("_w")).alias("forecast_cost"),
        F.count(F.lit(1)).alias("months_observed"),
        F.max_by("avg_cost", "month").alias("last_month_cost"),
    )


def purchase_cost_forecast(spark: SparkSession, path: str, alpha: float = 0.5) -> DataFrame:
    """Next-month purchase unit cost per unit and item, from its history."""
    monthly = monthly_unit_cost(purchase_lots(read_ledger(spark, path)))
    return forecast_costs(monthly, alpha).select(
        "unit_id",
        "item_id",
        "forecast_month",
        F.round("forecast_cost", 6).cast("decimal(38,6)").alias("forecast_cost"),
        "months_observed",
        "last_month_cost",
    )


def robust_scores(df: DataFrame, key: list[str], column: str, name: str) -> DataFrame:
    """Add how far ``column`` is from its median within ``key``, in standard deviations.

    The spread is estimated from the median deviation, or from the mean one where
    most values are equal; it is 0 only if all are, and so is the score."""
    medians = df.groupBy(*key).agg(F.median(column).alias("_med"))
    off = df.join(medians, key).withColumn("_off", F.col(column) - F.col("_med"))
    spread = off.groupBy(*key).agg(F.median(F.abs("_off")).alias("_mad"), F.avg(F.abs("_off")).alias("_mean"))
    scale = F.when(F.col("_mad") > 0, F.col("_mad") / 0.6745).when(F.col("_mean") > 0, F.col("_mean") * 1.2533)
    return off.join(spread, key).withColumn(name, F.coalesce(F.col("_off") / scale, F.lit(0.0))).drop("_med", "_off", "_mad", "_mean")


def count_anomaly_scores(spark: SparkSession, path: str) -> DataFrame:
    """Score every stock count by how unusual it is for the unit and item.

    A count with an earlier one is scored by its implied consumption against the
    item's usual consumption at the unit, the first count by its quantity against
    the item's other counts there.  Counts that exceed what was on hand plus
    purchases (negative consumption) are flagged too."""
    key = ["unit_id", "item_id"]
    count_key = [*key, "business_date"]
    used = implied_consumption(spark, path).withColumn("_c", F.col("consumed").cast("double"))
    used = robust_scores(used, key, "_c", "_used_score").select(*count_key, (F.col("prev_quantity") + F.col("purchased")).alias("available"), "consumed", "_used_score")
    counts = read_ledger(spark, path).inventory.select(*count_key, "quantity").withColumn("_q", F.col("quantity").cast("double"))
    scored = robust_scores(counts, key, "_q", "_count_score").join(used, count_key, "left")
    return scored.select(
        "unit_id",
        "business_date",
        "item_id",
        "quantity",
        "available",
        "consumed",
        F.round(F.coalesce("_used_score", "_count_score"), 6).alias("score"),
        F.coalesce(F.col("consumed") < 0, F.lit(False)).alias("exceeds_available"),
    )
