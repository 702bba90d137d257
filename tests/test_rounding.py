"""Costs and values are rounded half-up once, from the exact result."""

from decimal import Decimal

from pyspark.sql import functions as F

from stockcost.functions.columns import money2, ratio6, stock_value


def test_quotient_is_rounded_once(spark):
    row = spark.range(1).select(
        F.lit(Decimal("19274.8186")).cast("decimal(31,4)").alias("value"), F.lit(Decimal("476.72")).cast("decimal(22,2)").alias("quantity")
    )
    assert row.select(ratio6(F.col("value"), F.col("quantity"))).first()[0] == Decimal("40.432158")


def test_value_is_rounded_once(spark):
    # 0.01 * 0.499999 is just below half a cent.
    row = spark.range(1).select(F.lit(Decimal("0.01")).cast("decimal(12,2)").alias("q"), F.lit(Decimal("0.499999")).cast("decimal(38,6)").alias("c"))
    assert row.select(money2(stock_value(F.col("q"), F.col("c")))).first()[0] == Decimal("0.00")
