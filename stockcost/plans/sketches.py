"""Sizing and skew checks: distinct items per unit, cost quantiles, heavy hitters.

These run before big costing jobs to size partitions and spot hot items.
Each is one aggregation whose per-key state is a fixed-size sketch (or a
single counter), merged map-side, so a hot key costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcost.operators.clean import clean_lines, purchase_lots
from stockcost.schema import COST, read_ledger


def approx_items_per_unit(spark: SparkSession, path: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct items bought per unit (HyperLogLog++ with
    relative standard deviation ``rsd``) and the exact number of lots."""
    lots = purchase_lots(read_ledger(spark, path))
    return lots.groupBy("unit_id").agg(
        F.approx_count_distinct("item_id", rsd).alias("items_estimate"),
        F.count(F.lit(1)).alias("lines"),
    )


def purchase_cost_quantiles(spark: SparkSession, path: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile purchase unit cost per
    item over lots with a positive quantity, each lot counted once.

    ``percentile_approx`` returns costs of actual lots with a rank error of at
    most ``1 / accuracy`` of the item's lots."""
    lots = purchase_lots(read_ledger(spark, path)).where(F.col("quantity") > 0)
    q = F.percentile_approx("cost", [0.5, 0.9, 0.99], accuracy)
    return lots.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "item_id",
        "lines",
        F.col("_q")[0].cast(COST).alias("p50"),
        F.col("_q")[1].cast(COST).alias("p90"),
        F.col("_q")[2].cast(COST).alias("p99"),
    )


def heavy_hitter_items(spark: SparkSession, path: str, min_share: float = 0.05) -> DataFrame:
    """Items whose share of purchase lines (exact repeats once) is at least
    ``min_share``: the keys to salt or split in big jobs.

    One pass of per-item counters combined map-side; the total is a scalar
    subquery over the same lines, so no rows are collected to the Spark driver."""
    lines = clean_lines(read_ledger(spark, path).line)
    total = lines.select(F.count(F.lit(1))).scalar()
    return (
        lines.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("lines_estimate"))
        .withColumn("share", F.col("lines_estimate") / total)
        .where(F.col("share") >= min_share)
    )
