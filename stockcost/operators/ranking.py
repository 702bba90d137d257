"""Positions and running sums over all rows of a table, without gathering them.

A window without a partition key sends every row to one task.  Here rows are
range-partitioned in the wanted order and stored; each partition's count and sum
give where the next one starts, and windows run inside partitions only.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcost.session import store


def rank_all(df: DataFrame, order: Sequence[Column], amount: str) -> tuple[DataFrame, DataFrame]:
    """Add ``position`` (from 1) and ``ahead``, the sum of the decimal column ``amount`` over all rows before.

    ``order`` has to tell all rows apart, so that equal amounts spread over partitions.  The second
    table has one row with the ``total`` of ``amount``, 0 for an empty table."""
    placed = store(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranked")
    # One row per partition, whatever the number of rows.
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).cast("decimal(38,2)").alias("amount")).orderBy("_part").collect()
    rows, sums = list(accumulate((p.rows for p in parts), initial=0)), list(accumulate((p.amount for p in parts), initial=Decimal(0)))
    spark = df.sparkSession
    starts = spark.createDataFrame([(p._part, n, s) for p, n, s in zip(parts, rows, sums)], "_part int, _rows long, _sum decimal(38,2)")
    within = Window.partitionBy("_part").orderBy(*order)
    earlier = F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, -1))
    ranked = placed.join(F.broadcast(starts), "_part").select(
        *df.columns,
        (F.col("_rows") + F.row_number().over(within)).alias("position"),
        (F.col("_sum") + F.coalesce(earlier, F.lit(0))).cast("decimal(38,2)").alias("ahead"),
    )
    return ranked, spark.createDataFrame([(sums[-1],)], "total decimal(38,2)")
