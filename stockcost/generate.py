"""Generate a bulk ledger for load and scale tests.

One purchase document per unit and day, one line per item, an opening count
that copies the day before the period and a closing count at the end.  Every
row is derived from ``spark.range`` by integer arithmetic -- no joins -- and
every value is hashed from ``(seed, unit, date, item)``, so the output does
not depend on partitioning and two runs with one seed are identical.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcost.schema import COST, QUANTITY


def _guid(*parts: Column) -> Column:
    h = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    return F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def _div(col: Column, n: int) -> Column:
    """Integer division of a non-negative id."""
    return F.floor(col / F.lit(n)).cast("long")


def _draw(low: int, high: int, *parts: Column) -> Column:
    """Uniform integer in ``[low, high]`` hashed from ``parts``."""
    return F.lit(low) + F.pmod(F.xxhash64(*parts), F.lit(high - low + 1))


def generate_purchases(
    spark: SparkSession,
    units: int,
    items: int,
    start: dt.date,
    end: dt.date,
    decimal_quantity: bool = False,
    decimal_cost: bool = False,
    seed: int = 0,
    unit_offset: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Documents and lines: one document per unit and day in
    ``[start - 1 day, end)``, one line per item.  Quantities are 10 to 100 and
    costs 5 to 100, whole or to two places."""
    days = (end - start).days + 1
    first = start - dt.timedelta(days=1)
    docs = spark.range(units * days).select(
        (_div(F.col("id"), days) + 1 + unit_offset).cast("int").alias("unit_id"),
        F.date_add(F.lit(first), (F.col("id") % days).cast("int")).alias("business_date"),
    )
    headers = docs.select(
        _guid(F.lit(seed), F.col("unit_id"), F.col("business_date")).alias("header_id"),
        "unit_id",
        "business_date",
        F.col("business_date").cast("timestamp_ntz").alias("entered_at"),
    )
    rows = spark.range(units * days * items).select(
        (_div(F.col("id"), days * items) + 1 + unit_offset).cast("int").alias("unit_id"),
        F.date_add(F.lit(first), (_div(F.col("id"), items) % days).cast("int")).alias("business_date"),
        (F.col("id") % items + 1).cast("int").alias("item_id"),
    )
    key = (F.lit(seed), F.col("unit_id"), F.col("business_date"), F.col("item_id"))
    q_scale = 100 if decimal_quantity else 1
    c_scale = 100 if decimal_cost else 1
    lines = rows.select(
        _guid(*key).alias("line_id"),
        _guid(F.lit(seed), F.col("unit_id"), F.col("business_date")).alias("header_id"),
        "item_id",
        (_draw(10 * q_scale, 100 * q_scale, *key, F.lit("q")) / q_scale).cast(QUANTITY).alias("quantity"),
        (_draw(5 * c_scale, 100 * c_scale, *key, F.lit("c")) / c_scale).cast(COST).alias("cost"),
        "unit_id",
        "business_date",
    )
    return headers, lines.drop("unit_id", "business_date")


def generate_counts(
    spark: SparkSession, units: int, items: int, start: dt.date, end: dt.date,
    decimal_quantity: bool = False, decimal_cost: bool = False, seed: int = 0, unit_offset: int = 0,
    closing_quantity: int = 1000,
) -> DataFrame:
    """The opening count on ``start`` copies the lines of the day before; the
    closing count on ``end`` is ``closing_quantity`` at cost 0 (not valued)."""
    first = start - dt.timedelta(days=1)
    per = spark.range(units * items).select(
        (_div(F.col("id"), items) + 1 + unit_offset).cast("int").alias("unit_id"),
        (F.col("id") % items + 1).cast("int").alias("item_id"),
    )
    key = (F.lit(seed), F.col("unit_id"), F.lit(first), F.col("item_id"))
    q_scale = 100 if decimal_quantity else 1
    c_scale = 100 if decimal_cost else 1
    opening = per.select(
        "unit_id",
        F.lit(start).alias("business_date"),
        "item_id",
        (_draw(10 * q_scale, 100 * q_scale, *key, F.lit("q")) / q_scale).cast(QUANTITY).alias("quantity"),
        (_draw(5 * c_scale, 100 * c_scale, *key, F.lit("c")) / c_scale).cast(COST).alias("cost"),
    )
    closing = per.select(
        "unit_id",
        F.lit(end).alias("business_date"),
        "item_id",
        F.lit(closing_quantity).cast(QUANTITY).alias("quantity"),
        F.lit(0).cast(COST).alias("cost"),
    )
    return opening.unionByName(closing)


def generate_items(spark: SparkSession, items: int, seed: int = 0) -> DataFrame:
    """The work list ``1..items`` in a shuffled, repeatable order."""
    return spark.range(1, items + 1).select(F.col("id").cast("int").alias("item_id")).orderBy(
        F.xxhash64(F.lit(seed), F.col("item_id"))
    )
