"""Declared schemas of the ledger tables and the bundle that carries them.

Schemas are fixed, never inferred.  Raw exports may carry NULLs, repeated rows
and ids in mixed letter case; the managed tables hold cleaned rows with
lower-case document ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUANTITY = T.DecimalType(12, 2)
COST = T.DecimalType(8, 2)
RESULT_COST = T.DecimalType(38, 6)
SUM_QUANTITY = T.DecimalType(22, 2)
SUM_VALUE = T.DecimalType(38, 4)

PURCHASE_HEADER = T.StructType([
    T.StructField("header_id", T.StringType()),
    T.StructField("unit_id", T.IntegerType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("entered_at", T.TimestampNTZType()),
])

PURCHASE_LINE = T.StructType([
    T.StructField("line_id", T.StringType()),
    T.StructField("header_id", T.StringType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("quantity", QUANTITY),
    T.StructField("cost", COST),
])

INVENTORY = T.StructType([
    T.StructField("unit_id", T.IntegerType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("quantity", QUANTITY),
    T.StructField("cost", COST),
])

COST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("unit_id", T.IntegerType()),
    T.StructField("count_date", T.DateType()),
    T.StructField("item_id", T.IntegerType()),
])

WORK_ITEMS = T.StructType([T.StructField("item_id", T.IntegerType())])

WORK_ITEM_ADDS = T.StructType([
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("item_id", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "purchase_header": PURCHASE_HEADER,
    "purchase_line": PURCHASE_LINE,
    "inventory": INVENTORY,
    "cost_requests": COST_REQUESTS,
    "work_items": WORK_ITEMS,
    "work_item_adds": WORK_ITEM_ADDS,
}

# Keys of the managed tables, as declared by the source system's DDL.
KEYS: dict[str, list[str]] = {
    "purchase_header": ["header_id"],
    "purchase_line": ["line_id"],
    "inventory": ["unit_id", "business_date", "item_id"],
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one ledger table from ``{path}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Ledger:
    """The purchase documents, their lines and the stock counts."""

    header: DataFrame
    line: DataFrame
    inventory: DataFrame


def read_ledger(spark: SparkSession, path: str) -> Ledger:
    """Read the three ledger tables of a folder as raw exports."""
    return Ledger(
        read_table(spark, path, "purchase_header"),
        read_table(spark, path, "purchase_line"),
        read_table(spark, path, "inventory"),
    )
