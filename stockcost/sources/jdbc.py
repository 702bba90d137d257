"""The ledger in a relational database, under the source system's names.

``write_jdbc`` copies the cleaned ledger to tables ``PurchaseHeader``,
``PurchaseLine``, ``Inventory`` and ``ItemsToCalcCost`` with the source
column names and decimal precision.  ``read_jdbc`` reads them back into the
lake schema; the large tables are read in parallel ranges of an integer
column, bounded by a query for its minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcost.schema import SCHEMAS

# Lake table -> (database table, {lake column: database column}).
SOURCE_NAMES: dict[str, tuple[str, dict[str, str]]] = {
    "purchase_header": ("PurchaseHeader", {"header_id": "PurchaseHeaderID", "unit_id": "UnitID", "business_date": "BusinessDate"}),
    "purchase_line": (
        "PurchaseLine",
        {"line_id": "PurchaseLineID", "header_id": "PurchaseHeaderID", "item_id": "ItemID", "quantity": "Quantity", "cost": "Cost"},
    ),
    "inventory": (
        "Inventory",
        {"unit_id": "UnitID", "business_date": "BusinessDate", "item_id": "ItemID", "quantity": "Quantity", "cost": "Cost"},
    ),
    "work_items": ("ItemsToCalcCost", {"item_id": "ItemID"}),
}

# Integer column each table is split on for parallel reads.
SPLIT_COLUMNS = {"purchase_header": "UnitID", "purchase_line": "ItemID", "inventory": "UnitID", "work_items": "ItemID"}

_DB_TYPES = {"decimal(12,2)": "DECIMAL(12,2)", "decimal(8,2)": "DECIMAL(8,2)"}


def write_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None) -> None:
    """Write lake tables to the database under the source names (replacing them)."""
    for name, df in tables.items():
        db_table, columns = SOURCE_NAMES[name]
        out = df.select(*[F.col(lake).alias(db) for lake, db in columns.items()])
        types = ", ".join(
            f"{columns[f.name]} {_DB_TYPES[f.dataType.simpleString()]}"
            for f in SCHEMAS[name].fields
            if f.name in columns and f.dataType.simpleString() in _DB_TYPES
        )
        writer = out.write.mode("overwrite").option("truncate", "false")
        if types:
            writer = writer.option("createTableColumnTypes", types)
        writer.jdbc(url, db_table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, name: str, partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read one table back into the lake schema in ``partitions`` parallel
    ranges of its split column."""
    db_table, columns = SOURCE_NAMES[name]
    props = properties or {}
    split = SPLIT_COLUMNS[name]
    bounds = spark.read.jdbc(url, f"(SELECT MIN({split}) AS lo, MAX({split}) AS hi FROM {db_table}) b", properties=props).first()
    if bounds is None or bounds[0] is None:
        df = spark.read.jdbc(url, db_table, properties=props)
    else:
        df = spark.read.jdbc(
            url, db_table, column=split, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
            numPartitions=partitions, properties=props,
        )
    schema = SCHEMAS[name]
    return df.select(*[F.col(db).cast(schema[lake].dataType).alias(lake) for lake, db in columns.items()])
