"""Data-quality reports on the raw ledger exports.

Raw exports repeat rows, mix the letter case of document ids, carry orphan
lines and documents without lines, returns and free goods, and documents
recorded long after their business date.  These jobs find such rows before
they distort costing.  All are keyed aggregations and anti-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcost.operators.clean import clean_headers, clean_lines, purchase_lots
from stockcost.operators.layers import TAKEN
from stockcost.schema import KEYS, read_ledger, read_table


def dedupe_purchase_headers(spark: SparkSession, path: str) -> DataFrame:
    """Clean purchase documents: one row per document, id in lower case."""
    return clean_headers(read_ledger(spark, path).header)


def dedupe_purchase_lines(spark: SparkSession, path: str) -> DataFrame:
    """Clean purchase lines: one row per line, ids in lower case."""
    return clean_lines(read_ledger(spark, path).line)


def orphan_purchase_lines(spark: SparkSession, path: str) -> DataFrame:
    """Purchase lines whose document is unknown; they never enter costing."""
    ledger = read_ledger(spark, path)
    ids = ledger.header.select(F.lower("header_id").alias("header_id"))
    return clean_lines(ledger.line).join(ids, "header_id", "left_anti").select(
        "line_id", "header_id", "item_id", "quantity", "cost"
    )


def headers_without_lines(spark: SparkSession, path: str) -> DataFrame:
    """Purchase documents that have no lines."""
    ledger = read_ledger(spark, path)
    ids = ledger.line.select(F.lower("header_id").alias("header_id"))
    return clean_headers(ledger.header).join(ids, "header_id", "left_anti")


def counts_without_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Stock counts of items never bought at the unit before the count date,
    which costing cannot price from purchases."""
    ledger = read_ledger(spark, path)
    first = purchase_lots(ledger).groupBy("unit_id", "item_id").agg(F.min("business_date").alias("_first"))
    return (
        ledger.inventory.join(first, ["unit_id", "item_id"], "left")
        .where(F.col("_first").isNull() | (F.col("_first") >= F.col("business_date")))
        .select("unit_id", "business_date", "item_id", "quantity")
    )


def purchases_without_counts(spark: SparkSession, path: str) -> DataFrame:
    """Unit and item pairs that were bought but never counted."""
    ledger = read_ledger(spark, path)
    counted = ledger.inventory.select("unit_id", "item_id")
    return (
        purchase_lots(ledger)
        .groupBy("unit_id", "item_id")
        .agg(
            F.count(F.lit(1)).alias("lots"),
            F.sum("quantity").cast(TAKEN).alias("quantity"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
        )
        .join(counted, ["unit_id", "item_id"], "left_anti")
    )


def unusual_lots(spark: SparkSession, path: str) -> DataFrame:
    """Lots that can break or distort FIFO costing: returns, zero quantities
    and free goods.  A lot failing two tests gives two rows."""
    lots = purchase_lots(read_ledger(spark, path))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("quantity") < 0, F.lit("negative_quantity")),
            F.when(F.col("quantity") == 0, F.lit("zero_quantity")),
            F.when(F.col("cost") == 0, F.lit("zero_cost")),
        )
    )
    return lots.select(
        "line_id", F.explode(reasons).alias("reason"), "unit_id", "business_date", "item_id", "quantity", "cost"
    )


def late_documents(spark: SparkSession, path: str) -> DataFrame:
    """Purchase documents recorded after a later stock count at their unit had
    already been taken; such documents change valuations after the fact.

    The next count date comes from the units' distinct count dates, which
    are bounded by the calendar."""
    ledger = read_ledger(spark, path)
    count_dates = ledger.inventory.select("unit_id", "business_date").distinct()
    return late_against(clean_headers(ledger.header), count_dates)


def next_count_by_day(count_dates: DataFrame) -> DataFrame:
    """For each unit and day from its first to its last count date, the next
    count date strictly after that day.

    Built from the units' distinct count dates, so its size is bounded by
    units x calendar days, whatever the number of documents; a window over the
    count dates of one unit is bounded the same way."""
    w = Window.partitionBy("unit_id").orderBy("business_date")
    spans = count_dates.select(
        "unit_id", F.lag("business_date").over(w).alias("_from"), F.col("business_date").alias("next_count")
    ).where(F.col("_from").isNotNull())
    return spans.select(
        "unit_id",
        F.explode(F.sequence(F.col("_from"), F.date_sub("next_count", 1))).alias("business_date"),
        "next_count",
    )


def late_against(headers: DataFrame, count_dates: DataFrame) -> DataFrame:
    """Late documents among ``headers`` given the units' count dates.

    The next count after a document's date is an equi-join on unit and day
    with ``next_count_by_day`` (documents dated before a unit's first count
    take that first count), so no task ever holds one unit's documents."""
    first = count_dates.groupBy("unit_id").agg(F.min("business_date").alias("_first"))
    found = (
        headers.join(next_count_by_day(count_dates), ["unit_id", "business_date"], "left")
        .join(first, "unit_id", "left")
        .withColumn(
            "next_count",
            F.when(F.col("business_date") < F.col("_first"), F.col("_first")).otherwise(F.col("next_count")),
        )
    )
    entered = F.to_date("entered_at")
    return found.where(F.col("next_count").isNotNull() & (entered > F.col("next_count"))).select(
        "header_id",
        "unit_id",
        "business_date",
        "entered_at",
        "next_count",
        F.datediff(entered, F.col("next_count")).cast("int").alias("days_late"),
    )


def duplicate_cost_requests(spark: SparkSession, path: str) -> DataFrame:
    """Costing requests per question: how often it was asked, the first
    request, and whether a count exists to answer it."""
    requests = read_table(spark, path, "cost_requests")
    counts = read_ledger(spark, path).inventory.select(
        "unit_id", F.col("business_date").alias("count_date"), "item_id", F.lit(True).alias("counted")
    )
    return (
        requests.groupBy("unit_id", "count_date", "item_id")
        .agg(F.count(F.lit(1)).alias("requests"), F.min("request_id").alias("first_request_id"))
        .join(counts, ["unit_id", "count_date", "item_id"], "left")
        .select(
            "unit_id", "count_date", "item_id", "requests", "first_request_id",
            F.coalesce("counted", F.lit(False)).alias("counted"),
        )
    )


def _null_required(df: DataFrame, name: str) -> DataFrame:
    any_null = None
    for c in df.columns:
        test = F.col(c).isNull()
        any_null = test if any_null is None else (any_null | test)
    return df.select(F.lit(name).alias("table_name"), F.lit("null_required").alias("check"), any_null.alias("_bad"))


def _duplicate_key(df: DataFrame, name: str, key_cols: list[str]) -> DataFrame:
    keyed = df.select(*[F.lower(c).alias(c) if c.endswith("_id") and c in ("header_id", "line_id") else F.col(c) for c in key_cols])
    # Nearly all keys differ, so counting them before the shuffle would only fill each reader's memory with its whole file.
    per_key = keyed.repartition(*key_cols).groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.select(
        F.lit(name).alias("table_name"),
        F.lit("duplicate_key").alias("check"),
        F.when(F.col("_n") > 1, F.col("_n")).otherwise(F.lit(0)).alias("_rows"),
    )


def validate_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the raw ledger that break the source schema: NULLs in required
    columns, repeated keys (ids case-folded, every row of a repeated key
    counted), orphan lines and non-positive quantities.  One row per table and
    check, also when nothing is wrong."""
    ledger = read_ledger(spark, path)
    tables = {"purchase_header": ledger.header, "purchase_line": ledger.line, "inventory": ledger.inventory}

    flags = []
    for name, df in tables.items():
        flags.append(_null_required(df, name).select("table_name", "check", F.col("_bad").cast("long").alias("_rows")))
        flags.append(_duplicate_key(df, name, KEYS[name]))
    ids = ledger.header.select(F.lower("header_id").alias("_h")).distinct()
    orphan = (
        ledger.line.select(F.lower("header_id").alias("_h"))
        .join(ids, "_h", "left_anti")
        .select(F.lit("purchase_line").alias("table_name"), F.lit("orphan_line").alias("check"), F.lit(1).cast("long").alias("_rows"))
    )
    flags.append(orphan)
    for name in ("purchase_line", "inventory"):
        flags.append(
            tables[name].select(
                F.lit(name).alias("table_name"),
                F.lit("non_positive_quantity").alias("check"),
                (F.col("quantity") <= 0).cast("long").alias("_rows"),
            )
        )
    found = flags[0]
    for f in flags[1:]:
        found = found.unionByName(f)
    found = found.groupBy("table_name", "check").agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("bad_rows"))

    # Every table and check appears, with 0 when no row failed.
    checks = [(t, c) for t in tables for c in ("null_required", "duplicate_key")]
    checks += [("purchase_line", "orphan_line"), ("purchase_line", "non_positive_quantity"), ("inventory", "non_positive_quantity")]
    expected = spark.createDataFrame(checks, "table_name string, check string")
    return expected.join(found, ["table_name", "check"], "left").select(
        "table_name", "check", F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows")
    )
