"""Costing jobs: FIFO unit cost for one count, many requests or the whole ledger.

Each job takes a session and the folder holding the ledger tables
(``purchase_header``, ``purchase_line``, ``inventory`` and, where used,
``work_items`` / ``cost_requests``), and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcost.operators.clean import purchase_lots
from stockcost.operators.layers import LotIndex, index_lots
from stockcost.operators.valuation import REQ_KEY, cost_counts, with_counts
from stockcost.schema import RESULT_COST, Ledger, read_ledger, read_table

DEFAULT_UNIT = 1
DEFAULT_DATE = "2024-01-01"


def _date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def count_requests_of(inventory: DataFrame) -> DataFrame:
    """Every stock count as a costing request, with its previous count.

    The previous count is a lag over the unit and item's counts, which are
    bounded by the number of count dates, not by data volume."""
    w = Window.partitionBy("unit_id", "item_id").orderBy("business_date")
    return inventory.select(
        "unit_id",
        "item_id",
        F.col("business_date").alias("count_date"),
        F.col("quantity").alias("base_quantity"),
        F.lag("business_date").over(w).alias("prev_date"),
        F.lag("quantity").over(w).alias("prev_quantity"),
        F.lag("cost").over(w).alias("prev_cost"),
    )


def cost_work_list(
    ledger: Ledger,
    work_items: DataFrame,
    unit_id: int,
    count_date: str | dt.date,
    *,
    rule: str = "ledger",
    on_error: str = "raise",
    lots: DataFrame | None = None,
) -> DataFrame:
    """FIFO cost of each work-list row at one unit and count date.

    One row per work-list row, repeats kept; NULL and unknown ids give a NULL
    cost with method ``no_purchase``.  Only the unit's lots before the date
    and of listed items are indexed; the unit and date filters reach the
    header scan."""
    d = _date(count_date)
    if lots is None:
        lots = purchase_lots(ledger, (F.col("unit_id") == unit_id) & (F.col("business_date") < d))
    else:
        lots = lots.where((F.col("unit_id") == unit_id) & (F.col("business_date") < d))
    items = work_items.where(F.col("item_id").isNotNull()).select("item_id").distinct()
    inventory = ledger.inventory.where((F.col("unit_id") == unit_id) & (F.col("business_date") <= d))
    requests = with_counts(items.select(F.lit(unit_id).alias("unit_id"), "item_id", d.alias("count_date")), inventory)
    costs = cost_counts(index_lots(lots, wanted=items), requests, rule=rule, on_error=on_error).select("item_id", "fifo_cost", "method")
    return work_items.select("item_id").join(costs, "item_id", "left").select(
        "item_id",
        F.col("fifo_cost").cast(RESULT_COST).alias("fifo_cost"),
        F.coalesce("method", F.lit("no_purchase")).alias("method"),
    )


def fifo_cost(
    spark: SparkSession,
    path: str,
    unit_id: int = DEFAULT_UNIT,
    count_date: str = DEFAULT_DATE,
    rule: str = "ledger",
    on_error: str = "raise",
) -> DataFrame:
    """FIFO unit cost of every work-list item counted at one unit on one date,
    under the costing query's rule.  Fails on over-allocated or zero-quantity
    items unless ``on_error="null"``."""
    return cost_work_list(
        read_ledger(spark, path), read_table(spark, path, "work_items"), unit_id, count_date, rule=rule, on_error=on_error
    )


def fifo_cost_period(
    spark: SparkSession,
    path: str,
    unit_id: int = DEFAULT_UNIT,
    count_date: str = DEFAULT_DATE,
    on_error: str = "null",
) -> DataFrame:
    """FIFO unit cost under the written method: purchases since the previous
    count, topped up from it, else the purchases' average.  Error branches
    give NULL costs unless ``on_error="raise"``."""
    return fifo_cost(spark, path, unit_id, count_date, rule="period", on_error=on_error)


def fifo_cost_as_known_at(
    spark: SparkSession,
    path: str,
    unit_id: int = DEFAULT_UNIT,
    count_date: str = DEFAULT_DATE,
    known_at: str = "2024-01-02 00:00:00",
    on_error: str = "raise",
) -> DataFrame:
    """FIFO cost of one count as it could be computed at ``known_at``: purchase
    documents recorded after that moment are left out, with their lines."""
    ledger = read_ledger(spark, path)
    moment = F.lit(dt.datetime.fromisoformat(known_at)).cast("timestamp_ntz")
    d = _date(count_date)
    lots = purchase_lots(
        ledger, (F.col("unit_id") == unit_id) & (F.col("business_date") < d)
    ).where(F.col("entered_at") <= moment)
    return cost_work_list(
        ledger, read_table(spark, path, "work_items"), unit_id, count_date, on_error=on_error, lots=lots
    )


def cost_request_table(ledger: Ledger, requests: DataFrame, *, rule: str = "ledger", on_error: str = "raise") -> DataFrame:
    """Answer a table of costing requests (``request_id``, ``unit_id``,
    ``count_date``, ``item_id``) in one job.

    Repeated questions are answered once and joined back, so equal requests
    get equal answers and the answer never depends on the other requests."""
    asked = requests.where(F.col("item_id").isNotNull()).select(*REQ_KEY).distinct()
    index = index_lots(purchase_lots(ledger), wanted=asked.select("unit_id", "item_id").distinct())
    costs = cost_counts(index, with_counts(asked, ledger.inventory), rule=rule, on_error=on_error)
    return requests.join(costs.select(*REQ_KEY, "fifo_cost", "method"), REQ_KEY, "left").select(
        "request_id",
        "unit_id",
        "count_date",
        "item_id",
        F.col("fifo_cost").cast(RESULT_COST).alias("fifo_cost"),
        F.coalesce("method", F.lit("no_purchase")).alias("method"),
    )


def fifo_cost_batch(spark: SparkSession, path: str, rule: str = "ledger", on_error: str = "null") -> DataFrame:
    """FIFO costs for many units and count dates in one job: one answer per
    costing request.  Error branches give NULL costs unless ``on_error="raise"``."""
    return cost_request_table(read_ledger(spark, path), read_table(spark, path, "cost_requests"), rule=rule, on_error=on_error)


def fifo_cost_batch_period(spark: SparkSession, path: str, on_error: str = "null") -> DataFrame:
    """Costing requests answered under the written method."""
    return fifo_cost_batch(spark, path, rule="period", on_error=on_error)


def all_count_costs(
    ledger: Ledger,
    *,
    rule: str = "ledger",
    on_error: str = "null",
    same_day: str = "desc",
    index: LotIndex | None = None,
) -> DataFrame:
    """FIFO cost of every stock count in the ledger, with intermediate columns.

    Columns: unit_id, item_id, count_date, fifo_cost, method, _T, _V,
    _last_cost, _last_date, base_quantity, prev_date, prev_quantity, prev_cost.
    """
    idx = index if index is not None else index_lots(purchase_lots(ledger), same_day=same_day)
    return cost_counts(idx, count_requests_of(ledger.inventory), rule=rule, on_error=on_error)


def _count_rows(costs: DataFrame) -> DataFrame:
    return costs.select(
        "unit_id",
        F.col("count_date").alias("business_date"),
        "item_id",
        F.col("base_quantity").alias("quantity"),
        F.col("fifo_cost").cast(RESULT_COST).alias("fifo_cost"),
        "method",
    )


def fifo_cost_all_counts(spark: SparkSession, path: str, on_error: str = "null") -> DataFrame:
    """Value every stock count: FIFO unit cost for each unit, count date and
    counted item, under the costing query's rule."""
    return _count_rows(all_count_costs(read_ledger(spark, path), on_error=on_error))


def fifo_cost_period_all_counts(spark: SparkSession, path: str, on_error: str = "null") -> DataFrame:
    """Value every stock count under the written method."""
    return _count_rows(all_count_costs(read_ledger(spark, path), rule="period", on_error=on_error))


def fifo_cost_all_units(
    spark: SparkSession, path: str, count_date: str = DEFAULT_DATE, on_error: str = "null"
) -> DataFrame:
    """Cost the whole work list at every unit on one count date.

    An item that cannot be costed at one unit has a NULL cost and its reason in
    ``method``; the other units keep their answers.  ``on_error="raise"`` fails instead.

    The answer has one row per unit and work-list row by definition.  Costing
    itself only runs for unit and item pairs that have lots or counts; the
    remaining pairs are ``no_purchase`` without any work."""
    ledger = read_ledger(spark, path)
    work_items = read_table(spark, path, "work_items")
    d = _date(count_date)
    items = work_items.where(F.col("item_id").isNotNull()).select("item_id").distinct()
    index = index_lots(purchase_lots(ledger, F.col("business_date") < d), wanted=items)
    inventory = ledger.inventory.where(F.col("business_date") <= d)
    pairs = (
        index.lots.select("unit_id", "item_id")
        .unionByName(inventory.join(items, "item_id", "left_semi").select("unit_id", "item_id"))
        .distinct()
    )
    requests = with_counts(pairs.withColumn("count_date", d), inventory)
    costs = cost_counts(index, requests, on_error=on_error).select("unit_id", "item_id", "fifo_cost", "method")
    units = ledger.header.select("unit_id").unionByName(ledger.inventory.select("unit_id"))
    # The answer has one row per unit and work-list row.  The distinct unit
    # ids (one per stocking unit, not per row of data) arrive as one scalar
    # array and are exploded onto each work-list row -- no join at all.
    unit_ids = units.select(F.array_sort(F.collect_set("unit_id"))).scalar()
    grid = work_items.select(F.explode(unit_ids).alias("unit_id"), "item_id")
    return grid.join(costs, ["unit_id", "item_id"], "left").select(
        "unit_id",
        "item_id",
        F.col("fifo_cost").cast(RESULT_COST).alias("fifo_cost"),
        F.coalesce("method", F.lit("no_purchase")).alias("method"),
    )
