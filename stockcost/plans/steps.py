"""The costing of one count, step by step.

Each job exposes one intermediate of the FIFO costing at unit ``U`` on count
date ``D`` (defaults: unit 1, 2024-01-01): the lots, the base quantity, the
newest-first running total, the kept layers and their totals, the fallbacks
(last purchase cost, previous count) and the branch results.  They are the
building blocks an analyst checks when one valuation looks wrong, and each is computed
with the same engine as the full costing jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcost.functions.columns import ratio6
from stockcost.operators.clean import purchase_lots as build_lots
from stockcost.operators.layers import TAKEN, VALUE, fifo_layers as engine_layers
from stockcost.operators.layers import index_lots, layer_sums, lot_positions
from stockcost.plans.costing import DEFAULT_DATE, DEFAULT_UNIT, _date, count_requests_of
from stockcost.schema import Ledger, read_ledger

KEYS = ["unit_id", "item_id", "count_date"]


def _unit_lots(ledger: Ledger, unit_id: int, count_date: str) -> DataFrame:
    d = _date(count_date)
    return build_lots(ledger, (F.col("unit_id") == unit_id) & (F.col("business_date") < d))


def _unit_counts(ledger: Ledger, unit_id: int, count_date: str) -> DataFrame:
    """The counts at the unit on the date as costing requests, with the
    previous count of each item."""
    d = _date(count_date)
    inv = ledger.inventory.where((F.col("unit_id") == unit_id) & (F.col("business_date") <= d))
    return count_requests_of(inv).where(F.col("count_date") == d)


def _layers(ledger: Ledger, unit_id: int, count_date: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    requests = _unit_counts(ledger, unit_id, count_date)
    lots = _unit_lots(ledger, unit_id, count_date).join(requests.select("item_id"), "item_id", "left_semi")
    positions, layers = engine_layers(index_lots(lots), requests)
    return requests, positions, layers


def purchase_lots(spark: SparkSession, path: str, unit_id: int = DEFAULT_UNIT, count_date: str = DEFAULT_DATE) -> DataFrame:
    """The unit's purchase lots dated before the count date: each line with
    its document's date, ids lower-cased; returns and zero quantities kept."""
    return _unit_lots(read_ledger(spark, path), unit_id, count_date).select(
        "line_id", "header_id", "item_id", "business_date", "quantity", "cost"
    )


def count_on_date(spark: SparkSession, path: str, unit_id: int = DEFAULT_UNIT, count_date: str = DEFAULT_DATE) -> DataFrame:
    """The quantity counted at the unit on the count date, per item: the base
    quantity the lots must explain."""
    inv = read_ledger(spark, path).inventory
    return inv.where((F.col("unit_id") == unit_id) & (F.col("business_date") == _date(count_date))).select(
        "item_id", F.col("quantity").alias("base_quantity")
    )


def running_quantity(spark: SparkSession, path: str, unit_id: int = DEFAULT_UNIT, count_date: str = DEFAULT_DATE) -> DataFrame:
    """Every lot of a counted item with the base quantity and the running
    total of lot quantities, newest first.

    The running total is the quantity before the date less the oldest-first
    running sum before the lot, so it needs no window over the item's whole
    history."""
    ledger = read_ledger(spark, path)
    requests = _unit_counts(ledger, unit_id, count_date)
    lots = _unit_lots(ledger, unit_id, count_date).join(requests.select("item_id"), "item_id", "left_semi")
    index = index_lots(lots)
    positions = lot_positions(index, requests).select("unit_id", "item_id", "base_quantity", "_total")
    return index.ranked.join(positions, ["unit_id", "item_id"]).select(
        "line_id",
        "item_id",
        "business_date",
        "quantity",
        "cost",
        "base_quantity",
        (F.col("_total") - F.col("_s") + F.col("quantity")).cast(TAKEN).alias("running_quantity"),
    )


def fifo_layers(spark: SparkSession, path: str, unit_id: int = DEFAULT_UNIT, count_date: str = DEFAULT_DATE) -> DataFrame:
    """The lots still in stock at the count with the quantity each
    contributes; the oldest kept lot is trimmed."""
    _, _, layers = _layers(read_ledger(spark, path), unit_id, count_date)
    return layers.select(
        "line_id", "item_id", F.col("lot_date").alias("business_date"), "cost", "base_quantity", "taken"
    )


def _totals(ledger: Ledger, unit_id: int, count_date: str) -> DataFrame:
    requests, _, layers = _layers(ledger, unit_id, count_date)
    return layer_sums(layers, KEYS).join(requests, KEYS).select(
        "item_id",
        "base_quantity",
        F.col("_T").alias("total_quantity"),
        F.col("_V").alias("total_value"),
        "prev_date",
        "prev_quantity",
        "prev_cost",
    )


def layer_totals(spark: SparkSession, path: str, unit_id: int = DEFAULT_UNIT, count_date: str = DEFAULT_DATE) -> DataFrame:
    """Per counted item with kept lots: the quantity and exact value they explain."""
    return _totals(read_ledger(spark, path), unit_id, count_date).select(
        "item_id", "base_quantity", "total_quantity", F.col("total_value").cast(VALUE).alias("total_value")
    )


def last_purchase_cost(spark: SparkSession, path: str, unit_id: int = DEFAULT_UNIT, count_date: str = DEFAULT_DATE) -> DataFrame:
    """Per item, the newest purchase before the count date at the unit: its
    date and unit cost.  A keyed aggregation, combined map-side."""
    lots = _unit_lots(read_ledger(spark, path), unit_id, count_date)
    newest = F.max_by(F.struct("business_date", "cost"), F.struct("business_date", "line_id"))
    return lots.groupBy("item_id").agg(newest.alias("_n")).select(
        "item_id", F.col("_n.business_date").alias("last_date"), F.col("_n.cost").alias("last_cost")
    )


def previous_count(spark: SparkSession, path: str, unit_id: int = DEFAULT_UNIT, count_date: str = DEFAULT_DATE) -> DataFrame:
    """Per item, the latest stock count at the unit strictly before the count date."""
    inv = read_ledger(spark, path).inventory
    latest = F.max_by(F.struct("business_date", "quantity", "cost"), "business_date")
    return (
        inv.where((F.col("unit_id") == unit_id) & (F.col("business_date") < _date(count_date)))
        .groupBy("item_id")
        .agg(latest.alias("_p"))
        .select(
            "item_id",
            F.col("_p.business_date").alias("prev_date"),
            F.col("_p.quantity").alias("prev_quantity"),
            F.col("_p.cost").alias("prev_cost"),
        )
    )


def covered_cost(spark: SparkSession, path: str, unit_id: int = DEFAULT_UNIT, count_date: str = DEFAULT_DATE) -> DataFrame:
    """FIFO cost of items whose counted stock the kept lots explain exactly."""
    t = _totals(read_ledger(spark, path), unit_id, count_date)
    return t.where(F.col("total_quantity") == F.col("base_quantity")).select(
        "item_id", ratio6(F.col("total_value"), F.col("total_quantity")).alias("fifo_cost")
    )


def topped_up_cost(spark: SparkSession, path: str, unit_id: int = DEFAULT_UNIT, count_date: str = DEFAULT_DATE) -> DataFrame:
    """FIFO cost of items whose lots fall short of the count, the rest filled
    from the previous count."""
    t = _totals(read_ledger(spark, path), unit_id, count_date)
    x = F.least(F.col("prev_quantity"), F.col("base_quantity") - F.col("total_quantity")).cast(TAKEN)
    return (
        t.where((F.col("total_quantity") < F.col("base_quantity")) & F.col("prev_date").isNotNull())
        .withColumn("topped_up", x)
        .select(
            "item_id",
            "topped_up",
            ratio6(
                F.col("total_value") + F.col("topped_up") * F.col("prev_cost"),
                F.col("total_quantity") + F.col("topped_up"),
            ).alias("fifo_cost"),
        )
    )


def over_allocations(spark: SparkSession, path: str, unit_id: int = DEFAULT_UNIT, count_date: str = DEFAULT_DATE) -> DataFrame:
    """Items whose kept lots explain more than was counted; only returns
    (negative purchase quantities) can cause it."""
    t = _totals(read_ledger(spark, path), unit_id, count_date)
    return t.where(F.col("total_quantity") > F.col("base_quantity")).select(
        "item_id",
        "base_quantity",
        "total_quantity",
        (F.col("total_quantity") - F.col("base_quantity")).cast(TAKEN).alias("excess"),
    )
