"""Closing the stock counts: final costs, goods not yet recorded, and how often to count what."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcost.functions.columns import unit_cost2
from stockcost.operators.asof import asof
from stockcost.operators.clean import clean_headers, clean_lines, purchase_lots
from stockcost.operators.intervals import points_in_ranges
from stockcost.operators.layers import KEY, TAKEN, fifo_layers, index_lots, store_lots
from stockcost.operators.ranking import rank_all
from stockcost.operators.valuation import cost_counts
from stockcost.plans.analytics import consumption_cost
from stockcost.plans.costing import count_requests_of
from stockcost.plans.restatement import known_from
from stockcost.plans.tables import append_rows, create_tables, new_namespace
from stockcost.schema import COST, Ledger, read_ledger
from stockcost.session import store

EXCEPTIONS = "stock_count_exceptions"


def close_counts(ledger: Ledger) -> DataFrame:
    """Every stock count with its final cost, a ``status`` and the costing ``method``.

    A recorded cost stays (``recorded``).  A count with cost 0 is valued as the costing query does,
    rounded to cents, and topped up at the previous count's final cost (``valued``).  Where that gives
    no cost, or one that the column can't hold, the count stays ``open`` with cost 0.  Only items with
    an unvalued count are costed."""
    requests = count_requests_of(ledger.inventory)
    recorded = ledger.inventory.withColumnsRenamed({"business_date": "count_date", "cost": "recorded"})
    waiting = recorded.where("recorded = 0").select(*KEY, "count_date")
    index = index_lots(purchase_lots(ledger), wanted=waiting.select(*KEY).distinct())
    costs = cost_counts(index, requests.join(waiting, [*KEY, "count_date"], "left_semi"), on_error="null")
    topped = F.least(F.col("prev_quantity"), F.col("base_quantity") - F.col("_T")).cast(TAKEN)
    parts = costs.select(*KEY, "count_date", "method", "_T", "_V", "_last_cost", topped.alias("_x"))
    history = recorded.join(parts, [*KEY, "count_date"], "left").groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("count_date", "quantity", "recorded", "method", "_T", "_V", "_last_cost", "_x"))).alias("counts")
    )

    done = "array<struct<business_date:date,quantity:decimal(12,2),cost:decimal(8,2),status:string,method:string>>"
    state = f"struct<cost:decimal(8,2),done:{done}>"

    def step(before: Column, count: Column) -> Column:
        """One count per item and count date, folded in date order: each may build on the one before."""
        value = count["_V"] + count["_x"] * before["cost"]
        cost = (
            F.when(count["method"] == "last_cost", count["_last_cost"])
            .when(count["method"] == "purchases", unit_cost2(count["_V"], count["_T"]))
            .when(count["method"] == "topped_up", unit_cost2(value, count["_T"] + count["_x"]))
        )
        is_open = count["recorded"] == 0
        final = F.when(is_open, F.coalesce(cost, F.lit(0))).otherwise(count["recorded"]).cast(COST)
        status = F.when(~is_open, "recorded").when(cost.isNull(), "open").otherwise("valued")
        row = F.struct(count["count_date"], count["quantity"], final, status, F.when(is_open, count["method"]))
        return F.struct(final, F.concat(before["done"], F.array(row).cast(done))).cast(state)

    start = F.struct(F.lit(0), F.array()).cast(state)
    closed = history.select(*KEY, F.inline(F.aggregate("counts", start, step, lambda end: end["done"])))
    return closed.select("unit_id", "business_date", "item_id", "quantity", "cost", "status", "method")


def close_stock_counts(spark: SparkSession, path: str, namespace: str | None = None) -> DataFrame:
    """Value the counts that have no cost yet, write the count table with the new
    costs, and list the counts that can't be valued in an exceptions table.

    Both tables are replaced whole, so a rerun leaves them as one run would."""
    closed = store(close_counts(read_ledger(spark, path)), "closed_counts")
    ns = namespace or new_namespace(spark, "closing")
    create_tables(spark, ns)
    spark.sql(f"TRUNCATE TABLE {ns}.inventory")
    append_rows(closed, ns, "inventory")
    still_open = closed.where("status = 'open'").select("unit_id", "business_date", "item_id", "quantity", "method")
    still_open.write.mode("overwrite").format("parquet").saveAsTable(f"{ns}.{EXCEPTIONS}")
    return closed


def unrecorded_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Goods delivered before a stock count but recorded only after the day that follows
    it began: number, earliest date and value of such documents per unit and count date."""
    ledger = read_ledger(spark, path)
    counts = ledger.inventory.select("unit_id", F.col("business_date").alias("count_date")).distinct()
    first, last = F.unix_date("business_date") + 1, F.unix_date(known_from(F.col("entered_at"))) - 1
    late = clean_headers(ledger.header).where(first <= last)
    value = F.sum(F.col("quantity") * F.col("cost")).alias("value")
    values = clean_lines(ledger.line.join(late.select(F.col("header_id").alias("_late")), F.lower("header_id") == F.col("_late"), "left_semi"))
    valued = late.join(values.groupBy("header_id").agg(value), "header_id", "left")
    open_then = points_in_ranges(counts, valued, ["unit_id"], F.unix_date("count_date"), first, last)
    return open_then.groupBy("unit_id", F.col("count_date").alias("_date")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.min("business_date").alias("oldest_date"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,4)").alias("value"),
    ).withColumnRenamed("_date", "business_date")


def cycle_count_classes(spark: SparkSession, path: str, a_share: str = "0.80", b_share: str = "0.95") -> DataFrame:
    """Class every stocked item of every unit by its share of all goods used.

    Ranked by value used, the items ahead of the A limit are A, those ahead of the B limit
    B, and the rest, like items without use, C."""
    used = consumption_cost(spark, path).groupBy("unit_id", "item_id").agg(F.greatest(F.sum("used_cost"), F.lit(0)).cast("decimal(38,2)").alias("used_value"))
    ranked, total = rank_all(used, [F.desc("used_value"), F.asc("unit_id"), F.asc("item_id")], "used_value")
    whole = total.select("total").scalar()

    def below(share: str) -> Column:
        return F.col("ahead").cast("decimal(28,2)") < whole.cast("decimal(28,2)") * F.lit(Decimal(share))

    return ranked.select(
        "unit_id", "item_id", "used_value", "position",
        F.when(whole > 0, (F.col("ahead") + F.col("used_value")).cast("double") / whole.cast("double")).alias("cumulative_share"),
        F.when(F.col("used_value") == 0, "C").when(below(a_share), "A").when(below(b_share), "B").otherwise("C").alias("class"),
    )


def trace_purchase_lots(spark: SparkSession, path: str) -> DataFrame:
    """How long every purchase lot stayed in stock, by the stock counts after it, and what is left of it."""
    ledger = read_ledger(spark, path)
    index = index_lots(store_lots(purchase_lots(ledger)))
    counts = count_requests_of(ledger.inventory).select(*KEY, "count_date", "base_quantity")
    _, layers = fifo_layers(index, counts)
    stays = layers.groupBy("line_id").agg(F.max(F.struct("count_date", "taken")).alias("stay"))
    held = index.lots.where("quantity > 0").select("line_id", *KEY, "business_date", "quantity")
    lots = held.join(stays, "line_id", "left").withColumn("since", F.coalesce("stay.count_date", "business_date"))
    # Lots of one day share their lookup, so a hot item's window holds days, not lots.  A lot was last seen when
    # it came or at a count; taking all those days spares finding each lot's own one first.
    days = held.select(*KEY, F.col("business_date").alias("since")).union(counts.select(*KEY, "count_date")).distinct()
    after = asof(days, ledger.inventory, KEY, "since", "business_date", [F.col("business_date").alias("gone_by")], direction="forward")
    latest = ledger.inventory.groupBy(*KEY).agg(F.max("business_date").alias("latest"))
    left = F.when(F.col("latest") > F.col("business_date"), F.when(F.col("stay.count_date") == F.col("latest"), F.col("stay.taken")).otherwise(0))
    return (
        lots.join(after.join(latest, KEY, "left"), [*KEY, "since"], "left")
        .select("line_id", *KEY, "business_date", "quantity", F.col("stay.count_date").alias("last_in_stock"), "gone_by", left.cast(TAKEN).alias("remaining"))
    )
