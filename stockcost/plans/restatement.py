"""Counts whose FIFO cost changed once late-recorded documents were included.

A count dated ``D`` is valued "then" with the documents recorded by the end of
``D`` (``entered_at`` up to ``D + 1`` at midnight) and "now" with all of them.
A lot known from date ``known_from`` -- the first count date whose cut-off
includes it -- is missing from the "then" valuation of counts dated after the
lot and before ``known_from``.  Only counts with such missing lots can
differ, and the pairs (count, missing lot) are few: a late lot pairs with the
counts inside its lateness window only.

For those counts the FIFO walk is corrected exactly instead of re-run over the
history: with ``X(l)`` the quantity of missing lots newer than lot ``l``,
``l`` is kept "then" when ``S(l) + X(l) > total(D) - B`` (see
``stockcost.operators.layers``).  So the lots that explain the count and the
missing positive quantity together hold all that is kept then or now, and one
running sum over them gives both costs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcost.functions.columns import null_safe_differs
from stockcost.operators.clean import purchase_lots
from stockcost.operators.intervals import points_in_ranges
from stockcost.operators.layers import KEY, RUN, TAKEN, VALUE, index_lots, newest_lots, store_lots
from stockcost.operators.valuation import ledger_branches
from stockcost.plans.costing import count_requests_of
from stockcost.schema import RESULT_COST, read_ledger
from stockcost.session import store

REQ = ["unit_id", "item_id", "count_date"]


def known_from(entered_at: Column) -> Column:
    """The first count date whose cut-off (next midnight) includes a document
    recorded at ``entered_at``."""
    shifted = entered_at - F.expr("INTERVAL 1 DAY")
    day = F.to_date(shifted)
    return F.when(shifted == F.to_timestamp(day).cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def restatement_after_late_documents(spark: SparkSession, path: str) -> DataFrame:
    """Counts whose FIFO cost or method as computed the day after the count
    differs from the cost with every document included."""
    ledger = read_ledger(spark, path)
    lots = store_lots(purchase_lots(ledger), "entered_at")
    counts = count_requests_of(ledger.inventory)

    # Each late lot is missing at the counts dated inside its lateness window.
    gaps = lots.select(
        *KEY,
        F.col("quantity").alias("_miss_q"),
        (F.unix_date("business_date") + 1).alias("_from"),
        (F.unix_date(known_from(F.col("entered_at"))) - 1).alias("_to"),
    ).where("_from <= _to")
    missing = points_in_ranges(counts.select(*REQ), gaps, KEY, F.unix_date("count_date"), F.col("_from"), F.col("_to"))
    per_count = missing.groupBy(*REQ).agg(
        F.sum(F.greatest(F.col("_miss_q"), F.lit(0))).alias("_x_pos"),
        (F.count(F.lit(1)) + 1).alias("_x_n"),
    )
    affected = store(counts.join(per_count, REQ).withColumn("_reach", (F.col("base_quantity") + F.col("_x_pos")).cast(RUN)), "restated_counts")

    # The newest lot known then is among the newest (missing + 1) ones.
    positions, reached = newest_lots(index_lots(lots), affected, "_reach", "_x_n", ["entered_at"])
    newest_first = Window.partitionBy(*REQ).orderBy(F.desc("_r")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = known_from(F.col("entered_at")) > F.col("count_date")
    newer = F.coalesce(F.sum(F.when(late, F.col("quantity"))).over(newest_first), F.lit(0))
    ahead = F.col("_total") - F.col("_s")
    reached = reached.withColumns({"_late": late, "_now": ahead.cast(RUN), "_then": (ahead - newer).cast(RUN)})

    def sums(before: str, known: Column) -> list[Column]:
        kept = known & (F.col(before) < F.col("base_quantity"))
        taken = F.when(kept, F.least(F.col("quantity"), F.col("base_quantity") - F.col(before)).cast(TAKEN))
        return [F.sum(taken).cast(TAKEN).alias(f"_T{before}"), F.sum(taken * F.col("cost")).cast(VALUE).alias(f"_V{before}")]

    explained = reached.groupBy(*REQ).agg(
        *sums("_now", F.lit(True)),
        *sums("_then", ~F.col("_late")),
        F.max_by("cost", F.when(~F.col("_late"), F.col("_r"))).alias("_last_cost_then"),
    )
    both = positions.withColumnRenamed("_last_cost", "_last_cost_now").join(explained, REQ, "left")
    method, cost = ledger_branches()
    for at in ("then", "now"):
        both = both.withColumns({"_T": F.col(f"_T_{at}"), "_V": F.col(f"_V_{at}"), "_last_cost": F.col(f"_last_cost_{at}")})
        both = both.withColumns({f"cost_{at}": cost.cast(RESULT_COST), f"method_{at}": method})
    return both.where(
        null_safe_differs(F.col("cost_then"), F.col("cost_now")) | null_safe_differs(F.col("method_then"), F.col("method_now"))
    ).select(
        "unit_id", F.col("count_date").alias("business_date"), "item_id", "cost_then", "method_then", "cost_now", "method_now"
    )
