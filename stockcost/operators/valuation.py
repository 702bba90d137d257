"""FIFO unit cost of counted stock: the costing branches on top of the layers.

Two rules are supported.

``ledger`` (default), the rule of the source system's costing query.  Lots are
all purchases before the count date.  With no kept lot the cost is the newest
lot's cost (``last_cost``; ``no_purchase`` when there is none).  When the kept
lots explain the count exactly the cost is their weighted average
(``purchases``).  More than the count (only returns can cause it) is
``over_allocated``.  A shortfall is topped up from the previous count
(``topped_up``), or left NULL without one (``no_prior_count``).

``period``, the written method.  Only lots after the previous count are
walked.  A missing or non-positive count, or neither a kept lot nor a previous
count, takes the newest lot's cost of any age.  A shortfall is topped up from
the previous count when there is one, else the lots' average is used
(``purchases_short``).

A zero denominator is reported as ``zero_quantity``.  By default the job fails
on ``over_allocated`` and ``zero_quantity`` rows, as the source query does;
``on_error="null"`` returns them with a NULL cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcost.functions.columns import ratio6
from stockcost.operators.asof import asof
from stockcost.operators.layers import TAKEN, LotIndex, explained
from stockcost.schema import RESULT_COST

REQ_KEY = ["unit_id", "item_id", "count_date"]
ERROR_METHODS = ("over_allocated", "zero_quantity")


def with_counts(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Attach the count on the request date (``base_quantity``) and the latest
    earlier count (``prev_date``, ``prev_quantity``, ``prev_cost``)."""
    counts = inventory.select(
        "unit_id",
        "item_id",
        F.col("business_date").alias("count_date"),
        F.col("quantity").alias("base_quantity"),
    )
    with_base = requests.join(counts, REQ_KEY, "left")
    return asof(
        with_base,
        inventory,
        ["unit_id", "item_id"],
        "count_date",
        "business_date",
        [
            F.col("business_date").alias("prev_date"),
            F.col("quantity").alias("prev_quantity"),
            F.col("cost").alias("prev_cost"),
        ],
        direction="backward",
        strict=True,
    )


def ledger_branches() -> tuple[Column, Column]:
    """Method and cost under the costing query's rule, from ``_T``, ``_V``,
    ``_last_cost``, ``base_quantity`` and the previous count's columns."""
    T, V, B = F.col("_T"), F.col("_V"), F.col("base_quantity")
    has_prev = F.col("prev_date").isNotNull()
    x = F.least(F.col("prev_quantity"), B - T).cast(TAKEN)
    method = (
        F.when(T.isNull(), F.when(F.col("_last_cost").isNotNull(), "last_cost").otherwise("no_purchase"))
        .when(T == B, F.when(T == 0, "zero_quantity").otherwise("purchases"))
        .when(T > B, "over_allocated")
        .when(~has_prev, "no_prior_count")
        .when(T + x == 0, "zero_quantity")
        .otherwise("topped_up")
    )
    cost = (
        F.when(method == "last_cost", F.col("_last_cost").cast(RESULT_COST))
        .when(method == "purchases", ratio6(V, T))
        .when(method == "topped_up", ratio6(V + x * F.col("prev_cost"), T + x))
    )
    return method, cost


def period_branches() -> tuple[Column, Column]:
    """Method and cost under the written method, from the same columns."""
    T = F.coalesce(F.col("_T"), F.lit(0).cast(TAKEN))
    V = F.coalesce(F.col("_V"), F.lit(0).cast("decimal(38,4)"))
    B = F.col("base_quantity")
    has_prev = F.col("prev_date").isNotNull()
    x = F.least(F.col("prev_quantity"), B - T).cast(TAKEN)
    fallback = B.isNull() | (B <= 0) | (F.col("_T").isNull() & ~has_prev)
    method = (
        F.when(fallback, F.when(F.col("_last_cost").isNotNull(), "last_cost").otherwise("no_purchase"))
        .when(T == B, "purchases")
        .when(T > B, "over_allocated")
        .when(has_prev, F.when(T + x == 0, "zero_quantity").otherwise("topped_up"))
        .when(T == 0, "zero_quantity")
        .otherwise("purchases_short")
    )
    cost = (
        F.when(method == "last_cost", F.col("_last_cost").cast(RESULT_COST))
        .when(method.isin("purchases", "purchases_short"), ratio6(V, T))
        .when(method == "topped_up", ratio6(V + x * F.col("prev_cost"), T + x))
    )
    return method, cost


def guard(cost: Column, method: Column, on_error: str, context: Column) -> Column:
    """Fail on error branches unless NULL results are asked for.

    The check sits inside the cost expression, so it runs whenever the cost is
    computed and cannot be pruned away while the cost is selected."""
    if on_error == "null":
        return cost
    if on_error != "raise":
        raise ValueError("on_error must be 'raise' or 'null'")
    message = F.concat(F.lit("FIFO costing failed: "), method, F.lit(" at "), context)
    return F.when(method.isin(*ERROR_METHODS), F.raise_error(message)).otherwise(cost).cast(RESULT_COST)


def cost_counts(
    index: LotIndex,
    requests: DataFrame,
    *,
    rule: str = "ledger",
    on_error: str = "raise",
    keep: list[str] | None = None,
) -> DataFrame:
    """FIFO cost for distinct requests.

    ``requests`` must hold ``unit_id``, ``item_id``, ``count_date``,
    ``base_quantity``, ``prev_date``, ``prev_quantity`` and ``prev_cost`` (see
    ``with_counts``), distinct per unit, item and date.  Returns the request
    key, ``fifo_cost``, ``method`` and the columns in ``keep``, plus the
    intermediate ``_T``, ``_V``, ``_last_cost`` and ``_last_date``.
    """
    if rule not in ("ledger", "period"):
        raise ValueError("rule must be 'ledger' or 'period'")
    floor = "prev_date" if rule == "period" else None
    df = explained(index, requests, floor)[rule == "period"]
    return _priced(df, rule, on_error, keep)


def cost_counts_by_both_rules(index: LotIndex, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``cost_counts`` under the costing query's rule and under the written method, from one pass over the lots."""
    ledger, period = explained(index, requests, "prev_date")
    return _priced(ledger, "ledger", "null", None), _priced(period, "period", "null", None)


def _priced(df: DataFrame, rule: str, on_error: str, keep: list[str] | None) -> DataFrame:
    method, cost = (ledger_branches if rule == "ledger" else period_branches)()
    context = F.concat_ws(" ", F.lit("unit"), F.col("unit_id"), F.lit("item"), F.col("item_id"), F.lit("date"), F.col("count_date").cast("string"))
    df = df.withColumn("method", method)
    df = df.withColumn("fifo_cost", guard(cost, F.col("method"), on_error, context))
    extra = [c for c in (keep or []) if c not in REQ_KEY]
    return df.select(*REQ_KEY, *extra, "fifo_cost", "method", "_T", "_V", "_last_cost", "_last_date", "base_quantity", "prev_date", "prev_quantity", "prev_cost")
