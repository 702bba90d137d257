"""As-of lookups: for each request, the nearest table row of the same key.

Spark has no native as-of join.  Both sides are unioned and a window over the
key carries the nearest table row to each request with ``last``/``first``
ignoring NULLs.  That sorts each key's table rows and requests once, with no
pairwise fan-out.  Callers pass tables whose rows per key are bounded (daily
or chunk aggregates, stock counts) and de-duplicated requests, so no window
partition grows with raw data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _tagged(df: DataFrame, keys: Sequence[str], on: Column, tag: int, req: Column, payload: Column, tie: Column) -> DataFrame:
    return df.select(
        *keys, on.alias("_on"), F.lit(tag).alias("_tag"), req.alias("_req"), payload.alias("_pay"), tie.alias("_tie")
    )


def asof(
    requests: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    request_on: str | Column,
    table_on: str | Column,
    values: Sequence[str | Column],
    *,
    direction: str = "backward",
    strict: bool = True,
    tie: str | Column | None = None,
) -> DataFrame:
    """Attach to each request the values of its nearest table row.

    ``backward``: the last table row whose ``table_on`` is ``<`` (strict) or
    ``<=`` the request's ``request_on``.  ``forward``: the first table row with
    ``table_on`` ``>`` (strict) or ``>=``.  ``tie`` orders table rows that
    share a ``table_on`` value.  Values are NULL when no row qualifies.  Every
    request row is kept, with its own columns unchanged.
    """
    req_on = F.col(request_on) if isinstance(request_on, str) else request_on
    tab_on = F.col(table_on) if isinstance(table_on, str) else table_on
    value_cols = [F.col(v) if isinstance(v, str) else v for v in values]
    req_cols = [c for c in requests.columns if c not in keys]

    # Requests sort before equal-valued table rows when a strict backward
    # match or a non-strict forward match is wanted, after them otherwise.
    request_first = strict if direction == "backward" else not strict
    req_tag, tab_tag = (0, 1) if request_first else (1, 0)

    null_pay = F.lit(None).cast(table.select(F.struct(*value_cols)).schema[0].dataType)
    null_req = F.lit(None).cast(requests.select(F.struct(*req_cols)).schema[0].dataType) if req_cols else F.lit(None)
    tie_col = (F.col(tie) if isinstance(tie, str) else tie) if tie is not None else F.lit(0)

    null_tie = F.lit(None).cast(table.select(tie_col).schema[0].dataType)
    left = _tagged(requests, keys, req_on, req_tag, F.struct(*req_cols) if req_cols else F.lit(None), null_pay, null_tie)
    right = _tagged(table, keys, tab_on, tab_tag, null_req, F.struct(*value_cols), tie_col)

    # A forward lookup is the backward lookup over the reversed order.  Both
    # use a running frame, which Spark evaluates incrementally; a frame that
    # reaches to the end of the partition is re-aggregated for every row.
    if direction == "backward":
        order = [F.col("_on").asc_nulls_first(), F.col("_tag").asc(), F.col("_tie").asc()]
    else:
        order = [F.col("_on").desc_nulls_first(), F.col("_tag").desc(), F.col("_tie").desc()]
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.last("_pay", ignorenulls=True).over(w)

    out = left.unionByName(right).withColumn("_found", found).where(F.col("_tag") == F.lit(req_tag))
    req_select = [F.col(f"_req.{c}").alias(c) for c in req_cols]
    names = table.select(*value_cols).columns
    return out.select(*keys, *req_select, *[F.col(f"_found.{n}").alias(n) for n in names])
