"""Clean raw purchase exports and join them into purchase lots.

Document ids arrive in mixed letter case and rows may be sent twice.  Each
cleaning step is an aggregation keyed on the lower-cased id, so exact copies
combine in the map-side partial aggregate before any shuffle -- a group of
copies, however large, never reaches one task whole -- and conflicting
variants of one id resolve to a deterministic winner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcost.schema import Ledger
from stockcost.session import store


def clean_headers(header: DataFrame) -> DataFrame:
    """One row per lower-cased ``header_id``.

    Exact copies collapse.  When rows of one id differ elsewhere, the row with
    the earliest ``entered_at`` wins, then the smallest ``business_date``.
    """
    pick = F.min(F.struct("entered_at", "business_date", "unit_id")).alias("_m")
    return (
        header.select(
            F.lower("header_id").alias("header_id"), "unit_id", "business_date", "entered_at"
        )
        .distinct()
        .groupBy("header_id")
        .agg(pick)
        .select("header_id", "_m.unit_id", "_m.business_date", "_m.entered_at")
    )


def clean_lines(line: DataFrame) -> DataFrame:
    """One row per lower-cased ``line_id``, ``header_id`` lower-cased.

    Exact copies collapse; orphans and non-positive quantities stay.  If rows
    of one id still differ, the smallest ``(header_id, item_id, quantity,
    cost)`` wins so the result is deterministic.
    """
    pick = F.min(F.struct("header_id", "item_id", "quantity", "cost")).alias("_m")
    return (
        line.select(
            F.lower("line_id").alias("line_id"),
            F.lower("header_id").alias("header_id"),
            "item_id",
            "quantity",
            "cost",
        )
        .distinct()
        .groupBy("line_id")
        .agg(pick)
        .select("line_id", "_m.header_id", "_m.item_id", "_m.quantity", "_m.cost")
    )


def _lines_by_document(line: DataFrame) -> DataFrame:
    """The rows of :func:`clean_lines`, partitioned by ``header_id`` for the join with the documents.

    Copies of a line name the same document, so they meet there.  Line ids that
    occur under several documents are looked for by hash; only those are grouped by line."""
    ids = line.select(F.xxhash64(F.lower("line_id")).alias("_id"), F.hash(F.lower("header_id")).alias("_doc"))
    several = store(ids.groupBy("_id").agg(F.min("_doc").alias("_a"), F.max("_doc").alias("_b")).where("_a <> _b").select("_id"), "shared_ids")
    shared = None
    if not several.isEmpty():
        line = line.withColumn("_id", F.xxhash64(F.lower("line_id")))
        shared = clean_lines(line.join(several, "_id", "left_semi"))
        line = line.join(several, "_id", "left_anti")
    lower = line.withColumns({"line_id": F.lower("line_id"), "header_id": F.lower("header_id")})
    pick = F.min(F.struct("item_id", "quantity", "cost")).alias("_m")
    lines = lower.repartition("header_id").groupBy("header_id", "line_id").agg(pick).select("line_id", "header_id", "_m.*")
    return lines if shared is None else lines.unionByName(shared)


def purchase_lots(ledger: Ledger, header_filter: Column | None = None) -> DataFrame:
    """Lines joined to their documents: one row per lot.

    Columns: line_id, header_id, unit_id, business_date, entered_at, item_id,
    quantity, cost.  Lines without a document are dropped.  The join is left to
    adaptive execution: a small (for example unit-filtered) header side is
    broadcast at run time, a large one is sort-merge joined on ``header_id``
    with skewed documents split.  ``header_filter`` (on raw header columns)
    is applied before cleaning so it reaches the parquet scan.
    """
    raw = ledger.header if header_filter is None else ledger.header.where(header_filter)
    headers = clean_headers(raw)
    line_rows = ledger.line
    if header_filter is not None:
        # Copies of a line share its document, so lines of other documents
        # can be dropped before de-duplication instead of after the join.
        ids = raw.select(F.lower("header_id").alias("_doc")).distinct()
        line_rows = line_rows.join(ids, F.lower(line_rows["header_id"]) == ids["_doc"], "left_semi")
    lines = _lines_by_document(line_rows)
    return lines.join(headers, "header_id").select(
        "line_id", "header_id", "unit_id", "business_date", "entered_at", "item_id", "quantity", "cost"
    )
