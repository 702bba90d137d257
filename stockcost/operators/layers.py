"""The FIFO layer engine: which purchase lots are still in stock at a count.

FIFO issues the oldest stock first, so what remains at a count dated ``D`` is
the newest stock.  Walk the lots of one unit and item dated before ``D``
newest first (business date, then line id, both descending); a lot is kept
while the lots ahead of it total less than the counted quantity ``B``, and it
gives the lesser of its quantity and what is still unexplained.

Scale design
------------
Write ``S(l)`` for the running quantity of lot ``l`` in the opposite (oldest
first) order and ``total(D)`` for the quantity of all lots before ``D``.  The
quantity ahead of ``l`` is ``total(D) - S(l)``, so a lot is kept exactly when
``S(l) > t`` with ``t = total(D) - B``: one running sum serves every count.

* Lots and counts are shuffled once, together, by unit and item.  Running
  windows over them then give each count its total, and the first lot whose
  running maximum of ``S`` exceeds ``t``.  No count is paired with the history.
* Without returns after that first lot, all lots from it up to the count are
  kept, and their quantity and value are differences of running sums.  Only
  counts with such returns, and jobs that list the lots, expand the range.
* Of the lots, only those in the range of an expanded count leave the shuffle.

``LotIndex.ranked`` holds ``S`` of every lot, for jobs that list it.  It is a
two-level prefix sum over chunks: one business day of one unit and item, split
further by the leading characters of the line id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcost.session import store

KEY = ["unit_id", "item_id"]
CHUNK = ["unit_id", "item_id", "business_date", "_pfx"]
RUN = "decimal(38,2)"
VALUE = "decimal(38,4)"
TAKEN = "decimal(22,2)"


@dataclass(frozen=True)
class LotIndex:
    """Lots in FIFO order.

    ``lots``: the wanted lots, as given.
    ``ranked``: every lot with ``_r`` (rank, oldest first) and ``_s`` (running
    quantity, oldest first) within its unit and item, computed when first used.
    """

    all_lots: DataFrame
    same_day: str
    split_chars: int
    keep: bool
    wanted: DataFrame | None

    @cached_property
    def lots(self) -> DataFrame:
        return self.all_lots if self.wanted is None else self.all_lots.join(self.wanted, self.wanted.columns, "left_semi")

    @cached_property
    def ranked(self) -> DataFrame:
        ranked = _rank(self.all_lots, self.same_day, self.split_chars, self.wanted)
        return store(ranked, "lots") if self.keep else ranked


def index_lots(
    lots: DataFrame, same_day: str = "desc", split_chars: int = 2, keep: bool = True, wanted: DataFrame | None = None
) -> LotIndex:
    """Order lots for FIFO.  ``same_day`` orders lots of one business day in the
    newest-first walk: ``"desc"`` (line id descending, the default) or ``"asc"``.

    With ``keep``, tables that feed several lookups are computed once (see
    ``stockcost.session.store``) instead of once per consumer.

    ``wanted`` has the items, or units and items, to index."""
    if same_day not in ("desc", "asc"):
        raise ValueError("same_day must be 'desc' or 'asc'")
    return LotIndex(lots, same_day, split_chars, keep, wanted)


def store_lots(lots: DataFrame, *more: str) -> DataFrame:
    """What costing reads of the lots, and the columns in ``more``, stored for jobs that read them more than once."""
    return store(lots.select(*KEY, "business_date", "line_id", "quantity", "cost", *more), "lots")


def _rank(lots: DataFrame, same_day: str, split_chars: int, wanted: DataFrame | None) -> DataFrame:
    """``wanted`` restricts the chunk totals, and the join on the chunk key then
    restricts the lots, so the lots of one item are never gathered by item."""
    # Oldest-first order is the reverse of the newest-first walk.
    line_up = same_day == "desc"
    line_order = F.col("line_id").asc() if line_up else F.col("line_id").desc()
    pfx_order = F.col("_pfx").asc() if line_up else F.col("_pfx").desc()

    lots = lots.withColumn("_pfx", F.substring("line_id", 1, split_chars))

    totals = lots.groupBy(*CHUNK).agg(
        F.sum("quantity").alias("_cq"),
        F.count(F.lit(1)).alias("_cn"),
    )
    if wanted is not None:
        totals = totals.join(wanted, wanted.columns, "left_semi")
    by_key = Window.partitionBy(*KEY).orderBy(F.col("business_date"), pfx_order)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *CHUNK,
        F.coalesce(F.sum("_cq").over(before), F.lit(0)).cast(RUN).alias("_s0"),
        F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_r0"),
    )

    in_chunk = Window.partitionBy(*CHUNK).orderBy(line_order)
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lots.join(offsets, CHUNK)
        .withColumn("_s", (F.col("_s0") + F.sum("quantity").over(running)).cast(RUN))
        .withColumn("_r", F.col("_r0") + F.row_number().over(in_chunk))
        .drop("_s0", "_r0")
    )


# Order of rows that share a day: a count sees the lots of earlier days, a floor also those of its own.
_COUNT, _LOT, _FLOOR = 0, 1, 2


def _with_lots(index: LotIndex, requests: DataFrame, date_col: str, floor_col: str | None, more: Sequence[str] = ()) -> DataFrame:
    """Requests and lots in one table, with running sums over the lots up to each row.

    ``_tag`` tells them apart and ``_req`` has a request's columns.  ``_r``, ``_s`` and ``_v`` are
    number, quantity and value of the lots so far, ``_high`` the largest ``_s``, ``_back`` how many lots
    are returns or incomplete, ``_lot`` the newest one and ``_floor`` the sums at the request's floor."""
    lots = index.lots.dropna(subset=[*KEY, "business_date", "line_id"]).select(
        *KEY, F.col("business_date").alias("_day"), F.lit(_LOT).alias("_tag"), "line_id", "quantity", "cost", *more
    )
    asked = requests.select(
        *KEY, F.col(date_col).alias("_day"), F.lit(_COUNT).alias("_tag"), F.struct(*[c for c in requests.columns if c not in KEY]).alias("_req")
    )
    rows = lots.unionByName(asked, allowMissingColumns=True)
    if floor_col is not None:
        floors = requests.where(F.col(floor_col).isNotNull()).select(*KEY, F.col(floor_col).alias("_day"), F.lit(_FLOOR).alias("_tag"))
        rows = rows.unionByName(floors, allowMissingColumns=True)
    # Oldest-first order is the reverse of the newest-first walk.
    line = F.col("line_id").asc() if index.same_day == "desc" else F.col("line_id").desc()
    so_far = Window.partitionBy(*KEY).orderBy("_day", "_tag", line).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_lot = F.col("_tag") == _LOT
    rows = rows.withColumn("_odd", is_lot & (F.coalesce(F.col("quantity") < 0, F.lit(True)) | F.col("cost").isNull())).select(
        "*",
        F.count(F.when(is_lot, 1)).over(so_far).alias("_r"),
        F.coalesce(F.sum("quantity").over(so_far), F.lit(0)).cast(RUN).alias("_s"),
        F.coalesce(F.sum(F.col("quantity") * F.col("cost")).over(so_far), F.lit(0)).cast(VALUE).alias("_v"),
        F.count(F.when(F.col("_odd"), 1)).over(so_far).alias("_back"),
        F.when(F.col("_tag") == _COUNT, F.last(F.when(is_lot, F.struct("_day", "cost")), ignorenulls=True).over(so_far)).alias("_lot"),
    ).withColumn("_high", F.max(F.when(is_lot, F.col("_s"))).over(so_far))
    if floor_col is None:
        return rows.withColumn("_floor", F.lit(None).cast(f"struct<_r:bigint,_s:{RUN},_v:{VALUE}>"))
    # The floor of a count is the count before it, so the last floor passed is its own.
    floor = F.last(F.when(F.col("_tag") == _FLOOR, F.struct("_r", "_s", "_v")), ignorenulls=True).over(so_far)
    rows = rows.withColumn("_floor", floor).where(F.col("_tag") != _FLOOR)
    return rows.withColumn("_floor", F.when(F.col(f"_req.{floor_col}").isNotNull(), F.col("_floor")))


def _positions(rows: DataFrame, requests: DataFrame, *more: str | Column) -> DataFrame:
    """The requests among ``rows``, with what lies before each of them."""
    return rows.where(F.col("_tag") == _COUNT).select(
        *KEY,
        *[F.col(f"_req.{c}").alias(c) for c in requests.columns if c not in KEY],
        F.col("_s").alias("_total"),
        F.col("_v").alias("_value"),
        F.col("_r").alias("_n"),
        F.col("_lot._day").alias("_last_date"),
        F.col("_lot.cost").alias("_last_cost"),
        *more,
    )


def lot_positions(index: LotIndex, requests: DataFrame, date_col: str = "count_date") -> DataFrame:
    """For each request, what lies before its count date in the lot order.

    Adds ``_total`` and ``_value`` (quantity and value of all lots before it, 0
    if none), ``_n`` (their number), and the newest of them: ``_last_date``,
    ``_last_cost``."""
    return _positions(_with_lots(index, requests, date_col, None), requests)


def _ranges(
    index: LotIndex,
    requests: DataFrame,
    date_col: str,
    base_col: str,
    floor_col: str | None,
    expand_all: bool,
    newest_col: str | None = None,
    more: Sequence[str] = (),
) -> DataFrame:
    """Requests with the range of lots that explains them, and the lots of those ranges that must be expanded.

    Adds ``_t`` (the threshold of ``S``), ``_k`` (the first lot above it), ``_start`` (the first lot of the
    range, NULL if it is empty) and ``_expand``.  Ranges may begin before the floor.  A range holds at least the newest ``newest_col`` lots."""
    rows = _with_lots(index, requests, date_col, floor_col, more)
    is_lot = F.col("_tag") == _LOT
    rows = rows.withColumn("_t", F.when(~is_lot, F.col("_s") - F.col(f"_req.{base_col}")).cast(RUN))
    rows = rows.withColumn("_high", F.coalesce("_t", "_high"))
    # Downwards, a request follows all lots whose running maximum exceeds its threshold; the oldest comes last.
    down = Window.partitionBy(*KEY).orderBy(F.desc("_high"), "_tag", F.desc("_r")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.last(F.when(is_lot, F.struct("_r", "_s", "_v", (F.col("_back") - F.col("_odd").cast("int")).alias("_back"), "quantity", "cost")), ignorenulls=True).over(down)
    rows = rows.withColumn("_k", F.when(F.col("_t").isNotNull(), first))
    rows = rows.withColumn("_start", F.when(F.col("_k._r") <= F.col("_r"), F.col("_k._r")))
    if newest_col is not None:
        newest = F.greatest(F.col("_r") - F.col(f"_req.{newest_col}") + 1, F.lit(1))
        rows = rows.withColumn("_start", F.when(~is_lot & (newest <= F.col("_r")), F.least("_start", newest)))
    expand = F.lit(True) if expand_all else F.col("_back") > F.col("_k._back")
    rows = rows.withColumn("_expand", F.col("_start").isNotNull() & expand)
    newest_first = Window.partitionBy(*KEY).orderBy(F.desc("_r"), "_tag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_from", F.min(F.when(F.col("_expand"), F.col("_start"))).over(newest_first))
    rows = rows.where(~is_lot | (F.col("_from") <= F.col("_r"))).drop("_from", "_high", "_odd")
    return store(rows, "lot_ranges") if index.keep else rows


def _floor_rank() -> Column:
    """How many lots lie at or below a request's floor."""
    return F.coalesce(F.col("_floor._r"), F.lit(0))


def _expanded(rows: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Each request that is to be expanded, as stored in ``_req``, with the lots of its range."""
    asked = rows.where("_expand").select(*KEY, "_req", F.col("_s").alias("_total"), "_t", _floor_rank().alias("_below"), F.explode(F.sequence("_start", "_r")).alias("_r"))
    lots = rows.where(F.col("_tag") == _LOT).select(*KEY, "_r", "line_id", F.col("_day").alias("lot_date"), "quantity", "cost", "_s", *more)
    return asked.join(lots, [*KEY, "_r"])


def _kept(rows: DataFrame, requests: DataFrame, base_col: str, floored: bool) -> DataFrame:
    """Kept lots of the requests that are to be expanded; if ``floored``, only those after the floor."""
    before = (F.col("_total") - F.col("_s")).cast(RUN)
    lots = _expanded(rows).where(F.col("_s") > F.col("_t"))
    return (lots.where(F.col("_r") > F.col("_below")) if floored else lots).select(
        *[c if c in KEY else F.col(f"_req.{c}").alias(c) for c in requests.columns],
        "line_id",
        "lot_date",
        "quantity",
        "cost",
        (before + F.col("quantity")).cast(TAKEN).alias("running_quantity"),
        before.alias("before"),
        F.least(F.col("quantity"), F.col(f"_req.{base_col}") - before).cast(TAKEN).alias("taken"),
    )


def newest_lots(index: LotIndex, requests: DataFrame, reach_col: str, number_col: str, more: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """For each request, ``lot_positions`` and the lots that explain the quantity ``reach_col``, but no fewer than
    the newest ``number_col`` ones: the request's columns, ``_total``, and of each lot its rank ``_r``, running
    quantity ``_s``, ``quantity``, ``cost`` and the columns in ``more``."""
    rows = _ranges(index, requests, "count_date", reach_col, None, expand_all=True, newest_col=number_col, more=more)
    asked = [c if c in KEY else F.col(f"_req.{c}").alias(c) for c in requests.columns]
    return _positions(rows, requests), _expanded(rows, more).select(*asked, "_total", "_r", "_s", "quantity", "cost", *more)


def fifo_layers(
    index: LotIndex,
    requests: DataFrame,
    *,
    date_col: str = "count_date",
    base_col: str = "base_quantity",
    floor_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Kept lots for each request.

    ``requests`` holds ``unit_id``, ``item_id``, the count date ``date_col``
    and the counted quantity ``base_col`` (NULL: no count, no layers), plus any
    other columns, which are carried through.  Requests should be distinct per
    unit, item and date.  With ``floor_col``, the date of the count before, only
    lots dated strictly after that date (when not NULL) are walked.

    Returns ``(positions, layers)``: positions are the requests with
    ``lot_positions`` columns; layers have the request columns plus
    ``line_id``, ``lot_date``, ``quantity``, ``cost``, ``running_quantity``
    (this lot and all ahead of it), ``before`` and ``taken``.
    """
    rows = _ranges(index, requests, date_col, base_col, floor_col, expand_all=True)
    return _positions(rows, requests), _kept(rows, requests, base_col, floor_col is not None)


def explained(index: LotIndex, requests: DataFrame, floor_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``lot_positions`` of each request with ``_T`` and ``_V``, quantity and exact value of its kept lots.

    Both are NULL without a kept lot.  Takes the same requests as :func:`fifo_layers`.  The first
    table counts all kept lots, the second one only those after the request's floor."""
    rows = _ranges(index, requests, "count_date", "base_quantity", floor_col, expand_all=False)
    return _sums(rows, requests, floored=False), _sums(rows, requests, floored=True)


def _sums(rows: DataFrame, requests: DataFrame, floored: bool) -> DataFrame:
    below = _floor_rank() if floored else F.lit(0)
    # The first lot gives what is left for it; those after it are kept whole.
    part = F.least(F.col("_k.quantity"), F.col("_k._s") - F.col("_t")).cast(TAKEN)
    from_first = F.col("_k._r") > below
    whole = F.col("_start").isNotNull() & (below < F.col("_r")) & ~F.col("_expand")
    quantity = F.when(from_first, F.col("_s") - F.col("_k._s") + part).otherwise(F.col("_s") - F.col("_floor._s"))
    value = F.when(from_first, F.col("_v") - F.col("_k._v") + part * F.col("_k.cost")).otherwise(F.col("_v") - F.col("_floor._v"))
    placed = _positions(rows, requests, F.when(whole, quantity).cast(TAKEN).alias("_T0"), F.when(whole, value).cast(VALUE).alias("_V0"))
    key = [*KEY, "count_date"]
    sums = layer_sums(_kept(rows, requests, "base_quantity", floored), key)
    return placed.join(sums, key, "left").withColumns({"_T": F.coalesce("_T0", "_T"), "_V": F.coalesce("_V0", "_V")}).drop("_T0", "_V0", "_layers")


def layer_sums(layers: DataFrame, keys: list[str]) -> DataFrame:
    """Per request: ``_T`` (quantity explained), ``_V`` (its exact value), ``_layers``."""
    return layers.groupBy(*keys).agg(
        F.sum("taken").cast(TAKEN).alias("_T"),
        F.sum(F.col("taken") * F.col("cost")).cast("decimal(38,4)").alias("_V"),
        F.count(F.lit(1)).alias("_layers"),
    )
