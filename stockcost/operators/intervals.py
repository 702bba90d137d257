"""Joins on ranges: which points lie in which ranges, which ranges overlap.

Spark joins ranges by comparing every pair of a key.  Here each range lies in at
most two buckets that are at least as wide as the range, a power of two, so a join
on key, width and bucket finds all pairs and each of them once.  Work grows with
the matches, not with the length of the ranges or the pairs of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def points_in_ranges(points: DataFrame, ranges: DataFrame, keys: Sequence[str], point: Column, low: Column, high: Column) -> DataFrame:
    """All pairs of a row of ``points`` and one of ``ranges`` with equal keys and ``low <= point <= high``.

    ``point``, ``low`` and ``high`` are integers, such as days.  Rows with a null key or bound match
    nothing, nor do ranges that end before they begin.  Other columns of the two sides need different names."""
    wide = F.when(F.col("_high") == F.col("_low"), 0).otherwise(F.length(F.bin(F.col("_high") - F.col("_low"))))
    held = ranges.withColumns({"_low": low.cast("long"), "_high": high.cast("long")}).where("_low <= _high").withColumn("_width", wide)
    # The widths that occur, at most one per bit, reach every point as one small array.
    widths = held.select(F.array_sort(F.collect_set("_width"))).scalar()
    spread = held.withColumn("_bucket", F.explode(F.array_distinct(F.array(F.expr("shiftright(_low, _width)"), F.expr("shiftright(_high, _width)")))))
    placed = points.withColumn("_point", point.cast("long")).where("_point is not null")
    placed = placed.withColumn("_width", F.explode(widths)).withColumn("_bucket", F.expr("shiftright(_point, _width)"))
    joined = placed.join(spread, [*keys, "_width", "_bucket"]).where("_point between _low and _high")
    return joined.drop("_width", "_bucket", "_point", "_low", "_high")


def overlaps(left: DataFrame, right: DataFrame, keys: Sequence[str], left_range: tuple[Column, Column], right_range: tuple[Column, Column]) -> DataFrame:
    """All pairs of rows with equal keys whose ranges, ends included, share a point.

    Two ranges overlap where one begins inside the other.  If both begin together, the right one counts as the one inside."""
    names = [*keys, *(c for c in (*left.columns, *right.columns) if c not in keys)]
    right_inside = points_in_ranges(right.where(right_range[0] <= right_range[1]), left, keys, right_range[0], *left_range)
    left_inside = points_in_ranges(left.where(left_range[0] <= left_range[1]), right, keys, left_range[0], right_range[0] + 1, right_range[1])
    return right_inside.select(*names).unionByName(left_inside.select(*names))
