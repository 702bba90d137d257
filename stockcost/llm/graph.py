"""Connected components, and joins with hot keys, for tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcost.session import discard, store

SALTS = 32


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join rows with one row per group, dealing the rows of a large group to ``SALTS`` tasks."""
    salted = rows.withColumn("salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
    spread = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(spread, [key, "salt"]).drop("salt")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that can be reached from each linked node.

    ``links`` has the columns ``a`` and ``b``, in any direction; the result has
    ``node`` and ``component`` and no row for nodes without links.  Stars are
    contracted until every node points at the smallest of its component, which
    takes a number of rounds that grows with the logarithm of the longest path."""
    edges = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    size = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select("a", "b", "least")
        ends = F.explode(F.array(F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
        new = store(small.select(ends.alias("e")).select("e.*").where("a > b").distinct(), "links")
        old_size, size = size, _state(new)
        discard(edges)
        edges = new
        if size == old_size:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """Equal for two rounds only if no link changed."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
