"""Range joins and table-wide ranks against plain loops, on rows made up for the test."""

import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from stockcost.operators.intervals import overlaps, points_in_ranges
from stockcost.operators.ranking import rank_all


def test_points_and_overlaps(spark):
    rng = random.Random(3)
    spans = [(rng.choice("ab"), low, low + rng.choice([-1, 0, 0, 1, 2, 5, 40, 300])) for low in rng.choices(range(-60, 200), k=90)]
    spans += [("a", None, 3), ("a", 1, None), (None, 0, 5), ("b", 3, 3), ("b", 3, 3)]
    left = [(i, *s) for i, s in enumerate(spans[:50])]
    right = [(i, *s) for i, s in enumerate(spans[45:])]
    one = spark.createDataFrame(left, "l long, key string, l_from int, l_to int")
    two = spark.createDataFrame(right, "r long, key string, r_from int, r_to int")
    found = overlaps(one, two, ["key"], (F.col("l_from"), F.col("l_to")), (F.col("r_from"), F.col("r_to"))).select("l", "r").collect()
    whole = [[s for s in side if None not in s and s[2] <= s[3]] for side in (left, right)]
    assert sorted(map(tuple, found)) == sorted((a[0], b[0]) for a in whole[0] for b in whole[1] if a[1] == b[1] and a[2] <= b[3] and b[2] <= a[3])
    points = points_in_ranges(one.select("l", "key", "l_from"), two, ["key"], F.col("l_from"), F.col("r_from"), F.col("r_to")).select("l", "r").collect()
    assert sorted(map(tuple, points)) == sorted((a[0], b[0]) for a in left for b in whole[1] if None not in a[1:3] and a[1] == b[1] and b[2] <= a[2] <= b[3])


def test_a_long_range_is_not_spelled_out(spark):
    ranges = spark.createDataFrame([("a", 0, 10**12)], "key string, low long, high long")
    points = spark.createDataFrame([("a", 7), ("a", -1)], "key string, at long")
    assert points_in_ranges(points, ranges, ["key"], F.col("at"), F.col("low"), F.col("high")).count() == 1


def test_ranks_of_all_rows(spark):
    rng = random.Random(1)
    rows = [(i, Decimal(rng.choice([0, 0, 0, 5, 7])) / 4) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, used decimal(12,2)").repartition(7)
    ranked, total = rank_all(df, [F.desc("used"), F.asc("id")], "used")
    ahead, want = Decimal(0), []
    for position, (i, used) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1):
        want.append((i, used, position, ahead))
        ahead += used
    assert [tuple(r) for r in ranked.orderBy("position").collect()] == want
    assert total.first().total == ahead
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan and re.search(r"Window .*_part", plan)
    nothing, none = rank_all(df.limit(0), [F.asc("id")], "used")
    assert nothing.count() == 0 and none.first().total == 0
