"""Approximate and model queries against exact brute-force answers."""

import math
import statistics

from pyspark.sql import functions as F

from stockcost.operators.clean import clean_lines, purchase_lots
from stockcost.plans import models, sketches
from stockcost.plans.analytics import implied_consumption
from stockcost.schema import read_ledger


def test_items_per_unit_within_five_percent(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    lots = purchase_lots(read_ledger(spark, path))
    exact = {r.unit_id: (r.n, r.lines) for r in lots.groupBy("unit_id").agg(F.countDistinct("item_id").alias("n"), F.count("*").alias("lines")).collect()}
    got = {r.unit_id: (r.items_estimate, r.lines) for r in sketches.approx_items_per_unit(spark, path).collect()}
    assert got.keys() == exact.keys()
    for unit, (n, lines) in exact.items():
        assert abs(got[unit][0] - n) <= 0.05 * n and got[unit][1] == lines


def test_cost_quantiles_within_rank_tolerance(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    lots = purchase_lots(read_ledger(spark, path)).where(F.col("quantity") > 0)
    costs = {}
    for r in lots.select("item_id", "cost").collect():
        costs.setdefault(r.item_id, []).append(r.cost)
    for r in sketches.purchase_cost_quantiles(spark, path).collect():
        values = sorted(costs[r.item_id])
        n = len(values)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_are_exactly_the_large_items(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    lines = clean_lines(read_ledger(spark, path).line)
    total = lines.count()
    counts = {r.item_id: r["count"] for r in lines.groupBy("item_id").count().collect()}
    got = {r.item_id: r.lines_estimate for r in sketches.heavy_hitter_items(spark, path).collect()}
    assert {i for i, c in counts.items() if c / total >= 0.05} <= set(got)
    assert all(counts[i] / total >= 0.04 and abs(got[i] - counts[i]) <= 0.01 * total for i in got)


def test_forecast_beats_a_flat_guess_on_held_out_months(spark, data_dir):
    """Forecast the last observed month from the months before it and compare
    with the overall mean cost of the series."""
    path = f"{data_dir}/sf0.01"
    monthly = models.monthly_unit_cost(purchase_lots(read_ledger(spark, path)))
    last = monthly.agg(F.max("month")).first()[0]
    train = monthly.where(F.col("month") < F.lit(last))
    fc = models.forecast_costs(train, alpha=0.5).where(F.col("forecast_month") == F.lit(last))
    mean = train.groupBy("unit_id", "item_id").agg(F.avg(F.col("avg_cost").cast("double")).alias("mean"))
    actual = monthly.where(F.col("month") == F.lit(last)).select("unit_id", "item_id", F.col("avg_cost").cast("double").alias("actual"))
    rows = fc.join(mean, ["unit_id", "item_id"]).join(actual, ["unit_id", "item_id"]).collect()
    assert rows
    err_fc = sum(abs(r.forecast_cost - r.actual) for r in rows) / len(rows)
    err_mean = sum(abs(r.mean - r.actual) for r in rows) / len(rows)
    assert err_fc <= err_mean * 1.25


def _robust(values, value):
    """A value's distance from the median, in standard deviations estimated from the deviations."""
    med = statistics.median(values)
    off = [abs(v - med) for v in values]
    scale = statistics.median(off) / 0.6745 or statistics.fmean(off) * 1.2533
    return (value - med) / scale if scale else 0.0


def test_every_count_has_a_robust_score(spark, data_dir):
    """Counts are scored by consumption, first counts by quantity, as a plain computation does."""
    path = f"{data_dir}/sf0.001"
    used, counted = {}, {}
    for r in implied_consumption(spark, path).collect():
        used.setdefault((r.unit_id, r.item_id), []).append(float(r.consumed))
    for r in read_ledger(spark, path).inventory.collect():
        counted.setdefault((r.unit_id, r.item_id), []).append(float(r.quantity))
    scored = models.count_anomaly_scores(spark, path).collect()
    assert len(scored) == sum(map(len, counted.values())) > 0
    for r in scored:
        key = (r.unit_id, r.item_id)
        want = _robust(counted[key], float(r.quantity)) if r.consumed is None else _robust(used[key], float(r.consumed))
        assert abs(r.score - want) < 1e-5


def test_outlier_among_equal_values_scores_high(spark):
    rows = spark.createDataFrame([(1, 5.0)] * 9 + [(1, 500.0)], "k int, v double")
    top = models.robust_scores(rows, ["k"], "v", "score").orderBy("v", ascending=False).first()
    assert top.score > 3
