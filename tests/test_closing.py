"""Closed stock counts and stored summaries against exact fractions."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from oracle import duck
from stockcost.plans import closing, purchasing
from stockcost.plans.costing_sql import LOTS_CTE
from stockcost.schema import INVENTORY, PURCHASE_HEADER, PURCHASE_LINE


def cents(value: Fraction) -> Decimal:
    """Rounded half-up, away from zero."""
    return Decimal(math.floor(abs(value) * 100 + Fraction(1, 2))) / 100 * (1 if value >= 0 else -1)


def test_a_cost_too_large_for_its_column_stays_open(spark, tmp_path):
    day, large = dt.date(2023, 5, 1), Decimal("999999.99")
    lots = [(1, "1", large), (1, "-0.99", Decimal("1")), (2, "2", Decimal("1.01")), (2, "2", Decimal("1.02"))]
    spark.createDataFrame([("h", 1, day, dt.datetime(2023, 5, 1))], PURCHASE_HEADER).write.parquet(f"{tmp_path}/purchase_header.parquet")
    spark.createDataFrame([(f"l{i}", "h", item, Decimal(q), c) for i, (item, q, c) in enumerate(lots)], PURCHASE_LINE).write.parquet(f"{tmp_path}/purchase_line.parquet")
    counts = [(1, dt.date(2023, 6, 1), 1, Decimal("0.01"), Decimal(0)), (1, dt.date(2023, 6, 1), 2, Decimal(4), Decimal(0)), (1, dt.date(2023, 6, 1), 3, Decimal(4), Decimal(0))]
    spark.createDataFrame(counts, INVENTORY).write.parquet(f"{tmp_path}/inventory.parquet")
    found = {r.item_id: (r.cost, r.status, r.method) for r in closing.close_stock_counts(spark, str(tmp_path)).collect()}
    assert found == {1: (0, "open", "purchases"), 2: (Decimal("1.02"), "valued", "purchases"), 3: (0, "open", "no_purchase")}


def test_quarters_from_stored_days(spark, data_dir, tmp_path):
    path = f"{data_dir}/sf0.001"
    found = purchasing.purchase_summary_store(spark, path, f"{tmp_path}/days").collect()
    values, items = defaultdict(list), defaultdict(set)
    for quarter, item, value in duck(path).execute(f"WITH {LOTS_CTE} SELECT CAST(date_trunc('quarter', business_date) AS DATE), item_id, CAST(quantity * cost AS DOUBLE) FROM lots WHERE quantity > 0").fetchall():
        values[quarter].append(value)
        items[quarter].add(item)
    assert {r.quarter for r in found} == set(values)
    for r in found:
        own, n = sorted(values[r.quarter]), len(values[r.quarter])
        assert r.lots == n and abs(r.items_estimate - len(items[r.quarter])) <= 0.05 * len(items[r.quarter])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high, wanted = bisect_left(own, value) + 1, bisect_right(own, value), math.ceil(q * n)
            assert low <= high and low - 0.01 * n <= wanted <= high + 0.01 * n
    # The stored summaries alone answer other periods too.
    years = purchasing.answer_periods(spark.read.parquet(f"{tmp_path}/days"), "year").collect()
    assert sum(r.lots for r in years) == sum(map(len, values.values()))


def test_lots_are_matched_with_the_counts_once(spark, data_dir):
    """Every match of lots and counts shuffles all lots, so the days to look up come from elsewhere."""
    plan = closing.trace_purchase_lots(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate explode(sequence(") == 1
