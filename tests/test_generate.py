"""Generated bulk ledgers: sizes, repeatability and the opening count."""

import datetime as dt

from pyspark.sql import functions as F

from stockcost.generate import generate_counts, generate_items, generate_purchases
from stockcost.operators.clean import purchase_lots
from stockcost.plans.costing import all_count_costs
from stockcost.schema import Ledger

START, END = dt.date(2019, 1, 1), dt.date(2019, 1, 11)


def test_sizes_and_opening_count(spark):
    headers, lines = generate_purchases(spark, 3, 4, START, END, decimal_quantity=True, seed=7)
    counts = generate_counts(spark, 3, 4, START, END, decimal_quantity=True, seed=7, closing_quantity=150)
    assert headers.count() == 3 * 11 and lines.count() == 3 * 11 * 4
    assert counts.count() == 2 * 3 * 4
    assert headers.select("header_id").distinct().count() == 33
    assert lines.where(~F.col("quantity").between(10, 100) | ~F.col("cost").between(5, 100)).count() == 0
    lots = purchase_lots(Ledger(headers, lines, counts)).where(F.col("business_date") == START - dt.timedelta(days=1))
    opening = counts.where(F.col("business_date") == START).select("unit_id", "item_id", "quantity", "cost")
    assert sorted(map(tuple, opening.collect())) == sorted(map(tuple, lots.select("unit_id", "item_id", "quantity", "cost").collect()))


def test_repeatable(spark):
    a = generate_purchases(spark, 2, 3, START, END, seed=1)[1]
    b = generate_purchases(spark, 2, 3, START, END, seed=1)[1].repartition(5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert sorted(r.item_id for r in generate_items(spark, 9, seed=3).collect()) == list(range(1, 10))


def test_closing_counts_are_explained_by_purchases(spark):
    headers, lines = generate_purchases(spark, 2, 3, START, END, seed=2)
    counts = generate_counts(spark, 2, 3, START, END, seed=2, closing_quantity=100)
    costs = all_count_costs(Ledger(headers, lines, counts)).where(F.col("count_date") == END)
    assert {r.method for r in costs.collect()} == {"purchases"}
