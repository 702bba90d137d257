"""Counts that purchases explain too little or too much, and gaps in the ledger, on rows made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from stockcost.plans import quality, steps
from stockcost.schema import INVENTORY, PURCHASE_HEADER, PURCHASE_LINE


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    """Item 1 is short by 3 of 8; item 2 has a return between two purchases; item 3 was never counted; document e is empty."""
    path = tmp_path_factory.mktemp("shortfalls")
    days = {"a": dt.date(2023, 12, 1), "b": dt.date(2023, 12, 2), "c": dt.date(2023, 12, 3), "e": dt.date(2023, 12, 4)}
    headers = [(h, 1, day, dt.datetime.combine(day, dt.time(9))) for h, day in days.items()]
    lots = [("a", 1, "5", "2"), ("a", 2, "6", "1"), ("b", 2, "-8", "1"), ("c", 2, "10", "4"), ("c", 3, "1", "1")]
    counts = [(dt.date(2023, 11, 1), 1, "10", "3"), (dt.date(2024, 1, 1), 1, "8", "0"), (dt.date(2024, 1, 1), 2, "5", "0")]
    tables = {
        "purchase_header": (headers, PURCHASE_HEADER),
        "purchase_line": ([(f"l{i}", h, item, Decimal(q), Decimal(c)) for i, (h, item, q, c) in enumerate(lots)], PURCHASE_LINE),
        "inventory": ([(1, day, item, Decimal(q), Decimal(c)) for day, item, q, c in counts], INVENTORY),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_topped_up_from_the_previous_count(spark, ledger):
    # (5 x 2 + 3 x 3) / 8
    assert [tuple(r) for r in steps.topped_up_cost(spark, ledger).collect()] == [(1, Decimal(3), Decimal("2.375"))]


def test_a_return_lets_lots_explain_too_much(spark, ledger):
    # Newest first: 5 of 10, then the return leaves room for 3 of 6.
    assert [tuple(r) for r in steps.over_allocations(spark, ledger).collect()] == [(2, Decimal(5), Decimal(8), Decimal(3))]


def test_gaps(spark, ledger):
    assert [r.header_id for r in quality.headers_without_lines(spark, ledger).collect()] == ["e"]
    assert [(r.unit_id, r.item_id) for r in quality.purchases_without_counts(spark, ledger).collect()] == [(1, 3)]
