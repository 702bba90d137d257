"""Costing rules on the worked examples and edge cases."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

import ledger_rows as L
from stockcost.plans.costing import cost_work_list, fifo_cost_all_units


def _result(spark, rule):
    df = cost_work_list(L.ledger(spark), L.work_items(spark), 1, L.COUNT_DATE, rule=rule, on_error="null")
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("rule", ["ledger", "period"])
def test_worked_examples_and_edge_cases(spark, rule):
    rows = _result(spark, rule)
    got = {}
    for item, cost, method in rows:
        got.setdefault(item, []).append((None if cost is None else str(cost), method))
    for item, (lc, lm, pc, pm) in L.EXPECTED.items():
        want = (lc, lm) if rule == "ledger" else (pc, pm)
        assert got[item][0] == want, (item, got[item], want)
    # Repeated ids repeat; NULL and unknown ids cost nothing.
    assert len(got[2]) == 2 and got[2][0] == got[2][1]
    assert got[None] == [(None, "no_purchase")]
    assert got[99] == [(None, "no_purchase")]
    assert len(rows) == len(L.CASES) + 3


def test_costs_are_decimal_38_6(spark):
    df = cost_work_list(L.ledger(spark), L.work_items(spark), 1, L.COUNT_DATE, on_error="null")
    assert df.schema["fifo_cost"].dataType.simpleString() == "decimal(38,6)"
    assert all(isinstance(r.fifo_cost, Decimal) for r in df.collect() if r.fifo_cost is not None)


def test_error_branches_fail_the_run_by_default(spark):
    df = cost_work_list(L.ledger(spark), L.work_items(spark, extra=()), 1, L.COUNT_DATE)
    with pytest.raises(PySparkException):
        df.collect()


def test_one_item_without_a_cost_leaves_all_units_their_answers(spark, tmp_path):
    led = L.ledger(spark)
    for name, table in {"purchase_header": led.header, "purchase_line": led.line, "inventory": led.inventory, "work_items": L.work_items(spark, extra=())}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {(r.unit_id, r.item_id): (r.fifo_cost and str(r.fifo_cost), r.method) for r in fifo_cost_all_units(spark, str(tmp_path), L.COUNT_DATE).collect()}
    assert len(got) == 2 * len(L.CASES)
    assert all(got[1, item] == L.EXPECTED[item][:2] for item in L.CASES)
    assert got[2, 1] == ("2.000000", "purchases")
    with pytest.raises(PySparkException):
        fifo_cost_all_units(spark, str(tmp_path), L.COUNT_DATE, on_error="raise").collect()


def test_result_ignores_partitioning(spark):
    led = L.ledger(spark)
    from stockcost.schema import Ledger

    shuffled = Ledger(led.header.repartition(7), led.line.repartition(5), led.inventory.repartition(3))
    a = sorted(map(tuple, cost_work_list(led, L.work_items(spark), 1, L.COUNT_DATE, on_error="null").collect()), key=str)
    b = sorted(map(tuple, cost_work_list(shuffled, L.work_items(spark), 1, L.COUNT_DATE, on_error="null").collect()), key=str)
    assert a == b


def test_split_width_changes_nothing(spark):
    """The chunking of lots is an execution detail: any split width gives the
    same layers."""
    from stockcost.operators.clean import purchase_lots
    from stockcost.operators.layers import fifo_layers, index_lots
    from stockcost.plans.costing import count_requests_of

    led = L.ledger(spark)
    req = count_requests_of(led.inventory)
    outs = []
    for width in (0, 1, 2, 8):
        _, layers = fifo_layers(index_lots(purchase_lots(led), split_chars=width), req)
        outs.append(sorted(map(tuple, layers.select("unit_id", "item_id", "count_date", "line_id", "taken").collect()), key=str))
    assert all(o == outs[0] for o in outs)
