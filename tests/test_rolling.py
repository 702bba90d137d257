"""Rolling valuation against a plain Python walk over the same counts."""

from decimal import ROUND_HALF_UP, Decimal

from stockcost.plans.costing import all_count_costs
from stockcost.plans.rolling import rolling_count_valuation
from stockcost.schema import read_ledger


def test_matches_sequential_walk(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    got = {(r.unit_id, r.item_id, r.business_date): (r.computed_cost, r.method) for r in rolling_count_valuation(spark, path).collect()}
    rows = sorted(all_count_costs(read_ledger(spark, path)).collect(), key=lambda r: (r.unit_id, r.item_id, r.count_date))
    want, prev_key, prev_cost = {}, None, None
    for r in rows:
        key = (r.unit_id, r.item_id)
        if key != prev_key:
            prev_cost = None
        cost = r.fifo_cost
        if r.method == "topped_up":
            base = prev_cost if prev_cost is not None else r.prev_cost
            x = min(r.prev_quantity, r.base_quantity - r._T)
            cost = ((r._V + x * base) / (r._T + x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        want[(r.unit_id, r.item_id, r.count_date)] = (cost, r.method)
        prev_key, prev_cost = key, cost
    assert got == want
    assert any(m == "topped_up" for _, m in want.values())
