"""Random ledgers against a plain Python model of the costing rule."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockcost.plans.costing import all_count_costs
from stockcost.schema import INVENTORY, PURCHASE_HEADER, PURCHASE_LINE, Ledger

DAY0 = dt.date(2023, 1, 1)

lot = st.tuples(st.integers(0, 20), st.integers(1, 60), st.integers(1, 40))  # day, quantity, cost
count = st.tuples(st.integers(1, 24), st.integers(0, 150), st.integers(0, 30))  # day, quantity, cost


def model(lots, counts):
    """Costs of every count under the costing query's rule, walked directly."""
    out = {}
    for day, base, _ in counts:
        d = DAY0 + dt.timedelta(days=day)
        walk = sorted([x for x in lots if x[0] < d], key=lambda x: (x[0], x[1]), reverse=True)
        before, total, value, kept = 0, Fraction(0), Fraction(0), False
        for _, _, q, c in walk:
            if before < base:
                taken = min(q, base - before)
                total += taken
                value += taken * c
                kept = True
            before += q
        earlier = sorted([c for c in counts if c[0] < day])
        if not kept:
            method, cost = ("last_cost", Fraction(walk[0][3])) if walk else ("no_purchase", None)
        elif total == base:
            method, cost = ("purchases", value / total) if total else ("zero_quantity", None)
        elif total > base:
            method, cost = "over_allocated", None
        elif not earlier:
            method, cost = "no_prior_count", None
        else:
            _, pq, pc = earlier[-1]
            x = min(pq, base - total)
            method, cost = ("topped_up", (value + x * pc) / (total + x)) if total + x else ("zero_quantity", None)
        if cost is not None:
            cost = (Decimal(cost.numerator) / Decimal(cost.denominator)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        out[d] = (cost, method)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw_lots=st.lists(lot, min_size=0, max_size=12), raw_counts=st.lists(count, min_size=1, max_size=4, unique_by=lambda c: c[0]))
def test_all_count_costs_match_the_model(spark, raw_lots, raw_counts):
    _check(spark, raw_lots, raw_counts)


returns = st.tuples(st.integers(0, 20), st.integers(-40, 60), st.integers(0, 40))  # day, quantity (returns too), cost


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw_lots=st.lists(returns, min_size=1, max_size=14), raw_counts=st.lists(count, min_size=1, max_size=4, unique_by=lambda c: c[0]))
def test_returns_and_zero_quantities_match_the_model(spark, raw_lots, raw_counts):
    """Returns make the running quantity non-monotonic; candidates from the
    running maximum must still find every kept lot."""
    _check(spark, raw_lots, raw_counts)


def _check(spark, raw_lots, raw_counts):
    headers = [(f"h{day:03d}", 1, DAY0 + dt.timedelta(days=day), dt.datetime(2023, 1, 1)) for day in sorted({d for d, _, _ in raw_lots})]
    lines, lots = [], []
    for i, (day, q, c) in enumerate(raw_lots):
        line_id = f"l{i:04d}"
        lines.append((line_id, f"h{day:03d}", 7, Decimal(q), Decimal(c)))
        lots.append((DAY0 + dt.timedelta(days=day), line_id, q, c))
    # Another unit buys the same item at other costs; it must change nothing.
    headers += [(f"x{day:03d}", 2, DAY0 + dt.timedelta(days=day), dt.datetime(2023, 1, 1)) for day in range(0, 21, 5)]
    lines += [(f"x{day:04d}", f"x{day:03d}", 7, Decimal(50), Decimal(99)) for day in range(0, 21, 5)]
    counts = [(1, DAY0 + dt.timedelta(days=day), 7, Decimal(b), Decimal(pc)) for day, b, pc in raw_counts]
    ledger = Ledger(
        spark.createDataFrame(headers, PURCHASE_HEADER),
        spark.createDataFrame(lines, PURCHASE_LINE),
        spark.createDataFrame(counts, INVENTORY),
    )
    got = {r.count_date: (r.fifo_cost, r.method) for r in all_count_costs(ledger).collect()}
    assert got == model(lots, raw_counts)
