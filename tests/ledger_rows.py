"""Small hand-built ledgers for the costing tests.

Items 1 to 5 are the published worked examples of the costing method.  The
other rows are made up for the tests: one item per edge case (items 11 to 22),
all at unit 1 counted on 2023-12-08, plus odd rows -- an upper-case copy of a
document, repeated lines, an orphan line and another unit's purchases.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockcost.schema import INVENTORY, PURCHASE_HEADER, PURCHASE_LINE, WORK_ITEMS, Ledger

COUNT_DATE = "2023-12-08"


def _d(md: str) -> dt.date:
    m, d = md.split("-")
    return dt.date(2023, int(m), int(d))


# item -> (count on 12-08 or None, purchases [(month-day, qty, cost)], earlier counts [(md, qty, cost)])
CASES = {
    1: ("100", [("12-07", "40", "15"), ("12-06", "25", "20")], [("12-01", "50", "10"), ("11-24", "20", "8")]),
    2: ("100", [("12-07", "40", "15"), ("12-06", "25", "20"), ("12-05", "45", "8")], [("12-01", "50", "10"), ("11-24", "20", "8")]),
    3: ("100", [("12-07", "40", "15"), ("12-06", "25", "20")], [("12-01", "20", "10"), ("11-24", "20", "8")]),
    4: (None, [("12-07", "40", "15"), ("12-06", "25", "20")], [("12-01", "20", "10"), ("11-24", "20", "8")]),
    5: ("100", [("12-07", "40", "15"), ("12-06", "25", "20"), ("12-05", "30", "20"), ("12-04", "45", "18"), ("12-03", "20", "17")],
        [("12-01", "50", "10"), ("11-24", "20", "8")]),
    11: ("100", [("12-07", "40", "15"), ("11-28", "30", "7")], [("12-01", "50", "10")]),
    12: ("100", [("12-07", "40", "15")], []),
    13: ("100", [], [("12-01", "50", "10")]),
    14: ("0", [("12-07", "40", "15")], [("12-01", "50", "10")]),
    15: ("30", [("12-08", "99", "99"), ("12-07", "40", "15")], []),
    16: ("65", [("12-07", "40", "15"), ("12-06", "25", "20"), ("12-05", "45", "8")], []),
    17: ("50", [("12-07", "40", "10"), ("12-07", "40", "20")], []),
    18: ("100", [("12-07", "120", "10"), ("12-06", "-50", "10"), ("12-05", "40", "10")], []),
    19: ("10", [("12-07", "0", "15")], [("12-01", "0", "10")]),
    20: ("10.50", [("12-07", "4.25", "3.33"), ("12-06", "9.10", "7.77")], []),
    21: ("60", [("12-07", "40", "15"), ("12-01", "20", "30")], [("12-01", "50", "10")]),
    22: (None, [], [("12-01", "50", "10")]),
}

# item -> (ledger rule cost, method, period rule cost, method); None = NULL
EXPECTED = {
    1: ("14.500000", "topped_up", "14.500000", "topped_up"),
    2: ("13.800000", "purchases", "13.800000", "purchases"),
    3: ("15.294118", "topped_up", "15.294118", "topped_up"),
    4: ("15.000000", "last_cost", "15.000000", "last_cost"),
    5: ("17.900000", "purchases", "17.900000", "purchases"),
    11: ("11.100000", "topped_up", "12.222222", "topped_up"),
    12: (None, "no_prior_count", "15.000000", "purchases_short"),
    13: (None, "no_purchase", "10.000000", "topped_up"),
    14: ("15.000000", "last_cost", "15.000000", "last_cost"),
    15: ("15.000000", "purchases", "15.000000", "purchases"),
    16: ("16.923077", "purchases", "16.923077", "purchases"),
    17: ("18.000000", "purchases", "18.000000", "purchases"),
    18: (None, "over_allocated", None, "over_allocated"),
    19: (None, "zero_quantity", None, "zero_quantity"),
    20: ("5.972857", "purchases", "5.972857", "purchases"),
    21: ("20.000000", "purchases", "13.333333", "topped_up"),
    22: (None, "no_purchase", None, "no_purchase"),
}


def _hid(md: str, unit: int = 1) -> str:
    m, d = md.split("-")
    return f"{unit:08d}-{int(m):04d}-{int(d):04d}-0000-000000000000"


def ledger(spark) -> Ledger:
    headers, lines, counts = [], [], []
    dates = sorted({md for _, (_, buys, _) in CASES.items() for md, _, _ in buys})
    for md in dates:
        headers.append((_hid(md), 1, _d(md), dt.datetime.combine(_d(md), dt.time(18, 0))))
    seq = 0
    for item, (count, buys, earlier) in CASES.items():
        for md, qty, cost in buys:
            seq += 1
            lines.append((f"{item:08d}-0000-0000-0000-{seq:012d}", _hid(md), item, Decimal(qty), Decimal(cost)))
        if count is not None:
            counts.append((1, _d("12-08"), item, Decimal(count), Decimal("0")))
        for md, qty, cost in earlier:
            counts.append((1, _d(md), item, Decimal(qty), Decimal(cost)))
    # Odd rows: the 12-07 document sent again in upper case, a repeated line
    # in upper case, an orphan line and another unit's purchases of item 1.
    headers.append((_hid("12-07").upper(), 1, _d("12-07"), dt.datetime(2023, 12, 7, 18, 0)))
    lines.append((lines[0][0].upper(), lines[0][1].upper(), *lines[0][2:]))
    lines.append(("ffffffff-0000-0000-0000-000000000001", "ffffffff-dead-0000-0000-000000000000", 1, Decimal("1000"), Decimal("1")))
    headers.append((_hid("12-07", unit=2), 2, _d("12-07"), dt.datetime(2023, 12, 7, 18, 0)))
    lines.append(("eeeeeeee-0000-0000-0000-000000000001", _hid("12-07", unit=2), 1, Decimal("500"), Decimal("2")))
    counts.append((2, _d("12-08"), 1, Decimal("10"), Decimal("0")))
    return Ledger(
        spark.createDataFrame(headers, PURCHASE_HEADER),
        spark.createDataFrame(lines, PURCHASE_LINE),
        spark.createDataFrame(counts, INVENTORY),
    )


def work_items(spark, extra=(None, 99, 2)):
    """Every case item plus a NULL, an unknown id and a repeated id."""
    return spark.createDataFrame([(i,) for i in CASES] + [(i,) for i in extra], WORK_ITEMS)
