"""Deliveries entered twice, on documents made up for the test."""

import datetime as dt
from decimal import Decimal

from stockcost.plans.review import repeated_purchase_documents
from stockcost.schema import INVENTORY, PURCHASE_HEADER, PURCHASE_LINE


def test_repeated_documents(spark, tmp_path):
    days = {"A": 1, "b": 4, "c": 11, "d": 30, "e": 4, "f": 5}
    unit = {"f": 2}
    headers = [(h, unit.get(h, 1), dt.date(2023, 5, day), dt.datetime(2023, 5, day)) for h, day in days.items()]
    headers.append(("a", *headers[0][1:]))  # the first document sent again in lower case
    bag = [(1, "2", "3"), (1, "2", "3"), (2, "1", "5")]
    lines = [(f"{h}{i}", h, item, Decimal(q), Decimal(c)) for h in "Abcdf" for i, (item, q, c) in enumerate(bag[::-1] if h == "b" else bag)]
    # Document e has the same total, but other lots.
    lines += [("e0", "e", 1, Decimal("4"), Decimal("3")), ("e1", "e", 2, Decimal("1"), Decimal("5")), ("e2", "e", 3, Decimal("1"), Decimal("0"))]
    for name, rows, schema in (("purchase_header", headers, PURCHASE_HEADER), ("purchase_line", lines, PURCHASE_LINE), ("inventory", [], INVENTORY)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(r.header_id, r.earlier_id, r.lines, r.value) for r in repeated_purchase_documents(spark, str(tmp_path)).collect()}
    assert found == {("b", "a", 3, Decimal("17.0000")), ("c", "b", 3, Decimal("17.0000"))}
