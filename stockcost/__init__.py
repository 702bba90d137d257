"""FIFO stock valuation on Spark.

Values counted stock on hand by the first-in, first-out method: the newest
purchase lots before a count explain the counted quantity, a shortfall is
topped up from the previous count, and items without a count fall back to the
last purchase cost.  Everything runs as DataFrame plans: lots are ranked with a
two-level running sum so no single task ever holds one item's whole history,
and each count only touches the purchase lots that can still be in stock.

Modules:

* ``schema`` / ``sources``  -- declared table schemas, parquet and JDBC I/O.
* ``functions``             -- column helpers (id normalisation, decimal rounding).
* ``operators``             -- cleaning, as-of lookups, the FIFO layer engine
                               and the costing branches.
* ``plans``                 -- the jobs a data team runs: costing, analytics,
                               data-quality reports, ledger table management.
* ``streaming``             -- Structured Streaming versions of the ledger jobs.
"""

from stockcost.schema import Ledger, read_ledger

__all__ = ["Ledger", "read_ledger"]
