"""Decimal and comparison helpers that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcost.schema import COST, RESULT_COST


def ratio6(value: Column, quantity: Column) -> Column:
    """``value / quantity`` as ``decimal(38,6)``, rounded half-up once.

    Values have at most 4 decimal places and quantities 2.  Spark derives the
    scale of a quotient from its operands' types; these two give exactly 6, so
    no second rounding follows.  NULL when the quantity is 0, so callers decide
    how a zero denominator is reported.
    """
    return F.when(quantity != 0, (value.cast("decimal(38,4)") / quantity.cast("decimal(38,2)")).cast(RESULT_COST))


def unit_cost2(value: Column, quantity: Column) -> Column:
    """``value / quantity`` rounded half-up once to 2 places; NULL for a zero quantity or a cost beyond ``decimal(8,2)``.

    Whole cents come from an integer division, since a decimal quotient would be rounded to 6 places first."""
    v, q = F.abs(value).cast("decimal(30,4)"), F.abs(quantity).cast("decimal(22,2)")
    cents = F.call_function("div", v * 200 + q, q * 2)
    signed = (F.signum(value) * F.signum(quantity)).cast("int") * cents
    return F.when((q != 0) & (v < q * 1_000_000), F.when(cents < 100_000_000, (signed.cast("decimal(10,0)") / 100).cast(COST)))


def average_with(value: Column, quantity: Column, more: Column, cost: Column) -> Column:
    """Average cost of ``quantity`` worth ``value`` and ``more`` at ``cost``, rounded half-up once to 6 places.

    The operands' types keep all 8 decimal places of the sum and give the quotient exactly 6."""
    total = value.cast("decimal(28,4)") + more.cast("decimal(13,2)") * cost.cast("decimal(18,6)")
    both = (quantity + more).cast("decimal(38,2)")
    return F.when(both != 0, (total.cast("decimal(38,8)") / both).cast(RESULT_COST))


def stock_value(quantity: Column, cost: Column) -> Column:
    """``quantity * cost`` with all 8 decimal places, for a quantity of type ``decimal(12,2)``."""
    return quantity * cost.cast("decimal(24,6)")


def money2(col: Column) -> Column:
    """Round a decimal half-up to 2 places as ``decimal(38,2)``."""
    return F.round(col, 2).cast("decimal(38,2)")


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when ``a`` and ``b`` differ; NULL differs from a value, two NULLs are equal."""
    return ~a.eqNullSafe(b)
