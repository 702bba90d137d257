"""Column helpers shared by the operators."""

from stockcost.functions.columns import (
    money2,
    null_safe_differs,
    ratio6,
    stock_value,
)

__all__ = ["money2", "null_safe_differs", "ratio6", "stock_value"]
