"""Money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Quantity times the line's own unit price, widened to 64 bits first.

    Both inputs are 32-bit in the landed tables, and their product can exceed
    that range (a bulk line of 50000 units at 50000 each), so the product is
    always taken in BIGINT. The catalogue price is never used here.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast("bigint") * p.cast("bigint")
