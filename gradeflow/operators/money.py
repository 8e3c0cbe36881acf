"""Exact sums of money and revenue.

Double sums depend on the order rows are added in, which differs between runs
and partitionings.  Amounts are summed as decimals (exact, order-free) and
turned into doubles at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types wide enough for amounts, prices and their products.
AMOUNT = "decimal(30,8)"
COUNT = "decimal(20,0)"


def exact_sum(col: Column | str) -> Column:
    """Sum of a double column, computed exactly in decimal and returned as double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(AMOUNT)).cast("double")


def exact_product_sum(price: Column | str, quantity: Column | str) -> Column:
    """Sum of price * quantity, exact in decimal, returned as double."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.sum(p.cast(AMOUNT) * q.cast(COUNT)).cast("double")
