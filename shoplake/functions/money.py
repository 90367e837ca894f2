"""Exact money arithmetic.

Amounts stay decimal end to end: ``INT * DECIMAL(10,2)`` is ``DECIMAL(21,2)`` and its sum
``DECIMAL(31,2)``.  Rates are passed as text or ``Decimal`` and never as floats, and rounding
happens once, half away from zero, when a value is stored as ``DECIMAL(18,2)``.  ANSI mode makes an
overflowing store fail instead of wrapping.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Line amount ``quantity * unit_price``; NULL when either side is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q * p


def to_balance(c: Column) -> Column:
    """Store a decimal as DECIMAL(18,2), rounding half away from zero."""
    return F.round(c, 2).cast("decimal(18,2)")


def money_sum(c: Column) -> Column:
    """SUM of a money expression as DECIMAL(18,2); NULL when every term is NULL."""
    return to_balance(F.sum(c))


def decimal_lit(value: str | Decimal | int) -> Column:
    """A decimal literal of exactly the given digits (never through a float)."""
    d = Decimal(str(value))
    exp = d.as_tuple().exponent
    scale = max(0, -exp) if isinstance(exp, int) else 0
    digits = len(d.as_tuple().digits)
    precision = max(digits, scale + 1, 1)
    return F.lit(str(d)).cast(f"decimal({min(precision, 38)},{scale})")


def reward(total: Column, rate: str | Decimal) -> Column:
    """``rate * total`` rounded half away from zero to cents, as DECIMAL(18,2)."""
    return to_balance(total * decimal_lit(rate))
