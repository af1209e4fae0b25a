"""Numeric expressions: finiteness checks and exact products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_nan_safe(col: Column | str) -> Column:
    """True for NaN, false for numbers and null (never null itself)."""
    return F.coalesce(F.isnan(_c(col)), F.lit(False))


def is_finite(col: Column | str) -> Column:
    """True when the value is neither null, NaN nor infinite."""
    c = _c(col)
    return (c.isNotNull() & ~F.isnan(c)
            & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf"))))


# Prices from here on are no longer kept as decimals.
LARGE_PRICE = 1e8


def exact_product(quantity: Column | str, price: Column | str) -> Column:
    """quantity x price as an exact decimal.

    Money is summed exactly and converted to double last, so the result does
    not depend on the order in which partial sums are combined. Prices keep
    14 decimal places, more than a price of this size has in a double. The
    product is null for a price that is NaN, infinite or at least
    ``LARGE_PRICE`` in size; :func:`large_product` covers those.
    """
    p = _c(price)
    return _c(quantity).cast("decimal(10,0)") * F.when(F.abs(p) < LARGE_PRICE, p).cast("decimal(24,14)")


def large_product(quantity: Column | str, price: Column | str) -> Column:
    """quantity x price as a double where :func:`exact_product` leaves the price out, else null."""
    p = _c(price)
    return F.when(~(F.abs(p) < LARGE_PRICE), _c(quantity).cast("double") * p)
