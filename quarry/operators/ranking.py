"""Top-k and first-rows operators.

Ordering followed by a limit plans as ``TakeOrderedAndProject``: each task
keeps its own best ``n`` rows and only those reach the final merge, so a
top-10 over any amount of data shuffles at most 10 rows per task and never
sorts the whole table. The rank is added after the limit, over ``n`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int,
          rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, with a 1-based rank when ``rank_col`` is set.

    ``order`` must end in a tie-break that makes it total, or ties are cut
    arbitrarily.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    best = df.orderBy(*order).limit(n)
    if rank_col is None:
        return best
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).cast("int").alias(rank_col), *best.columns)


def first_rows(df: DataFrame, n: int, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` when given (otherwise any ``n`` rows)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
