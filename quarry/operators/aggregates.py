"""Grouped and global aggregates over tables.

Every aggregate here is a single ``groupBy().agg()``: Spark computes partial
aggregates inside each input task and shuffles only one row per group and
task, so a hot key (a year or day holding a large share of rows) costs no
more shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import exact_product, is_finite, large_product


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def skip_nan(col: Column | str) -> Column:
    """The value, with NaN turned into null so that aggregates skip it.

    Spark orders NaN above every number, so ``max`` over a column holding a
    NaN would return NaN; turning it into null lets min, max and mean skip it.
    """
    c = _c(col)
    return F.when(~F.isnan(c), c)


def extremes(df: DataFrame, low: str, high: str, by: Sequence[str] = ()) -> DataFrame:
    """Smallest ``low`` and largest ``high`` per group (or overall).

    Null and NaN values are skipped; values compare as numbers. Output:
    ``*by, min_value, max_value``.
    """
    return df.groupBy(*by).agg(
        F.min(skip_nan(F.col(low).cast("double"))).alias("min_value"),
        F.max(skip_nan(F.col(high).cast("double"))).alias("max_value"),
    )


def exact_total(exact: Column | str, large: Column | str) -> Column:
    """The sum of amounts as a double.

    Amounts of ordinary size are in ``exact``, as decimals, and summed exactly. Those
    too large for that, infinite or NaN are in ``large``, as doubles, and added to the
    sum as doubles are: so one odd amount neither stops a job nor gets lost.
    """
    large = _c(large)
    sum_exact = F.sum(_c(exact)).cast("double")
    return F.when(F.count(large) == 0, sum_exact).otherwise(F.coalesce(sum_exact, F.lit(0.0)) + F.sum(large))


def exact_mean_rounded(col: Column | str, places: int = 2) -> Column:
    """Mean of a measure, rounded half up to ``places`` decimals.

    Measures below 10^12 are taken to 14 decimal places and summed exactly,
    so the rounding does not depend on the order of a floating-point sum.
    Null and NaN are skipped; a group with no value gives null. Larger and infinite
    measures are added as doubles: an infinite one makes the mean infinite (NaN
    when both signs occur).
    """
    v = skip_nan(_c(col))
    small = F.abs(v) < 1e12
    exact, large = F.when(small, v).cast("decimal(28,14)"), F.when(~small, v)
    return (F.when(F.count(large) == 0, F.round(F.sum(exact) / F.count(v), places).cast("double"))
             .otherwise(F.round(exact_total(exact, large) / F.count(v), places)))


def yearly_summary(df: DataFrame, year_col: str, low: str, high: str, mean: str,
                   by: Sequence[str] = ()) -> DataFrame:
    """Per group and year: lowest ``low``, highest ``high``, row count and rounded mean.

    ``n`` counts every row of the group, including repeats and rows whose
    measures are null. Output: ``*by, year, min_value, max_value, n, mean_value``.
    """
    keys = [*by, year_col]
    out = df.groupBy(*keys).agg(
        F.min(skip_nan(F.col(low).cast("double"))).alias("min_value"),
        F.max(skip_nan(F.col(high).cast("double"))).alias("max_value"),
        F.count(F.lit(1)).alias("n"),
        exact_mean_rounded(mean).alias("mean_value"),
    )
    if year_col != "year":
        out = out.withColumnRenamed(year_col, "year")
    return out


def column_ranges(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Minimum and maximum of each column over its finite values, one row per column.

    Each column is judged on its own: a null, NaN or infinite value in one
    column does not hide the row's other values. All ranges come from one
    aggregate, so the table is scanned once. Output: ``name, min_value, max_value``.
    """
    if not cols:
        raise ValueError("column_ranges needs at least one column")
    aggs = []
    for c in cols:
        v = F.when(is_finite(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs += [F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(f"min_{c}").alias("min_value"),
                 F.col(f"max_{c}").alias("max_value"))
        for c in cols
    ])
    return wide.select(F.inline(rows))


def totals(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Sum of ``value`` per ``key``, as a 64-bit integer.

    Repeated rows each count, negatives count and nulls are skipped; a key
    whose values are all null has a null total. A null key forms its own group.
    """
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def revenue_parts(quantity: str = "quantityordered", price: str = "priceeach") -> list[Column]:
    """The revenue of one order line as columns ``exact`` and ``large`` for :func:`exact_total`.

    Both are null when either factor is.
    """
    return [exact_product(quantity, price).alias("exact"), large_product(quantity, price).alias("large")]


def has_revenue() -> Column:
    """Whether a line with :func:`revenue_parts` has a revenue."""
    return F.col("exact").isNotNull() | F.col("large").isNotNull()


def revenue_by(df: DataFrame, key: Column, key_name: str, quantity: str = "quantityordered",
               price: str = "priceeach") -> DataFrame:
    """Exact revenue per key: the sum of quantity x price over lines with both factors.

    Lines without a key or without a revenue are left out; the sum is exact
    and returned as double (see :func:`exact_total` for extreme prices). Output: ``key_name, revenue``.
    """
    line = F.struct(key.alias(key_name), *revenue_parts(quantity, price))
    # The filter cannot pass `inline`, so the key is computed once per line.
    return (df.select(F.inline(F.array(line)))
              .where(F.col(key_name).isNotNull() & has_revenue())
              .groupBy(key_name)
              .agg(exact_total("exact", "large").alias("revenue")))


def sum_of_squares(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact sum of ``col`` squared per group, as ``decimal(38,0)``.

    Values are widened to decimals before multiplying, so 32-bit values near
    2^31 neither overflow nor lose digits. Null if a group has no value.
    """
    v = F.col(col).cast("decimal(20,0)")
    return df.groupBy(*by).agg(F.sum(v * v).cast("decimal(38,0)").alias("sum_sq"))
