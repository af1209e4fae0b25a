"""Intermediate tables in the shared work folder, and row numbers built on them.

A table written there is read back from files that every executor reaches, so
the work behind it is never repeated when an executor is lost. The folders stay
until the shared folder is cleaned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and return it as read from there."""
    path = work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[str | Column], name: str) -> DataFrame:
    """Number all rows from 0 without gaps in the given order, in column ``name``.

    The sort is distributed: every task numbers its own range of rows, and the
    row counts of the ranges before it (one row per task) are added. ``order``
    should end with an identifier, so that equal keys can lie in several ranges.
    """
    mark, part = f"{name}_mark", f"{name}_part"
    marked = written(df.orderBy(*order).withColumn(mark, F.monotonically_increasing_id()), "ordered")
    marked = marked.withColumn(part, F.shiftright(mark, 33))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (marked.groupBy(part).agg(F.count(F.lit(1)).alias(name))
              .select(part, F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name)))
    in_part = F.col(mark).bitwiseAND(F.lit((1 << 33) - 1))
    return (marked.join(F.broadcast(starts), part)
            .withColumn(name, F.col(name) + in_part).drop(mark, part))
