"""Small tables from literal records and integer ranges."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def from_records(spark: SparkSession, records: Iterable[Sequence], schema) -> DataFrame:
    """A table from literal rows (tuples or named tuples) and an explicit schema.

    Meant for parameters and lookups of a few rows; bulk data comes from files.
    """
    return spark.createDataFrame(list(records), schema)


def from_ranges(spark: SparkSession, ranges: Iterable[tuple[int, int]],
                column: str = "n") -> DataFrame:
    """Integers of the inclusive ranges ``(low, high)``, concatenated with repeats kept.

    Each range is generated by ``spark.range`` on the executors, so a wide
    range never passes through the driver.
    """
    parts = [spark.range(low, high + 1).withColumnRenamed("id", column)
             for low, high in ranges]
    if not parts:
        return spark.range(0).withColumnRenamed("id", column)
    return reduce(DataFrame.unionByName, parts)
