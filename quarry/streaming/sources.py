"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.sources.csv import NULL_MARKER, TIMESTAMP_FORMAT


def stream_csv(spark: SparkSession, path: str, schema: str | T.StructType,
               header: bool = True, max_files_per_trigger: int | None = None,
               multi_line: bool = True) -> DataFrame:
    """New CSV files in the folder ``path`` as an unbounded table.

    The schema is required: a stream cannot infer it, because files that
    have not arrived yet could disagree. Fields are read as by
    :func:`quarry.sources.csv.read_csv`, which also explains ``multi_line``.
    """
    reader = (spark.readStream.schema(schema)
              .option("header", header)
              .option("multiLine", multi_line)
              .option("quote", '"')
              .option("escape", '"')
              .option("nullValue", NULL_MARKER)
              .option("timestampFormat", TIMESTAMP_FORMAT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def stream_lines(spark: SparkSession, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new text files in the folder ``path``: column ``line``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
