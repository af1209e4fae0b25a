"""Line-oriented text input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, glob: str, with_file: bool = False) -> DataFrame:
    """One row per line of every file matched by ``glob``, column ``line``.

    Lines keep their white space and Unicode; an empty line is the empty
    string. Only a newline ends a line; a carriage return is part of it. With ``with_file`` the source file path is added as ``file``.
    Files are split into tasks by size, so a single large file is still read
    in parallel.
    """
    df = spark.read.text(glob, lineSep="\n").withColumnRenamed("value", "line")
    if with_file:
        from pyspark.sql import functions as F
        df = df.withColumn("file", F.input_file_name())
    return df
