"""Small file-system queries through Hadoop's FileSystem API, so they work on
any store Spark can read (local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, path: str):
    """The Hadoop FileSystem of ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=value`` subfolders of ``path`` (none if it is missing)."""
    fs, hpath = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    return [status.getPath().getName()[len(prefix):]
            for status in fs.listStatus(hpath)
            if status.isDirectory() and status.getPath().getName().startswith(prefix)]
