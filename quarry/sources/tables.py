"""Named Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import work_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Selecting ``columns`` here (rather than after further steps) keeps the
    Parquet ``ReadSchema`` narrow even when a caller later adds expressions
    that Catalyst cannot see through.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written into the shared work folder and read back, so that jobs reading it often compute it once.

    Unlike a cache it outlives lost executors.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
