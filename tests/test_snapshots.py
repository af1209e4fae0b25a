"""A word-count table stays readable and exact when a stop leaves an unfinished snapshot."""

import os

from pyspark.sql import functions as F

from quarry.streaming.jobs import latest_values


def test_unfinished_snapshots_are_ignored(spark, scratch):
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)]]):
        spark.createDataFrame(rows, "word string, n long").write.parquet(f"{scratch}/changes/batch_id={batch}")
    os.makedirs(f"{scratch}/snapshots/upto=0")
    partial = f"{scratch}/snapshots/upto=1"
    spark.createDataFrame([("a", 2)], "word string, n long").write.parquet(partial)
    os.remove(f"{partial}/_SUCCESS")
    for upto in (None, 1):
        assert {tuple(r) for r in latest_values(spark, scratch, "word", upto=upto).collect()} == {("a", 2), ("b", 1)}


def test_carriage_returns_and_line_breaks_are_kept(spark, scratch):
    from quarry.sources.csv import read_csv
    from quarry.sources.text import read_lines
    with open(f"{scratch}/a.txt", "w", newline="") as out:
        out.write("one\rstill one\ntwo\n")
    assert read_lines(spark, f"{scratch}/a.txt").where(F.col("line").contains("\r")).count() == 1
    with open(f"{scratch}/a.csv", "w", newline="") as out:
        out.write('k,v\n1,"up\ndown"\n')
    assert [tuple(r) for r in read_csv(spark, f"{scratch}/a.csv", "k int, v string").collect()] == [(1, "up\ndown")]
