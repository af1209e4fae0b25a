"""CSV reading, validation and writing."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quarry.sources.csv import parse_csv_lines, read_clean_csv, read_csv, read_raw_csv, write_csv
from quarry.sources.text import read_lines

# Dirty lines of a point file, made up for the test.
DIRTY = [
    ("a,b,LABEL", None, None, None),
    ("0.1,1.0,Ok", 0.1, 1.0, "Ok"),
    ("0.2,2.0,Fail", 0.2, 2.0, "Fail"),
    ("x,3.0,Ok", "drop", None, None),
    ("0.4,,Ok", 0.4, None, "Ok"),
    ("0.5,5.0,", 0.5, 5.0, None),
    ("0.6,6.0", "drop", None, None),
    ("0.7,7.0,Ok,extra", "drop", None, None),
    ("NaN,8.0,Ok", float("nan"), 8.0, "Ok"),
    ("0.9,Infinity,Ok", 0.9, float("inf"), "Ok"),
    ("1.0,9.0,ok", 1.0, 9.0, "ok"),
    ('"1.5","-Infinity","Ok"', 1.5, float("-inf"), "Ok"),
    (" 2.5 , 3.5 ,Ok ", 2.5, 3.5, "Ok "),
    ("", "drop", None, None),
    ("1;2;Ok", "drop", None, None),
    ("a,b,LABEL", "drop", None, None),
    ("0x1p3,-1.5e-3,Ok", 8.0, -0.0015, "Ok"),
    ("0.9,-Inf,Ok", 0.9, float("-inf"), "Ok"),
    (".5d,2F,Ok", 0.5, 2.0, "Ok"),
    ("+Infinity,1,Ok", float("inf"), 1.0, "Ok"),
    ('3,4,"x,y"', 3.0, 4.0, "x,y"),
    (" Inf,1,Ok", "drop", None, None),
    ("+Inf,1,Ok", "drop", None, None),
    ("1e,1,Ok", "drop", None, None),
]


def test_parse_csv_lines_drops_malformed(spark):
    df = spark.createDataFrame([("f", i + 1, line) for i, (line, *_rest) in enumerate(DIRTY)],
                               "file_name string, line_no long, line string")
    parsed = parse_csv_lines(df.withColumn("h", F.col("line_no") == 1), "a DOUBLE, b DOUBLE, LABEL STRING",
                             keep=["file_name", "line_no"], header_col="h")
    got = {r.line_no: (r.a, r.b, r.LABEL) for r in parsed.collect()}
    want = {i + 1: tuple(rest) for i, (_line, *rest) in enumerate(DIRTY)
            if i > 0 and rest[0] != "drop"}
    assert set(got) == set(want)
    for k, (a, b, label) in want.items():
        ga, gb, gl = got[k]
        assert (ga != ga and a != a) or ga == a
        assert gb == b and gl == label


def test_parse_is_independent_of_projection(spark):
    df = spark.createDataFrame([(line,) for line, *_ in DIRTY[1:]], "line string")
    parsed = parse_csv_lines(df, "a DOUBLE, b DOUBLE, LABEL STRING")
    assert parsed.count() == parsed.select("a").count() == len(parsed.collect()) == 14


def test_round_trip_keeps_nulls_empty_strings_spaces_and_microseconds(spark, scratch):
    rows = [(1, "", " x ", None, 1.5, datetime(2024, 1, 2, 3, 4, 5, 123456)),
            (2, None, 'q"uote, comma', 3, None, None),
            (3, "été", "\ttab", 4, float("nan"), datetime(2019, 1, 1))]
    schema = "id long, s string, t string, i int, x double, ts timestamp"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "out")
    write_csv(df, path, header=True)
    back = {r.id: r for r in read_csv(spark, path, schema).collect()}
    assert back[1].s == "" and back[2].s is None and back[1].t == " x "
    assert back[2].t == 'q"uote, comma' and back[3].t == "\ttab"
    assert back[1].ts == datetime(2024, 1, 2, 3, 4, 5, 123456) and back[2].ts is None
    assert back[3].x != back[3].x


def test_write_refuses_existing_folder(spark, scratch):
    df = spark.range(3)
    path = os.path.join(scratch, "once")
    write_csv(df, path)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        write_csv(df, path)
    assert sorted(os.listdir(path)) == before


def test_write_rejects_vectors(spark, scratch):
    df = spark.range(1).select(F.array(F.lit(1.0)).alias("v"))
    with pytest.raises(ValueError):
        write_csv(df, os.path.join(scratch, "v"))


def test_raw_scan_keeps_header_as_row(spark, scratch):
    path = os.path.join(scratch, "w.csv")
    with open(path, "w") as f:
        f.write("station,date,t\nS1, 2019-01-01,1.5\nS2,,\n")
    rows = read_raw_csv(spark, path).collect()
    assert [tuple(r) for r in rows] == [("station", "date", "t"), ("S1", " 2019-01-01", "1.5"),
                                        ("S2", None, None)]


def test_read_lines_keeps_white_space(spark, scratch):
    folder = os.path.join(scratch, "articles")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("  lead\n\ntrail \t\nrepeat\nrepeat\n")
    got = sorted(r.line for r in read_lines(spark, os.path.join(folder, "*")).collect())
    assert got == sorted(["  lead", "", "trail \t", "repeat", "repeat"])


def test_read_clean_csv_from_files(spark, scratch):
    path = os.path.join(scratch, "points.csv")
    with open(path, "w") as f:
        f.write("\n".join(line for line, *_ in DIRTY) + "\n")
    df = read_clean_csv(spark, path, "a DOUBLE, b DOUBLE, LABEL STRING")
    assert df.count() == df.select("b").count() == 14
    assert df.where("LABEL = 'ok'").count() == 1


def test_read_csv_infers_types_with_other_delimiter(spark, scratch):
    path = os.path.join(scratch, "typed.csv")
    with open(path, "w") as f:
        f.write("a;b;label\n1.5;2;Ok\n-0.5;3;Fail\n")
    df = read_csv(spark, path, schema=None, sep=";")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == \
        [("a", "double"), ("b", "int"), ("label", "string")]
    assert df.count() == 2


def test_many_tasks_share_a_large_file_without_quoted_line_breaks(spark, scratch):
    path = f"{scratch}/large"
    write_csv(spark.range(200_000).selectExpr("id", "concat('row ', id) AS name"), path, header=True, partitions=1)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        whole = read_csv(spark, path, "id long, name string")
        shared = read_csv(spark, path, "id long, name string", multi_line=False)
        assert whole.rdd.getNumPartitions() == 1 < shared.rdd.getNumPartitions()
        assert shared.count() == 200_000 and shared.exceptAll(whole).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
