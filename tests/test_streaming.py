"""Streaming jobs equal their batch results, however the input is split into
files and triggers, and after a stop and restart."""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import functions as F

from quarry.plans import weather
from quarry.sources.csv import write_csv
from quarry.sources.schemas import RETAIL_SCHEMA, WEATHER_SCHEMA
from quarry.streaming import (
    latest_values,
    run_until_idle,
    start_best_days,
    start_ingest,
    start_word_counts,
    start_yearly_weather,
    stream_csv,
    stream_lines,
)
from quarry.operators.text import word_counts


def _orders(spark, rows):
    out = []
    for i, (day, qty, price, name) in enumerate(rows):
        rec = {f.split()[0]: None for f in RETAIL_SCHEMA.split(", ")}
        rec.update(ordernumber=i, orderlinenumber=1, orderdate=day, quantityordered=qty,
                   priceeach=price, status="Shipped", customername=name, productcode="p",
                   source_file="f", addressline2="")
        out.append(tuple(rec.values()))
    return spark.createDataFrame(out, RETAIL_SCHEMA)


FILES = [
    [("1/6/2021 0:00", 10, 20.0, "Ann"), ("1/7/2021 0:00", 3, 100.0, " Bo ")],
    [("1/8/2021 0:00", 6, 50.0, "Cé")],
    [("1/6/2021 9:30", 5, 30.5, "Dee"), ("bad", 1, 1.0, "E")],
]


def _arrive(spark, rows, folder, name):
    """Write one CSV file with a header and move it into the watched folder."""
    tmp = os.path.join(os.path.dirname(folder), f"tmp-{uuid.uuid4().hex}")
    write_csv(_orders(spark, rows), tmp, header=True, partitions=1)
    part = [p for p in os.listdir(tmp) if p.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.move(os.path.join(tmp, part), os.path.join(folder, f"{name}.csv"))


def test_ingest_exactly_once(spark, scratch):
    incoming, table, ckpt = (os.path.join(scratch, x) for x in ("in", "table", "ckpt"))
    for i, rows in enumerate(FILES + [FILES[0]]):
        _arrive(spark, rows, incoming, f"f{i}")
        stream = stream_csv(spark, incoming, RETAIL_SCHEMA)
        run_until_idle(start_ingest(stream, ckpt, table))
    # Running again with nothing new adds nothing.
    run_until_idle(start_ingest(stream_csv(spark, incoming, RETAIL_SCHEMA), ckpt, table))
    got = spark.read.parquet(table)
    want = _orders(spark, [r for f in FILES + [FILES[0]] for r in f])
    assert got.count() == 7
    cols = ["orderdate", "quantityordered", "priceeach", "customername", "addressline2", "territory"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == \
        sorted(map(tuple, want.select(cols).collect()), key=str)


def test_yearly_weather_stream(spark, scratch):
    rows = [("S", "2019-01-21", 18.0, 34.0, 9.5), ("S", "2019-07-20", 75.0, 99.0, 6.0),
            ("S", "2020-01-01", -2.5, 9.0, None), ("S", "bad", 1.0, 2.0, 3.0)]
    df = spark.createDataFrame([(s, d, lo, hi, None, None, None, w, None) for s, d, lo, hi, w in rows],
                               WEATHER_SCHEMA)
    incoming, table, ckpt = (os.path.join(scratch, x) for x in ("in", "table", "ckpt"))
    os.makedirs(incoming)
    for i in range(2):
        tmp = os.path.join(scratch, f"tmp{i}")
        write_csv(df.where(F.col("temperaturemin") > 0 if i == 0 else F.col("temperaturemin") <= 0),
                  tmp, header=True, partitions=1)
        part = [p for p in os.listdir(tmp) if p.startswith("part-")][0]
        shutil.move(os.path.join(tmp, part), os.path.join(incoming, f"w{i}.csv"))
        stream = stream_csv(spark, incoming, WEATHER_SCHEMA)
        run_until_idle(start_yearly_weather(stream, ckpt, table))
    got = sorted(map(tuple, spark.read.parquet(table).collect()), key=str)
    want = sorted(map(tuple, weather.yearly_report(df).collect()), key=str)
    assert got == want


def test_word_count_stream(spark, scratch):
    texts = ["a b  a", "", "  ", "b c ", "c c c"]
    incoming, table, ckpt = (os.path.join(scratch, x) for x in ("in", "changes", "ckpt"))
    os.makedirs(incoming)
    for i, t in enumerate(texts):
        with open(os.path.join(incoming, f"{i}.txt"), "w") as f:
            f.write(t + "\n")
        run_until_idle(start_word_counts(stream_lines(spark, incoming), ckpt, table,
                                         compact_every=2))
        got = {r.word: r.n for r in latest_values(spark, table, "word").collect()}
        lines = spark.createDataFrame([(t,) for t in texts[:i + 1]], "line string")
        assert got == {r.word: r.n for r in word_counts(lines).collect()}
    assert sorted(os.listdir(os.path.join(table, "snapshots"))) == ["upto=1", "upto=3"]
    # As of an earlier batch: the totals after the first two files.
    early = {r.word: r.n for r in latest_values(spark, table, "word", upto=1).collect()}
    first_two = spark.createDataFrame([(t,) for t in texts[:2]], "line string")
    assert early == {r.word: r.n for r in word_counts(first_two).collect()}


def test_console_sink_runs_each_update(spark, scratch):
    from quarry.streaming import to_console
    from quarry.streaming.jobs import running_daily_revenue
    incoming = os.path.join(scratch, "in")
    _arrive(spark, FILES[0], incoming, "f0")
    daily = running_daily_revenue(stream_csv(spark, incoming, RETAIL_SCHEMA))
    # The console sink prints from the JVM; check the progress it reports.
    query = to_console(daily, os.path.join(scratch, "ckpt"))
    run_until_idle(query)
    progress = query.lastProgress
    assert "Console" in progress["sink"]["description"]
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2


def test_refuses_to_replace_a_folder_it_did_not_create(spark, scratch):
    import pytest
    incoming = os.path.join(scratch, "in")
    _arrive(spark, FILES[0], incoming, "f0")
    foreign = os.path.join(scratch, "someone-elses")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w") as f:
        f.write("data")
    stream = stream_csv(spark, incoming, RETAIL_SCHEMA)
    with pytest.raises(FileExistsError):
        start_best_days(stream, os.path.join(scratch, "ckpt"), foreign)
    assert os.listdir(foreign) == ["keep.txt"]
    ranking = os.path.join(scratch, "ranking")
    run_until_idle(start_best_days(stream, os.path.join(scratch, "ckpt"), ranking))
    with pytest.raises(FileExistsError):
        start_best_days(stream, os.path.join(scratch, "other-ckpt"), ranking)
