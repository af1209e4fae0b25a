"""Weather, retail and takings jobs on small hand-made tables."""

from __future__ import annotations

from datetime import date

import pytest

from quarry.plans import  weather
from quarry.sources.schemas import RETAIL_SCHEMA, WEATHER_SCHEMA


def _weather(spark):
    rows = [
        ("S", "2019-01-21", 18.0, 34.0, 9.5),
        ("S", "2019-07-20", 75.0, 99.0, 6.0),
        ("S", "2019-12-31", 38.0, 57.0, 4.5),
        ("S", "2020-01-01", -2.5, 9.0, None),
        ("S", "2020-02-29", 30.0, 100.5, 7.25),
        ("S", "2021-06-01", None, 80.0, None),
        ("T", " 2021-06-02 ", float("nan"), float("nan"), 1.005),
        ("T", "2021-02-30", 1.0, 2.0, 3.0),
        ("T", "06/01/2021", 1.0, 2.0, 3.0),
        ("T", None, 1.0, 2.0, 3.0),
    ]
    df = spark.createDataFrame([(s, d, lo, hi, None, None, None, w, None) for s, d, lo, hi, w in rows],
                               WEATHER_SCHEMA)
    return df


def test_yearly_report(spark):
    got = {r.year: (r.min_value, r.max_value, r.n, r.mean_value)
           for r in weather.yearly_report(_weather(spark)).collect()}
    assert got[2019] == (18.0, 99.0, 3, 6.67)
    assert got[2020] == (-2.5, 100.5, 2, 7.25)
    # NaN is skipped; the mean of the exact values rounds half up.
    assert got[2021] == (None, 80.0, 2, 1.01)
    assert got[None] == (1.0, 2.0, 3, 3.0)
    assert sum(v[2] for v in got.values()) == 10


def test_extremes_are_numeric(spark):
    r = weather.overall_extremes(_weather(spark)).first()
    assert (r.min_value, r.max_value) == (-2.5, 100.5)


def test_with_year_never_fails(spark):
    years = [r.year for r in weather.with_year(_weather(spark)).collect()]
    assert years == [2019, 2019, 2019, 2020, 2020, 2021, 2021, None, None, None]


def test_first_records_order(spark):
    rows = weather.first_records(_weather(spark), 3).collect()
    assert [r.date for r in rows] == ["2019-01-21", "2019-07-20", "2019-12-31"]


def _orders(spark, rows):
    full = []
    for i, (day, qty, price) in enumerate(rows):
        rec = {f.split()[0]: None for f in RETAIL_SCHEMA.split(", ")}
        rec.update(ordernumber=i, orderlinenumber=1, orderdate=day, quantityordered=qty,
                   priceeach=price, status="Shipped", customername="c", productcode="p",
                   source_file="f")
        full.append(tuple(rec.values()))
    return spark.createDataFrame(full, RETAIL_SCHEMA)


def _takings(spark):
    first = [(2017, 7), (2018, 900), (2019, 20), (2020, 11)]
    second = [(2017, 500), (2017, 430), (2019, 33)]
    rows = [("first", y, e) for y, e in first] + [("second", y, e) for y, e in second]
    return spark.createDataFrame(rows, "source string, year int, euros int")


def test_yearly_report_from_csv(spark, scratch):
    import os
    from quarry.sources.csv import write_csv
    path = os.path.join(scratch, "weather")
    write_csv(_weather(spark), path, header=True)
    got = sorted(map(tuple, weather.yearly_report_from_csv(spark, path).collect()), key=str)
    want = sorted(map(tuple, weather.yearly_report(_weather(spark)).collect()), key=str)
    assert got == want


def test_mean_with_infinite_measures(spark):
    from quarry.operators.aggregates import exact_mean_rounded
    rows = [("a", 1.0), ("a", 2.005), ("b", float("inf")), ("b", 1.0), ("c", float("inf")),
            ("c", float("-inf")), ("d", None), ("d", float("nan")), ("e", 1.005), ("e", 1.0)]
    df = spark.createDataFrame(rows, "g string, w double")
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_mean_rounded("w").alias("m")).collect()}
    assert got["a"] == 1.5 and got["b"] == float("inf") and got["c"] != got["c"]
    assert got["d"] is None and got["e"] == 1.0


def test_report_export_refuses_an_existing_folder(spark, scratch):
    import os
    path = os.path.join(scratch, "report")
    report = weather.yearly_report(_weather(spark))
    weather.export_report(report, path)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        weather.export_report(report, path)
    assert sorted(os.listdir(path)) == before
    back = sorted(map(tuple, weather.read_report(spark, path).collect()), key=str)
    assert back == sorted(map(tuple, report.collect()), key=str)
    # No header line: every line of the part files is a data row.
    lines = [line for name in before if name.startswith("part-")
             for line in open(os.path.join(path, name))]
    assert len(lines) == len(back) and not any(line.startswith("year") for line in lines)


def test_mean_is_rounded_once(spark):
    from quarry.operators.aggregates import exact_mean_rounded
    for value, mean in ((0.0049996, 0.0), (1.005, 1.01)):
        df = spark.createDataFrame([(value,)], "v double")
        assert df.agg(exact_mean_rounded("v")).first()[0] == mean
