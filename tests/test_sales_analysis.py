"""Laws and extreme values of the analyses over order lines, weather and text."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.operators.aggregates import exact_mean_rounded
from quarry.operators.clustering import full_clusters
from quarry.operators.text import common_phrases
from quarry.plans import clustering, weather
from quarry.sources.csv import TIMESTAMP_FORMAT
from quarry.sources.schemas import RETAIL_SCHEMA
from quarry.streaming import run_until_idle, start_weekly_revenue, stream_csv, weekly_revenue


def _lines(spark, rows):
    """Order lines from dicts; columns left out are null."""
    schema = spark.createDataFrame([], RETAIL_SCHEMA).schema
    base = {"ordernumber": 1, "orderlinenumber": 1, "quantityordered": 2, "priceeach": 1.5, "orderdate": "1/6/2023 0:00",
            "year_id": 2023, "customername": "c", "productcode": "p", "source_file": "f", "arrived_at": dt.datetime(2023, 1, 7)}
    return spark.createDataFrame([tuple({**base, **r}.get(f.name) for f in schema) for r in rows], schema)


def test_no_cluster_stays_empty(spark):
    for values in ([1.0] * 7, [1.0, 1.0, 1.0, 2.0, 2.0, 9.0], [4.0, 5.0]):
        df = spark.createDataFrame([(f"c{i}", v) for i, v in enumerate(values)], "id string, v double")
        found = full_clusters(df, ["v"], 5, "id", by="v").collect()
        assert {r.cluster for r in found} == set(range(min(5, len(values)))) and len(found) == len(values)
    assert full_clusters(df.limit(0), ["v"], 5, "id", by="v").count() == 0


# Made-up prices that no shop asks.
ODD_PRICES = [float("nan"), float("inf"), 1e300, 1e12]


def test_extreme_measures_do_not_stop_a_mean(spark):
    df = spark.createDataFrame([(1, 1e15), (1, 1.0), (2, float("inf")), (3, 2.675), (3, None), (4, None)], "g int, v double")
    got = dict(map(tuple, df.groupBy("g").agg(exact_mean_rounded("v")).collect()))
    assert got == {1: 500000000000000.5, 2: float("inf"), 3: 2.68, 4: None}


def _weather(spark, rows):
    full = [(s, d, low, high) + (None,) * 5 for s, d, low, high in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} {'string' if i < 2 else 'double'}" for i, c in enumerate(weather.WEATHER_COLUMNS)))


def test_trend_of_a_single_day_is_null(spark):
    start = dt.date(2020, 1, 1)
    rows = [("one", "2020-01-01", 1.0, 2.0)] * 2 + [("bad", "2020-02-30", 1.0, 2.0), ("nan", "2020-02-01", float("nan"), 2.0)]
    rows += [(s, str(start + dt.timedelta(days=i)), i * 0.01 + up, i * 0.01 + up) for s, up in (("a", 0.0), ("b", 50.0)) for i in range(20)]
    got = {r.station: r for r in weather.station_trend(_weather(spark, rows)).collect()}
    assert set(got) == {"one", "a", "b"} and got["one"].trend is None and got["one"].n_rows == 2
    assert got["a"].trend == pytest.approx(3.6525) == got["b"].trend


def test_cold_spells(spark):
    cold, warm = 10.0, 40.0
    days = [("2019-12-31", cold), ("2020-01-01", 5.0), ("2020-01-01", warm), (" 2020-01-01 ", cold), ("2020-01-02", warm),
            ("2020-02-01", cold), ("2020-02-02", cold), ("2020-02-30", cold), ("2020-02-03", float("nan")), ("2020-02-04", cold)]
    got = weather.cold_spells(_weather(spark, [("s", d, t, 50.0) for d, t in days] + [("warm", "2020-01-01", warm, 50.0)])).collect()
    assert [tuple(r) for r in got] == [("s", dt.date(2019, 12, 31), dt.date(2020, 1, 1), 2, 5.0)]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_forecasts_beat_repeating_the_day_before(spark, folder, request):
    rows = weather.weather_next_day_forecast(spark, request.getfixturevalue(folder)).collect()
    value = {(r.station, r.day): r.actual for r in rows}
    assert len(value) == len(rows) and len({r.day.year for r in rows}) == 1
    pairs = [(r.actual, r.prediction, value[r.station, r.day - dt.timedelta(days=1)]) for r in rows
             if (r.station, r.day - dt.timedelta(days=1)) in value]
    error, repeated = (np.mean([abs(p[0] - p[i]) for p in pairs]) for i in (1, 2))
    assert len(pairs) >= 200 and error <= 0.9 * repeated


def test_forecasts_rest_on_earlier_days(spark):
    start, r = dt.date(2019, 6, 1), np.random.default_rng(3)
    rows = [(s, str(start + dt.timedelta(days=i)), 0.0, float(r.normal(60, 9))) for s in "ab" for i in range(300)]
    rows.append(("new", "2020-02-01", 0.0, 50.0))
    cut = "2020-02-01"
    changed = [(s, d, low, high + 40 * (d >= cut)) for s, d, low, high in rows]
    one, two = ({(f.station, str(f.day)): f.prediction for f in weather.next_day_forecast(_weather(spark, x)).collect()}
                for x in (rows, changed))
    assert set(one) == {(s, d) for s, d, *_ in rows if d >= "2020"} and None not in one.values()
    assert all(one[k] == pytest.approx(two[k], abs=1e-9) for k in one if k[1] <= cut)
    assert one["new", cut] == pytest.approx(np.mean([high for _, d, _, high in rows if d < cut]))
    first = weather.next_day_forecast(_weather(spark, [("a", "2020-01-01", 0.0, 1.0), ("a", "2020-01-02", 0.0, 5.0)])).collect()
    assert sorted((f.day.day, f.prediction) for f in first if f.prediction is not None) == [(2, 1.0)] and len(first) == 2
    assert weather.next_day_forecast(_weather(spark, rows).limit(0)).count() == 0


def test_labels_are_filled_in_and_doubted(spark):
    # Two made-up groups of points, with one wrong and three unclear labels.
    places = [(0.0, "Ok")] * 5 + [(0.0, "Fail"), (0.0, None), (9.0, "ok")] + [(9.0, "Fail")] * 5 + [(9.0, "Fail "), (float("nan"), "Ok"), (None, None)]
    points = spark.createDataFrame([(i, a if a is None else a + i / 100, 1.0 + i / 100, label) for i, (a, label) in enumerate(places)],
                                   "point_id long, a double, b double, LABEL string")
    got = {r.point_id: (r.predicted, r.verdict) for r in clustering.reviewed_labels(points, k=2).collect()}
    assert len(got) == 14 and got[0] == ("Ok", "kept") and got[5] == ("Ok", "doubtful") and got[6] == ("Ok", "filled")
    assert got[7] == got[13] == ("Fail", "filled") and got[8] == ("Fail", "kept")
    unlabelled = clustering.reviewed_labels(points.withColumn("LABEL", F.lit(None).cast("string"))).collect()
    assert {(r.predicted, r.verdict) for r in unlabelled} == {("Ok", "filled")} and len(unlabelled) == 14


def test_common_phrases_stay_within_their_error(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/text_lines.parquet")
    exact = Counter()
    for (line,) in lines.select("line").collect():
        words = [w for w in line.split(" ") if w]
        exact.update(zip(words, words[1:]))
    total = sum(exact.values())
    got = {(r.word_1, r.word_2): r.n for r in common_phrases(lines).collect()}
    assert {p for p, n in exact.items() if n >= 0.001 * total} <= set(got)
    assert all(exact[p] >= 0.0008 * total and abs(n - exact[p]) <= 0.0002 * total for p, n in got.items())
    assert common_phrases(lines.limit(0)).count() == 0


def test_weeks_close_to_late_lines(spark, scratch):
    # 2023-01-06 is in the week of Monday 2023-01-02, which closes on 2023-02-06.
    closes = dt.datetime(2023, 2, 6)
    rows = [{}, {"arrived_at": closes - dt.timedelta(microseconds=1)}, {"arrived_at": closes}, {"orderdate": "1/9/2023 0:00"},
            {"priceeach": float("nan")}, {"orderdate": "?"}, {"quantityordered": None}]
    results = []
    for parts in ([rows], [rows[3:], rows[:1], rows[1:3]]):
        folder = f"{scratch}/{len(parts)}"
        for part in parts:  # the job is stopped and started again between deliveries
            _lines(spark, part).write.mode("append").csv(f"{folder}/in", header=True, timestampFormat=TIMESTAMP_FORMAT)
            run_until_idle(start_weekly_revenue(stream_csv(spark, f"{folder}/in", RETAIL_SCHEMA), f"{folder}/checkpoint", f"{folder}/out"))
        results.append(sorted(map(tuple, weekly_revenue(spark, f"{folder}/out").collect())))
        assert spark.read.parquet(f"{folder}/out/late").count() == 1
    assert results[0] == results[1] == [(dt.date(2023, 1, 2), 2, 6.0), (dt.date(2023, 1, 9), 1, 3.0)]
