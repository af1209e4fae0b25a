"""Keyed split and least-squares fitting."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.regression import fit_linear, fit_metrics, split_bucket, split_parts
from quarry.plans.regression import score_to_csv

X = [0.25 * i for i in range(12)]
Y = [2.0 * x - 1.0 + (0.5 if i % 3 == 0 else -0.25) for i, x in enumerate(X)]


def _points(spark, extra=()):
    rows = [(i, x, y) for i, (x, y) in enumerate(zip(X, Y))] + list(extra)
    return spark.createDataFrame(rows, "sample_id long, X double, label double")


def test_fit_on_twelve_points(spark):
    fit = fit_linear(_points(spark, [(100, None, 1.0), (101, 2.0, None)]), ["X"], "label")
    slope, intercept = np.polyfit(X, Y, 1)
    assert fit.coefficients[0] == pytest.approx(slope, abs=1e-6)
    assert fit.intercept == pytest.approx(intercept, abs=1e-6)
    m = fit_metrics(fit, _points(spark)).first()
    assert m.n_rows == 12 and m.r2 == pytest.approx(np.corrcoef(X, Y)[0, 1] ** 2, abs=1e-6)
    values = spark.createDataFrame([(-0.5,), (3.14,), (7.5,), (None,)], "X double")
    got = [r.prediction for r in fit.predict(values).collect()]
    assert got[:3] == pytest.approx([intercept + slope * x for x in (-0.5, 3.14, 7.5)], abs=1e-6)
    assert got[3] is None


def test_label_cannot_be_a_feature(spark):
    with pytest.raises(ValueError):
        fit_linear(_points(spark), ["X", "label"], "label")


def test_constant_feature_fails(spark):
    df = spark.createDataFrame([(1, 2.0, 1.0), (2, 2.0, 3.0)], "sample_id long, X double, label double")
    with pytest.raises(ValueError):
        fit_linear(df, ["X"], "label")


def test_bucket_matches_md5(spark):
    rows = spark.range(50).select(F.col("id").alias("k"), split_bucket("k").alias("b")).collect()
    for r in rows:
        digest = hashlib.md5(f"1:{r.k}".encode()).hexdigest()
        assert r.b == int(digest[:8], 16) / 2**32


def test_split_is_disjoint_complete_and_partition_free(spark):
    df = spark.range(2000).withColumnRenamed("id", "sample_id")
    a = split_parts(df, "sample_id").collect()
    b = split_parts(df.repartition(7), "sample_id").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(a) == 2000 and {r.part for r in a} == {"train", "test"}
    share = sum(r.part == "train" for r in a) / 2000
    assert 0.65 < share < 0.75


def test_scores_written_once(spark, scratch):
    fit = fit_linear(_points(spark), ["X"], "label")
    inputs = spark.createDataFrame([(1, 1.0), (2, None)], "input_id long, X double")
    path = os.path.join(scratch, "scores")
    score_to_csv(fit, inputs, path, ("input_id", "X"))
    back = spark.read.schema("input_id long, X double, prediction double").csv(path).collect()
    assert sorted((r.input_id, r.prediction is None) for r in back) == [(1, False), (2, True)]
    with pytest.raises(Exception):
        score_to_csv(fit, inputs, path, ("input_id", "X"))


def test_split_parts_cover_every_row_once(spark):
    from quarry.operators.regression import split
    df = spark.range(1000).withColumnRenamed("id", "sample_id")
    train, test = split(df, "sample_id", (0.7, 0.3), seed=1)
    ids_train = {r.sample_id for r in train.collect()}
    ids_test = {r.sample_id for r in test.collect()}
    assert not ids_train & ids_test and len(ids_train | ids_test) == 1000
    three = split(df, "sample_id", (1, 1, 2), seed=7)
    assert sum(p.count() for p in three) == 1000


def test_metrics_of_empty_and_constant_parts(spark):
    fit = fit_linear(_points(spark), ["X"], "label")
    empty = fit_metrics(fit, _points(spark).where("X > 100")).first()
    assert (empty.n_rows, empty.r2, empty.rmse) == (0, None, None)
    one = fit_metrics(fit, _points(spark).where("sample_id = 3")).first()
    assert one.n_rows == 1 and one.r2 is None and one.rmse >= 0
