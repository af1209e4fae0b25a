"""Clustering on synthetic points with planted centres."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.clustering import (
    assignments,
    cluster_centers,
    fit_kmeans,
    lowest_label_centers,
    scaled_centers,
    silhouette,
    silhouette_sweep,
    spread,
)

# Planted centres and labels (the labels are made up for the test).
CENTERS = [(-0.312, 5.874, "Fail"), (0.916, 1.320, "Ok"), (-0.119, 1.601, "Ok"),
           (0.875, 4.599, "Fail"), (0.228, 7.030, "Ok")]
LOW, HIGH = (-0.99, 0.06), (1.07, 9.81)


def _planted(spark, per=200, extra=()):
    rng = np.random.default_rng(42)
    rows, i = [], 0
    for a, b, label in CENTERS:
        for _ in range(per):
            pa = float(np.clip(rng.normal(a, 0.025 * (HIGH[0] - LOW[0])), LOW[0], HIGH[0]))
            pb = float(np.clip(rng.normal(b, 0.025 * (HIGH[1] - LOW[1])), LOW[1], HIGH[1]))
            rows.append((i, pa, pb, label))
            i += 1
    rows += [(i, LOW[0], LOW[1], "Ok"), (i + 1, HIGH[0], HIGH[1], "Ok")]
    rows += list(extra)
    return spark.createDataFrame(rows, "point_id long, a double, b double, LABEL string")


def _close(got, want, tol=0.10):
    return all(abs(g - w) <= tol * max(abs(w), 1e-9) for g, w in zip(got, want))


def test_centers_within_tolerance(spark):
    df = _planted(spark, extra=[(9001, None, 1.0, "Ok"), (9002, float("nan"), 1.0, "Ok"),
                                (9003, 0.1, float("inf"), "Ok")])
    rows = cluster_centers(df, ["a", "b"], 5).orderBy("cluster").collect()
    want = sorted((a, b) for a, b, _ in CENTERS)
    assert [r.cluster for r in rows] == [0, 1, 2, 3, 4]
    for r, w in zip(rows, want):
        assert _close((r.a, r.b), w), (r, w)


def test_scaled_centers_map_back(spark):
    df = _planted(spark)
    scaled = scaled_centers(df, ["a", "b"], 5).orderBy("cluster").collect()
    plain = cluster_centers(df, ["a", "b"], 5).orderBy("cluster").collect()
    pdf = df.toPandas()
    for s, p in zip(scaled, plain):
        assert 0 <= s.a_scaled <= 1 and 0 <= s.b_scaled <= 1
        a = s.a_scaled * (pdf.a.max() - pdf.a.min()) + pdf.a.min()
        assert a == pytest.approx(p.a, rel=1e-9)


def test_assignments_are_nearest(spark):
    df = _planted(spark)
    centers = cluster_centers(df, ["a", "b"], 5).orderBy("cluster").collect()
    got = {r.point_id: r.cluster for r in assignments(df, ["a", "b"], 5, "point_id").collect()}
    pdf = df.toPandas()
    span_a, span_b = pdf.a.max() - pdf.a.min(), pdf.b.max() - pdf.b.min()
    for row in pdf.itertuples():
        d = [((row.a - c.a) / span_a) ** 2 + ((row.b - c.b) / span_b) ** 2 for c in centers]
        assert got[row.point_id] == int(np.argmin(d))


def test_lowest_label_centers(spark):
    rows = lowest_label_centers(_planted(spark), ["a", "b"], "LABEL", 5, n=2).collect()
    assert len(rows) == 2
    assert _close((rows[0].a, rows[0].b), (-0.312, 5.874))
    assert _close((rows[1].a, rows[1].b), (0.875, 4.599))
    assert all(r.label_rate == 0.0 for r in rows)


def test_silhouette_peaks_at_planted_k(spark):
    df = _planted(spark)
    sweep = {r.k: r.silhouette for r in silhouette_sweep(df, ["a", "b"], 2, 7).collect()}
    assert len(sweep) == 6 and max(sweep, key=sweep.get) == 5
    assert all(-1 <= v <= 1 for v in sweep.values())
    one = silhouette(df, ["a", "b"], 5).first()
    assert one.silhouette == pytest.approx(sweep[5], rel=1e-9)


def test_silhouette_matches_definition(spark):
    df = _planted(spark, per=15)
    score = silhouette(df, ["a", "b"], 5).first().silhouette
    fit = fit_kmeans(df, ["a", "b"], 5)
    try:
        pts = fit.assign().select("a_scaled", "b_scaled", "cluster").toPandas()
    finally:
        fit.release()
    x = pts[["a_scaled", "b_scaled"]].to_numpy()
    lab = pts.cluster.to_numpy()
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert score == pytest.approx(float(np.mean(s)), rel=1e-9)


def test_invalid_arguments(spark):
    df = _planted(spark, per=5)
    with pytest.raises(ValueError):
        cluster_centers(df, ["a", "b"], 1)
    with pytest.raises(ValueError):
        silhouette_sweep(df, ["a", "b"], 5, 4)
    with pytest.raises(ValueError):
        silhouette_sweep(df, ["a", "b"], 1, 4)
    empty = df.where("a > 100")
    with pytest.raises(ValueError):
        cluster_centers(empty, ["a", "b"], 2)


def test_single_point_set_has_no_silhouette(spark):
    df = spark.createDataFrame([(i, 1.0, 2.0) for i in range(10)], "point_id long, a double, b double")
    assert silhouette(df, ["a", "b"], 2).first().silhouette is None
    rows = cluster_centers(df, ["a", "b"], 3).collect()
    assert [(r.a, r.b) for r in rows] == [(1.0, 2.0)]


def test_a_fit_tells_whether_it_was_confirmed(spark, caplog):
    df = spark.createDataFrame([(float(x), float(x % 7)) for x in range(60)], "a double, b double")
    assert fit_kmeans(df, ["a", "b"], 2).confirmed and not caplog.records
    assert not fit_kmeans(df, ["a", "b"], 2, restarts=1).confirmed
    assert "none of 1 starts confirmed" in caplog.text


@pytest.mark.parametrize("parts", [1, 3, 40])
def test_rows_are_spread_evenly_however_they_come(spark, parts):
    spread_rows = spread(spark.range(1000).repartition(parts), rows_per_task=50)
    sizes = [r["count"] for r in spread_rows.groupBy(F.spark_partition_id()).count().collect()]
    slots = spark.sparkContext.defaultParallelism
    assert len(sizes) == slots * (1 + 1000 // (slots * 50)) and max(sizes) <= 50 + parts
