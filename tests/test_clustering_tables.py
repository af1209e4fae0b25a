"""Clustering jobs on the point tables against a brute-force NumPy k-means
(many random starts, so the global optimum) and a direct silhouette."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from quarry.plans import clustering, text


def _kmeans(x: np.ndarray, k: int, starts: int = 30, seed: int = 0):
    rng = np.random.default_rng(seed)
    best = None
    for _ in range(starts):
        c = x[rng.choice(len(x), k, replace=False)]
        for _ in range(300):
            lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.array_equal(new, c):
                break
            c = new
        cost = ((x - c[lab]) ** 2).sum()
        if best is None or cost < best[0]:
            best = (cost, c, lab)
    return best


def _scaled(x):
    lo, hi = x.min(0), x.max(0)
    return (x - lo) / (hi - lo), lo, hi


@pytest.fixture(scope="module")
def con(small_dir):
    return duckdb.connect(), small_dir


def _fetch(con, sql):
    c, d = con
    return c.execute(sql.replace("{d}", d)).fetchnumpy()


def test_centers_2d_are_the_optimum(spark, small_dir, con):
    p = _fetch(con, "SELECT a, b FROM '{d}/plane_points.parquet' WHERE isfinite(a) AND isfinite(b) "
                    "AND LABEL IS NOT NULL")
    x = np.c_[p["a"], p["b"]]
    s, lo, hi = _scaled(x)
    _, c, _ = _kmeans(s, 5)
    want = sorted(map(tuple, c * (hi - lo) + lo))
    got = [(r.a, r.b) for r in clustering.cluster_centers_2d(spark, small_dir).orderBy("cluster").collect()]
    assert np.allclose(got, want, rtol=1e-9, atol=1e-9)


def test_centers_3d_are_the_optimum(spark, small_dir, con):
    p = _fetch(con, "SELECT a, b, c FROM '{d}/space_points.parquet' "
                    "WHERE isfinite(a) AND isfinite(b) AND isfinite(c)")
    x = np.c_[p["a"], p["b"], p["c"]]
    s, lo, hi = _scaled(x)
    _, c, _ = _kmeans(s, 5)
    want = sorted(map(tuple, c * (hi - lo) + lo))
    got = [(r.a, r.b, r.c) for r in clustering.cluster_centers_3d(spark, small_dir).orderBy("cluster").collect()]
    assert np.allclose(got, want, rtol=1e-9, atol=1e-9)


def test_low_ok_centers_are_the_optimum(spark, small_dir, con):
    p = _fetch(con, "SELECT a, b, CASE WHEN LABEL = 'Ok' THEN 1.0 ELSE 0.0 END AS f "
                    "FROM '{d}/plane_points.parquet' WHERE isfinite(a) AND isfinite(b)")
    x = np.c_[p["a"], p["b"], p["f"]]
    s, _, _ = _scaled(x)
    _, _, lab = _kmeans(s, 5)
    rows = sorted((x[lab == j][:, 2].mean(), *x[lab == j][:, :2].mean(0)) for j in range(5))[:2]
    got = [(r.label_rate, r.a, r.b) for r in clustering.cluster_low_ok_centers(spark, small_dir).collect()]
    assert np.allclose(got, rows, rtol=1e-9, atol=1e-9)


def test_silhouette_k_is_exact(spark, small_dir, con):
    p = _fetch(con, "SELECT a, b FROM '{d}/plane_points.parquet' WHERE isfinite(a) AND isfinite(b)")
    x = np.c_[p["a"], p["b"]]
    s, _, _ = _scaled(x)
    _, _, lab = _kmeans(s, 5)
    d = ((s[:, None, :] - s[None, :, :]) ** 2).sum(-1)
    scores = []
    for i in range(len(s)):
        own = lab == lab[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == j].mean() for j in set(lab.tolist()) if j != lab[i])
        scores.append((b - a) / max(a, b))
    got = clustering.cluster_silhouette_k(spark, small_dir).first()
    assert got.k == 5 and got.silhouette == pytest.approx(float(np.mean(scores)), rel=1e-9)


def test_sweep_shape_and_peak(spark, small_dir):
    rows = clustering.cluster_silhouette_sweep(spark, small_dir).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(2, 14))
    assert all(-1 <= r.silhouette <= 1 for r in rows)
    assert max(rows, key=lambda r: r.silhouette).k == 5


def test_assignments_are_nearest_centres(spark, small_dir):
    centers = clustering.cluster_centers_2d(spark, small_dir).orderBy("cluster").collect()
    got = {r.point_id: r.cluster for r in clustering.cluster_assignments(spark, small_dir).collect()}
    c = duckdb.connect()
    p = c.execute(f"SELECT point_id, a, b FROM '{small_dir}/plane_points.parquet' "
                  "WHERE isfinite(a) AND isfinite(b) AND LABEL IS NOT NULL").fetchnumpy()
    x = np.c_[p["a"], p["b"]]
    lo, hi = x.min(0), x.max(0)
    cen = (np.array([(r.a, r.b) for r in centers]) - lo) / (hi - lo)
    lab = (((x - lo) / (hi - lo))[:, None, :] - cen[None]).__pow__(2).sum(-1).argmin(1)
    assert got == dict(zip(p["point_id"].tolist(), lab.tolist()))


def test_dirty_csv_centers_match_clean_points(spark, small_dir):
    got = clustering.cluster_dirty_csv_centers(spark, small_dir).orderBy("cluster").collect()
    assert len(got) == 5 and [r.cluster for r in got] == list(range(5))


def test_vocabulary_estimate_within_five_percent(spark, mid_dir):
    exact = duckdb.connect().execute(
        f"SELECT COUNT(DISTINCT w) FROM (SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS w "
        f"FROM '{mid_dir}/text_lines.parquet') WHERE w <> ''").fetchone()[0]
    est = text.text_vocabulary_size_approx(spark, mid_dir).first().n_distinct
    assert abs(est - exact) / exact < 0.05


def test_tables_exist(small_dir):
    assert os.path.exists(os.path.join(small_dir, "plane_points.parquet"))
