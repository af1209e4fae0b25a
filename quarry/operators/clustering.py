"""k-means clustering on min-max scaled columns, with silhouette scoring.

The pipeline for every clustering job:

1. drop rows with a null, NaN or infinite feature;
2. fit min-max scaling (one aggregate) and scale with column arithmetic;
3. persist the scaled feature vectors, since k-means passes over them once
   per iteration (``MEMORY_AND_DISK``, so a cache larger than memory spills
   instead of being recomputed from the source);
4. fit MLlib ``KMeans`` (k-means|| initialisation, Lloyd iterations, each an
   aggregate of per-cluster sums: the shuffle is k vectors per task, however
   many points there are);
5. number the clusters by ascending centre coordinates, so results do not
   depend on the order MLlib happens to return them in, and assign each point
   to the nearest centre with column expressions (ties to the smaller number).

Only model-sized values reach the driver: ranges (two numbers per column)
and centres (k per column).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.features import MinMaxScaling, assemble, finite_rows, label_flag

FEATURES = "features"
CLUSTER = "cluster"
FIT_SCHEMA = "ranges array<struct<name: string, low: double, high: double>>, centers array<array<double>>, cost double"
LOG = logging.getLogger(__name__)


def nearest_center(coords: Sequence[Column], centers: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre by squared Euclidean distance, ties to the smaller index."""
    dists = [sum(((x - F.lit(float(c))) * (x - F.lit(float(c)))
                  for x, c in zip(coords, center)), F.lit(0.0))
             for center in centers]
    if len(dists) == 1:
        return F.lit(0)
    best = F.least(*dists)
    expr = F.when(dists[0] == best, F.lit(0))
    for i, d in enumerate(dists[1:], start=1):
        expr = expr.when(d == best, F.lit(i))
    return expr.cast("int")


@dataclass
class ClusterFit:
    """A fitted clustering: scaling, ordered centres in scaled units and the data."""

    scaling: MinMaxScaling
    centers: list[tuple[float, ...]]
    scaled: DataFrame | None
    cost: float
    non_empty: int = 0
    confirmed: bool = True  # a second start reached the same cost

    @property
    def cols(self) -> tuple[str, ...]:
        return self.scaling.cols

    def assign(self, df: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
        """Scaled data (or ``df``, scaled here) with ``cluster`` added."""
        if df is None:
            data = self.scaled
        else:
            data = df.select(*keep, *self.cols,
                             *[self.scaling.scaled(c).alias(f"{c}_scaled") for c in self.cols])
        coords = [F.col(f"{c}_scaled") for c in self.cols]
        return data.withColumn(CLUSTER, nearest_center(coords, self.centers))

    def release(self) -> None:
        self.scaled.unpersist()


def _validate(k: int) -> None:
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")


def prepare(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
            ) -> tuple[MinMaxScaling, DataFrame]:
    """Clean, fit scaling and build the persisted feature table.

    The table holds ``keep``, the original ``cols``, their ``_scaled`` forms
    and the MLlib vector ``features``. Callers unpersist it when done.
    """
    clean = finite_rows(df.select(*dict.fromkeys([*keep, *cols])), cols)
    scaling = MinMaxScaling.fit(clean, cols)
    scaled = clean.select(*keep, *[c for c in cols if c not in keep],
                          *[scaling.scaled(c).alias(f"{c}_scaled") for c in cols])
    vectors = assemble(spread(scaled), [f"{c}_scaled" for c in cols], FEATURES)
    return scaling, vectors.persist(StorageLevel.MEMORY_AND_DISK)


def spread(df: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Spread rows evenly over the task slots, in as many turns as ``rows_per_task`` asks for.

    Iterative fits pass over the cached table many times. One shuffle before
    them gives every pass equal tasks, however the source's files are cut.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots * (1 + df.count() // (slots * rows_per_task)))


def fit_on(scaling: MinMaxScaling, vectors: DataFrame, k: int, seed: int = 1,
           max_iter: int = 100, restarts: int = 6, tol: float = 0.0,
           agree: int = 2, same_cost: float = 1e-9) -> ClusterFit:
    """Fit k-means on prepared vectors, restarting until the best fit is confirmed.

    k-means only finds a local optimum, and which one depends on the seed and
    on how the rows are partitioned (k-means|| samples per partition). Fits
    with seeds ``seed``, ``seed + 1``, ... are run until the lowest cost seen
    has been reached by ``agree`` fits (costs within ``same_cost``,
    relative), or ``restarts`` fits have run; the lowest-cost fit wins, ties
    to the smaller seed, and its ``confirmed`` tells which of the two it was.
    Two starts rarely fall into the same poor optimum,
    so on data with clear clusters this usually stops after two fits.

    A zero tolerance lets Lloyd's iterations run until the assignment stops
    changing (or ``max_iter`` is reached), so the centres are the means of
    their points.
    """
    _validate(k)

    def fit_seed(s: int) -> tuple[float, int, object]:
        model = KMeans(k=k, seed=s, maxIter=max_iter, tol=tol,
                       featuresCol=FEATURES, predictionCol="_kmeans").fit(vectors)
        return model.summary.trainingCost, s, model

    def confirmed(fits) -> bool:
        best = min(c for c, _, _ in fits)
        return sum(c <= best + same_cost * max(abs(best), 1e-300) for c, _, _ in fits) >= agree

    # The first `agree` fits are always needed; they run side by side.
    first = min(max(1, restarts), max(1, agree))
    with ThreadPoolExecutor(max_workers=first) as pool:
        fits = list(pool.map(fit_seed, range(seed, seed + first)))
    next_seed = seed + first
    while not confirmed(fits) and len(fits) < restarts:
        fits.append(fit_seed(next_seed))
        next_seed += 1
    cost, _, model = min(fits, key=lambda f: (f[0], f[1]))
    centers = sorted(tuple(float(v) for v in c) for c in model.clusterCenters())
    non_empty = sum(1 for size in model.summary.clusterSizes if size > 0)
    return ClusterFit(scaling, centers, vectors, cost, non_empty, confirmed(fits))


def fit_kmeans(df: DataFrame, cols: Sequence[str], k: int, seed: int = 1,
               keep: Sequence[str] = (), max_iter: int = 100, restarts: int = 6) -> ClusterFit:
    """Clean, scale and cluster ``cols`` into ``k`` groups.

    Raises ``ValueError`` for ``k < 2`` or when no row is left after cleaning.
    Logs a warning if no second start confirmed the best fit.
    Call :meth:`ClusterFit.release` when done with the result.
    """
    _validate(k)
    scaling, vectors = prepare(df, cols, keep)
    try:
        fit = fit_on(scaling, vectors, k, seed, max_iter, restarts)
    except Exception:
        vectors.unpersist()
        raise
    if not fit.confirmed:
        LOG.warning("k-means with k = %d: none of %d starts confirmed the lowest cost %g", k, restarts, fit.cost)
    return fit


def full_clusters(df: DataFrame, cols: Sequence[str], k: int, id_col: str, by: str, seed: int = 1) -> DataFrame:
    """``df`` with the number of each row's cluster, of which none is empty if ``k`` rows exist.

    Clusters are numbered from 0 by ascending mean of ``by``. Rows with a null, NaN or infinite
    measure are left out. Where the rows have fewer than ``k`` different places, k-means
    leaves clusters empty; the rows farthest from their centre then form one each (ties to the smaller ``id_col``).
    """
    clean = finite_rows(df, cols)
    if clean.isEmpty():
        return clean.withColumn(CLUSTER, F.lit(0))
    fit = fit_kmeans(clean, cols, k, seed)
    fit.release()
    scaled = [fit.scaling.scaled(c) for c in cols]
    assigned = clean.withColumn(CLUSTER, nearest_center(scaled, fit.centers))
    used = [r[0] for r in assigned.select(CLUSTER).distinct().collect()]
    if len(used) < k:
        distance = F.least(*(sum((x - c) * (x - c) for x, c in zip(scaled, center)) for center in fit.centers), F.lit(None))
        inner = Window.partitionBy(CLUSTER).orderBy("_apart", id_col)
        # The row nearest to each centre stays, so no cluster is emptied for another.
        moved = (assigned.withColumn("_apart", distance).withColumn("_place", F.row_number().over(inner))
                 .where("_place > 1").orderBy(F.desc("_apart"), id_col).limit(k - len(used)).select(id_col).collect())
        free = sorted(set(range(k)).difference(used))
        for number, (key,) in zip(free, moved):
            assigned = assigned.withColumn(CLUSTER, F.when(F.col(id_col) == F.lit(key), number).otherwise(F.col(CLUSTER)))
    means = sorted((r[1], r[0]) for r in assigned.groupBy(CLUSTER).agg(F.avg(by)).collect())
    number = F.create_map(*(F.lit(x) for i, (_, old) in enumerate(means) for x in (old, i)))
    return assigned.withColumn(CLUSTER, number[F.col(CLUSTER)])


def save_fit(fit: ClusterFit, spark: SparkSession, path: str) -> None:
    """Store the centres of a clustering and the ranges it was scaled with in a new folder."""
    ranges = list(zip(fit.cols, fit.scaling.mins, fit.scaling.maxs))
    row = ([tuple(r) for r in ranges], [list(c) for c in fit.centers], fit.cost)
    spark.createDataFrame([row], FIT_SCHEMA).coalesce(1).write.parquet(path)


def load_fit(spark: SparkSession, path: str) -> ClusterFit:
    """A clustering stored by :func:`save_fit`. It assigns rows of other tables; its own rows are not stored."""
    row = spark.read.schema(FIT_SCHEMA).parquet(path).first()
    cols, mins, maxs = zip(*row.ranges)
    return ClusterFit(MinMaxScaling(cols, mins, maxs), [tuple(c) for c in row.centers], None, row.cost)


def center_means(assigned: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Mean of every column per cluster, renumbered 0..k-1 by ascending means.

    Output: ``cluster, <col><suffix>...``. Empty clusters do not appear.
    """
    means = assigned.groupBy(CLUSTER).agg(*[F.avg(f"{c}{suffix}").alias(f"{c}{suffix}")
                                            for c in cols])
    order = [F.col(f"{c}{suffix}") for c in cols]
    w = Window.orderBy(*order)
    return means.select((F.row_number().over(w) - 1).cast("int").alias(CLUSTER),
                        *[F.col(f"{c}{suffix}") for c in cols])


def cluster_centers(df: DataFrame, cols: Sequence[str], k: int, seed: int = 1) -> DataFrame:
    """Centres of the k clusters in original units: ``cluster, *cols``."""
    fit = fit_kmeans(df, cols, k, seed)
    try:
        return _materialize(center_means(fit.assign(), cols))
    finally:
        fit.release()


def scaled_centers(df: DataFrame, cols: Sequence[str], k: int, seed: int = 1) -> DataFrame:
    """Centres in the [0, 1] units they were fitted in: ``cluster, <col>_scaled...``."""
    fit = fit_kmeans(df, cols, k, seed)
    try:
        return _materialize(center_means(fit.assign(), cols, suffix="_scaled"))
    finally:
        fit.release()


def assignments(df: DataFrame, cols: Sequence[str], k: int, id_col: str,
                seed: int = 1) -> DataFrame:
    """Each clean row's ``id_col`` and the number of its nearest centre.

    The result is computed from the source table, not from the cache used
    for fitting, so it stays valid after the cache is released.
    """
    fit = fit_kmeans(df, cols, k, seed, keep=[id_col])
    fit.release()
    clean = finite_rows(df.select(id_col, *cols), cols)
    return fit.assign(clean, keep=[id_col]).select(id_col, CLUSTER)


def lowest_label_centers(df: DataFrame, cols: Sequence[str], label: str, k: int,
                         n: int = 2, positive: str = "Ok", seed: int = 1) -> DataFrame:
    """Cluster the coordinates together with a 0/1 label flag and return the ``n``
    clusters with the lowest share of flagged points.

    The flag is a clustering dimension (scaled like the coordinates). Output:
    ``*cols, label_rate``, ordered by ``label_rate``, then coordinates.
    """
    flagged = df.select(*cols, label_flag(label, positive).alias("_flag"))
    dims = [*cols, "_flag"]
    fit = fit_kmeans(flagged, dims, k, seed)
    try:
        per = fit.assign().groupBy(CLUSTER).agg(
            *[F.avg(c).alias(c) for c in cols], F.avg("_flag").alias("label_rate"))
        order = [F.col("label_rate").asc(), *[F.col(c).asc() for c in cols]]
        return _materialize(per.orderBy(*order).limit(n).select(*cols, "label_rate"))
    finally:
        fit.release()


def silhouette_of(fit: ClusterFit) -> float | None:
    """Mean silhouette of a fit in scaled space with squared Euclidean distance.

    Null when fewer than two clusters are non-empty (the score is undefined).
    MLlib's evaluator is exact for squared Euclidean distance: it needs only
    per-cluster counts, sums and sums of squared norms, broadcast as k rows.
    """
    if fit.non_empty < 2 or len(set(fit.centers)) < 2:
        return None
    assigned = fit.assign()
    evaluator = ClusteringEvaluator(featuresCol=FEATURES, predictionCol=CLUSTER,
                                    metricName="silhouette",
                                    distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(assigned))


def silhouette(df: DataFrame, cols: Sequence[str], k: int, seed: int = 1) -> DataFrame:
    """Silhouette of the k-means clustering of ``cols``: one row ``k, silhouette``."""
    fit = fit_kmeans(df, cols, k, seed)
    try:
        score = silhouette_of(fit)
    finally:
        fit.release()
    return df.sparkSession.createDataFrame([(k, score)], "k int, silhouette double")


def silhouette_sweep(df: DataFrame, cols: Sequence[str], low: int, high: int,
                     seed: int = 1, max_iter: int = 20, tol: float = 1e-4,
                     concurrent_fits: int = 6) -> DataFrame:
    """Silhouette for every k from ``low`` to ``high`` inclusive: ``k, silhouette``.

    Scaling is fitted once and the scaled vectors are cached once for all
    fits. A sweep compares many k, so each fit uses MLlib's usual stopping
    rule (20 iterations or centres moving less than ``tol``) rather than
    iterating to a fixed point. Every k has two starts, and a third only if
    its cost is not below that of k - 1, which a good fit always is. Up to ``concurrent_fits`` values of k are
    fitted at the same time: each k-means pass is a short job, and running
    several side by side keeps the task slots busy between passes. Every fit
    is seeded, so the scores do not depend on this.
    """
    if low < 2 or low > high:
        raise ValueError(f"need 2 <= low <= high, got low={low}, high={high}")
    scaling, vectors = prepare(df, cols)

    def fit(k: int, first: int = seed, starts: int = 2) -> ClusterFit:
        return fit_on(scaling, vectors, k, first, max_iter=max_iter, tol=tol, restarts=starts)

    try:
        vectors.count()
        with ThreadPoolExecutor(max_workers=max(1, concurrent_fits)) as pool:
            fits = list(pool.map(fit, range(low, high + 1)))
            for i in range(1, len(fits)):
                if fits[i].cost >= fits[i - 1].cost:
                    fits[i] = min(fits[i], fit(low + i, seed + 2, 1), key=lambda f: f.cost)
            rows = list(zip(range(low, high + 1), pool.map(silhouette_of, fits)))
    finally:
        vectors.unpersist()
    return df.sparkSession.createDataFrame(rows, "k int, silhouette double")


def _materialize(df: DataFrame) -> DataFrame:
    """Collect a result of at most k rows into a local table.

    Results are computed from a cached table that is released when the call
    returns, so they are taken now; they hold one row per cluster.
    """
    rows = df.collect()
    return df.sparkSession.createDataFrame(rows, df.schema)
