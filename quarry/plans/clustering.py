"""Clustering jobs on the point tables: centres, assignments, silhouettes.

All jobs fit k-means with seed 1 on min-max scaled coordinates, after
dropping rows with a null, NaN or infinite coordinate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.clustering import (
    CLUSTER,
    assignments,
    cluster_centers,
    fit_kmeans,
    lowest_label_centers,
    save_fit,
    scaled_centers,
    silhouette,
    silhouette_sweep,
)
from quarry.operators.features import drop_incomplete, finite_rows
from quarry.plans.points import (
    PLANE,
    SPACE,
    load_plane,
    load_point_csv,
    load_space,
    validate_point_lines,
)

# Number of clusters of the centre, assignment and single-silhouette jobs.
K = 5


def complete_plane(plane: DataFrame) -> DataFrame:
    """Points with every column present (LABEL included)."""
    return plane.where(F.col("point_id").isNotNull() & F.col("LABEL").isNotNull())


def reviewed_labels(plane: DataFrame, k: int = K) -> DataFrame:
    """``point_id, LABEL, predicted, verdict`` of every point with finite coordinates.

    Points are clustered by where they lie, and ``predicted`` is the more frequent of the clear labels
    'Ok' and 'Fail' in a point's cluster ('Ok' if both or neither). The verdict on an unclear
    label is 'filled'; on a clear one 'kept', or 'doubtful' if it differs from ``predicted``.
    """
    placed = finite_rows(plane, PLANE).select("point_id", "LABEL", *PLANE)
    clear = F.coalesce(F.col("LABEL").isin("Ok", "Fail"), F.lit(False))
    fails = F.lit(False)
    labelled = complete_plane(placed)
    if not labelled.isEmpty():
        fit = fit_kmeans(labelled, PLANE, k)
        fit.release()
        placed = fit.assign(placed, keep=["point_id", "LABEL"])
        more_fail = F.count_if(F.col("LABEL") == "Fail") > F.count_if(F.col("LABEL") == "Ok")
        clusters = placed.where(clear).groupBy(CLUSTER).agg(more_fail.alias("fails")).where("fails").collect()
        fails = F.col(CLUSTER).isin([r[CLUSTER] for r in clusters])
    predicted = F.when(fails, "Fail").otherwise("Ok")
    verdict = F.when(~clear, "filled").when(F.col("LABEL") != predicted, "doubtful").otherwise("kept")
    return placed.select("point_id", "LABEL", predicted.alias("predicted"), verdict.alias("verdict"))


def store_plane_clusters(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the k = 5 clustering of the clean 2-D points and store it in the new folder ``path``."""
    fit = fit_kmeans(complete_plane(load_plane(spark, data_dir)), PLANE, K)
    fit.release()
    save_fit(fit, spark, path)


def cluster_centers_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 5 centres of the clean 2-D points, in original units."""
    return cluster_centers(complete_plane(load_plane(spark, data_dir)), PLANE, K)


def cluster_centers_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 5 centres of the 3-D points, in original units."""
    return cluster_centers(load_space(spark, data_dir), SPACE, K)


def cluster_scaled_centers_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2-D centres in the [0, 1] units they were fitted in."""
    return scaled_centers(complete_plane(load_plane(spark, data_dir)), PLANE, K)


def cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest centre of every clean 2-D point."""
    return assignments(complete_plane(load_plane(spark, data_dir)), PLANE, K, "point_id")


def cluster_low_ok_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering with the `Ok` flag as a dimension; the two centres with the lowest share
    of `Ok`."""
    return lowest_label_centers(load_plane(spark, data_dir), PLANE, "LABEL", K, n=2)


def cluster_silhouette_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette (squared Euclidean, scaled space) of the k = 5 clustering."""
    return silhouette(load_plane(spark, data_dir), PLANE, K)


def cluster_silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette for every k from 2 to 13."""
    return silhouette_sweep(load_plane(spark, data_dir), PLANE, 2, 13)


def cluster_dirty_csv_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 5 centres of points read from dirty CSV lines."""
    records = validate_point_lines(load_point_csv(spark, data_dir))
    complete = drop_incomplete(records, ["a", "b", "LABEL"])
    return cluster_centers(complete, PLANE, K)


def points_label_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unclear labels of the 2-D points filled in, and those that contradict their surroundings marked."""
    return reviewed_labels(load_plane(spark, data_dir))
