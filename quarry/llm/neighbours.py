"""Approximate nearest neighbours through a few stable projections and a kd-tree.

Vectors of length one are projected to a few dimensions by Gaussian (2-stable)
directions, so a squared projected distance is the true one times a chi-square
variable. A kd-tree over the projections hands out neighbours from near to far;
each is verified on its original vector; and the search of a query stops when the
next projected distance is one that a vector nearer than the k-th best would
exceed with a small probability only.
"""

from __future__ import annotations

from functools import lru_cache
from math import gamma

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.vectors import finite_vectors, first_k, search

# Rows in a leaf at most; queries that go through a tree together, and pairs of vectors compared
# at a time, both to bound memory.
LEAF, TOGETHER, PAIRS = 128, 768, 1024


@lru_cache
def chi_square_quantile(chance: float, degrees: int) -> float:
    """The value that a chi-square variable stays below with the given chance."""
    x = np.linspace(0, degrees + 20 * np.sqrt(2 * degrees), 200_001)[1:]
    density = x ** (degrees / 2 - 1) * np.exp(-x / 2) / (2 ** (degrees / 2) * gamma(degrees / 2))
    return float(x[np.searchsorted(np.cumsum(density) * (x[1] - x[0]), chance)])


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """The leaves of a kd-tree: rows split at the median of the widest dimension."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2)
        open_nodes += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def box_distances(points: np.ndarray, low: np.ndarray, leaves: list[np.ndarray]) -> np.ndarray:
    """The squared distance of every point to the box around every leaf."""
    apart = np.empty((len(points), len(leaves)))
    for leaf, rows in enumerate(leaves):
        gap = np.maximum(np.maximum(low[rows].min(axis=0) - points, points - low[rows].max(axis=0)), 0)
        apart[:, leaf] = (gap * gap).sum(axis=1)
    return apart


def cosines(a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray) -> np.ndarray:
    """Pair by pair, so that equal vectors have equal scores wherever they stand."""
    scores = np.empty(len(a_rows))
    for at in range(0, len(scores), PAIRS):
        x, y = a[a_rows[at:at + PAIRS]], b[b_rows[at:at + PAIRS]]
        scores[at:at + PAIRS] = (x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1)))
    return scores


def nearest(k: int, projections: int, chance: float, seed: int):
    """The search of one tile of queries in one shard.

    Every query goes through the leaves from near to far. They do so in turns, so
    that all queries that are at the same leaf are compared with it in one product.
    """
    limit = chi_square_quantile(chance, projections)

    def best(query_ids, queries, ids, matrix):
        directions = np.random.default_rng(seed).normal(size=(matrix.shape[1], projections))
        unit, asked = (x / np.sqrt((x * x).sum(axis=1, keepdims=True)) for x in (matrix, queries))
        low, wanted = unit @ directions, asked @ directions
        low_square, wanted_square = (low * low).sum(axis=1), (wanted * wanted).sum(axis=1)
        leaves = kd_leaves(low)
        members = np.array([np.resize(rows, LEAF) for rows in leaves])
        bounds = box_distances(wanted, low, leaves)
        path = np.argsort(bounds, axis=1, kind="stable")
        # One score more than k is kept: the reach stays open until more than k rows were met.
        top, reach = np.full((len(queries), k + 1), -np.inf), np.full(len(queries), np.inf)

        def leaf_scores(asking, at):
            """Scores of each query with the rows of its leaf within reach; -inf for all others."""
            scores = np.full((len(asking), LEAF), -np.inf)
            for leaf in np.unique(at):
                here, rows = np.flatnonzero(at == leaf), leaves[leaf]
                some = asking[here]
                apart = wanted_square[some, None] + low_square[rows] - 2 * (wanted[some] @ low[rows].T)
                near = (apart <= reach[some, None] * limit + 1e-12) & (ids[rows] != query_ids[some, None])
                scores[here, :len(rows)] = np.where(near, asked[some] @ unit[rows].T, -np.inf)
            return scores

        def walk(asking):
            """The k best rows for each of the queries ``asking``, and their exact scores."""
            found = query_ids[:0], ids[:0], np.empty(0)
            for turn in range(len(leaves)):
                # The stopping test: all leaves that follow are farther.
                asking = asking[~(bounds[asking, path[asking, turn]] > reach[asking] * limit)]
                if not len(asking):
                    break
                scores = leaf_scores(asking, path[asking, turn])
                better = scores.max(axis=1) >= top[asking, 0] - 1e-12
                some, scores = asking[better], scores[better]
                top[some] = np.sort(np.hstack((top[some], scores)), axis=1)[:, -k - 1:]
                kth = top[some, 1]
                reach[some] = np.where(top[some, 0] > -np.inf, np.maximum(2 - 2 * kth, 0) + 1e-12, np.inf)
                # Ties stay in; rounding is settled by the exact scores.
                query, place = np.nonzero((scores >= kth[:, None] - 1e-12) & (scores > -np.inf))
                query = some[query]
                row = members[path[query, turn], place]
                exact = cosines(matrix, row, queries, query)
                found = first_k(*(np.concatenate(x) for x in zip(found, (query_ids[query], ids[row], exact))), k)
            return found

        parts = [walk(np.arange(at, min(at + TOGETHER, len(queries)))) for at in range(0, len(queries), TOGETHER)]
        return tuple(np.concatenate(x) for x in zip(*parts))
    return best


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, projections: int = 12, chance: float = 0.9,
                       seed: int = 7, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Nearly the ``k`` rows with the largest cosine to every query row, itself left out.

    Scores are exact cosines of the original vectors. Every row is indexed. A true
    neighbour is missed with a probability of 1 - ``chance`` at most, less where
    a shard of the table holds few near rows. Vectors that are null, empty, zero or
    not finite take no part. ``is_query`` is a condition on ``id``. A repeated row is found as often as it
    occurs, but asked once. An empty table gives no rows.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return finite_vectors(rows, "id", "vector").where(F.exists("vector", lambda x: x != 0))

    table = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(column).alias("vector"))
    return search(table, usable, is_query, k, nearest(k, projections, chance, seed), "double")
