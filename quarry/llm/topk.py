"""Exact search for the largest inner products of integer vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.vectors import finite_vectors, search


def best_products(k: int):
    """One tile of queries times one shard, and a partial selection of each row of the product."""
    def best(query_ids, queries, ids, matrix):
        order = np.argsort(ids, kind="stable")  # of equal scores, the first ones have the smaller ids
        ids, matrix = ids[order], matrix[order]
        largest = np.abs(queries).max(initial=0) * np.abs(matrix).max(initial=0) * queries.shape[1]
        found = []
        for at in range(0, len(query_ids), 256):
            own, some = query_ids[at:at + 256], queries[at:at + 256]
            # Doubles hold every partial sum exactly below 2^53; beyond, longs do, up to their range.
            scores = some @ matrix.T if largest < 2**53 else some.astype(np.int64) @ matrix.astype(np.int64).T
            lowest = -np.inf if scores.dtype == float else np.iinfo(np.int64).min
            other = own[:, None] != ids[None, :]
            keep = min(k, len(ids))
            scores = np.where(other, scores, lowest)
            bound = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep]
            hits = (scores >= bound[:, None]) & other
            many = np.flatnonzero(hits.sum(axis=1) > k)
            if len(many):  # keep no more of the lowest score than there is room for
                lowest = scores[many] == bound[many, None]
                above = (hits[many] & ~lowest).sum(axis=1, keepdims=True)
                hits[many] &= ~lowest | (np.cumsum(lowest & hits[many], axis=1) <= k - above)
            row, column = np.nonzero(hits)
            found.append((own[row], ids[column], scores[row, column].astype(np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found))
    return best


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                 id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of every query row with all other rows.

    Components x count as the integer floor(``scale`` * x), so the scores are
    exact (while they fit a long). Vectors that are null, empty or not finite
    take no part. ``is_query`` is a condition on ``id``. A repeated row is found as often as it
    occurs, but asked once. An empty table gives no rows.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return finite_vectors(rows, "id", "vector") \
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))

    table = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(column).alias("vector"))
    return search(table, usable, is_query, k, best_products(k), "long")
