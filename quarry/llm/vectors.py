"""Blocks of vectors, and every query tile against every shard of vectors.

A block is a few thousand vectors in one row, so that tasks work on matrices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors in a shard block, and queries in a tile. Shards are dealt into lanes of a few
# blocks, LANES at least, and each tile of queries goes to every lane.
SHARD, TILE, LANES = 8192, 2048, 48
BLOCK = "dim int, ids binary, matrix binary"


def finite_vectors(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector has only finite components.

    Rows without an id, and null or empty vectors, are left out.
    """
    plain = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return plain.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def block(dim: int) -> pa.RecordBatch:
        ids, rows = (np.concatenate(x) for x in zip(*waiting.pop(dim)))
        return pa.RecordBatch.from_arrays([pa.array([dim], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                                           pa.array([rows.tobytes()], pa.binary())], names=["dim", "ids", "matrix"])

    for batch in batches:
        for at in range(0, len(batch), most):
            ids, vectors = np.asarray(batch["id"][at:at + most]), batch["vector"][at:at + most]
            sizes, values = np.asarray(vectors.value_lengths()), np.asarray(vectors.flatten())
            starts = np.cumsum(sizes) - sizes
            for dim in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == dim)
                waiting.setdefault(dim, []).append((ids[rows], values[starts[rows][:, None] + np.arange(dim)]))
                if sum(len(i) for i, _ in waiting[dim]) >= most:
                    yield block(dim)
    for dim in list(waiting):
        yield block(dim)


def search(table: DataFrame, usable: Callable[[DataFrame], DataFrame], is_query: Column, k: int,
           best: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]],
           score_type: str) -> DataFrame:
    """The ``k`` best candidates of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``usable`` takes rows of ``table``, which has a column ``id``, and returns ``id`` and
    ``vector`` of those that take part. The queries are some of them, and a
    query's own id is no candidate. ``best(query_ids, queries, ids, matrix)``
    returns query ids, candidate ids and scores, with the best k of one shard for
    each query. The lists are merged as a tree: shard by shard in a task, then
    the tasks of a query. Equal scores go to the smaller id. Only vectors of the
    same dimension are compared.
    """
    shards = usable(table).mapInArrow(lambda batches: _blocks(batches, SHARD), BLOCK)
    queries = usable(table.where(is_query)).groupBy("id").agg(F.min("vector").alias("vector"))
    # These only size the tiles and lanes, so rows that take no part may count, and no vector is read.
    total, asked = table.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    tiles, width = max(1, -(-asked // TILE)), max(LANES, total // (4 * SHARD))
    grouped = queries.repartition(tiles, F.pmod(F.xxhash64("id"), F.lit(tiles)))
    query_tiles = grouped.mapInArrow(lambda batches: _blocks(batches, TILE), BLOCK)
    lanes = F.explode(F.sequence(F.lit(0), F.lit(width - 1)))
    left = query_tiles.select("dim", F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"), lanes.alias("lane"))
    right = shards.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(width)).cast("int"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: dict[bytes, tuple[np.ndarray, ...]] = {}
        for batch in batches:
            for row in range(len(batch)):
                dim, tile_ids = batch["dim"][row].as_py(), batch["query_ids"][row].as_py()
                # Read in place: these are the large ones.
                tile, shard_ids, matrix = (batch[c][row].as_buffer() for c in ("queries", "ids", "matrix"))
                found = best(np.frombuffer(tile_ids, np.int64), np.frombuffer(tile).reshape(-1, dim),
                             np.frombuffer(shard_ids, np.int64), np.frombuffer(matrix).reshape(-1, dim))
                if tile_ids in lists:
                    found = tuple(np.concatenate(x) for x in zip(lists[tile_ids], found))
                lists[tile_ids] = first_k(*found, k)
        for found in lists.values():
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])

    # Spark takes a block for a row of ordinary size and would broadcast gigabytes of them through the driver.
    lists = left.join(right.hint("merge"), ["dim", "lane"]).select("dim", "query_ids", "queries", "ids", "matrix") \
        .mapInArrow(compare, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def first_k(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best rows of every query: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, query_ids))
    query = query_ids[order]
    start = np.flatnonzero(np.diff(query, prepend=query[:1] - 1)) if len(query) else np.empty(0, np.int64)
    rank = np.arange(len(query)) - np.repeat(start, np.diff(np.append(start, len(query))))
    order = order[rank < k]
    return query_ids[order], ids[order], scores[order]
