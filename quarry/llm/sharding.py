"""Shards of equal row counts along a Hilbert curve through document metadata.

Documents that are close in all of several metadata columns lie close on the
curve. Cut into runs, it gives shards whose files hold narrow ranges of every
column, so that readers can skip files by any of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import numbered

BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of cells (rows of whole numbers below 2^bits)."""
    x = cells.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # turn the sub-cubes so that their ends meet
        p = q - 1
        for i in range(len(x)):
            inside = (x[i] & q) > 0
            swap = np.where(inside, 0, (x[0] ^ x[i]) & p)
            x[0] = np.where(inside, x[0] ^ p, x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flip
    out = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for i in range(len(x)):
            out = (out << 1) | ((x[i] >> bit) & 1)
    return out


def _cell(docs: DataFrame, column: str) -> Column:
    """The range of ``column`` that a row falls in, of up to 2^BITS ranges; null is in the first.

    The ranges hold equally many of the distinct values of all rows, so each of a few values has its own.
    """
    values = numbered(docs.select(F.col(column).alias("value")).where("value is not null").distinct(), ["value"], "rank")
    total = values.count()
    ranks = {i * total // (1 << BITS) for i in range(1, 1 << BITS)}
    cuts = [r[0] for r in values.where(F.col("rank").isin(ranks)).select("value").collect()]
    if not cuts:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(column))), F.lit(0))


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int, by: str = "doc_id") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in it, from 0 without gaps).

    Row counts of shards differ by one at most. Equal places on the curve are
    ordered by ``by``. All columns of ``docs`` are sorted along, so give the
    identifier and what is needed, and join large texts back afterwards. Columns of
    ``docs`` named ``shard`` or ``slot`` are replaced. An empty table stays empty, and
    repeated rows have places of their own.
    """
    @F.arrow_udf("long")
    def curve(*cells: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.stack([np.asarray(c) for c in cells], axis=1), BITS))

    placed = docs.withColumn("_curve", curve(*(_cell(docs, d) for d in dimensions)))
    ranked = numbered(placed, ["_curve", by], "_place")
    total = ranked.count()
    shard = F.expr(f"(_place * {shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("_place") - first).cast("long"))
            .drop("_place", "_curve"))
