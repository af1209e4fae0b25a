"""Packing token sequences into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a remainder.
The remainders are packed as a cutting-stock problem: their lengths, rounded up
to a grid, form a histogram; column generation finds the combinations of lengths
that fill sequences best; and the documents of every length, numbered in a
distributed sort, take the places of the combinations in turn. Only the
histogram reaches the driver, so its work does not grow with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.cutting import cutting_plan
from quarry.llm.scratch import numbered, written
from quarry.llm.texts import runs
from quarry.llm.tokens import encoder

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document: full sequences from its start, then the remainder.

    Reads ``doc_id`` and ``text``. A null or empty text has the end id alone.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit
    integers, so that a loader can verify what it cuts.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            sizes = np.array(batch["size"].to_numpy(zero_copy_only=False))
            for run in runs(sizes, 1 << 22):
                rows = []
                part = batch.slice(run.start, run.stop - run.start)
                for doc, ids in zip(part["doc_id"].to_pylist(), own.encode(part["text"])):
                    ids += end
                    rows += [(doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                             for at in range(0, len(ids), width) for piece in [ids[at:at + width]]]
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    text = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    return text.mapInArrow(cut, PIECES)


class Places:
    """Where the n-th piece of every length class goes."""

    def __init__(self, classes: np.ndarray, demand: np.ndarray, capacity: int):
        self.first = dict(zip(classes.tolist(), (np.cumsum(demand) - demand).tolist()))
        self.table = {int(c): [] for c in classes}
        sequence = 0
        for repeats, counts in cutting_plan(classes, demand, capacity):
            slot = 0
            for i in np.flatnonzero(counts):
                self.table[int(classes[i])].append((repeats * counts[i], counts[i], sequence, slot))
                slot += counts[i]
            sequence += repeats
        self.table = {c: np.array(rows, np.int64).T for c, rows in self.table.items()}

    def __call__(self, classes: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and slot there, from a piece's class and its position among all pieces."""
        sequence, slot = np.empty(len(classes), np.int64), np.empty(len(classes), np.int64)
        for c in np.unique(classes):
            rows = np.flatnonzero(classes == c)
            places, each, base, first = self.table[int(c)]
            rank, ends = position[rows] - self.first[int(c)], np.cumsum(places)
            row = np.searchsorted(ends, rank, side="right")
            rank = rank - (ends - places)[row]
            sequence[rows] = base[row] + rank // each[row]
            slot[rows] = first[row] + rank % each[row]
        return sequence, slot


def pack_pieces(pieces: DataFrame, capacity: int, grid: int = 8) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``capacity``);
    further columns are kept, but for any with the names added here. Lengths are rounded up to ``grid`` for the plan
    only: pieces lie without gaps in a sequence, and the padding comes last. An
    empty table stays empty. Repeated rows are packed as pieces of their own.
    """
    units = -(-capacity // grid)
    size_class = F.least(F.ceil(F.col("length") / grid), F.lit(units)).cast("long")
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    kept = written(pieces.select(*own).withColumn("_class", size_class), "pieces")
    histogram = sorted((r[0], r[1]) for r in kept.groupBy("_class").count().collect())
    if not histogram:
        return kept.drop("_class").withColumns({"sequence_id": F.lit(0).cast("long"),
                                                    "offset": F.lit(0).cast("long")})
    places = Places(*(np.array(x, np.int64) for x in zip(*histogram)), units)

    @F.arrow_udf("sequence_id long, slot long")
    def placed(classes: pa.Array, position: pa.Array) -> pa.Array:
        found = places(np.asarray(classes), np.asarray(position))
        return pa.StructArray.from_arrays([pa.array(x) for x in found], names=["sequence_id", "slot"])

    ranked = numbered(kept, ["_class", "doc_id", "start"], "_position")
    ranked = ranked.withColumn("_place", placed("_class", "_position"))
    before = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    return (ranked.select(*own, "_place.sequence_id", F.col("_place.slot").alias("_slot"))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
            .drop("_slot"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the token ids of whole documents into sequences of ``capacity`` ids at most.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    Every id lies in exactly one piece. Other columns of ``docs`` are not read.
    """
    return pack_pieces(token_pieces(docs, tokenizer, capacity, end_id), capacity)
