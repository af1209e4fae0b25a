"""Token ids of a corpus as compact files that many readers can share.

``write_tokens`` writes three Parquet folders under one path:

* ``blocks``: whole documents in ascending order of ``doc_id``, about a million
  ids a row, with the ids Huffman-coded (``bits``), the bit position of every
  256th id (``places``) and the documents' ids and lengths. A block is decoded
  without any other. ``part`` and ``before`` (ids of the part before the block)
  place it in the corpus.
* ``parts``: ids in each part and in all parts before it.
* ``codebook``: the code length of every id used; it fixes the canonical code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.huffman import Code, code_lengths
from quarry.llm.scratch import written
from quarry.llm.texts import runs, utf8
from quarry.llm.tokens import encoder

BLOCK_IDS = 1 << 20
# Longest code in bits; two to this power bounds the ids in use and the decoding table.
LONGEST = 20


def narrowest(tokenizer: str, end_id: int) -> str:
    """The little-endian integer type that holds every id of a vocabulary."""
    return "<u2" if max(encoder(tokenizer).full.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def token_ids(docs: DataFrame, tokenizer: str, end_id: int, kind: str) -> DataFrame:
    """``doc_id`` and ``ids``, each document's ids with the end id, as integers of the type ``kind``."""
    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        own, found = encoder(tokenizer), []
        for run in runs(np.diff(utf8(texts)[1]), 1 << 22):
            ids, bounds = own.ids(texts[run.start:run.stop])
            ids = np.insert(ids, bounds[1:], end_id).astype(kind)
            ends = (bounds + np.arange(len(bounds))) * ids.itemsize
            found.append(pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)]))
        return pa.concat_arrays(found) if found else pa.array([], pa.binary())

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), encoded("text").alias("ids"))


def id_counts(ids: DataFrame, kind: str) -> dict[int, int]:
    """How often every id occurs; one row per id and task is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for run in runs(np.full(len(batch), 1), 512):
                some = np.frombuffer(b"".join(batch["ids"][run.start:run.stop].to_pylist()), kind)
                found = np.bincount(some)
                if len(found) > len(total):
                    found[:len(total)] += total
                    total = found
                else:
                    total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counted = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n"))
    return dict(map(tuple, counted.collect()))


def _blocks(batches: Iterator[pa.RecordBatch], code: Code, kind: str) -> Iterator[pa.RecordBatch]:
    part, before, width = TaskContext.get().partitionId(), 0, np.dtype(kind).itemsize

    def block(docs: list, ids: list[bytes]) -> pa.RecordBatch:
        nonlocal before
        symbols = np.frombuffer(b"".join(ids), kind).astype(np.int64)
        bits, places = code.encode(symbols)
        row = {"part": part, "before": before, "doc_ids": docs, "lengths": [len(x) // width for x in ids],
               "places": places.tolist(), "bits": bits}
        before += len(symbols)
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([
            ("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())), ("places", pa.list_(pa.int64())), ("bits", pa.binary())]))

    docs, ids, size = [], [], 0
    for batch in batches:
        for doc, some in zip(batch["doc_id"], batch["ids"]):
            docs.append(doc.as_py())
            ids.append(some.as_py())
            size += len(ids[-1]) // width
            if size >= BLOCK_IDS:
                yield block(docs, ids)
                docs, ids, size = [], [], 0
    if docs:
        yield block(docs, ids)


BLOCKS = ("part int, before long, doc_ids array<long>, lengths array<long>, places array<long>, bits binary")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode whole texts and write them under ``path``, which must not exist yet.

    Reads ``doc_id`` and ``text``; a null or empty text has the end id alone. A
    null ``doc_id`` comes first; rows that share one keep their own entries.
    """
    spark = docs.sparkSession
    kind = narrowest(tokenizer, end_id)
    ids = written(token_ids(docs, tokenizer, end_id, kind), "token-ids")
    counts = id_counts(ids, kind)
    weights = np.zeros(max(counts, default=0) + 1, np.int64)
    weights[list(counts)] = list(counts.values())
    lengths = code_lengths(weights, LONGEST)
    code = Code(lengths)
    (ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(lambda batches: _blocks(batches, code, kind), BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    sizes = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
             .groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))
                                  .alias("part_ids")))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.withColumn("part_start", F.coalesce(F.sum("part_ids").over(earlier), F.lit(0)).cast("long"))
     .write.parquet(f"{path}/parts"))
    book = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(book, "id long, bits int").coalesce(1).write.parquet(f"{path}/codebook")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents under ``path``: ``doc_id``, ``start`` (ids of all documents before it), ``ids``."""
    book = spark.read.schema("id long, bits int").parquet(f"{path}/codebook").collect()
    lengths = np.zeros(max((r[0] for r in book), default=0) + 1, np.int64)
    for token, bits in book:
        lengths[token] = bits
    code = Code(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                docs, sizes, places, bits, start = (batch[name][row].as_py() for name in
                                                    ("doc_ids", "lengths", "places", "bits", "block_start"))
                data = code.decode(bits, np.array(places, np.int64), sum(sizes)).astype("<u4").tobytes()
                ends = np.cumsum(sizes)
                begins = ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(start + begins),
                     pa.array([data[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary())],
                    names=["doc_id", "start", "ids"])

    parts = spark.read.schema("part int, part_ids long, part_start long").parquet(f"{path}/parts")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").join(F.broadcast(parts), "part")
    return (blocks.select("doc_ids", "lengths", "places", "bits",
                          (F.col("part_start") + F.col("before")).alias("block_start"))
            .mapInArrow(decode, "doc_id long, start long, ids binary"))
