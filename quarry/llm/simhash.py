"""Near-duplicate documents by SimHash fingerprints, joined as a binary trie.

The fingerprints are the leaves of a binary trie. The join walks pairs of nodes
down together, adds up the bits in which they differ, and drops a pair once it
exceeds the error budget. The top of the trie is cut where a subtree is small
enough for one task, so dense regions are cut deeper; each task walks one pair
of subtrees. A task returns a spanning star of the fingerprints it linked, never
all pairs, and the stars are joined into components across tasks.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.scratch import written
from quarry.llm.texts import pieces

PIECE, SEED = 1 << 20, 42
# Rows of a result batch.
ROWS = 1 << 18


def text_fingerprint(text: bytes, shingle: int) -> bytes:
    """The 64-bit SimHash of a UTF-8 text, most significant byte first.

    A-Z count as lower case; words are what ASCII white space separates. A bit is
    set if it is set in over half of the XXH64 hashes of the word shingles, each
    counted as often as it occurs. A text of fewer words is one shingle; without
    words the fingerprint is zero.
    """
    ones, total, rest = np.zeros(64, np.int64), 0, []
    for piece in pieces(text.lower(), PIECE):
        words = rest + piece.split()
        if len(words) >= shingle:
            hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, zip(*(words[i:] for i in range(shingle)))),
                                  repeat(SEED)))
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
            ones += bits.sum(axis=0, dtype=np.uint32)
            total += len(bits)
        rest = words[max(0, len(words) - shingle + 1):]
    if not total and rest:
        return xxhash.xxh64_digest(b" ".join(rest), SEED)
    return np.packbits(2 * ones > total).tobytes()


def fingerprint(text: Column, shingle: int) -> Column:
    """``text_fingerprint`` as a signed long; null counts as the empty text."""
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        found = b"".join(text_fingerprint(t.as_py() or b"", shingle) for t in texts.cast(pa.large_binary()))
        return pa.array(np.frombuffer(found, ">i8").astype(np.int64))

    return hashed(text)


def cut_trie(prints: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First fingerprint and depth of the largest subtrees with ``most`` fingerprints at most.

    Subtrees are counted 12 levels at a time, and only those that are still too
    large are counted further down. ``prints`` has distinct fingerprints in ``print``.
    """
    leaves, open_nodes, depth = [], None, 0
    while open_nodes is None or open_nodes:
        step = min(12, 64 - depth)
        below = 64 - depth - step
        counted = prints
        if open_nodes is not None:
            large = prints.sparkSession.createDataFrame([(k,) for k in open_nodes], "large long")
            counted = prints.join(F.broadcast(large), F.shiftrightunsigned("print", 64 - depth) == F.col("large"))
        found = dict(map(tuple, counted.groupBy(F.shiftrightunsigned("print", below))
                         .count().collect()))
        found = {k % (1 << 64): n for k, n in found.items()}
        levels = [found]
        for _ in range(step):  # the counts of every level above
            up: dict[int, int] = {}
            for k, n in levels[-1].items():
                up[k >> 1] = up.get(k >> 1, 0) + n
            levels.append(up)
        levels.reverse()
        nodes = list(levels[0])
        for level in range(step + 1):
            small = [k for k in nodes if levels[level][k] <= most or depth + level == 64]
            leaves += [(k << (64 - depth - level), depth + level) for k in small]
            nodes = sorted(set(nodes).difference(small))
            if level < step:
                nodes = [c for k in nodes for c in (2 * k, 2 * k + 1) if c in levels[level + 1]]
        depth += step
        open_nodes = nodes
    leaves.sort()
    return np.array([a for a, _ in leaves], np.uint64), np.array([b for _, b in leaves], np.int64)


def near_subtrees(first: np.ndarray, depth: np.ndarray, rows: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the subtrees ``rows``, itself and all whose common levels differ from it in ``budget`` bits at most.

    Up to ``budget`` of the levels above a subtree are flipped, and what lies there is looked up.
    """
    own, other = [], []
    for d in np.unique(depth[rows]).tolist():
        some = rows[depth[rows] == d]
        flips = np.array([sum(1 << (63 - bit) for bit in bits) for n in range(min(budget, d) + 1)
                          for bits in combinations(range(d), n)], np.uint64)
        start = (first[some][:, None] ^ flips).reshape(-1)
        low = np.maximum(np.searchsorted(first, start, side="right") - 1, 0)
        count = np.searchsorted(first, start | np.uint64((1 << (64 - d)) - 1), side="right") - low
        own.append(np.repeat(np.repeat(some, len(flips)), count))
        other.append(np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()))
    own, other = np.unique(np.stack([np.concatenate(own), np.concatenate(other)]), axis=1)
    common = np.minimum(depth[own], depth[other]).astype(np.uint64)
    apart = np.where(common > 0, (first[own] ^ first[other]) >> (np.uint64(64) - np.maximum(common, np.uint64(1))), 0)
    near = np.bitwise_count(apart) <= budget
    return own[near], other[near]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked entries the same label, the least of their group."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while True:
            further = labels[labels]
            if (further == labels).all():
                break
            labels[:] = further


def link_subtrees(values: np.ndarray, split: int, depth: int, budget: int) -> np.ndarray:
    """Labels that join all of the sorted ``values`` linked between two subtrees.

    The subtrees are ``values[:split]`` and ``values[split:]``, or both are the
    whole if ``split`` is 0; above ``depth`` each has one path. A node is a
    range of values. The walk goes depth first, in batches of bounded size.
    """
    labels, n = np.arange(len(values)), len(values)
    left, right = ((0, split), (split, n)) if split else ((0, n), (0, n))
    if left[0] == left[1] or right[0] == right[1]:
        return labels
    shift = np.uint64(64 - depth)
    apart = int(np.bitwise_count((values[left[0]] ^ values[right[0]]) >> shift)) if 0 < depth else 0
    waiting = [(depth, np.array([[*left, *right, apart]], np.int64))]
    while waiting:
        level, pairs = waiting.pop()
        if len(pairs) > 1 << 17:
            half = len(pairs) // 2
            waiting += [(level, pairs[:half]), (level, pairs[half:])]
            continue
        a, a_end, b, b_end, apart = pairs.T
        small = ((a_end - a) * (b_end - b) <= 16) | (level == 64)
        if small.any():
            a0, b0, wide, all_b = a[small], b[small], (a_end - a)[small] * (b_end - b)[small], (b_end - b)[small]
            row = np.repeat(np.arange(len(a0)), wide)
            k = np.arange(len(row)) - np.repeat(np.cumsum(wide) - wide, wide)
            x, y = a0[row] + k // all_b[row], b0[row] + k % all_b[row]
            near = (x != y) & (np.bitwise_count(values[x] ^ values[y]) <= budget)
            _merge(labels, x[near], y[near])
        a, a_end, b, b_end, apart = pairs[~small].T
        if not len(a):
            continue
        bit = np.uint64(1) << np.uint64(63 - level)
        middle = [np.searchsorted(values, (values[at] & ~(bit | (bit - np.uint64(1)))) | bit) for at in (a, b)]
        middle = [np.clip(m, lo, hi) for m, lo, hi in zip(middle, (a, b), (a_end, b_end))]
        same = (a == b) & (a_end == b_end)
        halves = ((a, middle[0]), (middle[0], a_end)), ((b, middle[1]), (middle[1], b_end))
        below = []
        for i, j in ((0, 0), (1, 1), (0, 1), (1, 0)):
            node = np.stack([*halves[0][i], *halves[1][j], apart + (i != j)], axis=1)
            keep = (node[:, 0] < node[:, 1]) & (node[:, 2] < node[:, 3]) & (node[:, 4] <= budget)
            below.append(node[keep & ~same] if (i, j) == (1, 0) else node[keep])
        waiting.append((level + 1, np.concatenate(below)))
    return labels


def linked_prints(prints: DataFrame, budget: int) -> DataFrame:
    """Links (``a``, ``b``) between the ``node`` of distinct fingerprints that connect all
    fingerprints differing in ``budget`` bits at most, few for each fingerprint.

    ``prints`` has distinct fingerprints in ``print``, each with its own ``node``.
    """
    total = prints.count()
    first, depth = cut_trie(prints, min(max(total // 64, 1024), 1 << 16)) if total else (np.zeros(0), None)
    if not len(first):
        return prints.select(F.col("node").alias("a"), F.col("node").alias("b"))
    subtrees = len(first)

    def to_pairs(batches):
        for batch in batches:
            key = np.asarray(batch["print"])
            leaf = np.searchsorted(first, key.view(np.uint64), side="right") - 1
            used, place = np.unique(leaf, return_inverse=True)
            own, other = near_subtrees(first, depth, used, budget)
            begin = np.searchsorted(own, used)
            count = (np.searchsorted(own, used, side="right") - begin)[place]
            row = np.repeat(np.arange(len(key)), count)
            other = other[np.repeat(begin[place] - np.cumsum(count) + count, count) + np.arange(len(row))]
            pair = np.minimum(leaf[row], other) * subtrees + np.maximum(leaf[row], other)
            for at in range(0, len(row), ROWS):
                some = row[at:at + ROWS]
                yield pa.RecordBatch.from_arrays([pa.array(pair[at:at + ROWS]), pa.array(key[some]),
                                                  batch["node"].take(pa.array(some))], names=["pair", "print", "node"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        i, j = divmod(int(group["pair"].iloc[0]), subtrees)
        values, node = group["print"].to_numpy().view(np.uint64), group["node"].to_numpy()
        order = np.argsort(values)
        values, node = values[order], node[order]
        split = int(np.searchsorted(values, first[j])) if i < j else 0
        labels = link_subtrees(values, split, int(min(depth[i], depth[j])), budget) if i == j or split else \
            np.arange(len(values))
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pd.DataFrame({"a": node[linked], "b": node[labels[linked]]})

    return (prints.select("print", "node").mapInArrow(to_pairs, "pair long, print long, node long")
            .groupBy("pair").applyInPandas(link, "a long, b long"))


def _components(docs: DataFrame, shingle: int, budget: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every row, and the component of every distinct fingerprint.

    Components are numbered by one of their fingerprints. ``first`` is the row with
    the least ``doc_id`` of a fingerprint; rows without one come last.
    """
    hashed = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.md5("text").alias("text_md5"),
                                 fingerprint(F.col("text"), shingle).alias("print")), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_md5")
    prints = written(hashed.groupBy("print").agg(F.min(row).alias("first")), "prints")
    found = connected_components(linked_prints(prints.select("print", F.col("print").alias("node")), budget))
    return hashed, (prints.join(found.withColumnRenamed("node", "print"), "print", "left")
                    .select("print", "first", F.coalesce("component", "print").alias("component")))


def near_duplicates(docs: DataFrame, shingle: int = 3, budget: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in ``budget`` bits at most are linked;
    ``component_id`` is the least ``doc_id`` that links lead to, the document's
    own included. Texts without words all have fingerprint zero and are linked
    like any other. A row without ``doc_id`` links like any other but names no
    component; one made only of such rows has a null ``component_id``.
    """
    hashed, classes = _components(docs, shingle, budget)
    names = classes.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    named = classes.select("print", "component").join(names, "component").select("print", "component_id")
    return (hashed.join(named, "print", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = 3, budget: int = 2) -> DataFrame:
    """One row of every component of near-duplicates: that with the least ``doc_id``, nulls last."""
    hashed, classes = _components(docs, shingle, budget)
    kept = (classes.groupBy("component").agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_md5").alias("kept_md5")))
    kept = written(kept, "kept-documents")
    chosen = F.col("doc_id").eqNullSafe(F.col("kept_id"))
    one = docs.join(kept, chosen & F.md5("text").eqNullSafe(F.col("kept_md5")), "left_semi")
    # Whole texts are shuffled to drop repeated rows only if there are any.
    repeated = hashed.groupBy("doc_id", "text_md5").count().where("count > 1")
    if repeated.join(kept, chosen & F.col("text_md5").eqNullSafe(F.col("kept_md5")), "left_semi").isEmpty():
        return one
    return one.dropDuplicates(["doc_id", "text"])
