"""A document quality classifier by attention-based multiple-instance learning.

Labels mark whole documents, while what makes a document bad often lies in a part
of it. Every passage is encoded by a small network; gated attention, learnt from
the document labels alone, weighs the passages; and the weighted mean is scored.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import written
from quarry.llm.texts import runs, utf8
from quarry.llm.tokens import forget_words

# Bytes of a passage, in texts of any length, and the passages that are encoded at a time.
PASSAGE, TOGETHER = 1024, 4096
PAIRS = 512
FEATURES = 256 + 3


def passage_features(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """One row of features per passage, and the number of its text, in runs of bounded size.

    The features are the shares of the 256 byte values, the entropy of neighbouring
    bytes and its distance from that of the single bytes (low in repetitive text),
    and the length. An empty text has one empty passage.
    """
    count = np.maximum(1, -(-np.diff(bounds) // PASSAGE))
    text_no = np.repeat(np.arange(len(count)), count)
    start = bounds[text_no] + (np.arange(len(text_no)) - np.repeat(np.cumsum(count) - count, count)) * PASSAGE
    length = np.minimum(PASSAGE, bounds[text_no + 1] - start)
    for run in runs(length + PASSAGE, 1 << 20):
        own, n = length[run], run.stop - run.start
        text = data[start[run.start]:start[run.start] + own.sum()].astype(np.int64)
        row = np.repeat(np.arange(n), own)
        after = np.append(text[1:], 0)
        after[np.cumsum(own)[own > 0] - 1] = 0
        share = np.bincount(row * 256 + text, minlength=n * 256).reshape(n, 256) / np.maximum(own, 1)[:, None]
        pairs = np.bincount(row * PAIRS + (text * 37 + after * 101) % PAIRS,
                            minlength=n * PAIRS).reshape(n, PAIRS) / np.maximum(own, 1)[:, None]
        single, double = (-(p * np.log(np.maximum(p, 1e-9))).sum(axis=1) for p in (share, pairs))
        out = np.empty((n, FEATURES), np.float32)
        out[:, :256] = np.sqrt(share)
        out[:, 256:] = np.stack([double, double - single, np.log1p(own)], axis=1)
        yield out, text_no[run]


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and score; trained with Adam on the log loss."""

    def __init__(self, units: int = 24, gates: int = 12, seed: int = 7):
        r = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.p = {"encode": r.normal(0, FEATURES ** -0.5, (FEATURES, units)), "encode_0": np.zeros(units),
                  "look": r.normal(0, units ** -0.5, (units, gates)), "gate": r.normal(0, units ** -0.5, (units, gates)),
                  "attend": r.normal(0, gates ** -0.5, gates), "score": np.zeros(units), "score_0": np.zeros(1)}

    def encode(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.p["encode"] + self.p["encode_0"])

    def attention(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The two gates of encoded passages, and the logarithm of their weight."""
        look, gate = np.tanh(h @ self.p["look"]), _squash(h @ self.p["gate"])
        return look, gate, (look * gate) @ self.p["attend"]

    def scores(self, passages: Iterator[tuple[np.ndarray, np.ndarray]], texts: int) -> np.ndarray:
        """The scores of ``texts`` texts, from runs of passages as ``passage_features`` gives them.

        Of every text only the largest log weight so far, the sum of the weights and
        the weighted sum are kept, so a text may have any number of passages.
        """
        top, total, z = np.full(texts, -np.inf), np.zeros(texts), np.zeros((texts, len(self.p["score"])))
        for x, text_no in passages:
            h = self.encode(x)
            e = self.attention(h)[2]
            own, first, count = np.unique(text_no, return_index=True, return_counts=True)
            now = np.maximum(top[own], np.maximum.reduceat(e, first))
            before, weight = np.exp(top[own] - now), np.exp(e - np.repeat(now, count))
            total[own] = total[own] * before + np.add.reduceat(weight, first)
            z[own] = z[own] * before[:, None] + np.add.reduceat(weight[:, None] * h, first)
            top[own] = now
        return _squash(z / total[:, None] @ self.p["score"] + self.p["score_0"])

    def gradient(self, x: np.ndarray, rows: np.ndarray, count: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient for texts of ``count`` passages each, which are the ``rows`` of ``x``."""
        p, first = self.p, np.cumsum(count) - count
        parts = [slice(at, at + TOGETHER) for at in range(0, len(rows), TOGETHER)]
        h = np.concatenate([self.encode(x[rows[part]]) for part in parts])
        look, gate, e = self.attention(h)
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), count))
        a = e / np.repeat(np.add.reduceat(e, first), count)
        z = np.add.reduceat(a[:, None] * h, first)
        error = (_squash(z @ p["score"] + p["score_0"]) - y) / len(y)
        dz = np.repeat(np.outer(error, p["score"]), count, axis=0)
        da = (dz * h).sum(axis=1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, first), count))
        inner = np.outer(de, p["attend"])
        dlook = inner * gate * (1 - look ** 2)
        dgate = inner * look * gate * (1 - gate)
        dh = (a[:, None] * dz + dlook @ p["look"].T + dgate @ p["gate"].T) * (1 - h ** 2)
        return {"encode": sum(((x[rows[part]] - self.mean) / self.scale).T @ dh[part] for part in parts),
                "encode_0": dh.sum(axis=0), "look": h.T @ dlook, "gate": h.T @ dgate,
                "attend": (look * gate).T @ de, "score": z.T @ error, "score_0": error.sum(keepdims=True)}

    def fit(self, x: np.ndarray, first: np.ndarray, count: np.ndarray, y: np.ndarray, epochs: int = 40,
            batch: int = 64, rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> AttentionModel:
        """Learn from texts whose passages are the ``count`` rows of ``x`` from ``first`` on."""
        self.mean = x.mean(axis=0, dtype=float)
        spread = sum(((x[at:at + TOGETHER] - self.mean) ** 2).sum(axis=0) for at in range(0, len(x), TOGETHER))
        self.scale = np.maximum(np.sqrt(spread / len(x)), 0.02)
        r, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        steps = epochs * -(-len(y) // batch)
        for _ in range(epochs):
            order = r.permutation(len(y))
            for at in range(0, len(y), batch):
                docs = order[at:at + batch]
                own = count[docs]
                rows = np.repeat(first[docs] - np.cumsum(own) + own, own) + np.arange(own.sum())
                step += 1
                now = rate * (1 - step / (steps + 1))
                for k, g in self.gradient(x, rows, own, y[docs]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    move = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
                    self.p[k] -= now * (move + decay * self.p[k])
        return self


def in_learning_part(doc_id: Column) -> Column:
    """Two thirds of the documents, by the CRC-32 of the id as text; the rest is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def _labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` labelled documents of the learning part, chosen by a hash of their id."""
    labelled = (labels.where(in_learning_part(F.col("doc_id")) & F.col("quality").isin(0, 1))
                .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    total = labelled.count()
    chance = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000))
    chosen = labelled.where(chance < F.lit(1_000_000 * min(1.0, most / max(total, 1))))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 5000) -> AttentionModel | float:
    """Fit the classifier to ``labels`` (``doc_id``, ``quality`` 0 or 1).

    ``most`` bounds the labelled documents that are used, and with it the driver's
    work. They are used whole; their passages lie in a temporary file, not in the
    driver's memory. Only the text is an input. With labels of one kind only, or
    none, the model is a constant: that label, or 1.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch["text"])
            for run in runs(np.diff(bounds) + PASSAGE, 1 << 22):
                part = batch.slice(run.start, run.stop - run.start)
                rows = [bytearray() for _ in range(len(part))]
                for x, text_no in passage_features(data, bounds[run.start:run.stop + 1]):
                    own, first = np.unique(text_no, return_index=True)
                    for i, some in zip(own, np.split(x, first[1:])):
                        rows[i] += some.astype("<f4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(rows, pa.binary()), part["quality"].cast(pa.int32())],
                    names=["doc_id", "features", "quality"])

    sample = _labelled_sample(docs.withColumn("doc_id", F.col("doc_id").cast("long")), labels, most)
    sample = written(sample.mapInArrow(features, "doc_id long, features binary, quality int"), "passages")
    with tempfile.TemporaryFile() as file:
        rows, end = [], 0
        for doc_id, found, quality in sample.toLocalIterator():
            count = len(found) // (4 * FEATURES)
            rows.append((doc_id, zlib.crc32(found), end, count, quality))
            file.write(found)
            end += count
        rows.sort()
        y = np.array([r[4] for r in rows], float)
        if not len(y) or y.min() == y.max():
            return float(y[0]) if len(y) else 1.0
        file.flush()
        x = np.memmap(file, "<f4", "r", shape=(end, FEATURES))
        return AttentionModel().fit(x, *(np.array([r[i] for r in rows]) for i in (2, 3)), y)


def quality_score(model: AttentionModel | float, text: Column) -> Column:
    """The probability that a whole text is good; null is scored as the empty text."""
    if isinstance(model, float):
        return F.lit(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        forget_words()
        return pa.array(model.scores(passage_features(*utf8(texts)), len(texts)))

    return score(text)
