"""Language identification by sparse multinomial logistic regression on character n-grams.

Pairs and triples of characters are hashed into buckets and weighted by TF-IDF.
The weights are trained with the follow-the-regularised-leader rule, whose L1
penalty keeps most of them at zero, and a temperature fitted on other documents
makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.quality import in_learning_part
from quarry.llm.texts import runs
from quarry.llm.tokens import forget_words

BUCKETS = 4096
PIECE = 1 << 18
NO_LANGUAGE = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(texts: list[str | None]) -> np.ndarray:
    """How often every bucket of character pairs and triples occurs in each text.

    Letters count in lower case, everything else as one separator. A text
    without a letter has no counts.
    """
    letters, out = _letters(), np.zeros((len(texts), BUCKETS))
    cut = [(row, text[at:at + PIECE + 2]) for row, text in enumerate(f"{t or ''}  ".lower() for t in texts)
           for at in range(0, max(1, len(text) - 2), PIECE)]
    for run in runs(np.array([len(piece) for _, piece in cut]), PIECE):
        some = cut[run]
        code = np.frombuffer("".join(piece for _, piece in some).encode("utf-32-le"), np.uint32)
        size = np.array([len(piece) for _, piece in some])
        row = np.repeat(np.array([row for row, _ in some]) - some[0][0], size)
        real = letters[code]
        code = np.where(real, code, 0).astype(np.uint64)
        inside = np.ones(len(code), bool)
        ends = np.cumsum(size)
        inside[ends - 1] = inside[ends - 2] = False  # a gram belongs to the piece that it starts in
        at = np.flatnonzero(inside)
        pair = code[at] * np.uint64(0x9E3779B1) + code[at + 1] * np.uint64(0x85EBCA77)
        triple = pair + code[at + 2] * np.uint64(0xC2B2AE3D) + np.uint64(1)
        own, held = row[at] * BUCKETS, real[at] | real[at + 1]
        keys = np.concatenate([own[held] + _bucket(pair[held]), own[held] + _bucket(triple[held])])
        rows = some[-1][0] - some[0][0] + 1
        out[some[0][0]:some[0][0] + rows] += np.bincount(keys, minlength=rows * BUCKETS).reshape(rows, BUCKETS)
    return out


def _bucket(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x >> np.uint64(40)).astype(np.int64) % BUCKETS


class SparseRows:
    """TF-IDF rows of equal length one that keep only the buckets in use."""

    def __init__(self, buckets: list[np.ndarray], values: list[np.ndarray]):
        self.ends = np.cumsum([0, *map(len, buckets)])
        self.buckets = np.concatenate([np.empty(0, np.uint16), *buckets])
        self.values = np.concatenate([np.empty(0, np.float32), *values])

    def dense(self, rows: np.ndarray) -> np.ndarray:
        """Some of the rows as a matrix."""
        out = np.zeros((len(rows), BUCKETS), np.float32)
        for i, row in enumerate(rows):
            own = slice(self.ends[row], self.ends[row + 1])
            out[i, self.buckets[own]] = self.values[own]
        return out


class LanguageModel:
    def __init__(self, languages: list[str], inverse_frequency: np.ndarray):
        self.languages, self.idf = languages, inverse_frequency.astype(np.float32)
        self.weights = np.zeros((BUCKETS, len(languages)))
        self.temperature = 1.0

    def tfidf(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf
        return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-12)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights / self.temperature
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def fit(self, x: SparseRows, rows: np.ndarray, y: np.ndarray, epochs: int = 5, batch: int = 16, rate: float = 1.0,
            l1: float = 2e-3, l2: float = 1e-3, seed: int = 7) -> None:
        """Follow the regularised leader with per-coordinate rates and an elastic net.

        ``y`` has the languages of the ``rows`` of ``x``. Only one batch of rows is dense at a time.
        """
        sums, squares = np.zeros_like(self.weights), np.zeros_like(self.weights)
        truth, r = np.eye(len(self.languages))[y], np.random.default_rng(seed)
        for _ in range(epochs):
            order = r.permutation(len(y))
            for at in range(0, len(y), batch):
                some = order[at:at + batch]
                own = x.dense(rows[some])
                g = own.T @ (self.probabilities(own) - truth[some]) / len(some)
                grown = squares + g * g
                sums += g - (np.sqrt(grown) - np.sqrt(squares)) / rate * self.weights
                squares = grown
                shrunk = np.sign(sums) * np.maximum(np.abs(sums) - l1, 0)
                self.weights = -shrunk / ((0.01 + np.sqrt(squares)) / rate + l2)

    def calibrate(self, x: SparseRows, rows: np.ndarray, y: np.ndarray) -> None:
        """The temperature with the least log loss on documents that the weights have not seen."""
        z = np.concatenate([np.zeros((0, len(self.languages))),
                            *(x.dense(rows[at:at + 256]) @ self.weights for at in range(0, len(rows), 256))])

        def loss(temperature: float) -> float:
            p = z / temperature - (z / temperature).max(axis=1, keepdims=True)
            return (np.log(np.exp(p).sum(axis=1)) - p[np.arange(len(y)), y]).mean()
        self.temperature = min(np.geomspace(0.05, 20, 61).tolist(), key=loss) if len(y) else 1.0


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, over all of them, and their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        found = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for run in runs(np.ones(len(batch)), 256):
                found[:-1] += (gram_counts(batch["text"][run.start:run.stop].to_pylist()) > 0).sum(axis=0)
            found[-1] += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(found)], names=["bucket", "n"])

    out = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket") \
            .agg(F.sum("n")).collect():
        out[bucket] = n
    return out[:-1], int(out[-1])


def train_language(docs: DataFrame, most: int = 1500) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of the documents that are not held out.

    Bucket frequencies are counted over all of these documents; the weights are
    fitted on about ``most`` documents of each language, chosen by a hash of
    their id. Without any labelled text there is no model.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang") \
        .where(in_learning_part(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    totals = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    if not totals:
        return None
    frequency, n = _document_frequencies(known)
    languages = sorted(totals)
    model = LanguageModel(languages, np.log((1 + n) / (1 + frequency)) + 1)
    share = F.create_map(*(F.lit(x) for k, v in totals.items() for x in (k, 1e6 * min(1.0, most / v))))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(np.ones(len(batch)), 256):
                part = batch.slice(run.start, run.stop - run.start)
                found = np.minimum(gram_counts(part["text"].to_pylist()), 2**32 - 1).astype("<u4")
                used = [np.flatnonzero(row) for row in found]
                rows = [np.concatenate([u, row[u]]).astype("<u4").tobytes() for u, row in zip(used, found)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["lang"], pa.array(rows, pa.binary())],
                                                 names=["doc_id", "lang", "counts"])

    rows = sorted(map(tuple, known.where(chance < share[F.col("lang")])
                      .mapInArrow(counts, "doc_id long, lang string, counts binary").toLocalIterator()))
    y = np.array([languages.index(r[1]) for r in rows], np.int64)
    buckets, values = [], []
    while rows:
        used, found = np.frombuffer(rows.pop()[2], "<u4").reshape(2, -1)
        value = np.log1p(found) * model.idf[used]
        buckets.append(used.astype(np.uint16))
        values.append((value / max(np.sqrt((value * value).sum()), 1e-12)).astype(np.float32))
    x, spare = SparseRows(buckets[::-1], values[::-1]), np.arange(len(y)) % 5 == 4
    for use, part in ((model.fit, ~spare), (model.calibrate, spare)):
        use(x, np.flatnonzero(part), y[part])
    return model


def language(model: LanguageModel | None, text: Column) -> Column:
    """A struct of ``lang`` and its probability ``score`` for a whole text.

    ``lang`` is "und", with score 0, for a null text, one without a letter, or without a model.
    """
    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        forget_words()
        langs, scores = np.full(len(texts), NO_LANGUAGE, object), np.zeros(len(texts))
        for run in runs(np.ones(len(texts)), 256):
            counts = gram_counts(texts[run.start:run.stop].to_pylist())
            some = run.start + np.flatnonzero(counts.any(axis=1))
            if model and len(some):
                p = model.probabilities(model.tfidf(counts[some - run.start]))
                langs[some] = np.array(model.languages, object)[p.argmax(axis=1)]
                scores[some] = p.max(axis=1)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], names=["lang", "score"])

    # So marked, it is not evaluated again for every filter on its result.
    return predict.asNondeterministic()(text)
