"""Toxic texts by a support vector machine on a subsequence string kernel.

Two strings are alike if they share many triples of characters in the same order,
the closer together the better. Letters put between those of an insult, or left
out, change only some of its triples. The machine is trained in the span of a few
landmark strings (Nyström's method). Its weights are then folded into one table
over the triples, so a text is scored by looking up its triples, without a kernel.

Labels mark whole texts, while few strings of a toxic text are insults. So in every
round of training the strings of toxic texts that score highest count as toxic, and
all strings of clean texts as clean. A text's score follows from the share of
its strings on the toxic side.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import written
from quarry.llm.texts import utf8

# Triples lie within SPAN characters; every character between them costs a factor of DECAY.
SPAN, DECAY, BUCKETS = 5, 0.7, 1 << 16
PLACES = list(combinations(range(1, SPAN), 2))
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# Bytes that are scored at a time.
PIECE = 1 << 20
# Share of a toxic text's strings that count as toxic in training.
WITNESSES = 0.02

LETTER, SPACE = 1, 2
KIND = np.zeros(256, np.uint8)
KIND[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = LETTER
KIND[128:] = LETTER
KIND[[*b" \t\n\r\v\f"]] = SPACE


def strings(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The characters, starts and text numbers of the strings of lower-case texts, piece by piece.

    A string is what white space separates, without punctuation; single letters in
    a row are one string, as in "s p a c e d". Long texts are cut between strings.
    """
    at = 0
    while at < len(data):
        end = min(len(data), at + PIECE)
        kind = KIND[data[at:end + PIECE]]
        if end < len(data):  # cut after a string of several letters, if one ends within another piece
            gap = np.flatnonzero((kind[PIECE:] == SPACE) & (kind[PIECE - 1:-1] != SPACE) & (kind[PIECE - 2:-2] != SPACE))
            end = end + int(gap[0]) if len(gap) else min(len(data), end + PIECE)
        kind = kind[:end - at]
        first = np.zeros(len(kind) + 1, bool)
        first[bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end, side="right")] - at] = True
        inside = np.flatnonzero(kind == LETTER)
        part = np.cumsum((kind == SPACE) | first[:-1])[inside]
        start = np.flatnonzero(np.diff(part, prepend=-1))
        text = np.searchsorted(bounds, inside[start] + at, side="right") - 1
        single = np.diff(np.append(start, len(inside))) == 1
        joined = single[1:] & single[:-1] & (text[1:] == text[:-1])
        keep = np.append(True, ~joined)[:len(start)]
        yield data[at:end][inside], start[keep], text[keep]
        at = end


def triples(chars: np.ndarray, start: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For every way to place a triple: the string and the bucket of each triple, and their weight.

    Every string has a mark before and after it, so its ends differ from its inside.
    Strings count from 0; triples that leave their string belong to the string number -1.
    """
    size = np.diff(np.append(start, len(chars)))
    own = np.repeat(np.arange(len(start), dtype=np.int32), size + 2)
    framed = np.full(len(own), 2, np.uint32)
    begin = start + 2 * np.arange(len(start))
    framed[begin] = 1
    framed[np.arange(len(chars)) + np.repeat(2 * np.arange(len(start)) + 1, size)] = chars
    a, b, c = (framed * f for f in FACTORS)
    for middle, last in PLACES:
        n = max(0, len(own) - last)
        bucket = (a[:n] + b[middle:middle + n] + c[last:]) >> np.uint32(16)
        yield np.where(own[:n] == own[last:], own[:n], -1), bucket, DECAY ** (last + 1)


def lengths(start: np.ndarray, total: int) -> np.ndarray:
    """What the kernel divides a string by: the root of the sum of its squared triple weights."""
    size = np.diff(np.append(start, total)) + 2
    return np.sqrt(sum(np.maximum(size - last, 0) * DECAY ** (2 * last + 2) for _, last in PLACES) + 1e-12)


def string_scores(chars: np.ndarray, start: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The sum of a table's entries over the triples of every string, in units of the kernel."""
    found = np.zeros(len(start) + 1)
    for own, bucket, weight in triples(chars, start):
        found += np.bincount(own + 1, weights=table[bucket], minlength=len(found)) * weight
    return found[1:] / lengths(start, len(chars))


def support_vectors(x: np.ndarray, good: np.ndarray, bad: np.ndarray, b: np.ndarray, steps: int = 12) -> np.ndarray:
    """The weights with the least squared hinge loss; ``good`` and ``bad`` weigh every row on either side."""
    ridge = np.eye(len(b))
    ridge[-1, -1] = 1e-3
    for _ in range(steps):
        f = x @ b
        up, down = np.flatnonzero((f < 1) & (bad > 0)), np.flatnonzero((f > -1) & (good > 0))
        above, below = x[up] * bad[up, None], x[down] * good[down, None]
        now = np.linalg.solve(above.T @ x[up] + below.T @ x[down] + ridge, above.sum(axis=0) - below.sum(axis=0))
        if np.abs(now - b).max() < 1e-3:
            return now
        b = now
    return b


class Vocabulary:
    """Distinct strings, and how many toxic and clean texts hold each."""

    def __init__(self, texts: list[bytes], toxic: np.ndarray):
        found = pa.array([s for t in texts for s in t.split()], pa.large_binary()).dictionary_encode()
        self.text = np.repeat(np.arange(len(texts)), [len(t.split()) for t in texts])
        self.string = np.asarray(found.indices)
        self.chars = np.frombuffer(found.dictionary.buffers()[2] or b"", np.uint8)
        self.ends = np.frombuffer(found.dictionary.buffers()[1], np.int64)[:len(found.dictionary) + 1]
        bad = toxic[self.text]
        self.in_toxic = bad
        self.bad, self.good = (np.bincount(self.string[side], minlength=len(self.ends) - 1) for side in (bad, ~bad))

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The characters and starts of some of the strings."""
        size = self.ends[rows + 1] - self.ends[rows]
        start = np.cumsum(size) - size
        return self.chars[np.repeat(self.ends[rows] - start, size) + np.arange(size.sum())], start


class ToxicityModel:
    """A table over triples, and the odds of a text by its share of toxic strings."""

    def __init__(self) -> None:
        self.table, self.bias, self.odds = np.zeros(BUCKETS), -1.0, (0.0, 0.0)

    def _landmark_kernel(self, words: Vocabulary, landmarks: np.ndarray):
        """A function for the kernel between strings and the landmarks, and the landmarks' triples."""
        chars, start = words.take(landmarks)
        weight = np.zeros((BUCKETS, len(landmarks)), np.float32)
        length = lengths(start, len(chars))
        for own, bucket, share in triples(chars, start):
            ok = own >= 0
            np.add.at(weight, (bucket[ok], own[ok]), share / length[own[ok]])
        used = np.flatnonzero(weight.any(axis=1))
        slot = np.full(BUCKETS, -1)
        slot[used] = np.arange(len(used))
        weight = weight[used]

        def kernel(rows: np.ndarray) -> np.ndarray:
            out = np.zeros((len(rows), len(landmarks)), np.float32)
            for at in range(0, len(rows), 2048):
                chars, start = words.take(rows[at:at + 2048])
                length = lengths(start, len(chars))
                for own, bucket, share in triples(chars, start):
                    hit = np.flatnonzero((own >= 0) & (slot[bucket] >= 0))
                    if len(hit):
                        own = own[hit]
                        first = np.flatnonzero(np.diff(own, prepend=-1))
                        out[at + own[first]] += share * np.add.reduceat(weight[slot[bucket[hit]]], first)
                out[at:at + 2048] /= length[:, None]
            return out

        return kernel, used, weight

    def fit(self, words: Vocabulary, landmarks: int = 128, rounds: int = 6, seed: int = 7) -> ToxicityModel:
        r, count = np.random.default_rng(seed), len(words.ends) - 1
        bad_texts, good_texts = (len(np.unique(words.text[side])) for side in (words.in_toxic, ~words.in_toxic))
        telling = words.bad * np.log((words.bad / max(bad_texts, 1) + 2e-3) / (words.good / max(good_texts, 1) + 2e-3))
        ranked = np.argsort(-telling, kind="stable")
        # Landmarks: the strings that tell most about the label, and half as many others.
        marks = np.union1d(ranked[:landmarks], r.choice(count, min(count, landmarks // 2), replace=False))
        kernel, used, weight = self._landmark_kernel(words, marks)
        size, axes = np.linalg.eigh(kernel(marks).astype(float))
        span = (axes / np.sqrt(np.maximum(size, 1e-12)))[:, size > 1e-3 * size.max()].astype(np.float32)

        def features(rows: np.ndarray) -> np.ndarray:
            return np.hstack([kernel(rows) @ span, np.ones((len(rows), 1), np.float32)])

        own = np.union1d(r.choice(count, min(count, 15_000), replace=False), ranked[:15_000])
        x, b = features(own), np.append(np.zeros(span.shape[1]), -1.0)
        bad = np.where(telling > 2 * words.bad, telling, 0)[own]
        text, string = words.text[words.in_toxic], words.string[words.in_toxic]
        every = words.take(np.arange(count))
        for _ in range(rounds):
            good = words.good[own].astype(float)
            b = support_vectors(x, good, bad * (good.sum() / 20 / max(bad.sum(), 1e-9)), b)
            self.table = np.zeros(BUCKETS)
            self.table[used] = weight @ (span @ b[:-1])
            self.bias = float(b[-1])
            f = string_scores(*every, self.table) + self.bias
            # The highest strings of every toxic text, and the clean strings that look most toxic.
            order = np.lexsort((-f[string], text))
            first = np.flatnonzero(np.diff(text[order], prepend=-1))
            held = np.diff(np.append(first, len(order)))
            top = np.arange(len(order)) - np.repeat(first, held) < np.maximum(1, np.repeat(held, held) * WITNESSES)
            witness = np.bincount(string[order[top]], minlength=count)
            hard = np.argsort(-np.where(words.good > 0, f, -np.inf), kind="stable")[:4000]
            new = np.setdiff1d(np.concatenate([np.flatnonzero(witness), hard]), own)
            own, x = np.append(own, new), np.vstack([x, features(new)])
            bad = witness[own].astype(float)
        return self

    def shares(self, column: pa.Array) -> np.ndarray:
        """The logarithm of the share of toxic strings in every text; null counts as empty."""
        data, bounds = utf8(pc.utf8_lower(column.cast(pa.large_string())))
        hits, total = np.zeros(len(column)), np.zeros(len(column))
        for chars, start, text in strings(data, bounds):
            if len(start):
                toxic = string_scores(chars, start, self.table) + self.bias > 0
                hits += np.bincount(text[toxic], minlength=len(hits))
                total += np.bincount(text, minlength=len(hits))
        return np.log(2e-3 + hits / (total + 30))

    def calibrate(self, x: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic odds of a text by its share of toxic strings, on texts not used for the table."""
        x, b = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
            b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (toxic - p) - 1e-2 * b)
        self.odds = float(b[0]), float(b[1])

    def scores(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.odds[0] * self.shares(column) + self.odds[1], -30, 30)))


def is_learnt_from(doc_id: Column) -> Column:
    """Three quarters of the documents, by the CRC-32 of the id as text; the rest is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2


def _labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of about ``most`` texts of either label, chosen by a hash of their id."""
    labelled = (labels.where(is_learnt_from(F.col("doc_id")) & F.col("toxic").isin(0, 1))
                .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic")))
    totals = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, 1e6 * min(1.0, most / totals.get(1, 1))) \
        .otherwise(1e6 * min(1.0, most / totals.get(0, 1)))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("toxic")), F.lit(1_000_000)) < share)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return written(texts.join(F.broadcast(chosen), "doc_id"), "toxicity-sample")


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 2500) -> ToxicityModel | float:
    """Fit the machine to ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    ``most`` bounds the labelled texts of either kind that are used; each is used
    whole. Four fifths of them train the machine and the rest settles the odds. With
    labels of one kind only, or none, the model is a constant: that label, or 0.
    """
    sample = _labelled_sample(docs, labels, most)
    spare = F.pmod(F.xxhash64("doc_id", F.lit("odds")), F.lit(5)) == 0

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text = pc.utf8_lower(batch["text"][row:row + 1].cast(pa.large_string()))
                found: set[bytes] = set()
                for chars, start, _ in strings(*utf8(text)):
                    data, ends = chars.tobytes(), np.append(start, len(chars)).tolist()
                    found.update(map(data.__getitem__, map(slice, ends, ends[1:])))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][row:row + 1], batch["toxic"][row:row + 1].cast(pa.int32()),
                     pa.array([b" ".join(sorted(found))], pa.binary())], names=["doc_id", "toxic", "strings"])

    rows = sorted((r[0], bytes(r[2]), r[1]) for r in sample.where(~spare)
                  .mapInArrow(distinct, "doc_id long, toxic int, strings binary").toLocalIterator())
    toxic = np.array([r[2] for r in rows], bool)
    if not len(rows) or toxic.all() or not toxic.any():
        return float(toxic.all()) if len(rows) else 0.0
    model = ToxicityModel().fit(Vocabulary([r[1] for r in rows], toxic))

    @F.arrow_udf("double")
    def share(texts: pa.Array) -> pa.Array:
        return pa.array(model.shares(texts))

    x = np.array(sorted(map(tuple, sample.where(spare).select(share("text"), F.col("toxic").cast("double")).collect())))
    model.calibrate(*(x.T if len(x) else np.zeros((2, 0))))
    return model


def toxicity_score(model: ToxicityModel | float, text: Column) -> Column:
    """The probability that a whole text is toxic; null is scored as the empty text."""
    if isinstance(model, float):
        return F.lit(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)
