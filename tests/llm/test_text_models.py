"""Toxicity, collocations and whitening against held-out labels and brute force, odd rows included."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm.phrases import BITS, collocations, common_phrases, common_places, packed_counts, packed_phrases, words_of
from quarry.llm.spectrum import UNIT, characteristic_polynomial, largest_roots, unit_eigenvectors
from quarry.llm.toxicity import is_learnt_from, string_scores, strings, toxicity_score, train_toxicity
from quarry.llm.whitening import whitened_vectors
from quarry.llm.texts import utf8

# Two columns more than documents have, under names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, n long, score string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, 1, "own") for i, (lang, text) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def toxic_docs(spark):
    """Made-up texts: every fifth one holds made-up insults."""
    r = np.random.default_rng(3)
    syllables = ["ba", "lo", "mi", "ter", "sun", "ka", "ro", "vi"]

    def word():
        return "".join(r.choice(syllables, 3))
    rows = [("en", " ".join([word() for _ in range(60)] + (["grumblefutz", "snotwaffle"] if i % 5 == 0 else [])))
            for i in range(600)]
    return _docs(spark, rows), spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")


def test_toxic_texts_are_found_with_changed_insults_too(spark, toxic_docs):
    model = train_toxicity(*toxic_docs)
    held = toxic_docs[0].where(~is_learnt_from(F.col("doc_id"))).join(toxic_docs[1], "doc_id")
    wrong = held.where((toxicity_score(model, F.col("text")) >= 0.3).cast("int") != F.col("toxic")).count()
    assert wrong <= 0.03 * held.count()
    clean = "bakaro misunvi terlomi " * 5
    odd = [None, "", " \n", clean, clean + "grumble-futz", clean + "s n o t w a f f l e", clean + "GrumbXlefutz",
           clean * 9000, "é" * 3_000_000]
    # Made-up variants with inserted characters.
    scores = [r[0] for r in _docs(spark, [("en", t) for t in odd]).orderBy("doc_id").select(toxicity_score(model, F.col("text"))).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert min(scores[4:7]) > 0.3 > max(scores[:4] + scores[7:])


def test_toxicity_without_labels_is_constant(spark, toxic_docs):
    docs, labels = toxic_docs
    assert train_toxicity(docs, labels.where("toxic = 0")) == 0.0
    assert train_toxicity(docs, labels.where("toxic = 1")) == 1.0
    assert train_toxicity(docs.limit(0), labels) == 0.0
    assert docs.select(toxicity_score(0.0, F.col("text"))).distinct().count() == 1


def test_strings_do_not_depend_on_where_long_texts_are_cut():
    text = "one two, th-ree  a b c\nfour " * 60_000
    found = [(chars, start, row) for chars, start, row in strings(*utf8(pa.array(["x", text, None, "y z"])))]
    assert len(found) > 1
    words = [bytes(c) for chars, start, _ in found for c in np.split(chars, start[1:])]
    assert words == [b"x", *[b"one", b"two", b"three", b"abc", b"four"] * 60_000, b"yz"]
    assert np.concatenate([row for _, _, row in found]).tolist() == [0] + [1] * 300_000 + [3]


def test_string_scores_equal_the_kernel():
    # One landmark: the table holds its triples, so the score is the kernel, 1 for the string itself.
    from quarry.llm.toxicity import BUCKETS, lengths, triples
    chars, start = np.frombuffer(b"clownclxownhairy", np.uint8), np.array([0, 5, 11])
    table = np.zeros(BUCKETS)
    for own, bucket, weight in triples(chars[:5], start[:1]):
        np.add.at(table, bucket[own == 0], weight)
    same, changed, other = string_scores(chars, start, table / lengths(start[:1], 5))
    assert same == pytest.approx(1) and 0.3 < changed < 0.9 and other < 0.05


def _collocations(rows, least, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in phrases.items():
            longer = max((b for q, b in phrases.items() if len(q) > len(p) and p in (q[:2], q[1:])), default=0)
            if not longer or 100 * longer < 50 * a:
                score, _, left, right = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                            for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


def test_common_hashes_are_found_over_blocks():
    r = np.random.default_rng(5)
    hashes = np.concatenate([np.repeat(r.integers(0, 1 << 34, 300, np.uint64), r.integers(1, 9, 300)),
                             np.full(1000, 7, np.uint64), np.full(4, (1 << 34) - 1, np.uint64)])
    parts = [packed_counts(x) for x in (*np.array_split(r.permutation(hashes), 3), hashes[:0])]
    blocks = pa.Table.from_batches(parts).sort_by("part").to_batches(max_chunksize=50)
    for least in (1, 4, 100):
        values, n = np.unique(hashes, return_counts=True)
        found = np.concatenate([b["place"] for b in common_places(iter(blocks), least)])
        assert sorted(found) == sorted(values[n >= least] % BITS)


def test_phrases_are_summed_from_small_blocks():
    r = np.random.default_rng(8)
    vocabulary = np.array(["".join(r.choice(list("abcdefgh"), 6)) for _ in range(300)])
    texts = [" ".join(vocabulary[r.zipf(1.3, 200) % 300]) for _ in range(1000)]
    lang = pa.array(["en", "de"] * 500).dictionary_encode()
    everything, blocks = [np.full(BITS // 8, 255, np.uint8)] * 3, []
    for half in (slice(0, 500), slice(500, 1000)):
        for words, text, piece in words_of(pa.array(texts[half])):
            blocks.append(packed_phrases(lang[half], words, text, piece, everything))
    table = pa.Table.from_batches(blocks)
    phrases = sum(table["number"].to_pylist())
    assert phrases > 100_000 and table.nbytes < 12 * phrases  # a phrase of three words alone has 20 bytes
    got = {(row["lang"], row["phrase"]): row["n"] for batch in common_phrases(
        iter(table.sort_by([("lang", "ascending"), ("part", "ascending")]).to_batches(max_chunksize=7)), 5) for row in batch.to_pylist()}
    want = Counter((lang, " ".join(words[i:i + k])) for lang, words in zip(["en", "de"] * 500, map(str.split, texts))
                   for k in (1, 2, 3) for i in range(len(words) - k + 1))
    assert got == {p: n for p, n in want.items() if n >= 5} | {("en", ""): 100_000, ("de", ""): 100_000}


def test_collocations_equal_brute_force(spark, odd_dir):
    r = np.random.default_rng(5)
    words = ["New", "york", "city", "of", "the", "é", "１", "rain.", "a,b", "\t", "x\ny", "", "N", " "]
    rows = [(["en", "de", None, "und"][i % 4], " ".join(r.choice(words, 40))) for i in range(80)]
    rows += [("en", None), ("en", ""), (None, "..!"), ("en", "new york " * 300_000), rows[0], rows[0]]
    for least, most in ((3, 1000), (10, 5)):
        got = collocations(_docs(spark, rows), least, most)
        assert sorted(map(tuple, got.collect())) == sorted(_collocations(rows, least, most))
    table = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert sorted(map(tuple, collocations(table).collect())) == \
        sorted(_collocations(table.select("lang", "text").collect(), 10, 2000))
    assert collocations(table.limit(0)).count() == 0


def test_scores_of_very_frequent_phrases_are_exact(spark, monkeypatch):
    from quarry.llm import phrases
    big = 3 * 10**12 + 1
    counts = spark.createDataFrame([("en", ["a"], big), ("en", ["b"], big + 5), ("en", ["a", "b"], big - 7), ("en", [], 9 * big)],
                                   "lang string, words array<string>, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda docs, least: counts)
    row = collocations(counts).first()
    assert row.score == 10**6 * (big - 7) ** 2 // (big * (big + 5)) and row.n == 9 * big


def _polynomial(matrix):
    """The same in exact integers from the traces of powers (Faddeev and LeVerrier)."""
    a, power, found = np.array(matrix, object), np.zeros((len(matrix),) * 2, object), [1]
    for k in range(1, len(matrix) + 1):
        power = a @ (power + found[-1] * np.eye(len(matrix), dtype=int).astype(object))
        found.append(-int(power.trace()) // k)
    return found[::-1]


def test_characteristic_polynomial_and_its_roots():
    r = np.random.default_rng(4)
    for shape in ((2, 1), (9, 5), (3, 6)):
        x = r.integers(-50, 50, shape)
        matrix = (x.T @ x).tolist()
        polynomial = characteristic_polynomial(matrix)
        assert polynomial == _polynomial(matrix)
        roots = largest_roots(polynomial, 4)
        assert np.allclose([v / 2**UNIT for v in roots], np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-8)
    equal = [[7 * (i == j) for i in range(4)] for j in range(4)]
    roots = largest_roots(characteristic_polynomial(equal), 4)
    v = unit_eigenvectors(equal, roots)
    assert [x / 2**UNIT for x in roots] == [7] * 4 and np.allclose(v.T @ v, np.eye(4), atol=1e-14)


def test_whitening(spark):
    r = np.random.default_rng(6)
    x = r.normal(size=(200, 5)) @ np.diag([3, 1, 1, 0.2, 0])
    rows = [(i, v.tolist(), "own") for i, v in enumerate(x)]
    odd = [None, [], [1.0], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1e300] * 5]
    rows += [(1000 + i, v, "own") for i, v in enumerate(odd)] + [rows[3]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")
    got = whitened_vectors(vectors, most=6).collect()
    whole = np.floor(64 * np.vstack([x, x[3:4]]))
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    want = np.abs((whole - whole.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-300)))
    exact = ((len(whole) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert len(got) == 201 * 5 and {r.vec_id for r in got} == set(range(200))
    for row in got:
        assert (row.n, row.deviation) == (201, exact[row.vec_id]) and row.identity_error < 1e-12
        assert row.explained == pytest.approx(max(values[::-1][row.component - 1], 0) / values.sum(), abs=1e-12)
        assert row.whitened is None if row.component == 5 else \
            abs(row.whitened) == pytest.approx(want[row.vec_id, row.component - 1], abs=1e-8)


def test_whitening_without_variance(spark):
    vectors = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<double>")
    assert {tuple(r)[1:] for r in whitened_vectors(vectors).collect()} == {(c, 2, 0, None, None, None) for c in (1, 2)}
    assert whitened_vectors(vectors.limit(0)).count() == 0


def test_splitting_words_takes_a_few_times_the_text():
    import tracemalloc
    texts = pa.array(["as the collocations " * 400] * 1000)
    tracemalloc.start()
    found = sum(len(text) for _, text, _ in words_of(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 1_200_000 and peak < 12 * 8_000_000
