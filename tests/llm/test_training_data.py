"""The training-data operators against brute force and round trips, odd rows included."""

import sys
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import simhash
from quarry.llm.components import connected_components
from quarry.llm.cutting import cutting_plan
from quarry.llm.huffman import Code, code_lengths
from quarry.llm.language import LanguageModel, language, train_language
from quarry.llm.mixing import mixed
from quarry.llm.neighbours import nearest, nearest_neighbours
from quarry.llm.packing import pack_documents
from quarry.llm.quality import AttentionModel, in_learning_part, quality_score, train_quality
from quarry.llm.sharding import hilbert_index, hilbert_shards
from quarry.llm.simhash import link_subtrees, near_duplicates
from quarry.llm.tokenfiles import read_tokens, write_tokens
from quarry.llm.tokens import Encoder, tokenizer_file
from quarry.llm.topk import top_products
from quarry.llm.urls import filter_urls

TOKENIZER = tokenizer_file("word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, size string"
# Made-up texts: null, empty, blank, repeated, without letters, very long, and special tokens.
TEXTS = [None, "", " \t\n", "one two three four", "one two three four", "ONE  two three four", "12 34 !!",
         "la casa es grande y bonita " * 3000, "don't <|endoftext|> stop", "the house is big", "é É ß Σς １２"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "es" if t and "casa" in t else "en", f"s{i % 3}" if i else None, "own") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_words_encode_like_whole_texts():
    own = Encoder(TOKENIZER)
    assert own.encode(TEXTS) == [own.whole(t or "") for t in TEXTS]


def test_packing_covers_every_id_once(docs):
    whole = {i: Encoder(TOKENIZER).whole(t or "") + b"\x01\0\0\0" for i, t in enumerate(TEXTS)}
    rows = pack_documents(docs, TOKENIZER, capacity=256).collect()
    for doc, ids in whole.items():
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start):
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(ids[4 * at:4 * (at + r.length)]))
            at += r.length
        assert at == len(ids) // 4
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256


def test_cutting_plan_holds_the_demand():
    widths, demand = np.array([3, 5, 7]), np.array([40, 31, 17])
    plan = cutting_plan(widths, demand, 10)
    assert (sum(n * c for n, c in plan) == demand).all() and all(c @ widths <= 10 for _, c in plan)
    assert sum(n for n, _ in plan) <= 47  # 17 of 7 + 3, 8 of 3 + 3 + 3, 16 of 5 + 5, and some slack


def test_huffman_round_trip():
    for symbols in (np.array([4, 4, 4]), np.arange(600) % 37, np.empty(0, np.int64)):
        code = Code(code_lengths(np.bincount(symbols, minlength=40), 12))
        assert (code.decode(*code.encode(symbols), len(symbols)) == symbols).all()


def test_token_files_round_trip(spark, docs, scratch):
    write_tokens(docs, f"{scratch}/tokens", TOKENIZER)
    at, own = 0, Encoder(TOKENIZER)
    for i, r in enumerate(read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect()):
        assert (r.doc_id, r.start, bytes(r.ids)) == (i, at, own.whole(TEXTS[i] or "") + b"\x01\0\0\0")
        at += len(r.ids) // 4


def test_trie_join_links_what_brute_force_links():
    r = np.random.default_rng(1)
    base = r.integers(0, 2**62, 30).astype(np.uint64)
    values = np.unique(np.concatenate([base, *(base ^ np.uint64((1 << a) | (1 << b)) for a, b in ((3, 60), (9, 9), (0, 31)))]))
    labels = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    for _ in values:
        labels = np.where(near, labels[None, :], len(values)).min(axis=1)
    assert (link_subtrees(values, 0, 0, 2) == labels).all()


def _linked(values):
    """The least index that links of two bits lead to, by comparing all pairs."""
    labels = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    while True:
        now = np.where(near, labels[None, :], len(values)).min(axis=1)
        if (now == labels).all():
            return labels
        labels = now


def test_links_across_many_subtrees_equal_brute_force(spark, monkeypatch):
    r = np.random.default_rng(8)
    base = r.integers(0, 2**64, 500, dtype=np.uint64)
    base[:200] >>= np.uint64(20)  # a dense region, which is cut deeper
    flips = [np.uint64((1 << a) ^ (1 << b)) for a, b in r.integers(0, 64, (6, 2)).tolist()]
    values = np.unique(np.concatenate([base, *(base ^ f for f in flips), base ^ flips[0] ^ flips[1]]))
    real = simhash.cut_trie
    monkeypatch.setattr(simhash, "cut_trie", lambda prints, most: real(prints, 20))
    prints = spark.createDataFrame([(int(v), i) for i, v in enumerate(values.view(np.int64))], "print long, node long")
    first, depth = simhash.cut_trie(prints, 20)
    assert len(first) > 100
    trie = list(zip(first.tolist(), depth.tolist()))
    near = [[((a ^ b) >> (64 - min(d, e))).bit_count() <= 2 for b, e in trie] for a, d in trie]
    assert np.array_equal(np.stack(simhash.near_subtrees(first, depth, np.arange(len(first)), 2)), np.stack(np.nonzero(near)))
    found = dict(map(tuple, connected_components(simhash.linked_prints(prints, 2)).collect()))
    assert [found.get(i, i) for i in range(len(values))] == _linked(values).tolist()


def test_fingerprints_equal_their_definition():
    import xxhash
    for text, shingles in (("A b  c\td", [b"a b c", b"b c d"]), ("É x x x x", ["É x x".encode(), b"x x x", b"x x x"]), ("One two", [b"one two"])):
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))
        assert int.from_bytes(simhash.text_fingerprint(text.encode(), 3)) == bits


def test_near_duplicates(docs):
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(6)] == [0, 0, 0, 3, 3, 3]
    assert found[1].fingerprint == "0" * 16 and len(found) == len(TEXTS)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(20)] + [(50, 40), (7, 7)], "a long, b long")
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {**{i: 0 for i in range(21)}, 40: 40, 50: 40}


def test_mixing_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 7), ["a", "b", None][i % 3]) for i in range(3000)]
    from quarry.llm.mixing import mixed_sizes
    got = mixed_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sums = got.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")), F.first("target"), F.first("source_size")).collect()
    assert all(abs(taken - target) < 0.01 * target and target <= 2 * size for _, taken, target, size in sums)
    assert sum(r[2] for r in sums) == pytest.approx(1.5 * sum(r[3] for r in sums))


def test_vector_searches(spark):
    r = np.random.default_rng(2)
    matrix = r.normal(size=(300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(900, None), (901, [float("nan")] * 8), (902, [0.0] * 8), (903, matrix[5].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    ids = np.array([*range(300), 902, 903])
    whole = np.vstack([matrix, np.zeros(8), matrix[5]])
    exact = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(vectors, F.col("id") % 50 == 0).collect()}
    near = {(r.query_id, r.vec_id) for r in nearest_neighbours(vectors, F.col("id") % 50 == 0).collect()}
    hits = 0
    for q in range(0, 300, 50):
        scores = np.floor(whole * 256) @ np.floor(matrix[q] * 256)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        assert [exact[q, k + 1] for k in range(5)] == [(ids[i], scores[i]) for i in order]
        cosine = whole @ matrix[q] / np.maximum(np.linalg.norm(whole, axis=1), 1e-9)
        hits += sum((q, ids[i]) in near for i in [i for i in np.argsort(-cosine) if ids[i] != q][:5])
    assert hits >= 27


def test_shards(docs):
    rows = hilbert_shards(docs.select("doc_id", "lang", "source"), ["lang", "source"], 4).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} <= {2, 3}
    cells = np.stack(np.meshgrid(range(8), range(8)), axis=-1).reshape(-1, 2)
    path = cells[np.argsort(hilbert_index(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_rare_values_have_a_range_of_their_own(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3000 == 7, F.concat(
        F.lit("m"), F.col("id"))).otherwise(F.when(F.col("id") % 2 == 0, "a").otherwise("z")).alias("lang"))
    langs = [r.lang for r in hilbert_shards(rows, ["lang"], 1).orderBy("slot").collect()]
    assert sum(a != b for a, b in zip(langs, langs[1:])) == len(set(langs)) - 1


def test_url_rules(spark):
    urls = ["http://A.net/x", "https://example.net/en/1?q#f", None, "no scheme", "http://sub.example.com/de/", "ftp://b.org#x"]
    got = {r.page_id: r for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
           [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")]).collect()}
    assert [got[i].rule for i in range(6)] == ["net/", "example.net/en/", None, None, "example.com/de/", None]
    assert (got[0].host, got[1].path, got[2].host, got[5].path) == ("a.net", "/en/1", "", "")
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def test_classifiers_on_held_out_documents(spark, mid_dir, docs):
    table, labels = (spark.read.parquet(f"{mid_dir}/{name}.parquet") for name in ("documents", "labels"))
    held = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    quality, languages = train_quality(table, labels), train_language(table)
    right = table.where(held).join(labels, "doc_id").select(
        ((quality_score(quality, F.col("text")) >= 0.5).cast("int") == F.col("quality")).cast("int").alias("ok"))
    assert right.agg(F.avg("ok")).first()[0] > 0.93
    right = table.where(held).select((language(languages, F.col("text"))["lang"] == F.col("lang")).cast("int").alias("ok"))
    assert right.agg(F.avg("ok")).first()[0] > 0.95
    odd = docs.select("doc_id", language(languages, F.col("text"))["lang"].alias("l"), quality_score(quality, F.col("text")).alias("s"))
    assert {r.l for r in odd.where("doc_id in (0, 1, 2, 6)").collect()} == {"und"} and odd.where("s between 0 and 1").count() == len(TEXTS)
    assert train_language(docs.limit(0)) is None and train_quality(docs, labels.limit(0)) == 1.0


def test_a_bad_passage_counts_alike_in_texts_of_any_length(spark):
    # Made-up passages of 1,024 bytes: nine clean ones, then one of noise.
    text = "the house is big" * 64 * 9 + "@#0x~|%^" * 128
    model = AttentionModel()
    model.p["score"] += np.linspace(-3, 3, 24)
    texts = spark.createDataFrame([(text * n,) for n in (1, 20, 300)], "text string")
    short, *longer = (r[0] for r in texts.select(quality_score(model, F.col("text"))).collect())
    assert longer == pytest.approx([short] * 2)


def test_a_filter_on_the_language_does_not_predict_it_again(spark):
    from pyspark.sql import functions as F
    from quarry.llm.language import language
    texts = spark.createDataFrame([("one",), (None,)], "text string")
    found = texts.select(language(None, F.col("text")).alias("found")).where("found.lang = 'und'").select("found.score")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.score for r in found.collect()] == [0, 0]


def test_languages_are_learnt_from_1500_documents_each(spark, monkeypatch):
    used = []
    monkeypatch.setattr(LanguageModel, "fit", lambda self, x, rows, y: used.append(len(y)))
    monkeypatch.setattr(LanguageModel, "calibrate", lambda self, x, rows, y: used.append(len(y)))
    table = spark.range(2100).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit("en").alias("lang"))
    train_language(table)
    assert 1000 < sum(used) == table.where(in_learning_part(F.col("doc_id"))).count() < 1500


def test_mixing_targets_equal_the_rule(spark):
    from quarry.llm.mixing import mixed_sizes
    # Sizes a 60, b 200, c 40, d 10, none 300, z 0: the weights 5, 2, 1 repeat.
    sizes = {"a": 60, "b": 200, "c": 40, "d": 10, "z": 0, None: 300}
    rows = [(i, "w " * (n // 10), s, 7.0, "own") for s, n in sizes.items() for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rate double, seed string")
    weight = dict(zip(["a", "b", "c", "d", "z", None], [5, 2, 1, 5, 2, 1]))
    target, open_sources, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:  # hand out what is left by weight until no source gets more than twice its size
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * sizes[s]}
        if not full:
            target |= share
            break
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_sources -= full
    for table in (mixed(docs), mixed_sizes(docs)):
        got = {r.source: r.target for r in table.select("source", "target").distinct().collect()}
        assert got == pytest.approx(target)
    assert mixed(docs).columns == [*docs.columns, "source_size", "target", "copies"]


def test_operators_keep_columns_with_clashing_names(spark):
    from quarry.llm.packing import pack_pieces
    docs = spark.createDataFrame([(i, "en", 5, 6) for i in range(9)], "doc_id long, lang string, place int, curve int")
    assert {(r.place, r.curve) for r in hilbert_shards(docs, ["lang"], 2).collect()} == {(5, 6)}
    pieces = spark.createDataFrame([(i, 0, 8, 7, 8) for i in range(9)], "doc_id long, start long, length long, position int, slot int")
    assert {(r.position, r.slot, r.sequence_id) for r in pack_pieces(pieces, 24).collect()} == {(7, 8, i) for i in range(3)}
    assert pack_pieces(pieces.limit(0), 24).count() == 0 == hilbert_shards(docs.limit(0), ["lang"], 2).count()


def test_searches_with_equal_and_repeated_vectors(spark):
    rows = [(i, [1.0, 1.0]) for i in range(40)] + [(0, [1.0, 1.0]), (7, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for find in (top_products, nearest_neighbours):
        got = sorted((r.rank, r.vec_id) for r in find(vectors, F.col("id") == 0).collect())
        assert got == [(i, i) for i in range(1, 6)]
        assert find(vectors.limit(0), F.col("id") == 0).count() == 0


@pytest.mark.parametrize("find", [top_products, nearest_neighbours])
def test_searches_do_not_broadcast_blocks(spark, capsys, find):
    vectors = spark.range(100).select(F.col("id").alias("vec_id"), F.array(F.col("id") + 1.0, F.lit(1.0)).alias("embedding"))
    find(vectors, F.col("id") % 50 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_queries_share_the_steps_of_a_neighbour_search():
    vectors = np.random.default_rng(3).normal(size=(1000, 16))
    ids, search, calls = np.arange(1000), nearest(5, projections=12, chance=0.9, seed=7), []
    for n in (100, 800):
        steps = []
        sys.setprofile(lambda frame, event, arg, steps=steps: steps.append(1) if event == "c_call" else None)
        try:
            search(ids[:n], vectors[:n], ids, vectors)
        finally:
            sys.setprofile(None)
        calls.append(len(steps))
    assert calls[1] < 2 * calls[0]


def test_neighbours_among_copies_and_few_vectors():
    vectors = np.random.default_rng(3).normal(size=(600, 16))
    vectors[::3] = vectors[0] * np.arange(1, 201)[:, None]  # one direction, many lengths
    vectors[1::6] = vectors[1]
    ids, search = np.random.default_rng(4).permutation(600), nearest(5, projections=12, chance=0.9, seed=7)
    query, found, score = search(ids, vectors, ids, vectors)
    copies = np.sort(ids[1::6])
    for i in copies:
        assert found[query == i].tolist() == [c for c in copies if c != i][:5]
    assert (query != found).all() and (score[np.isin(query, ids[::3])] > 1 - 1e-12).all()
    for n in (1, 2, 6, 7):  # no more neighbours than there are other vectors
        query, found, _ = search(ids[:n], vectors[:n], ids[:n], vectors[:n])
        assert len(set(zip(query, found))) == len(query) == n * min(n - 1, 5)


@pytest.mark.parametrize("find", [top_products, nearest_neighbours])
def test_searches_are_sized_without_reading_vectors(spark, find):
    unreadable = F.raise_error(F.lit("a vector was read")).cast("array<double>")
    found = find(spark.range(100).select(F.col("id").alias("vec_id"), unreadable.alias("embedding")), F.col("id") % 50 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
