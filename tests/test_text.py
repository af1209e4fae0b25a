"""Tokenising, corpus statistics, word frequencies and bracket audits on small
hand-made lines where the spaces matter."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators.text import (
    approx_vocabulary,
    bracket_audit,
    corpus_stats,
    lines_with_digits,
    tokenize,
    top_words,
    word_counts,
)
from quarry.plans.text import five_letter_words, text_report

LINES = ["Spark scans 12 files", "DisCo DisCo DisCo", "", "Spark  reads 3 lines ", "  "]


def _lines(spark, values=LINES):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no long, line string")


def test_tokens_follow_jvm_split(spark):
    df = spark.createDataFrame([(1, " a  b  "), (2, ""), (3, "   "), (4, "x"), (5, None),
                                (6, "tab\there nbsp　ideo")],
                               "line_no long, line string")
    rows = tokenize(df, keep=["line_no"], position=True).orderBy("line_no", "position").collect()
    got = [(r.line_no, r.position, r.word) for r in rows]
    assert got == [(1, 1, ""), (1, 2, "a"), (1, 3, ""), (1, 4, "b"), (2, 1, ""), (4, 1, "x"),
                   (6, 1, "tab\there nbsp　ideo")]


def test_corpus_stats(spark):
    r = corpus_stats(_lines(spark)).first()
    assert (r.n_lines, r.n_words, r.n_chars, r.n_non_space, r.n_digits, r.n_lines_with_digit) == \
        (5, 13, 60, 48, 3, 2)


def test_word_count_law_and_non_empty(spark):
    counts = word_counts(_lines(spark))
    assert counts.agg(F.sum("n")).first()[0] == 13
    assert {r.word: r.n for r in counts.collect()}[""] == 2
    non_empty = word_counts(_lines(spark), keep_empty=False)
    assert non_empty.agg(F.sum("n")).first()[0] == 11


def test_sentence_frequencies(spark):
    df = _lines(spark, ["rain over rain", "grey hills and rain over hills"])
    got = {r.word: r.n for r in word_counts(df).collect()}
    assert got == {"rain": 3, "over": 2, "hills": 2, "grey": 1, "and": 1}


def test_five_letter_words(spark):
    words = five_letter_words(_lines(spark))
    assert words.count() == 6
    top = top_words(_lines(spark), n=1, length=5, exclude=("DisCo",), keep_empty=True,
                    rank_col=None).collect()
    assert [(r.word, r["count"]) for r in top] == [("Spark", 2)]


def test_five_letter_ties_and_case(spark):
    df = _lines(spark, ["disco DISCO DisCo bbbbb aaaaa", "aaaaa bbbbb"])
    top = top_words(df, n=1, length=5, exclude=("DisCo",), keep_empty=True, rank_col=None).first()
    assert (top.word, top["count"]) == ("aaaaa", 2)
    assert five_letter_words(df).count() == 6


def test_code_points_not_utf16_units(spark):
    df = _lines(spark, ["\U0001F600abcd", "étude"])
    r = corpus_stats(df).first()
    assert r.n_chars == 5 + 6
    assert five_letter_words(df).count() == 1


def test_digit_classes(spark):
    df = _lines(spark, ["no digits", "arabic ٣", "ascii 7"])
    assert lines_with_digits(df).count() == 2
    assert corpus_stats(df).first().n_digits == 1


def test_report_folds_to_one_row(spark):
    r = text_report(_lines(spark)).first()
    assert (r.n_lines, r.n_words, r.n_five_letter, r.top_word, r.top_word_count) == \
        (5, 13, 6, "Spark", 2)
    empty = text_report(_lines(spark, ["a b"])).first()
    assert (empty.n_five_letter, empty.top_word, empty.top_word_count) == (0, None, None)


def test_bracket_audit(spark):
    df = spark.createDataFrame([("f", "a()"), ("f", "(a(b))()"), ("f", ""), ("f", ")("),
                                ("f", "(()"), ("f", None)], "source string, line string")
    r = bracket_audit(df, by=["source"]).first()
    assert (r.n_rows, r.n_unbalanced) == (5, 2)


def test_top_words_rank_and_ties(spark):
    df = _lines(spark, ["b a c", "c b", "c"])
    rows = top_words(df, n=2).collect()
    assert [(r.rank, r.word, r["count"]) for r in rows] == [(1, "c", 3), (2, "b", 2)]


def test_approx_vocabulary_within_bound(spark):
    words = [f"w{i}" for i in range(20000)]
    df = spark.createDataFrame([(" ".join(words[i:i + 100]),) for i in range(0, 20000, 100)],
                               "line string")
    n = approx_vocabulary(df).first().n_distinct
    assert abs(n - 20000) / 20000 < 0.05


def test_articles_report_from_files_prints_first_lines(spark, scratch, capsys):
    import os
    from quarry.plans.text import articles_report_from_files
    folder = os.path.join(scratch, "articles")
    os.makedirs(folder)
    texts = {"b.txt": ["b1 words", "b2"], "a.txt": [f"a{i} Spark scans" for i in range(12)]}
    for name, rows in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(rows) + "\n")
    report = articles_report_from_files(spark, os.path.join(folder, "*")).first()
    out = capsys.readouterr().out
    printed = [line.strip("| ").strip() for line in out.splitlines()
               if line.startswith("|") and "line" not in line]
    assert printed == [f"a{i} Spark scans" for i in range(10)]
    all_lines = _lines(spark, texts["a.txt"] + texts["b.txt"])
    assert tuple(report) == tuple(text_report(all_lines).first())


def test_word_counts_from_files(spark, scratch):
    import os
    from quarry.plans.text import word_counts_from_files
    folder = os.path.join(scratch, "lyrics")
    os.makedirs(folder)
    with open(os.path.join(folder, "song.txt"), "w", encoding="utf-8") as f:
        f.write("la la  la\n\nla la  la\n  \n")
    got = {r.word: r.n for r in word_counts_from_files(spark, os.path.join(folder, "*")).collect()}
    assert got == {"la": 6, "": 3}
