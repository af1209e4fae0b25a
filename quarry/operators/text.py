"""Corpus operators: tokens, statistics, word frequencies and audits.

Lines are the unit of parallelism. Per-line measures (sizes, lengths, digit
counts) are computed as expressions and summed, so statistics need no
explode and no shuffle beyond one row per group and task. Word frequencies
explode the tokens and aggregate with map-side partial counts: a word that
is a large share of the corpus is pre-counted inside every task before the
shuffle, so a hot word does not become a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import (
    bracket_balanced,
    count_ascii_digits,
    has_unicode_digit,
    non_space_length,
    space_tokens,
    token_count,
)
from quarry.operators.ranking import top_n


def tokenize(df: DataFrame, col: str = "line", keep: Sequence[str] = (),
             keep_empty: bool = True, position: bool = False) -> DataFrame:
    """One row per space-separated token of ``col``: ``*keep, [position,] word``.

    Tokens follow :func:`quarry.functions.text.space_tokens`. With
    ``position`` the 1-based place of the token in its line is added.
    """
    tokens = space_tokens(col, keep_empty=keep_empty)
    if position:
        return df.select(*keep, F.posexplode(tokens).alias("position", "word")) \
                 .withColumn("position", (F.col("position") + 1).cast("int"))
    return df.select(*keep, F.explode(tokens).alias("word"))


def word_counts(df: DataFrame, col: str = "line", by: Sequence[str] = (),
                keep_empty: bool = True) -> DataFrame:
    """Occurrences of every distinct word (per group): ``*by, word, n``.

    Words compare exactly: case, punctuation and Unicode form are kept, and
    the empty token is a word unless ``keep_empty`` is false.
    """
    words = tokenize(df, col, keep=by, keep_empty=keep_empty)
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def corpus_stats(df: DataFrame, col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """Line, word, character and digit counts (per group), in one pass.

    Output: ``*by, n_lines, n_words, n_chars, n_non_space, n_digits,
    n_lines_with_digit``. Words are the space tokens (empty ones included),
    characters are code points, ``n_digits`` counts 0 to 9 only and
    ``n_lines_with_digit`` counts lines holding any Unicode decimal digit.
    """
    c = F.col(col)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(token_count(c)), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(F.sum(F.length(c)), F.lit(0)).cast("bigint").alias("n_chars"),
        F.coalesce(F.sum(non_space_length(c)), F.lit(0)).cast("bigint").alias("n_non_space"),
        F.coalesce(F.sum(count_ascii_digits(c)), F.lit(0)).cast("bigint").alias("n_digits"),
        F.count_if(has_unicode_digit(c)).cast("bigint").alias("n_lines_with_digit"),
    )


def lines_with_digits(df: DataFrame, col: str = "line") -> DataFrame:
    """Rows whose text holds at least one Unicode decimal digit."""
    return df.where(has_unicode_digit(col))


def filter_words(words: DataFrame, length: int, exclude: Sequence[str] = (),
                 col: str = "word") -> DataFrame:
    """Words of exactly ``length`` code points, minus the exact ``exclude`` words."""
    cond = F.length(col) == length
    if exclude:
        cond = cond & ~F.col(col).isin(list(exclude))
    return words.where(cond)


def top_words(df: DataFrame, col: str = "line", n: int = 20, length: int | None = None,
              exclude: Sequence[str] = (), keep_empty: bool = False,
              rank_col: str | None = "rank", count_col: str = "count") -> DataFrame:
    """The ``n`` most frequent words, ties to the smaller word by code point.

    Optionally only words of a given ``length`` minus ``exclude``. Output:
    ``[rank,] word, count``.
    """
    words = tokenize(df, col, keep_empty=keep_empty)
    if length is not None:
        words = filter_words(words, length, exclude)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias(count_col))
    # Binary collation order of UTF-8 bytes equals code point order.
    return top_n(counts, [F.col(count_col).desc(), F.col("word").asc()], n, rank_col)


def approx_vocabulary(df: DataFrame, col: str = "line", rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-empty words (HyperLogLog++).

    Memory per task is fixed by ``rsd`` (relative standard deviation), not by
    the vocabulary, so this works where an exact distinct count would not
    fit. Output: ``n_distinct``.
    """
    words = tokenize(df, col, keep_empty=False)
    return words.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("n_distinct"))


def bracket_audit(df: DataFrame, col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """Per group: non-null rows and rows whose parentheses do not balance.

    Output: ``*by, n_rows, n_unbalanced``.
    """
    c = F.col(col)
    return df.groupBy(*by).agg(
        F.count(c).alias("n_rows"),
        F.count_if(c.isNotNull() & ~bracket_balanced(c)).cast("bigint").alias("n_unbalanced"),
    )


def keywords(df: DataFrame, source: str = "source", col: str = "line", n: int = 10) -> DataFrame:
    """The ``n`` words that best characterise each source: ``source, rank, word, n, weight``.

    A word weighs its occurrences in the source times ln((N + 1) / (d + 1)), where d of all
    N sources hold it, rounded half up to 6 decimals; ties go to the smaller word. Words are counted inside
    every task first, so a source with a large share of the lines is no heavier than its vocabulary.
    """
    sources = df.select(source).distinct().count()
    counts = word_counts(df, col, by=[source], keep_empty=False)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    weight = F.round(F.col("n") * F.log(F.lit(float(sources + 1)) / (F.col("d") + 1)), 6)
    order = Window.partitionBy(source).orderBy(F.desc("weight"), "word")
    return (counts.join(spread, "word").withColumn("weight", weight)
                  .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
                  .select(source, "rank", "word", "n", "weight"))


def common_phrases(df: DataFrame, share: float = 0.001, col: str = "line") -> DataFrame:
    """Two-word phrases that make up at least ``share`` of all phrases: ``word_1, word_2, n``.

    Spark's frequent-items sketch keeps a fixed number of counts per task, however many
    different phrases there are. A phrase at the threshold is never missed; one below nine tenths of it is never
    reported; and ``n`` is too high by at most a tenth of the threshold.
    """
    words = space_tokens(F.coalesce(F.col(col), F.lit("")), keep_empty=False)
    pairs = F.transform(F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))),
                        lambda word, i: F.concat_ws(" ", F.get("words", i), word))
    phrases = df.select(words.alias("words")).select(F.explode(pairs).alias("phrase"))
    # The sketch's error is 3.5 / size of its table, of which up to three quarters are in use.
    tracked, most = int(40 / share), int(1.2 / share)
    found = phrases.agg(F.expr(f"approx_top_k(phrase, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    top = found.select("total", F.inline("top")).where(F.col("count") >= share * F.col("total"))
    return top.select(F.split_part("item", F.lit(" "), F.lit(1)).alias("word_1"),
                      F.split_part("item", F.lit(" "), F.lit(2)).alias("word_2"), F.col("count").alias("n"))
