"""Text corpus jobs over the lines of article and song-lyric files.

Words are the tokens of a split at the space character U+0020 only, with
the empty-token rules of the JVM's ``String.split``; see
:func:`quarry.functions.text.space_tokens`. Lengths count code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import (
    count_ascii_digits,
    has_unicode_digit,
    non_space_length,
    space_tokens,
    token_count,
)
from quarry.operators.ranking import top_n
from quarry.operators.text import (
    approx_vocabulary,
    bracket_audit,
    common_phrases,
    corpus_stats,
    keywords,
    filter_words,
    lines_with_digits,
    tokenize,
    top_words,
    word_counts,
)
from quarry.sources.tables import read_table

# Path prefixes of the two kinds of files in the corpus.
ARTICLES = "articles/"
LYRICS = "lyrics/"
# Word length of the five-letter-word statistics, and the exact word they leave out.
FIVE = 5
EXCLUDED = ("DisCo",)


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines table: `source, line_no, line`."""
    return read_table(spark, data_dir, "text_lines", ["source", "line_no", "line"])


def of_kind(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files whose path starts with ``prefix`` (pushed to the scan)."""
    return lines.where(F.col("source").startswith(prefix))


def file_kind(source: str = "source"):
    """The kind of a text file: the first part of its path (``articles``,
    ``lyrics``), or the whole path when it has no folder."""
    return F.substring_index(F.col(source), "/", 1)


def five_letter_words(lines: DataFrame) -> DataFrame:
    """Occurrences of five-character words other than 'DisCo'."""
    return filter_words(tokenize(lines, "line"), FIVE, EXCLUDED)


def text_report(lines: DataFrame) -> DataFrame:
    """Corpus totals plus the five-letter-word count and most frequent such word.

    One scan and one shuffle: every line becomes a row of its own statistics
    (under a null word) followed by one row per five-letter word it holds;
    a single aggregate keyed by word sums both kinds (partial sums inside
    each task first, so the null-word row of every line costs one row per
    task), and a final fold over the per-word rows gives the report.
    """
    c = F.col("line")
    stat_cols = ["n_lines", "n_words", "n_chars", "n_non_space", "n_digits",
                 "n_lines_with_digit"]
    line_stats = [F.lit(1).cast("bigint"), token_count(c).cast("bigint"),
                  F.length(c).cast("bigint"), non_space_length(c).cast("bigint"),
                  count_ascii_digits(c).cast("bigint"),
                  F.when(has_unicode_digit(c), 1).otherwise(0).cast("bigint")]
    zero = F.lit(0).cast("bigint")

    def item(word, stats, n):
        return F.struct(word.alias("word"), *[v.alias(k) for k, v in zip(stat_cols, stats)],
                        n.alias("n"))

    stats_item = item(F.lit(None).cast("string"), line_stats, zero)
    words = F.filter(space_tokens(c), lambda w: (F.length(w) == FIVE) & ~w.isin(list(EXCLUDED)))
    word_items = F.transform(words, lambda w: item(w, [zero] * len(stat_cols),
                                                   F.lit(1).cast("bigint")))
    rows = lines.where(c.isNotNull()).select(
        F.explode(F.concat(F.array(stats_item), word_items)).alias("r")).select("r.*")
    per_word = rows.groupBy("word").agg(*[F.sum(k).alias(k) for k in [*stat_cols, "n"]])
    is_word = F.col("word").isNotNull()
    return per_word.agg(
        *[F.coalesce(F.sum(F.when(~is_word, F.col(k))), F.lit(0)).cast("bigint").alias(k)
          for k in stat_cols],
        F.coalesce(F.sum(F.when(is_word, F.col("n"))), F.lit(0)).cast("bigint")
         .alias("n_five_letter"),
        # Highest count first, then the smallest word by code point.
        F.min_by(F.when(is_word, F.col("word")),
                 F.when(is_word, F.struct((-F.col("n")).alias("neg"), F.col("word"))))
         .alias("top_word"),
        F.max(F.when(is_word, F.col("n"))).cast("bigint").alias("top_word_count"),
    )


def print_first_lines(lines: DataFrame, n: int = 10) -> None:
    """Print the first ``n`` lines (in ``order`` column order when present)."""
    ordered = lines.orderBy("order") if "order" in lines.columns else lines
    ordered.select("line").show(n, truncate=False)


def articles_report_from_files(spark: SparkSession, glob: str, echo: bool = True) -> DataFrame:
    """Read article files line by line, print the first ten lines and report
    the corpus totals and the most frequent five-letter word.

    Lines are numbered by file path and then by their place in the file, so
    the printed lines are the first lines of the first file.
    """
    from quarry.sources.text import read_lines
    lines = read_lines(spark, glob, with_file=True)
    if echo:
        numbered = lines.withColumn("order", F.struct("file", F.monotonically_increasing_id()))
        print_first_lines(numbered, 10)
    return text_report(lines)


def word_counts_from_files(spark: SparkSession, glob: str) -> DataFrame:
    """Read text files line by line and count every space-separated word."""
    from quarry.sources.text import read_lines
    return word_counts(read_lines(spark, glob), "line")


def first_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines in file and line order."""
    return top_n(lines.select("source", "line_no", "line"),
                 [F.col("source").asc(), F.col("line_no").asc()], n, rank_col=None)


def articles_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article totals: lines, words, characters, digits, five-letter words and the most
    frequent one."""
    return text_report(of_kind(load_lines(spark, data_dir), ARTICLES))


def text_first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten article lines in file and line order."""
    return first_lines(of_kind(load_lines(spark, data_dir), ARTICLES))


def text_corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line, word, character and digit counts per file."""
    return corpus_stats(load_lines(spark, data_dir), "line", by=["source"])


def text_lines_with_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines holding any Unicode decimal digit."""
    return lines_with_digits(load_lines(spark, data_dir), "line")


def text_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space token with its position."""
    return tokenize(load_lines(spark, data_dir), "line", keep=["source", "line_no"],
                    position=True)


def text_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every word."""
    return word_counts(load_lines(spark, data_dir), "line")


def lyrics_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every word of the lyrics files."""
    return word_counts(of_kind(load_lines(spark, data_dir), LYRICS), "line")


def text_word_counts_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every word per file."""
    return word_counts(load_lines(spark, data_dir), "line", by=["source"])


def text_word_counts_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies per kind of file (articles, lyrics) in one pass."""
    lines = load_lines(spark, data_dir).withColumn("kind", file_kind())
    return word_counts(lines, "line", by=["kind"])


def text_five_letter_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of five-character article words other than `DisCo`."""
    words = five_letter_words(of_kind(load_lines(spark, data_dir), ARTICLES))
    return words.agg(F.count(F.lit(1)).alias("n"))


def text_top_five_letter_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent such word."""
    return top_words(of_kind(load_lines(spark, data_dir), ARTICLES), "line", n=1,
                     length=FIVE, exclude=EXCLUDED, keep_empty=True, rank_col=None)


def text_keywords_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words of every file that are frequent in it and rare in the others."""
    return keywords(load_lines(spark, data_dir), "source", "line", n=10)


def text_common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word phrases that make up at least a thousandth of all, counted in bounded memory."""
    return common_phrases(load_lines(spark, data_dir), share=0.001)


def text_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent non-empty words."""
    return top_words(load_lines(spark, data_dir), "line", n=20, keep_empty=False)


def text_bracket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with unbalanced parentheses per file."""
    return bracket_audit(load_lines(spark, data_dir), "line", by=["source"])


def text_vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words."""
    return approx_vocabulary(load_lines(spark, data_dir), "line")


# The same results stated in SQL over a table named text_lines. Tokens: the
# line without trailing spaces split at ' ', an empty line one empty token,
# a line of only spaces none.

_TOKENS_SQL = """
  SELECT source, line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
  FROM text_lines
"""

WORD_TOKENS_SQL = f"""
WITH t AS ({_TOKENS_SQL})
SELECT source, line_no, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS position,
       unnest(tokens) AS word
FROM t
"""

WORD_COUNTS_SQL = f"""
WITH t AS ({_TOKENS_SQL}), w AS (SELECT unnest(tokens) AS word FROM t)
SELECT word, COUNT(*) AS n FROM w GROUP BY word
"""

LYRICS_WORD_COUNTS_SQL = f"""
WITH t AS ({_TOKENS_SQL}), w AS (SELECT unnest(tokens) AS word FROM t
                              WHERE starts_with(source, 'lyrics/'))
SELECT word, COUNT(*) AS n FROM w GROUP BY word
"""

WORD_COUNTS_PER_SOURCE_SQL = f"""
WITH t AS ({_TOKENS_SQL}), w AS (SELECT source, unnest(tokens) AS word FROM t)
SELECT source, word, COUNT(*) AS n FROM w GROUP BY source, word
"""

WORD_COUNTS_BY_KIND_SQL = f"""
WITH t AS ({_TOKENS_SQL}),
w AS (SELECT split_part(source, '/', 1) AS kind, unnest(tokens) AS word FROM t)
SELECT kind, word, COUNT(*) AS n FROM w GROUP BY kind, word
"""

TOP_WORDS_SQL = f"""
WITH t AS ({_TOKENS_SQL}), w AS (SELECT unnest(tokens) AS word FROM t),
c AS (SELECT word, COUNT(*) AS count FROM w WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 20
"""

_FIVE_SQL = f"""
  SELECT word FROM (SELECT unnest(tokens) AS word FROM ({_TOKENS_SQL})
                    WHERE starts_with(source, 'articles/'))
  WHERE length(word) = 5 AND word <> 'DisCo'
"""

FIVE_LETTER_WORD_COUNT_SQL = f"SELECT COUNT(*) AS n FROM ({_FIVE_SQL})"

TOP_FIVE_LETTER_WORD_SQL = f"""
SELECT word, COUNT(*) AS count FROM ({_FIVE_SQL}) GROUP BY word
ORDER BY count DESC, word LIMIT 1
"""

_STATS_SQL = r"""
  COUNT(*) AS n_lines,
  COALESCE(SUM(len(tokens)), 0) AS n_words,
  COALESCE(SUM(length(line)), 0) AS n_chars,
  COALESCE(SUM(length(replace(line, ' ', ''))), 0) AS n_non_space,
  COALESCE(SUM(length(line) - length(regexp_replace(line, '[0-9]', '', 'g'))), 0) AS n_digits,
  COUNT(*) FILTER (WHERE regexp_matches(line, '\p{Nd}')) AS n_lines_with_digit
"""

CORPUS_STATS_SQL = f"""
WITH t AS ({_TOKENS_SQL})
SELECT source, {_STATS_SQL} FROM t GROUP BY source
"""

ARTICLES_TEXT_REPORT_SQL = f"""
WITH t AS ({_TOKENS_SQL}),
s AS (SELECT {_STATS_SQL} FROM t WHERE starts_with(source, 'articles/')),
c AS (SELECT word, COUNT(*) AS cnt FROM ({_FIVE_SQL}) GROUP BY word),
w AS (SELECT SUM(cnt) AS n_five_letter,
             arg_min(word, (-cnt, word)) AS top_word, MAX(cnt) AS top_word_count FROM c)
SELECT s.*, COALESCE((SELECT n_five_letter FROM w), 0) AS n_five_letter,
       (SELECT top_word FROM w) AS top_word, (SELECT top_word_count FROM w) AS top_word_count
FROM s
"""

FIRST_LINES_SQL = """
SELECT source, line_no, line FROM text_lines WHERE starts_with(source, 'articles/')
ORDER BY source, line_no LIMIT 10
"""

LINES_WITH_DIGITS_SQL = r"""
SELECT source, line_no, line FROM text_lines WHERE regexp_matches(line, '\p{Nd}')
"""

# Balanced: the running depth over '(' (+1) and ')' (-1) never drops below
# zero and ends at zero. The depth after the first i parentheses is
# i - 2 x (number of ')' among them).
BRACKET_AUDIT_SQL = r"""
WITH p AS (
  SELECT source, line, regexp_replace(line, '[^()]', '', 'g') AS parens FROM text_lines
)
SELECT source, COUNT(line) AS n_rows,
       COUNT(*) FILTER (WHERE line IS NOT NULL AND parens <> '' AND (
         length(parens) - 2 * length(replace(parens, '(', '')) <> 0
         OR list_min(list_transform(range(1, length(parens) + 1),
                    lambda i: i - 2 * length(replace(substr(parens, 1, i), '(', '')))) < 0
       )) AS n_unbalanced
FROM p GROUP BY source
"""

LINE_SCAN_SQL = """
SELECT line FROM text_lines WHERE starts_with(source, 'articles/')
"""

KEYWORDS_SQL = f"""
WITH t AS ({_TOKENS_SQL}), w AS (SELECT source, unnest(tokens) AS word FROM t),
c AS (SELECT source, word, COUNT(*) AS n FROM w WHERE word <> '' GROUP BY source, word),
d AS (SELECT word, COUNT(*) AS d FROM c GROUP BY word),
v AS (SELECT source, word, n, round(n * ln(((SELECT COUNT(DISTINCT source) FROM text_lines) + 1) / (d + 1)), 6) AS weight
      FROM c JOIN d USING (word))
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY weight DESC, word) AS INTEGER) AS rank, word, n, weight
FROM v QUALIFY rank <= 10
"""
