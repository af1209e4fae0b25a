"""Text expressions: space tokenising, character classes and bracket balance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def space_tokens(col: Column | str, keep_empty: bool = True) -> Column:
    """Split text at every space U+0020, as ``String.split(" ")`` does on the JVM.

    Leading and inner empty tokens are kept and trailing ones dropped; an
    empty text gives one empty token and a text of only spaces gives none.
    Tabs, no-break and ideographic spaces stay inside tokens. With
    ``keep_empty=False`` every empty token is dropped. Null text gives null.
    """
    c = _c(col)
    body = F.rtrim(c)  # rtrim removes U+0020 only
    tokens = (F.when(c == "", F.array(F.lit("")))
               .when(body == "", F.array().cast("array<string>"))
               .otherwise(F.split(body, " ", -1)))
    if not keep_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    return tokens


def token_count(col: Column | str) -> Column:
    """Number of tokens :func:`space_tokens` gives, without building the array.

    An empty text has one token, a text of only spaces none, otherwise one
    more than the spaces left after removing the trailing ones.
    """
    c = _c(col)
    body = F.rtrim(c)
    return (F.when(c == "", F.lit(1))
             .when(body == "", F.lit(0))
             .otherwise(F.length(body) - non_space_length(body) + 1))


def non_space_length(col: Column | str) -> Column:
    """Number of code points other than U+0020."""
    return F.length(F.replace(_c(col), F.lit(" "), F.lit("")))


def count_ascii_digits(col: Column | str) -> Column:
    """Number of the characters 0 to 9 (other scripts' digits excluded)."""
    return F.regexp_count(_c(col), F.lit("[0-9]"))


def has_unicode_digit(col: Column | str) -> Column:
    """True when the text holds any Unicode decimal digit (category Nd)."""
    return _c(col).rlike(r"\p{Nd}")


def bracket_balanced(col: Column | str) -> Column:
    """True when the parentheses of the text balance.

    Reading left to right with '(' as +1 and ')' as -1, the running depth
    must never drop below zero and must end at zero. Other characters are
    ignored, so they are removed first and the fold only walks the
    parentheses. Null text gives null.
    """
    parens = F.regexp_replace(_c(col), r"[^()]", "")
    steps = F.split(parens, "")
    final = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("low")),
        lambda acc, ch: F.struct(
            (acc["depth"] + F.when(ch == "(", 1).when(ch == ")", -1).otherwise(0)).alias("depth"),
            F.least(acc["low"],
                    acc["depth"] + F.when(ch == "(", 1).when(ch == ")", -1).otherwise(0)
                    ).alias("low"),
        ),
    )
    return F.when(parens == "", F.lit(True)).otherwise(
        (final["depth"] == 0) & (final["low"] >= 0))
