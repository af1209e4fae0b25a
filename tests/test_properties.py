"""Property tests of the text expressions against plain Python versions."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.text import (
    bracket_balanced,
    count_ascii_digits,
    has_unicode_digit,
    non_space_length,
    space_tokens,
    token_count,
)

# Letters, spaces of several kinds, parentheses, ASCII and Arabic-Indic digits,
# a combining accent and a character outside the Basic Multilingual Plane.
ALPHABET = st.sampled_from(list("ab ()1\u0663\t\u00a0\u3000\u00e9\u0301") + ["\U0001F600"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=25)


def jvm_split(s: str) -> list[str]:
    """String.split(" ") on the JVM: trailing empty tokens removed; "" gives [""]."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def balanced(s: str) -> bool:
    depth = 0
    for ch in s:
        depth += 1 if ch == "(" else -1 if ch == ")" else 0
        if depth < 0:
            return False
    return depth == 0


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_text_expressions_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, line string")
    rows = df.select(
        "i", space_tokens("line").alias("tokens"), token_count("line").alias("n"),
        F.length("line").alias("chars"), non_space_length("line").alias("non_space"),
        count_ascii_digits("line").alias("digits"), has_unicode_digit("line").alias("any_digit"),
        bracket_balanced("line").alias("balanced"),
    ).orderBy("i").collect()
    for t, r in zip(texts, rows):
        assert r.tokens == jvm_split(t)
        assert r.n == len(jvm_split(t))
        assert r.chars == len(t)
        assert r.non_space == len(t.replace(" ", ""))
        assert r.digits == sum(ch in "0123456789" for ch in t)
        assert r.any_digit == any(ch.isdecimal() for ch in t)
        assert r.balanced == balanced(t)


def python_day(text: str | None):
    """The calendar day of an 'M/d/yyyy H:mm' text, or None."""
    import re
    from datetime import datetime
    if text is None:
        return None
    t = text.strip()
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})", t)
    if not m:
        return None
    month, day, year, hour, minute = map(int, m.groups())
    try:
        return datetime(year, month, day, hour, minute).date()
    except ValueError:
        return None


DATE_TEXTS = st.one_of(
    st.builds(lambda mo, d, y, h, mi, pad: f"{pad}{mo}/{d}/{y} {h}:{mi:02d}{pad}",
              st.integers(0, 14), st.integers(0, 32), st.integers(1999, 2025),
              st.integers(0, 25), st.integers(0, 61), st.sampled_from(["", " ", "  "])),
    st.sampled_from(["", "unknown", "2023-08-09", "7/26/2022", "11/24/2023 0:00:00",
                     "01/06/2021 00:00", "1/6/20211 0:00", None]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(DATE_TEXTS, min_size=1, max_size=30))
def test_order_day_matches_python(spark, texts):
    from quarry.functions.dates import day_from_text
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, d string")
    got = [r.day for r in df.select("i", day_from_text("d").alias("day")).orderBy("i").collect()]
    assert got == [python_day(t) for t in texts]


FIELD = st.one_of(
    st.floats(-10, 10, allow_nan=False).map(lambda v: f"{v:.4f}"),
    st.sampled_from(["", "NaN", "Infinity", "-Infinity", "Inf", "x1.5", " 2.5 ", "1e3", "abc",
                     "Ok", "Fail", "ok", "Ok "]),
)
RECORDS = st.lists(FIELD, min_size=1, max_size=4).flatmap(
    lambda fields: st.tuples(st.just(fields), st.lists(st.booleans(), min_size=len(fields),
                                                       max_size=len(fields))))


def python_record(fields: list[str]):
    """The parsed record of one CSV line, or None when it is malformed."""
    import re
    number = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[0-9]+)?|NaN|Infinity)\s*$|^-?Inf$"
    if len(fields) != 3:
        return None
    a, b, label = fields
    for f in (a, b):
        if f != "" and not re.match(number, f):
            return None
    to_float = lambda f: None if f == "" else float(f.strip())
    return (to_float(a), to_float(b), None if label == "" else label)


@settings(max_examples=10, deadline=None)
@given(st.lists(RECORDS, min_size=1, max_size=25))
def test_csv_validation_matches_python(spark, records):
    from quarry.sources.csv import parse_csv_lines
    lines = []
    for fields, quoted in records:
        lines.append(",".join(f'"{f}"' if q else f for f, q in zip(fields, quoted)))
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i long, line string")
    got = {r.i: (r.a, r.b, r.LABEL) for r in
           parse_csv_lines(df, "a DOUBLE, b DOUBLE, LABEL STRING", keep=["i"]).collect()}
    for i, ((fields, _), line) in enumerate(zip(records, lines)):
        want = None if line == "" else python_record(fields)
        if want is None:
            assert i not in got, (line, got.get(i))
        else:
            g = got[i]
            same = [(x is None and y is None) or (x == y) or (x != x and y != y)
                    for x, y in zip(g, want)]
            assert all(same), (line, g, want)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 20000).map(lambda v: v / 1000)),
                min_size=1, max_size=40))
def test_rounded_mean_matches_decimal_arithmetic(spark, values):
    from decimal import ROUND_HALF_UP, Decimal
    from quarry.operators.aggregates import exact_mean_rounded
    df = spark.createDataFrame([(v,) for v in values], "w double")
    got = df.agg(exact_mean_rounded("w").alias("m")).first().m
    present = [Decimal(str(v)) for v in values if v is not None]
    if not present:
        assert got is None
    else:
        want = (sum(present) / len(present)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got == float(want)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(-5, 5, allow_nan=False), st.floats(-50, 50, allow_nan=False)),
                min_size=3, max_size=40, unique_by=lambda t: t[0]))
def test_least_squares_matches_numpy(spark, points):
    import numpy as np
    import pytest
    from quarry.operators.regression import fit_linear
    xs = np.array([p[0] for p in points])
    if np.ptp(xs) < 1e-3:
        return
    ys = np.array([p[1] for p in points])
    df = spark.createDataFrame([(float(x), float(y)) for x, y in points], "X double, label double")
    fit = fit_linear(df, ["X"], "label")
    slope, intercept = np.polyfit(xs, ys, 1)
    assert fit.coefficients[0] == pytest.approx(slope, rel=1e-6, abs=1e-6)
    assert fit.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-6)
