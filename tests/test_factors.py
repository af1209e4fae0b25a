"""Prime factorisation against trial division done in plain Python."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.operators.aggregates import sum_of_squares
from quarry.operators.factors import distinct_primes, prime_factors, small_primes
from quarry.sources.records import from_ranges


def brute(n: int) -> list[int]:
    if n < 2:
        return [1]
    out, f = [], 2
    while f * f <= n:
        while n % f == 0:
            out.append(f)
            n //= f
        f += 1
    if n > 1:
        out.append(n)
    return out


def _ints(spark, values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def test_ranges_and_known_factors(spark):
    df = from_ranges(spark, [(12, 17), (123, 127), (1234, 1237)]).selectExpr("CAST(n AS INT) AS n")
    got = {r.n: r.factors for r in prime_factors(df).collect()}
    assert got[12] == [2, 2, 3] and got[126] == [2, 3, 3, 7] and got[1235] == [5, 13, 19]
    assert len(got) == 15
    primes = sorted(r.prime for r in distinct_primes(df).collect())
    assert primes == [2, 3, 5, 7, 13, 17, 19, 31, 41, 103, 127, 617, 1237]


def test_edge_values(spark):
    values = [0, 1, -7, 2, 3, 4, 28, 2147483647, 46337 * 46327,
              30011 * 30013, 65536, None, 12, 12]
    got = {r.n: r.factors for r in prime_factors(_ints(spark, values)).collect()}
    assert None not in got
    for v in values:
        if v is not None:
            assert got[v] == brute(v), v
    assert got[2147483647] == [2147483647]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=2**31 - 1), min_size=1, max_size=40))
def test_property_product_and_primality(spark, values):
    rows = prime_factors(_ints(spark, values)).collect()
    assert len(rows) == len(set(values))
    for r in rows:
        if r.n >= 2:
            assert math.prod(r.factors) == r.n
            assert r.factors == sorted(r.factors)
        assert r.factors == brute(r.n)


def test_small_primes():
    assert small_primes(30) == [2, 3, 5, 7, 11, 13, 17, 19, 23, 29]
    assert len(small_primes(46340)) == 4792


def test_sum_of_squares_exact(spark):
    assert sum_of_squares(from_ranges(spark, [(1, 5)]), "n").first().sum_sq == 55
    big = _ints(spark, [2147483647] * 3 + [-2147483647 - 1, None])
    want = 3 * 2147483647 ** 2 + 2147483648 ** 2
    assert int(sum_of_squares(big, "n").first().sum_sq) == want
    assert sum_of_squares(_ints(spark, [None]), "n").first().sum_sq is None
