"""Prime factorisation of an integer column.

Each distinct value is factorised once. Trial division is expressed as an
equi-join: the primes up to the square root of the largest possible value
are numbered in blocks of 64, and each value is joined (on the block number)
with only the blocks it needs -- those holding primes up to its own square
root, found from an upper bound on the number of primes below a number. The
prime table is bounded by the column's type, not by the data (4,792 primes,
75 blocks, cover every 32-bit value), so it is broadcast safely at any
scale, and a small value meets one block instead of every prime. The join
keeps the hash partitioning of the distinct values, so regrouping the
divisors per value needs no second shuffle. What remains after dividing out
the small primes is 1 or a single prime larger than the square root.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Primes are joined in blocks of this many.
BLOCK = 64

# Largest magnitude per integer type, which bounds the primes needed.
_TYPE_LIMITS = {
    T.ByteType: 2**7 - 1,
    T.ShortType: 2**15 - 1,
    T.IntegerType: 2**31 - 1,
}


def small_primes(limit: int) -> list[int]:
    """All primes up to and including ``limit`` (sieve of Eratosthenes)."""
    if limit < 2:
        return []
    sieve = bytearray([1]) * (limit + 1)
    sieve[0] = sieve[1] = 0
    for i in range(2, math.isqrt(limit) + 1):
        if sieve[i]:
            sieve[i * i::i] = bytearray(len(range(i * i, limit + 1, i)))
    return [i for i, flag in enumerate(sieve) if flag]


def _value_limit(df: DataFrame, col: str) -> int:
    dtype = df.schema[col].dataType
    for kind, limit in _TYPE_LIMITS.items():
        if isinstance(dtype, kind):
            return limit
    # Wider columns: bound by the data, and refuse what trial division cannot do.
    top = df.agg(F.max(F.abs(F.col(col).cast("bigint")))).first()[0] or 0
    if top > 2**42:
        raise ValueError(f"values up to {top} are too large to factorise by trial division")
    return int(top)


def prime_factors(df: DataFrame, col: str = "n") -> DataFrame:
    """Every distinct non-null value with its prime factors, ascending, with repetition.

    Output: ``col`` (original type) and ``factors`` (``array<bigint>``). A
    value below 2 gives ``[1]``; for the others the product of the factors is
    the value.
    """
    spark = df.sparkSession
    limit = _value_limit(df, col)
    primes = small_primes(math.isqrt(limit))
    blocks = spark.createDataFrame([(i // BLOCK, p) for i, p in enumerate(primes)],
                                   "block int, p bigint")
    max_exp = max(1, limit.bit_length())

    values = df.select(F.col(col)).where(F.col(col).isNotNull()).distinct() \
               .withColumn("_n", F.col(col).cast("bigint"))
    p, n = F.col("p"), F.col("_n")
    # Rosser and Schoenfeld: pi(x) < 1.25506 x / ln x for x > 1, so the
    # primes up to sqrt(n) lie within the first `needed` primes.
    root = F.sqrt(n.cast("double"))
    needed = F.least(F.lit(len(primes)),
                     (F.ceil(F.lit(1.25506) * root / F.log(root)) + 1).cast("int"))
    last_block = F.floor((needed - 1) / BLOCK).cast("int")
    keyed = values.select(col, "_n", F.explode_outer(
        F.when(n >= 4, F.sequence(F.lit(0), last_block))).alias("block"))
    divides = ((keyed["block"] == blocks["block"]) & (p * p <= n) & (F.pmod(n, p) == 0))
    pairs = keyed.join(F.broadcast(blocks), divides, "left")

    # Multiplicity of p in n: divide while it goes evenly (at most log2(n) times).
    exponent = F.aggregate(
        F.sequence(F.lit(1), F.lit(max_exp)),
        F.struct(n.alias("m"), F.lit(0).alias("e")),
        lambda acc, _i: F.when(F.pmod(acc["m"], p) == 0,
                               F.struct((acc["m"] / p).cast("bigint").alias("m"),
                                        (acc["e"] + 1).alias("e")))
                         .otherwise(acc),
    )["e"]
    divisors = pairs.withColumn(
        "_pe", F.when(p.isNotNull(), F.struct(p.alias("p"), exponent.alias("e"))))

    grouped = divisors.groupBy(col, "_n").agg(F.collect_list("_pe").alias("_pe"))
    # Values stay below 2^53, so dividing in double and casting back is exact
    # whenever the divisor divides the value.
    small = grouped.select(col, "_n", F.flatten(F.transform(
        F.array_sort(F.col("_pe")), lambda x: F.array_repeat(x["p"], x["e"]))).alias("_small"))
    rest = small.withColumn("_rest", F.aggregate(
        F.col("_small"), F.col("_n"), lambda acc, q: (acc / q).cast("bigint")))
    factors = (F.when(F.col("_n") < 2, F.array(F.lit(1).cast("bigint")))
                .when(F.col("_rest") > 1, F.array_append(F.col("_small"), F.col("_rest")))
                .otherwise(F.col("_small")))
    return rest.select(col, factors.alias("factors"))


def distinct_primes(df: DataFrame, col: str = "n") -> DataFrame:
    """Every distinct prime dividing at least one value of ``col`` that is 2 or more."""
    factors = prime_factors(df.where(F.col(col) >= 2), col)
    return (factors.select(F.explode("factors").alias("prime"))
                   .where(F.col("prime") >= 2)
                   .distinct())
