"""Integer table jobs: prime factors, distinct primes and an exact sum of squares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.aggregates import sum_of_squares
from quarry.operators.factors import distinct_primes, prime_factors
from quarry.sources.tables import read_table


def load_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column `n` of the `integer_values` table."""
    return read_table(spark, data_dir, "integer_values", ["n"])


def integer_prime_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct integer with its ascending prime factors."""
    return prime_factors(load_integers(spark, data_dir), "n")


def integer_distinct_primes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prime dividing some value."""
    return distinct_primes(load_integers(spark, data_dir), "n")


def integer_sum_of_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sum of squares as `decimal(38,0)`."""
    return sum_of_squares(load_integers(spark, data_dir), "n")


# The same results stated in SQL over a table named integer_values: trial
# division by every candidate up to the square root, written as a recursive
# query that divides out the smallest factor at each step.

PRIME_FACTORS_SQL = """
WITH RECURSIVE v AS (
  SELECT DISTINCT CAST(n AS BIGINT) AS n FROM integer_values WHERE n IS NOT NULL
), steps(n, rest, f, factors) AS (
  SELECT n, n, 2::BIGINT, []::BIGINT[] FROM v WHERE n >= 2
  UNION ALL
  SELECT n,
         CASE WHEN rest % f = 0 THEN rest // f ELSE rest END,
         CASE WHEN rest % f = 0 THEN f WHEN f = 2 THEN 3 ELSE f + 2 END,
         CASE WHEN rest % f = 0 THEN list_append(factors, f) ELSE factors END
  FROM steps WHERE rest > 1 AND f * f <= rest
)
SELECT CAST(n AS INTEGER) AS n,
       CASE WHEN rest > 1 THEN list_append(factors, rest) ELSE factors END AS factors
FROM steps WHERE rest = 1 OR f * f > rest
UNION ALL
SELECT CAST(n AS INTEGER), [1]::BIGINT[] FROM v WHERE n < 2
"""

DISTINCT_PRIMES_SQL = f"""
WITH p AS ({PRIME_FACTORS_SQL})
SELECT DISTINCT CAST(unnest(factors) AS BIGINT) AS prime FROM p WHERE n >= 2
"""

SUM_OF_SQUARES_SQL = """
SELECT CAST(SUM(CAST(n AS HUGEINT) * CAST(n AS HUGEINT)) AS DECIMAL(38,0)) AS sum_sq
FROM integer_values
"""
