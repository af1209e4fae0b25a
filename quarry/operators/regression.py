"""Least-squares regression with a reproducible keyed train/test split.

The split hashes each row's key, so a row's part depends only on its key:
not on partitioning, file order or a random generator's state, and it can be
recomputed by any engine that has MD5.

The line is fitted with MLlib's ``LinearRegression`` (normal equations, so
one aggregate pass builds the d x d system and the driver solves it; no
penalty, intercept included). Scoring uses the fitted coefficients as a
column expression, which keeps rows with a null feature (their prediction is
null) and stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.features import assemble


def split_bucket(key: Column | str, seed: int = 1) -> Column:
    """A number in [0, 1) from the key: the first 8 hex digits of
    MD5('<seed>:<key>') read as an unsigned integer and divided by 2^32."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(2**32)


def split_parts(df: DataFrame, key: str, weights: Sequence[float] = (0.7, 0.3),
                names: Sequence[str] = ("train", "test"), seed: int = 1,
                part_col: str = "part") -> DataFrame:
    """Label every row with the part its key's bucket falls in.

    Part i holds the buckets from the sum of the first i normalised weights
    up to the next sum. The parts are disjoint and cover every row.
    """
    if len(weights) != len(names) or not weights or any(w < 0 for w in weights):
        raise ValueError("need one non-negative weight per part")
    total = float(sum(weights))
    bucket = split_bucket(key, seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for bound, name in zip(bounds, names):
        expr = (F.when(bucket < bound, F.lit(name)) if expr is None
                else expr.when(bucket < bound, F.lit(name)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(part_col, expr)


def split(df: DataFrame, key: str, weights: Sequence[float] = (0.7, 0.3),
          seed: int = 1) -> list[DataFrame]:
    """``randomSplit`` by key hash: one DataFrame per weight."""
    names = [str(i) for i in range(len(weights))]
    parted = split_parts(df, key, weights, names, seed, "_part")
    return [parted.where(F.col("_part") == n).drop("_part") for n in names]


@dataclass(frozen=True)
class LinearFit:
    """A fitted line (or hyperplane): intercept and one coefficient per feature."""

    features: tuple[str, ...]
    label: str
    intercept: float
    coefficients: tuple[float, ...]

    def prediction(self) -> Column:
        """intercept + sum(coefficient x feature); null when a feature is null."""
        expr = F.lit(self.intercept)
        for name, coef in zip(self.features, self.coefficients):
            expr = expr + F.lit(coef) * F.col(name).cast("double")
        return expr

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return df.withColumn(out, self.prediction())

    def terms(self, spark) -> DataFrame:
        """``term, estimate``: the intercept, then one row per feature."""
        rows = [("intercept", self.intercept), *zip(self.features, self.coefficients)]
        return spark.createDataFrame(rows, "term string, estimate double")


def complete_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.where(cond)


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearFit:
    """Least squares of ``label`` on ``features`` with an intercept and no penalty.

    Rows with a null feature or label are left out. The label may not be a
    feature. A feature without two distinct values leaves the line
    undetermined and raises ``ValueError``.
    """
    features = list(features)
    if label in features:
        raise ValueError(f"the label {label!r} cannot also be a feature")
    if not features:
        raise ValueError("need at least one feature")
    rows = complete_rows(df, features, label).select(*features, label)
    spread = rows.agg(*[F.min(f) for f in features], *[F.max(f) for f in features]).first()
    d = len(features)
    for i, f in enumerate(features):
        if spread[i] is None or spread[i] == spread[d + i]:
            raise ValueError(f"feature {f!r} needs at least two distinct values")
    vectors = assemble(rows, features, "_features")
    model = LinearRegression(featuresCol="_features", labelCol=label, solver="normal",
                             regParam=0.0, fitIntercept=True, standardization=True
                             ).fit(vectors)
    return LinearFit(tuple(features), label, float(model.intercept),
                     tuple(float(c) for c in model.coefficients))


def fit_metrics(fit: LinearFit, df: DataFrame) -> DataFrame:
    """Goodness of fit on the complete rows of ``df``: ``n_rows, r2, rmse``.

    ``r2 = 1 - SSres / SStot`` with SStot around these rows' own mean label,
    ``rmse = sqrt(SSres / n_rows)``. One pass: the sums of squares are built
    from count, sum and sum of squares of the label and of the residual.
    Both are null when there is no row.
    """
    rows = complete_rows(df, fit.features, fit.label)
    y = F.col(fit.label).cast("double")
    resid = y - fit.prediction()
    agg = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(resid * resid).alias("ss_res"),
        F.var_pop(y).alias("var_y"),
    )
    ss_tot = F.col("var_y") * F.col("n_rows")
    return agg.select(
        F.col("n_rows"),
        # A constant label leaves SStot at zero and r2 undefined (null).
        F.when(F.col("n_rows") > 0, 1 - F.try_divide(F.col("ss_res"), ss_tot)).alias("r2"),
        F.when(F.col("n_rows") > 0, F.sqrt(F.col("ss_res") / F.col("n_rows"))).alias("rmse"),
    )
