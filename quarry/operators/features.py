"""Feature preparation: cleaning, label flags, feature lists and min-max scaling.

Scaling is fitted with one aggregate (a min and a max per column, so the
fitted state is two numbers per column) and applied as column arithmetic,
which stays inside generated code and needs no vector type. Vectors are only
built where an MLlib estimator requires them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numeric import is_finite


def finite_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``cols`` are all present, not NaN and not infinite."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(F.col(c).cast("double"))
    return df.where(cond)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (all columns by default) or a NaN in a
    floating-point one. Infinite values are present and kept."""
    cols = list(cols) if cols is not None else df.columns
    floating = {f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if c in floating:
            cond = cond & ~F.isnan(F.col(c))
    return df.where(cond)


def label_flag(col: str, positive: str = "Ok") -> Column:
    """1 when the label is exactly ``positive`` (case and spaces matter), else 0."""
    return F.when(F.col(col) == positive, 1).otherwise(0).cast("int")


def encode_label(df: DataFrame, label: str, keep: Sequence[str], positive: str = "Ok",
                 out: str = "labelasint") -> DataFrame:
    """The ``keep`` columns unchanged plus ``out``: 1 for exactly ``positive``, else 0."""
    return df.select(*keep, label_flag(label, positive).alias(out))


def feature_list(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
                 out: str = "features") -> DataFrame:
    """Pack ``cols`` into one ``array<double>`` in the given order.

    Rows with a null or NaN feature are left out; infinite values are kept.
    """
    clean = drop_incomplete(df, cols)
    return clean.select(*keep, F.array(*[F.col(c).cast("double") for c in cols]).alias(out))


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """MLlib feature vector of ``cols`` (for estimators that need one)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


@dataclass(frozen=True)
class MinMaxScaling:
    """Per-column min-max scaling to [0, 1], fitted on a table.

    ``v`` maps to ``(v - min) / (max - min)``; a constant column maps to 0.5,
    as in MLlib's ``MinMaxScaler``. :meth:`inverse` maps back.
    """

    cols: tuple[str, ...]
    mins: tuple[float, ...]
    maxs: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "MinMaxScaling":
        """One pass over ``df``; raises ``ValueError`` on an empty table."""
        aggs = []
        for c in cols:
            aggs += [F.min(F.col(c).cast("double")), F.max(F.col(c).cast("double"))]
        row = df.agg(*aggs).first()
        if row is None or any(v is None for v in row):
            raise ValueError("cannot fit scaling on an empty table")
        return cls(tuple(cols), tuple(row[0::2]), tuple(row[1::2]))

    def scaled(self, col: str, source: Column | None = None) -> Column:
        i = self.cols.index(col)
        lo, hi = self.mins[i], self.maxs[i]
        v = (source if source is not None else F.col(col)).cast("double")
        if hi == lo:
            return F.when(v.isNotNull(), F.lit(0.5))
        return (v - F.lit(lo)) / F.lit(hi - lo)

    def unscaled(self, col: str, source: Column) -> Column:
        i = self.cols.index(col)
        lo, hi = self.mins[i], self.maxs[i]
        return source * F.lit(hi - lo) + F.lit(lo)

    def transform(self, df: DataFrame, keep: Sequence[str] = (), suffix: str = "_scaled") -> DataFrame:
        """``keep`` columns plus ``<col><suffix>`` for every scaled column."""
        return df.select(*keep, *[self.scaled(c).alias(f"{c}{suffix}") for c in self.cols])

    def inverse(self, df: DataFrame, keep: Sequence[str] = (), suffix: str = "_scaled") -> DataFrame:
        """Map ``<col><suffix>`` columns back to original units as ``<col>``."""
        return df.select(*keep, *[self.unscaled(c, F.col(f"{c}{suffix}")).alias(c)
                                  for c in self.cols])

    def ranges(self, spark) -> DataFrame:
        """The fitted ranges as a table: ``name, min_value, max_value``."""
        return spark.createDataFrame(
            list(zip(self.cols, self.mins, self.maxs)),
            "name string, min_value double, max_value double")
