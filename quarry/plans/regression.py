"""Regression jobs: keyed 70/30 split, least-squares line, scores and errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.regression import LinearFit, fit_linear, fit_metrics, split_parts
from quarry.operators.tabular import combine
from quarry.session import work_dir
from quarry.sources.csv import write_csv
from quarry.sources.tables import read_table

# Train/test weights and the seed of the keyed split.
WEIGHTS = (0.7, 0.3)
SEED = 1
# X values the fitted line is asked to predict.
PREDICT_AT = (-0.5, 3.14, 7.5)


def load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression samples: `sample_id, X, label`."""
    return read_table(spark, data_dir, "regression_points", ["sample_id", "X", "label"])


def with_part(samples: DataFrame) -> DataFrame:
    """Samples with their part, 'train' or 'test', from the keyed 70/30 split."""
    return split_parts(samples, "sample_id", WEIGHTS, ("train", "test"), SEED)


def training_rows(samples: DataFrame) -> DataFrame:
    """The samples of the training part."""
    return with_part(samples).where(F.col("part") == "train").drop("part")


def test_rows(samples: DataFrame) -> DataFrame:
    """The samples of the held-out part."""
    return with_part(samples).where(F.col("part") == "test").drop("part")


def fit_line(samples: DataFrame, features: tuple[str, ...] = ("X",),
             label: str = "label") -> LinearFit:
    """Least-squares line of the label on the features, fitted on the training part."""
    return fit_linear(training_rows(samples), list(features), label)


def score_to_csv(fit: LinearFit, inputs: DataFrame, path: str, keep: tuple[str, ...]) -> None:
    """Write ``keep`` columns and the prediction as headerless CSV into a new folder."""
    write_csv(fit.predict(inputs).select(*keep, "prediction"), path, header=False,
              mode="error")


def regression_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's part, train (70%) or test, from an MD5 bucket of its id."""
    return with_part(load_samples(spark, data_dir)).select("sample_id", "part")


def regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and slope of the least-squares line fitted on the training part."""
    return fit_line(load_samples(spark, data_dir)).terms(spark)


def regression_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values of the training samples."""
    samples = load_samples(spark, data_dir)
    fit = fit_line(samples)
    train = training_rows(samples).where(F.col("X").isNotNull() & F.col("label").isNotNull())
    return fit.predict(train).select("sample_id", "X", "label", "prediction")


def regression_predict_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every sample."""
    samples = load_samples(spark, data_dir)
    return fit_line(samples).predict(samples).select("sample_id", "X", "label", "prediction")


def regression_predict_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for X = -0.5, 3.14 and 7.5."""
    fit = fit_line(load_samples(spark, data_dir))
    values = spark.createDataFrame([(x,) for x in PREDICT_AT], "X double")
    return fit.predict(values)


def regression_predict_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the X values of both tables, samples and inputs, in one table naming each row's source."""
    samples = load_samples(spark, data_dir)
    inputs = read_table(spark, data_dir, "score_inputs", ["input_id", "X"])
    values = combine(samples.select(F.lit("samples").alias("source"), F.col("sample_id").alias("id"), "X"),
                     inputs.select(F.lit("inputs").alias("source"), F.col("input_id").alias("id"), "X"))
    return fit_line(samples).predict(values).select("source", "id", "X", "prediction")


def regression_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, R^2 and RMSE on the training part."""
    samples = load_samples(spark, data_dir)
    return fit_metrics(fit_line(samples), training_rows(samples))


def regression_test_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, R^2 and RMSE on the held-out part."""
    samples = load_samples(spark, data_dir)
    return fit_metrics(fit_line(samples), test_rows(samples))


def regression_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training part, score ``score_inputs``, store the scores as CSV
    in a new folder under the shared work area and read them back."""
    fit = fit_line(load_samples(spark, data_dir))
    inputs = read_table(spark, data_dir, "score_inputs", ["input_id", "X"])
    path = work_dir(spark, "regression-scores")
    score_to_csv(fit, inputs, path, ("input_id", "X"))
    return spark.read.schema("input_id bigint, X double, prediction double").csv(path)


# The same results stated in SQL over a table named regression_points.

_PART_SQL = """
  CASE WHEN CAST(('0x' || substr(md5('1:' || CAST(sample_id AS VARCHAR)), 1, 8)) AS UBIGINT)
            / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END
"""

SPLIT_SQL = f"SELECT sample_id, {_PART_SQL} AS part FROM regression_points"

_LINE_SQL = f"""
  SELECT regr_slope(label, X) AS slope, regr_intercept(label, X) AS intercept
  FROM regression_points
  WHERE {_PART_SQL} = 'train' AND X IS NOT NULL AND label IS NOT NULL
"""

COEFFICIENTS_SQL = f"""
WITH m AS ({_LINE_SQL})
SELECT 'intercept' AS term, intercept AS estimate FROM m
UNION ALL SELECT 'X', slope FROM m
"""

FITTED_VALUES_SQL = f"""
WITH m AS ({_LINE_SQL})
SELECT sample_id, X, label, (SELECT intercept FROM m) + (SELECT slope FROM m) * X AS prediction
FROM regression_points
WHERE {_PART_SQL} = 'train' AND X IS NOT NULL AND label IS NOT NULL
"""

PREDICT_ALL_SQL = f"""
WITH m AS ({_LINE_SQL})
SELECT sample_id, X, label, (SELECT intercept FROM m) + (SELECT slope FROM m) * X AS prediction FROM regression_points
"""

PREDICT_COMBINED_SQL = f"""
WITH m AS ({_LINE_SQL}),
v AS (SELECT 'samples' AS source, sample_id AS id, X FROM regression_points
      UNION ALL SELECT 'inputs', input_id, X FROM score_inputs)
SELECT source, id, X, (SELECT intercept FROM m) + (SELECT slope FROM m) * X AS prediction FROM v
"""

PREDICT_VALUES_SQL = f"""
WITH m AS ({_LINE_SQL})
SELECT v.X, (SELECT intercept FROM m) + (SELECT slope FROM m) * v.X AS prediction
FROM (VALUES (-0.5), (3.14), (7.5)) v(X)
"""

_METRICS_SQL = """
SELECT COUNT(*) AS n_rows,
       CASE WHEN COUNT(*) > 0 THEN 1 - SUM((label - p) * (label - p)) /
            (VAR_POP(label) * COUNT(*)) END AS r2,
       CASE WHEN COUNT(*) > 0 THEN SQRT(SUM((label - p) * (label - p)) / COUNT(*)) END AS rmse
FROM r
"""

TRAINING_SUMMARY_SQL = f"""
WITH m AS ({_LINE_SQL}),
r AS (SELECT label, (SELECT intercept FROM m) + (SELECT slope FROM m) * X AS p FROM regression_points
      WHERE {_PART_SQL} = 'train' AND X IS NOT NULL AND label IS NOT NULL)
{_METRICS_SQL}
"""

TEST_ERROR_SQL = f"""
WITH m AS ({_LINE_SQL}),
r AS (SELECT label, (SELECT intercept FROM m) + (SELECT slope FROM m) * X AS p FROM regression_points
      WHERE {_PART_SQL} = 'test' AND X IS NOT NULL AND label IS NOT NULL)
{_METRICS_SQL}
"""

TRAIN_AND_SCORE_SQL = f"""
WITH m AS ({_LINE_SQL})
SELECT input_id, X, (SELECT intercept FROM m) + (SELECT slope FROM m) * X AS prediction FROM score_inputs
"""
