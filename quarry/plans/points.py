"""Labelled 2-D and 3-D points: label flags, cleaning, ranges, scaling and CSV validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import column_ranges
from quarry.operators.features import (
    MinMaxScaling,
    drop_incomplete,
    encode_label,
    feature_list,
    finite_rows,
)
from quarry.sources.csv import parse_csv_lines
from quarry.sources.schemas import POINT_CSV_SCHEMA
from quarry.sources.tables import read_table

PLANE = ["a", "b"]
SPACE = ["a", "b", "c"]


def load_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled 2-D points table."""
    return read_table(spark, data_dir, "plane_points", ["point_id", "a", "b", "LABEL"])


def load_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3-D points table."""
    return read_table(spark, data_dir, "space_points", ["point_id", "a", "b", "c"])


def load_point_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the dirty point CSV files."""
    return read_table(spark, data_dir, "point_csv", ["file_name", "line_no", "line"])


def validate_point_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of dirty point files against ``a DOUBLE, b DOUBLE, LABEL STRING``.

    The first line of each file is its header. Output: ``file_name, line_no,
    a, b, LABEL`` for the well-formed records.
    """
    return parse_csv_lines(lines.withColumn("_header", F.col("line_no") == 1),
                           POINT_CSV_SCHEMA, "line", keep=["file_name", "line_no"],
                           header_col="_header")


def scaled_space(space: DataFrame) -> tuple[MinMaxScaling, DataFrame]:
    """Clean 3-D points and the scaling fitted on them (min-max per column)."""
    clean = finite_rows(space, SPACE)
    scaling = MinMaxScaling.fit(clean, SPACE)
    return scaling, scaling.transform(clean, keep=["point_id"])


def points_label_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates plus 1 for a label of exactly `Ok`, else 0."""
    return encode_label(load_plane(spark, data_dir), "LABEL", ["point_id", "a", "b"])


def points_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled points without a missing value (infinities kept)."""
    return drop_incomplete(load_plane(spark, data_dir))


def points_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finite minimum and maximum of each 3-D coordinate."""
    return column_ranges(load_space(spark, data_dir), SPACE)


def points_minmax_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean 3-D points scaled to [0, 1] per column."""
    return scaled_space(load_space(spark, data_dir))[1]


def points_unscale_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled points mapped back to original units."""
    scaling, scaled = scaled_space(load_space(spark, data_dir))
    return scaling.inverse(scaled, keep=["point_id"])


def points_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 3-D point's coordinates as one ordered list."""
    return feature_list(load_space(spark, data_dir), SPACE, keep=["point_id"])


def points_csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirty CSV lines parsed against `a DOUBLE, b DOUBLE, LABEL STRING`, malformed records
    dropped."""
    return validate_point_lines(load_point_csv(spark, data_dir))


# The same results stated in SQL.

LABEL_FLAG_SQL = """
SELECT point_id, a, b, CASE WHEN LABEL = 'Ok' THEN 1 ELSE 0 END AS labelasint
FROM plane_points
"""

COMPLETE_ROWS_SQL = """
SELECT point_id, a, b, LABEL FROM plane_points
WHERE point_id IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL AND LABEL IS NOT NULL
  AND (isfinite(a) OR isinf(a)) AND (isfinite(b) OR isinf(b))
"""

COLUMN_RANGES_SQL = """
SELECT 'a' AS name, MIN(a) FILTER (WHERE isfinite(a)) AS min_value,
       MAX(a) FILTER (WHERE isfinite(a)) AS max_value FROM space_points
UNION ALL
SELECT 'b', MIN(b) FILTER (WHERE isfinite(b)), MAX(b) FILTER (WHERE isfinite(b)) FROM space_points
UNION ALL
SELECT 'c', MIN(c) FILTER (WHERE isfinite(c)), MAX(c) FILTER (WHERE isfinite(c)) FROM space_points
"""

_CLEAN_SPACE_SQL = """
  SELECT * FROM space_points WHERE isfinite(a) AND isfinite(b) AND isfinite(c)
"""

MINMAX_SCALED_SQL = f"""
WITH s AS ({_CLEAN_SPACE_SQL}),
r AS (SELECT MIN(a) a0, MAX(a) a1, MIN(b) b0, MAX(b) b1, MIN(c) c0, MAX(c) c1 FROM s)
SELECT point_id,
       CASE WHEN (SELECT a1 = a0 FROM r) THEN 0.5
            ELSE (a - (SELECT a0 FROM r)) / (SELECT a1 - a0 FROM r) END AS a_scaled,
       CASE WHEN (SELECT b1 = b0 FROM r) THEN 0.5
            ELSE (b - (SELECT b0 FROM r)) / (SELECT b1 - b0 FROM r) END AS b_scaled,
       CASE WHEN (SELECT c1 = c0 FROM r) THEN 0.5
            ELSE (c - (SELECT c0 FROM r)) / (SELECT c1 - c0 FROM r) END AS c_scaled
FROM s
"""

UNSCALE_ROUNDTRIP_SQL = f"""
SELECT point_id, a, b, c FROM ({_CLEAN_SPACE_SQL})
"""

FEATURE_VECTORS_SQL = """
SELECT point_id, [a, b, c] AS features FROM space_points
WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL
  AND (isfinite(a) OR isinf(a)) AND (isfinite(b) OR isinf(b)) AND (isfinite(c) OR isinf(c))
"""

# Fields: split at commas, strip one pair of surrounding double quotes. Quoted commas, hexadecimal
# numbers and type letters are left out here; tests on single lines cover them.
CSV_VALIDATE_SQL = r"""
WITH f AS (
  SELECT file_name, line_no, string_split(line, ',') AS parts
  FROM point_csv WHERE line_no <> 1 AND line <> ''
), g AS (
  SELECT file_name, line_no, len(parts) AS n,
         regexp_replace(parts[1], '^"(.*)"$', '\1') AS fa,
         regexp_replace(parts[2], '^"(.*)"$', '\1') AS fb,
         regexp_replace(parts[3], '^"(.*)"$', '\1') AS fl
  FROM f
)
SELECT file_name, line_no,
       CAST(NULLIF(trim(fa), '') AS DOUBLE) AS a,
       CAST(NULLIF(trim(fb), '') AS DOUBLE) AS b,
       NULLIF(fl, '') AS LABEL
FROM g
WHERE n = 3
  AND (fa = '' OR regexp_matches(fa, '^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*$|^-?Inf$'))
  AND (fb = '' OR regexp_matches(fb, '^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*$|^-?Inf$'))
"""
