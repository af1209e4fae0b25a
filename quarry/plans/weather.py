"""Daily weather history: years, extremes and yearly summaries.

The date column is dirty text, so the year is derived strictly: the trimmed
text must be ``yyyy-MM-dd`` and a real day, otherwise the year is null and
the row falls into one null-year group rather than failing the job.
Temperatures are compared as numbers with NaN skipped.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import iso_day, iso_year
from quarry.functions.numeric import is_finite
from quarry.operators.aggregates import extremes, yearly_summary
from quarry.operators.ranking import first_rows
from quarry.operators.regression import fit_linear
from quarry.session import work_dir
from quarry.sources.csv import read_csv, write_csv
from quarry.sources.schemas import WEATHER_SCHEMA, YEARLY_REPORT_SCHEMA
from quarry.sources.tables import read_table, stored

WEATHER_COLUMNS = ["station", "date", "temperaturemin", "temperaturemax", "precipitation",
                   "snowfall", "snowdepth", "avgwindspeed", "fastest2minwindspeed"]
REPORT_COLUMNS = ["year", "min_value", "max_value", "n", "mean_value"]


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine columns of the weather table."""
    return read_table(spark, data_dir, "weather_days", WEATHER_COLUMNS)


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Weather CSV files with a header, read against the declared types."""
    return read_csv(spark, path, WEATHER_SCHEMA, header=True)


def yearly_report_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read weather CSV files (header, declared types) and report per year."""
    return yearly_report(read_weather_csv(spark, path))


def with_year(weather: DataFrame, date_col: str = "date") -> DataFrame:
    """Every row with ``year`` added from the date text (null when invalid)."""
    return weather.withColumn("year", iso_year(date_col))


def yearly_report(weather: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (group and) year: lowest minimum, highest maximum, rows, mean wind speed.

    Output: ``*by, year, min_value, max_value, n, mean_value``; the mean is
    rounded half up to two decimals.
    """
    return yearly_summary(with_year(weather), "year", "temperaturemin", "temperaturemax",
                          "avgwindspeed", by=by)


def yearly_extremes(weather: DataFrame) -> DataFrame:
    """Lowest minimum and highest maximum temperature per year of the date text."""
    return extremes(with_year(weather), "temperaturemin", "temperaturemax", by=["year"])


def overall_extremes(weather: DataFrame) -> DataFrame:
    """Lowest minimum and highest maximum temperature over all rows."""
    return extremes(weather, "temperaturemin", "temperaturemax")


def station_extremes(weather: DataFrame) -> DataFrame:
    """Lowest minimum and highest maximum temperature of each station over its
    whole history: ``station, min_value, max_value``."""
    return extremes(weather, "temperaturemin", "temperaturemax", by=["station"])


def first_records(weather: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, nulls first.

    NaN sorts after all numbers and text compares by code point, so the
    order is total up to exact repeats.
    """
    order = [F.col(c).asc_nulls_first() for c in WEATHER_COLUMNS]
    return first_rows(weather.select(*WEATHER_COLUMNS), n, order)


def dated(weather: DataFrame, *measures: str) -> DataFrame:
    """``station``, its ``day`` and ``measures``, for rows with a real day and finite measures."""
    day = F.struct("station", iso_day("date").alias("day"), *measures)
    # The filter cannot pass `inline`, so the date is parsed once per row.
    rows = weather.select(F.inline(F.array(day))).where(F.col("day").isNotNull())
    for measure in measures:
        rows = rows.where(is_finite(measure))
    return rows


def station_trend(weather: DataFrame) -> DataFrame:
    """How fast every station's temperature changes: ``station, n_rows, trend``.

    A row's temperature is the mean of its minimum and maximum, less the station's mean for
    that calendar month, which removes the seasons. ``trend`` is the slope of the least-squares line
    through these values, in degrees per 365.25 days; null if all rows fall on one day.

    Twelve sums per station are enough: taking the month's mean from the temperatures leaves
    the month's own co-variation of temperature and day.
    """
    day, temperature = F.unix_date("day").alias("x"), ((F.col("temperaturemin") + F.col("temperaturemax")) / 2).alias("y")
    rows = dated(weather, "temperaturemin", "temperaturemax").select("station", F.month("day").alias("month"), day, temperature)
    months = rows.groupBy("station", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"), F.sum(F.col("x").cast("long") * F.col("x")).alias("xx"),
        (F.covar_pop("x", "y") * F.count(F.lit(1))).alias("xy"))
    # n * sum(x^2) - sum(x)^2 is exact, and zero only if all days are the same.
    spread = F.sum("n").cast("decimal(19,0)") * F.sum("xx") - F.sum("x").cast("decimal(19,0)") * F.sum("x")
    return months.groupBy("station").agg(
        F.sum("n").alias("n_rows"),
        F.when(spread > 0, 365.25 * F.sum("xy") * F.sum("n") / spread.cast("double")).alias("trend"))


def cold_spells(weather: DataFrame, frost: float = 32.0) -> DataFrame:
    """The longest run of consecutive days with frost of every station:
    ``station, first_day, last_day, n_days, lowest``.

    A day has frost if any of its readings is below ``frost``. Of equally long runs the
    earliest counts. Readings are reduced to one row per day before the window sorts them.
    """
    cold = (dated(weather, "temperaturemin").where(F.col("temperaturemin") < frost)
            .groupBy("station", "day").agg(F.min("temperaturemin").alias("low")))
    # Days of one run are as far from their place in the station's order as each other.
    place = F.row_number().over(Window.partitionBy("station").orderBy("day"))
    spells = (cold.withColumn("run", F.unix_date("day") - place).groupBy("station", "run")
              .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                   F.count(F.lit(1)).cast("int").alias("n_days"), F.min("low").alias("lowest")))
    best = F.max_by(F.struct("first_day", "last_day", "n_days", "lowest"), F.struct("n_days", -F.unix_date("first_day")))
    return spells.groupBy("station").agg(best.alias("best")).select("station", "best.*")


def daily_features(weather: DataFrame) -> DataFrame:
    """``station, day, actual`` (the day's highest reading) and what the station's earlier days say about it.

    ``last`` is the latest value before, ``week`` the mean of up to seven before, and ``season`` the mean
    of all earlier values of the same calendar month (of ``week``, if there are none). All are null
    on a station's first day. Readings are reduced to one row per day before the windows sort them.
    """
    days = dated(weather, "temperaturemax").groupBy("station", "day").agg(F.max("temperaturemax").alias("actual"))
    before = Window.partitionBy("station").orderBy("day")
    month = Window.partitionBy("station", F.month("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (days.withColumns({"last": F.lag("actual").over(before),
                              "week": F.avg("actual").over(before.rowsBetween(-7, -1)),
                              "season": F.avg("actual").over(month)})
                .withColumn("season", F.coalesce("season", "week")))


def next_day_forecast(weather: DataFrame) -> DataFrame:
    """Forecasts of the highest temperature one day ahead, for the latest year: ``station, day, actual, prediction``.

    A least-squares line over :func:`daily_features`, fitted on all days before that year, weighs
    the last day, the last week and the season. Where there is nothing to fit, the last week's mean is the
    forecast. A station without an earlier day gets the mean of all stations' earlier days, and null if there are none.
    """
    days = stored(daily_features(weather), "weather-features")
    year = F.lit(days.agg(F.max(F.year("day"))).first()[0]).cast("int")
    past, tested = days.where(F.year("day") < year), days.where(F.year("day") == year)
    forecast = F.col("week")
    try:
        line = fit_linear(past, ["last", "week", "season"], "actual")
        if all(map(math.isfinite, (line.intercept, *line.coefficients))):
            forecast = line.prediction()
    except ValueError:  # too few different values before the latest year
        pass
    # One row for all the past and one per day of the latest year, so a single window holds them.
    totals = (days.groupBy(F.greatest("day", F.make_date(year - 1, F.lit(12), F.lit(31))).alias("day"))
                  .agg(F.sum("actual").alias("total"), F.count("actual").alias("n")))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = totals.select("day", (F.sum("total").over(earlier) / F.sum("n").over(earlier)).alias("everywhere"))
    return (tested.join(F.broadcast(everywhere), "day")
                  .select("station", "day", "actual", F.coalesce(forecast, "everywhere").alias("prediction")))


def export_report(report: DataFrame, path: str) -> None:
    """Write a yearly report as headerless CSV into a new folder.

    Fails, leaving the folder untouched, if ``path`` already exists.
    """
    write_csv(report.select(*REPORT_COLUMNS), path, header=False, mode="error")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A yearly report written by :func:`export_report`, read back with its schema."""
    return (spark.read.schema(YEARLY_REPORT_SCHEMA).option("header", False)
                 .option("mode", "FAILFAST").csv(path))


# Jobs over the tables of a data folder.

def weather_station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast every station's temperature rises or falls, with the seasons removed."""
    return station_trend(load_weather(spark, data_dir))


def weather_cold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest run of consecutive days with frost of every station."""
    return cold_spells(load_weather(spark, data_dir))


def weather_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's highest temperature forecast one day ahead, tried on the latest year."""
    return next_day_forecast(load_weather(spark, data_dir))


def weather_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: lowest minimum, highest maximum, record count, mean wind speed (half up, 2
    decimals); invalid dates form a null year."""
    return yearly_report(load_weather(spark, data_dir))


def weather_station_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly report per station and year."""
    return yearly_report(load_weather(spark, data_dir), by=("station",))


def weather_overall_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest minimum and highest maximum over the whole history."""
    return overall_extremes(load_weather(spark, data_dir))


def weather_yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest minimum and highest maximum per year."""
    return yearly_extremes(load_weather(spark, data_dir))


def weather_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with the integer year of its date text (null when invalid)."""
    return with_year(load_weather(spark, data_dir))


def weather_station_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest minimum and highest maximum per station."""
    return station_extremes(load_weather(spark, data_dir))


def weather_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three records in a total order of all columns."""
    return first_records(load_weather(spark, data_dir))


def weather_report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the yearly report into a new folder under the shared work area and
    read it back."""
    path = work_dir(spark, "weather-report")
    export_report(weather_yearly_report(spark, data_dir), path)
    return read_report(spark, path)


# The same results stated in SQL over a table named weather_days.

_YEAR_SQL = r"""
  CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'),
                           '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN CAST(year(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'))
                 AS INTEGER) END
"""

WITH_YEAR_SQL = f"""
SELECT station, date, temperaturemin, temperaturemax, precipitation, snowfall, snowdepth,
       avgwindspeed, fastest2minwindspeed, {_YEAR_SQL} AS year
FROM weather_days
"""

# The mean wind speed is rounded half up from the exact mean of values taken
# to six decimals: sum in millionths, then integer arithmetic.
_REPORT_AGGS_SQL = """
  MIN(CASE WHEN (isfinite(temperaturemin) OR isinf(temperaturemin)) THEN temperaturemin END) AS min_value,
  MAX(CASE WHEN (isfinite(temperaturemax) OR isinf(temperaturemax)) THEN temperaturemax END) AS max_value,
  COUNT(*) AS n,
  CAST(CASE WHEN COUNT(w) > 0 THEN
    (CASE WHEN SUM(w) >= 0
          THEN (2 * SUM(w) + COUNT(w) * 10000) // (2 * COUNT(w) * 10000)
          ELSE -((-2 * SUM(w) + COUNT(w) * 10000) // (2 * COUNT(w) * 10000)) END) / 100.0
  END AS DOUBLE) AS mean_value
"""

_WITH_W_SQL = f"""
  SELECT *, {_YEAR_SQL} AS year,
         CAST(round(CASE WHEN (isfinite(avgwindspeed) OR isinf(avgwindspeed)) THEN avgwindspeed END * 1000000)
              AS HUGEINT) AS w
  FROM weather_days
"""

YEARLY_REPORT_SQL = f"""
WITH d AS ({_WITH_W_SQL})
SELECT year, {_REPORT_AGGS_SQL} FROM d GROUP BY year
"""

STATION_YEARLY_REPORT_SQL = f"""
WITH d AS ({_WITH_W_SQL})
SELECT station, year, {_REPORT_AGGS_SQL} FROM d GROUP BY station, year
"""

YEARLY_EXTREMES_SQL = f"""
SELECT {_YEAR_SQL} AS year,
       MIN(CASE WHEN (isfinite(temperaturemin) OR isinf(temperaturemin)) THEN temperaturemin END) AS min_value,
       MAX(CASE WHEN (isfinite(temperaturemax) OR isinf(temperaturemax)) THEN temperaturemax END) AS max_value
FROM weather_days GROUP BY 1
"""

STATION_EXTREMES_SQL = """
SELECT station,
       MIN(CASE WHEN (isfinite(temperaturemin) OR isinf(temperaturemin)) THEN temperaturemin END) AS min_value,
       MAX(CASE WHEN (isfinite(temperaturemax) OR isinf(temperaturemax)) THEN temperaturemax END) AS max_value
FROM weather_days GROUP BY station
"""

OVERALL_EXTREMES_SQL = """
SELECT MIN(CASE WHEN (isfinite(temperaturemin) OR isinf(temperaturemin)) THEN temperaturemin END) AS min_value,
       MAX(CASE WHEN (isfinite(temperaturemax) OR isinf(temperaturemax)) THEN temperaturemax END) AS max_value
FROM weather_days
"""

FIRST_ROWS_SQL = """
SELECT station, date, temperaturemin, temperaturemax, precipitation, snowfall, snowdepth,
       avgwindspeed, fastest2minwindspeed
FROM weather_days
ORDER BY station NULLS FIRST, date NULLS FIRST, temperaturemin NULLS FIRST,
         temperaturemax NULLS FIRST, precipitation NULLS FIRST, snowfall NULLS FIRST,
         snowdepth NULLS FIRST, avgwindspeed NULLS FIRST, fastest2minwindspeed NULLS FIRST
LIMIT 3
"""

# Weather rows with a real day.
_DATED_SQL = r"""
SELECT station, temperaturemin, temperaturemax,
       CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS day
FROM weather_days
"""

STATION_TREND_SQL = f"""
WITH valid AS (
  SELECT station, day, (temperaturemin + temperaturemax) / 2 AS t FROM ({_DATED_SQL})
  WHERE day IS NOT NULL AND isfinite(temperaturemin) AND isfinite(temperaturemax)),
anomalies AS (
  SELECT station, day - DATE '2020-01-01' AS x, t - AVG(t) OVER (PARTITION BY station, month(day)) AS y FROM valid)
SELECT station, COUNT(*) AS n_rows, CASE WHEN MIN(x) < MAX(x) THEN 365.25 * regr_slope(y, x) END AS trend
FROM anomalies GROUP BY station
"""

COLD_SPELLS_SQL = f"""
WITH cold AS (
  SELECT station, day, MIN(temperaturemin) AS low FROM ({_DATED_SQL})
  WHERE day IS NOT NULL AND isfinite(temperaturemin) AND temperaturemin < 32 GROUP BY station, day),
spells AS (
  SELECT station, MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(*) AS INTEGER) AS n_days, MIN(low) AS lowest
  FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY station ORDER BY day) AS INTEGER) AS run FROM cold)
  GROUP BY station, run)
SELECT station, first_day, last_day, n_days, lowest FROM spells
QUALIFY row_number() OVER (PARTITION BY station ORDER BY n_days DESC, first_day) = 1
"""
