"""Streaming jobs.

State sizes: revenue per day and the weather summary per year keep one row
per calendar day or year, which does not grow with the number of rows, so
they use ``complete`` output and every update sees the whole (small) table.
Word counts keep one row per distinct word; they use ``update`` output so a
trigger writes only the words it changed, appended to a table under the
trigger's batch id, with a periodic snapshot of all totals. Readers take the
newest value per word (:func:`latest_values`) from the newest snapshot and
the changes after it. Writing a batch id's folder in overwrite mode makes a
replayed batch (after a failure) replace its own output instead of adding to
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.dates import day_from_text
from quarry.functions.numeric import is_finite
from quarry.functions.text import space_tokens
from quarry.operators.aggregates import exact_total, has_revenue, revenue_parts
from quarry.operators.clustering import CLUSTER, ClusterFit
from quarry.operators.features import finite_rows
from quarry.operators.ranking import top_n
from quarry.plans.weather import yearly_report
from quarry.sources.csv import parse_csv_lines, write_csv
from quarry.sources.ownership import claim_output
from quarry.sources.paths import exists, partition_values


def run_until_idle(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish; re-raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def running_daily_revenue(lines: DataFrame) -> DataFrame:
    """Streaming revenue per day: exact sums, one state row per day."""
    day = day_from_text("orderdate")
    return (lines.select(day.alias("order_day"), *revenue_parts())
                 .where(F.col("order_day").isNotNull() & has_revenue())
                 .groupBy("order_day")
                 .agg(exact_total("exact", "large").alias("_total")))


def start_daily_revenue(lines: DataFrame, checkpoint: str, table_path: str,
                        available_now: bool = True, interval: str | None = None
                        ) -> StreamingQuery:
    """Keep the revenue of every day of a stream of order lines up to date.

    Each update replaces the Parquet table at ``table_path`` with one row
    per day (``order_day, revenue``). The folder must be new or an earlier
    output of this same query.
    """
    daily = running_daily_revenue(lines)
    claim_output(lines.sparkSession, table_path, checkpoint)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.select("order_day", F.col("_total").cast("double").alias("revenue")) \
             .write.mode("overwrite").parquet(table_path)

    writer = (daily.writeStream.outputMode("complete")
                   .option("checkpointLocation", checkpoint)
                   .foreachBatch(publish))
    return _trigger(writer, available_now, interval).start()


def start_best_days(lines: DataFrame, checkpoint: str, ranking_path: str,
                    snapshot_path: str | None = None, n: int = 10, echo: bool = True,
                    available_now: bool = True, interval: str | None = None,
                    ) -> StreamingQuery:
    """Keep the ``n`` best-selling days of a stream of order lines up to date.

    After every update the current ranking (``rank, order_day, revenue``)
    is printed when ``echo`` is set and it differs from the last one
    printed, written as Parquet to ``ranking_path`` and, when ``snapshot_path`` is given, written there as a headerless CSV
    snapshot with columns ``order_day, revenue`` that replaces the previous
    one. Late rows are never dropped: they update their day. Both folders
    must be new or earlier outputs of this same query (same checkpoint).
    """
    daily = running_daily_revenue(lines)
    spark = lines.sparkSession
    claim_output(spark, ranking_path, checkpoint)
    if snapshot_path:
        claim_output(spark, snapshot_path, checkpoint)

    last: dict[str, list] = {}

    def publish(batch: DataFrame, epoch_id: int) -> None:
        days = batch.select("order_day", F.col("_total").cast("double").alias("revenue"))
        ranked = top_n(days, [F.col("revenue").desc(), F.col("order_day").asc()], n)
        # At most n rows: taken once, then printed and written from the driver.
        rows = ranked.collect()
        ranking = batch.sparkSession.createDataFrame(rows, ranked.schema)
        if echo and rows != last.get("rows"):
            print(f"best days after update {epoch_id}:")
            ranking.orderBy("rank").show(n, truncate=False)
        last["rows"] = rows
        ranking.write.mode("overwrite").parquet(ranking_path)
        if snapshot_path:
            write_csv(ranking.orderBy("rank").select(
                          F.date_format("order_day", "yyyy-MM-dd").alias("order_day"),
                          "revenue"),
                      snapshot_path, header=False, mode="overwrite", partitions=1)

    writer = (daily.writeStream.outputMode("complete")
                   .option("checkpointLocation", checkpoint)
                   .foreachBatch(publish))
    return _trigger(writer, available_now, interval).start()


def start_weekly_revenue(lines: DataFrame, checkpoint: str, table_path: str, open_days: int = 35,
                         available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the revenue of every week, Monday to Sunday, of a stream of order lines up to date.

    A week closes ``open_days`` after its Monday, at 00:00 UTC. A line counts if its ``arrived_at`` is
    before that; a later one, or one without ``arrived_at``, goes unchanged to ``<table_path>/late``. Every trigger adds its sums to
    ``<table_path>/weeks`` under its batch id, so a repeated trigger replaces its own sums. No state is
    kept between triggers: whether a line is late follows from the line alone, and the
    order and the cut of the files do not matter. :func:`weekly_revenue` reads the result.
    """
    claim_output(lines.sparkSession, table_path, checkpoint)
    columns = lines.columns
    valued = lines.select("*", day_from_text("orderdate").alias("_day"))
    valued = valued.withColumn("week_start", F.date_trunc("week", "_day").cast("date"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        valid = batch.where(F.col("week_start").isNotNull() & F.col("quantityordered").isNotNull() & is_finite("priceeach"))
        closes = F.unix_date("week_start").cast("long") * 86400 + open_days * 86400
        in_time = F.coalesce(F.unix_micros("arrived_at") < closes * 1_000_000, F.lit(False))
        (valid.where(in_time).select("week_start", *revenue_parts()).groupBy("week_start")
         .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("exact").alias("exact"), F.sum("large").alias("large"))
         .coalesce(1).write.mode("overwrite").parquet(f"{table_path}/weeks/batch_id={epoch_id}"))
        valid.where(~in_time).select(*columns).write.mode("overwrite").parquet(f"{table_path}/late/batch_id={epoch_id}")

    writer = valued.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def weekly_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    """The weeks that :func:`start_weekly_revenue` has seen: ``week_start, n_lines, revenue``."""
    return (spark.read.parquet(f"{table_path}/weeks").groupBy("week_start")
                 .agg(F.sum("n_lines").alias("n_lines"), exact_total("exact", "large").alias("revenue")))


def start_cluster_scoring(lines: DataFrame, fit: ClusterFit, schema: str, checkpoint: str, table_path: str,
                          available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append every point of arriving CSV lines to a Parquet table with the number of its nearest cluster.

    ``fit`` is a stored clustering (:func:`quarry.operators.clustering.load_fit`); new points change
    neither its centres nor its scaling. Records that do not fit ``schema``, header lines among them, and
    those without a finite coordinate are dropped.
    """
    points = finite_rows(parse_csv_lines(lines, schema), fit.cols)
    other = [c for c in points.columns if c not in fit.cols]
    scored = fit.assign(points, keep=other).select(*points.columns, CLUSTER)
    return start_ingest(scored, checkpoint, table_path, available_now, interval)


def to_console(aggregated: DataFrame, checkpoint: str, rows: int = 20,
               available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Print an aggregated stream's whole current result after every update.

    ``complete`` output: every update shows the full (small) result table.
    """
    writer = (aggregated.writeStream.outputMode("complete").format("console")
                        .option("numRows", rows).option("truncate", False)
                        .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_ingest(rows: DataFrame, checkpoint: str, table_path: str,
                 available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append every arriving row to a Parquet table, exactly once.

    The file sink records each committed batch in the table's own metadata
    log, so readers of ``table_path`` never see a half-written batch and a
    replayed batch is not added twice.
    """
    writer = (rows.writeStream.outputMode("append").format("parquet")
                  .option("checkpointLocation", checkpoint)
                  .option("path", table_path))
    return _trigger(writer, available_now, interval).start()


def start_yearly_weather(weather: DataFrame, checkpoint: str, table_path: str,
                         available_now: bool = True, interval: str | None = None
                         ) -> StreamingQuery:
    """Keep the yearly weather summary of a stream of weather rows up to date.

    Each update replaces the Parquet table at ``table_path`` with the
    summary (``year, min_value, max_value, n, mean_value``). The folder must
    be new or an earlier output of this same query.
    """
    summary = yearly_report(weather)
    claim_output(weather.sparkSession, table_path, checkpoint)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (summary.writeStream.outputMode("complete")
                     .option("checkpointLocation", checkpoint)
                     .foreachBatch(publish))
    return _trigger(writer, available_now, interval).start()


def start_word_counts(lines: DataFrame, checkpoint: str, table_path: str,
                      available_now: bool = True, interval: str | None = None,
                      compact_every: int = 50) -> StreamingQuery:
    """Keep word frequencies of a stream of lines up to date.

    Every trigger writes the new totals of the words it saw to
    ``<table_path>/changes/batch_id=<id>``. Every ``compact_every`` triggers
    the current totals are also written as a snapshot,
    ``<table_path>/snapshots/upto=<id>``, so that readers
    (:func:`latest_values`) read one snapshot and the changes after it, not
    the whole history. Nothing is deleted: older folders are simply no
    longer read. A replayed trigger overwrites its own folders.
    """
    spark = lines.sparkSession
    claim_output(spark, table_path, checkpoint)
    words = lines.select(F.explode(space_tokens("line")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/changes/batch_id={epoch_id}")
        if compact_every and (epoch_id + 1) % compact_every == 0:
            current = latest_values(spark, table_path, "word", upto=epoch_id)
            current.write.mode("overwrite").parquet(f"{table_path}/snapshots/upto={epoch_id}")

    writer = (counts.writeStream.outputMode("update")
                    .option("checkpointLocation", checkpoint)
                    .foreachBatch(write))
    return _trigger(writer, available_now, interval).start()


def latest_values(spark: SparkSession, table_path: str, key: str,
                  upto: int | None = None) -> DataFrame:
    """The newest row per ``key`` of a change table written by
    :func:`start_word_counts` (optionally as of batch ``upto``).

    Reads the newest snapshot and only the change batches after it; the
    batch filter prunes whole folders. One aggregate keyed by ``key``: each
    task keeps only its newest row per key before the shuffle. A snapshot
    counts only once it is complete, and the state as of a batch is built from
    older snapshots, so a stop in the middle of writing one loses nothing.
    """
    snapshots = sorted(int(v) for v in partition_values(spark, f"{table_path}/snapshots", "upto")
                       if (upto is None or int(v) < upto)
                       and exists(spark, f"{table_path}/snapshots/upto={v}/_SUCCESS"))
    changes = spark.read.parquet(f"{table_path}/changes")
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    if snapshots:
        base = snapshots[-1]
        snapshot = (spark.read.parquet(f"{table_path}/snapshots/upto={base}")
                         .withColumn("batch_id", F.lit(base)))
        changes = changes.where(F.col("batch_id") > base).unionByName(snapshot)
    values = [c for c in changes.columns if c not in (key, "batch_id")]
    newest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return changes.groupBy(key).agg(newest).select(key, *[F.col(f"_v.{c}") for c in values])
