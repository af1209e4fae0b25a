"""Structured Streaming versions of the jobs: files arriving in a folder.

* :func:`stream_csv` / :func:`stream_lines` -- file sources with declared schemas.
* :func:`start_best_days` -- running revenue per day and the current top days,
  printed and written as a CSV snapshot after every update.
* :func:`start_daily_revenue` -- running revenue of every day.
* :func:`start_ingest` -- typed CSV rows appended to a Parquet table.
* :func:`start_yearly_weather` -- the running yearly weather summary.
* :func:`start_word_counts` -- running word frequencies.
* :func:`start_weekly_revenue` -- revenue of weeks that close to late lines.
* :func:`start_cluster_scoring` -- points of arriving files scored with a stored clustering.

Every query keeps its progress (which files were read) and its aggregation
state in a checkpoint folder, so a stopped query resumes where it left off
and never reads a file twice.
"""

from quarry.streaming.jobs import (
    latest_values,
    run_until_idle,
    start_best_days,
    start_cluster_scoring,
    start_daily_revenue,
    start_ingest,
    start_weekly_revenue,
    start_word_counts,
    start_yearly_weather,
    to_console,
    weekly_revenue,
)
from quarry.streaming.sources import stream_csv, stream_lines

__all__ = [
    "latest_values",
    "run_until_idle",
    "start_best_days",
    "start_cluster_scoring",
    "start_daily_revenue",
    "start_ingest",
    "start_weekly_revenue",
    "start_word_counts",
    "start_yearly_weather",
    "stream_csv",
    "stream_lines",
    "to_console",
    "weekly_revenue",
]
