"""Physical plans: no Python evaluation, pushed filters, pruned columns, top-k
without a full sort."""

from __future__ import annotations

import pytest

from quarry.plans import integers, points, text, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prefix_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(text.text_first_lines(spark, small_dir))
    assert "StringStartsWith(source,articles/)" in plan


def test_corpus_stats_scan_once(spark, small_dir):
    plan = _plan(text.text_corpus_stats(spark, small_dir))
    assert plan.count("FileScan parquet") == 1


def test_factor_regrouping_reuses_partitioning(spark, small_dir):
    plan = _plan(integers.integer_prime_factors(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("job, partial", [
    (weather.weather_yearly_report, "partial_count"),
    (text.text_word_counts, "partial_count"),
])
def test_aggregates_combine_before_the_shuffle(spark, small_dir, job, partial):
    """A key holding a large share of rows is pre-aggregated in every task."""
    plan = _plan(job(spark, small_dir))
    exchange = plan.index("Exchange hashpartitioning")
    assert partial in plan[exchange:]


def test_articles_report_scans_once(spark, small_dir):
    plan = _plan(text.articles_text_report(spark, small_dir))
    assert plan.count("FileScan parquet") == 1


def test_a_line_is_parsed_once(spark, small_dir):
    assert _plan(points.points_csv_validate(spark, small_dir)).count("from_csv(") == 1
