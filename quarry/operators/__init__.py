"""DataFrame operators: each takes a DataFrame and column names and returns a DataFrame."""

from quarry.operators.aggregates import (
    column_ranges,
    extremes,
    revenue_by,
    sum_of_squares,
    totals,
    yearly_summary,
)
from quarry.operators.clustering import (
    ClusterFit,
    assignments,
    cluster_centers,
    fit_kmeans,
    lowest_label_centers,
    scaled_centers,
    silhouette,
    silhouette_sweep,
)
from quarry.operators.factors import distinct_primes, prime_factors
from quarry.operators.features import (
    MinMaxScaling,
    drop_incomplete,
    encode_label,
    feature_list,
    finite_rows,
)
from quarry.operators.ranking import first_rows, top_n
from quarry.operators.regression import LinearFit, fit_linear, fit_metrics, split, split_parts
from quarry.operators.text import (
    approx_vocabulary,
    bracket_audit,
    corpus_stats,
    filter_words,
    lines_with_digits,
    tokenize,
    top_words,
    word_counts,
)

__all__ = [
    "ClusterFit",
    "LinearFit",
    "MinMaxScaling",
    "assignments",
    "cluster_centers",
    "fit_kmeans",
    "fit_linear",
    "fit_metrics",
    "lowest_label_centers",
    "scaled_centers",
    "silhouette",
    "silhouette_sweep",
    "split",
    "split_parts",
    "approx_vocabulary",
    "bracket_audit",
    "column_ranges",
    "corpus_stats",
    "distinct_primes",
    "drop_incomplete",
    "encode_label",
    "extremes",
    "feature_list",
    "filter_words",
    "finite_rows",
    "first_rows",
    "lines_with_digits",
    "prime_factors",
    "revenue_by",
    "sum_of_squares",
    "tokenize",
    "top_n",
    "top_words",
    "totals",
    "word_counts",
    "yearly_summary",
]
