"""quarry: batch, streaming and machine-learning jobs on Spark DataFrames.

The package turns a small set of analytics jobs -- weather summaries, retail
revenue rankings (batch and streaming), yearly takings, text statistics and
word frequencies, integer factorisation, least-squares regression and scaled
k-means clustering -- into functions over Spark DataFrames.

Layout:

* ``quarry.sources``   -- readers and writers (Parquet tables, CSV, text lines).
* ``quarry.functions`` -- column expressions (date parsing, tokenising, checks).
* ``quarry.operators`` -- DataFrame-in, DataFrame-out operators.
* ``quarry.plans``     -- complete jobs over named tables, ``(spark, data_dir)``.
* ``quarry.streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
