"""Complete jobs over named tables.

Each module holds the jobs of one data set. A job is written twice over: as a
function of DataFrames (the logic) and as a function of ``(spark, data_dir)``
that reads the named Parquet tables of a data folder and runs it. Where SQL
can state the result, the module also carries that SQL, over tables
registered under their own names, as an independent statement of the job.
"""
