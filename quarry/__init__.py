"""quarry: Spark-native analytics jobs for ratings, case counts, financial statements,
venues, postal directories, contest leaderboards and topic classification.

Every job is a function ``(spark, root)`` from stored tables to a DataFrame; jobs that
produce a table of record write it first and return it as stored.  Reusable pieces live in

* ``quarry.functions`` - Column expressions (text cleaning, amounts, dates, distances),
* ``quarry.operators`` - DataFrame -> DataFrame building blocks (reshaping, splits,
  effect models, windows, forecasters, clustering, the topic network),
* ``quarry.sources`` - readers with declared schemas and validation (Parquet tables, CSV and
  separated text, ZIP members, HTML tables, JSON documents) and sinks,
* ``quarry.plans`` - the end-to-end jobs, one module per analysis,
* ``quarry.streaming`` - the incremental per-film rating job.
"""

__version__ = "0.1.0"
