"""End-to-end jobs.

Each job takes a SparkSession and the folder holding the Parquet tables
(reviews, product_meta, ratings, rating_holdout), runs one analysis and
returns its result as a DataFrame. Jobs that publish files write below
``out_dir`` when given, else below a fresh folder under the session's
``spark.checkpoint.dir``.

Module-level ``*_SQL`` constants state the same results in plain SQL over
the four tables; the test-suite runs them in DuckDB and compares.
"""
