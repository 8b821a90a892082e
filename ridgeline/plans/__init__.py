"""Named jobs: each takes a SparkSession and a folder of raw tables and returns a DataFrame.

Expected-result SQL constants beside a job state its result in DuckDB over the same tables
(registered as views under their table names); the tests compare the two.
"""
