"""ridgeline: batch machine-learning jobs on Spark DataFrames.

Loading and cleaning raw tables, profiling, feature engineering, recommendation,
classification, regression, clustering, dimensionality reduction and text mining,
with the metrics and parameter sweeps that evaluate them.  Every job is a plain
function from a SparkSession and a folder of Parquet tables to a DataFrame; the heavy
work runs on Spark executors and only model-sized state reaches the driver.
"""

__version__ = "0.1.0"
