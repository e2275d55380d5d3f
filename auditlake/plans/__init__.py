"""Ready-to-run jobs. Each takes a SparkSession and a directory of tables and returns a DataFrame.

Plans that write data use a new directory under `spark.checkpoint.dir` and read their result back
from it, so input tables are never modified. `sql/` has equivalent DuckDB queries for most plans.
"""
