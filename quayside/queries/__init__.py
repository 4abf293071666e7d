"""Built-in queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Input tables are never modified. Queries that write output use a new directory under
`spark.checkpoint.dir` and return the data read back from it. Where a query can be expressed in SQL, an
adjacent `..._SQL` constant holds the DuckDB equivalent, and the tests compare the two results.
"""
