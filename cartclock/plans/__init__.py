"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Each ``*_sql`` module holds DuckDB SQL reference implementations of the queries in the matching PySpark
module. The two are written independently, and the tests compare their results.
"""
