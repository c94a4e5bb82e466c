"""Reports over the raw tables. Each takes a SparkSession and data directory and returns a DataFrame.

Each module has a ``*_sql`` counterpart with reference queries in plain DuckDB SQL, written for
clarity rather than speed. The tests check that both produce the same results.
"""
