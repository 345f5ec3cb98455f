"""Predefined queries over a data directory.

Each query is a function of `(spark, data_dir)` that reads the directory's tables, runs one operator
or job with the standard parameters, and returns the result. Jobs write to a new workspace in the
shared directory. Reference DuckDB SQL is defined next to a query for the tests to compare against;
it is written for clarity rather than scale.
"""
