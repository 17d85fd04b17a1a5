"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A query passes the directory's tables to an operator or a job. Jobs write their output to a new
workspace in the shared folder. If a query can be expressed in plain SQL, the equivalent DuckDB
statement is defined next to it as a constant, and the tests check that their results match.
"""
