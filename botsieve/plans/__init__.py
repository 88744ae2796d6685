"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
