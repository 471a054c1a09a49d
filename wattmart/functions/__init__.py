"""Scalar functions implemented as column expressions.

Like those in ``pyspark.sql.functions``, these functions take columns or column names and return a column. They use
only built-in functions, so they run inside Spark's generated code.
"""
