"""Parameterised SQL over stored tables."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_query(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL query with ``{name}`` table placeholders and ``:name`` parameter markers.

    Parameters are bound as values after parsing, which prevents SQL injection. Any other braces, such as those in a
    regular expression, keep their normal SQL meaning.
    """

    def escape_literal_braces(match: re.Match) -> str:
        return (
            match[0]
            if match[1] in tables
            else match[0].replace("{", "{{").replace("}", "}}")
        )

    template = (
        re.sub(r"\{(\w+)\}|[{}]", escape_literal_braces, query) if tables else query
    )
    return spark.sql(template, args=dict(parameters or {}), **tables)


def run_scalar_query(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> object:
    """Return the first column of a query's first row, or None if the result is empty."""
    row = run_query(spark, query, tables, parameters).first()
    return None if row is None else row[0]
