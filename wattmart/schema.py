"""Flat table schemas, represented as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

type Columns = Mapping[str, str]

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots, spaces or other special characters."""
    return "`" + name.replace("`", "``") + "`"


def parse_schema(ddl: str) -> dict[str, str]:
    """Parse a DDL string of scalar columns, such as ``area_id bigint, month_date date``."""
    return dict(column.split() for column in ddl.split(","))


def to_ddl(schema: Columns) -> str:
    """Format a schema as a DDL string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def to_arrow_schema(schema: Columns) -> pa.Schema:
    """Convert a schema of scalar columns to an Arrow schema."""
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()])


def get_columns_by_type(df: DataFrame, *dtypes: str) -> list[str]:
    """Return the names of the columns in ``df`` that have one of the given types."""
    return [name for name, dtype in df.dtypes if dtype in dtypes]
