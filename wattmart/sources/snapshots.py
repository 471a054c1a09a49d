"""Immutable table snapshots in Parquet, CSV (with headers) or JSON; the path's extension determines the format."""

from pyspark.sql import DataFrame, SparkSession

from wattmart.operators.conform import empty_strings_to_null
from wattmart.schema import Columns, to_ddl
from wattmart.sources import files

# In order of preference.
FORMATS = ("parquet", "csv", "json")

# Spark's CSV defaults trim whitespace, escape with backslashes and auto-detect line endings, all of which are lossy.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS, "json": {}}


def infer_format(path: str) -> str:
    """Infer the file format from a path's extension."""
    suffix = path.rpartition(".")[2]
    if suffix not in FORMATS:
        raise ValueError(f"{path} does not end in one of: {', '.join(FORMATS)}")
    return suffix


def write_snapshot(rows: DataFrame, path: str) -> str:
    """Write a snapshot and return its path, failing if the path already exists."""
    file_format = infer_format(path)
    rows.write.format(file_format).options(**_FORMAT_OPTIONS[file_format]).save(path)
    return path


def read_snapshot(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read a snapshot, converting empty strings to null for consistency across formats."""
    file_format = infer_format(path)
    reader = spark.read.format(file_format).options(
        mode="FAILFAST", **_FORMAT_OPTIONS[file_format]
    )
    return empty_strings_to_null(reader.schema(to_ddl(schema)).load(path))


def find_snapshot(spark: SparkSession, snapshot_dir: str, name: str) -> str | None:
    """Return the path of the named snapshot in the most preferred available format, or None if there is none.

    Incomplete writes, identified by a leftover Spark ``_temporary`` directory, are skipped.
    """
    for file_format in FORMATS:
        path = f"{snapshot_dir}/{name}.{file_format}"
        if files.exists(spark, path) and "_temporary" not in files.list_directory(
            spark, path
        ):
            return path
    return None
