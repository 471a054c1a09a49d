"""Readers for CSV files with headers, stored either on disk or as whole files in a string column."""

from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.functions.columns import ColumnOrName, evaluate_once
from wattmart.functions.names import normalize_header
from wattmart.functions.text import empty_to_null
from wattmart.operators.conform import require_columns
from wattmart.operators.numbering import number_rows
from wattmart.operators.reshape import union_all
from wattmart.runtime import create_local_dataframe
from wattmart.schema import Columns, to_ddl

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Records from files above this size are repartitioned across all tasks before their fields are parsed.
LARGE_FILE_BYTES = 1_000_000

# Patterns that find record boundaries. Quantifiers are possessive to avoid backtracking and stack overflows on long
# fields. A quote that is unclosed, or not at the start of its field, is treated as a literal character.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"

_QUOTE_ESCAPE_OPTIONS = {"escape": '"'}


def read_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    order: str,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file or directory as string columns, using each file's own normalized header.

    For duplicate column names, the first is kept. Every file must have the ``required`` columns; empty files are
    skipped. Unless all files have the ``order`` column, it is generated by numbering records by file name, then
    position in the file. Disable ``multi_line`` if no field contains a line break, so Spark can split large files.
    """
    options = {**_QUOTE_ESCAPE_OPTIONS, "multiLine": multi_line}
    files_by_header = defaultdict(list)
    for file in sorted(spark.read.text(path).inputFiles()):
        # Read the header as a data row, because Spark would otherwise rename duplicate columns.
        if header_row := spark.read.csv(unquote(file), **options).first():
            files_by_header[
                tuple(normalize_header(name or "") for name in header_row)
            ].append(unquote(file))
    if not files_by_header:
        return create_local_dataframe(
            spark, [], dict.fromkeys(required, "string") | {order: "bigint"}
        )

    def read_file_group(header: tuple[str, ...], files: list[str]) -> DataFrame:
        raw_df = spark.read.csv(
            files, _build_string_schema(len(header)), header=True, **options
        )
        columns = [
            F.col(f"_{header.index(name)}").alias(name)
            for name in dict.fromkeys(header)
            if name
        ]
        sort_key = F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        return require_columns(
            raw_df.select(*columns, sort_key.alias("_origin")), required, files[0]
        )

    df = union_all(
        read_file_group(header, files) for header, files in files_by_header.items()
    )
    if all(order in header for header in files_by_header):
        return df.withColumn(order, F.col(order).try_cast("bigint")).drop("_origin")
    return number_rows(df, ["_origin"], order)[0].drop("_origin")


def parse_file_headers(
    uploads_df: DataFrame, required: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add each file's normalized ``header`` and list the required columns it lacks in ``missing_columns``.

    ``uploads_df`` holds one whole file per row in ``content``. Only the header row is parsed. Also returns
    the maximum field count across all headers.
    """
    content = F.coalesce("content", F.lit(""))
    without_bom = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    uploads_df = uploads_df.withColumn("content", without_bom)
    header_line = F.regexp_extract("content", _RECORD_PATTERN, 1)
    num_fields = (
        uploads_df.agg(
            F.max(
                F.regexp_count(
                    F.concat(header_line, F.lit(",")), F.lit(f"{_FIELD_PATTERN},")
                )
            )
        ).first()[0]
        or 1
    )
    header = F.transform(
        "cells", lambda name: normalize_header.of_column(F.coalesce(name, F.lit("")))
    )
    files_df = (
        _with_parsed_cells(uploads_df, header_line, num_fields)
        .withColumn("header", evaluate_once(header))
        .drop("cells")
    )
    return (
        files_df.withColumn(
            "missing_columns", F.array_except(F.lit(list(required)), "header")
        ),
        num_fields,
    )


def parse_file_records(
    files_df: DataFrame,
    num_fields: int,
    passthrough_cols: Sequence[str],
    columns: Columns,
) -> DataFrame:
    """Return one row per record of each file in which ``parse_file_headers`` found all required columns.

    Each file is parsed using its own header, and its ``passthrough_cols`` are preserved. ``record_pos`` is 1-based.
    Empty and missing fields become null, and extra fields are ignored.
    """
    field_indices = F.transform(
        F.lit(list(columns)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    selected_values = F.transform(
        "places", lambda index: empty_to_null(F.get("cells", index))
    )
    record = F.struct(*(F.get("wanted", index) for index in range(len(columns)))).cast(
        f"struct<{to_ddl(columns)}>"
    )
    valid_df = files_df.filter(F.size("missing_columns") == 0).withColumn(
        "places", field_indices
    )
    is_large = F.octet_length("content") > LARGE_FILE_BYTES
    small_df, large_df = (
        _explode_record_lines(valid_df.filter(size_filter), *passthrough_cols, "places")
        for size_filter in (~is_large, is_large)
    )
    return (
        _with_parsed_cells(
            small_df.union(large_df.repartition(*passthrough_cols, "record_pos")),
            F.col("line"),
            num_fields,
        )
        .withColumn("wanted", selected_values)
        .withColumn("record", record)
        .select(*passthrough_cols, F.col("record_pos").cast("bigint"), "record.*")
    )


def count_records(content: ColumnOrName) -> Column:
    """Count the records in a file, excluding the header."""
    return F.greatest(
        F.regexp_count(content, F.lit(_RECORD_PATTERN)) - 1, F.lit(0)
    ).cast("bigint")


def _explode_record_lines(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    lines = F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 1)
    return files_df.select(
        *passthrough_cols, F.posexplode(lines).alias("record_pos", "line")
    ).filter("record_pos > 0")


def _build_string_schema(num_fields: int) -> str:
    return to_ddl({f"_{index}": "string" for index in range(num_fields)})


def _with_parsed_cells(rows: DataFrame, line: Column, num_fields: int) -> DataFrame:
    """Parse the first ``num_fields`` fields of a record into the array column ``cells``."""
    parsed_df = rows.withColumn(
        "_parsed",
        evaluate_once(
            F.from_csv(line, _build_string_schema(num_fields), _QUOTE_ESCAPE_OPTIONS)
        ),
    )
    return parsed_df.select(
        *rows.columns, evaluate_once(F.array("_parsed.*")).alias("cells")
    )
