"""Operators for conforming source columns to a target schema."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.errors import MissingColumnsError
from wattmart.functions.columns import ColumnOrName, as_column, first_match, typed_null
from wattmart.functions.names import normalize_field
from wattmart.functions.numbers import (
    INTEGER_BITS,
    NumberRule,
    strict_number,
    round_to_integer,
)
from wattmart.functions.text import empty_to_null
from wattmart.schema import Columns, get_columns_by_type, quoted


def require_columns(
    df: DataFrame, required: Iterable[str], source_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing all missing required columns."""
    existing = set(df.columns)
    missing = [column for column in required if column not in existing]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the required columns: {', '.join(missing)}"
        )
    return df


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that do not exist."""
    existing = set(df.columns)
    return df.select(*(quoted(column) for column in columns if column in existing))


def rename_to_targets(
    df: DataFrame, targets: Collection[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Rename each column to its matching target name, unless that name is already in use.

    A column matches the first of these found in ``targets``: its exact name, its normalized name, the normalized
    name without underscores, or the normalized name's alias.
    """
    names = df.columns
    for index, name in enumerate(names):
        normalized = normalize_field(name)
        candidates = (
            name,
            normalized,
            normalized.replace("_", ""),
            aliases.get(normalized),
        )
        target = next(
            (candidate for candidate in candidates if candidate in targets), name
        )
        if target not in names:
            names[index] = target
        elif name not in targets and name.lower() in targets:
            # Spark column names are case-insensitive, so this column would make its target ambiguous.
            names[index] = f"{name}_{index}"
    return df.toDF(*names)


def resolve_target_name(
    normalized: ColumnOrName, targets: Collection[str], aliases: Mapping[str, str]
) -> Column:
    """Map a column of normalized names to target names, using the matching rules of ``rename_to_targets``."""
    name = as_column(normalized)
    cases = [
        (candidate.isin(*targets), candidate)
        for candidate in (name, F.replace(name, F.lit("_")))
    ]
    return first_match(
        [*cases, *((name == alias, target) for alias, target in aliases.items())]
    )


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return df.withColumns(
        {
            name: empty_to_null(quoted(name))
            for name in get_columns_by_type(df, "string")
        }
    )


def conform(
    df: DataFrame, schema: Columns, parse_number: NumberRule = strict_number
) -> DataFrame:
    """Select and cast the columns in ``schema``, null-filling missing ones and parsing strings for numeric types."""
    source_types = dict(df.dtypes)

    def cast_column(name: str, dtype: str) -> Column:
        value = F.col(quoted(name))
        if source_types[name] == "string" and (
            dtype in INTEGER_BITS or dtype.startswith(("double", "float", "decimal"))
        ):
            value = parse_number(value)
        if dtype in INTEGER_BITS and source_types[name] not in INTEGER_BITS:
            return round_to_integer(value, dtype)
        return value.try_cast(dtype)

    casts = {
        name: cast_column(name, dtype)
        for name, dtype in schema.items()
        if source_types.get(name, dtype) != dtype
    }
    return add_missing_columns(df.withColumns(casts), schema).select(
        *map(quoted, schema)
    )


def add_missing_columns(df: DataFrame, schema: Columns) -> DataFrame:
    """Evolve an older table to ``schema`` by adding its missing columns as typed nulls."""
    existing = set(df.columns)
    null_columns = {
        name: typed_null(dtype)
        for name, dtype in schema.items()
        if name not in existing
    }
    return df.withColumns(null_columns) if null_columns else df


def schema_drift(df: DataFrame, schema: Columns) -> dict[str, list[str]]:
    """List the columns that ``conform`` would drop and those it would fill with nulls."""
    existing = df.columns
    return {
        "dropped_columns": [name for name in existing if name not in schema],
        "null_filled_columns": [name for name in schema if name not in existing],
    }
