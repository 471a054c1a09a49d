"""Validation, parsing and serialization of JSON string columns."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmart.functions.columns import ColumnOrName, is_true

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated so that input data cannot spoof the marker.
_END_MARKER = uuid.uuid4().hex


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the entire string is a single well-formed JSON object; never returns null.

    Spark's JSON functions stop after the first object and ignore trailing content. Wrapping the string in
    an array that ends with a marker forces them to parse all of it.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"end": "{_END_MARKER}"}}]'))
    markers = F.from_json(wrapped, "array<struct<end: string>>", _STRICT_JSON_OPTIONS)[
        "end"
    ]
    starts_with_brace = F.rlike(text, F.lit(r"^[ \t\r\n]*+[{]"))
    return is_true(starts_with_brace & (F.slice(markers, 2, 2) == F.lit([_END_MARKER])))


def json_field(text: ColumnOrName, field: str) -> Column:
    """Extract a top-level field as an unquoted string, returning null for malformed JSON."""
    return F.when(is_json_object(text), F.get_json_object(text, f"$.{field}"))


def json_object(columns: Iterable[str]) -> Column:
    """Serialize columns to a JSON object, preserving null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
