"""Normalization of CSV headers and API field names into column names.

Names appear both in schemas and in data values, so each normalizer can be applied to a string or to a column.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmart.functions.columns import ColumnOrName
from wattmart.functions.text import WHITE_SPACE, stripped


@dataclass(frozen=True)
class NameNormalizer:
    """Strips a name, applies ``(pattern, replacement)`` steps in order and lowercases the result."""

    steps: tuple[tuple[str, str], ...]

    def __call__(self, name: str) -> str:
        name = name.strip(WHITE_SPACE)
        for pattern, replacement in self.steps:
            name = re.sub(pattern, replacement, name)
        return name.lower()

    def of_column(self, column: ColumnOrName) -> Column:
        """Normalize the values of a column; ``(?U)`` enables Unicode character classes in Java regexes."""
        column = stripped(column)
        for pattern, replacement in self.steps:
            column = F.regexp_replace(column, f"(?U){pattern}", replacement)
        return F.lower(column)


# 'Facility Size (sq. ft.)' becomes 'facility_size_sq_ft'.
normalize_header = NameNormalizer(((r"[^\w\s]", ""), (r"\s+", "_"), ("__", "_")))

_CAMEL_CASE_BOUNDARY = r"(?<=[a-z0-9])(?=[A-Z])|(?!\A)(?=[A-Z][a-z])"

# 'stateDescription' becomes 'state_description', and 'price-units' becomes 'price_units'.
normalize_field = NameNormalizer(((_CAMEL_CASE_BOUNDARY, "_"), ("[-_ ]+", "_")))
