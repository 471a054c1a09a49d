"""Numeric parsing for dirty strings. Invalid or non-finite values become null instead of raising an error.

=========  =======  =========  =========  =======
rule       ``1e5``  ``$12.3``  ``1 200``  ``1,200``
=========  =======  =========  =========  =======
lenient    15       12.3       1200       1200
strict     100000   null       1200       1200
feature    100000   null       null       1200
=========  =======  =========  =========  =======
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmart.functions.columns import ColumnOrName, as_column, double_literal
from wattmart.functions.text import WHITE_SPACE, matches_fully, stripped

type NumberRule = Callable[[ColumnOrName], Column]

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}

# Stricter than Spark's cast, which also accepts '5d', 'inf' and hexadecimal floats.
_DECIMAL_PATTERN = "[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
_UNSIGNED_DECIMAL_PATTERN = "[0-9]++[.]?+[0-9]*+"


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and +/-infinity with null, using the fact that zero times infinity is NaN."""
    number = as_column(number)
    return F.nanvl(number + 0.0 * number, F.lit(None))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string containing only an ASCII decimal, with an optional sign and exponent."""
    return _number(text, cleaned=text)


def lenient_number(text: ColumnOrName) -> Column:
    """Parse a number after removing everything except digits, decimal points and signs; used for feeds."""
    return _number(text, cleaned=F.regexp_replace(text, "[^0-9.+-]", ""))


def strict_number(text: ColumnOrName) -> Column:
    """Parse a number after removing commas and whitespace; used for the facility file."""
    return _number(text, cleaned=F.regexp_replace(text, f"[,{WHITE_SPACE}]", ""))


def feature_number(text: ColumnOrName) -> Column:
    """Parse a number after stripping surrounding whitespace and removing commas; used for model features."""
    return _number(text, cleaned=F.replace(stripped(text), F.lit(",")))


def round_to_integer(number: ColumnOrName, data_type: str = "bigint") -> Column:
    """Round to the nearest integer (half to even), returning null if the result overflows ``data_type``."""
    # The cast alone would accept 2 ** 63, because it equals the maximum bigint when compared as a double.
    limit = F.lit(2.0 ** (INTEGER_BITS[data_type] - 1))
    return F.nullif(F.rint(number), limit).try_cast(data_type)


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return F.call_function("div", dividend, F.lit(divisor))


def clipped(number: ColumnOrName, low: float | None, high: float | None) -> Column:
    """Clip a number to optional lower and upper bounds, preserving nulls."""
    return F.when(
        F.isnotnull(number),
        F.least(F.greatest(number, double_literal(low)), double_literal(high)),
    )


def _number(text: ColumnOrName, cleaned: ColumnOrName) -> Column:
    """Parse ``cleaned``, with a fast path for the common case where ``text`` needs no cleaning.

    Invalid strings are replaced with NaN before casting, because each failed cast throws an exception.
    """
    decimal_or_nan = F.regexp_replace(
        cleaned, rf"(?s)^(?!{_DECIMAL_PATTERN}\z).*", "NaN"
    )
    decimal = F.when(
        matches_fully(text, _UNSIGNED_DECIMAL_PATTERN), as_column(text)
    ).otherwise(decimal_or_nan)
    return finite(decimal.cast("double"))
