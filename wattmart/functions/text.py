"""String cleaning, pattern matching and hashing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmart.functions.columns import ColumnOrName, any_of, as_column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Pattern for the API key in a request URL, and the placeholder that replaces it.
API_KEY_PATTERN = r"(?<=[?&]api_key=)[^&]+"
REDACTED = "REDACTED"

_VISIBLE_ASCII = "[!-~]*+"


def stripped(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces (not tabs or newlines), returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches a regex; unlike ``$``, this does not ignore a trailing newline."""
    return F.rlike(text, F.lit(rf"^(?:{pattern})\z"))


def is_state_code(text: ColumnOrName) -> Column:
    """Check for exactly two ASCII letters; only the format is validated."""
    return matches_fully(text, "[A-Za-z]{2}")


def encode_state_code(code: ColumnOrName) -> Column:
    """Encode a case-insensitive two-letter code as a base-36 integer, returning null for any other string."""
    return F.when(is_state_code(code), F.conv(code, 36, 10).cast("bigint"))


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a substring."""
    return any_of(F.contains(text, F.lit(keyword)) for keyword in keywords)


def row_hash(columns: Iterable[ColumnOrName]) -> Column:
    """Return the SHA-256 hash of the stripped column values joined by ``|``, treating nulls as empty strings."""
    parts = [
        F.coalesce(as_column(column).cast("string"), F.lit("")) for column in columns
    ]
    unstripped = F.concat_ws("|", *parts)
    # Stripping costs several times as much as hashing, so skip it for rows that contain only visible ASCII.
    joined = F.when(matches_fully(unstripped, _VISIBLE_ASCII), unstripped).otherwise(
        F.concat_ws("|", *map(stripped, parts))
    )
    return F.sha2(joined, 256)


def redact_api_key(url: ColumnOrName) -> Column:
    """Redact all API keys in a request URL."""
    return F.regexp_replace(url, API_KEY_PATTERN, REDACTED)
