"""DuckDB reference queries that independently compute the expected output of the jobs.

Each query is stored in the ``sql`` directory next to its job and is named for what it computes. A query reads the
input tables as views and may reference other queries by name, which are prepended as common table expressions
(CTEs). It may also use the SQL macros below, e.g. ``@lenient(price)``.
"""

import re
from functools import cache
from itertools import accumulate
from pathlib import Path

_WHITESPACE = r"\t-\r \x{85}\p{Z}"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# `#` is the argument placeholder. Macros may call other macros.
_SQL_MACROS = {
    "lenient": "@decimal(regexp_replace(#, '[^0-9.+-]', '', 'g'))",
    "strict": f"@decimal(regexp_replace(#, '[,{_WHITESPACE}]', '', 'g'))",
    "feature": "@decimal(replace(@strip(#), ',', ''))",
    "decimal": f"CASE WHEN regexp_full_match(#, '{_DECIMAL}') THEN @finite(TRY_CAST(# AS DOUBLE)) END",
    "finite": "CASE WHEN isfinite(#) THEN # END",
    "hash": "sha256(array_to_string(list_transform([#], lambda part: coalesce(@strip(part), '')), '|'))",
    "strip": f"regexp_replace(#, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')",
    "trim": "nullif(trim(#, ' '), '')",
    "is_state": "regexp_full_match(#, '[A-Za-z]{2}')",
    "is_period": "(regexp_full_match(#, '[0-9]{4}-(0[1-9]|1[0-2])') AND # NOT LIKE '0000%')",
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_find_sql_files())


def build_statement(name: str) -> str:
    """Build the named query as a standalone SQL statement that depends only on the input tables."""
    ctes: dict[str, str] = {}

    def collect_ctes(query_name: str) -> None:
        sql = _find_sql_files()[query_name].read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if source in _find_sql_files() and source not in ctes:
                collect_ctes(source)
        ctes[query_name] = _expand_macros(sql)

    collect_ctes(name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _expand_macros(sql: str) -> str:
    while match := re.search(r"@(\w+)\(", sql):
        depths = accumulate(
            {"(": 1, ")": -1}.get(character, 0) for character in sql[match.end() :]
        )
        arg_end = match.end() + next(
            offset for offset, depth in enumerate(depths) if depth < 0
        )
        sql = (
            sql[: match.start()]
            + _SQL_MACROS[match[1]].replace("#", sql[match.end() : arg_end])
            + sql[arg_end + 1 :]
        )
    return sql
