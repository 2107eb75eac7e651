"""Strict JSON Lines parsing, where each line must contain exactly one object.

Spark's JSON reader accepts trailing content after the object and coerces any value into a string field,
so `7` and `"7"` are indistinguishable. To preserve types, every string in the line, including field names,
is prefixed with a marker before parsing. Values are returned as *tokens*: the marker plus the decoded text
for strings, and the raw JSON for all other types. Arguments are column names or SQL expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    from_json,
    inline,
    lit,
    regexp_replace,
)

_STRING_MARKER = "s"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_INTEGER_PATTERN = r"^-?\d+\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def with_field_tokens(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add `is_object` and one token column per field, using the last value of any duplicate key."""
    fields_ddl = ", ".join(f"`{_STRING_MARKER}{field}`: STRING" for field in fields)
    return _with_parsed_object(
        lines, f"STRUCT<{fields_ddl}, `end`: STRING>"
    ).selectExpr(
        *lines.columns,
        "object IS NOT NULL AS is_object",
        *(f"object.`{_STRING_MARKER}{field}` AS `{field}`" for field in fields),
    )


def explode_field_tokens(lines: DataFrame) -> DataFrame:
    """Return (is_object, field_name, token) for every top-level field of every line.

    A line with no fields yields one row with a null `field_name`.
    """
    # Map lookups return the first value of a duplicate key, so search the reversed arrays to get the last.
    last_token = "tokens[array_position(names, name) - 1]"
    return (
        _with_parsed_object(lines.select("line"), "MAP<STRING, STRING>")
        .selectExpr(
            "reverse(map_keys(object)) AS names",
            "reverse(map_values(object)) AS tokens",
        )
        .selectExpr("*", "explode_outer(array_distinct(names)) AS name")
        .selectExpr(
            "names IS NOT NULL AS is_object",
            "substr(name, 2) AS field_name",
            f"{last_token} AS token",
        )
    )


def as_string(token: str) -> Column:
    """Return the value of a JSON string token, or null for other types."""
    return expr(
        f"if(startswith({token}, '{_STRING_MARKER}'), substr({token}, 2), NULL)"
    )


def as_string_or_digits(token: str) -> Column:
    """Return a JSON string or integer token as a string, or null for other types."""
    return coalesce(
        as_string(token),
        expr(f"if({token} RLIKE r'{_INTEGER_PATTERN}', {token}, NULL)"),
    )


def as_bigint(token: str) -> Column:
    """Return the value of a JSON integer token that fits in 64 bits, or null otherwise."""
    return expr(f"try_cast({token} AS BIGINT)")


def as_boolean(token: str) -> Column:
    """Return the value of a JSON boolean token, or null for other types."""
    return expr(f"CASE {token} WHEN 'true' THEN true WHEN 'false' THEN false END")


def infer_token_type(token: str) -> Column:
    """Return the name of the type Spark would infer for a token, or null for a JSON null."""
    return expr(f"""CASE
            WHEN {token} IS NULL THEN NULL
            WHEN startswith({token}, '{_STRING_MARKER}') THEN 'string'
            WHEN startswith({token}, '{{') THEN 'struct'
            WHEN startswith({token}, '[') THEN 'array'
            WHEN {token} IN ('true', 'false') THEN 'boolean'
            WHEN try_cast({token} AS BIGINT) IS NULL THEN 'double'
            ELSE 'bigint'
        END""")


def _with_parsed_object(lines: DataFrame, object_type: str) -> DataFrame:
    """Parse `line` into an `object` column, which is null unless the line is exactly one JSON object.

    The line is parsed as the first element of an array that ends with the sentinel `{"end": 1}`. The
    sentinel's key has no marker, so it can be the second element only if the line has no trailing content.
    """
    marked = regexp_replace("line", _STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    wrapped = concat(lit('{"items":['), marked, lit(',{"end":1}]}'))
    parsed = from_json(
        wrapped, f"items ARRAY<{object_type}>, error STRING", _STRICT_JSON_OPTIONS
    )
    is_valid = "error IS NULL AND size(items) = 2 AND get(items, 1)['end'] IS NOT NULL"
    # The generator blocks predicate pushdown, which would make each downstream filter reparse the JSON.
    return lines.select("*", inline(array(parsed))).selectExpr(
        *lines.columns, f"if({is_valid}, get(items, 0), NULL) AS object"
    )
