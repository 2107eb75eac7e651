"""Line counts, schema inference and parsing for raw reports in a `line` column.

A line containing a single JSON object is a report. Blank lines are skipped, and all others are corrupt.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from graphweft.functions import json_lines
from graphweft.functions.sql_text import quoted
from graphweft.plans.frames import aggregate

# Maps each report field to the parser for its JSON type.
REPORT_FIELDS = {
    "ihb": json_lines.as_boolean,
    "killer_unit_param_id": json_lines.as_bigint,
    "map": json_lines.as_string_or_digits,
    "unit_param_id": json_lines.as_bigint,
    "user_alliance": json_lines.as_string,
    "user_name": json_lines.as_string,
    "x": json_lines.as_bigint,
    "y": json_lines.as_bigint,
}
CORRUPT_FIELD = "_corrupt_record"

_NOT_BLANK = "trim(line) != ''"


def lines_containing(lines: DataFrame, *substrings: str) -> DataFrame:
    """Return one row per line and substring (`needle`) it contains, using literal, case-sensitive matching."""
    candidates = lines.select(
        explode(lit(list(dict.fromkeys(substrings)))).alias("needle"), "*"
    )
    return candidates.where("contains(line, needle)")


def line_match_counts(lines: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Count the lines that contain each substring in a single pass, as (needle, n_lines)."""
    if not substrings:
        raise ValueError("Give at least one needle.")
    literals = map(quoted, dict.fromkeys(substrings))
    map_entries = ", ".join(
        f"{literal}, count_if(contains(line, {literal}))" for literal in literals
    )
    return lines.selectExpr(f"map({map_entries}) AS counts").selectExpr(
        "explode(counts) AS (needle, n_lines)"
    )


def parse_reports(
    lines: DataFrame, fields: Sequence[str] = tuple(REPORT_FIELDS)
) -> DataFrame:
    """Parse `line` into typed `fields` and `corrupt_record`, which holds the raw text of corrupt lines.

    A missing or wrongly typed field becomes null without affecting the rest of the report.
    """
    tokens = json_lines.with_field_tokens(lines.where(_NOT_BLANK), fields)
    return tokens.select(
        *(name for name in lines.columns if name != "line"),
        *(REPORT_FIELDS[name](f"`{name}`").alias(name) for name in fields),
        expr("if(is_object, NULL, line) AS corrupt_record"),
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the type of every top-level field, as (field_name, data_type, n_values).

    Integers mixed with other numbers widen to `double`; any other type conflict falls back to `string`.
    Corrupt lines are counted under the field name `_corrupt_record`.
    """
    field_types = (
        json_lines.explode_field_tokens(lines.where(_NOT_BLANK))
        .withColumn("type", json_lines.infer_token_type("token"))
        .selectExpr(
            f"if(is_object, field_name, '{CORRUPT_FIELD}') AS field_name",
            "if(is_object, type, 'string') AS type",
        )
        .where("field_name IS NOT NULL")
    )
    merged_type_expr = """CASE
        WHEN count(type) = 1 THEN min(type)
        WHEN every(type IN ('bigint', 'double')) THEN 'double'
        ELSE 'string'
    END AS data_type"""
    type_counts = aggregate(field_types, ["field_name", "type"], "count(type) AS n")
    return aggregate(
        type_counts, ["field_name"], merged_type_expr, "sum(n) AS n_values"
    )
