"""Reference DuckDB SQL for the expected results of the report queries."""

from graphweft.queries.logs_sql import json_records

_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"


def _typed_field_sql(name: str, json_types: str, sql_type: str) -> str:
    cast_expr = f"try_cast(doc ->> '{name}' AS {sql_type})"
    return f"""CASE WHEN json_type(doc -> '{name}') IN ({json_types}) THEN {cast_expr} END AS "{name}" """


COMMON_CTES = f"""
lines AS (
    SELECT *, CASE WHEN json_valid(line) AND ltrim(line) LIKE '{{%' THEN line END::JSON AS doc
    FROM battle_report_lines WHERE trim(line, ' ') != ''
),
typed AS (
    SELECT file_name, line_no,
        {_typed_field_sql("ihb", "'BOOLEAN'", "BOOLEAN")},
        {_typed_field_sql("killer_unit_param_id", _INTEGER_TYPES, "BIGINT")},
        {_typed_field_sql("map", _INTEGER_TYPES + ", 'VARCHAR'", "VARCHAR")},
        {_typed_field_sql("unit_param_id", _INTEGER_TYPES, "BIGINT")},
        {_typed_field_sql("user_alliance", "'VARCHAR'", "VARCHAR")},
        {_typed_field_sql("user_name", "'VARCHAR'", "VARCHAR")},
        {_typed_field_sql("x", _INTEGER_TYPES, "BIGINT")},
        {_typed_field_sql("y", _INTEGER_TYPES, "BIGINT")},
        CASE WHEN doc IS NULL THEN line END AS corrupt_record
    FROM lines
),
attacks AS (SELECT * FROM typed WHERE "map" != 'tutorial')"""

TYPED_REPORTS = f"WITH {COMMON_CTES} SELECT * FROM typed"

REPORTS_OUTSIDE_TUTORIAL = (
    f"WITH {COMMON_CTES} SELECT * EXCLUDE (corrupt_record) FROM attacks"
)

MERGED_SCHEMA = f"""
WITH {COMMON_CTES},
fields AS (
    SELECT field_name, CASE json_type(doc -> field_name)
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'bigint' WHEN 'UBIGINT' THEN 'bigint'
        WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
        WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array'
    END AS kind
    FROM (SELECT doc, unnest(list_distinct(json_keys(doc))) AS field_name FROM lines)
    UNION ALL SELECT '_corrupt_record', 'string' FROM lines WHERE doc IS NULL
)
SELECT field_name,
    CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS data_type,
    count(kind) AS n_values
FROM fields GROUP BY field_name"""

MAP_STANDINGS = f"""
WITH {COMMON_CTES}
SELECT "map", user_alliance, count(*) AS n_attacks, count(DISTINCT user_name) AS n_players,
    count(*) / sum(count(*)) OVER (PARTITION BY "map") AS share,
    row_number() OVER (PARTITION BY "map" ORDER BY count(*) DESC, user_alliance NULLS LAST) AS rank
FROM attacks GROUP BY "map", user_alliance"""

MATCHING_LINES = """
SELECT needle, file_name, line_no, line
FROM battle_report_lines JOIN (VALUES ('a'), ('b')) needles (needle) ON contains(line, needle)"""


def _preview_cells_sql(
    preview_name: str, source_sql: str, order_column: str, limit: int
) -> str:
    return f"""
SELECT '{preview_name}' AS preview, position, column_name, value FROM (
    SELECT row_number() OVER (ORDER BY shown.file_name, shown.{order_column}) AS position, COLUMNS(*)::VARCHAR
    FROM ({source_sql}) shown QUALIFY position <= {limit}
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (position))))"""


PREVIEW_CELLS = f"""
{_preview_cells_sql("reports", f"WITH {COMMON_CTES} SELECT * FROM attacks", "line_no", 20)}
UNION ALL {_preview_cells_sql("log_records", json_records("chr(10)"), "record_no", 5)}"""
