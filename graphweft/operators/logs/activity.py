"""Server activity reports. Each report takes (file_name, line_no, line) rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from graphweft.functions.log_lines import is_header, extract_server_name
from graphweft.operators.logs.records import assign_blocks, parse_headers
from graphweft.plans.frames import aggregate, union_all

# Patterns for player session open/close messages and map snapshot begin/end messages.
SESSION_MESSAGE_PATTERN = r"^link (opened|closed) \{ sid: (\d{1,18}),"
SNAPSHOT_MESSAGE_PATTERN = r"^snapshot (begin|end) ([^ ]+) *\z"

_PERCENTILE_ACCURACY = 1000
_SECONDS_PER_HOUR = 3600


def session_durations(lines: DataFrame) -> DataFrame:
    """Compute each session's duration from its first open to its last close event, across a server's files."""
    events = _extract_timestamped_messages(
        lines, "link ", SESSION_MESSAGE_PATTERN
    ).select(
        extract_server_name().alias("server"),
        expr("BIGINT(subject) AS sid"),
        "verb",
        "ts",
    )
    sessions = aggregate(
        events,
        ["server", "sid"],
        "min(if(verb = 'opened', ts, NULL)) AS opened_at",
        "max(if(verb = 'closed', ts, NULL)) AS closed_at",
    )
    return sessions.selectExpr(
        "*",
        "unix_millis(closed_at) - unix_millis(opened_at) AS duration_ms",
        "CASE WHEN opened_at IS NULL THEN 'unopened' "
        "WHEN closed_at IS NULL THEN 'open' ELSE 'closed' END AS state",
    )


def snapshot_durations(lines: DataFrame) -> DataFrame:
    """Return each map's save count and its maximum and approximate percentile durations in milliseconds.

    A save is an end event that directly follows a begin event for the same map, thread and file.
    """
    events = _extract_timestamped_messages(
        assign_blocks(lines), "snapshot ", SNAPSHOT_MESSAGE_PATTERN
    ).selectExpr(
        "file_name",
        "thread",
        "subject AS map",
        "block",
        "position",
        "struct(verb, ts) AS mark",
    )
    # Pair each event with its predecessor within the block first, so that only the first and last
    # event of each block go through the file-level window.
    block_window = "OVER (PARTITION BY file_name, thread, map, block ORDER BY position)"
    file_window = "OVER (PARTITION BY file_name, thread, map ORDER BY position)"
    block_pairs = events.selectExpr(
        "*",
        f"lag(mark) {block_window} AS previous",
        f"lead(position) {block_window} IS NULL AS is_last",
    )
    cross_block_pairs = block_pairs.where("previous IS NULL OR is_last").selectExpr(
        "map",
        "mark",
        f"if(previous IS NULL, lag(mark) {file_window}, NULL) AS previous",
    )
    durations = (
        union_all(block_pairs.select(*cross_block_pairs.columns), cross_block_pairs)
        .where(
            "mark.verb = 'end' AND previous.verb = 'begin' AND mark.ts >= previous.ts"
        )
        .selectExpr("map", "unix_millis(mark.ts) - unix_millis(previous.ts) AS ms")
    )
    return aggregate(
        durations,
        ["map"],
        "count(*) AS n_saves",
        "max(ms) AS max_ms",
        f"percentile_approx(ms, array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY}) AS p",
    ).selectExpr(
        "map", "n_saves", "max_ms", "p[0] AS p50_ms", "p[1] AS p95_ms", "p[2] AS p99_ms"
    )


def message_templates(lines: DataFrame) -> DataFrame:
    """Count records per level, label and template (the message's first line with numbers replaced by `#`)."""
    headers = parse_headers(lines.where(is_header())).selectExpr(
        "*", r"regexp_replace(rtrim(message), r'\d+', '#') AS template"
    )
    return aggregate(
        headers,
        ["level", "label", "template"],
        "count(*) AS n_records",
        "count(DISTINCT file_name) AS n_files",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    )


def hourly_level_counts(lines: DataFrame) -> DataFrame:
    """Count records, warnings and errors per server and UTC hour. Supports streaming DataFrames."""
    hour_expr = f"timestamp_seconds(unix_seconds(ts) - pmod(unix_seconds(ts), {_SECONDS_PER_HOUR}))"
    hourly_records = (
        parse_headers(lines)
        .where("ts IS NOT NULL")
        .select(
            extract_server_name().alias("server"),
            expr(f"{hour_expr} AS hour_start"),
            "level",
        )
    )
    return aggregate(
        hourly_records,
        ["server", "hour_start"],
        "count(*) AS n_records",
        "count_if(level = 'WARN') AS n_warnings",
        "count_if(level = 'ERROR') AS n_errors",
    )


def _extract_timestamped_messages(
    lines: DataFrame, keyword: str, pattern: str
) -> DataFrame:
    """Return headers with a valid timestamp and matching message, with capture groups as `verb` and `subject`."""
    headers = parse_headers(
        lines.where(col("line").contains(keyword)).where(is_header())
    )
    return headers.where(f"message RLIKE r'{pattern}' AND ts IS NOT NULL").selectExpr(
        "*",
        f"regexp_extract(message, r'{pattern}', 1) AS verb",
        f"regexp_extract(message, r'{pattern}', 2) AS subject",
    )
