"""What the log queries return, stated directly in DuckDB's SQL."""

# The instant in the first two of a line's `pieces`.
TIMESTAMP_EXPR = r"""CASE
    WHEN regexp_full_match(pieces[1], '\d{1,2} [A-Za-z]{3} \d{4}')
        AND regexp_full_match(pieces[2], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3}')
    THEN timezone('UTC', try_strptime(pieces[1] || ' ' || pieces[2], '%d %b %Y %H:%M:%S,%g'))
END"""

COMMON_CTES = rf"""
numbered AS (
    SELECT *, count(*) FILTER (
        regexp_matches(line, '^(\d{{1,2}} [A-Za-z]{{3}} \d{{4}} | \d{{2}}:\d{{2}}:\d{{2}},\d{{3}})')
    ) OVER (PARTITION BY file_name ORDER BY line_no) AS record_no
    FROM server_log_lines
),
assembled AS (
    SELECT file_name, record_no, min(line_no) AS first_line_no, list(line ORDER BY line_no) AS lines
    FROM numbered GROUP BY ALL
),
split AS (
    SELECT *, regexp_split_to_array(lines[1], '\s*\|\s+') AS pieces,
        CASE WHEN record_no = 0 THEN 'orphan' WHEN len(pieces) < 7 THEN 'malformed' ELSE 'ok' END
        AS status
    FROM assembled
),
records AS (
    SELECT file_name, first_line_no,
        CASE WHEN status = 'ok' THEN {TIMESTAMP_EXPR} END AS ts,
        CASE WHEN status = 'ok' THEN pieces[3] END AS level,
        CASE WHEN status = 'ok' THEN pieces[4] END AS thread,
        CASE WHEN status = 'ok' THEN pieces[5] END AS label,
        CASE WHEN status = 'ok' THEN regexp_replace(lines[1], '^(.*?\|\s+){{6}}', '')
            ELSE lines[1] END AS opening,
        array_to_string([opening] || lines[2:], chr(10)) AS message,
        len(lines) AS n_lines, status
    FROM split
)"""

RECORD_TABLE = f"WITH {COMMON_CTES} SELECT * EXCLUDE (opening) FROM records"

RECORDS_WITH_TIMEOUT = f"""
WITH {COMMON_CTES}
SELECT file_name, min(line_no) AS first_line_no, count(*) AS n_lines,
    count(*) FILTER (contains(line, 'timeout')) AS n_matching,
    string_agg(line, chr(10) ORDER BY line_no) AS record_text
FROM numbered GROUP BY file_name, record_no HAVING n_matching > 0"""

SESSION_DURATIONS = rf"""
WITH {COMMON_CTES},
sessions AS (
    SELECT split_part(file_name, '/', 1) AS server, regexp_extract(message, '\d+')::BIGINT AS sid,
        min(ts) FILTER (message LIKE 'link opened%') AS opened_at,
        max(ts) FILTER (message LIKE 'link closed%') AS closed_at
    FROM records
    WHERE ts IS NOT NULL AND regexp_matches(message, '^link (opened|closed) \{{ sid: \d{{1,18}},')
    GROUP BY ALL
)
SELECT *, epoch_ms(closed_at) - epoch_ms(opened_at) AS duration_ms,
    CASE WHEN opened_at IS NULL THEN 'unopened' WHEN closed_at IS NULL THEN 'open' ELSE 'closed' END
    AS state
FROM sessions"""

MESSAGE_TEMPLATES = rf"""
WITH {COMMON_CTES}
SELECT level, label, regexp_replace(rtrim(opening, ' '), '\d+', '#', 'g') AS template,
    count(*) AS n_records, count(DISTINCT file_name) AS n_files, min(ts) AS first_ts,
    max(ts) AS last_ts
FROM records WHERE status = 'ok' GROUP BY ALL"""

# Every single save; the query itself reports approximate percentiles of these.
SAVE_DURATIONS = f"""
WITH {COMMON_CTES},
marks AS (
    SELECT *, split_part(opening, ' ', 2) AS verb, split_part(opening, ' ', 3) AS "map"
    FROM records WHERE ts IS NOT NULL AND regexp_full_match(opening, 'snapshot (begin|end) [^ ]+ *')
)
SELECT "map", epoch_ms(ts) - epoch_ms(lag(ts) OVER saves) AS ms
FROM marks WINDOW saves AS (PARTITION BY file_name, thread, "map" ORDER BY first_line_no)
QUALIFY verb = 'end' AND lag(verb) OVER saves = 'begin' AND ms >= 0"""


def json_records(separator: str) -> str:
    """The records as the file jobs write them, their lines joined by a SQL expression."""
    fields = ", ".join(
        f"CASE WHEN status = 'ok' THEN pieces[{number}] END AS \"{name}\""
        for number, name in enumerate(("date", "time", "level", "thread", "label"), 1)
    )
    return f"""
WITH {COMMON_CTES}
SELECT file_name, record_no, {fields},
    array_to_string([if(status = 'ok', pieces[7], lines[1])] || lines[2:], {separator}) AS message,
    status
FROM split"""
