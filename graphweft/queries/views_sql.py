"""Reference DuckDB SQL for the expected results of the view queries."""

_CUTOFF = "TIMESTAMPTZ '2024-03-31 00:00:00+00'"
_CUTOFF_TS = 1711843200

COMMON_CTES = """
views AS (
    SELECT *, DATE '1970-01-01' + (view_ts // 86400)::INT AS view_date
    FROM (
        SELECT * REPLACE (CASE WHEN view_ts BETWEEN 0 AND 253402300799 THEN view_ts END AS view_ts)
        FROM view_events
    )
    WHERE object_id IS NOT NULL AND user_id IS NOT NULL AND view_ts IS NOT NULL
),
edges AS (SELECT DISTINCT object_label, object_id, user_id, view_date FROM views),
audience AS (SELECT DISTINCT object_label, object_id, user_id FROM views),
commands AS (
    SELECT * FROM object_commands WHERE command IN ('hide', 'show') AND object_id IS NOT NULL
),
status AS (
    SELECT object_label, object_id, command = 'hide' AS hidden, command_id, issued_at
    FROM commands
    QUALIFY row_number() OVER (
        PARTITION BY object_label, object_id ORDER BY issued_at DESC, command_id DESC
    ) = 1
),
hidden AS (SELECT object_label, object_id FROM status WHERE hidden),
known AS (
    SELECT object_label, object_id FROM views
    UNION SELECT object_label, object_id FROM commands WHERE command = 'hide'
),
visible AS (SELECT * FROM known EXCEPT SELECT * FROM hidden)"""


def _scores_sql(audience_table: str = "audience", hidden_table: str = "hidden") -> str:
    return f"""
    SELECT a.object_label, a.object_id AS seed_id, b.object_id, count(*) AS score
    FROM {audience_table} a
    JOIN (SELECT * FROM {audience_table} ANTI JOIN {hidden_table} USING (object_label, object_id)) b
        ON a.object_label = b.object_label AND a.user_id = b.user_id AND a.object_id != b.object_id
    GROUP BY ALL"""


def _pages_sql(audience_table: str = "audience", hidden_table: str = "hidden") -> str:
    return f"""
    SELECT object_label, seed_id,
        row_number() OVER (PARTITION BY object_label, seed_id ORDER BY score DESC, object_id) AS rank,
        object_id, score
    FROM ({_scores_sql(audience_table, hidden_table)})
    QUALIFY rank <= 10"""


GRAPH_EDGES = f"""
WITH {COMMON_CTES}
SELECT 'User_' || user_id AS src, object_label || object_id AS dst, 'view' AS edge_label, view_date
FROM edges
UNION ALL SELECT object_label || object_id, 'Status', 'deleted', NULL FROM hidden"""

VERTICES_BY_LOAD = f"""
WITH {COMMON_CTES},
created AS (
    SELECT 'User' AS label, 'User_' || user_id AS uid, user_id AS entity_id, received_at FROM views
    UNION ALL SELECT object_label, object_label || object_id, object_id, received_at FROM views
    UNION ALL SELECT object_label, object_label || object_id, object_id, issued_at
    FROM commands WHERE command = 'hide'
)
SELECT label, uid, entity_id, min(received_at) >= {_CUTOFF} AS is_new FROM created GROUP BY ALL
UNION ALL SELECT 'Status', 'Status', NULL, false"""

VISIBLE_OBJECTS = f"""
WITH {COMMON_CTES}
SELECT *, EXISTS (
    SELECT 1 FROM commands c
    WHERE c.command = 'hide' AND c.object_label = v.object_label AND c.object_id = v.object_id
) AS restored
FROM visible v"""

VERTICES_WITHOUT_COURSES = f"""
WITH {COMMON_CTES}
SELECT 'User' AS label, 'User_' || user_id AS uid,
    count(*) FILTER (object_label != 'course') AS n_view_edges, false AS hidden
FROM edges GROUP BY user_id
UNION ALL
SELECT object_label, object_label || object_id, count(user_id), coalesce(bool_or(status.hidden), false)
FROM known LEFT JOIN edges USING (object_label, object_id)
LEFT JOIN status USING (object_label, object_id)
WHERE object_label != 'course' GROUP BY object_label, object_id"""

IS_HIDDEN = f"""
WITH {COMMON_CTES}
SELECT request_id, coalesce(status.hidden, false) AS hidden
FROM graph_requests LEFT JOIN status USING (object_label, object_id)
WHERE request_kind = 'is_hidden'"""

IS_VIEWED_BY_USER = f"""
WITH {COMMON_CTES}
SELECT request_id, audience.user_id IS NOT NULL AS viewed
FROM graph_requests LEFT JOIN audience USING (object_label, object_id, user_id)
WHERE request_kind = 'is_viewed'"""

VIEWED_BY = f"""
WITH {COMMON_CTES}
SELECT request_id, seen.object_id
FROM graph_requests
JOIN (SELECT * FROM audience ANTI JOIN hidden USING (object_label, object_id)) seen
    USING (object_label, user_id)
WHERE request_kind = 'viewed_by'"""

VIEWER_COUNTS = f"""
WITH {COMMON_CTES}
SELECT request_id, count(audience.user_id) AS n_viewers
FROM graph_requests LEFT JOIN audience USING (object_label, object_id)
WHERE request_kind = 'count_views' GROUP BY request_id"""

VIEWER_COUNTS_BY_DATES = f"""
WITH {COMMON_CTES}
SELECT request_id,
    count(DISTINCT edges.user_id) FILTER (list_contains(dates, view_date::VARCHAR)) AS n_viewers
FROM graph_requests LEFT JOIN edges USING (object_label, object_id)
WHERE request_kind = 'count_by_dates' GROUP BY request_id"""

VIEWER_COUNTS_BY_WEEK = f"""
WITH {COMMON_CTES},
asked AS (
    SELECT *, make_timestamp(epoch_us(asked_at))::DATE AS day, day - dayofweek(day)::INT AS week_start
    FROM graph_requests WHERE request_kind = 'count_week'
)
SELECT request_id, week_start, week_start + 6 AS week_end,
    count(DISTINCT edges.user_id) FILTER (view_date BETWEEN week_start AND week_start + 6) AS n_viewers
FROM asked LEFT JOIN edges USING (object_label, object_id) GROUP BY request_id, week_start"""

VIEW_EDGES_ON_DATES = f"""
WITH {COMMON_CTES},
branches AS (
    SELECT request_id, object_label, object_id, unnest(dates) AS day,
        generate_subscripts(dates, 1)::INT AS branch
    FROM graph_requests WHERE request_kind = 'count_by_dates'
)
SELECT request_id, branch, view_date, count(*) AS n_edges, min(user_id) AS first_user_id
FROM branches JOIN edges USING (object_label, object_id)
WHERE day = view_date::VARCHAR GROUP BY ALL"""

MOST_VIEWED_BY_DATES = f"""
WITH {COMMON_CTES},
asked AS (
    SELECT request_id, object_label, dates, coalesce(page_size, 10) AS page_size
    FROM graph_requests WHERE request_kind = 'most_viewed'
),
counts AS (
    SELECT request_id, object_id, count(DISTINCT user_id) AS n
    FROM (SELECT request_id, object_label, unnest(dates) AS day FROM asked)
    JOIN (SELECT *, view_date::VARCHAR AS day FROM edges) USING (object_label, day)
    GROUP BY ALL
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY coalesce(n, 0) DESC, object_id) AS rank,
    object_id, coalesce(n, 0) AS n_viewers
FROM asked JOIN visible USING (object_label) LEFT JOIN counts USING (request_id, object_id)
QUALIFY rank <= page_size"""

REPLAYED_ANSWERS = f"""
WITH {COMMON_CTES}
SELECT request_id, request_kind, count(DISTINCT v.user_id) FILTER (
    received_at <= asked_at AND (request_kind = 'count_views' OR v.user_id = r.user_id)
) AS answer
FROM graph_requests r LEFT JOIN views v USING (object_label, object_id)
WHERE request_kind IN ('count_views', 'is_viewed') GROUP BY request_id, request_kind
UNION ALL
SELECT request_id, request_kind, coalesce(
    last(command ORDER BY issued_at, command_id) FILTER (issued_at <= asked_at) = 'hide', false
)::BIGINT
FROM graph_requests LEFT JOIN commands USING (object_label, object_id)
WHERE request_kind = 'is_hidden' GROUP BY request_id, request_kind"""

DAILY_VIEWERS_IN_BERLIN = f"""
WITH {COMMON_CTES},
days AS (
    SELECT DISTINCT object_label, object_id, user_id,
        timezone('Europe/Berlin', to_timestamp(view_ts))::DATE AS view_date
    FROM views
)
SELECT object_label, object_id, view_date, count(*) AS n_viewers,
    count(*) FILTER (view_date = first_day) AS n_new
FROM (
    SELECT *, min(view_date) OVER (PARTITION BY object_label, object_id, user_id) AS first_day
    FROM days
)
GROUP BY object_label, object_id, view_date"""

ROLLING_VIEWERS = f"""
WITH {COMMON_CTES}, days AS (SELECT DISTINCT object_label, object_id, view_date AS last_day FROM edges)
SELECT object_label, object_id, last_day AS view_date, count(DISTINCT user_id) AS n_viewers
FROM days JOIN edges USING (object_label, object_id)
WHERE edges.view_date BETWEEN last_day - 6 AND last_day GROUP BY object_label, object_id, last_day"""

WEEKLY_TOP_OBJECTS = f"""
WITH {COMMON_CTES},
weekly AS (
    SELECT object_label, view_date - dayofweek(view_date)::INT AS week_start, object_id,
        count(DISTINCT user_id) AS n_viewers
    FROM edges ANTI JOIN hidden USING (object_label, object_id) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY object_label, week_start ORDER BY n_viewers DESC, object_id
    ) AS rank
    FROM weekly
)
SELECT a.object_label, a.week_start, a.rank, a.object_id, a.n_viewers, b.rank AS previous_rank
FROM ranked a LEFT JOIN ranked b
    ON a.object_label = b.object_label AND a.object_id = b.object_id AND a.week_start = b.week_start + 7
WHERE a.rank <= 10"""

TWO_HOP_COUNTS = f"""
WITH {COMMON_CTES}
SELECT a.object_label, a.object_id, b.object_label AS end_label, count(*) AS n_paths,
    count(DISTINCT user_id) AS n_users, count(DISTINCT b.object_id) AS n_objects
FROM edges a JOIN edges b USING (user_id) GROUP BY ALL"""

JOB_VIEW_EDGES = f"WITH {COMMON_CTES} SELECT object_id, view_date, user_id FROM edges WHERE object_label = 'job'"

REJECTED_EVENTS = f"""
WITH {COMMON_CTES}
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, object_label,
    CASE WHEN object_id IS NULL THEN 'missing_object' WHEN user_id IS NULL THEN 'missing_user'
        WHEN view_ts IS NULL THEN 'missing_time' ELSE 'time_out_of_range' END AS reason,
    count(DISTINCT event_id) AS n_events
FROM view_events ANTI JOIN views USING (event_id) GROUP BY ALL"""

COVIEW_COUNTS = f"""
WITH {COMMON_CTES}
SELECT object_label, a.object_id AS object_a, b.object_id AS object_b, count(*) AS n_shared
FROM audience a JOIN audience b USING (object_label, user_id)
WHERE a.object_id < b.object_id GROUP BY ALL"""

SIMILAR_OBJECTS = f"""
WITH {COMMON_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY object_label, object_id) AS n FROM audience)
SELECT object_label, a.object_id AS object_a, b.object_id AS object_b, count(*) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM sized a JOIN sized b USING (object_label, user_id)
WHERE a.object_id < b.object_id
GROUP BY object_label, a.object_id, b.object_id, a.n, b.n HAVING similarity >= 0.5"""

REQUESTED_PAGES = f"""
WITH {COMMON_CTES}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, s.object_id) AS rank,
    s.object_id, score
FROM graph_requests r JOIN ({_scores_sql()}) s
    ON r.object_label = s.object_label AND r.object_id = s.seed_id
WHERE request_kind = 'recommend' AND coalesce(page_start, 0) >= 0
    AND NOT coalesce(list_contains(exclude_ids, s.object_id), false)
QUALIFY rank > coalesce(page_start, 0)
    AND rank <= coalesce(page_start, 0)::BIGINT + coalesce(page_size, 10)"""

FIRST_PAGES = f"WITH {COMMON_CTES} {_pages_sql()}"

PERSONAL_LISTS = f"""
WITH {COMMON_CTES},
offers AS (
    SELECT user_id, p.object_label, p.object_id, sum(score)::BIGINT AS score
    FROM audience a JOIN ({_pages_sql()}) p ON a.object_label = p.object_label AND a.object_id = p.seed_id
    GROUP BY ALL
)
SELECT user_id, object_label,
    row_number() OVER (PARTITION BY user_id, object_label ORDER BY score DESC, object_id) AS rank,
    object_id, score
FROM offers ANTI JOIN audience USING (object_label, object_id, user_id)
QUALIFY rank <= 10"""

PAGE_CHANGES = f"""
WITH {COMMON_CTES},
old_audience AS (
    SELECT DISTINCT object_label, object_id, user_id FROM views WHERE received_at < {_CUTOFF}
),
old_hidden AS (
    SELECT object_label, object_id FROM commands WHERE issued_at < {_CUTOFF}
    GROUP BY ALL HAVING last(command ORDER BY issued_at, command_id) = 'hide'
),
old_pages AS ({_pages_sql("old_audience", "old_hidden")}),
new_pages AS ({_pages_sql()})
SELECT object_label, seed_id, rank, o.object_id AS old_object_id, o.score AS old_score,
    n.object_id AS new_object_id, n.score AS new_score
FROM old_pages o FULL JOIN new_pages n USING (object_label, seed_id, rank)
WHERE o.object_id IS DISTINCT FROM n.object_id OR o.score IS DISTINCT FROM n.score"""

BACKTEST_HIT_RATES = f"""
WITH {COMMON_CTES},
past AS (SELECT DISTINCT object_label, object_id, user_id FROM views WHERE view_ts < {_CUTOFF_TS}),
targets AS (SELECT * FROM audience EXCEPT SELECT * FROM past),
none_hidden AS (SELECT * FROM hidden WHERE false),
cases AS (
    SELECT object_label, user_id, last(object_id ORDER BY view_ts, event_id) AS seed_id
    FROM views SEMI JOIN targets USING (object_label, user_id)
    WHERE view_ts < {_CUTOFF_TS} GROUP BY ALL
),
hits AS (
    SELECT DISTINCT object_label, user_id, true AS hit
    FROM cases JOIN ({_pages_sql("past", "none_hidden")}) USING (object_label, seed_id)
    JOIN targets USING (object_label, user_id, object_id)
)
SELECT object_label, count(*) AS n_cases, count(hit) AS n_hits, count(hit) / count(*) AS hit_rate
FROM cases LEFT JOIN hits USING (object_label, user_id) GROUP BY ALL"""

MIXED_ANSWERS = f"""
SELECT request_id, 'recommend' AS request_kind, rank, object_id, score AS answer FROM ({REQUESTED_PAGES})
UNION ALL SELECT request_id, 'most_viewed', rank, object_id, n_viewers FROM ({MOST_VIEWED_BY_DATES})
UNION ALL SELECT request_id, 'count_views', 0, NULL, n_viewers FROM ({VIEWER_COUNTS})
UNION ALL SELECT request_id, 'count_by_dates', 0, NULL, n_viewers FROM ({VIEWER_COUNTS_BY_DATES})
UNION ALL SELECT request_id, 'count_week', 0, NULL, n_viewers FROM ({VIEWER_COUNTS_BY_WEEK})
UNION ALL SELECT request_id, 'is_viewed', 0, NULL, viewed::BIGINT FROM ({IS_VIEWED_BY_USER})
UNION ALL SELECT request_id, 'is_hidden', 0, NULL, hidden::BIGINT FROM ({IS_HIDDEN})
UNION ALL
SELECT request_id, 'viewed_by', row_number() OVER (PARTITION BY request_id ORDER BY object_id), object_id, NULL
FROM ({VIEWED_BY})"""

DATE_LIST_ANSWERS = f"SELECT * FROM ({MIXED_ANSWERS}) WHERE request_kind IN ('count_by_dates', 'most_viewed')"
