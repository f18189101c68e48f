"""Fragments of DuckDB SQL shared by the reference queries of the jobs.

Each job module states, next to its code, a SQL query over the landed tables
(registered as views under their names) that computes the same result.  Tests
run both and compare.  These fragments spell out the shared pieces once.
"""


def event_time_sql(col: str = "dateTime") -> str:
    """The UTC instant (as a zoneless timestamp) of a log time, or NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '\\d{{2}}/[A-Za-z]{{3}}/\\d{{4}}:\\d{{2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{4}}') "
            f"THEN try_strptime(substr({col}, 1, 20), '%d/%b/%Y:%H:%M:%S') - to_minutes(CAST("
            f"(CASE WHEN substr({col}, 22, 1) = '-' THEN -1 ELSE 1 END) * "
            f"(CAST(substr({col}, 23, 2) AS INTEGER) * 60 + CAST(substr({col}, 25, 2) AS INTEGER)) AS BIGINT)) END)")


def wall_clock_sql(col: str = "dateTime") -> str:
    """The wall clock of a log time, offset dropped, or NULL when unreadable."""
    return (f"(CASE WHEN {event_time_sql(col)} IS NOT NULL "
            f"THEN try_strptime(substr({col}, 1, 20), '%d/%b/%Y:%H:%M:%S') END)")


ANOMALY_SQL = "(bytes > 100000 OR responseTime > 100000)"

# The access-log line grammar, with one named group per record field.
LINE_PATTERN_SQL = (
    r'^\s*(\d{1,3}(?:\.\d{1,3}){3})\s*-\s*-\s*\[(\d{2}/\w+/\d{4}(?::\d{2}){3} \+\d{4})\]'
    r'\s*"(GET|POST|PUT|DELETE) \s*([\w/-]+)\s+(HTTP/\d\.\d)\s*"\s*(\d{3})\s*(\d+)'
    r'\s*"(-|http://[\w./-]*)\s*(".*")\s*(\d+)[^"]*$'
)
LINE_GROUPS_SQL = ("['ipAddress', 'dateTime', 'request', 'endpoint', 'protocol', "
                   "'status', 'bytes', 'referrer', 'agent', 'responseTime']")

# Lines with their parsed groups, integer groups cast without failing.
PARSED_LINES_SQL = f"""
SELECT file, line_no, value, m,
       regexp_matches(value, '{LINE_PATTERN_SQL}') AS matched,
       TRY_CAST(m.status AS INTEGER) AS status_i,
       TRY_CAST(m.bytes AS INTEGER) AS bytes_i,
       TRY_CAST(m.responseTime AS INTEGER) AS rt_i
FROM (SELECT *, regexp_extract(value, '{LINE_PATTERN_SQL}', {LINE_GROUPS_SQL}) AS m FROM log_lines)
"""
