"""Jobs over raw access-log lines (table ``log_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.grammar import ACCESS_LINE_PATTERN, WIDER_LINE_PATTERN
from logscope.operators import parse
from logscope.operators.codec import encode_messages as encode
from logscope.operators.detect import threshold_anomalies
from logscope.operators.templates import line_templates
from logscope.plans.sqltext import ANOMALY_SQL, LINE_GROUPS_SQL, PARSED_LINES_SQL
from logscope.session import job_folder, materialize
from logscope.sinks.quarantine import recover_lines
from logscope.sources.tables import read_table, spread


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "log_lines").select("file", "line_no", "value"))


def parse_access_logs(spark: SparkSession, data_dir: str, pattern: str = ACCESS_LINE_PATTERN) -> DataFrame:
    """Accepted lines as typed records keyed by (file, line_no)."""
    return parse.parse_access_logs(_lines(spark, data_dir), pattern=pattern)


def rejected_lines(spark: SparkSession, data_dir: str, quarantine: str | None = None,
                   pattern: str = ACCESS_LINE_PATTERN) -> DataFrame:
    """Lines the grammar turns away, unchanged, with reason 'format' or 'overflow'.

    They are written to a new quarantine table at ``quarantine`` (by default a folder of the
    job's own) and read from there.
    """
    return materialize(parse.rejected_lines(_lines(spark, data_dir), pattern=pattern), "rejected-lines", quarantine)


def reprocess_rejected_lines(spark: SparkSession, data_dir: str, pattern: str = WIDER_LINE_PATTERN,
                             root: str | None = None) -> DataFrame:
    """Ordinary requests among the rejected lines, recovered with a wider ``pattern``.

    Works on the quarantine and record tables under ``root`` (by default new ones), filling the
    quarantine from the lines when there is none.  Returns all records recovered there.
    """
    root = root or job_folder(spark, "reprocess")
    return recover_lines(spark, root, lambda: parse.rejected_lines(_lines(spark, data_dir)), pattern)


def detect_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines and keep the requests that were too large or too slow."""
    return threshold_anomalies(parse.parse_access_logs(_lines(spark, data_dir)))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted line as its JSON message, keyed by (file, line_no)."""
    return encode(parse.parse_access_logs(_lines(spark, data_dir)), keep=("file", "line_no"))


def parse_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, parsed, rejected and overflow rejects."""
    classified = parse.classify_lines(_lines(spark, data_dir))
    return (classified.groupBy("file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("accepted")).alias("parsed"),
                 F.count_if(~F.col("accepted")).alias("rejected"),
                 F.count_if(F.col("reason") == "overflow").alias("overflow")))


def rejection_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per file date, server and reason.

    File paths look like ``logs/<yyyy-MM-dd>/<server>/<name>.log``; the date is
    null when that segment is not a valid date.
    """
    rejects = parse.rejected_lines(_lines(spark, data_dir))
    segments = F.split(F.col("file"), "/")
    return (rejects
            .select(F.try_to_date(F.try_element_at(segments, F.lit(2)), "yyyy-MM-dd").alias("file_date"),
                    F.try_element_at(segments, F.lit(3)).alias("server"), "reason")
            .groupBy("file_date", "server", "reason")
            .agg(F.count(F.lit(1)).alias("rejected")))


def rejected_line_formats(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """The formats behind the rejected lines: each template with its count and first line.

    See :func:`logscope.operators.templates.line_templates`.
    """
    return line_templates(rejected_lines(spark, data_dir), min_share)


# Reference SQL (DuckDB over the landed tables) for the jobs above.
_ACCEPTED = "matched AND status_i IS NOT NULL AND bytes_i IS NOT NULL AND rt_i IS NOT NULL"
_RECORD_SQL = ("m.ipAddress AS ipAddress, m.dateTime AS dateTime, m.request AS request, "
               "m.endpoint AS endpoint, m.protocol AS protocol, status_i AS status, bytes_i AS bytes, "
               "m.referrer AS referrer, replace(replace(m.agent, '\" \"', ''), '\"', '') AS userAgent, "
               "rt_i AS responseTime")

PARSE_ACCESS_LOGS_SQL = f"""
SELECT file, line_no, {_RECORD_SQL}
FROM ({PARSED_LINES_SQL}) WHERE {_ACCEPTED}
"""

REJECTED_LINES_SQL = f"""
SELECT file, line_no, value, CASE WHEN matched THEN 'overflow' ELSE 'format' END AS reason
FROM ({PARSED_LINES_SQL}) WHERE NOT ({_ACCEPTED})
"""

REPROCESS_REJECTED_LINES_SQL = f"""
SELECT file, line_no, m.ipAddress AS ipAddress, m.dateTime AS dateTime, m.request AS request, m.endpoint AS endpoint,
       m.protocol AS protocol, TRY_CAST(m.status AS INTEGER) AS status, TRY_CAST(m.bytes AS INTEGER) AS bytes,
       m.referrer AS referrer, replace(replace(m.agent, '" "', ''), '"', '') AS userAgent,
       TRY_CAST(m.responseTime AS INTEGER) AS responseTime
FROM (SELECT *, regexp_extract(value, '{WIDER_LINE_PATTERN}', {LINE_GROUPS_SQL}) AS m FROM ({REJECTED_LINES_SQL})
      WHERE regexp_matches(value, '{WIDER_LINE_PATTERN}'))
WHERE (m.bytes = '-' OR TRY_CAST(m.bytes AS INTEGER) IS NOT NULL) AND TRY_CAST(m.responseTime AS INTEGER) IS NOT NULL
"""

DETECT_LOG_ANOMALIES_SQL = f"""
SELECT * FROM ({PARSE_ACCESS_LOGS_SQL}) WHERE {ANOMALY_SQL}
"""

PARSE_QUALITY_BY_FILE_SQL = f"""
SELECT file, count(*) AS lines,
       count(*) FILTER (WHERE {_ACCEPTED}) AS parsed,
       count(*) FILTER (WHERE NOT ({_ACCEPTED})) AS rejected,
       count(*) FILTER (WHERE matched AND NOT ({_ACCEPTED})) AS overflow
FROM ({PARSED_LINES_SQL}) GROUP BY file
"""

REJECTION_REASONS_DAILY_SQL = f"""
SELECT TRY_CAST(try_strptime(split_part(file, '/', 2), '%Y-%m-%d') AS DATE) AS file_date,
       NULLIF(split_part(file, '/', 3), '') AS server, reason, count(*) AS rejected
FROM ({REJECTED_LINES_SQL}) GROUP BY ALL
"""

REJECTED_LINE_FORMATS_SQL = f"""
WITH r AS (SELECT file, line_no, value, list_filter(regexp_split_to_array(regexp_replace(regexp_replace(
                  value, '[A-Za-z]+', 'a', 'g'), '[0-9]+', '0', 'g'), '[\\x09-\\x0D\\x20]+'), lambda w: w <> '') AS words
           FROM ({REJECTED_LINES_SQL})),
p AS (SELECT file, line_no, unnest(range(0, len(words) + 1)) AS n, words FROM r),
common AS (SELECT words[1:n] AS beginning FROM p GROUP BY n, words[1:n]
           HAVING count(*) >= 2 AND count(*) / (SELECT count(*) FROM r) >= 0.01),
longest AS (SELECT file, line_no, max(n) AS n FROM p WHERE n = 0 OR words[1:n] IN (SELECT beginning FROM common) GROUP BY ALL)
SELECT array_to_string(words[1:n] || CASE WHEN len(words) > n THEN ['*'] ELSE [] END, ' ') AS template, count(*) AS lines,
       arg_min(value, (file, line_no)) AS example
FROM r JOIN longest USING (file, line_no) GROUP BY 1
"""
