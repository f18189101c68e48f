"""Traffic, latency and client reports over landed request records.

Unless stated otherwise a report places each record at its event instant (the
log time read as UTC) and leaves out records whose log time cannot be read.
Records with identical content but distinct ids are separate requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.functions.logtime import utc_day, utc_floor
from logscope.operators import traffic as tr
from logscope.operators.detect import anomaly_flag, over_size, over_time
from logscope.operators.frequent import frequent_values
from logscope.plans.sqltext import ANOMALY_SQL, event_time_sql
from logscope.sources.tables import read_table


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.with_event_time(read_table(spark, data_dir, "access_records"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_records")


def traffic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly volume, bytes, 4xx/5xx, anomalies, mean and exact p95 response time."""
    return tr.windowed_traffic(_timed(spark, data_dir))


def traffic_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`traffic_metrics` with an approximate p95 (bounded memory per window)."""
    return tr.windowed_traffic(_timed(spark, data_dir), p95="approx")


def traffic_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly traffic metrics per endpoint, endpoints compared as stored."""
    return tr.windowed_traffic(_timed(spark, data_dir), by=("endpoint",))


def traffic_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly traffic metrics per request method, methods compared as stored."""
    return tr.windowed_traffic(_timed(spark, data_dir), by=("request",))


def traffic_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly traffic metrics per server."""
    return tr.windowed_traffic(_timed(spark, data_dir), by=("server",))


def traffic_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests and bytes per HTTP status."""
    return tr.windowed_traffic(_timed(spark, data_dir), by=("status",), errors=False,
                               anomalies=False, mean=False, p95=None)


def traffic_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour windows sliding every 15 minutes: requests, bytes, anomalies, mean response time."""
    return tr.windowed_traffic(_timed(spark, data_dir), "1 hour", "15 minutes",
                               errors=False, p95=None)


def traffic_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests, bytes, errors and anomalies per client address."""
    return (_timed(spark, data_dir).withColumn("day", utc_day(F.col("eventTime")))
            .groupBy("day", "ipAddress")
            .agg(*tr.metric_columns(mean=False, p95=None)))


def server_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests, 5xx errors, error rate, exact p95 response time and anomalies per server."""
    return (_timed(spark, data_dir).withColumn("day", utc_day(F.col("eventTime")))
            .groupBy("server", "day")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(tr.status_between(500, 599)).alias("errors_5xx"),
                 F.percentile(F.col("responseTime"), F.lit(0.95)).alias("p95_response_time"),
                 F.count_if(anomaly_flag()).alias("anomalies"))
            .select("server", "day", "requests", "errors_5xx",
                    (F.col("errors_5xx") / F.col("requests")).alias("error_rate"),
                    "p95_response_time", "anomalies"))


def anomaly_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly threshold anomalies split by cause: size only, time only or both."""
    size, slow = over_size(), over_time()
    return (_timed(spark, data_dir).filter(size | slow)
            .groupBy(F.window("eventTime", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("anomalies"),
                 F.count_if(size & ~slow).alias("size_only"),
                 F.count_if(slow & ~size).alias("time_only"),
                 F.count_if(size & slow).alias("both"))
            .select(F.col("w.start").alias("window_start"), "anomalies", "size_only", "time_only", "both"))


def anomaly_rate_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, threshold anomalies and their share per endpoint over all records."""
    return (_records(spark, data_dir).groupBy("endpoint")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(anomaly_flag()).alias("anomalies"))
            .withColumn("rate", F.col("anomalies") / F.col("requests")))


def top_endpoints_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints of each UTC day (ties by endpoint)."""
    counts = (_timed(spark, data_dir).withColumn("day", utc_day(F.col("eventTime")))
              .groupBy("day", "endpoint").agg(F.count(F.lit(1)).alias("requests")))
    ranked = tr.top_per_group(counts, ["day"], [F.desc("requests"), F.asc("endpoint")], k)
    return ranked.select("day", "rank", "endpoint", "requests")


def top_clients_by_bytes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` client addresses that received the most bytes over all records."""
    totals = (_records(spark, data_dir).groupBy("ipAddress")
              .agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
                   F.count(F.lit(1)).alias("requests")))
    order = [F.desc("bytes"), F.asc("ipAddress")]
    top = totals.orderBy(*order).limit(k)
    return tr.top_per_group(top, [], order, k).select("rank", "ipAddress", "bytes", "requests")


def slowest_requests(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` slowest requests of every endpoint (ties by record_id)."""
    timed = _records(spark, data_dir).filter(F.col("responseTime").isNotNull())
    ranked = tr.top_per_group(timed, ["endpoint"], [F.desc("responseTime"), F.asc("record_id")], k)
    return ranked.select("endpoint", "rank", "record_id", "server", "dateTime", "responseTime", "status")


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily p50, p95 and p99 response time per endpoint."""
    return (_timed(spark, data_dir).filter(F.col("responseTime").isNotNull())
            .withColumn("day", utc_day(F.col("eventTime")))
            .groupBy("day", "endpoint")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.percentile(F.col("responseTime"), F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))).alias("p"))
            .select("day", "endpoint", "requests", F.col("p")[0].alias("p50"),
                    F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99")))


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily p50, p95 and p99 response time per endpoint (bounded memory)."""
    return (_timed(spark, data_dir).filter(F.col("responseTime").isNotNull())
            .withColumn("day", utc_day(F.col("eventTime")))
            .groupBy("day", "endpoint")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.percentile_approx("responseTime", [0.5, 0.95, 0.99], 10000).alias("p"))
            .select("day", "endpoint", "requests", F.col("p")[0].cast("double").alias("p50"),
                    F.col("p")[1].cast("double").alias("p95"), F.col("p")[2].cast("double").alias("p99")))


def distinct_clients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and exact distinct client addresses per UTC day."""
    return (_timed(spark, data_dir).withColumn("day", utc_day(F.col("eventTime")))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ipAddress").alias("clients")))


def approx_distinct_clients_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and a HyperLogLog++ estimate of distinct clients per UTC hour (1% rsd)."""
    return (_timed(spark, data_dir).withColumn("window_start", utc_floor(F.col("eventTime"), 3600))
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.approx_count_distinct("ipAddress", 0.01).alias("clients")))


def approx_top_endpoints(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Endpoints holding at least ``support`` of all records, found in one pass."""
    return frequent_values(_records(spark, data_dir), "endpoint", support)


def referrer_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent referring hosts of each UTC day.

    The host is the text after '://' up to the next '/', ':' or the end,
    lower-cased; referrers without '://' (or '-', empty, null) are left out.
    """
    ref = F.col("referrer")
    counts = (_timed(spark, data_dir).filter(F.locate("://", ref) > 0)
              .select(utc_day(F.col("eventTime")).alias("day"),
                      F.lower(F.regexp_extract(ref, "^.*?://([^/:]*)", 1)).alias("host"))
              .groupBy("day", "host").agg(F.count(F.lit(1)).alias("requests")))
    ranked = tr.top_per_group(counts, ["day"], [F.desc("requests"), F.asc("host")], k)
    return ranked.select("day", "rank", "host", "requests")


def client_request_bursts(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Client addresses with at least ``threshold`` requests in one UTC minute."""
    return (_timed(spark, data_dir).withColumn("minute_start", utc_floor(F.col("eventTime"), 60))
            .groupBy("ipAddress", "minute_start")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 400).alias("errors"))
            .filter(F.col("requests") >= threshold))



def server_error_bursts(spark: SparkSession, data_dir: str, min_requests: int = 5,
                        min_error_share: float = 0.5) -> DataFrame:
    """Server-minutes where server errors dominate: at least ``min_requests``
    requests in the UTC minute and a 5xx share of at least ``min_error_share``.

    The paging signal for an outage of one server: a burst of 5xx responses
    that traffic-level error counts would average away.
    """
    return (_timed(spark, data_dir).withColumn("minute_start", utc_floor(F.col("eventTime"), 60))
            .groupBy("server", "minute_start")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(tr.status_between(500, 599)).alias("errors_5xx"))
            .withColumn("error_share", F.col("errors_5xx") / F.col("requests"))
            .filter((F.col("requests") >= min_requests) & (F.col("error_share") >= min_error_share)))

def _share_jumps(timed: DataFrame, key: str, bucket_seconds: int, bucket_name: str, errors: Column,
                 errors_name: str, baseline_buckets: int, min_requests: int, min_jump: float) -> DataFrame:
    """Buckets of ``key`` whose error share is at least ``min_jump`` above the key's
    share over the ``baseline_buckets`` buckets before (0 with no earlier traffic).

    The window runs over per-bucket counts, one row per active key-bucket, so its
    size follows the time span, not the traffic.
    """
    per_bucket = (timed.withColumn(bucket_name, utc_floor(F.col("eventTime"), bucket_seconds))
                  .groupBy(key, bucket_name)
                  .agg(F.count(F.lit(1)).alias("requests"), F.count_if(errors).alias(errors_name)))
    before = (Window.partitionBy(key).orderBy(F.unix_seconds(F.col(bucket_name)))
              .rangeBetween(-baseline_buckets * bucket_seconds, -bucket_seconds))
    base_requests = F.coalesce(F.sum("requests").over(before), F.lit(0))
    base_errors = F.coalesce(F.sum(errors_name).over(before), F.lit(0))
    share = F.col(errors_name) / F.col("requests")
    baseline_share = F.coalesce(F.try_divide(F.col("_base_errors"), F.col("baseline_requests")), F.lit(0.0))
    return (per_bucket.select("*", base_requests.alias("baseline_requests"), base_errors.alias("_base_errors"))
            .select(key, bucket_name, "requests", errors_name, share.alias("error_share"),
                    "baseline_requests", baseline_share.alias("baseline_share"))
            .filter((F.col("requests") >= min_requests)
                    & (F.col("error_share") >= F.col("baseline_share") + min_jump)))


def error_bursts_by_server(spark: SparkSession, data_dir: str, baseline_minutes: int = 60,
                           min_requests: int = 5, min_jump: float = 0.25) -> DataFrame:
    """Server-minutes whose 5xx share jumps above the server's own recent share.

    The baseline is the 5xx share of all the server's requests in the
    ``baseline_minutes`` minutes before the minute (0 when it served none).  A
    minute is reported when it has at least ``min_requests`` requests and its
    share is at least ``min_jump`` above the baseline, so a server that always
    fails some requests does not page, while a healthy one that starts failing
    does.
    """
    return _share_jumps(_timed(spark, data_dir), "server", 60, "minute_start", tr.status_between(500, 599),
                        "errors_5xx", baseline_minutes, min_requests, min_jump)


def client_error_spikes(spark: SparkSession, data_dir: str, baseline_hours: int = 24,
                        min_requests: int = 20, min_jump: float = 0.5) -> DataFrame:
    """Client-hours whose 4xx share jumps far above the client's own recent share.

    The baseline is the 4xx share of the address's requests in the
    ``baseline_hours`` hours before (0 when it sent none).  An hour with at least
    ``min_requests`` requests and a share at least ``min_jump`` above the
    baseline is reported: a scanner probing for paths, or a client release that
    calls endpoints that do not exist.
    """
    return _share_jumps(_timed(spark, data_dir), "ipAddress", 3600, "hour_start", tr.status_between(400, 499),
                        "errors_4xx", baseline_hours, min_requests, min_jump)


def endpoint_latency_regressions(spark: SparkSession, data_dir: str, min_requests: int = 20,
                                 min_ratio: float = 1.5, baseline_days: int = 7,
                                 min_baseline_days: int = 3) -> DataFrame:
    """Endpoint-days whose exact p95 response time rose against the recent norm.

    Only endpoint-days with at least ``min_requests`` timed requests count.  The
    baseline is the median of the endpoint's daily p95 over the ``baseline_days``
    calendar days before the day; a day is reported when at least
    ``min_baseline_days`` days make up the baseline and its p95 is above the
    baseline and at least ``min_ratio`` times it.  The daily p95 is an aggregate
    whose state grows with distinct response times; the baseline window runs
    over one row per endpoint-day.
    """
    daily = (_timed(spark, data_dir).filter(F.col("responseTime").isNotNull())
             .withColumn("day", utc_day(F.col("eventTime")))
             .groupBy("endpoint", "day")
             .agg(F.count(F.lit(1)).alias("requests"),
                  F.percentile(F.col("responseTime"), F.lit(0.95)).alias("p95_response_time"))
             .filter(F.col("requests") >= min_requests))
    before = (Window.partitionBy("endpoint").orderBy(F.unix_date(F.col("day")))
              .rangeBetween(-baseline_days, -1))
    return (daily.select("*", F.percentile("p95_response_time", F.lit(0.5)).over(before).alias("baseline_p95"),
                         F.count(F.lit(1)).over(before).alias("baseline_days"))
            .filter((F.col("baseline_days") >= min_baseline_days)
                    & (F.col("p95_response_time") > F.col("baseline_p95"))
                    & (F.col("p95_response_time") >= F.col("baseline_p95") * min_ratio))
            .select("endpoint", "day", "requests", "p95_response_time", "baseline_p95", "baseline_days",
                    F.when(F.col("baseline_p95") > 0, F.col("p95_response_time") / F.col("baseline_p95"))
                    .alias("ratio")))


# Reference SQL (DuckDB over the landed tables) for the jobs above.
_TIMED = f"(SELECT *, {event_time_sql()} AS et FROM access_records) AS t WHERE et IS NOT NULL"
_METRICS = f"""count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS errors_4xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors_5xx,
       count(*) FILTER (WHERE {ANOMALY_SQL}) AS anomalies,
       avg(responseTime) AS mean_response_time"""
_HOUR = "date_trunc('hour', et)"


def _hourly_sql(by: str = "") -> str:
    keys = f", {by}" if by else ""
    return f"""
SELECT {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end{keys}, {_METRICS},
       quantile_cont(responseTime, 0.95) AS p95_response_time
FROM {_TIMED} GROUP BY ALL
"""


TRAFFIC_METRICS_SQL = _hourly_sql()
TRAFFIC_BY_ENDPOINT_SQL = _hourly_sql("endpoint")
TRAFFIC_BY_METHOD_SQL = _hourly_sql("request")
TRAFFIC_BY_SERVER_SQL = _hourly_sql("server")

TRAFFIC_BY_STATUS_SQL = f"""
SELECT {_HOUR} AS window_start, {_HOUR} + INTERVAL 1 HOUR AS window_end, status,
       count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM {_TIMED} GROUP BY ALL
"""

TRAFFIC_SLIDING_WINDOWS_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(*) AS requests,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE {ANOMALY_SQL}) AS anomalies, avg(responseTime) AS mean_response_time
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, et) - k * INTERVAL 15 MINUTE AS ws
      FROM {_TIMED.replace(' AS t WHERE et IS NOT NULL', ' AS t, range(4) AS r(k) WHERE et IS NOT NULL')})
GROUP BY ws
"""

TRAFFIC_BY_CLIENT_SQL = f"""
SELECT CAST(et AS DATE) AS day, ipAddress, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS errors_4xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors_5xx,
       count(*) FILTER (WHERE {ANOMALY_SQL}) AS anomalies
FROM {_TIMED} GROUP BY ALL
"""

SERVER_HEALTH_DAILY_SQL = f"""
SELECT server, CAST(et AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors_5xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_rate,
       quantile_cont(responseTime, 0.95) AS p95_response_time,
       count(*) FILTER (WHERE {ANOMALY_SQL}) AS anomalies
FROM {_TIMED} GROUP BY ALL
"""

ANOMALY_COUNTS_HOURLY_SQL = f"""
SELECT {_HOUR} AS window_start, count(*) AS anomalies,
       count(*) FILTER (WHERE bytes > 100000 AND coalesce(responseTime <= 100000, true)) AS size_only,
       count(*) FILTER (WHERE responseTime > 100000 AND coalesce(bytes <= 100000, true)) AS time_only,
       count(*) FILTER (WHERE bytes > 100000 AND responseTime > 100000) AS both
FROM {_TIMED} AND {ANOMALY_SQL} GROUP BY ALL
"""

ANOMALY_RATE_BY_ENDPOINT_SQL = f"""
SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE {ANOMALY_SQL}) AS anomalies,
       count(*) FILTER (WHERE {ANOMALY_SQL}) / count(*) AS rate
FROM access_records GROUP BY endpoint
"""

TOP_ENDPOINTS_DAILY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, endpoint, requests FROM (
  SELECT day, endpoint, requests,
         row_number() OVER (PARTITION BY day ORDER BY requests DESC, endpoint) AS rank
  FROM (SELECT CAST(et AS DATE) AS day, endpoint, count(*) AS requests FROM {_TIMED} GROUP BY ALL))
WHERE rank <= 10
"""

TOP_CLIENTS_BY_BYTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, ipAddress) AS INTEGER) AS rank, ipAddress, bytes, requests
FROM (SELECT ipAddress, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, count(*) AS requests
      FROM access_records GROUP BY ipAddress)
ORDER BY bytes DESC, ipAddress LIMIT 20
"""

SLOWEST_REQUESTS_SQL = """
SELECT endpoint, CAST(rank AS INTEGER) AS rank, record_id, server, dateTime, responseTime, status FROM (
  SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY responseTime DESC, record_id) AS rank
  FROM access_records WHERE responseTime IS NOT NULL)
WHERE rank <= 5
"""

RESPONSE_TIME_PERCENTILES_SQL = f"""
SELECT CAST(et AS DATE) AS day, endpoint, count(*) AS requests,
       quantile_cont(responseTime, 0.5) AS p50, quantile_cont(responseTime, 0.95) AS p95,
       quantile_cont(responseTime, 0.99) AS p99
FROM {_TIMED} AND responseTime IS NOT NULL GROUP BY ALL
"""

DISTINCT_CLIENTS_DAILY_SQL = f"""
SELECT CAST(et AS DATE) AS day, count(*) AS requests, count(DISTINCT ipAddress) AS clients
FROM {_TIMED} GROUP BY ALL
"""

REFERRER_HOSTS_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, host, requests FROM (
  SELECT day, host, requests, row_number() OVER (PARTITION BY day ORDER BY requests DESC, host) AS rank
  FROM (SELECT CAST(et AS DATE) AS day, lower(regexp_extract(referrer, '^.*?://([^/:]*)', 1)) AS host,
               count(*) AS requests
        FROM {_TIMED} AND strpos(referrer, '://') > 0 GROUP BY ALL))
WHERE rank <= 10
"""

CLIENT_REQUEST_BURSTS_SQL = f"""
SELECT ipAddress, date_trunc('minute', et) AS minute_start, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) AS errors
FROM {_TIMED} GROUP BY ALL HAVING count(*) >= 20
"""

SERVER_ERROR_BURSTS_SQL = f"""
SELECT server, date_trunc('minute', et) AS minute_start, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors_5xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_share
FROM {_TIMED} GROUP BY ALL
HAVING count(*) >= 5 AND count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) >= 0.5
"""

ERROR_BURSTS_BY_SERVER_SQL = f"""
WITH m AS (
  SELECT server, date_trunc('minute', et) AS minute_start, count(*) AS requests,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors_5xx
  FROM {_TIMED} GROUP BY ALL),
b AS (
  SELECT *, CAST(coalesce(sum(requests) OVER w, 0) AS BIGINT) AS baseline_requests,
         coalesce(sum(errors_5xx) OVER w, 0) AS base_errors
  FROM m WINDOW w AS (PARTITION BY server ORDER BY minute_start
                      RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING))
SELECT server, minute_start, requests, errors_5xx, errors_5xx / requests AS error_share,
       baseline_requests, coalesce(base_errors / nullif(baseline_requests, 0), 0.0) AS baseline_share
FROM b
WHERE requests >= 5 AND errors_5xx / requests >= coalesce(base_errors / nullif(baseline_requests, 0), 0.0) + 0.25
"""

ENDPOINT_LATENCY_REGRESSIONS_SQL = f"""
WITH d AS (
  SELECT endpoint, CAST(et AS DATE) AS day, count(*) AS requests,
         quantile_cont(responseTime, 0.95) AS p95_response_time
  FROM {_TIMED} AND responseTime IS NOT NULL GROUP BY ALL HAVING count(*) >= 20),
b AS (
  SELECT *, quantile_cont(p95_response_time, 0.5) OVER w AS baseline_p95, count(*) OVER w AS baseline_days
  FROM d WINDOW w AS (PARTITION BY endpoint ORDER BY day
                      RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT endpoint, day, requests, p95_response_time, baseline_p95, baseline_days,
       CASE WHEN baseline_p95 > 0 THEN p95_response_time / baseline_p95 END AS ratio
FROM b
WHERE baseline_days >= 3 AND p95_response_time > baseline_p95 AND p95_response_time >= baseline_p95 * 1.5
"""

CLIENT_ERROR_SPIKES_SQL = f"""
WITH m AS (
  SELECT ipAddress, date_trunc('hour', et) AS hour_start, count(*) AS requests,
         count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS errors_4xx
  FROM {_TIMED} GROUP BY ALL),
b AS (
  SELECT *, CAST(coalesce(sum(requests) OVER w, 0) AS BIGINT) AS baseline_requests,
         coalesce(sum(errors_4xx) OVER w, 0) AS base_errors
  FROM m WINDOW w AS (PARTITION BY ipAddress ORDER BY hour_start
                      RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING))
SELECT ipAddress, hour_start, requests, errors_4xx, errors_4xx / requests AS error_share,
       baseline_requests, coalesce(base_errors / nullif(baseline_requests, 0), 0.0) AS baseline_share
FROM b
WHERE requests >= 20 AND errors_4xx / requests >= coalesce(base_errors / nullif(baseline_requests, 0), 0.0) + 0.5
"""
