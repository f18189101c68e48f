"""Load projection, load warnings and long-term capacity reports.

The records are reduced once to an hourly table, which is written to the
shared checkpoint folder: it is small, it is read several times, and the trend
work that follows should not rescan the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators import capacity as cap
from logscope.operators.traffic import with_event_time
from logscope.plans.sqltext import event_time_sql
from logscope.session import materialize
from logscope.sources.tables import read_table

# Default capacities (requests per UTC hour) for the warning jobs.
FLEET_CAPACITY = 40
SERVER_CAPACITY = 8


def _hourly(spark: SparkSession, data_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    timed = with_event_time(read_table(spark, data_dir, "access_records"))
    return materialize(cap.hourly_counts(timed, by), "hourly")


def load_projection(spark: SparkSession, data_dir: str, lookback: int = 24, horizon: int = 6) -> DataFrame:
    """Hourly fleet requests with the trailing trend's slope and projection ``horizon`` hours ahead."""
    series = cap.filled_series(_hourly(spark, data_dir))
    return cap.projection(series, lookback, horizon).select("window_start", "requests", "slope", "projected")


def load_warnings(spark: SparkSession, data_dir: str, capacity: float = FLEET_CAPACITY,
                  lookback: int = 24, horizon: int = 6, alerts: str | None = None) -> DataFrame:
    """Hours whose fleet requests or projection reach ``capacity``.

    They are written to a new alert table at ``alerts`` (by default a folder of the job's own)
    and read from there.
    """
    series = cap.filled_series(_hourly(spark, data_dir))
    flagged = cap.warnings(cap.projection(series, lookback, horizon), capacity)
    return materialize(flagged.select("window_start", "requests", "projected", "reason"), "load-alerts", alerts)


def load_warnings_by_server(spark: SparkSession, data_dir: str, capacity: float = SERVER_CAPACITY,
                            lookback: int = 24, horizon: int = 6) -> DataFrame:
    """Per-server hours whose requests or the server's own projection reach ``capacity``."""
    series = cap.filled_series(_hourly(spark, data_dir, ("server",)), ("server",))
    flagged = cap.warnings(cap.projection(series, lookback, horizon, ("server",)), capacity)
    return flagged.select("server", "window_start", "requests", "projected", "reason")


def capacity_trends_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: requests, bytes, peak hour and growth over the previous day."""
    return cap.capacity_trends(_hourly(spark, data_dir), "day", "day")


def capacity_trends_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week (Monday start): requests, bytes, peak hour and growth over the previous week."""
    return cap.capacity_trends(_hourly(spark, data_dir), "week", "week_start")


def capacity_trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: requests, bytes, peak hour and growth over the previous month."""
    return cap.capacity_trends(_hourly(spark, data_dir), "month", "month_start")


def weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and max requests per weekday and hour of day over the covered days."""
    return cap.weekly_profile(_hourly(spark, data_dir))


# Reference SQL (DuckDB over the landed tables) for the jobs above.
_HOURLY_SQL = f"""
SELECT date_trunc('hour', et) AS window_start, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM (SELECT *, {event_time_sql()} AS et FROM access_records) WHERE et IS NOT NULL GROUP BY 1
"""
_SERIES_SQL = f"""
SELECT g.window_start, CAST(datediff('hour', b.lo, g.window_start) AS BIGINT) AS x,
       CAST(coalesce(h.requests, 0) AS BIGINT) AS requests
FROM (SELECT min(window_start) AS lo, max(window_start) AS hi FROM ({_HOURLY_SQL})) b,
     LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS window_start) g
LEFT JOIN ({_HOURLY_SQL}) h ON h.window_start = g.window_start
"""

LOAD_PROJECTION_SQL = f"""
SELECT window_start, requests, slope, intercept + slope * (x + 6) AS projected FROM (
  SELECT *, CASE WHEN count(*) OVER w > 1 THEN regr_slope(requests, x) OVER w END AS slope,
         CASE WHEN count(*) OVER w > 1 THEN regr_intercept(requests, x) OVER w END AS intercept
  FROM ({_SERIES_SQL}) WINDOW w AS (ORDER BY x ROWS BETWEEN 23 PRECEDING AND CURRENT ROW))
"""

LOAD_WARNINGS_SQL = f"""
SELECT window_start, requests, projected,
       CASE WHEN requests >= {FLEET_CAPACITY} AND coalesce(projected >= {FLEET_CAPACITY}, false) THEN 'both'
            WHEN requests >= {FLEET_CAPACITY} THEN 'current' ELSE 'projected' END AS reason
FROM ({LOAD_PROJECTION_SQL})
WHERE requests >= {FLEET_CAPACITY} OR coalesce(projected >= {FLEET_CAPACITY}, false)
"""


def _trends_sql(period_expr: str, previous_expr: str, name: str) -> str:
    return f"""
WITH h AS ({_HOURLY_SQL}),
per AS (
  SELECT {period_expr} AS {name}, CAST(sum(requests) AS BIGINT) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes,
         arg_max(window_start, (requests, -epoch(window_start))) AS peak_start,
         CAST(max(requests) AS BIGINT) AS peak_requests
  FROM h GROUP BY 1)
SELECT p.{name}, p.requests, p.bytes, p.peak_start, p.peak_requests, p.requests / q.requests - 1 AS growth
FROM per p LEFT JOIN per q ON q.{name} = {previous_expr.format(col=f"p.{name}")}
"""


_DAY = "CAST(window_start AS DATE)"
CAPACITY_TRENDS_DAILY_SQL = _trends_sql(_DAY, "CAST({col} - INTERVAL 1 DAY AS DATE)", "day")
CAPACITY_TRENDS_WEEKLY_SQL = _trends_sql(f"CAST(date_trunc('week', {_DAY}) AS DATE)",
                                         "CAST({col} - INTERVAL 7 DAY AS DATE)", "week_start")
CAPACITY_TRENDS_MONTHLY_SQL = _trends_sql(f"CAST(date_trunc('month', {_DAY}) AS DATE)",
                                          "CAST({col} - INTERVAL 1 MONTH AS DATE)", "month_start")

WEEKLY_LOAD_PROFILE_SQL = f"""
WITH h AS ({_HOURLY_SQL}),
b AS (SELECT CAST(min(window_start) AS DATE) AS d0, CAST(max(window_start) AS DATE) AS d1 FROM h),
g AS (SELECT unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP) + INTERVAL 23 HOUR,
                                    INTERVAL 1 HOUR)) AS window_start FROM b)
SELECT CAST(isodow(g.window_start) AS INTEGER) AS weekday, CAST(hour(g.window_start) AS INTEGER) AS hour,
       avg(coalesce(h.requests, 0)) AS mean_requests, CAST(max(coalesce(h.requests, 0)) AS BIGINT) AS max_requests
FROM g LEFT JOIN h ON h.window_start = g.window_start GROUP BY 1, 2
"""
