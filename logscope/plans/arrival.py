"""Arrival delay of landed records: how long after the request each record landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.logtime import event_instant, seconds_between, utc_day
from logscope.operators.traffic import exact_percentiles
from logscope.plans.sqltext import event_time_sql
from logscope.session import materialize
from logscope.sources.tables import read_table


def _with_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "access_records")
    return (records.withColumn("event_time", event_instant(F.col("dateTime")))
            .withColumn("lag", seconds_between(F.col("ingested_at"), F.col("event_time"))))


def late_records(spark: SparkSession, data_dir: str, limit_seconds: float = 3600) -> DataFrame:
    """Records that landed more than ``limit_seconds`` after their request."""
    return (_with_lag(spark, data_dir).filter(F.col("lag") > limit_seconds)
            .select("record_id", "server", "event_time", "ingested_at", F.col("lag").alias("lag_seconds")))


def arrival_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: records, unreadable log times, lag p50/p99/max and late records."""
    # Both aggregations read the lags, so the narrow per-record table is stored once.
    lagged = materialize(_with_lag(spark, data_dir)
                         .select(utc_day(F.col("ingested_at")).alias("day"), "event_time", "lag"),
                         "arrival-lag")
    counts = (lagged.groupBy("day")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count_if(F.col("event_time").isNull()).alias("unreadable"),
                   F.max("lag").alias("max_lag"),
                   F.count_if(F.col("lag") > 3600).alias("late")))
    pct = exact_percentiles(lagged, ["day"], "lag", {"p50_lag": 0.5, "p99_lag": 0.99}, stored=True)
    return (counts.join(pct, "day", "left")
            .select("day", "records", "unreadable", "p50_lag", "p99_lag", "max_lag",
                    "late"))


# Reference SQL (DuckDB over the landed tables) for the jobs above.
_LAGGED = f"""
SELECT *, (epoch_us(CAST(ingested_at AS TIMESTAMP)) - epoch_us(et)) / 1000000.0 AS lag
FROM (SELECT *, {event_time_sql()} AS et FROM access_records)
"""

LATE_RECORDS_SQL = f"""
SELECT record_id, server, et AS event_time, CAST(ingested_at AS TIMESTAMP) AS ingested_at, lag AS lag_seconds
FROM ({_LAGGED}) WHERE lag > 3600
"""

ARRIVAL_LAG_DAILY_SQL = f"""
SELECT CAST(CAST(ingested_at AS TIMESTAMP) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE et IS NULL) AS unreadable,
       quantile_cont(lag, 0.5) AS p50_lag, quantile_cont(lag, 0.99) AS p99_lag, max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 3600) AS late
FROM ({_LAGGED}) GROUP BY 1
"""
