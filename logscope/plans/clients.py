"""What client addresses do and how they are served: visits, and addresses with a slow path."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.functions.logtime import month_start, utc_day, week_start
from logscope.operators.sessions import joined_slots, slot
from logscope.operators.traffic import with_event_time
from logscope.plans.sqltext import event_time_sql
from logscope.session import checkpoint_root, materialize
from logscope.sinks import versions
from logscope.sources.tables import read_table

DAILY_CLIENTS = T.StructType([T.StructField("day", T.DateType()), T.StructField("clients", T.BinaryType()),
                              T.StructField("year", T.IntegerType())])


def client_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each client address: how long it stays, where it enters and where it leaves.

    A visit ends when no request follows within ``gap_minutes``; visits run across midnight.
    """
    gap = gap_minutes * 60
    requests = with_event_time(read_table(spark, data_dir, "access_records"))
    order = F.struct("eventTime", "record_id")
    slots = (requests.groupBy("ipAddress", slot(F.col("eventTime"), gap).alias("slot"))
             .agg(F.min("eventTime").alias("started_at"), F.max("eventTime").alias("ended_at"),
                  F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 400).alias("errors"),
                  F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
                  F.min_by("endpoint", order).alias("entry"), F.max_by("endpoint", order).alias("exit")))
    return (joined_slots(slots, ["ipAddress"], gap).groupBy("ipAddress", F.col("run_start").alias("started_at"))
            .agg(F.max("ended_at").alias("ended_at"), F.sum("requests").alias("requests"),
                 F.sum("errors").alias("errors"), F.sum("bytes").cast("long").alias("bytes"),
                 F.min_by("entry", "slot").alias("entry_endpoint"), F.max_by("exit", "slot").alias("exit_endpoint")))


def slow_clients(spark: SparkSession, data_dir: str, min_clients: int = 5, min_requests: int = 10,
                 min_endpoints: int = 3, min_share: float = 0.75) -> DataFrame:
    """Addresses that nearly always wait longer than an endpoint's other clients do.

    That points at the network path and not at the service.  An endpoint's norm is the median
    over its clients of each one's median response time, so no busy client sets it; endpoints
    with fewer than ``min_clients`` have none.  An address is returned when it made
    ``min_requests`` to ``min_endpoints`` such endpoints and ``min_share`` of them were slower
    than the norm.
    """
    # Both passes work on how often each response time occurs, not on single requests.
    times = materialize(read_table(spark, data_dir, "access_records").filter(F.col("responseTime").isNotNull())
                        .groupBy("ipAddress", "endpoint", "responseTime").agg(F.count(F.lit(1)).alias("n")),
                        "response-times")
    own = times.groupBy("endpoint", "ipAddress").agg(F.percentile("responseTime", F.lit(0.5), F.col("n")).alias("own"))
    norms = (own.groupBy("endpoint").agg(F.percentile("own", F.lit(0.5)).alias("norm"), F.count(F.lit(1)).alias("clients"))
             .filter(F.col("clients") >= min_clients).select("endpoint", "norm"))
    excess = F.col("responseTime") - F.col("norm")
    per_client = (times.join(norms, "endpoint").withColumn("excess", excess).groupBy("ipAddress")
                  .agg(F.sum("n").alias("requests"), F.count_distinct("endpoint").alias("endpoints"),
                       F.sum(F.when(F.col("excess") > 0, F.col("n")).otherwise(0)).alias("slower"),
                       F.percentile("excess", F.lit(0.5), F.col("n")).alias("median_excess")))
    return per_client.filter((F.col("requests") >= min_requests) & (F.col("endpoints") >= min_endpoints)
                             & (F.col("slower") >= min_share * F.col("requests")))


def returning_clients(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """How many clients each week and month had, and how many of them came in the one before, too.

    Every UTC day is kept in ``store`` as a sketch of fixed size, which outlives the raw records.
    Records that come later are added to their day, and adding records again changes nothing.  Weeks and
    months are worked out from the stored days; both figures are estimates, within about two percent.
    """
    path = store or f"{checkpoint_root(spark)}/logscope/daily-clients/{zlib.crc32(data_dir.rstrip('/').encode()):08x}"
    timed = with_event_time(read_table(spark, data_dir, "access_records"))
    fresh = (timed.groupBy(utc_day(F.col("eventTime")).alias("day")).agg(F.hll_sketch_agg("ipAddress", 14).alias("clients"))
             .select("day", F.year("day").alias("year"), "clients"))
    days = versions.read(spark, path, DAILY_CLIENTS, "year").unionByName(fresh)
    # A sketch joined with itself estimates alike however often records are added.
    versions.merge(days.groupBy("day", "year").agg(F.hll_union_agg("clients").alias("c"))
                   .select("day", F.hll_union("c", "c").alias("clients"), "year"), path, ["day"], "year")

    days = versions.read(spark, path, DAILY_CLIENTS, "year")
    starts = F.array(F.struct(F.lit("week").alias("period"), week_start(F.col("day")).alias("period_start")),
                     F.struct(F.lit("month").alias("period"), month_start(F.col("day")).alias("period_start")))
    periods = materialize(days.select("clients", F.inline(starts)).groupBy("period", "period_start")
                          .agg(F.hll_union_agg("clients").alias("clients")), "client-periods")
    following = F.when(F.col("period") == "week", F.date_add("period_start", 7)).otherwise(F.add_months("period_start", 1))
    before = periods.select("period", following.alias("period_start"), F.col("clients").alias("earlier"))
    both = periods.join(before, ["period", "period_start"], "left")
    own = F.hll_sketch_estimate("clients")
    again = own + F.hll_sketch_estimate("earlier") - F.hll_sketch_estimate(F.hll_union("clients", "earlier"))
    return both.select("period", "period_start", own.alias("clients"),
                       F.greatest(F.least(F.coalesce(again, F.lit(0)), own), F.lit(0)).cast("long").alias("returning"))


# Reference SQL (DuckDB over the landed tables) for the jobs above.
CLIENT_VISITS_SQL = f"""
WITH timed AS (SELECT *, {event_time_sql()} AS et FROM access_records),
marked AS (SELECT *, CASE WHEN et - lag(et) OVER (PARTITION BY ipAddress ORDER BY et, record_id) <= INTERVAL 30 MINUTE
                          THEN 0 ELSE 1 END AS fresh FROM timed WHERE et IS NOT NULL),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY ipAddress ORDER BY et, record_id ROWS UNBOUNDED PRECEDING) AS visit
             FROM marked)
SELECT ipAddress, min(et) AS started_at, max(et) AS ended_at, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) AS errors, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       arg_min(endpoint, (et, record_id)) AS entry_endpoint, arg_max(endpoint, (et, record_id)) AS exit_endpoint
FROM numbered GROUP BY ipAddress, visit
"""

SLOW_CLIENTS_SQL = """
WITH timed AS (SELECT ipAddress, endpoint, responseTime FROM access_records WHERE responseTime IS NOT NULL),
own AS (SELECT endpoint, ipAddress, quantile_cont(responseTime, 0.5) AS own FROM timed GROUP BY ALL),
norms AS (SELECT endpoint, quantile_cont(own, 0.5) AS norm FROM own GROUP BY endpoint HAVING count(*) >= 5)
SELECT ipAddress, count(*) AS requests, count(DISTINCT endpoint) AS endpoints,
       count(*) FILTER (WHERE responseTime > norm) AS slower, quantile_cont(responseTime - norm, 0.5) AS median_excess
FROM timed JOIN norms USING (endpoint) GROUP BY ipAddress
HAVING count(*) >= 10 AND count(DISTINCT endpoint) >= 3 AND count(*) FILTER (WHERE responseTime > norm) >= 0.75 * count(*)
"""
