"""Jobs over the landed message topic (``log_messages``): decoding, quarantine,
copies, gaps, quality and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.logtime import event_instant, seconds_between, utc_hour
from logscope.operators import codec
from logscope.operators import topic_audit as audit
from logscope.operators.traffic import exact_percentiles
from logscope.plans.sqltext import event_time_sql
from logscope.session import materialize
from logscope.sources.tables import read_table, table_path
from logscope.sources.topic import read_topic

TOPIC = "logs"


def _dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_messages")


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct coordinate of topic 'logs'."""
    return read_topic(spark, TOPIC, dump_path=table_path(data_dir, "log_messages"))


def read_messages(spark: SparkSession, data_dir: str, starting_offsets: str = "earliest") -> DataFrame:
    """Raw values of topic 'logs' with partition, offset and broker timestamp."""
    return read_topic(spark, TOPIC, dump_path=table_path(data_dir, "log_messages"),
                      starting_offsets=starting_offsets)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages of topic 'logs' as typed records keyed by (partition, offset)."""
    return codec.decode_messages(_topic(spark, data_dir))


def rejected_messages(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Messages of topic 'logs' that are not valid records, with a reason.

    They are written to a new quarantine table at ``quarantine`` (by default a folder of the
    job's own) and read from there.
    """
    return materialize(codec.rejected_messages(_topic(spark, data_dir)), "rejected-messages", quarantine)


def read_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values of topic 'logs' as a table whose schema is inferred from them.

    The schema is inferred by a distributed aggregate over the parsed values
    (object fields merged by name, sorted); the values are then read with it.
    Values that are not JSON objects give a row of nulls.
    """
    values = _topic(spark, data_dir).select("value")
    return codec.read_json_inferred(values, "value")


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (topic, partition, offset) of the dump, values untouched."""
    return audit.dedupe_messages(_dump(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates landed more than once."""
    return audit.duplicate_deliveries(_dump(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return audit.offset_gaps(_dump(spark, data_dir))


def message_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker hour of topic 'logs': messages, valid, invalid and extra copies."""
    rows = _dump(spark, data_dir).filter(F.col("topic") == TOPIC)
    per_coordinate = (rows.groupBy("partition", "offset")
                      .agg(F.count(F.lit(1)).alias("_copies"), F.first("timestamp").alias("timestamp"),
                           F.first("value").alias("value")))
    classified = codec.classify_messages(per_coordinate)
    return (classified.groupBy(utc_hour(F.col("timestamp")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("valid")).alias("valid"),
                 F.count_if(~F.col("valid")).alias("invalid"),
                 (F.sum("_copies") - F.count(F.lit(1))).alias("extra_copies")))


def _valid_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return (codec.decode_messages(_topic(spark, data_dir))
            .withColumn("event_time", event_instant(F.col("dateTime"))))


def message_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker hour: valid messages, median and max lag behind the event, late and early counts."""
    timed = _valid_timed(spark, data_dir).withColumn("window_start", utc_hour(F.col("timestamp")))
    # Decoding is the costly part and both aggregations read the lags, so the
    # narrow (hour, lag) table is stored once.
    timed = materialize(timed.select("window_start",
                                     seconds_between(F.col("timestamp"), F.col("event_time")).alias("lag")),
                        "message-lag")
    counts = (timed.groupBy("window_start")
              .agg(F.count(F.lit(1)).alias("messages"), F.max("lag").alias("max_lag"),
                   F.count_if(F.col("lag") > 3600).alias("late"),
                   F.count_if(F.col("lag") < 0).alias("early")))
    medians = exact_percentiles(timed, ["window_start"], "lag", {"p50_lag": 0.5}, stored=True)
    return (counts.join(medians, "window_start", "left")
            .select("window_start", "messages", "p50_lag", "max_lag",
                    "late",
                    "early"))


def late_messages(spark: SparkSession, data_dir: str, delay_hours: float = 6.0) -> DataFrame:
    """Valid records more than ``delay_hours`` older than the newest event seen
    before them in broker time: those a watermark of that delay would drop."""
    timed = _valid_timed(spark, data_dir).filter(F.col("event_time").isNotNull())
    # The running maximum reads its input several times, so the decoded times are stored once.
    timed = materialize(timed.select("partition", "offset", "timestamp", "event_time"), "message-times")
    seen = audit.latest_before(timed, "timestamp", "event_time")
    lateness = seconds_between(F.col("_prior_max"), F.col("event_time"))
    return (seen.withColumn("lateness_seconds", lateness)
            .filter(F.col("lateness_seconds") > delay_hours * 3600)
            .select("partition", "offset", "timestamp", "event_time", "lateness_seconds"))


# Reference SQL (DuckDB over the landed tables) for the jobs above.
DEDUPE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", any_value(timestamp) AS timestamp, any_value(key) AS key,
       any_value(value) AS value
FROM log_messages GROUP BY 1, 2, 3
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM log_messages GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM log_messages))
WHERE nxt > "offset" + 1
"""

READ_MESSAGES_SQL = """
SELECT DISTINCT "partition", "offset", timestamp, value FROM log_messages WHERE topic = 'logs'
"""

_TEXT_OK = " AND ".join(f"json_type(value, '$.{k}') = 'VARCHAR'" for k in
                        ["ipAddress", "dateTime", "request", "endpoint", "protocol", "referrer", "userAgent"])
_INT_OK = " AND ".join(f"json_type(value, '$.{k}') IN ('UBIGINT', 'BIGINT') "
                       f"AND TRY_CAST(json_extract(value, '$.{k}') AS INTEGER) IS NOT NULL"
                       for k in ["status", "bytes", "responseTime"])
_VALIDITY = (f"(coalesce(json_valid(value), false) AND starts_with(trim(value), '{{') "
             f"AND json_type(value) = 'OBJECT' AND coalesce({_TEXT_OK} AND {_INT_OK}, false))")

DECODE_MESSAGES_SQL = f"""
SELECT "partition", "offset", timestamp,
       json_extract_string(value, '$.ipAddress') AS ipAddress, json_extract_string(value, '$.dateTime') AS dateTime,
       json_extract_string(value, '$.request') AS request, json_extract_string(value, '$.endpoint') AS endpoint,
       json_extract_string(value, '$.protocol') AS protocol,
       TRY_CAST(json_extract(value, '$.status') AS INTEGER) AS status,
       TRY_CAST(json_extract(value, '$.bytes') AS INTEGER) AS bytes,
       json_extract_string(value, '$.referrer') AS referrer, json_extract_string(value, '$.userAgent') AS userAgent,
       TRY_CAST(json_extract(value, '$.responseTime') AS INTEGER) AS responseTime
FROM ({READ_MESSAGES_SQL}) WHERE {_VALIDITY}
"""

MESSAGE_QUALITY_HOURLY_SQL = f"""
SELECT date_trunc('hour', CAST(c.timestamp AS TIMESTAMP)) AS window_start, count(*) AS messages,
       count(d."offset") AS valid, count(*) - count(d."offset") AS invalid,
       CAST(sum(c.copies) - count(*) AS BIGINT) AS extra_copies
FROM (SELECT "partition", "offset", any_value(timestamp) AS timestamp, count(*) AS copies
      FROM log_messages WHERE topic = 'logs' GROUP BY 1, 2) c
LEFT JOIN ({DECODE_MESSAGES_SQL}) d ON d."partition" = c."partition" AND d."offset" = c."offset"
GROUP BY 1
"""

_TIMED_MESSAGES_SQL = f"""
SELECT *, {event_time_sql()} AS event_time,
       (epoch_us(CAST(timestamp AS TIMESTAMP)) - epoch_us({event_time_sql()})) / 1000000.0 AS lag
FROM ({DECODE_MESSAGES_SQL})
"""

MESSAGE_LAG_HOURLY_SQL = f"""
SELECT date_trunc('hour', CAST(timestamp AS TIMESTAMP)) AS window_start, count(*) AS messages,
       quantile_cont(lag, 0.5) AS p50_lag, max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 3600) AS late, count(*) FILTER (WHERE lag < 0) AS early
FROM ({_TIMED_MESSAGES_SQL}) GROUP BY 1
"""

LATE_MESSAGES_SQL = f"""
SELECT "partition", "offset", CAST(timestamp AS TIMESTAMP) AS timestamp, event_time,
       (epoch_us(m) - epoch_us(event_time)) / 1000000.0 AS lateness_seconds
FROM (SELECT *, max(event_time) OVER (ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING
                                                          AND INTERVAL 1 MICROSECOND PRECEDING) AS m
      FROM ({_TIMED_MESSAGES_SQL}) WHERE event_time IS NOT NULL)
WHERE epoch_us(m) - epoch_us(event_time) > CAST(21600000000 AS BIGINT)
"""
