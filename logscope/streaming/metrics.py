"""Event-time metrics on streams, with a six-hour watermark.

Windows are aggregated in update mode: each micro-batch gives the windows it changed, and
their rows replace the earlier ones.  The table holds one row per window; once the watermark
passes a window's end, its row is final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logscope.functions.logtime import event_instant, utc_day
from logscope.operators.codec import decode_messages
from logscope.operators.detect import anomaly_flag, over_size, over_time
from logscope.operators.traffic import metric_columns
from logscope.sinks import versions
from logscope.streaming.runner import start

WATERMARK = "6 hours"


def _windows(stream: DataFrame, root: str, trigger_seconds: float | None) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            versions.merge(batch.withColumn("day", utc_day(F.col("window_start"))), f"{root}/windows", ["window_start"], "day")

    return start(stream, process, f"{root}/_checkpoint", trigger_seconds, output_mode="update")


def traffic_stream(records: DataFrame, root: str, trigger_seconds: float | None = 60.0,
                   watermark: str = WATERMARK) -> StreamingQuery:
    """Hourly traffic metrics of a record stream (no percentile), by event time."""
    timed = (records.withColumn("eventTime", event_instant(F.col("dateTime")))
             .filter(F.col("eventTime").isNotNull()).withWatermark("eventTime", watermark))
    agg = (timed.groupBy(F.window("eventTime", "1 hour").alias("w"))
           .agg(*metric_columns(p95=None))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "requests", "bytes", "errors_4xx", "errors_5xx", "anomalies", "mean_response_time"))
    return _windows(agg, root, trigger_seconds)


def anomaly_count_stream(messages: DataFrame, root: str, trigger_seconds: float | None = 1.0,
                         watermark: str = WATERMARK) -> StreamingQuery:
    """Ten-minute counts of size and time anomalies on a message stream, by event time.

    Copies of a coordinate carry the same log time, so they are dropped within
    the same watermark.
    """
    valid = (decode_messages(messages, keep=("partition", "offset"))
             .withColumn("eventTime", event_instant(F.col("dateTime")))
             .filter(F.col("eventTime").isNotNull())
             .withWatermark("eventTime", watermark)
             .dropDuplicatesWithinWatermark(["partition", "offset"]))
    agg = (valid.filter(anomaly_flag())
           .groupBy(F.window("eventTime", "10 minutes").alias("w"))
           .agg(F.count(F.lit(1)).alias("anomalies"),
                F.count_if(over_size()).alias("on_size"),
                F.count_if(over_time()).alias("on_time"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "anomalies", "on_size", "on_time"))
    return _windows(agg, root, trigger_seconds)


WINDOW = "window_start timestamp, window_end timestamp, "
TRAFFIC = WINDOW + ("requests long, bytes long, errors_4xx long, errors_5xx long, anomalies long, "
                    "mean_response_time double, day date")
ANOMALY_COUNTS = WINDOW + "anomalies long, on_size long, on_time long, day date"


def read_windows(spark: SparkSession, root: str, columns: str) -> DataFrame:
    """The table of a metrics stream with the given columns: one row per window."""
    return versions.read(spark, f"{root}/windows", StructType.fromDDL(columns), "day").drop("day")
