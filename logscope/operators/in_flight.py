"""How many requests are being handled at one moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000


def peak_in_flight(requests: DataFrame, key: str = "server") -> DataFrame:
    """Per key and UTC hour: the most requests in flight at one instant, and their time in flight.

    ``requests`` holds ``eventTime`` and ``responseTime`` in milliseconds; a request is in flight for
    at least one.  Each is cut at full hours, so an hour can be counted without those before it, and
    its starts and ends are summed per millisecond before they are put in order: an hour has at most
    3.6 million of them, however busy it is.
    """
    start = F.unix_millis("eventTime")
    spans = requests.filter(F.col("responseTime") >= 0).select(
        key, start.alias("start"), (start + F.greatest("responseTime", F.lit(1))).alias("end"))
    hours = F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))
    spans = spans.select(key, "start", "end", F.explode(hours).alias("hour")).select(
        key, "hour", F.greatest("start", F.col("hour") * HOUR).alias("start"),
        F.least("end", (F.col("hour") + 1) * HOUR).alias("end"))
    changes = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("busy")),
                                F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("busy"))))
    instants = (spans.select(key, "hour", changes.alias("c")).groupBy(key, "hour", "c.at")
                .agg(F.sum("c.change").alias("change"), F.sum("c.busy").alias("busy")))
    so_far = Window.partitionBy(key, "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (instants.withColumn("load", F.sum("change").over(so_far)).groupBy(key, "hour")
            .agg(F.max(F.struct("load", (-F.col("at")).alias("before"))).alias("top"), F.sum("busy").alias("busy_ms"))
            .select(key, F.timestamp_millis(F.col("hour") * HOUR).alias("window_start"), F.col("top.load").alias("peak"),
                    F.timestamp_millis(-F.col("top.before")).alias("peak_at"), "busy_ms"))
