"""Alerts for servers that have stopped logging, raised while they are silent.

A silent server sends nothing that could trigger its alert, so every micro-batch looks at all known
servers, and a stream of clock ticks keeps the batches coming when no server logs anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logscope.functions.logtime import utc_day
from logscope.sinks import outbox, versions
from logscope.streaming.runner import start

SERVERS = "server string, last_seen timestamp, alerted boolean"
SILENCES = T.StructType([T.StructField("server", T.StringType()), T.StructField("last_seen", T.TimestampType()),
                         T.StructField("resumed_at", T.TimestampType()), T.StructField("log_date", T.DateType())])


def clock_ticks(spark: SparkSession) -> DataFrame:
    """A stream of the current time, one row a second."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select("timestamp")


def find_silences(seen: DataFrame, servers: DataFrame, limit_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Silences that ended or lasted when ``seen`` was read, and the servers afterwards.

    ``seen`` holds ``server`` and ``at``; rows without ``record`` only move the clock.  ``servers`` is
    the state before.  ``told`` marks silences that had an alert before.
    """
    # Rows of one slot are too close for a silence between them, so a busy server shrinks to a row per slot.
    slot = F.floor(F.unix_seconds("at") / limit_seconds)
    slots = seen.filter("record").groupBy("server", slot.alias("slot")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    known = servers.select("server", F.col("last_seen").alias("first"), F.col("last_seen").alias("last"), "alerted")
    slots = slots.select("server", "first", "last", F.lit(False).alias("alerted")).unionByName(known)
    clock = F.timestamp_micros(F.lit(seen.agg(F.max(F.unix_micros("at"))).first()[0]))

    order = Window.partitionBy("server").orderBy("first", "last", F.desc("alerted"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumns({"last_seen": F.max("last").over(before), "told": F.lag("alerted", 1, False).over(order)})

    def silent(until: Column, since: str) -> Column:
        return F.unix_micros(until) - F.unix_micros(since) > limit_seconds * 1_000_000
    ended = slots.filter(silent(F.col("first"), "last_seen")).select("server", "last_seen", F.col("first").alias("resumed_at"), "told")
    latest = (slots.groupBy("server").agg(F.max(F.struct("last", "alerted")).alias("now"))
              .select("server", F.col("now.last").alias("last_seen"), F.col("now.alerted").alias("told")))
    latest = latest.withColumn("open", F.coalesce(silent(clock, "last_seen"), F.lit(False)))
    lasting = latest.filter("open").select("server", "last_seen", F.lit(None).cast("timestamp").alias("resumed_at"), "told")
    return ended.unionByName(lasting), latest.select("server", "last_seen", (F.col("told") | F.col("open")).alias("alerted"))


def silence_alerts(records: DataFrame, root: str, sender: str, recipient: str, hours: float = 12,
                   ticks: DataFrame | None = None, trigger_seconds: float | None = 60.0) -> StreamingQuery:
    """Watch a stream of records (``server``, ``ingested_at``) for servers silent for more than ``hours``.

    The clock is the latest ``ingested_at`` of any server, or the latest ``timestamp`` of ``ticks``
    (``clock_ticks`` in production).  Writes one alert per silence to ``root/outbox`` and the silences to
    ``root/silences``, where the next record fills in ``resumed_at``.  Each batch starts from the servers
    as the batch before it left them, so a repeated batch gives the same alerts and replaces its own.
    """
    spark = records.sparkSession
    seen = records.select("server", F.col("ingested_at").alias("at"), F.lit(True).alias("record"))
    if ticks is not None:
        seen = seen.unionByName(ticks.select(F.lit(None).cast("string").alias("server"), F.col("timestamp").alias("at"),
                                             F.lit(False).alias("record")))

    def process(batch: DataFrame, batch_id: int) -> None:
        before = (spark.read.schema(SERVERS).parquet(f"{root}/servers/{batch_id - 1}") if batch_id
                  else spark.createDataFrame([], SERVERS))
        silences, servers = find_silences(batch, before, int(hours * 3600))
        silences = silences.persist()
        try:
            versions.upsert(silences.select("server", "last_seen", "resumed_at", utc_day(F.col("last_seen")).alias("log_date")),
                            f"{root}/silences", ["server", "last_seen"], "log_date")
            outbox.write_outbox(silence_mails(silences.filter("not told"), sender, recipient), f"{root}/outbox", batch_id)
            servers.write.mode("overwrite").parquet(f"{root}/servers/{batch_id}")
        finally:
            silences.unpersist()

    return start(seen, process, f"{root}/_checkpoint", trigger_seconds)


def silence_mails(silences: DataFrame, sender: str, recipient: str) -> DataFrame:
    """One outbox row per silence."""
    when = F.date_format("last_seen", "yyyy-MM-dd HH:mm:ss")
    body = F.concat(F.lit("Server: "), F.coalesce("server", F.lit("unknown")), F.lit("\nLast record: "), when, F.lit("\n"))
    return silences.select(F.lit(sender).alias("sender"), F.lit(recipient).alias("recipient"),
                           F.lit("Server stopped logging").alias("subject"), body.alias("body"))


def read_silences(spark: SparkSession, root: str) -> DataFrame:
    return versions.read(spark, f"{root}/silences", SILENCES, keys=["server", "last_seen"]).drop("log_date")
