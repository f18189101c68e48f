"""Streaming ingest and landing jobs.

* Log files as they land: parsed records partitioned by log date, rejects to a
  quarantine table, and (for the producer) JSON messages to the topic.
* The topic as it arrives: typed records partitioned by log date, exactly once
  per coordinate, or anomaly documents merged by coordinate.
* Landed records merged by id into a table partitioned by log date.

The file source remembers processed files in its checkpoint, so a restart reads
no file twice; outputs are written per batch with dynamic partition overwrite,
so a replayed batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logscope.functions.grammar import ACCESS_LINE_PATTERN
from logscope.functions.logtime import event_instant, utc_day
from logscope.operators.codec import as_topic_messages, classify_messages, decode_messages
from logscope.operators.detect import anomaly_flag
from logscope.operators.documents import anomaly_documents
from logscope.operators.parse import classify_lines
from logscope.schema import RECORD_COLUMNS
from logscope.sinks import store, versions
from logscope.sinks.messages import publish_to_folder, publish_to_kafka
from logscope.sinks.tables import write_batch
from logscope.sources.logfiles import lines_of_batch
from logscope.sources.tables import spread
from logscope.streaming.coordinates import first_deliveries
from logscope.streaming.runner import start


def with_log_date(df: DataFrame) -> DataFrame:
    """Add ``log_date``: the UTC date of the event instant, null when unreadable."""
    return df.withColumn("log_date", utc_day(event_instant(F.col("dateTime"))))


def _split_lines(lines: DataFrame, pattern: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    classified = classify_lines(spread(lines), pattern=pattern).persist()
    parsed = classified.filter(F.col("accepted")).select("file", "line_no", *RECORD_COLUMNS)
    rejected = classified.filter(~F.col("accepted")).select("file", "line_no", "value", "reason")
    return classified, parsed, rejected


def log_file_ingest(files: DataFrame, root: str, trigger_seconds: float | None = 60.0,
                    pattern: str = ACCESS_LINE_PATTERN) -> StreamingQuery:
    """Parse log-file lines as files land, by the line grammar ``pattern``.

    Writes ``records`` (partitioned by batch and log_date) and ``quarantine``
    (rejected lines with their reason) under ``root``.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = lines_of_batch(batch)
        if lines is None:
            return
        classified, parsed, rejected = _split_lines(lines, pattern)
        try:
            write_batch(with_log_date(parsed), f"{root}/records", batch_id, ["log_date"])
            write_batch(rejected, f"{root}/quarantine", batch_id)
        finally:
            classified.unpersist()

    return start(files, process, f"{root}/_checkpoint", trigger_seconds)


def log_file_producer(files: DataFrame, root: str, bootstrap_servers: str | None = None,
                      topic: str = "logs", trigger_seconds: float | None = 60.0,
                      pattern: str = ACCESS_LINE_PATTERN) -> StreamingQuery:
    """The producer: parse landing log files and publish every record as a message.

    Rejected lines go to ``root/quarantine``.  Messages go to the broker, or
    offline to ``root/messages``; a replayed batch rewrites its own messages
    there (a broker receives them at least once).
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = lines_of_batch(batch)
        if lines is None:
            return
        classified, parsed, rejected = _split_lines(lines, pattern)
        try:
            write_batch(rejected, f"{root}/quarantine", batch_id)
            messages = as_topic_messages(parsed, topic)
            if bootstrap_servers:
                publish_to_kafka(messages, bootstrap_servers)
            else:
                publish_to_folder(messages, f"{root}/messages", batch_id)
        finally:
            classified.unpersist()

    return start(files, process, f"{root}/_checkpoint", trigger_seconds)


def message_landing(messages: DataFrame, root: str, trigger_seconds: float | None = 1.0) -> StreamingQuery:
    """Land the topic as typed records, once per coordinate, partitioned by log date.

    Writes ``records`` (partitioned by batch and log_date) and ``quarantine``.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(batch, f"{root}/seen", batch_id)
        classified = classify_messages(spread(fresh)).persist()
        try:
            if classified.isEmpty():
                return
            valid = classified.filter(F.col("valid")).select("partition", "offset", "timestamp", *RECORD_COLUMNS)
            write_batch(with_log_date(valid), f"{root}/records", batch_id, ["log_date"])
            rejects = classified.filter(~F.col("valid")).select("partition", "offset", "timestamp", "value", "reason")
            write_batch(rejects, f"{root}/quarantine", batch_id)
        finally:
            classified.unpersist()

    return start(messages, process, f"{root}/_checkpoint", trigger_seconds)


def anomaly_upsert(messages: DataFrame, root: str, trigger_seconds: float | None = 1.0) -> StreamingQuery:
    """Merge each batch's anomaly documents into ``root/store`` keyed by (partition, offset).

    Replays and reruns overwrite their own rows; ``timeStamp`` is the time of
    the latest write.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        anomalies = decode_messages(spread(batch), keep=("partition", "offset")).filter(anomaly_flag())
        documents = anomaly_documents(anomalies, keep=("partition", "offset"))
        store.upsert_anomaly_store(documents, f"{root}/store")

    return start(messages, process, f"{root}/_checkpoint", trigger_seconds)


def record_merge(records: DataFrame, root: str, trigger_seconds: float | None = 60.0) -> StreamingQuery:
    """Merge landed records by ``record_id`` into ``root/records``, partitioned by log date.

    Within a batch the latest ``ingested_at`` wins, and a later batch wins over an earlier one, so
    a rerun changes nothing.  A batch writes only its own rows; ``versions.compact`` folds them in.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        versions.upsert(with_log_date(spread(batch)), f"{root}/records", ["record_id"], "ingested_at")

    return start(records, process, f"{root}/_checkpoint", trigger_seconds)
