"""Detection, documents and alerts over landed request records (``access_records``)."""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

from logscope.operators import documents as docs
from logscope.operators.codec import as_topic_messages
from logscope.operators.detect import threshold_anomalies as flag
from logscope.plans.sqltext import ANOMALY_SQL, event_time_sql, wall_clock_sql
from logscope.session import checkpoint_root, job_folder, materialize
from logscope.sinks import outbox, store
from logscope.sinks.messages import publish_to_folder, publish_to_kafka, read_message_folder, write_bulk_text
from logscope.sources.tables import read_table

# Ingestion time stamped on documents by the record jobs unless another is given;
# a fixed value keeps reruns repeatable.
DEFAULT_INGEST_TIME = "2025-04-07 00:00:00"
DEFAULT_SENDER = "monitor@example.com"
DEFAULT_RECIPIENT = "oncall@example.com"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_records")


def threshold_anomalies(spark: SparkSession, data_dir: str, size_limit: int = 100000,
                        time_limit: int = 100000) -> DataFrame:
    """Records over the size or response-time limit, all columns unchanged."""
    return flag(_records(spark, data_dir), size_limit, time_limit)


def with_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's log time as wall clock (``logDateTime``) and instant (``eventTime``)."""
    return docs.with_log_time(_records(spark, data_dir), keep=("record_id",))


def anomaly_documents(spark: SparkSession, data_dir: str,
                      ingest_time: str = DEFAULT_INGEST_TIME) -> DataFrame:
    """The stored document of each threshold anomaly, keyed by record_id."""
    return docs.anomaly_documents(flag(_records(spark, data_dir)), ingest_time, keep=("record_id",))


def render_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert subject and body of each threshold anomaly, keyed by record_id."""
    return docs.render_alerts(flag(_records(spark, data_dir)), keep=("record_id",))


def find_anomalies(spark: SparkSession, data_dir: str, ip_address: str = "198.51.100.23",
                   limit: int = 10, ingest_time: str = DEFAULT_INGEST_TIME) -> DataFrame:
    """The first ``limit`` anomaly documents of one client address, by log time."""
    documents = anomaly_documents(spark, data_dir, ingest_time)
    return store.find_anomalies(documents, ip_address, limit, tiebreak=("record_id",))


def publish_messages(spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish every record as a keyless JSON message to topic 'logs'.

    With a broker the messages go to Kafka and are returned as sent; offline they
    are landed in a message folder and read back from it.
    """
    messages = as_topic_messages(_records(spark, data_dir))
    if bootstrap_servers:
        publish_to_kafka(messages, bootstrap_servers)
        return messages
    folder = job_folder(spark, "messages")
    publish_to_folder(messages, folder, batch_id=0)
    return read_message_folder(spark, folder)


def export_index_bulk(spark: SparkSession, data_dir: str,
                      ingest_time: str = DEFAULT_INGEST_TIME) -> DataFrame:
    """Bulk-index text for the anomaly documents: an action line and a document line each.

    The lines are also written as newline-delimited text files.
    """
    documents = anomaly_documents(spark, data_dir, ingest_time)
    lines = docs.bulk_index_lines(documents, keep=("record_id",))
    write_bulk_text(lines, job_folder(spark, "bulk"))
    return lines


def write_anomaly_store(spark: SparkSession, data_dir: str,
                        ingest_time: str = DEFAULT_INGEST_TIME) -> DataFrame:
    """Store the anomaly documents as one batch; returns the store content with ``log_date``."""
    path = job_folder(spark, "anomaly-store")
    documents = docs.anomaly_documents(flag(_records(spark, data_dir)), ingest_time)
    store.write_anomaly_store(documents, path, batch_id=0)
    return store.read_anomaly_store(spark, path).drop("batch_id")


def alert_outbox(spark: SparkSession, data_dir: str, sender: str = DEFAULT_SENDER,
                 recipient: str = DEFAULT_RECIPIENT, ingest_time: str = DEFAULT_INGEST_TIME) -> DataFrame:
    """Store the anomaly documents, then write one alert per anomaly to the outbox."""
    root = job_folder(spark, "alerts")
    anomalies = flag(_records(spark, data_dir))
    store.write_anomaly_store(docs.anomaly_documents(anomalies, ingest_time), f"{root}/store", batch_id=0)
    outbox.write_outbox(outbox.alert_rows(anomalies, sender, recipient), f"{root}/outbox", batch_id=0)
    return spark.read.parquet(f"{root}/outbox").select("sender", "recipient", "subject", "body")


def deliver_alerts(spark: SparkSession, data_dir: str, sender: str = DEFAULT_SENDER,
                   recipient: str = DEFAULT_RECIPIENT) -> DataFrame:
    """Deliver the outbox alerts into a mail pickup folder; one receipt per alert.

    The alerts are sent while the receipts are written, so reading the receipts sends nothing.
    """
    root = job_folder(spark, "delivery")
    alerts = outbox.alert_rows(flag(_records(spark, data_dir)), sender, recipient)
    outbox.write_outbox(alerts, f"{root}/outbox", batch_id=0)
    pending = spark.read.parquet(f"{root}/outbox")
    return materialize(outbox.deliver_alerts(pending, outbox.PickupFolderSender(f"{root}/pickup")), "receipts")


def create_anomaly_store(spark: SparkSession, data_dir: str, name: str = "serveranomalies",
                         ingest_time: str = DEFAULT_INGEST_TIME) -> DataFrame:
    """Create the store table in the catalog if absent and store the anomalies of the records in it.

    Each ``data_dir`` is a batch of its own, numbered by a checksum of its name: storing it
    again replaces its documents and leaves those of other folders.  Returns the batch.
    """
    store.create_anomaly_store(spark, name, f"{checkpoint_root(spark)}/logscope/stores/{name}")
    documents = docs.anomaly_documents(flag(_records(spark, data_dir)), ingest_time)
    return store.add_to_anomaly_store(documents, name, zlib.crc32(data_dir.rstrip("/").encode()))


def drop_anomaly_store(spark: SparkSession, data_dir: str, ingest_time: str = DEFAULT_INGEST_TIME) -> DataFrame:
    """Fill a temporary store with the records' anomalies, then drop it with its files.

    The store is a managed table with a new name, so no other store is touched.  Returns one
    row: the table name, whether it existed, its document count before the drop, and whether
    the catalog still lists it.
    """
    name = f"serveranomalies_{uuid.uuid4().hex[:12]}"
    store.create_anomaly_store(spark, name)
    documents = docs.anomaly_documents(flag(_records(spark, data_dir)), ingest_time)
    stored = store.add_to_anomaly_store(documents, name, batch_id=0).count()
    existed = store.drop_anomaly_store(spark, name)
    return spark.createDataFrame([(name, existed, stored, spark.catalog.tableExists(name))],
                                 "table string, existed boolean, documents long, exists_now boolean")


# Reference SQL (DuckDB over the landed tables) for the jobs above.
THRESHOLD_ANOMALIES_SQL = f"SELECT * FROM access_records WHERE {ANOMALY_SQL}"

WITH_LOG_TIME_SQL = f"""
SELECT record_id, {wall_clock_sql()} AS logDateTime, {event_time_sql()} AS eventTime FROM access_records
"""

ANOMALY_DOCUMENTS_SQL = f"""
SELECT record_id, ipAddress, {wall_clock_sql()} AS logDateTime, TIMESTAMP '{DEFAULT_INGEST_TIME}' AS timeStamp,
       request, endpoint, protocol, status, bytes, referrer, userAgent, responseTime
FROM access_records WHERE {ANOMALY_SQL}
"""

RENDER_ALERTS_SQL = f"""
SELECT record_id, 'Anomaly Detected' AS subject,
       'An anomaly has been detected: '
       || 'IP Address: ' || coalesce(ipAddress, 'null') || chr(10)
       || 'Time Stamp: ' || coalesce(dateTime, 'null') || chr(10)
       || 'Request: ' || coalesce(request, 'null') || chr(10)
       || 'Endpoint: ' || coalesce(endpoint, 'null') || chr(10)
       || 'Protocol: ' || coalesce(protocol, 'null') || chr(10)
       || 'Status: ' || coalesce(CAST(status AS VARCHAR), 'null') || chr(10)
       || 'Bytes: ' || coalesce(CAST(bytes AS VARCHAR), 'null') || chr(10)
       || 'Referrer: ' || coalesce(referrer, 'null') || chr(10)
       || 'User Agent: ' || coalesce(userAgent, 'null') || chr(10)
       || 'Response Time: ' || coalesce(CAST(responseTime AS VARCHAR), 'null') || chr(10) || chr(10) AS body
FROM access_records WHERE {ANOMALY_SQL}
"""

FIND_ANOMALIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY logDateTime ASC NULLS LAST, record_id) AS INTEGER) AS rank, *
FROM ({ANOMALY_DOCUMENTS_SQL}) WHERE ipAddress = '198.51.100.23'
ORDER BY logDateTime ASC NULLS LAST, record_id LIMIT 10
"""

WRITE_ANOMALY_STORE_SQL = f"""
SELECT ipAddress, logDateTime, timeStamp, request, endpoint, protocol, status, bytes, referrer, userAgent,
       responseTime, CAST(logDateTime AS DATE) AS log_date
FROM ({ANOMALY_DOCUMENTS_SQL})
"""

ALERT_OUTBOX_SQL = f"""
SELECT '{DEFAULT_SENDER}' AS sender, '{DEFAULT_RECIPIENT}' AS recipient, subject, body FROM ({RENDER_ALERTS_SQL})
"""
