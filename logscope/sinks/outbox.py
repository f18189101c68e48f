"""The e-mail alert outbox and its delivery.

Alerts are written to the outbox per batch, after the batch's documents are
stored; a replayed batch replaces its own outbox rows.  Delivery runs on the
executors, one partition at a time, through a sender the caller supplies, and is
at least once: a retried task may send an alert again.
"""

from __future__ import annotations

import uuid
from email.message import EmailMessage
from typing import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.operators.documents import render_alerts
from logscope.sinks.tables import path_exists, write_batch
from logscope.workers import ship_with_tasks


def alert_rows(anomalies: DataFrame, sender: str, recipient: str) -> DataFrame:
    """One outbox row per anomaly: sender, recipient, subject, body.  No de-duplication."""
    alerts = render_alerts(anomalies)
    return alerts.select(F.lit(sender).alias("sender"), F.lit(recipient).alias("recipient"),
                         "subject", "body")


def write_outbox(alerts: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of alerts; rewriting the batch replaces its rows."""
    write_batch(alerts.select("sender", "recipient", "subject", "body"), path, batch_id)


def add_incident_alerts(incidents: DataFrame, path: str, sender: str, recipient: str) -> None:
    """Append one alert per incident (``server``, ``started_at``) that has none in the outbox at ``path``."""
    when = F.date_format("started_at", "yyyy-MM-dd HH:mm:ss")
    body = F.concat(F.lit("Server: "), F.coalesce("server", F.lit("unknown")), F.lit("\nFirst anomaly: "), when,
                    F.lit("\nAnomalies: "), F.col("anomalies").cast("string"),
                    F.lit("\nClients: "), F.col("clients").cast("string"),
                    F.lit("\nSlowest record: "), F.col("worst_record_id").cast("string"), F.lit("\n"))
    alerts = incidents.select("server", "started_at", F.lit(sender).alias("sender"), F.lit(recipient).alias("recipient"),
                              F.lit("Anomaly incident").alias("subject"), body.alias("body"))
    if path_exists(incidents.sparkSession, path):
        told = incidents.sparkSession.read.parquet(path).select(F.col("server").alias("of"), F.col("started_at").alias("at"))
        alerts = alerts.join(told, F.col("server").eqNullSafe(F.col("of")) & (F.col("started_at") == F.col("at")), "left_anti")
    alerts.write.mode("append").parquet(path)


class PickupFolderSender:
    """Delivers each alert as an RFC 5322 message file in a pickup folder.

    Mail servers that watch a pickup folder send such files on; without one the
    folder is an inspectable record of what would have been sent.  The folder is a path or
    URI of a file system that all executors share.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.place: tuple[fs.FileSystem, str] | None = None

    def __call__(self, sender: str, recipient: str, subject: str, body: str) -> None:
        msg = EmailMessage()
        msg["From"] = sender
        msg["To"] = recipient
        msg["Subject"] = subject
        msg.set_content(body)
        if self.place is None:
            files, folder = fs.FileSystem.from_uri(self.folder)
            files.create_dir(folder, recursive=True)
            self.place = files, folder
        files, folder = self.place
        with files.open_output_stream(f"{folder}/{uuid.uuid4().hex}.eml") as out:
            out.write(bytes(msg))


RECEIPT_SCHEMA = "sender string, recipient string, subject string, delivered boolean, error string"


def deliver_alerts(outbox: DataFrame, send: Callable[[str, str, str, str], None]) -> DataFrame:
    """Send every outbox alert through ``send``; returns one receipt per alert.

    ``send(sender, recipient, subject, body)`` runs on the executors and must be
    picklable.  A failure is recorded in the receipt instead of failing the job.
    Alerts are dealt evenly to all cores, since sending takes far longer than reading.
    """

    ship_with_tasks()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            delivered, errors = [], []
            for row in pdf.itertuples(index=False):
                try:
                    send(row.sender, row.recipient, row.subject, row.body)
                    delivered.append(True)
                    errors.append(None)
                except Exception as exc:
                    delivered.append(False)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"sender": pdf["sender"], "recipient": pdf["recipient"],
                                "subject": pdf["subject"], "delivered": delivered, "error": errors})

    alerts = outbox.select("sender", "recipient", "subject", "body")
    parts = max(alerts.rdd.getNumPartitions(), alerts.sparkSession.sparkContext.defaultParallelism)
    return alerts.repartition(parts).mapInPandas(run, RECEIPT_SCHEMA)
