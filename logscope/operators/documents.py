"""Anomaly documents, alert texts and bulk-index lines built from records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.functions.logtime import event_instant, wall_clock
from logscope.schema import DOCUMENT_COLUMNS

ALERT_SUBJECT = "Anomaly Detected"
# Alert body: an opening phrase, then one "Label: value" line per record field.
ALERT_OPENING = "An anomaly has been detected: "
ALERT_LABELS = [
    ("IP Address", "ipAddress"),
    ("Time Stamp", "dateTime"),
    ("Request", "request"),
    ("Endpoint", "endpoint"),
    ("Protocol", "protocol"),
    ("Status", "status"),
    ("Bytes", "bytes"),
    ("Referrer", "referrer"),
    ("User Agent", "userAgent"),
    ("Response Time", "responseTime"),
]
INDEX_NAME = "serveranomalies"


def with_log_time(df: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``logDateTime`` (wall clock, zoneless) and ``eventTime`` (instant).

    Both are null together when ``dateTime`` cannot be read.  With ``keep`` only
    those columns are carried along.
    """
    cols = [F.col(c) for c in keep] if keep is not None else [F.col("*")]
    return df.select(*cols, wall_clock(F.col("dateTime")).alias("logDateTime"),
                     event_instant(F.col("dateTime")).alias("eventTime"))


def document_columns(ingest_time: Column) -> list[Column]:
    """The stored document fields, in order, for a record row."""
    cols = []
    for name in DOCUMENT_COLUMNS:
        if name == "logDateTime":
            cols.append(wall_clock(F.col("dateTime")).alias(name))
        elif name == "timeStamp":
            cols.append(ingest_time.cast("timestamp_ntz").alias(name))
        else:
            cols.append(F.col(name))
    return cols


def anomaly_documents(anomalies: DataFrame, ingest_time: Column | str | None = None,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """One document per anomaly: ``dateTime`` replaced by ``logDateTime`` and
    the ingestion time ``timeStamp``.

    ``ingest_time`` defaults to the local time when the query runs (fixed for the
    whole query or micro-batch); pass a value to make the output repeatable.
    """
    if ingest_time is None:
        t = F.localtimestamp()
    elif isinstance(ingest_time, str):
        t = F.lit(ingest_time).cast("timestamp_ntz")
    else:
        t = ingest_time
    return anomalies.select(*keep, *document_columns(t))


def alert_body() -> Column:
    """The plain-text alert body; a null value prints as 'null'."""
    template = ALERT_OPENING + "".join(f"{label}: %s\n" for label, _ in ALERT_LABELS) + "\n"
    return F.format_string(template, *[F.col(c) for _, c in ALERT_LABELS])


def render_alerts(anomalies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Subject and body of the e-mail alert for each anomaly."""
    return anomalies.select(*keep, F.lit(ALERT_SUBJECT).alias("subject"), alert_body().alias("body"))


def bulk_index_lines(documents: DataFrame, index: str = INDEX_NAME,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Two bulk-index lines per document: the action, then the document as JSON.

    Times are written as ``yyyy-MM-ddTHH:mm:ss`` without zone; nulls as JSON null.
    """
    action = '{"index":{"_index":"%s"}}' % index
    fields = []
    for name in DOCUMENT_COLUMNS:
        if name in ("logDateTime", "timeStamp"):
            fields.append(F.date_format(F.col(name), "yyyy-MM-dd'T'HH:mm:ss").alias(name))
        else:
            fields.append(F.col(name))
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    pair = F.array(F.struct(F.lit(1).alias("line"), F.lit(action).alias("value")),
                   F.struct(F.lit(2).alias("line"), doc.alias("value")))
    return documents.select(*keep, F.inline(pair))
