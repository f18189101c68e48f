"""Column layouts shared by the jobs.

The request record keeps the ten fields of the access-log line, in line order;
their names and order are also the key order of the JSON message format.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten request fields, in line order, with their Spark types.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("ipAddress", T.StringType()),
    ("dateTime", T.StringType()),
    ("request", T.StringType()),
    ("endpoint", T.StringType()),
    ("protocol", T.StringType()),
    ("status", T.IntegerType()),
    ("bytes", T.IntegerType()),
    ("referrer", T.StringType()),
    ("userAgent", T.StringType()),
    ("responseTime", T.IntegerType()),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]
TEXT_FIELDS = [name for name, t in RECORD_FIELDS if isinstance(t, T.StringType)]
INT_FIELDS = [name for name, t in RECORD_FIELDS if isinstance(t, T.IntegerType)]

# Stored anomaly document: dateTime is replaced by the parsed wall clock
# (logDateTime) and the ingestion time (timeStamp).
DOCUMENT_COLUMNS = ["ipAddress", "logDateTime", "timeStamp", "request", "endpoint",
                    "protocol", "status", "bytes", "referrer", "userAgent", "responseTime"]
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("ipAddress", T.StringType()),
    T.StructField("logDateTime", T.TimestampNTZType()),
    T.StructField("timeStamp", T.TimestampNTZType()),
    T.StructField("request", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.IntegerType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("responseTime", T.IntegerType()),
])

# A landed broker record of the message topic.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# A landed request record with the UTC date of its log time.
LANDED_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType()), T.StructField("ingested_at", T.TimestampType()),
     T.StructField("server", T.StringType())]
    + [T.StructField(n, t) for n, t in RECORD_FIELDS] + [T.StructField("log_date", T.DateType())])
