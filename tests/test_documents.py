"""Thresholds, log-time reading, documents, alerts and bulk lines."""

import datetime as dt
import json

from pyspark.sql import functions as F

from logscope.operators.detect import threshold_anomalies
from logscope.operators.documents import anomaly_documents, bulk_index_lines, render_alerts, with_log_time
from logscope.sinks.outbox import deliver_alerts


def _records(spark, rows):
    return spark.createDataFrame(rows, "id int, status int, bytes int, responseTime int")


def test_threshold_cases(spark):
    rows = [(1, 200, 100000, 100000), (2, 200, 100001, 0), (3, 200, 0, 100001), (4, 200, 100001, 100001),
            (5, 500, 0, 0), (6, 200, None, 100001), (7, 200, None, 5), (8, 200, None, None)]
    flagged = sorted(r["id"] for r in threshold_anomalies(_records(spark, rows)).collect())
    assert flagged == [2, 3, 4, 6]


def test_threshold_accepts_long_columns(spark):
    df = spark.createDataFrame([(1, 100001), (2, 5)], "bytes long, responseTime long")
    assert threshold_anomalies(df).count() == 1


def test_log_time_cases(spark):
    cases = [
        ("19/Aug/2024:07:45:10 +0530", dt.datetime(2024, 8, 19, 7, 45, 10), dt.datetime(2024, 8, 19, 2, 15, 10)),
        ("19/aug/2024:07:45:10 +0530", dt.datetime(2024, 8, 19, 7, 45, 10), dt.datetime(2024, 8, 19, 2, 15, 10)),
        ("19/Aug/2024:07:45:10 -0500", dt.datetime(2024, 8, 19, 7, 45, 10), dt.datetime(2024, 8, 19, 12, 45, 10)),
        ("31/Apr/2023:12:00:00 +0000", None, None),
        ("19/Foo/2024:07:45:10 +0530", None, None),
        ("19/August/2024:07:45:10 +0000", None, None),
        ("19/Aug/2024:24:00:00 +0000", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, dateTime string")
    got = {r["i"]: r for r in with_log_time(df).collect()}
    for i, (_, wall, instant) in enumerate(cases):
        assert got[i]["logDateTime"] == wall
        assert got[i]["eventTime"] == instant


def test_log_time_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("19/Aug/2024:07:45:10 +0530",)], "dateTime string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = with_log_time(df).select("logDateTime", F.unix_seconds("eventTime").alias("s")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["logDateTime"] == dt.datetime(2024, 8, 19, 7, 45, 10)
    assert row["s"] == int(dt.datetime(2024, 8, 19, 2, 15, 10, tzinfo=dt.timezone.utc).timestamp())


FIELDS = "ipAddress string, dateTime string, request string, endpoint string, protocol string, " \
         "status int, bytes int, referrer string, userAgent string, responseTime int"


def test_alert_text(spark):
    row = ("198.51.100.7", "14/Feb/2024:21:05:09 +0100", "GET", "/reports/42.csv", "HTTP/1.1", 200, 734512, "-",
           None, 120450)
    out = render_alerts(spark.createDataFrame([row], FIELDS)).collect()[0]
    assert out["subject"] == "Anomaly Detected"
    assert out["body"] == ("An anomaly has been detected: IP Address: 198.51.100.7\n"
                           "Time Stamp: 14/Feb/2024:21:05:09 +0100\nRequest: GET\nEndpoint: /reports/42.csv\n"
                           "Protocol: HTTP/1.1\nStatus: 200\nBytes: 734512\nReferrer: -\n"
                           "User Agent: null\nResponse Time: 120450\n\n")


def test_documents_and_bulk_lines(spark):
    row = ("198.51.100.7", "14/Feb/2024:21:05:09 +0100", "GET", "/reports/42.csv", "HTTP/1.1", 200, 734512, None,
           "UA", None)
    docs = anomaly_documents(spark.createDataFrame([row], FIELDS), "2025-04-07 00:00:00")
    d = docs.collect()[0]
    assert docs.columns == ["ipAddress", "logDateTime", "timeStamp", "request", "endpoint", "protocol",
                            "status", "bytes", "referrer", "userAgent", "responseTime"]
    assert d["logDateTime"] == dt.datetime(2024, 2, 14, 21, 5, 9) and d["timeStamp"] == dt.datetime(2025, 4, 7)
    lines = bulk_index_lines(docs).collect()
    assert json.loads(lines[0]["value"]) == {"index": {"_index": "serveranomalies"}}
    body = json.loads(lines[1]["value"])
    assert list(body) == docs.columns
    assert body["logDateTime"] == "2024-02-14T21:05:09" and body["referrer"] is None


def test_alerts_of_one_file_are_sent_by_all_cores(spark):
    alerts = spark.range(40).selectExpr("'a@example.com' AS sender", "'b@example.com' AS recipient", "'s' AS subject",
                                        "cast(id AS string) AS body").coalesce(1)
    receipts = deliver_alerts(alerts, lambda *alert: None)
    assert receipts.select(F.spark_partition_id()).distinct().count() > 1
    assert receipts.filter("delivered").count() == 40
