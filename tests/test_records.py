"""Jobs that write stores, alerts, messages and quarantine tables, on small invented records."""

import json
import os
from urllib.parse import urlparse

import pytest
from logscope.plans import capacity, lines, records, topic
from logscope.session import checkpoint_root
from logscope.sinks import store

RECORDS = ("record_id long, ingested_at timestamp, server string, ipAddress string, dateTime string, request string, "
           "endpoint string, protocol string, status int, bytes int, referrer string, userAgent string, responseTime int")


def _record(i, size, time, day=3):
    return (i, None, "web-a01", f"192.0.2.{i}", f"0{day}/Mar/2024:08:00:00 +0000", "GET", f"/item/{i}", "HTTP/1.1",
            200, size, None, "agent", time)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Two folders of landed records, with the ids of the large or slow ones."""
    out = {}
    for rows, flagged in [([_record(1, 100001, 5), _record(2, 7, 5), _record(3, None, 100001, day=4)], {1, 3}),
                          ([_record(4, 5, 5), _record(5, 200000, None)], {5})]:
        folder = str(tmp_path_factory.mktemp("landed"))
        spark.createDataFrame(rows, RECORDS).write.parquet(f"{folder}/access_records.parquet")
        out[folder] = flagged
    return out


def _addresses(df):
    return sorted(r["ipAddress"] for r in df.select("ipAddress").collect())


def test_each_folder_is_a_batch_of_the_store(spark, folders):
    for folder, flagged in [*folders.items(), *folders.items()]:
        stored = records.create_anomaly_store(spark, folder, name="anomalies_of_test")
        assert _addresses(stored) == [f"192.0.2.{i}" for i in sorted(flagged)]
    assert spark.table("anomalies_of_test").count() == 3


def test_smaller_rewrite_leaves_no_old_documents(spark, folders):
    store.create_anomaly_store(spark, "rewritten_of_test", f"{checkpoint_root(spark)}/rewritten_of_test")
    found = records.anomaly_documents(spark, next(iter(folders)))
    assert store.add_to_anomaly_store(found, "rewritten_of_test", 0).count() == 2
    store.add_to_anomaly_store(found, "rewritten_of_test", 1)
    assert _addresses(store.add_to_anomaly_store(found.filter("record_id = 3"), "rewritten_of_test", 0)) == ["192.0.2.3"]
    assert store.add_to_anomaly_store(found.filter("false"), "rewritten_of_test", 0).count() == 0
    assert spark.table("rewritten_of_test").count() == 2


def test_dropped_store_leaves_no_files(spark, folders):
    warehouse = urlparse(spark.conf.get("spark.sql.warehouse.dir")).path
    row = records.drop_anomaly_store(spark, next(iter(folders))).collect()[0]
    assert (row["existed"], row["documents"], row["exists_now"]) == (True, 2, False)
    assert not os.path.exists(os.path.join(warehouse, row["table"]))


def _mails(spark):
    root = urlparse(checkpoint_root(spark)).path
    return sum(name.endswith(".eml") for _, _, names in os.walk(root) for name in names)


def test_reading_receipts_sends_nothing(spark, folders):
    before = _mails(spark)
    receipts = records.deliver_alerts(spark, next(iter(folders)))
    assert receipts.count() == 2 and all(r["delivered"] for r in receipts.collect())
    assert _mails(spark) == before + 2


def test_published_messages_hold_every_record(spark, folders):
    rows = records.publish_messages(spark, next(iter(folders))).collect()
    assert {(r["topic"], r["key"]) for r in rows} == {("logs", None)}
    values = sorted((json.loads(r["value"]) for r in rows), key=lambda v: v["ipAddress"])
    assert [v["bytes"] for v in values] == [100001, 7, None]
    assert values[1] == {"ipAddress": "192.0.2.2", "dateTime": "03/Mar/2024:08:00:00 +0000", "request": "GET",
                         "endpoint": "/item/2", "protocol": "HTTP/1.1", "status": 200, "bytes": 7, "referrer": None,
                         "userAgent": "agent", "responseTime": 5}


def test_rejects_and_warnings_are_written(spark, folders, tmp_path):
    landed = str(tmp_path / "landed")
    spark.createDataFrame([("f", 1, "no log line"), ("f", 2, "no log line"), ("f", 3, "")],
                          "file string, line_no long, value string").write.parquet(f"{landed}/log_lines.parquet")
    spark.createDataFrame([("logs", 0, 1, None, None, "ping"), ("logs", 0, 1, None, None, "ping"),
                           ("other", 0, 2, None, None, "ping")],
                          "topic string, partition int, offset long, timestamp timestamp, key string, value string"
                          ).write.parquet(f"{landed}/log_messages.parquet")
    lines.rejected_lines(spark, landed, quarantine=f"{tmp_path}/lines")
    stored = spark.read.parquet(f"{tmp_path}/lines").orderBy("line_no").collect()
    assert [tuple(r) for r in stored] == [("f", 1, "no log line", "format"), ("f", 2, "no log line", "format"),
                                          ("f", 3, "", "format")]
    topic.rejected_messages(spark, landed, quarantine=f"{tmp_path}/messages")
    assert [tuple(r)[:3] for r in spark.read.parquet(f"{tmp_path}/messages").collect()] == [(0, 1, "ping")]
    capacity.load_warnings(spark, next(iter(folders)), capacity=2, alerts=f"{tmp_path}/alerts")
    assert [(r["requests"], r["reason"]) for r in spark.read.parquet(f"{tmp_path}/alerts").collect()] == [(2, "current")]
