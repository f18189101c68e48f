"""Streaming jobs equal their batch counterparts, and restarts or replays add nothing."""

import datetime as dt
import json
from logscope.operators.traffic import windowed_traffic, with_event_time
from logscope.schema import MESSAGE_SCHEMA
from logscope.sinks.tables import write_batch
from logscope.sources.tables import stream_table
from logscope.streaming import metrics

RECORD = {"ipAddress": "10.0.0.1", "dateTime": "06/Jan/2025:10:00:00 +0000", "request": "GET",
          "endpoint": "/a", "protocol": "HTTP/1.1", "status": 200, "bytes": 5, "referrer": "-",
          "userAgent": "UA", "responseTime": 7}


def _msg(offset, minute, **fields):
    ts = dt.datetime(2025, 1, 6, 10) + dt.timedelta(minutes=minute)
    return ("logs", 0, offset, ts, None, json.dumps(dict(RECORD, **fields)))


def _land(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_metrics_stream_equals_batch(spark, sf0001, tmp_path):
    root = str(tmp_path / "metrics")
    metrics.traffic_stream(stream_table(spark, sf0001, "access_records"), root, None).awaitTermination()
    streamed = metrics.read_windows(spark, root, metrics.TRAFFIC)
    batch = windowed_traffic(with_event_time(spark.read.parquet(f"{sf0001}/access_records.parquet")), p95=None)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(streamed.columns).collect()))


def test_metrics_table_holds_one_row_per_window(spark, tmp_path):
    records, root = str(tmp_path / "records"), str(tmp_path / "metrics")
    for minute in (5, 20, 50):
        row = dict(RECORD, dateTime=f"06/Jan/2025:10:{minute:02d}:00 +0000")
        spark.createDataFrame([tuple(row.values())], ", ".join(f"{k} {'int' if isinstance(v, int) else 'string'}" for k, v in row.items())) \
            .coalesce(1).write.mode("append").parquet(f"{records}/access_records.parquet")
        stream = spark.readStream.schema(spark.read.parquet(f"{records}/access_records.parquet").schema).parquet(f"{records}/*")
        metrics.traffic_stream(stream, root, None).awaitTermination()
    assert [r.requests for r in metrics.read_windows(spark, root, metrics.TRAFFIC).collect()] == [3]


def test_replayed_batch_replaces_its_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch(df, path, 7)
    write_batch(df, path, 7)
    write_batch(df.limit(1), path, 8)
    assert spark.read.parquet(path).count() == 3
