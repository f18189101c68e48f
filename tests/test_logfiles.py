"""Folders of log files read as lines, in batch and as a stream."""

import os

from logscope.operators.parse import parse_access_logs
from logscope.sources.logfiles import read_log_files, stream_log_files
from logscope.streaming import landing

# An invented request.
GOOD = '203.0.113.77 - - [03/Sep/2024:21:47:06 +0100] "DELETE /carts/8 HTTP/2.0" 404 917 "-" "till/3.2" 318'
FILES = {
    "logs/2025-01-06/web-a01/access-00.log": [GOOD, "", "   ", GOOD + "\r", "  " + GOOD, "junk \x7f"],
    "logs/2025-01-07/web-a01/access-00.log": [GOOD.replace("03/Sep", "04/Sep"), GOOD],
    "logs/2025-01-07/api-c01/access-00.log": [],
}


def _write(folder, final_newline=True):
    for name, lines in FILES.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        text = "\n".join(lines) + ("\n" if lines and final_newline else "")
        with open(path, "wb") as out:
            out.write(text.encode("utf-8"))


def _expected():
    return sorted((f, i + 1, v) for f, lines in FILES.items() for i, v in enumerate(lines))


def test_batch_read_keeps_every_line(spark, tmp_path):
    _write(str(tmp_path))
    got = sorted(tuple(r) for r in read_log_files(spark, str(tmp_path)).collect())
    assert got == _expected()


def test_last_line_without_newline(spark, tmp_path):
    _write(str(tmp_path), final_newline=False)
    got = sorted(tuple(r) for r in read_log_files(spark, str(tmp_path)).collect())
    assert got == _expected()


def test_stream_ingest_equals_batch_and_restart_adds_nothing(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    _write(folder)
    for _ in range(2):
        landing.log_file_ingest(stream_log_files(spark, folder), root, None).awaitTermination()
    records = spark.read.parquet(f"{root}/records").drop("batch_id", "log_date")
    batch = parse_access_logs(read_log_files(spark, folder))
    assert sorted(map(tuple, records.select(batch.columns).collect())) == sorted(map(tuple, batch.collect()))
    assert spark.read.parquet(f"{root}/quarantine").count() == 3


def test_lines_are_numbered_across_splits(spark, tmp_path, tmp_path_factory):
    folder = str(tmp_path)
    lines = [f"line {i} " + "x" * (i % 37) + ("\r" if i % 5 == 0 else "") for i in range(3000)]
    lines[7] = ""
    path = os.path.join(folder, "big", "access-00.log")
    os.makedirs(os.path.dirname(path))
    with open(path, "wb") as out:
        out.write(("\n".join(lines) + "\n").encode("utf-8"))
    _write(folder)
    expected = sorted(_expected() + [("big/access-00.log", i + 1, v) for i, v in enumerate(lines)])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_log_files(spark, folder)
        assert got.rdd.getNumPartitions() > 10
        assert sorted(tuple(r) for r in got.collect()) == expected
        root = str(tmp_path_factory.mktemp("streamed"))
        landing.log_file_ingest(stream_log_files(spark, folder, max_files_per_trigger=2), root, None).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    streamed = spark.read.parquet(f"{root}/quarantine").filter("file = 'big/access-00.log'").select("file", "line_no", "value")
    assert sorted(tuple(r) for r in streamed.collect()) == [r for r in expected if r[0] == "big/access-00.log"]


def test_batch_read_without_broadcasting_the_split_table(spark, tmp_path, monkeypatch):
    from logscope.sources import logfiles
    monkeypatch.setattr(logfiles, "MAX_BROADCAST_SPLITS", 0)
    _write(str(tmp_path), final_newline=False)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")   # tiny test files would be broadcast by size
    try:
        got = read_log_files(spark, str(tmp_path))
        rows = sorted(tuple(r) for r in got.collect())
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastExchange" not in plan and "SortMergeJoin" in plan
    assert rows == _expected()
