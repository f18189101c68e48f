"""Tables of numbered writes: stops halfway, replays, merges and compaction."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.sinks import store, versions

SCHEMA = T.StructType().add("id", T.LongType()).add("v", T.StringType()).add("at", T.IntegerType()).add("log_date", T.DateType())
DAY = [dt.date(2025, 1, 6), dt.date(2025, 1, 7), None]


def rows(spark, *ids, v="a", at=0):
    return spark.createDataFrame([(i, f"{v}{i}", at, DAY[i % 3]) for i in ids], SCHEMA)


def content(spark, path, **options):
    return sorted(((r.id, r.v, r.log_date) for r in versions.read(spark, path, SCHEMA, **options).collect()), key=str)


def expected(**values):
    return sorted(((int(k[1:]), f"{v}{k[1:]}", DAY[int(k[1:]) % 3]) for k, v in values.items()), key=str)


def stop_halfway(monkeypatch, step):
    """Run a write whose commit never comes: its files are there, but not the mark of a complete write."""
    with monkeypatch.context() as patch:
        write = versions._write

        def unfinished(*args):
            folder = write(*args)
            os.rename(f"{folder}/_SUCCESS", f"{folder}/_unfinished")
            raise InterruptedError
        patch.setattr(versions, "_write", unfinished)
        with pytest.raises(InterruptedError):
            step()


def test_stopped_writes_lose_and_repeat_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    for part in ([0, 1, 2], [3, 4], [5, 6]):
        versions.add(rows(spark, *part), path)
    whole = expected(**{f"_{i}": "a" for i in range(7)})
    steps = [lambda: versions.compact(spark, path, SCHEMA), lambda: versions.add(rows(spark, 9), path),
             lambda: versions.merge(rows(spark, 1, v="b"), path, ["id"])]
    for step in steps:
        stop_halfway(monkeypatch, step)
        assert content(spark, path) == whole
    versions.merge(rows(spark, 1, 8, v="b"), path, ["id"])
    assert content(spark, path) == expected(_0="a", _1="b", _2="a", _3="a", _4="a", _5="a", _6="a", _8="b")


def test_compaction_leaves_one_file_and_compact_partitions_alone(spark, tmp_path):
    path = str(tmp_path / "t")
    for part in ([0, 1, 3], [4], [6], [2]):
        versions.add(rows(spark, *part), path)
    before = {r.log_date: r.files for r in versions.files(spark, path, SCHEMA).collect()}
    assert before == {DAY[0]: 2, DAY[1]: 2, None: 1}
    versions.compact(spark, path, SCHEMA)
    assert {r.log_date: r.files for r in versions.files(spark, path, SCHEMA).collect()} == {d: 1 for d in DAY}
    assert content(spark, path) == expected(_0="a", _1="a", _2="a", _3="a", _4="a", _6="a")
    writes = sorted(os.listdir(path))
    assert not any(n.startswith("log_date=__HIVE") for n in os.listdir(f"{path}/{writes[-1]}"))
    versions.compact(spark, path, SCHEMA)
    assert sorted(os.listdir(path)) == writes


def test_large_partitions_keep_several_files(spark, tmp_path):
    path = str(tmp_path / "t")
    wide = spark.range(30_000).select(F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("v"), F.lit(0).alias("at"),
                                      F.lit(DAY[0]).alias("log_date"))
    for k in range(5):
        versions.add(wide.filter(f"id % 5 = {k}"), path)
    size = versions.files(spark, path, SCHEMA).first().bytes
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these files are small
    try:
        versions.compact(spark, path, SCHEMA, file_bytes=size // 2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert 2 <= versions.files(spark, path, SCHEMA).first().files <= 3
    assert versions.read(spark, path, SCHEMA).distinct().count() == 30_000


def test_later_rows_of_a_key_replace_earlier_ones(spark, tmp_path):
    path = str(tmp_path / "t")
    first = rows(spark, 1, 2, 3).unionByName(rows(spark, 1, v="late", at=5))
    for updates in (first, first, rows(spark, 2, v="b"), rows(spark, 7)):
        versions.upsert(updates, path, ["id"], "at")
    want = expected(_1="late", _2="b", _3="a", _7="a")
    assert content(spark, path, keys=["id"]) == want
    versions.compact(spark, path, SCHEMA, keys=["id"])
    assert content(spark, path, keys=["id"]) == content(spark, path) == want


def test_missing_table_is_empty(spark, tmp_path):
    path = str(tmp_path / "none")
    assert content(spark, path) == [] and versions.files(spark, path, SCHEMA).collect() == []
    versions.compact(spark, path, SCHEMA)


def test_smaller_rewrite_of_a_batch_leaves_no_old_documents(spark, tmp_path):
    path, when = str(tmp_path / "store"), dt.datetime(2025, 1, 6, 9)
    names = [f.name for f in store.DOCUMENT_SCHEMA.fields]
    def document(day):
        return tuple(when + dt.timedelta(days=day) if n in ("logDateTime", "timeStamp") else None for n in names)
    both = spark.createDataFrame([document(0), document(1)], store.DOCUMENT_SCHEMA)
    store.write_anomaly_store(both, path, 0)
    store.write_anomaly_store(both, path, 1)
    store.write_anomaly_store(both.limit(1), path, 0)
    assert sorted(r.batch_id for r in store.read_anomaly_store(spark, path).collect()) == [0, 1, 1]
    store.write_anomaly_store(both.filter("false"), path, 1)
    assert [r.batch_id for r in store.read_anomaly_store(spark, path).collect()] == [0]
