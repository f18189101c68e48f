"""Alerts for silent servers: while they are silent, once, and however the records are cut into batches."""

import datetime as dt

import pytest

from logscope.streaming.silence import read_silences, silence_alerts

START = dt.datetime(2025, 1, 6)
# Hours at which invented servers log: "a" pauses twice, "b" stops for good, "c" logs once late.
SEEN = [(0, "a"), (0, "b"), (5, "a"), (17.5, "a"), (20, "c"), (40, "a"), (41, "a")]
WANT = {("a", 5): 17.5, ("a", 17.5): 40, ("b", 0): None, ("c", 20): None}


def at(hours):
    return START + dt.timedelta(hours=hours)


def run(spark, tmp_path, batches, root):
    """Land and read one batch of (hour, server) after another; a server of None is a clock tick."""
    folders = {True: str(tmp_path / f"{root}-records"), False: str(tmp_path / f"{root}-ticks")}
    mails = []
    for rows in batches:
        for record, folder in folders.items():
            part = [(s, at(h)) for h, s in rows if (s is not None) == record]
            spark.createDataFrame(part, "server string, ingested_at timestamp").coalesce(1).write.mode("append").parquet(folder)
        records = spark.readStream.schema("server string, ingested_at timestamp").parquet(folders[True])
        ticks = spark.readStream.schema("ingested_at timestamp").parquet(folders[False]).withColumnRenamed("ingested_at", "timestamp")
        silence_alerts(records, str(tmp_path / root), "a@example.com", "b@example.com", 12, ticks, None).awaitTermination()
        mails.append(spark.read.schema("subject string").parquet(str(tmp_path / root / "outbox")).count())
    hours = lambda t: t and (t - START).total_seconds() / 3600
    return {(r.server, hours(r.last_seen)): hours(r.resumed_at) for r in read_silences(spark, str(tmp_path / root)).collect()}, mails


@pytest.mark.parametrize("cuts", [[], [3], [2, 4, 5], [1, 2, 3, 4, 5, 6]])
def test_batches_do_not_change_the_silences(spark, tmp_path, cuts):
    bounds = [0, *cuts, len(SEEN)]
    found, mails = run(spark, tmp_path, [SEEN[a:b] for a, b in zip(bounds, bounds[1:])], "run")
    assert found == WANT and mails[-1] == len(WANT)


def test_alerts_come_during_the_silence_and_once(spark, tmp_path):
    found, mails = run(spark, tmp_path, [[(0, "a")], [(11, None)], [(12.1, None)], [(30, None)], [(31, "a")], [(32, "a")]], "ticks")
    assert mails == [0, 0, 1, 1, 1, 1] and found == {("a", 0): 31}
