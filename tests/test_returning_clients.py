"""Weekly and monthly clients from stored daily sketches, against exact counts."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from logscope.functions.logtime import event_instant, utc_day
from logscope.plans import clients


def test_estimates_are_close_and_reruns_change_nothing(spark, sf001, tmp_path):
    records = spark.read.parquet(f"{sf001}/access_records.parquet")
    seen = defaultdict(set)
    for r in records.select("ipAddress", utc_day(event_instant(F.col("dateTime"))).alias("day")).filter("day is not null").distinct().collect():
        seen["week", r.day - dt.timedelta(days=r.day.weekday())].add(r.ipAddress)
        seen["month", r.day.replace(day=1)].add(r.ipAddress)

    # Half of the records first, then all: the stored days take in the rest.
    half, path = str(tmp_path / "half"), str(tmp_path / "days")
    records.filter("record_id % 2 = 0").write.parquet(f"{half}/access_records.parquet")
    clients.returning_clients(spark, half, store=path)
    rows = sorted(map(tuple, clients.returning_clients(spark, sf001, store=path).collect()))
    assert {r[:2] for r in rows} == set(seen)
    for period, start, count, returning in rows:
        own = seen[period, start]
        last = start - dt.timedelta(days=7) if period == "week" else (start - dt.timedelta(days=1)).replace(day=1)
        before = seen.get((period, last), set())
        assert abs(count - len(own)) <= max(1, 0.05 * len(own))
        assert abs(returning - len(own & before)) <= max(1, 0.05 * len(own | before)) and 0 <= returning <= count
    assert sorted(map(tuple, clients.returning_clients(spark, sf001, store=path).collect())) == rows
