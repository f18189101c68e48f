"""Topic audits, heavy hitters and sort-based percentiles against brute force."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from logscope.operators.frequent import frequent_values
from logscope.operators.topic_audit import latest_before, offset_gaps
from logscope.operators.traffic import exact_percentiles
from logscope.plans import topic


def test_offset_gaps_brute_force(spark):
    offsets = {("logs", 0): [5, 6, 9, 9, 10, 15], ("logs", 1): [1, 2, 3], ("hb", 0): [100, 102]}
    rows = [(t, p, o) for (t, p), os_ in offsets.items() for o in os_]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in offset_gaps(df).collect())
    want = []
    for (t, p), os_ in offsets.items():
        present = set(os_)
        run = None
        for o in range(min(present), max(present) + 1):
            if o not in present:
                run = [o, o] if run is None else [run[0], o]
            elif run is not None:
                want.append((t, p, run[0], run[1], run[1] - run[0] + 1))
                run = None
    assert got == sorted(want)


def _brute_gaps(offsets):
    want = []
    for (t, p), os_ in offsets.items():
        present = set(os_)
        run = None
        for o in range(min(present), max(present) + 1):
            if o not in present:
                run = [o, o] if run is None else [run[0], o]
            elif run is not None:
                want.append((t, p, run[0], run[1], run[1] - run[0] + 1))
                run = None
    return sorted(want)


def test_offset_gaps_ranked_in_small_blocks(spark):
    rng = np.random.default_rng(21)
    offsets = {("logs", 0): list(range(0, 400, 2)),                    # compacted: a gap after every offset
               ("logs", 1): sorted(set(int(o) for o in rng.integers(0, 500, 120))),
               ("logs", 2): [7, 8, 9, 30, 31, 95, 96, 97, 98, 250]}
    rows = [(t, p, o) for (t, p), os_ in offsets.items() for o in os_]
    rows += rows[:20]                                                    # repeated deliveries
    df = spark.createDataFrame(rows, "topic string, partition int, offset long").repartition(5)
    got = sorted(tuple(r) for r in offset_gaps(df, block=10).collect())
    assert got == _brute_gaps(offsets)


def test_latest_before_brute_force(spark):
    base = dt.datetime(2025, 1, 1)
    rng = np.random.default_rng(3)
    rows = [(i, base + dt.timedelta(minutes=int(m)), int(v))
            for i, (m, v) in enumerate(zip(rng.integers(0, 600, 300), rng.integers(0, 10_000, 300)))]
    df = spark.createDataFrame(rows, "id int, t timestamp, v long")
    got = {r["id"]: r["_prior_max"] for r in latest_before(df, "t", "v", bucket_seconds=3600).collect()}
    for i, t, _ in rows:
        earlier = [v for _, t2, v in rows if t2 < t]
        assert got[i] == (max(earlier) if earlier else None)


def test_latest_before_with_a_hot_instant_nulls_and_ties(spark):
    base = dt.datetime(2025, 1, 1)
    rng = np.random.default_rng(5)
    hot = base + dt.timedelta(minutes=90)
    rows = [(i, hot, int(v)) for i, v in enumerate(rng.integers(0, 1000, 2000))]   # one instant, many rows
    rows += [(3000 + i, base + dt.timedelta(seconds=int(s)), int(v) if v % 7 else None)
             for i, (s, v) in enumerate(zip(rng.integers(0, 20_000, 400), rng.integers(0, 5000, 400)))]
    rows += [(9000, None, 4), (9001, base, 1)]
    df = spark.createDataFrame(rows, "id int, t timestamp, v long").repartition(6)
    got = {r["id"]: r["_prior_max"] for r in latest_before(df, "t", "v", bucket_seconds=600).collect()}
    assert len(got) == len(rows)
    for i, t, _ in rows:
        earlier = [v for _, t2, v in rows if t is not None and t2 is not None and t2 < t and v is not None]
        assert got[i] == (max(earlier) if earlier else None)


def test_late_messages_brute_force(spark, sf0001):
    got = {(r["partition"], r["offset"]): r["lateness_seconds"] for r in topic.late_messages(spark, sf0001).collect()}
    timed = topic._valid_timed(spark, sf0001).filter("event_time IS NOT NULL").select(
        "partition", "offset", "timestamp", "event_time").toPandas()
    want = {}
    for r in timed.itertuples():
        prior = timed[timed["timestamp"] < r.timestamp]["event_time"]
        if len(prior):
            lateness = (prior.max() - r.event_time).total_seconds()
            if lateness > 6 * 3600:
                want[(r.partition, r.offset)] = lateness
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_frequent_values_guarantees(spark):
    rng = np.random.default_rng(11)
    values = [str(v) for v in rng.choice([f"/hot/{i}" for i in range(5)], 3000)] + [f"/tail/{i}" for i in range(4000)]
    values += ["/warm"] * 100
    df = spark.createDataFrame([(v,) for v in values], "endpoint string").repartition(6)
    got = {r["endpoint"]: r["estimate"] for r in frequent_values(df, "endpoint", 0.01).collect()}
    n = len(values)
    true = Counter(values)
    for e, c in true.items():
        if c >= 0.01 * n:
            assert e in got
    for e, est in got.items():
        assert true[e] >= 0.005 * n
        assert abs(est - true[e]) <= 0.005 * n


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 4, 500), rng.normal(0, 100, 500))]
    rows.append((9, None))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99}).collect()}
    assert 9 not in got
    for g in range(4):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert got[g]["p50"] == pytest.approx(np.quantile(vals, 0.5))
        assert got[g]["p99"] == pytest.approx(np.quantile(vals, 0.99))


def test_exact_percentiles_with_ties_tiny_groups_and_a_hot_group(spark):
    rng = np.random.default_rng(9)
    rows = [(0, float(v)) for v in rng.integers(0, 5, 4000)]          # a hot group of heavy ties
    rows += [(1, 7.5)]                                                 # a single value
    rows += [(2, 1.0), (2, 3.0)]                                       # two values
    rows += [(3, float(v)) for v in rng.exponential(50, 300)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    qs = {"p0": 0.0, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", qs, buckets=16).collect()}
    for g in range(4):
        vals = np.array([v for gg, v in rows if gg == g])
        for name, q in qs.items():
            assert got[g][name] == pytest.approx(np.quantile(vals, q)), (g, name)


def test_exact_percentiles_with_a_value_repeated_in_most_rows(spark):
    rng = np.random.default_rng(13)
    hot = [(0, 0.0)] * 5000                                            # one value in most rows of the group
    rows = hot + [(0, float(v)) for v in rng.exponential(30, 800)] + [(0, -1.0)] * 3
    rows += [(1, 2.0)] * 50 + [(1, 2.5)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(7)
    qs = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1.0}
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", qs, buckets=16).collect()}
    for g in (0, 1):
        vals = np.array([v for gg, v in rows if gg == g])
        for name, q in qs.items():
            assert got[g][name] == pytest.approx(np.quantile(vals, q)), (g, name)
