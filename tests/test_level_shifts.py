"""Cuts between levels, and the daily series that they are searched in."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from logscope.operators.explain import error_combinations
from logscope.operators.level_shifts import find_cuts
from logscope.plans import servers


def brute_cuts(values, shortest, penalty=3.0):
    """The best of all ways to cut a series."""
    n = len(values)
    v = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    if v == 0:
        return ()

    def cost(cuts):
        parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
        return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + len(cuts) * penalty * math.log(n) * v
    ways = [c for k in range(n // shortest) for c in combinations(range(shortest, n - shortest + 1), k)
            if all(b - a >= shortest for a, b in zip(c, c[1:]))]
    return min(ways, key=lambda c: (round(cost(c), 7), len(c), c))


def test_cuts_equal_trying_all():
    rng = random.Random(4)
    for _ in range(150):
        levels = [rng.choice([0, 3, 9]) for _ in range(4)]
        values = [levels[i * 4 // 17] + rng.choice([0, 1, 2]) for i in range(17)]
        assert find_cuts(np.array(values, float), shortest=3) == brute_cuts(values, 3)
    assert find_cuts(np.full(60, 0.1)) == ()


def land(spark, tmp_path, rows):
    """Records invented for a test: (server, day, n, responseTime, status, endpoint)."""
    day0 = dt.date(2025, 1, 6)
    data = [(s, (day0 + dt.timedelta(days=d)).strftime("%d/%b/%Y:10:00:00 +0000"), t, status, e)
            for s, d, n, t, status, e in rows for _ in range(n)]
    (spark.createDataFrame(data, "server string, dateTime string, responseTime int, status int, endpoint string")
     .withColumns({"ipAddress": F.lit("10.1.2.3"), "request": F.lit("get"), "bytes": F.lit(1)})
     .write.parquet(str(tmp_path / "access_records.parquet")))
    return day0, str(tmp_path)


def test_planted_shifts_are_found_on_their_day(spark, tmp_path):
    rng = random.Random(1)
    rows = [("steady", d, 20 + rng.randrange(3), 50 + rng.randrange(3), 200, "/a") for d in range(40)]
    rows += [("released", d, 20 + rng.randrange(3), (50 if d < 25 else 90) + rng.randrange(3), 200, "/a") for d in range(40) if d != 11]
    day0, folder = land(spark, tmp_path, rows)
    found = servers.service_level_shifts(spark, folder).collect()
    assert [(r.server, r.metric, (r.day - day0).days) for r in found] == [("released", "response_time", 25)]
    assert found[0].before < 53 and found[0].after >= 90


def test_planted_fault_explains_the_spike_best(spark, tmp_path):
    rows = [(s, d, 10, 5, 200, e) for s in ("a", "b", "c") for d in range(9) for e in ("/x/1", "/x/2?q=3", "/y")]
    rows += [(s, d, 1, 5, 500, e) for s in ("a", "b", "c") for d in range(9) for e in ("/x/1", "/y")]
    rows += [("b", 6, 9, 5, 503, "/x/77")]
    _, folder = land(spark, tmp_path, rows)
    found = servers.explain_error_spike(spark, folder).collect()
    best = max(found, key=lambda r: r.score)
    assert (best.server, best.path, best.errors) == ("b", "/x/#", 10)
    assert all(r.errors >= 3 for r in found)


def test_no_errors_have_no_explanation(spark):
    none = spark.createDataFrame([(dt.date(2025, 1, 6), False, "x")], "day date, error boolean, a string")
    assert error_combinations(none, ["a"]).collect() == []
    assert error_combinations(none.filter("false"), ["a"]).collect() == []
