"""Load projection and warnings against a least-squares brute force."""

import datetime as dt

import numpy as np
import pytest

from logscope.operators import capacity as cap


def _hourly(spark, counts):
    base = dt.datetime(2025, 1, 6)
    rows = [(base + dt.timedelta(hours=h), c, 0) for h, c in counts.items()]
    return spark.createDataFrame(rows, "window_start timestamp, requests long, bytes long")


def test_projection_brute_force(spark):
    counts = {0: 4, 1: 1, 3: 7, 4: 2, 9: 12, 10: 3, 30: 5}
    hourly = _hourly(spark, counts)
    series = cap.filled_series(hourly)
    got = {r["x"]: r for r in cap.projection(series, lookback=24, horizon=6).collect()}
    ys = [counts.get(h, 0) for h in range(31)]
    assert sorted(got) == list(range(31))
    for h in range(31):
        assert got[h]["requests"] == ys[h]
        xs = np.arange(max(0, h - 23), h + 1)
        if len(xs) < 2:
            assert got[h]["slope"] is None and got[h]["projected"] is None
            continue
        slope, intercept = np.polyfit(xs, np.array(ys)[xs], 1)
        assert got[h]["slope"] == pytest.approx(slope, abs=1e-9)
        assert got[h]["projected"] == pytest.approx(intercept + slope * (h + 6), abs=1e-9)


def test_warning_reasons(spark):
    hourly = _hourly(spark, {0: 1, 1: 10, 2: 20, 3: 2})
    proj = cap.projection(cap.filled_series(hourly))
    got = {r["x"]: r["reason"] for r in cap.warnings(proj, 15).collect()}
    assert got[2] == "both"
    assert got[1] == "projected"
    assert 0 not in got


def test_per_key_series_cover_the_whole_span(spark):
    base = dt.datetime(2025, 1, 6)
    rows = [(base, "a", 3, 0), (base + dt.timedelta(hours=5), "b", 1, 0)]
    hourly = spark.createDataFrame(rows, "window_start timestamp, server string, requests long, bytes long")
    series = cap.filled_series(hourly, ("server",))
    got = sorted((r["server"], r["x"], r["requests"]) for r in series.collect())
    assert len(got) == 12
    assert ("a", 0, 3) in got and ("b", 5, 1) in got and ("a", 5, 0) in got
