"""Error bursts against a server's own baseline and latency regressions per
endpoint, checked against brute-force computations over rows built here."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logscope.plans import traffic

BASE = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)
SCHEMA = pa.schema([("record_id", pa.int64()), ("ingested_at", pa.timestamp("us", tz="UTC")),
                    ("server", pa.string()), ("ipAddress", pa.string()), ("dateTime", pa.string()),
                    ("request", pa.string()), ("endpoint", pa.string()), ("protocol", pa.string()),
                    ("status", pa.int32()), ("bytes", pa.int32()), ("referrer", pa.string()),
                    ("userAgent", pa.string()), ("responseTime", pa.int32())])


def _log_time(t, offset_minutes=0):
    local = t + dt.timedelta(minutes=offset_minutes)
    sign = "+" if offset_minutes >= 0 else "-"
    hh, mm = divmod(abs(offset_minutes), 60)
    return local.strftime("%d/%b/%Y:%H:%M:%S ") + f"{sign}{hh:02d}{mm:02d}"


def _write(folder, rows):
    cols = {f.name: [] for f in SCHEMA}
    for i, r in enumerate(rows):
        r = {"record_id": i + 1, "ingested_at": BASE, "ipAddress": "10.0.0.1", "request": "GET",
             "protocol": "HTTP/1.1", "bytes": 100, "referrer": "-", "userAgent": "t", **r}
        for name in cols:
            cols[name].append(r.get(name))
    pq.write_table(pa.table(cols, schema=SCHEMA), f"{folder}/access_records.parquet")


def _error_rows(rng):
    rows = []
    for minute in range(180):
        t = BASE + dt.timedelta(minutes=minute)
        # a healthy server that fails about one request in ten, then all of them for two minutes
        for k in range(8):
            failing = minute in (150, 151) or rng.random() < 0.1
            rows.append({"server": "web-a01", "dateTime": _log_time(t + dt.timedelta(seconds=k)),
                         "endpoint": "/", "status": 503 if failing else 200, "responseTime": 50})
        # a server that always fails about two requests in three: it never jumps
        if minute % 3 == 0:
            for k in range(6):
                rows.append({"server": "web-b01", "dateTime": _log_time(t + dt.timedelta(seconds=k), 330),
                             "endpoint": "/", "status": 500 if k % 3 else 200, "responseTime": 50})
    rows += [{"server": None, "dateTime": _log_time(BASE), "endpoint": "/", "status": 502, "responseTime": 1}] * 5
    rows += [{"server": "web-a01", "dateTime": "not a time", "endpoint": "/", "status": 500, "responseTime": 1}]
    rows += [{"server": "web-a01", "dateTime": _log_time(BASE + dt.timedelta(minutes=160)), "endpoint": "/",
              "status": None, "responseTime": 1}]
    return rows


def _brute_error_bursts(rows):
    counts = defaultdict(lambda: [0, 0])
    for r in rows:
        try:
            t = dt.datetime.strptime(r["dateTime"], "%d/%b/%Y:%H:%M:%S %z").astimezone(dt.timezone.utc)
        except ValueError:
            continue
        key = (r["server"], t.replace(second=0, tzinfo=None))
        counts[key][0] += 1
        counts[key][1] += int(r["status"] is not None and 500 <= r["status"] <= 599)
    out = set()
    for (server, minute), (n, e) in counts.items():
        prior = [(n2, e2) for (s2, m2), (n2, e2) in counts.items()
                 if s2 == server and dt.timedelta(minutes=1) <= minute - m2 <= dt.timedelta(minutes=60)]
        base_n = sum(p[0] for p in prior)
        base_share = sum(p[1] for p in prior) / base_n if base_n else 0.0
        share = e / n
        if n >= 5 and share >= base_share + 0.25:
            out.add((server, minute, n, e, round(share, 9), base_n, round(base_share, 9)))
    return out


def test_error_bursts_by_server_brute_force(spark, tmp_path):
    rows = _error_rows(np.random.default_rng(11))
    _write(str(tmp_path), rows)
    got = {(r.server, r.minute_start, r.requests, r.errors_5xx, round(r.error_share, 9), r.baseline_requests,
            round(r.baseline_share, 9))
           for r in traffic.error_bursts_by_server(spark, str(tmp_path)).collect()}
    want = _brute_error_bursts(rows)
    assert got == want
    assert {(s, m.hour, m.minute) for s, m, *_ in got} >= {("web-a01", 2, 30)}
    assert not any(s == "web-b01" and m > BASE.replace(tzinfo=None) for s, m, *_ in got)


def _latency_rows(rng):
    rows = []
    for day in range(12):
        t = BASE + dt.timedelta(days=day, hours=12)
        slow = 3.0 if day in (9, 10) else 1.0
        for k in range(30):
            rows.append({"server": "web-a01", "dateTime": _log_time(t + dt.timedelta(seconds=k)),
                         "endpoint": "/cart", "status": 200, "responseTime": int(rng.integers(80, 120) * slow)})
        for k in range(25 if day != 4 else 10):   # day 4 is too quiet to count
            rows.append({"server": "web-a01", "dateTime": _log_time(t + dt.timedelta(seconds=k), -300),
                         "endpoint": None, "status": 200, "responseTime": int(rng.integers(10, 20))})
        for k in range(5):
            rows.append({"server": "web-a01", "dateTime": _log_time(t), "endpoint": "/rare", "status": 200,
                         "responseTime": 10_000 if day == 11 else 5})
    rows += [{"server": "web-a01", "dateTime": _log_time(BASE + dt.timedelta(days=9)), "endpoint": "/cart",
              "status": 200, "responseTime": None}]
    return rows


def _brute_regressions(rows):
    values = defaultdict(list)
    for r in rows:
        if r["responseTime"] is None:
            continue
        t = dt.datetime.strptime(r["dateTime"], "%d/%b/%Y:%H:%M:%S %z").astimezone(dt.timezone.utc)
        values[(r["endpoint"], t.date())].append(r["responseTime"])
    daily = {k: (len(v), float(np.quantile(v, 0.95))) for k, v in values.items() if len(v) >= 20}
    out = set()
    for (ep, day), (n, p95) in daily.items():
        prior = [p for (e2, d2), (_, p) in daily.items() if e2 == ep and 1 <= (day - d2).days <= 7]
        if len(prior) < 3:
            continue
        base = float(np.quantile(prior, 0.5))
        if p95 > base and p95 >= 1.5 * base:
            out.add((ep, day, n, round(p95, 6), round(base, 6), len(prior)))
    return out


def test_endpoint_latency_regressions_brute_force(spark, tmp_path):
    rows = _latency_rows(np.random.default_rng(4))
    _write(str(tmp_path), rows)
    df = traffic.endpoint_latency_regressions(spark, str(tmp_path))
    got = {(r.endpoint, r.day, r.requests, round(r.p95_response_time, 6), round(r.baseline_p95, 6), r.baseline_days)
           for r in df.collect()}
    assert got == _brute_regressions(rows)
    assert {(ep, d.day) for ep, d, *_ in got} == {("/cart", 15), ("/cart", 16)}
    assert all(r.ratio == pytest.approx(r.p95_response_time / r.baseline_p95) for r in df.collect())


def _brute_client_spikes(rows):
    counts = defaultdict(lambda: [0, 0])
    for r in rows:
        try:
            t = dt.datetime.strptime(r["dateTime"], "%d/%b/%Y:%H:%M:%S %z").astimezone(dt.timezone.utc)
        except ValueError:
            continue
        key = (r["ipAddress"], t.replace(minute=0, second=0, tzinfo=None))
        counts[key][0] += 1
        counts[key][1] += int(r["status"] is not None and 400 <= r["status"] <= 499)
    out = set()
    for (ip, hour), (n, e) in counts.items():
        prior = [(n2, e2) for (i2, h2), (n2, e2) in counts.items()
                 if i2 == ip and dt.timedelta(hours=1) <= hour - h2 <= dt.timedelta(hours=24)]
        base_n = sum(p[0] for p in prior)
        base_share = sum(p[1] for p in prior) / base_n if base_n else 0.0
        if n >= 20 and e / n >= base_share + 0.5:
            out.add((ip, hour, n, e, round(e / n, 9), base_n, round(base_share, 9)))
    return out


def test_client_error_spikes_brute_force(spark, tmp_path):
    rng = np.random.default_rng(17)
    rows = []
    for hour in range(30):
        t = BASE + dt.timedelta(hours=hour)
        # a steady client with a few 404s, which starts probing missing paths in hour 26
        for k in range(25):
            probing = hour == 26 and k < 20
            rows.append({"ipAddress": "10.1.1.1", "server": "web-a01", "endpoint": "/",
                         "dateTime": _log_time(t + dt.timedelta(seconds=k * 60)),
                         "status": 404 if probing or rng.random() < 0.05 else 200, "responseTime": 5})
        # a client that always fails most requests: no jump after its first hour
        for k in range(22 if hour % 2 else 0):
            rows.append({"ipAddress": "10.2.2.2", "server": "web-a01", "endpoint": "/x",
                         "dateTime": _log_time(t + dt.timedelta(seconds=k), -120),
                         "status": 403 if k % 5 else 200, "responseTime": 5})
    rows += [{"ipAddress": None, "server": "web-a01", "endpoint": "/", "dateTime": _log_time(BASE),
              "status": 400, "responseTime": 1}] * 21
    rows += [{"ipAddress": "10.1.1.1", "server": "web-a01", "endpoint": "/", "dateTime": "bad",
              "status": 404, "responseTime": 1}]
    _write(str(tmp_path), rows)
    got = {(r.ipAddress, r.hour_start, r.requests, r.errors_4xx, round(r.error_share, 9), r.baseline_requests,
            round(r.baseline_share, 9))
           for r in traffic.client_error_spikes(spark, str(tmp_path)).collect()}
    assert got == _brute_client_spikes(rows)
    assert ("10.1.1.1", 2) in {(ip, h.hour) for ip, h, *_ in got}
