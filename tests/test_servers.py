"""Forecasts, failure predictions, incident alerts, recovered lines and model refreshes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logscope.functions.grammar import WIDER_LINE_PATTERN
from logscope.functions.logtime import event_instant
from logscope.plans import clusters, lines, servers
from logscope.sinks.quarantine import read_quarantine


@pytest.fixture(scope="module")
def first_half(spark, sf001, tmp_path_factory):
    """The records before 10 March 2025 alone."""
    folder = str(tmp_path_factory.mktemp("first-half"))
    records = spark.read.parquet(f"{sf001}/access_records.parquet")
    (records.filter(event_instant(F.col("dateTime")) < F.to_timestamp(F.lit("2025-03-10T00:00:00Z")))
     .write.parquet(f"{folder}/access_records.parquet"))
    return folder


def test_forecast_beats_repeating_the_last_week(spark, sf001, first_half):
    rows = servers.forecast_server_load(spark, sf001).collect()
    cutoff = dt.date(2025, 3, 10)
    counts = {(r["server"], r["day"]): r["n"] for r in
              spark.read.parquet(f"{sf001}/access_records.parquet").withColumn("day", event_instant(F.col("dateTime")).cast("date"))
              .groupBy("server", "day").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(r["actual"] == counts.get((r["server"], r["day"]), 0) and r["forecast"] >= 0 for r in rows)
    repeated = [counts.get((r["server"], cutoff - dt.timedelta(days=7 - (r["day"] - cutoff).days % 7)), 0) for r in rows]
    assert sum(abs(r["forecast"] - r["actual"]) for r in rows) < sum(abs(n - r["actual"]) for n, r in zip(repeated, rows))

    blind = {(r["server"], r["day"]): r["forecast"] for r in servers.forecast_server_load(spark, first_half).collect()}
    assert blind == pytest.approx({(r["server"], r["day"]): r["forecast"] for r in rows})


def test_failure_predictions_keep_their_model(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    first = servers.predict_server_failures(spark, sf001, model_path=path).collect()
    assert {(r["server"], r["day"], r["probability"]) for r in first} == {
        (r["server"], r["day"], r["probability"]) for r in servers.predict_server_failures(spark, sf001, model_path=path).collect()}
    known = [r for r in first if r["failed"] is not None]
    share = sum(r["failed"] for r in known) / len(known)
    error = sum((r["probability"] - r["failed"]) ** 2 for r in known) / len(known)
    assert error <= 1.1 * share * (1 - share) + 0.001
    untrained = servers.predict_server_failures(spark, sf001, cutoff="2025-01-01", model_path=str(tmp_path / "none"))
    assert {r["probability"] for r in untrained.collect()} == {0.0}


def test_each_incident_is_told_once(spark, sf001, first_half, tmp_path):
    outbox = str(tmp_path / "outbox")
    early = servers.anomaly_incidents(spark, first_half, outbox=outbox).count()
    assert spark.read.parquet(outbox).count() == early
    for _ in range(2):
        incidents = servers.anomaly_incidents(spark, sf001, outbox=outbox).count()
        alerts = spark.read.parquet(outbox)
        assert alerts.count() == alerts.select("server", "started_at").distinct().count() == incidents > early


# Invented log lines: one that the grammar accepts, two that only the wider one does, and junk.
LINES = ['10.0.0.1 - - [06/Jan/2025:04:08:43 +0000] "GET /a HTTP/1.1" 200 5 "-" "agent" 7',
         '2001:db8::1 - ann [06/Jan/2025:04:08:43 -0500] "HEAD /a.html?q=1 HTTP/2" 304 - "https://example.org/\x01" "an "odd" agent" 7ms',
         '10.0.0.2 - - [06/Jan/2025:04:08:44 -0500] "GET /b HTTP/1.1" 200 5 "-" "agent" 8',
         '10.0.0.3 - - [06/Jan/2025:04:08:44 -0500] "GET /b HTTP/1.1" 200 99999999999 "-" "agent" 8', "junk"]


def test_recovered_lines_leave_the_quarantine_once(spark, tmp_path):
    rows = [("logs/a.log", i + 1, line) for i, line in enumerate(LINES)]
    spark.createDataFrame(rows, "file string, line_no long, value string").write.parquet(str(tmp_path / "log_lines.parquet"))
    root = str(tmp_path / "work")
    for _ in range(2):
        found = {r["line_no"]: r for r in lines.reprocess_rejected_lines(spark, str(tmp_path), root=root).collect()}
        assert sorted(found) == [2, 3]
        assert (found[2]["ipAddress"], found[2]["bytes"], found[2]["referrer"], found[2]["userAgent"]) == (
            "2001:db8::1", None, "https://example.org/\x01", "an odd agent")
        left = read_quarantine(spark, f"{root}/quarantine")
        assert {(r["line_no"], r["reason"]) for r in left.collect()} == {(4, "overflow"), (5, "format")}
    assert spark.read.parquet(f"{root}/records").count() == 2
    assert lines.parse_access_logs(spark, str(tmp_path), pattern=WIDER_LINE_PATTERN).count() == 3


def test_refreshed_model_is_the_current_one(spark, sf001, tmp_path):
    store = str(tmp_path / "models")
    assert clusters.current_model(spark, store) == clusters.DEFAULT_MODEL
    for _ in range(2):
        judged = clusters.refresh_cluster_model(spark, sf001, store=store).collect()
    best = min(judged, key=lambda r: (r["mean_distance"], r["model_id"]))
    assert [r["model_id"] for r in judged if r["kept"]] == [best["model_id"]] == [clusters.current_model(spark, store)]
    assert len(judged) == 4 and spark.read.parquet(store).count() == 10
    assert clusters.load_or_fit_model(spark, sf001, clusters.CURRENT_MODEL, store=store).count() == 10
