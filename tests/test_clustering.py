"""Cluster detector: planted clusters, scoring against brute force, fitting quality."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from logscope.operators import clustering as km
from logscope.plans import clusters
from logscope.sources.tables import spread


def _planted(spark):
    rows = [(i, 200, 10000 * k + x, 5000 * k + y)
            for i, (k, x, y) in enumerate((k, x, y) for k in range(1, 11) for x in (-10, 0, 10)
                                          for y in (-10, 0, 10))]
    return spark.createDataFrame(rows, "record_id long, status int, bytes int, responseTime int")


def test_planted_clusters_are_recovered(spark):
    model = km.fit_kmeans(_planted(spark), k=10, seed=1)
    centres = sorted(tuple(round(v, 6) for v in c) for c in model.clusterCenters())
    assert centres == [(200.0, 10000.0 * k, 5000.0 * k) for k in range(1, 11)]


def test_held_out_scoring(spark):
    centroids = [(0, 200.0, 10000.0, 5000.0), (1, 200.0, 20000.0, 10000.0)]
    held = spark.createDataFrame([(1, 200, 10000, 5000), (2, 500, 10000, 5000), (3, 200, 10300, 5100),
                                  (4, 200, 10300, 5101), (5, 200, None, 5)],
                                 "record_id long, status int, bytes int, responseTime int")
    got = {r["record_id"]: (r["prediction"], r["distance"]) for r in km.score(held, centroids).collect()}
    assert got[1] == (0, 0.0) and got[2] == (0, 90000.0) and got[3] == (0, 100000.0)
    assert got[4] == (0, 100201.0) and got[5] == (None, None)
    far = {r["record_id"] for r in km.cluster_anomalies(km.score(held, centroids)).collect()}
    assert far == {4}


def test_ties_go_to_lowest_cluster(spark):
    centroids = [(3, 0.0, 0.0, 10.0), (1, 0.0, 0.0, -10.0)]
    df = spark.createDataFrame([(1, 0, 0, 0)], "record_id long, status int, bytes int, responseTime int")
    assert km.score(df, centroids).collect()[0]["prediction"] == 1


def test_scoring_matches_brute_force(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/access_records.parquet")
    model = clusters.saved_centroids(spark, sf0001, "km-2025-02-16")
    cents = km.read_centroids(model)
    got = {r["record_id"]: (r["prediction"], r["distance"])
           for r in km.score(records, cents).select("record_id", "prediction", "distance").collect()}
    c = np.array([x[1:] for x in cents])
    ids = [x[0] for x in cents]
    for r in records.collect():
        if r["bytes"] is None or r["responseTime"] is None:
            assert got[r["record_id"]] == (None, None)
            continue
        d = ((c - np.array([r["status"], r["bytes"], r["responseTime"]], dtype=float)) ** 2).sum(axis=1)
        best = min(range(len(ids)), key=lambda j: (d[j], ids[j]))
        assert got[r["record_id"]][0] == ids[best]
        assert got[r["record_id"]][1] == pytest.approx(d[best], rel=1e-12)


def test_fit_on_empty_and_tiny_input(spark):
    empty = spark.createDataFrame([], "record_id long, status int, bytes int, responseTime int")
    assert km.fit_kmeans(empty) is None
    assert km.model_centroids(spark, None).count() == 0
    tiny = spark.createDataFrame([(1, 200, 1, 1), (2, 200, 5, 5), (3, 404, 9, 9), (4, 404, 9, 9)],
                                 "record_id long, status int, bytes int, responseTime int")
    assert len(km.fit_kmeans(tiny).clusterCenters()) == 3


def _cost(points, centres):
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return d.min(axis=1).sum(), d.argmin(axis=1)


def _kmeans_pp(points, k, rng):
    centres = [points[rng.integers(len(points))]]
    for _ in range(1, k):
        d = ((points[:, None, :] - np.array(centres)[None]) ** 2).sum(axis=2).min(axis=1)
        centres.append(points[rng.choice(len(points), p=d / d.sum())])
    centres = np.array(centres)
    for _ in range(300):
        _, lab = _cost(points, centres)
        new = np.array([points[lab == j].mean(axis=0) if (lab == j).any() else centres[j] for j in range(k)])
        if np.allclose(new, centres):
            break
        centres = new
    return _cost(points, centres)[0]


def test_fit_is_converged_and_competitive(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/access_records.parquet")
    model = km.fit_kmeans(records, k=10, seed=1)
    pts = np.array([r for r in records.dropna(subset=["bytes", "responseTime"])
                   .select("status", "bytes", "responseTime").collect()], dtype=float)
    centres = np.array(model.clusterCenters())
    cost, lab = _cost(pts, centres)
    for j in range(len(centres)):
        if (lab == j).any():
            assert np.allclose(centres[j], pts[lab == j].mean(axis=0), rtol=1e-3, atol=1e-6)
    rng = np.random.default_rng(7)
    best = min(_kmeans_pp(pts, 10, rng) for _ in range(10))
    assert cost <= 1.10 * best


def test_load_or_fit_uses_saved_model(spark, sf0001):
    first = sorted(tuple(r) for r in clusters.load_or_fit_model(spark, sf0001, "km-2025-02-16").collect())
    again = sorted(tuple(r) for r in clusters.load_or_fit_model(spark, sf0001, "km-2025-02-16").collect())
    assert first == again and len(first) == 10


def test_unknown_model_is_fitted_saved_and_reloaded(spark, sf0001, tmp_path):
    store = str(tmp_path / "models")
    fitted = sorted(tuple(r) for r in clusters.load_or_fit_model(spark, sf0001, "new-model", store=store).collect())
    loaded = sorted(tuple(r) for r in clusters.load_model(spark, store, "new-model").collect())
    assert fitted == loaded and 0 < len(fitted) <= 10


def test_saved_model_is_found_and_replaced(spark, sf0001, tmp_path):
    store = str(tmp_path / "models")
    first = clusters.load_or_fit_model(spark, sf0001, "new-model", store, k=3).collect()
    assert sorted(clusters.load_or_fit_model(spark, sf0001, "new-model", store, k=3).collect()) == sorted(first)
    clusters.fit_clusters(spark, sf0001, k=3, model_id="new-model", store=store)
    assert clusters.load_model(spark, store, "new-model").count() == 3
    assert clusters.model_store(spark) == clusters.model_store(spark)


def test_border_records_alone_settle_the_centroids(spark, monkeypatch):
    rng = np.random.default_rng(3)
    pts = np.rint(np.concatenate([rng.normal(m, 60, (400, 3)) for m in (300, 500, 700)]))
    points = spread(spark.createDataFrame([(-1.0, 1.0, *map(float, p)) for p in pts],
                                          "cluster double, n double, status double, bytes double, responseTime double"))
    want = pts[:3]
    for _ in range(300):
        _, lab = _cost(pts, want)
        want = np.array([pts[lab == j].mean(axis=0) for j in range(3)])
    got = km._converge(points, pts[:3], 1e-4)
    assert np.allclose(got.centres, want) and got.records.sum() == len(pts)
    monkeypatch.setattr(km, "NEAR_ROWS", 0)
    assert np.allclose(km._converge(points, pts[:3], 1e-4).centres, want)


def test_fit_ends_where_plain_iterations_end(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/access_records.parquet")
    complete = records.filter(km.complete()).selectExpr(*[f"double({c}) AS {c}" for c in km.FEATURES])
    vectors = VectorAssembler(inputCols=list(km.FEATURES), outputCol="features").transform(complete)
    plain = KMeans(k=10, seed=1, maxIter=1000, tol=1e-4, initSteps=5).fit(vectors).clusterCenters()
    assert np.allclose(km.fit_kmeans(records, restarts=1).clusterCenters(), plain)
