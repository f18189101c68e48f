"""The isolation forest: outliers in single features, equal records, and its saved model."""

import os

from logscope.plans import clusters


def test_outliers_of_single_features_are_flagged(spark, sf001, tmp_path):
    path = str(tmp_path / "forest")
    found = clusters.isolation_anomalies(spark, sf001, model_path=path)
    rows = found.join(spark.read.parquet(f"{sf001}/access_records.parquet"), "record_id").select(
        "record_id", "score", "anomaly", "status", "bytes", "responseTime").toPandas()
    n = len(rows)
    assert 0 < rows.anomaly.sum() <= 0.02 * n and rows.score.between(0, 1).all()
    for feature in ("bytes", "responseTime"):
        extreme = rows[rows[feature] > rows[feature].quantile(0.999, interpolation="lower")]
        assert extreme.anomaly.mean() >= 0.9, feature
    assert (rows.groupby(["status", "bytes", "responseTime"]).score.nunique() == 1).all()

    written = sorted(os.listdir(path))
    again = clusters.isolation_anomalies(spark, sf001, model_path=path)
    assert again.exceptAll(found).count() == 0 and sorted(os.listdir(path)) == written


def test_no_complete_records(spark, tmp_path):
    columns = "record_id long, status int, bytes int, responseTime int"
    spark.createDataFrame([(1, 200, None, 5)], columns).write.parquet(str(tmp_path / "access_records.parquet"))
    assert clusters.isolation_anomalies(spark, str(tmp_path)).collect() == []
