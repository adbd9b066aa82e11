import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.ml import models
from squall.ml.features import INTENSIFICATION_SLOTS
from squall.plans import storms


@pytest.fixture(scope="module")
def majority(spark, data_dir):
    return {r.label_column: r.accuracy for r in storms.majority_class_accuracy(spark, data_dir).collect()}


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_intensification_forest_quality_and_laws(spark, data_dir, majority):
    rows = storms.storm_intensification_model(spark, data_dir).collect()
    split = {r._c0: r.split for r in storms.train_test_split(spark, data_dir).collect()}
    assert sorted(r._c0 for r in rows) == sorted(k for k, v in split.items() if v == "test")
    for r in rows:
        assert len(r.probability) == 2 and abs(sum(r.probability) - 1) < 1e-9
        assert min(r.probability) >= 0 and r.prediction == float(np.argmax(r.probability))
    acc = np.mean([r.prediction == r.rapid_int for r in rows])
    assert acc >= majority["rapid_int"] - 0.01
    assert _auc([r.probability[1] for r in rows], [r.rapid_int == 1 for r in rows]) >= 0.75


def test_forest_training_is_repeatable(spark, data_dir):
    first = {r._c0: tuple(r.probability) for r in storms.storm_intensification_model(spark, data_dir).collect()}
    folder = storms.intensification_model_folder(spark, data_dir, refit=True)
    again = {r._c0: tuple(r.probability) for r in spark.read.parquet(f"{folder}/predictions").collect()}
    assert first == again


def test_status_forest_quality(spark, data_dir, majority):
    rows = storms.storm_status_model(spark, data_dir).collect()
    n_classes = storms.status_index(spark, data_dir).count()
    for r in rows:
        assert len(r.probability) == n_classes and abs(sum(r.probability) - 1) < 1e-9
        assert r.prediction == float(np.argmax(r.probability))
    acc = np.mean([r.prediction == r.label for r in rows])
    assert acc >= 0.75 and acc > majority["Status"]
    cm = storms.status_confusion_matrix(spark, data_dir).collect()
    assert sum(c.rows for c in cm) == len(rows)
    assert abs(sum(c.rows for c in cm if c.label == c.prediction) / len(rows) - acc) < 1e-12
    for a in storms.status_one_vs_rest_auc(spark, data_dir).collect():
        want = _auc([r.probability[int(a.label)] for r in rows], [r.label == a.label for r in rows])
        assert abs(a.auc - want) < 1e-9
        if a.positives >= 30 and a.negatives >= 30:
            assert a.auc >= 0.85


def test_feature_importance(spark, data_dir):
    rows = storms.forest_feature_importance(spark, data_dir).orderBy("slot").collect()
    assert [r.feature for r in rows] == list(INTENSIFICATION_SLOTS)
    assert all(r.importance >= 0 for r in rows)
    assert abs(sum(r.importance for r in rows) - 1) < 1e-9


def test_scoring_uses_training_encoding(spark, data_dir):
    scored = {r._c0: r for r in storms.storm_scoring(spark, data_dir).collect()}
    labels = [r.Status for r in storms.status_index(spark, data_dir).orderBy("index").collect()]
    clean = storms.clean_scoring(spark, data_dir)
    assert set(scored) == {r._c0 for r in clean.select("_c0").collect()}
    # Scoring a reordered subset with different Status frequencies gives the same rows.
    subset = clean.where("Status <> 'HU'").orderBy("_c0", ascending=False)
    folder = storms.intensification_model_folder(spark, data_dir)
    again = storms.score_observations(f"{folder}/model", subset).collect()
    for r in again:
        assert tuple(r.probability) == tuple(scored[r._c0].probability)
        want_index = labels.index(r.Status) if r.Status in labels else len(labels)
        assert r.StatusInt == want_index


def test_least_squares_matches_numpy(spark, data_dir):
    from squall.ml.features import train_rows
    from pyspark.ml.functions import vector_to_array

    prepared = storms.prepared_features(spark, data_dir, "rapid_int").withColumn(
        "x", vector_to_array("features"))
    train = train_rows(prepared).select("x", "rapid_int").collect()
    x = np.array([list(r.x) + [1.0] for r in train])
    y = np.array([r.rapid_int for r in train], dtype=float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    test = {r._c0: r.prediction for r in storms.linear_regression_rapid_int(spark, data_dir).collect()}
    feats = {r._c0: list(r.x) + [1.0] for r in prepared.select("_c0", "x").collect()}
    err = max(abs(np.dot(feats[k], beta) - p) for k, p in test.items())
    assert err < 1e-6


def test_regression_metrics(spark, data_dir):
    metrics = {r.model: r for r in storms.regression_metrics(spark, data_dir).collect()}
    rows = storms.linear_regression_status(spark, data_dir).collect()
    y = np.array([r.label for r in rows])
    p = np.array([r.prediction for r in rows])
    m = metrics["status"]
    assert m.test_rows == len(rows)
    assert abs(m.rmse - np.sqrt(np.mean((y - p) ** 2))) < 1e-9
    assert abs(m.r2 - (1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2))) < 1e-9


def test_logistic_models(spark, data_dir, majority):
    rows = storms.logistic_regression_rapid_int(spark, data_dir).collect()
    for r in rows:
        assert abs(sum(r.probability) - 1) < 1e-9 and r.prediction == float(np.argmax(r.probability))
    assert np.mean([r.prediction == r.rapid_int for r in rows]) >= majority["rapid_int"] - 0.01
    rows = storms.logistic_regression_status(spark, data_dir).collect()
    n_classes = storms.status_index(spark, data_dir).count()
    for r in rows:
        assert len(r.probability) == n_classes and abs(sum(r.probability) - 1) < 1e-9
    assert np.mean([r.prediction == r.label for r in rows]) >= majority["Status"] - 0.01


def test_reloaded_model_predicts_the_same(spark, data_dir):
    from squall.ml.features import test_rows
    from squall.ml.models import load_model, vectors_as_arrays

    folder = storms.intensification_model_folder(spark, data_dir)
    exported = {r._c0: tuple(r.probability) for r in storms.storm_intensification_model(spark, data_dir).collect()}
    reloaded = vectors_as_arrays(load_model(f"{folder}/model").transform(
        test_rows(storms.clean(spark, data_dir))))
    got = {r._c0: tuple(r.probability) for r in reloaded.select("_c0", "probability").collect()}
    assert got == exported


def test_status_model_metrics_agree_with_predictions(spark, data_dir):
    rows = storms.storm_status_model(spark, data_dir).collect()
    m = storms.status_model_metrics(spark, data_dir).first()
    assert m.test_rows == len(rows)
    assert abs(m.accuracy - np.mean([r.prediction == r.label for r in rows])) < 1e-12


def test_models_follow_a_replaced_table_with_many_statuses(spark, data_dir, scratch):
    table = spark.read.parquet(f"{data_dir}/storm_observations.parquet")
    old = table.where("_c0 % 2 = 0")
    # Statuses made up for the test: more than a forest's default number of bins.
    new = table.withColumn("Status", F.concat(F.lit("S"), (F.col("_c0") % 40).cast("string")))
    for rows in (old, new):
        rows.write.mode("overwrite").parquet(f"{scratch}/storm_observations.parquet")
        split = storms.train_test_split(spark, scratch).where("split = 'test'")
        predicted = storms.storm_intensification_model(spark, scratch)
        assert sorted(r._c0 for r in predicted.collect()) == sorted(r._c0 for r in split.collect())


def test_rows_in_training_layout_are_not_laid_out_again(spark, data_dir, monkeypatch):
    """Fits that share their rows give the same models as fits that lay them out themselves."""
    train = models.prepare_features(storms.clean(spark, data_dir), ("MaximumWind", "diff", "speed")).select("_c0", "rapid_int", "features")
    forest, logistic = models.fit_forest(train, "rapid_int", num_trees=3), models.fit_logistic(train, "rapid_int", "binomial")
    rows = models.training_layout(train).persist()
    monkeypatch.delattr(models, "training_layout")
    assert models.fit_forest(rows, "rapid_int", num_trees=3, laid_out=True).toDebugString.split("\n")[1:] == forest.toDebugString.split("\n")[1:]
    assert models.fit_logistic(rows, "rapid_int", "binomial", laid_out=True).coefficients == logistic.coefficients
    rows.unpersist()
