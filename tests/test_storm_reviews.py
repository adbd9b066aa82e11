import collections
import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from squall.operators.storms import with_later_wind
from squall.plans import storm_reviews, storms


def pairwise_auc(rows):
    pos, neg = [s for s, y in rows if y], [s for s, y in rows if not y]
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg)) if pos and neg else None


def test_later_wind(spark):
    """A made-up track with gaps, repeated times and missing winds."""
    start = dt.datetime(2026, 1, 1, 5)
    track = [(0, 50), (6, 60), (6, 65), (18, None), (24, 40), (24, 45), (48, 90), (73, 20)]
    seen = [(i, "A", start + dt.timedelta(hours=h), w) for i, (h, w) in enumerate(track)]
    seen += [(100, "B", start + dt.timedelta(hours=12), 200), (101, None, start, 1), (102, "A", None, 300)]
    rows = spark.createDataFrame(seen, "_c0 long, storm_id string, obs_time timestamp, MaximumWind int")
    found = {r._c0: r.later_wind for r in with_later_wind(rows, rows).collect()}
    assert found == {0: 45, 1: 45, 2: 45, 3: 45, 4: 90, 5: 90, 6: None, 7: None, 100: None, 101: None, 102: None}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_season_backtest(spark, request, folder):
    path = request.getfixturevalue(folder)
    scored = {r._c0: r for r in storms.storm_scoring(spark, path).collect()}
    raw = spark.read.parquet(f"{path}/storm_scoring.parquet").select("_c0", "storm_id", "obs_time", "MaximumWind").collect()
    tracks = collections.defaultdict(list)
    for r in raw:
        if r.MaximumWind is not None and r.obs_time is not None:
            tracks[r.storm_id].append((r.obs_time, int(r.MaximumWind)))
    groups = collections.defaultdict(list)
    for r in raw:
        if r._c0 in scored:
            later = [x for x in tracks[r.storm_id] if dt.timedelta(0) < x[0] - r.obs_time <= dt.timedelta(hours=24)]
            row = (scored[r._c0], bool(later) and max(later)[1] >= int(r.MaximumWind) + 30)
            groups[row[0].Status].append(row)
            groups[None].append(row)
    found = {r.Status: r for r in storm_reviews.storm_season_backtest(spark, path).collect()}
    assert set(found) == set(groups)
    for status, rows in groups.items():
        r, auc = found[status], pairwise_auc([(p.probability[1], y) for p, y in rows])
        assert (r.observations, r.intensified, r.predicted, r.hits) == (
            len(rows), sum(y for _, y in rows), sum(p.prediction == 1 for p, _ in rows), sum(y and p.prediction == 1 for p, y in rows))
        assert r.auc is None if auc is None else abs(r.auc - auc) < 1e-9
    if folder == "data_dir":
        assert found[None].auc >= 0.75


def test_model_comparison_never_splits_a_storm(spark, data_dir):
    rows = storms.clean(spark, data_dir).withColumn("fold", storm_reviews.storm_fold()).select("_c0", "storm_id", "fold", "rapid_int").collect()
    assert all(r.fold == int(hashlib.md5(f"42:{r.storm_id}".encode()).hexdigest()[:8], 16) % 5 for r in rows)
    report = storm_reviews.storm_model_comparison(spark, data_dir)
    found = {(r.model, r.fold): r for r in report.collect()}
    assert set(found) == {(m, f) for m in ("forest", "logistic", "linear") for f in range(5)}
    for (model, fold), r in found.items():
        own = [x for x in rows if x.fold == fold]
        assert (r.train_rows, r.test_rows, r.positives) == (len(rows) - len(own), len(own), sum(x.rapid_int == 1 for x in own))
        assert 0 <= r.accuracy <= 1
        if model != "logistic" and min(r.positives, r.test_rows - r.positives) >= 100:
            assert r.auc >= 0.7
    means = report.groupBy("model").agg(F.avg("auc").alias("auc")).collect()
    assert storm_reviews.best_model(report) == max(means, key=lambda r: r.auc).model


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_model_refresh(spark, request, folder):
    path = request.getfixturevalue(folder)
    season = spark.read.parquet(storm_reviews.season_outcomes(spark, path)).collect()
    test = [r for r in season if int(hashlib.md5(f"42:{r.storm_id or ''}".encode()).hexdigest()[:8], 16) % 5 == 0]
    known = storms.clean(spark, path)
    out = storm_reviews.refreshed_model(spark, path)
    found = {r.model: r for r in spark.read.parquet(f"{out}/report").collect()}
    assert set(found) == {"saved", "refreshed"} and found["saved"].path != found["refreshed"].path
    assert found["saved"].train_rows == storms.train_rows(known).count()
    assert found["refreshed"].train_rows == known.count() + len(season) - len(test)
    for r in found.values():
        assert (r.test_rows, r.positives) == (len(test), sum(x.intensified for x in test))
        assert r.auc is None or r.auc >= 0.75 or min(r.positives, r.test_rows - r.positives) < 50
    expected = pairwise_auc([(r.probability[1], r.intensified) for r in test])
    assert found["saved"].auc is None if expected is None else abs(found["saved"].auc - expected) < 1e-9
    assert found["refreshed"].chosen == (expected is not None and found["refreshed"].auc > found["saved"].auc)
    assert found["saved"].chosen != found["refreshed"].chosen
