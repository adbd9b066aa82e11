import collections
import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.ml.models import fit_least_squares, fit_least_squares_each
from squall.operators.storms import with_outcomes
from squall.plans import storm_forecasts, storms


def test_least_squares_of_groups_equals_one_fit_each(spark):
    random = np.random.default_rng(3)
    rows = [("ab"[i % 2], [float(v) for v in random.normal(size=3)], float(random.normal())) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, x array<double>, y double")
    found = fit_least_squares_each(df, "g", "x", "y", 3)
    assert set(found) == {"a", "b"}
    for group, fit in found.items():
        alone = fit_least_squares(df.where(F.col("g") == group), "x", "y", 3)
        assert np.allclose([*fit.weights, fit.intercept], [*alone.weights, alone.intercept])


def test_outcomes_are_not_sent_to_all_tasks(spark, data_dir):
    """However small the observations look, they aren't broadcast."""
    rows = with_outcomes(storms.clean_scoring(spark, data_dir), spark.read.parquet(f"{data_dir}/storm_scoring.parquet"), (12, 24))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_track_forecast(spark, request, folder):
    path = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{path}/storm_scoring.parquet").select("_c0", "storm_id", "obs_time", "MaximumWind", "Latitude", "Longitude").collect()
    seen = collections.defaultdict(list)
    for r in raw:
        seen[r.storm_id, r.obs_time].append(r[3:])
    by_id = {r._c0: r for r in raw}
    rows = storm_forecasts.storm_track_forecast(spark, path).collect()
    wanted = {r._c0 for r in storms.clean_scoring(spark, path).select("_c0").collect()}
    assert sorted((r._c0, r.lead_hours) for r in rows) == sorted((c, h) for c in wanted for h in (12, 24, 48))
    errors = collections.defaultdict(list)
    for r in rows:
        now = by_id[r._c0]
        later = seen.get((now.storm_id, now.obs_time + dt.timedelta(hours=r.lead_hours)), []) if now.storm_id is not None and now.obs_time else []
        outcomes = [max((x[k] for x in later if x[k] is not None), default=None) for k in range(3)]
        assert list(r)[5:] == outcomes and None not in list(r)[2:5]
        for name, k in (("wind", 0), ("latitude", 1), ("longitude", 2)):
            if outcomes[k] is not None:
                errors[r.lead_hours, name].append((r[name] - outcomes[k], now[3 + k] - outcomes[k]))
    report = {(r.lead_hours, r.value): r for r in storm_forecasts.storm_forecast_errors(spark, path).collect()}
    assert set(report) == set(errors)
    for key, pairs in errors.items():
        off, moved = np.sqrt(np.mean(np.square(np.array(pairs, float)), axis=0))
        assert report[key].outcomes == len(pairs) and np.allclose([report[key].rmse, report[key].rmse_no_change], [off, moved])
        if len(pairs) >= 300:
            assert off <= (0.95 if key[1] == "wind" else 0.5) * moved
