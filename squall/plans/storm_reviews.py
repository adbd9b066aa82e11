"""Judging storm models: against what a season really brought, and against each other."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.ml.evaluation import exact_auc, grouped_auc
from squall.ml.features import INTENSIFICATION_SLOTS, SPLIT_SEED, assembler, fit_status_index, train_rows
from squall.ml.models import (fit_forest, fit_least_squares, fit_logistic, forest_pipeline, prepare_features, saved_model,
                              training_layout, vectors_as_arrays)
from squall.operators import storms as ops
from squall.plans.storms import SCORING, clean, clean_scoring, intensification_model_folder, persisted, score_observations
from squall.session import run_folder
from squall.sources.tables import read_table

RAPID_KNOTS = 30
FOLDS = 5


def season_outcomes(spark: SparkSession, base_dir: str) -> str:
    """Score the season with the saved model, add what each storm then did, and write it to a folder."""
    model_path = f"{intensification_model_folder(spark, base_dir)}/model"
    scored = score_observations(model_path, clean_scoring(spark, base_dir))
    known = ops.with_later_wind(scored, read_table(spark, base_dir, SCORING))
    intensified = F.coalesce(F.col("later_wind") >= F.col("MaximumWind") + RAPID_KNOTS, F.lit(False))
    out = run_folder(spark, "season_outcomes")
    known.withColumn("intensified", intensified).write.parquet(out)
    return out


def storm_season_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the saved model predicted the season, per Status and (with null Status) for all rows."""
    known = spark.read.parquet(season_outcomes(spark, base_dir))
    # Each row counts for its Status and for all.
    rows = known.select(F.explode(F.array("Status", F.lit(None))).alias("Status"), "intensified", "prediction", F.col("probability")[1].alias("score"))
    hit = F.col("prediction") == 1
    counts = rows.groupBy("Status").agg(F.count(F.lit(1)).alias("observations"), F.count_if("intensified").alias("intensified"),
                                        F.count_if(hit).alias("predicted"), F.count_if(hit & F.col("intensified")).alias("hits"))
    auc = grouped_auc(rows, ["Status"], positive="intensified").select(F.col("Status").alias("of"), "auc")
    return counts.join(auc, F.col("Status").eqNullSafe(F.col("of")), "left").drop("of")


def storm_fold() -> Column:
    """The cross-validation fold of a storm, the same for all its observations and on every run."""
    digest = F.md5(F.concat(F.lit(f"{SPLIT_SEED}:"), F.coalesce("storm_id", F.lit(""))))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % FOLDS).cast("int")


def _scores(train: DataFrame, test: DataFrame, categories: int, folder: str) -> dict[str, DataFrame]:
    """``score`` and ``prediction`` of the test rows by each model, fitted on the training rows and saved in ``folder``."""
    found = {}
    # Each fit reads its rows many times, so they are laid out once for all three.
    with persisted(training_layout(train)) as rows:
        forest = fit_forest(rows, "rapid_int", categories=categories, laid_out=True)
        logistic = fit_logistic(rows, "rapid_int", "binomial", laid_out=True)
        line = fit_least_squares(rows.withColumn("x", vector_to_array("features")), "x", "rapid_int", len(INTENSIFICATION_SLOTS))
    for name, model in (("forest", forest), ("logistic", logistic)):
        scored = saved_model(PipelineModel(stages=[model]), f"{folder}/{name}").transform(test)
        found[name] = scored.withColumn("score", F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)))
    arrays = test.withColumn("x", vector_to_array("features"))
    found["linear"] = arrays.withColumn("score", line.predict(F.col("x"))).withColumn("prediction", (F.col("score") >= 0.5).cast("double"))
    return found


def cross_validation(spark: SparkSession, base_dir: str) -> str:
    """Predict every storm with models that never saw it; returns the folder of all predictions by model and fold."""
    out, models = run_folder(spark, "storm_cross_validation"), run_folder(spark, "storm_cross_validation_models")
    with persisted(clean(spark, base_dir).withColumn("fold", storm_fold())) as rows:
        index = fit_status_index(rows)
        prepared = prepare_features(rows, INTENSIFICATION_SLOTS, [index]).select("_c0", "fold", "rapid_int", "features")
        for fold in sorted(r.fold for r in rows.select("fold").distinct().collect()):
            train, test = prepared.where(F.col("fold") != fold), prepared.where(F.col("fold") == fold)
            for name, scored in _scores(train, test, len(index.labels) + 1, f"{models}/fold={fold}").items():
                scored.select("_c0", "rapid_int", "score", "prediction").write.parquet(f"{out}/model={name}/fold={fold}")
    return out


def best_model(report: DataFrame) -> str | None:
    """The model with the highest mean AUC over its folds; of equals, the first by name."""
    means = report.groupBy("model").agg(F.avg("auc").alias("auc")).where("auc is not null")
    first = means.orderBy(F.desc("auc"), "model").first()
    return first.model if first else None


def storm_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, AUC and accuracy of each model and fold, when no storm is in both training and test.

    The best model is logged, and ``best_model`` names it for a report.
    """
    rows = (spark.read.parquet(cross_validation(spark, base_dir)).withColumn("fold", F.col("fold").cast("int"))
            .withColumn("positive", F.col("rapid_int") == 1))
    folds = rows.groupBy("model", "fold").agg(F.count(F.lit(1)).alias("test_rows"), F.avg((F.col("prediction") == F.col("rapid_int")).cast("double")).alias("accuracy"))
    total = folds.groupBy("model").agg(F.sum("test_rows").alias("total"))
    auc = grouped_auc(rows, ["model", "fold"])
    out = run_folder(spark, "storm_model_comparison")
    (folds.join(total, "model").join(auc, ["model", "fold"])
     .select("model", "fold", (F.col("total") - F.col("test_rows")).alias("train_rows"), "test_rows", "positives", "auc", "accuracy").write.parquet(out))
    report = spark.read.parquet(out)
    logging.getLogger(__name__).info("Best model of rapid intensification: %s", best_model(report))
    return report


def refreshed_model(spark: SparkSession, base_dir: str) -> str:
    """Retrain the intensification model with the season's outcomes, and compare it with the saved one.

    A fifth of the season's storms is kept for the comparison; all other rows train the
    new model. The returned folder holds it (``model``) and the comparison (``report``),
    where ``path`` is each model's folder and ``chosen`` marks the one to score with from
    now on. The saved model stays as it is.
    """
    out = run_folder(spark, "storm_model_refresh")
    season = spark.read.parquet(season_outcomes(spark, base_dir)).withColumn("rapid_int", F.col("intensified").cast("int"))
    known = clean(spark, base_dir)
    test = season.where(storm_fold() == 0)
    # Both files number their rows from 0, and repeatable training needs one number for each row.
    columns = [c for c in known.columns if c in season.columns and c != "_c0"]
    rows = (known.select((F.col("_c0") * 2).alias("_c0"), *columns)
            .unionByName(season.where(storm_fold() != 0).select((F.col("_c0") * 2 + 1).alias("_c0"), *columns)))
    with persisted(rows) as train:
        index = fit_status_index(train)
        forest = fit_forest(prepare_features(train, INTENSIFICATION_SLOTS, [index]), "rapid_int", categories=len(index.labels) + 1)
        model = saved_model(forest_pipeline([index, assembler(INTENSIFICATION_SLOTS)], forest), f"{out}/model")
        sizes = {"saved": train_rows(known).count(), "refreshed": train.count()}
    again = vectors_as_arrays(model.transform(test.drop("StatusInt", "features", "rawPrediction", "probability", "prediction")))
    found = {name: exact_auc(scored, F.coalesce(F.get("probability", F.lit(1)), F.lit(0.0)), F.col("rapid_int") == 1)
             for name, scored in (("saved", test), ("refreshed", again))}
    better = None not in (found["saved"][2], found["refreshed"][2]) and found["refreshed"][2] > found["saved"][2]
    paths = {"saved": f"{intensification_model_folder(spark, base_dir)}/model", "refreshed": f"{out}/model"}
    report = [(name, sizes[name], p + n, p, auc, better == (name == "refreshed"), paths[name]) for name, (p, n, auc) in found.items()]
    (spark.createDataFrame(report, "model string, train_rows long, test_rows long, positives long, auc double, chosen boolean, path string")
     .coalesce(1).write.parquet(f"{out}/report"))
    return out


def storm_model_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved and the retrained intensification model on storms that neither has seen, and which is chosen."""
    return spark.read.parquet(f"{refreshed_model(spark, base_dir)}/report").drop("path")
