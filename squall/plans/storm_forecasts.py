"""Forecasts of every storm's wind and position, and how far they were off.

For each lead and value, least squares on a row's own columns tells the change from
now. The weights are fitted on past storms once and saved; forecasting is a plain
expression per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.ml.models import LinearFit, fit_least_squares_each
from squall.operators.storms import with_outcomes
from squall.plans.storms import SCORING, clean, clean_scoring, fitted_folder, raw_observations
from squall.session import run_folder
from squall.sources.tables import read_table

LEADS = (12, 24, 48)
#: What is forecast, and the column that holds its value now.
VALUES = {"wind": "MaximumWind", "latitude": "Latitude", "longitude": "Longitude"}
#: The track's length ``n`` isn't among them: nobody knows it before a storm ends.
PREDICTORS = ("MaximumWind", "diff", "persistence", "product", "InitialMax", "i", "Jday", "Latitude", "Longitude",
              "Latitude_p", "Longitude_p", "speed_z", "speed_m")


def _predictors() -> Column:
    return F.array(*[F.col(c).cast("double") for c in PREDICTORS])


def track_models(spark: SparkSession, base_dir: str) -> dict[str, LinearFit]:
    """Saved weights of the change in each value over each lead, by names such as ``wind 12``.

    A value without a known outcome at some lead has none.
    """
    def fit(folder: str) -> None:
        rows = with_outcomes(clean(spark, base_dir), raw_observations(spark, base_dir), LEADS)
        changes = F.array(*[F.struct(F.concat(F.lit(f"{value} "), "lead_hours").alias("target"), (F.col(f"{value}_outcome") - F.col(now)).alias("change"))
                            for value, now in VALUES.items()])
        train = rows.select(_predictors().alias("x"), F.inline(changes)).where("change is not null")
        found = fit_least_squares_each(train, "target", "x", "change", len(PREDICTORS))
        (spark.createDataFrame([(target, list(m.weights), m.intercept, m.rank) for target, m in found.items()],
                               "target string, weights array<double>, intercept double, rank int")
         .coalesce(1).write.mode("overwrite").parquet(f"{folder}/weights"))

    saved = spark.read.parquet(f"{fitted_folder(spark, base_dir, 'track_forecast', fit)}/weights").collect()
    return {r.target: LinearFit(tuple(r.weights), r.intercept, r.rank) for r in saved}


def forecast(rows: DataFrame, models: dict[str, LinearFit]) -> DataFrame:
    """Add ``wind_forecast``, ``latitude_forecast`` and ``longitude_forecast`` to rows with ``lead_hours``.

    Without a model, no change is forecast.
    """
    rows = rows.withColumn("x", _predictors())
    for value, now in VALUES.items():
        change = F.lit(0.0)
        for lead in LEADS:
            if model := models.get(f"{value} {lead}"):
                change = F.when(F.col("lead_hours") == lead, model.predict(F.col("x"))).otherwise(change)
        rows = rows.withColumn(f"{value}_forecast", F.col(now) + change)
    return rows.drop("x")


def season_forecasts(spark: SparkSession, base_dir: str) -> str:
    """Forecast the storms of the scoring file with the saved models; returns the folder of forecasts and outcomes."""
    out = run_folder(spark, "storm_track_forecast")
    rows = with_outcomes(clean_scoring(spark, base_dir), read_table(spark, base_dir, SCORING), LEADS)
    forecast(rows, track_models(spark, base_dir)).write.parquet(out)
    return out


def storm_track_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wind and position of every storm 12, 24 and 48 hours after each observation, beside what then happened."""
    return spark.read.parquet(season_forecasts(spark, base_dir)).select(
        "_c0", "lead_hours", *[F.col(f"{value}_forecast").alias(value) for value in VALUES], *[f"{value}_outcome" for value in VALUES])


def storm_forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root mean square error per lead and value (``rmse``), beside that of forecasting no change (``rmse_no_change``)."""
    sides = F.array(*[F.struct(F.lit(value).alias("value"), (F.col(f"{value}_forecast") - F.col(f"{value}_outcome")).alias("off"),
                               (F.col(now) - F.col(f"{value}_outcome")).alias("moved")) for value, now in VALUES.items()])
    rows = spark.read.parquet(season_forecasts(spark, base_dir)).select("lead_hours", F.inline(sides)).where("off is not null")
    return rows.groupBy("lead_hours", "value").agg(
        F.count(F.lit(1)).alias("outcomes"), F.sqrt(F.avg(F.col("off") ** 2)).alias("rmse"), F.sqrt(F.avg(F.col("moved") ** 2)).alias("rmse_no_change"))
