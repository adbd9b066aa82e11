"""Streaming scoring of storm observation files with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from squall.ml.models import load_model, vectors_as_arrays
from squall.operators.storms import clean_observations
from squall.plans.storms import SCORING, intensification_model_folder
from squall.session import run_folder
from squall.sources.tables import read_table, table_stream
from squall.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER, await_all
from squall.streaming.sinks import parquet_append_query

SCORED_COLUMNS = ("_c0", "Status", "prediction", "probability")


def start_stream_scoring(observations: DataFrame, model_path: str, out_dir: str,
                         checkpoint: str, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Clean arriving observation rows, score them with the saved model, append to ``out_dir``.

    The model is loaded once, when the query is defined; every stage is a
    row-wise transform, so a row's prediction does not depend on how the
    stream is cut into batches.
    """
    model = load_model(model_path)
    scored = vectors_as_arrays(model.transform(clean_observations(observations)))
    return parquet_append_query(scored.select(*SCORED_COLUMNS), out_dir, checkpoint, trigger)


def storm_stream_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the file to score as a stream with the saved intensification model; return the rows."""
    model_path = f"{intensification_model_folder(spark, base_dir)}/model"
    schema = read_table(spark, base_dir, SCORING).schema
    run = run_folder(spark, "storm_stream_scoring")
    await_all([start_stream_scoring(table_stream(spark, base_dir, SCORING, schema), model_path,
                                    f"{run}/scored", f"{run}/checkpoint", AVAILABLE_NOW)])
    return spark.read.parquet(f"{run}/scored")
