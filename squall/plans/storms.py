"""Storm observation jobs: cleaning, reports, model training, evaluation and scoring.

Each job takes ``(spark, base_dir)`` and reads ``storm_observations`` (the
labelled training file) and, where needed, ``storm_scoring`` (the file to
score). Trained models, exported predictions and metrics are written under
the session's checkpoint folder, keyed by the input folder, so that scoring
jobs load the saved model instead of refitting it.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from squall.ml import evaluation as ev
from squall.ml.features import (INTENSIFICATION_SLOTS, STATUS_SLOTS, assembler, feature_arrays,
                                fit_status_index, status_index_table, test_rows, train_rows,
                                with_split)
from squall.ml.models import (fit_forest, fit_least_squares, fit_logistic, forest_pipeline,
                              LinearFit, linear_coefficient_rows, load_model, logistic_coefficient_rows,
                              prepare_features, saved_model, save_model, vectors_as_arrays)
from squall.operators import storms as ops
from squall.session import files_fingerprint, run_folder, stable_folder
from squall.sources.files import csv_scan_infer
from squall.sources.tables import read_table, table_path

OBSERVATIONS = "storm_observations"
SCORING = "storm_scoring"


@contextmanager
def persisted(df: DataFrame):
    """Keep ``df`` cached (memory, spilling to disk) while a model is fitted on it."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def raw_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled storm observation file as read (text columns still text)."""
    return read_table(spark, base_dir, OBSERVATIONS)


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned training observations: text converted to numbers, incomplete rows dropped."""
    return ops.clean_observations(raw_observations(spark, base_dir))


def clean_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """The file to score, cleaned the same way (it has no rapid_int label)."""
    return ops.clean_observations(read_table(spark, base_dir, SCORING))


# ---------------------------------------------------------------- cleaning and reports

def storm_typed_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every observation with text columns converted and its count of nulls."""
    return ops.typed_observations(raw_observations(spark, base_dir))


def storm_clean_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned observations every storm model starts from."""
    return clean(spark, base_dir)


def storm_lag_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose previous-wind or wind-change columns disagree with the track."""
    return ops.lag_consistency(ops.typed_observations(raw_observations(spark, base_dir)))


def storm_duplicate_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """(storm, time) pairs recorded more than once, and whether the copies agree."""
    return ops.duplicate_observations(raw_observations(spark, base_dir))


def storm_track_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per storm: distinct times, first and last time, peak wind, declared length."""
    return ops.track_summary(raw_observations(spark, base_dir))


def strongest_storms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten storms with the highest peak wind among cleaned rows."""
    return ops.strongest_storms(clean(spark, base_dir))


def rapid_int_rate_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rapid intensification per Status text."""
    return ops.rapid_int_rate_by_status(clean(spark, base_dir))


def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric feature."""
    return ops.feature_summary(clean(spark, base_dir))


def feature_label_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each numeric feature with rapid_int."""
    return ops.feature_label_correlation(clean(spark, base_dir))


def feature_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of each numeric feature."""
    return ops.feature_quantiles_approx(clean(spark, base_dir))


def eval_auc_by_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact AUC of the wind change as a score for the rapid-intensification label."""
    p, n, auc = ev.exact_auc(clean(spark, base_dir), F.col("diff"), F.col("rapid_int") == 1)
    return spark.createDataFrame([(p, n, auc)], "positives bigint, negatives bigint, auc double")


def status_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status categories numbered by falling frequency, the encoding both models use."""
    rows = clean(spark, base_dir)
    return status_index_table(spark, rows, fit_status_index(rows))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hash bucket (0-99) and train/test split of every cleaned row."""
    return with_split(clean(spark, base_dir)).select("_c0", "bucket", "split")


def majority_class_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of always predicting the most frequent training value, per label."""
    return ev.majority_class_accuracy(with_split(clean(spark, base_dir)), ("Status", "rapid_int"))


def intensification_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 18-slot feature vector of the intensification model per row."""
    rows = clean(spark, base_dir)
    indexed = fit_status_index(rows).transform(rows)
    return feature_arrays(indexed, INTENSIFICATION_SLOTS)


def status_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 18-slot feature vector of the Status model per row."""
    return feature_arrays(clean(spark, base_dir), STATUS_SLOTS)


def status_frequency_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status frequencies of the training and scoring files side by side."""
    train = clean(spark, base_dir)
    index = status_index_table(spark, train, fit_status_index(train))
    score = clean_scoring(spark, base_dir)
    return ops.status_frequency_drift(train, score, index)


def unseen_status_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows to score whose Status never occurs in cleaned training data."""
    return ops.unseen_status_rows(clean(spark, base_dir), clean_scoring(spark, base_dir))


def storm_feature_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the file's lag and motion columns agree with those rebuilt from the tracks.

    All observations with the rebuilt columns are written to a fresh folder on the way.
    """
    out = run_folder(spark, "storm_feature_rebuild")
    ops.rebuild_lags(ops.typed_observations(raw_observations(spark, base_dir))).write.parquet(out)
    return ops.lag_rebuild_report(spark.read.parquet(out))


def csv_schema_check(spark: SparkSession, training_csv: str, scoring_csv: str) -> DataFrame:
    """Inferred type and filled fields of every column of two header CSV files, side by side.

    Run it before scoring a new file: a column that is missing or typed differently
    would make the model fail or see nulls.
    """
    found: dict[str, dict[str, tuple[str, int]]] = {}
    for side, path in (("training", training_csv), ("scoring", scoring_csv)):
        rows = csv_scan_infer(spark, path, trim=True)
        filled = rows.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in rows.columns]).first()
        for name, kind in rows.dtypes:
            kind = "double" if kind.startswith("decimal") else kind
            kind = kind if kind in ("int", "bigint", "double", "timestamp") else "string"
            found.setdefault(name, {})[side] = (kind, filled[name])
    lines = [(name, *(sides.get(side, (None, None))[part] for part in (0, 1) for side in ("training", "scoring")))
             for name, sides in found.items()]
    report = spark.createDataFrame(lines, "column_name string, training_type string, scoring_type string, "
                                          "training_filled long, scoring_filled long")
    return report.withColumn("same_type", F.coalesce(F.col("training_type") == F.col("scoring_type"), F.lit(False)))


# ---------------------------------------------------------------- forests

def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _model_folder(spark: SparkSession, base_dir: str, name: str) -> str:
    """The folder of a model of the observations as they are now: a changed table gets another one."""
    path = table_path(base_dir, OBSERVATIONS)
    return stable_folder(spark, name, path, files_fingerprint(spark, path))


def intensification_model_folder(spark: SparkSession, base_dir: str, refit: bool = False) -> str:
    """Train (once) the 100-tree forest for rapid_int and keep model, predictions and metrics.

    The Status index is fitted on all cleaned rows and saved inside the model,
    so scoring reuses the training encoding. Predictions of the test rows are
    exported with every input column, vectors as arrays.
    """
    folder = _model_folder(spark, base_dir, "intensification_model")
    if not refit and _exists(spark, f"{folder}/metrics"):
        return folder
    with persisted(clean(spark, base_dir)) as rows:
        index_model = fit_status_index(rows)
        prepared = prepare_features(rows, INTENSIFICATION_SLOTS, [index_model])
        forest = fit_forest(train_rows(prepared), "rapid_int", categories=len(index_model.labels) + 1)
        model = saved_model(forest_pipeline([index_model, assembler(INTENSIFICATION_SLOTS)], forest), f"{folder}/model")
        predictions = vectors_as_arrays(model.transform(test_rows(rows)))
        predictions.write.mode("overwrite").parquet(f"{folder}/predictions")
    exported = spark.read.parquet(f"{folder}/predictions")
    p, n, auc = ev.exact_auc(exported, F.col("probability")[1], F.col("rapid_int") == 1)
    acc = ev.accuracy(exported, "rapid_int")
    spark.createDataFrame([("rapid_int", p + n, auc, acc)],
                          "label string, test_rows bigint, auc double, accuracy double"
                          ).write.mode("overwrite").parquet(f"{folder}/metrics")
    return folder


def storm_intensification_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the rapid-intensification forest."""
    folder = intensification_model_folder(spark, base_dir)
    return spark.read.parquet(f"{folder}/predictions").select(
        "_c0", "rapid_int", "prediction", "probability")


def intensification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test AUC and accuracy of the rapid-intensification forest."""
    return spark.read.parquet(f"{intensification_model_folder(spark, base_dir)}/metrics")


def forest_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each feature slot in the rapid-intensification forest."""
    forest = load_model(f"{intensification_model_folder(spark, base_dir)}/model").stages[-1]
    imp = forest.featureImportances.toArray()
    return spark.createDataFrame(
        [(i, INTENSIFICATION_SLOTS[i], float(imp[i])) for i in range(len(INTENSIFICATION_SLOTS))],
        "slot int, feature string, importance double")


def status_model_folder(spark: SparkSession, base_dir: str, refit: bool = False) -> str:
    """Train (once) the 100-tree Status forest; export test predictions, accuracy and AUCs.

    Its label index is fitted on all cleaned rows before the split.
    """
    folder = _model_folder(spark, base_dir, "status_model")
    if not refit and _exists(spark, f"{folder}/metrics"):
        return folder
    with persisted(clean(spark, base_dir)) as rows:
        label_model = fit_status_index(rows, output_col="label").setHandleInvalid("error")
        prepared = prepare_features(rows, STATUS_SLOTS, [label_model])
        model = saved_model(forest_pipeline([], fit_forest(train_rows(prepared), "label")), f"{folder}/model")
        predictions = vectors_as_arrays(model.transform(test_rows(prepared)))
        predictions.write.mode("overwrite").parquet(f"{folder}/predictions")
    exported = spark.read.parquet(f"{folder}/predictions")
    ev.one_vs_rest_auc(spark, exported, list(label_model.labels)).write.mode(
        "overwrite").parquet(f"{folder}/one_vs_rest_auc")
    spark.createDataFrame([("Status", exported.count(), None, ev.accuracy(exported, "label"))],
                          "label string, test_rows bigint, auc double, accuracy double"
                          ).write.mode("overwrite").parquet(f"{folder}/metrics")
    return folder


def storm_status_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the Status forest."""
    folder = status_model_folder(spark, base_dir)
    return spark.read.parquet(f"{folder}/predictions").select(
        "_c0", "Status", "label", "prediction", "probability")


def status_model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows and accuracy of the Status forest, as one row."""
    return spark.read.parquet(f"{status_model_folder(spark, base_dir)}/metrics").select(
        "label", "test_rows", "accuracy")


def status_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out Status forest predictions counted per true and predicted class."""
    return ev.confusion_matrix(storm_status_model(spark, base_dir))


def status_one_vs_rest_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-versus-rest AUC of the Status forest for each class in the test rows."""
    return spark.read.parquet(f"{status_model_folder(spark, base_dir)}/one_vs_rest_auc")


def score_observations(model_path: str, rows: DataFrame) -> DataFrame:
    """Score cleaned rows with a saved pipeline: no refit, and no label needed.

    A Status absent from training gets the index after the last training
    category, so each row's result depends only on the row and the model.
    """
    return vectors_as_arrays(load_model(model_path).transform(rows))


def storm_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the unlabelled file with the saved intensification model; export to a new folder."""
    model_path = f"{intensification_model_folder(spark, base_dir)}/model"
    out = run_folder(spark, "storm_scoring") + "/predictions"
    score_observations(model_path, clean_scoring(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out).select("_c0", "Status", "prediction", "probability")


# ---------------------------------------------------------------- linear and logistic

def _preparation(rows: DataFrame, model: str):
    """Fitted preparation stages, feature slots and label column of a storm model.

    ``model`` is ``rapid_int`` (Status index as a feature) or ``status``
    (Status index as the label, rapid_int as a feature).
    """
    if model == "rapid_int":
        return [fit_status_index(rows)], INTENSIFICATION_SLOTS, "rapid_int"
    label = fit_status_index(rows, output_col="label").setHandleInvalid("error")
    return [label], STATUS_SLOTS, "label"


def prepared_features(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    """Cleaned rows with the model's ``features`` vector (and label) for every row."""
    rows = clean(spark, base_dir)
    stages, slots, _ = _preparation(rows, model)
    return prepare_features(rows, slots, stages)


def fitted_folder(spark: SparkSession, base_dir: str, name: str, fit: Callable[[str], None]) -> str:
    """The folder of a model that ``fit(folder)`` saves once for the observations as they are now."""
    folder = _model_folder(spark, base_dir, name)
    if not _exists(spark, f"{folder}/complete"):
        fit(folder)
        spark.range(1).write.mode("overwrite").parquet(f"{folder}/complete")
    return folder


def _linear_model(spark: SparkSession, base_dir: str, model: str) -> tuple[LinearFit, PipelineModel]:
    """Least squares on the training rows, fitted once, with the steps that prepare its features."""
    def fit(folder: str) -> None:
        with persisted(clean(spark, base_dir)) as rows:
            stages, slots, label = _preparation(rows, model)
            preparation = PipelineModel(stages=[*stages, assembler(slots)])
            train = preparation.transform(train_rows(rows)).withColumn("x", vector_to_array("features"))
            found = fit_least_squares(train, "x", label, len(slots))
        save_model(preparation, f"{folder}/preparation")
        (spark.createDataFrame([(list(found.weights), found.intercept, found.rank)], "weights array<double>, intercept double, rank int")
         .write.mode("overwrite").parquet(f"{folder}/weights"))

    folder = fitted_folder(spark, base_dir, f"linear_{model}", fit)
    saved = spark.read.parquet(f"{folder}/weights").first()
    return LinearFit(tuple(saved.weights), saved.intercept, saved.rank), load_model(f"{folder}/preparation")


def _linear_test_predictions(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    fit, preparation = _linear_model(spark, base_dir, model)
    test = preparation.transform(test_rows(clean(spark, base_dir))).withColumn("x", vector_to_array("features"))
    return test.withColumn("prediction", fit.predict(F.col("x")))


def linear_regression_rapid_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of least squares on the intensification features."""
    return _linear_test_predictions(spark, base_dir, "rapid_int").select("_c0", "rapid_int", "prediction")


def linear_regression_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of least squares for the Status index."""
    return _linear_test_predictions(spark, base_dir, "status").select("_c0", "label", "prediction")


def _regression_metrics(test: DataFrame, label_col: str, model: str) -> DataFrame:
    y = F.col(label_col).cast("double")
    err = y - F.col("prediction")
    return test.agg(F.count(F.lit(1)).alias("test_rows"),
                    F.sum(err * err).alias("sse"), F.var_pop(y).alias("var_y")).select(
        F.lit(model).alias("model"), "test_rows",
        F.sqrt(F.try_divide("sse", "test_rows")).alias("rmse"),
        (F.lit(1.0) - F.try_divide("sse", F.col("var_y") * F.col("test_rows"))).alias("r2"))


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE and R-squared of both least-squares models on held-out rows."""
    a = _regression_metrics(linear_regression_rapid_int(spark, base_dir), "rapid_int", "rapid_int")
    b = _regression_metrics(linear_regression_status(spark, base_dir), "label", "status")
    return a.unionByName(b)


def linear_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares weights per feature slot and intercepts of both models."""
    fit_a, _ = _linear_model(spark, base_dir, "rapid_int")
    fit_b, _ = _linear_model(spark, base_dir, "status")
    rows = (linear_coefficient_rows(fit_a, INTENSIFICATION_SLOTS, "rapid_int")
            + linear_coefficient_rows(fit_b, STATUS_SLOTS, "status"))
    return spark.createDataFrame(rows, "model string, slot int, feature string, weight double")


def _logistic_model(spark: SparkSession, base_dir: str, model: str) -> PipelineModel:
    """Elastic-net logistic regression on the training rows with its preparation, fitted once."""
    def fit(folder: str) -> None:
        family = "binomial" if model == "rapid_int" else "multinomial"
        with persisted(clean(spark, base_dir)) as rows:
            stages, slots, label = _preparation(rows, model)
            fitted = fit_logistic(prepare_features(train_rows(rows), slots, stages), label, family)
        save_model(PipelineModel(stages=[*stages, assembler(slots), fitted]), f"{folder}/model")

    return load_model(fitted_folder(spark, base_dir, f"logistic_{model}", fit) + "/model")


def _logistic_test_predictions(spark: SparkSession, base_dir: str, model: str) -> DataFrame:
    fitted = _logistic_model(spark, base_dir, model)
    return vectors_as_arrays(fitted.transform(test_rows(clean(spark, base_dir))))


def logistic_regression_rapid_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the elastic-net logistic model for rapid_int."""
    out = _logistic_test_predictions(spark, base_dir, "rapid_int")
    return out.select("_c0", "rapid_int", "prediction", "probability")


def logistic_regression_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the multinomial elastic-net logistic model for Status."""
    out = _logistic_test_predictions(spark, base_dir, "status")
    return out.select("_c0", "label", "prediction", "probability")


def logistic_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficient matrices and intercept vectors of both logistic models."""
    m_a, m_b = (_logistic_model(spark, base_dir, model).stages[-1] for model in ("rapid_int", "status"))
    rows = (logistic_coefficient_rows(m_a, INTENSIFICATION_SLOTS, "rapid_int")
            + logistic_coefficient_rows(m_b, STATUS_SLOTS, "status"))
    return spark.createDataFrame(
        rows, "model string, class int, slot int, feature string, value double")
