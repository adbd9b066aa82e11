"""Model training, prediction export and coefficient reports.

Training is distributed by MLlib (forests, logistic regression) or by a
blocked QR factorisation over partitions (least squares). Only model-sized
objects reach the driver: tree ensembles, coefficient vectors and per-task
triangular factors whose size depends on the number of features, never on the
number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.ml.features import assembler

FOREST_TREES = 100
FOREST_SEED = 42
FACTOR_GROUPS = 16


def training_layout(df: DataFrame, id_col: str = "_c0") -> DataFrame:
    """Fix the partitioning and row order of training rows.

    MLlib samples rows per partition with seeds derived from the partition
    index, so a seeded fit is repeatable only when each partition holds the
    same rows in the same order: hash on the row id, then sort within
    partitions. The number of partitions depends on the rows alone, not on the
    cluster or its settings: about 10 for 20,000 rows, 2,000 for a billion.
    """
    n = int(df.count() ** 0.5 / 16) + 1
    return df.repartition(n, id_col).sortWithinPartitions(id_col)


def vectors_as_arrays(df: DataFrame) -> DataFrame:
    """Replace every ML vector column by an array of doubles (for export and results)."""
    from pyspark.ml.linalg import VectorUDT

    cols = [vector_to_array(F.col(f.name)).alias(f.name) if isinstance(f.dataType, VectorUDT)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def fit_forest(train: DataFrame, label_col: str, features_col: str = "features",
               num_trees: int = FOREST_TREES, seed: int = FOREST_SEED, categories: int = 0, laid_out: bool = False):
    """A random forest classifier with MLlib defaults (depth 5, 32 bins, Gini).

    ``categories`` is the number of values of the largest categorical feature,
    which needs as many bins. ``laid_out`` rows come from ``training_layout``.
    """
    rf = RandomForestClassifier(labelCol=label_col, featuresCol=features_col,
                                numTrees=num_trees, seed=seed, maxBins=max(32, categories + 1))
    return rf.fit(train if laid_out else training_layout(train))


def forest_pipeline(stages: Sequence, forest) -> PipelineModel:
    """Bundle already fitted preparation stages with the forest into one savable model."""
    return PipelineModel(stages=list(stages) + [forest])


# ---------------------------------------------------------------- least squares

@dataclass(frozen=True)
class LinearFit:
    """Ordinary least squares weights per feature slot and the intercept."""

    weights: tuple[float, ...]
    intercept: float
    rank: int

    def predict(self, features: Column) -> Column:
        """The fitted linear function of an array-of-doubles column, as a JVM expression."""
        expr = F.lit(self.intercept)
        for i, w in enumerate(self.weights):
            expr = expr + F.lit(w) * features[i]
        return expr


def _block_qr(width: int):
    def factor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, width))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["xy"].to_numpy())
            r = np.linalg.qr(np.vstack([r, x]), mode="r")
        if r.shape[0]:
            yield pd.DataFrame({"r": list(r)})
    return factor


def fit_least_squares(train: DataFrame, features_col: str, label_col: str, num_features: int,
                      rcond: float = 1e-10) -> LinearFit:
    """Exact least squares with an intercept, tolerant of repeated or dependent slots.

    Each task reduces its rows of ``[X, 1, y]`` to a triangular factor R
    (tall-skinny QR). A few tasks factor these again, so that the driver stacks a
    fixed number of factors however many tasks there were. The solution is the minimum-norm one, so duplicated slots share
    their weight and the fitted values equal those of any least-squares fit.
    """
    k = num_features
    width = k + 2
    xy = train.select(F.concat(F.col(features_col).cast("array<double>"),
                               F.array(F.lit(1.0), F.col(label_col).cast("double"))).alias("xy"))
    factor = _block_qr(width)
    blocks = xy.mapInPandas(factor, "r array<double>").select(F.col("r").alias("xy"))
    blocks = blocks.repartition(FACTOR_GROUPS, "xy").mapInPandas(factor, "r array<double>").collect()
    return _solved([row["r"] for row in blocks], k, rcond)


def _solved(blocks: list[list[float]], k: int, rcond: float) -> LinearFit:
    """The minimum-norm solution from the rows of all triangular factors."""
    width = k + 2
    r = np.linalg.qr(np.array(blocks, dtype=float), mode="r")
    a, b = r[:, :width - 1], r[:, width - 1]
    scale = np.linalg.norm(a, axis=0)
    scale[scale == 0] = 1.0
    sol, _, rank, _ = np.linalg.lstsq(a / scale, b, rcond=rcond)
    beta = sol / scale
    return LinearFit(weights=tuple(float(w) for w in beta[:k]), intercept=float(beta[k]),
                     rank=int(rank))


def fit_least_squares_each(train: DataFrame, group_col: str, features_col: str, label_col: str, num_features: int,
                           rcond: float = 1e-10) -> dict[str, LinearFit]:
    """``fit_least_squares`` for each value of a text column, in one pass over the rows.

    There must be few groups, as every task keeps a factor for each.
    """
    width = num_features + 2
    factor = _block_qr(width)

    def factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, pd.DataFrame] = {}
        for pdf in batches:
            for group, part in pdf.groupby("group", sort=False):
                rows = pd.concat([held[group], part[["xy"]]]) if group in held else part
                held[group] = next(factor(iter([rows]))).rename(columns={"r": "xy"})
        for group, rows in held.items():
            yield rows.assign(group=group)[["group", "xy"]]

    xy = train.select(F.col(group_col).alias("group"), F.concat(F.col(features_col).cast("array<double>"),
                                                                F.array(F.lit(1.0), F.col(label_col).cast("double"))).alias("xy"))
    schema = "group string, xy array<double>"
    blocks = xy.mapInPandas(factors, schema).repartition(FACTOR_GROUPS, "xy").mapInPandas(factors, schema).collect()
    rows: dict[str, list[list[float]]] = {}
    for block in blocks:
        rows.setdefault(block.group, []).append(block.xy)
    return {group: _solved(found, num_features, rcond) for group, found in rows.items()}


def linear_coefficient_rows(fit: LinearFit, slots: Sequence[str], model: str) -> list[tuple]:
    rows = [(model, i, slots[i], float(w)) for i, w in enumerate(fit.weights)]
    rows.append((model, None, "intercept", float(fit.intercept)))
    return rows


# ---------------------------------------------------------------- logistic

def fit_logistic(train: DataFrame, label_col: str, family: str, features_col: str = "features",
                 max_iter: int = 10, reg_param: float = 0.3, elastic_net: float = 0.8, laid_out: bool = False):
    """Elastic-net logistic regression (0.8 of the penalty is L1), binomial or multinomial.

    ``laid_out`` rows come from ``training_layout``.
    """
    lr = LogisticRegression(labelCol=label_col, featuresCol=features_col, family=family,
                            maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net)
    return lr.fit(train if laid_out else training_layout(train))


def logistic_coefficient_rows(model, slots: Sequence[str], name: str) -> list[tuple]:
    """(model, class, slot, feature, value) for the coefficient matrix and intercept vector."""
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = []
    for c in range(matrix.shape[0]):
        for s in range(matrix.shape[1]):
            rows.append((name, c, s, slots[s], float(matrix[c, s])))
        rows.append((name, c, None, "intercept", float(intercepts[c])))
    return rows


def prepare_features(df: DataFrame, slots: Sequence[str], stages: Sequence = ()) -> DataFrame:
    """Apply fitted preparation ``stages`` (e.g. the Status index), then assemble the slots."""
    for stage in stages:
        df = stage.transform(df)
    return assembler(slots).transform(df)


def export_csv(df: DataFrame, path: str) -> None:
    """Write predictions to a CSV folder with a header; vectors and arrays become JSON arrays.

    A distributed write: every task writes its own part file, nothing is
    collected to the driver.
    """
    from pyspark.ml.linalg import VectorUDT

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, VectorUDT):
            cols.append(F.to_json(vector_to_array(F.col(f.name))).alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    (df.select(*cols).write.mode("overwrite").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def saved_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save a freshly fitted model and return it as loaded.

    A fresh model still holds its training summary, which Spark would send along with
    every prediction and can't always serialise. The loaded one has none.
    """
    save_model(model, path)
    return load_model(path)
