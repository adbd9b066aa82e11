"""Model metrics as small DataFrames: AUC, accuracy, confusion matrix, baselines."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def grouped_auc(rows: DataFrame, groups: list[str], score: str = "score", positive: str = "positive") -> DataFrame:
    """Positives, negatives and exact ROC AUC of each group; ties count one half.

    All groups are sorted by score in one shuffle, over all tasks. Each task compares
    the rows that it has, and running counts of the pieces before it do the rest, so
    neither many groups nor a large one needs a sort of its own. AUC is null where a
    group has only one class.
    """
    counts = rows.groupBy(*groups, score).agg(F.count_if(positive).alias("positives"), F.count_if(~F.col(positive)).alias("negatives"))
    in_order = counts.repartitionByRange(*groups, score).sortWithinPartitions(*groups, score)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        for piece, batch in enumerate(batches):
            below = batch.groupby(groups, dropna=False, sort=False)["negatives"].cumsum() - batch["negatives"]
            batch["wins"] = batch["positives"] * (below + batch["negatives"] / 2)
            sums = batch.groupby(groups, dropna=False, sort=False, as_index=False)[["positives", "negatives", "wins"]].sum()
            yield sums.assign(part=part, piece=piece)

    kinds = [f for f in counts.schema.fields if f.name in groups]
    pieces = in_order.mapInPandas(compare, T.StructType(kinds + T.StructType.fromDDL(
        "positives long, negatives long, wins double, part int, piece int").fields))
    before = Window.partitionBy(*groups).orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("wins") + F.col("positives").cast("double") * F.coalesce(F.sum("negatives").over(before), F.lit(0))
    return (pieces.withColumn("wins", wins).groupBy(*groups)
            .agg(F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"), F.sum("wins").alias("wins"))
            .withColumn("auc", F.try_divide("wins", F.col("positives").cast("double") * F.col("negatives"))).drop("wins"))


def exact_auc(df: DataFrame, score: Column, is_positive: Column) -> tuple[int, int, float | None]:
    """Positives, negatives and exact ROC AUC of all rows; rows of unknown class are left out."""
    rows = df.select(F.lit(True).alias("all"), score.cast("double").alias("score"), is_positive.alias("positive"))
    found = grouped_auc(rows.where("positive is not null"), ["all"]).first()
    return (found.positives, found.negatives, found.auc) if found else (0, 0, None)


def accuracy(predictions: DataFrame, label_col: str, prediction_col: str = "prediction") -> float:
    row = predictions.agg(F.avg((F.col(label_col).cast("double") == F.col(prediction_col))
                                .cast("double")).alias("a")).first()
    return float(row["a"]) if row["a"] is not None else float("nan")


def confusion_matrix(predictions: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    return (predictions.groupBy(F.col(label_col).cast("double").alias("label"),
                                F.col(prediction_col).cast("double").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("rows")))


def one_vs_rest_auc(spark: SparkSession, predictions: DataFrame, labels: list[str],
                    label_col: str = "label", probability_col: str = "probability") -> DataFrame:
    """Per class present among the labels: positives, negatives, AUC of probability[c]."""
    classes = predictions.select(F.col(label_col).cast("double").alias("true"), F.posexplode(probability_col).alias("class", "score"))
    rows = classes.select(F.col("class").cast("double").alias("label"), "score", (F.col("true") == F.col("class")).alias("positive"))
    names = spark.createDataFrame([(float(i), name) for i, name in enumerate(labels)], "label double, Status string")
    return (grouped_auc(rows, ["label"]).where("positives > 0").join(names, "label", "left")
            .select("label", "Status", "positives", "negatives", "auc"))


def majority_class_accuracy(split_rows: DataFrame, label_cols: tuple[str, ...]) -> DataFrame:
    """Accuracy of always predicting the most frequent training value of each label.

    One pass counts (label column, value) for train and test rows; the
    majority (ties: least text) and its test hits come from ``min_by`` over
    that small table.
    """
    stacked = split_rows.select("split", F.inline(F.array(*[
        F.struct(F.lit(c).alias("label_column"), F.col(c).cast("string").alias("value"))
        for c in label_cols])))
    counts = (stacked.groupBy("label_column", "value")
              .agg(F.count_if(F.col("split") == "train").alias("train_n"),
                   F.count_if(F.col("split") == "test").alias("test_n")))
    order = F.struct(-F.col("train_n"), F.col("value"))
    return (counts.groupBy("label_column")
            .agg(F.min_by("value", order).alias("majority"),
                 F.min_by("test_n", order).alias("hits"),
                 F.sum("test_n").alias("test_rows"))
            .select("label_column", "majority", F.col("test_rows").cast("bigint"),
                    F.try_divide("hits", "test_rows").alias("accuracy")))
