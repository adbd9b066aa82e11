"""Status encoding, feature vectors and the repeatable train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Feature slots of the intensification model, in vector order; InitialMax fills two slots.
INTENSIFICATION_SLOTS = ("Latitude", "InitialMax", "Longitude", "MaximumWind", "diff",
                         "MaximumWind_p", "StatusInt", "i", "n", "persistence", "product",
                         "InitialMax", "speed", "speed_z", "speed_m", "Jday", "Latitude_p",
                         "Longitude_p")

# Feature slots of the Status model: the same, with rapid_int in place of the Status index.
STATUS_SLOTS = ("Latitude", "InitialMax", "Longitude", "MaximumWind", "diff", "MaximumWind_p",
                "rapid_int", "i", "n", "persistence", "product", "InitialMax", "speed",
                "speed_z", "speed_m", "Jday", "Latitude_p", "Longitude_p")

SPLIT_SEED = 42
TRAIN_BUCKETS = 70


def status_indexer(input_col: str = "Status", output_col: str = "StatusInt") -> StringIndexer:
    """Number categories by falling frequency, ties by text; unseen ones get the next index."""
    return StringIndexer(inputCol=input_col, outputCol=output_col,
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def fit_status_index(clean: DataFrame, output_col: str = "StatusInt") -> StringIndexerModel:
    """Fit the Status encoding once, on all cleaned rows, before any split."""
    return status_indexer(output_col=output_col).fit(clean)


def status_index_table(spark: SparkSession, clean: DataFrame,
                       model: StringIndexerModel) -> DataFrame:
    """Status, its row count and its index under ``model``.

    The label list is as long as the number of categories, so it is small.
    """
    labels = spark.createDataFrame([(s, float(i)) for i, s in enumerate(model.labels)],
                                   "Status string, index double")
    counts = clean.groupBy("Status").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(labels, "Status").select("Status", "rows", "index")


def assembler(slots: Sequence[str], output_col: str = "features") -> VectorAssembler:
    """Pack the feature slots (repeats allowed) into one vector column."""
    return VectorAssembler(inputCols=list(slots), outputCol=output_col)


def feature_arrays(df: DataFrame, slots: Sequence[str], keep: Sequence[str] = ("_c0",)) -> DataFrame:
    """``keep`` columns plus ``features`` as an array of doubles in slot order."""
    vec = assembler(slots).transform(df)
    return vec.select(*keep, vector_to_array("features").alias("features"))


def split_bucket(id_col: str = "_c0", seed: int = SPLIT_SEED) -> Column:
    """Bucket 0-99 from the first 8 hex digits of md5('<seed>:<id>').

    A pure function of the row id, so the split is the same however the data
    is partitioned or ordered, and on every run.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(100)).cast("int")


def with_split(df: DataFrame, id_col: str = "_c0", seed: int = SPLIT_SEED) -> DataFrame:
    bucket = split_bucket(id_col, seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < TRAIN_BUCKETS, F.lit("train")).otherwise(F.lit("test")))


def train_rows(df: DataFrame, id_col: str = "_c0") -> DataFrame:
    return df.where(split_bucket(id_col) < TRAIN_BUCKETS)


def test_rows(df: DataFrame, id_col: str = "_c0") -> DataFrame:
    return df.where(split_bucket(id_col) >= TRAIN_BUCKETS)
