"""Reading input tables, adding columns to texts, and cutting long plans at written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from squall.llm.words import slices
from squall.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share, and read it from there.

    Later steps then neither recompute it nor depend on an executor's disk.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def most_frequent(counts: DataFrame, count: str, key: str, limit: int) -> DataFrame:
    """The ``limit`` rows of the highest ``count``, equal ones by ``key``.

    A sorted limit sends so many rows from every task to the driver. Here a histogram
    tells first how high the counts of these rows are, and the others stay where they are.
    """
    level = F.floor(F.log2(count) * 8)
    reached, least = 0, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        least = row.level
        reached += row["count"]
        if reached >= limit:
            break
    return counts.where(level >= least).orderBy(F.desc(count), key).limit(limit)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less its columns of these names, whatever their case."""
    taken = {name.lower() for name in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def add_columns(df: DataFrame, text: str, results: str,
                compute: Callable[[pa.Array], dict[str, object]], max_rows: int = 2048) -> DataFrame:
    """Add columns that ``compute`` derives from slices of about a megabyte of text.

    ``results`` declares the new columns. Input columns of the same names are
    replaced; the others, and the order of rows in a partition, stay.
    """
    added = T.StructType.fromDDL(results)
    kept = without(df, added.names)
    schema = T.StructType(kept.schema.fields + added.fields)
    column = text if text in kept.columns else "replaced text"
    source = df.select(*[F.col(f"`{c}`") for c in kept.columns if c != text], F.col(f"`{text}`").alias(column))
    names, kinds = kept.columns, [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, max_rows):
                new = compute(part.column(column))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in names] + [pa.array(new[f.name], kind) for f, kind in zip(added.fields, kinds)],
                    names=names + added.names)

    return source.mapInArrow(run, schema)
