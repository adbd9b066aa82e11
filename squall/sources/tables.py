"""Parquet tables named by a folder and a table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet`` (a file or a folder).

    Column pruning and filters of the calling query reach the Parquet scan.
    """
    return spark.read.parquet(table_path(base_dir, name))


def table_stream(spark: SparkSession, base_dir: str, name: str, schema,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Read table ``name`` as a file stream: each file is read once, in arrival order.

    The path is given as a one-character glob so that a table stored as a
    single file streams the same way as a folder of files (a file stream
    source otherwise requires a folder). A backlog is worked off in batches of
    at most ``max_files_per_trigger`` files.
    """
    path = table_path(base_dir, name)
    return (spark.readStream.schema(schema).format("parquet").option("maxFilesPerTrigger", str(max_files_per_trigger))
            .load(path[:-1] + "[" + path[-1] + "]"))
