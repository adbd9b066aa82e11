"""Landing-folder payment files and CSV observation files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One line of a landed JSON-lines file, with the file it came from.
LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def landing_files(spark: SparkSession, folder: str, stream: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw JSON-lines files from a landing folder, one row per line.

    Returns ``file_name``, ``modified`` and ``line``; the text source keeps
    each line unchanged. ``line_no`` is not available from a raw text read, so
    callers that need it use the catalogued form (``LANDING_SCHEMA``).
    """
    if stream:
        reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.load(folder)
    else:
        df = spark.read.format("text").option("recursiveFileLookup", "true").load(folder)
    return df.select(F.col("_metadata.file_path").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("modified"),
                     F.col("value").alias("line"))


def landing_stream(spark: SparkSession, path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files of catalogued landing lines (``LANDING_SCHEMA``) as a stream."""
    reader = spark.readStream.schema(LANDING_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def csv_scan_infer(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   trim: bool = False) -> DataFrame:
    """Read a header CSV; infer column types unless ``schema`` is given.

    Inference costs a full extra pass over the file, so production jobs pass
    the schema of an earlier read (for example the training file's when
    scoring). Values are trimmed of spaces only with ``trim``; a blank heading becomes
    ``_c`` and the column's position.
    """
    reader = (spark.read.option("header", "true")
              .option("ignoreLeadingWhiteSpace", str(trim).lower())
              .option("ignoreTrailingWhiteSpace", str(trim).lower()))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
