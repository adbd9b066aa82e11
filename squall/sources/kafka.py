"""The payments topic: a Kafka source, and file-backed stand-ins with the same envelope.

Only ``value`` carries the payment; ``partition`` and ``offset`` order records
within the topic and ``timestamp`` is the producer's create time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spark's standard Kafka source schema.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def _kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str,
                   extra: Mapping[str, str] | None) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets}
    opts.update(extra or {})
    return opts


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None,
                 min_partitions: int | None = None,
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic`` as a stream (needs the spark-sql-kafka package).

    ``max_offsets_per_trigger`` bounds each micro-batch so a large backlog is
    consumed in steady slices rather than as one huge first batch.
    ``min_partitions`` lets Spark split large (or skewed) topic partitions
    into several tasks, so parsing uses every core without a shuffle.
    """
    extra = dict(options or {})
    if max_offsets_per_trigger:
        extra["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        extra["minPartitions"] = str(min_partitions)
    reader = spark.readStream.format("kafka")
    for k, v in _kafka_options(bootstrap_servers, topic, starting_offsets, extra).items():
        reader = reader.option(k, v)
    return reader.load()


def kafka_batch(spark: SparkSession, bootstrap_servers: str, topic: str,
                starting_offsets: str, ending_offsets: str,
                options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a bounded offset range of ``topic`` in batch (JSON offset specs)."""
    reader = spark.read.format("kafka").option("endingOffsets", ending_offsets)
    for k, v in _kafka_options(bootstrap_servers, topic, starting_offsets, options).items():
        reader = reader.option(k, v)
    return reader.load()


def offset_specs(topic: str, ranges: Mapping[int, tuple[int, int]]) -> tuple[str, str]:
    """Kafka ``startingOffsets`` / ``endingOffsets`` JSON for per-partition [start, end) ranges.

    Kafka's ending offset is exclusive, so the ranges map directly; partitions
    not named are not read.
    """
    import json

    starts = {str(p): int(lo) for p, (lo, _) in sorted(ranges.items())}
    ends = {str(p): int(hi) for p, (_, hi) in sorted(ranges.items())}
    return json.dumps({topic: starts}), json.dumps({topic: ends})


def kafka_offset_range(spark: SparkSession, bootstrap_servers: str, topic: str,
                       ranges: Mapping[int, tuple[int, int]],
                       options: Mapping[str, str] | None = None) -> DataFrame:
    """Read exactly the records of ``topic`` inside per-partition [start, end) offset ranges."""
    start, end = offset_specs(topic, ranges)
    extra = dict(options or {})
    extra["assign"] = json.dumps({topic: sorted(int(p) for p in ranges)})
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", start).option("endingOffsets", end))
    for k, v in extra.items():
        reader = reader.option(k, v)
    return reader.load()


def envelope_file_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files holding Kafka envelope rows as a stream.

    This is the offline form of the topic: each new file is a slice of the
    topic, read once, with the read position kept in the query checkpoint.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
