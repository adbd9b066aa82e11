"""Sinks for routed payments: console, CSV folders, and replay-safe per-batch writers.

``foreachBatch`` delivers each micro-batch at least once: after a crash
between a write and the checkpoint commit, the batch is replayed with the same
id. Every batch writer below therefore writes to a folder named by the batch
id and overwrites it, so a replay replaces its own output instead of adding
to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from squall.functions.payments import LEDGER_ODD, ROUTED_COLUMNS
from squall.streaming.runner import DEFAULT_TRIGGER, with_trigger

# CSV settings that keep text unchanged: no trimming, standard quote doubling,
# and a null marker that cannot collide with real text, so empty text stays empty.
NULL_MARKER = "\u0000"
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
}

ROUTED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ROUTED_COLUMNS])


def read_csv_folder(spark: SparkSession, path: str,
                    schema: T.StructType = ROUTED_SCHEMA) -> DataFrame:
    """Read a CSV folder written by these sinks, every column as text."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema)
            .csv(path).select(*schema.names))


def console_writer(num_rows: int = 20) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that prints a batch's first rows with whole cell text; only these reach the driver."""
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        batch.show(num_rows, truncate=False)

    return show


def csv_batch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch as CSV with a header under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").options(**CSV_OPTIONS).csv(_batch_path(out_dir, batch_id))

    return write


def shared_writer(*writers: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands each batch to several writers.

    The source is read and parsed once, as the batch is kept until all have written.
    If one fails, the whole batch comes again with its id, so every writer must replace
    what it wrote for that id.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for writer in writers:
                writer(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def csv_append_query(df: DataFrame, path: str, checkpoint: str,
                     trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append each micro-batch to a CSV folder (exactly once through the sink's commit log)."""
    writer = (df.writeStream.format("csv").outputMode("append").options(**CSV_OPTIONS)
              .option("path", path).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def parquet_append_query(df: DataFrame, path: str, checkpoint: str,
                         trigger: str = DEFAULT_TRIGGER,
                         output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode(output_mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def foreach_batch_query(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                        trigger: str = DEFAULT_TRIGGER,
                        output_mode: str = "append") -> StreamingQuery:
    """Hand each micro-batch and its id to ``fn``."""
    writer = (df.writeStream.foreachBatch(fn).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def batch_summary() -> list[Column]:
    """A batch's row count and the Ledger of its first row in topic order, as aggregates."""
    return [F.count(F.lit(1)).alias("rows"),
            F.min_by("Ledger", F.struct("partition", "offset")).alias("leading_ledger")]


def ledger_file_writer(out_dir: str, audit_dir: str | None = None, mode: str = "per_row",
                       ledger: str = LEDGER_ODD) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing one ledger's payments as CSV with a header.

    ``per_row`` writes the batch's rows whose Ledger is ``ledger``.
    ``first_row`` reproduces the original routing: the whole batch is written
    when its first payment in topic order (partition, offset) is ``ledger``,
    otherwise nothing. An empty batch writes nothing and never fails. With
    ``audit_dir`` set, one audit row per batch records the batch id, the
    wall-clock time, the row count and the leading ledger.
    """
    if mode not in ("per_row", "first_row"):
        raise ValueError("mode must be 'per_row' or 'first_row'")

    def store(rows: DataFrame, batch_id: int) -> None:
        (rows.select(*ROUTED_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS)
         .csv(_batch_path(out_dir, batch_id)))

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            summary = {"rows": 0, "leading_ledger": None}
        elif mode == "per_row":  # counted while the rows are written
            seen = Observation()
            store(batch.observe(seen, *batch_summary()).where(F.col("Ledger") == ledger), batch_id)
            summary = seen.get
        else:
            summary = batch.agg(*batch_summary()).first().asDict()
            if summary["leading_ledger"] == ledger:
                store(batch, batch_id)
        if audit_dir is not None:
            batch.sparkSession.createDataFrame(
                [(int(batch_id), int(summary["rows"]), summary["leading_ledger"])],
                "batch_id bigint, rows bigint, leading_ledger string",
            ).withColumn("batch_time", F.current_timestamp()).select(
                "batch_id", "batch_time", "rows", "leading_ledger"
            ).write.mode("overwrite").parquet(_batch_path(audit_dir, batch_id))

    return write


def ledger_folder_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing every payment into the folder of its Ledger.

    Layout ``<out_dir>/Ledger=<name>/batch_id=<n>/``; dynamic partition
    overwrite replaces exactly the folders of this batch, so a replay never
    duplicates rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*ROUTED_COLUMNS).withColumn("batch_id", F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("Ledger", "batch_id").parquet(out_dir))

    return write


def outcome_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing classified messages into ``routed`` and ``rejected`` folders.

    Both come from one pass over the batch. Layout ``<out_dir>/outcome=<name>/batch_id=<n>/``;
    a replay replaces exactly the folders of its batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        outcome = F.when(F.col("reason").isNull(), "routed").otherwise("rejected")
        (batch.withColumn("outcome", outcome).withColumn("batch_id", F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("outcome", "batch_id").parquet(out_dir))

    return write
