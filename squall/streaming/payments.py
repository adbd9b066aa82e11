"""Streaming payment jobs.

Each ``start_*`` function takes a streaming DataFrame (the topic as Kafka
envelope rows, or landing-file lines), output folders and a checkpoint folder,
starts the query and returns it without blocking, so several sinks run side
by side. Each ``*_job`` function is the bounded form over a table folder: it
drains what exists (``availableNow``) into a fresh run folder under the
session's checkpoint root and returns the written output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squall.functions.payments import REASON_INVALID_SORT_CODE, ROUTED_COLUMNS, parity_ledger_rule
from squall.operators.routing import (classify_envelopes, route_envelopes, route_text,
                                      route_with_user_rule)
from squall.session import run_folder
from squall.sources.files import LANDING_SCHEMA
from squall.sources.kafka import ENVELOPE_SCHEMA
from squall.sources.tables import read_table, table_stream
from squall.streaming import sessions as sess
from squall.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER, await_all
from squall.streaming.sinks import (ROUTED_SCHEMA, console_writer, csv_append_query, csv_batch_writer, foreach_batch_query,
                                    ledger_file_writer, ledger_folder_writer, outcome_writer,
                                    parquet_append_query, read_csv_folder, shared_writer)
from squall.streaming.snapshots import KeptTable, latest_by, read_or_empty

MESSAGES = "payment_messages"
LANDING = "payment_landing"

def topic_stream(spark: SparkSession, base_dir: str,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """The payment topic table read as a stream of arriving files."""
    return table_stream(spark, base_dir, MESSAGES, ENVELOPE_SCHEMA, max_files_per_trigger)


def landing_stream(spark: SparkSession, base_dir: str,
                   max_files_per_trigger: int = 1000) -> DataFrame:
    """The catalogued landing lines read as a stream of arriving files."""
    return table_stream(spark, base_dir, LANDING, LANDING_SCHEMA, max_files_per_trigger)


# ---------------------------------------------------------------- routing to console and CSV

def start_route_sinks(envelopes: DataFrame, csv_dir: str, checkpoint_dir: str,
                      trigger: str = DEFAULT_TRIGGER, console: bool = True) -> StreamingQuery:
    """Route the topic stream to a CSV folder and the console in one query, which parses each message once."""
    writers = [csv_batch_writer(csv_dir)] + ([console_writer()] if console else [])
    return foreach_batch_query(route_envelopes(envelopes), shared_writer(*writers), checkpoint_dir, trigger)


def payments_stream_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route the topic as a stream to the console and a CSV folder; return the CSV rows."""
    run = run_folder(spark, "payments_stream_route")
    await_all([start_route_sinks(topic_stream(spark, base_dir), f"{run}/routed", f"{run}/checkpoint", AVAILABLE_NOW)])
    return read_or_empty(spark, lambda: read_csv_folder(spark, f"{run}/routed"), ROUTED_SCHEMA)


# ---------------------------------------------------------------- ledger files and folders

def start_ledger_files(envelopes: DataFrame, out_dir: str, audit_dir: str, checkpoint: str,
                       trigger: str = DEFAULT_TRIGGER, mode: str = "per_row") -> StreamingQuery:
    """Write the Sap ledger's payments of each micro-batch to CSV, with a per-batch audit row."""
    routed = route_envelopes(envelopes, keep=("partition", "offset"))
    return foreach_batch_query(routed, ledger_file_writer(out_dir, audit_dir, mode), checkpoint,
                               trigger)


def payments_ledger_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the topic and write the Sap ledger per micro-batch as CSV; return the files' rows."""
    run = run_folder(spark, "ledger_files")
    await_all([start_ledger_files(topic_stream(spark, base_dir), f"{run}/ledger", f"{run}/audit",
                                  f"{run}/checkpoint", AVAILABLE_NOW)])
    return read_or_empty(spark, lambda: read_csv_folder(spark, f"{run}/ledger").select(*ROUTED_COLUMNS),
                          ROUTED_SCHEMA)


def start_outcomes(envelopes: DataFrame, out_dir: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                   on_invalid: str = "reject") -> StreamingQuery:
    """Write routed payments, and beside them every message that can't be routed with its reason.

    With ``on_invalid="error"``, an invalid sort code stops the query instead of
    being rejected.
    """
    if on_invalid not in ("reject", "error"):
        raise ValueError("on_invalid must be 'reject' or 'error'")
    classified = classify_envelopes(envelopes)
    if on_invalid == "error":
        fail = F.raise_error(F.concat_ws(" ", F.lit("invalid sort code: partition"), "partition", F.lit("offset"), "offset",
                                          F.lit("codes"), F.to_json(F.array("DebitSortCode", "CreditSortCode"))))
        reason = F.when(F.col("reason") == REASON_INVALID_SORT_CODE, fail.cast("string")).otherwise(F.col("reason"))
        classified = classified.withColumn("reason", reason)
    return foreach_batch_query(classified, outcome_writer(out_dir), checkpoint, trigger)


def payment_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the topic into routed and rejected payments; return the rejected ones with their reasons."""
    run = run_folder(spark, "payment_outcomes")
    await_all([start_outcomes(topic_stream(spark, base_dir), f"{run}/outcomes", f"{run}/checkpoint", AVAILABLE_NOW)])
    schema = "partition int, offset bigint, payload string, reason string, outcome string"
    written = read_or_empty(spark, lambda: spark.read.parquet(f"{run}/outcomes"), schema)
    return written.where("outcome = 'rejected'").select("partition", "offset", "payload", "reason")


def start_ledger_folders(envelopes: DataFrame, out_dir: str, checkpoint: str,
                         trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Write every routed payment into the folder of its Ledger, replay-safe."""
    return foreach_batch_query(route_envelopes(envelopes), ledger_folder_writer(out_dir),
                               checkpoint, trigger)


def payments_ledger_folders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the topic into one folder per ledger; return the rows read back."""
    run = run_folder(spark, "ledger_folders")
    await_all([start_ledger_folders(topic_stream(spark, base_dir), f"{run}/ledgers",
                                    f"{run}/checkpoint", AVAILABLE_NOW)])
    return read_or_empty(spark, lambda: spark.read.parquet(f"{run}/ledgers")
                          .select(*ROUTED_COLUMNS), ROUTED_SCHEMA)


# ---------------------------------------------------------------- landing folder

def landing_lines_once(lines: DataFrame) -> DataFrame:
    """Keep each (file, modification time, line number) once: repeated listings collapse.

    Files may arrive at any time after they were modified, so the keys seen are
    kept for good (on disk, in the state store).
    """
    return lines.dropDuplicates(["file_name", "modified", "line_no"])


def start_landing_route(lines: DataFrame, csv_dir: str, checkpoint: str,
                        trigger: str = DEFAULT_TRIGGER, catalogued: bool = True) -> StreamingQuery:
    """Route landed JSON lines and append routed rows to a CSV folder.

    ``catalogued`` lines carry ``line_no`` and may list a file twice; raw
    lines from ``sources.files.landing_files(stream=True)`` are read once per
    file by the file source itself.
    """
    src = landing_lines_once(lines) if catalogued else lines
    return csv_append_query(route_text(src, "line"), csv_dir, checkpoint, trigger)


def payments_file_stream_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route landed JSON lines as a stream into a CSV folder; return the rows."""
    run = run_folder(spark, "file_stream_route")
    await_all([start_landing_route(landing_stream(spark, base_dir), f"{run}/routed",
                                   f"{run}/checkpoint", AVAILABLE_NOW)])
    return read_or_empty(spark, lambda: read_csv_folder(spark, f"{run}/routed"), ROUTED_SCHEMA)


def start_two_source_route(envelopes: DataFrame, lines: DataFrame, csv_dir: str,
                           checkpoint: str, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Route the topic and the landing folder as one query with one checkpoint."""
    topic = route_envelopes(envelopes).select(F.lit("topic").alias("source"), *ROUTED_COLUMNS)
    files = route_text(landing_lines_once(lines), "line").select(
        F.lit("files").alias("source"), *ROUTED_COLUMNS)
    return csv_append_query(topic.unionByName(files), csv_dir, checkpoint, trigger)


def payments_two_source_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route the topic and the landing folder as one stream, tagged by source."""
    from pyspark.sql import types as T

    run = run_folder(spark, "two_source_route")
    await_all([start_two_source_route(topic_stream(spark, base_dir), landing_stream(spark, base_dir),
                                      f"{run}/routed", f"{run}/checkpoint", AVAILABLE_NOW)])
    schema = T.StructType([T.StructField("source", T.StringType())] + ROUTED_SCHEMA.fields)
    return read_csv_folder(spark, f"{run}/routed", schema)


# ---------------------------------------------------------------- windowed counts

def _windowed(routed: DataFrame) -> DataFrame:
    return routed.groupBy(F.window("timestamp", "1 hour"), "Ledger").agg(
        F.count(F.lit(1)).alias("payments"))


def start_hourly_counts(envelopes: DataFrame, log_dir: str, checkpoint: str,
                        trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Hourly payments per ledger on record time; the latest counts are kept in ``log_dir``.

    No watermark: late records still count in their own window, and the
    state (one row per hour and ledger) stays small.
    """
    counts = _windowed(route_envelopes(envelopes, keep=("timestamp",))).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "Ledger", "payments")
    return _start_kept(counts, hourly_counts_table(log_dir), checkpoint, trigger)


def _start_kept(updates: DataFrame, table: KeptTable, checkpoint: str, trigger: str) -> StreamingQuery:
    """Keep a streaming aggregation's latest rows in ``table``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.withColumn("version", F.lit(int(batch_id))), batch_id)

    return foreach_batch_query(updates, write, checkpoint, trigger, output_mode="update")


def hourly_counts_table(folder: str) -> KeptTable:
    return KeptTable(folder, "window_start timestamp, window_end timestamp, Ledger string, payments bigint, version int",
                     latest_by(["window_start", "window_end", "Ledger"]))


def first_records_table(folder: str) -> KeptTable:
    return KeptTable(folder, "key_digest binary, value_digest binary, partition int, offset bigint, timestamp timestamp, copies bigint, version int",
                     latest_by(["key_digest", "value_digest"]))


def stretches_table(folder: str) -> KeptTable:
    return KeptTable(folder, "DebitAccountNumber string, stretch bigint, start_us bigint, last_us bigint, payments bigint, version int",
                     latest_by(["DebitAccountNumber", "stretch"]))


def ledger_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly routed payments per ledger, updated as batches arrive (latest counts)."""
    run = run_folder(spark, "hourly_counts")
    await_all([start_hourly_counts(topic_stream(spark, base_dir), f"{run}/updates",
                                   f"{run}/checkpoint", AVAILABLE_NOW)])
    return hourly_counts_table(f"{run}/updates").read(spark).drop("version")


def start_hourly_counts_watermarked(envelopes: DataFrame, out_dir: str, checkpoint: str,
                                    trigger: str = DEFAULT_TRIGGER,
                                    delay: str = "10 minutes") -> StreamingQuery:
    """Hourly counts finalised by a watermark: each window is written once, when closed.

    Records later than ``delay`` behind the latest record time are dropped.
    """
    routed = route_envelopes(envelopes, keep=("timestamp",)).withWatermark("timestamp", delay)
    counts = _windowed(routed).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "Ledger", "payments")
    return parquet_append_query(counts, out_dir, checkpoint, trigger)


# ---------------------------------------------------------------- de-duplication

def start_dedupe(envelopes: DataFrame, log_dir: str, checkpoint: str,
                 trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Collapse repeated messages (byte-equal key and value) to their first record.

    State is keyed by SHA-256 digests of key and value, so it holds 64 bytes
    per distinct message instead of the payload; null keys group together.
    The first record is the smallest (partition, offset), kept with
    ``min_by`` so out-of-order arrival does not matter.
    """
    first = F.min_by(F.struct("partition", "offset", "timestamp"),
                     F.struct("partition", "offset"))
    grouped = (envelopes.where(F.col("value").isNotNull())
               .groupBy(F.unhex(F.sha2(F.col("key"), 256)).alias("key_digest"),
                        F.unhex(F.sha2(F.col("value"), 256)).alias("value_digest"))
               .agg(first.alias("first"), F.count(F.lit(1)).alias("copies")))
    out = grouped.select("key_digest", "value_digest", "first.*", "copies")
    return _start_kept(out, first_records_table(log_dir), checkpoint, trigger)


def dedupe_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """First record and number of copies of every distinct (key, value) message."""
    run = run_folder(spark, "dedupe_messages")
    await_all([start_dedupe(topic_stream(spark, base_dir), f"{run}/updates",
                            f"{run}/checkpoint", AVAILABLE_NOW)])
    return first_records_table(f"{run}/updates").read(spark).select("partition", "offset", "timestamp", "copies")


# ---------------------------------------------------------------- sessions

def start_account_sessions(envelopes: DataFrame, log_dir: str, checkpoint: str,
                           trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep per-account activity up to date; ``current_sessions`` reads it as sessions.

    Spark's state store holds a row per account and half hour with payments. There is
    no watermark: payments count however late they arrive.
    """
    routed = route_envelopes(envelopes, keep=("timestamp",))
    return _start_kept(sess.payment_stretches(routed), stretches_table(log_dir), checkpoint, trigger)


def current_sessions(spark: SparkSession, log_dir: str) -> DataFrame:
    """Sessions (30 quiet minutes apart) as of the last batch that ``start_account_sessions`` logged."""
    return sess.sessions(stretches_table(log_dir).read(spark).drop("version"))


def account_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-account activity sessions (30 quiet minutes) maintained by a stream."""
    run = run_folder(spark, "account_sessions")
    await_all([start_account_sessions(topic_stream(spark, base_dir), f"{run}/updates",
                                      f"{run}/checkpoint", AVAILABLE_NOW)])
    return current_sessions(spark, f"{run}/updates")


def account_sessions_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same activity sessions from one batch read of the whole topic (a backfill)."""
    routed = route_envelopes(read_table(spark, base_dir, MESSAGES), keep=("timestamp",))
    return sess.sessions(sess.payment_stretches(routed))


# ---------------------------------------------------------------- user rule

def user_rule_ledger(spark: SparkSession, base_dir: str, rule=None) -> DataFrame:
    """Route the topic with a user's row-by-row rule (default: the parity rule in Python)."""
    classified = classify_envelopes(read_table(spark, base_dir, MESSAGES))
    return route_with_user_rule(classified, rule or parity_ledger_rule())
