"""The account directory kept by the payment stream, and the repair of quarantined payments with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squall.functions.payments import REASON_INVALID_SORT_CODE
from squall.operators import accounts
from squall.operators.routing import route_envelopes
from squall.session import run_folder
from squall.streaming.payments import start_outcomes, topic_stream
from squall.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER, await_all
from squall.streaming.sinks import foreach_batch_query
from squall.streaming.snapshots import MERGE_EVERY, KeptTable, read_or_empty

ROUTED, REJECTED, RECOVERED, UNRECOVERED = "routed", "rejected", "recovered", "unrecovered"
OUTCOMES_SCHEMA = ("partition int, offset bigint, payload string, Name string, Indicator string, Amount string, DebitAccountNumber string, "
                   "DebitSortCode string, CreditAccountNumber string, CreditSortCode string, DateTime string, reason string, Ledger string, "
                   "outcome string, batch_id int")


def directory_table(folder: str, merge_every: int = MERGE_EVERY) -> KeptTable:
    """Where the directory's details live; ``accounts.directory`` turns what it reads into the directory."""
    return KeptTable(folder, accounts.DETAILS_SCHEMA, accounts.merge_details, merge_every)


def start_account_directory(envelopes: DataFrame, folder: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                            merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the directory of accounts in ``folder`` up to date from the payment stream.

    Each batch adds a row per account that it names. Which details are the latest is
    decided by record order, so late and replayed records change nothing newer, and the
    directory is the same however the stream is cut into batches.
    """
    table = directory_table(folder, merge_every)
    routed = route_envelopes(envelopes, keep=("partition", "offset", "timestamp"))

    def update(batch: DataFrame, batch_id: int) -> None:
        table.write(accounts.account_details(batch), batch_id)

    return foreach_batch_query(routed, update, checkpoint, trigger)


def read_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every account named so far, with its latest sort code and payer name."""
    return accounts.directory(directory_table(folder).read(spark))


def account_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """All accounts of the topic with their latest details, kept by a stream."""
    run = run_folder(spark, "account_directory")
    await_all([start_account_directory(topic_stream(spark, base_dir), f"{run}/accounts", f"{run}/checkpoint", AVAILABLE_NOW)])
    return read_directory(spark, f"{run}/accounts")


def quarantined(spark: SparkSession, outcomes_dir: str) -> DataFrame:
    """Messages in quarantine: rejected by ``start_outcomes`` and not recovered since."""
    written = read_or_empty(spark, lambda: spark.read.schema(OUTCOMES_SCHEMA).parquet(outcomes_dir), OUTCOMES_SCHEMA)
    recovered = written.where(F.col("outcome") == RECOVERED).select("partition", "offset")
    return written.where(F.col("outcome") == REJECTED).join(recovered, ["partition", "offset"], "left_anti")


def repair_quarantine(spark: SparkSession, outcomes_dir: str, directory: DataFrame, repair_id: int) -> DataFrame:
    """Give quarantined payments with an invalid sort code the account's latest one, and route them.

    Recovered payments are written beside the routed ones, as ``outcome=recovered``
    with all routed columns. The others stay in quarantine for a later repair; what was
    tried on them is kept as ``outcome=unrecovered``. Repeating a repair with its id
    replaces what it wrote. Returns the rows of this repair.
    """
    before = read_or_empty(spark, lambda: spark.read.schema(OUTCOMES_SCHEMA).parquet(outcomes_dir), OUTCOMES_SCHEMA)
    earlier = before.where((F.col("outcome") == RECOVERED) & (F.col("batch_id") != repair_id)).select("partition", "offset")
    invalid = (before.where((F.col("outcome") == REJECTED) & (F.col("reason") == REASON_INVALID_SORT_CODE))
               .join(earlier, ["partition", "offset"], "left_anti"))
    repaired = accounts.with_repaired_codes(invalid, directory)
    reason = F.when(~F.col("recovered"), F.col("reason"))
    (repaired.withColumn("reason", reason).withColumn("outcome", F.when(F.col("recovered"), RECOVERED).otherwise(UNRECOVERED))
     .withColumn("batch_id", F.lit(repair_id)).drop("recovered")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("outcome", "batch_id").parquet(outcomes_dir))
    written = spark.read.schema(OUTCOMES_SCHEMA).parquet(outcomes_dir)
    return written.where(F.col("outcome").isin(RECOVERED, UNRECOVERED) & (F.col("batch_id") == repair_id))


def quarantine_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the topic into payments, quarantine and directory, then repair the quarantine once."""
    run, topic = run_folder(spark, "quarantine_repair"), topic_stream(spark, base_dir)
    await_all([start_outcomes(topic, f"{run}/outcomes", f"{run}/checkpoints/outcomes", AVAILABLE_NOW),
               start_account_directory(topic, f"{run}/accounts", f"{run}/checkpoints/accounts", AVAILABLE_NOW)])
    repaired = repair_quarantine(spark, f"{run}/outcomes", read_directory(spark, f"{run}/accounts"), 0)
    return repaired.select("partition", "offset", "DebitSortCode", "CreditSortCode", (F.col("outcome") == RECOVERED).alias("recovered"), "Ledger")
