"""Batch payment jobs over the ``payment_messages`` and ``payment_landing`` tables.

Each job takes ``(spark, base_dir)``, reads ``<base_dir>/<table>.parquet`` and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import accounts, reconciliation
from squall.operators import payment_reports as reports
from squall.operators.routing import classify_messages, classify_envelopes, decode_payload, route_envelopes, route_text, routed_payments
from squall.session import run_folder
from squall.sources.tables import read_table

MESSAGES = "payment_messages"
LANDING = "payment_landing"
EXPORT = "payment_export"


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payment topic as Kafka envelope rows."""
    return read_table(spark, base_dir, MESSAGES)


def routed(spark: SparkSession, base_dir: str, keep=("timestamp",)) -> DataFrame:
    """Routed payments of the whole topic, with envelope columns ``keep``."""
    return route_envelopes(messages(spark, base_dir), keep=keep)


def payments_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine routed-payment columns for every routable record, repeats included."""
    return route_envelopes(messages(spark, base_dir))


def payment_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per topic partition and outcome (quarantine reason or ledger): a data-quality report."""
    return reports.payment_outcome_counts(classify_envelopes(messages(spark, base_dir)))


def preview_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 routed payments in topic order, with partition and offset."""
    return reports.preview_payments(routed(spark, base_dir, keep=("partition", "offset")))


def first_routed_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partition, offset and ledger of the first routed payment in topic order."""
    return reports.first_routed_payment(routed(spark, base_dir, keep=("partition", "offset")))


def ledger_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed payments and summed amounts per ledger and indicator text."""
    return reports.ledger_totals(routed(spark, base_dir, keep=()))


def ledger_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of record time and ledger: payments, amount total and distinct debit accounts."""
    return reports.ledger_daily_totals(routed(spark, base_dir))


def debit_account_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per debit account: payments per ledger and first/last record time."""
    return reports.debit_account_activity(routed(spark, base_dir))


def top_debit_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 debit accounts with the most routed payments."""
    return reports.top_debit_accounts(routed(spark, base_dir, keep=()))


def sort_code_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments and amounts per (debit sort code, credit sort code), codes trimmed of spaces."""
    return reports.sort_code_flows(routed(spark, base_dir, keep=()))


def partition_offset_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets and repeated records."""
    return reports.partition_offset_audit(messages(spark, base_dir))


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records more than ten minutes older than the high water of earlier offsets in their partition."""
    return reports.late_records(messages(spark, base_dir))


def payload_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which top-level keys the payloads carry, and how often as JSON null or non-string."""
    return reports.payload_key_report(decode_payload(messages(spark, base_dir), keep=()))


def distinct_debit_accounts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct debit accounts per UTC day and ledger."""
    return reports.distinct_debit_accounts_approx(routed(spark, base_dir))


def amount_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per ledger."""
    return reports.amount_quantiles_approx(routed(spark, base_dir, keep=()))


def heavy_debit_accounts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit accounts with at least 1% of routed payments, from one sketch pass."""
    return reports.heavy_debit_accounts_approx(routed(spark, base_dir, keep=()))


def landing_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: lines, outcomes per reason and how often the file was listed."""
    return reports.landing_file_audit(
        read_table(spark, base_dir, LANDING))


def sort_code_form_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text forms of the sort codes of complete messages, with their validity: a data-quality report."""
    return reports.sort_code_forms(classify_envelopes(messages(spark, base_dir)))


def amount_form_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text forms of Amount per ledger among routed payments, and whether each parses."""
    return reports.amount_forms(routed(spark, base_dir, keep=()))


def datetime_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per DateTime text form: payments, parsed times and lag of record time behind payment time."""
    return reports.datetime_lag(routed(spark, base_dir))


def topic_offset_ranges(envelopes: DataFrame) -> dict[int, tuple[int, int]]:
    """Whole-partition [earliest, latest + 1) ranges, as a Kafka offset lookup would give.

    One row per topic partition reaches the driver.
    """
    rows = envelopes.groupBy("partition").agg(F.min("offset").alias("lo"),
                                              F.max("offset").alias("hi")).collect()
    return {r["partition"]: (r["lo"], r["hi"] + 1) for r in rows}


def offset_range_route(spark: SparkSession, envelopes: DataFrame,
                       ranges: Mapping[int, tuple[int, int]], out_dir: str) -> DataFrame:
    """Bounded backfill: route the records inside ``ranges`` and write them to ``out_dir``.

    The run stops at the end offsets by construction; the written folder is
    the job's own output and is returned read back.
    """
    selected = reports.offset_range_filter(envelopes, ranges)
    out = route_envelopes(selected, keep=("partition", "offset"))
    out.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def kafka_offset_range_route(spark: SparkSession, bootstrap_servers: str, topic: str,
                             ranges: Mapping[int, tuple[int, int]], out_dir: str) -> DataFrame:
    """Bounded backfill straight from a Kafka topic (needs the spark-sql-kafka package)."""
    from squall.sources.kafka import kafka_offset_range

    env = kafka_offset_range(spark, bootstrap_servers, topic, ranges)
    out = route_envelopes(env, keep=("partition", "offset"))
    out.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def payments_offset_range_route(spark: SparkSession, base_dir: str,
                                ranges: Mapping[int, tuple[int, int]] | None = None
                                ) -> DataFrame:
    """Re-route an offset range of the topic (default: every partition, whole)."""
    env = messages(spark, base_dir)
    if ranges is None:
        ranges = topic_offset_ranges(env)
    return offset_range_route(spark, env, ranges, run_folder(spark, "offset_range_route") + "/out")


def topic_landing_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed payments that only the topic or only its nightly landing files hold."""
    payments = reconciliation.reconciled(routed(spark, base_dir, keep=()), route_text(read_table(spark, base_dir, EXPORT), "line"))
    return reconciliation.one_sided(payments)


def reconciliation_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-sided payments of topic and nightly files, and the field in which the other side differs, if it has them."""
    return reconciliation.explained(topic_landing_reconciliation(spark, base_dir))


def strict_routing_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where strict routing would stop each topic partition, and how many payments that holds back."""
    return reconciliation.strict_stops(classify_envelopes(messages(spark, base_dir)))


def single_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, time, accounts and amount of routed payments; repeated messages count once."""
    digests = [F.unhex(F.sha2(F.col(c), 256)).alias(f"{c}_digest") for c in ("key", "value")]
    told = messages(spark, base_dir).where("value is not null").select("*", *digests)
    keep = ("partition", "offset", "timestamp", "key_digest", "value_digest")
    payments = routed_payments(classify_messages(decode_payload(told, keep=keep)), keep=keep)
    return accounts.first_copies(payments.select(*keep, "DebitAccountNumber", "CreditAccountNumber", "Amount"))


def account_daily_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily movements and running balance per account; repeated messages count once."""
    return accounts.daily_balances(single_payments(spark, base_dir))


def unusual_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments over ten times as large as what their debit account paid on average before."""
    return accounts.unusual_payments(single_payments(spark, base_dir))
