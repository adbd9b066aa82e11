"""Reports over routed payments and the raw topic.

All aggregations here are decomposable (count, sum, min, max, sketches), so
Spark combines them map-side before the shuffle: a single debit account that
carries a large share of the traffic is collapsed to one partial row per task
and never lands whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.functions.payments import (LEDGER_EVEN, LEDGER_ODD, PAYLOAD_KEYS, ROUTED_COLUMNS,
                                       amount_minor_units, parse_object, single_object, utc_day)

_AMOUNT_TYPE = T.DecimalType(38, 0)


def ledger_totals(routed: DataFrame) -> DataFrame:
    """Routed payments and summed amounts per Ledger and Indicator (exact text).

    In this and the other reports, a total beyond 38 digits is null.
    """
    amount = amount_minor_units(F.col("Amount"))
    return (routed.groupBy("Ledger", "Indicator")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.try_sum(amount).cast(_AMOUNT_TYPE).alias("amount_total"),
                 F.count_if(amount.isNull()).alias("bad_amounts")))


def ledger_daily_totals(routed: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Per UTC day of the record time and Ledger: payments, amount total, distinct debit accounts.

    The distinct count is exact; Spark plans it as a partial aggregation on
    (day, Ledger, account) first, so repeated accounts collapse map-side.
    """
    amount = amount_minor_units(F.col("Amount"))
    return (routed.groupBy(utc_day(F.col(ts_col)).alias("day"), "Ledger")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.try_sum(amount).cast(_AMOUNT_TYPE).alias("amount_total"),
                 F.count_distinct("DebitAccountNumber").alias("debit_accounts")))


def debit_account_activity(routed: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Per debit account text: payments by ledger and first/last record time."""
    return (routed.groupBy("DebitAccountNumber")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_if(F.col("Ledger") == LEDGER_ODD).alias("sap_payments"),
                 F.count_if(F.col("Ledger") == LEDGER_EVEN).alias("unisys_payments"),
                 F.min(ts_col).alias("first_seen"),
                 F.max(ts_col).alias("last_seen")))


def top_debit_accounts(routed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` debit accounts with most routed payments; ties by account text.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged on one
    task, so only ``k`` rows per task cross the network after the count.
    """
    counts = routed.groupBy("DebitAccountNumber").agg(F.count(F.lit(1)).alias("payments"))
    top = counts.orderBy(F.col("payments").desc(), F.col("DebitAccountNumber").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("payments").desc(),
                                              F.col("DebitAccountNumber").asc()))
    return top.select(rank.cast("int").alias("rank"), "DebitAccountNumber", "payments")


def sort_code_flows(routed: DataFrame) -> DataFrame:
    """Payments and amounts per (debit code, credit code), codes compared trimmed of spaces."""
    amount = amount_minor_units(F.col("Amount"))
    return (routed.groupBy(F.trim("DebitSortCode").alias("debit_code"),
                           F.trim("CreditSortCode").alias("credit_code"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.try_sum(amount).cast(_AMOUNT_TYPE).alias("amount_total")))


def preview_payments(routed_with_position: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` routed payments in topic order (partition, then offset)."""
    return (routed_with_position.orderBy("partition", "offset").limit(n)
            .select("partition", "offset", *ROUTED_COLUMNS))


def first_routed_payment(routed_with_position: DataFrame) -> DataFrame:
    """Partition, offset and Ledger of the first routed payment in topic order.

    A global ``min_by`` is a decomposable aggregate (one partial row per
    task); no row is returned when nothing is routed.
    """
    first = routed_with_position.agg(
        F.min_by(F.struct("partition", "offset", "Ledger"),
                 F.struct("partition", "offset")).alias("first"))
    return first.where(F.col("first").isNotNull()).select("first.*")


def payment_outcome_counts(classified: DataFrame) -> DataFrame:
    """Records per topic partition and outcome (a quarantine reason or a Ledger)."""
    return (classified.groupBy("partition", F.coalesce("reason", "Ledger").alias("outcome"))
            .agg(F.count(F.lit(1)).alias("records")))


def partition_offset_audit(envelopes: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, distinct, missing and repeated offsets.

    Distinct offsets are counted exactly with a two-level aggregation: first
    on (partition, offset), which also removes repeated records map-side, then
    on partition.
    """
    per_offset = (envelopes.groupBy("partition", "offset")
                  .agg(F.count(F.lit(1)).alias("copies")))
    audit = (per_offset.groupBy("partition")
             .agg(F.sum("copies").alias("records"),
                  F.min("offset").alias("min_offset"),
                  F.max("offset").alias("max_offset"),
                  F.count(F.lit(1)).alias("distinct_offsets")))
    return audit.select(
        "partition", "records", "min_offset", "max_offset", "distinct_offsets",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets"))
        .alias("missing_offsets"),
        (F.col("records") - F.col("distinct_offsets")).alias("repeated_rows"))


def late_records(envelopes: DataFrame, max_lag_seconds: int = 600,
                 block_size: int = 1 << 20) -> DataFrame:
    """Records whose time is more than ``max_lag_seconds`` before the partition's high water.

    ``high_water`` is the greatest timestamp among records of the same topic
    partition with a smaller offset: a running maximum in offset order. A
    topic partition can be huge (and skewed), so the running maximum is a
    blocked prefix scan instead of one window per partition: offsets are cut
    into blocks of ``block_size``; a window over each (partition, block) gives
    the in-block running maximum, and a window over the small per-block
    summary gives the maximum of all earlier blocks. A range frame ending at
    the previous offset ignores repeated copies of the same record.
    """
    block = F.floor(F.col("offset") / F.lit(block_size)).alias("block")
    rows = envelopes.select("partition", "offset", "timestamp", block)
    summary = rows.groupBy("partition", "block").agg(F.max("timestamp").alias("block_max"))
    earlier_blocks = Window.partitionBy("partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = summary.select("partition", "block",
                           F.max("block_max").over(earlier_blocks).alias("carry_in"))
    in_block = Window.partitionBy("partition", "block").orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1)
    scanned = (rows.withColumn("in_block_max", F.max("timestamp").over(in_block))
               .join(carry, ["partition", "block"], "left"))
    high_water = F.greatest("in_block_max", "carry_in")
    lateness_us = F.unix_micros(high_water) - F.unix_micros("timestamp")
    late = (scanned.select("partition", "offset", "timestamp", high_water.alias("high_water"))
            .where(lateness_us > F.lit(max_lag_seconds * 1_000_000)))
    return (late.dropDuplicates(["partition", "offset"])
            .select("partition", "offset", "timestamp", "high_water",
                    F.floor((F.unix_micros("high_water") - F.unix_micros("timestamp"))
                            / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds")))


def payload_key_report(decoded: DataFrame, text_col: str = "payload") -> DataFrame:
    """Which top-level keys payment objects carry, and how often as null or non-string.

    Each text is parsed once into a map of JSON values (single quotes
    accepted); text that is not one JSON object yields no keys. Repeated
    records count each time.
    """
    wrapped = decoded.select(F.inline(F.array(F.struct(
        parse_object(F.col(text_col), T.MapType(T.StringType(), T.VariantType())).alias("parsed")))))
    parsed = wrapped.select(single_object(F.col("parsed")).alias("obj"))
    # A key repeated inside one object counts once, with its last value (as when routing).
    entries = F.map_entries("obj")

    def repeated_later(e, i):
        rest = F.slice(entries, i + 2, F.size(entries) - i - 1)
        return F.exists(rest, lambda x: x["key"] == e["key"])

    unique = F.filter(entries, lambda e, i: ~repeated_later(e, i))
    entries = parsed.select(F.inline(unique).alias("key_name", "v"))
    kind = F.schema_of_variant("v")
    return (entries.groupBy("key_name")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.is_variant_null("v")).alias("null_values"),
                 F.count_if(~F.is_variant_null("v") & (kind != F.lit("STRING")))
                 .alias("non_string"))
            .select("key_name", "messages", "null_values", "non_string",
                    F.col("key_name").isin(*PAYLOAD_KEYS).alias("expected")))


def distinct_debit_accounts_approx(routed: DataFrame, ts_col: str = "timestamp",
                                   log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct debit accounts per UTC day and Ledger.

    A sketch has 2 ** ``log_buckets`` buckets; 14 keep the standard error under 1%
    in a few kilobytes.
    """
    return (routed.groupBy(utc_day(F.col(ts_col)).alias("day"), "Ledger")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("DebitAccountNumber", log_buckets)).cast("double")
                 .alias("accounts_estimate")))


def amount_quantiles_approx(routed: DataFrame, size: int = 1000, shares: int = 64) -> DataFrame:
    """Median, 90th and 99th percentile amount per Ledger.

    KLL sketches of whole numbers give amounts that occur, with a rank error well
    under 1% at this ``size``. Each Ledger's sketches are merged in ``shares`` groups
    first, so that no task merges those of every scan task. Amounts beyond 64 bits
    count as the largest or smallest 64-bit number.
    """
    most = (1 << 63) - 1
    amount = F.least(F.greatest(amount_minor_units(F.col("Amount")), F.lit(-most)), F.lit(most)).cast("bigint")
    sketches = (routed.select("Ledger", F.when(amount_minor_units(F.col("Amount")).isNotNull(), amount).alias("amount"),
                              (F.spark_partition_id() % shares).alias("share"))
                .where(F.col("amount").isNotNull()).groupBy("Ledger", "share")
                .agg(F.kll_sketch_agg_bigint("amount", size).alias("sketch"), F.count(F.lit(1)).alias("n")))
    merged = sketches.groupBy("Ledger").agg(F.kll_merge_agg_bigint("sketch").alias("sketch"), F.sum("n").alias("n_amounts"))
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name)
                 for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))]
    return merged.select("Ledger", *quantiles, "n_amounts")


def heavy_debit_accounts_approx(routed: DataFrame, share: float = 0.01,
                                max_items_tracked: int = 20_000) -> DataFrame:
    """Debit accounts holding at least ``share`` of routed payments, from one sketch pass.

    A frequent-items sketch (``approx_top_k``) tracking ``max_items_tracked``
    items bounds each count's error by about 3.5 N / max_items_tracked. An
    account is reported when its estimate reaches ``share`` minus that bound,
    so every account at ``share`` or above is reported.
    """
    max_reported = int(1.0 / share) * 2 + 10
    sketch = routed.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(DebitAccountNumber, {max_reported}, {max_items_tracked})")
        .alias("top"))
    error_bound = 3.5 / max_items_tracked
    items = sketch.select("n", F.explode("top").alias("t"))
    return (items.where(F.col("t.count") >= (share - error_bound) * F.col("n"))
            .select(F.col("t.item").alias("DebitAccountNumber"),
                    F.col("t.count").cast("bigint").alias("payments_estimate")))


def offset_range_filter(envelopes: DataFrame, ranges: Mapping[int, tuple[int, int]]) -> DataFrame:
    """Records inside per-partition [start, end) offset ranges; other partitions are skipped.

    The predicate is a disjunction of simple comparisons, so it is pushed to
    the Parquet scan (row-group skipping on ``partition`` and ``offset``).
    """
    cond = F.lit(False)
    for p, (start, end) in sorted(ranges.items()):
        cond = cond | ((F.col("partition") == F.lit(int(p)))
                       & (F.col("offset") >= F.lit(int(start)))
                       & (F.col("offset") < F.lit(int(end))))
    return envelopes.where(cond)


def landing_file_audit(landing: DataFrame) -> DataFrame:
    """Per landed file (name and modification time): lines, outcomes, repeated listings.

    A file's lines are its distinct line numbers (a file listed twice holds
    identical copies), so lines are deduplicated before parsing; outcomes
    follow the topic's routing rules with the line as message text.
    """
    from squall.operators.routing import classify_messages

    lines = (landing.groupBy("file_name", "modified", "line_no")
             .agg(F.count(F.lit(1)).alias("copies"), F.min("line").alias("payload")))
    classified = classify_messages(lines)
    counts = (classified.groupBy("file_name", "modified")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.count_if(F.col("reason").isNull()).alias("routed"),
                   F.count_if(F.col("reason") == "malformed").alias("malformed"),
                   F.count_if(F.col("reason") == "incomplete").alias("incomplete"),
                   F.count_if(F.col("reason") == "invalid_sort_code").alias("invalid_sort_code"),
                   F.sum("copies").alias("rows")))
    return counts.select("file_name", "modified", "lines", "routed", "malformed", "incomplete",
                         "invalid_sort_code",
                         (F.col("rows") / F.col("lines")).cast("bigint").alias("listings"))


# Forms of sort-code text, checked in this order; the first match names the form.
SORT_CODE_FORMS = (
    ("standard", r"^([0-9]{3}|[0-9]{6})\z"),
    ("nonstandard_length", r"^[0-9]+\z"),
    ("padded", r"^ +[0-9]+ *\z|^[0-9]+ +\z"),
    ("signed", r"^ *[+-][0-9]+ *\z"),
    ("empty", r"^ *\z"),
    ("hex", r"^0[xX][0-9a-fA-F]+\z"),
    ("non_ascii_digits", r"^\s*\p{Nd}+\s*\z"),
    ("separators", r"^[0-9]+([-._ ][0-9]+)+\z"),
)


def sort_code_forms(classified: DataFrame) -> DataFrame:
    """Count the text forms of both sort codes of every complete message.

    Complete messages are those that reach the sort-code check (routed or
    rejected for an invalid code). ``valid`` tells whether the form passes the
    routing rule; anything matching no listed form is ``text``.
    """
    from squall.functions.payments import sort_code_valid

    complete = classified.where(F.col("reason").isNull()
                                | (F.col("reason") == F.lit("invalid_sort_code")))
    codes = complete.select(F.inline(F.array(
        F.struct(F.lit("DebitSortCode").alias("field"), F.col("DebitSortCode").alias("code")),
        F.struct(F.lit("CreditSortCode").alias("field"), F.col("CreditSortCode").alias("code")))))
    form = F.lit("text")
    for name, pattern in reversed(SORT_CODE_FORMS):
        form = F.when(F.col("code").rlike(pattern), F.lit(name)).otherwise(form)
    return (codes.groupBy("field", form.alias("form"), sort_code_valid(F.col("code")).alias("valid"))
            .agg(F.count(F.lit(1)).alias("records")))


# Forms of amount text, checked in this order; the first match names the form.
AMOUNT_FORMS = (
    ("whole", r"^[0-9]+\z"),
    ("negative", r"^-[0-9]+\z"),
    ("padded", r"^ *-?[0-9]+ *\z"),
    ("decimal", r"^ *[+-]?[0-9]*\.[0-9]+ *\z"),
    ("exponent", r"^ *[+-]?[0-9]*\.?[0-9]+[eE][+-]?[0-9]+ *\z"),
    ("thousands_separator", r"^ *-?[0-9]{1,3}([,.' ][0-9]{3})+ *\z"),
    ("empty", r"^ *\z"),
)


def amount_forms(routed: DataFrame) -> DataFrame:
    """Count the text forms of Amount per Ledger, with whether each parses as minor units."""
    form = F.lit("text")
    for name, pattern in reversed(AMOUNT_FORMS):
        form = F.when(F.col("Amount").rlike(pattern), F.lit(name)).otherwise(form)
    parsed = amount_minor_units(F.col("Amount")).isNotNull()
    return (routed.groupBy("Ledger", form.alias("form"), parsed.alias("parsed"))
            .agg(F.count(F.lit(1)).alias("payments")))


# DateTime text forms: name, pattern of the text, and how it is read (all times UTC).
DATETIME_FORMS = (
    ("iso_utc", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z",
     "yyyy-MM-dd'T'HH:mm:ssX"),
    ("space_utc", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
     "yyyy-MM-dd HH:mm:ssX"),
    ("day_first_minutes", r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z", "dd/MM/yyyy HH:mmX"),
    ("epoch_seconds", r"^[0-9]{10}\z", None),
)


def _payment_time(dt: Column, form: Column) -> Column:
    """DateTime text as an instant, or null when its form has no meaning as a time."""
    out = F.lit(None).cast("timestamp")
    for name, _, fmt in reversed(DATETIME_FORMS):
        if fmt is None:
            parsed = F.timestamp_seconds(dt.try_cast("bigint"))
        else:
            # The Z appended to zone-less forms reads them as UTC in any session time zone.
            text = dt if name == "iso_utc" else F.concat(dt, F.lit("Z"))
            parsed = F.try_to_timestamp(text, F.lit(fmt))
        out = F.when(form == F.lit(name), parsed).otherwise(out)
    return out


def datetime_lag(routed: DataFrame, ts_col: str = "timestamp", ahead_seconds: int = 3600) -> DataFrame:
    """Per DateTime form: payments, parsed times, and how far the record time trails the payment time.

    ``lag`` is record time minus payment time in seconds; ``over_an_hour`` counts
    payments stamped more than ``ahead_seconds`` before their record time.
    """
    form = F.lit("other")
    for name, pattern, _ in reversed(DATETIME_FORMS):
        form = F.when(F.col("DateTime").rlike(pattern), F.lit(name)).otherwise(form)
    rows = routed.select(form.alias("form"), _payment_time(F.col("DateTime"), form).alias("paid"),
                         F.col(ts_col).alias("recorded"))
    lag = (F.unix_micros("recorded") - F.unix_micros("paid")) / F.lit(1_000_000)
    return (rows.groupBy("form")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count("paid").alias("parsed"),
                 F.count_if(lag > F.lit(ahead_seconds)).alias("over_an_hour"),
                 F.min(lag).alias("min_lag_seconds"),
                 F.max(lag).alias("max_lag_seconds")))
