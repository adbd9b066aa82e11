"""Comparing two deliveries of payments, and strict routing of a topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions.payments import PAYMENT_COLUMNS, REASON_INVALID_SORT_CODE


def payment_day(text: Column) -> Column:
    """The date that a payment's DateTime starts with, or of its epoch seconds; null if there is none."""
    iso = F.regexp_extract(text, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    day_first = F.regexp_extract(text, r"^[0-9]{2}/[0-9]{2}/[0-9]{4}", 0)
    seconds = F.when(text.rlike(r"^[0-9]{10}\z"), text).cast("bigint")
    return F.coalesce(F.try_to_date(F.nullif(iso, F.lit("")), "yyyy-MM-dd"),
                      F.try_to_date(F.nullif(day_first, F.lit("")), "dd/MM/yyyy"),
                      F.date_from_unix_date(F.floor(seconds / 86_400).cast("int")))


def reconciled(topic: DataFrame, files: DataFrame) -> DataFrame:
    """Every different payment of two deliveries once, with ``in_topic``, ``in_files`` and its ``day``."""
    both = (topic.select(*PAYMENT_COLUMNS, F.lit(True).alias("in_topic"), F.lit(False).alias("in_files"))
            .union(files.select(*PAYMENT_COLUMNS, F.lit(False), F.lit(True))))
    return (both.groupBy(*PAYMENT_COLUMNS).agg(F.bool_or("in_topic").alias("in_topic"), F.bool_or("in_files").alias("in_files"))
            .withColumn("day", payment_day(F.col("DateTime"))))


def daily_summary(payments: DataFrame) -> DataFrame:
    """Per debit account and day: different payments in the topic, in the files, and in both."""
    return payments.groupBy("DebitAccountNumber", "day").agg(
        F.count_if("in_topic").alias("topic_payments"), F.count_if("in_files").alias("file_payments"),
        F.count_if(F.col("in_topic") & F.col("in_files")).alias("shared_payments"))


def one_sided(payments: DataFrame) -> DataFrame:
    """Payments found in only one delivery, beside what each delivery holds of that account and day."""
    summary = daily_summary(payments).select(F.col("DebitAccountNumber").alias("account"), F.col("day").alias("on"),
                                             "topic_payments", "file_payments")
    alone = payments.where(F.col("in_topic") != F.col("in_files"))
    same = (F.col("DebitAccountNumber") == F.col("account")) & F.col("day").eqNullSafe(F.col("on"))
    return alone.join(summary, same).select(
        F.when(F.col("in_topic"), "topic").otherwise("files").alias("source"), *PAYMENT_COLUMNS, "day",
        "topic_payments", "file_payments")


def explained(alone: DataFrame) -> DataFrame:
    """Tell one-sided payments that the other delivery holds with one field changed from those it lacks.

    ``alone`` has each payment once, with its ``source``. A counterpart comes from
    the other source and differs in one field. Payments meet by digests of seven
    fields, and each group is reduced to a count and a least value per source, so
    payments that agree widely never form pairs.
    """
    others = [F.sha2(F.to_json(F.array(*[F.lit("") if c == field else F.col(c) for c in PAYMENT_COLUMNS])), 256)
              for field in PAYMENT_COLUMNS]
    views = alone.select("source", *PAYMENT_COLUMNS, F.posexplode(F.array(*others)).alias("at", "rest"))
    value = F.array(*PAYMENT_COLUMNS)[F.col("at")]
    held = views.groupBy("at", "rest", "source").agg(F.count(F.lit(1)).alias("held"), F.min(value).alias("least"))
    partners = held.select("at", "rest", F.when(F.col("source") == "topic", "files").otherwise("topic").alias("source"), "held", "least")
    name = F.array(*map(F.lit, PAYMENT_COLUMNS))[F.col("at")].alias("field")
    found = (views.join(partners, ["at", "rest", "source"])
             .groupBy("source", *PAYMENT_COLUMNS)
             .agg(F.sum("held").alias("counterparts"), F.min(F.struct("at", name, "least")).alias("change")))
    return (alone.select("source", *PAYMENT_COLUMNS).join(found, ["source", *PAYMENT_COLUMNS], "left")
            .select("source", *PAYMENT_COLUMNS, F.coalesce("counterparts", F.lit(0)).alias("counterparts"),
                    F.col("change.field").alias("changed_field"), F.col("change.least").alias("other_value")))


def strict_stops(classified: DataFrame) -> DataFrame:
    """Where each partition stops if an invalid sort code is an error, and what that holds back.

    ``classified`` may repeat records; each (partition, offset) counts once. A
    partition without such a code never stops.
    """
    once = classified.dropDuplicates(["partition", "offset"])
    bad = F.col("reason") == REASON_INVALID_SORT_CODE
    per_offset = once.select("partition", "offset", F.col("reason").isNull().alias("routable"),
                             F.when(bad, F.struct("offset", "DebitSortCode", "CreditSortCode")).alias("error"))
    stops = per_offset.groupBy("partition").agg(F.min("error").alias("stop"))
    after = F.coalesce(F.col("offset") > F.col("stop.offset"), F.lit(False))
    # Only the stops, one for each partition, are sent to all tasks: a topic that compresses well may look small enough for that too.
    return (per_offset.join(F.broadcast(stops), "partition").groupBy("partition")
            .agg(F.first("stop").alias("stop"), F.count_if(F.col("routable") & ~after).alias("routed_before"),
                 F.count_if(F.col("routable") & after).alias("held_back"))
            .select("partition", F.col("stop.offset").alias("stop_offset"), F.col("stop.DebitSortCode").alias("debit_code"),
                    F.col("stop.CreditSortCode").alias("credit_code"), "routed_before", "held_back"))
