"""Gap-based activity sessions of accounts.

A session is a run of an account's payments in time order where each payment
falls less than ``gap`` after the latest one already in the session. Payments of
one account within the same stretch of ``gap`` length always share a session,
so they are first folded into one row per stretch. That combines map-side, so
a hot account costs no more than its number of stretches, and it suits a
streaming aggregation: late and out-of-order payments update their stretch, and
none is dropped. Stretches are merged into sessions when they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 30 * 60


def _micros(seconds: int) -> Column:
    return F.lit(seconds * 1_000_000)


def payment_stretches(payments: DataFrame, key: str = "DebitAccountNumber", ts_col: str = "timestamp",
                      gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """First and last time and number of payments per key and stretch (batch or stream)."""
    us = F.unix_micros(F.col(ts_col))
    return (payments.groupBy(key, F.floor(us / _micros(gap_seconds)).alias("stretch"))
            .agg(F.min(us).alias("start_us"), F.max(us).alias("last_us"), F.count(F.lit(1)).alias("payments")))


def sessions(stretches: DataFrame, key: str = "DebitAccountNumber",
             gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge stretches into sessions: key, first timestamp, last timestamp plus the gap, payments.

    A stretch opens a new session when it starts at least the gap after the end of
    the one before.
    """
    order = Window.partitionBy(key).orderBy("stretch")
    before = F.lag("last_us").over(order)
    opens = (before.isNull() | (F.col("start_us") >= before + _micros(gap_seconds))).cast("int")
    numbered = stretches.withColumn("opens", opens).withColumn("session", F.sum("opens").over(order))
    return (numbered.groupBy(key, "session")
            .agg(F.timestamp_micros(F.min("start_us")).alias("session_start"),
                 F.timestamp_micros(F.max("last_us") + _micros(gap_seconds)).alias("session_end"),
                 F.sum("payments").alias("payments"))
            .drop("session"))
