"""Payments seen from their two accounts: a directory of accounts and daily balances.

Every payment names a debit and a credit account. Accounts match by exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.payments import amount_minor_units, ledger_for, sort_code_valid, utc_day

DETAILS_SCHEMA = ("account string, latest struct<timestamp: timestamp, partition: int, offset: bigint, as_debit: boolean, sort_code: string>, "
                  "named struct<timestamp: timestamp, partition: int, offset: bigint, name: string>")


def account_details(routed: DataFrame) -> DataFrame:
    """Per account the latest payment that names it, and the latest that names it as debit account.

    ``routed`` needs partition, offset and timestamp, which order payments. Where one
    payment names an account on both sides, the debit side counts.
    """
    order = ["timestamp", "partition", "offset"]
    debit = F.struct(F.col("DebitAccountNumber").alias("account"),
                     F.struct(*order, F.lit(True).alias("as_debit"), F.col("DebitSortCode").alias("sort_code")).alias("latest"),
                     F.struct(*order, F.col("Name").alias("name")).alias("named"))
    credit = F.struct(F.col("CreditAccountNumber").alias("account"),
                      F.struct(*order, F.lit(False).alias("as_debit"), F.col("CreditSortCode").alias("sort_code")).alias("latest"),
                      F.lit(None).cast("struct<timestamp: timestamp, partition: int, offset: bigint, name: string>").alias("named"))
    return merge_details(routed.select(F.inline(F.array(debit, credit))))


def merge_details(details: DataFrame) -> DataFrame:
    """One row per account out of rows of ``account_details``, in whatever order these came."""
    return details.groupBy("account").agg(F.max("latest").alias("latest"), F.max("named").alias("named"))


def directory(details: DataFrame) -> DataFrame:
    """Account, latest sort code, latest payer name and the time of the latest payment."""
    return details.select("account", F.col("latest.sort_code").alias("sort_code"), F.col("named.name").alias("name"),
                          F.col("latest.timestamp").alias("last_seen"))


def with_repaired_codes(rejected: DataFrame, accounts: DataFrame) -> DataFrame:
    """Replace invalid sort codes of ``rejected`` payments by those that ``accounts`` has for the account.

    A valid code stays as it is, and one of an unlisted account becomes null.
    ``recovered`` tells whether both codes are there, and then ``Ledger`` is set.
    """
    for side in ("Debit", "Credit"):
        valid = sort_code_valid(F.col(f"{side}SortCode"))
        listed = accounts.select(F.col("account").alias("listed account"), F.col("sort_code").alias("listed code"))
        # A payment with a valid code needs no partner. Keys of their own keep these apart from busy accounts and each other.
        wanted = F.when(valid, F.concat_ws(" ", F.lit("none"), "partition", "offset")).otherwise(F.col(f"{side}AccountNumber"))
        rejected = (rejected.withColumn("wanted account", wanted).join(listed, F.col("wanted account") == F.col("listed account"), "left")
                    .withColumn(f"{side}SortCode", F.when(valid, F.col(f"{side}SortCode")).otherwise(F.col("listed code")))
                    .drop("wanted account", "listed account", "listed code"))
    recovered = F.col("DebitSortCode").isNotNull() & F.col("CreditSortCode").isNotNull()
    ledger = F.when(recovered, ledger_for(F.col("Indicator"), F.col("DebitSortCode"), F.col("CreditSortCode")))
    return rejected.withColumn("recovered", recovered).withColumn("Ledger", ledger)


def first_copies(classified: DataFrame) -> DataFrame:
    """Of messages with equal ``key`` and ``payload`` bytes, the first record in topic order.

    ``classified`` needs the digests ``key_digest`` and ``value_digest`` beside partition,
    offset and timestamp. Only these, the accounts and the amount are shuffled.
    """
    kept = [c for c in classified.columns if c not in ("key_digest", "value_digest", "partition", "offset")]
    first = F.min(F.struct("partition", "offset", *kept)).alias("first")
    return classified.groupBy("key_digest", "value_digest").agg(first).select("first.*")


def daily_balances(payments: DataFrame) -> DataFrame:
    """Paid, received and running balance per account and UTC day with a payment.

    ``payments`` needs timestamp, both account numbers and Amount. A payment without a
    whole amount is left out. Sums are made per account and day before they are added
    up over days, so a busy account is one short row per day.
    """
    none = F.lit(0).cast("decimal(38,0)")
    posted = payments.withColumn("amount", amount_minor_units(F.col("Amount"))).where("amount is not null")
    sides = posted.select(utc_day(F.col("timestamp")).alias("day"), F.inline(F.array(
        F.struct(F.col("DebitAccountNumber").alias("account"), F.col("amount").alias("paid"), none.alias("received")),
        F.struct(F.col("CreditAccountNumber").alias("account"), none.alias("paid"), F.col("amount").alias("received")))))
    days = sides.groupBy("account", "day").agg(*[F.try_sum(c).cast("decimal(38,0)").alias(c) for c in ("paid", "received")])
    so_far = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("balance", F.try_sum(F.col("received") - F.col("paid")).over(so_far).cast("decimal(38,0)"))


def unusual_payments(payments: DataFrame, times: int = 10, least: int = 10) -> DataFrame:
    """Payments of more than ``times`` the mean amount of their debit account's earlier ones.

    ``payments`` needs partition, offset, timestamp, DebitAccountNumber and Amount, and
    each payment once. Earlier means a lesser timestamp; ``least`` earlier payments are
    needed. Amounts that are not whole, not positive or of more than 18 digits are left out.

    Sums run over an account's hours first, then inside each hour, so a busy
    account is spread over as many tasks as it has hours.
    """
    amount = amount_minor_units(F.col("Amount"))
    micros = F.unix_micros("timestamp")
    rows = (payments.select("partition", "offset", "DebitAccountNumber", amount.alias("amount"), micros.alias("micros"))
            .where((F.col("amount") > 0) & (F.col("amount") < F.lit(10 ** 18)))
            .withColumn("amount", F.col("amount").cast("decimal(18,0)"))
            .withColumn("hour", F.floor(F.col("micros") / 3_600_000_000)))
    hours = rows.groupBy("DebitAccountNumber", "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    before = Window.partitionBy("DebitAccountNumber").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("DebitAccountNumber", "hour", F.sum("n").over(before).alias("hours_n"), F.sum("total").over(before).alias("hours_total"))
    within = Window.partitionBy("DebitAccountNumber", "hour").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("hour_n", F.count(F.lit(1)).over(within)).withColumn("hour_total", F.sum("amount").over(within))

    def added(kind: str, parts: list[str]) -> Column:
        first, second = (F.coalesce(F.col(part), F.lit(0)).cast(kind) for part in parts)
        return (first + second).cast(kind)

    return (rows.join(hours, ["DebitAccountNumber", "hour"])
            .withColumn("earlier_payments", added("bigint", ["hours_n", "hour_n"]))
            .withColumn("earlier_total", added("decimal(38,0)", ["hours_total", "hour_total"]))
            .where((F.col("earlier_payments") >= least)
                   & (F.col("amount") * F.col("earlier_payments").cast("decimal(19,0)") > F.col("earlier_total") * times))
            .select("partition", "offset", "DebitAccountNumber", F.col("amount").cast("bigint").alias("amount"),
                    "earlier_payments", "earlier_total"))
