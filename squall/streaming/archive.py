"""An archive of routed payments: few large files per ledger and day, merged while the stream goes on.

Layout under the archive's folder, where ``n`` and ``s`` are batch ids:

* ``batches/after=<s>/batch_id=<n>`` holds the payments of batch ``n``, ``s`` being the
  last merge before it (-1 if there is none);
* ``finished/after=<s>/batch_id=<n>`` is written after them and makes them count;
* ``archive/version=<n>/Ledger=<ledger>/day=<day>`` holds a ledger's day as merged after batch ``n``;
* ``merges/upto=<n>`` is written after these, and lists the version that counts for every ledger and day.

Readers take the versions that the last merge lists and the finished batches after it.
Nothing that counts is ever written again, so they see each payment once, also during a
merge or a replay. A merge that was cut short lists nothing and is done again. It reads
only the days that new payments belong to, however large the archive is. Folders that
the last merge doesn't list are no longer read by new queries and may be deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squall.functions.payments import ROUTED_COLUMNS, utc_day
from squall.operators.routing import route_envelopes
from squall.streaming.runner import DEFAULT_TRIGGER
from squall.streaming.sinks import foreach_batch_query
from squall.streaming.snapshots import MERGE_EVERY, read_or_empty

COLUMNS = ["partition", "offset", *ROUTED_COLUMNS, "day"]
SCHEMA = "partition int, offset long, " + ", ".join(f"{c} string" for c in ROUTED_COLUMNS) + ", day date"
MERGES_SCHEMA = "Ledger string, day date, version int, payments long, upto int"
FILE_PAYMENTS = 1_000_000


@dataclass(frozen=True)
class LedgerArchive:
    """``file_payments`` is how many payments a file of a merged day holds on average, at most."""

    folder: str
    merge_every: int = MERGE_EVERY
    file_payments: int = FILE_PAYMENTS

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch of payments with the columns ``COLUMNS``: the function to hand to ``foreachBatch``."""
        spark = batch.sparkSession
        last = self._last_merge(spark)
        if batch_id <= last:
            return
        if batch_id not in self._finished(spark, last):
            batch.select(*COLUMNS).write.mode("overwrite").parquet(f"{self.folder}/batches/after={last}/batch_id={batch_id}")
            spark.range(1).write.mode("overwrite").parquet(f"{self.folder}/finished/after={last}/batch_id={batch_id}")
        if (batch_id + 1) % self.merge_every == 0:
            self.merge(spark)

    def merge(self, spark: SparkSession) -> None:
        """Move all finished batches into the archive. Call it only from ``write`` or while the stream stands still."""
        last = self._last_merge(spark)
        batches = self._finished(spark, last)
        new = self._batches(spark, last, batches)
        # One short row per ledger and day, here and in the list of versions.
        added = {(r.Ledger, r.day): r["count"] for r in new.groupBy("Ledger", "day").count().collect()}
        if not added:
            return
        upto, listed = max(batches), self._listed(spark, last)
        before = [r for r in listed if (r.Ledger, r.day) in added]
        for r in before:
            added[r.Ledger, r.day] += r.payments
        sizes = spark.createDataFrame([(*key, n // self.file_payments + 1) for key, n in added.items()], "Ledger string, day date, files long")
        rows = new.union(self._archived(spark, before).select(*new.columns)).join(sizes, ["Ledger", "day"])
        # A busy day is dealt to as many tasks as it fills files.
        (rows.withColumn("piece", F.pmod(F.xxhash64("partition", "offset"), "files")).repartition("Ledger", "day", "piece")
         .select(*COLUMNS).write.mode("overwrite").partitionBy("Ledger", "day").parquet(f"{self.folder}/archive/version={upto}"))
        kept = [(r.Ledger, r.day, r.version, r.payments) for r in listed if (r.Ledger, r.day) not in added]
        (spark.createDataFrame(kept + [(*key, upto, n) for key, n in added.items()], "Ledger string, day date, version int, payments long")
         .coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/merges/upto={upto}"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Every payment so far, with its UTC ``day`` and the ``file`` that holds it."""
        last = self._last_merge(spark)
        rows = self._archived(spark, self._listed(spark, last)).union(self._batches(spark, last, self._finished(spark, last)))
        return rows.select(*ROUTED_COLUMNS, "day", "file")

    def _merges(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, lambda: spark.read.schema(MERGES_SCHEMA).parquet(f"{self.folder}/merges"), MERGES_SCHEMA)

    def _last_merge(self, spark: SparkSession) -> int:
        last = self._merges(spark).agg(F.max("upto")).first()[0]
        return -1 if last is None else last

    def _listed(self, spark: SparkSession, last: int) -> list[Row]:
        return self._merges(spark).where(F.col("upto") == last).collect()

    def _finished(self, spark: SparkSession, last: int) -> set[int]:
        done = read_or_empty(spark, lambda: spark.read.parquet(f"{self.folder}/finished/after={last}"), "batch_id int")
        return {r.batch_id for r in done.select("batch_id").collect()}

    def _batches(self, spark: SparkSession, last: int, batches: set[int]) -> DataFrame:
        return self._files(spark, [f"{self.folder}/batches/after={last}/batch_id={n}" for n in sorted(batches)])

    def _archived(self, spark: SparkSession, listed: list[Row]) -> DataFrame:
        root = f"{self.folder}/archive"
        return self._files(spark, [f"{root}/version={r.version}/Ledger={r.Ledger}/day={r.day}" for r in listed], root)

    def _files(self, spark: SparkSession, paths: list[str], root: str | None = None) -> DataFrame:
        if not paths:
            return spark.createDataFrame([], SCHEMA + ", file string")
        reader = spark.read.schema(SCHEMA)
        found = (reader.option("basePath", root) if root else reader).parquet(*paths)
        return found.select(*COLUMNS, F.col("_metadata.file_path").alias("file"))


def start_ledger_archive(envelopes: DataFrame, archive: LedgerArchive, checkpoint: str, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Route the payment stream into ``archive``, each payment under the UTC day of its record, however late it comes."""
    routed = route_envelopes(envelopes, keep=("partition", "offset", "timestamp"))
    return foreach_batch_query(routed.withColumn("day", utc_day(F.col("timestamp"))), archive.write, checkpoint, trigger)
