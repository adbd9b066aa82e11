"""A table kept by a stream: updates per batch, merged into a snapshot now and then.

Layout under the table's folder, where ``n`` and ``s`` are batch ids:

* ``updates/after=<s>/batch_id=<n>`` holds the rows that batch ``n`` brought, ``s``
  being the snapshot before it (-1 if there is none);
* ``snapshots/upto=<n>`` holds all rows up to batch ``n``, merged;
* ``complete/upto=<n>`` is written after its snapshot and makes it count.

Readers take the last complete snapshot and the updates after it, so reading costs as
much as the current rows and a few batches, however long the stream has run. A replayed
batch replaces its own rows, and one that a snapshot already holds is skipped. A merge
that was cut short never counts and is done again with its batch. Folders older than
the last snapshot are no longer read by new queries and may be deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

MERGE_EVERY = 20


def read_or_empty(spark: SparkSession, reader: Callable[[], DataFrame], schema) -> DataFrame:
    """What ``reader`` reads, or no rows if a stream without output has left no folder."""
    try:
        return reader()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class KeptTable:
    """``merge`` reduces any rows of the table to the current ones.

    Merging some rows first, or the same rows twice, must not change its result.
    """

    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    merge_every: int = MERGE_EVERY

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch's rows: the function to hand to ``foreachBatch``."""
        spark, last = batch.sparkSession, self._last_snapshot(batch.sparkSession)
        if last >= batch_id:
            return
        batch.write.mode("overwrite").parquet(f"{self.folder}/updates/after={last}/batch_id={batch_id}")
        if (batch_id + 1) % self.merge_every == 0:
            self.merge(self._rows(spark, last)).write.mode("overwrite").parquet(f"{self.folder}/snapshots/upto={batch_id}")
            spark.range(1).write.mode("overwrite").parquet(f"{self.folder}/complete/upto={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        return self.merge(self._rows(spark, self._last_snapshot(spark)))

    def _last_snapshot(self, spark: SparkSession) -> int:
        done = read_or_empty(spark, lambda: spark.read.parquet(f"{self.folder}/complete"), "upto int")
        last = done.agg(F.max("upto")).first()[0]
        return -1 if last is None else int(last)

    def _rows(self, spark: SparkSession, last: int) -> DataFrame:
        columns = StructType.fromDDL(self.schema).names

        def stored(path: str) -> DataFrame:
            return read_or_empty(spark, lambda: spark.read.schema(self.schema).parquet(path), self.schema).select(*columns)

        updates = stored(f"{self.folder}/updates/after={last}")
        return updates if last < 0 else stored(f"{self.folder}/snapshots/upto={last}").unionByName(updates)


def latest_by(keys: list[str], version: str = "version") -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps each key's row of the highest ``version``, for tables whose updates replace a row."""
    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), version).alias("latest"))
        return latest.select(*[c if c in keys else F.col(f"latest.{c}") for c in rows.columns])

    return merge
