"""Session helpers: a tuned session builder and the shared work folder.

Jobs that write intermediate tables, stream checkpoints, sink folders or
models put them under the folder named by ``spark.checkpoint.dir``: on a
cluster that is shared storage every executor can reach. Only a local-mode
session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "squall", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs expect.

    AQE stays on so shuffle partition counts and skewed joins are re-planned
    at run time; the session time zone is UTC because every timestamp in the
    inputs is UTC; streaming state (de-duplication digests, windowed counts)
    lives in RocksDB so it can grow beyond executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). A local-mode session without one gets a fresh temporary
    folder, which is then registered as its checkpoint folder; a cluster
    session without one is an error, because a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at shared storage for this cluster")
    root = tempfile.mkdtemp(prefix="squall-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/squall/{job}/{uuid.uuid4().hex}"


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Changes whenever a file at ``path`` is added, removed or rewritten; reads no contents."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    seen = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor("file").alias("all")).first()
    return f"{seen.n}:{seen.all}"


def stable_folder(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for ``job`` that later runs find again (for example a model).

    ``parts`` (typically input paths) are hashed into the name so different
    inputs never share a folder.
    """
    key = uuid.uuid5(uuid.NAMESPACE_URL, "|".join(os.path.abspath(p) if "://" not in p else p
                                                   for p in parts)).hex
    return f"{checkpoint_root(spark)}/squall/{job}/{key}"
