"""Conversations that begin alike, as a tree of shared prefixes.

A prefix of a conversation is a node; conversations that share it are its members.
A prefix's digest is chained from turn to turn, so a node is one digest. Most
conversations soon leave all others, and from there on every node has one member.
Count-min screening of all digests proves that for nearly all such nodes. They are
written where they are, without a shuffle, and only the prefixes that may be shared
are grouped exactly.

Sums over a node's subtree need no walk through the tree. Each node counts for the
smallest of its members, which adds up its own nodes from the last turn back to each
prefix. The members' sums at a prefix then make that of its subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.llm import screening
from squall.llm.tables import saved

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row for each turn, with the digest of the conversation up to it and up to the turn before."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)), 1, 16).alias("turn_digest"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "turn_digest")
    # The window leaves each conversation in one partition, in order; the chain relies on that.
    numbered = said.select("conv_id", F.row_number().over(in_order).cast("long").alias("depth"), "words",
                           F.lead(F.lit(True), 1, False).over(in_order).alias("goes_on"), "turn_digest")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = b""
        for batch in batches:
            parents, prefixes = [], []
            for depth, digest in zip(batch.column("depth").to_pylist(), batch.column("turn_digest").to_pylist()):
                parents.append(b"" if depth == 1 else prefix)
                prefix = hashlib.blake2b(parents[-1] + digest, digest_size=16).digest()
                prefixes.append(prefix)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(parents, pa.binary()), pa.array(prefixes, pa.binary())],
                                             names=["conv_id", "depth", "words", "goes_on", "parent", "prefix"])

    return numbered.mapInArrow(chain, "conv_id long, depth long, words long, goes_on boolean, parent binary, prefix binary")


def _id_list_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each ``prefix``'s conversation ids, ascending and joined by commas.

    Ids are first joined in short stretches over all tasks, so that the task that
    digests a long list reads few rows, and never holds more than one stretch.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes, ids = np.array(batch.column("prefix").to_pylist(), object), batch.column("conv_id").to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], prefixes[1:] != prefixes[:-1])))[:len(ids)]
            joined = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(prefixes[starts].tolist(), pa.binary()), pa.array(ids[starts]), pa.array(joined, pa.string())],
                                             names=["prefix", "least", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, total = None, None
        for batch in batches:
            done = []
            for new, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist()):
                if new == prefix:
                    total.update(b"," + ids.encode())
                    continue
                if prefix is not None:
                    done.append((prefix, total.hexdigest()))
                prefix, total = new, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                                             names=["prefix", "ends_sha256"])
        if prefix is not None:
            yield pa.RecordBatch.from_arrays([pa.array([prefix], pa.binary()), pa.array([total.hexdigest()])], names=["prefix", "ends_sha256"])

    stretches = (members.select("prefix", "conv_id").repartitionByRange("prefix", "conv_id").sortWithinPartitions("prefix", "conv_id")
                 .mapInArrow(join, "prefix binary, least long, ids string"))
    return stretches.repartition("prefix").sortWithinPartitions("prefix", "least").mapInArrow(digest, "prefix binary, ends_sha256 string")


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of ``turns`` (conv_id, turn, role, text), a row per node.

    A node is named by its smallest member ``conv_id`` and its ``depth`` in turns.
    ``n_convs`` counts members, ``n_children`` and ``n_leaves`` the next nodes and the
    childless ones below (itself included). ``saved_tokens`` is how many words needn't
    be read again if every prefix in the subtree is read once for all its members.
    ``ends_sha256`` is the digest of the ids of members that end there.

    ``conversations`` may list more ids (conv_id), for conversations without turns,
    which end at the root. Turns are read in the order of ``turn``, null first, and
    equal ones in a fixed order of their contents. A null role or text counts as empty,
    and a turn without conv_id is left out. Without conversations there is no node.
    """
    nothing = F.sha2(F.lit(""), 256)
    alone = F.when(F.col("goes_on"), nothing).otherwise(F.sha2(F.col("conv_id").cast("string"), 256))
    prefixes = saved(_prefixes(turns), "prefixes")
    screen = screening.fit(prefixes.select(F.xxhash64("prefix")))
    judged = prefixes.select("*", screen.may_repeat(F.xxhash64("prefix")).alias("shared"),
                             ((F.col("depth") == 1) | screen.may_repeat(F.xxhash64("parent"))).alias("parent_shared"))
    single = [F.lit(1).cast("long").alias("n_convs"), F.col("goes_on").cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
              F.lit(0).cast("long").alias("saved_tokens"), alone.alias("ends_sha256")]
    judged = saved(judged, "screened_prefixes")
    tails = judged.where("not parent_shared").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *single)

    head = judged.where("parent_shared").drop("parent", "parent_shared")
    groups = saved(head.where("shared").groupBy("prefix").agg(
        F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("members"), F.max("goes_on").alias("inner")), "shared_prefixes")
    back = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = back.rowsBetween(Window.unboundedPreceding, 0)
    own = F.col("conv_id") == F.col("first")
    named = head.join(groups, "prefix", "left").withColumns({"first": F.coalesce("first", "conv_id"), "members": F.coalesce("members", F.lit(1))})
    # From its first prefix without other members on, a conversation has one leaf, however many of these are in the head.
    parts = (F.col("members") == 1) & (F.lead("members", 1, 0).over(back) != 1)
    named = named.withColumn("leaf", parts | (own & (F.col("members") > 1) & ~F.coalesce("inner", F.lit(False))))
    summed = saved(named.select(
        "*", F.lead("first").over(back).alias("parent_conv_id"), F.lag(own.cast("long"), 1, 0).over(back).alias("child"),
        F.sum(F.col("leaf").cast("long")).over(below).alias("leaves"),
        F.sum(F.when(own, (F.col("members") - 1) * F.col("words")).otherwise(0)).over(below).alias("saved_below")), "prefix_sums")
    tops = summed.where("not shared").select("conv_id", "depth", "parent_conv_id", *single)
    shared = (summed.where("shared").groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("child").alias("n_children"),
        F.greatest(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_below").alias("saved_tokens"))
        .join(_id_list_digests(head.where("shared and not goes_on")), "prefix", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)))
    nodes = saved(tails.union(tops).union(shared.select(*COLUMNS)), "prefix_nodes")

    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    ids = saved(ids.where("conv_id is not null").distinct(), "conversation_ids")
    everyone = ids.agg(F.min("conv_id").alias("least"), F.count(F.lit(1)).alias("n")).first()
    without_turns = ids.join(prefixes.where("depth = 1"), "conv_id", "left_anti").select(F.lit(b"").alias("prefix"), "conv_id")
    ended = _id_list_digests(without_turns).first()
    root = nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"),
                     F.greatest(F.count_if(F.col("n_children") == 0), F.lit(1)).alias("n_leaves"),
                     F.coalesce(F.sum(F.when(F.col("depth") == 1, F.col("saved_tokens"))), F.lit(0)).alias("saved_tokens")).select(
        F.lit(everyone.least).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(everyone.n).cast("long").alias("n_convs"), "n_children", "n_leaves", "saved_tokens",
        (F.lit(ended.ends_sha256) if ended else nothing).alias("ends_sha256"))
    parent = F.when(F.col("depth") == 1, F.lit(everyone.least)).otherwise(F.col("parent_conv_id")).cast("long")
    return nodes.withColumn("parent_conv_id", parent).union(root.where(F.lit(everyone.n > 0)))
