"""Near-duplicate documents by a MinHash forest with exact confirmation.

Each document is a set of word shingles. Its signature holds one byte for each of
128 MinHash functions. A tree is the list of all signatures sorted with their bytes
in an order of its own; documents that stand together there share the longest
prefix that the neighbourhood allows, which is a long one where texts are alike and
a short one elsewhere. Neighbours whose whole signatures agree well are candidates.

Copies of one original are often nearer to it than to each other, and in a large
group the original is rarely a neighbour. So candidates are also drawn toward the
most central documents around them. Links are confirmed on the full sets.

What the forest leaves apart is then joined exactly. With all shingles in one order,
rare ones first, two sets that are alike enough share one of their first shingles.
So documents of different groups that do are compared as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm import screening
from squall.llm.components import components
from squall.llm.tables import add_columns, saved
from squall.llm.words import Texts, Words, mix, slices, windows

HASHES = 128
TREES = 16
NEIGHBOURS = 4
CLIMBS = 4
#: Documents that tell which shingles are common, and how many such shingles are told apart.
SAMPLE = 20_000
COMMON = 1 << 17

_RANDOM = np.random.default_rng(7)
_FLIPS = _RANDOM.integers(0, 1 << 32, HASHES, np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
#: The signature orders; a leading number keeps trees apart.
_ORDERS = [_RANDOM.permutation(HASHES) for _ in range(TREES)]


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one after the other, and each text's bounds."""
    words = Words(Texts(column), lower=True)
    hashes, _, bounds = windows(words, size, short=True)
    text = np.repeat(np.arange(len(words.count)), np.diff(bounds))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(words.count) + 1))


def _common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that repeat in a sample of texts, sorted by hash, and in how many of these they occur.

    They only set the order of shingles. Any order finds all pairs; a good one compares fewer.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(part.column("text"), size)[0].view(np.int64))], names=["shingle"])

    share = min(1.0, SAMPLE / max(1, docs.count()))
    found = (docs.select("text").sample(share, 3).mapInArrow(spread, "shingle long").groupBy("shingle").count()
             .where("count > 1").orderBy(F.desc("count"), "shingle").limit(COMMON).toPandas())
    hashes = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found["count"].to_numpy(np.int64)[order]


def _first_shingles(hashes: np.ndarray, bounds: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> pa.Array:
    """Each set's first shingles, so many that sets which share ``percent`` percent of their union have one in common."""
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    known, often = common
    seen = np.zeros(len(hashes), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        seen = np.where(known[at] == hashes, often[at], 0)
    order = np.lexsort((hashes, seen, text))
    taken = np.where(counts > 0, counts + (-percent * counts) // 100 + 1, 0)
    first = hashes[order][np.arange(len(hashes)) - bounds[text] < taken[text]]
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(taken))).astype(np.int32), first.view(np.int64))


def signed(df: DataFrame, text: str, size: int, common: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """Add each text's number of shingles, its first ones, a digest of the set and its signature (null for an empty set)."""
    def compute(column: pa.Array) -> dict[str, object]:
        hashes, bounds = shingle_sets(column, size)
        counts = np.diff(bounds)
        full = np.flatnonzero(counts)
        signatures = np.zeros((len(counts), HASHES), np.uint8)
        digests = np.zeros((len(counts), 2), np.uint64)
        if len(full):
            starts = bounds[full]
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for k in range(HASHES):
                least = np.minimum.reduceat((short ^ _FLIPS[k]) * _FACTORS[k], starts)
                signatures[full, k] = least * np.uint32(0x9E3779B1) >> np.uint32(24)
            digests[full, 0] = np.add.reduceat(mix(hashes), starts)
            digests[full, 1] = np.add.reduceat(mix(~hashes), starts)
        filled = counts > 0
        return {"n_shingles": counts, "first_shingles": _first_shingles(hashes, bounds, common, percent),
                "digest": [d.tobytes() if ok else None for d, ok in zip(digests, filled)],
                "signature": [s.tobytes() if ok else None for s, ok in zip(signatures, filled)]}

    return add_columns(df, text, "n_shingles long, first_shingles array<long>, digest binary, signature binary", compute)


def _neighbours(distinct: DataFrame, least: int) -> DataFrame:
    """Pairs x, y that stand close in some tree and agree in at least ``least`` signature bytes (``same``).

    Each tree also gives such a document a row without y. There, ``same`` is how many
    of its bytes are the usual ones among the documents around it.
    """
    kind = distinct.schema["id"].dataType.simpleString()

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                rows = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES)
                for tree, order in enumerate(_ORDERS):
                    places = np.full((len(rows), HASHES + 1), tree, np.uint8)
                    places[:, 1:] = rows[:, order]
                    offsets = pa.py_buffer((np.arange(len(rows) + 1) * (HASHES + 1)).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id"), pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(places)])],
                        names=["id", "place"])

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            batch = batch.select(["id", "place"])
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            fresh, alike = 0 if held is None else held.num_rows, []
            places = np.frombuffer(b"".join(batch.column("place").to_pylist()), np.uint8).reshape(-1, HASHES + 1)
            for step in range(1, min(NEIGHBOURS, batch.num_rows - 1) + 1):
                # Rows before ``fresh`` were paired with each other when their own batch came.
                first = max(0, fresh - step)
                a, b = places[first:-step], places[first + step:]
                same = np.count_nonzero(a[:, 1:] == b[:, 1:], axis=1)
                found = np.flatnonzero((same >= least) & (a[:, 0] == b[:, 0])) + first
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(found)), batch.column("id").take(pa.array(found + step)),
                     pa.array(same[found - first], pa.int32())], names=["x", "y", "same"])
                alike += [found, found + step]
            alike = np.unique(np.concatenate(alike)) if alike else np.zeros(0, int)
            for part in np.array_split(alike, len(alike) // 2000 + 1):
                around = np.clip(part[:, None] + np.arange(-NEIGHBOURS, NEIGHBOURS + 1), 0, len(places) - 1)
                # The middle of the sorted bytes is the one that most have, if there is such a byte.
                usual = np.sort(places[around], axis=1)[:, NEIGHBOURS]
                agreed = np.count_nonzero(usual == places[part], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(part)), pa.nulls(len(part), batch.column("id").type),
                     pa.array(agreed, pa.int32())], names=["x", "y", "same"])
            held = batch.slice(max(0, batch.num_rows - NEIGHBOURS))

    forest = distinct.select("id", "signature").mapInArrow(planted, f"id {kind}, place binary")
    return (forest.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
            .mapInArrow(paired, f"x {kind}, y {kind}, same int"))


def _toward_centres(near: DataFrame, scores: DataFrame) -> DataFrame:
    """Pair each document with its closest neighbour and the most central ones within a few steps.

    Copies of an original differ from it in different places, so most bytes that
    documents around it have in common are the original's. A document is the more
    central the more of these it has; of equals, the one with the smallest key is
    most likely the original.
    """
    both = near.union(near.select("b", "a", "same"))
    centre = F.struct(-F.col("score"), "id")
    around = (both.join(scores.select(F.col("id").alias("b"), centre.alias("centre")), "b")
              .groupBy("a").agg(F.min("centre").alias("centre"), F.max_by("b", "same").alias("closest")))
    best = saved(scores.join(around, scores["id"] == around["a"])
                 .select("id", "closest", F.least("centre", centre).getField("id").alias("centre")), "centres")
    pairs = best.select(F.col("id").alias("a"), F.col("closest").alias("b"))
    steps = best.select("id", "centre")
    for _ in range(CLIMBS):
        pairs = pairs.union(steps)
        onward = steps.toDF("centre", "next")
        # Twice as far each time: follow the steps found so far from where they end.
        steps = saved(steps.join(onward, "centre").select("id", F.col("next").alias("centre")), "centres")
    return pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` percent of their union."""
    kind = pairs.schema["a"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for i, (a, b) in enumerate(zip(batch.column("set_a"), batch.column("set_b"))):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                    continue
                shared = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * shared >= percent * (len(a) + len(b) - shared):
                    good.append(i)
            yield batch.select(["a", "b"]).take(pa.array(good, pa.int64()))

    with_a = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
    with_b = with_a.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
    return with_b.select("a", "b", "set_a", "set_b").mapInArrow(compare, f"a {kind}, b {kind}")


def _apart(rows: DataFrame, named: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different groups that may share ``percent`` percent of their shingles: all that do, and some more.

    A pair meets at its shared first shingles. At the first of these, whatever else the
    two share stands behind it in both sets. So a shingle that stands too far back in
    either set for enough to follow brings no pair. That spares the many documents that
    are somewhat like a large group's, which would otherwise meet all its members.
    """
    sets = (rows.select("key", "digest", "n_shingles", "first_shingles").join(named, "digest").where("key = id")
            .select("id", F.col("component_id").alias("grp"), F.col("n_shingles").alias("n"), "first_shingles"))
    sets = saved(sets, "first_shingles")
    # Most first shingles are one document's own, and screening leaves these where they are.
    screen = screening.fit(sets.select(F.explode("first_shingles")))
    kind = sets.schema["id"].dataType.simpleString()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("first_shingles")
            shingles, counts = lists.flatten(), np.diff(lists.offsets.to_numpy())
            found = np.flatnonzero(screen.test(shingles.to_numpy().view(np.uint64)))
            owner = np.repeat(np.arange(batch.num_rows), counts)[found]
            before = found - (np.cumsum(counts) - counts)[owner]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c).take(pa.array(owner)) for c in ("id", "grp", "n")], shingles.take(pa.array(found)),
                 pa.array(batch.column("n").to_numpy()[owner] - before)], names=["id", "grp", "n", "shingle", "left"])

    places = saved(sets.mapInArrow(spread, f"id {kind}, grp {kind}, n long, shingle long, left long"), "repeated_shingles")
    shared = saved(places.groupBy("shingle").agg(F.min("grp").alias("least"), F.max("grp").alias("most"))
                   .where("least != most").select("shingle"), "shared_shingles")
    places = saved(places.join(shared, "shingle"), "shared_places")
    x, y = places.alias("x"), places.alias("y")
    enough = (100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.n") + F.col("y.n"))
    pairs = saved(x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.grp") < F.col("y.grp")) & enough)
                  .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "pairs_met")
    # How many first shingles a pair shares rules most pairs out before full sets, five times as long, are compared.
    involved = saved(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "pair_ids")
    first = saved(sets.join(involved, "id", "left_semi").select("id", "n", "first_shingles"), "pair_shingles")
    both = pairs.join(first.toDF("a", "n", "first_a"), "a").join(first.toDF("b", "m", "first_b"), "b")
    # Other common shingles stand behind the first ones of at least one of the two sets.
    most = F.size(F.array_intersect("first_a", "first_b")) + F.ceil(percent * F.greatest("n", "m") / 100)
    return both.where(100 * most >= percent * (F.col("n") + F.col("m") - most)).select("a", "b")


def find(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    Returns a row per input row: the key, ``n_shingles``, ``component_id`` (the
    group's smallest key) and ``kept`` (whether the key is that). Shingles are runs
    of ``size`` lower-cased words; a shorter text is one shingle, and a null text
    or one without words is linked with nothing. Two sets are linked if they share at
    least ``percent`` percent of their union. Equal sets, such as repeated rows, are
    searched for once. A row without a key stays a group of its own, without id.
    """
    docs = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    rows = saved(signed(docs, "text", size, _common_shingles(docs, size), percent).drop("text"), "signatures")
    distinct = saved(rows.where("digest is not null and key is not null").groupBy("digest")
                     .agg(F.min("key").alias("id"), F.first("signature").alias("signature")), "distinct_sets")
    # At the least similarity, 5 standard deviations below the expected agreement.
    share = percent / 100
    least = int(HASHES * share - 5 * (HASHES * share * (1 - share)) ** 0.5)
    found = saved(_neighbours(distinct, least), "neighbours")
    near = saved(found.where("y is not null").groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                 .agg(F.first("same").alias("same")), "candidates")
    scores = saved(found.where("y is null").groupBy(F.col("x").alias("id")).agg(F.avg("same").alias("score")), "scores")

    def shingles(column: pa.Array) -> dict[str, object]:
        hashes, bounds = shingle_sets(column, size)
        return {"shingles": [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]}

    def full_sets(pairs: DataFrame) -> DataFrame:
        involved = saved(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "key"), "candidate_ids")
        return saved(add_columns(docs.join(involved, "key", "left_semi"), "text", "shingles binary", shingles)
                     .select(F.col("key").alias("id"), "shingles").dropDuplicates(["id"]), "shingles")

    def name(groups: DataFrame) -> DataFrame:
        return saved(distinct.join(groups, distinct["id"] == groups["node"], "left")
                     .select("digest", "id", F.coalesce("component", "id").alias("component_id")), "named_sets")

    sets = full_sets(near)
    links = saved(_confirmed(_toward_centres(near, scores), sets, percent), "links")
    groups = saved(components(links), "groups")
    # Only pairs between different groups can still change anything.
    a, b = groups.toDF("a", "group_a"), groups.toDF("b", "group_b")
    open_pairs = (near.join(a, "a", "left").join(b, "b", "left")
                  .where("group_a is null or group_b is null or group_a != group_b").select("a", "b"))
    more = saved(_confirmed(open_pairs, sets, percent), "links")
    if not more.isEmpty():
        links = links.union(more)
        groups = saved(components(links), "groups")

    named = name(groups)
    apart = saved(_apart(rows, named, percent), "pairs_apart")
    if not apart.isEmpty():
        missed = saved(_confirmed(apart, full_sets(apart), percent), "links")
        if not missed.isEmpty():
            named = name(saved(components(links.union(missed)), "groups"))
    return (rows.join(named, "digest", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
