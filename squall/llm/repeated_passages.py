"""Removal of passages that repeat across or inside documents, word by word.

A window is a run of 20 words. Its anchor is the run of 8 words inside it with the
smallest hash. Neighbouring windows mostly have the same anchor, and travel together as
one string. Equal windows have equal anchors, so they meet in their anchor's bucket,
where sorting the windows of its strings shows each window's first place.

Most anchors occur once in a corpus. Count-min screening proves that for nearly all of
them, and their strings never travel. An anchor that very many strings share, such as
one from a common notice, has its windows dealt out and sorted over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.llm import screening
from squall.llm.tables import saved, without
from squall.llm.words import Texts, Words, slices, windows

WINDOW = 20
ANCHOR = 8
#: Strings in a bucket from which on its windows are sorted over all tasks.
CROWD = 2000

_KEY = ["doc_id", "copy"]
_PLACE = [*_KEY, "start"]


def _slide(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The best of each run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = best(values[:-reach], values[reach:]), 2 * reach
    return best(values[:reach - width], values[width - reach:]) if reach < width else values


def _anchors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
    """The first word of every window, its anchor, and every anchor once for each place where it stands."""
    words = Words(Texts(column))
    inner = min(ANCHOR, size)
    hashes, at, _ = windows(words, inner, short=False)
    runs = np.full(len(words.start) + size, np.iinfo(np.uint64).max, np.uint64)
    runs[at] = hashes
    per_text = np.maximum(words.count - size + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(per_text)))
    first = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], per_text)
    span = size - inner + 1
    anchors = _slide(np.minimum, runs, span)[first]
    # A run is somebody's anchor if the largest anchor of the windows around it is the run itself.
    around = np.zeros(len(runs) + span, np.uint64)
    around[first + span - 1] = anchors
    standing = _slide(np.maximum, around, span)[:len(runs)] == runs
    return first, anchors, runs[standing & (runs < np.iinfo(np.uint64).max)], words


def _strings(docs: DataFrame, size: int, screen: screening.Screen) -> DataFrame:
    """Words of neighbouring windows with one anchor that may repeat, joined by spaces: anchor, words, place of the first."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                first, anchors, _, words = _anchors(part.column("text"), size)
                if not len(first):
                    continue
                text = np.searchsorted(words.first, first, "right") - 1
                new = np.ones(len(first), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                opens = np.flatnonzero(new)
                closes = np.append(opens[1:], len(first)) - 1
                wanted = screen.test(anchors[opens])
                opens, closes = opens[wanted], closes[wanted]
                text, base = text[opens], words.first[text[opens]]
                strings, last, split = [], -1, []
                for row, a, b in zip(text.tolist(), (first[opens] - base).tolist(), (first[closes] - base + size).tolist()):
                    if row != last:
                        last, split = row, part.column("text")[row].as_py().encode().split()
                    strings.append(b" ".join(split[a:b]))
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[opens].view(np.int64)), pa.array(strings, pa.binary()), part.column("doc_id").take(rows),
                     part.column("copy").take(rows), pa.array(first[opens] - base)], names=["anchor", "words", *_PLACE])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("text", *_KEY).mapInArrow(cut, f"anchor long, words binary, doc_id {kind}, copy long, start long")


def _windows(strings: DataFrame, size: int) -> DataFrame:
    """A row for each window of each string: two halves of the digest of its words, and its place."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, counts, held = [], [], 0
            for words in batch.column("words").to_pylist():
                edges = np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20)
                starts, ends = [0, *(edges + 1).tolist()], [*edges.tolist(), len(words)]
                found = [xxhash.xxh3_128_digest(words[a:b]) for a, b in zip(starts, ends[size - 1:])]
                digests += found
                counts.append(len(found))
                held += 1
                if len(digests) >= 50_000:
                    yield placed(batch.slice(len(counts) - held, held), digests, counts[-held:])
                    digests, held = [], 0
            if held:
                yield placed(batch.slice(len(counts) - held, held), digests, counts[-held:])

    def placed(strings: pa.RecordBatch, digests: list[bytes], counts: list[int]) -> pa.RecordBatch:
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        rows = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = strings.column("start").to_numpy()[rows] + inside
        return pa.RecordBatch.from_arrays(
            [pa.array(halves[:, 0]), pa.array(halves[:, 1]), strings.column("doc_id").take(pa.array(rows)),
             strings.column("copy").take(pa.array(rows)), pa.array(starts)], names=["high", "low", *_PLACE])

    kind = strings.schema["doc_id"].dataType.simpleString()
    return strings.select("words", *_PLACE).mapInArrow(spread, f"high long, low long, doc_id {kind}, copy long, start long")


def _later(ordered: DataFrame) -> DataFrame:
    """The windows after the first of equal ones, from partitions sorted by window and place.

    A partition may begin amid equal windows. So its first row is also returned, as
    ``edge`` 1, and its last as ``edge`` 2.
    """
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is None:
                yield edge(batch.slice(0, 1), 1)
                origin = batch.slice(0, 1)
            # Row 0 is where the latest run of equal windows began.
            rows = pa.Table.from_batches([origin, batch]).combine_chunks().to_batches()[0]
            high, low = rows.column("high").to_numpy(), rows.column("low").to_numpy()
            new = np.ones(len(high), bool)
            new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            began = np.maximum.accumulate(np.where(new, np.arange(len(high)), 0))
            same = np.ones(len(high), bool)
            for name in _PLACE:
                codes = rows.column(name).dictionary_encode(null_encoding="encode").indices.to_numpy()
                same &= codes == codes[began]
            later = rows.filter(pa.array(~same))
            yield edge(later, 0)
            origin, held = rows.slice(int(began[-1]), 1), rows.slice(rows.num_rows - 1, 1)
        if held is not None:
            yield edge(held, 2)

    def edge(rows: pa.RecordBatch, kind: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(rows.num_rows, kind, np.int32))], names=[*rows.schema.names, "edge"])

    return ordered.mapInArrow(follow, T.StructType(ordered.schema.fields + [T.StructField("edge", T.IntegerType())]))


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Places (doc_id, copy, start) of windows whose words also stand at an earlier place."""
    def anchor_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(_anchors(part.column("text"), size)[2].view(np.int64))], names=["anchor"])

    screen = screening.fit(saved(docs.select("text").mapInArrow(anchor_places, "anchor long"), "anchors"))
    strings = saved(_strings(docs, size, screen), "anchored_strings")
    crowded = saved(strings.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"), "crowded_anchors")
    order = ["high", "low", *_PLACE]
    buckets = _windows(strings.join(crowded, "anchor", "left_anti").repartition("anchor"), size).sortWithinPartitions(*order)
    dealt = _windows(strings.join(crowded, "anchor", "left_semi"), size).repartitionByRange(*order).sortWithinPartitions(*order)
    found = saved(_later(buckets).union(_later(dealt)), "later_windows")
    # Two rows per task decide whether a partition's first window is the first of its kind.
    begun, ended = found.where("edge = 1").alias("x"), found.where("edge = 2").alias("y")
    before = F.struct(*[f"y.{c}" for c in _PLACE]) < F.struct(*[f"x.{c}" for c in _PLACE])
    edges = begun.join(ended, (F.col("x.high") == F.col("y.high")) & (F.col("x.low") == F.col("y.low")) & before, "left_semi")
    return found.where("edge = 0").select(*_PLACE).union(edges.select(*_PLACE))


def remove(df: DataFrame, size: int = WINDOW) -> DataFrame:
    """Drop every word that lies in a window whose words also stand earlier.

    ``df`` needs doc_id and text; other columns stay. Adds ``n_words``, ``n_removed`` and
    ``kept_text`` (the words that are left, joined by one space). Earlier means a smaller
    doc_id, or an earlier place in the same document. Windows are judged on the texts as
    given. A text of fewer than ``size`` words has no window, and a null text no words.
    Rows equal in doc_id and text are one document and keep the same words; different
    texts under one doc_id are documents of their own in a fixed order. A null doc_id
    comes first.
    """
    results = T.StructType.fromDDL("n_words long, n_removed long, kept_text string")
    docs = without(df, results.names)
    places = repeated_windows(docs.select("doc_id", "text", F.xxhash64("text").alias("copy")), size)
    # 64 starts fit into one number, which keeps what returns to a long document short.
    block, bits = F.floor(F.col("start") / 64), F.expr("bit_or(shiftleft(1L, cast(start % 64 as int)))")
    covered = (places.groupBy(*_KEY, block.alias("block")).agg(bits.alias("bits"))
               .groupBy(*_KEY).agg(F.collect_list(F.struct("block", "bits")).alias("covered starts")))
    same = F.col("x.doc_id").eqNullSafe(F.col("y.doc_id")) & (F.xxhash64("x.text") == F.col("y.copy"))
    joined = docs.alias("x").join(covered.alias("y"), same, "left").select("x.*", "covered starts")
    names = docs.columns

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                total, removed, kept = [], [], []
                for text, blocks in zip(part.column("text").to_pylist(), part.column("covered starts").to_pylist()):
                    words = (text or "").encode().split()
                    total.append(len(words))
                    if blocks:
                        gone = np.zeros(len(words) + 1, np.int64)
                        for b in blocks:
                            starts = 64 * b["block"] + np.flatnonzero(np.unpackbits(np.array([b["bits"]], "<i8").view(np.uint8), bitorder="little"))
                            gone[starts] += 1
                            gone[starts + size] -= 1
                        words = [w for w, n in zip(words, np.cumsum(gone).tolist()) if not n]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in names], pa.array(total), pa.array(removed), pa.array(kept, pa.string())],
                                                 names=names + results.names)

    return joined.mapInArrow(drop, T.StructType(docs.schema.fields + results.fields))
