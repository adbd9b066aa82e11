"""Document fingerprints that tell which paragraphs differ between two texts.

A fingerprint is an invertible Bloom lookup table. Each paragraph digest is added
to three cells that keep a count and a sum. Subtracting two tables cancels what
both texts hold; cells left with a single digest give it away, and taking it out
of its other cells frees more. If the table is too small for the differences,
both texts are hashed into a larger one. Different paragraphs with equal digests
fit no table; once it is far larger than the texts, sorted digests are compared.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.tables import saved
from squall.llm.words import Texts, Words, mix, slices

TABLES = 3
CELLS = 5
GROWTH = 4
PEELS = 64
_CHECK = np.uint64(0xFFFF)


class Paragraphs:
    """Digests of the paragraphs of some texts.

    A paragraph ends with its line, and long lines are cut after every word whose
    hash divides by eight, so that an edit changes few digests. The n-th copy of a
    paragraph has a digest of its own. The low 16 bits of a digest check the rest.
    """

    def __init__(self, column: pa.Array):
        texts = Texts(column)
        words = Words(texts)
        lines = np.concatenate(([0], np.cumsum(texts.bytes == 10)))
        closes = words.hash % np.uint64(8) == 0
        if len(closes):
            closes[:-1] |= lines[words.end[:-1]] != lines[words.start[1:]]
            closes[words.first[1:][words.count > 0] - 1] = True
        last = np.flatnonzero(closes)
        start = np.concatenate(([0], last[:-1] + 1))[:len(last)]
        digests = words.span_hash(words.start[start], words.end[last])
        self.text = words.text_of_word()[last]
        order = np.lexsort((digests, self.text))
        text, digests = self.text[order], digests[order]
        at = np.arange(len(order))
        new = np.ones(len(order), bool)
        new[1:] = (text[1:] != text[:-1]) | (digests[1:] != digests[:-1])
        copy = at - np.maximum.accumulate(np.where(new, at, 0))
        digests = mix(digests + copy.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & ~_CHECK
        self.text, self.digest = text, digests | (mix(digests) & _CHECK)
        self.count = np.bincount(text, minlength=len(texts))


def _cells(digest: np.ndarray, table: int, cells: int) -> np.ndarray:
    return (mix(digest + np.uint64(table + 1 + TABLES * cells)) % np.uint64(cells)).astype(np.int64)


def _filled(owner: np.ndarray, digest: np.ndarray, sign: np.ndarray, owners: int,
            cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts and sums of the cells of every owner's table."""
    count = np.zeros(owners * TABLES * cells, np.int64)
    total = np.zeros(len(count), np.uint64)
    signed = digest * sign.astype(np.uint64)
    for table in range(TABLES):
        at = (owner * TABLES + table) * cells + _cells(digest, table, cells)
        np.add.at(count, at, sign)
        np.add.at(total, at, signed)
    return count, total


def fingerprints(paragraphs: Paragraphs) -> list[str]:
    """Each text's smallest table as text: 16-bit counts, then 64-bit sums, in base64."""
    owners = len(paragraphs.count)
    count, total = _filled(paragraphs.text, paragraphs.digest, np.ones(len(paragraphs.text), np.int64), owners, CELLS)
    rows = np.concatenate((count.astype("<u2").view(np.uint8).reshape(owners, -1),
                           total.astype("<u8").view(np.uint8).reshape(owners, -1)), axis=1)
    return [base64.b64encode(row.tobytes()).decode() for row in rows]


def _net(owner: np.ndarray, digest: np.ndarray, sign: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What is left of each owner's sorted digests once equal ones of both signs cancel."""
    order = np.lexsort((digest, owner))
    owner, digest, sign = owner[order], digest[order], sign[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1])
    at = np.flatnonzero(new)
    left = np.add.reduceat(sign, at) if len(at) else sign
    at = np.repeat(at, np.abs(left))
    return owner[at], digest[at], np.repeat(np.sign(left), np.abs(left))


def differences(a: Paragraphs, b: Paragraphs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Paragraph digests in only one of ``a``'s and ``b``'s texts of the same row.

    Returns each digest's row, the digest, and 1 (only in ``a``) or -1 (only in ``b``).
    """
    owner = np.concatenate((a.text, b.text))
    digest = np.concatenate((a.digest, b.digest))
    sign = np.repeat(np.array([1, -1]), (len(a.text), len(b.text)))
    names = np.arange(len(a.count))
    found: list[tuple] = [(owner[:0], digest[:0], sign[:0])]
    cells = CELLS
    while len(names):
        count, total = _filled(owner, digest, sign, len(names), cells)
        peeled = []
        at = np.flatnonzero(np.abs(count) == 1)
        # Peeling takes a few rounds. It could go round forever on a sum that passes for a digest by chance.
        for _ in range(PEELS):
            value = total[at] * count[at].astype(np.uint64)
            alone = (mix(value & ~_CHECK) & _CHECK) == (value & _CHECK)
            at, value = at[alone], value[alone]
            table = at // cells % TABLES
            placed = np.choose(table, [_cells(value, t, cells) for t in range(TABLES)]) == at % cells
            at, value = at[placed], value[placed]
            if not len(at):
                break
            who, kind = at // (TABLES * cells), count[at]
            _, one = np.unique(mix(value) + who.astype(np.uint64), return_index=True)
            who, value, kind = who[one], value[one], kind[one]
            peeled.append((who, value, kind))
            touched = []
            for t in range(TABLES):
                cell = (who * TABLES + t) * cells + _cells(value, t, cells)
                np.subtract.at(count, cell, kind)
                np.subtract.at(total, cell, value * kind.astype(np.uint64))
                touched.append(cell)
            at = np.unique(np.concatenate(touched))
            at = at[np.abs(count[at]) == 1]
        failed = ((count != 0) | (total != 0)).reshape(len(names), -1).any(axis=1)
        found += [(names[w[ok]], v[ok], k[ok]) for w, v, k in peeled for ok in [~failed[w]]]
        spacious = failed & (TABLES * cells > GROWTH * np.bincount(owner, minlength=len(names)))
        who, value, kind = _net(*(x[spacious[owner]] for x in (owner, digest, sign)))
        found.append((names[who], value, kind))
        failed &= ~spacious
        # Texts that differ in more than this table could tell go into a larger one.
        again = failed[owner]
        owner = (np.cumsum(failed) - 1)[owner[again]]
        digest, sign, names = digest[again], sign[again], names[failed]
        cells *= GROWTH
    return tuple(np.concatenate(x) for x in zip(*found))


def likeness(a: Paragraphs, b: Paragraphs) -> np.ndarray:
    """Shared paragraphs of two texts as a share of all; two texts without words are alike."""
    differing = np.bincount(differences(a, b)[0], minlength=len(a.count))
    both = a.count + b.count
    return np.where(both > 0, (both - differing) / np.maximum(both + differing, 1), 1.0)


RESULT = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compare(keys: pa.Array, texts: pa.Array, following: pa.Array) -> list[pa.Array]:
    """Fingerprint texts and their edited versions: the last half replaced by the next text's start."""
    own, after = texts.to_pylist(), following.to_pylist()
    edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(own, after)]
    a, b, c = Paragraphs(texts), Paragraphs(pa.array(edited, pa.string())), Paragraphs(following)
    return [keys, pa.array(map(len, own), pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
            pa.array(fingerprints(a)), pa.array(fingerprints(b)), pa.array(likeness(a, b)), pa.array(likeness(a, c))]


def compare_with_next(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and a version edited with the text that follows in key order.

    Returns a row per input row: the key, the text's length in code points, the
    edited text's digest, both fingerprints, and the likeness of the text to its
    edited version and to the following text. The last text is followed by the
    first; a single text by itself. A null text counts as empty. Rows with the same
    key follow each other in an order that depends on their texts alone. Other
    columns are ignored.

    Texts are sorted by one range shuffle. Each task keeps back its first and last
    row, which are paired across tasks at the end.
    """
    docs = df.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    ordered = docs.withColumn("tie", F.xxhash64("text")).repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")
    kind = docs.schema["key"].dataType.simpleString()
    names = ["key", *(part.split()[0] for part in RESULT.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, first = TaskContext.get().partitionId(), None, None
        ends = names + ["text", "task", "first"]
        for batch in batches:
            batch = batch.select(["key", "text"])
            first = first or batch.slice(0, 1)
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            held = batch.slice(batch.num_rows - 1)
            following = batch.column("text").slice(1)
            done = 0
            for part in slices(batch.slice(0, batch.num_rows - 1), "text"):
                n = part.num_rows
                results = _compare(part.column("key"), part.column("text"), following.slice(done, n))
                done += n
                yield pa.RecordBatch.from_arrays(
                    results + [pa.nulls(n, pa.string()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.bool_())], names=ends)
        for row, is_first in ((first, True), (held, False)) if held is not None else ():
            blank = [pa.nulls(1, t) for t in (pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [row.column("key"), *blank, row.column("text"), pa.array([task], pa.int32()), pa.array([is_first])], names=ends)

    results = saved(ordered.mapInArrow(run, f"key {kind}, {RESULT}, text string, task int, first boolean"), "fingerprints")
    spark = df.sparkSession
    # One number per task that had rows.
    tasks = sorted(r.task for r in results.where("first").select("task").collect())
    links = spark.createDataFrame(list(zip(tasks, tasks[1:] + tasks[:1])), "task int, next_task int")
    lasts = results.where("not first").select("task", "key", "text")
    firsts = results.where("first").select(F.col("task").alias("next_task"), F.col("text").alias("following"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 64):
                yield pa.RecordBatch.from_arrays(
                    _compare(part.column("key"), part.column("text"), part.column("following")), names=names)

    paired = lasts.join(links, "task").join(firsts, "next_task").select("key", "text", "following")
    return (results.where("task is null").select(*names)
            .unionByName(paired.mapInArrow(finish, f"key {kind}, {RESULT}"))
            .withColumnRenamed("key", key))
