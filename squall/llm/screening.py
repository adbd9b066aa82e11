"""Count-min screening: tell values that surely occur once from those that may repeat.

Every value raises one counter in each of two rows of counters. A counter holds at
least as many as each of its values occurs, so one that stands at one proves its value
single. Only whether a counter reached two is kept, one bit for each. Their number
follows the number of values up to a fixed bound. Beyond it, more single values pass
for repeated ones, which costs time but never changes what is proven.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.llm.words import mix

#: At most 2 ** 27 counters in each row: 32 MB of bits for both.
MOST_BITS = 27
PARTS = 128
_SEEDS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344], np.uint64)
_AT_ONCE = 1 << 18


def _counters(values: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(values ^ _SEEDS[row]) >> np.uint64(64 - bits)


class Screen:
    """Which counters reached two, shared with every task."""

    def __init__(self, spark, rows: list[np.ndarray], bits: int):
        self.rows, self.bits = spark.sparkContext.broadcast(rows), bits

    def may_repeat(self, column: Column) -> Column:
        """False where a 64-bit value is proven to occur once; null stays null."""
        return F.pandas_udf(lambda values: pd.Series(self.test(values.to_numpy(np.int64).view(np.uint64))), T.BooleanType())(column)

    def test(self, values: np.ndarray) -> np.ndarray:
        found = np.ones(len(values), bool)
        for row, flags in enumerate(self.rows.value):
            at = _counters(values, row, self.bits)
            found &= (flags[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
        return found


def fit(values: DataFrame) -> Screen:
    """Screen the only column of ``values``, 64-bit hashes without nulls. Reads it twice."""
    spark = values.sparkSession
    bits = min(MOST_BITS, max(16, int(8 * values.count()).bit_length()))
    part_bits = bits - PARTS.bit_length() + 1

    def raised(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for row in range(len(_SEEDS)):
            counters, times = np.unique(_counters(np.concatenate(found), row, bits).astype(np.int64), return_counts=True)
            part, inside = counters >> part_bits, counters & ((1 << part_bits) - 1)
            marks = (2 * inside + (times > 1)).astype("<u4")
            parts, starts = np.unique(part, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts + row * PARTS), pa.array([x.tobytes() for x in np.split(marks, starts[1:])], pa.binary())], names=["part", "marks"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            size += batch.num_rows
            if size >= _AT_ONCE:
                yield from raised(held)
                held, size = [], 0
        if size:
            yield from raised(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flags() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([np.packbits(seen > 1).tobytes()])], names=["part", "flags"])

        part, seen = None, None
        for batch in batches:
            for new, marks in zip(batch.column(0).to_pylist(), batch.column(1)):
                if new != part:
                    if part is not None:
                        yield flags()
                    part, seen = new, np.zeros(1 << part_bits, np.uint8)
                marks = np.frombuffer(marks.as_buffer(), "<u4")
                at = marks >> 1
                seen[at] = np.minimum(seen[at] + 1 + (marks & 1), 2)
        if part is not None:
            yield flags()

    merged = (values.mapInArrow(count, "part long, marks binary").repartition("part").sortWithinPartitions("part")
              .mapInArrow(merge, "part long, flags binary"))
    rows = [np.zeros((1 << bits) // 8, np.uint8) for _ in _SEEDS]
    size = (1 << part_bits) // 8
    for part, flags in merged.toLocalIterator():
        row, part = divmod(part, PARTS)
        rows[row][part * size:(part + 1) * size] = np.frombuffer(flags, np.uint8)
    return Screen(spark, rows, bits)
