"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed letter n-grams. Each language's
training vectors are clustered, and a text gets the language of the centroid with
the highest cosine. A text farther from that centroid than practically all of its
training texts is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.tables import add_columns
from squall.llm.words import Texts, slices

BUCKETS = 4096
ROWS = 256
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
#: Letters in lower case; everything else counts as a space.
_BYTES = np.full(256, 0x20, np.uint32)
_BYTES[0x61:0x7B] = _BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)
_BYTES[0x80:] = np.arange(0x80, 0x100)


def frequencies(column: pa.Array) -> np.ndarray:
    """Damped counts of the hashed runs of one to three bytes per text."""
    texts = Texts(column)
    data = _BYTES[texts.bytes]
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    counts = np.zeros(len(texts) * BUCKETS)
    code = np.zeros(len(data), np.uint32)
    for size in (1, 2, 3):
        n = max(0, len(data) - size + 1)
        code = code[:n] * np.uint32(257) + data[size - 1:]
        whole = owner[:n] == owner[size - 1:]
        bucket = (code * np.uint32(0x9E3779B1) + np.uint32(size)) >> np.uint32(20)
        counts += np.bincount(owner[:n][whole] * BUCKETS + bucket[whole], minlength=len(counts))
    return np.log1p(counts).reshape(-1, BUCKETS).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def clusters(vectors: np.ndarray, number: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out starts: unit centroids, and the lowest usual cosine around each."""
    chosen = [vectors[0]]
    while len(chosen) < min(number, len(vectors)):
        chosen.append(vectors[np.argmin(np.max(vectors @ np.array(chosen).T, axis=1))])
    centres = np.array(chosen)
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = _unit(np.array([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else c
                                  for k, c in enumerate(centres)]))
    cosine = vectors @ centres.T
    nearest = np.argmax(cosine, axis=1)
    share = np.bincount(nearest, minlength=len(centres)) / len(vectors)
    # Centroids of a handful of texts are mostly mislabelled or mixed ones.
    kept = np.flatnonzero((share >= 0.02) | (share == share.max()))
    lowest = np.array([np.quantile(cosine[nearest == k, k], 0.001) for k in kept])
    return centres[kept], lowest


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    lowest: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and acceptance per text."""
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column)), np.zeros(len(column), bool)
        cosine = _unit(frequencies(column) * self.weights) @ self.centroids.T
        nearest = np.argmax(cosine, axis=1)
        score = np.clip(cosine[np.arange(len(column)), nearest], 0, 1).astype(float)
        lettered = np.array([bool(_LETTER.search(text or "")) for text in column.to_pylist()], bool)
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(nearest, lettered)]
        return names, np.where(lettered, score, 0.0), lettered & (score >= 0.6 * self.lowest[nearest])


def fit(df: DataFrame, text: str = "text", language: str = "lang", number: int = 6, per_language: int = 2000) -> Model:
    """Learn centroids from the labelled rows of ``df``; rows without text or language are left out.

    Document frequencies come from all rows. Clusters come from a sample of about
    ``per_language`` texts of each language.
    """
    rows = df.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("lang")).where("text is not null and lang is not null")

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text", ROWS):
                found += (frequencies(part.column("text")) > 0).sum(axis=0)
                texts += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.concatenate(([texts], found)))], names=["bucket", "texts"])

    held_by = dict(rows.mapInArrow(held, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts")).collect())
    total = held_by.get(-1, 0)
    weights = np.log((1 + total) / (1 + np.array([held_by.get(k, 0) for k in range(BUCKETS)]))).astype(np.float32) + np.float32(0.1)

    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # Rows are drawn one by one, so that a text with many copies is neither missed nor taken whole.
    drawn = F.rand(7) < per_language / F.col("n")
    sample = rows.join(F.broadcast(sizes), "lang").where(drawn).select("lang", "text")

    def vector(column: pa.Array) -> dict[str, object]:
        return {"vector": [v.tobytes() for v in frequencies(column).astype(np.float16)]}

    def clustered(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vector")
        vectors = np.frombuffer(b"".join(part["vector"]), np.float16).reshape(-1, BUCKETS)
        centres, lowest = clusters(_unit(vectors.astype(np.float32) * weights), number)
        return pd.DataFrame({"lang": part["lang"].iloc[0], "centroid": [c.tobytes() for c in centres], "lowest": lowest})

    found = (add_columns(sample, "text", "vector binary", vector, ROWS).select("lang", "vector").groupBy("lang")
             .applyInPandas(clustered, "lang string, centroid binary, lowest double").orderBy("lang", "centroid").collect())
    return Model([r.lang for r in found], weights, np.array([np.frombuffer(r.centroid, np.float32) for r in found]),
                 np.array([r.lowest for r in found]))


def identify(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (the cosine) and ``accepted`` to each row.

    A null text, or one without letters, is ``und`` with score 0 and isn't accepted.
    """
    def compute(column: pa.Array) -> dict[str, object]:
        names, score, accepted = model.predict(column)
        return {"lang_pred": names, "score": score, "accepted": accepted}

    return add_columns(df, text, "lang_pred string, score double, accepted boolean", compute, ROWS)
