"""Scoring of texts by a log-bilinear language model over words.

The most frequent training words are classes of their own; all other words share one
class and divide its probability by their smoothed counts. The two words before a
token predict its class: their vectors, weighted by position, add up to a context
vector, whose product with each class's output vector, plus a bias, is the class's
score. Noise-contrastive estimation trains this without normalising; for scoring, the
products with all classes are normalised, once per distinct context of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.tables import add_columns, most_frequent, saved
from squall.llm.words import Texts, Words, slices

CLASSES = 512
SIZE = 32
NOISE = 64
BATCH = 4096
#: Words whose counts every task gets; the counts of rarer ones are joined.
COMMON = 1 << 16
#: Stands for the end of a text among the hashes of words.
END = np.uint64(1)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text followed by its end, and the bounds of each text's tokens."""
    words = Words(Texts(column), lower=True)
    return np.insert(words.hash, words.first[1:], END), words.first + np.arange(len(words.first))


def _word_counts(rows: DataFrame) -> DataFrame:
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> pa.RecordBatch:
            words, at = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                held.append(np.unique(tokens(part.column("text"))[0], return_counts=True))
                if sum(len(w) for w, _ in held) > 1_000_000:
                    yield merged()
                    held = []
        if held:
            yield merged()

    return rows.mapInArrow(tally, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Counts:
    """The common words, sorted by hash, with counts and classes; and totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    total: int
    distinct: int

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's place among the common words, and whether it is one."""
        if not len(self.words):
            return np.zeros(len(hashes), int), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def class_counts(self) -> np.ndarray:
        """Tokens per class; class 0 holds the words without a class of their own, with one more for unseen ones."""
        own = np.bincount(self.classes, self.counts, CLASSES)
        own[0] = self.total - own[1:].sum() + self.distinct - np.count_nonzero(self.classes) + 1
        return own


def _contexts(hashes: np.ndarray, bounds: np.ndarray, counts: Counts) -> tuple[np.ndarray, ...]:
    """Classes of each token and of the two before it; before a text stand two ends."""
    at, known = counts.places(hashes)
    own = np.where(known, counts.classes[at], 0) if len(counts.words) else np.zeros(len(hashes), int)
    end_at, end_known = counts.places(np.array([END]))
    end = counts.classes[end_at[0]] if end_known[0] else 0
    first = np.roll(own, 1)
    first[bounds[:-1]] = end
    second = np.roll(first, 1)
    second[bounds[:-1]] = end
    return own, first, second, at, known


class Network:
    """Word vectors, position weights, output vectors and biases of the log-bilinear model."""

    def __init__(self, class_counts: np.ndarray, values: np.ndarray | None = None):
        self.noise = (class_counts + 1) / (class_counts + 1).sum()
        n = CLASSES * SIZE
        if values is None:
            values = np.random.default_rng(11).normal(0, 0.1, 2 * n + 2 * SIZE + CLASSES)
            values[2 * n:2 * n + 2 * SIZE] = 1
            values[2 * n + 2 * SIZE:] = np.log(self.noise)
        self.values = values.astype(np.float32)
        self.vectors = self.values[:n].reshape(CLASSES, SIZE)
        self.outputs = self.values[n:2 * n].reshape(CLASSES, SIZE)
        self.weights = self.values[2 * n:2 * n + 2 * SIZE].reshape(2, SIZE)
        self.biases = self.values[2 * n + 2 * SIZE:]
        self.past = np.full(len(self.values), 0.1, np.float32)

    def context(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.vectors[first] * self.weights[0] + self.vectors[second] * self.weights[1]

    def train(self, own: np.ndarray, first: np.ndarray, second: np.ndarray, rng: np.random.Generator, rate: float = 0.1) -> None:
        """One step that tells the tokens from noise drawn by frequency."""
        drawn = rng.choice(CLASSES, NOISE, p=self.noise)
        context = self.context(first, second)
        offset = np.log(NOISE * self.noise).astype(np.float32)
        real = np.einsum("ij,ij->i", context, self.outputs[own]) + self.biases[own] - offset[own]
        fake = context @ self.outputs[drawn].T + self.biases[drawn] - offset[drawn]
        up = 1 / (1 + np.exp(np.clip(real, -30, 30)))
        down = 1 / (1 + np.exp(np.clip(-fake, -30, 30)))

        step = np.zeros_like(self.values)
        n = CLASSES * SIZE
        vectors, outputs = step[:n].reshape(CLASSES, SIZE), step[n:2 * n].reshape(CLASSES, SIZE)
        biases = step[2 * n + 2 * SIZE:]
        _add(outputs, own, up[:, None] * context)
        np.subtract.at(outputs, drawn, down.T @ context)
        biases += np.bincount(own, up, CLASSES) - np.bincount(drawn, down.sum(axis=0), CLASSES)
        pull = up[:, None] * self.outputs[own] - down @ self.outputs[drawn]
        for k, before in enumerate((first, second)):
            _add(vectors, before, pull * self.weights[k])
            step[2 * n + k * SIZE:2 * n + (k + 1) * SIZE] = (pull * self.vectors[before]).sum(axis=0)
        step /= len(own)
        self.past += step * step
        self.values += rate * step / np.sqrt(self.past + 1e-8)

    def log_probabilities(self, own: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Normalised natural log-probabilities of the tokens' classes."""
        pairs, at = np.unique(first * CLASSES + second, return_inverse=True)
        context = self.context(pairs // CLASSES, pairs % CLASSES)
        norms = np.empty(len(pairs), np.float32)
        for k in range(0, len(pairs), BATCH):
            scores = context[k:k + BATCH] @ self.outputs.T + self.biases
            top = scores.max(axis=1)
            norms[k:k + BATCH] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        out = np.empty(len(own), np.float32)
        for k in range(0, len(own), 1 << 15):
            part = slice(k, k + (1 << 15))
            out[part] = np.einsum("ij,ij->i", context[at[part]], self.outputs[own[part]]) + self.biases[own[part]] - norms[at[part]]
        return out


def _add(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the table's row ``at``, equal places together."""
    order = np.argsort(at, kind="stable")
    places = at[order]
    starts = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
    table[places[starts]] += np.add.reduceat(rows[order], starts, axis=0)


def _trained(rows: DataFrame, counts: Counts) -> Network:
    """Every task trains on all its texts from the same start; parameters are averaged by tokens seen."""
    class_counts = counts.class_counts()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, rng, seen = Network(class_counts), np.random.default_rng(5), 0
        for batch in batches:
            for part in slices(batch, "text"):
                own, first, second, _, _ = _contexts(*tokens(part.column("text")), counts)
                order = rng.permutation(len(own))
                for k in range(0, len(own), BATCH):
                    some = order[k:k + BATCH]
                    network.train(own[some], first[some], second[some], rng)
                seen += len(own)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(network.values), dtype=np.int32)), pa.array(network.values.astype(float) * seen),
                 pa.array(np.full(len(network.values), float(seen)))], names=["place", "value", "weight"])

    mean = (rows.mapInArrow(learn, "place int, value double, weight double").groupBy("place")
            .agg((F.sum("value") / F.sum("weight")).alias("value")).toPandas().sort_values("place"))
    return Network(class_counts, mean["value"].to_numpy() if len(mean) else None)


def score(df: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by a model of those rows for which ``training`` holds.

    Returns per row the key, ``n_tokens`` (words and the end), ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability by single
    words with add-one smoothing) and ``score`` (by the model). A null text counts as
    empty: its end is its only token.
    """
    rows = df.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                     F.coalesce(training, F.lit(False)).alias("training"))
    learned = rows.where("training").select("text")
    table = saved(_word_counts(learned), "word_counts")
    totals = table.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    common = most_frequent(table, "n", "word", COMMON).toPandas()
    common["class"] = np.where(np.arange(len(common)) < CLASSES - 1, np.arange(len(common)) + 1, 0)
    common["word"] = common["word"].to_numpy(np.int64).view(np.uint64)
    common = common.sort_values("word")
    counts = Counts(common["word"].to_numpy(), common["n"].to_numpy(np.int64), common["class"].to_numpy(np.int64), int(totals.n), totals.v)
    network = _trained(learned, counts)
    spread = np.log10(totals.n + totals.v + 1)
    shared = np.log10(counts.class_counts()[0])
    logs = np.log10(counts.counts + 1)

    def compute(column: pa.Array) -> dict[str, object]:
        hashes, bounds = tokens(column)
        own, first, second, at, known = _contexts(hashes, bounds, counts)
        single = np.where(known, logs[at], 0.0) if len(logs) else np.zeros(len(hashes))
        model = network.log_probabilities(own, first, second) / np.log(10) + np.where(own == 0, single - shared, 0)
        starts, sizes = bounds[:-1], np.diff(bounds)
        rare = np.concatenate(([0], np.cumsum(~known)))[bounds].astype(np.int32)
        return {"n_tokens": sizes, "common_tokens": np.add.reduceat(known.astype(np.int64), starts),
                "common_score": np.add.reduceat(single, starts) - sizes * spread, "model_score": np.add.reduceat(model, starts),
                "rare": pa.ListArray.from_arrays(rare, hashes[~known].view(np.int64))}

    scored = add_columns(rows.select("key", "text"), "text",
                         "n_tokens long, common_tokens long, common_score double, model_score double, rare array<long>", compute)
    scored = saved(scored.drop("text").withColumn("row", F.monotonically_increasing_id()), "scored_texts")
    # Unseen words have a count of zero, which adds log10(1).
    found = (scored.select("row", F.explode("rare").alias("word")).join(table, "word")
             .groupBy("row").agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_score")))
    extra = F.coalesce("rare_score", F.lit(0.0))
    return (scored.drop("rare").join(found, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("common_tokens") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(totals.n)).cast("long").alias("train_tokens"), (F.col("common_score") + extra).alias("base_score"),
        (F.col("model_score") + extra).alias("score")))
