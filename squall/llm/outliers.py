"""Quality rules that reject documents whose statistics stand apart from their language and source.

Each document gets a vector of transformed statistics. For every group of language
and source, the minimum-covariance-determinant method finds a centre and a
covariance that outliers can't distort: starting from medians, it alternates
between measuring all documents' distances and re-estimating from the nearer
half. Documents far away by the final Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.tables import add_columns, saved, without
from squall.llm.words import Texts, Words, windows

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_lone long"
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
_STARTS = (np.arange(256) & 0xC0) != 0x80


def _later(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Which entries equal an earlier one of the same group."""
    order = np.lexsort((value, group))
    same = (group[order][1:] == group[order][:-1]) & (value[order][1:] == value[order][:-1])
    out = np.zeros(len(group), bool)
    out[order[1:][same]] = True
    return out


def count(column: pa.Array) -> dict[str, object]:
    """Counts per text: words, their code points, symbols, repeated lines, words in repeated runs of three,
    capitals A to Z and words without a letter or digit."""
    texts = Texts(column)
    words = Words(texts)
    owner = words.text_of_word()
    points = np.concatenate(([0], np.cumsum(_STARTS[texts.bytes])))
    out = {"n_words": words.count,
           "word_chars": np.bincount(owner, points[words.end] - points[words.start], len(texts)).astype(np.int64),
           "n_symbols": texts.per_text(_SYMBOLS[texts.bytes]),
           "n_capitals": texts.per_text(_CAPITALS[texts.bytes])}

    letters = np.concatenate(([0], np.cumsum((texts.bytes >= 0x80) | np.isin(texts.bytes | 0x20, np.arange(0x61, 0x7B))
                                             | (texts.bytes - 0x30 < 10))))
    lone = letters[words.end] == letters[words.start]
    out["n_lone"] = np.bincount(owner[lone], minlength=len(texts))

    # Lines run from a text's start or a line feed to the next one; an empty one at a text's end is left out.
    feeds = np.flatnonzero(texts.bytes == 10)
    inner = feeds[feeds + 1 < texts.bounds[1:][np.searchsorted(texts.bounds[1:], feeds, "right")]]
    start = np.sort(np.concatenate((texts.bounds[:-1][texts.bounds[:-1] < texts.bounds[1:]], inner + 1)))
    text = np.searchsorted(texts.bounds[1:], start, "right")
    end = np.minimum(np.append(feeds, len(texts.bytes))[np.searchsorted(feeds, start)], texts.bounds[1:][text])
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[worded], end[worded], text[worded]
    repeated = _later(text, words.span_hash(start, end))
    out["n_dup_lines"] = np.bincount(text[repeated], minlength=len(texts))

    runs, first, bounds = windows(words, 3, short=False)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    again = _later(text, runs) | _later(text[::-1], runs[::-1])[::-1]
    covered = np.zeros(len(words.start), bool)
    for step in range(3):
        covered[first[again] + step] = True
    out["n_repeat_words"] = np.bincount(owner[covered], minlength=len(texts))
    return out


def statistics() -> dict[str, tuple[Column, float]]:
    """Transformed statistics, and for each the standard deviation that it is taken to have at least.

    The floor keeps a statistic that is the same nearly everywhere from rejecting
    documents over small differences. Square roots steady the spread of shares.
    """
    words = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    return {"word_length": (F.log(chars / words), 0.15),
            "symbols": (F.sqrt(F.col("n_symbols") / words), 0.08),
            "capitals": (F.sqrt(F.col("n_capitals") / chars), 0.08),
            "lone": (F.sqrt(F.col("n_lone") / words), 0.08),
            "repeated_lines": (F.sqrt(F.col("n_dup_lines") / words), 0.08),
            "repeated_words": (F.sqrt(F.col("n_repeat_words") / words), 0.15)}


def _estimated(rows: DataFrame, names: list[str], group: list[str]) -> DataFrame:
    """Each group's number of rows, means and products of statistics, merged from partial sums."""
    sums = [F.avg(a).alias(f"m_{a}") for a in names]
    products = [F.avg(F.col(a) * F.col(b)).alias(f"p_{a}_{b}") for i, a in enumerate(names) for b in names[i:]]
    return rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *sums, *products)


def _inverted(moments: DataFrame, names: list[str], floors: list[float], group: list[str], spread: float) -> DataFrame:
    """Turn moments into a centre and an inverse covariance per group; one short row per group."""
    d = len(names)
    schema = ", ".join(f"{g} string" for g in group) + ", centre array<double>, inverse array<double>"

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centres, inverses = [], []
            for row in batch.to_pylist():
                mean = np.array([row[f"m_{a}"] for a in names])
                cov = np.zeros((d, d))
                for i, a in enumerate(names):
                    for j in range(i, d):
                        cov[i, j] = cov[j, i] = row[f"p_{a}_{names[j]}"] - mean[i] * mean[j]
                centres.append(mean.tolist())
                inverses.append(np.linalg.inv(cov * spread + np.diag(np.square(floors))).ravel().tolist())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(g) for g in group], pa.array(centres, pa.list_(pa.float64())),
                 pa.array(inverses, pa.list_(pa.float64()))], names=[*group, "centre", "inverse"])

    return moments.mapInArrow(invert, schema)


def _distance(values: list[Column], centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance of ``values`` from ``centre``."""
    d, gaps = len(values), [value - centre[i] for i, value in enumerate(values)]
    terms = [gaps[i] * gaps[j] * inverse[i * d + j] * (1 if i == j else 2) for i in range(d) for j in range(i, d)]
    return sum(terms[1:], terms[0])


def fit(rows: DataFrame, steps: int = 4, share: float = 0.5) -> DataFrame:
    """Robust centre and inverse covariance for each ``grp`` of rows with statistics.

    Every step uses all rows.
    """
    names = list(statistics())
    floors = [floor for _, floor in statistics().values()]
    middles = rows.groupBy("grp").agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"c_{a}") for a in names])
    start = [0.0 if i != j else 1 / floors[i] ** 2 for i in range(len(names)) for j in range(len(names))]
    fitted = saved(middles.select("grp", F.array(*[f"c_{a}" for a in names]).alias("centre"),
                                  F.array(*map(F.lit, start)).alias("inverse")), "outlier_centres")
    # The nearer half of a normal sample in six dimensions has less spread than the whole; this makes up for it.
    spread = 1.8
    for _ in range(steps):
        distance = _distance([F.col(a) for a in names], F.col("centre"), F.col("inverse"))
        measured = rows.join(fitted, "grp").select("grp", *names, distance.alias("distance"))
        limits = saved(measured.groupBy("grp").agg(F.percentile_approx("distance", share, 1000).alias("most")), "outlier_limits")
        inner = measured.join(limits, "grp").where("distance <= most")
        fitted = saved(_inverted(_estimated(inner, names, ["grp"]), names, floors, ["grp"], spread), "outlier_centres")
    return fitted


def judge(df: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
          limit: float = 27.9, least: int = 200) -> DataFrame:
    """Add the counts of ``count``, ``distance`` (squared) and ``typical`` to each row.

    A row is typical if its distance from its group is at most ``limit``, which one of
    10,000 normal vectors exceeds. Input columns of these names are replaced. A group of
    fewer than ``least`` documents is judged with its whole language, a small
    language with all documents. A missing language or source is a value of its own.
    Texts without words take no part in the estimates and aren't typical.
    """
    counted = add_columns(df, text, COUNTS, count)
    names = list(statistics())
    measured = counted.select(F.coalesce(language, F.lit("")).alias("l"), F.coalesce(source, F.lit("")).alias("s"),
                              *[value.alias(name) for name, (value, _) in statistics().items()], "n_words").where("n_words > 0")
    rows = saved(measured.drop("n_words"), "text_statistics")
    sizes = rows.groupBy("l", "s").count()
    languages = sizes.groupBy("l").agg(F.sum("count").alias("all"))
    level = (F.when(F.col("count") >= least, F.to_json(F.struct("l", "s")))
             .when(F.col("all") >= least, F.to_json(F.struct("l"))).otherwise("all"))
    groups = saved(sizes.join(languages, "l").select("l", "s", level.alias("grp")), "outlier_groups")
    fitted = fit(rows.join(groups, ["l", "s"]))
    bound = F.struct("centre", "inverse").alias("group bound")
    bounds = saved(groups.join(fitted, "grp").select(F.col("l").alias("group language"), F.col("s").alias("group source"), bound),
                   "outlier_bounds")

    judged = without(counted, ["distance", "typical"])
    own = [F.coalesce(F.col(f"`{name}`"), F.lit("")) == F.col(f"`group {part}`")
           for name, part in ((language, "language"), (source, "source"))]
    distance = _distance([value for value, _ in statistics().values()], F.col("`group bound`.centre"), F.col("`group bound`.inverse"))
    typical = (F.col("n_words") > 0) & F.coalesce(F.col("distance") <= limit, F.lit(False))
    return (judged.join(bounds, own, "left").select(*[F.col(f"`{c}`") for c in judged.columns], distance.alias("distance"))
            .withColumn("typical", typical))
