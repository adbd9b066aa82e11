"""The documents are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from odd_rows import ODD_TEXTS, no_documents, odd_documents
from squall.llm import neural_lm


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def test_scores_equal_brute_force_counts_(spark, monkeypatch):
    monkeypatch.setattr(neural_lm, "COMMON", 20)
    rng = random.Random(4)
    rows = []
    for i in range(400):  # each word mostly tells the next
        at, text = 0, []
        for _ in range(rng.choice([5, 60, 200])):
            at = (at * 7 + 3) % 30 if rng.random() < 0.9 else rng.randrange(30)
            text.append(f"w{at}" if rng.random() < 0.95 else f"Rare{rng.randrange(300)}")
        rows.append((i, " ".join(text)))
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    found = neural_lm.score(spark.createDataFrame(rows, "doc_id int, text string"), F.col("doc_id") % 4 != 0).collect()
    counts = Counter(w for i, t in rows if i % 4 for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    texts = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        own = words(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert r.score < 0
    held = [r for r in found if r.doc_id % 4 == 0 and r.doc_id < 400]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_training_learns_what_the_words_before_tell():
    rng = np.random.default_rng(3)
    series = [1, 1]
    for noise in rng.random(40000):
        series.append(series[-1] * 7 % 20 + 1 if noise < 0.8 else int(rng.integers(1, 21)))
    own, first, second = np.array(series[2:]), np.array(series[1:-1]), np.array(series[:-2])
    network = neural_lm.Network(np.bincount(own, minlength=neural_lm.CLASSES))
    before = network.log_probabilities(own, first, second).mean()
    for _ in range(1500):
        some = rng.integers(0, 30000, 512)
        network.train(own[some], first[some], second[some], rng)
    assert network.log_probabilities(own[30000:], first[30000:], second[30000:]).mean() > before + 0.5


def test_class_probabilities_add_up_to_one():
    counts = np.arange(neural_lm.CLASSES) + 1
    network = neural_lm.Network(counts)
    own = np.arange(neural_lm.CLASSES)
    found = network.log_probabilities(own, np.full(len(own), 3), np.full(len(own), 9))
    assert np.exp(found).sum() == pytest.approx(1, abs=1e-4)


def test_odd_and_empty_tables(spark):
    rows = neural_lm.score(odd_documents(spark), F.lit(False)).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert all(r.n_known == r.train_tokens == 0 for r in rows)
    assert neural_lm.score(no_documents(spark), F.lit(True)).count() == 0
