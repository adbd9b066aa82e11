"""The documents are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from odd_rows import ODD_TEXTS, no_documents, odd_documents
from squall.llm import repeated_passages


def brute_force(rows, size=20):
    """Words, removed words and kept text per row, from a dictionary of all windows."""
    rows = sorted(rows)
    split = [(doc, (text or "").encode().split()) for doc, text in rows]
    first, found = {}, {}
    for doc, words in split:
        for start in range(len(words) - size + 1):
            first.setdefault(tuple(words[start:start + size]), (doc, start))
    for doc, words in split:
        gone = set()
        for start in range(len(words) - size + 1):
            if first[tuple(words[start:start + size])] != (doc, start):
                gone.update(range(start, start + size))
        found[doc] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return found


def removed(df, size=20):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.remove(df, size).collect()}


@pytest.mark.parametrize("crowd", [2000, 3])
def test_removal_equals_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    rng = random.Random(crowd)
    vocabulary = ["".join(rng.choices("abcdé", k=3)) for _ in range(200)]

    def words(n):
        return rng.choices(vocabulary, k=n)

    passages = [words(n) for n in (19, 20, 21, 25, 60, 300)]
    rows = [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    for doc in range(400):
        parts = []
        for _ in range(rng.choice([0, 1, 3])):
            parts += words(rng.randrange(60)) + rng.choice(passages)[rng.choice([0, 0, 1, 5]):]
        rows.append((doc, "".join(w + rng.choice([" ", " ", "\n", "  "]) for w in parts)))
    rng.shuffle(rows)
    got, want = removed(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)), brute_force(rows)
    assert got == want
    assert sum(r[1] for r in want.values()) > 10_000


def test_common_passage_is_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", 50)
    passage = " ".join(f"common{i}" for i in range(22))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.col("id").cast("string"), F.lit(f" {passage} "), F.col("id").cast("string")).alias("text"))
    found = removed(docs)
    assert found[0] == (24, 0, f"0 {passage} 0")
    assert all(found[i] == (24, 22, f"{i} {i}") for i in range(1, 3000))


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    found = repeated_passages.remove(docs).collect()
    assert len(found) == docs.count() and {"lang", "source", "n_chars", "kept"} <= set(found[0].asDict())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == brute_force(list(enumerate(ODD_TEXTS)))
    assert repeated_passages.remove(no_documents(spark)).count() == 0


def test_rows_without_id_or_with_one_id(spark):
    """Equal rows are one document; a second text under the same id is another one."""
    passage = " ".join(map(str, range(20)))
    rows = [(None, passage), (1, passage), (2, "new " + passage), (2, "new " + passage), (3, "a " + passage), (3, "b " + passage)]
    found = repeated_passages.remove(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.kept_text) for r in found) == [(0, passage), (1, ""), (2, "new"), (2, "new"), (3, "a"), (3, "b")]
