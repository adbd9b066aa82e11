"""The documents are made up for the tests."""

import random

import pytest

from odd_rows import ODD_TEXTS, no_documents, odd_documents
from squall.llm import near_duplicates


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def brute_force(texts, size):
    """Smallest reachable index per text, by comparing all pairs."""
    sets, top = [shingles(t, size) for t in texts], list(range(len(texts)))
    changed = True
    pairs = [(i, j) for j in range(len(sets)) for i in range(j)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in pairs:
            if top[i] != top[j]:
                top[i] = top[j] = min(top[i], top[j])
                changed = True
    return top, sets


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_brute_force(spark, size):
    rng = random.Random(size)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    texts = list(ODD_TEXTS)
    for copies in (0, 1, 2, 12, 60) * 3:
        words = rng.choices(vocabulary, k=rng.choice([3, 30, 400]))
        texts.append(" ".join(words))
        for _ in range(copies):
            edited = list(words)
            for _ in range(rng.choice([0, 1, len(words) // 60, len(words) // 30])):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append(" ".join(edited).title())
    top, sets = brute_force(texts, size)
    rows = near_duplicates.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=size).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in rows} == {
        i: (top[i], len(sets[i]), top[i] == i) for i in range(len(texts))}


def test_pairs_among_documents_with_a_long_template(spark):
    """Unrelated documents are 0.70 alike, which is too little for a link, and those of a pair 0.83."""
    rng = random.Random(3)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=8)) for _ in range(n)]

    template, texts = words(330), []
    for _ in range(1000):
        own = words(70)
        texts += [" ".join(template + own), " ".join(template + own[:35] + words(35))]
    a, b, c = (shingles(text, 5) for text in texts[:3])
    assert len(a & c) / len(a | c) < 0.75 and 0.8 <= len(a & b) / len(a | b) < 0.85
    rows = near_duplicates.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(len(texts))}


def test_odd_and_empty_tables(spark):
    rows = near_duplicates.find(odd_documents(spark)).collect()
    assert len(rows) == len(ODD_TEXTS) + 1 and all(r.kept for r in rows)
    assert near_duplicates.find(no_documents(spark)).count() == 0
