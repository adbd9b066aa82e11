import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from odd_rows import ODD_TEXTS, no_documents, odd_documents
from squall.llm.paragraph_sketch import Paragraphs, compare_with_next, differences, fingerprints, likeness


def brute_force(a: Paragraphs, b: Paragraphs) -> Counter:
    held = Counter(zip(a.text.tolist(), a.digest.tolist()))
    held.subtract(zip(b.text.tolist(), b.digest.tolist()))
    return Counter({(*key, n) for key, n in held.items() if n})


def test_peeling_recovers_every_differing_paragraph():
    rng = random.Random(3)
    lines = [" ".join(rng.choices(["up", "down", "left", "right", "on"], k=9)) for _ in range(400)]
    old = ["\n".join(rng.choices(lines, k=rng.choice([0, 1, 5, 300]))) for _ in range(60)]
    new = [text if i % 3 else "\n".join(rng.choices(lines, k=40)) + text for i, text in enumerate(old)]
    a, b = Paragraphs(pa.array(old)), Paragraphs(pa.array(new))
    found = Counter(zip(*(x.tolist() for x in differences(a, b))))
    assert found == brute_force(a, b)
    alike = likeness(a, b)
    assert all((alike[i] == 1) == (old[i].split() == new[i].split()) for i in range(60))
    assert np.all((alike >= 0) & (alike <= 1))
    assert fingerprints(a)[1] == fingerprints(b)[1]


def test_equal_digests_in_one_text_end_the_search():
    old, new = (Paragraphs(pa.array([text] * 2)) for text in ("one\ntwo\nthree\nfour", "one\ntwo"))
    old.digest[:3] = old.digest[0]
    found = Counter(zip(*(x.tolist() for x in differences(old, new))))
    assert found == Counter({(row, digest, sign): abs(n) for (row, digest), n in net(old, new).items() for sign in [1 if n > 0 else -1]})


def net(a: Paragraphs, b: Paragraphs) -> Counter:
    held = Counter(zip(a.text.tolist(), a.digest.tolist()))
    held.subtract(zip(b.text.tolist(), b.digest.tolist()))
    return Counter({key: n for key, n in held.items() if n})


def check(rows, texts):
    """``texts`` in key order; each row's edited text ends with the start of the next."""
    texts = [t or "" for t in texts]
    assert len(rows) == len(texts)
    for i, row in enumerate(rows):
        text, after = texts[i], texts[(i + 1) % len(texts)]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.near_next == 1) >= (text == after)


def test_every_text_is_compared_with_the_next(spark):
    rows = sorted(compare_with_next(odd_documents(spark).where("n_chars is null").dropDuplicates(["doc_id"])
                                    .repartition(5)).collect(), key=lambda r: r.doc_id)
    check(rows, ODD_TEXTS)
    single = compare_with_next(odd_documents(spark).where("doc_id = 7")).collect()
    check(single, ODD_TEXTS[7:8])
    assert compare_with_next(odd_documents(spark)).count() == len(ODD_TEXTS) + 1
    assert compare_with_next(no_documents(spark)).count() == 0
