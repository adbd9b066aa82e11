"""The languages are made up for the tests: each has letters of its own, besides shared ones."""

import random

import numpy as np

from odd_rows import ODD_TEXTS, no_documents, odd_documents
from squall.llm import language


def sentences(rng, letters, n):
    return " ".join("".join(rng.choices(letters + "aeinr", k=rng.choice([2, 4, 7]))) for _ in range(n))


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(5)
    kinds = {"xa": "bcdfg", "xb": "klmpq", "xc": "éöüßñ"}
    rows = [(i, sentences(rng, kinds[lang], rng.choice([8, 40, 300])), lang)
            for i in range(900) for lang in [rng.choice(sorted(kinds))]]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.fit(docs.where("doc_id % 3 != 0"), per_language=100)
    tested = language.identify(docs.where("doc_id % 3 = 0"), model).collect()
    assert sum(r.lang == r.lang_pred for r in tested) >= 0.98 * len(tested)
    assert sum(r.accepted for r in tested) >= 0.98 * len(tested)
    assert all(0 <= r.score <= 1 for r in tested)
    other = language.identify(spark.createDataFrame([("жзй кщш " * 30,)], "text string"), model).first()
    assert not other.accepted

    odd = language.identify(odd_documents(spark), model).collect()
    assert len(odd) == len(ODD_TEXTS) + 1
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in odd)
    assert language.identify(no_documents(spark), model).count() == 0
    unlearned = language.fit(no_documents(spark))
    assert {r.lang_pred for r in language.identify(odd_documents(spark), unlearned).collect()} == {"und"}


def test_language_of_few_much_repeated_texts_is_learned(spark):
    """The sample holds some copies of such texts, not all or none."""
    rng = random.Random(1)
    kinds = {"xa": "bcdfg", "xb": "klmpq"}
    texts = {lang: [sentences(rng, letters, 60) for _ in range(3 if lang == "xa" else 2000)] for lang, letters in kinds.items()}
    rows = [(texts[lang][i % len(texts[lang])], lang) for lang in kinds for i in range(6000)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), per_language=100)
    assert set(model.languages) == set(kinds)
    tested = [(sentences(rng, letters, 60), lang) for lang, letters in kinds.items() for _ in range(50)]
    found = language.identify(spark.createDataFrame(tested, "text string, lang string"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 98


def test_prediction_is_the_nearest_centroid(spark):
    """Compared with vectors worked out one text and one n-gram at a time."""
    rng = random.Random(9)
    rows = [(sentences(rng, letters, 30), lang) for lang, letters in (("xa", "bcdfg"), ("xb", "klmpq")) for _ in range(60)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    for r in language.identify(spark.createDataFrame(rows[::7] + [("Zwölf, 12!", None)], "text string, lang string"), model).collect():
        codes = [b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in r.text.encode()]
        counts = np.zeros(language.BUCKETS)
        for size in (1, 2, 3):
            for at in range(len(codes) - size + 1):
                value = 0
                for code in codes[at:at + size]:
                    value = (value * 257 + code) % 2**32
                counts[(value * 0x9E3779B1 + size) % 2**32 >> 20] += 1
        vector = np.log1p(counts) * model.weights
        cosines = model.centroids @ (vector / np.linalg.norm(vector))
        assert r.lang_pred == model.languages[int(np.argmax(cosines))] and abs(r.score - cosines.max()) < 1e-4
