"""The documents, and the credential in some, are made up for the tests."""

import random
from collections import defaultdict

import corpus_pipeline
from odd_rows import no_documents, odd_documents

SECRET = "token = 5f3c9a7be1d2486f9a0c7b1e"


def sentences(rng, n):
    words = ["river", "stone", "green", "walk", "over", "under", "light", "house", "seven", "quiet", "paper", "north"]
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "ly", "er", ","]) for _ in range(n))


def test_clean_documents_stay_and_the_rest_goes(spark, scratch):
    rng = random.Random(8)
    texts = [sentences(rng, rng.choice([80, 200, 700])) for _ in range(300)]
    rows = [(i, f"{t} {SECRET}" if i % 50 == 0 else t, "en", "web", len(t)) for i, t in enumerate(texts)]
    rows += [(1000 + i, texts[i] + " too", "en", "web", 0) for i in range(5, 15)]
    rows += [(2000 + i, "### " * 90 + texts[i], "en", "web", 0) for i in range(10)]
    rows += [(7, texts[7], "en", "web", 0), (None, sentences(rng, 90), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    left = defaultdict(int)
    for r in corpus_pipeline.run(spark, scratch).where("doc_id is not null").collect():
        left[r.doc_id] += r.start == 0
    assert sum(i < 300 for i in left) >= 297
    assert not any(i >= 1000 for i in left)
    assert set(left.values()) == {1}

    masked = corpus_pipeline.masked_secrets(spark, docs, scratch).where("doc_id = 50").first()
    assert "5f3c9a" not in masked.text and masked.n_chars == len(masked.text)


def test_stages_survive_odd_and_empty_tables(spark, scratch):
    for docs, least in ((odd_documents(spark), 1), (no_documents(spark), 0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, scratch)
            assert name == "packing" or out.columns == docs.columns
            assert out.count() >= (least if name not in ("quality rules",) else 0)
