"""The documents are made up for the tests."""

import random
import re

import pyarrow as pa

from odd_rows import ODD_TEXTS, no_documents, odd_documents
from squall.llm import outliers

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
            "n_capitals": len(re.findall("[A-Z]", text))}


def test_counts_equal_brute_force():
    rng = random.Random(1)
    texts = [t if t is None or len(t) < 9000 else t[:500] for t in ODD_TEXTS]
    texts += ["".join(rng.choices(["a", "b ", "é", "\n", " ", "#", "Q", "\t", "日"], k=rng.randrange(120))) for _ in range(400)]
    counts = outliers.count(pa.array(texts))
    for i, text in enumerate(texts):
        expected = brute_force(text)
        assert {name: int(counts[name][i]) for name in expected} == expected, text


def test_outliers_go_even_if_frequent(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeg", k=rng.choice([2, 3, 5, 8]))) for _ in range(500)]
    rows = []
    for i in range(1200):
        text = [rng.choice(words) for _ in range(rng.choice([60, 200, 900]))]
        junk = i % 6 == 0
        rows.append((i, " ".join(w + "***" if junk and k % 2 else w for k, w in enumerate(text)), "en", f"s{i % 2}", junk))
    judged = outliers.judge(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, junk boolean")).collect()
    assert len(judged) == len(rows)
    assert not any(r.typical for r in judged if r.junk)
    assert sum(r.typical for r in judged if not r.junk) >= 995


def test_odd_and_empty_tables(spark):
    rows = outliers.judge(odd_documents(spark)).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert not any(r.typical for r in rows if not r.n_words)
    assert outliers.judge(no_documents(spark)).count() == 0
