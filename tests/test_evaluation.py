from pyspark.sql import functions as F

from squall.ml import evaluation as ev


def _pairwise_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


# Scores and labels made up for the test, with ties inside and across classes.
FIXED = [(0.9, 1), (0.8, 1), (0.8, 0), (0.7, 0), (0.7, 1), (0.5, 0), (0.5, 0), (0.2, 1), (0.1, 0),
         (0.1, 0), (0.9, 0), (0.3, 1)]


def test_exact_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame(FIXED, "score double, label int")
    p, n, auc = ev.exact_auc(df, F.col("score"), F.col("label") == 1)
    assert (p, n) == (5, 7)
    assert abs(auc - _pairwise_auc(FIXED)) < 1e-12


def test_exact_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(0.3, 1), (0.4, 1)], "score double, label int")
    assert ev.exact_auc(df, F.col("score"), F.col("label") == 1) == (2, 0, None)


def test_grouped_auc_over_many_tasks_and_batches(spark):
    """Groups from one row to most of all rows, one of them null, cut into small batches."""
    rows = [("big" if i % 3 else None if i % 2 else f"g{i % 60}", float(i * 37 % 101), i * i % 7 < 3) for i in range(3000)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = ev.grouped_auc(spark.createDataFrame(rows, "g string, score double, positive boolean"), ["g"]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.g for r in found} == {g for g, _, _ in rows} and len(found) > 5
    for r in found:
        own = [(s, y) for g, s, y in rows if g == r.g]
        assert (r.positives, r.negatives) == (sum(y for _, y in own), sum(not y for _, y in own))
        assert r.auc is None if 0 in (r.positives, r.negatives) else abs(r.auc - _pairwise_auc(own)) < 1e-12


def test_accuracy_and_confusion(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (2.0, 2.0)],
                               "label double, prediction double")
    assert ev.accuracy(df, "label") == 0.75
    cm = {(r.label, r.prediction): r.rows for r in ev.confusion_matrix(df).collect()}
    assert cm == {(0.0, 0.0): 1, (1.0, 0.0): 1, (1.0, 1.0): 1, (2.0, 2.0): 1}
