import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows
from squall.functions.numbers import text_to_double, text_to_int
from squall.ml.features import fit_status_index
from squall.plans import storms
from squall.plans.sql import available, reference_sql

QUERIES = {name: getattr(storms, name) for name in available() if hasattr(storms, name)}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_storm_query_matches_reference_sql(spark, odd_dir, name):
    cols, rows = duck_rows(odd_dir, reference_sql(name))
    assert_same_rows(QUERIES[name](spark, odd_dir).collect(), rows, cols)


def test_topic_audits_match_reference_sql(spark, odd_dir):
    from squall.plans import payments

    for name in ("partition_offset_audit", "late_records"):
        cols, rows = duck_rows(odd_dir, reference_sql(name))
        assert_same_rows(getattr(payments, name)(spark, odd_dir).collect(), rows, cols)


# Text forms of numbers, made up for the test, and the int/double each must give.
NUMBER_CASES = [
    ("12", 12, 12.0), ("12.7", 12, 12.7), ("-12.7", -12, -12.7), (" 5 ", 5, 5.0),
    ("1e3", 1000, 1000.0), ("NA", None, None), ("", None, None), ("3000000000", None, 3e9),
    ("Infinity", None, None), ("NaN", None, None), ("1e400", None, None), ("1.5d", None, None),
    ("0x1F", None, None), (".5", 0, 0.5), ("-0", 0, 0.0), ("\t7", None, None),
]


def test_number_conversion(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBER_CASES], "t string")
    got = df.select(text_to_int(F.col("t")).alias("i"), text_to_double(F.col("t")).alias("d")).collect()
    assert [(r.i, r.d) for r in got] == [(i, d) for _, i, d in NUMBER_CASES]


def test_status_index_ties_by_text(spark):
    df = spark.createDataFrame([(s,) for s in "b b a a c c c d".split()], "Status string")
    assert fit_status_index(df).labels == ["c", "a", "b", "d"]


def test_clean_rows_have_no_nulls_and_typed_counts_agree(spark, odd_dir):
    typed = storms.storm_typed_observations(spark, odd_dir)
    clean = storms.storm_clean_observations(spark, odd_dir)
    assert typed.where("nulls_in_row = 0").count() == clean.count()
    assert clean.dropna().count() == clean.count()


def test_feature_quantiles_rank_error(spark, odd_dir):
    rows = storms.storm_clean_observations(spark, odd_dir).collect()
    for r in storms.feature_quantiles_approx(spark, odd_dir).collect():
        values = sorted(float(x[r.feature]) for x in rows)
        assert r.rows == len(values)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert ranks and min(abs(i - q * len(values)) for i in ranks) <= 0.01 * len(values) + 1


def test_feature_vectors_follow_slot_order(spark, odd_dir):
    from squall.ml.features import INTENSIFICATION_SLOTS, STATUS_SLOTS

    clean = {r._c0: r for r in storms.storm_clean_observations(spark, odd_dir).collect()}
    index = {r.Status: r["index"] for r in storms.status_index(spark, odd_dir).collect()}
    for name, slots in (("intensification_features", INTENSIFICATION_SLOTS),
                        ("status_features", STATUS_SLOTS)):
        for r in getattr(storms, name)(spark, odd_dir).collect():
            row = clean[r._c0]
            want = [index[row.Status] if s == "StatusInt" else float(row[s]) for s in slots]
            assert r.features == want


def test_lag_consistency_block_size_does_not_change_result(spark, odd_dir):
    from squall.operators.storms import lag_consistency, typed_observations

    typed = typed_observations(storms.raw_observations(spark, odd_dir))
    a = sorted(tuple(r) for r in lag_consistency(typed).collect())
    b = sorted(tuple(r) for r in lag_consistency(typed, block_seconds=6 * 3600).collect())
    assert a == b and a
