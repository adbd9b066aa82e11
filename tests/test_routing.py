import collections

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import bruteforce
from squall.functions.payments import ROUTED_COLUMNS, ledger_for, sort_code_valid
from squall.operators.routing import classify_messages, route_envelopes, route_text
from squall.plans import payments


def _message(indicator, debit, credit, **extra):
    body = {"NM": "Ann", "CDI": indicator, "AMT": "100", "DAN": "1", "DSN": debit, "CAN": "2",
            "CSN": credit, "DT": "2026-03-01T00:00:00Z"}
    body.update(extra)
    import json
    return json.dumps(body)


# The ledger rule, one case per row: indicator, debit code, credit code, expected outcome.
LEDGER_CASES = [
    ("Credit", "455", "453", "Sap"),
    ("Credit", "455", "452", "Unisys"),
    ("Credit", "454", "453", "Sap"),
    ("Debit", "454", "453", "Unisys"),
    ("Debit", "455", "452", "Sap"),
    ("credit", "454", "453", "Unisys"),
    ("", "455", "452", "Sap"),
    ("Credit ", "455", "452", "Sap"),
    ("Debit", "-3", "2", "Sap"),
    ("Debit", "+008", "1", "Unisys"),
    ("Debit", " 455 ", "2", "Sap"),
    ("Debit", "123456789012345678901234567891", "2", "Sap"),
    ("Credit", "n/a", "452", "invalid_sort_code"),
    ("Debit", "12-34-56", "2", "invalid_sort_code"),
    ("Debit", "4.0", "2", "invalid_sort_code"),
    ("Debit", "1_0", "1", "invalid_sort_code"),
    ("Debit", "٤٥٣", "1", "invalid_sort_code"),
    ("Debit", "0x1F", "1", "invalid_sort_code"),
    ("Debit", "", "1", "invalid_sort_code"),
    ("Debit", "45 3", "1", "invalid_sort_code"),
    ("Debit", "455\n", "1", "invalid_sort_code"),
]


def test_ledger_rule_cases(spark):
    rows = [(i, _message(ind, d, c)) for i, (ind, d, c, _) in enumerate(LEDGER_CASES)]
    df = spark.createDataFrame(rows, "id int, payload string")
    got = {r.id: r.reason or r.Ledger for r in classify_messages(df).collect()}
    assert got == {i: case[3] for i, case in enumerate(LEDGER_CASES)}


# Message texts made up for the test: malformed, incomplete and unusual but valid forms.
PAYLOAD_CASES = [
    (None, "malformed"),
    ("", "malformed"),
    ("   ", "malformed"),
    ("null", "malformed"),
    ("[" + _message("Credit", "1", "3") + "]", "malformed"),
    (_message("Credit", "1", "3")[:40], "malformed"),
    ("123", "malformed"),
    ("{}", "incomplete"),
    (_message("Credit", "1", "3").replace('"DT"', '"dt"'), "incomplete"),
    (_message("Credit", "1", "3", AMT=None), "incomplete"),
    (_message("Credit", "1", "3", AMT=4252), "Sap"),
    (_message("Credit", "1", "3", AMT=""), "Sap"),
    (_message("Credit", "1", "3", memo="x" * 5000, meta={"src": "mob", "v": 2}), "Sap"),
    (_message("Credit", "1", "3").replace('"', "'"), "Sap"),
    (f" {_message('Credit', '1', '3')} \n", "Sap"),
    *[(_message("Credit", "1", "3") + rest, "malformed")
      for rest in (" xyz", "}", ",", "]", "{}", ',"x":1', "," + _message("Credit", "1", "3"))],
    (_message("Credit", "1", "3", AMT=float("nan")), "malformed"),
]


def test_payload_cases(spark):
    df = spark.createDataFrame(list(enumerate(p for p, _ in PAYLOAD_CASES)), "id int, payload string")
    got = {r.id: r.reason or r.Ledger for r in classify_messages(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(PAYLOAD_CASES)}


def test_unquoted_number_keeps_its_text(spark):
    df = spark.createDataFrame([(_message("Credit", "1", "3", AMT=4252),)], "payload string")
    row = route_text(df, "payload").first()
    assert row.Amount == "4252"


@pytest.mark.parametrize("table", ["data_dir", "odd_dir"])
def test_routing_matches_plain_python(spark, request, table):
    folder = request.getfixturevalue(table)
    expected = {(m["partition"], m["offset"]): m["reason"] or m["Ledger"]
                for m in bruteforce.messages(folder)}
    from squall.operators.routing import classify_envelopes
    got = (classify_envelopes(payments.messages(spark, folder))
           .select("partition", "offset", F.coalesce("reason", "Ledger").alias("o")).collect())
    assert len(got) == sum(1 for _ in bruteforce.messages(folder))
    assert {(r.partition, r.offset): r.o for r in got} == expected


def test_routed_rows_keep_text(spark, odd_dir):
    want = collections.Counter(tuple(r[c] for c in ROUTED_COLUMNS) for r in bruteforce.routed(odd_dir))
    got = collections.Counter(tuple(r) for r in payments.payments_route(spark, odd_dir).collect())
    assert got == want


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**30, 10**30), st.integers(-10**30, 10**30),
                          st.sampled_from(["Credit", "Debit", "credit", ""])),
                min_size=1, max_size=20))
def test_parity_property(spark, cases):
    rows = [(str(d), str(c), ind) for d, c, ind in cases]
    df = spark.createDataFrame(rows, "d string, c string, ind string")
    got = [r.l for r in df.select(ledger_for(F.col("ind"), F.col("d"), F.col("c")).alias("l"),
                                  sort_code_valid(F.col("d")).alias("v")).collect()]
    want = [("Unisys" if (c if ind == "Credit" else d) % 2 == 0 else "Sap") for d, c, ind in cases]
    assert got == want


def test_routing_plan_parses_once_without_python_or_shuffle(spark, data_dir):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        route_envelopes(spark.read.parquet(f"{data_dir}/payment_messages.parquet")).explain()
    plan = buf.getvalue()
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_user_rule_routes_row_by_row_and_loses_no_payment(spark):
    from squall.operators.routing import classify_with_user_rule, route_with_user_rule

    # A rule made up for the test: by indicator, with a failure and a refusal.
    def rule(debit, credit, indicator):
        if indicator == "Refund":
            raise ValueError("no ledger for refunds")
        if indicator == "":
            return None
        return "Credits" if indicator == "Credit" else "Debits"

    rows = [(i, _message(ind, "1", "n/a")) for i, ind in enumerate(["Credit", "Debit", "Refund", ""])]
    rows.append((9, "not json"))
    classified = classify_messages(spark.createDataFrame(rows, "id int, payload string"))
    got = {r.id: r.Ledger for r in route_with_user_rule(classified, rule, keep=("id",)).collect()}
    assert got == {0: "Credits", 1: "Debits"}
    everything = {r.id: r.reason for r in classify_with_user_rule(classified, rule).collect()}
    assert everything == {0: None, 1: None, 2: "rule_failed: ValueError: no ledger for refunds",
                          3: "rule_declined", 9: "malformed"}
    with pytest.raises(Exception, match="no ledger for refunds"):
        classify_with_user_rule(classified, rule, on_error="raise").collect()
