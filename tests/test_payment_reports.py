import collections
import datetime as dt
from decimal import Decimal

import pytest

import bruteforce
from squall.functions.payments import ROUTED_COLUMNS
from squall.plans import payments
from squall.streaming import payments as stream_payments


@pytest.fixture(scope="module")
def truth(odd_dir):
    return bruteforce.messages(odd_dir)


@pytest.fixture(scope="module")
def routed(truth):
    return [dict(m["fields"], Ledger=m["Ledger"], partition=m["partition"], offset=m["offset"],
                 timestamp=m["timestamp"]) for m in truth if m["reason"] is None]


def _sum_or_none(values):
    vals = [v for v in values if v is not None]
    return Decimal(sum(vals)) if vals else None


def test_ledger_totals(spark, odd_dir, routed):
    groups = collections.defaultdict(list)
    for r in routed:
        groups[(r["Ledger"], r["Indicator"])].append(bruteforce.amount(r["Amount"]))
    want = {k: (len(v), _sum_or_none(v), sum(1 for a in v if a is None)) for k, v in groups.items()}
    got = {(r.Ledger, r.Indicator): (r.payments, r.amount_total, r.bad_amounts)
           for r in payments.ledger_totals(spark, odd_dir).collect()}
    assert got == want


def test_ledger_daily_totals(spark, odd_dir, routed):
    groups = collections.defaultdict(list)
    for r in routed:
        groups[(r["timestamp"].date(), r["Ledger"])].append(r)
    want = {k: (len(v), _sum_or_none(bruteforce.amount(r["Amount"]) for r in v),
                len({r["DebitAccountNumber"] for r in v})) for k, v in groups.items()}
    got = {(r.day, r.Ledger): (r.payments, r.amount_total, r.debit_accounts)
           for r in payments.ledger_daily_totals(spark, odd_dir).collect()}
    assert got == want


def test_debit_account_activity_and_top(spark, odd_dir, routed):
    groups = collections.defaultdict(list)
    for r in routed:
        groups[r["DebitAccountNumber"]].append(r)
    want = {k: (len(v), sum(r["Ledger"] == "Sap" for r in v), sum(r["Ledger"] == "Unisys" for r in v),
                min(r["timestamp"] for r in v), max(r["timestamp"] for r in v))
            for k, v in groups.items()}
    got = {r.DebitAccountNumber: (r.payments, r.sap_payments, r.unisys_payments, r.first_seen,
                                  r.last_seen)
           for r in payments.debit_account_activity(spark, odd_dir).collect()}
    assert got == want
    ranked = sorted(((len(v), k) for k, v in groups.items()), key=lambda t: (-t[0], t[1].encode()))
    top = [(r.rank, r.DebitAccountNumber, r.payments)
           for r in payments.top_debit_accounts(spark, odd_dir).orderBy("rank").collect()]
    assert top == [(i + 1, k, n) for i, (n, k) in enumerate(ranked[:20])]


def test_sort_code_flows(spark, odd_dir, routed):
    groups = collections.defaultdict(list)
    for r in routed:
        groups[(r["DebitSortCode"].strip(" "), r["CreditSortCode"].strip(" "))].append(
            bruteforce.amount(r["Amount"]))
    want = {k: (len(v), _sum_or_none(v)) for k, v in groups.items()}
    got = {(r.debit_code, r.credit_code): (r.payments, r.amount_total)
           for r in payments.sort_code_flows(spark, odd_dir).collect()}
    assert got == want


def test_preview_and_first(spark, odd_dir, routed):
    ordered = sorted(routed, key=lambda r: (r["partition"], r["offset"]))
    got = [tuple(r) for r in payments.preview_payments(spark, odd_dir).collect()]
    assert got == [tuple([r["partition"], r["offset"]] + [r[c] for c in ROUTED_COLUMNS])
                   for r in ordered[:20]]
    first = payments.first_routed_payment(spark, odd_dir).collect()
    assert [tuple(first[0])] == [(ordered[0]["partition"], ordered[0]["offset"], ordered[0]["Ledger"])]


def test_outcomes_and_quarantine(spark, odd_dir, truth):
    want = collections.Counter((m["partition"], m["reason"] or m["Ledger"]) for m in truth)
    got = {(r.partition, r.outcome): r.records
           for r in payments.payment_outcome_counts(spark, odd_dir).collect()}
    assert got == dict(want)
    q = stream_payments.payment_quarantine(spark, odd_dir).collect()
    assert collections.Counter((r.partition, r.offset, r.payload, r.reason) for r in q) == \
        collections.Counter((m["partition"], m["offset"], m["payload"], m["reason"])
                            for m in truth if m["reason"] is not None)


def test_payload_key_report(spark, odd_dir, truth):
    want = collections.defaultdict(lambda: [0, 0, 0])
    for m in truth:
        obj = None if m["payload"] is None else bruteforce.parse_object(m["payload"])
        if obj is None:
            continue
        for k, v in obj.items():
            want[k][0] += 1
            want[k][1] += v is None
            want[k][2] += v is not None and not isinstance(v, str)
    got = {r.key_name: [r.messages, r.null_values, r.non_string]
           for r in payments.payload_key_report(spark, odd_dir).collect()}
    assert got == dict(want)


def test_offset_range_route_whole_and_partial(spark, odd_dir, routed):
    whole = payments.payments_offset_range_route(spark, odd_dir).collect()
    assert collections.Counter(tuple(r)[2:] for r in whole) == \
        collections.Counter(tuple(r[c] for c in ROUTED_COLUMNS) for r in routed)
    part = payments.payments_offset_range_route(spark, odd_dir, {3: (10, 200)}).collect()
    assert sorted((r.partition, r.offset) for r in part) == sorted(
        (r["partition"], r["offset"]) for r in routed if r["partition"] == 3 and 10 <= r["offset"] < 200)


def test_landing_file_audit(spark, odd_dir):
    import duckdb

    rows = duckdb.connect().execute(
        f"SELECT file_name, modified, line_no, line FROM read_parquet('{odd_dir}/payment_landing.parquet')"
    ).fetchall()
    files = collections.defaultdict(dict)
    copies = collections.Counter()
    for name, mod, no, line in rows:
        key = (name, mod.replace(tzinfo=None))
        files[key][no] = line
        copies[key] += 1
    want = {}
    for key, lines in files.items():
        outcomes = collections.Counter(bruteforce.classify_text(t)[0] for t in lines.values())
        want[key] = (len(lines), outcomes[None], outcomes["malformed"], outcomes["incomplete"],
                     outcomes["invalid_sort_code"], copies[key] // len(lines))
    got = {(r.file_name, r.modified): (r.lines, r.routed, r.malformed, r.incomplete,
                                       r.invalid_sort_code, r.listings)
           for r in payments.landing_file_audit(spark, odd_dir).collect()}
    assert got == want


def test_approximate_reports_within_bounds(spark, data_dir):
    routed = bruteforce.routed(data_dir)
    n = len(routed)
    exact = collections.defaultdict(set)
    for r in routed:
        exact[(r["timestamp"].date(), r["Ledger"])].add(r["DebitAccountNumber"])
    for r in payments.distinct_debit_accounts_approx(spark, data_dir).collect():
        assert abs(r.accounts_estimate - len(exact[(r.day, r.Ledger)])) <= 0.05 * len(exact[(r.day, r.Ledger)])
    counts = collections.Counter(r["DebitAccountNumber"] for r in routed)
    heavy = {r.DebitAccountNumber: r.payments_estimate
             for r in payments.heavy_debit_accounts_approx(spark, data_dir).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in heavy.items())
    amounts = collections.defaultdict(list)
    for r in routed:
        a = bruteforce.amount(r["Amount"])
        if a is not None:
            amounts[r["Ledger"]].append(a)
    for r in payments.amount_quantiles_approx(spark, data_dir).collect():
        values = sorted(amounts[r.Ledger])
        assert r.n_amounts == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert ranks and min(abs(i - q * len(values)) for i in ranks) <= 0.01 * len(values) + 1


def test_late_records_block_size_does_not_change_result(spark, odd_dir):
    from squall.operators.payment_reports import late_records

    env = payments.messages(spark, odd_dir)
    a = sorted(tuple(r) for r in late_records(env).collect())
    b = sorted(tuple(r) for r in late_records(env, block_size=16).collect())
    assert a == b and a


def test_payload_key_report_counts_a_repeated_key_once(spark):
    from squall.operators.payment_reports import payload_key_report

    # Payloads made up for the test: a repeated key (last value null), a nested value,
    # single quotes, and text that is not one object.
    rows = [('{"NM":"a","NM":null,"x":{"y":1}}',), ("{'NM':'b','amt':5}",), ("[1]",), (None,)]
    df = spark.createDataFrame(rows, "payload string")
    got = {r.key_name: (r.messages, r.null_values, r.non_string, r.expected)
           for r in payload_key_report(df).collect()}
    assert got == {"NM": (2, 1, 0, True), "x": (1, 0, 1, False), "amt": (1, 0, 1, False)}


def _python_form(code):
    import re

    forms = [("standard", r"([0-9]{3}|[0-9]{6})"), ("nonstandard_length", r"[0-9]+"),
             ("padded", r" +[0-9]+ *|[0-9]+ +"), ("signed", r" *[+-][0-9]+ *"), ("empty", r" *"),
             ("hex", r"0[xX][0-9a-fA-F]+"), ("non_ascii_digits", r"\s*\d+\s*"),
             ("separators", r"[0-9]+([-._ ][0-9]+)+")]
    for name, pattern in forms:
        if re.fullmatch(pattern, code):
            return name
    return "text"


def test_sort_code_form_report(spark, odd_dir, truth):
    want = collections.Counter()
    for m in truth:
        if m["reason"] in (None, "invalid_sort_code"):
            for field in ("DebitSortCode", "CreditSortCode"):
                code = m["fields"][field]
                want[(field, _python_form(code), bool(bruteforce.VALID.match(code)))] += 1
    got = {(r.field, r.form, r.valid): r.records
           for r in payments.sort_code_form_report(spark, odd_dir).collect()}
    assert got == dict(want)


def test_amount_form_report(spark, odd_dir, routed):
    import re

    forms = [("whole", r"[0-9]+"), ("negative", r"-[0-9]+"), ("padded", r" *-?[0-9]+ *"),
             ("decimal", r" *[+-]?[0-9]*\.[0-9]+ *"),
             ("exponent", r" *[+-]?[0-9]*\.?[0-9]+[eE][+-]?[0-9]+ *"),
             ("thousands_separator", r" *-?[0-9]{1,3}([,.' ][0-9]{3})+ *"), ("empty", r" *")]

    def form(text):
        return next((n for n, p in forms if re.fullmatch(p, text, flags=re.ASCII)), "text")

    want = collections.Counter((r["Ledger"], form(r["Amount"]), bruteforce.amount(r["Amount"]) is not None)
                               for r in routed)
    got = {(r.Ledger, r.form, r.parsed): r.payments
           for r in payments.amount_form_report(spark, odd_dir).collect()}
    assert got == dict(want)


def test_datetime_lag_report(spark, odd_dir, routed):
    import re

    def paid(text):
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", text, re.ASCII):
            return "iso_utc", dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text, re.ASCII):
            return "space_utc", dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        if re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}", text, re.ASCII):
            try:
                return "day_first_minutes", dt.datetime.strptime(text, "%d/%m/%Y %H:%M")
            except ValueError:
                return "day_first_minutes", None
        if re.fullmatch(r"[0-9]{10}", text, re.ASCII):
            return "epoch_seconds", dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(text))
        return "other", None

    groups = collections.defaultdict(list)
    for r in routed:
        form, when = paid(r["DateTime"])
        groups[form].append(None if when is None else (r["timestamp"] - when).total_seconds())
    got = {r.form: r for r in payments.datetime_lag_report(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for form, lags in groups.items():
        known = [x for x in lags if x is not None]
        row = got[form]
        assert (row.payments, row.parsed) == (len(lags), len(known))
        assert row.over_an_hour == sum(x > 3600 for x in known)
        if known:
            assert abs(row.min_lag_seconds - min(known)) < 1e-6 and abs(row.max_lag_seconds - max(known)) < 1e-6


def test_offset_ranges_are_pushed_to_the_scan(spark, data_dir):
    import contextlib
    import io

    from squall.operators.payment_reports import offset_range_filter

    raw = spark.read.parquet(f"{data_dir}/payment_messages.parquet")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        offset_range_filter(raw, {3: (10, 200), 5: (0, 7)}).select("partition", "offset", "value").explain()
    plan = buf.getvalue()
    assert "GreaterThanOrEqual(offset,10)" in plan and "LessThan(offset,200)" in plan
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan


def test_reports_survive_huge_amounts(spark):
    from squall.operators import payment_reports as reports

    # Amounts made up for the test: beyond doubles, beyond 64 bits, and two whose sum passes 38 digits.
    amounts = ["9007199254740993"] * 5 + ["9" * 38, "9" * 38, "-5", "x"]
    rows = spark.createDataFrame([("Sap", "Debit", a) for a in amounts], "Ledger string, Indicator string, Amount string")
    found = reports.amount_quantiles_approx(rows).first()
    assert (found.p50, found.n_amounts) == (9007199254740993, 8)
    total = reports.ledger_totals(rows).first()
    assert (total.payments, total.amount_total, total.bad_amounts) == (9, None, 1)
