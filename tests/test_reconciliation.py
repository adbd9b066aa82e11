import collections
import datetime as dt
import random
import re

import duckdb
import pytest

import bruteforce
from squall.operators.reconciliation import explained as explain
from squall.plans import payments, storms


def day_of(text):
    for pattern, form in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y")):
        found = re.match(pattern, text, re.ASCII)
        if found:
            try:
                return dt.datetime.strptime(found[0], form).date()
            except ValueError:
                return None
    return dt.datetime.fromtimestamp(int(text), dt.timezone.utc).date() if re.fullmatch(r"[0-9]{10}", text) else None


@pytest.mark.parametrize("table", ["data_dir", "odd_dir"])
def test_one_sided_payments_equal_plain_python(spark, request, table):
    folder = request.getfixturevalue(table)
    fields = lambda f: tuple(f[name] for name in bruteforce.NAMES)
    topic = {fields(m["fields"]) for m in bruteforce.messages(folder) if m["reason"] is None}
    lines = duckdb.connect().execute(f"SELECT line FROM read_parquet('{folder}/payment_export.parquet')").fetchall()
    files = {fields(found) for line, in lines for reason, found, _ in [bruteforce.classify_text(line)] if reason is None}
    counts = [collections.Counter((p[3], day_of(p[7])) for p in side) for side in (topic, files)]
    want = {(source, *p, day_of(p[7]), *(c[p[3], day_of(p[7])] for c in counts))
            for source, side, other in (("topic", topic, files), ("files", files, topic)) for p in side - other}
    got = [tuple(r) for r in payments.topic_landing_reconciliation(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def explained(rows):
    """Every pair of the two sources compared, field by field."""
    found = set()
    for source, *fields in rows:
        apart = [[i for i in range(8) if other[i + 1] != fields[i]] + [other] for other in rows if other[0] != source]
        partners = [(a[0], a[1][a[0] + 1]) for a in apart if len(a) == 2]
        at, value = min(partners, default=(None, None))
        found.add((source, *fields, len(partners), None if at is None else bruteforce.NAMES[at], value))
    return found


def test_breaks_equal_comparing_all_pairs(spark, odd_dir):
    alone = [tuple(r)[:9] for r in payments.topic_landing_reconciliation(spark, odd_dir).collect()]
    got = [tuple(r) for r in payments.reconciliation_breaks(spark, odd_dir).collect()]
    assert len(got) == len(alone) and set(got) == explained(alone)


def test_breaks_with_several_counterparts(spark):
    """Made-up payments of few values, so that many differ in one field only."""
    rng = random.Random(2)
    fields = {tuple(rng.choice(["", "x", '"', "é"][:2 + i % 3]) for i in range(8)) for _ in range(600)}
    alone = [(rng.choice(["topic", "files"]), *f) for f in sorted(fields)]
    got = [tuple(r) for r in explain(spark.createDataFrame(alone, ["source", *bruteforce.NAMES])).collect()]
    assert len(got) == len(alone) and set(got) == explained(alone)
    totals = collections.Counter()
    for row in got:
        totals[row[0]] += row[9]
    assert totals["topic"] == totals["files"] > 100


def test_strict_stops_equal_plain_python(spark, odd_dir):
    records = {(m["partition"], m["offset"]): m for m in bruteforce.messages(odd_dir)}
    want = {}
    for partition in {p for p, _ in records}:
        rows = sorted((o, m) for (p, o), m in records.items() if p == partition)
        stop = next(((o, m["fields"]["DebitSortCode"], m["fields"]["CreditSortCode"]) for o, m in rows
                     if m["reason"] == "invalid_sort_code"), (None, None, None))
        good = [o for o, m in rows if m["reason"] is None]
        before = sum(stop[0] is None or o < stop[0] for o in good)
        want[partition] = (*stop, before, len(good) - before)
    assert {r.partition: tuple(r)[1:] for r in payments.strict_routing_stops(spark, odd_dir).collect()} == want


def test_strict_stops_send_no_messages_to_all_tasks(spark, odd_dir):
    """However small the topic looks, only the stops are broadcast."""
    plan = payments.strict_routing_stops(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastExchange") == 1 and "BuildRight" in plan


def test_rebuilt_lags_cover_every_row(spark, odd_dir):
    rows = storms.storm_feature_rebuild(spark, odd_dir).collect()
    total = spark.read.parquet(f"{odd_dir}/storm_observations.parquet").count()
    assert len(rows) == 9 and all(sum(tuple(r)[1:]) == total for r in rows)
    assert all(r.agree > 0.7 * total for r in rows)
