import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import bruteforce
from squall.functions.payments import ROUTED_COLUMNS
from squall.operators import accounts as operators
from squall.plans import payments
from squall.sources.kafka import envelope_file_stream
from squall.streaming import accounts
from squall.streaming.payments import start_outcomes
from squall.streaming.runner import AVAILABLE_NOW, await_all
from squall.streaming.snapshots import KeptTable, latest_by
from test_streaming import stage_slices


def order(m):
    return m["timestamp"], m["partition"], m["offset"]


def directory_of(messages):
    found = {}
    for m in sorted((m for m in messages if m["reason"] is None), key=order):
        fields = m["fields"]
        _, name, _ = found.get(fields["CreditAccountNumber"], (None, None, None))
        found[fields["CreditAccountNumber"]] = (fields["CreditSortCode"], name, m["timestamp"])
        found[fields["DebitAccountNumber"]] = (fields["DebitSortCode"], fields["Name"], m["timestamp"])
    return found


def read(spark, folder):
    rows = accounts.read_directory(spark, folder).collect()
    found = {r.account: (r.sort_code, r.name, r.last_seen) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def topic(odd_dir):
    return bruteforce.messages(odd_dir)


@pytest.mark.parametrize("slices, merge_every", [([[5, 0, 7, 1, 2, 6, 3, 4]], 3), ([[0], [7, 1, 3], [2, 4, 5, 6]], 2)])
def test_directory_is_the_same_however_the_stream_is_cut(spark, odd_dir, scratch, topic, slices, merge_every):
    """Batches of several orders and restarts, merged into snapshots on the way."""
    for part in slices:
        stage_slices(f"{odd_dir}/payment_messages.parquet", f"{scratch}/topic", "offset", 8, which=part)
        stream = envelope_file_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
        await_all([accounts.start_account_directory(stream, f"{scratch}/accounts", f"{scratch}/ck", AVAILABLE_NOW, merge_every)])
    assert read(spark, f"{scratch}/accounts") == directory_of(topic)
    assert spark.read.parquet(f"{scratch}/accounts/complete").count() == 8 // merge_every


def test_kept_table_survives_replays_and_broken_merges(spark, scratch):
    schema = "k int, v string, version int"
    table = KeptTable(f"{scratch}/kept", schema, latest_by(["k"]), merge_every=3)

    def batch(n):
        return spark.createDataFrame([(n, "new", n), (n % 2, f"from {n}", n)], schema)

    def rows(upto):
        found = {}
        for n in range(upto + 1):
            found |= {n: ("new", n)} | {n % 2: (f"from {n}", n)} if n > 1 else {n: (f"from {n}", n)}
        return found

    def current():
        return {r.k: (r.v, r.version) for r in table.read(spark).collect()}

    assert current() == {}
    table.write(batch(0).where("v != 'new'"), 0)
    table.write(batch(1).where("v != 'new'"), 1)
    table.write(batch(1).where("v != 'new'"), 1)  # replayed after a crash
    assert current() == rows(1)

    def broken(_):
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        KeptTable(table.folder, schema, broken, merge_every=3).write(batch(2), 2)
    assert current() == rows(2)
    # A snapshot whose completion was never noted doesn't count.
    batch(9).write.parquet(f"{table.folder}/snapshots/upto=2")
    assert current() == rows(2)
    for n in (2, 2, 3, 4, 5, 5, 6):
        table.write(batch(n), n)
        assert current() == rows(n)
    assert {r.upto for r in spark.read.parquet(f"{table.folder}/complete").collect()} == {2, 5}
    # Reading takes the snapshot and the one batch after it.
    assert all("upto=5" in f or "after=5" in f for f in table.read(spark).inputFiles())


def test_quarantine_repair(spark, data_dir, scratch):
    topic = bruteforce.messages(data_dir)
    known = directory_of(topic)
    want = collections.Counter()
    for m in topic:
        if m["reason"] != "invalid_sort_code":
            continue
        f = m["fields"]
        codes = [f[s + "SortCode"] if bruteforce.VALID.match(f[s + "SortCode"]) else known.get(f[s + "AccountNumber"], (None,))[0] for s in ("Debit", "Credit")]
        ledger = None
        if None not in codes:
            ledger = "Sap" if int(codes[f["Indicator"] == "Credit"].strip()[-1]) % 2 else "Unisys"
        want[m["partition"], m["offset"], *codes, None not in codes, ledger] += 1
    assert {k[4] for k in want} == {True, False}
    assert collections.Counter(map(tuple, accounts.quarantine_repair(spark, data_dir).collect())) == want


def test_repairs_move_payments_out_of_quarantine_once(spark, odd_dir, scratch, topic):
    stage_slices(f"{odd_dir}/payment_messages.parquet", f"{scratch}/topic", "offset", 1)
    await_all([start_outcomes(envelope_file_stream(spark, f"{scratch}/topic"), f"{scratch}/outcomes", f"{scratch}/ck", AVAILABLE_NOW)])
    rejected = accounts.quarantined(spark, f"{scratch}/outcomes").count()
    assert rejected == sum(m["reason"] is not None for m in topic)
    known = spark.createDataFrame([(a, c) for a, (c, _, _) in directory_of(topic).items()], "account string, sort_code string")
    part = known.where(F.crc32("account") % 2 == 0)

    once = accounts.repair_quarantine(spark, f"{scratch}/outcomes", part, 1).collect()
    first = accounts.repair_quarantine(spark, f"{scratch}/outcomes", part, 1)
    assert sorted(map(str, first.collect())) == sorted(map(str, once))
    left = accounts.quarantined(spark, f"{scratch}/outcomes").count()
    recovered = first.where("outcome = 'recovered'")
    assert recovered.count() and left == rejected - recovered.count()
    assert all(v is not None for r in recovered.select(*ROUTED_COLUMNS).collect() for v in r)

    second = accounts.repair_quarantine(spark, f"{scratch}/outcomes", known, 2)
    assert second.count() == first.where("outcome = 'unrecovered'").count()
    assert accounts.quarantined(spark, f"{scratch}/outcomes").count() == left - second.where("outcome = 'recovered'").count() < left


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_daily_balances(spark, request, folder):
    path = request.getfixturevalue(folder)
    first = {}
    for m in sorted(bruteforce.messages(path), key=lambda m: (m["partition"], m["offset"])):
        if m["reason"] is None:
            first.setdefault((m["key"], m["value"]), m)
    moves = collections.defaultdict(lambda: [0, 0])
    for m in first.values():
        amount = bruteforce.amount(m["fields"]["Amount"])
        if amount is not None:
            moves[m["fields"]["DebitAccountNumber"], m["timestamp"].date()][0] += amount
            moves[m["fields"]["CreditAccountNumber"], m["timestamp"].date()][1] += amount
    want, balance = set(), collections.Counter()
    for (account, day), (paid, received) in sorted(moves.items()):
        balance[account] += received - paid
        want.add((account, day, paid, received, balance[account]))
    rows = payments.account_daily_balances(spark, path).collect()
    assert {(r.account, r.day, int(r.paid), int(r.received), int(r.balance)) for r in rows} == want and len(rows) == len(want)
    assert isinstance(rows[0].day, dt.date) and sum(r.paid for r in rows) == sum(r.received for r in rows)


def unusual(rows):
    """Plain statement of the rule over (partition, offset, timestamp, account, amount)."""
    found = set()
    for account in {r[3] for r in rows}:
        own = [r for r in rows if r[3] == account]
        for partition, offset, time, _, amount in own:
            before = [r[4] for r in own if r[2] < time]
            if len(before) >= 10 and amount * len(before) > 10 * sum(before):
                found.add((partition, offset, account, amount, len(before), sum(before)))
    return found


def test_unusual_payments_of_the_topic(spark, odd_dir, topic):
    first = {}
    for m in sorted(topic, key=lambda m: (m["partition"], m["offset"])):
        if m["reason"] is None:
            first.setdefault((m["key"], m["value"]), m)
    rows = [(m["partition"], m["offset"], m["timestamp"], m["fields"]["DebitAccountNumber"], bruteforce.amount(m["fields"]["Amount"]))
            for m in first.values()]
    want = unusual([r for r in rows if r[4] is not None and 0 < r[4] < 10 ** 18])
    got = payments.unusual_payments(spark, odd_dir).collect()
    assert {(*tuple(r)[:5], int(r.earlier_total)) for r in got} == want and len(got) == len(want)


def test_unusual_payments_with_ties_and_large_amounts(spark):
    """Made-up payments around full hours, with equal times and amounts at the limits."""
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rng = random.Random(5)
    texts = ["1", "7", "40", "400", " 12 ", "0", "-5", "1.5", str(10 ** 18), str(10 ** 18 - 1), "9" * 38]
    rows = [(i % 3, i, start + dt.timedelta(minutes=20 * rng.randrange(40)), rng.choice("ab"), rng.choices(texts, [40, 30, 9, 9] + [1] * 7)[0])
            for i in range(400)]
    got = operators.unusual_payments(spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, DebitAccountNumber string, Amount string"))
    whole = [(*r[:4], bruteforce.amount(r[4])) for r in rows]
    want = unusual([r for r in whole if r[4] is not None and 0 < r[4] < 10 ** 18])
    assert want and {(*tuple(r)[:5], int(r.earlier_total)) for r in got.collect()} == want
