import collections
import datetime as dt
import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import bruteforce
from squall.functions.payments import ROUTED_COLUMNS
from squall.operators.routing import route_envelopes
from squall.plans import payments, storms
from squall.sources.files import LANDING_SCHEMA
from squall.sources.kafka import envelope_file_stream
from squall.streaming import payments as sp
from squall.streaming.runner import AVAILABLE_NOW, await_all
from squall.streaming.sinks import (csv_batch_writer, foreach_batch_query, ledger_file_writer, ledger_folder_writer,
                                    read_csv_folder, shared_writer)


def stage_slices(table_path, folder, column, parts, which=None):
    """Write a table as ``parts`` files (rows split by ``column`` mod ``parts``), oldest first."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_path)
    now = time.time() - 1000
    for i in which if which is not None else range(parts):
        piece = table.filter(pc.equal(pc.bit_wise_and(pc.cast(table[column], "int64"), parts - 1), i))
        path = os.path.join(folder, f"slice_{i}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (now + i, now + i))


@pytest.fixture(scope="module")
def topic(odd_dir):
    return bruteforce.messages(odd_dir)


def _routed_counter(rows):
    return collections.Counter(tuple(r[c] for c in ROUTED_COLUMNS) for r in rows)


def test_stream_route_is_batch_route_across_batches_and_restart(spark, odd_dir, scratch, topic):
    src = f"{scratch}/topic"
    table = f"{odd_dir}/payment_messages.parquet"
    stage_slices(table, src, "offset", 4, which=[0, 1])
    run = lambda: await_all([sp.start_route_sinks(
        envelope_file_stream(spark, src, max_files_per_trigger=1), f"{scratch}/out",
        f"{scratch}/ck", AVAILABLE_NOW)])
    run()
    stage_slices(table, src, "offset", 4, which=[2, 3])
    run()
    got = collections.Counter(tuple(r) for r in read_csv_folder(spark, f"{scratch}/out").collect())
    want = _routed_counter(dict(m["fields"], Ledger=m["Ledger"]) for m in topic if m["reason"] is None)
    assert got == want


def test_failure_between_two_sinks_loses_and_repeats_nothing(spark, odd_dir, scratch, topic):
    """The second writer fails once; the batch comes again, and both outputs hold each payment once."""
    stage_slices(f"{odd_dir}/payment_messages.parquet", f"{scratch}/topic", "offset", 4)
    failures = [RuntimeError("disk full")]

    def fails_once(batch, batch_id):
        if batch_id == 2 and failures:
            raise failures.pop()

    write = shared_writer(csv_batch_writer(f"{scratch}/csv"), fails_once, ledger_folder_writer(f"{scratch}/ledgers"))

    def run():
        routed = route_envelopes(envelope_file_stream(spark, f"{scratch}/topic", max_files_per_trigger=1))
        await_all([foreach_batch_query(routed, write, f"{scratch}/ck", AVAILABLE_NOW)])

    with pytest.raises(StreamingQueryException):
        run()
    run()
    want = _routed_counter(dict(m["fields"], Ledger=m["Ledger"]) for m in topic if m["reason"] is None)
    for rows in (read_csv_folder(spark, f"{scratch}/csv"), spark.read.parquet(f"{scratch}/ledgers")):
        assert _routed_counter(rows.collect()) == want


def test_ledger_files_replay_empty_and_first_row(spark, scratch):
    schema = "partition int, offset bigint, " + ", ".join(f"{c} string" for c in ROUTED_COLUMNS)
    row = lambda p, o, ledger: (p, o, "Ann", "Debit", "", "1", " 455 ", "2", "3", "x", ledger)
    batch = spark.createDataFrame([row(0, 5, "Unisys"), row(0, 2, "Sap"), row(1, 1, "Sap")], schema)
    write = ledger_file_writer(f"{scratch}/per_row", f"{scratch}/audit")
    write(batch, 7)
    write(batch, 7)  # replay of the same batch after a crash before its commit
    write(spark.createDataFrame([], schema), 8)
    rows = read_csv_folder(spark, f"{scratch}/per_row").collect()
    assert len(rows) == 2 and all(r.Ledger == "Sap" and r.Amount == "" and r.DebitSortCode == " 455 "
                                  for r in rows)
    audit = {r.batch_id: (r.rows, r.leading_ledger) for r in spark.read.parquet(f"{scratch}/audit").collect()}
    assert audit == {7: (3, "Sap"), 8: (0, None)}
    first = ledger_file_writer(f"{scratch}/first_row", mode="first_row")
    first(batch, 1)
    first(spark.createDataFrame([row(0, 1, "Unisys"), row(0, 2, "Sap")], schema), 2)
    assert sorted(r.Ledger for r in read_csv_folder(spark, f"{scratch}/first_row").collect()) == \
        ["Sap", "Sap", "Unisys"]


def test_ledger_folders_once_per_ledger(spark, odd_dir, scratch, topic):
    routed = payments.payments_route(spark, odd_dir)
    write = ledger_folder_writer(f"{scratch}/ledgers")
    write(routed, 0)
    write(routed, 0)
    got = spark.read.parquet(f"{scratch}/ledgers").select(*ROUTED_COLUMNS).collect()
    want = _routed_counter(dict(m["fields"], Ledger=m["Ledger"]) for m in topic if m["reason"] is None)
    assert collections.Counter(tuple(r) for r in got) == want
    assert {r.Ledger for r in spark.read.parquet(f"{scratch}/ledgers/Ledger=Sap").select(
        F.lit("Sap").alias("Ledger")).distinct().collect()} == {"Sap"}


def test_hourly_counts_and_dedupe_across_batches(spark, odd_dir, scratch, topic):
    src = f"{scratch}/topic"
    stage_slices(f"{odd_dir}/payment_messages.parquet", src, "partition", 4)
    stream = lambda: envelope_file_stream(spark, src, max_files_per_trigger=1)
    await_all([sp.start_hourly_counts(stream(), f"{scratch}/hourly", f"{scratch}/ck1", AVAILABLE_NOW),
               sp.start_dedupe(stream(), f"{scratch}/dedupe", f"{scratch}/ck2", AVAILABLE_NOW)])
    got = {(r.window_start, r.Ledger): r.payments for r in sp.hourly_counts_table(f"{scratch}/hourly").read(spark).collect()}
    want = collections.Counter((m["timestamp"].replace(minute=0, second=0, microsecond=0), m["Ledger"])
                               for m in topic if m["reason"] is None)
    assert got == dict(want)
    got = sorted(tuple(r) for r in sp.first_records_table(f"{scratch}/dedupe").read(spark)
                 .select("partition", "offset", "timestamp", "copies").collect())
    groups = collections.defaultdict(list)
    for m in topic:
        if m["value"] is not None:
            groups[(m["key"], m["value"])].append(m)
    want = []
    for ms in groups.values():
        first = min(ms, key=lambda m: (m["partition"], m["offset"]))
        want.append((first["partition"], first["offset"], first["timestamp"], len(ms)))
    assert got == sorted(want)


def _python_sessions(rows, gap=dt.timedelta(minutes=30)):
    by_account = collections.defaultdict(list)
    for account, ts in rows:
        by_account[account].append(ts)
    out = []
    for account, times in by_account.items():
        times.sort()
        start = last = times[0]
        count = 1
        for t in times[1:]:
            if t < last + gap:
                last = max(last, t)
                count += 1
            else:
                out.append((account, start, last + gap, count))
                start = last = t
                count = 1
        out.append((account, start, last + gap, count))
    return sorted(out)


def test_account_sessions_across_batches_and_restart(spark, odd_dir, scratch, topic):
    src = f"{scratch}/topic"
    table = f"{odd_dir}/payment_messages.parquet"
    run = lambda: await_all([sp.start_account_sessions(
        envelope_file_stream(spark, src, max_files_per_trigger=1), f"{scratch}/state",
        f"{scratch}/ck", AVAILABLE_NOW)])
    stage_slices(table, src, "partition", 4, which=[3, 1])
    run()
    stage_slices(table, src, "partition", 4, which=[0, 2])
    run()
    got = sorted(tuple(r) for r in sp.current_sessions(spark, f"{scratch}/state").collect())
    want = _python_sessions((m["fields"]["DebitAccountNumber"], m["timestamp"])
                            for m in topic if m["reason"] is None)
    assert got == want


def test_landing_routes_each_listed_line_once(spark, odd_dir, scratch):
    import duckdb

    got = sp.payments_file_stream_route(spark, odd_dir).collect()
    lines = duckdb.connect().execute(
        f"SELECT DISTINCT file_name, modified, line_no, line "
        f"FROM read_parquet('{odd_dir}/payment_landing.parquet')").fetchall()
    want = collections.Counter()
    for *_, text in lines:
        reason, fields, ledger = bruteforce.classify_text(text)
        if reason is None:
            want[tuple(dict(fields, Ledger=ledger)[c] for c in ROUTED_COLUMNS)] += 1
    assert collections.Counter(tuple(r) for r in got) == want
    both = sp.payments_two_source_route(spark, odd_dir).collect()
    assert collections.Counter(tuple(r)[1:] for r in both if r.source == "files") == want
    assert sum(1 for r in both if r.source == "topic") == payments.payments_route(spark, odd_dir).count()


def test_late_landing_files_are_routed_once_across_a_restart(spark, scratch):
    # Made-up payment line for the test, landing in files modified on different days.
    line = '{"NM":"Ann","CDI":"Credit","AMT":"5","DAN":"1","DSN":"3","CAN":"2","CSN":"4","DT":"x"}'
    source = f"{scratch}/lines"

    def land(day):
        when = dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
        spark.createDataFrame([(f"f{day}", when, 1, line)], LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        await_all([sp.start_landing_route(spark.readStream.schema(LANDING_SCHEMA).parquet(source),
                                          f"{scratch}/out", f"{scratch}/ck", AVAILABLE_NOW)])

    for day in (10, 11, 5, 10):
        land(day)
    assert read_csv_folder(spark, f"{scratch}/out").count() == 3


def test_outcomes_cover_every_message_across_a_restart(spark, odd_dir, scratch, topic):
    src = f"{scratch}/topic"
    table = f"{odd_dir}/payment_messages.parquet"

    def run(**options):
        await_all([sp.start_outcomes(envelope_file_stream(spark, src, max_files_per_trigger=1), f"{scratch}/all",
                                     f"{scratch}/ck", AVAILABLE_NOW, **options)])

    stage_slices(table, src, "offset", 4, which=[0, 1])
    run()
    stage_slices(table, src, "offset", 4, which=[2, 3])
    run()
    got = collections.Counter((r.partition, r.offset, r.reason) for r in spark.read.parquet(f"{scratch}/all").collect())
    assert got == collections.Counter((m["partition"], m["offset"], m["reason"]) for m in topic)
    with pytest.raises(Exception, match="invalid sort code"):
        await_all([sp.start_outcomes(envelope_file_stream(spark, src), f"{scratch}/strict", f"{scratch}/ck2",
                                     AVAILABLE_NOW, on_invalid="error")])


def test_raw_landing_folder(spark, scratch):
    from squall.sources.files import landing_files

    os.makedirs(f"{scratch}/landing/day1")
    # Made-up payment lines for the test: one routable, one comment, one empty.
    with open(f"{scratch}/landing/day1/pay_1.json", "w") as f:
        f.write('{"NM":"Ann","CDI":"Credit","AMT":"5","DAN":"1","DSN":"3","CAN":"2","CSN":"4","DT":"x"}\n')
        f.write("# comment line\n\n")
    await_all([sp.start_landing_route(landing_files(spark, f"{scratch}/landing", stream=True),
                                      f"{scratch}/out", f"{scratch}/ck", AVAILABLE_NOW,
                                      catalogued=False)])
    rows = read_csv_folder(spark, f"{scratch}/out").collect()
    assert [(r.Name, r.Ledger) for r in rows] == [("Ann", "Unisys")]


def test_stream_scoring_equals_batch_scoring(spark, data_dir, scratch):
    from squall.streaming.storms import start_stream_scoring

    src = f"{scratch}/scoring"
    stage_slices(f"{data_dir}/storm_scoring.parquet", src, "_c0", 4)
    model = f"{storms.intensification_model_folder(spark, data_dir)}/model"
    schema = spark.read.parquet(f"{data_dir}/storm_scoring.parquet").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
    await_all([start_stream_scoring(stream, model, f"{scratch}/out", f"{scratch}/ck", AVAILABLE_NOW)])
    got = {r._c0: (r.Status, r.prediction, tuple(r.probability))
           for r in spark.read.parquet(f"{scratch}/out").collect()}
    want = {r._c0: (r.Status, r.prediction, tuple(r.probability))
            for r in storms.storm_scoring(spark, data_dir).collect()}
    assert got == want


def test_batch_sessions_equal_stream_sessions(spark, odd_dir, topic):
    got = sorted(tuple(r) for r in sp.account_sessions_batch(spark, odd_dir).collect())
    want = _python_sessions((m["fields"]["DebitAccountNumber"], m["timestamp"])
                            for m in topic if m["reason"] is None)
    assert got == want


def test_replayed_batch_after_lost_commit_writes_rows_once(spark, odd_dir, scratch, topic):
    src = f"{scratch}/topic"
    stage_slices(f"{odd_dir}/payment_messages.parquet", src, "offset", 2)
    run = lambda: await_all([sp.start_ledger_files(
        envelope_file_stream(spark, src, max_files_per_trigger=1), f"{scratch}/ledger",
        f"{scratch}/audit", f"{scratch}/ck", AVAILABLE_NOW)])
    run()
    # Simulate a crash after batch 1 wrote its files but before its commit was recorded.
    for name in ("1", ".1.crc"):
        if os.path.exists(f"{scratch}/ck/commits/{name}"):
            os.remove(f"{scratch}/ck/commits/{name}")
    run()
    got = collections.Counter(tuple(r) for r in read_csv_folder(spark, f"{scratch}/ledger")
                              .select(*ROUTED_COLUMNS).collect())
    want = _routed_counter(dict(m["fields"], Ledger=m["Ledger"]) for m in topic
                           if m["reason"] is None and m["Ledger"] == "Sap")
    assert got == want
    assert sorted(r.batch_id for r in spark.read.parquet(f"{scratch}/audit").collect()) == [0, 1]


def test_dedupe_matches_reference_sql(spark, odd_dir):
    from compare import assert_same_rows, duck_rows
    from squall.plans.sql import reference_sql

    cols, rows = duck_rows(odd_dir, reference_sql("dedupe_messages"))
    assert_same_rows(sp.dedupe_messages(spark, odd_dir).collect(), rows, cols)
