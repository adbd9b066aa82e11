import collections
import datetime as dt

import pytest

import bruteforce
from squall.functions.payments import ROUTED_COLUMNS
from squall.sources.kafka import envelope_file_stream
from squall.streaming import archive
from squall.streaming.runner import AVAILABLE_NOW, await_all
from test_streaming import stage_slices


def counted(rows):
    return collections.Counter((*(r[c] for c in ROUTED_COLUMNS), r["day"]) for r in rows)


@pytest.fixture(scope="module")
def expected(odd_dir):
    return counted(r | {"day": r["timestamp"].date()} for r in bruteforce.routed(odd_dir))


@pytest.mark.parametrize("slices, merge_every", [([[5, 0, 7], [1, 2, 6, 3, 4]], 3), ([[0, 1, 2, 3, 4, 5, 6, 7]], 100)])
def test_archive_is_the_same_however_the_stream_is_cut(spark, odd_dir, scratch, expected, slices, merge_every):
    kept = archive.LedgerArchive(f"{scratch}/archive", merge_every, file_payments=50)
    for part in slices:
        stage_slices(f"{odd_dir}/payment_messages.parquet", f"{scratch}/topic", "offset", 8, which=part)
        stream = envelope_file_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
        await_all([archive.start_ledger_archive(stream, kept, f"{scratch}/ck", AVAILABLE_NOW)])
    assert counted(kept.read(spark).collect()) == expected
    kept.merge(spark)
    rows = kept.read(spark).collect()
    assert counted(rows) == expected
    files, sizes = collections.defaultdict(set), collections.Counter()
    for r in rows:
        files[r.file].add((r.Ledger, r.day))
        sizes[r.Ledger, r.day] += 1
    assert all(len(held) == 1 for held in files.values())
    assert all(n <= 1 + sizes[day] / 50 for day, n in collections.Counter(min(held) for held in files.values()).items())


def test_replays_and_a_broken_merge_change_nothing(spark, scratch, monkeypatch):
    """Made-up payments, two days in each batch."""
    kept = archive.LedgerArchive(f"{scratch}/archive", merge_every=2)

    def batch(n):
        days = [dt.date(2026, 3, 1 + n), dt.date(2026, 3, 1)]
        rows = [(0, 10 * n + i, f"name {n}", "", " 1 ", 'a"b', "1", "c\nd", "2", "", "Sap", day) for i, day in enumerate(days)]
        return spark.createDataFrame(rows, archive.SCHEMA)

    def read():
        return sorted((r.Name, r.day.day) for r in kept.read(spark).collect())

    def names(upto):
        return sorted(x for n in range(upto + 1) for x in [(f"name {n}", 1 + n), (f"name {n}", 1)])

    assert read() == []
    kept.write(batch(0), 0)
    kept.write(batch(0), 0)
    assert read() == names(0)
    listed = archive.LedgerArchive._listed
    monkeypatch.setattr(archive.LedgerArchive, "_listed", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        kept.write(batch(1), 1)
    monkeypatch.setattr(archive.LedgerArchive, "_listed", listed)
    assert read() == names(1)
    kept.write(batch(1), 1)
    assert read() == names(1) and all("/archive/version=1/" in r.file for r in kept.read(spark).collect())
    for n in (0, 1, 2, 3, 3):
        kept.write(batch(n), n)
    assert read() == names(3)
    assert {r.day.day: r.file.split("version=")[1][0] for r in kept.read(spark).collect()} == {1: "3", 2: "1", 3: "3", 4: "3"}
    text = kept.read(spark).first()
    assert (text.Indicator, text.Amount, text.DebitAccountNumber, text.CreditAccountNumber) == ("", " 1 ", 'a"b', "c\nd")
