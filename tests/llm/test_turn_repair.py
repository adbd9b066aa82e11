"""The conversations and their faults are made up for the tests."""

import hashlib
import itertools
import random
import re

from squall.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, fault string"
SOUND = re.compile(r"(s?(ua)+)?")


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        shown = text.strip(turn_repair.SPACES)
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """Try every way to edit the turns, with up to two inserted before each and at the end."""
    best = None
    found = faults(turns)
    for edits in itertools.product(*[[i + e for i in ("", "I", "II") for e in "KRD"] for _ in turns], ["", "I", "II"]):
        letters, cost, lines, initials, row = "".join(edits), 0, [], "", 0
        for letter in letters:
            follows = "assistant" if initials.endswith("u") else "user"
            if letter == "I":
                cost += 5
                initials += follows[0]
                lines.append(f"{follows}:")
                continue
            (_, role, text), fault = turns[row], found[row]
            row += 1
            if letter == "D":
                cost += 2
                continue
            if fault in ("blank", "duplicate"):
                cost = 10 ** 9
                break
            role = role if letter == "K" else follows
            cost += (letter == "R") + 5 * (fault == "truncated")
            initials += role[:1] or "-"
            lines.append(f"{role}:{text}")
        if cost < 10 ** 9 and SOUND.fullmatch(initials) and (best is None or (cost, letters) < best[:2]):
            best = (cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return best


def brute_force(turns):
    found, numbers = faults(turns), {t for t, _, _ in turns if t is not None}
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *cheapest(turns))


def reported(spark, rows, ids):
    found = turn_repair.report(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert len(found) == len({r.conv_id for r in found})
    return {r.conv_id: tuple(r)[1:] for r in found}


def test_report_equals_trying_all_edits(spark):
    rng = random.Random(2)
    rows, want = [], {}
    for conv in range(150):
        turns = [(rng.choice([None, n, n, n + 1]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                  rng.choice(["Yes.", f"Go {n}!", f"Why {conv}?\n", "cut off", " \n", ""])) for n in range(rng.choice([0, 1, 2, 3, 4, 4]))]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        rows += [(conv, *turn, "clash") for turn in turns]
        want[conv] = brute_force(turns)
    rng.shuffle(rows)
    assert reported(spark, rows, want) == want


def test_null_and_empty_tables(spark):
    rows = [(1, None, None, None, None), (None, 1, "user", "Lost.", None), (2, 0, "user", "Hm." * 100_000, None), (2, 1, "assistant", "Yes.", None)]
    nothing = hashlib.sha256(b"").hexdigest()
    found = reported(spark, rows, [1, 2, 3])
    assert found[1] == (0, 1, 0, 0, 0, 2, "D", nothing)
    assert found[2][:7] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[3] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert reported(spark, [], []) == {}


def test_only_open_edits_stay_in_memory():
    """Steps that are still open after each turn of a long conversation."""
    search, edits, most = turn_repair.Repair(), [], 0
    rng = random.Random(4)
    for n in range(20_000):
        role = rng.choice(["user", "assistant"])
        edits += search.add((n, role, "x.", None), role[0], None)
        open_steps, waiting = 0, [search.root]
        while waiting:
            open_steps, waiting = open_steps + 1, waiting[1:] + waiting[0].after
        most = max(most, open_steps)
    edits += search.close()
    assert len([e for e in edits if e[0] is not None]) == 20_000 and most < 200
