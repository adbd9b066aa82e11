"""Repair of conversation structure by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. A Viterbi search reads the turns in order and keeps the cheapest
edits that lead to each state (what the last turn was). The survivors' edits form a tree
of back pointers, in which every step counts its live successors. A step that no
survivor descends from goes. As soon as all survivors descend from one step, that step's
edits are final and leave memory, so only what is still open is held, however long the
conversation. From any state, what another one does next costs at most two inserted
turns more. So a survivor that is dearer than the cheapest by more than that ends as well.

Of equally cheap edits, the ones whose letters come first count. All survivors at a turn
stand in the order of their letters, so comparing two of them by rank compares all
their open letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
SPACES = " \t\n\x0b\x0c\r"

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The turn that may follow each state, besides a system turn at the start.
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_STATES = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
#: What makes a conversation complete from each state.
_CLOSING = {_START: "", _SYSTEM: INSERT * 2, _USER: INSERT, _ASSISTANT: ""}
#: How much dearer than the cheapest a survivor may be and still win.
_REACH = 2 * COST[INSERT]


def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """Ways through one turn: state before, state after, cost and letters."""
    found = [(state, state, COST[DELETE], DELETE) for state in range(4)]
    if fault in ("blank", "duplicate"):
        return found
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for state in range(4):
        for inserted in (0, 1):
            at = _NEXT[state] if inserted else state
            cost, letters = extra + COST[INSERT] * inserted, INSERT * inserted
            found.append((state, _NEXT[at], cost + COST[REROLE], letters + REROLE))
            role = _STATES.get(initial)
            if role == _NEXT[at] or role == _SYSTEM and at == _START:
                found.append((state, role, cost + COST[KEEP], letters + KEEP))
    return found


_MOVES = {(i, f): _moves(i, f) for i in ("s", "u", "a", "") for f in (None, "blank", "duplicate", "truncated")}


class _Step:
    """The edits up to and at one turn, after those of ``before``."""

    __slots__ = ("before", "letters", "turn", "after")

    def __init__(self, before: _Step | None, letters: str, turn: tuple | None):
        self.before, self.letters, self.turn, self.after = before, letters, turn, []


class Repair:
    """The search through one conversation. ``add`` and ``close`` return edits that have become final."""

    def __init__(self):
        self.root = _Step(None, "", None)
        self.survivors = {_START: (0, 0, self.root)}
        self.state = _START

    def add(self, turn: tuple, initial: str, fault: str | None) -> list[tuple]:
        best: dict[int, tuple] = {}
        for before, after, cost, letters in _MOVES[initial if initial in _STATES else "", fault]:
            if before in self.survivors:
                so_far, rank, _ = self.survivors[before]
                way = (so_far + cost, rank, letters, before)
                if after not in best or way < best[after]:
                    best[after] = way
        left = [step for _, _, step in self.survivors.values()]
        survivors, most = {}, min(best.values())[0] + _REACH
        for rank, (after, way) in enumerate(sorted(best.items(), key=lambda x: x[1][1:3])):
            if way[0] > most:
                continue
            before = self.survivors[way[3]][2]
            step = _Step(before, way[2], turn)
            before.after.append(step)
            survivors[after] = (way[0], rank, step)
        self.survivors = survivors
        for step in left:
            while not step.after and step is not self.root:
                step.before.after.remove(step)
                step = step.before
        final = []
        while len(self.root.after) == 1:
            self.root = self.root.after[0]
            self.root.before = None
            final += self._edits(self.root.letters, self.root.turn)
        return final

    def close(self) -> list[tuple]:
        ends = [(cost + COST[INSERT] * len(_CLOSING[state]), rank, state) for state, (cost, rank, _) in self.survivors.items()]
        _, _, state = min(ends)
        step, path = self.survivors[state][2], []
        while step is not self.root:
            path.append(step)
            step = step.before
        final = [edit for step in reversed(path) for edit in self._edits(step.letters, step.turn)]
        return final + self._edits(_CLOSING[state], None)

    def _edits(self, letters: str, turn: tuple | None) -> list[tuple]:
        """Rows of turn, old role, role, text, fault and edit."""
        found = []
        for letter in letters:
            if letter == DELETE:
                found.append((turn[0], turn[1], None, turn[2], turn[3], letter))
                continue
            self.state = _STATES[turn[1][0]] if letter == KEEP else _NEXT[self.state]
            if letter == INSERT:
                found.append((None, None, _NAMES[self.state], "", None, letter))
            else:
                found.append((turn[0], turn[1], turn[1] if letter == KEEP else _NAMES[self.state], turn[2], turn[3], letter))
        return found


_EDITS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("old_role", pa.string()), ("role", pa.string()),
                    ("text", pa.string()), ("fault", pa.string()), ("edit", pa.string())])


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``turns`` (conv_id, turn, role, text).

    Returns a row for every turn and every inserted one: conv_id, turn, old_role, role
    (null if deleted), text, fault (blank, duplicate, truncated or null) and edit (K
    keeps, R gives another role, D deletes, I inserts). Rows of a conversation stand
    together and in order. Turns are read by ``turn``, null first, and equal ones by role
    and text. A null role or text counts as empty; a turn without conv_id is left out.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    shown = F.rtrim("text", F.lit(SPACES))
    same = Window.partitionBy("conv_id", "digest").orderBy("turn")
    fault = (F.when(shown == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "truncated"))
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), 256)
    # One shuffle serves both the search for duplicates and the reading in order.
    in_order = (rows.repartition("conv_id").withColumn("digest", F.unhex(said)).withColumn("fault", fault).drop("digest")
                .sortWithinPartitions("conv_id", "turn", "role", "text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, open_repair = None, Repair()
        for batch in batches:
            found = []
            for new, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if new != conv:
                    found += [(conv, *edit) for edit in open_repair.close()]
                    conv, open_repair = new, Repair()
                found += [(conv, *edit) for edit in open_repair.add(tuple(turn), turn[1][:1], turn[3])]
            yield edits(found)
        yield edits([(conv, *edit) for edit in open_repair.close()])

    def edits(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [()] * len(_EDITS)
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, _EDITS.types)], schema=_EDITS)

    return in_order.select("conv_id", "turn", "role", "text", "fault").mapInArrow(
        search, "conv_id long, turn long, old_role string, role string, text string, fault string, edit string")


class _Totals:
    """What the report says of one conversation, added up edit by edit."""

    def __init__(self, conv: int):
        self.conv, self.turns, self.least, self.last, self.initial = conv, 0, None, None, None
        self.faults, self.illegal, self.cost = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self.audit, self.text, self.empty = [], hashlib.sha256(), True

    def add(self, turn: int | None, old_role: str | None, role: str | None, text: str, fault: str | None, edit: str) -> None:
        self.audit.append(edit)
        self.cost += COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            initial = old_role[:1]
            self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.least = turn if self.least is None else self.least
        if edit != DELETE:
            self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.least + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


_REPORT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of every conversation that ``conversations`` (conv_id) lists.

    Counts missing turn numbers (``gaps``), turns by their first fault, and neighbours
    that may not follow each other (``illegal``). ``audit`` holds the letters of the
    edits, ``repaired_sha256`` the digest of the repaired turns as lines ``role:text``.
    A conversation without turns has zeros and an empty audit.
    """
    kinds = [pa.int64()] * 7 + [pa.string()] * 2

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            done = []
            for conv, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if totals is None or conv != totals.conv:
                    if totals is not None:
                        done.append(totals.row())
                    totals = _Totals(conv)
                totals.add(*edit)
            yield rows(done)
        if totals is not None:
            yield rows([totals.row()])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds)], names=_REPORT)

    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in _REPORT[1:7]]
    found = repair(turns).mapInArrow(add_up, ", ".join(f"{n} {'long' if i < 7 else 'string'}" for i, n in enumerate(_REPORT)))
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    return ids.join(found, "conv_id", "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
