"""Repairing the structure of conversations at the least cost.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. Damaged ones are edited: a row is
kept (K), given another role (R) or deleted (D), and empty turns are inserted (I).

Rows are dealt out by conversation and sorted by turn, so one task reads a
conversation from start to end, whatever its length. The least cost up to each
row follows from that of the row before: all that is carried on is a cost for
each of four places in the pattern. For the edits themselves one number a row is
remembered, in compressed blocks, and texts aren't held at all: they pass by in a
second stream, which follows the edits found in the first.
"""

from __future__ import annotations

import hashlib
import zlib
from array import array
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.session import materialize, ship_functions

SPACE = " \t\n\v\f\r"
RETYPE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# Places in the pattern: at the start, after the system turn, after a user, after an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT}
# The place that a turn with the next role in line leads to.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
# Turns to insert so that a conversation may end.
_TO_END = (0, 2, 1, 0)

# Rows whose edits are remembered before they are compressed.
_BLOCK_ROWS = 65_536

FAULTS = ("", "blank", "duplicate", "truncated")


class Steps:
    """From the best edits up to one row to those up to the next, for each place that they may lead to.

    A state maps places to their cost above the cheapest and to their rank: places
    in the order of their edits as strings, which decides between equal costs. No
    such string begins with another, since each ends with the edit of the same row.
    Few different states occur, so each step is worked out once in a task.
    """

    START = ((_START, 0, 0),)

    def __init__(self):
        self.known: dict[tuple, tuple] = {}
        self.edits: dict[tuple, int] = {}

    def __call__(self, state: tuple, initial: str, fault: str) -> tuple[tuple, int, int]:
        """The state after a row, what all costs grew by, and the number of the edits that led there."""
        key = (state, initial, fault)
        if key not in self.known:
            self.known[key] = self._step(*key)
        return self.known[key]

    def _step(self, state, initial, fault):
        best: dict[int, tuple] = {}
        for place, cost, rank in state:
            at = place
            for inserted in range(3):
                options = [("D", at, DELETE)]
                if fault not in ("blank", "duplicate"):
                    more = TRUNCATED * (fault == "truncated")
                    options.append(("R", _NEXT[at], RETYPE + more))
                    if (at, initial) in _KEPT:
                        options.append(("K", _KEPT[at, initial], more))
                for edit, to, price in options:
                    found = (cost + INSERT * inserted + price, rank, "I" * inserted + edit, place)
                    best[to] = min(best.get(to, found), found)
                at = _NEXT[at]
        least = min(found[0] for found in best.values())
        order = sorted(best, key=lambda to: best[to][1:3])
        after = tuple((to, best[to][0] - least, order.index(to)) for to in sorted(best))
        edits = tuple(best[to][:1:-1] if to in best else None for to in range(4))
        return after, least, self.edits.setdefault(edits, len(self.edits))


class Repair:
    """The cheapest repair of one conversation whose rows come one after another."""

    def __init__(self, steps: Steps):
        self.steps, self.state, self.cost = steps, Steps.START, 0
        self.recent, self.blocks = array("I"), []

    def add(self, initial: str, fault: str = "") -> None:
        self.state, more, edits = self.steps(self.state, initial, fault)
        self.cost += more
        self.recent.append(edits)
        if len(self.recent) == _BLOCK_ROWS:
            self._compress()

    def _compress(self) -> None:
        self.blocks.append(zlib.compress(self.recent.tobytes(), 1))
        self.recent = array("I")

    def result(self) -> tuple[int, str]:
        """The cost and the initials of all edits, the ASCII-least string among the cheapest."""
        cost, _, place = min((cost + INSERT * _TO_END[place], rank, place) for place, cost, rank in self.state)
        parts, edits = ["I" * _TO_END[place]], list(self.steps.edits)
        self._compress()
        while self.blocks:
            for number in reversed(array("I", zlib.decompress(self.blocks.pop()))):
                place, part = edits[number][place]
                parts.append(part)
        return self.cost + cost, "".join(reversed(parts))


def _prepared(turns: DataFrame) -> DataFrame:
    """Typed rows with their first fault and ``copy``, the number of equal rows before them."""
    text, role = F.col("text"), F.coalesce("role", F.lit(""))
    end = F.rtrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    # A conversation's rows are dealt out by what they say, so a giant one isn't in one task here.
    same = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    return rows.withColumn("copy", same - 1).select(
        "*", F.when(end == "", 1).when(F.col("copy") > 0, 2).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), 3)
        .otherwise(0).alias("fault"), F.left(role, F.lit(1)).alias("initial"))


_ORDER = ["conv_id", "kind", "turn", "role", "tie", "copy"]


def _streamed(rows: DataFrame) -> DataFrame:
    """Each conversation in one task, its rows by turn (null first); rows of one turn by role and text."""
    return rows.repartition("conv_id").sortWithinPartitions(*_ORDER)


def _conversations(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    """(conv_id, rows of that conversation), which must be read in turn; no batch is held longer than needed."""
    rows = (row for b in batches for row in zip(*[b.column(c).to_pylist() for c in columns], strict=True))
    return groupby(rows, itemgetter(0))


_SOUND = {"su", "ua", "au"}
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_REPAIRS = "conv_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", audit string"


def _repair(batches):
    steps = Steps()
    for conv_id, rows in _conversations(batches, ["conv_id", "turn", "initial", "fault"]):
        repair, counts, illegal = Repair(steps), [0] * len(FAULTS), 0
        first = last = before = None
        distinct = 0
        for _, turn, initial, fault in rows:
            if fault is None:
                continue
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            counts[fault] += 1
            illegal += before is not None and before + initial not in _SOUND
            before = initial
            repair.add(initial, FAULTS[fault])
        cost, audit = repair.result()
        gaps = 0 if first is None else last - first + 1 - distinct
        values = [conv_id, gaps, *counts[1:], illegal, cost]
        yield pa.RecordBatch.from_arrays([*[pa.array([v], pa.int64()) for v in values], pa.array([audit], pa.string())],
                                         names=["conv_id", *_COUNTS, "audit"])


def _found(prepared: DataFrame, conversations: DataFrame | None) -> DataFrame:
    # Texts stay where they are; only a hash comes along to order rows of one turn.
    rows = prepared.select("conv_id", F.lit(1).alias("kind"), "turn", "role", F.xxhash64("text").alias("tie"), "copy", "initial", "fault")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("kind")).distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)
    return _streamed(rows).mapInArrow(_repair, _REPAIRS)


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A row's
    first fault counts: blank (no text but white space), duplicate (role and text
    seen earlier), truncated (doesn't end in ``.``, ``!`` or ``?``). Blank and
    duplicate rows must be deleted, at 4; another role or an inserted turn costs 3;
    leaving a truncated row adds 3.

    Returns conv_id, gaps (turn numbers missing between the first and last), blank,
    duplicate, truncated, illegal (neighbouring roles that may not follow each
    other), cost and audit, the initials of all edits in order. Among repairs of
    equal cost the ASCII-least audit is taken. Rows without a turn come first; rows
    without a conv_id form one conversation; a missing role fits nowhere. Ids in
    ``conversations`` that have no turns get a row of zeros and an empty audit.
    """
    ship_functions()
    return _found(_prepared(turns), conversations)


def _edited(audit: str, rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns that are left of ``rows`` (conv_id, role, text, ...) after the edits."""
    roles, last = ("user", "assistant"), 1
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(rows)[1:3]
        if edit in "IR":
            last = 1 - last
            role = roles[last]
        elif edit == "K" and role[0] != "s":
            last = 1 - last
        if edit != "D":
            yield role, text


def _apply(batches):
    for conv_id, rows in _conversations(batches, ["conv_id", "role", "text", "audit"]):
        turns, at = _edited(next(rows)[-1], rows), 0
        while part := list(islice(turns, 1000)):
            yield pa.RecordBatch.from_arrays([
                pa.array([conv_id] * len(part), pa.int64()), pa.array(range(at, at + len(part)), pa.int64()),
                pa.array([role for role, _ in part], pa.string()), pa.array([text for _, text in part], pa.string()),
            ], names=["conv_id", "turn", "role", "text"])
            at += len(part)


def _digest(batches):
    for conv_id, rows in _conversations(batches, ["conv_id", "role", "text", "audit", *_COUNTS]):
        _, _, _, audit, *counts = next(rows)
        digest, between = hashlib.sha256(), b""
        for role, text in _edited(audit, rows):
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        yield pa.RecordBatch.from_arrays(
            [*[pa.array([v], pa.int64()) for v in (conv_id, *counts)],
             pa.array([audit], pa.string()), pa.array([digest.hexdigest()], pa.string())],
            names=["conv_id", *_COUNTS, "audit", "repaired_sha256"])


def _followed(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation's repair, then its rows, in the order in which the repair was found."""
    ship_functions()
    prepared = materialize(_prepared(turns), "turns")
    found = _found(prepared, conversations).withColumn("kind", F.lit(0))
    rows = prepared.select("conv_id", F.lit(1).alias("kind"), "turn", "role", F.xxhash64("text").alias("tie"), "copy", "text")
    return _streamed(rows.unionByName(found, allowMissingColumns=True))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns after each conversation's cheapest repair: conv_id, turn (from 0), role, text."""
    return _followed(turns, None).mapInArrow(_apply, "conv_id long, turn long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """:func:`conversation_repairs` with the SHA-256 of each repaired conversation.

    It covers ``role:text`` of every repaired turn, joined by line ends.
    """
    return _followed(turns, conversations).mapInArrow(_digest, f"{_REPAIRS}, repaired_sha256 string")
