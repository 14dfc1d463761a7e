"""Repair conversations whose turns were lost, repeated, emptied or given the wrong role.

A sound conversation may open with a system turn; after it, user and assistant take turns, ending
with the assistant.  Generalised LR parsing follows all ways to read a damaged conversation at
once: each turn may be kept, given the role that fits, or deleted, and missing turns may be
inserted, at a price.  Ways that reach the same point of the grammar become one: the cheapest, and
of equally cheap ones the one whose edits come first in the alphabet.  What all ways have in
common is final, so memory doesn't grow with a conversation's texts.

Edits are written as letters: K keep, R change the role, D delete, I insert.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablekit.llm.batches import use_small_batches

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 2, 3, 2, 1
BLANKS = " \t\n\x0b\x0c\r"
# The grammar (s?(ua)+)? by role initials: for every state, the initials that may follow and where they lead.
GRAMMAR = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"}, "assistant": {"u": "user"}}
ENDS = ("start", "assistant")
# The role of a turn that is inserted or changed in each state.
FITTING = {"start": "user", "system": "user", "user": "assistant", "assistant": "user"}
IN_ORDER = ("su", "ua", "au")
SETTLE_EVERY = 256

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Repair:
    """Reads the turns of one conversation in order and hands on those of the repaired one."""

    def __init__(self, hand_on: Callable[[str, str, str], None]):
        self.hand_on = hand_on
        self.tops = {"start": (0, "")}  # state: (cost, edits that are not final)
        self._insert()
        self.waiting: list[tuple[str, str]] = []
        self.state, self.edits = "start", []

    def read(self, role: str, text: str, unusable: bool, cut_short: bool) -> None:
        """Take the next turn; unusable ones must be deleted, the others cost more if cut short."""
        self.waiting.append((role, text))
        before, self.tops = self.tops, {}
        for state, (cost, edits) in before.items():
            self._reach(state, cost + DELETE, edits + "D")
            if not unusable:
                cost += CUT_SHORT * cut_short
                self._reach(FITTING[state], cost + REROLE, edits + "R")
                if role[:1] in GRAMMAR[state]:
                    self._reach(GRAMMAR[state][role[:1]], cost + KEEP, edits + "K")
        self._insert()
        if len(self.waiting) >= SETTLE_EVERY:
            self._settle(commonprefix([edits for _, edits in self.tops.values()]))

    def finish(self) -> tuple[int, str]:
        """The cost and all edits."""
        cost, edits = min(self.tops[state] for state in ENDS if state in self.tops)
        self._settle(edits)
        return cost, "".join(self.edits)

    def _reach(self, state: str, cost: int, edits: str) -> None:
        self.tops[state] = min(self.tops.get(state, (cost, edits)), (cost, edits))

    def _insert(self) -> None:
        # More than two insertions in a row only come back to a state.
        for _ in range(2):
            for state, (cost, edits) in list(self.tops.items()):
                self._reach(FITTING[state], cost + INSERT, edits + "I")

    def _settle(self, final: str) -> None:
        """Carry out edits that all ways share."""
        turns = iter(self.waiting)
        for edit in final:
            role, text = (FITTING[self.state], "") if edit == "I" else next(turns)
            if edit == "R":
                role = FITTING[self.state]
            if edit != "D":
                self.state = GRAMMAR[self.state][role[:1]]
                self.hand_on(edit, role, text)
        self.waiting = list(turns)
        self.edits.append(final)
        self.tops = {state: (cost, edits[len(final) :]) for state, (cost, edits) in self.tops.items()}


class Report:
    """Counts the faults of one conversation while it is repaired."""

    def __init__(self, hand_on: Callable[[str, str, str], None]):
        self.repair = Repair(hand_on)
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = None
        self.before = ""

    def read(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        words = text.strip(BLANKS)
        blank, duplicate = not words, bool(words) and seen
        truncated = not blank and not duplicate and words[-1] not in ".!?"
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        if self.repair.edits or self.repair.waiting:
            self.illegal += self.before + role[:1] not in IN_ORDER
        self.before = role[:1]
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.last
            self.last = turn
        self.repair.read(role, text, blank or duplicate, truncated)

    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.turns


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation in one task, by turn, with a mark on turns that repeat an earlier one."""
    use_small_batches(turns.sparkSession)
    text = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text")).repartition("conv_id")
    said = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return rows.withColumn("seen", F.row_number().over(said) > 1).sortWithinPartitions("conv_id", "turn", "role", "text", "seen")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _reports(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    done: list[tuple] = []
    report = conversation = None

    def finished() -> tuple:
        cost, audit = report.repair.finish()
        return (conversation, report.gaps(), report.blank, report.duplicate, report.truncated, report.illegal, cost, audit, digest.hexdigest())

    for conv_id, *turn in _rows(batches):
        if report is None or conv_id != conversation:
            if report is not None:
                done.append(finished())
            conversation, digest, opening = conv_id, hashlib.sha256(), iter([""])
            report = Report(lambda _, role, text, d=digest, o=opening: d.update(f"{next(o, chr(10))}{role}:{text}".encode()))
        report.read(*turn)
        if len(done) >= 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
            done = []
    if report is not None:
        done.append(finished())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)


def _turns(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    repair = conversation = None
    position = 0

    def hand_on(edit: str, role: str, text: str) -> None:
        nonlocal position
        out.append((conversation, position, edit, role, text))
        position += 1

    for conv_id, *turn in _rows(batches):
        if repair is None or conv_id != conversation:
            if repair is not None:
                repair.repair.finish()
            conversation, position = conv_id, 0
            repair = Report(hand_on)
        repair.read(*turn)
        if len(out) >= 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
            out.clear()
    if repair is not None:
        repair.repair.finish()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)


def _mapped(turns: DataFrame, make: Callable, columns: str) -> DataFrame:
    rows = _in_order(turns)
    id_type = rows.schema["conv_id"].dataType.simpleString()
    made = StructType.fromDDL(f"conv_id {id_type}, {columns}")
    schema = to_arrow_schema(made)
    return rows.mapInArrow(lambda batches: make(batches, schema), made)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position (from 0), edit (K, R or I), role
    and text.  Takes the same rows as ``repair_reports``."""
    return _mapped(turns, _turns, "position long, edit string, role string, text string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are read by
    number (NULL first), and those of one number by role and text.  A NULL role or text counts as a
    blank.  Columns: gaps (turn numbers missing between the first and the last), blank, duplicate
    and truncated (turns by their first fault), illegal (neighbouring roles out of order), cost and
    audit (the edits) of the repair, and repaired_sha256 (of the repaired turns as role:text, a line
    each).  A conversation is read by one task, turn by turn.  No rows give no conversations.
    """
    return _mapped(turns, _reports, REPORT)
