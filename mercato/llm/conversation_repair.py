"""Repair the structure of conversations with the fewest, cheapest edits.

A sound conversation has an optional system turn and then user and assistant
turns by turns, or no turns at all. Each turn can be kept, given another role or
deleted, and empty turns can be inserted. Blank and repeated turns are deleted.

The turns of a conversation are brought to one task and sorted, and both passes over
them carry a few numbers from one Arrow batch to the next, so a conversation
of any length takes the same memory:

1. from the last turn to the first, finding what the cheapest repair of all later
   turns costs in each state. The best edits in each state go into one byte per turn,
   a column that Spark's sort spills like any other;
2. from the first turn to the last, following those bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.text import blocks

WHITE = " \t\n\x0b\f\r"
# What has been said so far: nothing, a system turn, a user turn last, an assistant turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state that a user or assistant turn, whichever is due, leads to.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
NO_WAY = 1 << 40
# Costs behind the last turn: a user turn needs an answer, and a system turn needs both.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)


def kept_state(state: int, initial: str) -> int | None:
    """Where a turn whose role has this first letter leads to, or None if it is not due."""
    if initial == "s":
        return SYSTEM if state == START else None
    due = DUE[state]
    return due if initial == ROLES[due][0] else None


def cheapest_edits(fault: str, initial: str, later: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs from this turn on, by state, and the first edit to make in each state, in two bits each.

    ``later`` has the costs from the next turn on. Of equally cheap edits the one
    whose letter comes first is taken, which gives the least sequence of letters.
    """
    extra = TRUNCATED_COST if fault == "truncated" else 0
    options = []
    for state in range(4):
        found = {DELETE: DELETE_COST + later[state]}
        if fault not in ("blank", "duplicate"):
            kept = kept_state(state, initial)
            found[KEEP] = NO_WAY if kept is None else extra + later[kept]
            found[REROLE] = REROLE_COST + extra + later[DUE[state]]
        options.append(found)
    handled = [min(found.values()) for found in options]
    # After one insertion the turn itself is handled, or another turn is inserted first; three never pay.
    once = [min(handled[s], INSERT_COST + handled[DUE[s]]) for s in range(4)]
    costs = tuple(min(handled[s], INSERT_COST + once[DUE[s]]) for s in range(4))
    edits = 0
    for state, found in enumerate(options):
        found[INSERT] = INSERT_COST + costs[DUE[state]]
        edits |= min(e for e, cost in found.items() if cost == costs[state]) << 2 * state
    return costs, edits


def _faults(text: Column, copy: Column) -> Column:
    """The first fault of each turn: ``blank``, ``duplicate``, ``truncated`` or none (empty)."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return (F.when(trimmed == "", "blank").when(copy > 1, "duplicate")
            .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))


def _with_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First pass, over turns from last to first: add the column ``edits``."""
    current, costs, known = None, AT_END, {}
    for batch in batches:
        edits = np.empty(batch.num_rows, np.int16)
        columns = (batch.column(name).to_pylist() for name in ("conv_id", "fault", "initial"))
        for row, (conv_id, fault, initial) in enumerate(zip(*columns)):
            if conv_id != current:
                current, costs = conv_id, AT_END
            least = min(costs)
            # Only differences between the states' costs matter, and few different ones occur.
            step = fault, initial if initial in ("s", "u", "a") else "", *(c - least for c in costs)
            if step not in known:
                known[step] = cheapest_edits(step[0], step[1], step[2:])
            costs, edits[row] = known[step]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits)], [*batch.schema.names, "edits"])


class Repair:
    """Second pass over one conversation: follows the edits and gathers figures."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.state, self.cost, self.audit = conv_id, START, 0, []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.initial = 0, None
        self.first_turn = self.last_turn = None
        self.turns, self.digest = 0, hashlib.sha256()

    def _say(self, edit: int, state: int, role: str, text: str, turn: int | None) -> tuple:
        self.digest.update(f"{'' if self.state == START else chr(10)}{role}:{text}".encode())
        self.state = state
        return self._note(edit, role, text, turn)

    def _note(self, edit: int, role: str | None, text: str | None, turn: int | None) -> tuple:
        self.audit.append(LETTERS[edit])
        return self.conv_id, len(self.audit), LETTERS[edit], role, text, turn

    def add(self, turn: int | None, role: str, text: str, fault: str, initial: str, edits: int) -> Iterator[tuple]:
        """The edits up to and including the next turn's own: (conversation, step, edit, role, text, turn)."""
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        if fault:
            self.faults[fault] += 1
        while (edit := edits >> 2 * self.state & 3) == INSERT:
            yield self._insert()
        if edit == DELETE:
            self.cost += DELETE_COST
            yield self._note(edit, None, None, turn)
            return
        self.cost += TRUNCATED_COST * (fault == "truncated") + REROLE_COST * (edit == REROLE)
        state = kept_state(self.state, initial) if edit == KEEP else DUE[self.state]
        yield self._say(edit, state, role if edit == KEEP else ROLES[state], text, turn)

    def _insert(self) -> tuple:
        self.cost += INSERT_COST
        state = DUE[self.state]
        return self._say(INSERT, state, ROLES[state], "", None)

    def end(self) -> Iterator[tuple]:
        """The turns to insert behind the last one."""
        while AT_END[self.state]:
            yield self._insert()

    def report(self) -> tuple:
        """The conversation's row of ``repair_reports``."""
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _second_pass(turns: DataFrame, names: tuple[str, str, str, str], columns: str,
                 rows: Callable[[Repair, Iterable[tuple] | None], Iterable[tuple]]) -> DataFrame:
    """Both passes. ``rows`` turns a conversation's edits, or None at its end, into rows with the given ``columns``."""
    conv_id, turn, role, text = names
    said = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("bigint").alias("turn"),
                        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    # One shuffle: the window and both sorts stay within the partitions it makes.
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    order = ("turn", "role", "text", "copy")
    checked = (said.repartition("conv_id").withColumn("copy", F.row_number().over(copies))
               .withColumns({"fault": _faults(F.col("text"), F.col("copy")), "initial": F.substring("role", 1, 1)})
               .sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), *(F.desc(c) for c in order[1:])))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in checked.schema)
    ready = checked.mapInArrow(_with_edits, f"{fields}, edits smallint").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), *order[1:])

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, kind = None, None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for block in blocks([batch], batch.schema.get_field_index("text")):
                found = []
                values = (block.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "initial", "edits"))
                for key, *values in zip(*values):
                    if repair is None or repair.conv_id != key:
                        if repair is not None:
                            found.extend(rows(repair, None))
                        repair = Repair(key)
                    found.extend(rows(repair, repair.add(*values)))
                yield _batch(found, kind)
        if repair is not None:
            yield _batch(list(rows(repair, None)), kind)

    schema = f"conv_id {turns.schema[conv_id].dataType.simpleString()}, {columns}"
    types = {"bigint": pa.int64(), "string": pa.string()}
    kinds = [c.split() for c in columns.split(", ")]

    def _batch(found: list[tuple], key: pa.DataType) -> pa.RecordBatch:
        whole = pa.schema([("conv_id", key), *((name, types[kind]) for name, kind in kinds)])
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], f.type) for i, f in enumerate(whole)], schema=whole)

    return ready.mapInArrow(follow, schema)


def repaired_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """All edits in order: ``conv_id``, ``step`` (from 1), ``edit``, ``role``, ``text`` and the ``turn`` it came from.

    ``edit`` is K (kept), R (given another role), I (inserted, without a turn) or D
    (deleted, without role and text). The rows that are not deleted are the
    repaired conversation.

    Turns follow ``turn``, null first; equal numbers follow role and text. A null
    role or text counts as one space, so a null text is blank. A row equal in role
    and text to an earlier one of its conversation is a duplicate. All rows with a null
    ``conv_id`` are one conversation. Other columns are ignored, and an empty table
    gives an empty one.
    """
    return _second_pass(turns, (conv_id, turn, role, text), "step bigint, edit string, role string, text string, turn bigint",
                        lambda repair, edits: repair.end() if edits is None else edits)


def repair_reports(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and what the repair by ``repaired_turns`` costs and gives.

    ``gaps`` counts the missing numbers between its least and greatest turn, ``blank``,
    ``duplicate`` and ``truncated`` the turns by their first fault, and ``illegal`` the
    neighbours whose roles cannot follow each other. ``audit`` has the edits' letters,
    and ``repaired_sha256`` is the digest of the repaired turns as lines ``role:text``.
    """

    def rows(repair: Repair, edits: Iterable[tuple] | None) -> Iterable[tuple]:
        for _ in repair.end() if edits is None else edits:
            pass
        return [repair.report()] if edits is None else []

    counts = ", ".join(f"{c} bigint" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return _second_pass(turns, (conv_id, turn, role, text), f"{counts}, audit string, repaired_sha256 string", rows)
