"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then user and
assistant turns that alternate and end with the assistant's.  Blank and repeated
turns must go; other turns may be kept, given another role or deleted, and empty
turns may be inserted.

The state of a conversation so far is one of four: nothing yet, or the role that
spoke last.  What a turn may cost between each two states is a small min-plus
matrix.  Equal consecutive turns form a run, and the matrix of a run is a power of
its turn's, made from cached squares.  Costs are carried from the last run to the
first; then the edits are unrolled in order, halving each run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.batches import by_text_size

#: What each edit costs; leaving a turn that was cut off in the conversation costs CUT more.
KEEP, REROLE, DELETE, INSERT, CUT = 0, 1, 2, 5, 5

PLANS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
TURNS = "conv_id long, position long, role string, text string"

_BLANKS = " \t\n\x0b\f\r"
_START, _SYSTEM, _USER, _ASSISTANT = _STATES = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # the state after a turn that a new or changed role may add
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_KEPT = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_LEGAL = {"su", "ua", "au"}
_FAULTY = "x"  # symbol of a turn that must go; others are their role's initial, as a capital if the turn was cut off


def _times(a: tuple, b: tuple) -> tuple:
    return tuple(tuple(min(row[k] + b[k][j] for k in _STATES) for j in _STATES) for row in a)


def _costs(matrix: tuple, after: tuple) -> tuple:
    """Cheapest cost from each state, given the costs after the matrix's turns."""
    return tuple(min(cost + rest for cost, rest in zip(row, after)) for row in matrix)


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(initial, cost, next state) of what can be done with a turn, in alphabetical order."""
    yield "D", DELETE, state
    if symbol != _FAULTY:
        extra = CUT if symbol.isupper() else 0
        kept = _KEPT.get(symbol.lower(), {}).get(state)
        if kept is not None:
            yield "K", KEEP + extra, kept
        yield "R", REROLE + extra, _NEXT[state]


_inserted = tuple(tuple(0 if i == j else INSERT if _NEXT[i] == j else inf for j in _STATES) for i in _STATES)
_INSERTS = _times(_inserted, _times(_inserted, _inserted))
_END = _costs(_INSERTS, (0, inf, inf, 0))


@lru_cache(maxsize=None)
def _power(symbol: str, exponent: int) -> tuple:
    """The matrix of ``2 ** exponent`` equal turns, with insertions before each."""
    if exponent:
        return _times(_power(symbol, exponent - 1), _power(symbol, exponent - 1))
    edits = [{} for _ in _STATES]
    for state in _STATES:
        for _, cost, after in _edits(symbol, state):
            edits[state][after] = min(cost, edits[state].get(after, inf))
    return _times(_INSERTS, tuple(tuple(row.get(j, inf) for j in _STATES) for row in edits))


def _before(symbol: str, count: int, after: tuple) -> tuple:
    """Costs before ``count`` equal turns, given those after them."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            after = _costs(_power(symbol, exponent), after)
    return after


@lru_cache(maxsize=100_000)
def _unrolled(symbol: str, count: int, state: int, after: tuple) -> tuple[str, int]:
    """Initials of the cheapest edits of equal turns, the first in the alphabet, and the state they lead to."""
    if count > 1:
        half = count // 2
        middle = _before(symbol, half, after)
        first, state = _unrolled(symbol, count - half, state, _relative(middle))
        second, state = _unrolled(symbol, half, state, after)
        return first + second, state
    initials, before = "", _before(symbol, 1, after)
    while True:
        choices = [(initial, after[then] + cost, then) for initial, cost, then in _edits(symbol, state)]
        choices.append(("I", before[_NEXT[state]] + INSERT, _NEXT[state]))
        initial, _, then = min(choice for choice in choices if choice[1] == before[state])
        initials, state = initials + initial, then
        if initial != "I":
            return initials, state


def _relative(costs: tuple) -> tuple:
    """Costs less the least of them, so that equal choices meet in the cache."""
    least = min(costs)
    return tuple(cost - least for cost in costs)


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and initials of the edits that repair a conversation, given as (symbol, count) of equal turns."""
    after = [_END]
    for symbol, count in reversed(runs):
        after.append(_before(symbol, count, after[-1]))
    cost, state, initials = after.pop()[_START], _START, []
    for symbol, count in runs:
        found, state = _unrolled(symbol, count, state, _relative(after.pop()))
        initials.append(found)
    return cost, "".join(initials) + "I" * (_END[state] // INSERT)


def _ordered(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, digest``; missing roles and texts are one space."""
    role, text = (F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text"))
    return (conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
            .withColumn("digest", F.md5(F.concat_ws(":", F.length("role"), "role", "text"))))


def repair_plans(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.

    Turns are taken by ``turn``, missing numbers first and equal ones by content.
    ``gaps`` counts the numbers missing between the first and the last turn.  Each
    turn counts for its first fault: ``blank``, ``duplicate`` (role and text seen
    earlier) or ``truncated`` (doesn't end with a full stop, question or exclamation
    mark).  ``illegal`` counts neighbours whose roles may not follow each other.
    ``audit`` has one initial for each edit of the cheapest repair: (K)eep,
    (R)erole, (D)elete, (I)nsert; of equally cheap ones, the first in the alphabet.

    A missing role or text counts as one space, rows without a ``conv_id`` are one
    conversation, and an empty table gives an empty result.  Only digests of the
    texts are gathered by conversation, and they pass through a task in a stream.
    """
    copies = Window.partitionBy("conv_id", "digest").orderBy("turn")
    ending = F.substring(F.rtrim(F.col("text"), F.lit(_BLANKS)), -1, 1)
    fault = (F.when(F.col("ending") == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("ending").isin(".", "!", "?"), "truncated").otherwise(""))
    turns = (_ordered(conversations)
             .select("conv_id", "turn", "digest", F.substring("role", 1, 1).alias("initial"), ending.alias("ending"))
             .repartition("conv_id").withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault)
             .sortWithinPartitions("conv_id", "turn", "digest", "copy"))

    def planned(batches):
        conversation: _Conversation | None = None
        for batch in batches:
            done = []
            for conv_id, turn, initial, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
                if conversation is None or conversation.conv_id != conv_id:
                    if conversation:
                        done.append(conversation.plan())
                    conversation = _Conversation(conv_id)
                conversation.add(turn, initial, fault)
            yield from _batches(done, PLANS)
        if conversation:
            yield from _batches([conversation.plan()], PLANS)

    return turns.select("conv_id", "turn", "initial", "fault").mapInArrow(planned, PLANS)


class _Conversation:
    """What is known of a conversation while its turns pass by."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.first, self.last, self.numbers = conv_id, None, None, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
        self.illegal, self.initial, self.runs = 0, None, []

    def add(self, turn: int | None, initial: str, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        self.illegal += self.initial is not None and self.initial + initial not in _LEGAL
        self.faults[fault] += 1
        self.initial = initial
        known = initial if initial in _KEPT else "o"
        symbol = _FAULTY if fault in ("blank", "duplicate") else known.upper() if fault else known
        count = self.runs.pop()[1] if self.runs and self.runs[-1][0] == symbol else 0
        self.runs.append((symbol, count + 1))

    def plan(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        blank, duplicate, truncated, _ = self.faults.values()
        return self.conv_id, gaps, blank, duplicate, truncated, self.illegal, *cheapest_edits(self.runs)


def _batches(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    if rows:
        names, types = zip(*(field.split() for field in schema.split(", ")))
        columns = [pa.array(column, pa.string() if kind == "string" else pa.int64()) for column, kind in zip(zip(*rows), types)]
        yield pa.RecordBatch.from_arrays(columns, names=list(names))


def repaired(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the turns left after the edits of :func:`repair_plans`.

    Each conversation's turns lie together in one partition, in order of
    ``position``.  Conversations that lose all turns are left out.
    """
    edits = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.col("audit").alias("text"), F.lit("").alias("digest"), F.lit(0).alias("rank"))
    rows = (_ordered(conversations).withColumn("rank", F.lit(1)).unionByName(edits).repartition("conv_id")
            .sortWithinPartitions("conv_id", "rank", "turn", "digest").select("conv_id", "rank", "role", "text"))

    def edited(batches):
        conv_id, initials, at, state, position = None, "", 0, _START, 0

        def added(role: str | None = None, text: str = "") -> tuple:
            """The next turn; without a role, it is the one that must follow."""
            nonlocal state, position
            state = _NEXT[state] if role is None else _KEPT[role[0]][state]
            position += 1
            return conv_id, position - 1, role or _ROLES[state], text

        def insertions() -> list[tuple]:
            nonlocal at
            rows = []
            while initials[at:at + 1] == "I":
                rows.append(added())
                at += 1
            return rows

        for batch in by_text_size(batches, "text"):
            done = []
            for row_id, rank, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "rank", "role", "text"))):
                if rank == 0:
                    done += insertions()  # at the end of the conversation before
                    conv_id, initials, at, state, position = row_id, text, 0, _START, 0
                    continue
                done += insertions()
                edit, at = initials[at], at + 1
                if edit != "D":
                    done.append(added(role if edit == "K" else None, text))
            yield from _batches(done, TURNS)
        yield from _batches(insertions(), TURNS)

    return rows.mapInArrow(edited, TURNS)


def transcript_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's lines ``role:text``, for turns placed as by :func:`repaired`."""
    def hashed(batches):
        last, digest = None, None
        for batch in by_text_size(batches, "text"):
            done = []
            for conv_id, position, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    if digest:
                        done.append((last, digest.hexdigest()))
                    last, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield from _batches(done, "conv_id long, sha256 string")
        if digest:
            yield from _batches([(last, digest.hexdigest())], "conv_id long, sha256 string")

    return turns.mapInArrow(hashed, "conv_id long, sha256 string")
