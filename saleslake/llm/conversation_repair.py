"""Repair the structure of conversations with the cheapest edits, and report what was wrong.

A sound conversation is empty or has an optional system turn and then user and assistant turns in
pairs.  Blank turns and those that repeat an earlier one must go.  What else to delete, keep, give
another role or insert is the cheapest way through a machine of four states: at the start, after
system, after user, after assistant.

The way is found by Hirschberg's division: costs run forward from the start and backward from the
end, meet in the middle of the conversation, and each half is solved by itself between the states
that it is known to pass.  No table of all states is ever held, and a turn takes one byte of
memory.  Of equally cheap repairs the one whose audit, the initials of its
edits, comes first in ASCII order is taken.  The forward costs carry the order of their audits for that.

Texts are not needed to find the edits.  They are moved once, to apply them, and pass through a
task in order, so that no conversation has to fit into memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.llm.text import BLANKS

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STATES = range(4)
ADDED = [AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER]  # the state after a turn that fits each state
ROLES = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
ENDINGS = ["", INSERT * 2, INSERT, ""]  # what completes a conversation that stops in each state

# A turn as one byte: the place of its role's initial in "sua", 3 for others, and 4 times its first fault.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
FITS = {(0, START): AFTER_SYSTEM, (1, START): AFTER_USER, (1, AFTER_SYSTEM): AFTER_USER, (1, AFTER_ASSISTANT): AFTER_USER, (2, AFTER_USER): AFTER_ASSISTANT}
LEGAL_PAIRS = {(0, 1), (1, 2), (2, 1)}
UNREACHED = (1 << 60, 0)


def _ways(turn: int) -> list[list[tuple[int, int, str]]]:
    """For each state before a turn, the ways over it: (state after it, cost, edits), the best for each state."""
    role, fault = turn % 4, turn // 4
    ways = []
    for state in STATES:
        best, now = {}, state
        for inserts in range(3):
            edits = [(DELETE, DELETE_COST, now)]
            if fault in (SOUND, TRUNCATED):
                extra = TRUNCATED_COST if fault == TRUNCATED else 0
                edits.append((REROLE, REROLE_COST + extra, ADDED[now]))
                if (role, now) in FITS:
                    edits.append((KEEP, extra, FITS[role, now]))
            for edit, cost, after in edits:
                way = (cost + inserts * INSERT_COST, INSERT * inserts + edit)
                best[after] = min(best.get(after, way), way)
            now = ADDED[now]
        ways.append([(after, *way) for after, way in best.items()])
    return ways


WAYS = [_ways(turn) for turn in range(16)]


def _forward(turns: bytes, state: int) -> list[tuple[int, int]]:
    """For each state, the least cost of reaching it over all turns, and the rank of its audit among the four."""
    reached = [UNREACHED] * 4
    reached[state] = (0, 0)
    for turn in turns:
        best = {}
        for before in STATES:
            so_far, rank = reached[before]
            if so_far < UNREACHED[0]:
                for after, cost, edits in WAYS[turn][before]:
                    way = (so_far + cost, rank, edits)
                    if after not in best or way < best[after]:
                        best[after] = way
        order = sorted({way[1:] for way in best.values()})
        reached = [(best[s][0], order.index(best[s][1:])) if s in best else UNREACHED for s in STATES]
    return reached


def _backward(turns: bytes, state: int) -> list[int]:
    """For each state, the least cost of going from it over all turns to `state`."""
    left = [UNREACHED[0]] * 4
    left[state] = 0
    for turn in reversed(turns):
        left = [min(left[after] + cost for after, cost, _ in ways) for ways in WAYS[turn]]
    return left


def _between(turns: bytes, first: int, last: int) -> str:
    """The audit of the best way over some turns from one state to another."""
    if len(turns) == 1:
        return next(edits for after, _, edits in WAYS[turns[0]][first] if after == last)
    half = len(turns) // 2
    reached, left = _forward(turns[:half], first), _backward(turns[half:], last)
    crossing = min(STATES, key=lambda state: (reached[state][0] + left[state], reached[state][1]))
    return _between(turns[:half], first, crossing) + _between(turns[half:], crossing, last)


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The cost and the audit of the best repair."""
    if not turns:
        return 0, ""
    reached = _forward(turns, START)
    total = [cost + INSERT_COST * len(ending) for (cost, _), ending in zip(reached, ENDINGS)]
    last = min(STATES, key=lambda s: (total[s], reached[s][1]))
    return total[last], _between(turns, START, last) + ENDINGS[last]


_short_edits = lru_cache(maxsize=1 << 16)(cheapest_edits)  # most conversations are short and alike


ORDER = ["turn", "role", "text_key"]


def _turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
    return rows.withColumn("text_key", F.xxhash64("text"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """The rows of each conversation, one after the other."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of a few megabytes; the last column is a string."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += len(row[-1]) + 100
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)
            some, size = [], 0
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _report(turns: bytes, gaps: int) -> tuple:
    faults = [sum(turn // 4 == fault for turn in turns) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    illegal = sum((a % 4, b % 4) not in LEGAL_PAIRS for a, b in zip(turns, turns[1:]))
    return gaps, *faults, illegal, *(_short_edits if len(turns) <= 16 else cheapest_edits)(turns)


def diagnose(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, text): its faults and the best repair.

    gaps: turn numbers missing between the first and the last; blank, duplicate, truncated: turns
    by their first fault (no text, role and text seen earlier, no end mark last); illegal:
    neighbouring turns whose roles may not follow each other; cost and audit of the repair.

    Turns stand by number, null first, those with the same number by role and then in a fixed
    order.  A null role or text counts as empty, a null conv_id as a conversation.  Repeated rows
    are repeated turns.  Ids in `conversations` without any turn get zeros and an empty audit.
    Other columns are not carried.
    """
    text = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(text == "", BLANK).when(F.right(text, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = _turns(turns).select("conv_id", *ORDER, role.alias("role_kind"), fault.alias("fault"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "role", "text_key").orderBy("turn")  # needs no shuffle of its own
    repeated = (F.row_number().over(same) > 1) & (F.col("fault") != BLANK)
    rows = rows.repartition("conv_id").withColumn("fault", F.when(repeated, DUPLICATE).otherwise(F.col("fault")))
    rows = rows.sortWithinPartitions("conv_id", *ORDER).select("conv_id", "turn", (4 * F.col("fault") + F.col("role_kind")).alias("byte"))
    schema = pa.schema([*[(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, own in _conversations(batches):
            turns, first, latest, distinct = bytearray(), None, None, 0
            for _, turn, byte in own:
                if byte is not None:
                    turns.append(byte)
                if turn is not None and turn != latest:
                    first, latest, distinct = turn if first is None else first, turn, distinct + 1
            yield conv_id, *_report(bytes(turns), latest - first + 1 - distinct if distinct else 0)

    return rows.mapInArrow(lambda batches: _batches(reports(batches), schema), "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")


def apply_edits(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired conversations, (conv_id, place, role, text), from the turns and what `diagnose` said of them.

    Inserted turns have an empty text.  The turns of a conversation come in one partition and in
    order; one that is repaired to nothing has none.
    """
    rows = _turns(turns).unionByName(reports.select(F.col("conv_id"), "audit"), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER).select("conv_id", "audit", "role", "text")
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edited(audit: str, own: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        state = START
        for edit in audit:
            role, text = (None, "") if edit == INSERT else next(own)[2:]
            if edit == DELETE:
                continue
            state = FITS["sua".index(role[0]), state] if edit == KEEP else ADDED[state]
            yield (role if edit == KEEP else ROLES[state]), text

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, own in _conversations(batches):
            for place, (role, text) in enumerate(edited(next(own)[1], own)):
                yield conv_id, place, role, text

    return rows.mapInArrow(lambda batches: _batches(repaired(batches), schema), "conv_id bigint, place bigint, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation that `apply_edits` returned, as lines of role:text."""
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, own in _conversations(batches):
            digest = hashlib.sha256()
            for _, place, role, text in own:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return repaired.mapInArrow(lambda batches: _batches(hashed(batches), schema), "conv_id bigint, sha256 string")
