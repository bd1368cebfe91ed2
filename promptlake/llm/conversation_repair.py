"""Repair of damaged chat conversations at the least cost.

A sound conversation alternates between user and assistant, ends with the
assistant, and may open with one system turn.  Four edits lead there: keep a
turn, give it the role that is due, delete it, or insert an empty turn.

The costs form a graph.  A node is a turn together with the role last seen,
and an arc is one edit, named by its letter.  A pass from the last turn to the
first gives every node its least cost to the end, which leaves only the arcs
of cheapest repairs.  Among those, the repair whose letters come first in
ASCII order wins.  Nodes are ranked by their next letter, then by the next
two, four and so on, each time from the ranks and pointers of the length
before.  The ranks choose every node's arc, and the doubled pointers lay out
the path.

A task reads sorted turns as a stream.  Of a whole conversation it holds one
byte per turn and the letters of its edits, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlake.llm.columns import text_or_empty
from promptlake.runtime import fresh_dir, write_and_read

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
# Role last seen: none yet, system, user, assistant.  A user is due after all but a user.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
ROLE_STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
# The cheapest way to end after the last turn, by the role last seen.
END_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)
NEVER = 1 << 60
LETTERS = "DIKR"
# Turns whose nodes are held at once.
STRETCH_TURNS = 1 << 14

ASCII_SPACE = r"\x20\x09-\x0D"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def turn_arcs(code: int, seen: int) -> Iterator[tuple[int, int, int]]:
    """The edits of one turn when the role `seen` came last: letter number, cost, role seen next."""
    role, fault = code & 3, code >> 2
    yield 0, DELETE_COST, seen
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if role == DUE[seen] or (role == SYSTEM and seen == START):
            yield 2, extra, role
        yield 3, REROLE_COST + extra, DUE[seen]


def costs_before(codes: bytes, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Least cost to the end before every turn, by the role last seen, and `after` the last turn."""
    table = [tuple(after)]
    for code in reversed(codes):
        below = table[-1]
        cost = [min(c + below[to] for _, c, to in turn_arcs(code, seen)) for seen in range(4)]
        user, assistant = cost[USER], cost[ASSISTANT]
        cost[USER] = min(user, assistant + INSERT_COST)
        cost[ASSISTANT] = min(assistant, user + INSERT_COST)
        cost[START] = min(cost[START], cost[USER] + INSERT_COST)
        cost[SYSTEM] = min(cost[SYSTEM], cost[USER] + INSERT_COST)
        table.append(tuple(cost))
    return table[::-1]


def least_path(arcs: list[tuple[int, int, int]], nodes: int, start: int) -> list[tuple[int, int]]:
    """The (letter, node reached) steps from `start` whose letters come first in order.

    `arcs` are (node, letter, next node).  Nodes without an arc end a path,
    and an ended path comes before its continuations.
    """
    source, letter, target = np.array(arcs, np.int64).reshape(-1, 3).T
    # Node `nodes` stands for "ended": it has the least rank and points to itself.
    rank, jump = np.zeros(nodes + 1, np.int64), np.full(nodes + 1, nodes)
    order = np.lexsort((letter, source))
    firsts = order[np.unique(source[order], return_index=True)[1]]
    rank[source[firsts]], jump[source[firsts]] = letter[firsts] + 1, target[firsts]
    jumps = [jump]
    while (jump != nodes).any():
        rank = np.unique(rank * (nodes + len(LETTERS) + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
        jumps.append(jump)
    order = np.lexsort((rank[target], letter, source))
    firsts = order[np.unique(source[order], return_index=True)[1]]
    chosen = np.full(nodes + 1, -1)
    chosen[source[firsts]] = letter[firsts]
    path, step = np.array([start]), 0
    while path[-1] != nodes:
        # The nodes 2^step further on double the known part of the path.
        path = np.concatenate([path, jumps[min(step, len(jumps) - 1)][path]])
        step += 1
    path = path[path != nodes]
    return [(int(chosen[node]), int(after)) for node, after in zip(path[:-1], path[1:])]


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the letters of its edits.

    A code is a turn's role state plus four times its fault.  Long
    conversations are worked through in stretches, so the nodes held at once
    are bounded.
    """
    if not codes:
        return 0, ""
    starts = range(0, len(codes), STRETCH_TURNS)
    after = [END_COSTS]
    for start in reversed(starts):
        after.append(costs_before(codes[start:start + STRETCH_TURNS], after[-1])[0])
    after.reverse()
    letters, seen = [], START
    for start, end_costs in zip(starts, after[1:]):
        part = codes[start:start + STRETCH_TURNS]
        table = costs_before(part, end_costs)
        arcs = []
        for turn, code in enumerate(part):
            here, below = table[turn], table[turn + 1]
            for state in range(4):
                node = 4 * turn + state
                arcs += [(node, letter, 4 * turn + 4 + to) for letter, cost, to in turn_arcs(code, state)
                         if cost + below[to] == here[state]]
                if INSERT_COST + here[DUE[state]] == here[state]:
                    arcs.append((node, 1, 4 * turn + DUE[state]))
        path = least_path(arcs, 4 * len(part) + 4, seen)
        letters += [LETTERS[letter] for letter, _ in path]
        seen = path[-1][1] % 4
    letters += {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}[seen]
    return after[0][START], "".join(letters)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows gathered into Arrow batches."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _report(turns: Iterator[tuple]) -> tuple:
    """Counts, cost and edits of one conversation from its (turn, role, fault, first, copies) in order."""
    codes, faults = bytearray(), [0, 0, 0, 0]
    least = last = None
    distinct = illegal = 0
    before = None
    for turn, role, fault, first, copies in turns:
        if turn is not None:
            distinct += turn != last
            least, last = turn if least is None else least, turn
        for copy in range(copies):
            repeated = fault != BLANK and not (first and copy == 0)
            mark = DUPLICATE if repeated else fault
            faults[mark] += 1
            codes.append(ROLE_STATES.get(role, 0) + 4 * mark)
            illegal += before is not None and before + role not in ("su", "ua", "au")
            before = role
    gaps = 0 if least is None else last - least + 1 - distinct
    return (gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, *cheapest_edits(bytes(codes)))


def report_conversations(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Per conversation: conv, gaps, blank, duplicate, truncated, illegal, cost, audit.

    Turns are taken by number, null first; equal numbers by a digest of role
    and text.  Null role and text count as empty.  A turn's first fault
    counts: blank (nothing but white space), duplicate (role and text came
    before) or truncated (the last character that is not white space is none
    of ".!?").  `gaps` are missing turn numbers, `illegal` adjacent turns whose
    roles can't follow each other, and `audit` holds one letter per edit: Keep,
    Rerole, Delete, Insert.  A null conversation id is a conversation of its
    own.  Other columns don't matter, and an empty table gives no rows.
    """
    rows = _ordered(turns, conv_col, turn_col, role_col, text_col)
    text = F.col("text")
    fault = (F.when(~text.rlike(f"[^{ASCII_SPACE}]"), BLANK)
             .when(~text.rlike(rf"[.!?][{ASCII_SPACE}]*\z"), TRUNCATED).otherwise(SOUND))
    # Equal turns are counted before the shuffle, and the first of a repeated text is a minimum, so neither kind of
    # hot group reaches one task.
    short = (rows.groupBy("conv", "turn", "digest", F.substring("role", 1, 1).alias("role"), fault.alias("fault"))
             .agg(F.count(F.lit(1)).alias("copies")))
    short = write_and_read(short, fresh_dir(turns.sparkSession, "turns"))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    firsts = short.groupBy(F.col("conv").alias("c"), F.col("digest").alias("d")).agg(F.min(place).alias("first"))
    marked = short.join(firsts, F.col("conv").eqNullSafe(F.col("c")) & (F.col("digest") == F.col("d"))).select(
        "conv", "turn", "digest", "role", "fault", place.eqNullSafe(F.col("first")).alias("first"), "copies")
    schema = f"conv {marked.schema['conv'].dataType.simpleString()}, {REPORT}"
    arrow = _arrow_schema(turns, schema)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reports = ((conv, *_report(row[1:] for row in rows)) for conv, rows in groupby(_rows(batches), itemgetter(0)))
        yield from _batches(reports, arrow)

    return (marked.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "digest")
            .select("conv", "turn", "role", "fault", "first", "copies").mapInArrow(solve, schema))


def _ordered(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = text_or_empty(F.col(role_col)), text_or_empty(F.col(text_col))
    # The role's length keeps role and text apart.
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.unhex(digest).alias("digest"), role.alias("role"), text.alias("text"))


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    return df.sparkSession.createDataFrame([], schema).toArrow().schema


def apply_edits(turns: DataFrame, reports: DataFrame, conv_col: str, turn_col: str, role_col: str,
                text_col: str) -> DataFrame:
    """The repaired conversations: conv, place (from 0), edit, role, text, in order within each partition.

    `reports` are those of ``report_conversations`` over the same turns.
    """
    rows = _ordered(turns, conv_col, turn_col, role_col, text_col)
    # The letters of a conversation come first in its stream, then its turns.
    letters = reports.select("conv", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("digest"),
                             F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("kind"))
    stream = rows.withColumn("kind", F.lit(1)).unionByName(letters)
    schema = f"conv {rows.schema['conv'].dataType.simpleString()}, place long, edit string, role string, text string"
    arrow = _arrow_schema(turns, schema)

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, turns in groupby(rows, itemgetter(0)):
            _, _, letters = next(turns)
            seen, place = START, 0
            for letter in letters:
                role, text = ("", "") if letter == "I" else next(turns)[1:]
                if letter == "D":
                    continue
                seen = ROLE_STATES[role[0]] if letter == "K" else DUE[seen]
                yield conv, place, letter, role if letter == "K" else ROLE_NAMES[seen], text
                place += 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(repaired(_rows(batches)), arrow)

    return (stream.repartition("conv").sortWithinPartitions("conv", "kind", F.asc_nulls_first("turn"), "digest")
            .select("conv", "role", "text").mapInArrow(write, schema))


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """(conv, sha256) of the result of ``apply_edits``: each conversation's "role:text" lines, hashed as a stream."""
    schema = f"conv {repaired.schema['conv'].dataType.simpleString()}, sha256 string"
    arrow = _arrow_schema(repaired, schema)

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, turns in groupby(rows, itemgetter(0)):
            lines = sha256()
            for _, place, role, text in turns:
                lines.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv, lines.hexdigest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(digests(_rows(batches)), arrow)

    return repaired.select("conv", "place", "role", "text").mapInArrow(write, schema)
