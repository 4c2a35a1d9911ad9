"""Find faulty turns in conversations and the cheapest edits that put the roles in order again.

A sound conversation is empty, or a user and an assistant take turns, perhaps
after one system turn.  Each turn becomes one letter for its role and fault.
Re-Pair turns frequent pairs of letters in a batch of conversations into rules,
and each rule gets one table: the cheapest cost from any state of the
conversation before it to any state after it (the min-plus product of its two
parts), with a rope that leads to the edits.  So stretches of turns that many
conversations share are solved once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tidyfeed.session import materialize

WHITE = " \t\n\v\f\r"
ENDS = ".!?"
ROLES = ["system", "user", "assistant"]
#: What a changed role, a deleted turn, an inserted turn and a truncated turn that stays cost.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: States of a conversation: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state after a turn whose role begins so, where it is allowed.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after the only turn, other than a system one, that may follow.
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Turns missing at the end of a conversation that stops in a state.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
#: A pair of letters becomes a rule if the batch has it so often.
LEAST_USES = 8


class Table(NamedTuple):
    """Cheapest edits of a stretch of turns, from a state (first index) to a state.

    ``order`` compares the edits to different states as text.  None of them
    begins with another, since each ends with the edit of the last turn, so
    longer stretches can be compared by the order of their first half.
    """

    cost: list[list[float]]
    order: list[list[int]]
    #: Edits of a letter, the state in the middle of a rule.
    way: list[list]


def _ranked(cost: list[list[float]], key: list[list], way: list[list]) -> Table:
    order = [[0] * 4 for _ in STATES]
    for i in STATES:
        for n, j in enumerate(sorted((j for j in STATES if cost[i][j] < np.inf), key=lambda j: key[i][j])):
            order[i][j] = n
    return Table(cost, order, way)


def letter_table(letter: str) -> Table:
    """The table of one turn: ``d`` must go, else the role's initial (x for others), in capitals if truncated."""
    best = [[(np.inf, "")] * 4 for _ in STATES]
    for i in STATES:
        state, before = i, 0
        for before in range(3):
            ways = [(state, DELETE, "D")]
            if letter != "d":
                extra = TRUNCATED * letter.isupper()
                ways.append((FOLLOWS[state], REROLE + extra, "R"))
                if (state, letter.lower()) in NEXT:
                    ways.append((NEXT[state, letter.lower()], extra, "K"))
            for j, cost, edit in ways:
                best[i][j] = min(best[i][j], (cost + INSERT * before, "I" * before + edit))
            state = FOLLOWS[state]
    text = [[way for _, way in row] for row in best]
    return _ranked([[cost for cost, _ in row] for row in best], text, text)


LETTERS = "dsuaxSUAX"
LETTER_TABLES = [letter_table(x) for x in LETTERS]


def joined(a: Table, b: Table) -> Table:
    """The table of two stretches, one after the other."""
    cost, key, way = ([[None] * 4 for _ in STATES] for _ in range(3))
    for i in STATES:
        for j in STATES:
            cost[i][j], _, k = min((a.cost[i][k] + b.cost[k][j], a.order[i][k], k) for k in STATES)
            key[i][j], way[i][j] = (a.order[i][k], b.order[k][j]), k
    return _ranked(cost, key, way)


class Grammar:
    """Re-Pair rules over some sequences of letters, with a table for each rule."""

    def __init__(self, sequences: list[str]):
        self.tables, self.parts = list(LETTER_TABLES), [None] * len(LETTERS)
        code = {x: n for n, x in enumerate(LETTERS)}
        flat = np.array([c for s in sequences for c in (*map(code.__getitem__, s), -1)], np.int64)
        while len(flat) > 1:
            a, b = flat[:-1], flat[1:]
            pair = np.where((a >= 0) & (b >= 0), a * len(self.tables) + b, -1)
            kinds, uses = np.unique(pair[pair >= 0], return_counts=True)
            if not len(kinds) or uses.max() < LEAST_USES:
                break
            common = kinds[uses.argmax()]
            at = np.flatnonzero(pair == common)
            # In a run such as "uuuu" every other pair is free.
            n = np.arange(len(at))
            begins = np.concatenate([[True], np.diff(at) > 1])
            at = at[(n - np.maximum.accumulate(np.where(begins, n, 0))) % 2 == 0]
            left, right = map(int, divmod(common, len(self.tables)))
            flat[at] = len(self.tables)
            flat = np.delete(flat, at + 1)
            self.parts.append((left, right))
            self.tables.append(joined(self.tables[left], self.tables[right]))
        ends = np.flatnonzero(flat < 0)
        self.sequences = [flat[lo:hi].tolist() for lo, hi in zip([0, *ends + 1], ends)]

    def edits(self, symbol: int, i: int, j: int) -> str:
        """The letters at the ends of the rope from state ``i`` to ``j``."""
        out, todo = [], [(symbol, i, j)]
        while todo:
            symbol, i, j = todo.pop()
            way = self.tables[symbol].way[i][j]
            if self.parts[symbol]:
                left, right = self.parts[symbol]
                todo += [(right, way, j), (left, i, way)]
            else:
                out.append(way)
        return "".join(out)

    def solve(self, sequence: list[int]) -> tuple[int, str]:
        """Cost and text of the cheapest edits of one compressed conversation."""
        cost, order, back = [0, np.inf, np.inf, np.inf], [0] * 4, []
        for symbol in sequence:
            t = self.tables[symbol]
            best = [min((cost[k] + t.cost[k][j], order[k], k) for k in STATES) for j in STATES]
            back.append([k for _, _, k in best])
            place = sorted(STATES, key=lambda j: (best[j][1], t.order[best[j][2]][j]))
            cost, order = [b[0] for b in best], [place.index(j) for j in STATES]
        total, _, j = min((cost[j] + INSERT * MISSING[j], order[j], j) for j in STATES)
        out = ["I" * MISSING[j]]
        for symbol, ways in zip(reversed(sequence), reversed(back)):
            out.append(self.edits(symbol, ways[j], j))
            j = ways[j]
        return int(total), "".join(reversed(out))


def mark_turns(turns: DataFrame) -> DataFrame:
    """``turns`` in order, with the first fault of each, stored for the steps that follow.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored, rows without ``conv_id`` left out, null roles and texts count
    as empty.  Order is by turn, nulls first, then role and text.  A turn is
    ``blank`` without a sign other than white space, ``duplicate`` if the
    conversation had role and text before, ``truncated`` if it ends without
    ``.``, ``!`` or ``?``.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    by_turn = F.col("turn").asc_nulls_first()
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn))
    in_order = Window.partitionBy("conv_id").orderBy(by_turn, "role", "text", "seen")
    bare = F.rtrim(F.col("text"), F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag("initial").over(in_order), "initial")
    fault = F.when(F.col("last") == "", "blank").when(F.col("seen") > 1, "duplicate").when(
        ~F.contains(F.lit(ENDS), F.col("last")), "truncated")
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    return materialize(
        rows.select("*", seen.alias("seen"), F.substring(bare, -1, 1).alias("last"), initial.alias("initial")).select(
            "conv_id", "turn", "role", "text", fault.alias("fault"), letter.alias("letter"),
            F.row_number().over(in_order).alias("position"),
            F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
            F.coalesce(~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)) & F.col("turn").isNotNull(), F.lit(False)).alias("new_turn"),
        ).withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "d").when(
            F.col("fault") == "truncated", F.upper("letter")).otherwise(F.col("letter"))), "marked-turns")


def plan_repairs(marked: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`mark_turns`: its faults and the cheapest edits.

    ``gaps`` counts the numbers missing between its first and last turn,
    ``illegal`` the neighbours whose roles may not follow each other.
    ``audit`` has a letter for each edit in order: K keeps a turn, R gives it
    the role that fits, D deletes it (blank and duplicate turns always go), I
    inserts an empty one.  Of equally cheap edits the first by the alphabet
    count.  A task holds one byte for each turn of the conversations in a batch.
    """
    count = lambda of: F.count_if(of).alias
    told = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == kind)(kind) for kind in ("blank", "duplicate", "truncated")],
        count(F.col("illegal"))("illegal"),
        F.array_join(F.array_sort(F.collect_list(F.struct("position", "letter")))["letter"], "").alias("letters"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            shared = b.column("letters").dictionary_encode()
            grammar = Grammar(shared.dictionary.to_pylist())
            solved = [grammar.solve(s) for s in grammar.sequences]
            of = shared.indices
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array([c for c, _ in solved], pa.int64()).take(of), pa.array([a for _, a in solved], pa.string()).take(of)],
                [*b.schema.names[:-1], "cost", "audit"])

    return told.mapInArrow(run, StructType(told.schema.fields[:-1]).add("cost", LongType()).add("audit", StringType()))


def repaired_turns(marked: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns after the edits of ``plan``: ``conv_id, position, role, text, edit``, in order within each partition.

    A conversation lies in one partition and streams through its task, so no
    text of a conversation has to fit into memory beside another.
    """
    # The edits of a conversation come as its first row.
    edits = plan.select("conv_id", F.lit(0).alias("position"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = edits.unionByName(marked.select("conv_id", "position", "role", "text")).repartition("conv_id").sortWithinPartitions(
        "conv_id", "position")
    schema = StructType([rows.schema["conv_id"]]).add("position", LongType()).add("role", StringType()).add(
        "text", StringType()).add("edit", StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, position = "", 0, START, 0
        for b in batches:
            out = []

            def inserted(conv_id) -> None:
                nonlocal at, state, position
                while audit[at:at + 1] == "I":
                    at, state, position = at + 1, FOLLOWS[state], position + 1
                    out.append((conv_id, position, ROLES[state - 1], "", "I"))

            for conv_id, place, role, text in zip(*(c.to_pylist() for c in b.columns)):
                if not place:
                    audit, at, state, position = text, 0, START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        state = NEXT[state, role[0]] if edit == "K" else FOLLOWS[state]
                        position += 1
                        out.append((conv_id, position, role if edit == "K" else ROLES[state - 1], text, edit))
                inserted(conv_id)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*out), [b.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()])], schema.names)

    return rows.mapInArrow(run, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: a digest of the lines ``role:text`` of each conversation of :func:`repaired_turns`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = digest = kind = None
        for b in batches:
            kind = pa.schema([b.schema.field("conv_id"), ("repaired_sha256", pa.string())])
            done = []
            for conv_id, position, role, text in zip(*(b.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))):
                if position > 1:
                    digest.update(b"\n")
                else:
                    if digest:
                        done.append({"conv_id": now, "repaired_sha256": digest.hexdigest()})
                    now, digest = conv_id, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(done, kind)
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": now, "repaired_sha256": digest.hexdigest()}], kind)

    return repaired.mapInArrow(run, StructType([repaired.schema["conv_id"]]).add("repaired_sha256", StringType()))
