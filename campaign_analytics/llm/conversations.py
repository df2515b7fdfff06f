"""Repair of conversations whose turns are missing, repeated, empty, cut short or out of turn.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Each turn is kept, given another role or deleted, and
empty turns may be inserted; the cheapest edits win. They are found by dynamic
programming over the turns. Going backward, only the costs at checkpoints are
stored; going forward, the costs between two checkpoints are computed again and
the edits chosen. A conversation of n turns has about the square root of 2n
checkpoints, as far apart at most, so a task holds few turns of a long one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_analytics.llm.line_dedup import BLANKS
from campaign_analytics.llm.staging import staged

#: What came last in a repaired conversation. A conversation may end at the start or after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The role that has to come next, or may do so at the start, and its name.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

Costs = tuple[float, ...]


def with_inserts(costs: Costs) -> Costs:
    """Least costs from each state when turns may be inserted first; more than two in a row never pay."""
    for _ in range(2):
        costs = tuple(min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs))
    return costs


END = with_inserts((0, math.inf, math.inf, 0))


@lru_cache(maxsize=None)
def choices(initial: str, fault: str | None, state: int) -> tuple[tuple[str, int, int], ...]:
    """Edits of a turn after ``state``: letter, cost and the state that follows, in order of their letters."""
    found = [("D", DELETE, state)]
    if fault not in ("blank", "duplicate"):
        extra, role = TRUNCATED * (fault == "truncated"), ROLES.get(initial)
        if role == NEXT[state] or (role == SYSTEM and state == START):
            found.append(("K", extra, role))
        found.append(("R", REROLE + extra, NEXT[state]))
    return tuple(found)


def costs_before(initial: str, fault: str | None, after: Costs) -> Costs:
    """Least costs to the end from each state ahead of a turn, given those after it."""
    return with_inserts(tuple(min(cost + after[to] for _, cost, to in choices(initial, fault, s)) for s in range(4)))


def checked_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation in order, each with its first fault.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns without a number come first; equal numbers are ordered by role
    and text. A null role or text is an empty one, and turns without ``conv_id``
    are one conversation. ``fault`` is ``blank``, ``duplicate`` (role and text seen
    earlier), ``truncated`` (no ``.``, ``!`` or ``?`` at the end) or null;
    ``illegal`` tells that the turn cannot follow the one before it, ``new_turn``
    that its number is not that of the one before it.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    text = F.btrim("text", F.lit(BLANKS))
    fault = F.when(text == "", "blank").when(F.col("copy") > 1, "duplicate") \
        .when(~F.substring(text, -1, 1).isin(".", "!", "?"), "truncated")
    place = F.col("place")
    return staged(
        turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .withColumn("initial", F.substring("role", 1, 1))
        .select("*", (F.row_number().over(order) - 1).alias("place"), F.lag("turn").over(order).alias("last_turn"),
                F.concat(F.lag("initial").over(order), "initial").alias("pair"))
        .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")))
        # Blocks of one, two, three and more turns.
        .select("conv_id", F.floor((F.sqrt(8 * place + 1) - 1) / 2).cast("int").alias("block"), "place", "turn", "initial",
                fault.alias("fault"), "role", "text", (~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
                (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("last_turn"))).alias("new_turn")),
        "checked_turns")


def checkpoints(checked: DataFrame) -> DataFrame:
    """The least cost to the end of its conversation from each state after every block of turns."""
    def backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, block, costs = object(), None, END
        for batch in batches:
            ids, blocks, held = [], [], []
            for conv_id, b, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != here:
                    here, block, costs = conv_id, None, END
                if b != block:
                    block = b
                    ids.append(conv_id)
                    blocks.append(b)
                    held.append(costs)
                costs = costs_before(initial, fault, costs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema[0].type), pa.array(blocks, pa.int32()), pa.array(held, pa.list_(pa.int64()))], ["conv_id", "block", "after"])

    kind = checked.schema["conv_id"].dataType.simpleString()
    return checked.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("place")) \
        .select("conv_id", "block", "initial", "fault").mapInArrow(backward, f"conv_id {kind}, block int, after array<long>")


def block_edits(rows: list[dict], after: Costs, state: int) -> tuple[list[tuple], int]:
    """The cheapest edits of a block of turns, the ASCII-least where several are, and the state after it."""
    costs = [after]
    for row in reversed(rows):
        costs.append(costs_before(row["initial"], row["fault"], costs[-1]))
    out = []
    for row in rows:
        now, later = costs.pop(), costs[-1]
        while True:
            tight = [e for e in choices(row["initial"], row["fault"], state) if e[1] + later[e[2]] == now[state]]
            if INSERT + now[NEXT[state]] == now[state] and (not tight or tight[0][0] > "I"):
                state = NEXT[state]
                out.append(("I", INSERT, None, NAMES[state], ""))
                continue
            letter, cost, state = tight[0]
            out.append((letter, cost, row["turn"], NAMES[state] if letter == "R" else row["role"], row["text"]))
            break
    return out, state


def repaired_turns(checked: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``checked_turns``, with the turns that they give.

    Returns ``conv_id``, ``edit`` (``K`` kept, ``R`` given another role, ``D``
    deleted, ``I`` inserted), ``cost``, ``turn``, ``role`` and ``text``. A
    conversation lies in one partition with its edits in order; without the deleted
    ones they are the repaired conversation.
    """
    names = ["conv_id", "edit", "cost", "turn", "role", "text"]

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, state, after, rows = object(), START, END, []

        def block() -> list[tuple]:
            nonlocal state, rows
            edits, state = block_edits(rows, after, state)
            rows = []
            return [(here, *e) for e in edits]

        def end() -> list[tuple]:
            nonlocal state
            out = block()
            while END[state]:
                state = NEXT[state]
                out.append((here, "I", INSERT, None, NAMES[state], ""))
            state = START
            return out

        def made(out: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)], names)

        kind = None
        for batch in batches:
            kind, out = batch.schema.field("conv_id").type, []
            for row in batch.to_pylist():
                if row["after"] is None:
                    rows.append(row)
                    continue
                # A checkpoint comes ahead of its block.
                out += block() if row["conv_id"] == here else end()
                here, after = row["conv_id"], tuple(row["after"])
            yield made(out)
        if kind:
            yield made(end())

    kind = checked.schema["conv_id"].dataType.simpleString()
    return (
        checked.select("conv_id", "block", "place", "turn", "initial", "fault", "role", "text")
        .unionByName(checkpoints(checked), allowMissingColumns=True)
        .repartition("conv_id").sortWithinPartitions("conv_id", "block", F.col("place").asc_nulls_first())
        .mapInArrow(forward, f"conv_id {kind}, edit string, cost long, turn long, role string, text string")
    )


def repair_digests(edits: DataFrame) -> DataFrame:
    """Per conversation of ``repaired_turns``, the ``cost``, the edits' letters (``audit``) and a SHA-256 of
    the repaired turns as lines of ``role:text``, taken turn by turn."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, cost, audit, held, kind = object(), 0, [], None, None

        def made(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)],
                                              ["conv_id", "cost", "audit", "repaired_sha256"])

        def close() -> list[tuple]:
            return [(here, cost, "".join(audit), (held or hashlib.sha256()).hexdigest())] if audit else []

        for batch in batches:
            kind, done = batch.schema[0].type, []
            for conv_id, edit, paid, _, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != here:
                    done += close()
                    here, cost, audit, held = conv_id, 0, [], None
                cost += paid
                audit.append(edit)
                if edit != "D":
                    line = f"{role}:{text}".encode()
                    if held:
                        held.update(b"\n" + line)
                    else:
                        held = hashlib.sha256(line)
            yield made(done)
        if audit:
            yield made(close())

    kind = edits.schema["conv_id"].dataType.simpleString()
    return edits.mapInArrow(digest, f"conv_id {kind}, cost long, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and repair of every conversation of ``turns``, one row each.

    ``gaps`` counts the numbers missing between the first and the last turn, and
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` the turns as
    ``checked_turns`` finds them; ``cost``, ``audit`` and ``repaired_sha256`` are
    those of ``repair_digests``. No turns give no rows.
    """
    checked = checked_turns(turns)
    missing = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    faults = checked.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")], F.count_if("illegal").alias("illegal"))
    digests = repair_digests(repaired_turns(checked)).withColumnRenamed("conv_id", "repaired_id")
    return faults.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id"))).drop("repaired_id")
