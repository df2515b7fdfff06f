"""Repair of conversations against a search through all edits. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from campaign_analytics.llm import conversations as repair

SCHEMA = "conv_id long, turn long, role string, text string, block int, fault string, copy int, cost long"


def made_up_turns() -> list[tuple]:
    rng = random.Random(5)
    rows = [(0, None, None, None), (None, 3, "user", "Who?"), (None, 4, "assistant", "Me."), (1, 2, "system", "Be kind."), (2, 7, "", "Role is missing.")]
    for conv in range(3, 90):
        for turn in range(rng.choice([1, 3, 8, 8, 60 if conv % 20 == 0 else 5])):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None] if rng.random() < 0.5 else [["user", "assistant"][turn % 2]])
            text = rng.choice(["Yes.", "No!", "And then?", f"It is {turn}.", f"It is {turn}.", "cut off", "été", " \t\n", "", None])
            rows += [(conv, rng.choice([turn, turn, turn, turn + 2, None]), role, text)] * rng.choice([1, 1, 1, 1, 2])
    long_text = "word " * 50_000
    rows += [(500, 0, "user", long_text), (500, 1, "assistant", long_text + ".")]
    rng.shuffle(rows)
    return [(*r, None, "x", 4, 1) for r in rows]


def plain_report(turns: list[tuple]) -> tuple:
    """Counts, cheapest edits and digest, by trying every edit of every turn."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults, seen = [], set()
    for _, role, text in turns:
        shown = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))

    @cache
    def best(i: int, last: str, inserted: int = 0) -> tuple[int, str, tuple]:
        after, found = {"": "u", "s": "u", "u": "a", "a": "u"}[last], []
        names = {"u": "user", "a": "assistant"}
        if i == len(turns) and last in ("", "a"):
            found.append((0, "", ()))
        if inserted < 3:
            cost, audit, kept = best(i, after, inserted + 1)
            found.append((cost + 3, "I" + audit, (names[after] + ":", *kept)))
        if i < len(turns):
            cost, audit, kept = best(i + 1, last)
            found.append((cost + 4, "D" + audit, kept))
            _, role, text = turns[i]
            if faults[i] in (None, "truncated"):
                extra = 3 if faults[i] else 0
                if role[:1] == after or (role[:1] == "s" and last == ""):
                    cost, audit, kept = best(i + 1, role[:1])
                    found.append((cost + extra, "K" + audit, (f"{role}:{text}", *kept)))
                cost, audit, kept = best(i + 1, after)
                found.append((cost + 3 + extra, "R" + audit, (f"{names[after]}:{text}", *kept)))
        return min(found, default=(10 ** 9, "", ()))

    cost, audit, kept = best(0, "")
    digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(made_up_turns(), SCHEMA).repartition(7)


def test_report_equals_a_search_through_all_edits(turns):
    given = defaultdict(list)
    for conv, *turn in (r[:4] for r in made_up_turns()):
        given[conv].append(tuple(turn))
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(turns).collect()}
    assert found == {conv: plain_report(t) for conv, t in given.items()}


def test_repaired_conversations_take_turns(turns):
    edits = repair.repaired_turns(repair.checked_turns(turns)).collect()
    held = defaultdict(str)
    for r in edits:
        held[r.conv_id] += (r.role or " ")[0] if r.edit != "D" else ""
    assert {r.edit for r in edits} == set("DIKR")
    assert all(re.fullmatch("(s?(ua)+)?", roles) for roles in held.values())


def test_no_turns(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
