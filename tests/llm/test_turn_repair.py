"""Conversation repair against an exhaustive search; all chat turns are made up for the test."""

import functools
import hashlib
import random

import pytest

from shelfwise.llm import turn_repair
from shelfwise.llm.queries import repaired_conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(initials, faults):
    """The least (cost, edits, roles) over all ways through the turns."""

    @functools.cache
    def best(at, last, inserted):
        ways = []
        if at == len(initials):
            if last in ("", "a"):
                ways.append((0, "", ""))
        else:
            steps = [(3, "D", "-", last)]
            if faults[at] not in "bd":
                more = faults[at] == "t"
                steps += [(more, "K", r, r) for r in FOLLOWS[last] if r == initials[at]]
                steps += [(2 + more, "R", r, r) for r in FOLLOWS[last] if r != "s"]
            for cost, edit, role, now in steps:
                rest = best(at + 1, now, 0)
                ways.append((cost + rest[0], edit + rest[1], role + rest[2]))
        if inserted < 3:
            for role in FOLLOWS[last].replace("s", ""):
                rest = best(at, role, inserted + 1)
                ways.append((2 + rest[0], "I" + rest[1], role + rest[2]))
        return min(ways) if ways else (10**9, "", "")

    return best(0, "", 0)


@pytest.mark.parametrize("block", [1, 4, 7])
def test_cheapest_repair(monkeypatch, block):
    monkeypatch.setattr(turn_repair, "_BLOCK", block)
    turn_repair._solve.cache_clear()
    rng = random.Random(block)
    for longest in [8] * 400 + [50] * 100:
        initials = "".join(rng.choices("suax", k=rng.randint(0, longest)))
        faults = "".join(rng.choices("bdt....", k=len(initials)))
        assert turn_repair.cheapest_repair(initials, faults) == plain_repair(initials, faults)


def test_prices_make_no_arc_too_cheap():
    arcs = turn_repair._arcs("suxa", ".t.b", (0, 4, 2, 0))
    prices = turn_repair.auction(arcs, range(4))
    assert all(prices[node] <= cost + prices[to] for node, out in enumerate(arcs) for _, _, cost, to in out)


def plain_report(turns):
    """What the query returns for one conversation, turn by turn."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    turns = [(n, role or "", text or "") for n, role, text in turns]
    numbers = [n for n, _, _ in turns if n is not None]
    faults = ""
    for i, (_, role, text) in enumerate(turns):
        said = text.rstrip(" \t\n\x0b\x0c\r")
        repeated = (role, text) in [t[1:] for t in turns[:i]]
        faults += "b" if not said else "d" if repeated else "." if said[-1] in ".!?" else "t"
    initials = "".join(role[:1] if role[:1] in ("s", "u", "a") else "x" for _, role, _ in turns)
    cost, edits, roles = plain_repair(initials, faults)
    source, lines = iter(turns), []
    for edit, role in zip(edits, roles):
        turn = next(source) if edit != "I" else (None, "", "")
        if edit != "D":
            lines.append((turn[1] if edit == "K" else {"u": "user", "a": "assistant"}[role]) + ":" + turn[2])
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *[faults.count(f) for f in "bdt"],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        edits,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_whole_tables(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No?", "and then", "", " \n", None, "Fine! ", "é", "long " * 20_000 + "end."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", "Éa"]
    rows = []
    for conv in range(40):
        for turn in range(rng.randint(1, 9)):
            row = (conv, rng.choice([turn, turn, turn + 2, None]), rng.choice(roles), rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 2])
    # One conversation holds most of the table.
    rows += [(40, turn, rng.choice(roles[:4]), f"Turn {turn % 150}.") for turn in range(300)]
    schema = "conv_id long, turn long, role string, text string, number int, row string"
    table = spark.createDataFrame([(*r, 0, "") for r in rows], schema)
    listed = spark.createDataFrame([(c,) for c in range(42)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repaired_conversations(table, listed).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {c: plain_report([r[1:] for r in rows if r[0] == c]) for c in range(41)} | {41: empty}
    assert repaired_conversations(table.limit(0), listed.limit(0)).count() == 0


def test_turns_without_a_conversation(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Hello."), (None, 2, "user", "Hello?")], "conv_id long, turn long, role string, text string")
    ordered = turn_repair.order_turns(turns)
    marked = turn_repair.mark_turns(ordered)
    plans = turn_repair.plan_repairs(marked)
    assert [(r.conv_id, r.edits) for r in plans.collect()] == [(None, "KR")]
    repaired = sorted((r.step, r.role, r.text) for r in turn_repair.apply_repairs(ordered, marked, plans).collect())
    assert repaired == [(0, "user", "Hello."), (1, "assistant", "Hello?")]
