"""Mends conversations whose turns are missing, repeated, blank or out of turn, at the least cost.

A repaired conversation is empty or an optional system turn followed by pairs of user
and assistant turns.  Each turn is kept, given another role or deleted, and empty turns
may be put in between.  The choices form a lattice of integer costs: its layers are the
turns and its states what came last.  Bertsekas's auction algorithm finds the shortest way
through: a path grows from the origin while its last node's price is met by an arc, and
shrinks after raising that price where none meets it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.ordered import in_order, running_totals

KEEP, DELETE, INSERT, REROLE = "K", "D", "I", "R"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Added for keeping a turn whose text breaks off, under its own role or another.
TRUNCATED_COST = 1

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."

# The role that came last ("" at the start), and the roles that may follow.
_STATES = ["", "s", "u", "a"]
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_END = -1

#: Turns whose part of the lattice is solved at once, from the last part to the first.  Short
#: parts recur in most conversations, so their solutions are kept.
_BLOCK = 4
#: Turns that are gathered into one string before strings of one conversation meet.
_PIECE_BITS = 12


def _arcs(initials: str, faults: str, ends: tuple[int, ...]) -> list[list[tuple[str, str, int, int]]]:
    """The arcs of a part of the lattice: for each node its (edit, role, cost, next node).

    Node 4 * layer + state; leaving the last layer costs what ``ends`` says for each state.
    """
    arcs = []
    for layer in range(len(initials) + 1):
        for state, last in enumerate(_STATES):
            if layer == len(initials):
                arcs.append([("", "", ends[state], _END)])
                continue
            node, follows = 4 * layer + state, _FOLLOWS[last]
            out = [(DELETE, "-", COST[DELETE], node + 4)]
            for role in follows:
                target = 4 * layer + _STATES.index(role)
                if role != "s":
                    out.append((INSERT, role, COST[INSERT], target))
                if faults[layer] in (BLANK, DUPLICATE):
                    continue
                more = TRUNCATED_COST if faults[layer] == TRUNCATED else 0
                if initials[layer] == role:
                    out.append((KEEP, role, COST[KEEP] + more, target + 4))
                elif role != "s":
                    out.append((REROLE, role, COST[REROLE] + more, target + 4))
            arcs.append(out)
    return arcs


def auction(arcs: list[list[tuple[str, str, int, int]]], origins: range) -> list[int]:
    """Prices under which every arc costs at least the fall in price, and each origin's price is its distance to the end.

    Prices carry over from one origin to the next.  Every cycle of the lattice costs something,
    so the path never meets itself.
    """
    prices = [0] * len(arcs) + [0]  # the last one is the end's
    for origin in origins:
        path = [origin]
        while path[-1] != _END:
            node = path[-1]
            price, target = min((cost + prices[to], to) for _, _, cost, to in arcs[node])
            if prices[node] < price:
                prices[node] = price
                if node != origin:
                    path.pop()
            else:
                path.append(target)
    return prices


@functools.lru_cache(maxsize=1 << 15)
def _solve(initials: str, faults: str, ends: tuple[int, ...]) -> tuple[tuple[int, str, str, int], ...]:
    """For each state before a part: the distance to the end, the edits and roles of the least cheapest path, the state after it.

    On a shortest path every arc is tight: it costs just the fall in price.  A node lies on one
    if tight arcs lead from it to the end; among those the smallest edit is taken each time.
    """
    arcs = _arcs(initials, faults, ends)
    last = len(arcs) - 4
    prices = auction(arcs, range(4))
    tight = [[arc for arc in out if arc[2] + prices[arc[3]] == prices[node]] for node, out in enumerate(arcs)]
    into: dict[int, list[int]] = {}
    for node, out in enumerate(tight):
        for arc in out:
            into.setdefault(arc[3], []).append(node)
    leads, found = {_END}, [_END]
    while found:
        for node in into.get(found.pop(), ()):
            if node not in leads:
                leads.add(node)
                found.append(node)
    ways = []
    for state in range(4):
        node, edits, roles = state, [], []
        while node < last:
            edit, role, _, node = min(arc for arc in tight[node] if arc[3] in leads)
            edits.append(edit)
            roles.append(role)
        ways.append((prices[state], "".join(edits), "".join(roles), node - last))
    return tuple(ways)


def cheapest_repair(initials: str, faults: str) -> tuple[int, str, str]:
    """Cost, edits and resulting roles of the cheapest repair; of equally cheap ones that whose edits sort first.

    ``initials`` has a letter for each turn's role, ``faults`` one for its fault.  ``roles`` goes
    with the edits and has a dash for each deleted turn.  Work and memory grow with the number of turns.
    """
    # Past the last turn, an open pair is closed by insertions.
    ends, rest = (0, 2 * COST[INSERT], COST[INSERT], 0), [("", ""), ("II", "ua"), ("I", "a"), ("", "")]
    parts, base = [], 0
    for start in range((len(initials) - 1) // _BLOCK * _BLOCK, -1, -_BLOCK):
        ways = _solve(initials[start : start + _BLOCK], faults[start : start + _BLOCK], ends)
        parts.append(ways)
        low = min(way[0] for way in ways)
        ends, base = tuple(way[0] - low for way in ways), base + low
    state, edits, roles = 0, [], []
    for ways in reversed(parts):
        _, edit, role, state = ways[state]
        edits.append(edit)
        roles.append(role)
    edits.append(rest[state][0])
    roles.append(rest[state][1])
    return base + ends[0], "".join(edits), "".join(roles)


def order_turns(turns: DataFrame) -> DataFrame:
    """The turns in order: ``row`` (rising), conv_id, turn, role, text, its ``digest`` and ``last`` character that is no space.

    NULL roles and texts count as empty.  Turns with equal numbers (NULL first) are ordered by role
    and text.  Rows without conv_id form one conversation.  Other columns are dropped.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return in_order(
        turns.select(
            "conv_id",
            "turn",
            role.alias("role"),
            text.alias("text"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.right(F.rtrim(text, F.lit(" \t\n\x0b\f\r")), F.lit(1)).alias("last"),
        ),
        F.col("conv_id").asc_nulls_first(),
        F.col("turn").asc_nulls_first(),
        F.col("role"),
        F.substring("text", 1, 64),
        F.col("digest"),
    )


def mark_turns(ordered: DataFrame) -> DataFrame:
    """The first fault of every turn of :func:`order_turns`, without its text.

    Columns: row, conv_id, turn, ``number`` (from 1 within the conversation), ``initial`` of the role
    (x for roles that begin otherwise than system, user and assistant) and ``fault``: blank, duplicate
    (role and text seen earlier in the conversation), truncated (the last character that is no
    space ends no sentence) or sound.
    """
    short = ordered.drop("text")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("row")
    repeats = short.select("row", F.row_number().over(same).alias("_seen")).where("_seen > 1")
    first, last = F.substring("role", 1, 1), F.col("last")
    return running_totals(short, "conv_id", {"number": (F.sum, F.lit(1))}).join(repeats, "row", "left").select(
        "row",
        "conv_id",
        "turn",
        "number",
        F.when(first.isin("s", "u", "a"), first).otherwise("x").alias("initial"),
        F.when(last == "", BLANK)
        .when(F.col("_seen").isNotNull(), DUPLICATE)
        .when(~last.isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
        .alias("fault"),
    )


def plan_repairs(marked: DataFrame) -> DataFrame:
    """One row per conversation of :func:`mark_turns`.

    ``gaps`` in the turn numbers, the number of ``blank``, ``duplicate`` and ``truncated`` turns, of
    ``illegal`` neighbours (roles that can't follow each other), the ``cost`` of the cheapest repair,
    its ``edits`` (K keep, D delete, I insert, R give another role) and, beside each edit, the
    ``roles`` it leads to and the ``numbers`` of the turns it applies to.

    A conversation reaches its task as two letters a turn, put together from pieces of bounded size.
    """
    piece = F.shiftright("row", _PIECE_BITS).alias("piece")
    letters = F.array_sort(F.collect_list(F.struct("row", "initial", "fault")))
    pieces = marked.groupBy("conv_id", piece).agg(letters.alias("_turns")).select(
        "conv_id", F.struct("piece", *[F.array_join(f"_turns.{c}", "").alias(c) for c in ("initial", "fault")]).alias("_piece")
    )
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list("_piece")).alias("_pieces"))
    lattices = whole.select("conv_id", F.array_join("_pieces.initial", "").alias("initials"), F.array_join("_pieces.fault", "").alias("faults"))
    kind = lattices.schema["conv_id"].dataType.simpleString()
    plans = lattices.mapInArrow(_plan, f"conv_id {kind}, {_PLAN}")
    gaps = marked.groupBy(F.col("conv_id").alias("_c")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    return plans.join(gaps, F.col("conv_id").eqNullSafe(F.col("_c"))).drop("_c")


_PLAN = "blank long, duplicate long, truncated long, illegal long, cost long, edits string, roles string, numbers array<int>"


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for initials, faults in zip(batch.column("initials").to_pylist(), batch.column("faults").to_pylist()):
            cost, edits, roles = cheapest_repair(initials, faults)
            numbers, at = [], 0
            for edit in edits:
                at += edit != INSERT
                numbers.append(None if edit == INSERT else at)
            legal = sum(pair in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
            counts = [faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)]
            rows.append([*counts, len(initials) - 1 - legal, cost, edits, roles, numbers])
        types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.list_(pa.int32())]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)] if rows else [pa.array([], kind) for kind in types]
        names = [field.split()[0] for field in _PLAN.split(", ")]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=["conv_id", *names])


def apply_repairs(ordered: DataFrame, marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, ``step`` (rising, with gaps where turns went), role and text.

    Turns that are put in have an empty text.  Texts meet their edits row by row, so a long
    conversation spreads over many tasks.
    """
    edits = F.arrays_zip(F.split("edits", "").alias("edit"), F.split("roles", "").alias("target"), F.col("numbers"))
    steps = plans.where("edits <> ''").select("conv_id", F.posexplode(edits).alias("step", "_e")).select(
        F.col("conv_id").alias("_c"), "step", "_e.edit", "_e.target", F.col("_e.numbers").alias("_n")
    )
    given = F.when(F.col("target") == "u", "user").otherwise("assistant")
    added = steps.where(F.col("edit") == INSERT).select(F.col("_c").alias("conv_id"), "step", given.alias("role"), F.lit("").alias("text"))
    places = marked.select("conv_id", "number", "row")
    left = steps.where(F.col("edit").isin(KEEP, REROLE)).join(places, F.col("_c").eqNullSafe(F.col("conv_id")) & (F.col("_n") == F.col("number")))
    role = F.when(F.col("edit") == KEEP, F.col("role")).otherwise(given)
    return left.drop("conv_id").join(ordered.select("row", "role", "text"), "row").select(
        F.col("_c").alias("conv_id"), "step", role.alias("role"), "text"
    ).unionByName(added)
