"""The trie of conversations against one built turn by turn; all chat turns are made up for the test."""

import collections
import hashlib
import random

from shelfwise.llm.queries import conversation_prefixes


def plain_trie(conversations):
    """Every node's columns from a dictionary of all prefixes."""
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in filter(None, members):
        children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])

    def ends(node):
        listed = sorted(conv for conv in members[node] if conversations[conv] == node)
        return hashlib.sha256(",".join(map(str, listed)).encode()).hexdigest()

    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n], ends(n)) for n, m in members.items()
    )


def build(spark, rows, ids):
    turns = spark.createDataFrame([(*r, 1, 2) for r in rows], "conv_id long, turn long, role string, text string, depth int, words int")
    trie = conversation_prefixes(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.collect())


def plain_turns(rows, ids):
    found = {i: [] for i in ids}
    for conv, turn, role, text in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in found.items()}


def test_whole_tables(spark):
    rng = random.Random(2)
    rows = []
    for conv in range(120):
        same = conv % 3 == 0  # a third of all conversations are copies
        for turn in range(3 if same else rng.randint(0, 5)):
            text = "one two three" if same else rng.choice(["a", "b c", "", None, "d  e\tf"])
            rows.append((conv, None if turn == 0 else turn, ["user", "assistant", None][turn % 3], text))
    rows += [(500, turn, "user", "w " * (turn % 7)) for turn in range(400)] + [(501, turn, "user", "w " * (turn % 7)) for turn in range(200)]
    rows += [(7, 1, "user", "a"), (7, 1, "user", "a"), (None, 1, "user", "a"), (502, 1, "user", "x " * 100_000)]
    ids = [*range(120), 500, 501, 502]
    assert build(spark, rows, ids) == plain_trie(plain_turns(rows, ids))


def test_conversations_without_turns(spark):
    assert build(spark, [], [3, 12, 5]) == plain_trie({3: (), 5: (), 12: ()})
    assert build(spark, [], []) == []
