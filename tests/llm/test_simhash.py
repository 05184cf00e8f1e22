"""Near-duplicate texts against a brute-force version on small invented rows."""

import re

import numpy as np
import pytest
import xxhash

from shelfwise.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    """Smallest id reachable over links, by comparing all pairs."""
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((i, p, lowest[g]) for (i, _), p, g in zip(rows, prints, group)), key=repr)


def odd_rows():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choice(words, 200)) for _ in range(6)]
    rows = [(i, text) for i, text in enumerate(base)]
    for i in range(60):
        edited = base[i % 6].split(" ")
        edited[rng.integers(200)] = "changed"
        rows.append((100 + i, " ".join(edited)))
    rows += [(200, None), (201, ""), (202, " \n\t "), (203, "One"), (204, "one"), (205, "É é two"), (206, "a b c")]
    rows += [(0, base[0]), (None, base[1]), (300, "long word " * 30_000)]
    return rows


def test_matches_brute_force(spark):
    rows = odd_rows()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, a int, fingerprint int")
    got = [(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=repr) == plain_components(rows)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_masks_cover_every_pair_within_the_radius():
    masks = simhash.covering_masks(3)
    rng = np.random.default_rng(1)
    for _ in range(20_000):
        difference = sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 4), replace=False))
        assert any(difference & m == 0 for m in masks)


@pytest.mark.parametrize("limit", [4, 4096])
def test_large_buckets_lose_no_link(monkeypatch, limit):
    monkeypatch.setattr(simhash, "_LARGE_BUCKET", limit)
    rng = np.random.default_rng(2)
    prints = np.unique(np.uint64(1) << rng.integers(0, 64, (400, 4)).astype(np.uint64))
    prints = np.unique(np.bitwise_or.reduce(rng.choice(prints, (400, 3)), axis=1))
    a, b = simhash.spanning_links(np.zeros(len(prints), np.int64), prints, 3)
    assert (np.bitwise_count(a ^ b) <= 3).all()
    index = {int(p): i for i, p in enumerate(prints)}

    def groups(pairs):
        label = np.arange(len(prints))
        for i, j in pairs:
            label[label == label[i]] = label[j]
        return {tuple(np.flatnonzero(label == x)) for x in label}

    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    assert groups(near) == groups((index[int(x)], index[int(y)]) for x, y in zip(a, b))
