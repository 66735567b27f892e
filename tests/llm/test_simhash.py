"""Fingerprints and groups against plain loops over small tables made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from canopy.llm.simhash import linked_fingerprints, majority_bits, similar_groups


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    windows = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64(" ".join(w).encode(), seed=42).intdigest() for w in windows]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: dict[int, int]) -> dict[int, int]:
    """The smallest id reachable from each id by steps between values that differ in at most two bits."""
    found: dict[int, int] = {}
    for start in sorted(values):
        todo = [] if start in found else [start]
        while todo:
            at = todo.pop()
            found[at] = start
            todo += [i for i in values if i not in found and i not in todo and (values[i] ^ values[at]).bit_count() <= 2]
    return found


def texts() -> list[str | None]:
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Ünï", "ÀB", "x\x1cy"]
    base = [" ".join(draw.choices(words, k=400)) for _ in range(6)]
    out: list[str | None] = [None, "", " \n", "One", "one  TWO", "a b c", "A\tb\nC"]
    for text in base:
        for _ in range(8):
            changed = text.split(" ")
            for _ in range(draw.randrange(4)):
                changed[draw.randrange(len(changed))] = draw.choice(words)
            out.append(" ".join(changed))
    return [*out, base[0], base[0], "long " * 70_000]


def test_groups_agree_with_comparing_all_pairs(spark):
    rows = list(enumerate(texts(), 10))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, fingerprint string, n int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in similar_groups(docs.repartition(5)).collect()}
    want = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: f for i, (f, _) in got.items()} == {i: f"{f:016x}" for i, f in want.items()}
    assert {i: c for i, (_, c) in got.items()} == plain_groups(want)
    assert len({c for _, c in got.values()}) < len(rows) - 10


def test_every_link_within_the_radius_is_kept(spark):
    draw = random.Random(3)
    values = {0, 1, 3, 7, (1 << 64) - 1, 1 << 63}
    for _ in range(40):
        value = draw.getrandbits(64)
        for _ in range(6):
            values.add(value)
            value ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    assert all(0 < ((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 2 for r in links)
    near: dict[int, int] = {v: v for v in signed}

    def root(v: int) -> int:
        while near[v] != v:
            v = near[v]
        return v

    for r in links:
        near[root(r.a)] = root(r.b)
    for a in signed:
        for b in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                assert root(a) == root(b)


def test_counters_hold_for_long_runs():
    hashes = np.full(200_001, (1 << 64) - 1, np.uint64)
    hashes[:100_000] = 1
    assert majority_bits(hashes, np.array([0, 200_001, 0])).tolist() == [0, (1 << 64) - 1, 0]
    assert majority_bits(hashes[:200_000], np.array([200_000])).tolist() == [1]


def test_missing_ids_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "quite another text than that"), (1, None), (1, "")]
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str((r.doc_id, r.component_id)) for r in got) == sorted(
        ["(None, 4)", "(4, 4)", "(4, 4)", "(None, None)", "(1, 1)", "(1, 1)"]
    )
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
