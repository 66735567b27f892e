"""Mixed order: every source within one block of its share, nothing lost, ties and odd rows defined."""

from __future__ import annotations

import random

import pytest

from canopy.llm.source_mix import earliest_deadline_first, mix_sources, mixed_positions, plan_rounds


@pytest.mark.parametrize("seed", range(20))
def test_full_round_stays_within_one_block(seed):
    rng = random.Random(seed)
    shares = {s: rng.randint(1, 60) for s in range(rng.randint(1, 12))}
    places = earliest_deadline_first(shares, shares)
    total = sum(shares.values())
    assert sorted(p for ps in places.values() for p in ps) == list(range(total))
    for s, ps in places.items():
        done = 0
        for t in range(total + 1):
            assert abs(done - t * shares[s] / total) < 1
            done += t in set(ps)


@pytest.mark.parametrize("seed", range(20))
def test_every_block_has_one_place_over_all_rounds(seed):
    rng = random.Random(seed)
    shares = {s: rng.randint(1, 9) for s in range(5)}
    blocks = {s: rng.randint(0, 70) for s in range(5)}
    taken = []
    for s, share, firsts, bases, sizes, places in plan_rounds(blocks, shares):
        last = -1
        for b in range(blocks[s]):
            turn, i = divmod(b, share)
            k = sum(f <= turn for f in firsts) - 1
            place = bases[k] + (turn - firsts[k]) * sizes[k] + places[k][i]
            assert place > last
            last = place
            taken.append(place)
    assert sorted(taken) == list(range(sum(blocks.values())))


def _docs(spark, sources):
    return spark.createDataFrame([(i, s) for i, s in enumerate(sources)], "doc_id long, source string")


def test_sources_follow_their_weights(spark):
    docs = _docs(spark, ["big"] * 900 + ["small"] * 300)
    rows = mixed_positions(docs, weights={"big": 3, "small": 1}, block=1).orderBy("mix_position").collect()
    assert [r.mix_position for r in rows] == list(range(1200))
    big = 0
    for t, r in enumerate(rows, 1):
        big += r.source == "big"
        assert abs(big - 0.75 * t) < 1


def test_target_holds_until_a_source_is_used_up(spark):
    docs = _docs(spark, ["a"] * 700 + ["b"] * 60)
    order = [r.source for r in mixed_positions(docs, weights={"a": 1, "b": 1}, block=1).orderBy("mix_position").collect()]
    assert max(abs(order[:t].count("b") - t / 2) for t in range(121)) < 1.01
    assert set(order[121:]) == {"a"}


def test_odd_rows_stay(spark):
    docs = spark.createDataFrame(
        [(1, None, "x"), (1, None, "x"), (None, "a", None), (3, "a", "y"), (4, "unlisted", "z")], "doc_id long, source string, mix string"
    )
    for weights in (None, {"a": 2.0}):
        placed = mixed_positions(docs, weights=weights).collect()
        assert len({r.mix_position for r in placed}) == 5
        assert sorted(map(str, mix_sources(docs, weights=weights).collect())) == sorted(map(str, docs.collect()))
    assert mixed_positions(docs.limit(0)).count() == 0
    assert mixed_positions(docs.limit(0)).columns == ["doc_id", "source", "mix", "mix_position"]
