"""The blocked running count and as-of lookup agree with brute force when blocks are tiny and one key is hot."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from canopy.operators.turns import asof_last, replay_history, running_counts
from tests.conftest import assert_rows_equal


def _data(seed=3):
    rng = random.Random(seed)
    rows = []
    # One hot partition holding most rows, several small ones, and a null key.
    for key, n in (("hot", 400), ("a", 7), ("b", 1), (None, 5)):
        for seq in rng.sample(range(n * 3), n):
            rows.append((key, seq, rng.random() < 0.3, rng.randint(0, 9)))
    return rows


def test_running_counts_tiny_blocks(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "k string, seq long, flag boolean, v int")
    got = running_counts(df.where(F.col("k").isNotNull()), ["k"], "seq", {"n": F.col("flag"), "pos": F.lit(1)}, block_bits=2)
    want = []
    for k in {r[0] for r in rows if r[0] is not None}:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        n = 0
        for i, r in enumerate(mine):
            n += int(r[2])
            want.append((k, r[1], n, i + 1))
    assert_rows_equal([tuple(x) for x in got.select("k", "seq", "n", "pos").collect()], want)


def test_asof_last_tiny_blocks(spark):
    rows = _data(5)
    df = spark.createDataFrame(rows, "k string, seq long, src boolean, v int")
    got = asof_last(df, ["k"], "seq", "src", "v", "prev", block_bits=2)
    want = []
    for k in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        last = None
        for r in mine:
            want.append((k, r[1], last))
            if r[2]:
                last = r[3]
    assert_rows_equal([tuple(x) for x in got.select("k", "seq", "prev").collect()], want)


def test_running_counts_read_their_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    df = spark.createDataFrame([("a", i, i % 3 == 0) for i in range(100)], "k string, seq long, flag boolean")
    got = running_counts(df.mapInPandas(counted, df.schema), ["k"], "seq", {"n": F.col("flag")}, block_bits=3)
    assert sorted((r.seq, r.n) for r in got.collect()) == [(i, i // 3 + 1) for i in range(100)]
    assert read.value == 100


def test_replay_in_small_tiles(spark):
    # Made-up log: one long conversation and one that starts late and has a gap.
    seqs = {"long": list(range(70)), "gap": [5, 6, 40, 41]}
    rows = [(c, s, f"{c}{s // 3}", ("ask",) if s % 3 == 0 or c == "gap" and s == 40 else None) for c, all_seqs in seqs.items() for s in all_seqs]
    log = spark.createDataFrame(rows + rows[:9], "conversation_id string, seq long, request_id string, user_message struct<text: string>")
    log = log.withColumn("system_message", F.lit(None).cast("string"))
    modes = spark.createDataFrame([("long3", "server"), ("long5", "client")], "request_id string, mode string")
    asked = {(c, s): r for c, s, r, q in rows if q}
    want = [
        (c, r, s, "server" if r == "long3" else "client", t, "user" if (c, t) in asked else "reply")
        for (c, s), r in asked.items()
        for t in seqs[c]
        if t == s or t < s and r != "long3"
    ]
    for bits in (2, 10):
        assert_rows_equal([tuple(r) for r in replay_history(log, modes, tile_bits=bits).collect()], want)
