"""Interleaving sources so that every prefix of the result holds them at their target weights.

The documents of a source are cut into blocks, and the blocks are scheduled like the
work units of a proportionally fair (Pfair) real-time schedule: block ``i`` of a source
that is due ``m`` of every ``M`` places may not come before place ``i*M/m`` and has to
come before place ``(i+1)*M/m``. Taking the block with the earliest deadline among those
already released meets all deadlines, which keeps every source within one block of its
exact share at every place.

Weights are whole shares of a round, so one round's schedule serves all rounds with the
same sources. A source that runs out leaves its places to the others: only the rounds in
which that happens need schedules of their own. The schedules are therefore small tables
whose size depends on the number of weights, not on the number of documents, and every
document finds its place by arithmetic.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.columns import numbered_columns
from canopy.sources.tables import read_table

#: Places in a round; also the most sources that can have a weight of their own.
ROUND = 1000
#: Documents in a block.
BLOCK = 16
#: Documents that are numbered together: no source, however large, has to fit into one task.
NUMBERED_TOGETHER = 5_000

_STREAM = "stream int, share long, firsts array<long>, bases array<long>, sizes array<long>, places array<array<int>>"


def earliest_deadline_first(blocks: Mapping[int, int], shares: Mapping[int, int]) -> dict[int, list[int]]:
    """The places of each stream's ``blocks[stream]`` blocks in one round.

    A stream advances by ``shares[stream]`` blocks a round until its blocks are used up;
    the others then move up. Block ``i`` is released when that even flow reaches its
    beginning and due when it reaches its end.
    """
    ends = sorted((m / shares[s], m, shares[s]) for s, m in blocks.items() if m)
    until = [e[0] for e in ends]
    used_up = [0, *accumulate(e[1] for e in ends)]
    flowing = [*accumulate((e[2] for e in reversed(ends)), initial=0)][::-1]

    def reached(s: int, i: int) -> tuple[int, int]:
        """The flow, in places, when stream ``s`` has advanced ``i`` blocks; rounded down and up."""
        k = bisect_left(until, i / shares[s])
        flow = used_up[k] * shares[s] + flowing[k] * i
        return flow // shares[s], -(-flow // shares[s])

    due: list[tuple[int, int, int]] = []
    coming = [(0, s, 0) for s, m in blocks.items() if m]
    heapq.heapify(coming)
    places: dict[int, list[int]] = {s: [] for s in blocks}
    for place in range(sum(blocks.values())):
        while coming and coming[0][0] <= place:
            _, s, i = heapq.heappop(coming)
            heapq.heappush(due, (reached(s, i + 1)[1], s, i))
        _, s, i = heapq.heappop(due)
        places[s].append(place)
        if i + 1 < blocks[s]:
            heapq.heappush(coming, (reached(s, i + 1)[0], s, i + 1))
    return places


def plan_rounds(blocks: Mapping[int, int], shares: Mapping[int, int]) -> list[tuple]:
    """For each stream, its places in every kind of round, and where the rounds of each kind begin.

    ``blocks`` are the blocks a stream has in all and ``shares`` those it gives to a full
    round. Rounds are of one kind between the points at which some stream runs out.
    """
    turns = sorted({0} | {blocks[s] // shares[s] + d for s in blocks for d in (0, 1)})
    plan: dict[int, tuple[list, list, list, list]] = {s: ([], [], [], []) for s in blocks}
    base = 0
    for first, after in zip(turns, turns[1:]):
        due = {s: max(0, min(shares[s], blocks[s] - first * shares[s])) for s in blocks}
        size = sum(due.values())
        places = earliest_deadline_first(due, shares)
        for s, (firsts, bases, sizes, all_places) in plan.items():
            if due[s]:
                firsts.append(first)
                bases.append(base)
                sizes.append(size)
                all_places.append(places[s])
        base += size * (after - first)
    return [(s, shares[s], *plan[s]) for s in blocks]


def _shares(weights: Mapping[int, float]) -> dict[int, int]:
    total = sum(weights.values())
    return {s: max(1, round(w / total * ROUND)) for s, w in weights.items()}


def mixed_positions(
    docs: DataFrame,
    source: str = "source",
    id_col: str = "doc_id",
    weights: Mapping[str | None, float] | None = None,
    block: int = BLOCK,
) -> DataFrame:
    """``docs`` with ``mix_position``: the place of each row in the mixed order (unique, from 0).

    All rows stay. Without ``weights``, a source's weight is the square root of its number
    of rows, which lifts small sources without letting them repeat. Sources not in
    ``weights``, and sources whose weight is under one place in a round, share the pooled
    weight and are mixed among themselves by chance. A null source is a source like any
    other. Within a source, rows come in the order of a hash of their id. When a source
    is used up the others go on in the proportions they have to each other; its last,
    partly filled block leaves numbers unused. Other columns may have any name; an earlier
    ``mix_position`` is replaced.
    """
    spark = docs.sparkSession
    given_columns = [c for c in docs.columns if c != "mix_position"]
    docs, names = numbered_columns(docs.select(*[F.col(f"`{c}`") for c in given_columns]))
    source, id_col = names[source], names[id_col]
    counts = docs.groupBy(F.col(f"`{source}`").alias("_source")).agg(F.count(F.lit(1)).alias("_rows"))
    if weights is None:
        weighed = counts.withColumn("_weight", F.sqrt("_rows"))
    else:
        given = spark.createDataFrame([(k, float(w)) for k, w in weights.items()], "_name string, _weight double")
        weighed = counts.join(F.broadcast(given), F.col("_source").eqNullSafe(F.col("_name")), "left").drop("_name")
    rows, total = weighed.agg(F.sum("_rows"), F.sum("_weight")).first()
    if not rows:
        return docs.withColumn("mix_position", F.lit(None).cast("long")).toDF(*given_columns, "mix_position")
    # At most ROUND sources can have such a weight.
    own = weighed.where(F.col("_weight") * ROUND >= F.lit(total or 1.0)).orderBy("_source").collect()
    blocks = {i: -(-r["_rows"] // block) for i, r in enumerate(own)}
    heavy = {i: r["_weight"] for i, r in enumerate(own)}
    pooled = rows - sum(r["_rows"] for r in own)
    if pooled:
        blocks[len(own)] = -(-pooled // block)
        heavy[len(own)] = max((total or 1.0) - sum(heavy.values()), (total or 1.0) / ROUND)
    plan = spark.createDataFrame(plan_rounds(blocks, _shares(heavy)), _STREAM)
    streams = spark.createDataFrame([(r["_source"], i) for i, r in enumerate(own)], "_source string, _own int")

    parts = max(1, -(-rows // NUMBERED_TOGETHER))
    dealt = (
        docs.join(F.broadcast(streams), F.col(f"`{source}`").cast("string").eqNullSafe(F.col("_source")), "left")
        .withColumn("_stream", F.coalesce("_own", F.lit(len(own))))
        .withColumn("_order", F.xxhash64(F.col(f"`{id_col}`")))
        .withColumn("_part", F.pmod(F.shiftright("_order", 20), F.lit(parts)))
    )
    before = (
        dealt.groupBy("_stream", "_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.sum("_n").over(Window.partitionBy("_stream").orderBy("_part")) - F.col("_n"))
        .drop("_n")
    )
    place = F.row_number().over(Window.partitionBy("_stream", "_part").orderBy("_order", F.col(f"`{id_col}`")))
    numbered = dealt.withColumn("_i", place - 1).join(before, on=["_stream", "_part"])
    return (
        numbered.join(F.broadcast(plan), F.col("_stream") == F.col("stream"))
        .withColumn("_i", F.col("_i") + F.col("_before"))
        .withColumn("_block", F.floor(F.col("_i") / block))
        .withColumn("_turn", F.floor(F.col("_block") / F.col("share")))
        .withColumn("_kind", F.size(F.filter("firsts", lambda first: first <= F.col("_turn"))) - 1)
        .withColumn("_base", F.get("bases", "_kind") + (F.col("_turn") - F.get("firsts", "_kind")) * F.get("sizes", "_kind"))
        .withColumn("_place", F.get(F.get("places", "_kind"), (F.col("_block") % F.col("share")).cast("int")))
        .withColumn("mix_position", (F.col("_base") + F.col("_place")) * block + F.col("_i") % block)
        .select(*docs.columns, "mix_position")
        .toDF(*given_columns, "mix_position")
    )


def mix_sources(docs: DataFrame, source: str = "source", id_col: str = "doc_id", weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """``docs`` sorted into the mixed order, all rows and columns unchanged."""
    return mixed_positions(docs, source, id_col, weights).orderBy("mix_position").drop("mix_position")


def mixed_order(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document in a training order that keeps each source at its target weight."""
    return mixed_positions(read_table(spark, tables, "documents").select("doc_id", "source"))
