"""Iterative graph jobs: shortest reach over grant edges, and clusters of similar questions.

Both iterate a join until a fixpoint. The loop on the driver only decides when to
stop (one count per round); the data stays in Spark. Each round's state is cut from
its lineage with a reliable checkpoint in the session's checkpoint folder, so plans
stay short and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.text import normalize_question, question_tokens
from canopy.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shortest_reach(edges: DataFrame) -> DataFrame:
    """All ``(source, target)`` pairs joined by a path of one or more edges, with the fewest hops.

    Each round doubles the length of the paths known. A shortest path of more than ``n`` and
    up to ``2n`` hops starts with one of exactly ``n`` hops, so only those are extended, by
    any path known so far, and a chain of 1,000 nodes takes ten rounds. A round writes the
    pairs it found and nothing else. A node reaching itself through a cycle appears with the
    cycle's length.
    """
    reach = _cut(edges.select(F.col("src").alias("source"), F.col("dst").alias("target"), F.lit(1).alias("hops")).distinct())
    hops = 1
    while True:
        start = reach.where(F.col("hops") == hops).select("source", F.col("target").alias("between"))
        onward = reach.select(F.col("source").alias("between"), "target", "hops")
        longer = start.join(onward, on="between").groupBy("source", "target").agg((F.min("hops") + hops).alias("hops"))
        found = _cut(longer.join(reach, on=["source", "target"], how="left_anti"))
        if found.isEmpty():
            return reach.select("source", "target", F.col("hops").cast("int"))
        reach = reach.unionByName(found)
        hops *= 2


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has ``node``; ``edges`` has ``a`` and ``b``, both in ``nodes``. Each round
    merges every group into the neighbouring group (or itself) with the smallest hash,
    drawn anew per round, and keeps only edges between groups that are still apart. The
    number of groups shrinks by a constant factor, so a chain of ``n`` nodes takes a
    number of rounds logarithmic in ``n``. In every other round the group with the most
    neighbours comes first, which merges all that surrounds a common centre at once.
    """
    apart = _cut(edges.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    groups = nodes.select("node", F.col("node").alias("group")).distinct()
    step = 0
    while not apart.isEmpty():
        step += 1
        both = apart.unionByName(apart.select(F.col("b").alias("a"), F.col("a").alias("b")))
        if step % 2:
            size = both.groupBy("a").agg(F.count(F.lit(1)).alias("_size_a"))
            both = both.join(size, on="a").join(size.toDF("b", "_size_b"), on="b")
        else:
            both = both.withColumns({"_size_a": F.lit(0), "_size_b": F.lit(0)})
        rank = lambda c: F.struct((-F.col(f"_size_{c}")).alias("s"), F.xxhash64(F.col(c), F.lit(step)).alias("h"), F.col(c).alias("to"))
        moves = _cut(
            both.groupBy("a").agg(F.min(F.least(rank("a"), rank("b"))).alias("_near")).select("a", F.col("_near.to").alias("to"))
        )
        apart = _cut(
            apart.join(moves.withColumnRenamed("to", "_ta"), on="a")
            .join(moves.select(F.col("a").alias("b"), F.col("to").alias("_tb")), on="b")
            .where(F.col("_ta") != F.col("_tb"))
            .select(F.least("_ta", "_tb").alias("a"), F.greatest("_ta", "_tb").alias("b"))
            .distinct()
        )
        groups = _cut(
            groups.join(moves.select(F.col("a").alias("group"), "to"), on="group", how="left").select(
                "node", F.coalesce("to", "group").alias("group")
            )
        )
    smallest = groups.groupBy("group").agg(F.min("node").alias("label"))
    return groups.join(smallest, on="group").select("node", "label")


def variant_groups(questions: DataFrame, threshold_num: int = 4, threshold_den: int = 5) -> DataFrame:
    """Cluster distinct questions whose word sets have Jaccard index at least ``num/den``, transitively.

    ``questions`` has ``question`` and ``requests``. Questions with the same word set
    (equal normalised forms included) share one node. Candidate pairs come from prefix
    filtering: with words ordered from rarest to most common, two sets above the
    threshold must share one of the first ``n - ceil(t*n) + 1`` words of each, so only
    rare words are joined on and common words never produce all pairs. Candidates are
    then checked exactly in integer arithmetic.
    """
    q = questions.select(
        "question", "requests", question_tokens(normalize_question(F.col("question"))).alias("_t")
    ).withColumn("_t", F.array_sort("_t"))
    q = q.withColumn("node", F.array_join("_t", " "))
    nodes = q.select("node", "_t").dropDuplicates(["node"]).withColumn("_n", F.size("_t"))

    tok = nodes.select("node", "_n", F.explode("_t").alias("token"))
    freq = tok.groupBy("token").agg(F.count(F.lit(1)).alias("_df"))
    ranked = tok.join(freq, on="token", how="inner")
    w = Window.partitionBy("node").orderBy("_df", "token")
    prefix_len = F.col("_n") - F.floor((F.col("_n") * threshold_num + threshold_den - 1) / threshold_den) + 1
    prefix = ranked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= prefix_len).select("token", "node", "_n")

    l, r = prefix.alias("l"), prefix.alias("r")
    cand = l.join(r, on="token", how="inner").where(F.col("l.node") < F.col("r.node"))
    cand = cand.where(
        (F.col("r._n") * threshold_den >= F.col("l._n") * threshold_num)
        & (F.col("l._n") * threshold_den >= F.col("r._n") * threshold_num)
    ).select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct()
    ta = nodes.select(F.col("node").alias("a"), F.col("_t").alias("_ta"))
    tb = nodes.select(F.col("node").alias("b"), F.col("_t").alias("_tb"))
    pairs = cand.join(ta, on="a").join(tb, on="b")
    inter = F.size(F.array_intersect("_ta", "_tb"))
    union = F.size(F.array_union("_ta", "_tb"))
    edges = pairs.where(inter * threshold_den >= union * threshold_num).select("a", "b")

    comp = connected_components(nodes.select("node"), edges)
    tagged = q.join(comp, on="node", how="inner")
    per_group = tagged.groupBy("label").agg(
        F.min("question").alias("group_key"), F.count_distinct("question").alias("group_size")
    )
    return tagged.join(per_group, on="label", how="inner").select("question", "group_key", "group_size", "requests")
