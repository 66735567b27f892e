"""Verified queries: authored question/SQL pairs of each agent, and matching questions to them.

Matching is by normalised text: lower-cased, with runs of characters that are not
letters or digits turned into one space. Exact matching is an equi-join on
``(agent, normalised question)``. Fuzzy matching scores token overlap (Jaccard) and
finds candidates through a join on ``(agent, token)``, so only pairs that share a
word are ever formed; the agent's example list is small and bounded by the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.text import normalize_question, question_tokens


def verified_examples(agents: DataFrame) -> DataFrame:
    """One row per agent example: index, question, SQL, normalised question, repeat flag."""
    ex = agents.select(
        F.col("name").alias("agent"),
        F.posexplode(F.col("published_context")["example_queries"]).alias("example_index", "_e"),
    )
    ex = ex.select(
        "agent",
        F.col("example_index").cast("int"),
        F.col("_e")["natural_language_question"].alias("question"),
        F.col("_e")["sql_query"].alias("sql_query"),
        normalize_question(F.col("_e")["natural_language_question"]).alias("normalized"),
    )
    w = Window.partitionBy("agent", "normalized").orderBy("example_index")
    dup = F.coalesce(F.col("normalized").isNotNull() & (F.row_number().over(w) > 1), F.lit(False))
    return ex.select("*", dup.alias("duplicate"))


def match_verified(questions: DataFrame, agents: DataFrame) -> DataFrame:
    """Per question: the lowest-index example of its own agent with an equal, non-empty normalised form.

    ``questions`` has ``request_id``, ``agent`` and ``question``.
    """
    ex = verified_examples(agents).where(F.col("normalized") != "")
    best = ex.groupBy("agent", "normalized").agg(
        F.min_by(F.struct("example_index", "question", "sql_query"), F.col("example_index")).alias("_m")
    )
    q = questions.select("request_id", "agent", normalize_question(F.col("question")).alias("normalized"))
    j = q.join(best, on=["agent", "normalized"], how="left")
    return j.select(
        "request_id",
        "agent",
        F.col("_m")["example_index"].alias("example_index"),
        F.col("_m")["question"].alias("matched_question"),
        F.col("_m")["sql_query"].alias("sql_query"),
    )


def fuzzy_match_verified(questions: DataFrame, agents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Per question: the example with the highest Jaccard score of at least ``min_score``, ties to the lowest index."""
    ex = verified_examples(agents).select("agent", "example_index", question_tokens("normalized").alias("_t"))
    ex = ex.select("agent", "example_index", F.size("_t").alias("_nb"), F.explode("_t").alias("token"))
    q = questions.select("request_id", "agent", question_tokens(normalize_question(F.col("question"))).alias("_t"))
    qt = q.select("request_id", "agent", F.size("_t").alias("_na"), F.explode("_t").alias("token"))
    shared = qt.join(ex, on=["agent", "token"], how="inner").groupBy("request_id", "example_index", "_na", "_nb").agg(
        F.count(F.lit(1)).alias("_i")
    )
    score = F.col("_i") / (F.col("_na") + F.col("_nb") - F.col("_i"))
    scored = shared.select("request_id", "example_index", score.alias("score")).where(F.col("score") >= F.lit(min_score))
    best = scored.groupBy("request_id").agg(
        F.max(F.struct(F.col("score"), (-F.col("example_index")).alias("_neg"))).alias("_b")
    )
    out = questions.select("request_id").join(best, on="request_id", how="left")
    return out.select(
        "request_id", (-F.col("_b")["_neg"]).cast("int").alias("example_index"), F.col("_b")["score"].alias("score")
    )
