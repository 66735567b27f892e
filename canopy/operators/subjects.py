"""What conversations are about: the species that questions and SQL name, and where the subject changes.

A text names a species if the species' common or Latin name occurs in it as whole words.
Texts repeat a lot, so each distinct text is searched once. A text and a name only meet if the
text holds the name's first word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.sqltext import sql_string_literals
from canopy.functions.text import normalize_question
from canopy.operators.messages import MESSAGE_KEY, one_per_message, sm, um
from canopy.operators.turns import with_turns

#: The catch-all value of trees whose species is unknown.
NO_SPECIES = "Tree(s) ::"


def species_names(trees: DataFrame) -> DataFrame:
    """``name``: the normalised Latin and common names in the ``species`` column, which holds "Latin :: Common"."""
    species = trees.where(F.col("species").isNotNull() & (F.col("species") != NO_SPECIES)).select("species").distinct()
    parts = F.split("species", "::", 2)
    return species.select(F.explode(F.transform(parts, normalize_question)).alias("name")).where("name != ''").distinct()


def names_held(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``text, name`` for every name that occurs in a distinct normalised ``text`` as consecutive whole words."""
    padded = lambda c: F.concat(F.lit(" "), c, F.lit(" "))
    words = texts.select("text").distinct().select("text", F.explode(F.array_distinct(F.split("text", " "))).alias("first"))
    listed = names.select("name", F.substring_index("name", " ", 1).alias("first"))
    return words.join(listed, on="first").where(F.contains(padded(F.col("text")), padded(F.col("name")))).select("text", "name")


def topic_shifts(log: DataFrame, trees: DataFrame) -> DataFrame:
    """Turns whose question names a species that the previous turn's SQL did not filter on, though it filtered on others.

    ``kept`` tells whether the question also names one of the previous ones, as in a comparison.
    """
    msgs = one_per_message(
        log.select(*MESSAGE_KEY, um().isNotNull().alias("is_question"), um()["text"].alias("question"), sql_string_literals(sm()["data"]["generated_sql"]).alias("literals"))
    )
    turns = with_turns(msgs)
    questions = turns.where("is_question").select("conversation_id", "turn", "question", normalize_question(F.col("question")).alias("text"))
    filtered = turns.select("conversation_id", (F.col("turn") + 1).alias("turn"), F.explode(F.transform("literals", normalize_question)).alias("text"))
    said = questions.select("conversation_id", "turn", "text", F.lit("question").alias("by")).unionByName(filtered.distinct().withColumn("by", F.lit("sql")))
    held = names_held(said, species_names(trees))

    def named(by: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("by") == by, F.col("name"))))

    per_turn = said.join(held, on="text").groupBy("conversation_id", "turn").agg(named("sql").alias("previous_names"), named("question").alias("_asked"))
    shifted = per_turn.withColumn("new_names", F.array_except("_asked", "previous_names")).where((F.size("previous_names") > 0) & (F.size("new_names") > 0))
    return shifted.join(questions, on=["conversation_id", "turn"]).select(
        "conversation_id", "turn", "question", "previous_names", "new_names", F.arrays_overlap("_asked", "previous_names").alias("kept")
    )
