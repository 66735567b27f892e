"""Replies of both formats as answers: their text, SQL, errors, and the questions they led to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.sqltext import unwrap_sql
from canopy.functions.text import normalize_question
from canopy.operators.envelopes import body_parts, envelope_conversations, reply_followups
from canopy.operators.messages import MESSAGE_KEY, one_per_message, sm, um
from canopy.operators.turns import with_turns
from canopy.operators.verified import verified_examples

NO_TEXTS = "array<string>"


def _clean_sql(texts: Column) -> Column:
    return F.array_distinct(F.filter(F.transform(texts, unwrap_sql), lambda s: s.isNotNull() & (s != "")))


def _joined(texts: Column) -> Column:
    present = F.filter(texts, lambda t: t.isNotNull())
    return F.when(F.size(present) > 0, F.array_join(present, "\n"))


def native_answers(log: DataFrame) -> DataFrame:
    """Per request of the native log: ``answer, sql, verified, error`` of its reply messages in order."""
    text, data = sm()["text"], sm()["data"]
    sql = F.coalesce(data["generated_sql"], data["matched_query"]["example_query"]["sql_query"])
    said = F.when(text["text_type"] == "FINAL_RESPONSE", text["parts"])
    msgs = one_per_message(
        log.where(sm().isNotNull()).select(
            *MESSAGE_KEY, "request_id", said.alias("said"), sql.alias("sql"), sm()["error"]["text"].alias("error"), data["matched_query"].isNotNull().alias("matched")
        )
    )
    # What one reply says, in order; messages that add nothing are left out.
    tells = F.coalesce("sql", "error").isNotNull() | F.col("said").isNotNull()
    replies = msgs.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.when(tells, F.struct(*MESSAGE_KEY, "said", "sql", "error")))).alias("m"),
        F.bool_or(F.coalesce("matched", F.lit(False))).alias("verified"),
    )
    said_in_order = F.flatten(F.filter(F.col("m.said"), lambda parts: parts.isNotNull()))
    errors = F.filter(F.col("m.error"), lambda e: e.isNotNull())
    return replies.select("request_id", _joined(said_in_order).alias("answer"), _clean_sql(F.col("m.sql")).alias("sql"), "verified", F.get(errors, 0).alias("error"))


def envelope_answers(decoded: DataFrame) -> DataFrame:
    """Per envelope reply: ``parsed`` and the ``answer, sql, verified, error`` of its parts in order."""
    parts = decoded.select("request_id", "parsed", F.when(F.col("parsed"), body_parts(decoded)).alias("p"))

    def texts(*kinds: str) -> Column:
        found = F.transform(F.filter("p", lambda p: p["sub_type"].isin(*kinds)), lambda p: p["text"])
        return F.filter(found, lambda t: t.isNotNull())

    verified = F.exists("p", lambda p: F.coalesce(p["sub_type"].isin("matched_query_question", "matched_query_sql"), F.lit(False)))
    return parts.select(
        "request_id", "parsed", _joined(texts("final_response")).alias("answer"), _clean_sql(texts("generated_sql", "matched_query_sql")).alias("sql"),
        verified.alias("verified"), F.get(texts("error"), 0).alias("error"),
    )


def answer_table(requests: DataFrame, log: DataFrame, decoded: DataFrame) -> DataFrame:
    """One row per request with its question and what its reply says, from the log of its format.

    ``status`` is ``none`` without a reply and ``unreadable`` if its body is broken, else ``ok``.
    """
    asked = requests.dropDuplicates(["request_id"]).select("request_id", "agent", "question", F.coalesce(F.col("reply_format") == "a2a", F.lit(False)).alias("enveloped"))
    replies = native_answers(log).withColumns({"parsed": F.lit(True), "enveloped": F.lit(False)}).unionByName(envelope_answers(decoded).withColumn("enveloped", F.lit(True)))
    status = F.when(F.col("parsed").isNull(), "none").when(F.col("parsed"), "ok").otherwise("unreadable")
    return asked.join(replies, on=["request_id", "enveloped"], how="left").select(
        "request_id", "agent", "question", status.alias("status"), "answer", F.coalesce("sql", F.array().cast(NO_TEXTS)).alias("sql"),
        F.coalesce("verified", F.lit(False)).alias("verified"), "error",
    )


def generated_statements(log: DataFrame, decoded: DataFrame) -> DataFrame:
    """Distinct ``request_id, sql`` for the runnable SQL that agents generated, from both logs."""
    parts = F.filter(body_parts(decoded), lambda p: p["sub_type"] == "generated_sql")
    native = log.select("request_id", sm()["data"]["generated_sql"].alias("sql")).where("sql IS NOT NULL")
    enveloped = decoded.where("parsed").select("request_id", F.explode(F.transform(parts, lambda p: p["text"])).alias("sql"))
    return native.unionByName(enveloped).select("request_id", unwrap_sql("sql").alias("sql")).where("sql != ''").distinct()


def opening_requests(log: DataFrame, decoded: DataFrame) -> DataFrame:
    """Distinct ``request_id`` of the requests that open a conversation, in either log."""
    turns = with_turns(one_per_message(log.select(*MESSAGE_KEY, "request_id", um().isNotNull().alias("is_question"))))
    native = turns.where(F.col("is_question") & (F.col("turn") == 1)).select("request_id")
    return native.unionByName(envelope_conversations(decoded).where("turn = 1").select("request_id")).distinct()


def query_proposals(requests: DataFrame, log: DataFrame, decoded: DataFrame, agents: DataFrame) -> DataFrame:
    """Questions that an agent's verified queries do not cover, with the SQL most often generated for them.

    ``openers`` counts the requests that opened a conversation; the SQL of the others may lean on
    what was said before. Of equally frequent wordings or statements the smallest text is given.
    """
    group = ["agent", "normalized"]
    asked = requests.where("agent IS NOT NULL").dropDuplicates(["request_id"]).select("request_id", "agent", "question", normalize_question(F.col("question")).alias("normalized"))
    covered = verified_examples(agents).select(*group).distinct()
    open_questions = asked.where("normalized != ''").join(covered, on=group, how="left_anti")
    openers = opening_requests(log, decoded).withColumn("opens", F.lit(True))

    def most_frequent(rows: DataFrame, text: str, n: str) -> DataFrame:
        counts = rows.groupBy(*group, text).agg(F.count(F.lit(1)).alias("n"))
        best = F.min(F.struct((-F.col("n")).alias("n"), text))
        found = counts.groupBy(*group).agg(best.alias("best"), F.count(F.lit(1)).alias("variants"))
        return found.select(*group, F.col(f"best.{text}").alias(text), (-F.col("best.n")).alias(n), "variants")

    statements = most_frequent(open_questions.join(generated_statements(log, decoded), on="request_id"), "sql", "sql_requests")
    wording = most_frequent(open_questions, "question", "n").select(*group, "question")
    totals = open_questions.join(openers, on="request_id", how="left").groupBy(*group).agg(F.count(F.lit(1)).alias("requests"), F.count("opens").alias("openers"))
    return statements.join(totals, on=group).join(wording, on=group).select(
        *group, "question", "requests", "openers", F.col("sql").alias("sql_query"), "sql_requests", F.col("variants").alias("sql_variants")
    )


def followup_uptake(requests: DataFrame, log: DataFrame, decoded: DataFrame) -> DataFrame:
    """How often each follow-up question was suggested, and how often it was what the user asked next.

    Questions are the same if they differ only in case, spacing and punctuation. A suggestion
    counts once per turn.
    """
    text = sm()["text"]
    offered = F.when(text["text_type"] == "FOLLOWUP_QUESTIONS", text["parts"])
    turns = with_turns(one_per_message(log.select(*MESSAGE_KEY, um().isNotNull().alias("is_question"), um()["text"].alias("asked"), offered.alias("offered"))))
    native = turns.select(F.struct(F.lit("native").alias("log"), F.col("conversation_id").alias("id")).alias("talk"), "turn", "is_question", "asked", "offered")
    # A reply without a context is a conversation of its own.
    alone = F.struct(F.when(F.col("context_id").isNull(), "reply").otherwise("a2a").alias("log"), F.coalesce("context_id", "request_id").alias("id"))
    placed = envelope_conversations(decoded).select("request_id", alone.alias("talk"), F.coalesce("turn", F.lit(1)).alias("turn"))
    questions = requests.dropDuplicates(["request_id"]).select("request_id", F.col("question").alias("asked"))
    suggested = native.select("talk", "turn", F.explode("offered").alias("question")).unionByName(
        reply_followups(decoded).join(placed, on="request_id").select("talk", "turn", "question")
    )
    suggested = suggested.withColumn("normalized", normalize_question(F.col("question"))).where("normalized != ''").distinct()
    following = native.where("is_question").select("talk", "turn", "asked").unionByName(placed.join(questions, on="request_id", how="left").select("talk", "turn", "asked"))
    following = following.select("talk", (F.col("turn") - 1).alias("turn"), F.coalesce(normalize_question(F.col("asked")), F.lit("")).alias("next"))
    counted = suggested.select("talk", "turn", "normalized").distinct().join(following, on=["talk", "turn"], how="left").groupBy("normalized").agg(
        F.count(F.lit(1)).alias("suggested"), F.count("next").alias("continued"), F.count_if(F.col("next") == F.col("normalized")).alias("taken")
    )
    wording = suggested.groupBy("normalized", "question").agg(F.count(F.lit(1)).alias("n")).groupBy("normalized").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "question"))["question"].alias("question")
    )
    return counted.join(wording, on="normalized").select("normalized", "question", "suggested", "continued", "taken", (F.col("taken") / F.col("suggested")).alias("uptake"))
