"""Cross-table reports: verified-answer rates, log coverage, agent usage, and tree ingestion."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators.ingest import ingest_trees
from canopy.operators import answers
from canopy.operators import audit as G
from canopy.operators import envelopes as E
from canopy.operators.answers import answer_table
from canopy.operators.messages import MESSAGE_KEY, one_per_message, sm, um
from canopy.operators.turns import with_turns
from canopy.session import new_output_dir
from canopy.sources.schemas import MESSAGE_FLAGS
from canopy.sources.sinks import write_snapshot
from canopy.sources.tables import read_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def native_request_verified(chat: DataFrame) -> DataFrame:
    """Per request of the native log: whether any message carries a matched verified query."""
    matched = sm()["data"]["matched_query"].isNotNull()
    return chat.groupBy("request_id").agg(F.bool_or(F.coalesce(matched, F.lit(False))).alias("verified"))


def request_agents(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"]).select("request_id", "agent")


def rate_by_agent(per_request: DataFrame) -> DataFrame:
    out = per_request.groupBy("agent").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("verified").alias("verified")
    )
    return out.withColumn("verified_rate", F.col("verified") / F.col("requests"))


def verified_turns(spark: SparkSession, base: str) -> DataFrame:
    """Verified-answer rate per agent over the requests of the native log."""
    per = native_request_verified(read_table(spark, base, "chat_messages", MESSAGE_FLAGS))
    per = per.join(request_agents(_t(spark, base, "ask_requests")), on="request_id", how="left")
    return rate_by_agent(per)


def a2a_request_verified(decoded: DataFrame) -> DataFrame:
    """Per envelope reply: whether a part reports a matched verified query (unparsable bodies: not verified)."""
    subtypes = F.flatten(
        F.transform(
            F.coalesce(F.col("envelopes"), F.array()),
            lambda e: F.concat(
                F.transform(F.coalesce(e["statusUpdate"]["status"]["message"]["content"], F.array()), lambda p: p["metadata"]["gda_message"]["subType"]),
                F.transform(F.coalesce(e["artifactUpdate"]["artifact"]["parts"], F.array()), lambda p: p["metadata"]["gda_message"]["subType"]),
            ),
        )
    )
    return decoded.select(
        "request_id", "agent",
        F.coalesce(F.exists(subtypes, lambda s: s.isin("matched_query_question", "matched_query_sql")), F.lit(False)).alias("verified"),
        F.coalesce(F.exists(subtypes, lambda s: s.startswith("matched_query")), F.lit(False)).alias("verified_prefix"),
    )


def verified_rate_by_format(spark: SparkSession, base: str) -> DataFrame:
    """Verified-answer rates of the native and envelope formats per agent, side by side."""
    native = native_request_verified(read_table(spark, base, "chat_messages", MESSAGE_FLAGS)).join(
        request_agents(_t(spark, base, "ask_requests")), on="request_id", how="left"
    )
    a2a = a2a_request_verified(E.decode_bodies(_t(spark, base, "a2a_replies"))).select("request_id", "agent", "verified")
    both = rate_by_agent(native).withColumn("format", F.lit("native")).unionByName(
        rate_by_agent(a2a).withColumn("format", F.lit("a2a"))
    )
    return both.select("format", "agent", "requests", "verified", "verified_rate")


def query_latency_by_agent(spark: SparkSession, base: str, threshold_s: float = 2.0) -> DataFrame:
    """Per agent: timed queries, approximate median and 90th percentile seconds, and the share above a threshold.

    Timings come from the agent's 'Query returned N rows in S s' thoughts of the native
    log; the agent of each request comes from the request table (null when absent).
    """
    from canopy.operators.messages import query_timings

    timed = query_timings(_t(spark, base, "chat_messages")).join(
        request_agents(_t(spark, base, "ask_requests")), on="request_id", how="left"
    )
    out = timed.groupBy("agent").agg(
        F.count(F.lit(1)).alias("queries"),
        F.percentile_approx("seconds", [0.5, 0.9], 10000).alias("_p"),
        F.avg((F.col("seconds") > F.lit(threshold_s)).cast("double")).alias("slow_share"),
    )
    return out.select("agent", "queries", F.col("_p")[0].alias("p50_seconds"), F.col("_p")[1].alias("p90_seconds"), "slow_share")


def request_log_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Every request has its reply in the log of its format, and every logged reply has a request.

    The three id sets are tagged and unioned, then folded per id in one aggregation
    instead of two full outer joins. A request without a reply format, or with one that has
    no log, should be in neither log. Rows whose status is not ``ok`` are written to a
    quarantine table.
    """
    req = _t(spark, base, "ask_requests").select(
        "request_id", F.col("reply_format").alias("_fmt"), F.lit(1).alias("_r"), F.lit(0).alias("_n"), F.lit(0).alias("_a")
    )
    nat = _t(spark, base, "chat_messages").select(
        "request_id", F.lit(None).cast("string").alias("_fmt"), F.lit(0).alias("_r"), F.lit(1).alias("_n"), F.lit(0).alias("_a")
    )
    a2a = _t(spark, base, "a2a_replies").select(
        "request_id", F.lit(None).cast("string").alias("_fmt"), F.lit(0).alias("_r"), F.lit(0).alias("_n"), F.lit(1).alias("_a")
    )
    agg = req.unionByName(nat).unionByName(a2a).groupBy("request_id").agg(
        F.max("_fmt").alias("reply_format"), (F.max("_r") == 1).alias("in_requests"),
        (F.max("_n") == 1).alias("in_native"), (F.max("_a") == 1).alias("in_a2a"),
    )
    fmt = F.coalesce("reply_format", F.lit(""))
    in_own = ((fmt == "native") & F.col("in_native")) | ((fmt == "a2a") & F.col("in_a2a"))
    status = (
        F.when(~F.col("in_requests"), "orphan_reply")
        .when(in_own, "ok")
        .when(F.col("in_native") | F.col("in_a2a"), "wrong_log")
        .when(fmt.isin("native", "a2a"), "missing_reply")
        .otherwise("ok")
    )
    out = agg.select("request_id", "reply_format", "in_requests", "in_native", "in_a2a", status.alias("status"))
    result = write_snapshot(out, new_output_dir(spark, "request_log_coverage"))
    write_snapshot(result.where(F.col("status") != "ok"), new_output_dir(spark, "request_log_quarantine"))
    return result


def build_answer_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the table other reports start from: every request with its answer, SQL, verified flag and first error."""
    out = answer_table(_t(spark, base, "ask_requests"), _t(spark, base, "chat_messages"), E.decode_bodies(_t(spark, base, "a2a_replies")))
    return write_snapshot(out, new_output_dir(spark, "answer_table"))


def propose_verified_queries(spark: SparkSession, base: str) -> DataFrame:
    """Questions worth a verified query: not covered by the agent's catalog, with the SQL most often generated for them."""
    decoded = E.decode_bodies(_t(spark, base, "a2a_replies"))
    return answers.query_proposals(_t(spark, base, "ask_requests"), _t(spark, base, "chat_messages"), decoded, _t(spark, base, "data_agents"))


def followup_uptake(spark: SparkSession, base: str) -> DataFrame:
    """How often suggested follow-up questions were what users asked next."""
    decoded = E.decode_bodies(_t(spark, base, "a2a_replies"))
    return answers.followup_uptake(_t(spark, base, "ask_requests"), _t(spark, base, "chat_messages"), decoded)


#: Ways of asking in which the client sends the whole history with each question.
RESENDING_MODES = ["inline", "agent"]


def compare_connection_approaches(spark: SparkSession, base: str) -> DataFrame:
    """Per way of asking: requests, replies, messages sent, verified answers, denials and seconds to the last reply."""
    req = _t(spark, base, "ask_requests").dropDuplicates(["request_id"]).select("request_id", "context_mode", "ts")
    matched = F.coalesce(sm()["data"]["matched_query"].isNotNull(), F.lit(False))
    log = _t(spark, base, "chat_messages")
    msgs = one_per_message(
        log.select(*MESSAGE_KEY, "request_id", "ts", um().isNotNull().alias("is_question"), sm().isNotNull().alias("is_reply"), matched.alias("matched"))
    )
    native = with_turns(msgs).groupBy("request_id").agg(
        F.sum(F.when(F.col("is_question"), F.col("position"))).alias("sent"), F.max(F.when(F.col("is_reply"), F.col("ts"))).alias("last_message"), F.bool_or("matched").alias("native_verified")
    )
    decoded = E.decode_bodies(_t(spark, base, "a2a_replies"))
    a2a = decoded.select("request_id", "received_at").join(a2a_request_verified(decoded).select("request_id", "verified_prefix"), on="request_id")
    codes = G.classify_outcomes(req, _t(spark, base, "request_errors")).select("request_id", "code")
    j = req.join(native, on="request_id", how="left").join(a2a, on="request_id", how="left").join(codes, on="request_id")
    last = F.greatest("last_message", "received_at")
    sent = F.when(F.col("context_mode").isin(RESENDING_MODES), F.coalesce("sent", F.lit(1))).otherwise(1)
    return j.groupBy("context_mode").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(last).alias("replied"),
        F.sum(sent).alias("messages_sent"),
        F.count_if(F.coalesce("native_verified", F.lit(False)) | F.coalesce("verified_prefix", F.lit(False))).alias("verified"),
        F.count_if(F.col("code") == 3).alias("denied"),
        F.avg((F.unix_micros(last) - F.unix_micros("ts")) / 1e6).alias("avg_seconds"),
    )


def agent_usage_report(spark: SparkSession, base: str) -> DataFrame:
    """Per agent: requests, distinct askers, denials and verified answers across both formats."""
    req = _t(spark, base, "ask_requests").dropDuplicates(["request_id"])
    codes = G.classify_outcomes(req, _t(spark, base, "request_errors")).select("request_id", "code")
    nat = native_request_verified(read_table(spark, base, "chat_messages", MESSAGE_FLAGS)).where("verified").select("request_id")
    a2a = a2a_request_verified(E.decode_bodies(_t(spark, base, "a2a_replies"))).where("verified_prefix").select("request_id")
    verified = nat.unionByName(a2a).distinct().withColumn("_v", F.lit(True))
    j = req.select("request_id", "agent", "end_user", "ts").join(codes, on="request_id", how="left").join(
        verified, on="request_id", how="left"
    )
    return j.groupBy("agent").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("end_user").alias("askers"),
        F.count_if(F.col("code") == 3).alias("denied"),
        F.count_if(F.coalesce(F.col("_v"), F.lit(False))).alias("verified"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def ingest_street_trees(spark: SparkSession, base: str) -> DataFrame:
    """Load raw tree rows with the declared schema, quarantine bad rows, write one current row per tree."""
    out = ingest_trees(_t(spark, base, "street_trees"), new_output_dir(spark, "street_trees_ingest"))
    log.info("street_trees ingest: %s", out.counts)
    return out.current


_VALID = r"regexp_full_match(trim(dbh, ' '), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')"

INGEST_STREET_TREES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM street_trees)
SELECT tree_id, species, care_taker, dbh,
       CASE WHEN {_VALID} THEN CAST(trim(dbh, ' ') AS DOUBLE) END AS dbh_value, updated_at, versions
FROM (SELECT *, count(*) OVER (PARTITION BY tree_id) AS versions,
             row_number() OVER (PARTITION BY tree_id ORDER BY updated_at DESC, dbh DESC NULLS LAST,
                                species DESC NULLS LAST, care_taker DESC NULLS LAST) AS rn
      FROM d)
WHERE rn = 1
"""
