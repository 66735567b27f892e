"""Running per-request facts kept in streaming state: outcome flags and verified answers.

Each query keeps one row of state per request (boolean facts that only ever turn
true), emits the rows a micro-batch changed, and appends them to a sink tagged with
the batch id. The final table takes, per request, the row of the latest batch; a
batch replayed after a restart writes identical rows, so it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy.operators import audit as G
from canopy.plans.reports import rate_by_agent, request_agents
from canopy.sources.schemas import MESSAGE_FLAGS
from canopy.sources.tables import read_stream, read_table, stream_path
from canopy.streaming.common import StreamPaths, append_batches, drain, read_sink


def latest_per_key(sink: DataFrame, key: str) -> DataFrame:
    """The row of the latest batch for every key of an update sink."""
    w = Window.partitionBy(key).orderBy(F.col("batch_id").desc())
    return sink.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def error_flag_updates(errors: DataFrame) -> DataFrame:
    """Streaming aggregation of the outcome facts of each request."""
    e = errors.select("request_id", "channel", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    exc, stream = F.col("channel") == "exception", F.col("channel") == "stream"
    marker, strict = G._has_marker(F.col("text")), G._has_strict_marker(F.col("text"))
    return e.groupBy("request_id").agg(
        F.bool_or(exc).alias("has_exception"),
        F.bool_or(exc & marker).alias("exception_marker"),
        F.bool_or(exc & strict).alias("exception_strict"),
        F.bool_or(stream).alias("has_stream"),
        F.bool_or(stream & marker).alias("stream_marker"),
        F.bool_or(stream & strict).alias("stream_strict"),
    )


def start_request_outcomes(errors: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Keep outcome facts per request from a stream of error records, appending changed rows to the sink."""
    return append_batches(error_flag_updates(errors), paths, "request_outcomes", available_now)


def start_verified_rate(messages: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Keep the verified flag per request from a stream of native messages, appending changed rows to the sink."""
    return append_batches(verified_updates(messages), paths, "verified_rate", available_now)


def run_request_outcomes(spark: SparkSession, base: str, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify request outcomes continuously as error records arrive; return the final codes."""
    paths = paths or StreamPaths.fresh(spark, "stream_request_outcomes")
    errors = read_stream(spark, stream_path(base, "request_errors"), "request_errors", max_files_per_trigger)
    drain(start_request_outcomes(errors, paths))
    ids = read_table(spark, base, "ask_requests").select("request_id").distinct()
    flags = read_sink(spark, paths, "request_id string, has_exception boolean, exception_marker boolean, exception_strict boolean, has_stream boolean, stream_marker boolean, stream_strict boolean, batch_id bigint")
    coded = G.outcome_codes(ids.join(latest_per_key(flags, "request_id"), on="request_id", how="left"))
    return coded.select("request_id", "code", "strict_code")


def verified_updates(messages: DataFrame) -> DataFrame:
    matched = F.col("user_message").isNull() & F.col("system_message")["data"]["matched_query"].isNotNull()
    return messages.groupBy("request_id").agg(F.bool_or(F.coalesce(matched, F.lit(False))).alias("verified"))


def run_verified_rate(spark: SparkSession, base: str, paths: StreamPaths | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running verified-answer rate per agent over the native log read as a stream."""
    paths = paths or StreamPaths.fresh(spark, "stream_verified_rate")
    msgs = read_stream(spark, stream_path(base, "chat_messages"), "chat_messages", max_files_per_trigger, MESSAGE_FLAGS)
    drain(start_verified_rate(msgs, paths))
    per = latest_per_key(read_sink(spark, paths, "request_id string, verified boolean, batch_id bigint"), "request_id")
    per = per.join(request_agents(read_table(spark, base, "ask_requests")), on="request_id", how="left")
    return rate_by_agent(per)
