"""Turn numbers and history sizes of conversations whose messages arrive as a stream.

A producer that sends only new messages still needs each question's turn number and the
size of the history before it. Messages arrive out of order, late and repeatedly, so both
can change until the last earlier message is in.

The stream keeps one row of state for every 64 consecutive positions of a conversation: which
of them hold a message, and which a question, as the bits of two numbers. A repeated message
sets a bit that is already set, so copies never count. After each batch the rows that changed
are appended to the sink. Reading the counters adds up the blocks before each question and
looks at single messages only inside its own, so old messages are not counted again.

State expires some time after its messages arrived. What comes later starts a new row for the
same block, and the rows of a block are put together by their bits on reading, so neither expiry
nor a batch written twice changes a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy.operators.turns import running_counts
from canopy.sources.schemas import MESSAGE_SKELETON
from canopy.sources.tables import read_stream, stream_path
from canopy.streaming.common import StreamPaths, append_batches, drain, read_sink

SINK_SCHEMA = (
    "conversation_id string, block bigint, messages bigint, questions bigint, "
    "asked array<struct<seq: bigint, request_id: string>>, batch_id bigint"
)
IDLE_TIMEOUT = "24 hours"


def _bits_from(seq: str) -> Column:
    """A number with the bit of the message's place in its block, and all higher ones, set."""
    return F.call_function("shiftleft", F.lit(-1).cast("long"), F.col(seq).bitwiseAND(63).cast("int"))


def _bit(seq: str) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.col(seq).bitwiseAND(63).cast("int"))


def block_updates(stream: DataFrame, idle_timeout: str = IDLE_TIMEOUT) -> DataFrame:
    """Streaming aggregation of which positions of each block hold messages and questions.

    Time is the time of arrival, so no message is dropped for carrying an old ``ts``.
    """
    question = F.col("user_message").isNotNull()
    msgs = stream.select("conversation_id", "seq", "request_id", question.alias("is_question"), F.current_timestamp().alias("arrival"))
    period = F.window("arrival", idle_timeout).alias("period")
    grouped = msgs.withWatermark("arrival", idle_timeout).groupBy(period, "conversation_id", F.shiftright("seq", 6).alias("block"))
    return grouped.agg(
        F.bit_or(_bit("seq")).alias("messages"),
        F.bit_or(F.when(F.col("is_question"), _bit("seq")).otherwise(F.lit(0).cast("long"))).alias("questions"),
        F.collect_set(F.when(F.col("is_question"), F.struct("seq", "request_id"))).alias("asked"),
    ).drop("period")


def start_conversation_counters(
    stream: DataFrame, paths: StreamPaths, available_now: bool = True, idle_timeout: str = IDLE_TIMEOUT
) -> StreamingQuery:
    return append_batches(block_updates(stream, idle_timeout), paths, "conversation_counters", available_now)


def conversation_counters(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Turn and history size of every question that has arrived so far."""
    blocks = read_sink(spark, paths, SINK_SCHEMA).groupBy("conversation_id", "block").agg(
        F.bit_or("messages").alias("messages"), F.bit_or("questions").alias("questions"), F.array_distinct(F.flatten(F.collect_list("asked"))).alias("asked")
    )
    in_block = {"turns": F.bit_count("questions"), "size": F.bit_count("messages")}
    counted = running_counts(blocks, ["conversation_id"], "block", in_block).select("*", F.inline("asked"))
    # Of the question's own block, take back what comes after it.
    later_questions = F.bit_count(F.col("questions").bitwiseAND(_bits_from("seq"))) - 1
    not_before = F.bit_count(F.col("messages").bitwiseAND(_bits_from("seq")))
    return counted.select(
        "conversation_id", "seq", "request_id", (F.col("turns") - later_questions).alias("turn"), (F.col("size") - not_before).alias("history_size")
    )


def run_conversation_counters(
    spark: SparkSession,
    base: str,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
    idle_timeout: str = IDLE_TIMEOUT,
) -> DataFrame:
    """Drain the native log into the table of blocks and return the counters of its questions."""
    paths = paths or StreamPaths.fresh(spark, "stream_conversation_counters")
    stream = read_stream(spark, stream_path(base, "chat_messages"), "chat_messages", max_files_per_trigger, MESSAGE_SKELETON)
    drain(start_conversation_counters(stream, paths, idle_timeout=idle_timeout))
    return conversation_counters(spark, paths)
