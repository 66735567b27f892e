"""Jobs over the envelope reply log (``a2a_replies``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import envelopes as E
from canopy.operators.messages import MESSAGE_KEY, data_sub_kind, message_kind, one_per_message, sm
from canopy.session import new_output_dir
from canopy.sources.schemas import MESSAGE_KINDS
from canopy.sources.sinks import write_snapshot
from canopy.sources.tables import read_table

EXPLODED_COLUMNS = [
    "request_id", "env_index", "part_index", "kind", "state", "final",
    "artifact_name", "sub_type", "message_id", "text", "data_json",
]


def _decoded(spark: SparkSession, base: str) -> DataFrame:
    return E.decode_bodies(read_table(spark, base, "a2a_replies"))


def ingest_envelope_log(spark: SparkSession, base: str) -> DataFrame:
    """Repair, parse and flag every reply body, and write the parsed table as a new snapshot."""
    summary = E.body_summary(_decoded(spark, base)).select(
        "request_id", "agent", "received_at", "repaired", "parsed", "n_envelopes", "context_id", "final_state"
    )
    return write_snapshot(summary, new_output_dir(spark, "envelope_log"))


def explode_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """One row per task, status part, bare status or artifact part, in order."""
    return E.explode_envelopes(_decoded(spark, base)).select(*EXPLODED_COLUMNS)


def decode_envelope_log(spark: SparkSession, base: str) -> DataFrame:
    """Ordered description lines of every reply body."""
    return E.describe_envelopes(_decoded(spark, base))


def envelope_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Envelope replies grouped into conversations by context id."""
    return E.envelope_conversations(_decoded(spark, base))


def task_states(spark: SparkSession, base: str) -> DataFrame:
    """Last state of each task and whether a final status arrived."""
    return E.task_states(_decoded(spark, base))


def markdown_result_cells(spark: SparkSession, base: str) -> DataFrame:
    """Results sent as Markdown tables, as cells."""
    return E.markdown_result_cells(E.explode_envelopes(_decoded(spark, base)))


def followup_questions(spark: SparkSession, base: str) -> DataFrame:
    """Suggested follow-up questions from both reply formats."""
    return E.followup_questions(_decoded(spark, base), read_table(spark, base, "chat_messages"))


def native_events(log: DataFrame) -> DataFrame:
    """Reply messages of the native log in the common event vocabulary."""
    msgs = one_per_message(log.where(sm().isNotNull()).select(*MESSAGE_KEY, "request_id", "system_message"))
    kind = message_kind(F.lit(None), sm())
    etype = F.when(kind == "data", F.concat(F.lit("data/"), F.coalesce(data_sub_kind(sm()["data"]), F.lit("None")))).otherwise(kind)
    return msgs.select(
        F.lit("native").alias("source"), "request_id", F.col("seq").alias("ordinal"), etype.alias("event_type"),
        F.lit(1).alias("n_parts"),
    )


def unify_events(spark: SparkSession, base: str) -> DataFrame:
    """Both reply formats in one event table."""
    native = native_events(read_table(spark, base, "chat_messages", MESSAGE_KINDS))
    return native.unionByName(E.a2a_events(_decoded(spark, base)))
