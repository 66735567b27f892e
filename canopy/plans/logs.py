"""Jobs over the native reply log (``chat_messages``) and the request table.

Each job decodes one aspect of the agents' replies over the whole log: kinds, texts,
SQL, jobs, results, charts, citations and errors, and the conversation structure
(turns, history, links inside a turn). Constants ending in ``_SQL`` state results in
DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import figures
from canopy.operators import messages as M
from canopy.operators import subjects
from canopy.operators import turns as T
from canopy.sources.schemas import (
    MESSAGE_CHART_LINKS,
    MESSAGE_EVENTS,
    MESSAGE_FLAGS,
    MESSAGE_KINDS,
    MESSAGE_RESULT_SHAPES,
    MESSAGE_SKELETON,
)
from canopy.sources.tables import read_table


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "chat_messages")


def classify_messages(spark: SparkSession, base: str) -> DataFrame:
    """Kind, sub-kind and group of every message, with an unknown fallback."""
    return M.classify_messages(read_table(spark, base, "chat_messages", MESSAGE_KINDS))


def text_messages(spark: SparkSession, base: str) -> DataFrame:
    """Text replies with type, part count and preview; follow-ups one row per part."""
    return M.text_messages(_log(spark, base))


def query_datasources(spark: SparkSession, base: str) -> DataFrame:
    """Tables each data query read, one row per datasource."""
    return M.query_datasources(_log(spark, base))


def sql_messages(spark: SparkSession, base: str) -> DataFrame:
    """Generated SQL, or the matched verified question and its SQL."""
    return M.sql_messages(_log(spark, base))


def trace_answer_figures(spark: SparkSession, base: str) -> DataFrame:
    """Every figure quoted in a final answer, with the result, share or question it comes from."""
    return figures.trace_answer_figures(read_table(spark, base, "answer_messages"))


def conversation_topic_shift(spark: SparkSession, base: str) -> DataFrame:
    """Turns of drill-down conversations that turn to another species than the one before."""
    return subjects.topic_shifts(read_table(spark, base, "drilldown_messages"), read_table(spark, base, "street_trees"))


def clean_sql_text(spark: SparkSession, base: str) -> DataFrame:
    """Runnable SQL from logged SQL text."""
    return M.clean_sql_text(_log(spark, base))


def job_messages(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse job id, location and destination of every job message."""
    return M.job_messages(_log(spark, base))


def result_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Name, row count and typed column list of every embedded result."""
    return M.result_summaries(read_table(spark, base, "chat_messages", MESSAGE_RESULT_SHAPES))


def chart_messages(spark: SparkSession, base: str) -> DataFrame:
    """Chart requests and chart results with mark, title and image size."""
    return M.chart_messages(_log(spark, base))


def message_citations(spark: SparkSession, base: str) -> DataFrame:
    """Citation sources and byte-range anchors of reply messages."""
    return M.message_citations(_log(spark, base))


def error_messages(spark: SparkSession, base: str) -> DataFrame:
    """Preview of every in-stream error message."""
    return M.error_messages(_log(spark, base))


def result_cells(spark: SparkSession, base: str) -> DataFrame:
    """Embedded result tables as cells, with numbers parsed."""
    return M.result_cells(_log(spark, base))


def query_timings(spark: SparkSession, base: str) -> DataFrame:
    """Rows and seconds read from the agent's query-timing thoughts."""
    return M.query_timings(_log(spark, base))


def turn_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per request: time from question to last reply and message counts."""
    return M.turn_latency(read_table(spark, base, "chat_messages", MESSAGE_SKELETON))


def decode_message_log(spark: SparkSession, base: str) -> DataFrame:
    """Every message rendered as transcript lines, one row per line."""
    return M.describe_messages(_log(spark, base))


def request_event_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Per request, the ordered compact typed events the web endpoint returns."""
    return M.summarize_requests(read_table(spark, base, "chat_messages", MESSAGE_EVENTS))


def number_turns(spark: SparkSession, base: str) -> DataFrame:
    """Turn number of every message."""
    return T.number_turns(_log(spark, base))


def history_size(spark: SparkSession, base: str) -> DataFrame:
    """Messages held before each question."""
    return T.history_size(_log(spark, base))


def distinct_jobs(spark: SparkSession, base: str) -> DataFrame:
    """One row per warehouse job of a turn."""
    return T.distinct_jobs(_log(spark, base))


def chart_lineage(spark: SparkSession, base: str) -> DataFrame:
    """Each chart request linked to the result it draws."""
    return T.chart_lineage(read_table(spark, base, "chat_messages", MESSAGE_CHART_LINKS))


def cited_spans(spark: SparkSession, base: str) -> DataFrame:
    """Each citation anchor with its sources and the answer text it covers."""
    return T.cited_spans(_log(spark, base))


def history_carried(spark: SparkSession, base: str) -> DataFrame:
    """SQL literals carried over from an earlier turn's result."""
    return T.history_carried(_log(spark, base))


def request_modes(requests: DataFrame) -> DataFrame:
    """``server`` for requests answered from a stored conversation, else ``client``."""
    one = requests.dropDuplicates(["request_id"]).select("request_id", "context_mode")
    return one.select(
        "request_id", F.when(F.col("context_mode") == "conversation", "server").otherwise("client").alias("mode")
    )


def replay_history(spark: SparkSession, base: str) -> DataFrame:
    """Messages sent with each question in client or server mode."""
    modes = request_modes(read_table(spark, base, "ask_requests"))
    return T.replay_history(_log(spark, base), modes)


def compact_history(spark: SparkSession, base: str, last_turns: int | None = 3) -> DataFrame:
    """User messages and final responses of the last N turns."""
    return T.compact_history(_log(spark, base), last_turns)


def conversation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per conversation: turns, messages, duration, verified turns, errors, unanswered."""
    return T.conversation_summary(read_table(spark, base, "chat_messages", MESSAGE_FLAGS))


# ---------------------------------------------------------------------------
# DuckDB statements of some results, over views named after the tables.
# ---------------------------------------------------------------------------

_MSGS = "(SELECT DISTINCT ON (conversation_id, seq) * FROM chat_messages)"

CLASSIFY_MESSAGES_SQL = f"""
SELECT conversation_id, seq, request_id,
  CASE WHEN user_message IS NOT NULL THEN 'user'
       WHEN system_message.text IS NOT NULL THEN 'text'
       WHEN system_message.data IS NOT NULL THEN 'data'
       WHEN system_message.schema IS NOT NULL THEN 'schema'
       WHEN system_message.chart IS NOT NULL THEN 'chart'
       WHEN system_message.analysis IS NOT NULL THEN 'analysis'
       WHEN system_message.error IS NOT NULL THEN 'error'
       WHEN system_message.example_queries IS NOT NULL THEN 'example_queries'
       ELSE 'unknown' END AS kind,
  CASE WHEN user_message IS NOT NULL THEN NULL
       WHEN system_message.text IS NOT NULL THEN system_message.text.text_type
       WHEN system_message.data IS NOT NULL THEN
         CASE WHEN system_message.data.query IS NOT NULL THEN 'query'
              WHEN system_message.data.generated_sql IS NOT NULL THEN 'generated_sql'
              WHEN system_message.data.matched_query IS NOT NULL THEN 'matched_query'
              WHEN system_message.data.big_query_job IS NOT NULL THEN 'big_query_job'
              WHEN system_message.data.result IS NOT NULL THEN 'result' END
       WHEN system_message.schema IS NOT NULL THEN system_message.schema.kind
       WHEN system_message.chart IS NOT NULL THEN
         CASE WHEN system_message.chart.query IS NOT NULL THEN 'query'
              WHEN system_message.chart.result IS NOT NULL THEN 'result' END
       WHEN system_message.analysis IS NOT NULL THEN system_message.analysis.kind
       END AS sub_kind,
  CASE WHEN user_message IS NULL THEN coalesce(system_message.group_id, 0) END::INTEGER AS group_id,
  coalesce(len(system_message.citation.sources) > 0, false) AS has_citation
FROM {_MSGS}
"""

NUMBER_TURNS_SQL = f"""
SELECT conversation_id, seq,
       sum(CASE WHEN user_message IS NOT NULL THEN 1 ELSE 0 END)
         OVER (PARTITION BY conversation_id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS turn,
       user_message IS NOT NULL AS is_question
FROM {_MSGS}
"""

HISTORY_SIZE_SQL = f"""
SELECT conversation_id, seq, request_id, turn, history_size FROM (
  SELECT conversation_id, seq, request_id, user_message IS NOT NULL AS q,
         sum(CASE WHEN user_message IS NOT NULL THEN 1 ELSE 0 END)
           OVER (PARTITION BY conversation_id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS turn,
         (count(*) OVER (PARTITION BY conversation_id ORDER BY seq ROWS UNBOUNDED PRECEDING) - 1)::BIGINT AS history_size
  FROM {_MSGS}) WHERE q
"""

TURN_LATENCY_SQL = f"""
SELECT request_id, min(conversation_id) AS conversation_id, min(ts) AS first_ts, max(ts) AS last_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds,
       count(*) AS n_messages, count(*) FILTER (WHERE system_message IS NOT NULL) AS n_replies
FROM {_MSGS} GROUP BY request_id
"""

JOB_MESSAGES_SQL = f"""
SELECT conversation_id, seq, request_id, j.job_id, j.location, j.project_id,
  CASE WHEN j.destination_table IS NOT NULL THEN
    coalesce(j.destination_table.project_id, 'None') || '.' || coalesce(j.destination_table.dataset_id, 'None')
    || '.' || coalesce(j.destination_table.table_id, 'None') END AS destination
FROM (SELECT *, system_message.data.big_query_job AS j FROM {_MSGS})
WHERE j IS NOT NULL
"""

DISTINCT_JOBS_SQL = f"""
WITH t AS (
  SELECT conversation_id, seq, system_message.data.big_query_job AS j, user_message,
         sum(CASE WHEN user_message IS NOT NULL THEN 1 ELSE 0 END)
           OVER (PARTITION BY conversation_id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS turn
  FROM {_MSGS})
SELECT conversation_id, turn, j.job_id AS job_id, min(seq) AS first_seq, count(*) AS occurrences,
       arg_min(j.location, seq) AS location, arg_min(j.project_id, seq) AS project_id
FROM t WHERE j IS NOT NULL AND j.job_id IS NOT NULL
GROUP BY conversation_id, turn, j.job_id
"""

CONVERSATION_SUMMARY_SQL = f"""
WITH t AS (
  SELECT *, sum(CASE WHEN user_message IS NOT NULL THEN 1 ELSE 0 END)
           OVER (PARTITION BY conversation_id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS turn
  FROM {_MSGS})
SELECT conversation_id,
       count(*) FILTER (WHERE user_message IS NOT NULL) AS turns,
       count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT turn) FILTER (WHERE system_message.data.matched_query IS NOT NULL) AS verified_turns,
       count(*) FILTER (WHERE system_message.error IS NOT NULL) AS error_messages,
       coalesce(max(seq) FILTER (WHERE user_message IS NOT NULL) IS NOT NULL
         AND coalesce(max(seq) FILTER (WHERE system_message IS NOT NULL), -1)
             < max(seq) FILTER (WHERE user_message IS NOT NULL), false) AS unanswered
FROM t GROUP BY conversation_id
"""
