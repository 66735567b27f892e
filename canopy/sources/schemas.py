"""Declared schemas of every table the jobs read.

Tables are always read with these schemas, never with inference, so that a file
with a drifted or partial schema fails loudly or reads missing columns as null.
"""

from __future__ import annotations

TABLE_REF = "STRUCT<project_id: STRING, dataset_id: STRING, table_id: STRING>"
EXAMPLE_QUERY = "STRUCT<natural_language_question: STRING, sql_query: STRING>"
CONTEXT = (
    f"STRUCT<system_instruction: STRING, tables: ARRAY<{TABLE_REF}>, "
    f"example_queries: ARRAY<{EXAMPLE_QUERY}>>"
)

SYSTEM_MESSAGE = (
    "STRUCT<"
    "group_id: INT, "
    "text: STRUCT<parts: ARRAY<STRING>, text_type: STRING>, "
    "data: STRUCT<"
    f"query: STRUCT<question: STRING, name: STRING, datasources: ARRAY<STRUCT<bigquery_table_reference: {TABLE_REF}, other_source: STRING>>>, "
    "generated_sql: STRING, "
    f"matched_query: STRUCT<example_query: {EXAMPLE_QUERY}>, "
    f"big_query_job: STRUCT<project_id: STRING, job_id: STRING, location: STRING, destination_table: {TABLE_REF}>, "
    "result: STRUCT<name: STRING, data: ARRAY<ARRAY<STRUCT<key: STRING, value: STRING>>>, "
    "schema: STRUCT<fields: ARRAY<STRUCT<name: STRING, type_: STRING, mode: STRING>>>>>, "
    "schema: STRUCT<kind: STRING>, "
    "chart: STRUCT<query: STRUCT<data_result_name: STRING, instructions: STRING>, "
    "result: STRUCT<vega_config: STRING, image: STRUCT<data: BINARY>>>, "
    "analysis: STRUCT<kind: STRING>, "
    f"example_queries: STRUCT<queries: ARRAY<{EXAMPLE_QUERY}>>, "
    "error: STRUCT<text: STRING>, "
    "citation: STRUCT<sources: ARRAY<STRUCT<id: STRING, title: STRING, uri: STRING, glossary_term: STRING, "
    f"example_query: {EXAMPLE_QUERY}>>, "
    "anchors: ARRAY<STRUCT<text_message_anchor: STRUCT<start_offset_bytes: INT, end_offset_bytes: INT, "
    "source_ids: ARRAY<STRING>>>>>"
    ">"
)

# All native reply logs share one layout.
MESSAGE_LOG = (
    "conversation_id STRING, request_id STRING, seq BIGINT, ts TIMESTAMP, "
    f"user_message STRUCT<text: STRING>, system_message {SYSTEM_MESSAGE}"
)

TABLES: dict[str, str] = {
    "street_trees": (
        "tree_id BIGINT, species STRING, care_taker STRING, dbh STRING, legal_status STRING, "
        "address STRING, site_info STRING, plot_size STRING, latitude DOUBLE, longitude DOUBLE, "
        "plant_date TIMESTAMP, permit_notes STRING, updated_at TIMESTAMP"
    ),
    "chat_messages": MESSAGE_LOG,
    "drilldown_messages": MESSAGE_LOG,
    "answer_messages": MESSAGE_LOG,
    "a2a_replies": "request_id STRING, agent STRING, received_at TIMESTAMP, body BINARY",
    "ask_requests": (
        "request_id STRING, ts TIMESTAMP, question STRING, context_mode STRING, "
        f"inline_context {CONTEXT}, agent STRING, conversation STRING, reply_format STRING, "
        "identity_mode STRING, runtime_sa STRING, target_sa STRING, end_user STRING, "
        "has_bearer BOOLEAN, credentials_principal STRING, billing_project STRING, "
        "table_ref STRING, run_id STRING, control STRING"
    ),
    "request_errors": "request_id STRING, channel STRING, text STRING",
    "data_agents": (
        f"name STRING, display_name STRING, description STRING, published_context {CONTEXT}, "
        "create_time TIMESTAMP, update_time TIMESTAMP"
    ),
    "agent_updates": (
        f"name STRING, display_name STRING, description STRING, published_context {CONTEXT}, "
        "submitted_at TIMESTAMP"
    ),
    "chat_sessions": "name STRING, agents ARRAY<STRING>, create_time TIMESTAMP",
    "iam_grants": "principal STRING, role STRING, resource STRING, granted_at TIMESTAMP",
    "role_permissions": "role STRING, permission STRING, plane STRING",
    "service_deployments": (
        "project STRING, service STRING, region STRING, identity_mode STRING, runtime_sa STRING, "
        "target_sa STRING, invoker STRING, billing_project STRING, table_ref STRING, agent STRING, "
        "deployed_at TIMESTAMP"
    ),
}

# Narrow views of the message log for jobs that only ask whether a row is a question,
# a reply, a verified answer or an error. Parquet records a struct's nullness in every
# one of its leaves, so a struct read through a single leaf is null exactly when the
# stored struct is; these schemas let such jobs skip the large reply payloads.
MESSAGE_SKELETON = (
    "conversation_id STRING, request_id STRING, seq BIGINT, ts TIMESTAMP, "
    "user_message STRUCT<text: STRING>, system_message STRUCT<group_id: INT>"
)
MESSAGE_FLAGS = (
    "conversation_id STRING, request_id STRING, seq BIGINT, ts TIMESTAMP, "
    "user_message STRUCT<text: STRING>, system_message STRUCT<group_id: INT, "
    "data: STRUCT<matched_query: STRUCT<example_query: STRUCT<sql_query: STRING>>>, error: STRUCT<text: STRING>>"
)

# Enough of every reply struct to tell its kind and sub-kind, one small leaf each.
MESSAGE_KINDS = (
    "conversation_id STRING, request_id STRING, seq BIGINT, ts TIMESTAMP, user_message STRUCT<text: STRING>, "
    "system_message STRUCT<group_id: INT, text: STRUCT<text_type: STRING>, "
    "data: STRUCT<query: STRUCT<name: STRING>, generated_sql: STRING, "
    "matched_query: STRUCT<example_query: STRUCT<sql_query: STRING>>, big_query_job: STRUCT<job_id: STRING>, "
    "result: STRUCT<name: STRING>>, schema: STRUCT<kind: STRING>, "
    "chart: STRUCT<query: STRUCT<data_result_name: STRING>, result: STRUCT<vega_config: STRING>>, "
    "analysis: STRUCT<kind: STRING>, example_queries: STRUCT<queries: ARRAY<STRUCT<sql_query: STRING>>>, "
    "error: STRUCT<text: STRING>, citation: STRUCT<sources: ARRAY<STRUCT<id: STRING>>>>"
)

# Chart requests and the names and record counts of results (records through one leaf).
MESSAGE_CHART_LINKS = (
    "conversation_id STRING, request_id STRING, seq BIGINT, ts TIMESTAMP, user_message STRUCT<text: STRING>, "
    "system_message STRUCT<group_id: INT, chart: STRUCT<query: STRUCT<data_result_name: STRING>>, "
    "data: STRUCT<result: STRUCT<name: STRING, data: ARRAY<ARRAY<STRUCT<key: STRING>>>>>>"
)

# Result names, typed field lists and record counts (records through one leaf).
MESSAGE_RESULT_SHAPES = (
    "conversation_id STRING, request_id STRING, seq BIGINT, ts TIMESTAMP, "
    "system_message STRUCT<data: STRUCT<result: STRUCT<name: STRING, data: ARRAY<ARRAY<STRUCT<key: STRING>>>, "
    "schema: STRUCT<fields: ARRAY<STRUCT<name: STRING, type_: STRING>>>>>>"
)

# What the compact event list shows: kinds, texts, errors, job ids, result names and counts.
MESSAGE_EVENTS = (
    "conversation_id STRING, request_id STRING, seq BIGINT, ts TIMESTAMP, user_message STRUCT<text: STRING>, "
    "system_message STRUCT<group_id: INT, text: STRUCT<parts: ARRAY<STRING>, text_type: STRING>, "
    "data: STRUCT<query: STRUCT<name: STRING>, generated_sql: STRING, "
    "matched_query: STRUCT<example_query: STRUCT<sql_query: STRING>>, "
    "big_query_job: STRUCT<job_id: STRING, location: STRING>, "
    "result: STRUCT<name: STRING, data: ARRAY<ARRAY<STRUCT<key: STRING>>>>>, schema: STRUCT<kind: STRING>, "
    "chart: STRUCT<query: STRUCT<data_result_name: STRING>, result: STRUCT<vega_config: STRING>>, "
    "analysis: STRUCT<kind: STRING>, example_queries: STRUCT<queries: ARRAY<STRUCT<sql_query: STRING>>>, "
    "error: STRUCT<text: STRING>, citation: STRUCT<sources: ARRAY<STRUCT<id: STRING>>>>"
)

PART = (
    "STRUCT<text: STRING, data: STRING, "
    "metadata: STRUCT<gda_message: STRUCT<type: STRING, subType: STRING, messageId: STRING>>>"
)

# One envelope of a reply body, which is a JSON array of them; each holds one of task,
# statusUpdate or artifactUpdate. A part's ``data`` is kept as JSON text.
ENVELOPE = (
    "STRUCT<"
    "task: STRUCT<id: STRING, contextId: STRING, status: STRUCT<state: STRING>>, "
    "statusUpdate: STRUCT<taskId: STRING, contextId: STRING, final: BOOLEAN, "
    "status: STRUCT<state: STRING, message: STRUCT<messageId: STRING, role: STRING, "
    f"content: ARRAY<{PART}>>>>, "
    "artifactUpdate: STRUCT<taskId: STRING, contextId: STRING, lastChunk: BOOLEAN, "
    f"artifact: STRUCT<artifactId: STRING, name: STRING, parts: ARRAY<{PART}>>>"
    ">"
)


def table_schema(name: str) -> str:
    """The declared schema of table ``name``, as DDL accepted by ``DataFrameReader.schema``."""
    return TABLES[name]
