"""Jobs over the agent catalog, stored conversations, resource names and verified queries."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.names import resource_name_parts, table_ref_parts
from canopy.operators import catalog as K
from canopy.operators.analytics import materialize
from canopy.operators import rechecks as R
from canopy.operators import verified as V
from canopy.operators.graph import variant_groups
from canopy.session import new_output_dir
from canopy.sources.sinks import write_snapshot
from canopy.sources.tables import read_table

log = logging.getLogger(__name__)

#: Authored statements whose rows are computed in one plan.
STATEMENTS_PER_PLAN = 50


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def publish_agents(spark: SparkSession, base: str) -> DataFrame:
    """Upsert incoming agent definitions and write the merged catalog as a new snapshot."""
    merged = K.upsert_agents(_t(spark, base, "data_agents"), _t(spark, base, "agent_updates"))
    return write_snapshot(merged, new_output_dir(spark, "agent_catalog"))


def ensure_sessions_and_agents(spark: SparkSession, base: str) -> DataFrame:
    """Create-or-reuse agents and stored conversations; write new snapshots of both catalogs."""
    agents, attempts, sessions = _t(spark, base, "data_agents"), _t(spark, base, "agent_updates"), _t(spark, base, "chat_sessions")
    write_snapshot(K.catalog_after_ensure(agents, attempts), new_output_dir(spark, "agent_catalog"))
    write_snapshot(K.sessions_after_ensure(sessions), new_output_dir(spark, "session_catalog"))
    report = K.ensure_agents(agents, attempts).unionByName(K.ensure_sessions(sessions))
    return write_snapshot(report, new_output_dir(spark, "ensure_report"))


def resolve_context(spark: SparkSession, base: str) -> DataFrame:
    """The context each request was answered with."""
    return K.resolve_context(_t(spark, base, "ask_requests"), _t(spark, base, "data_agents"), _t(spark, base, "chat_sessions"))


def parse_resource_names(spark: SparkSession, base: str) -> DataFrame:
    """Agent and conversation resource names split into project, location, kind and id."""
    names = (
        _t(spark, base, "data_agents").select("name")
        .unionByName(_t(spark, base, "agent_updates").select("name"))
        .unionByName(_t(spark, base, "chat_sessions").select("name"))
        .unionByName(_t(spark, base, "ask_requests").select(F.col("agent").alias("name")))
        .unionByName(_t(spark, base, "ask_requests").select(F.col("conversation").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return names.select("name", resource_name_parts("name").alias("p")).select("name", "p.*")


def split_table_refs(spark: SparkSession, base: str) -> DataFrame:
    """Three-part table references split into parts, flagging malformed ones."""
    refs = (
        _t(spark, base, "ask_requests").select("table_ref")
        .unionByName(_t(spark, base, "service_deployments").select("table_ref"))
        .where(F.col("table_ref").isNotNull())
        .distinct()
    )
    p = table_ref_parts("table_ref")
    return refs.select(
        "table_ref", p.isNotNull().alias("valid"), p[0].alias("project_id"), p[1].alias("dataset_id"), p[2].alias("table_id")
    )


def verified_query_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The flat table of verified questions and their SQL, with normalised questions and repeats flagged."""
    return V.verified_examples(_t(spark, base, "data_agents"))


def _questions(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "ask_requests").dropDuplicates(["request_id"]).where(F.col("agent").isNotNull()).select(
        "request_id", "agent", "question"
    )


def match_verified(spark: SparkSession, base: str) -> DataFrame:
    """Each question's authored verified query, by normalised equality."""
    return V.match_verified(_questions(spark, base), _t(spark, base, "data_agents"))


def fuzzy_match_verified(spark: SparkSession, base: str, min_score: float = 0.5) -> DataFrame:
    """Each question's best verified query by token overlap, with the score."""
    return V.fuzzy_match_verified(_questions(spark, base), _t(spark, base, "data_agents"), min_score)


def question_variant_groups(spark: SparkSession, base: str) -> DataFrame:
    """Asked questions grouped into clusters of near-identical wordings."""
    req = _t(spark, base, "ask_requests").dropDuplicates(["request_id"])
    qs = req.groupBy("question").agg(F.count(F.lit(1)).alias("requests"))
    return variant_groups(qs)


def _query(spark: SparkSession, sql: str) -> DataFrame:
    """Plan authored SQL as a subquery: only a query can be one; a command is a syntax error and never runs."""
    return spark.sql(f"SELECT * FROM (\n{sql.rstrip().rstrip(';')}\n)")


def answer_question_batch(spark: SparkSession, base: str, table: str = "street_trees") -> DataFrame:
    """Answer a table of questions from the agents' verified queries.

    Questions are matched to examples in Spark. Only the distinct matched statements
    reach the driver; their number is bounded by the size of the example catalog, not
    by the number of questions. Each statement is planned over the table, their rows
    are materialised once, and attached to every request that matched the statement
    through a join on its text. Statements found in logs are never run; only
    authored examples are, and of those only queries.
    """
    matches = V.match_verified(_questions(spark, base), _t(spark, base, "data_agents"))
    _t(spark, base, table).createOrReplaceTempView(table)
    statements = [r["sql_query"] for r in matches.where(F.col("sql_query").isNotNull()).select("sql_query").distinct().collect()]
    pieces = []
    for i, sql in enumerate(sorted(statements)):
        try:
            result = _query(spark, sql)
        except (AnalysisException, ParseException) as exc:
            log.warning("verified statement %d is not a query that can be planned: %s", i, exc)
            continue
        pieces.append(result.select(F.lit(sql).alias("sql_query"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_json")))
    m = matches.select("request_id", F.col("example_index").isNotNull().alias("matched"), "example_index", "sql_query")
    if not pieces:
        return m.withColumn("row_json", F.lit(None).cast("string"))
    # Materialise the statements' rows, some statements at a time to keep plans short: each
    # runs exactly once however often the answer is read, and the join key is data rather
    # than a per-statement literal.
    chunks = [pieces[i : i + STATEMENTS_PER_PLAN] for i in range(0, len(pieces), STATEMENTS_PER_PLAN)]
    rows = reduce(DataFrame.unionByName, [materialize(reduce(DataFrame.unionByName, c)) for c in chunks])
    return m.join(rows, on="sql_query", how="left").select("request_id", "matched", "example_index", "sql_query", "row_json")


def recheck_verified_answers(spark: SparkSession, base: str, table: str = "street_trees") -> DataFrame:
    """Find verified answers that have gone stale: their logged rows next to what the SQL returns now.

    Each distinct statement runs once, however many answers it gave, and its rows are kept in
    a checkpoint. Statements come from the agents' examples only; one that is no query or
    fails leaves its answers without a verdict.
    """
    answers = materialize(R.answered_by_examples(_t(spark, base, "chat_messages"), _t(spark, base, "data_agents")))
    _t(spark, base, table).createOrReplaceTempView(table)
    ran, results = [], [spark.createDataFrame([], R.STATEMENT_CELLS)]
    for row in answers.select("sql_query").distinct().orderBy("sql_query").collect():
        try:
            results.append(materialize(R.statement_cells(_query(spark, row.sql_query), row.sql_query)))
            ran.append((row.sql_query,))
        except PySparkException as exc:
            log.warning("a verified statement can't be run: %s", exc)
    return R.compare_results(answers, reduce(DataFrame.unionByName, results), spark.createDataFrame(ran, "sql_query string"))


VERIFIED_QUERY_CATALOG_SQL = r"""
WITH e AS (
  SELECT name AS agent, (u.i - 1)::INTEGER AS example_index,
         published_context.example_queries[u.i].natural_language_question AS question,
         published_context.example_queries[u.i].sql_query AS sql_query
  FROM data_agents, LATERAL (SELECT unnest(range(1, len(published_context.example_queries) + 1)) AS i) u),
n AS (SELECT *, trim(regexp_replace(lower(question), '[^\p{L}\p{N}]+', ' ', 'g')) AS normalized FROM e)
SELECT agent, example_index, question, sql_query, normalized,
       coalesce(normalized IS NOT NULL AND row_number() OVER (PARTITION BY agent, normalized ORDER BY example_index) > 1, false) AS duplicate
FROM n
"""

SPLIT_TABLE_REFS_SQL = r"""
WITH r AS (SELECT table_ref FROM ask_requests UNION SELECT table_ref FROM service_deployments)
SELECT table_ref, ok AS valid,
       CASE WHEN ok THEN p[1] END AS project_id, CASE WHEN ok THEN p[2] END AS dataset_id, CASE WHEN ok THEN p[3] END AS table_id
FROM (SELECT table_ref, string_split(table_ref, '.') AS p,
             len(string_split(table_ref, '.')) = 3 AND list_bool_and([x <> '' FOR x IN string_split(table_ref, '.')]) AS ok
      FROM r WHERE table_ref IS NOT NULL)
"""
