"""Access-audit jobs over requests, errors, grants, role permissions and deployments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import audit as G
from canopy.operators.graph import shortest_reach
from canopy.operators.messages import MESSAGE_KEY, one_per_message
from canopy.session import new_output_dir
from canopy.sources.sinks import write_snapshot
from canopy.sources.schemas import MESSAGE_SKELETON
from canopy.sources.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def effective_principal(spark: SparkSession, base: str) -> DataFrame:
    """The identity each request ran as, by identity mode."""
    return G.effective_principal(_t(spark, base, "ask_requests")).select("request_id", "mode", "principal", "error")


def access_audit(spark: SparkSession, base: str) -> DataFrame:
    """Agent access and data access of each request's principal, checked separately."""
    return G.access_decisions(_t(spark, base, "ask_requests"), _t(spark, base, "iam_grants"), _t(spark, base, "role_permissions"))


def plan_access_fixes(spark: SparkSession, base: str) -> DataFrame:
    """The permissions that refused requests lack, with the roles that grant them and the requests they block."""
    return G.access_fixes(_t(spark, base, "ask_requests"), _t(spark, base, "iam_grants"), _t(spark, base, "role_permissions"))


def borrowed_data_access(spark: SparkSession, base: str) -> DataFrame:
    """Tables that users reach through a service account but may not read themselves."""
    return G.borrowed_access(_t(spark, base, "ask_requests"), _t(spark, base, "iam_grants"), _t(spark, base, "role_permissions"))


def classify_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per request: succeeded, denied or unexpected, by the original and the strict rule."""
    return G.classify_outcomes(_t(spark, base, "ask_requests"), _t(spark, base, "request_errors"))


def identity_validation_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per validation run, the codes of controls A to D and whether they are 0, 3, 3, 0."""
    req = _t(spark, base, "ask_requests")
    return G.control_verdicts(req, G.classify_outcomes(req, _t(spark, base, "request_errors")))


def deployment_grant_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Grants each deployment needs and lacks."""
    return G.missing_grants(_t(spark, base, "service_deployments"), _t(spark, base, "iam_grants"))


def denial_rate_by_identity_mode(spark: SparkSession, base: str) -> DataFrame:
    """Share of requests denied per normalised identity mode."""
    req = _t(spark, base, "ask_requests")
    modes = req.dropDuplicates(["request_id"]).select("request_id", G.normalized_mode(F.col("identity_mode")).alias("mode"))
    codes = G.classify_outcomes(req, _t(spark, base, "request_errors"))
    j = modes.join(codes, on="request_id", how="inner")
    out = j.groupBy("mode").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("code") == 3).alias("denied"),
        F.count_if(F.col("code") == 1).alias("unexpected"),
        F.count_if(F.col("strict_code") == 3).alias("strict_denied"),
    )
    return out.withColumn("denial_rate", F.col("denied") / F.col("requests"))


def impersonation_reach(spark: SparkSession, base: str) -> DataFrame:
    """Service accounts each account can reach through chains of token-creator grants."""
    edges = G.token_edges(_t(spark, base, "iam_grants"), _t(spark, base, "role_permissions"))
    return shortest_reach(edges)


def ask_service_replay(spark: SparkSession, base: str) -> DataFrame:
    """Replay the web endpoint over logged requests and write one audit row per request."""
    req = _t(spark, base, "ask_requests")
    ep = G.effective_principal(req).select("request_id", "mode", "principal", "error")
    access = G.access_decisions(req, _t(spark, base, "iam_grants"), _t(spark, base, "role_permissions")).select(
        "request_id", "allowed"
    )
    codes = G.classify_outcomes(req, _t(spark, base, "request_errors")).select("request_id", "code")
    log = read_table(spark, base, "chat_messages", MESSAGE_SKELETON)
    replies = one_per_message(log.where(F.col("system_message").isNotNull()).select(*MESSAGE_KEY, "request_id"))
    events = replies.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_events"))
    j = ep.join(access, on="request_id", how="left").join(codes, on="request_id", how="left").join(events, on="request_id", how="left")
    status = F.when(F.col("error").isNotNull(), 400).otherwise(200)
    out = j.select(
        "request_id",
        "mode",
        "principal",
        status.cast("int").alias("http_status"),
        F.when(status == 200, F.coalesce(F.col("allowed"), F.lit(False))).alias("allowed"),
        "code",
        F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("n_events"),
    )
    return write_snapshot(out, new_output_dir(spark, "ask_service_audit"))


# Permission names as they appear in error texts: service, resource kind, verb.
PERMISSION_NAME = r"(?i)\b((?:bigquery|dataanalytics|aicompanion|iam)\.[a-z]+\.[a-z]+)\b"


def denial_causes(spark: SparkSession, base: str) -> DataFrame:
    """Per denied request: the permissions its error texts name, next to the access audit's verdict.

    ``consistent`` is true when the grants also say the request should not have been
    allowed; a denial of a request the grants allow points at a grant the audit tables
    do not show (or a denial for another reason).
    """
    req = _t(spark, base, "ask_requests")
    errs = _t(spark, base, "request_errors")
    codes = G.classify_outcomes(req, errs).where(F.col("code") == 3).select("request_id")
    named = errs.select(
        "request_id", F.explode(F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit(PERMISSION_NAME), 1)).alias("p")
    ).groupBy("request_id").agg(F.array_sort(F.collect_set("p")).alias("named_permissions"))
    access = G.access_decisions(req, _t(spark, base, "iam_grants"), _t(spark, base, "role_permissions"))
    out = codes.join(named, on="request_id", how="left").join(access, on="request_id", how="left")
    return out.select(
        "request_id",
        F.coalesce(F.col("named_permissions"), F.array().cast("array<string>")).alias("named_permissions"),
        "allowed",
        "agent_ok",
        "data_ok",
        F.coalesce(~F.col("allowed"), F.lit(False)).alias("consistent"),
    )


CLASSIFY_OUTCOMES_SQL = r"""
WITH e AS (
  SELECT DISTINCT request_id, channel, coalesce(text, '') AS text FROM request_errors),
f AS (
  SELECT request_id,
    bool_or(channel = 'exception') AS has_exc,
    bool_or(channel = 'exception' AND (lower(text) LIKE '%permission denied%' OR lower(text) LIKE '%access denied%'
      OR lower(text) LIKE '%does not have%' OR lower(text) LIKE '%bigquery.tables.getdata%'
      OR lower(text) LIKE '%bigquery.jobs.create%' OR lower(text) LIKE '%403%')) AS exc_m,
    bool_or(channel = 'stream' AND (lower(text) LIKE '%permission denied%' OR lower(text) LIKE '%access denied%'
      OR lower(text) LIKE '%does not have%' OR lower(text) LIKE '%bigquery.tables.getdata%'
      OR lower(text) LIKE '%bigquery.jobs.create%' OR lower(text) LIKE '%403%')) AS str_m,
    bool_or(channel = 'exception' AND (lower(text) LIKE '%permission denied%' OR lower(text) LIKE '%access denied%'
      OR lower(text) LIKE '%does not have%' OR lower(text) LIKE '%bigquery.tables.getdata%'
      OR lower(text) LIKE '%bigquery.jobs.create%'
      OR regexp_matches(lower(text), '(^|[^\p{L}\p{N}_.\-])403([^\p{L}\p{N}_.\-]|$)'))) AS exc_s,
    bool_or(channel = 'stream' AND (lower(text) LIKE '%permission denied%' OR lower(text) LIKE '%access denied%'
      OR lower(text) LIKE '%does not have%' OR lower(text) LIKE '%bigquery.tables.getdata%'
      OR lower(text) LIKE '%bigquery.jobs.create%'
      OR regexp_matches(lower(text), '(^|[^\p{L}\p{N}_.\-])403([^\p{L}\p{N}_.\-]|$)'))) AS str_s,
    bool_or(channel = 'stream') AS has_str,
    count(*) AS n_errors
  FROM e GROUP BY request_id)
SELECT r.request_id,
  (CASE WHEN coalesce(has_exc, false) THEN (CASE WHEN exc_m THEN 3 ELSE 1 END)
        WHEN coalesce(str_m, false) THEN 3 ELSE 0 END)::INTEGER AS code,
  (CASE WHEN coalesce(has_exc, false) THEN (CASE WHEN exc_s THEN 3 ELSE 1 END)
        WHEN coalesce(str_s, false) THEN 3 WHEN coalesce(has_str, false) THEN 1 ELSE 0 END)::INTEGER AS strict_code,
  coalesce(n_errors, 0) AS n_errors
FROM (SELECT DISTINCT request_id FROM ask_requests) r LEFT JOIN f USING (request_id)
"""

EFFECTIVE_PRINCIPAL_SQL = r"""
SELECT request_id, mode,
  CASE WHEN mode = 'end_user' THEN CASE WHEN coalesce(has_bearer, false) THEN end_user END
       WHEN mode = 'impersonate' THEN CASE WHEN coalesce(target_sa, '') <> '' THEN 'serviceAccount:' || target_sa END
       ELSE 'serviceAccount:' || runtime_sa END AS principal,
  CASE WHEN mode = 'end_user' AND NOT coalesce(has_bearer, false) THEN 'missing_bearer'
       WHEN mode = 'impersonate' AND coalesce(target_sa, '') = '' THEN 'missing_target' END AS error
FROM (SELECT DISTINCT ON (request_id) *, coalesce(lower(regexp_replace(identity_mode, '^\s+|\s+$', '', 'g')), 'adc') AS mode
      FROM ask_requests)
"""
