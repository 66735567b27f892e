"""Access audit: who each request ran as, whether it should have been allowed, and how it ended.

These are reports over request, error and grant tables; they enforce nothing and
hold no credentials. A principal holds a permission on a resource when a grant of a
role carrying that permission names the principal (or ``allUsers``) on the resource
or one of its ancestors (project above dataset above table).

Requests are the large side, but they differ in few respects that matter for access:
who asks, for which project and table, and in which way. Each distinct combination of
these is decided once, against a table of effective ``(principal, permission,
resource)`` triples expanded from the grants, and requests look their combination up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.names import resource_ancestors, table_resource

# Lower-cased fragments of error text that mark a denial.
DENIAL_MARKERS = [
    "permission denied",
    "access denied",
    "does not have",
    "bigquery.tables.getdata",
    "bigquery.jobs.create",
    "403",
]
# '403' as a status code: not glued to a letter, digit, '-', '_' or '.'.
STRICT_403 = r"(?<![\p{L}\p{N}_.\-])403(?![\p{L}\p{N}_.\-])"

PERM_INLINE_CHAT = "dataanalytics.locations.chat"
PERM_AGENT_CHAT = "dataanalytics.dataAgents.chat"
PERM_CONVERSATION = "aicompanion.conversations.use"
PERM_JOBS_CREATE = "bigquery.jobs.create"
PERM_TABLES_GET = "bigquery.tables.get"
PERM_TABLES_GET_DATA = "bigquery.tables.getData"
PERM_GET_TOKEN = "iam.serviceAccounts.getAccessToken"


def normalized_mode(identity_mode: Column) -> Column:
    """Identity mode trimmed and lower-cased; null means ``adc``."""
    return F.coalesce(F.lower(F.regexp_replace(identity_mode, r"^\s+|\s+$", "")), F.lit("adc"))


def _with_principal(requests: DataFrame) -> DataFrame:
    mode = normalized_mode(F.col("identity_mode"))
    bearer = F.coalesce(F.col("has_bearer"), F.lit(False))
    target_ok = F.coalesce(F.col("target_sa") != "", F.lit(False))
    principal = (
        F.when(mode == "end_user", F.when(bearer, F.col("end_user")))
        .when(mode == "impersonate", F.when(target_ok, F.concat(F.lit("serviceAccount:"), F.col("target_sa"))))
        .otherwise(F.concat(F.lit("serviceAccount:"), F.col("runtime_sa")))
    )
    error = F.when((mode == "end_user") & ~bearer, F.lit("missing_bearer")).when(
        (mode == "impersonate") & ~target_ok, F.lit("missing_target")
    )
    return requests.select("*", mode.alias("mode"), principal.alias("principal"), error.alias("error"))


def effective_principal(requests: DataFrame) -> DataFrame:
    """The identity each request ran as, or the configuration error that stopped it.

    ``end_user`` needs a bearer token, ``impersonate`` needs a target account; any other
    mode, misspellings included, runs as the runtime account. The separate credentials
    field never changes who reads the data.
    """
    return _with_principal(requests.dropDuplicates(["request_id"]))


def effective_permissions(grants: DataFrame, roles: DataFrame) -> DataFrame:
    """Distinct ``(principal, permission, resource)`` triples granted through roles."""
    return (
        grants.select("principal", "role", "resource")
        .join(roles.select("role", "permission"), on="role", how="inner")
        .select("principal", "permission", "resource")
        .distinct()
    )


def _resource_key(permission: Column, resource: Column) -> Column:
    """The resource as checks name it: token permissions key on the target account alone."""
    return F.when(
        (permission == PERM_GET_TOKEN) & resource.contains("/serviceAccounts/"),
        F.concat(F.lit("serviceAccounts/"), F.substring_index(resource, "/serviceAccounts/", -1)),
    ).otherwise(resource)


#: What a request's access depends on. None of these is null once there is a principal.
ACCESS_CASE = ["principal", "project", "table", "chat", "converses", "impersonator"]


def _with_access_case(requests: DataFrame) -> DataFrame:
    """Requests with a principal and the columns of ``ACCESS_CASE``; what does not apply is empty."""
    impersonator = F.when(F.col("mode") == "impersonate", F.concat(F.lit("serviceAccount:"), F.coalesce("runtime_sa", F.lit(""))))
    return _with_principal(requests).where(F.col("principal").isNotNull()).select(
        "request_id",
        "principal",
        F.concat(F.lit("projects/"), F.coalesce("billing_project", F.lit(""))).alias("project"),
        F.coalesce(table_resource(F.col("table_ref")), F.lit("")).alias("table"),
        F.when(F.col("context_mode") == "inline", F.lit(PERM_INLINE_CHAT)).otherwise(F.lit(PERM_AGENT_CHAT)).alias("chat"),
        F.coalesce(F.col("context_mode") == "conversation", F.lit(False)).alias("converses"),
        F.coalesce(impersonator, F.lit("")).alias("impersonator"),
    )


def needed_permissions(cases: DataFrame) -> DataFrame:
    """One row per permission that an access case needs: ``plane, holder, permission, resource`` beside the case.

    ``resource`` is what the permission is used on; holding it on an ancestor is enough. It is
    null, and the permission can't be held, if the request names no proper table.
    """
    def need(plane: str, holder: str, permission: Column | str, resource: Column | str) -> Column:
        return F.struct(
            F.lit(plane).alias("plane"),
            F.col(holder).alias("holder"),
            (F.lit(permission) if isinstance(permission, str) else permission).alias("permission"),
            (F.col(resource) if isinstance(resource, str) else resource).alias("resource"),
        )

    table, target = F.nullif("table", F.lit("")), F.substring_index("principal", "serviceAccount:", -1)
    needs = F.array(
        need("agent", "principal", F.col("chat"), "project"),
        F.when(F.col("converses"), need("agent", "principal", PERM_CONVERSATION, "project")),
        need("data", "principal", PERM_JOBS_CREATE, "project"),
        need("data", "principal", PERM_TABLES_GET, table),
        need("data", "principal", PERM_TABLES_GET_DATA, table),
        F.when(F.col("impersonator") != "", need("token", "impersonator", PERM_GET_TOKEN, F.concat(F.lit("serviceAccounts/"), target))),
    )
    return cases.select(*ACCESS_CASE, F.inline(F.array_compact(needs)))


def permissions_held(needed: DataFrame, grants: DataFrame, roles: DataFrame) -> DataFrame:
    """``needed`` with ``held``: whether the holder or ``allUsers`` has the permission on the resource or an ancestor."""
    given = effective_permissions(grants, roles).select(
        F.col("principal").alias("_who"), "permission", _resource_key(F.col("permission"), F.col("resource")).alias("_on")
    ).distinct().withColumn("_given", F.lit(True))
    asked = needed.withColumn("_who", F.explode(F.array("holder", F.lit("allUsers")))).withColumn("_on", F.explode_outer(resource_ancestors(F.col("resource"))))
    answered = asked.join(given, on=["_who", "permission", "_on"], how="left")
    return answered.groupBy(*needed.columns).agg(F.bool_or(F.coalesce("_given", F.lit(False))).alias("held"))


def decide_access(cases: DataFrame, grants: DataFrame, roles: DataFrame) -> DataFrame:
    """The decision table: ``agent_ok``, ``data_ok``, ``token_ok`` and ``allowed`` of every distinct access case."""
    held = permissions_held(needed_permissions(cases.select(*ACCESS_CASE).distinct()), grants, roles)

    def all_held(plane: str) -> Column:
        return F.bool_and(F.when(F.col("plane") == plane, F.col("held")))

    decided = held.groupBy(*ACCESS_CASE).agg(
        all_held("agent").alias("agent_ok"), all_held("data").alias("data_ok"), all_held("token").alias("token_ok")
    )
    return decided.withColumn("allowed", F.col("agent_ok") & F.col("data_ok") & F.coalesce("token_ok", F.lit(True)))


def access_decisions(requests: DataFrame, grants: DataFrame, roles: DataFrame) -> DataFrame:
    """Agent access, data access and (when impersonating) token access of each request's principal.

    Permissions are looked up per distinct access case, whatever number of requests share
    it; the requests themselves are only joined to the finished decisions.
    """
    decisions = decide_access(_with_access_case(requests), grants, roles)
    return _with_access_case(requests.dropDuplicates(["request_id"])).join(decisions, on=ACCESS_CASE).select(
        "request_id", "principal", "agent_ok", "data_ok", "token_ok", "allowed"
    )


def access_fixes(requests: DataFrame, grants: DataFrame, roles: DataFrame) -> DataFrame:
    """Each permission that refused requests lack: who needs it where, how many requests it blocks, and which roles grant it.

    ``only_gap`` counts the requests that would be allowed once this one permission is given.
    Requests are counted per access case first, so the permissions are looked up per case.
    """
    cases = _with_access_case(requests.dropDuplicates(["request_id"])).groupBy(*ACCESS_CASE).agg(F.count(F.lit(1)).alias("requests"))
    gaps = permissions_held(needed_permissions(cases), grants, roles).where(~F.col("held"))
    per_case = gaps.groupBy(*ACCESS_CASE).agg(F.collect_list(F.struct("holder", "permission", "resource")).alias("gaps"))
    missing = per_case.join(cases, on=ACCESS_CASE).select("requests", F.size("gaps").alias("n"), F.inline("gaps"))
    blocked = missing.groupBy("holder", "permission", "resource").agg(
        F.sum("requests").alias("blocked"), F.sum(F.when(F.col("n") == 1, F.col("requests")).otherwise(0)).alias("only_gap")
    )
    granting = roles.groupBy("permission").agg(F.array_sort(F.collect_set("role")).alias("roles"))
    resource = F.when(F.col("permission") == PERM_GET_TOKEN, F.concat(F.lit("/"), "resource")).otherwise(F.col("resource"))
    return blocked.join(granting, on="permission", how="left").select(
        F.col("holder").alias("principal"), "permission", resource.alias("resource"), "blocked", "only_gap",
        F.coalesce("roles", F.array().cast("array<string>")).alias("roles"),
    )


def borrowed_access(requests: DataFrame, grants: DataFrame, roles: DataFrame) -> DataFrame:
    """Tables that users read through another principal but may not read themselves, with the requests that did so.

    A request without a user counts as one of a user without grants of their own.
    """
    ran = _with_principal(requests.dropDuplicates(["request_id"])).where("principal IS NOT NULL")
    ran = ran.select("end_user", "table_ref", "principal", "ts", table_resource(F.col("table_ref")).alias("resource")).where("resource IS NOT NULL")
    ways = ran.groupBy("end_user", "table_ref", "principal", "resource").agg(
        F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    ).withColumn("user", F.coalesce("end_user", F.lit("")))
    readers = ways.select("resource", F.explode(F.array("principal", "user")).alias("holder")).distinct().withColumn("permission", F.lit(PERM_TABLES_GET_DATA))
    may = permissions_held(readers, grants, roles).where("held").select("resource", "holder")
    borrowed = ways.join(may.withColumnRenamed("holder", "principal"), on=["resource", "principal"]).join(
        may.withColumnRenamed("holder", "user"), on=["resource", "user"], how="left_anti"
    )
    return borrowed.groupBy("end_user", "table_ref").agg(
        F.sum("requests").alias("requests"), F.array_sort(F.collect_set("principal")).alias("principals"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )


def _has_marker(text: Column) -> Column:
    low = F.lower(F.coalesce(text, F.lit("")))
    return F.exists(F.array(*[F.lit(m) for m in DENIAL_MARKERS]), lambda m: low.contains(m))


def _has_strict_marker(text: Column) -> Column:
    low = F.lower(F.coalesce(text, F.lit("")))
    others = [m for m in DENIAL_MARKERS if m != "403"]
    return F.exists(F.array(*[F.lit(m) for m in others]), lambda m: low.contains(m)) | low.rlike(STRICT_403)


def error_flags(errors: DataFrame) -> DataFrame:
    """Per request, the facts its error rows establish; all are idempotent under repeats."""
    e = errors.select("request_id", "channel", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    exc = F.col("channel") == "exception"
    stream = F.col("channel") == "stream"
    marker, strict = _has_marker(F.col("text")), _has_strict_marker(F.col("text"))
    return e.groupBy("request_id").agg(
        F.bool_or(exc).alias("has_exception"),
        F.bool_or(exc & marker).alias("exception_marker"),
        F.bool_or(exc & strict).alias("exception_strict"),
        F.bool_or(stream).alias("has_stream"),
        F.bool_or(stream & marker).alias("stream_marker"),
        F.bool_or(stream & strict).alias("stream_strict"),
        F.count_distinct("channel", "text").alias("n_errors"),
    )


def outcome_codes(flags: DataFrame) -> DataFrame:
    """Codes from error facts: 0 succeeded, 3 denied, 1 unexpected, by the original and the strict rule.

    The original rule lets an exception outrank stream errors and counts a stream error
    without a marker as success; the strict rule counts it as unexpected, and reads
    '403' only as a standalone number.
    """
    f = {c: F.coalesce(F.col(c), F.lit(False)) for c in ["has_exception", "exception_marker", "exception_strict", "has_stream", "stream_marker", "stream_strict"]}
    code = F.when(f["has_exception"], F.when(f["exception_marker"], 3).otherwise(1)).when(f["stream_marker"], 3).otherwise(0)
    strict = (
        F.when(f["has_exception"], F.when(f["exception_strict"], 3).otherwise(1))
        .when(f["stream_strict"], 3)
        .when(f["has_stream"], 1)
        .otherwise(0)
    )
    return flags.select("*", code.cast("int").alias("code"), strict.cast("int").alias("strict_code"))


def classify_outcomes(requests: DataFrame, errors: DataFrame) -> DataFrame:
    """Outcome code of every request from its error records (no errors: 0)."""
    ids = requests.select("request_id").distinct()
    coded = outcome_codes(ids.join(error_flags(errors), on="request_id", how="left"))
    return coded.select("request_id", "code", "strict_code", F.coalesce(F.col("n_errors"), F.lit(0)).alias("n_errors"))


def control_verdicts(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per validation run, the codes of controls A to D and whether they are 0, 3, 3, 0."""
    runs = requests.dropDuplicates(["request_id"]).where(
        F.col("run_id").isNotNull() & F.col("control").isin("A", "B", "C", "D")
    ).select("request_id", "run_id", "control")
    coded = runs.join(outcomes.select("request_id", "code", "strict_code"), on="request_id", how="left")
    wide = coded.groupBy("run_id").pivot("control", ["A", "B", "C", "D"]).agg(
        F.max("code").alias("c"), F.max("strict_code").alias("s")
    )
    expect = {"A": 0, "B": 3, "C": 3, "D": 0}

    def passed(suffix: str) -> Column:
        cond = F.lit(True)
        for k, v in expect.items():
            cond = cond & F.coalesce(F.col(f"{k}_{suffix}") == v, F.lit(False))
        return cond

    return wide.select(
        "run_id",
        *[F.col(f"{k}_c").cast("int").alias(f"code_{k.lower()}") for k in expect],
        passed("c").alias("passed"),
        passed("s").alias("strict_passed"),
    )


# Roles a deployment's data principal needs on its project.
DATA_PRINCIPAL_ROLES = ["roles/dataanalytics.dataAgentUser", "roles/bigquery.user", "roles/bigquery.dataViewer"]
INVOKER_ROLE = "roles/run.invoker"
TOKEN_CREATOR_ROLE = "roles/iam.serviceAccountTokenCreator"


def missing_grants(deployments: DataFrame, grants: DataFrame) -> DataFrame:
    """Grants each deployment needs and lacks: data-principal roles, invoker, token creator.

    The data is read by the target account when impersonating, by the invoker in end-user
    mode, and else by the runtime account. If that account is not given, one row with nulls
    stands for all grants that depend on it. A token-creator grant counts on the target
    account in any project and is reported under the deployment's own.
    """
    d = deployments.dropDuplicates(["service"])
    mode = normalized_mode(F.col("identity_mode"))
    target, invoker = F.nullif("target_sa", F.lit("")), F.nullif("invoker", F.lit(""))
    account = lambda name: F.concat(F.lit("serviceAccount:"), name)
    reader = F.when(mode == "impersonate", account(target)).when(mode == "end_user", invoker).otherwise(account(F.col("runtime_sa")))
    project = F.concat(F.lit("projects/"), F.col("project"))

    def grant(principal: Column, role: str | None, resource: Column) -> Column:
        return F.struct(principal.alias("principal"), F.lit(role).cast("string").alias("role"), resource.alias("resource"))

    nothing = F.lit(None).cast("string")
    needs = F.array(
        *[F.when(reader.isNotNull(), grant(reader, role, project)) for role in DATA_PRINCIPAL_ROLES],
        F.when(reader.isNull(), grant(nothing, None, nothing)),
        F.when(invoker.isNotNull(), grant(invoker, INVOKER_ROLE, F.concat(project, F.lit("/services/"), F.col("service")))),
        F.when(
            (mode == "impersonate") & target.isNotNull(),
            grant(account(F.col("runtime_sa")), TOKEN_CREATOR_ROLE, F.concat(project, F.lit("/serviceAccounts/"), target)),
        ),
    )
    # Token-creator grants are compared by the account alone.
    on_account = (F.col("role") == TOKEN_CREATOR_ROLE) & F.col("resource").contains("/serviceAccounts/")
    where = F.when(on_account, F.substring_index("resource", "/serviceAccounts/", -1)).otherwise(F.col("resource")).alias("_on")
    needed = d.select("service", "project", F.inline(F.array_compact(needs))).select("*", where)
    held = grants.select("principal", "role", where).distinct()
    return needed.join(held, on=["principal", "role", "_on"], how="left_anti").select("service", "project", "principal", "role", "resource")


def token_edges(grants: DataFrame, roles: DataFrame) -> DataFrame:
    """Edges X -> Y: service account X may mint tokens for service account Y."""
    perms = effective_permissions(grants, roles).where(
        (F.col("permission") == PERM_GET_TOKEN) & F.col("principal").startswith("serviceAccount:")
        & F.col("resource").contains("/serviceAccounts/")
    )
    return perms.select(
        F.substring_index("principal", "serviceAccount:", -1).alias("src"),
        F.substring_index("resource", "/serviceAccounts/", -1).alias("dst"),
    ).where(F.col("dst") != "").distinct()
