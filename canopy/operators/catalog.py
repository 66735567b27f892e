"""The agent catalog and stored conversations, as keyed tables merged in bulk.

Plain Parquet has no MERGE, so each merge returns the new catalog and the caller
writes it as a new snapshot. Incoming rows are reduced per key first with ordinary
aggregates (``min_by`` over an explicit ordering), so a key with many incoming rows
is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.text import list_size


def _name_order(ts: Column) -> Column:
    """Ordering: timestamp, then display name, then description, nulls first."""
    dn, desc = F.col("display_name"), F.col("description")
    return F.struct(ts.alias("t"), dn.isNotNull().alias("a"), dn.alias("b"), desc.isNotNull().alias("c"), desc.alias("d"))


def reduce_incoming_agents(incoming: DataFrame) -> DataFrame:
    """One row per incoming name: names from the earliest submission, context from the latest."""
    ts = F.col("submitted_at")
    return incoming.groupBy("name").agg(
        F.min_by(F.struct("display_name", "description"), _name_order(ts)).alias("_names"),
        F.min_by("published_context", _name_order(-F.unix_micros(ts))).alias("published_context"),
        F.min(ts).alias("first_submitted"),
    )


def upsert_agents(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert new agents; for existing ones replace only the published context.

    Display name, description and create time of an existing agent stay as they are.
    Rerunning with the same incoming rows yields the same table.
    """
    inc = reduce_incoming_agents(incoming).alias("i")
    cur = current.select("name", "display_name", "description", "published_context", "create_time").alias("c")
    j = cur.join(inc, on="name", how="full_outer")
    existing = F.col("c.create_time").isNotNull() | F.col("c.display_name").isNotNull()
    incoming_here = F.col("i.first_submitted").isNotNull()
    return j.select(
        "name",
        F.when(existing, F.col("c.display_name")).otherwise(F.col("i._names.display_name")).alias("display_name"),
        F.when(existing, F.col("c.description")).otherwise(F.col("i._names.description")).alias("description"),
        F.when(incoming_here, F.col("i.published_context")).otherwise(F.col("c.published_context")).alias("published_context"),
        F.when(existing, F.col("c.create_time")).otherwise(F.col("i.first_submitted")).alias("create_time"),
        incoming_here.alias("changed"),
    )


def ensure_agents(current: DataFrame, attempts: DataFrame) -> DataFrame:
    """Create-or-reuse agents: absent names are added from their earliest attempt; existing ones never change."""
    reduced = attempts.groupBy("name").agg(
        F.min("submitted_at").alias("_first"), F.count(F.lit(1)).alias("attempts")
    )
    cur = current.select("name", F.col("create_time").alias("_created")).withColumn("_exists", F.lit(True))
    j = cur.join(reduced, on="name", how="full_outer")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    return j.select(
        F.lit("agent").alias("kind"),
        "name",
        (~exists).alias("added"),
        F.when(exists, F.col("_created")).otherwise(F.col("_first")).alias("created_time"),
        F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
        F.lit(None).cast("array<string>").alias("agents"),
    )


def ensure_sessions(attempts: DataFrame) -> DataFrame:
    """Create-or-reuse stored conversations: each name is created by its earliest attempt."""
    reduced = attempts.groupBy("name").agg(
        F.min(F.struct("create_time", "agents")).alias("_first"), F.count(F.lit(1)).alias("attempts")
    )
    return reduced.select(
        F.lit("conversation").alias("kind"),
        "name",
        F.lit(True).alias("added"),
        F.col("_first")["create_time"].alias("created_time"),
        "attempts",
        F.col("_first")["agents"].alias("agents"),
    )


def catalog_after_ensure(current: DataFrame, attempts: DataFrame) -> DataFrame:
    """The agent catalog after create-or-reuse: existing rows plus the earliest attempt of each new name."""
    first = attempts.groupBy("name").agg(
        F.min_by(F.struct("display_name", "description", "published_context"), F.col("submitted_at")).alias("_a"),
        F.min("submitted_at").alias("create_time"),
    )
    new = first.join(current.select("name"), on="name", how="left_anti").select(
        "name", "_a.display_name", "_a.description", "_a.published_context", "create_time",
        F.lit(None).cast("timestamp").alias("update_time"),
    )
    return current.select("name", "display_name", "description", "published_context", "create_time", "update_time").unionByName(new)


def sessions_after_ensure(attempts: DataFrame) -> DataFrame:
    """The stored-conversation catalog: one row per name, from its earliest creation."""
    return attempts.groupBy("name").agg(F.min(F.struct("create_time", "agents")).alias("_f")).select(
        "name", F.col("_f")["agents"].alias("agents"), F.col("_f")["create_time"].alias("create_time")
    )


def resolve_context(requests: DataFrame, agents: DataFrame, sessions: DataFrame) -> DataFrame:
    """The context each request was answered with: inline, a published agent's, or a conversation's agent's."""
    req = requests.dropDuplicates(["request_id"]).select("request_id", "context_mode", "inline_context", "agent", "conversation")
    first_agent = sessions.groupBy("name").agg(
        F.min_by(F.get(F.col("agents"), 0), F.col("create_time")).alias("_conv_agent")
    ).withColumnRenamed("name", "conversation")
    mode = F.col("context_mode")
    r = req.join(first_agent, on="conversation", how="left")
    resolved_agent = F.when(mode.isin("agent", "a2a"), F.col("agent")).when(mode == "conversation", F.col("_conv_agent"))
    r = r.withColumn("resolved_agent", resolved_agent)
    ctx = agents.select(F.col("name").alias("resolved_agent"), F.col("published_context").alias("_agent_ctx"))
    r = r.join(ctx, on="resolved_agent", how="left")
    context = F.when(mode == "inline", F.col("inline_context")).when(
        mode.isin("agent", "a2a", "conversation"), F.col("_agent_ctx")
    )
    source = F.when(mode == "inline", "inline").when(mode.isin("agent", "a2a"), "agent").when(mode == "conversation", "conversation")

    def size0(c: Column) -> Column:
        return F.when(context.isNotNull(), list_size(c))

    return r.select(
        "request_id",
        source.alias("source"),
        "resolved_agent",
        context.isNotNull().alias("resolved"),
        context["system_instruction"].alias("system_instruction"),
        size0(context["tables"]).cast("int").alias("n_tables"),
        size0(context["example_queries"]).cast("int").alias("n_examples"),
    )
