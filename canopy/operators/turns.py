"""Conversation order: turns, history, and links between messages of a turn.

A turn opens with each user message; messages before the first question belong to
turn 0. Turn numbers and history sizes are running counts over a conversation in
``seq`` order. A conversation can be arbitrarily long, so running counts are never a
single window over a whole conversation: ``running_counts`` splits each conversation
into blocks of consecutive ``seq`` values, counts inside each block with a bounded
window, and adds the totals of earlier blocks from a small per-block table. A hot
conversation is thus spread over many tasks. The counted messages are written once, so
the log is read and freed of copies once, whatever is computed from them.

Links inside a turn (a chart to its result, a SQL literal to an earlier result) are
as-of lookups: both sides are put in one ordered stream per key and the latest
earlier match is carried forward (``asof_last``), so no pairs are formed between the
two sides and a hot key is split into blocks like the running counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.sqltext import sql_string_literals
from canopy.functions.text import list_size, utf8_byte_slice
from canopy.operators.analytics import materialize
from canopy.operators.messages import MESSAGE_KEY, sm, um, one_per_message, result_cell_structs, source_type

BLOCK_BITS = 16


def running_counts(
    df: DataFrame,
    partition: Sequence[str],
    order: str,
    flags: Mapping[str, Column],
    block_bits: int = BLOCK_BITS,
    tiebreak: str | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``flags`` per ``partition`` in ``order`` order.

    ``order`` must be an integer, and ``(partition, order, tiebreak)`` unique. Rows are grouped in
    blocks of ``2**block_bits`` consecutive order values; a window counts within each
    block and the sums of all earlier blocks are joined in from a per-block table,
    whose size is the number of blocks, not the number of rows. ``df`` is computed once:
    the rows with their counts inside the block are kept in the checkpoint folder.
    """
    part = list(partition)
    base = df.withColumn("_blk", F.shiftright(F.col(order), block_bits))
    for name, flag in flags.items():
        base = base.withColumn(f"_f_{name}", flag.cast("long"))
    w_in = Window.partitionBy(*part, "_blk").orderBy(*[order, tiebreak][: 2 if tiebreak else 1]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = materialize(base.select("*", *[F.sum(f"_f_{n}").over(w_in).alias(f"_l_{n}") for n in flags]))
    totals = local.groupBy(*part, "_blk").agg(*[F.sum(f"_f_{n}").alias(f"_t_{n}") for n in flags])
    w_b = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, "_blk", *[F.coalesce(F.sum(f"_t_{n}").over(w_b), F.lit(0)).alias(f"_o_{n}") for n in flags]
    )
    out = local.join(offsets, on=[*part, "_blk"], how="inner")
    for n in flags:
        out = out.withColumn(n, (F.col(f"_o_{n}") + F.col(f"_l_{n}")).cast("bigint"))
    drop = ["_blk"] + [f"_{p}_{n}" for n in flags for p in ("f", "l", "o")]
    return out.drop(*drop)


def asof_last(
    df: DataFrame,
    partition: Sequence[str],
    order: str,
    is_source: str,
    value: str,
    out: str,
    tiebreak: str | None = None,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """For every row, ``value`` of the latest source row strictly before it within its partition.

    Rows are ordered by ``order`` (an integer) and then ``tiebreak``. Like
    ``running_counts``, the ordered stream of each partition is cut into blocks of
    ``order`` values: a bounded window finds the latest earlier source inside the
    block, and the latest source of all earlier blocks comes from a per-block table
    whose size is the number of blocks. Partition keys may be null; null keys form
    their own partition.
    """
    part = list(partition)
    keys = [order] + ([tiebreak] if tiebreak else [])
    base = df.withColumn("_blk", F.shiftright(F.col(order), block_bits))
    src_val = F.when(F.col(is_source), F.col(value))
    w_in = Window.partitionBy(*part, "_blk").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    local = base.withColumn("_in", F.last(src_val, ignorenulls=True).over(w_in))
    per_block = base.groupBy(*part, "_blk").agg(
        F.max_by(src_val, F.when(F.col(is_source), F.struct(*keys))).alias("_bl")
    )
    w_b = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*part, "_blk", F.last("_bl", ignorenulls=True).over(w_b).alias("_carry")).alias("_c")
    l = local.alias("_l")
    cond = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_c.{c}")) for c in [*part, "_blk"]]
    joined = l.join(carry, on=cond, how="inner")
    cols = [F.col(f"_l.{c}") for c in df.columns]
    return joined.select(*cols, F.coalesce(F.col("_l._in"), F.col("_c._carry")).alias(out))


def with_turns(msgs: DataFrame) -> DataFrame:
    """Add ``turn`` (user messages at or before this one) and ``position`` (messages at or before it).

    ``msgs`` holds one row per ``(conversation_id, seq)`` and a boolean ``is_question``.
    """
    return running_counts(
        msgs, ["conversation_id"], "seq", {"turn": F.col("is_question"), "position": F.lit(1)}
    )


def _messages(log: DataFrame, *cols: Column | str) -> DataFrame:
    return one_per_message(log.select(*MESSAGE_KEY, "request_id", um().isNotNull().alias("is_question"), *cols))


def number_turns(log: DataFrame) -> DataFrame:
    """Turn number of every message; each user message opens a turn, counted from 1."""
    return with_turns(_messages(log)).select(*MESSAGE_KEY, "turn", "is_question")


def history_size(log: DataFrame) -> DataFrame:
    """Per question: its turn and how many messages the client holds (and resends) before it."""
    return question_counters(_messages(log))


def question_counters(msgs: DataFrame) -> DataFrame:
    """Turn and history size of every question; ``msgs`` holds one row per message with its ``request_id`` and ``is_question``."""
    return with_turns(msgs).where("is_question").select(
        *MESSAGE_KEY, "request_id", "turn", (F.col("position") - 1).cast("bigint").alias("history_size")
    )


def distinct_jobs(log: DataFrame) -> DataFrame:
    """One row per warehouse job of a turn, although job messages repeat before a chart."""
    job = sm()["data"]["big_query_job"]
    t = with_turns(_messages(log, job.alias("_job")))
    jobs = t.where(F.col("_job").isNotNull() & F.col("_job")["job_id"].isNotNull())
    return jobs.groupBy("conversation_id", "turn", F.col("_job")["job_id"].alias("job_id")).agg(
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("occurrences"),
        F.min_by(F.col("_job")["location"], F.col("seq")).alias("location"),
        F.min_by(F.col("_job")["project_id"], F.col("seq")).alias("project_id"),
    )


def chart_lineage(log: DataFrame) -> DataFrame:
    """Link each chart request to the latest earlier result of the same turn with the requested name."""
    chart_name = sm()["chart"]["query"]["data_result_name"]
    result = sm()["data"]["result"]
    t = with_turns(
        _messages(
            log,
            F.coalesce(sm()["chart"]["query"].isNotNull(), F.lit(False)).alias("_is_chart"),
            chart_name.alias("_chart_name"),
            F.when(result.isNotNull(), result["name"]).alias("_result_name"),
            list_size(result["data"]).cast("int").alias("_result_rows"),
        )
    )
    # Charts and named results in one pass: each message is either, or neither.
    is_result = F.col("_result_name").isNotNull() & ~F.col("_is_chart")
    stream = t.where(F.col("_is_chart") | is_result).select(
        "conversation_id",
        "turn",
        F.when(F.col("_is_chart"), F.col("_chart_name")).otherwise(F.col("_result_name")).alias("name"),
        "seq",
        F.col("_is_chart").alias("_c"),
        is_result.alias("_src"),
        F.struct(F.col("seq").alias("s"), F.col("_result_rows").alias("r")).alias("_v"),
    )
    linked = asof_last(stream, ["conversation_id", "turn", "name"], "seq", "_src", "_v", "_prior").where("_c")
    matched = F.col("name").isNotNull()
    return linked.select(
        "conversation_id",
        F.col("seq").alias("chart_seq"),
        "turn",
        F.col("name").alias("data_result_name"),
        F.when(matched, F.col("_prior")["s"]).alias("result_seq"),
        F.when(matched, F.col("_prior")["r"]).alias("result_rows"),
    )


def cited_spans(log: DataFrame) -> DataFrame:
    """Each citation anchor with its sources and the exact answer text it covers, by UTF-8 byte range."""
    cit = sm()["citation"]
    answer = F.array_join(sm()["text"]["parts"], "")
    msgs = one_per_message(
        log.where((F.size(cit["sources"]) > 0) & sm()["text"].isNotNull()).select(
            *MESSAGE_KEY, answer.alias("_answer"), cit["sources"].alias("_sources"), cit["anchors"].alias("_anchors")
        )
    )
    rows = msgs.select(
        *MESSAGE_KEY, "_answer", "_sources", F.posexplode("_anchors").alias("anchor_index", "_a"),
    )
    rows = rows.select(
        *MESSAGE_KEY, "_answer", "_sources", "anchor_index",
        F.col("_a")["text_message_anchor"]["start_offset_bytes"].alias("start_byte"),
        F.col("_a")["text_message_anchor"]["end_offset_bytes"].alias("end_byte"),
        F.posexplode(F.col("_a")["text_message_anchor"]["source_ids"]).alias("id_index", "source_id"),
    )
    span = utf8_byte_slice("_answer", F.col("start_byte"), F.col("end_byte"))
    src = F.get(F.filter("_sources", lambda x: x["id"] == F.col("source_id")), 0)
    return rows.select(
        *MESSAGE_KEY,
        F.col("anchor_index").cast("int"),
        F.col("id_index").cast("int"),
        "source_id",
        "start_byte",
        "end_byte",
        span.alias("span_text"),
        source_type(src).alias("source_type"),
        src["title"].alias("title"),
    )


def history_carried(log: DataFrame) -> DataFrame:
    """SQL literals that come from an earlier turn's result but not from the question.

    Literals and result cell values of a conversation meet in one stream ordered by
    turn; a literal takes the latest result turn strictly before its own.
    """
    gen = sm()["data"]["generated_sql"]
    result = sm()["data"]["result"]
    cell_values = F.array_distinct(
        F.filter(F.transform(result_cell_structs(result), lambda c: c["value"]), lambda v: v.isNotNull())
    )
    t = with_turns(
        _messages(
            log,
            gen.alias("_sql"),
            F.when(result.isNotNull(), cell_values).alias("_values"),
            um()["text"].alias("_question"),
        )
    )
    literals = t.where(F.col("_sql").isNotNull()).select(
        "conversation_id", "seq", "turn", F.posexplode(sql_string_literals("_sql")).alias("literal_index", "literal")
    )
    values = t.where(F.col("_values").isNotNull()).select(
        "conversation_id", "turn", F.explode("_values").alias("literal")
    ).distinct()
    questions = t.where("is_question").select("conversation_id", "turn", F.col("_question").alias("_q"))

    stream = literals.select(
        "conversation_id", "turn", "literal", "seq", "literal_index", F.lit(0).alias("_k")
    ).unionByName(
        values.select(
            "conversation_id", "turn", "literal", F.lit(None).cast("bigint").alias("seq"),
            F.lit(None).cast("int").alias("literal_index"), F.lit(1).alias("_k")
        )
    )
    # Results of a turn sort after the literals of the same turn, so only earlier turns are seen.
    stream = stream.withColumn("_src", F.col("_k") == 1).withColumn("_t", F.col("turn"))
    linked = asof_last(stream, ["conversation_id", "literal"], "turn", "_src", "_t", "from_turn", tiebreak="_k").where(
        F.col("_k") == 0
    )
    out = linked.join(questions, on=["conversation_id", "turn"], how="left")
    in_q = F.coalesce(F.col("_q").contains(F.col("literal")), F.lit(False))
    return out.select(
        "conversation_id",
        "seq",
        "turn",
        F.col("literal_index").cast("int"),
        "literal",
        in_q.alias("in_question"),
        "from_turn",
        (F.col("from_turn").isNotNull() & ~in_q).alias("carried"),
    )


#: Messages, and questions, of a conversation that one tile of a replay covers.
TILE_BITS = 10


def replay_history(log: DataFrame, modes: DataFrame, tile_bits: int = TILE_BITS) -> DataFrame:
    """Messages sent with each question: everything up to it (client mode) or the question alone (server mode).

    ``modes`` maps ``request_id`` to ``mode``. The client-mode payload grows with the
    square of a conversation's length; the output is that payload. Questions against
    messages form a triangle, which is cut into tiles of ``2**tile_bits`` message positions
    on each side. Every tile is a join key of its own, so no key forms more than
    ``4**tile_bits`` pairs and a long conversation is spread over as many tasks as it needs.
    """
    msgs = materialize(_messages(log))
    tile = F.shiftright("seq", tile_bits)
    questions = msgs.where("is_question").join(modes, on="request_id", how="left").select(
        "conversation_id", "request_id", F.col("seq").alias("question_seq"), tile.alias("_row"),
        F.coalesce(F.col("mode"), F.lit("client")).alias("mode"),
    )
    server = questions.where(F.col("mode") == "server").select(
        "conversation_id", "request_id", "question_seq", "mode", F.col("question_seq").alias("sent_seq"), F.lit("user").alias("sent_kind")
    )
    first = F.lit(0).cast("bigint")
    asked = questions.where(F.col("mode") != "server").withColumn("_column", F.explode(F.sequence(first, "_row")))
    last = msgs.where("is_question").groupBy("conversation_id").agg(F.max(tile).alias("_last"))
    sent = msgs.join(last, on="conversation_id").where(tile <= F.col("_last")).select(
        "conversation_id", F.col("seq").alias("sent_seq"),
        F.when(F.col("is_question"), "user").otherwise("reply").alias("sent_kind"),
        tile.alias("_column"), F.explode(F.sequence(tile, "_last")).alias("_row"),
    )
    client = asked.join(sent, on=["conversation_id", "_row", "_column"]).where(F.col("sent_seq") <= F.col("question_seq"))
    cols = ["conversation_id", "request_id", "question_seq", "mode", "sent_seq", "sent_kind"]
    return client.select(*cols).unionByName(server.select(*cols))


def compact_history(log: DataFrame, last_turns: int | None = 3) -> DataFrame:
    """Only user messages and final responses, optionally only those of the last N turns."""
    t = sm()["text"]
    keep = um().isNotNull() | (t["text_type"] == "FINAL_RESPONSE")
    msgs = _messages(
        log,
        keep.alias("_keep"),
        F.when(um().isNotNull(), um()["text"]).otherwise(
            F.array_join(F.transform(t["parts"], lambda p: F.coalesce(p, F.lit(""))), " | ")
        ).alias("text"),
    )
    turns = with_turns(msgs)
    kept = turns.where("_keep")
    if last_turns is not None:
        top = turns.groupBy("conversation_id").agg(F.max("turn").alias("_max_turn"))
        kept = kept.join(top, on="conversation_id", how="inner").where(F.col("turn") > F.col("_max_turn") - F.lit(last_turns))
    return kept.select(
        *MESSAGE_KEY, "turn", F.when(F.col("is_question"), "user").otherwise("agent").alias("role"), "text"
    )


def conversation_summary(log: DataFrame) -> DataFrame:
    """Per conversation: turns, messages, time span, verified turns, errors, unanswered last question."""
    msgs = _messages(
        log,
        "ts",
        sm()["data"]["matched_query"].isNotNull().alias("_matched"),
        sm()["error"].isNotNull().alias("_error"),
        sm().isNotNull().alias("_reply"),
    )
    t = with_turns(msgs)
    out = t.groupBy("conversation_id").agg(
        F.count_if("is_question").alias("turns"),
        F.count(F.lit(1)).alias("messages"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(F.when(F.col("_matched"), F.col("turn"))).alias("verified_turns"),
        F.count_if(F.coalesce(F.col("_error"), F.lit(False))).alias("error_messages"),
        F.max(F.when(F.col("is_question"), F.col("seq"))).alias("_last_q"),
        F.max(F.when(F.col("_reply"), F.col("seq"))).alias("_last_r"),
    )
    unanswered = F.col("_last_q").isNotNull() & (F.col("_last_r").isNull() | (F.col("_last_r") < F.col("_last_q")))
    return out.select(
        "conversation_id", "turns", "messages", "first_ts", "last_ts", "verified_turns", "error_messages", unanswered.alias("unanswered")
    )
