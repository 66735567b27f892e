"""Decoders of the native reply log.

The log holds one row per message: a user question (``user_message``) or one reply
message of the agent (``system_message``), which sets at most one kind (text, data,
schema, chart, analysis, error, example_queries) and, within data, at most one
sub-kind. Redelivered copies share ``(conversation_id, seq)``; every decoder counts a
message once.

Each decoder is a projection (plus at most one generator) over the log, so it runs
in a single stage after the deduplicating shuffle. Filters and projections come
before the deduplication, so only the fields a decoder needs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.names import dotted_ref
from canopy.functions.numbers import plain_decimal_value
from canopy.functions.sqltext import QUERY_STATS, unwrap_sql
from canopy.functions.json import is_string_member, json_document
from canopy.functions.text import list_size, preview, py_repr

MESSAGE_KEY = ["conversation_id", "seq"]


def sm() -> Column:
    """The reply-message struct column."""
    return F.col("system_message")


def um() -> Column:
    """The user-message struct column."""
    return F.col("user_message")


DATA_SUB_KINDS = ["query", "generated_sql", "matched_query", "big_query_job", "result"]
NUMERIC_RESULT_TYPES = ["INTEGER", "INT64", "FLOAT", "FLOAT64", "NUMERIC"]


def one_per_message(df: DataFrame) -> DataFrame:
    """One row per ``(conversation_id, seq)``; the log's redelivered copies are identical.

    Callers project the fields they need (or their derived values) first, so the scan
    reads only those nested fields and the deduplicating shuffle carries only them.
    """
    return df.dropDuplicates(MESSAGE_KEY)


def message_kind(user: Column | None = None, reply: Column | None = None) -> Column:
    """``user``, the first set kind of the reply, or ``unknown``."""
    user = um() if user is None else user
    reply = sm() if reply is None else reply
    k = F.when(user.isNotNull(), F.lit("user"))
    for name in ["text", "data", "schema", "chart", "analysis", "error", "example_queries"]:
        k = k.when(reply[name].isNotNull(), F.lit(name))
    return k.otherwise(F.lit("unknown"))


def data_sub_kind(data: Column) -> Column:
    """The first set sub-kind of a data message, or null."""
    k = F.when(data[DATA_SUB_KINDS[0]].isNotNull(), F.lit(DATA_SUB_KINDS[0]))
    for name in DATA_SUB_KINDS[1:]:
        k = k.when(data[name].isNotNull(), F.lit(name))
    return k


def chart_sub_kind(chart: Column) -> Column:
    """``query`` or ``result``, whichever part of the chart message is set first."""
    return F.when(chart["query"].isNotNull(), F.lit("query")).when(chart["result"].isNotNull(), F.lit("result"))


def message_sub_kind(user: Column | None = None, reply: Column | None = None) -> Column:
    """Text type, data sub-kind, schema or analysis kind, or chart part of a message (null otherwise)."""
    user = um() if user is None else user
    reply = sm() if reply is None else reply
    kind = message_kind(user, reply)
    return (
        F.when(kind == "text", reply["text"]["text_type"])
        .when(kind == "data", data_sub_kind(reply["data"]))
        .when(kind == "schema", reply["schema"]["kind"])
        .when(kind == "analysis", reply["analysis"]["kind"])
        .when(kind == "chart", chart_sub_kind(reply["chart"]))
    )


def classify_messages(log: DataFrame) -> DataFrame:
    """Kind, sub-kind, group and citation flag of every message."""
    return one_per_message(
        log.select(
            *MESSAGE_KEY,
            "request_id",
            message_kind().alias("kind"),
            message_sub_kind().alias("sub_kind"),
            F.when(um().isNull(), F.coalesce(sm()["group_id"], F.lit(0))).cast("int").alias("group_id"),
            F.coalesce(F.size(sm()["citation"]["sources"]) > 0, F.lit(False)).alias("has_citation"),
        )
    )


def _joined_parts(parts: Column, sep: str = " | ") -> Column:
    """Text parts joined by ``sep``; a null part reads as '' and a null list as no parts."""
    return F.array_join(F.transform(F.coalesce(parts, F.array().cast("array<string>")), lambda p: F.coalesce(p, F.lit(""))), sep)


def text_messages(log: DataFrame, limit: int = 140) -> DataFrame:
    """Text replies: type, part count and preview; follow-up questions give one row per part."""
    t = sm()["text"]
    msgs = one_per_message(log.where(t.isNotNull()).select(*MESSAGE_KEY, t.alias("_t")))
    t = F.col("_t")
    parts = t["parts"]
    followup = t["text_type"] == "FOLLOWUP_QUESTIONS"
    rows = F.when(
        followup,
        F.transform(parts, lambda p, i: F.struct(i.alias("part_index"), preview(F.coalesce(p, F.lit("")), limit).alias("preview"))),
    ).otherwise(
        F.array(F.struct(F.lit(None).cast("int").alias("part_index"), preview(_joined_parts(parts), limit).alias("preview")))
    )
    out = msgs.select(
        *MESSAGE_KEY,
        t["text_type"].alias("text_type"),
        list_size(parts).cast("int").alias("n_parts"),
        F.inline(rows),
    )
    return out.select(*MESSAGE_KEY, "text_type", "n_parts", F.col("part_index").cast("int"), "preview")


def query_datasources(log: DataFrame) -> DataFrame:
    """Tables each data query read, one row per datasource; other sources are marked."""
    q = sm()["data"]["query"]
    msgs = one_per_message(log.where(q.isNotNull()).select(*MESSAGE_KEY, q.alias("_q")))
    q = F.col("_q")
    out = msgs.select(*MESSAGE_KEY, q["question"].alias("question"), q["name"].alias("name"), F.posexplode(q["datasources"]))
    ref = F.col("col")["bigquery_table_reference"]
    return out.select(
        *MESSAGE_KEY,
        F.col("pos").cast("int").alias("position"),
        F.coalesce(dotted_ref(ref), F.lit("<non-bigquery datasource>")).alias("source"),
        ref.isNotNull().alias("is_table"),
        "question",
        "name",
    )


def sql_messages(log: DataFrame, limit: int = 140) -> DataFrame:
    """Generated SQL, or the matched verified question and its SQL, per data message."""
    d = sm()["data"]
    has = d["generated_sql"].isNotNull() | d["matched_query"].isNotNull()
    generated = d["generated_sql"].isNotNull()
    eq = d["matched_query"]["example_query"]
    sql = F.when(generated, d["generated_sql"]).otherwise(eq["sql_query"])
    msgs = one_per_message(
        log.where(has).select(
            *MESSAGE_KEY,
            "request_id",
            F.when(generated, "generated").otherwise("matched").alias("sql_kind"),
            F.when(~generated, eq["natural_language_question"]).alias("question"),
            sql.alias("sql"),
        )
    )
    return msgs.withColumn("sql_preview", preview(F.coalesce(F.col("sql"), F.lit("")), limit))


def clean_sql_text(log: DataFrame) -> DataFrame:
    """Runnable SQL from logged SQL text: a Markdown fence or an ``Executing: `` prefix removed."""
    d = sm()["data"]
    raw = F.coalesce(d["generated_sql"], d["matched_query"]["example_query"]["sql_query"])
    msgs = one_per_message(log.where(raw.isNotNull()).select(*MESSAGE_KEY, raw.alias("raw")))
    return msgs.select(*MESSAGE_KEY, "raw", unwrap_sql("raw").alias("sql"))


def job_messages(log: DataFrame) -> DataFrame:
    """Warehouse job id, location, project and destination of every job message."""
    j = sm()["data"]["big_query_job"]
    return one_per_message(
        log.where(j.isNotNull()).select(
            *MESSAGE_KEY,
            "request_id",
            j["job_id"].alias("job_id"),
            j["location"].alias("location"),
            j["project_id"].alias("project_id"),
            dotted_ref(j["destination_table"]).alias("destination"),
        )
    )


def _field_list(fields: Column) -> Column:
    """``name:TYPE`` of every schema field, in order."""
    return F.transform(fields, lambda f: F.concat(F.coalesce(f["name"], F.lit("")), F.lit(":"), F.coalesce(f["type_"], F.lit(""))))


def result_summaries(log: DataFrame) -> DataFrame:
    """Name, row count and typed column list of every embedded result."""
    r = sm()["data"]["result"]
    fields = r["schema"]["fields"]
    return one_per_message(
        log.where(r.isNotNull()).select(
            *MESSAGE_KEY,
            "request_id",
            r["name"].alias("name"),
            list_size(r["data"]).cast("int").alias("n_rows"),
            list_size(fields).cast("int").alias("n_fields"),
            F.coalesce(_field_list(fields), F.array().cast("array<string>")).alias("fields"),
        )
    )


def chart_fields(chart: Column, limit: int = 140) -> dict[str, Column]:
    """Mark, title and image size of a chart result; the request's result name."""
    result = chart["result"]
    config = result["vega_config"]
    is_object = json_document(config)["whole"] & F.ltrim(config).startswith("{")
    spec = F.when(is_object, F.from_json(config, "map<string,string>"))
    mark = F.when(is_string_member(config, "mark"), spec["mark"]).otherwise(F.from_json(config, "mark struct<type: string>")["mark"]["type"])
    is_result = chart["query"].isNull() & result.isNotNull()
    return {
        "chart_kind": chart_sub_kind(chart),
        "data_result_name": chart["query"]["data_result_name"],
        "mark": F.when(is_result & spec.isNotNull(), mark),
        "title": F.when(is_result, F.when(spec.isNull(), F.lit("")).otherwise(preview(F.coalesce(spec["title"], F.lit("")), limit))),
        "image_bytes": F.when(is_result, F.coalesce(F.octet_length(result["image"]["data"]), F.lit(0))).cast("int"),
    }


def chart_messages(log: DataFrame, limit: int = 140) -> DataFrame:
    """Chart requests with the result they draw, and chart results with mark, title and image size."""
    c = sm()["chart"]
    f = chart_fields(c, limit)
    return one_per_message(log.where(c.isNotNull()).select(*MESSAGE_KEY, *[v.alias(k) for k, v in f.items()]))


def source_type(src: Column) -> Column:
    """``uri``, ``example_query`` or ``glossary_term``: the first set field of a citation source."""
    return (
        F.when(src["uri"].isNotNull(), F.lit("uri"))
        .when(src["example_query"].isNotNull(), F.lit("example_query"))
        .when(src["glossary_term"].isNotNull(), F.lit("glossary_term"))
    )


def message_citations(log: DataFrame, limit: int = 140) -> DataFrame:
    """Citation sources and byte-range anchors; a message without sources gives nothing."""
    cit = sm()["citation"]
    msgs = one_per_message(log.where(F.size(cit["sources"]) > 0).select(*MESSAGE_KEY, cit.alias("_cit")))
    cit = F.col("_cit")
    none_s, none_i, none_a = F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(None).cast("array<string>")
    sources = F.transform(
        cit["sources"],
        lambda s, i: F.struct(
            F.lit("source").alias("record"), i.alias("position"), s["id"].alias("source_id"),
            source_type(s).alias("source_type"), preview(s["title"], limit).alias("title"),
            none_i.alias("start_byte"), none_i.alias("end_byte"), none_a.alias("source_ids"),
        ),
    )
    anchors = F.transform(
        F.coalesce(cit["anchors"], F.array().cast(msgs.schema["_cit"].dataType["anchors"].dataType)),
        lambda a, i: F.struct(
            F.lit("anchor").alias("record"), i.alias("position"), none_s.alias("source_id"),
            none_s.alias("source_type"), none_s.alias("title"),
            a["text_message_anchor"]["start_offset_bytes"].alias("start_byte"),
            a["text_message_anchor"]["end_offset_bytes"].alias("end_byte"),
            a["text_message_anchor"]["source_ids"].alias("source_ids"),
        ),
    )
    return msgs.select(*MESSAGE_KEY, F.inline(F.concat(sources, anchors)))


def error_messages(log: DataFrame, limit: int = 140) -> DataFrame:
    """Preview of every in-stream error message."""
    e = sm()["error"]
    msgs = one_per_message(log.where(e.isNotNull()).select(*MESSAGE_KEY, "request_id", e["text"].alias("text")))
    return msgs.withColumn("preview", preview(F.coalesce(F.col("text"), F.lit("")), limit))


def result_cell_structs(result: Column) -> Column:
    """Cells of an embedded result: one struct per record and schema field.

    A cell's value is that of the first entry of the record whose key equals the
    column name; entries whose key names no field are ignored.
    """
    fields = F.coalesce(result["schema"]["fields"], F.array())
    return F.flatten(
        F.transform(
            result["data"],
            lambda rec, ri: F.transform(
                fields,
                lambda f, ci: F.struct(
                    ri.alias("row_index"),
                    ci.alias("col_index"),
                    f["name"].alias("column"),
                    f["type_"].alias("type_"),
                    F.get(F.filter(rec, lambda e: e["key"] == f["name"]), 0)["value"].alias("value"),
                ),
            ),
        )
    )


def result_cells(log: DataFrame, with_request: bool = False) -> DataFrame:
    """Embedded result tables as cells looked up by column name, with numbers parsed."""
    r = sm()["data"]["result"]
    msgs = one_per_message(log.where(r.isNotNull()).select(*MESSAGE_KEY, "request_id", r.alias("_r")))
    r = F.col("_r")
    cells = msgs.select(*MESSAGE_KEY, "request_id", r["name"].alias("result_name"), F.inline(result_cell_structs(r)))
    num = F.when(F.col("type_").isin(NUMERIC_RESULT_TYPES), plain_decimal_value("value"))
    extra = ["request_id"] if with_request else []
    return cells.select(
        *MESSAGE_KEY, "result_name", "row_index", "col_index", "column", "type_", "value", num.alias("num_value"), *extra
    )


def query_timings(log: DataFrame) -> DataFrame:
    """Rows returned and seconds taken, read from 'Query returned N rows in S s.' thoughts."""
    t = sm()["text"]
    msgs = one_per_message(log.where(t["text_type"] == "THOUGHT").select(*MESSAGE_KEY, "request_id", t["parts"].alias("_parts")))
    parts = msgs.select(*MESSAGE_KEY, "request_id", F.posexplode("_parts").alias("part_index", "part"))
    found = parts.where(F.col("part").rlike(QUERY_STATS))
    return found.select(
        *MESSAGE_KEY,
        "request_id",
        F.col("part_index").cast("int"),
        F.regexp_extract("part", QUERY_STATS, 1).cast("bigint").alias("n_rows"),
        F.regexp_extract("part", QUERY_STATS, 2).cast("double").alias("seconds"),
    )


def turn_latency(log: DataFrame) -> DataFrame:
    """Per request: time from question to last reply message, and the message counts.

    A plain aggregate per request: partial aggregation happens before the shuffle, so
    a request with many messages does not concentrate rows in one task.
    """
    msgs = one_per_message(log.select(*MESSAGE_KEY, "request_id", "ts", sm().isNotNull().alias("_reply")))
    out = msgs.groupBy("request_id").agg(
        F.min("conversation_id").alias("conversation_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if("_reply").alias("n_replies"),
    )
    seconds = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1e6)
    return out.select("request_id", "conversation_id", "first_ts", "last_ts", seconds.alias("seconds"), "n_messages", "n_replies")


# ---------------------------------------------------------------------------
# Transcript lines and compact event lists
# ---------------------------------------------------------------------------


def _py_list(items: Column) -> Column:
    """Python list syntax of an array of strings: ``['a', 'b']``."""
    return F.concat(F.lit("["), F.array_join(F.transform(items, py_repr), ", "), F.lit("]"))


def transcript_lines(user: Column | None = None, reply: Column | None = None, limit: int = 140) -> Column:
    """The human-readable transcript of one message, as an array of lines.

    Questions print as ``QUESTION: <preview>``. Replies print as ``[grp G] KIND/SUB: …``
    with citations and anchors on indented lines below, the way the interactive
    client prints a streamed reply.
    """
    user = um() if user is None else user
    reply = sm() if reply is None else reply
    prefix = F.format_string("[grp %d] ", F.coalesce(reply["group_id"], F.lit(0)))
    kind = message_kind(user, reply)
    t, d, c = reply["text"], reply["data"], reply["chart"]
    parts = F.coalesce(t["parts"], F.array().cast("array<string>"))
    n_parts = F.format_string("(%d part(s)):", F.size(parts))
    text_lines = F.when(
        t["text_type"] == "FOLLOWUP_QUESTIONS",
        F.concat(
            F.array(F.concat(prefix, F.lit("TEXT/"), t["text_type"], F.lit(" "), n_parts)),
            F.transform(parts, lambda p: F.concat(F.lit("    - "), preview(F.coalesce(p, F.lit("")), limit))),
        ),
    ).otherwise(
        F.array(F.concat(prefix, F.lit("TEXT/"), F.coalesce(t["text_type"], F.lit("None")), F.lit(" "), n_parts, F.lit(" "), preview(_joined_parts(parts), limit)))
    )
    ds = F.transform(
        F.coalesce(d["query"]["datasources"], F.array()),
        lambda x: F.coalesce(dotted_ref(x["bigquery_table_reference"]), F.lit("<non-bigquery datasource>")),
    )
    eq = d["matched_query"]["example_query"]
    job = d["big_query_job"]
    res = d["result"]
    sub = data_sub_kind(d)
    data_line = (
        F.when(sub == "query", F.concat(F.lit("DATA/query: datasources="), _py_list(ds)))
        .when(sub == "generated_sql", F.concat(F.lit("DATA/generated_sql: "), preview(F.coalesce(d["generated_sql"], F.lit("")), limit)))
        .when(
            sub == "matched_query",
            F.concat(F.lit("DATA/matched_query: NLQ="), py_repr(F.coalesce(eq["natural_language_question"], F.lit(""))),
                     F.lit(" sql="), py_repr(preview(F.coalesce(eq["sql_query"], F.lit("")), limit))),
        )
        .when(
            sub == "big_query_job",
            F.concat(F.lit("DATA/big_query_job: job_id="), F.coalesce(job["job_id"], F.lit("")), F.lit(" location="), F.coalesce(job["location"], F.lit(""))),
        )
        .when(
            sub == "result",
            F.concat(F.lit("DATA/result: name="), py_repr(F.coalesce(res["name"], F.lit(""))),
                     F.format_string(" rows=%d cols=", list_size(res["data"])),
                     _py_list(F.coalesce(_field_list(res["schema"]["fields"]), F.array().cast("array<string>")))),
        )
        .otherwise(F.lit("DATA/None"))
    )
    cf = chart_fields(c, limit)
    chart_line = (
        F.when(cf["chart_kind"] == "query", F.concat(F.lit("CHART/query: data_result_name="), py_repr(cf["data_result_name"])))
        .when(
            cf["chart_kind"] == "result",
            F.concat(F.lit("CHART/result: mark="), py_repr(cf["mark"]), F.lit(" title="), py_repr(cf["title"]),
                     F.format_string(" image_bytes=%d", cf["image_bytes"])),
        )
        .otherwise(F.lit("CHART/None"))
    )
    body = (
        F.when(kind == "user", F.array(F.concat(F.lit("QUESTION: "), preview(F.coalesce(user["text"], F.lit("")), limit))))
        .when(kind == "text", text_lines)
        .when(kind == "data", F.array(F.concat(prefix, data_line)))
        .when(kind == "schema", F.array(F.concat(prefix, F.lit("SCHEMA/"), F.coalesce(reply["schema"]["kind"], F.lit("None")))))
        .when(kind == "chart", F.array(F.concat(prefix, chart_line)))
        .when(kind == "analysis", F.array(F.concat(prefix, F.lit("ANALYSIS/"), F.coalesce(reply["analysis"]["kind"], F.lit("None")))))
        .when(kind == "error", F.array(F.concat(prefix, F.lit("ERROR: "), preview(F.coalesce(reply["error"]["text"], F.lit("")), limit))))
        .when(kind == "example_queries", F.array(F.concat(prefix, F.lit("EXAMPLE_QUERIES"))))
        .otherwise(F.array(F.concat(prefix, F.lit("<unknown kind: None>"))))
    )
    cit = reply["citation"]
    has_sources = F.coalesce(user.isNull() & (F.size(cit["sources"]) > 0), F.lit(False))
    src_lines = F.transform(
        F.coalesce(cit["sources"], F.array()),
        lambda s: F.concat(F.lit("    ↳ citation: id="), py_repr(s["id"]), F.lit(" source_type="), py_repr(source_type(s)),
                           F.lit(" title="), py_repr(preview(F.coalesce(s["title"], F.lit("")), limit))),
    )
    anchor_lines = F.transform(
        F.coalesce(cit["anchors"], F.array()),
        lambda a: F.concat(
            F.format_string("    ↳ anchor: bytes[%s:%s] -> ", a["text_message_anchor"]["start_offset_bytes"], a["text_message_anchor"]["end_offset_bytes"]),
            _py_list(F.coalesce(a["text_message_anchor"]["source_ids"], F.array().cast("array<string>"))),
        ),
    )
    return F.when(has_sources, F.concat(body, src_lines, anchor_lines)).otherwise(body)


def describe_messages(log: DataFrame, limit: int = 140) -> DataFrame:
    """Every message rendered as transcript lines, one row per line (``line_no`` from 0 per message)."""
    msgs = one_per_message(log.select(*MESSAGE_KEY, "request_id", transcript_lines(limit=limit).alias("_lines")))
    return msgs.select(*MESSAGE_KEY, "request_id", F.posexplode("_lines").alias("line_no", "line")).select(
        *MESSAGE_KEY, "request_id", F.col("line_no").cast("int"), "line"
    )


EVENT_TYPE = "struct<type:string,preview:string,job_id:string,location:string,name:string,rows:int>"


def compact_event(reply: Column | None = None, limit: int = 200) -> Column:
    """The compact typed event of one reply message, as the web endpoint returns it."""
    reply = sm() if reply is None else reply
    none_s, none_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    kind = message_kind(F.lit(None), reply)
    sub = data_sub_kind(reply["data"])
    etype = (
        F.when(kind == "text", F.concat(F.lit("text/"), F.coalesce(reply["text"]["text_type"], F.lit("None"))))
        .when(kind == "data", F.concat(F.lit("data/"), F.coalesce(sub, F.lit("None"))))
        .when(kind.isin("chart", "error", "schema", "analysis", "example_queries"), kind)
    )
    prev = (
        F.when(kind == "text", preview(_joined_parts(F.coalesce(reply["text"]["parts"], F.array().cast("array<string>"))), limit))
        .when(kind == "error", preview(F.coalesce(reply["error"]["text"], F.lit("")), limit))
    )
    job = reply["data"]["big_query_job"]
    res = reply["data"]["result"]
    is_job = (kind == "data") & (sub == "big_query_job")
    is_res = (kind == "data") & (sub == "result")
    return F.struct(
        etype.alias("type"),
        prev.alias("preview"),
        F.when(is_job, job["job_id"]).otherwise(none_s).alias("job_id"),
        F.when(is_job, job["location"]).otherwise(none_s).alias("location"),
        F.when(is_res, res["name"]).otherwise(none_s).alias("name"),
        F.when(is_res, list_size(res["data"])).otherwise(none_i).cast("int").alias("rows"),
    )


def summarize_requests(log: DataFrame, limit: int = 200) -> DataFrame:
    """Per request, the ordered list of compact events of its reply messages.

    The list is the result itself, so it is collected per request; the sort key is
    the message ``seq`` and is dropped after sorting.
    """
    msgs = one_per_message(
        log.where(sm().isNotNull()).select(*MESSAGE_KEY, "request_id", compact_event(limit=limit).alias("_e"))
    )
    ev = msgs.select("request_id", F.struct(F.col("seq"), F.col("_e").alias("e")).alias("_x"))
    out = ev.groupBy("request_id").agg(F.array_sort(F.collect_list("_x")).alias("_xs"))
    return out.select(
        "request_id",
        F.size("_xs").cast("int").alias("n_events"),
        F.transform("_xs", lambda x: x["e"]).cast(f"array<{EVENT_TYPE}>").alias("events"),
    )
