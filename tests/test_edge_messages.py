"""Decoders on hand-written messages covering branches the sample logs rarely reach."""

from __future__ import annotations

import datetime as dt

import pytest

from canopy.operators import messages as M
from canopy.operators import turns as T
from canopy.sources.schemas import table_schema

TS = dt.datetime(2024, 5, 1, 12, 0, 0)


def _reply(**kinds):
    base = {k: None for k in ["group_id", "text", "data", "schema", "chart", "analysis", "example_queries", "error", "citation"]}
    base.update(kinds)
    return base


def _data(**sub):
    base = {k: None for k in ["query", "generated_sql", "matched_query", "big_query_job", "result"]}
    base.update(sub)
    return base


@pytest.fixture(scope="module")
def log(spark):
    # Made-up messages for the test: one conversation exercising every branch.
    answer = "Le café est fermé 木"
    rows = [
        ("c1", "r1", 0, TS, {"text": "Which species? "}, None),
        ("c1", "r1", 1, TS, None, _reply(group_id=None, text={"parts": ["a\tb", None], "text_type": "THOUGHT"})),
        ("c1", "r1", 2, TS, None, _reply(group_id=3, text={"parts": None, "text_type": "FOLLOWUP_QUESTIONS"})),
        ("c1", "r1", 3, TS, None, _reply(schema={"kind": "table_schema"})),
        ("c1", "r1", 4, TS, None, _reply(analysis={"kind": "progress"})),
        ("c1", "r1", 5, TS, None, _reply(example_queries={"queries": []})),
        ("c1", "r1", 6, TS, None, _reply()),
        ("c1", "r1", 7, TS, None, None),
        ("c1", "r1", 8, TS, None, _reply(data=_data())),
        ("c1", "r1", 9, TS, None, _reply(chart={"query": None, "result": {"vega_config": "{not json", "image": None}})),
        ("c1", "r1", 10, TS, None, _reply(chart={"query": None, "result": {"vega_config": '{"mark": {"type": "line"}, "title": {"text": "t"}}', "image": {"data": b"\x00\x01"}}})),
        ("c1", "r1", 11, TS, None, _reply(data=_data(result={
            "name": "",
            "data": [[{"key": "n", "value": "1.0"}, {"key": "n", "value": "2"}, {"key": "x", "value": "zz"}], [], [{"key": "s", "value": None}]],
            "schema": {"fields": [{"name": "s", "type_": "STRING", "mode": None}, {"name": "n", "type_": "FLOAT64", "mode": None}]},
        }))),
        ("c1", "r1", 12, TS, None, _reply(text={"parts": [answer], "text_type": "FINAL_RESPONSE"}, citation={
            "sources": [
                {"id": "ex_0", "title": "T1", "uri": None, "glossary_term": None, "example_query": {"natural_language_question": "q", "sql_query": "s"}},
                {"id": "ex_0", "title": "dup", "uri": "u", "glossary_term": None, "example_query": None},
            ],
            "anchors": [
                {"text_message_anchor": {"start_offset_bytes": 3, "end_offset_bytes": 8, "source_ids": ["ex_0", "missing"]}},
                {"text_message_anchor": {"start_offset_bytes": 22, "end_offset_bytes": 24, "source_ids": ["ex_0"]}},
                {"text_message_anchor": {"start_offset_bytes": 5, "end_offset_bytes": 500, "source_ids": ["ex_0"]}},
            ],
        })),
    ]
    # A redelivered copy of the cited answer.
    rows.append(rows[-1])
    return spark.createDataFrame(rows, table_schema("chat_messages"))


def test_kinds(log):
    got = {r["seq"]: (r["kind"], r["sub_kind"], r["group_id"]) for r in M.classify_messages(log).collect()}
    assert got[0] == ("user", None, None)
    assert got[1] == ("text", "THOUGHT", 0)
    assert got[2] == ("text", "FOLLOWUP_QUESTIONS", 3)
    assert got[3] == ("schema", "table_schema", 0)
    assert got[4] == ("analysis", "progress", 0)
    assert got[5] == ("example_queries", None, 0)
    assert got[6] == ("unknown", None, 0)
    assert got[7] == ("unknown", None, 0)
    assert got[8] == ("data", None, 0)
    assert got[9] == ("chart", "result", 0)


def test_texts_and_charts(log):
    texts = {(r["seq"], r["part_index"]): (r["n_parts"], r["preview"]) for r in M.text_messages(log).collect()}
    assert texts[(1, None)] == (2, "a b |")
    assert not any(k[0] == 2 for k in texts)
    charts = {r["seq"]: (r["chart_kind"], r["mark"], r["title"], r["image_bytes"]) for r in M.chart_messages(log).collect()}
    assert charts[9] == ("result", None, "", 0)
    assert charts[10] == ("result", "line", '{"text":"t"}', 2)


def test_cells_and_spans(log):
    cells = sorted((r["row_index"], r["col_index"], r["value"], r["num_value"]) for r in M.result_cells(log).collect())
    assert cells == [(0, 0, None, None), (0, 1, "1.0", 1.0), (1, 0, None, None), (1, 1, None, None), (2, 0, None, None), (2, 1, None, None)]
    spans = sorted((r["anchor_index"], r["id_index"], r["span_text"], r["source_type"], r["title"]) for r in T.cited_spans(log).collect())
    answer = "Le café est fermé 木".encode()
    assert spans == [
        (0, 0, answer[3:8].decode(), "example_query", "T1"),
        (0, 1, answer[3:8].decode(), None, None),
        (1, 0, None, "example_query", "T1"),
        (2, 0, None, "example_query", "T1"),
    ]


def test_transcript_lines(log):
    lines = {(r["seq"], r["line_no"]): r["line"] for r in M.describe_messages(log).collect()}
    assert lines[(0, 0)] == "QUESTION: Which species?"
    assert lines[(1, 0)] == "[grp 0] TEXT/THOUGHT (2 part(s)): a b |"
    assert lines[(2, 0)] == "[grp 3] TEXT/FOLLOWUP_QUESTIONS (0 part(s)):"
    assert lines[(6, 0)] == "[grp 0] <unknown kind: None>"
    assert lines[(8, 0)] == "[grp 0] DATA/None"
    assert lines[(11, 0)] == "[grp 0] DATA/result: name='' rows=3 cols=['s:STRING', 'n:FLOAT64']"
    assert lines[(12, 1)] == "    ↳ citation: id='ex_0' source_type='example_query' title='T1'"
    assert lines[(12, 3)] == "    ↳ anchor: bytes[3:8] -> ['ex_0', 'missing']"
