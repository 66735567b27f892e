"""Logged results of verified statements against what the statements return now."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from canopy.operators.rechecks import compare_results, statement_cells
from canopy.plans.catalog import recheck_verified_answers
from canopy.sources.tables import read_table

RESULT = "struct<name: string, data: array<array<struct<key: string, value: string>>>, schema: struct<fields: array<struct<name: string, type_: string>>>>"


def _answer(seq, sql, columns, rows):
    data = None if rows is None else [[(c, v) for c, v in zip(columns, row)] for row in rows]
    return ("c", seq, sql, ("r", data, ([(c, "STRING") for c in columns],)))


def test_rows_are_compared_by_value_and_with_repeats(spark):
    now = spark.createDataFrame([("oak", 11519.0, None), ("oak", 11519.0, None), ("elm", 0.1, "x"), ("fir", 0.0, "x")], "a string, n double, t string")
    answers = spark.createDataFrame(
        [
            _answer(1, "q", ["n", "t", "a"], [("11519", None, "oak"), ("0.10000000000000002", "x", "elm"), ("0", "x", "fir"), ("11519.000", None, "oak")]),
            _answer(2, "q", ["a", "n", "t"], [("oak", "11519", None)] * 3 + [("elm", "0.1001", "x")]),
            _answer(3, "q", ["a", "n"], [("elm", "0.1")]),
            _answer(4, "q", ["a"], None),
            _answer(5, "broken", ["a"], [("oak",)]),
            _answer(6, "nothing", ["a"], []),
        ],
        f"conversation_id string, seq long, sql_query string, result {RESULT}",
    )
    ran = spark.createDataFrame([("q",), ("nothing",)], "sql_query string")
    got = {r.seq: tuple(r)[3:] for r in compare_results(answers, statement_cells(now, "q"), ran).collect()}
    assert got == {
        1: (4, 4, 4, False), 2: (4, 4, 2, True), 3: (1, 4, 0, True), 4: (0, 4, 0, True), 5: (1, None, None, None), 6: (0, 0, 0, False),
    }


def _same(a: dict, b: dict) -> bool:
    def equal(x, y):
        if x is None or y is None:
            return x is y
        if isinstance(y, (int, float)):
            return math.isclose(float(x), y, rel_tol=1e-9)
        return x == str(y)

    return a.keys() == b.keys() and all(equal(a[c], b[c]) for c in b)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_recheck_matches_plain_python(spark, size):
    base = f"{os.environ['TEST_DATA_DIR']}/{size}"
    if not os.path.exists(base):
        pytest.skip("these tables are not there")
    clean = lambda sql: sql.strip()
    authored = {clean(e.sql_query) for a in read_table(spark, base, "data_agents").collect() for e in (a.published_context and a.published_context.example_queries) or [] if e and e.sql_query}
    talks = defaultdict(dict)
    for m in read_table(spark, base, "chat_messages").select("conversation_id", "seq", "user_message", "system_message.data").collect():
        talks[m.conversation_id].setdefault(m.seq, m)
    read_table(spark, base, "street_trees").createOrReplaceTempView("street_trees")
    current = {}
    want = {}
    for talk, messages in talks.items():
        turn, used, results = 0, defaultdict(set), []
        for seq in sorted(messages):
            m = messages[seq]
            turn += m.user_message is not None
            if m.data and m.data.matched_query and m.data.matched_query.example_query:
                used[turn].add(clean(m.data.matched_query.example_query.sql_query or ""))
            if m.data and m.data.result:
                results.append((seq, turn, m.data.result))
        for seq, at, result in results:
            for sql in used[at] & authored:
                if sql not in current:
                    current[sql] = [r.asDict() for r in spark.sql(sql).collect()]
                left, same = list(current[sql]), 0
                names = [f.name for f in (result.schema and result.schema.fields) or []]
                for record in result.data or []:
                    row = {n: next((e.value for e in record if e.key == n), None) for n in names}
                    hit = next((k for k, r in enumerate(left) if _same(row, r)), None)
                    if hit is not None:
                        same += 1
                        del left[hit]
                counts = len(result.data or []), len(current[sql]), same
                want[talk, seq, sql] = (*counts, len(set(counts)) > 1)
    got = recheck_verified_answers(spark, base).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want
