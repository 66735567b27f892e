"""Whole JSON documents against Python's parser; the texts are made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from canopy.functions.json import is_string_member, json_document

TEXTS = [
    "[]", ' [1, "a"] \n', '[{"task":{"id":"a","id":"t1"}}]', "[1],[2]", '[1],"w":[3]', '[],"w":[]', "[1", "[1]]", '{"a":1}', '"x"', "",
    None, "['a']", "[1] x", "[1]} {", "[null]", "[[1],[2]]", "true", "[1,]", '{"a":1} {"b":2}', "],[", "1,2", '[{"a":[1,{"b":2}]}, 7]',
]


def _parsed(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def test_whole_documents(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    rows = df.select("i", json_document(F.col("t"))["whole"].alias("any"), json_document(F.col("t"), "array<string>").alias("list")).collect()
    for r in rows:
        value = _parsed(TEXTS[r.i])
        assert r["any"] == (value is not None), TEXTS[r.i]
        assert r["list"].whole == isinstance(value, list), TEXTS[r.i]
        if r["list"].whole:
            assert len(r["list"].v) == len(value)


def test_string_members(spark):
    values = ["bar", "5", "true", "{x", "[1]", '{"type":1}', 5, True, 1.5, [1], {"type": "bar"}, {}, None]
    texts = [json.dumps({"other": {"mark": "5"}, "mark": v}) if v != 5 else json.dumps({"mark": v}) for v in values]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for r in df.select("i", is_string_member(F.col("t"), "mark").alias("s")).collect():
        assert r.s == isinstance(values[r.i], str), texts[r.i]
