"""Readers and writers of raw logs, and the column functions, on small made-up rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from canopy.functions.text import normalize_question, preview, py_repr, utf8_byte_slice
from canopy.sources.logs import read_message_log, write_message_log
from canopy.sources.tables import read_table
from tests.conftest import assert_rows_equal


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_message_log_round_trip(spark, sf0001, fmt):
    log = read_table(spark, sf0001, "chat_messages")
    path = os.path.join(tempfile.mkdtemp(prefix="canopy-log-"), "log")
    write_message_log(log, path, fmt)
    back = read_message_log(spark, path, fmt)
    assert back.schema == log.schema
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0


def test_text_functions(spark):
    # Made-up texts covering Unicode whitespace, separators and long strings.
    texts = ["  a b\x1cc\n", "x" * 150, "", "é" * 141, "tab\tand　ideographic"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(preview("t")).collect()]

    def py_preview(s, limit=140):
        s = " ".join(s.split())
        return s if len(s) <= limit else s[: limit - 1] + "…"

    assert got == [py_preview(t) for t in texts]
    q = spark.createDataFrame([("Which tree species is most common？",), ("  Trees--per__caretaker? ",), ("???",)], "q string")
    assert [r[0] for r in q.select(normalize_question("q")).collect()] == [
        "which tree species is most common", "trees per caretaker", "",
    ]
    r = spark.createDataFrame([("it's",), ('say "hi"',), ("both ' and \"",), (None,)], "s string")
    assert [x[0] for x in r.select(py_repr("s")).collect()] == [repr("it's"), repr('say "hi"'), repr("both ' and \""), "None"]


def test_byte_slice_matches_python(spark):
    text = "naïve café 木"
    b = text.encode("utf-8")
    cases = [(s, e) for s in range(-1, len(b) + 2) for e in range(-1, len(b) + 2)]
    df = spark.createDataFrame([(text, s, e) for s, e in cases], "t string, s int, e int")
    got = [tuple(r) for r in df.select("s", "e", utf8_byte_slice("t", F.col("s"), F.col("e"))).collect()]

    def py(s, e):
        if s < 0 or e < s or e > len(b):
            return None
        try:
            return b[s:e].decode("utf-8")
        except UnicodeDecodeError:
            return None

    assert_rows_equal(got, [(s, e, py(s, e)) for s, e in cases])
