"""Values that everyday rows do not hold; all rows are made up for the tests."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from canopy.operators import analytics as A
from canopy.operators.graph import connected_components
from canopy.operators.messages import chart_fields
from canopy.plans import catalog, trees


def test_averages_of_very_large_numbers(spark):
    big = "9" * 28
    df = spark.createDataFrame([("a", "1" + "0" * 29), ("a", "3")] + [("b", big)] * 12 + [("c", "0.005"), ("c", None)], "k string, v string")
    rows = {r.k: r for r in A.avg_by(df, "k", "v").collect()}
    assert rows["a"].avg_dbh_2 == rows["a"].avg_dbh == 5e28 * 1.0
    assert math.isclose(rows["b"].avg_dbh_2, 1e28)
    assert rows["c"].avg_dbh_2 == 0.01
    assert A.pair_stats(df.withColumn("c", F.col("k")), "k", "c", "v").count() == 3


PART = {"data": {"data": "str"}, "metadata": {"gda_message": {"type": "t", "subType": "s", "messageId": "m"}}}
ENVELOPE = {"artifactUpdate": {"taskId": "t", "artifact": {"name": "n", "parts": [PART, {**PART, "data": {"data": {"z": 1, "a": 'é"'}}}]}}}
BODIES = [json.dumps([ENVELOPE])]
BODIES += [BODIES[0] + " junk", BODIES[0] + BODIES[0], BODIES[0][:-3], json.dumps([ENVELOPE, 5, "x", None]), json.dumps(ENVELOPE), "[] , []", "[1]] x", "[1]} x"]


def test_chart_marks(spark):
    specs = {
        '{"mark": 5}': None, '{"mark": true}': None, '{"mark":"bar"} junk': None, '{"mark":"bar"}': "bar",
        '{"mark":{"type":"line"}}': "line", '{"mark":["a"]}': None, '"x"': None, '{"mark":"5"}': "5",
    }
    chart = "struct<query:struct<data_result_name:string,instructions:string>,result:struct<vega_config:string,image:struct<data:binary>>>"
    df = spark.createDataFrame([((None, (s, None)),) for s in specs], f"chart {chart}")
    assert [r[0] for r in df.select(chart_fields(F.col("chart"))["mark"]).collect()] == list(specs.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_null_lists_have_no_elements(spark, ansi):
    from canopy.functions.text import list_size

    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(None,), ([],), ([1],)], "x array<int>")
        assert [r[0] for r in df.select(list_size(F.col("x"))).collect()] == [0, 0, 1]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(300).select(F.col("id").alias("node"))
    chain = nodes.where("node < 250").select(F.col("node").alias("a"), (F.col("node") + 1).alias("b"))
    sizes = Counter(r.label for r in connected_components(nodes, chain).collect())
    assert sizes[0] == 251 and len(sizes) == 50


def test_authored_commands_never_run(spark, sf0001, tmp_path, monkeypatch):
    agent = "projects/p/locations/l/dataAgents/a"
    spark.sql("CREATE OR REPLACE TEMP VIEW stays AS SELECT 1 AS x")
    examples = [("drop", "DROP VIEW stays"), ("broken", "SELECT FROM WHERE"), ("fine", "SELECT count(*) AS n FROM street_trees;")]
    known = catalog._t

    def table(s, base, name):
        if name == "data_agents":
            example = "array<struct<natural_language_question:string,sql_query:string>>"
            return s.createDataFrame([(agent, (examples,))], f"name string, published_context struct<example_queries:{example}>")
        if name == "ask_requests":
            return s.createDataFrame([(q, agent, q) for q, _ in examples], "request_id string, agent string, question string")
        return known(s, base, name)

    monkeypatch.setattr(catalog, "_t", table)
    rows = {r.request_id: r for r in catalog.answer_question_batch(spark, sf0001).collect()}
    assert rows["drop"].row_json is None and rows["broken"].row_json is None
    assert "n" in json.loads(rows["fine"].row_json)
    assert spark.table("stays").count() == 1
