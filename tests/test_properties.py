"""Properties: shares sum to 100, merges are idempotent, results ignore partitioning, text rules match Python."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from canopy.functions.text import preview
from canopy.operators import catalog as K
from canopy.operators import messages as M
from canopy.operators import turns as T
from canopy.plans import trees
from canopy.sources.tables import read_table
from tests.conftest import assert_rows_equal


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_shares_sum_to_100(spark, sf001):
    shares = trees.caretaker_share_of_species(spark, sf001).groupBy("species").agg(F.sum("share_pct").alias("s"))
    assert shares.where(F.abs(F.col("s") - 100.0) > 1e-9).count() == 0
    drill = trees.drilldown_top_species_caretakers(spark, sf001).agg(F.sum("share_pct")).collect()[0][0]
    assert abs(drill - 100.0) < 1e-9


def test_merges_are_idempotent(spark, odd):
    current, incoming = read_table(spark, odd, "data_agents"), read_table(spark, odd, "agent_updates")
    once = K.upsert_agents(current, incoming)
    twice = K.upsert_agents(once.drop("changed"), incoming)
    cols = ["name", "display_name", "description", "published_context", "create_time"]
    assert_rows_equal(_rows(once.select(*cols)), _rows(twice.select(*cols)))

    first = K.catalog_after_ensure(current, incoming)
    again = K.catalog_after_ensure(first, incoming)
    assert_rows_equal(_rows(first), _rows(again))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    log = read_table(spark, sf001, "chat_messages")
    jobs = [M.classify_messages, T.history_size, T.chart_lineage, M.summarize_requests]
    base = [sorted(map(str, _rows(j(log)))) for j in jobs]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (1, 13):
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
            shuffled = log.repartition(parts * 3, F.rand(seed=parts))
            for j, want in zip(jobs, base):
                assert sorted(map(str, _rows(j(shuffled)))) == want, j.__name__
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


# Made-up text: any Unicode, with extra weight on whitespace and separators.
TEXT = st.text(
    alphabet=st.one_of(
        st.characters(),
        st.sampled_from([" ", "\t", "\n", "\x1c", "\x1f", "\x85", "\xa0", " ", "　", "é", "木"]),
    ),
    max_size=300,
)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_preview_matches_python_split(spark, texts):
    texts = [t.replace("\x00", "") for t in texts]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = dict(df.select("i", preview("t").alias("p")).collect())

    def py(s, limit=140):
        s = " ".join(s.split())
        return s if len(s) <= limit else s[: limit - 1] + "…"

    assert all(got[i] == py(t) for i, t in enumerate(texts))


NUMBERISH = st.one_of(
    st.from_regex(r"\A *[+-]?([0-9]{1,6}(\.[0-9]{1,4})?|\.[0-9]{1,4}) *\Z"),
    st.sampled_from(["", "N/A", "NaN", "inf", "1e3", "12,5", "0x1A", "3 in", "5.", "+", ".", "-.5", "\t4"]),
    st.text(max_size=8),
)
