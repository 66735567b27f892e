"""Exact copies against a plain grouping; rows are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

from canopy.llm.exact_dedup import copy_groups, drop_copies, find_copies

ROWS = [
    (5, "a b", "s"),
    (3, "a\t b", "s"),
    (9, "a\nb", None),
    (4, " a b", "s"),
    (7, None, "s"),
    (8, "", "s"),
    (None, "a b", "s"),
    (2, "solo", "s"),
    (2, "solo", "s"),
    (None, "no id", "s"),
    (6, "a b", "s"),
]


def test_groups_ties_and_nulls(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, kept string")
    rows = find_copies(docs).collect()
    assert len(rows) == len(ROWS)
    groups = defaultdict(list)
    for r in rows:
        groups[r.text_sha256].append(r)
    assert sorted(len(g) for g in groups.values()) == [1, 1, 1, 2, 2, 4]
    for g in groups.values():
        ids = [r.doc_id for r in g if r.doc_id is not None]
        assert sum(r.kept for r in g) == 1
        assert {r.keep_id for r in g} == {min(ids) if ids else None}
        assert {r.group_size for r in g} == {len(g)}
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "4", "6", "7", "None"]
    assert find_copies(docs.limit(0)).count() == drop_copies(docs.limit(0)).count() == 0


def test_frequent_and_rare_keys_agree_with_a_plain_grouping(spark):
    rows = [(i, "hot" if i % 3 else f"k{i % 400}") for i in range(3000)]
    got = copy_groups(spark.createDataFrame(rows, "doc_id long, k string").repartition(6), "doc_id", "k", share=0.05).collect()
    members = defaultdict(list)
    for i, k in rows:
        members[k].append(i)
    assert len(got) == len(rows)
    for r in got:
        assert (r.keep_id, r.group_size, r.kept) == (min(members[r.k]), len(members[r.k]), r.doc_id == min(members[r.k]))


def test_frequent_keys_are_not_shuffled_whole(spark):
    docs = spark.createDataFrame([(i, "hot" if i % 4 else str(i)) for i in range(4000)], "doc_id long, k string")
    plan = copy_groups(docs, "doc_id", "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Python" not in plan
