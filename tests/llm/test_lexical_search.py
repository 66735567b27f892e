"""Ranked search against scoring every document; rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from canopy.llm import lexical_search
from canopy.llm.lexical_search import BENCHMARK_MATCHES_SQL, BestMatches, Queries, benchmark_matches, search_documents


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, length = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            damped = 10 + 90 * c.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damped)) for t in set(terms(text)) if t in c
            )
            scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0])[:k], 1)]
    return sorted(out)


def made_up(n: int) -> tuple[list[tuple], list[tuple]]:
    draw = random.Random(9)
    words = [f"{chr(97 + i % 26)}{i}" for i in range(300)] + ["Über", "ÜBER", "the", "x_y", "3.14", "日本"]
    odd = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, odd, k=draw.choice([1, 3, 40, 400])))) for i in range(n)]
    copies = [(n + i, docs[7][1]) for i in range(60)]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(30)] + [(90, docs[7][1]), (91, None), (92, "none-of-these"), (93, "")]
    return docs + copies + [(-5, None), (-6, ""), (-7, "!?"), (-8, "the " * 30_000)], items


@pytest.mark.parametrize("block_bytes", [200_000, 900])
def test_ranks_agree_with_scoring_every_document(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    docs, items = made_up(700)
    found = search_documents(
        spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, score int, id string").repartition(5),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, query int"),
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 10)


def test_fewer_documents_than_asked_for(spark):
    docs, items = [(1, "a b"), (2, "b c"), (3, None)], [(1, "a b"), (2, "q")]
    schema = "doc_id long, text string"
    found = search_documents(spark.createDataFrame(docs, schema), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 10)
    for some_docs, some_items in (([], items), (docs, [])):
        empty = search_documents(spark.createDataFrame(some_docs, schema), spark.createDataFrame(some_items, "item_id long, text string"))
        assert empty.collect() == []


def test_unpromising_documents_are_left_out():
    draw = np.random.default_rng(1)
    weight = np.full(40, 1000.0)
    queries = Queries([np.arange(5), np.arange(20, 25)], weight)
    values = np.where(draw.random((4000, 40)) < 0.05, 500.0, 0.0)
    values[:2000, :20] = 0
    values[2000:, 20:] = 0
    values[[3, 2500]] = 900.0
    best = BestMatches(queries, 1, np.array([4_000_000, 4_000_000]))
    looked = []
    visit = best._visit
    best._visit = lambda q, d, *rest: (looked.append(not q[4] and not d.parts), visit(q, d, *rest))
    best.add(lexical_search.pa.array(range(4000)), values, np.arange(40))
    assert best.found.column("id").to_pylist() == [3, 3] or best.found.column("score").to_pylist() == [4_500_000, 4_500_000]
    assert sum(looked) < 4000 / lexical_search.DOCUMENT_LEAF / 2


def test_statement_agrees(spark, sf0001):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf0001}/{table}.parquet')")
    want = con.execute(BENCHMARK_MATCHES_SQL).fetchall()
    assert sorted(map(tuple, benchmark_matches(spark, sf0001).collect())) == sorted(want)
