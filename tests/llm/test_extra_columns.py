"""Operators on tables whose extra columns are named like the operators' own; rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from canopy.llm.language_id import _training_rows
from canopy.llm.line_rules import clean_documents
from canopy.llm.near_dedup import neighbour_pairs
from canopy.llm.page_template import extract_main_text
from canopy.llm.personal_data import candidate_spans
from canopy.llm.source_mix import mixed_positions

PROSE = "The river rose slowly in the night and nobody in the village noticed it before the morning came."


def test_cleaning_and_mixing_keep_columns_of_any_name(spark):
    names = ["kept", "n_words", "clean_text", "share", "stream", "_i", "_source", "a.b", "mix_position"]
    docs = spark.createDataFrame([(i, PROSE, "s", 1, *range(len(names))) for i in range(40)], ["doc_id", "text", "source", "n_chars", *names])
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert [tuple(r[4:]) for r in cleaned.collect()] == [tuple(range(len(names)))] * 40
    mixed = mixed_positions(docs)
    assert sorted(mixed.columns) == sorted(docs.columns)
    rows = mixed.collect()
    assert len({r.mix_position for r in rows}) == 40 and all(r["share"] == 3 and r["a.b"] == 7 for r in rows)


def test_pages_keep_columns_of_any_name(spark):
    page = f"<html><body><article><p>{PROSE}</p></article></body></html>"
    pages = spark.createDataFrame([(1, "http://x.org/a", page, "h", "t", 5)], "page_id int, url string, html string, host string, texts string, part int")
    found = extract_main_text(pages, ["page_id", "host", "texts", "part"]).collect()
    assert [tuple(r) for r in found] == [(1, "h", "t", 5, PROSE)]


def test_buckets_cut_by_a_partition_border_are_named(spark):
    n = 2000
    nodes = spark.createDataFrame([(b"%d" % i, [i // 2], [i % 2]) for i in range(2 * n)], "node binary, buckets array<long>, places array<long>")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        rows = neighbour_pairs(nodes).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    paired = {int(r.a) // 2 for r in rows if r.bucket is None} | {r.bucket for r in rows if r.bucket is not None}
    assert paired == set(range(n))


def test_numbers_in_long_runs_are_proposed():
    text = "Call 555 123 4567 555 987 6543 555 222 3333"
    found = {text[a:b] for a, b in candidate_spans(text)}
    assert {"555 123 4567", "555 987 6543", "555 222 3333"} <= found
    many = " ".join(["555 123 4567"] * 4000)
    assert len(candidate_spans(many)) < 10 * 4000 * 3


def test_copies_do_not_fill_the_language_sample(spark):
    rows = spark.range(30_000).select(F.lit(PROSE).alias("text"), F.lit("en").alias("lang"))
    assert len(_training_rows(rows)[1]) <= 1
