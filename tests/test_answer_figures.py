"""Figures in answers traced to their sources, against comparing each figure with every number."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from canopy.operators.figures import figure_places, figure_value, figures_in, rounded


def _figures(text):
    """(figure, percent) for each figure of a text, found run by run."""
    out, at = [], 0
    text = text or ""
    while at < len(text):
        end = at
        while end < len(text) and text[end] in "0123456789,.":
            end += 1
        run = text[at:end]
        first, last = at + len(run) - len(run.lstrip(",.")), at + len(run.rstrip(",."))
        if first < last:
            touches = re.match("[A-Za-z_]", text[first - 1] if first else " ") or re.match("[A-Za-z_]", text[last : last + 1] or " ")
            if not touches and re.fullmatch(r"(\d+|\d{1,3}(,\d{3})+)(\.\d+)?", text[first:last]):
                out.append((text[first:last], text[last : last + 1] == "%"))
        at = end + 1
    return out


def _value(figure):
    return Decimal(figure.replace(",", ""))


def test_what_counts_as_a_figure(spark):
    texts = [
        "8,511 trees (approx. 74.6%), 12,34 and 1,234,567.50.", "job_3738a3 v2 3D 4_5 x6", "2024-05-17, 7..8, 9,,1 and 10.", "5,a 6.b 7 % 8%%",
        "1.2.3 then 4.5", "", None, "...12,000...", "no figures",
    ]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", figures_in(F.col("t")).alias("f")).collect()
    assert {r.i: r.f for r in rows} == {i: [f + "%" * p for f, p in _figures(t)] for i, t in enumerate(texts)}


def test_rounding_to_the_places_of_a_figure(spark):
    cases = {("12.5", "12"): True, ("12.5", "13"): True, ("12.51", "12"): False, ("-2.5", "3"): False, ("11519.0", "11,519"): True, ("0.05", "0.1"): True, ("0.05", "0.0"): True, ("7.25", "7.3"): True, ("7.24", "7.3"): False}
    df = spark.createDataFrame([(n, f) for n, f in cases], "n string, f string")
    met = F.array_contains(rounded(F.col("n").cast("decimal(38,16)"), figure_places(F.col("f"))), figure_value(F.col("f")))
    assert {(r.n, r.f): r.met for r in df.select("n", "f", met.alias("met")).collect()} == cases
