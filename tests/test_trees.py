"""Drill-down jobs over the tree table, checked against DuckDB statements of the same results."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from canopy.operators import analytics as A
from canopy.plans import trees as P
from tests.conftest import assert_matches_sql, duck

CASES = [
    (P.row_count, P.ROW_COUNT_SQL),
    (P.count_by_species, P.COUNT_BY_SPECIES_SQL),
    (P.count_by_species_caretaker, P.COUNT_BY_SPECIES_CARETAKER_SQL),
    (P.avg_dbh_by_species, P.AVG_DBH_BY_SPECIES_SQL),
    (P.count_valid_dbh, P.COUNT_VALID_DBH_SQL),
    (P.count_large_dbh_by_caretaker, P.COUNT_LARGE_DBH_BY_CARETAKER_SQL),
    (P.overall_dbh_stats, P.OVERALL_DBH_STATS_SQL),
    (P.top_species, P.TOP_SPECIES_SQL),
    (P.safe_cast_dbh, P.SAFE_CAST_DBH_SQL),
    (P.filter_species_eq, P.FILTER_SPECIES_EQ_SQL),
    (P.filter_species_in, P.FILTER_SPECIES_IN_SQL),
    (P.exclude_placeholders, P.EXCLUDE_PLACEHOLDERS_SQL),
    (P.drill_down_top_k, P.DRILL_DOWN_TOP_K_SQL),
    (P.caretaker_share_of_species, P.CARETAKER_SHARE_OF_SPECIES_SQL),
    (P.top_caretaker_per_species, P.TOP_CARETAKER_PER_SPECIES_SQL),
    (P.dbh_detail_with_totals, P.DBH_DETAIL_WITH_TOTALS_SQL),
    (P.drilldown_top_species_caretakers, P.DRILLDOWN_TOP_SPECIES_CARETAKERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_tree_jobs_match_sql(spark, request, where, job, sql):
    base = request.getfixturevalue(where)
    assert_matches_sql(job(spark, base), base, sql, tol=1e-9)


def test_plain_decimal_rule(spark):
    # Made-up diameter texts covering every branch of the rule.
    texts = ["12", " 7 ", "+3", "-1", ".5", "4.25", "5.", "1e3", "NaN", "inf", "12,5", "0x1A", "3 in", "", "N/A", None, "\t4"]
    df = spark.createDataFrame([(t,) for t in texts], "dbh string")
    got = {r["dbh"]: r["v"] for r in df.select("dbh", F.expr("1").alias("x")).select("dbh", A.plain_decimal_value("dbh").alias("v")).collect()}
    want = {"12": 12.0, " 7 ": 7.0, "+3": 3.0, "-1": -1.0, ".5": 0.5, "4.25": 4.25}
    for t in texts:
        assert got[t] == want.get(t), t


def test_avg_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", "1.005"), ("a", "1.005"), ("b", "-2.125"), ("c", None)], "species string, dbh string")
    rows = {r["species"]: r for r in A.avg_by(df, "species", "dbh").collect()}
    assert rows["a"]["avg_dbh_2"] == 1.01
    assert rows["b"]["avg_dbh_2"] == -2.13
    assert rows["c"]["avg_dbh"] is None and rows["c"]["valid_dbh_count"] == 0 and rows["c"]["total_trees"] == 1


def test_top_values_ties_and_null(spark):
    df = spark.createDataFrame([(s,) for s in ["b", "a", None, None, "c", "b", "a"]], "species string")
    got = [tuple(r) for r in A.top_values(df, "species", 10).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, None, 2), (4, "c", 1)]


def test_bar_chart_spec(spark, sf001):
    row = P.species_bar_chart_spec(spark, sf001).collect()[0]
    spec = json.loads(row["spec"])
    top = duck(sf001, P.TOP_SPECIES_SQL).sort_values("rank")
    assert spec["mark"] == "bar" and spec["title"] == "Top species by tree count"
    assert [v["species"] for v in spec["data"]["values"]] == list(top["species"])
    assert [v["tree_count"] for v in spec["data"]["values"]] == list(top["tree_count"])
    assert spec["encoding"]["x"] == {"field": "species", "type": "nominal", "sort": None}
    assert spec["encoding"]["y"] == {"field": "tree_count", "type": "quantitative"}
    assert row["n_values"] == len(top)


def test_approximations_within_bounds(spark, sf001):
    exact = duck(sf001, "SELECT care_taker, count(DISTINCT species) AS d, count(*) AS n FROM street_trees GROUP BY 1")
    got = P.approx_species_per_caretaker(spark, sf001).toPandas()
    m = got.merge(exact, on="care_taker", how="outer")
    assert len(m) == len(exact) == len(got)
    assert ((m.approx_species - m.d).abs() <= 0.05 * m.d).all()
    assert (m.exact_rows == m.n).all()

    hh = P.approx_top_species(spark, sf001).toPandas()
    counts = duck(sf001, "SELECT species, count(*) AS c FROM street_trees GROUP BY 1")
    n = counts.c.sum()
    must = set(counts[counts.c >= 0.01 * n].species)
    assert must <= set(hh.species)
    assert set(hh.species) <= set(counts[counts.c >= 0.005 * n].species)

    pct = P.approx_dbh_percentiles(spark, sf001).toPandas()
    vals = duck(sf001, f"SELECT care_taker, {P._VALUE} AS v FROM street_trees WHERE {P._VALID}")
    for _, r in pct.iterrows():
        grp = vals[vals.care_taker.isna()] if r.care_taker is None else vals[vals.care_taker == r.care_taker]
        v = grp.v
        n = len(v)
        assert r.n_valid == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            assert (v < est).sum() <= q * n + 0.01 * n
            assert (v <= est).sum() >= q * n - 0.01 * n


def test_materialize_and_sample(spark, sf001):
    job = P.materialize_result(spark, sf001).collect()[0]
    assert job["result_name"] == "result_0" and job["row_count"] == 10
    assert job["fields"] == "rank:INT, species:STRING, tree_count:BIGINT"
    back = spark.read.parquet(job["destination"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, P.top_species(spark, sf001).collect()))

    first = P.private_tree_sample(spark, sf001)
    assert first.count() == 100
    second = P.private_tree_sample(spark, sf001)
    assert second.count() == 100 and spark.table("private_trees").count() == 100
