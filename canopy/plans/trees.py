"""Drill-down jobs over the ``street_trees`` table.

Each job answers one question a user asks of the tree inventory: counts, breakdowns,
shares, averages of the diameter text column, and the three-turn drill-down that
finds the most common named species and breaks it down by caretaker. The constants
ending in ``_SQL`` state the same results in DuckDB SQL over the same tables; the
tests run both and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.numbers import plain_decimal_value
from canopy.operators import analytics as A
from canopy.session import new_output_dir
from canopy.sources.sinks import materialize_result as _materialize
from canopy.sources.sinks import replace_table
from canopy.sources.tables import read_table

TREE_COLUMNS = ["tree_id", "species", "care_taker", "dbh"]


def _trees(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "street_trees")


def row_count(spark: SparkSession, base: str) -> DataFrame:
    """How many rows are in the table?"""
    return A.row_count(_trees(spark, base))


def count_by_species(spark: SparkSession, base: str) -> DataFrame:
    """Number of trees per species value."""
    return A.count_by(_trees(spark, base), "species")


def count_by_species_caretaker(spark: SparkSession, base: str) -> DataFrame:
    """Number of trees per species and caretaker pair."""
    return A.count_by(_trees(spark, base), ["species", "care_taker"])


def avg_dbh_by_species(spark: SparkSession, base: str) -> DataFrame:
    """Average trunk diameter per species from the text column, next to total and valid counts."""
    return A.avg_by(_trees(spark, base), "species", "dbh")


def count_valid_dbh(spark: SparkSession, base: str) -> DataFrame:
    """Per caretaker: all rows, rows with a usable diameter, invalid and null diameters."""
    return A.count_valid(_trees(spark, base), "care_taker", "dbh")


def count_large_dbh_by_caretaker(spark: SparkSession, base: str, threshold: float = 0.0) -> DataFrame:
    """Per caretaker: rows, and rows whose usable diameter is above ``threshold``."""
    return A.count_when(_trees(spark, base), "care_taker", plain_decimal_value("dbh") > F.lit(float(threshold)))


def overall_dbh_stats(spark: SparkSession, base: str) -> DataFrame:
    """One row for the whole table: mean diameter, rows, usable and positive diameters."""
    return A.overall_stats(_trees(spark, base), "dbh")


def top_species(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The verified flagship question: the k most common species values with their counts."""
    return A.top_values(_trees(spark, base), "species", k)


def species_bar_chart_spec(
    spark: SparkSession, base: str, k: int = 10, title: str = "Top species by tree count"
) -> DataFrame:
    """The top species counts as a bar chart specification with inline values."""
    return A.bar_chart_spec(top_species(spark, base, k), "species", "tree_count", title)


def safe_cast_dbh(spark: SparkSession, base: str) -> DataFrame:
    """Typed diameter next to the raw text for every row; null when the text is not a number."""
    t = _trees(spark, base)
    return t.select("tree_id", "dbh", plain_decimal_value("dbh").alias("dbh_value"))


def _top_named_species(trees: DataFrame, k: int) -> DataFrame:
    named = trees.select("species").where(F.col("species").isNotNull() & (F.col("species") != A.PLACEHOLDER))
    return A.top_values(named, "species", k)


def filter_species_eq(spark: SparkSession, base: str, value: str | None = None) -> DataFrame:
    """Rows of one species; by default the most common named species, found by a bounded semi-join."""
    t = _trees(spark, base).select(*TREE_COLUMNS)
    if value is not None:
        return A.filter_eq(t, "species", value)
    return A.semi_join_top(t, _top_named_species(t, 1), "species")


def filter_species_in(spark: SparkSession, base: str, values: Sequence[str] | None = None) -> DataFrame:
    """Rows whose species is in a list; by default the two most common named species."""
    t = _trees(spark, base).select(*TREE_COLUMNS)
    if values is not None:
        return A.filter_in(t, "species", values)
    return A.semi_join_top(t, _top_named_species(t, 2), "species")


def exclude_placeholders(spark: SparkSession, base: str, labels: Sequence[str] = (A.PLACEHOLDER,)) -> DataFrame:
    """Rows whose species is null or not a catch-all label."""
    return A.exclude_placeholders(_trees(spark, base).select(*TREE_COLUMNS), "species", labels)


def drill_down_top_k(spark: SparkSession, base: str, k: int = 2) -> DataFrame:
    """Caretaker counts within the top k named species, chained without copying values into literals."""
    return A.drill_down(_trees(spark, base), "species", k, "care_taker")


def caretaker_share_of_species(spark: SparkSession, base: str) -> DataFrame:
    """Each caretaker's percentage of every species' trees."""
    counts = A.count_by(_trees(spark, base), ["species", "care_taker"])
    return A.share_of_total(counts, "species")


def top_caretaker_per_species(spark: SparkSession, base: str, k: int = 1) -> DataFrame:
    """The leading caretaker (or k caretakers) of each species by tree count."""
    counts = A.count_by(_trees(spark, base), ["species", "care_taker"])
    return A.top_per_group(counts, "species", "care_taker", k)


def dbh_detail_with_totals(spark: SparkSession, base: str) -> DataFrame:
    """Caretaker breakdown of the top named species plus its overall row, from one scan."""
    stats = A.materialize(A.pair_stats(_trees(spark, base), "species", "care_taker", "dbh"))
    top = A.top_named_value(stats, "species")
    chosen = A.join_top(stats, top, "species")
    return A.detail_with_totals(chosen, "care_taker")


def drilldown_top_species_caretakers(spark: SparkSession, base: str) -> DataFrame:
    """The three-turn drill-down: top named species, its caretakers, their share and mean diameter.

    One scan of the table builds per-(species, caretaker) statistics, which are
    materialised; the top species is chosen from them and the breakdown is read from
    the same statistics.
    """
    stats = A.materialize(A.pair_stats(_trees(spark, base), "species", "care_taker", "dbh"))
    top = A.top_named_value(stats, "species")
    chosen = A.share_of_total(A.join_top(stats, top, "species"), "species")
    return chosen.select(
        "species",
        "care_taker",
        "tree_count",
        "share_pct",
        (F.col("_sum") / F.col("valid_dbh_count")).alias("avg_dbh"),
        "valid_dbh_count",
    )


def top_two_species_dbh(spark: SparkSession, base: str) -> DataFrame:
    """Mean diameter by caretaker for the two most common named species, next to each species' own figures."""
    stats = A.materialize(A.pair_stats(_trees(spark, base), "species", "care_taker", "dbh"))
    chosen = A.join_top(stats, A.top_named_value(stats, "species", k=2), "species")
    species = Window.partitionBy("species")
    total = lambda c: F.sum(c).over(species)
    return chosen.select(
        "species",
        "care_taker",
        "tree_count",
        F.try_divide("_sum", "valid_dbh_count").alias("avg_dbh"),
        total("tree_count").alias("total_tree_count"),
        F.try_divide(total("_sum"), total("valid_dbh_count")).alias("overall_avg_dbh"),
    )


def caretaker_dbh_distribution(spark: SparkSession, base: str, width: int = 5) -> DataFrame:
    """Usable diameters per caretaker, counted in bins of ``width`` that include their lower edge."""
    value = plain_decimal_value("dbh")
    # Not floor(), whose integer result cannot hold very large diameters.
    start = value - F.pmod(value, F.lit(float(width)))
    usable = _trees(spark, base).select("care_taker", start.alias("bin_start")).where("bin_start IS NOT NULL")
    return usable.groupBy("care_taker", "bin_start").agg(F.count(F.lit(1)).alias("tree_count"))


def species_by_legal_status(spark: SparkSession, base: str) -> DataFrame:
    """Legal-status breakdown of the top named species: counts and shares, from one scan."""
    counts = A.materialize(A.count_by(_trees(spark, base), ["species", "legal_status"]))
    top = A.top_named_value(counts, "species")
    chosen = A.share_of_total(A.join_top(counts, top, "species"), "species")
    return chosen.select("species", "legal_status", "tree_count", "share_pct")


def approx_species_per_caretaker(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct species per caretaker (HyperLogLog++, about 1% standard error)."""
    return A.approx_distinct_by(_trees(spark, base), "care_taker", "species")


def approx_dbh_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of usable diameters per caretaker."""
    return A.approx_percentiles_by(_trees(spark, base), "care_taker", "dbh")


def approx_top_species(spark: SparkSession, base: str, support: float = 0.01) -> DataFrame:
    """Species holding at least 1% of the rows, with their counts, in one pass."""
    return A.heavy_hitters(_trees(spark, base), "species", support)


def materialize_result(spark: SparkSession, base: str, name: str = "result_0") -> DataFrame:
    """Store the flagship result under a name and return its job row."""
    return _materialize(top_species(spark, base), name, new_output_dir(spark, "results") + f"/{name}")


def private_tree_sample(spark: SparkSession, base: str, n: int = 100, table: str = "private_trees") -> DataFrame:
    """Create or replace a private copy of the species column holding n arbitrary rows."""
    sample = _trees(spark, base).select("species").limit(n)
    return replace_table(spark, sample, table, "private_trees")


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over views named after the tables.
# ---------------------------------------------------------------------------

_VALID = r"regexp_full_match(trim(dbh, ' '), '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)')"
_VALUE = f"CASE WHEN {_VALID} THEN CAST(trim(dbh, ' ') AS DOUBLE) END"
_EXACT = f"CASE WHEN {_VALID} THEN CAST(trim(dbh, ' ') AS DECIMAL(38,9)) END"
# Mean rounded to 2 places, halves away from zero, in exact integer arithmetic on nano-units.
_SCALED = f"sum(CAST({_EXACT} * 1000000000 AS HUGEINT))"
_ROUND2_EXACT_MEAN = (
    f"sign({_SCALED}) * ((abs({_SCALED}) * 200 + count({_EXACT}) * 1000000000) "
    f"// (count({_EXACT}) * 2000000000)) / 100.0"
)

ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM street_trees"

COUNT_BY_SPECIES_SQL = "SELECT species, count(*) AS tree_count FROM street_trees GROUP BY species"

COUNT_BY_SPECIES_CARETAKER_SQL = (
    "SELECT species, care_taker, count(*) AS tree_count FROM street_trees GROUP BY species, care_taker"
)

AVG_DBH_BY_SPECIES_SQL = f"""
SELECT species, avg({_VALUE}) AS avg_dbh,
       {_ROUND2_EXACT_MEAN} AS avg_dbh_2,
       count(*) AS total_trees, count({_VALUE}) AS valid_dbh_count
FROM street_trees GROUP BY species
"""

COUNT_VALID_DBH_SQL = f"""
SELECT care_taker, count(*) AS total_trees,
       count(*) FILTER (WHERE {_VALID}) AS valid_dbh_count,
       count(*) FILTER (WHERE dbh IS NOT NULL AND NOT {_VALID}) AS invalid_dbh_count,
       count(*) FILTER (WHERE dbh IS NULL) AS null_dbh_count
FROM street_trees GROUP BY care_taker
"""

COUNT_LARGE_DBH_BY_CARETAKER_SQL = f"""
SELECT care_taker, count(*) AS total_trees, count(*) FILTER (WHERE {_VALUE} > 0) AS matching_trees
FROM street_trees GROUP BY care_taker
"""

OVERALL_DBH_STATS_SQL = f"""
SELECT avg({_VALUE}) AS avg_dbh, count(*) AS total_trees, count({_VALUE}) AS valid_dbh_count,
       count(*) FILTER (WHERE {_VALUE} > 0) AS positive_dbh_count
FROM street_trees
"""

TOP_SPECIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tree_count DESC, species ASC NULLS LAST) AS INTEGER) AS rank,
       species, tree_count
FROM (SELECT species, count(*) AS tree_count FROM street_trees GROUP BY species)
QUALIFY rank <= 10
"""

SAFE_CAST_DBH_SQL = f"SELECT tree_id, dbh, {_VALUE} AS dbh_value FROM street_trees"

_TOP_NAMED = """
SELECT species FROM street_trees
WHERE species IS NOT NULL AND species <> 'Tree(s) ::'
GROUP BY species ORDER BY count(*) DESC, species ASC LIMIT {k}
"""

FILTER_SPECIES_EQ_SQL = f"""
SELECT tree_id, species, care_taker, dbh FROM street_trees
WHERE species IN ({_TOP_NAMED.format(k=1)})
"""

FILTER_SPECIES_IN_SQL = f"""
SELECT tree_id, species, care_taker, dbh FROM street_trees
WHERE species IN ({_TOP_NAMED.format(k=2)})
"""

EXCLUDE_PLACEHOLDERS_SQL = """
SELECT tree_id, species, care_taker, dbh FROM street_trees
WHERE species IS NULL OR species <> 'Tree(s) ::'
"""

DRILL_DOWN_TOP_K_SQL = f"""
SELECT species, care_taker, count(*) AS tree_count FROM street_trees
WHERE species IN ({_TOP_NAMED.format(k=2)})
GROUP BY species, care_taker
"""

CARETAKER_SHARE_OF_SPECIES_SQL = """
SELECT species, care_taker, tree_count, species_total, 100.0 * tree_count / species_total AS share_pct
FROM (SELECT species, care_taker, count(*) AS tree_count,
             sum(count(*)) OVER (PARTITION BY species) AS species_total
      FROM street_trees GROUP BY species, care_taker)
"""

TOP_CARETAKER_PER_SPECIES_SQL = """
SELECT species, rank, care_taker, tree_count, share_pct FROM (
  SELECT species, care_taker, count(*) AS tree_count,
         CAST(row_number() OVER (PARTITION BY species ORDER BY count(*) DESC, care_taker ASC NULLS LAST) AS INTEGER) AS rank,
         100.0 * count(*) / sum(count(*)) OVER (PARTITION BY species) AS share_pct
  FROM street_trees GROUP BY species, care_taker)
WHERE rank <= 1
"""

DBH_DETAIL_WITH_TOTALS_SQL = f"""
WITH t AS (SELECT * FROM street_trees WHERE species IN ({_TOP_NAMED.format(k=1)}))
SELECT 'detail' AS level, care_taker, count(*) AS tree_count, avg({_VALUE}) AS avg_dbh,
       count({_VALUE}) AS valid_dbh_count
FROM t GROUP BY care_taker
UNION ALL
SELECT 'total', NULL, count(*), avg({_VALUE}), count({_VALUE}) FROM t
"""

DRILLDOWN_TOP_SPECIES_CARETAKERS_SQL = f"""
WITH t AS (SELECT * FROM street_trees WHERE species IN ({_TOP_NAMED.format(k=1)}))
SELECT species, care_taker, count(*) AS tree_count,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
       avg({_VALUE}) AS avg_dbh, count({_VALUE}) AS valid_dbh_count
FROM t GROUP BY species, care_taker
"""

SPECIES_BY_LEGAL_STATUS_SQL = f"""
SELECT species, legal_status, count(*) AS tree_count,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM street_trees WHERE species IN ({_TOP_NAMED.format(k=1)})
GROUP BY species, legal_status
"""
