"""Drill-down analytics over a wide table with dirty text columns.

The operators answer the questions a user asks of a table step by step: which
category is most common, how it breaks down by a second key, what share each part
holds, and what the average of a numeric column stored as text is. Categories are
compared exactly (case, padding and Unicode variants are separate groups) and null
is a group of its own.

Every aggregate is a plain ``groupBy``: Spark runs it as a partial aggregate before
the shuffle, so a category holding a large share of the rows costs one row per map
task in the exchange, not one row per input row. Results of an earlier step that
feed a later one (the top k categories) are joined back with a broadcast semi-join;
their size is bounded by k, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.numbers import EXACT_DECIMAL, plain_decimal_exact, plain_decimal_ok, plain_decimal_value
from canopy.session import ensure_checkpoint_dir

PLACEHOLDER = "Tree(s) ::"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def project(df: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """Select and name columns: ``{output name: column or expression}``."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in columns.items()])


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row: the number of rows, repeats and all-null rows included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "tree_count") -> DataFrame:
    """Rows per distinct key value (or combination); null is a group."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def avg_by(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    digits: int = 2,
    avg_name: str = "avg_dbh",
    total_name: str = "total_trees",
    valid_name: str = "valid_dbh_count",
) -> DataFrame:
    """Average of a number stored as text, next to the row count and the valid count.

    Text that is not a plain decimal leaves the average and the valid count but stays
    in the row count. ``<avg_name>_<digits>`` is the mean rounded half away from zero,
    computed on the exact decimal mean; where values or their sum are too large for that
    type, on the double.
    """
    v = plain_decimal_value(value)
    exact = plain_decimal_exact(value)
    out = df.groupBy(*_keys(keys)).agg(
        F.avg(v).alias(avg_name),
        F.try_avg(exact).alias("_exact_avg"),
        F.count(exact).alias("_exact_count"),
        F.count(F.lit(1)).alias(total_name),
        F.count(v).alias(valid_name),
    )
    all_exact = F.col("_exact_avg").isNotNull() & (F.col("_exact_count") == F.col(valid_name))
    rounded = F.when(all_exact, F.round(F.col("_exact_avg"), digits).cast("double")).otherwise(F.round(F.col(avg_name), digits))
    return out.select(*_keys(keys), avg_name, rounded.alias(f"{avg_name}_{digits}"), total_name, valid_name)


def count_valid(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Per group: all rows, rows whose text is a usable number, invalid text, null text."""
    ok = plain_decimal_ok(value)
    c = F.col(value)
    return df.groupBy(*_keys(keys)).agg(
        F.count(F.lit(1)).alias("total_trees"),
        F.count_if(ok).alias("valid_dbh_count"),
        F.count_if(c.isNotNull() & ~ok).alias("invalid_dbh_count"),
        F.count_if(c.isNull()).alias("null_dbh_count"),
    )


def count_when(df: DataFrame, keys: str | Sequence[str], predicate: Column, name: str = "matching_trees") -> DataFrame:
    """A conditional count next to the row count of each group."""
    return df.groupBy(*_keys(keys)).agg(
        F.count(F.lit(1)).alias("total_trees"),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias(name),
    )


def overall_stats(df: DataFrame, value: str, threshold: float = 0.0) -> DataFrame:
    """One row: mean of the valid values, all rows, valid rows, valid rows above ``threshold``."""
    v = plain_decimal_value(value)
    return df.agg(
        F.avg(v).alias("avg_dbh"),
        F.count(F.lit(1)).alias("total_trees"),
        F.count(v).alias("valid_dbh_count"),
        F.count_if(v > F.lit(threshold)).alias("positive_dbh_count"),
    )


def top_values(
    df: DataFrame,
    key: str,
    k: int = 10,
    exclude: Sequence[str] = (),
    exclude_null: bool = False,
    name: str = "tree_count",
) -> DataFrame:
    """The ``k`` most frequent values of ``key`` with their counts and a 1-based rank.

    Ties go to the value smallest in UTF-8 byte order, null last. ``exclude`` drops
    catch-all labels before ranking and ``exclude_null`` drops the null group.
    """
    rows = df.select(key)
    if exclude:
        rows = rows.where(F.col(key).isNull() | ~F.col(key).isin(list(exclude)))
    if exclude_null:
        rows = rows.where(F.col(key).isNotNull())
    counts = count_by(rows, key, name)
    order = [F.col(name).desc(), F.col(key).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    # The window runs over at most k rows left by the limit.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), key, name)


def top_values_from_counts(counts: DataFrame, key: str, k: int, name: str = "tree_count") -> DataFrame:
    """``top_values`` over an already aggregated ``(key, name)`` table."""
    order = [F.col(name).desc(), F.col(key).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), key, name)


def filter_eq(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows whose key equals ``value`` exactly; null never matches."""
    return df.where(F.col(key) == F.lit(value))


def filter_in(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Rows whose key equals one of ``values`` exactly; null never matches."""
    return df.where(F.col(key).isin([v for v in values if v is not None]))


def exclude_placeholders(df: DataFrame, key: str, labels: Sequence[str] = (PLACEHOLDER,)) -> DataFrame:
    """Rows whose key is null or differs exactly from every catch-all label."""
    return df.where(F.col(key).isNull() | ~F.col(key).isin(list(labels)))


def semi_join_top(df: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Keep rows of ``df`` whose ``key`` is among the values of a bounded ``top`` result.

    ``top`` is the output of a top-k step, so its size is bounded by k and it is
    broadcast. Values never travel through the driver as literals.
    """
    return df.join(top.select(key), on=key, how="left_semi").select(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Write an aggregate that later steps read twice, so the table under it is scanned once.

    The per-pair statistics of a drill-down feed both the ranking of the parent key
    and the breakdown of the winner. Left lazy, the optimizer pushes the ranking's
    filters into its own scan and the table is read twice; a reliable checkpoint in
    the session's checkpoint folder runs the scan once and cuts the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_top(stats: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Keep aggregated rows whose ``key`` is among a bounded top-k result.

    An inner join with the top-k keys (distinct by construction) rather than a
    semi-join: Catalyst pushes a semi-join on a grouping key below the aggregate, which
    would turn the one-scan plan (aggregate once, reuse the exchange for both the
    ranking and the breakdown) into two scans of the table.
    """
    return stats.join(top.select(key), on=key, how="inner").select(*stats.columns)


def drill_down(
    df: DataFrame,
    key: str,
    k: int,
    child: str,
    exclude: Sequence[str] = (PLACEHOLDER,),
    name: str = "tree_count",
) -> DataFrame:
    """Counts per ``(key, child)`` among rows whose key is one of the top ``k`` named values.

    One scan: rows are aggregated per pair first and the aggregate is materialised;
    the ranking is taken from the pair counts, which are then joined with the bounded
    top-k result.
    """
    pairs = materialize(count_by(df, [key, child], name))
    named = pairs.where(F.col(key).isNotNull() & ~F.col(key).isin(list(exclude)))
    per_key = named.groupBy(key).agg(F.sum(name).alias(name))
    top = top_values_from_counts(per_key, key, k, name)
    return join_top(pairs, top, key)


def pair_stats(df: DataFrame, key: str, child: str, value: str) -> DataFrame:
    """Per ``(key, child)``: rows, valid values and their sum. A reusable one-scan summary."""
    v = plain_decimal_value(value)
    return df.groupBy(key, child).agg(
        F.count(F.lit(1)).alias("tree_count"),
        F.count(v).alias("valid_dbh_count"),
        F.sum(v).alias("_sum"),
    )


def top_named_value(pairs: DataFrame, key: str, exclude: Sequence[str] = (PLACEHOLDER,), k: int = 1) -> DataFrame:
    """The ``k`` most common non-null values of ``key`` other than the labels, from pair counts."""
    named = pairs.where(F.col(key).isNotNull() & ~F.col(key).isin(list(exclude)))
    per_key = named.groupBy(key).agg(F.sum("tree_count").alias("tree_count"))
    return top_values_from_counts(per_key, key, k)


def share_of_total(counts: DataFrame, parent: str, name: str = "tree_count") -> DataFrame:
    """Each row's count next to its parent group's total and its percentage of it.

    Runs on aggregated counts, so the window partitions hold one row per child value.
    """
    total = F.sum(name).over(Window.partitionBy(parent))
    return counts.withColumn("species_total", total).withColumn(
        "share_pct", F.lit(100.0) * F.col(name) / F.col("species_total")
    )


def top_per_group(counts: DataFrame, parent: str, child: str, k: int = 1, name: str = "tree_count") -> DataFrame:
    """The ``k`` children with the highest count in each parent group, ties to the smallest child, null last.

    Spark plans the filter on ``row_number`` as a window group limit, so each partition
    keeps at most ``k`` rows per parent before the final window.
    """
    w = Window.partitionBy(parent).orderBy(F.col(name).desc(), F.col(child).asc_nulls_last())
    total = F.sum(name).over(Window.partitionBy(parent))
    ranked = counts.withColumn("_total", total).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        parent,
        "rank",
        child,
        name,
        (F.lit(100.0) * F.col(name) / F.col("_total")).alias("share_pct"),
    )


def detail_with_totals(stats: DataFrame, child: str) -> DataFrame:
    """Breakdown by ``child`` plus the overall row, in one result, from ``pair_stats`` rows.

    ``rollup`` produces the detail rows and the total in one aggregation; ``level``
    tells the total apart from a detail row whose child is null. The total average is
    taken over all values, not over the detail averages.
    """
    agg = stats.rollup(child).agg(
        F.sum("tree_count").alias("tree_count"),
        F.sum("valid_dbh_count").alias("valid_dbh_count"),
        F.sum("_sum").alias("_sum"),
        F.grouping(child).alias("_g"),
    )
    return agg.select(
        F.when(F.col("_g") == 1, "total").otherwise("detail").alias("level"),
        F.when(F.col("_g") == 1, F.lit(None)).otherwise(F.col(child)).alias(child),
        F.col("tree_count").cast("bigint").alias("tree_count"),
        (F.col("_sum") / F.col("valid_dbh_count")).alias("avg_dbh"),
        F.col("valid_dbh_count").cast("bigint").alias("valid_dbh_count"),
    )


def bar_chart_spec(top: DataFrame, category: str, measure: str, title: str) -> DataFrame:
    """A Vega-Lite bar chart of a ranked top-k result, as one JSON row with inline values.

    ``top`` has at most k rows, so collecting them into one list is bounded.
    """
    values = F.transform(
        F.array_sort(F.collect_list(F.struct("rank", category, measure))),
        lambda r: F.struct(r[category].alias(category), r[measure].alias(measure)),
    )
    spec = F.struct(
        F.lit("bar").alias("mark"),
        F.lit(title).alias("title"),
        F.struct(values.alias("values")).alias("data"),
        F.struct(
            F.struct(
                F.lit(category).alias("field"),
                F.lit("nominal").alias("type"),
                F.lit(None).cast("string").alias("sort"),
            ).alias("x"),
            F.struct(F.lit(measure).alias("field"), F.lit("quantitative").alias("type")).alias("y"),
        ).alias("encoding"),
    )
    return top.agg(
        F.to_json(spec, {"ignoreNullFields": "false"}).alias("spec"),
        F.count(F.lit(1)).cast("int").alias("n_values"),
    )


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``value`` per ``key``, next to the exact row count."""
    return df.groupBy(key).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias("approx_species"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_percentiles_by(df: DataFrame, key: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the valid numbers per group (rank error 1/accuracy)."""
    out = df.select(key, plain_decimal_value(value).alias("_v")).where(F.col("_v").isNotNull())
    out = out.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.percentile_approx("_v", [0.5, 0.9], accuracy).alias("_p"),
    )
    return out.select(key, "n_valid", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01) -> DataFrame:
    """Values holding at least ``support`` of the rows, with their counts, in one pass over the data.

    The pass is a partial aggregate per map task; the row total is a scalar subquery
    over the aggregated counts, evaluated once, so no second scan and no join happen.
    """
    counts = count_by(df, key, "_n")
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= F.lit(support) * total).select(key, F.col("_n").cast("double").alias("est_count"))


__all__ = [
    "project",
    "EXACT_DECIMAL",
    "PLACEHOLDER",
    "row_count",
    "count_by",
    "avg_by",
    "count_valid",
    "count_when",
    "overall_stats",
    "top_values",
    "top_values_from_counts",
    "filter_eq",
    "filter_in",
    "exclude_placeholders",
    "semi_join_top",
    "join_top",
    "materialize",
    "drill_down",
    "pair_stats",
    "top_named_value",
    "share_of_total",
    "top_per_group",
    "detail_with_totals",
    "bar_chart_spec",
    "approx_distinct_by",
    "approx_percentiles_by",
    "heavy_hitters",
]
