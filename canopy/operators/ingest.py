"""Ingest of the raw tree table: validation, quarantine, one current row per tree."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from canopy.functions.numbers import plain_decimal_ok, plain_decimal_value
from canopy.sources.sinks import write_snapshot


@dataclass
class IngestResult:
    current: DataFrame
    quarantine_path: str
    counts: dict = field(default_factory=dict)


def quarantine_reason() -> F.Column:
    """Why a raw tree row is quarantined: a diameter that is not a number, or a zero coordinate."""
    bad_dbh = F.col("dbh").isNotNull() & ~plain_decimal_ok("dbh")
    zero = F.coalesce((F.col("latitude") == 0) | (F.col("longitude") == 0), F.lit(False))
    return (
        F.when(bad_dbh & zero, "dbh_not_numeric,zero_coordinate")
        .when(bad_dbh, "dbh_not_numeric")
        .when(zero, "zero_coordinate")
    )


def current_trees(raw: DataFrame) -> DataFrame:
    """One row per tree: its latest version, ties to the greatest diameter text (nulls last).

    Exact repeats collapse first (a partial aggregate per map task); ``versions`` is the
    number of distinct rows of the tree.
    """
    order = F.struct(
        F.col("updated_at"), F.col("dbh").isNotNull(), F.col("dbh"), F.col("species").isNotNull(), F.col("species"),
        F.col("care_taker").isNotNull(), F.col("care_taker"),
    )
    current = raw.distinct().groupBy("tree_id").agg(
        F.max_by(F.struct("species", "care_taker", "dbh", "updated_at"), order).alias("_k"),
        F.count(F.lit(1)).alias("versions"),
    )
    return current.select(
        "tree_id", "_k.species", "_k.care_taker", "_k.dbh",
        plain_decimal_value(F.col("_k.dbh")).alias("dbh_value"), "_k.updated_at", "versions",
    )


def ingest_trees(raw: DataFrame, out_dir: str) -> IngestResult:
    """Write the quarantined rows (with a reason) and the current-tree table under ``out_dir``.

    Counts of rows read, repeated and quarantined are gathered by observations on the
    writes (no extra scans) and written next to the tables as a one-line JSON report.
    """
    spark = raw.sparkSession
    read_obs, q_obs, cur_obs = Observation("rows_read"), Observation("rows_quarantined"), Observation("current_trees")
    raw = raw.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    quarantine = raw.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
    quarantine_path = f"{out_dir}/quarantine"
    quarantine.observe(q_obs, F.count(F.lit(1)).alias("rows")).write.parquet(quarantine_path)
    current = current_trees(raw).observe(
        cur_obs, F.count(F.lit(1)).alias("trees"), F.sum("versions").alias("distinct_rows")
    )
    result = write_snapshot(current, f"{out_dir}/current")
    rows_read = int(read_obs.get["rows"])
    counts = {
        "rows_read": rows_read,
        "rows_repeated": rows_read - int(cur_obs.get["distinct_rows"] or 0),
        "rows_quarantined": int(q_obs.get["rows"]),
        "trees": int(cur_obs.get["trees"]),
    }
    spark.createDataFrame([(json.dumps(counts),)], "report string").write.text(f"{out_dir}/report")
    return IngestResult(result, quarantine_path, counts)
