"""Result sinks: stored results, replaceable tables and catalog snapshots.

Every write goes to a fresh folder; nothing here deletes data. A table that is
"replaced" is re-pointed in the session catalog to the new folder, so readers of the
name see the new rows and the old files stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from canopy.session import new_output_dir


def field_list(df: DataFrame) -> str:
    """The columns of ``df`` in order as ``name:TYPE``, joined by ``, ``."""
    return ", ".join(f"{f.name}:{f.dataType.simpleString().upper()}" for f in df.schema.fields)


def materialize_result(df: DataFrame, name: str, destination: str) -> DataFrame:
    """Write a result to ``destination`` and return one job row describing it.

    The row count is gathered by an ``Observation`` while the rows are written, so the
    result is scanned once. Returns ``result_name, destination, row_count, fields``.
    """
    spark = df.sparkSession
    obs = Observation(f"materialize_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(destination)
    rows = obs.get["rows"]
    return spark.createDataFrame(
        [(name, destination, int(rows), field_list(df))],
        "result_name string, destination string, row_count bigint, fields string",
    )


def replace_table(spark: SparkSession, df: DataFrame, table: str, job: str) -> DataFrame:
    """Create or replace the catalog table ``table`` with the rows of ``df``.

    The rows are written to a new folder under the workspace and the table name is
    pointed at it; a rerun replaces the table, never appends to it.
    """
    path = new_output_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new snapshot at ``path`` (which must not exist) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
