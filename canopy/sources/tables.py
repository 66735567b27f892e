"""Table readers: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.sources.schemas import TABLES, table_schema


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: str | None = None) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema, or a narrower one.

    ``schema`` may name a subset of the declared columns and nested fields; only
    those are read. Tables without a declared schema (shared tables of the
    warehouse) are read with the schema stored in the Parquet footer.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    elif name in TABLES:
        reader = reader.schema(table_schema(name))
    return reader.parquet(table_path(base, name))


def stream_path(base: str, name: str) -> str:
    """A glob naming table ``name`` whether it is one Parquet file or a folder of files.

    A file stream source watches folders; the one-character class makes the path a
    pattern, which matches a single file as well as a dataset folder.
    """
    return f"{base.rstrip('/')}/{name}.parque[t]"


def read_stream(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None, schema: str | None = None
) -> DataFrame:
    """Read the files of table ``name`` under ``source`` (a folder or a glob) as a stream.

    The declared schema is used unless a narrower ``schema`` is given.
    """
    reader = spark.readStream.schema(schema or table_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
