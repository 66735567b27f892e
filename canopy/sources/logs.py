"""Raw reply logs in and out, unchanged.

The native log is stored as Parquet or as JSON lines with the declared message
schema; envelope replies can also arrive as one raw body per file, as the envelope
endpoint returns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.sources.schemas import table_schema

# Message timestamps carry microseconds; JSON's default format keeps milliseconds only.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_message_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a native message log (``parquet`` or ``json`` lines) with the declared schema."""
    reader = spark.read.schema(table_schema("chat_messages"))
    if fmt == "json":
        return reader.option("timestampFormat", JSON_TIMESTAMP).json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unknown log format {fmt!r}")


def write_message_log(log: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a native message log unchanged to a new location (``parquet`` or ``json`` lines)."""
    writer = log.write.mode("errorifexists")
    if fmt == "json":
        writer.option("timestampFormat", JSON_TIMESTAMP).json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown log format {fmt!r}")


def read_envelope_files(spark: SparkSession, path: str, agent: str | None = None) -> DataFrame:
    """Read raw envelope bodies, one file per reply, as rows shaped like ``a2a_replies``.

    The file name without its extension is the request id and the file's modification
    time is the receipt time. Bodies stay bytes; decoding repairs invalid UTF-8 later.
    """
    files = spark.read.format("binaryFile").load(path)
    name = F.regexp_extract(F.col("path"), r"([^/]+?)(\.[^./]*)?$", 1)
    return files.select(
        name.alias("request_id"),
        F.lit(agent).cast("string").alias("agent"),
        F.col("modificationTime").alias("received_at"),
        F.col("content").alias("body"),
    )
