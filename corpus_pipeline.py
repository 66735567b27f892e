"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on everything the stage before it kept. Stages take
``(spark, docs, tables)`` and return a DataFrame; its rows are written as Parquet and read
again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.llm.exact_dedup import drop_copies
from canopy.llm.line_rules import clean_documents
from canopy.llm.near_dedup import drop_near_duplicates
from canopy.llm.sequence_packing import TOKENIZER, pack_documents
from canopy.llm.source_mix import mixed_positions
from canopy.llm.tokens import tokenizer_definition
from canopy.session import new_output_dir
from canopy.sources.tables import read_table


def clean(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove navigation, symbol and boilerplate lines, and documents that are mostly made of them."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def deduplicate_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give each document its place in an order that holds each source at its target weight.

    The place is a column, since files are not read again in the order they were written in.
    """
    return mixed_positions(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences that follow the mixed order."""
    return pack_documents(docs, tokenizer_definition(TOKENIZER), order="mix_position")


STAGES = [
    ("quality rules", clean),
    ("exact dedup", deduplicate),
    ("near-duplicate dedup", deduplicate_similar),
    ("source mix", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs = read_table(spark, tables, "documents")
    folder = new_output_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
