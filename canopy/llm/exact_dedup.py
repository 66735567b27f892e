"""Exact deduplication that keeps frequently copied texts out of the shuffle.

Each text is reduced to a digest once. A Misra-Gries summary (Spark's ``freqItems``)
names the few digests that may be very frequent; they are counted exactly, and the row
that stays of each is broadcast, so that all their other copies are settled where they
are read. Only the remaining digests, none of which is frequent, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.session import ensure_checkpoint_dir
from canopy.sources.tables import read_table

#: A digest with at least this share of all rows is sure to be found by the summary.
FREQUENT_SHARE = 0.002

#: Runs of white space that are not already one space.
_UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text with every run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " "), 256)


def frequent_winners(rows: DataFrame, id_col: str, key: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """``key``, smallest id and row count of the frequent keys: at most about ``2 / share`` rows."""
    candidates = rows.stat.freqItems([key], share).select(F.explode(F.col(f"`{key}_freqItems`")).alias(key))
    return (
        rows.join(F.broadcast(candidates.distinct()), on=key, how="left_semi")
        .groupBy(key)
        .agg(F.min(id_col).alias("_winner"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1")
    )


def copy_groups(rows: DataFrame, id_col: str, key: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row; rows with an equal ``key`` form a group.

    The row with the smallest id stays; rows without an id only stay if the group has
    none with one. If the smallest id occurs several times in a group, one of those rows
    stays. ``rows`` is read several times, so it should be narrow and cheap to read.
    """
    tagged = rows.join(F.broadcast(frequent_winners(rows, id_col, key, share)), on=key, how="left")
    settled = F.col("_winner").isNotNull() & (F.col(id_col).isNull() | (F.col(id_col) > F.col("_winner")))
    first = [*[F.col(f"`{c}`") for c in rows.columns]]
    copies = tagged.where(settled).select(
        *first, F.col("_winner").alias("keep_id"), F.col("_copies").alias("group_size"), F.lit(False).alias("kept")
    )
    group = Window.partitionBy(key)
    rest = tagged.where(~settled).select(
        *first,
        F.min(id_col).over(group).alias("keep_id"),
        F.coalesce("_copies", F.count(F.lit(1)).over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.col(id_col).asc_nulls_last())) == 1).alias("kept"),
    )
    return copies.unionByName(rest)


def _digests(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), text_digest(F.col(f"`{text}`")).alias("text_sha256")).checkpoint()


def find_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the id that stays of its text, the group's size, whether it stays, the digest.

    Null texts are copies of the empty text.
    """
    return copy_groups(_digests(docs, id_col, text), "doc_id", "text_sha256").select(
        F.col("doc_id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each text, all columns unchanged.

    Copies of frequent texts go while the table is read; the other rows are shuffled once
    by digest, and of each digest the row with the smallest id is kept.
    """
    frequent = frequent_winners(_digests(docs, id_col, text), "doc_id", "text_sha256")
    tagged = docs.withColumn("_digest", text_digest(F.col(f"`{text}`"))).join(
        F.broadcast(frequent.withColumnRenamed("text_sha256", "_digest")), on="_digest", how="left"
    )
    left = tagged.where(F.col("_winner").isNull() | F.coalesce(F.col(f"`{id_col}`") <= F.col("_winner"), F.lit(False)))
    place = F.row_number().over(Window.partitionBy("_digest").orderBy(F.col(f"`{id_col}`").asc_nulls_last()))
    return left.withColumn("_place", place).where("_place = 1").select(*[F.col(f"`{c}`") for c in docs.columns])


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, which document stays of those with the same text."""
    return find_copies(read_table(spark, tables, "documents"))


#: The same result by one plain grouping.
EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""
