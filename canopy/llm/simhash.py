"""Groups of near-duplicate documents by 64-bit similarity fingerprints.

A fingerprint bit is set where most hashes of the document's word shingles have it set, so
documents with mostly the same shingles differ in few bits. Fingerprints that differ in at
most ``radius`` bits are linked, and documents linked directly or through others form a group.

Links are found by meeting in the middle: two fingerprints within ``radius`` bits have a value
between them that is within half of it of both. Every fingerprint therefore emits all values
within half the radius, and one shuffle on these values brings all linked fingerprints
together. Each distinct fingerprint takes part once, whatever number of documents has it, and
a value can only meet as many fingerprints as there are values around it (65 for a radius of
2), so no bucket grows with the table. All members of a bucket are within the radius of each
other, which is why linking each one to the next is enough to join them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.words import text_slices
from canopy.operators.graph import connected_components
from canopy.session import ensure_checkpoint_dir
from canopy.sources.tables import read_table

SHINGLE = 3
RADIUS = 2
SEED = 42

#: A fingerprint held by more than one document in so many is looked up where the documents are read.
FREQUENT = 1_000
#: Four 16-bit counters in one number, and how many hashes they can count.
_LANES, _LANE_MAX = np.uint64(0x0001000100010001), 0xFFFF


def shingle_hashes(text: bytes, size: int = SHINGLE) -> list[int]:
    """XXH64 of every window of ``size`` words, repeats included; a shorter text is one window, an empty one has none.

    Words are separated by ASCII white space and only A-Z are lower-cased.
    """
    words = text.lower().split()
    if not words:
        return []
    if len(words) < size:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    return [digest(join(window), SEED) for window in zip(*[words[k:] for k in range(size)])]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of ``sizes`` hashes, the number whose bits are set in over half of them; 0 for an empty run."""
    n = len(sizes)
    found = np.zeros(n, np.uint64)
    if not len(hashes):
        return found
    run = np.repeat(np.arange(n), sizes)
    # Sums are taken over pieces that cannot overflow a counter, and then per run.
    cuts = np.union1d((np.cumsum(sizes) - sizes)[sizes > 0], np.arange(0, len(hashes), _LANE_MAX))
    for low in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(low)) & _LANES, cuts)
        for bit in range(low, 64, 16):
            ones = np.bincount(run[cuts], (sums >> np.uint64(bit - low)) & np.uint64(_LANE_MAX), minlength=n)
            found |= (2 * ones > sizes).astype(np.uint64) << np.uint64(bit)
    return found


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (long) of every row; 0 for texts without words."""
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = source.select("doc_id").schema.add("fingerprint", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                lists = [np.array(shingle_hashes(t.as_buffer().to_pybytes() if t.is_valid else b""), np.uint64) for t in part.column("text")]
                bits = majority_bits(np.concatenate(lists), np.array([len(x) for x in lists]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits.view(np.int64))], names=schema.names)

    return source.mapInArrow(run, schema)


def linked_fingerprints(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Distinct pairs ``a, b`` within ``radius`` (an even number) bits that join all ``values`` linked with each other.

    ``values`` holds distinct longs in ``fingerprint``. Of three values that are all within the
    radius of each other, two pairs may stand for all three.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    flips = [sum(1 << b for b in bits) for k in range(radius // 2 + 1) for bits in combinations(range(64), k)]
    signed = np.array(flips, np.uint64).view(np.int64).tolist()
    emitted = values.select("fingerprint", F.explode(F.lit(signed).cast("array<long>")).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between")
    )
    before = F.lag("fingerprint").over(Window.partitionBy("between").orderBy("fingerprint"))
    met = emitted.select(before.alias("a"), F.col("fingerprint").alias("b")).where("a IS NOT NULL").distinct()
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest id in its group, for every row of ``docs``.

    Texts without words, null ones included, have fingerprint 0 and are linked like any other.
    Rows without an id are grouped too, but name a group only (with null) if no row of it has one.
    Repeated rows each get a row. Other columns of ``docs`` are not looked at.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text).checkpoint()
    held = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).checkpoint()
    links = linked_fingerprints(held.select("fingerprint"), radius).checkpoint()
    ends = links.select(F.col("a").alias("node")).union(links.select("b"))
    labels = connected_components(ends, links).withColumnRenamed("node", "fingerprint")
    # Only linked fingerprints can have a smaller id elsewhere in their group.
    linked = held.join(labels, on="fingerprint")
    smallest = linked.groupBy("label").agg(F.min("first").alias("component_id"))
    moved = linked.join(smallest, on="label").select("fingerprint", "component_id")
    groups = (
        held.join(moved, on="fingerprint", how="left")
        .select("fingerprint", F.coalesce("component_id", "first").alias("component_id"), "n")
        .checkpoint()
    )
    frequent = groups.where(F.col("n") * FREQUENT > rows.count()).select("fingerprint", "component_id", F.lit(True).alias("_met"))
    met = rows.join(F.broadcast(frequent), on="fingerprint", how="left")
    rest = met.where("_met IS NULL").select("doc_id", "fingerprint").join(groups, on="fingerprint")
    names = [F.col("doc_id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component_id")]
    return met.where("_met").select(*names).unionByName(rest.select(*names))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    return similar_groups(read_table(spark, tables, "documents"))
