"""Near-duplicate classes of documents by their five-word shingles.

Sketch, band, verify, connect:

1. One pass over the texts gives each document a ProbMinHash signature. Every shingle is
   a Poisson process whose rate is the shingle's weight; each arrival falls into one of
   the signature's registers, and a register names the shingle that arrived first. Two
   signatures agree in a register with the probability Jaccard similarity of the weighted
   shingles. Arrivals later than all registers' current first ones cannot matter, so
   the processes stop early.
2. Registers are grouped into bands. Documents that agree in a whole band meet in a
   bucket. Buckets are sorted by the registers after the band, and only neighbours in that
   order become candidates: a bucket of ``n`` documents gives at most ``2n`` pairs however
   large it is, and each of the bands sorts the document among others.
3. Candidates are checked exactly on their shingle sets.
4. Documents linked by checked pairs, directly or through others, form a class.
5. Neighbours do not cover a bucket of more documents. Many edited copies of one text may
   each resemble that text but not each other. So where a bucket holds several classes, its
   documents are first checked against the best linked documents of the others, which joins
   most of what belongs together.
6. The documents of buckets that still hold several classes are searched exactly. Ordered
   from rare to common, two similar shingle sets share one of their first shingles, and
   enough is left after it in both. Only pairs of different classes are looked at.

Documents with the same shingles are one node throughout, so copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.exact_dedup import copy_groups
from canopy.llm.words import mix, split_words, stable_hashes, text_slices, window_hashes
from canopy.operators.graph import connected_components
from canopy.session import ensure_checkpoint_dir
from canopy.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 20
ROWS = 4
#: Candidates a document gets in each bucket: so many documents before it.
NEIGHBOURS = 2
#: Best linked documents of other classes that a document is checked against before the exact search.
HUBS = 4
#: Counters that tell rare shingles from common ones; shingles that share one only cost time.
COUNTERS = 1 << 18
#: Documents with one shingle that a task compares with all others that have it.
COMPARED_TOGETHER = 1_000

_WORD = r"[^\x20\x09-\x0D]"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every distinct shingle, sorted by row and hash.

    A text of one to four words is one shingle; an empty or null text has none.
    """
    row, code, words = split_words(texts)
    if not len(row):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    word = stable_hashes(words)[code]
    start, h = window_hashes(row, word, SHINGLE)
    rows, hashes = [row[start]], [h]
    length = np.bincount(row, minlength=len(texts))
    for size in range(1, SHINGLE):
        start, h = window_hashes(row, word, size)
        whole = length[row[start]] == size
        rows.append(row[start][whole])
        hashes.append(h[whole] + np.uint64(size))
    r, h = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((h, r))
    r, h = r[order], h[order]
    first = np.flatnonzero(np.concatenate([[True], (r[1:] != r[:-1]) | (h[1:] != h[:-1])]))
    return r[first], h[first], np.diff(np.append(first, len(r)))


def prob_minhash(row: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int, registers: int) -> np.ndarray:
    """The ``n`` by ``registers`` signatures of weighted sets given as (row, element, weight) entries.

    Registers of rows without entries are 0.
    """
    earliest = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, np.uint64)
    time, state = np.zeros(len(row)), element.copy()
    while len(row):
        state = state + _STEP
        draw = mix(state)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight
        at = row * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, at, time)
        won = time == earliest[at]
        winner[at[won]] = element[won]
        here = np.unique(row)
        latest = np.zeros(n)
        latest[here] = earliest.reshape(n, registers)[here].max(axis=1)
        go_on = time < latest[row]
        row, element, weight, time, state = (x[go_on] for x in (row, element, weight, time, state))
    return winner.reshape(n, registers)


def _as_long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _sketches(texts: pa.Array, bands: int, rows: int) -> list[pa.Array]:
    """For each text: the name of its shingle set, and for every band its bucket and its place there."""
    n = len(texts)
    row, h, count = shingle_sets(texts)
    name = np.zeros((n, 2), np.uint64)
    for k in range(2):
        np.add.at(name[:, k], row, mix(h * np.uint64(2 * k + 1) + count.astype(np.uint64) * _STEP))
    signature = prob_minhash(row, h, 1 + np.log(count), n, bands * rows)
    bucket = np.zeros((n, bands), np.uint64)
    place = np.zeros((n, bands), np.uint64)
    for b in range(bands):
        key = np.full(n, b + 1, np.uint64)
        for k in range(rows):
            key = mix(key * _STEP + signature[:, b * rows + k])
            following = signature[:, (b * rows + rows + k) % (bands * rows)]
            place[:, b] = (place[:, b] << np.uint64(64 // rows)) | (mix(following) >> np.uint64(64 - 64 // rows))
        bucket[:, b] = key
    empty = pa.array(np.bincount(row, minlength=n) == 0)
    node = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), n, [None, pa.py_buffer(name.tobytes())]).cast(pa.binary())
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * bands)
    lists = [pa.ListArray.from_arrays(offsets, _as_long(np.ascontiguousarray(x).ravel())) for x in (bucket, place)]
    return [pc.if_else(empty, None, node), *lists]


def _row_hash(id_col: str, text: str) -> Column:
    """What a row is found by again: rows equal in id and text are the same row."""
    return F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text}`")).alias("row_hash")


def sketch(docs: DataFrame, id_col: str, text: str, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id, row_hash, node, buckets, places`` of every document; ``node`` is null without words."""
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), _row_hash(id_col, text), F.col(f"`{text}`").alias("text"))
    longs = T.ArrayType(T.LongType())
    schema = source.select("doc_id", "row_hash").schema.add("node", "binary").add("buckets", longs).add("places", longs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = _sketches(part.column("text").cast(pa.string()), bands, rows)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *found], names=schema.names)

    return source.mapInArrow(run, schema)


def neighbour_pairs(nodes: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Distinct pairs ``a, b`` of nodes that are neighbours in a sorted bucket; ``nodes`` has ``node, buckets, places``.

    Rows with a ``bucket`` instead of a pair name the buckets in which some pairs are no neighbours:
    those with too many nodes, and those that may be cut by a border between two partitions.
    """
    entries = nodes.select(F.explode(F.arrays_zip("buckets", "places")).alias("e"), "node").select("e.buckets", "e.places", "node")
    ordered = entries.repartitionByRange("buckets", "places", "node").sortWithinPartitions("buckets", "places", "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = first = None
        for batch in batches:
            if not batch.num_rows:
                continue
            first = batch.column("buckets")[0].as_py() if first is None else first
            rows = pa.Table.from_batches([batch.select(["buckets", "node"])])
            rows = pa.concat_tables([before, rows]) if before is not None else rows
            rows = rows.combine_chunks()
            bucket, node = rows.column("buckets").to_numpy(), rows.column("node").combine_chunks()
            old = len(rows) - batch.num_rows
            for k in range(1, neighbours + 1):
                later = np.flatnonzero(bucket[k:] == bucket[:-k]) + k
                later = later[later >= old]
                pair = [node.take(pa.array(later - k)), node.take(pa.array(later))]
                yield pa.RecordBatch.from_arrays([*pair, pa.nulls(len(later), pa.int64())], names=["a", "b", "bucket"])
            crowded = np.unique(bucket[neighbours + 1 :][bucket[neighbours + 1 :] == bucket[: -neighbours - 1]])
            none = pa.nulls(len(crowded), pa.binary())
            yield pa.RecordBatch.from_arrays([none, none, pa.array(crowded)], names=["a", "b", "bucket"])
            before = rows.slice(max(0, len(rows) - neighbours - 1))
        if before is not None:
            none = pa.nulls(2, pa.binary())
            yield pa.RecordBatch.from_arrays([none, none, pa.array([first, bucket[-1]], pa.int64())], names=["a", "b", "bucket"])

    found = ordered.mapInArrow(run, "a binary, b binary, bucket long")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "bucket").distinct()


def hub_pairs(members: DataFrame, links: DataFrame, classes: DataFrame, tried: DataFrame, hubs: int = HUBS) -> DataFrame:
    """Pairs ``a, b`` not yet ``tried`` of a node and the best linked node of another class in one of its buckets.

    ``members`` has ``bucket, node``. A node gets at most ``hubs`` pairs, first with those it
    shares the most buckets with. ``classes`` gives the ``label`` of every linked ``node``.
    """
    degree = _ends(links).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    placed = members.join(classes.join(degree, on="node"), on="node", how="left").select(
        "bucket", "node", F.coalesce("label", "node").alias("label"), F.coalesce("degree", F.lit(0)).alias("degree")
    )
    best = placed.groupBy("bucket", "label").agg(F.max(F.struct("degree", "node")).alias("hub"))
    first = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("hub")))
    chosen = best.withColumn("_first", first).where(F.col("_first") <= hubs).select("bucket", F.col("label").alias("_other"), "hub")
    met = (
        placed.join(chosen, on="bucket")
        .where(F.col("label") != F.col("_other"))
        .groupBy("node", "hub")
        .agg(F.count(F.lit(1)).alias("shared"))
        .select("node", "hub", "shared", F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b"))
        .join(tried, on=["a", "b"], how="left_anti")
    )
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("shared"), F.desc("hub")))
    return met.withColumn("_place", place).where(F.col("_place") <= hubs).select("a", "b").distinct()


def _first_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """``shingle, node, label, size, rest``: the rarest shingles of every set, one of which any similar set shares.

    ``rest`` is how many of the set's shingles come from this one on.
    """
    slot = F.explode("shingles").alias("shingle")
    counted = sets.select(slot).groupBy(F.pmod("shingle", F.lit(COUNTERS)).alias("slot")).agg(F.count(F.lit(1)).alias("n")).toArrow()
    common = np.zeros(COUNTERS, np.int64)
    common[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shingles")
            size = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            row, shingle = np.repeat(np.arange(len(size)), size), lists.flatten().to_numpy()
            order = np.lexsort((shingle, common[shingle % COUNTERS], row))
            rest = size[row] - (np.arange(len(row)) - (np.cumsum(size) - size)[row])
            first = np.flatnonzero(rest >= similarity * size[row] - 1e-6)
            at = pa.array(row[first])
            columns = [pa.array(shingle[order[first]]), batch.column("node").take(at), batch.column("label").take(at)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(size[row[first]]), pa.array(rest[first])], names=["shingle", "node", "label", "size", "rest"]
            )

    return sets.select("node", "label", "shingles").mapInArrow(run, "shingle long, node binary, label binary, size long, rest long")


def remaining_pairs(sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs ``a, b`` of nodes with different labels, among them every pair that is similar.

    ``sets`` has ``node, label, shingles``. Of the nodes with a shingle, those outside its
    largest class are compared with all others, in parts if they are many.
    """
    entries = _first_shingles(sets, similarity).checkpoint()
    held = entries.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("n"))
    shared = (
        held.groupBy("shingle")
        .agg(F.max(F.struct("n", "label")).alias("most"), F.sum("n").alias("n"))
        .where(F.col("n") > F.col("most.n"))
        .select("shingle", F.col("most.label").alias("largest"), F.ceil((F.col("n") - F.col("most.n")) / COMPARED_TOGETHER).alias("parts"))
    )
    placed = entries.join(shared, on="shingle")
    one = placed.where(F.col("label") != F.col("largest")).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    other = placed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    x, y = one.alias("x"), other.alias("y")
    once = (F.col("y.label") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node"))
    enough = F.least("x.rest", "y.rest") * (1 + similarity) >= similarity * (F.col("x.size") + F.col("y.size")) - 1e-6
    met = x.join(y, on=(F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") == F.col("y.part")) & (F.col("x.label") != F.col("y.label")) & once & enough)
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def centres(links: DataFrame) -> DataFrame:
    """For every linked ``node``, as ``label``, the one with the most links among itself and those it is linked to."""
    ways = links.select("a", "b").union(links.select("b", "a")).toDF("node", "near")
    degree = ways.groupBy("near").agg(F.count(F.lit(1)).alias("degree"))
    ways = ways.union(degree.select("near", "near"))
    return ways.join(degree, on="near").groupBy("node").agg(F.max(F.struct("degree", "near"))["near"].alias("label"))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("node")).union(pairs.select("b"))


def shingles_of(docs: DataFrame, nodes: DataFrame, id_col: str, text: str) -> DataFrame:
    """``node, shingles`` (sorted hashes) for the rows named by ``row_hash`` in ``nodes``."""
    texts = docs.select(_row_hash(id_col, text), F.col(f"`{text}`").alias("text")).join(nodes, on="row_hash").select("node", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                row, h, _ = shingle_sets(part.column("text").cast(pa.string()))
                offsets = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.ListArray.from_arrays(offsets, _as_long(h))], names=["node", "shingles"])

    return texts.mapInArrow(run, "node binary, shingles array<long>").groupBy("node").agg(F.first("shingles").alias("shingles"))


def similar_pairs(pairs: DataFrame, shingles: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose shingle sets have a Jaccard similarity of at least ``similarity``."""
    sets = [shingles.select(F.col("node").alias(c), F.col("shingles").alias(f"_{c}")) for c in ("a", "b")]
    both = pairs.join(sets[0], on="a").join(sets[1], on="b").withColumn("_shared", F.size(F.array_intersect("_a", "_b")))
    union = F.size("_a") + F.size("_b") - F.col("_shared")
    return both.where(F.col("_shared") >= similarity * union - 1e-9).select("a", "b")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, class_size, kept, row_hash`` for every row of ``docs``.

    ``class_id`` is the smallest id in the class and the row with it stays. A document
    without near duplicates is a class of its own, and so is every document without words
    (null and empty texts resemble nothing). Rows without an id only stay if their class
    has no row with one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketches = sketch(docs, id_col, text).checkpoint()
    nodes = sketches.where("node IS NOT NULL").dropDuplicates(["node"])
    neighbours = neighbour_pairs(nodes).checkpoint()
    members = (
        nodes.select("node", F.explode("buckets").alias("bucket"))
        .join(neighbours.where("bucket IS NOT NULL").select("bucket"), on="bucket", how="left_semi")
        .checkpoint()
    )

    def sets_of(some: DataFrame) -> DataFrame:
        return shingles_of(docs, nodes.select("node", "row_hash").join(some, on="node"), id_col, text)

    def checked(pairs: DataFrame) -> DataFrame:
        return similar_pairs(pairs, sets_of(_ends(pairs).distinct()), similarity).checkpoint()

    tried = neighbours.where("bucket IS NULL").select("a", "b")
    links = checked(tried)
    # Centres tell most classes apart at the cost of one aggregation.
    links = links.union(checked(hub_pairs(members, links, centres(links).checkpoint(), tried).checkpoint()))
    labels = connected_components(_ends(links), links).checkpoint()
    placed = members.join(labels, on="node", how="left").withColumn("label", F.coalesce("label", "node"))
    several = placed.groupBy("bucket").agg(F.min("label").alias("_low"), F.max("label").alias("_high")).where("_low != _high").select("bucket")
    apart = placed.join(several, on="bucket", how="left_semi").select("node", "label").distinct().checkpoint()
    if not apart.isEmpty():
        sets = sets_of(apart.select("node")).join(apart, on="node").checkpoint()
        found = similar_pairs(remaining_pairs(sets, similarity), sets, similarity).checkpoint()
        if not found.isEmpty():
            # What is joined so far is the same as each document's link to its label, which takes fewer steps to follow.
            joined = labels.select(F.col("node").alias("a"), F.col("label").alias("b")).union(found)
            labels = connected_components(_ends(joined), joined).checkpoint()
    grouped = (
        sketches.select("doc_id", "row_hash", "node")
        .join(labels, on="node", how="left")
        .select("doc_id", "row_hash", F.hex(F.coalesce("label", "node")).alias("_class"))
    )
    classes = copy_groups(grouped.where("_class IS NOT NULL"), "doc_id", "_class").select(
        "doc_id", F.col("keep_id").alias("class_id"), F.col("group_size").alias("class_size"), "kept", "row_hash"
    )
    alone = grouped.where("_class IS NULL").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"), "row_hash"
    )
    return classes.unionByName(alone).withColumnRenamed("doc_id", id_col)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class, all columns unchanged."""
    stay = near_duplicate_classes(docs, id_col, text, similarity).where("kept").select(F.col("row_hash").alias("_row_hash"))
    same = F.row_number().over(Window.partitionBy("_row_hash").orderBy("_row_hash"))
    return (
        docs.withColumn("_row_hash", _row_hash(id_col, text))
        .join(stay, on="_row_hash", how="left_semi")
        .withColumn("_same", same)
        .where((F.col("_same") == 1) | ~F.coalesce(F.col(f"`{text}`"), F.lit("")).rlike(_WORD))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables, "documents")).drop("row_hash")
