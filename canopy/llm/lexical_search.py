"""Ranked search: for each query text, the documents whose words match it best.

A document's score is a sum over the query's terms: a weight that falls with the number of
documents holding the term, times a share that grows with the term's occurrences in the document
and falls with the document's length. All of it is integer arithmetic, so ranks do not depend on
the order of additions.

Both sides are vectors over the terms of the queries, and both are put into trees. A tree's node
keeps the highest value of each coordinate below it, so the product of two nodes is a bound for
every pair of a query and a document below them. If that is under the score of the weakest
document found so far for each of the node's queries, the whole pair of nodes is left out. What
is left out cannot reach the result, so the search is exact.

Queries are taken in blocks of bounded size. For each block one pass over the texts keeps the
terms that occur in it; a share of the documents is searched first, and the scores found there
let the search of all documents leave out most pairs from its start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.words import text_slices
from canopy.session import ensure_checkpoint_dir
from canopy.sources.tables import read_table

#: Bytes of query text searched for together.
BLOCK_BYTES = 200_000
#: One document in so many is searched first for scores to start from.
FIRST_SHARE = 32
#: Queries and documents in a leaf of their trees.
QUERY_LEAF, DOCUMENT_LEAF = 16, 32
#: Numbers in the matrix of the documents that a task searches together.
CELLS = 4_000_000
#: Terms that decide how documents are put into their tree.
GUIDES = 64
#: Terms whose products can be added up exactly in a double.
EXACT_TERMS = 100_000

INTS = T.ArrayType(T.IntegerType())

#: ASCII letters in lower case, digits and all bytes beyond ASCII stay; the rest separates terms.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


@dataclass
class Node:
    """Rows of a matrix with the highest value of each column among them."""

    rows: np.ndarray
    peak: np.ndarray
    parts: tuple[Node, ...] = ()


def tree(values: np.ndarray, guides: np.ndarray, leaf: int, rows: np.ndarray | None = None) -> Node:
    """The rows of ``values`` split in two where one of the ``guides`` columns differs most, down to ``leaf`` rows."""
    rows = np.arange(len(values)) if rows is None else rows
    if len(rows) <= leaf:
        return Node(rows, values[rows].max(axis=0))
    seen = values[np.ix_(rows, guides)]
    column = seen[:, seen.std(axis=0).argmax()]
    high = column > column.mean()
    if not high.any() or high.all():
        high = np.arange(len(rows)) < len(rows) // 2
    parts = tuple(tree(values, guides, leaf, rows[side]) for side in (high, ~high))
    return Node(rows, np.maximum(parts[0].peak, parts[1].peak), parts)


class Queries:
    """The query side: a tree over the queries' weights, holding only the columns each node needs."""

    def __init__(self, terms: list[np.ndarray], weight: np.ndarray):
        values = np.zeros((len(terms), len(weight)))
        for row, held in zip(values, terms):
            row[held] = weight[held]
        self.size = len(terms)
        self.top = self._narrow(tree(values, np.arange(len(weight)), QUERY_LEAF), values)

    def _narrow(self, node: Node, values: np.ndarray) -> tuple:
        columns = np.flatnonzero(node.peak)
        inside = None if node.parts else np.ascontiguousarray(values[np.ix_(node.rows, columns)].T)
        return node.rows, columns, node.peak[columns], inside, [self._narrow(p, values) for p in node.parts]


class BestMatches:
    """The ``k`` best documents of each query among those seen so far."""

    def __init__(self, queries: Queries, k: int, floor: np.ndarray):
        self.queries, self.k = queries, k
        self.floor = floor.copy()
        self.scores = np.zeros((queries.size, k), np.int64)
        self.found: pa.Table | None = None

    def add(self, ids: pa.Array, values: np.ndarray, guides: np.ndarray) -> None:
        """Search documents given by their ids and their matrix of term shares."""
        hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._visit(self.queries.top, tree(values, guides, DOCUMENT_LEAF), values, hits)
        if hits:
            query, row, score = (np.concatenate(x) for x in zip(*hits))
            new = pa.table({"query": query, "id": ids.take(pa.array(row)), "score": score})
            self._keep(new if self.found is None else pa.concat_tables([self.found, new]))

    def _keep(self, found: pa.Table) -> None:
        found = found.sort_by([("query", "ascending"), ("score", "descending"), ("id", "ascending")])
        query = found.column("query").to_numpy()
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.found = found.filter(pa.array(place < self.k))

    def _visit(self, query: tuple, docs: Node, values: np.ndarray, hits: list) -> None:
        rows, columns, peak, inside, parts = query
        bound = docs.peak[columns] @ peak
        # Documents of equal score may still come first by their id.
        if bound <= 0 or bound * (1 + 1e-9) < self.floor[rows].min():
            return
        if parts or docs.parts:
            for q in parts or [query]:
                for d in docs.parts or [docs]:
                    self._visit(q, d, values, hits)
            return
        score = np.zeros((len(docs.rows), len(rows)), np.int64)
        for a in range(0, len(columns), EXACT_TERMS):
            some = slice(a, a + EXACT_TERMS)
            score += (values[np.ix_(docs.rows, columns[some])] @ inside[some]).astype(np.int64)
        doc, near = np.nonzero((score > 0) & (score >= self.floor[rows]))
        if len(doc):
            hits.append((rows[near], docs.rows[doc], score[doc, near]))
            self.scores[rows] = np.sort(np.hstack([self.scores[rows], score.T]), axis=1)[:, -self.k :]
            self.floor[rows] = np.maximum(self.floor[rows], self.scores[rows, 0])


def term_counts(docs: DataFrame, place: dict[bytes, int], id_col: str, text: str) -> DataFrame:
    """``id, n_terms, terms, counts`` of every document with terms; only terms in ``place`` are listed, by their number."""
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text")).where("text IS NOT NULL")
    schema = source.select("id").schema.add("n_terms", "long").add("terms", INTS).add("counts", INTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                n_terms, ends, terms, counts = [], [0], [], []
                for value in part.column("text"):
                    found = terms_of(value.as_buffer().to_pybytes())
                    held = np.array([t for t in map(place.get, found) if t is not None], np.int32)
                    term, count = np.unique(held, return_counts=True)
                    n_terms.append(len(found))
                    ends.append(ends[-1] + len(term))
                    terms.append(term)
                    counts.append(count)
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x).astype(np.int32))) for x in (terms, counts)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(n_terms, pa.int64()), *lists], names=schema.names)

    return source.mapInArrow(run, schema).where("n_terms > 0")


def _block_matches(docs: DataFrame, texts: list[str | None], id_col: str, text: str, k: int) -> DataFrame:
    """``query, id, score``: for each of the texts, by its place in the list, the best documents of every task."""
    spark = docs.sparkSession
    held = [terms_of((t or "").encode()) for t in texts]
    place = {t: i for i, t in enumerate(dict.fromkeys(t for found in held for t in found))}
    counted = term_counts(docs, place, id_col, text).checkpoint()
    schema = f"query long, id {counted.schema['id'].dataType.simpleString()}, score long"
    n, length = counted.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    if not place or not n:
        return spark.createDataFrame([], schema)
    holding = np.zeros(len(place), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the block
        holding[r["term"]] = r["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in holding], np.float64)
    share = holding / n
    guides = np.argsort(-(weight**2) * share * (1 - share), kind="stable")[:GUIDES]
    queries = Queries([np.unique([place[t] for t in found]).astype(np.int64) for found in held], weight)
    together = max(1, CELLS // len(place))

    def search(floor: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = BestMatches(queries, k, floor)
            for batch in batches:
                for start in range(0, batch.num_rows, together):
                    some = batch.slice(start, together)
                    damped = 10 + 90 * some.column("n_terms").to_numpy() * n // length
                    row = np.repeat(np.arange(some.num_rows), some.column("terms").value_lengths().to_numpy())
                    count = some.column("counts").flatten().to_numpy().astype(np.int64)
                    values = np.zeros((some.num_rows, len(place)))
                    values[row, some.column("terms").flatten().to_numpy()] = 1_000_000_000 * count // (1000 * count + 8 * damped[row])
                    best.add(some.column("id"), values, guides)
            if best.found is not None:
                yield from best.found.combine_chunks().to_batches()

        return run

    nothing = np.zeros(len(texts), np.int64)
    first = counted.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_SHARE)) == 0).mapInArrow(search(nothing), schema)
    place_of = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    floor = nothing.copy()
    for r in first.withColumn("place", place_of).where(F.col("place") == k).collect():  # one row per query of the block at most
        floor[r["query"]] = r["score"]
    return counted.mapInArrow(search(floor), schema)


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents with a score above 0 for every row of ``queries``.

    Equal scores are ranked by ascending id. Null texts have no terms: such documents are never
    found and not counted, such queries find nothing. Repeated rows of ``queries`` are each
    answered, and repeated documents are each ranked. Other columns are not looked at.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    asked = queries.select(F.col(f"`{query_id}`").alias("query_id"), F.col(f"`{query_text}`").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES) or 1
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).toArrow()
        matches = _block_matches(docs, rows.column("text").to_pylist(), id_col, text, k)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last()))
        ranked = matches.withColumn("rank", place).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame(
            pa.table({"query": pa.array(range(len(rows)), pa.int64()), "query_id": rows.column("query_id")})
        )
        ranked = ranked.join(F.broadcast(names), on="query").select(
            F.col("query_id").alias(query_id), "rank", F.col("id").alias(id_col), "score"
        )
        found = ranked if found is None else found.unionByName(ranked)
    return found


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


#: The same result by scoring every document that shares a term with an item.
BENCHMARK_MATCHES_SQL = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), counts AS (
  SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL
), docs AS (
  SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY doc_id
), corpus AS (
  SELECT count(*) AS n_docs, sum(n)::BIGINT AS length FROM docs
), weights AS (
  SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, corpus GROUP BY term, n_docs
), items AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_docs) // length))))::BIGINT AS score
  FROM items JOIN weights USING (term) JOIN counts USING (term) JOIN docs USING (doc_id), corpus
  GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER w)::INTEGER AS rank, doc_id, score FROM scores WHERE score > 0
WINDOW w AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY row_number() OVER w <= 10
"""
