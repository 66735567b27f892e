"""Packing tokenized documents into training sequences of one length with little room left.

Best-two-fit: a sequence is filled greedily with the longest piece that still fits. If
room is left then, its smallest piece is taken out again when two unpacked pieces fill the
wider gap better. Each task packs its documents some millions of tokens at a time and
never holds more than that. Pieces that would go into a badly filled sequence wait for the
task's next documents.

Documents are dealt to the tasks by chance, so that each has long and short ones to combine
however the table is stored. Documents with an order of their own are packed in consecutive
stretches of it instead, and the sequences are numbered in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.tokens import tokenizer_definition, with_end, word_encoder
from canopy.llm.words import text_slices
from canopy.sources.tables import read_table

SEQUENCE = 2048
END_OF_DOCUMENT = 0
TOKENIZER = "word_bpe_49k.json"
#: Tokens that a task packs together.
TOKENS_TOGETHER = 6_000_000
#: While more documents come, a sequence has to be filled to this share.
WELL_FILLED = 0.995


def best_two_fit(lengths: np.ndarray, size: int, least: int = 0) -> list[list[int]]:
    """Group the positions of ``lengths`` (1 to ``size``) into sequences of at most ``size``.

    Stops when the next sequence would hold less than ``least``; what is left is in none.
    """
    order = np.argsort(lengths, kind="stable")
    count = np.bincount(lengths, minlength=size + 1)
    begin = np.cumsum(count) - count
    #: For each room, the longest piece left that fits into it; 0 if none.
    fits = np.maximum.accumulate(np.where(count > 0, np.arange(size + 1), 0))

    def take(length: int, n: int = 1) -> None:
        nonlocal fits
        had = count[length]
        count[length] -= n
        if (had > 0) != (count[length] > 0):
            fits = np.maximum.accumulate(np.where(count > 0, np.arange(size + 1), 0))

    sequences = []
    while fits[size]:
        held, room = [], size
        while length := int(fits[room]):
            take(length)
            held.append(length)
            room -= length
        if room and len(held) > 1:
            gap = room + held[-1]
            one = np.flatnonzero(count[:gap])
            other = fits[gap - one]
            other = np.where((other == one) & (count[one] < 2), fits[np.minimum(gap - one, one - 1)], other)
            both = np.where(other > 0, one + other, 0)
            best = int(both.argmax()) if len(both) else 0
            if len(both) and both[best] > held[-1]:
                take(held.pop(), -1)
                for length in (int(one[best]), int(other[best])):
                    take(length)
                    held.append(length)
        if sum(held) < least:
            break
        pieces = []
        for length in held:
            pieces.append(int(order[begin[length]]))
            begin[length] += 1
        sequences.append(pieces)
    return sequences


class _Pieces:
    """Document pieces that wait to be packed: their ids one after another and what each is."""

    def __init__(self, doc: pa.Array, piece: np.ndarray, start: np.ndarray, length: np.ndarray, ids: np.ndarray):
        self.doc, self.piece, self.start, self.length, self.ids = doc, piece, start, length, ids

    @classmethod
    def cut(cls, doc: pa.Array, ids: np.ndarray, lengths: np.ndarray, size: int) -> _Pieces:
        n = -(-lengths // size)
        owner = np.repeat(np.arange(len(lengths)), n)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        return cls(doc.take(pa.array(owner)), piece, piece * size, np.minimum(size, lengths[owner] - piece * size), ids)

    def plus(self, more: _Pieces) -> _Pieces:
        join = lambda name: np.concatenate([getattr(self, name), getattr(more, name)])
        return _Pieces(pa.concat_arrays([self.doc, more.doc]), *(join(n) for n in ("piece", "start", "length", "ids")))

    def take(self, which: np.ndarray) -> _Pieces:
        length, begin = self.length[which], (np.cumsum(self.length) - self.length)[which]
        at = np.repeat(begin - (np.cumsum(length) - length), length) + np.arange(length.sum())
        return _Pieces(self.doc.take(pa.array(which)), self.piece[which], self.start[which], length, self.ids[at])


def pack_documents(
    docs: DataFrame,
    definition: str,
    id_col: str = "doc_id",
    text: str = "text",
    size: int = SEQUENCE,
    end: int = END_OF_DOCUMENT,
    order: str | None = None,
) -> DataFrame:
    """One row per piece: ``id_col, piece, start, length, token_ids, sequence_id, offset``.

    ``definition`` is the content of a tokenizer file. A document is its ids and ``end``; a
    null text is empty. Documents longer than ``size`` are cut into pieces of that length,
    the last of which may be shorter. ``token_ids`` holds little-endian unsigned 32-bit ids.
    The pieces of a sequence are consecutive rows in the order of ``offset``, without gaps.
    Repeated or missing document ids do not matter. With ``order``, a column of ``docs``,
    the sequences follow it, each by its longest piece. Inside a stretch
    the order holds roughly, and pieces that fit badly wait for a later one.
    """
    place = F.col(f"`{order}`") if order else F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text}`"))
    source = docs.select(F.col(f"`{id_col}`").alias("_packed_id"), F.col(f"`{text}`").alias("_packed_text"), place.alias("_place"))
    source = source.repartitionByRange("_place") if order else source.repartition("_place")
    # A task that runs again has to see its rows in the same order, or pieces could be lost or doubled.
    source = source.sortWithinPartitions("_place", "_packed_id").drop("_place")
    schema = docs.select(f"`{id_col}`").schema
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("token_ids", "binary"), ("sequence_id", "long"), ("offset", "long")):
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        sequence = TaskContext.get().partitionId() << 40
        waiting: _Pieces | None = None

        def packed(least: int) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, sequence
            # The first piece of a group is its longest.
            groups = sorted(best_two_fit(waiting.length, size, least), key=lambda g: g[0])
            chosen = np.fromiter((p for g in groups for p in g), np.int64)
            out = waiting.take(chosen)
            sizes = np.fromiter(map(len, groups), np.int64, len(groups))
            begin = np.cumsum(out.length) - out.length
            offset = begin - np.repeat(begin[np.cumsum(sizes) - sizes], sizes)
            ids = pa.Array.from_buffers(
                pa.binary(), len(chosen), [None, pa.py_buffer(np.append(begin, out.length.sum()).astype(np.int32) * 4), pa.py_buffer(out.ids)]
            )
            number = sequence + np.repeat(np.arange(len(groups)), sizes)
            yield pa.RecordBatch.from_arrays(
                [out.doc, pa.array(out.piece, pa.int32()), pa.array(out.start), pa.array(out.length), ids, pa.array(number), pa.array(offset)],
                names=schema.names,
            )
            sequence += len(groups)
            left = np.ones(len(waiting.length), bool)
            left[chosen] = False
            waiting = waiting.take(np.flatnonzero(left))

        for batch in batches:
            for part in text_slices(batch, "_packed_text"):
                ids, lengths = with_end(*encoder.encode(part.column(1).cast(pa.string())), end)
                pieces = _Pieces.cut(part.column(0), ids, lengths, size)
                waiting = pieces if waiting is None else waiting.plus(pieces)
                if len(waiting.ids) >= TOKENS_TOGETHER:
                    yield from packed(int(size * WELL_FILLED))
                if len(waiting.ids) >= TOKENS_TOGETHER // 2:
                    yield from packed(0)
        if waiting is not None:
            yield from packed(0)

    return source.mapInArrow(run, schema)


def packed_pieces(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables, "documents"), tokenizer_definition(TOKENIZER, tokenizers))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")
