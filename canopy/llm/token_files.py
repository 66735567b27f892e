"""Token files from which single documents can be read without decompressing the rest.

A file is a run of independent zstandard frames in the public seekable layout: one frame
of token ids per document, one frame naming the documents, and a trailing seek table with
every frame's sizes and checksum (the low half of its content's XXH64). Any zstandard
tool can unpack a file; a reader with the seek table fetches only the frames it needs.

Files are written in ascending order of document id, each by one task under a name of its
own that is moved into place when complete, so a repeated task leaves no partial file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.tokens import tokenizer_definition, with_end, word_encoder
from canopy.llm.words import text_slices
from canopy.session import ensure_checkpoint_dir, new_output_dir
from canopy.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
#: Bytes of token ids that a task reads at a time.
READ_TOGETHER = 8 << 20

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_WITH_CHECKSUMS = 0x80


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes one file to ``out``; ``close`` adds the document names and the seek table."""

    def __init__(self, out, id_type: pa.DataType, ids_as: str):
        self._out, self._ids_as = out, np.dtype(ids_as)
        self._names: list[pa.Array] = []
        self._schema = pa.schema([pa.field("id", id_type)], metadata={"ids": ids_as})
        self._pack = zstandard.ZstdCompressor(level=1)
        self._table: list[bytes] = []
        self.tokens = 0

    def _frame(self, content: bytes) -> None:
        packed = self._pack.compress(content)
        self._out.write(packed)
        self._table.append(_ENTRY.pack(len(packed), len(content), _checksum(content)))

    def add(self, names: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Add documents given by their names, all their token ids and how many each has."""
        self._names.append(names)
        self.tokens += len(ids)
        content, ends = ids.astype(self._ids_as).tobytes(), np.cumsum(lengths) * self._ids_as.itemsize
        begin = 0
        for end in ends.tolist():
            self._frame(content[begin:end])
            begin = end

    def close(self) -> None:
        names = pa.RecordBatch.from_arrays([pa.concat_arrays(self._names)], schema=self._schema)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self._schema) as stream:
            stream.write_batch(names)
        self._frame(sink.getvalue().to_pybytes())
        table = b"".join(self._table) + _FOOTER.pack(len(self._table), _WITH_CHECKSUMS, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._out.close()


class TokenFile:
    """Random access to the documents of one file, opened for reading as ``source``."""

    def __init__(self, source):
        self._source = source
        size = source.size()
        frames, flags, magic = _FOOTER.unpack(self._read(size - _FOOTER.size, _FOOTER.size))
        if magic != _SEEKABLE or flags != _WITH_CHECKSUMS:
            raise ValueError("not a token file: the seek table is missing")
        at = size - _FOOTER.size - frames * _ENTRY.size
        self._table = np.frombuffer(self._read(at, frames * _ENTRY.size), "<u4").reshape(-1, 3)
        self._begin = np.concatenate([[0], np.cumsum(self._table[:, 0], dtype=np.int64)])
        self._unpack = zstandard.ZstdDecompressor()

    def _read(self, at: int, size: int) -> bytes:
        self._source.seek(at)
        return self._source.read(size)

    def _frame(self, k: int) -> bytes:
        packed, size, checksum = map(int, self._table[k])
        content = self._unpack.decompress(self._read(int(self._begin[k]), packed), max_output_size=size)
        if len(content) != size or _checksum(content) != checksum:
            raise ValueError(f"frame {k} is damaged")
        return content

    @cached_property
    def _names(self) -> pa.Table:
        return pa.ipc.open_stream(self._frame(len(self))).read_all()

    def __len__(self) -> int:
        return len(self._table) - 1

    def batches(self, most_bytes: int) -> Iterator[range]:
        """The documents in consecutive runs of about ``most_bytes`` of ids; a longer document is a run of its own."""
        run = np.cumsum(self._table[:-1, 1], dtype=np.int64) // most_bytes
        edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(self)]
        return (range(a, b) for a, b in zip(edges, edges[1:]) if b > a)

    @property
    def ids(self) -> pa.Array:
        """The documents' ids, in order."""
        return self._names.column("id").combine_chunks()

    def tokens(self, k: int) -> np.ndarray:
        """The token ids of document ``k``, as unsigned 32-bit integers."""
        return np.frombuffer(self._frame(k), self._names.schema.metadata[b"ids"].decode()).astype("<u4")


def write_token_files(
    docs: DataFrame, path: str, definition: str, id_col: str = "doc_id", text: str = "text", end: int = END_OF_DOCUMENT
) -> DataFrame:
    """Encode ``docs`` into files under ``path``; returns ``file, name, documents, tokens`` of each, in order.

    ``path`` is a folder all executors share. Each document ends with the id ``end``; a null
    text is only that. Missing ids come first; documents with the same id stay next to each
    other, in the order of a hash of their text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = [F.col("id"), F.xxhash64("text")]
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text}`").alias("text"))
    dealt = source.repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, out = word_encoder(definition), TaskContext.get().partitionId(), None
        store, folder = fs.FileSystem.from_uri(path)
        name, draft = f"{number:06d}.tokens.zst", f".{uuid.uuid4().hex}"
        documents = 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                if out is None:
                    store.create_dir(folder, recursive=True)
                    small = encoder.vocabulary <= 1 << 16 and end < 1 << 16
                    out = TokenFileWriter(store.open_output_stream(f"{folder}/{draft}"), part.column(0).type, "<u2" if small else "<u4")
                out.add(part.column(0), *with_end(*encoder.encode(part.column(1).cast(pa.string())), end))
                documents += part.num_rows
        if out is not None:
            out.close()
            store.move(f"{folder}/{draft}", f"{folder}/{name}")
            yield pa.RecordBatch.from_pylist([{"file": number, "name": name, "documents": documents, "tokens": out.tokens}])

    return dealt.mapInArrow(run, "file long, name string, documents long, tokens long").checkpoint()


def read_token_files(files: DataFrame, path: str, id_type: str = "long", with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and ``token_ids`` of every document, read back from the files.

    ``start`` counts the ids of all documents before it. ``token_ids`` and the checksum are of
    little-endian unsigned 32-bit ids.
    """
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    listed = files.select("file", "name", before.alias("start"))
    listed = listed.repartition(max(1, files.count()), "file")
    columns = f"doc_id {id_type}, start long, n_tokens long, token_ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{folder}/{row['name']}") as source:
                    file, start = TokenFile(source), row["start"]
                    for documents in file.batches(READ_TOGETHER):
                        names = file.ids.slice(documents.start, len(documents))
                        tokens = [file.tokens(k) for k in documents]
                        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
                        begin = start + np.cumsum(sizes) - sizes
                        start += int(sizes.sum())
                        ids = pa.array([t.tobytes() for t in tokens], pa.binary())
                        yield pa.RecordBatch.from_arrays([names, pa.array(begin), pa.array(sizes), ids], ["doc_id", "start", "n_tokens", "token_ids"])

    found = listed.mapInArrow(run, columns).withColumn("ids_crc32", F.crc32("token_ids"))
    return found if with_ids else found.drop("token_ids")


def encoded_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and report from the files where each lies and what it holds."""
    path = new_output_dir(spark, "token-files")
    files = write_token_files(read_table(spark, tables, "documents"), path, tokenizer_definition(TOKENIZER, tokenizers))
    return read_token_files(files, path, with_ids=False)
