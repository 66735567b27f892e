"""Formatting conversations as token sequences with a loss mask.

Every part of a turn is encoded by itself and the parts are joined by reserved ids, so no
text can produce or merge with a control token. Strings that look like control tokens are
also escaped inside texts, which keeps the decoded form unambiguous: a backslash goes
after the opening bracket, and one is taken away again on reading. The loss mask covers
the texts of assistant turns; it is the running sum of +1 where such a text begins and -1
where it ends.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.words import text_slices

RANKS = "byte_bpe_50k.tiktoken"
#: How the tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A turn is ``<|turn|>role<|text|>text<|end|>``.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")

#: What follows the opening bracket of control strings, ours and those of common chat templates.
_CONTROL = r"(?=\|\w+\|>|/?s>|/?INST\]|/?SYS>>)"
_OPEN = re.compile(rf"([<\[])(\\*){_CONTROL}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_CONTROL}")


def escape(text: str) -> str:
    return _OPEN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=2)
def _encoding(ranks: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def tokenizer_ranks(name: str = RANKS, folder: str | None = None) -> str:
    """The content of a rank file, read on the driver and sent to the tasks; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="ascii") as f:
        return f.read()


def _turns(roles: list[str | None], texts: list[str | None], encoding: tiktoken.Encoding) -> tuple[pa.Array, pa.Array]:
    """Token ids and loss mask of each turn."""
    turn, text_follows, end = (encoding.n_vocab + k for k in range(len(CONTROLS)))
    parts = encoding.encode_ordinary_batch([escape(s or "") for pair in zip(roles, texts) for s in pair], num_threads=1)
    size = np.fromiter(map(len, parts), np.int64, len(parts)).reshape(-1, 2)
    length = size.sum(axis=1) + 3
    begin = np.cumsum(length) - length
    ids = np.empty(length.sum(), np.int32)
    text_begin = begin + size[:, 0] + 2
    text_end = text_begin + size[:, 1]
    ids[begin], ids[text_begin - 1], ids[text_end] = turn, text_follows, end
    spliced = np.ones(len(ids), bool)
    spliced[np.concatenate([begin, text_begin - 1, text_end])] = False
    ids[spliced] = np.fromiter((i for p in parts for i in p), np.int32)
    learnt = np.fromiter((r == "assistant" for r in roles), np.int64, len(roles))
    steps = np.zeros(len(ids) + 1, np.int64)
    np.add.at(steps, text_begin, learnt)
    np.add.at(steps, text_end, -learnt)
    offsets = pa.array(np.append(begin, len(ids)).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.ListArray.from_arrays(offsets, pa.array(np.cumsum(steps[:-1]) > 0))


def format_turns(conversations: DataFrame, ranks: str) -> DataFrame:
    """``conv_id, turn, role, token_ids, loss_mask`` of every turn, a conversation's turns consecutive and in order.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are left out. A null
    role or text is empty. Turns with the same number are ordered by role, then text; missing
    numbers come first. A conversation's sequence is its turns' ids one after another; they
    stay one row per turn, so a very long conversation never has to fit into one row.
    """
    source = conversations.select("conv_id", "turn", "role", "text")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = _turns(part.column("role").to_pylist(), part.column("text").to_pylist(), encoding)
                yield pa.RecordBatch.from_arrays([*part.columns, *found], names=[*part.schema.names, "token_ids", "loss_mask"])

    encoded = source.mapInArrow(run, f"{kinds}, token_ids array<int>, loss_mask array<boolean>")
    return encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("text")


class _Reader:
    """Reads a conversation back from its turns' token ids and keeps running digests of it."""

    def __init__(self, encoding: tiktoken.Encoding):
        self._encoding, self._first = encoding, encoding.n_vocab
        self.turns = self.chars = self.loss_chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def _text(self, ids: np.ndarray) -> str:
        return self._encoding.decode_bytes(ids.tolist()).decode("utf-8")

    def add(self, ids: np.ndarray, mask: np.ndarray) -> None:
        begin, middle, end = np.flatnonzero(ids >= self._first)
        role, text = self._text(ids[begin + 1 : middle]), self._text(ids[middle + 1 : end])
        learnt = unescape(self._text(ids[mask]))
        self.turns += 1
        self.chars += len(role) + len(text) + sum(map(len, CONTROLS))
        self.loss_chars += len(learnt)
        self.all.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        self.loss.update(learnt.encode())


def read_back(turns: DataFrame, ranks: str) -> DataFrame:
    """For each conversation in the output of ``format_turns``: counts and digests of what its tokens say.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, current, reader, done = _encoding(ranks), None, None, []

        def row() -> dict:
            return {
                "conv_id": current, "n_turns": reader.turns, "turns_sha256": reader.all.hexdigest(),
                "loss_chars": reader.loss_chars, "loss_sha256": reader.loss.hexdigest(), "formatted_chars": reader.chars,
            }

        kept = None
        for batch in batches:
            kept = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            for conv, ids, mask in zip(batch.column("conv_id").to_pylist(), batch.column("token_ids"), batch.column("loss_mask")):
                if reader is None or conv != current:
                    if reader is not None:
                        done.append(row())
                    current, reader = conv, _Reader(encoding)
                reader.add(ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_pylist(done, schema=kept)
            done = []
        if reader is not None:
            yield pa.RecordBatch.from_pylist([row()], schema=kept)

    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return turns.select("conv_id", "token_ids", "loss_mask").mapInArrow(run, f"conv_id {kind}, {columns}")


def conversation_digests(conversations: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Format every conversation and report what is read back from the tokens."""
    ranks = tokenizer_ranks(folder=tokenizers)
    return read_back(format_turns(conversations, ranks), ranks)
