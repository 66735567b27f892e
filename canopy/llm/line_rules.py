"""Line-first cleaning of documents.

Every line is judged by itself: navigation (a line of separators between short entries),
punctuation (a line buried in symbols) and boilerplate (licence, cookie and subscription
notices, and lines that are only a command such as "read more"). A short line without closing
punctuation may be a menu entry, but also a verse, an ingredient or a heading: it only fails
as part of a menu, next to failing lines and not to text. Failing lines are removed, and a document that loses too much of its text is
rejected as a whole. A few whole-text counts reject tiny and repetitive documents first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.columns import numbered_columns
from canopy.llm.words import split_words, spread, stable_hashes, text_slices, window_hashes
from canopy.sources.tables import read_table

#: The line is mostly entries between these signs.
SEPARATORS = r"[|»›•·]|\s[>/]\s"
#: Runs of signs that prose does not hold.
SYMBOL_RUNS = r"[#*$%&|<>=~^_\\{}]{2,}|[!?]{4,}"
#: Lines of up to 30 words with one of these phrases are notices, not content.
NOTICES = (
    r"(?i)all rights reserved|enable javascript|licen[cs]ed under|released under the|lorem ipsum|copyright (©|\(c\)|\d{4})"
    r"|(we|site|website) uses? cookies|accept (all )?cookies|cookie (policy|settings|preferences)|subscribe to our|sign up for (our|the) newsletter"
    r"|(agree to|accept|read|see) our (terms|privacy)"
)
#: Lines of up to 6 words that say nothing but one of these ask for a click.
COMMANDS = r"(?i)^\W*(click here|read more|log ?in( to .*)?|sign up|subscribe( to .*)?|privacy policy|terms of (use|service)|powered by .*)\W*$"
#: What the last character of a sentence may be.
SENTENCE_END = r"""[.!?…:;。！？»"'”’)\]]\s*$"""

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
VERDICT = "base_failed boolean, kept boolean, n_lines long, n_lines_removed long, chars_removed long"


def _per_row(row: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(row, weights, minlength=n).astype(np.int64)


def _count(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.fill_null(pc.count_substring_regex(texts, pattern), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def _matches(lines: pa.Array, looked_at: np.ndarray, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(pc.if_else(pa.array(looked_at), lines, ""), pattern).to_numpy(zero_copy_only=False)


def _beside(marked: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether the line before or after is ``marked`` and of the same row."""
    same = row[1:] == row[:-1]
    beside = np.zeros(len(row), bool)
    beside[1:] |= same & marked[:-1]
    beside[:-1] |= same & marked[1:]
    return beside


def _repeated_words(row: np.ndarray, code: np.ndarray, words: pa.Array, n: int) -> np.ndarray:
    """Words per row that lie in a window of five words found at least twice in the row."""
    start, h = window_hashes(row, stable_hashes(words)[code] if len(words) else np.empty(0, np.uint64), WINDOW)
    order = np.lexsort((h, row[start]))
    r, s = row[start][order], h[order]
    same = (r[1:] == r[:-1]) & (s[1:] == s[:-1])
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    edges = np.zeros(len(row) + 1, np.int64)
    at = start[order[twice]]
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW, -1)
    return _per_row(row[np.cumsum(edges[:-1]) > 0], n)


def _judge(texts: pa.Array, max_lost: float) -> dict[str, pa.Array | np.ndarray]:
    """The counts, the verdict and the cleaned text of every row."""
    n = len(texts)
    row, code, words = split_words(texts)
    n_words = _per_row(row, n)
    n_repeat = _repeated_words(row, code, words, n)
    chars = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)

    parts = pc.split_pattern(texts, "\n")
    lines = parts.flatten()
    line_row = np.repeat(np.arange(n), pc.fill_null(pc.list_value_length(parts), 0).to_numpy(zero_copy_only=False))
    line_words = _count(lines, r"[^\x20\x09-\x0D]+")
    line_chars = pc.utf8_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    full = line_words > 0
    line_code = spread(lines.dictionary_encode().indices)
    order = np.lexsort((np.arange(len(line_row)), line_code, line_row))
    again = np.zeros(len(order), bool)
    again[order[1:]] = (line_row[order[1:]] == line_row[order[:-1]]) & (line_code[order[1:]] == line_code[order[:-1]])

    ends = pc.match_substring_regex(lines, SENTENCE_END).to_numpy(zero_copy_only=False)
    navigation = full & (_count(lines, SEPARATORS) * 4 >= np.maximum(line_words, 2))
    punctuation = full & (_count(lines, SYMBOL_RUNS) * 3 >= line_words)
    boilerplate = full & (_matches(lines, line_words <= 30, NOTICES) | _matches(lines, line_words <= 6, COMMANDS))
    failed = navigation | punctuation | boilerplate
    beside_failed, beside_text = _beside(failed, line_row), _beside(full & ~failed, line_row)
    failed |= full & ~ends & (line_words <= 3) & beside_failed & ~beside_text
    lost = _per_row(line_row[failed], n, line_chars[failed])

    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    kept_lines = lines.filter(pa.array(~failed))
    offsets = np.concatenate([[0], np.cumsum(_per_row(line_row[~failed], n))]).astype(np.int32)
    cleaned = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), kept_lines), "\n")
    return {
        "n_words": n_words,
        "word_chars": chars - _count(texts, r"[\x20\x09-\x0D]"),
        "n_symbols": _count(texts, r"[#*$%&|<>]"),
        "n_dup_lines": _per_row(line_row[again & full], n),
        "n_repeat_words": n_repeat,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost <= max_lost * chars),
        "n_lines": _per_row(line_row[full], n),
        "n_lines_removed": _per_row(line_row[failed], n),
        "chars_removed": lost,
        "clean_text": cleaned,
    }


def judge_documents(docs: DataFrame, text: str = "text", max_lost: float = 0.5, carry: list[str] | None = None, with_text: bool = False) -> DataFrame:
    """Counts and verdict for every row of ``docs``, next to the ``carry`` columns.

    One pass without a shuffle. ``kept`` is false for documents under ten words, for
    documents with over a fifth of their words in repeated five-word windows, and for
    those whose failing lines hold more than ``max_lost`` of their characters. A null
    text counts as one without words. ``with_text`` adds ``clean_text``: the lines that
    passed, unchanged and in order. Other columns of ``docs`` are not looked at.
    """
    carry = list(docs.columns) if carry is None else carry
    source = docs.select(*[F.col(f"`{c}`") for c in carry], F.col(f"`{text}`").alias("_judged_text"))
    out = source.select(*[F.col(f"`{c}`") for c in carry]).schema
    for f in (COUNTS + ", " + VERDICT + (", clean_text string" if with_text else "")).split(", "):
        out = out.add(*f.split(" "))
    names = [f.name for f in out.fields[len(carry) :]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_judged_text"):
                found = _judge(part.column("_judged_text").cast(pa.string()), max_lost)
                columns = [*part.columns[:-1], *(pa.array(found[c]) if isinstance(found[c], np.ndarray) else found[c] for c in names)]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in out.fields])

    return source.mapInArrow(run, out)


def clean_documents(docs: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """The documents worth keeping, without their failing lines; all columns stay.

    ``length``, if ``docs`` has that column, is set to the characters left. Other columns may
    have any name.
    """
    numbered, names = numbered_columns(docs)
    judged = judge_documents(numbered, names[text], with_text=True, carry=[n for c, n in names.items() if c != text]).where("kept")
    cleaned = {text: F.col("clean_text")}
    if length in docs.columns:
        cleaned[length] = F.char_length("clean_text").cast(docs.schema[length].dataType)
    return judged.select(*[cleaned.get(c, F.col(n)).alias(c) for c, n in names.items()])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping."""
    return judge_documents(read_table(spark, tables, "documents"), carry=["doc_id"])
