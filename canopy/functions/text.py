"""Text expressions: whitespace previews, question normalisation, Python-style quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the ASCII information separators 0x1C-0x1F: the set of
# characters Python's ``str.split()`` splits on.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# Runs of characters that are neither Unicode letters nor digits.
NON_WORD_RUN = r"[^\p{L}\p{N}]+"

ELLIPSIS = "…"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c: Column | str) -> Column:
    """Every whitespace run becomes one space; leading and trailing space removed."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def preview(c: Column | str, limit: int = 140) -> Column:
    """Collapse whitespace; when longer than ``limit`` characters keep ``limit - 1`` and add an ellipsis."""
    s = collapse_whitespace(c)
    return F.when(F.length(s) > limit, F.concat(F.substring(s, 1, limit - 1), F.lit(ELLIPSIS))).otherwise(s)


def normalize_question(c: Column | str) -> Column:
    """Lower-case, turn runs of non-letter, non-digit characters into one space, trim."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), NON_WORD_RUN, " "))


def question_tokens(normalized: Column | str) -> Column:
    """The set of words of a normalised question (an empty array for an empty question)."""
    n = _col(normalized)
    return F.when(n == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.split(n, " ")))


def py_repr(c: Column | str) -> Column:
    """Quote text the way Python's ``repr`` quotes a string.

    Single quotes, or double quotes when the text holds a single quote and no double
    quote; backslashes, the chosen quote and line breaks are escaped. Null prints ``None``.
    """
    s = _col(c)
    base = F.regexp_replace(s, r"\\", r"\\\\")
    base = F.regexp_replace(F.regexp_replace(F.regexp_replace(base, "\n", r"\\n"), "\r", r"\\r"), "\t", r"\\t")
    use_double = s.contains("'") & ~s.contains('"')
    single = F.concat(F.lit("'"), F.regexp_replace(base, "'", r"\\'"), F.lit("'"))
    double = F.concat(F.lit('"'), base, F.lit('"'))
    return F.when(s.isNull(), F.lit("None")).when(use_double, double).otherwise(single)


def utf8_byte_slice(text: Column | str, start: Column, end: Column) -> Column:
    """Bytes ``start`` (0-based) up to ``end`` (exclusive) of the text's UTF-8 form, decoded.

    Null when the range is negative, reversed, past the end, or cuts a character.
    """
    b = F.encode(_col(text), "UTF-8")
    ok = (start >= 0) & (end >= start) & (end <= F.octet_length(b))
    piece = F.substring(b, start + 1, end - start).cast("string")
    return F.when(ok & F.is_valid_utf8(piece), piece)


def list_size(c: Column) -> Column:
    """Number of elements, 0 for a null list, whatever the session's ANSI setting."""
    return F.when(c.isNull(), 0).otherwise(F.size(c))
