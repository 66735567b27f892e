"""Finding personal data: exact formats first, then a learnt judgement on everything similar.

E-mail addresses, IP addresses, payment cards and international phone numbers in their
exact formats are always found. Beyond those, generous generators propose overlapping
spans (number groups with and without their first group, addresses with a spelt-out
"at"), and boosted trees decide from a span's format and surroundings whether it is one
of the same kinds written differently. The trees learn from the corpus: spans inside an
exact find are examples of its kind, others are counterexamples. What gives the exact
formats away (a leading plus, a valid check digit) is not among the features. Each kind
selects only above the score that was precise on rows kept back from training.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.boosting import BoostedTrees
from canopy.llm.words import text_slices
from canopy.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Candidate spans that the trees are fitted on, and how precise a selection has to be.
SAMPLE = 20_000
PRECISION = 0.99
#: Groups of digits that one number is written in at most.
GROUPS = 6

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")

_NUMBERS = re.compile(r"\(?[0-9](?:[\x20().-]{0,3}[0-9]){5,}")
_SPELT_AT = re.compile(r"@|\x20?[(\[{]\x20?at\x20?[)\]}]\x20?", re.I)
_SPELT_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?:\.|\x20?[(\[{]\x20?dot\x20?[)\]}]\x20?)[A-Za-z0-9-]+)+", re.I)
_CONTACT = re.compile(r"\b(?:tel|phone|call|fax|mobile|cell|whatsapp|mail|contact|card|visa|ip|host|address)\b\W*$", re.I)

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _addresses(text: str, at: re.Match | int, domain: re.Pattern, after: int) -> tuple[int, int] | None:
    """The address around the sign at ``at``, none of it before ``after``."""
    begin, end = at.span() if isinstance(at, re.Match) else (at, at + 1)
    start = begin
    while start > after and _LOCAL.match(text[start - 1]):
        start -= 1
    found = domain.match(text, end)
    return (start, found.end()) if found and start < begin else None


def exact_spans(text: str) -> list[Span]:
    """All finds in the exact formats: by kind, then by place. Spans of one kind do not overlap."""
    spans: list[Span] = []
    last, at = 0, text.find("@")
    while at >= 0:
        if at >= last and (found := _addresses(text, at, _DOMAIN, last)):
            spans.append(("email", *found))
            last = found[1]
        at = text.find("@", at + 1)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 40:
            digits = "".join(_DIGITS.findall(m[0]))
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def _stretches(text: str, groups: list[re.Match]) -> list[tuple[int, int]]:
    """In a long run of numbers, every stretch of neighbouring groups with as many digits as a phone or card number."""
    spans = []
    for i, first in enumerate(groups):
        start, digits = first.start(), 0
        for last in groups[i : i + GROUPS]:
            digits += last.end() - last.start()
            if digits > 19:
                break
            if digits >= 9:
                spans.append((start - (start > 0 and text[start - 1] == "("), last.end()))
    return spans


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Overlapping spans that may be personal data in some format."""
    spans = []
    for m in _NUMBERS.finditer(text):
        start, end = m.span()
        groups = list(_DIGITS.finditer(text, start, end))
        digits = sum(g.end() - g.start() for g in groups)
        if end - start <= 60 and len(groups) <= GROUPS and (digits >= 9 or len(groups) == 4):
            spans.append((start, end))
            if digits - (groups[0].end() - start) >= 9:
                second = groups[1].start()
                spans.append((second - (text[second - 1] == "("), end))
        else:
            spans += _stretches(text, groups)
    for m in _SPELT_AT.finditer(text):
        if found := _addresses(text, m, _SPELT_DOMAIN, 0):
            spans.append(found)
    return spans


def _features(text: str, start: int, end: int) -> list[float]:
    span = text[start:end]
    groups = [len(g) for g in _DIGITS.findall(span)] or [0]
    signs = [span.count(c) for c in "(.- "]
    before, after = text[start - 1 : start], text[end : end + 1]
    letters = sum(c.isalpha() for c in span)
    small = all(int(g) <= 255 for g in _DIGITS.findall(span) if len(g) < 5) and max(groups) <= 3
    return [
        sum(groups), len(groups), max(groups), min(groups), groups[0], groups[-1], *signs, letters, small,
        before.isalnum(), after.isalnum(), before in "=\"'#$", bool(_CONTACT.search(text, max(0, start - 20), start)),
    ]


class PersonalDataModel:
    """One set of boosted trees per kind."""

    def __init__(self, trees: dict[str, BoostedTrees]):
        self._trees = trees

    def spans(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """For each text the exact finds and the further ones the trees select, none of which overlap."""
        exact = [exact_spans(t) for t in texts]
        asked = [(i, a, b) for i, t in enumerate(texts) for a, b in candidate_spans(t) if all(b <= s or a >= e for _, s, e in exact[i])]
        more: list[list[Span]] = [[] for _ in texts]
        if asked:
            x = np.array([_features(texts[i], a, b) for i, a, b in asked], float)
            sure = np.array([np.where((p := m.probability(x)) >= m.threshold, p, 0) for m in self._trees.values()])
            for k in np.argsort(-sure.max(axis=0), kind="stable"):
                i, a, b = asked[k]
                if sure[:, k].max() > 0 and all(b <= s or a >= e for _, s, e in more[i]):
                    more[i].append((list(self._trees)[int(sure[:, k].argmax())], a, b))
        return list(zip(exact, more))


def train(docs: DataFrame, text: str = "text") -> PersonalDataModel:
    """Fit the trees on ``SAMPLE`` candidate spans of ``docs``, drawn by a hash of their text and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                rows = []
                for t in part.column("text").to_pylist():
                    exact, text_hash = exact_spans(t or ""), zlib.crc32((t or "").encode())
                    for a, b in candidate_spans(t or ""):
                        inside = [kind for kind, s, e in exact if s <= a and b <= e]
                        across = any(a < e and s < b for _, s, e in exact)
                        if inside or not across:
                            draw = zlib.crc32(b"%d:%d" % (a, b), text_hash)
                            rows.append({"draw": draw, "kind": inside[-1] if inside else "", "features": _features(t, a, b)})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("draw", pa.int64()), ("kind", pa.string()), ("features", pa.list_(pa.float64()))]))

    rows = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(run, "draw long, kind string, features array<double>").orderBy("draw", "kind", "features").limit(SAMPLE).toArrow()
    kinds = np.array(rows["kind"].to_pylist(), object)
    if not len(kinds):
        return PersonalDataModel({k: BoostedTrees(threshold=1.1) for k in KINDS})
    x = np.array(rows["features"].to_pylist(), float)
    return PersonalDataModel({k: BoostedTrees.fit(x, (kinds == k).astype(float), PRECISION) for k in KINDS})


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def _redacted(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if b > at:
            out += [text[at : max(a, at)], f"[{kind}]" if a >= at else ""]
            at = b
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, model: PersonalDataModel, carry: list[str], text: str = "text", with_text: bool = False) -> DataFrame:
    """The ``carry`` columns with ``exact_spans`` and ``spans`` of every row, in one pass without a shuffle.

    Spans are ``kind:start:end`` in code points, end exclusive, ordered by kind and start and
    joined by commas; ``spans`` also has what the trees selected. A null text has none.
    ``with_text`` adds ``redacted_text``, with every span replaced by its kind in brackets.
    """
    source = docs.select(*[F.col(f"`{c}`") for c in carry], F.col(f"`{text}`").alias("_searched_text"))
    schema = source.select(*[F.col(f"`{c}`") for c in carry]).schema
    for name in ("exact_spans", "spans", *["redacted_text"] * with_text):
        schema = schema.add(name, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_searched_text", 1 << 20):
                texts = [t or "" for t in part.columns[-1].to_pylist()]
                found = model.spans(texts)
                out = [[_listed(e) for e, _ in found], [_listed(e + m) for e, m in found]]
                if with_text:
                    out.append([_redacted(t, e + m) for t, (e, m) in zip(texts, found)])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *(pa.array(c, pa.string()) for c in out)], names=schema.names)

    return source.mapInArrow(run, schema)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data, with counts by kind of the exact finds."""
    docs = read_table(spark, tables, "documents")
    found = find_personal_data(docs, train(docs), ["doc_id"])
    count = lambda kind: F.regexp_count("exact_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2("exact_spans", 256).alias("base_sha256"), "spans")
