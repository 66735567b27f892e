"""Language identification by sparse logistic regression on character n-grams.

Texts are lowercased, everything but letters becomes a space, and runs of one to three
characters are hashed into a fixed number of features weighted by TF-IDF. One weight
vector per language is learnt with follow-the-regularised-leader updates under L1 and L2
penalties, which leaves most weights at zero, and a temperature fitted on rows kept back
from training turns the scores into probabilities.

Document frequencies come from all labelled texts. The weights are fitted on at most
about ``SAMPLE`` of them, the same number for each language where there are enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.words import text_slices
from canopy.sources.tables import read_table

FEATURES = 1 << 16
SAMPLE = 4000
LONGEST = 3
UNKNOWN = "und"

#: Learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
EPOCHS = 3
_SCALE = 30.0
_SLICE = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row boundaries in characters, the features of every place (one per n-gram length), and which rows have letters."""
    low = pc.fill_null(pc.utf8_lower(texts), "")
    ends = np.cumsum(pc.utf8_length(low).to_numpy(zero_copy_only=False) + 1, dtype=np.int64)
    points = np.frombuffer(("\n".join(low.to_pylist()) + "\n").encode("utf-32-le"), np.uint32)
    letter = _letters()[points]
    points = np.where(letter, points, 32).astype(np.uint32)
    begin = np.concatenate([[0], ends[:-1]])
    grams = np.empty((LONGEST, len(points)), np.uint16)
    h = np.zeros(len(points), np.uint32)
    for n in range(LONGEST):
        # A run that would reach into the next text meets the space after its own text first.
        h = (h + np.roll(points, -n) + np.uint32(1)) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        grams[n] = (h * np.uint32(0x85EBCA6B)) >> np.uint32(16)
        if n:
            grams[n, ends - 1] = 0
    return np.append(begin, len(points)), grams, np.add.reduceat(letter, begin) > 0


@dataclass
class LanguageModel:
    """``weights`` holds for every feature its inverse document frequency times the weight of each language."""

    languages: list[str]
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        bounds, grams, written = _features(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            table = self.weights[:, k]
            each = table[grams[0]]
            for n in range(1, LONGEST):
                each += table[grams[n]]
            scores[:, k] = np.add.reduceat(each, bounds[:-1], dtype=np.float64)
        chance = _softmax(scores / (LONGEST * np.diff(bounds))[:, None] / self.temperature)
        best = chance.argmax(axis=1)
        names = [self.languages[b] if w else UNKNOWN for b, w in zip(best, written)]
        return names, np.where(written, chance[np.arange(len(best)), best], 0.0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and how many texts there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                bounds, grams, _ = _features(part.column("text").cast(pa.string()))
                rows += part.num_rows
                for a, b in zip(bounds, bounds[1:]):
                    mark = np.zeros(FEATURES, bool)
                    mark[grams[:, a:b]] = True
                    found += mark
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(found[used], rows))], names=["feature", "n"])

    counted = texts.select("text").mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    total = dict(zip(counted["feature"].to_pylist(), counted["n"].to_pylist()))
    rows = total.pop(-1, 0)
    df = np.zeros(FEATURES)
    df[list(total)] = list(total.values())
    return df, rows


def _training_rows(labelled: DataFrame) -> tuple[list[str], list[tuple[int, np.ndarray, np.ndarray]]]:
    """The languages, and language, features and term frequencies of the sampled texts."""
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], []
    each = max(1, SAMPLE // len(languages))
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, each / n)).otherwise(share)
    # Copies of a text are drawn together; one of them is enough.
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                bounds, grams, _ = _features(part.column("text").cast(pa.string()))
                rows = [np.unique(grams[:, a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]
                columns = [pa.array([f.astype(np.int32) for f, _ in rows]), pa.array([(c / c.sum()).astype(np.float32) for _, c in rows])]
                yield pa.RecordBatch.from_arrays([part.column("lang"), *columns], names=["lang", "features", "shares"])

    rows = chosen.mapInArrow(run, "lang string, features array<int>, shares array<float>").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["shares"], r["features"], r["lang"]))
    return languages, [(languages.index(r["lang"]), np.array(r["features"]), np.array(r["shares"])) for r in rows]


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled``, which has ``text`` and ``lang``, neither null."""
    languages, rows = _training_rows(labelled)
    df, n = _document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + df)) + 0.1
    shape = (FEATURES, max(1, len(languages)))
    z, squares = np.zeros(shape), np.zeros(shape)

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(squares)) / ALPHA + L2), 0.0)

    shuffled = np.random.default_rng(0).permutation(len(rows))
    kept_back = {int(i) for i in shuffled[: len(rows) // 5]} if len(rows) >= 50 else set()
    for _ in range(EPOCHS):
        for i in shuffled:
            if i in kept_back:
                continue
            language, f, share = rows[i]
            x = share * idf[f] * _SCALE
            w = weights(z[f], squares[f])
            error = _softmax(x @ w)
            error[language] -= 1
            g = x[:, None] * error
            z[f] += g - (np.sqrt(squares[f] + g * g) - np.sqrt(squares[f])) / ALPHA * w
            squares[f] += g * g
    table = weights(z, squares) * idf[:, None] * _SCALE
    temperature = 1.0
    if kept_back:
        scores = np.array([rows[i][2] @ table[rows[i][1]] for i in sorted(kept_back)])
        right = np.array([rows[i][0] for i in sorted(kept_back)])
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(right)), right] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    return LanguageModel(languages or [UNKNOWN], table.astype(np.float32), temperature)


def identify_languages(docs: DataFrame, model: LanguageModel, carry: list[str | Column], text: str = "text") -> DataFrame:
    """The ``carry`` columns with ``lang_pred`` and ``score``; texts without a letter and null texts are ``und`` with score 0."""
    source = docs.select(*carry, F.col(f"`{text}`").alias("_read_text"))
    schema = source.select(*source.columns[:-1]).schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_read_text", _SLICE):
                names, score = model.predict(part.columns[-1].cast(pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(names, pa.string()), pa.array(score)], names=schema.names)

    return source.mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)).alias("held_out")
    labelled = docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    return identify_languages(docs, train(labelled), [F.col("doc_id"), held_out])
