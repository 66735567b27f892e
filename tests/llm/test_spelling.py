"""Near words and forms against comparing every pair; the words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from canopy.llm import spelling
from canopy.llm.spelling import Tile, letter_key, spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(c != d for c, d in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long))) if len(long) == len(short) + 1 else False


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        out[w] = (counts[w], len(near[w]), form[w], counts.get(form[w]), root)
    return out


def made_up_words() -> dict[str, int]:
    draw = random.Random(11)
    letters = "eettaaonislrhzÿÀ×"
    counts: dict[str, int] = {}
    for _ in range(60):
        word = "".join(draw.choices(letters, k=draw.randrange(7, 12)))
        for _ in range(12):
            counts[word] = draw.choice([2, 3, 20, 25, 300, 4000])
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1 :], word[:at] + draw.choice(letters) + word[at:], word[:at] + draw.choice(letters) + word[at + 1 :]])
            word = word if len(word) >= 7 else word + "etaoinsr"
    long = "thern" * 12
    return counts | {long: 500, long + "x": 3, "z" + long: 2, long[:30] + long[31:]: 4, "eeeeeee" * 4: 100, "eeeeeee" * 4 + "e": 2}


def test_variants_agree_with_comparing_all_pairs(spark, monkeypatch):
    counts = made_up_words()
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    want = plain_variants(counts)

    def found() -> dict[str, tuple]:
        return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(words, 7).collect()}

    assert found() == want
    monkeypatch.setattr(spelling, "TILE_WORDS", 7)  # more levels, and tiles in parts
    assert found() == want


def test_search_in_small_blocks(spark, monkeypatch):
    counts = made_up_words()
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("key", letter_key(F.col("word"))).toArrow()
    monkeypatch.setattr(spelling, "STATES", 50)
    monkeypatch.setattr(spelling, "PAIRS", 40)
    got = Tile(rows, 3).neighbours(rows.combine_chunks().to_batches()[0]).to_pylist()
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    assert {r["word"]: r["n_near"] for r in got} == {w: len(v) for w, v in near.items() if v}
    assert all(r["near"] == min(near[r["word"]], key=lambda v: (-counts[v], v)) for r in got)


def test_short_words_and_no_words(spark):
    counts = {"a": 50, "ab": 5, "b": 2, "": 700, "abc": 1}
    rows = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == plain_variants(counts)
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_of_whole_texts(spark):
    texts = ["Theatre theatre THEATRE short", "xtheatrex\nÈtoiles ètoiles Ètoiles", None, "", "theatre1theatre " * 5000]
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string")
    runs = Counter(r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or "")))
    assert {r.word: r.n for r in word_counts(docs).collect()} == {w: n for w, n in runs.items() if len(w) >= 7 and n > 1}
