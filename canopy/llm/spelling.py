"""Groups of spelling variants: rare words that are one letter away from a much more frequent one.

Every word is described by how often it holds each of sixteen groups of letters. One inserted,
deleted or replaced letter raises at most one of these counts by one and lowers at most one by
one. The words are arranged in a trie by their successive counts, and the search for a word's
neighbours walks it depth first with a budget of one surplus and one deficit, leaving every
branch that would need more. Words at the leaves it reaches are compared letter by letter.

The upper levels of the trie are shuffle keys: each word lies in one tile and is looked up in
the few tiles that the budget allows. Large tiles are split, so a task holds a bounded number of
words at a time, and looked-up words pass by it in batches. Tasks return one row per word and
tile, never pairs of words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.words import text_slices
from canopy.session import ensure_checkpoint_dir

#: The letters counted at each level of the trie; a last level counts all others.
LETTER_GROUPS = ["e", "t", "a", "o", "i", "n", "s", "r", "h", "d", "l", "u", "cm", "fpgw", "ybvkxjqz"]
LEVELS = len(LETTER_GROUPS) + 1
#: Each count takes four bits of a word's key; higher counts than this count as this.
MOST = 15

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
#: A form has to be at least so many times as frequent as its variant.
TIMES = 10

#: Words of a tile that one task holds at a time.
TILE_WORDS = 100_000
#: Words counted in a task before their counts are passed on.
COUNTED = 300_000
#: Search states and word pairs looked at together.
STATES, PAIRS = 200_000, 1_000_000
#: Longer words are compared one by one.
WIDTH = 32


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for the words of at least ``min_length`` letters that occur at least ``min_count`` times in all texts.

    Words are maximal runs of Latin letters; only A-Z are lower-cased. Null and empty texts have none.
    """
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for part in text_slices(batch, "text"):
                for value in part.column("text"):
                    if value.is_valid:
                        seen.update(word.findall(value.as_buffer().to_pybytes().lower().decode(errors="replace")))
                if len(seen) > COUNTED:
                    yield counts()
                    seen.clear()
        yield counts()

    found = docs.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_key(word: Column) -> Column:
    """The word's letter-group counts as one long, four bits each, the first group highest."""
    counts = [F.length(word) - F.length(F.translate(word, group, "")) for group in LETTER_GROUPS]
    counts.append(F.length(F.translate(word, "".join(LETTER_GROUPS), "")))
    key = F.lit(0).cast("long")
    for count in counts:
        key = F.shiftleft(key, 4).bitwiseOR(F.least(count, F.lit(MOST)).cast("long"))
    return key


def _steps(levels: int) -> list[list[int]]:
    """What the budget allows to add to the first ``levels`` counts: nothing, or one more, one less, or both."""
    moves = [(up, down) for up in range(-1, levels) for down in range(-1, levels) if up != down or up < 0]
    return [[(k == up) - (k == down) for k in range(levels)] for up, down in moves]


def _tile(key: Column, levels: int) -> Column:
    return F.shiftrightunsigned(key, 4 * (LEVELS - levels))


def _reached(key: Column, levels: int) -> Column:
    """The tiles that hold words within the budget of ``key``; some may not exist."""
    counts = [F.shiftrightunsigned(key, 4 * (LEVELS - 1 - k)).bitwiseAND(F.lit(MOST)) for k in range(levels)]
    tiles = []
    for step in _steps(levels):
        legal = F.lit(True)
        for count, add in zip(counts, step):
            if add:
                legal = legal & (count + add).between(0, MOST)
        shift = sum(add << 4 * (levels - 1 - k) for k, add in enumerate(step))
        tiles.append(F.when(legal, _tile(key, levels) + F.lit(shift)))
    return F.array_compact(F.array(*tiles))


class Tile:
    """Words with their counts ``n``, searchable by letter-group key.

    ``sure`` letters at one end of two near words at least are untouched by the edit.
    """

    def __init__(self, rows: pa.Table, sure: int):
        self.sure = sure
        key = rows.column("key").to_numpy().view(np.uint64)
        order = np.argsort(key, kind="stable")
        self.words = _Letters(rows.column("word").to_pylist(), order, sure)
        self.n = rows.column("n").to_numpy()[order]
        self.leaves, self.start, self.size = np.unique(key[order], return_index=True, return_counts=True)
        self.level = [np.unique(self.leaves >> np.uint64(4 * (LEVELS - k))) if k else np.zeros(1, np.uint64) for k in range(LEVELS + 1)]
        self.rank = np.empty(len(key), np.int64)
        self.rank[np.argsort(np.array(self.words.text, object), kind="stable")] = np.arange(len(key))

    def walk(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For the given keys, which of them reaches which leaf within the budget of one surplus and one deficit."""
        n = len(keys)
        todo = [(0, np.arange(n), np.zeros(n, np.uint64), np.zeros(n, bool), np.zeros(n, bool))]
        while todo:
            level, who, node, more, less = todo.pop()
            if len(who) > STATES:
                half = len(who) // 2
                todo += [(level, *(x[:half] for x in (who, node, more, less))), (level, *(x[half:] for x in (who, node, more, less)))]
                continue
            if level == LEVELS:
                yield who, np.searchsorted(self.leaves, node)
                continue
            own = (keys[who] >> np.uint64(4 * (LEVELS - 1 - level))).astype(np.int64) & MOST
            below, found = self.level[level + 1], []
            for add in (-1, 0, 1):
                ok = (own + add >= 0) & (own + add <= MOST) & ~(more if add > 0 else less if add < 0 else np.zeros(len(who), bool))
                child = (node[ok] << np.uint64(4)) + (own[ok] + add).astype(np.uint64)
                at = np.minimum(np.searchsorted(below, child), len(below) - 1)
                real = below[at] == child
                found.append((who[ok][real], child[real], more[ok][real] | (add > 0), less[ok][real] | (add < 0)))
            todo.append((level + 1, *(np.concatenate(x) for x in zip(*found))))

    def neighbours(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """For each word of ``rows`` with near words here, how many there are and the most frequent of them."""
        key = rows.column("key").to_numpy().view(np.uint64)
        order = np.argsort(key, kind="stable")
        asked = _Letters(rows.column("word").to_pylist(), order, self.sure)
        keys, start, size = np.unique(key[order], return_index=True, return_counts=True)
        near_a, near_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for who, leaf in self.walk(keys):
            word = _ranges(start[who], size[who])
            leaf = np.repeat(leaf, size[who])
            cuts = np.flatnonzero(np.diff(np.cumsum(self.size[leaf]) // PAIRS)) + 1
            for w, f in zip(np.split(word, cuts), np.split(leaf, cuts)):
                a, b = np.repeat(w, self.size[f]), _ranges(self.start[f], self.size[f])
                near = _one_edit(asked, self.words, a, b)
                near_a.append(a[near])
                near_b.append(b[near])
        a, b = np.concatenate(near_a), np.concatenate(near_b)
        best = np.lexsort((self.rank[b], -self.n[b], a))
        a, b = a[best], b[best]
        who, first, count = np.unique(a, return_index=True, return_counts=True)
        text = lambda words, at: pa.array([words.text[i] for i in at], pa.string())
        return pa.RecordBatch.from_arrays(
            [text(asked, who), pa.array(count), pa.array(self.n[b[first]]), text(self.words, b[first])], names=["word", "n_near", "near_n", "near"]
        )


class _Letters:
    """Words in the given order with their letters as numbers, from the start and from the end.

    ``head`` and ``tail`` hold the first and the last ``sure`` letters as one number each.
    """

    def __init__(self, words: list[str], order: np.ndarray, sure: int):
        self.text = [words[i] for i in order]
        self.length = np.array([len(w) for w in self.text], np.int64)
        self.front = self._codes(self.text)
        self.back = self._codes([w[::-1] for w in self.text])
        power = np.uint64(0x110000) ** np.arange(sure, dtype=np.uint64)
        self.head, self.tail = self.front[:, :sure] @ power, self.back[:, :sure] @ power

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        return np.array(words, f"U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH)


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges one after another."""
    return np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)


def _one_edit(x: _Letters, y: _Letters, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs differ by exactly one letter inserted, deleted or replaced.

    Pairs that share neither head nor tail are left out first.
    """
    left = np.flatnonzero((x.head[a] == y.head[b]) | (x.tail[a] == y.tail[b]))
    a, b = a[left], b[left]
    longest = np.maximum(x.length[a], y.length[b])

    def shared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        differ = one[a] != other[b]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), WIDTH)

    front, back = shared(x.front, y.front), shared(x.back, y.back)
    near = (front < longest) & (front + back >= longest - 1)
    for k in np.flatnonzero(longest > WIDTH):
        near[k] = _is_one_edit(x.text[a[k]], y.text[b[k]])
    return left[near]


def _is_one_edit(one: str, other: str) -> bool:
    short, long = sorted((one, other), key=len)
    at = next((i for i, (c, d) in enumerate(zip(short, long)) if c != d), len(short))
    return short != long and (short[at:] == long[at + 1 :] or short[at + 1 :] == long[at + 1 :])


def near_words(words: DataFrame, min_length: int = 1) -> DataFrame:
    """``word, n_near, near_n, near`` for every word with near words: their number and the most frequent one.

    ``words`` has distinct ``word`` of at least ``min_length`` letters and ``n``. Of equally
    frequent near words the first in code-point order counts.
    """
    sure = min((min_length - 1) // 2, 3)
    levels = min(LEVELS, max(2, math.ceil(math.log(max(words.count(), 1) / TILE_WORDS, 3))))
    keyed = words.select("word", "n", letter_key(F.col("word")).alias("key"))
    # There are at most 16 ** levels tiles, and no more than words.
    tiles = keyed.groupBy(_tile(F.col("key"), levels).alias("tile")).agg(F.ceil(F.count(F.lit(1)) / TILE_WORDS).alias("parts"))
    held = keyed.withColumn("tile", _tile(F.col("key"), levels)).join(tiles, on="tile")
    held = held.select("tile", F.pmod(F.xxhash64("word"), F.col("parts")).alias("part"), F.lit(False).alias("asks"), "word", "n", "key")
    asked = keyed.select("word", "key", F.explode(_reached(F.col("key"), levels)).alias("tile")).join(tiles, on="tile")
    asked = asked.select(
        "tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(True).alias("asks"), "word", F.lit(0).cast("long").alias("n"), "key"
    )
    placed = held.unionByName(asked).repartition("tile", "part").sortWithinPartitions("tile", "part", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, shelf, tile = None, [], None
        for batch in batches:
            place = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("tile", "part", "asks")]
            changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in place], axis=0)) + 1
            for a, b in zip([0, *changes], [*changes, batch.num_rows]):
                if b == a:
                    continue
                rows = batch.slice(a, b - a)
                if here != (place[0][a], place[1][a]):
                    here, shelf, tile = (place[0][a], place[1][a]), [], None
                if not place[2][a]:
                    shelf.append(rows)
                elif shelf:
                    tile = tile or Tile(pa.Table.from_batches(shelf), sure)
                    yield tile.neighbours(rows)

    found = placed.mapInArrow(run, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: the word reached from each ``word`` by following ``form`` to the end.

    Every step leads to a word that is several times as frequent, so there are no circles; each
    round doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(onward, on="root", how="left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_length: int = 1, times: int = TIMES) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every row of ``words``.

    Two words are near if they differ by exactly one letter. A word's ``form`` is its most
    frequent near word if that is at least ``times`` as frequent, else null; ``root`` is where
    following the forms ends, the word itself if it has none. ``words`` has distinct ``word`` of
    at least ``min_length`` letters and their counts ``n``; other columns are not looked at.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    is_form = F.col("near_n") >= F.col("n") * times
    found = (
        words.join(near_words(words, min_length), on="word", how="left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"))
        .checkpoint()
    )
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, on="word", how="left").withColumn("root", F.coalesce("root", "word"))
