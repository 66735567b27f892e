"""Line rules, near duplicates and personal data against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from canopy.llm.line_rules import clean_documents, judge_documents
from canopy.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from canopy.llm.personal_data import exact_spans, find_personal_data, train

SENTENCE = "The river was high that spring and nobody crossed it before the end of May."
WORDS = [a + b for a in "ba co di fu ge ho ki lo mu na".split() for b in "r s t n l m".split()]


def _counts(text: str | None) -> tuple:
    """The counts of the line rules, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_counts_of_odd_and_random_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "\n\n", "a b c", "x " * 30_000, f"{SENTENCE}\n{SENTENCE}"]
    texts += [" ".join(rng.choice(["a", "b", "c", "\n", "|", "é#"]) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = judge_documents(docs, carry=["doc_id"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(texts[r.doc_id])


def test_failing_lines_go_and_clean_documents_stay(spark):
    clean = f"{SENTENCE}\nIt was a quiet year for the village by the bridge, all in all."
    menu = "Home | News | Contact | About | Help"
    rows = [(1, clean, 5), (2, f"{menu}\n{clean}\nAll rights reserved.", 5), (3, "\n".join([menu] * 9 + [SENTENCE]), 5), (4, None, 5), (5, "a### b$$$ " * 9, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = clean_documents(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(1, clean, len(clean)), (2, clean, len(clean))}
    assert clean_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "text",
    [
        "Cookies for a rainy day\n200 g flour\n100 g butter\n1 egg\nSugar\nMix it all.\nRoll each cookie flat.\nBake the cookies for ten minutes.",
        "The tide\ncomes in\nand takes\nthe names\n\nwe wrote\nin sand\nlast night",
        "Bark: outer layer\nCrown\nall branches of a tree\nSapling\na young tree\nStump\nwhat is left after felling",
        "What?!\nI wanted to read more about the law on cookies.\nThe privacy policy of the town was changed in May, and nobody saw it.",
    ],
)
def test_recipes_poems_and_glossaries_stay_whole(spark, text):
    docs = spark.createDataFrame([(text,)], "text string")
    assert [r.text for r in clean_documents(docs).collect()] == [text]


def test_menu_entries_go_with_their_menu(spark):
    text = f"Home | News | Contact\nSearch\n\nThe river\n{SENTENCE}\n\nWe use cookies to improve this site.\nRead more\nSettings"
    docs = spark.createDataFrame([(text,)], "text string")
    assert [r.text for r in clean_documents(docs).collect()] == [f"\nThe river\n{SENTENCE}\n"]


def _shingles(text: str | None) -> set:
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    texts: list[str | None] = [None, None, "", "one two", "one two", "one  two\n"]
    for _ in range(40):
        words = rng.choices(WORDS, k=rng.randint(30, 200))
        for _ in range(rng.randint(1, 5)):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1], (None, texts[-1])], "doc_id long, text string")
    label = {i: i for i, _ in rows}
    sets = [_shingles(t) for t in texts]
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    got = near_duplicate_classes(docs).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: r.class_id for r in got if r.doc_id is not None} == label
    kept = drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_copies_that_only_resemble_their_original_form_one_class(spark):
    rng = random.Random(8)
    original = [f"{a}{b}" for a, b in zip(rng.choices(WORDS, k=150), rng.choices(WORDS, k=150))]
    texts = [original]
    for _ in range(300):
        copy = list(original)
        for place in (rng.randrange(10, 50), rng.randrange(55, 95), rng.randrange(100, 140)):
            copy[place] = rng.choice(WORDS)
        texts.append(copy)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.class_id for r in near_duplicate_classes(docs).select("class_id").distinct().collect()} == {0}


def test_pairs_are_found_among_many_documents_with_one_template(spark):
    template = [f"{a}{b}" for a in WORDS[:16] for b in WORDS[:16]]
    own = lambda name, n: [f"{name}w{k}" for k in range(n)]
    texts = [template + own(f"p{i // 2}", 13) + own(f"d{i}", 29) for i in range(400)]
    sets = [_shingles(" ".join(t)) for t in texts]
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert alike(0, 1) > 0.8 > alike(1, 2)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == {i: i - i % 2 for i in range(400)}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, text: str) -> bool:
    digits = [int(c) for c in re.sub(r"\D", "", text)]
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
        return 13 <= len(digits) <= 19 and (sum(doubled) + sum(digits[-1::-2])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_exact_formats_match_the_plain_patterns():
    rng = random.Random(1)
    pieces = ["@", ".", "-", " ", "1", "25", "+", "a", "_", "(", ")", "9", "4111111111111111", "\n", ".c", "1.2.3.4", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        want = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(k, m[0])]
        assert exact_spans(text) == want, text


def test_learnt_spans_only_add(spark):
    rng = random.Random(2)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    texts = [f"Call +1 {number()} or write to u{i}@mail{i % 9}.example.com, order {rng.randint(10**9, 10**10)}." for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "Ring (743) 555-3824 after six."), (2, SENTENCE), (3, None), (4, "Mail a@b.org now")], "doc_id long, text string")
    found = {r.doc_id: r for r in find_personal_data(asked, train(docs), ["doc_id"], with_text=True).collect()}
    assert found[1].exact_spans == "" and found[1].spans == "phone:5:19" and found[1].redacted_text == "Ring [phone] after six."
    assert found[2].spans == found[3].spans == found[3].redacted_text == ""
    assert found[4].spans == "email:5:12"
    assert find_personal_data(asked, train(docs.limit(0)), ["doc_id"]).where("spans = exact_spans").count() == 4


@pytest.mark.parametrize("text", ["+" * 5000, "1" * 200_000, "a." * 100_000, "1.1." * 50_000])
def test_long_runs_take_linear_time(text):
    exact_spans(text)
