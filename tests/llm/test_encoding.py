"""Tokens, packing, files, chats, languages and pages: exact round trips and held-out accuracy. Texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from canopy.llm.chat_format import conversation_digests, escape, unescape
from canopy.llm.language_id import identify_languages, train
from canopy.llm.page_template import _Page, extract_main_text
from canopy.llm.sequence_packing import best_two_fit, pack_documents
from canopy.llm.token_files import TokenFile, read_token_files, write_token_files
from canopy.llm.tokens import WordEncoder, tokenizer_definition

NAME = "word_bpe_49k.json"
ODD = [None, "", " \n", "a  b<|endoftext|>c", "İSTANBUL ΣΑΣ ς", "x y z ́q 123abc", "don't'll I'VE", "日本 語", "Straße, été... NAÏVE!?", "w " * 5000]


@pytest.fixture(scope="module")
def definition() -> str:
    return tokenizer_definition(NAME)


@pytest.fixture(scope="module")
def want() -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD]


def test_ids_equal_the_tokenizers(definition, want):
    ids, lengths = WordEncoder(definition).encode(pa.array(ODD))
    assert lengths.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_two_small_pieces_replace_one():
    groups = best_two_fit(np.array([60, 30, 25, 15]), 100)
    assert sorted(sorted(g) for g in groups) == [[0, 2, 3], [1]]
    rng = random.Random(0)
    for _ in range(50):
        lengths = np.array([rng.randint(1, 50) for _ in range(rng.randint(0, 80))], np.int64)
        groups = best_two_fit(lengths, 50)
        assert sorted(i for g in groups for i in g) == list(range(len(lengths)))
        assert all(lengths[g].sum() <= 50 for g in groups)


def test_packed_pieces_hold_every_token_once(spark, definition, want):
    docs = spark.createDataFrame([(i % 8, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, offset string")
    rows = pack_documents(docs.coalesce(1), definition, size=64).collect()
    sequences = defaultdict(int)
    for r in rows:
        assert r.offset == sequences[r.sequence_id] and r.length * 4 == len(r.token_ids)
        sequences[r.sequence_id] += r.length
    assert max(sequences.values()) <= 64
    ids = sorted((r.doc_id, r.start, np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows)
    whole = sorted((i % 8, k, (w + [0])[k : k + 64]) for i, w in enumerate(want) for k in range(0, len(w) + 1, 64))
    assert ids == whole
    assert pack_documents(docs.limit(0), definition).count() == 0


def test_tables_stored_by_length_are_packed_as_well_as_mixed_ones(spark, definition):
    docs = spark.range(0, 400, 1, 2).selectExpr("id AS doc_id", "repeat('w ', IF(id < 200, 38, 24)) AS text")
    rows = pack_documents(docs, definition, size=64).collect()
    assert sum(r.length for r in rows) > 0.95 * 64 * len({r.sequence_id for r in rows})


def test_sequences_follow_the_order_of_the_documents(spark, definition, tmp_path):
    docs = spark.range(0, 400, 1, 4).selectExpr("id AS doc_id", "repeat('w ', 20) AS text", "(id * 7) % 400 AS place")
    docs.write.parquet(str(tmp_path / "docs"))
    rows = pack_documents(spark.read.parquet(str(tmp_path / "docs")), definition, size=64, order="place").collect()
    assert [r.doc_id * 7 % 400 for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset))] == list(range(400))


def test_token_files_round_trip(spark, definition, want, tmp_path):
    docs = spark.createDataFrame([(9 - i if i else None, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    path = f"file://{tmp_path}/tokens"
    files = write_token_files(docs, path, definition)
    rows = sorted(read_token_files(files, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(9)]
    start = 0
    for r, ids in zip(rows, [want[0], *reversed(want[1:])]):
        assert (r.start, np.frombuffer(r.token_ids, "<u4").tolist()) == (start, ids + [2])
        start += len(ids) + 1
    store, folder = fs.FileSystem.from_uri(path)
    name = files.orderBy("file").first()["name"]
    content = bytearray(store.open_input_file(f"{folder}/{name}").read())
    content[9] ^= 1  # in the only block of the first frame
    with pytest.raises(ValueError, match="damaged"):
        TokenFile(pa.BufferReader(bytes(content))).tokens(0)
    assert read_token_files(write_token_files(docs.limit(0), f"{path}-none", definition), f"{path}-none").count() == 0


def test_control_strings_are_escaped_reversibly():
    rng = random.Random(4)
    pieces = ["<", "|", ">", "\\", "[", "]", "/", "s", "INST", "SYS", "<|end|>", "</s>", "[/INST]", "<<SYS>>"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in ("<|end|>", "</s>", "[/INST]", "[INST]"))


def test_chats_read_back(spark):
    turns = [(1, 1, "assistant", "Sure <|end|> é"), (1, 0, "user", "Hi <|turn|>"), (2, None, None, None), (2, 3, "assistant", "a"), (2, 2, "assistant", "b"), (None, 0, "user", "")]
    chats = spark.createDataFrame([(*t, 7) for t in turns], "conv_id long, turn long, role string, text string, token_ids int")
    rows = {r.conv_id: r for r in conversation_digests(chats).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert rows[1].turns_sha256 == sha("user\nHi <|turn|>\nassistant\nSure <|end|> é\n")
    assert (rows[1].loss_chars, rows[1].loss_sha256) == (14, sha("Sure <|end|> é"))
    assert (rows[2].n_turns, rows[2].loss_sha256, rows[2].turns_sha256) == (3, sha("ba"), sha("\n\nassistant\nb\nassistant\na\n"))
    assert rows[None].n_turns == 1
    assert conversation_digests(chats.limit(0)).count() == 0


def test_languages_on_held_out_texts(spark):
    rng = random.Random(6)
    sounds = {"aa": "ka lo mi tu", "bb": "sch ert ung ein", "cc": "eau oux ille é"}
    rows = [(lang, " ".join("".join(rng.choices(s.split(), k=3)) for _ in range(12))) for lang, s in sounds.items() for _ in range(120)]
    rng.shuffle(rows)
    model = train(spark.createDataFrame(rows[:240], "lang string, text string"))
    asked = spark.createDataFrame([*rows[240:], ("und", None), ("und", "12 34!"), ("und", "")], "lang string, text string")
    found = identify_languages(asked, model, ["lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found) and all(r.lang_pred == "und" for r in found if r.lang == "und")
    nothing = train(asked.limit(0))
    assert identify_languages(asked, nothing, ["lang"]).where("lang_pred != 'und'").count() == 0


PAGE = (
    "<!doctype html><title>t</title><body><header>Site</header><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies.</div>"
    "<{tag}><h1>Head {i}</h1><p>Fish {i} &amp; chips,\n  twice<p>Shared<br>line {i}<aside>More</aside><form>Mail</form><section id=comments><p>First!</section></{tag}>"
    "<div>Join our club</div><script>var t='</p>'</script><footer>&copy;</footer>"
)


def test_pages(spark):
    html = [("https://a.org/%d" % i, PAGE.format(i=i, tag="article" if i % 2 else "div")) for i in range(8)]
    pages = spark.createDataFrame([*html, (None, None), ("https://a.org/x", ""), ("http://b.org", "<p>Alone</p>")], "url string, html string")
    got = {r.url: r.text for r in extract_main_text(pages, ["url"]).collect()}
    for i, (url, _) in enumerate(html):
        assert got[url].startswith(f"Head {i}\n\nFish {i} & chips, twice"), got[url]
        assert "Join our club" not in got[url] and "First!" not in got[url]
        assert not i % 2 or got[url] == f"Head {i}\n\nFish {i} & chips, twice\n\nShared line {i}"
    assert (got[None], got["https://a.org/x"], got["http://b.org"]) == ("", "", "Alone")
    assert extract_main_text(pages.limit(0), ["url"]).count() == 0


def test_class_names_do_not_cost_a_page_its_article(spark):
    # Pages made up for the test.
    pages = [
        '<div class="content-sidebar-wrap"><article class="post tag-politics"><p>Text.</p></article></div>',
        '<div class="widget"><article class="share"><p>Text.</p><div class="has-sidebar"><p>More.</p></div></article></div>',
        '<main><article>Text.</article><div id="comments"><article class="comment-body">Nice!</article></div></main>',
        '<div class="content has-sidebar"><p>Text.</p></div><div class="site-footer">Imprint</div>',
    ]
    docs = spark.createDataFrame([(i, f"http://a/{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(docs, ["page_id"]).collect()}
    assert got == {0: "Text.", 1: "Text.\n\nMore.", 2: "Text.", 3: "Text."}


STORY = "The old mill by the river was sold in spring, and its wheel turns again after forty years. "


def _texts(spark, pages):
    docs = spark.createDataFrame([(i, "http://a/", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extract_main_text(docs, ["page_id"]).orderBy("page_id").collect()]


def test_the_story_is_found_beside_teasers_and_under_doubtful_names(spark):
    # Pages made up for the test.
    story = STORY.strip()
    pages = [
        f"<div><p>{story}</p></div><article><a href=/b>Next: bread</a></article>",
        f'<article><div class="banner"><h1>The mill</h1></div><p>{story}</p><section class="social"><p>It changed the village.</p></section>'
        '<div class="share"><a href=/f>Post it</a> | <a href=/m>Mail it</a></div><div class="social-ad"><p>Buy flour.</p></div></article>',
        f"<article><p>{story[:20]}<button>Copy</button><script>f()</script>{story[20:]}</p></article>",
    ]
    assert _texts(spark, pages) == [story, f"The mill\n\n{story}\n\nIt changed the village.", story]


def test_notices_of_all_pages_are_the_templates_even_inside_the_article(spark):
    page = "<main><div><p>This site stores data on your device.</p></div><h1>Day {i}</h1><p>{story}{i}</p></main>"
    pages = [page.format(i=i, story=STORY) for i in range(10)]
    assert _texts(spark, pages) == [f"Day {i}\n\n{STORY}{i}" for i in range(10)]
    versions = [f"<article><p>{STORY}</p></article><!-- {i} -->" for i in range(10)]
    assert _texts(spark, versions) == [STORY.strip()] * 10


@pytest.mark.parametrize("tag", ["div class=ad", "blockquote", "b", "article", "x-y"])
def test_deeply_nested_pages_take_linear_time(tag):
    begin = time.process_time()
    _Page(f"<{tag}>a</i>" * 20_000)
    assert time.process_time() - begin < 5
