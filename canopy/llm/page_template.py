"""Main text of web pages, by deducing the template their site fills in.

Pages of one host come from templates. A structural token (an element with its place in
the tree, or a text with the place it is in) belongs to the template if it occurs together
with others: tokens whose occurrence vectors over the host's pages are equal form an
equivalence class, and a class with several tokens that is found on enough pages is a part
of the template. Classes are nested by where they occur: the outermost one holds what is on
every page of the host, the others what some kinds of pages share. Occurrence vectors are
compared by a combined hash over pages, so a host of any size is aggregated like any other
group, without gathering its pages.

What the template's texts leave free are its slots. Outside an article, texts of any class
are the template's; inside one, only those of the outermost class, since stories may quote
each other. Menus, headers, footers, side bars, notices, adverts, forms and comments vary
from page to page and are told by the element or the class and id names that open them.
The slots that hold the most text, in the article or outside of it, are the main text.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.columns import numbered_columns
from canopy.session import ensure_checkpoint_dir
from canopy.sources.tables import read_table

#: A class of tokens is part of a template from this many tokens and pages on.
LEAST_TOKENS = 2
LEAST_PAGES = 3
#: Different pages a host needs before a text inside an article can be the template's.
LEAST_PAGES_INSIDE = 8
#: Parts that a host's pages are dealt into.
HOST_PARTS = 64
#: Tokens that a task hands on at a time.
TOKENS_TOGETHER = 50_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("script style noscript template svg math iframe object canvas head select textarea button".split())
BESIDE = frozenset("nav footer aside form dialog menu".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that do not end the text block they are in.
SAME_BLOCK = INLINE | UNREAD - {"head"}
#: Elements inside which a paragraph of its own may begin.
HOLDS_P = frozenset("td th li button".split())
#: Elements that end an open paragraph.
ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)
#: Elements that end an open element of the kinds named.
ENDS_OWN = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

#: Class and id names of what is not the article. All words of a name have to fit: "site-footer" does, "has-sidebar" and "tag-politics" do not.
_BESIDE_WORD = (
    r"(?:ads?|advert[a-z\d]*|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|gdpr|login|masthead|modal"
    r"|nav[a-z\d]*|newsletter|notice|pagination|popup|promo[a-z\d]*|related|repl(?:y|ies)|sidebar|signup|skip|sponsor[a-z\d]*"
    r"|subscri[a-z\d]+|toolbar)"
)
#: Names that may also belong to a part of the story, if it holds more than links.
_DOUBTFUL_WORD = r"(?:banner|menu|share|sharing|social|tags?|widget)"
_PLAIN_WORD = (
    r"(?:area|articles?|bar|block|bottom|box|buttons?|container|form|global|icons?|inner|items?|left|links?|lists?|main|media|outer|overlay"
    r"|page|panel|posts?|primary|right|secondary|section|site|slot|stories|top|unit|wrap|wrapper|\d+)"
)


def _names_with(word: str, others: str) -> re.Pattern:
    return re.compile(rf"(?<!\S)(?:{others}[_-]+)*{word}(?:[_-]+(?:{word}|{others}))*(?!\S)", re.I)


_BESIDE_NAME = _names_with(_BESIDE_WORD, f"(?:{_DOUBTFUL_WORD}|{_PLAIN_WORD})")
_DOUBTFUL_NAME = _names_with(_DOUBTFUL_WORD, _PLAIN_WORD)
_SPACE = re.compile(r"\s+")
_WORD = re.compile(r"\w")
#: The token that every page with text has once.
_WHOLE_PAGE = 0


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


class _Open(NamedTuple):
    """An open element."""

    tag: str
    #: Hash of the elements down to this one.
    path: int
    left_out: bool
    in_article: bool
    in_link: bool
    #: Number of the innermost element with a telling name.
    named: int


#: What surrounds the outermost elements.
_OUTSIDE = _Open("", 0, False, False, False, 0)


class _Piece(NamedTuple):
    path: int
    in_article: bool
    text: str
    named: int


class _Page(HTMLParser):
    """Collects text blocks, each with the path of elements around it, and all element paths.

    An element with a telling name is left out unless it holds the page's first article or
    main element, which is only known later: text is kept with the named elements around it
    until the page ends. Later articles may be comments or teasers and save nothing.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tokens: dict[int, int] = {}
        self.blocks: list[tuple[int, bool, str]] = []  # path, inside an article, text
        self._open: list[_Open] = []
        self._count: Counter[str] = Counter()
        # Per named element: the one around it, whether it is kept, in doubt, and holds text beside links. The first stands for none.
        self._around, self._kept, self._doubtful, self._tells = [0], [True], [False], [False]
        self._met: set[str] = set()
        self._pieces: list[_Piece] = []
        self._read: list[list[_Piece]] = []
        self.feed(html)
        self.close()
        self._end_block()
        for k in reversed(range(1, len(self._around))):
            if self._doubtful[k] and self._tells[k]:
                self._kept[k] = self._tells[self._around[k]] = True
        for k in range(1, len(self._around)):
            self._kept[k] = self._kept[k] and self._kept[self._around[k]]
        for pieces in self._read:
            kept = [p for p in pieces if self._kept[p.named]]
            if text := _SPACE.sub(" ", "".join(p.text for p in kept)).strip():
                self.blocks.append((kept[0].path, kept[0].in_article, text))

    def updatepos(self, i: int, j: int) -> int:
        return j  # Line numbers are not needed.

    def _end_block(self) -> None:
        if self._pieces:
            self._read.append(self._pieces)
        self._pieces = []

    def _add_text(self, text: str) -> None:
        e = self._open[-1] if self._open else _OUTSIDE
        self._pieces.append(_Piece(e.path, e.in_article, text, e.named))
        if not e.in_link and _WORD.search(text):
            self._tells[e.named] = True

    def _close_down_to(self, k: int) -> None:
        if any(e.tag not in SAME_BLOCK for e in self._open[k:]):
            self._end_block()
        for e in self._open[k:]:
            self._count[e.tag] -= 1
        del self._open[k:]

    def _end_implied(self, tag: str) -> None:
        """Close the elements that the start of ``tag`` ends."""
        if tag in ENDS_P and self._count["p"]:
            k = next((k for k in reversed(range(len(self._open))) if self._open[k].tag in ENDS_P or self._open[k].tag in HOLDS_P), -1)
            if k >= 0 and self._open[k].tag == "p":
                self._close_down_to(k)
        if any(self._count[t] for t in ENDS_OWN.get(tag, ())):
            for k in reversed(range(len(self._open))):
                if self._open[k].tag in ENDS_OWN[tag]:
                    self._close_down_to(k)
                elif self._open[k].tag in ("ul", "ol", "dl", "table", "select"):
                    break

    def _name(self, around: int, doubtful: bool) -> int:
        self._around.append(around)
        self._kept.append(False)
        self._doubtful.append(doubtful)
        self._tells.append(False)
        return len(self._around) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SAME_BLOCK:
            self._end_block()
        self._end_implied(tag)
        names = " ".join(v or "" for a, v in attrs if a in ("class", "id", "role"))
        above = self._open[-1] if self._open else _OUTSIDE
        path = above.path if tag in SAME_BLOCK else _hash(f"{above.path}/{tag}.{names}")
        left_out = above.left_out or tag in UNREAD or tag in BESIDE or (tag == "header" and not above.in_article)
        named, is_article = above.named, tag in ("article", "main")
        if names and not is_article and tag not in ("html", "body"):
            if _BESIDE_NAME.search(names):
                named = self._name(named, False)
            elif _DOUBTFUL_NAME.search(names):
                named = self._name(named, above.in_article)
        if is_article and not left_out and tag not in self._met:
            self._met.add(tag)
            k = named
            while k:
                self._kept[k] = True
                k = self._around[k]
        if tag not in SAME_BLOCK:
            self.tokens[path] = self.tokens.get(path, 0) + 1
        if tag == "br":
            self._add_text(" ")
        if tag not in VOID:
            self._open.append(_Open(tag, path, left_out, above.in_article or is_article, above.in_link or tag == "a", named))
            self._count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._count[tag]:
            self._close_down_to(next(k for k in reversed(range(len(self._open))) if self._open[k].tag == tag))

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1].left_out):
            self._add_text(data)


def _text_token(path: int, text: str) -> int:
    return _hash(f"{path}\t{text}")


def page_tokens(pages: DataFrame, html: str) -> DataFrame:
    """``host, token, is_text, page, n`` for every element path and every text of every page, and for the page itself."""
    schema = "host string, token long, is_text boolean, page long, n long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, token, is_text, n = array("q"), array("q"), array("b"), array("q")

            def found() -> pa.RecordBatch:
                row = pa.array(np.frombuffer(of, np.int64))
                columns = [batch.column(0).take(row), np.frombuffer(token, np.int64), np.frombuffer(is_text, np.bool_), batch.column(1).take(row), np.frombuffer(n, np.int64)]
                return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["host", "token", "is_text", "page", "n"])

            for k, content in enumerate(batch.column(2).to_pylist()):
                page = _Page(content or "")
                if not page.blocks:
                    continue
                texts = Counter(_text_token(path, text) for path, _, text in page.blocks)
                for tokens, texts_only in (({_WHOLE_PAGE: 1}, 0), (page.tokens, 0), (texts, 1)):
                    token.extend(tokens)
                    n.extend(tokens.values())
                    is_text.extend([texts_only] * len(tokens))
                of.extend([k] * (len(token) - len(of)))
                if len(token) >= TOKENS_TOGETHER:
                    yield found()
                    of, token, is_text, n = array("q"), array("q"), array("b"), array("q")
            yield found()

    return pages.select("host", F.xxhash64(html).alias("page"), html).mapInArrow(run, schema)


def template_texts(tokens: DataFrame) -> DataFrame:
    """``host, texts, outermost``: the texts of each host's template, and those of its outermost class.

    Different pages only: copies of a page count once, since they show nothing about what
    varies. A text is the template's if it shares its occurrence vector with an element.
    """
    vectors = (
        tokens.distinct()
        .groupBy("host", "token", "is_text")
        .agg(F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("vector"))
        .where(F.col("pages") >= LEAST_PAGES)
    )
    classes = (
        vectors.groupBy("host", "vector")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.count_if(~F.col("is_text")).alias("elements"),
            F.collect_set(F.when(F.col("is_text"), F.col("token"))).alias("texts"),
            F.bool_or((F.col("token") == _WHOLE_PAGE) & (F.col("pages") >= LEAST_PAGES_INSIDE)).alias("everywhere"),
        )
        .where((F.col("size") >= LEAST_TOKENS) & (F.col("elements") > 0) & (F.size("texts") > 0))
    )
    return classes.groupBy("host").agg(
        F.flatten(F.collect_list("texts")).alias("texts"), F.flatten(F.collect_list(F.when(F.col("everywhere"), F.col("texts")))).alias("outermost")
    )


def _main_text(page: _Page, template: set[int], outermost: set[int]) -> str:
    """The text of the slots that hold the story."""
    size = lambda texts: sum(map(len, texts))
    inside = [(_text_token(path, text) in outermost, text) for path, in_article, text in page.blocks if in_article]
    free = [text for fixed, text in inside if not fixed]
    # A host whose pages are all versions of one story has it in the outermost class.
    story = free if 2 * size(free) >= size([text for _, text in inside]) else [text for _, text in inside]
    outside = [text for path, in_article, text in page.blocks if not in_article and _text_token(path, text) not in template]
    # Beside a longer text, an article element is a teaser.
    return "\n\n".join(outside if size(outside) > 2 * size(story) else story)


def extract_main_text(pages: DataFrame, carry: list[str], url: str = "url", html: str = "html") -> DataFrame:
    """The ``carry`` columns and ``text``: the article's blocks in order, joined by an empty line; empty if there is none.

    Character references are decoded and white space inside a block becomes one space.
    Inside an article only texts that all the host's pages have in the same place are
    dropped for being repeated. A null page is empty; pages whose address has no host form
    a site together. Other columns may have any name.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    pages, names = numbered_columns(pages)
    kept, carry, url, html = carry, [names[c] for c in carry], names[url], names[html]
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^\w*:?//([^/?#]+)", 1)), F.lit("")).alias("host")
    source = pages.select(*carry, host, F.col(html).alias("_html"))
    templates = template_texts(page_tokens(source, "_html")).checkpoint()
    # A host's template is small and its pages may be a third of all: they are joined in parts.
    part = F.pmod(F.xxhash64("_html"), F.lit(HOST_PARTS)).alias("part")
    spread = templates.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long"))).alias("part"))
    filled = source.withColumn("part", part).join(spread, on=["host", "part"], how="left").select(*carry, "host", "_html", "texts", "outermost")
    schema = source.select(*carry).schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, template, outermost = None, set(), set()
        for batch in batches:
            texts = []
            own = zip(batch.column("texts"), batch.column("outermost"))
            for host, content, of_host in zip(batch.column("host").to_pylist(), batch.column("_html").to_pylist(), own):
                if host != known:  # The join leaves a host's pages next to each other.
                    known, (template, outermost) = host, (set(t.as_py() or ()) for t in of_host)
                texts.append(_main_text(_Page(content or ""), template, outermost))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-4], pa.array(texts, pa.string())], names=schema.names)

    return filled.mapInArrow(run, schema).toDF(*kept, "text")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    found = extract_main_text(read_table(spark, tables, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
