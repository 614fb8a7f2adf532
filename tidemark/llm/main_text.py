"""The main text of web pages, by removing what a site repeats on its pages.

Every block element of a page is known by the hash of its source, so equal subtrees have
equal hashes.  Spark counts on how many pages of a host each occurs; pages with the same
text count once, so copies of an article don't make it look like a template.  A subtree
on at least half of these pages is part of the site's template and goes, unless it lies in
an article.  Elements whose tag, class, id or role names them as menu, footer, advert,
comment and so on go too: the text in these can differ on every page.  An article isn't
dropped for its name, nor is an element around it, or a form around paragraphs, that holds
most of the page's text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored
from tidemark.llm.words import slices

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without text of the article; the source of the first ones isn't markup.
RAW = frozenset("script style textarea title template noscript iframe svg".split())
ASIDE = frozenset("aside button footer form head nav select".split())
#: Words in a class, id or role that name something beside the article.
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies footer menu modal nav navbar navigation newsletter notice notices popup promo related
search share sharing sidebar social sponsor sponsored subscribe""".split())
#: Those that, as part of a longer name in an article, may also tell what its text is about, as in search-tips.
TOPICS = frozenset("banner footer menu modal nav navigation notice notices popup search sidebar".split())
#: Beginnings and ends of names that tell what an element has or allows, not what it is, as in no-sidebar and comments-open.
STATES = ("no-", "has-", "hide-", "with-", "without-"), ("-open", "-closed", "-enabled", "-disabled")
#: An open element that the start of another one ends, unless one of the last ones lies between them.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "tr table"),
        "th": ("td th", "tr table"), "tr": ("tr", "table"), "option": ("option", "select")}
_ENDS = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in ENDS.items()}

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*"|'[^']*')*+)>|[!?/][^<>]*+>)""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile("[a-z]+")
_QUOTES = str.maketrans("\"'", "  ")

#: Pages of a host with different texts that a template's subtree is on, at least, and their least share of all such pages.
LEAST_PAGES, LEAST_SHARE = 3, 0.5


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _aside_words(attributes: str, in_article: bool) -> set[str]:
    names = " ".join(_NAMES.findall(attributes)).lower().translate(_QUOTES).split()
    return {w for x in names if not x.startswith(STATES[0]) and not x.endswith(STATES[1]) for w in _WORD.findall(x)
            if w in ASIDE_WORDS and not (in_article and w != x and w in TOPICS)}


class Page:
    """A page's elements, as (tag, parent, first and last source position, aside), and its pieces of text."""

    def __init__(self, source: str):
        self.source = source
        self.elements: list[list] = [["", -1, 0, len(source), False]]
        #: (element, text), with None between blocks.
        self.pieces: list[tuple[int, str | None]] = []
        #: Forms and elements that are asides for their names, with these words, and those of them around an article.
        self._named: dict[int, set[str]] = {}
        self._around: set[int] = set()
        self._open, at = [0], 0
        while found := _TAG.search(source, at):
            if found.start() > at:
                self.pieces.append((self._open[-1], source[at:found.start()]))
            at = found.end()
            if found[2]:
                at = self._tag(found, found[2].lower())
        if at < len(source):
            self.pieces.append((self._open[-1], source[at:]))
        if self._around:
            self._keep_articles()

    def _keep_articles(self) -> None:
        """Asides around an article stay if they hold at least as much text as the page has outside its asides."""
        sizes, gone = [0] * len(self.elements), []
        for element, text in self.pieces:
            sizes[element] += len((text or "").strip())
        for _, parent, _, _, aside in self.elements:
            gone.append(aside or (parent >= 0 and gone[parent]))
        rest = sum(n for n, x in zip(sizes, gone) if not x)
        for element in range(len(sizes) - 1, 0, -1):
            sizes[self.elements[element][1]] += sizes[element]
        for element in self._around:
            self.elements[element][4] = sizes[element] < rest

    def _close(self, names: frozenset[str], within: frozenset[str], at: int) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.elements[self._open[depth]][0]
            if tag in names:
                for element in self._open[depth:]:
                    self.elements[element][3] = at
                del self._open[depth:]
                return
            if tag in within:
                return

    def _tag(self, found: re.Match, tag: str) -> int:
        if found[1]:
            self._close(frozenset([tag]), frozenset(), found.end())
        elif tag in RAW:
            end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(self.source, found.end())
            return end.end() if end else len(self.source)
        else:
            if tag in BLOCKS:
                self._close(frozenset(["p"]), BLOCKS - {"p"}, found.start())
            if tag in _ENDS:
                self._close(*_ENDS[tag], found.start())
            if tag == "br":
                self.pieces.append((self._open[-1], " "))
            if tag not in EMPTY:
                aside = tag in ASIDE
                if tag == "form":
                    self._named[len(self.elements)] = set()
                elif tag == "p":
                    self._around.update(e for e in self._open if self.elements[e][0] == "form")
                if tag in ("article", "main"):
                    # Comments are often articles of their own.
                    self._around.update(e for e in self._open if e in self._named and
                                        (tag == "main" or self._named[e].isdisjoint(("comment", "comments"))))
                elif not aside and tag not in ("html", "body") and "=" in found[3] and (words := _aside_words(
                        found[3], any(self.elements[e][0] in ("article", "main") for e in self._open))):
                    self._named[len(self.elements)] = words
                    aside = True
                self.elements.append([tag, self._open[-1], found.start(), len(self.source), aside])
                self._open.append(len(self.elements) - 1)
        if tag in BLOCKS:
            self.pieces.append((self._open[-1], None))
        return found.end()

    def hashes(self) -> list[int]:
        """A hash of each element's source; 0 for those that aren't blocks."""
        return [_hash(self.source[a:b]) if tag in BLOCKS else 0 for tag, _, a, b, _ in self.elements]

    def text(self, template: frozenset[int] = frozenset()) -> str:
        """The text outside template elements and asides.

        It is only that of articles, unless more text lies in paragraphs outside them, as around a teaser.
        """
        hashes = self.hashes() if template else [0] * len(self.elements)
        gone, article, paragraph = [], [], []
        for (tag, parent, _, _, aside), own in zip(self.elements, hashes):
            inside = parent >= 0 and article[parent]
            article.append(inside or tag in ("article", "main"))
            gone.append(aside or (own in template and not article[-1]) or (parent >= 0 and gone[parent])
                        or (tag == "header" and not inside))
            paragraph.append(tag == "p" or (parent >= 0 and paragraph[parent]))
        kept = [(e, x) for e, x in self.pieces if not gone[e] or x is None]
        sizes = [0, 0]
        for e, x in kept:
            if x and (article[e] or paragraph[e]):
                sizes[article[e]] += len(x.strip())
        if sizes[True] and sizes[True] >= sizes[False]:
            kept = [(e, x) for e, x in kept if article[e] or x is None]
        blocks = "".join("\0" if x is None else html.unescape(x).replace("\0", " ") for _, x in kept).split("\0")
        return "\n".join(filter(None, (" ".join(x.split()) for x in blocks)))


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (x for batch in batches for x in slices(batch, "html")):
        rows, subtrees, texts = [], [], []
        for k, page in enumerate(map(Page, part.column("html").to_pylist())):
            # Each page also counts once under 0, for the number of the host's pages.
            own = {0, *page.hashes()}
            rows += [k] * len(own)
            subtrees += own
            texts += [_hash(page.text())] * len(own)
        yield pa.RecordBatch.from_arrays([part.column("host").take(pa.array(rows, pa.int64())), pa.array(subtrees, pa.int64()),
                                          pa.array(texts, pa.int64())], ["host", "subtree", "text"])


def site_templates(pages: DataFrame) -> DataFrame:
    """For each host of ``pages`` (host, html) the hashes of the subtrees that most of its different pages share."""
    counts = (pages.filter("host != ''").mapInArrow(_subtrees, "host string, subtree long, text long").distinct()
              .groupBy("host", "subtree").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_PAGES))
    counts = stored(counts, "subtrees")
    totals = counts.filter("subtree = 0").select("host", F.col("n").alias("total"))
    return (counts.filter("subtree != 0").join(totals, "host").filter(F.col("n") >= LEAST_SHARE * F.col("total"))
            .groupBy("host").agg(F.collect_set("subtree").alias("template")))


def with_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", name: str = "text",
                   most_broadcast: int = 50_000) -> DataFrame:
    """Add the main text of each page, its blocks in page order with a line break between them.

    White space inside a block becomes one space and character references are decoded.  A
    null or empty page has an empty text.  Without a host in ``url_col`` only named elements
    are removed.  An existing column ``name`` is replaced.
    """
    others = [c for c in pages.columns if c not in (name, html_col)]
    host = F.coalesce(F.regexp_extract(F.lower(url_col), r"^[a-z][a-z0-9+.-]*://([^/?#:]+)", 1), F.lit(""))
    rows = pages.select(F.struct(html_col, *others).alias("page"), host.alias("host"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    templates = stored(site_templates(rows.select("host", "html")), "templates")
    if templates.count() <= most_broadcast:  # one row for each host with a template
        templates = F.broadcast(templates)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "html")):
            texts = [Page(x).text(frozenset(t or ())) for x, t in
                     zip(part.column("html").to_pylist(), part.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("page"), pa.array(texts, pa.string())], ["page", "main_text"])

    found = rows.join(templates, "host", "left").select("page", "html", "template").mapInArrow(
        extract, f"page {rows.schema['page'].dataType.simpleString()}, main_text string")
    return found.select(*(F.col("page")[c].alias(c) for c in pages.columns if c != name), F.col("main_text").alias(name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
