"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered the more of them stand in
links. Elements that are never part of an article (menus, forms, notices, comments and so
on) are taken out first. The element whose children's densities sum to the most holds the
text. The least density on the way from it up to the body is the threshold that an
enclosing element's other parts must reach to be text as well; headings are exempt, as
the title often stands beside the text.

A page is read in one pass into flat lists; neither its size nor the depth of its nesting
matters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.llm import common

#: A comment, an element whose content is no markup, a tag, text, or a stray sign.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select|object|video|audio|canvas)\b"
    r"(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+|[^>]*)>"
    r"|<[!?/][^>]*>|(?P<text>[^<]+|<)", re.I | re.S)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody "
    "tfoot thead tr ul".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6", "hgroup"))
#: What an opening tag closes, and the elements within which it looks for it.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
          "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"tbody"}, {"table"})}
P_SCOPE = frozenset(("table", "td", "th", "button", "caption"))

#: Elements, roles and names in a class or id that mark parts which are not the article. A name marks
#: one only if all of its words do or say nothing: "ad-box" does, "ad-hoc" and "has-sidebar" do not.
NOISE_TAGS = frozenset("nav footer aside form button dialog menu search fieldset label".split())
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar aside menu nav navbar "
    "navigation breadcrumb breadcrumbs pagination pager footer header masthead cookie cookies consent gdpr notice popup modal "
    "overlay newsletter subscribe subscription signup login share sharing social related recommended recommendations toolbar "
    "widget widgets skip search".split())
COMMENT_WORDS = frozenset("comment comments disqus respond replies".split())
PLAIN_WORDS = frozenset(
    "area articles bar block bottom box buttons container content div form global group icons inner left link links list "
    "main page panel posts primary right secondary section site slot small stories thread to top unit user wrap wrapper".split())


class Page:
    """Elements of a page in the order they open, with their text pieces and block ends."""

    def __init__(self, html: str):
        self.tags, self.parents, self.noise, self.ends = ["body"], [0], [False], [0]
        self.pieces: list[tuple[int, str | None]] = []
        open_at = [0]

        def close(tags: frozenset | set, scope: frozenset | set) -> None:
            for depth in range(len(open_at) - 1, 0, -1):
                if self.tags[open_at[depth]] in tags:
                    leave(depth)
                    return
                if self.tags[open_at[depth]] in scope:
                    return

        def leave(depth: int) -> None:
            for at in open_at[depth:]:
                self.ends[at] = len(self.tags)
                if self.tags[at] in BLOCK:
                    self.pieces.append((self.parents[at], None))
            del open_at[depth:]

        for token in TOKEN.finditer(html):
            if text := token["text"]:
                self.pieces.append((open_at[-1], text))
                continue
            if not token["tag"]:
                continue
            tag = token["tag"].lower()
            if tag in ("html", "head", "body"):
                continue
            if tag in VOID:
                self.pieces.append((open_at[-1], None if tag == "hr" else " "))
            elif token["end"]:
                close({tag}, set() if tag in BLOCK else BLOCK - {"p"})
            else:
                if tag in BLOCK:
                    close({"p"}, P_SCOPE)
                if tag in CLOSES:
                    close(*CLOSES[tag])
                parent = open_at[-1]
                open_at.append(len(self.tags))
                self.tags.append(tag)
                self.parents.append(parent)
                self.noise.append(self._is_noise(tag, token["more"]))
                self.ends.append(0)
                self.pieces.append((parent if tag in BLOCK else open_at[-1], None if tag in BLOCK else " " if tag in ("td", "th") else ""))
        leave(0)

    @staticmethod
    def _is_noise(tag: str, more: str) -> int:
        """2: certainly not the article. 1: not unless the article lies within."""
        if tag in NOISE_TAGS:
            return 2 if tag in ("nav", "footer") else 1
        level = 1 if tag == "header" else 0
        if more and "=" in more and tag not in ("article", "main"):
            for name, *values in NAMED.findall(more):
                value = "".join(values)
                for words in (set(map(str.lower, PART.findall(part))) for part in value.split()):
                    marks = words - PLAIN_WORDS
                    if marks and marks <= COMMENT_WORDS:
                        return 2
                    if marks and name.lower() != "role" and marks <= NOISE_WORDS | COMMENT_WORDS:
                        level = 1
                if name.lower() == "role" and value.lower() in NOISE_ROLES:
                    level = 1
        return level

    def dropped(self) -> list[bool]:
        """For each element whether it is, or lies in, a part that is not the article."""
        holds = [tag in ("article", "main", "h1") for tag in self.tags]
        plain, linked = [0] * len(self.tags), [tag == "a" for tag in self.tags]
        for at in range(1, len(self.tags)):
            linked[at] |= linked[self.parents[at]]
        for at, text in self.pieces:
            plain[at] += len(text.strip()) if text and not linked[at] else 0
        for at in range(len(self.tags) - 1, 0, -1):
            holds[self.parents[at]] |= holds[at]
            plain[self.parents[at]] += plain[at]
        # What holds most of the page's text is no side matter, whatever its name.
        holds = [h or 2 * n > plain[0] for h, n in zip(holds, plain)]
        out = [False] * len(self.tags)
        for at in range(1, len(self.tags)):
            out[at] = out[self.parents[at]] or self.noise[at] == 2 or self.noise[at] == 1 and not holds[at]
        return out


def densities(page: Page, dropped: list[bool]) -> list[float]:
    """The composite text density of each element."""
    n = len(page.tags)
    chars, linked, tags, links = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for at in range(1, n):
        in_link[at] = in_link[page.parents[at]] or page.tags[at] == "a"
    for at, text in page.pieces:
        if text and not dropped[at]:
            size = len(text.strip())
            chars[at] += size
            linked[at] += size * in_link[at]
    for at in range(n - 1, 0, -1):
        if not dropped[at]:
            up = page.parents[at]
            chars[up] += chars[at]
            linked[up] += linked[at]
            tags[up] += tags[at] + 1
            links[up] += links[at] + (page.tags[at] == "a")
    share = linked[0] / max(chars[0], 1)
    out = []
    for c, lc, t, lt in zip(chars, linked, tags, links):
        t, plain = max(t, 1), max(c - lc, 1)
        if not c:
            out.append(0.0)
            continue
        base = log(c / plain * lc + share * c + e)
        out.append(c / t * max(log(c * t / (max(lc, 1) * max(lt, 1))), 0.0) / max(log(base), 0.01) if base > 1.01 else float(c) / t)
    return out


def article(page: Page, dropped: list[bool]) -> list[bool]:
    """For each element whether its own text belongs to the article."""
    n, density = len(page.tags), densities(page, dropped)
    sums = [0.0] * n
    for at in range(1, n):
        sums[page.parents[at]] += density[at]
    best = max(range(n), key=sums.__getitem__)
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    threshold = min(density[at] for at in path)
    # An element that says it is the article is taken whole.
    whole = next((at for at in reversed(path) if page.tags[at] in ("article", "main")), best)
    taken = [False] * n
    taken[whole:max(page.ends[whole], whole + 1)] = [True] * (max(page.ends[whole], whole + 1) - whole)
    for at in path[path.index(whole) + 1:]:
        taken[at] = True
    for at in range(1, n):
        up = page.parents[at]
        if not taken[at] and up in path and taken[up] and not (whole <= up < page.ends[whole]):
            if page.tags[at] in HEADINGS or density[at] >= threshold and page.tags[whole] not in ("article", "main"):
                taken[at:page.ends[at]] = [True] * (page.ends[at] - at)
    return taken


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, with an empty line between them.

    White space within a block is one space. A page without text gives an empty string.
    """
    page = Page(html)
    dropped = page.dropped()
    taken = article(page, dropped)
    blocks, block = [], []
    for at, text in [*page.pieces, (0, None)]:
        if text is None:
            if words := " ".join(unescape("".join(block)).split()):
                blocks.append(words)
            block = []
        elif taken[at] and not dropped[at]:
            block.append(text)
    return "\n\n".join(blocks)


def extract(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for every page; NULL html counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(html.as_py()) for html in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html")).mapInArrow(
        run, "page_id bigint, url string, text string, n_chars bigint")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(common.read(spark, tables_dir, "pages"))
