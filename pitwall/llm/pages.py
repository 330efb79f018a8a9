"""Extract the main text of web pages by tag-path ratios.

A page is cut into blocks of text. Blocks with the same path of tags from the root belong
together: per path, the mean length of text outside links and the mean number of
punctuation marks are taken, smoothed over neighbouring paths, and multiplied. Paths well below the best are
not prose. The deepest element that holds all prose is the article, and all its blocks are
its text, but for parts that their tag or name marks as something else (menus, adverts,
comments, forms). A name doesn't count on an element that holds most of the page's text. Work is per page, without a shuffle.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Attributes as browsers read them: a quote opens a value only right after "=", and any other value ends at white space.
_VALUE = r"""\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^=>]++|={_VALUE})*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(rf"(?<![^\s\"'/])(?:class|id|role)\s*=({_VALUE})", re.IGNORECASE)
_MARKS = re.compile(r"[.,;:!?…。，、]")

#: Tags that stand inside a block of text, and those that never hold anything.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rp rt s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
#: What a new tag of this kind closes, as its end tag may be left out.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
           "td": ("td", "th"), "th": ("td", "th"), "option": ("option",), "body": ("head",)}
#: Tags, and words in class, id or role, of parts that are not the article.
_OTHER_TAGS = frozenset("head nav footer aside form button select dialog menu".split())
#: Tags that hold the article whatever their names say.
_WHOLE_TAGS = frozenset("html body main article".split())
_OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent copyright disqus footer login masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promoted promotion recommended related replies search share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())


#: Words that only say how a part is built. Within the article, a name made of these and at least one of the
#: words above marks another part; "share-results" or "related-work" is a section.
_PLAIN_NAMES = frozenset(
    "area articles bar block body bottom box button buttons col column container content form group inner item items "
    "left link links list main outer panel post posts right row section slot tools top unit wrap wrapper".split())


def _named_other(tag: str, rest: str, in_article: bool) -> bool:
    """Whether class, id or role name the element as something else than the article."""
    if tag in _WHOLE_TAGS or "=" not in rest:
        return False
    for names in _NAMES.finditer(rest):
        for name in names[1].strip("\"' \t\r\n").split():
            words = {w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) if w}
            if words & _OTHER_NAMES and (not in_article or words <= _OTHER_NAMES | _PLAIN_NAMES):
                return True
    return False


@dataclass
class _Paths:
    """Paths of tags from the root, each numbered after the path it goes on from. 0 is the empty path."""

    numbers: dict[tuple[int, str], int] = field(default_factory=dict)
    parents: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: [""])
    depths: list[int] = field(default_factory=lambda: [0])

    def below(self, parent: int, tag: str) -> int:
        number = self.numbers.setdefault((parent, tag), len(self.parents))
        if number == len(self.parents):
            self.parents.append(parent)
            self.tags.append(tag)
            self.depths.append(self.depths[parent] + 1)
        return number


class _Open(NamedTuple):
    tag: str
    path: int
    other: bool                 # in another part of the page by its tag
    named: int                  # the innermost element around it that is one by name; 0: none
    in_article: bool


def page_blocks(page: str, paths: _Paths, most: float = 0.7) -> list[tuple[int, str, int]]:
    """Path, text and characters within links of each block that may belong to the article.

    An element named as another part of the page is one only if it holds less than the share
    ``most`` of the text outside links. The time is in proportion to the page's length.
    """
    blocks, pieces, linked, in_link = [], [], 0, False
    stack = [_Open("", 0, False, 0, False)]
    opened: Counter[str] = Counter()
    around = [0]                                       # of each named element, the named one around it

    def end_block() -> None:
        nonlocal pieces, linked
        if pieces and (text := " ".join("".join(pieces).split())):
            blocks.append((stack[-1].path, text, linked, stack[-1].named))
        pieces, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].other:
            pieces.append(html.unescape(text))
            linked += in_link * len(text)

    at = 0
    for found in _MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag in _INLINE:
            in_link = not found["close"] if tag == "a" else in_link
        elif tag in _EMPTY:
            pieces.append(" ")
        elif tag:
            end_block()
            if found["close"]:
                while opened[tag]:
                    opened[last := stack.pop().tag] -= 1
                    if last == tag:
                        break
            else:
                while stack[-1].tag == "p" or stack[-1].tag in _CLOSES.get(tag, ()):
                    opened[stack.pop().tag] -= 1
                _, path, other, named, in_article = stack[-1]
                other = other or tag in _OTHER_TAGS or tag == "header" and not in_article
                if not other and _named_other(tag, found["rest"], in_article):
                    around.append(named)
                    named = len(around) - 1
                stack.append(_Open(tag, paths.below(path, tag), other, named, in_article or tag in ("article", "main")))
                opened[tag] += 1
    add(page[at:])
    end_block()
    held = [0] * len(around)                           # text in each named element; first, in all
    for _, text, links, named in blocks:
        held[named] += max(len(text) - links, 0)
    for named in range(len(around) - 1, 0, -1):
        held[around[named]] += held[named]
    # The innermost element holds least, so it decides for those around it.
    return [(path, text, links) for path, text, links, named in blocks if not named or held[named] >= most * held[0]]


def main_text(page: str, least: float = 0.1) -> str:
    """The article's blocks, joined by line ends; empty if there is none.

    Paths whose ratio is under ``least`` of the best aren't prose; the article is the deepest
    element that holds all of it.
    """
    blocks = page_blocks(page, paths := _Paths())
    if not blocks:
        return ""
    totals = defaultdict(lambda: np.zeros(3))
    for path, text, linked in blocks:
        totals[path] += (1, max(len(text) - linked, 0), len(_MARKS.findall(text)))
    number, length, marks = np.array(list(totals.values())).T
    smooth = lambda x: np.convolve(np.pad(x, 1, mode="edge"), [0.2, 0.6, 0.2], mode="valid")
    ratio = smooth(length / number) * smooth(1 + marks / number)
    prose = [path for path, keep in zip(totals, ratio >= least * ratio.max()) if keep]

    held = [0] * len(paths.parents)                    # prose paths at or below each path
    for path in prose:
        held[path] += 1
    for path in range(len(held) - 1, 0, -1):
        held[paths.parents[path]] += held[path]
    root, deepest = 0, min(paths.depths[path] for path in prose) - 1
    for path in range(1, len(held)):                   # those that hold all prose lie on one line, outermost first
        if held[path] == len(prose) and paths.depths[path] <= deepest and paths.tags[root] not in ("article", "main"):
            root = path
    whole = paths.tags[root] not in ("", "html", "body")
    # Otherwise the page has no element of its own for the article: its parts that hold prose are it.
    branch = {root: root}
    for path in range(root + 1, len(held)):
        if (parent := paths.parents[path]) in branch:
            branch[path] = path if parent == root else branch[parent]
    return "\n".join(text for path, text, _ in blocks
                     if path in branch and (whole or held[branch[path]]))


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``out_col``; null pages have an empty one."""
    @F.arrow_udf("string")
    def extract(values: pa.Array) -> pa.Array:
        return pa.array([main_text(v.as_py() or "") for v in values], pa.string())

    return pages.withColumn(out_col, extract(F.col(html_col)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its number of code points."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
