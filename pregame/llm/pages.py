"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. Each block has a cost for either label, content or
boilerplate: a high one where the markup tells (an article, a menu, an advert's class), else
the log-odds of a naive Bayes classifier on the block's length, links and ending. Blocks
next to each other, and successive blocks of one element, pay for different labels, the more
the closer they are in the document tree. The cheapest labelling is the minimum cut.

Words in a class, id or role are less certain than elements: "sidebar" may name a menu or the
frame around an article and its menu. An article below such a word is content if the page has
no longer one elsewhere, and if the words leave nothing of a page, its text outvotes them.

The classifier learns from blocks that the markup tells about, on a bounded sample of pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.llm.common import table
from pregame.llm.mincut import labels

#: Elements whose text is never shown as text.
HIDDEN = "script|style|title|textarea|noscript|template|iframe|svg|select|button|object|canvas|datalist"
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>"""
    rf"|<({HIDDEN})(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements that do not end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Blocks whose end tag is often missing; they hold text and no other blocks of the page's structure.
LOOSE = set("p li dt dd h1 h2 h3 h4 h5 h6 pre blockquote tr td th thead tbody tfoot option hr br input meta link html body head".split())
CONTENT_ELEMENTS = {"article", "main"}
OTHER_ELEMENTS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: Words in class, id and role that mark what is not main text.
OTHER_WORDS = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog disqus footer form gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted recommended related share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)

#: Cost of labelling a block against its markup, and of different labels for neighbours.
MARKUP_COST, NEIGHBOUR_COST = 8.0, 1.5
#: Cost of taking a block for content against a word, on a page that the words would empty.
WORD_COST = 1.0
#: Pseudo-counts (boilerplate, content) of the classifier, for features that the sample lacks.
PRIOR = {"links:2": (4, 1), "links:0": (1, 2), "length:0": (3, 1), "length:1": (2, 1), "length:4": (1, 4), "length:5": (1, 4)}


@dataclass
class Block:
    """Text between two block boundaries and where it stands in the document tree.

    ``named`` is the number of the innermost element around it that only a word marks as
    boilerplate, or 0 if there is none or an element decides.
    """

    path: tuple[int, ...]
    marked: bool | None
    named: int
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    def features(self) -> tuple[str, ...]:
        share = self.linked / max(1, sum(map(len, self.parts)))
        return (
            f"links:{0 if share < 0.2 else 1 if share < 0.7 else 2}",
            f"length:{min(5, len(self.text).bit_length() // 2)}",
            f"end:{self.text[-1:] in tuple('.!?:;…。')}",
            f"heading:{self.heading}",
        )


def blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page, in order."""
    found: list[Block] = []
    open_elements: list[tuple[str, int, bool | None, int]] = []
    number, links, at, block = 0, 0, 0, None

    def add(text: str) -> None:
        nonlocal block
        if text:
            if block is None:
                marked, named = open_elements[-1][2:] if open_elements else (None, 0)
                block = Block(tuple(e[1] for e in open_elements), marked, named, heading)
                found.append(block)
            text = html.unescape(text)
            block.parts.append(text)
            block.linked += len(text) * (links > 0)

    heading = False
    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        closes = bool(token[2] or token[5])
        if tag == "a":
            links = max(0, links - 1) if closes else links + 1
        elif tag == "br":
            add(" ")
        elif tag and tag not in INLINE:
            block = None
            heading = tag[0] == "h" and tag[1:].isdigit() and not closes
            if tag in LOOSE:
                links = 0
            elif closes:
                for i in range(len(open_elements) - 1, -1, -1):
                    if open_elements[i][0] == tag:
                        del open_elements[i:]
                        break
            elif not (token[4] or token[7] or "").endswith("/"):
                number += 1
                words = {w for m in NAMES.findall(token[4] or token[7] or "") for w in re.split(r"[^a-z]+", "".join(m).lower())}
                above, named = open_elements[-1][2:] if open_elements else (None, 0)
                if above is False and not named:
                    # What stands inside a menu or an advert stays boilerplate, whatever its elements are called.
                    marked = False
                elif tag in OTHER_ELEMENTS and tag != "form" and not (tag == "header" and above):
                    # An article's own header holds its title.
                    marked, named = False, 0
                elif tag == "main":
                    marked, named = True, 0
                elif tag == "form" or not words.isdisjoint(OTHER_WORDS):
                    # Some sites put whole pages into one form.
                    marked, named = False, number
                else:
                    marked = True if tag in CONTENT_ELEMENTS else above
                open_elements.append((tag, number, marked, named))
    add(page[at:])
    for one in found:
        one.text = " ".join("".join(one.parts).split())
    found = [one for one in found if one.text]
    sizes: Counter[int] = Counter()
    for one in found:
        if one.marked:
            sizes[one.named] += len(one.text)
    for one in found:
        # Shorter articles below a word are teasers of other pages.
        if one.marked and one.named and sizes[one.named] < max(sizes.values()):
            one.marked = False
    return found


def _edges(page: list[Block]) -> Iterator[tuple[int, int, float]]:
    latest: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(page):
        if i:
            before = page[i - 1].path
            shared = next((k for k, (a, b) in enumerate(zip(before, block.path, strict=False)) if a != b), min(len(before), len(block.path)))
            yield i - 1, i, NEIGHBOUR_COST / (1 + len(before) + len(block.path) - 2 * shared)
        if latest.get(block.path, i - 1) != i - 1:
            yield latest[block.path], i, NEIGHBOUR_COST / 2
        latest[block.path] = i


class Classifier:
    """Naive Bayes over block features; ``counts`` has (boilerplate, content) of each."""

    def __init__(self, counts: dict[str, tuple[int, int]]):
        self.odds = {}
        kinds = {f.split(":")[0] for f in counts}
        totals = {k: [sum(n[i] for f, n in counts.items() if f.startswith(k + ":")) for i in (0, 1)] for k in kinds}
        for feature in counts.keys() | PRIOR.keys():
            n, prior, total = counts.get(feature, (0, 0)), PRIOR.get(feature, (1, 1)), totals.get(feature.split(":")[0], (0, 0))
            self.odds[feature] = math.log((n[1] + prior[1]) / (total[1] + 6)) - math.log((n[0] + prior[0]) / (total[0] + 6))

    def cost(self, block: Block, doubt_words: bool = False) -> float:
        doubted = doubt_words and block.named > 0
        if block.marked is not None and not doubted:
            return MARKUP_COST if block.marked else -MARKUP_COST
        return max(-3.0, min(3.0, sum(self.odds.get(f, 0.0) for f in block.features()))) - WORD_COST * doubted


def main_text(page: str | None, classifier: Classifier) -> str:
    """The content blocks of a page, one a line; empty for null or a page without any."""
    found = blocks(page or "")
    edges = list(_edges(found))
    kept = labels([classifier.cost(b) for b in found], edges)
    if not any(kept) and any(b.named for b in found):
        kept = labels([classifier.cost(b, doubt_words=True) for b in found], edges)
    return "\n".join(b.text for b, keep in zip(found, kept, strict=True) if keep)


def train(pages: DataFrame, sample: int = 1000) -> Classifier:
    """Count the features of blocks that the markup labels, on about ``sample`` pages (page_id, html)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter((f, b.marked) for page in batch["html"] for b in blocks(page or "") if b.marked is not None for f in b.features())
            yield pd.DataFrame([(f, content, n) for (f, content), n in seen.items()], columns=["feature", "content", "n"])

    share = sample / max(sample, pages.count())
    drawn = pages.select("page_id", "html").where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counted = drawn.mapInPandas(count, "feature string, content boolean, n long").groupBy("feature")
    by_label = counted.agg(*[F.coalesce(F.sum(F.when(F.col("content") == label, F.col("n"))), F.lit(0)) for label in (False, True)])
    return Classifier({feature: (other, content) for feature, other, content in by_label.collect()})


def extracted(classifier: Classifier, page: Column) -> Column:
    """The main text of an html column."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, classifier) for p in pages], pages.index, object)

    return text(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages")
    found = pages.select("page_id", "url", extracted(train(pages), F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
