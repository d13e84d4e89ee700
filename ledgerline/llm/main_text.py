"""Extract a page's main text as its best-scoring contiguous region.

A page is read as a sequence of words and tags.  Words score positive and tags
negative.  Elements that mark page furniture (menus, adverts, reader comments
and the like) are left out and score nothing, so an article goes on after them
however long they are.  The contiguous region with the highest total, found in
one linear scan, holds the article.  If the region lies within an element that
is known to hold articles, all of that element's visible text is taken, so short
titles and closing lists stay however many tags they have.  The scores come from
labelled pages: how often a tag, or a word below an element of some name or
class, belongs to main text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.labelled_pages import PAGES
from ledgerline.llm.storage import table

#: A comment, an element whose content is no text, a tag, or a run of text.
#: Unclosed ones reach to the page's end.
PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|title|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
MARKS = re.compile(r"""\b(?P<kind>class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Where a class name is made of several words.
SEAM = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")
#: Class names with these words tell what lies inside an element or is missing from it.
NOT_ITSELF = frozenset("has is no not with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr img br input".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that an opening tag of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
SPACE = re.compile(r"[\s\x1c-\x1f]+")
#: Least cost of a tag, so that of two equal regions the shorter one wins.
LEAST_TAG_COST = 0.01


def _marks(tag: str, attributes: str) -> dict[str, list[str]]:
    """An element's class, id and role words, each with the parts it is made of.

    An id is a name of its own, so it has no parts; a heading's id repeats its text.
    """
    marks = {}
    for found in MARKS.finditer(attributes):
        kind = found["kind"].lower()
        if kind == "id" and tag in HEADINGS:
            continue
        for word in (found[2] or found[3] or found[4] or "").split():
            parts = [part.lower() for part in SEAM.split(word)] if kind == "class" else []
            marks["." + word.lower()] = [] if NOT_ITSELF & set(parts) else ["." + part for part in parts]
    return marks


class PageWeights:
    """Scores learned from labelled pages.

    ``element[name]`` is the log-odds that a word below an element of that name
    is main text; ``tag_cost[tag]`` is what a tag costs, higher for tags seen
    outside main text.
    """

    def __init__(self, pages: Iterable[list[tuple[str, bool]]] = PAGES):
        words: dict[bool, Counter] = {True: Counter(), False: Counter()}
        tags: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for page in pages:
            for piece, is_main in page:
                open_names: Counter = Counter()
                for found in PIECE.finditer(piece):
                    if found["tag"]:
                        tags[is_main][found["tag"].lower()] += 1
                        if not found["close"]:
                            tag = found["tag"].lower()
                            open_names.update({tag, *_marks(tag, found["attributes"])})
                    elif found["text"]:
                        for name in open_names:
                            words[is_main][name] += len(found["text"].split())

        def log_odds(counts: dict[bool, Counter], name: str) -> float:
            return math.log((counts[True][name] + 0.5) / (counts[False][name] + 0.5))

        self.element = {name: log_odds(words, name) for name in words[True] | words[False]}
        self.tag_cost = {
            name: max(LEAST_TAG_COST, -log_odds(tags, name) / 4) for name in tags[True] | tags[False]
        }

    def is_furniture(self, tag: str, attributes: str, in_article: bool) -> bool:
        """Whether an element's words lie outside the main text.

        Tags that both kinds of text use (div, p, ul, a) decide nothing; an
        article's own header holds its title.
        """
        if tag in ("body", "html", "article", "main"):
            return False
        if tag == "header" and in_article:
            return False
        own = {"nav", "header", "footer", "aside", "form", "button", "select", "input", "label", "option", "dialog"}
        if tag in own and self.element.get(tag, -1) < 0:
            return True
        marks = self._scores(tag, attributes)
        return bool(marks) and min(marks) < 0 and sum(marks) < 0

    def _scores(self, tag: str, attributes: str) -> list[float]:
        """Scores of an element's known marks; one not known itself has that of its
        worst known part, as the comments below an article are no article."""
        scores = []
        for name, parts in _marks(tag, attributes).items():
            known = [name] if name in self.element else [part for part in parts if part in self.element]
            if known:
                scores.append(min(self.element[part] for part in known))
        return scores

    def holds_article(self, tag: str, attributes: str) -> bool:
        """Whether an element that is no furniture is known to hold main text as a whole."""
        return tag in ("article", "main") or tag in ("div", "section") and sum(self._scores(tag, attributes)) > 0


def main_text(page: str | None, weights: PageWeights) -> str:
    """The main text of one page; '' for a null or empty page.

    Blocks keep their page order, one per line; white space within a block is
    one space.
    """
    blocks: list[list] = []  # [text, score of the words, cost of the tags before]
    current: list[str] = []
    stack: list[tuple[str, bool]] = []
    hidden = 0  # open furniture elements
    articles = 0
    cost = 0.0
    holders: list[list] = []  # elements known to hold articles: [enclosing one, first block, end]
    holder = -1  # the innermost open one

    def close_block() -> None:
        nonlocal cost
        text = SPACE.sub(" ", html.unescape("".join(current))).strip() if current else ""
        if text and not hidden:
            blocks.append([text, text.count(" ") + 1, cost, holder])
            cost = 0.0
        current.clear()

    for found in PIECE.finditer(page or ""):
        text, tag = found["text"], found["tag"]
        if text is not None:
            current.append(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        is_furniture = not found["close"] and weights.is_furniture(tag, found["attributes"], articles > 0)
        if not hidden and not is_furniture:
            cost += weights.tag_cost.get(tag, LEAST_TAG_COST)
        if tag == "br":
            current.append(" ")
            continue
        if found["close"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if tag not in INLINE or depth is not None and stack[depth][1]:
                close_block()
            if depth is not None and tag in INLINE and any(name not in INLINE for name, *_ in stack[depth + 1 :]):
                continue  # a stray inline end tag closes no block
            if depth is not None:
                for name, was_furniture, is_holder in stack[depth:]:
                    hidden -= was_furniture
                    articles -= name in ("article", "main")
                    if is_holder:
                        holders[holder][2] = len(blocks)
                        holder = holders[holder][0]
                del stack[depth:]
            continue
        if tag not in INLINE or is_furniture:
            close_block()
        if tag in VOID or found["attributes"].endswith("/") and tag not in INLINE:
            continue
        if tag in SELF_CLOSING and stack and stack[-1][0] == tag:
            hidden -= stack.pop()[1]
        is_holder = not is_furniture and weights.holds_article(tag, found["attributes"])
        if is_holder:
            holders.append([holder, len(blocks), None])
            holder = len(holders) - 1
        stack.append((tag, is_furniture, is_holder))
        hidden += is_furniture
        articles += tag in ("article", "main")
    close_block()

    best = running = 0.0
    start = first = last = 0
    for i, (_, score, before, _) in enumerate(blocks):
        running -= before
        if running <= 0:
            running, start = 0.0, i
        running += score
        if running > best:
            best, first, last = running, start, i + 1
    around = blocks[first][3] if blocks else -1
    while around >= 0:
        around, begin, end = holders[around]
        if end is None or end >= last:
            first, last = begin, len(blocks) if end is None else end
            break
    return "\n".join(block[0] for block in blocks[first:last])


def extract_main_text(pages: DataFrame, labelled: list[list[tuple[str, bool]]] | None = None) -> DataFrame:
    """Main text per page: ``page_id``, ``url``, ``text``, ``n_chars``.

    Null, empty and tag-only pages give an empty text.  Rows keep their number
    and order within a partition; other columns are ignored.
    """
    weights = PageWeights(labelled or PAGES)

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, weights) for page in batch], dtype=object)

    text = F.pandas_udf(extract, "string")(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the folder."""
    return extract_main_text(table(spark, folder, "pages"))
