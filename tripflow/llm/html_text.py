"""The main text of web pages.

A page becomes a tree of its block elements. Boosted trees judge each element by
how dense its text is, how much of it is links, the words of its class and id, its
depth and its siblings. The choice is then made for the whole tree at once: on the
way down from the root an element is outside the article, in it, or cut from it,
in that order only. So nothing is kept below an element that was cut.

The trees learn from the corpus itself. Pages that mark up their article and their
menus, headers and notices serve as examples; part of them are shown without these
marks, so that other pages can be judged by their text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.boosting import Forest, train
from tripflow.llm.hashing import slices

_ATTRIBUTES = r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+"
# Scripts and the like hold no tags: all up to their end tag is theirs.
_TAG = re.compile(
    rf"<(script|style|title|textarea)(?=[\s/>])(?:{_ATTRIBUTES}(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*>|\Z))|<!--.*?(?:-->|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|<[a-z!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
# Other elements whose content is never shown as text, or is part of a form.
_HIDDEN = set("noscript template svg math iframe object select button".split())
_HIDDEN_TAG = re.compile(rf"<(/?)({'|'.join(sorted(_HIDDEN))})(?=[\s/>])", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_CONTENT_TAGS, _OTHER_TAGS = {"article", "main"}, {"nav", "header", "footer", "aside", "dialog", "menu"}
_CONTENT_WORDS = set("article content entry main post story text".split())
_OTHER_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form header login masthead "
    "menu nav navbar navigation newsletter notice pagination popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe tags toolbar widget".split()
)
_HEADINGS = {f"h{k}" for k in range(1, 7)}
# Where one of these begins, a hidden element without an end tag is over.
_BLOCKS = _HEADINGS | set("address article aside blockquote body center details div dl figure footer form header hr main nav ol p pre section table ul".split())
# Elements that end when another of the group begins.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_MARKED, _LANDMARK = 0, 1  # the columns that say what the markup calls an element, and what it stands in
_CLOSED, _UNCLOSED = -1, -2  # stand for the element's number in what is hidden, by whether it has an end tag
OUTSIDE, INSIDE, CUT = range(3)
# What the markup calls an element: by its tag, or only by a word of its class, id or role.
_OTHER_BY_TAG, _OTHER_BY_NAME, _UNSAID, _ARTICLE_BY_NAME, _ARTICLE_BY_TAG = range(-2, 3)


def _mark(tag: str, attributes: str) -> int:
    """Above 0 for what the markup calls an article, below 0 for what it calls something else, 0 if it doesn't say."""
    if tag in ("html", "body"):  # their names speak of the layout
        return _UNSAID
    if tag in _OTHER_TAGS:
        return _OTHER_BY_TAG
    if tag == "form":  # some sites put the whole page in one
        return _OTHER_BY_NAME
    found = [set(_WORD.findall("".join(groups).lower())) for groups in _NAMES.findall(attributes)] if "=" in attributes else []
    if tag in _CONTENT_TAGS:  # a comment or a teaser can be an <article> too
        other = any(words & _OTHER_WORDS for words in found) and not any(words & _CONTENT_WORDS for words in found)
        return _ARTICLE_BY_NAME if other and tag != "main" else _ARTICLE_BY_TAG
    for words in found:
        if words & _OTHER_WORDS:
            return _OTHER_BY_NAME
        if words & _CONTENT_WORDS:
            return _ARTICLE_BY_NAME
    return _UNSAID


def _closed(source: str) -> set[int]:
    """Where the hidden elements begin that have an end tag before the next of their kind."""
    closed, begun = set(), {}
    for m in _HIDDEN_TAG.finditer(source):
        tag = m[2].lower()
        if not m[1]:
            begun[tag] = m.start()
        elif tag in begun:
            closed.add(begun.pop(tag))
    return closed


class Page:
    """The block elements of a page, in page order, and its text by element."""

    def __init__(self, source: str):
        self.parents, self.rows = [-1], [[0.0] * 12]
        self.texts: list[tuple[int, str]] = []
        self.prose = [0]  # the length of each element's own text outside links
        rows, parents, texts, prose = self.rows, self.parents, self.texts, self.prose
        stack, links, at, closed = [("", 0)], 0, 0, _closed(source)

        def say(text: str) -> None:
            if stack[-1][1] < 0:
                return
            if "&" in text:
                text = html.unescape(text)
            texts.append((stack[-1][1], text))
            size = len(text)
            rows[stack[-1][1]][3] += size
            if links:
                rows[stack[-1][1]][4] += size
            elif not text.isspace():
                prose[stack[-1][1]] += size

        for m in _TAG.finditer(source):
            if m.start() > at:
                say(source[at : m.start()])
            at = m.end()
            tag = m[3]
            if not tag:
                continue
            tag = tag.lower()
            if tag in _INLINE:
                if tag == "a":
                    links = 0 if m[2] else 1
                if stack[-1][1] >= 0:
                    rows[stack[-1][1]][5] += 1
                continue
            if stack[-1][1] == _UNCLOSED and not m[2] and tag in _BLOCKS:
                while stack[-1][1] < 0:
                    stack.pop()
            if m[2]:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == tag:
                        del stack[k:]
                        break
            if stack[-1][1] >= 0 and tag not in _HIDDEN:
                texts.append((stack[-1][1], " "))
            if m[2] or tag in _VOID:
                continue
            if stack[-1][1] < 0 or tag in _HIDDEN:
                if not m[4].endswith("/"):
                    stack.append((tag, stack[-1][1] if tag not in _HIDDEN else _CLOSED if m.start() in closed else _UNCLOSED))
                continue
            if stack[-1][0] == "p":  # a paragraph ends where another block begins
                stack.pop()
            elif tag in _CLOSES and stack[-1][0] in _CLOSES[tag]:
                stack.pop()
            parent = stack[-1][1]
            rows[parent][6] += 1
            prose.append(0)
            rows.append([_mark(tag, m[4]), 0.0, len(stack), 0.0, 0.0, 1.0, 0.0, rows[parent][6], tag == "p", tag in _HEADINGS, tag in ("ul", "ol", "li"), tag in ("div", "section")])
            parents.append(parent)
            stack.append((tag, len(parents) - 1))
        if at < len(source):
            say(source[at:])
        self._place()

    def _place(self) -> None:
        """Settles each element's mark and landmark, once it is known how much of the page it holds.

        A name such as "no-sidebar" on an element around the page says nothing of what is in it. So a name
        that speaks against an element doesn't count if it holds most of a page that has no <article> elsewhere,
        or nearly all of the article around it. An <article> counts within what is only named otherwise, and
        within a <nav> or the like if the page has none outside.
        """
        rows, parents, prose = self.rows, self.parents, self.prose.copy()
        articles = [int(row[_MARKED] == _ARTICLE_BY_TAG) for row in rows]
        for k in range(len(parents) - 1, 0, -1):
            prose[parents[k]] += prose[k]
            articles[parents[k]] += articles[k]
        places = [(_UNSAID, 0)]  # the mark that holds for each element, and the element it comes from
        for k in range(1, len(parents)):
            mark, (around, source) = rows[k][_MARKED], places[parents[k]]
            if mark == _OTHER_BY_NAME and around >= 0:
                holds_all = 10 * prose[k] > 9 * prose[source] if around else 2 * prose[k] > prose[0] and articles[k] == articles[0]
                mark = _UNSAID if holds_all else mark
            again = mark == _ARTICLE_BY_TAG and (around == _OTHER_BY_NAME or articles[source] == articles[0])
            places.append((mark, k) if mark and (around >= 0 or again) else (around, source))
            rows[k][_MARKED], rows[k][_LANDMARK] = (mark > 0) - (mark < 0), (places[k][0] > 0) - (places[k][0] < 0)

    def statistics(self) -> np.ndarray:
        """One row for each element; sums cover all that stands in it."""
        own = np.array(self.rows, float)
        sums = own[:, 3:6].copy()
        listed, parents = sums.tolist(), self.parents
        for k in range(len(parents) - 1, 0, -1):
            here, above = listed[k], listed[parents[k]]
            above[0] += here[0]
            above[1] += here[1]
            above[2] += here[2]
        sums, up = np.array(listed), np.maximum(parents, 0)
        size = sums[:, 0]
        return np.column_stack([own[:, :3], np.log1p(size), sums[:, 1] / np.maximum(size, 1), size / sums[:, 2].clip(1), size / max(size[0], 1), size / np.maximum(size[up], 1), own[up, 6], own[:, 7:]])

    def main_text(self, log_odds: np.ndarray) -> str:
        """The text of the elements in the article, by the best choice for the whole tree."""
        n, parents = len(self.parents), self.parents
        inside = log_odds.tolist()
        best = [[-x, x, -x] for x in inside]  # of each subtree, with its root outside, in the article, or cut
        for k in range(n - 1, 0, -1):
            here, above = best[k], best[parents[k]]
            above[0] += max(here[0], here[1])
            above[1] += max(here[1], here[2])
            above[2] += here[2]
        state = [OUTSIDE] * n
        state[0] = INSIDE if best[0][1] > best[0][0] else OUTSIDE
        for k in range(1, n):
            above, here = state[parents[k]], best[k]
            if above == OUTSIDE:
                state[k] = INSIDE if here[1] > here[0] else OUTSIDE
            elif above == INSIDE:
                state[k] = INSIDE if here[1] >= here[2] else CUT
            else:
                state[k] = CUT
        return " ".join("".join(text if state[k] == INSIDE else " " for k, text in self.texts).split())


def page_forest(pages: DataFrame, max_pages: int = 1000) -> Forest:
    """Trees trained on the elements of at most ``max_pages`` pages, picked by a hash of their ids.

    An element counts as part of the article if the innermost mark around it says so. For every
    third page the marks are left out of what the trees see.
    """
    order = F.xxhash64("page_id"), "page_id"
    pages = pages.select("page_id", "html").where("html IS NOT NULL")
    ids = pages.select("page_id").orderBy(*order).limit(max_pages)  # so that only pages of the sample move
    picked = pages.join(F.broadcast(ids), "page_id", "left_semi").orderBy(*order).limit(max_pages)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            for source in batch.column("html").to_pylist():
                rows = Page(source).statistics()
                yield pa.RecordBatch.from_arrays([pa.array(rows.tolist(), pa.list_(pa.float64()))], ["row"])

    pages_seen, rows, labels = 0, [], []
    for r in picked.mapInArrow(measure, "row array<double>").toLocalIterator():
        row = list(r.row)
        pages_seen += row[2] == 0  # each page begins with its root, at depth 0
        labels.append(float(row[_LANDMARK] > 0))
        if pages_seen % 3 == 0:
            row[_MARKED] = row[_LANDMARK] = 0.0
        rows.append(row)
    width = Page("").statistics().shape[1]
    return train(np.array(rows, float).reshape(-1, width), np.array(labels), trees=30, depth=4, rate=0.3)


def with_main_text(pages: DataFrame, forest: Forest) -> DataFrame:
    """Adds ``text``, the main text of ``html``: character references decoded, one space for any white space
    and between blocks. It is empty for a null or empty page and for one without an article. A column of
    that name is replaced."""
    pages = pages.drop("text")
    schema = pages.selectExpr("*", "'' AS text").schema

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 500_000):
            read = [Page(source or "") for source in batch.column("html").to_pylist()]
            rows = [page.statistics() for page in read]
            odds = np.split(forest.log_odds(np.concatenate(rows)), np.cumsum([len(x) for x in rows])[:-1])
            yield batch.append_column("text", pa.array([page.main_text(x) for page, x in zip(read, odds, strict=True)], pa.string()))

    return pages.mapInArrow(extract, schema)
