"""Main text of web pages by the distribution of text over lines.

A page becomes a list of lines, one per block of its markup. Lines of menus, page headers, footers,
sidebars, notices, adverts, forms and reader comments count as empty, unless the element so marked
holds the article or most of the page's text; link text does not count.
Text lengths are summed over a sliding window of lines. Where the sum surges the main text begins,
where it dives to nothing it ends, and the lines between are kept whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.llm.columns import add_columns

# Content that is never text of the page: comments, declarations and elements read as raw text.
_RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                  r"|<[!?][^>]*>", re.S | re.I)
# A quote opens a value only after an equals sign; possessive, so a tag that never ends is given up at once.
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)((?:[^>\"'=]|=\s*(?:\"[^\"]*\"|'[^']*')|[\"'=])*+)>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol option p pre section summary "
                   "table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements and words in class, id or role that mark page furniture.
FURNITURE = frozenset("nav footer aside form button dialog menu".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr menu nav navbar navigation newsletter notice notices "
    "pagination popup promo promotion related replies search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
MAIN = frozenset(["article", "main"])
WINDOW, SURGE = 3, 80

# Start tags that end an open element without its end tag: the elements ended, and those that shield them.
_CELLS = frozenset("table td th caption".split())
_LISTS = BLOCKS - {"address", "div", "p"}
_ENDS = {tag: (("p",), _CELLS | {"button"}) for tag in BLOCKS - set("body head html legend option tbody td tfoot th thead tr".split())}
_ENDS |= {"li": (("li", "p"), _LISTS - {"li"}), "dt": (("dt", "dd", "p"), _LISTS - {"dt", "dd"}), "dd": (("dt", "dd", "p"), _LISTS - {"dt", "dd"}),
          "td": (("td", "th"), {"table"}), "th": (("td", "th"), {"table"}), "tr": (("tr",), {"table"}), "option": (("option",), {"select"}),
          "body": (("head",), ()), "a": (("a",), _CELLS), "button": (("button",), _CELLS)}
_ENDS |= {tag: (("thead", "tbody", "tfoot"), {"table"}) for tag in ("thead", "tbody", "tfoot")}


def _name_words(attributes: str) -> set[str]:
    return {word for found in _NAMES.findall(attributes) for word in re.split(r"[^a-z]+", "".join(found).lower())}


def _is_furniture(tag: str, words: set[str], in_main: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not in_main:
        return True
    if tag in ("html", "body") or tag in MAIN and not in_main:
        return False
    return not words.isdisjoint(FURNITURE_WORDS)


class _Elements:
    """Where the elements of a page end, by the number of the tag that ends them, and which are furniture."""

    def __init__(self, html: str, tags: list[re.Match]):
        self.ends: dict[int, int] = {}
        self._stack: list[tuple[int, str]] = []
        self._open: defaultdict[str, list[int]] = defaultdict(list)  # places on the stack
        self._blocks: list[int] = []
        marked: dict[int, set[str]] = {}
        mains: dict[int, bool] = {}  # whether the name of an article or main element marks it as furniture
        self._sums = [0]  # characters outside links before each tag
        at = 0
        for i, m in enumerate(tags):
            text = 0 if self._open["a"] else len(html[at:m.start()].strip())
            self._sums.append(self._sums[-1] + text)
            at = m.end()
            tag = m[2].lower()
            if m[1]:
                self._end_tag(tag, i)
                continue
            self._end_implied(tag, i)
            if tag in VOID:
                continue
            words = _name_words(m[3]) if m[3] else set()
            in_main = bool(self._open["article"] or self._open["main"])
            if _is_furniture(tag, words, in_main):
                marked[i] = words
            if tag in MAIN:
                mains[i] = not words.isdisjoint(FURNITURE_WORDS)
            if m[3].endswith("/") and m[3][-2:-1] in "\"' \n":  # else the slash belongs to a value
                self.ends[i] = i
                continue
            self._open[tag].append(len(self._stack))
            if tag in BLOCKS:
                self._blocks.append(len(self._stack))
            self._stack.append((i, tag))
        self._sums.append(self._sums[-1] + len(html[at:].strip()))
        self._cut(0, len(tags))
        principal = self._principal(tags, mains)
        self.furniture = {i for i, words in marked.items() if not self._holds_text(i, words, principal)}

    def _cut(self, place: int, i: int) -> None:
        """End all elements from a place on the stack on."""
        while len(self._stack) > place:
            start, tag = self._stack.pop()
            if start not in self.ends:
                self.ends[start] = i
                self._open[tag].pop()
            if tag in BLOCKS:
                self._blocks.pop()

    def _last(self, tags: Iterable[str]) -> int:
        return max((self._open[t][-1] for t in tags if self._open[t]), default=-1)

    def _end_implied(self, tag: str, i: int) -> None:
        ended, shields = _ENDS.get(tag, ((), ()))
        for other in ended:
            if self._open[other] and self._open[other][-1] > self._last(shields):
                if other == "a":
                    self._end_tag(other, i)
                else:
                    self._cut(self._open[other][-1], i)

    def _end_tag(self, tag: str, i: int) -> None:
        if not self._open[tag]:
            return
        place = self._open[tag][-1]
        if tag in BLOCKS:
            if place >= self._last(("table",) if tag in _CELLS or tag in ("tr", "tbody", "thead", "tfoot") else _CELLS):
                self._cut(place, i)
        elif self._blocks and self._blocks[-1] > place:
            # Blocks inside of an inline element stay open when it ends.
            self.ends[self._stack[place][0]] = i
            self._open[tag].pop()
        else:
            self._cut(place, i)

    def _size(self, i: int) -> int:
        return self._sums[self.ends[i] + 1] - self._sums[i + 1]

    def _principal(self, tags: list[re.Match], mains: dict[int, bool]) -> list[int]:
        """Main elements, and articles that are no mere teasers or comments beside a longer one."""
        order = sorted(mains)
        inner = [i for i, after in zip(order, [*order[1:], len(tags)]) if after >= self.ends[i]]
        inner = [i for i in inner if not mains[i]] or inner
        longest = max(map(self._size, inner), default=0)
        own = set(inner)
        return [i for i in order if tags[i][2].lower() == "main" or i in own and 2 * self._size(i) >= longest]

    def _holds_text(self, i: int, words: set[str], principal: list[int]) -> bool:
        """Whether an element marked as furniture is rather a wrapper of the page's text."""
        inside = bisect_left(principal, i + 1)
        if inside < len(principal) and principal[inside] < self.ends[i]:
            return True
        if 2 * self._size(i) <= self._sums[-1]:
            return False
        around = [p for p in principal if p < i < self.ends[p]]
        return len(around) == len([p for p in principal if p != i]) and not (around and words & COMMENT_WORDS)


def page_lines(html: str) -> list[tuple[str, int, bool]]:
    """(text, characters outside links, inside an article or main element) of each block, in page order.

    Furniture becomes one empty line, so that it parts the texts on both sides.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = 0
    main_end, main, link_from = -1, False, None
    html = _RAW.sub(" ", html)
    tags = list(_TAG.finditer(html))
    elements = _Elements(html, tags)

    def end_line() -> None:
        nonlocal linked, link_from
        text = " ".join(unescape("".join(parts)).split())
        if link_from is not None:
            linked += len("".join(parts[link_from:]))
            link_from = 0
        if text:
            lines.append((text, max(0, len(text) - linked), main))
        parts.clear()
        linked = 0

    at = i = 0
    while i < len(tags):
        m = tags[i]
        if m.start() > at:
            parts.append(html[at:m.start()])
        at = m.end()
        closing, tag = m[1], m[2].lower()
        if i in elements.furniture:
            end_line()
            main = i < main_end
            lines.append(("", 0, main))
            end = elements.ends[i]
            if end == len(tags):
                at = len(html)
            elif end > i:
                at = tags[end].start()
            i = max(end, i + 1)
            continue
        if tag in BLOCKS:
            end_line()
            if tag in MAIN and not closing:
                main_end = max(main_end, elements.ends[i])
            main = i < main_end
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            if closing and link_from is not None:
                linked += len("".join(parts[link_from:]))
            link_from = None if closing else len(parts)
        i += 1
    parts.append(html[at:])
    end_line()
    return lines


def main_text(html: str | None, window: int = WINDOW, surge: int = SURGE) -> str:
    """The main text of one page, blocks joined by an empty line; empty for a null or textless page."""
    lines = page_lines(html or "")
    if marked := any(inside and text for text, _, inside in lines):
        weights = [len(text) if inside else 0 for text, _, inside in lines]
    else:
        weights = [weight for _, weight, _ in lines]
    sums = [sum(weights[i:i + window]) for i in range(len(weights))]
    # A page that marks its article says where text is; else a surge must reach the usual height, or
    # the page's own peak if that is lower.
    height = 1 if marked else min(surge, max(sums, default=0))
    kept, inside = [], False
    for i, (text, _, _) in enumerate(lines):
        if not inside and weights[i] and sums[i] >= height:
            inside = True
        elif inside and not sums[i]:
            inside = False
        if inside and text and (weights[i] or not marked):
            kept.append(text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` (main text, empty if there is none) and ``n_chars`` (its code points).

    Every row is kept; a null page has an empty text. Columns named text or n_chars are replaced.
    """
    def compute(html: list[str | None]) -> dict[str, object]:
        texts = [main_text(page) for page in html]
        return {"text": texts, "n_chars": [len(t) for t in texts]}

    return add_columns(pages, compute, [html_col], "text string, n_chars bigint")


def run_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page in the ``pages`` table."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
