"""Main text of web pages by composite text density.

Every element of a page gets a density: characters per tag, lowered as more of them
stand in links.  The element whose children's densities add up to most holds the
main text.  The lowest density on the way from it up to the body is the threshold
for further parts.  Elements that name themselves as something else than main text,
such as menus and forms, are taken out before anything is counted.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose content is never shown as text; they end at their own end tag only.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "noscript", "xmp"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that flow within a line of text; all others start and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "nobr", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr", "br", "img", "ruby", "rb", "rt", "rp"}
#: Elements that end by themselves where one of these starts.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
#: Elements that hold no main text.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "template", "svg",
         "canvas", "object", "audio", "video"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar"}
#: Words in an element's class or id that mark it as no main text.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
               "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "header", "menu", "modal", "nav",
               "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "related", "share",
               "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
COMMENT_NAMES = {"comment", "comments", "disqus"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>""")
MARKER = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page:
    """A page as a list of elements in page order, with text and block ends between them."""

    def __init__(self, source: str):
        self.names, self.parents, self.markers = ["body"], [-1], [""]
        self.pieces: list[tuple[int, str | None]] = []  # element and its text; None ends a block
        self._open = [0]
        self._times_open: Counter[str] = Counter()
        self._read(source)
        self._mark_asides()
        self._measure()

    def _read(self, source: str) -> None:
        at, end = 0, len(source)
        while at < end:
            start = source.find("<", at)
            start = end if start < 0 else start
            if start > at:
                self.pieces.append((self._open[-1], source[at:start]))
            if start == end:
                return
            following = source[start + 1:start + 2]
            if source.startswith("<!--", start):
                stop = source.find("-->", start + 4)
                at = end if stop < 0 else stop + 3
            elif following in ("!", "?") or following == "/" and not source[start + 2:start + 3].isalpha():
                stop = source.find(">", start)
                at = end if stop < 0 else stop + 1
            elif not (following == "/" or following.isascii() and following.isalpha()):
                self.pieces.append((self._open[-1], "<"))
                at = start + 1
            elif tag := TAG.match(source, start):
                at = self._tag(source, tag)
            else:
                return  # the page ends within a tag

    def _tag(self, source: str, tag: re.Match) -> int:
        """Take in one tag; returns where to go on."""
        name, at = tag[2].lower(), tag.end()
        if name not in INLINE or name == "br":
            self.pieces.append((self._open[-1], " " if name == "br" else None))
        if tag[1]:
            self._close(name)
        elif name in RAW:
            ends = re.compile(f"</{re.escape(name)}(?=[\\s/>])[^>]*>?", re.I).search(source, at)
            at = ends.end() if ends else len(source)
        elif name == "body":
            pass
        elif name not in VOID:
            self._start(name, tag[3])
        else:
            self._add(name, "")
        return at

    def _add(self, name: str, attributes: str) -> int:
        self.names.append(name)
        self.parents.append(self._open[-1])
        self.markers.append(attributes)
        return len(self.names) - 1

    def _start(self, name: str, attributes: str) -> None:
        ended = () if name in INLINE else ("p", *CLOSED_BY.get(name, ()))
        if any(self._times_open[n] for n in ended):
            for depth in range(len(self._open) - 1, 0, -1):
                there = self.names[self._open[depth]]
                if there in ended:
                    self._end(depth)
                elif there not in INLINE:
                    break
        self._open.append(self._add(name, attributes))
        self._times_open[name] += 1

    def _end(self, depth: int) -> None:
        self._times_open.subtract(self.names[i] for i in self._open[depth:])
        del self._open[depth:]

    def _close(self, name: str) -> None:
        """End the innermost open element of that name; an inline one only within its block."""
        if not self._times_open[name]:
            return
        for depth in range(len(self._open) - 1, 0, -1):
            there = self.names[self._open[depth]]
            if there == name:
                self._end(depth)
                return
            if name in INLINE and there not in INLINE:
                return

    def _mark_asides(self) -> None:
        """``aside``: elements that are no main text, or stand in one."""
        main = [name in ("article", "main") for name in self.names]
        named = [self._names_itself(i) for i in range(len(self.names))]
        holds_main = [m and not n for m, n in zip(main, named)]
        for i in range(len(self.names) - 1, 0, -1):
            holds_main[self.parents[i]] |= holds_main[i]
        self.aside = [False] * len(self.names)
        for i in range(1, len(self.names)):
            self.aside[i] = self.aside[self.parents[i]] or named[i] and not holds_main[i]
        self.main = [m and not a for m, a in zip(main, self.aside)]

    def _names_itself(self, i: int) -> bool:
        """Whether the element's name, role, class or id says that it holds no main text."""
        name, marks = self.names[i], dict.fromkeys(("class", "id", "role"), "")
        for key, value in MARKER.findall(self.markers[i]) if self.markers[i] else ():
            marks[key.lower()] = marks[key.lower()] or value.strip("\"'")
        words = {w.lower() for w in WORDS.findall(f"{marks['class']} {marks['id']}")}
        if name in ("article", "main", "html"):
            return bool(words & COMMENT_NAMES)
        return name in ASIDE or marks["role"].lower() in ASIDE_ROLES or bool(words & ASIDE_NAMES)

    def _measure(self) -> None:
        """``density`` of every element and ``total``, the sum of its children's."""
        count = len(self.names)
        chars, tags, link_chars, link_tags = [0] * count, [0] * count, [0] * count, [0] * count
        for i, text in self.pieces:
            if text and not self.aside[i]:
                chars[i] += len(text) - text.count(" ")
        for i in range(count - 1, 0, -1):
            if self.aside[i]:
                continue
            if self.names[i] == "a":
                link_chars[i], link_tags[i] = chars[i], link_tags[i] + 1
            up = self.parents[i]
            chars[up] += chars[i]
            tags[up] += tags[i] + 1
            link_chars[up] += link_chars[i]
            link_tags[up] += link_tags[i]
        linked = link_chars[0] / max(chars[0], 1)
        self.density, self.total = [0.0] * count, [0.0] * count
        for i in range(count - 1, -1, -1):
            if chars[i] and not self.aside[i]:
                inside, plain = max(tags[i], 1), max(chars[i] - link_chars[i], 1)
                base = math.log(chars[i] / plain * link_chars[i] + linked * chars[i] + math.e)
                links = chars[i] / max(link_chars[i], 1) * inside / max(link_tags[i], 1)
                self.density[i] = chars[i] / inside * math.log(max(links, 1)) / math.log(base + math.e - 1)
            if i:
                self.total[self.parents[i]] += self.density[i]

    def main_elements(self) -> list[bool]:
        """For every element whether its text belongs to the main text."""
        count = len(self.names)
        inside = self.main[:]
        for i in range(1, count):
            inside[i] |= inside[self.parents[i]]
        # A page that marks its article has the main text there; else it can be anywhere.
        anywhere = not any(self.main)
        choice = [i for i in range(count) if not self.aside[i] and (inside[i] or anywhere)]
        best = max(choice, key=lambda i: (self.total[i] or self.density[i] / 2, -i))
        path = [best]
        while path[-1]:
            path.append(self.parents[path[-1]])
        threshold = min(self.density[i] for i in path)
        picked = [False] * count
        if inside[best]:
            # The whole of the outermost marked article.
            picked[next(i for i in reversed(path) if self.main[i])] = True
        else:
            picked[best], above = True, set(path)
            for i in choice:
                beside = self.parents[i] in above and i not in above
                picked[i] |= beside and (self.density[i] >= threshold or self.names[i] in HEADINGS)
        for i in range(1, count):
            picked[i] = (picked[i] or picked[self.parents[i]]) and not self.aside[i]
        return picked


def main_text(source: str | None) -> str:
    """The main text of a page, one line a block; empty if there is none."""
    if not source:
        return ""
    page = Page(source)
    picked = page.main_elements()
    blocks, block = [], []
    for element, text in [*page.pieces, (0, None)]:
        if text is None:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif picked[element]:
            block.append(html.unescape(text))
    return "\n".join(b for b in blocks if b)


def extract(pages: DataFrame, column: str = "html") -> DataFrame:
    """``page_id, url, text`` for every page; ``text`` is its main text.

    Character references are decoded, white space within a block becomes one space,
    and blocks stand on lines of their own.  A null or empty page and one without text
    give an empty text.  Every row gives one row, repeated ids and pages included.
    """
    kept = pages.select("page_id", "url", column)
    types = dict(kept.dtypes)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(source.as_py()) for source in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    return kept.mapInArrow(read, f"page_id {types['page_id']}, url {types['url']}, text string")
