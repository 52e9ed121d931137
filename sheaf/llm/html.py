"""Main text of web pages by tag-path ratios.

A page is read into text nodes, each with its path of tags from the root.  Per path, text length
and punctuation are set against the number of nodes; ratios are smoothed over neighbouring
nodes, fused over the section that holds them, and sections below the page's threshold are left out.
Where a page names its main text, that is one section; in any section, paths that hold a list of
links are left out too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without text of their own, skipped with all they hold.
HIDDEN = frozenset("script style noscript template title svg math iframe object select textarea button".split())
#: Elements that hold no main text.
AROUND = frozenset("nav header footer aside form menu dialog".split())
#: Whole names in a class, id or role that mark such a section, the comments of readers included.
AROUND_NAMES = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|header|"
    r"login|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|search|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|\s)",
    re.IGNORECASE,
)
#: Elements that mark the main text outright.
MAIN = frozenset(["article", "main"])
SECTIONS = frozenset("html body div section td blockquote".split()) | MAIN | AROUND
#: Headings inside an article.
_TITLES = frozenset(["h2", "h3", "h4", "h5", "h6"])
#: Elements inside a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening tag closes, if it is open in the same section.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Quotes count only around a value, behind "="; a stray one doesn't hide the end of its tag.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_MARKS = re.compile(r"[^\w\s]")
#: Where a hidden element without an end tag ends.
_BLOCK = re.compile(
    rf"</?(?:{'|'.join(sorted(SECTIONS))}|head|p|h[1-6]|ul|ol|dl|table|pre|figure)(?=[\s/>])", re.IGNORECASE
)


@dataclass
class _Block:
    path: tuple[str, ...]
    section: int
    main: bool
    around: bool
    #: Elements around the block that are named like surroundings, and those of them around its article.
    marks: tuple[int, ...]
    outer: tuple[int, ...]
    parts: list[str] = field(default_factory=list)
    #: Characters of link text, white space aside.
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _ends(html: str, name: str) -> dict[int, int]:
    """Where each element ``name`` ends, by where it starts; elements left open are not in it."""
    ends: dict[int, int] = {}
    starts: list[int] = []
    for tag in re.finditer(rf"<(/?){re.escape(name)}(?=[\s/>])[^>]*>?", html, re.IGNORECASE):
        if not tag[1]:
            if not tag[0].endswith("/>"):
                starts.append(tag.start())
        elif starts:
            ends[starts.pop()] = tag.end()
    return ends


def _blocks(html: str) -> list[_Block]:
    """Blocks of text in page order, each with its tag path and the section that holds it."""
    # Open elements: name, then section number, main, around, marks and outer of the blocks inside.
    open_tags: list[tuple[str, int, bool, bool, tuple, tuple]] = [("", 0, False, False, (), ())]
    blocks: list[_Block] = []
    fresh, sections, at = True, 0, 0
    ends: dict[str, dict[int, int]] = {}

    def add(raw: str) -> None:
        nonlocal fresh
        if not raw:
            return
        if fresh:
            path = tuple(t for t, *_ in open_tags if t not in INLINE)
            blocks.append(_Block(path, *open_tags[-1][1:]))
            fresh = False
        text = unescape(raw)
        blocks[-1].parts.append(text)
        if any(t == "a" for t, *_ in open_tags):
            blocks[-1].linked += len("".join(text.split()))

    while at < len(html):
        tag = _TOKEN.search(html, at)
        if tag is None:
            add(html[at:])
            break
        add(html[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            fresh = True
        elif name == "br":
            add(" ")
        if tag[1]:
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == name:
                    del open_tags[i:]
                    break
                if open_tags[i][0] in SECTIONS and name not in SECTIONS:
                    break  # a stray end tag closes nothing outside its section
            continue
        if name == "head":
            continue  # its elements hide their own text, and any other text already belongs to the body
        if name in ("script", "style"):
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in HIDDEN:
            if name in ("svg", "math") and tag[3].endswith("/"):
                continue
            if name not in ends:
                ends[name] = _ends(html, name)
            end = ends[name].get(tag.start())
            if end is None:
                block = _BLOCK.search(html, at)
                end = block.start() if block else len(html)
            at = max(at, end)
            continue
        if name in EMPTY or tag[3].endswith("/"):
            continue
        if name not in INLINE:
            # A new block ends an open paragraph, with whatever was left open inside it.
            closed = CLOSES.get(name, set()) | {"p"}
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] in closed:
                    del open_tags[i:]
                    break
                if open_tags[i][0] in SECTIONS or open_tags[i][0] in ("ul", "ol", "table", "dl"):
                    break
        _, section, main, around, marks, outer = open_tags[-1]
        if name in SECTIONS:
            sections += 1
            section = sections
        if name in MAIN:
            if not main or (name == "article" and all(t != "article" for t, *_ in open_tags)):
                outer = marks
        elif name not in INLINE and name not in ("html", "body"):
            names = " ".join(x for m in _NAMES.findall(tag[3]) for x in m if x)
            if names and AROUND_NAMES.search(names):
                marks = (*marks, tag.start())
        inner_header = name == "header" and main  # the headline of an article
        around = around or (name in AROUND and not inner_header)
        open_tags.append((name, section, main or name in MAIN, around, marks, outer))
    return blocks


def _wrappers(found: list[tuple[_Block, str]]) -> set[int]:
    """Elements that are named like surroundings but hold the page's main text.

    They hold an article or main element, while the rest of the page has no article and less text.
    With an article elsewhere, those in marked elements are teasers or comments.
    """
    held: dict[tuple, int] = defaultdict(int)
    rest = 0
    for b, t in found:
        if b.around:
            continue
        if not b.marks:
            if "article" in b.path:
                return set()
            rest += len(t)
        elif b.main and b.marks == b.outer:
            held[b.marks] += len(t)
    least = min(map(len, held), default=0)
    nearest = [marks for marks in held if len(marks) == least]
    return {x for marks in nearest for x in marks} if sum(held[m] for m in nearest) > rest else set()


def _mass(text: str) -> int:
    return len(text) + 10 * len(_MARKS.findall(text))


def _list_path(path: tuple[str, ...]) -> tuple[str, ...]:
    """``path`` up to its outermost list, so that nested lists count as one."""
    return path[: next((i + 1 for i, t in enumerate(path) if t in ("ul", "ol", "dl")), len(path))]


def _without_menus(found: list[tuple[_Block, str]]) -> list[str]:
    """Texts without lists of links: neighbours on one path, nearly all link text, with a ratio below the rest.

    A list under a heading of its own, such as the sources of an article, belongs to the text.
    """
    runs = [list(run) for _, run in groupby(found, key=lambda x: _list_path(x[0].path))]
    links = []
    for i, run in enumerate(runs):
        titled = i > 0 and not _TITLES.isdisjoint(runs[i - 1][-1][0].path)
        linked, size = sum(b.linked for b, _ in run), sum(len(t.replace(" ", "")) for _, t in run)
        links.append(len(run) > 1 and not titled and linked >= 0.9 * size)
    if not any(links):
        return [t for _, t in found]
    rest = [_mass(t) for run, is_links in zip(runs, links) if not is_links for _, t in run]
    least = sum(rest) / len(rest) if rest else 0
    return [
        t
        for run, is_links in zip(runs, links)
        if not is_links or sum(_mass(t) for _, t in run) / len(run) >= least
        for _, t in run
    ]


def main_text(html: str) -> str:
    """The article in ``html``: one line per block, white space inside a block as one space."""
    found = [(b, t) for b in _blocks(html) if (t := b.text())]
    if not found:
        return ""
    wrappers = _wrappers(found)
    around = [b.around or not wrappers.issuperset(b.marks) for b, _ in found]
    # Ratio of a path: text and punctuation per node on it.
    nodes: dict[tuple, int] = defaultdict(int)
    mass: dict[tuple, float] = defaultdict(float)
    for b, t in found:
        nodes[b.path] += 1
        mass[b.path] += _mass(t)
    # Where a page names its main text, other sections count as around it.
    named = any(b.main and not a for (b, _), a in zip(found, around))
    outside = [a or (named and not b.main) for (b, _), a in zip(found, around)]
    ratio = np.array([0 if o else mass[b.path] / nodes[b.path] for (b, _), o in zip(found, outside)])
    smooth = np.convolve(np.pad(ratio, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")
    # Fused by section (a named main text is one): headlines and short paragraphs go with what is around them.
    section = [0 if b.main else b.section for b, _ in found]
    fused: dict[int, list[float]] = defaultdict(list)
    for s, o, value in zip(section, outside, smooth):
        if not o:
            fused[s].append(value)
    if not fused:
        return ""
    scores = {s: float(np.mean(v)) for s, v in fused.items()}
    least = min(max(scores.values()), float(np.std(smooth)))
    kept = [x for x, s, o in zip(found, section, outside) if not o and scores[s] >= least]
    return "\n".join(_without_menus(kept))


def extract_text(html: Column) -> Column:
    """Main text of whole pages; empty for NULL and for pages without any."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(x.as_py() or "") for x in batch], pa.string())

    return F.arrow_udf(run, "string")(html)
