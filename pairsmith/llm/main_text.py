"""The main text of web pages, by a graphical model over the tree of their elements.

Every block element and every run of text is a node that is either content or
not. Parent and child share a potential: how likely content begins, goes on or
ends at an element of the child's tag, class and id. The length and the links
of a run of text give it one of its own. Sum-product messages, passed up from the leaves and down
again, give each node's exact chance to be content given the whole page; text
runs above one half are the main text. All potentials are learned from
labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsmith.llm import logistic
from pairsmith.llm.page_samples import labelled_pages

#: Elements whose content is never text of the page. Tags in the content of raw ones don't count.
RAW = "script style noscript iframe textarea title".split()
UNSEEN = {*RAW, *"template svg math object canvas select button audio video".split()}
#: A tag ends at the first '>' or '<' outside the quoted values of its attributes, so each is read once.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-z][\w:-]*+)((?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s<>\"'][^\s<>]*+)?+)*+)>?|<[!?][^>]*+>?",
    re.DOTALL | re.IGNORECASE,
)
#: What ends a raw element: its end tag or, if that was left out, the next start tag. Scripts and styles may hold the latter.
RAW_END = {tag: re.compile(rf"<({'/' if tag in ('script', 'style') else '/?'}){tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE) for tag in RAW}
#: Elements that are part of the text around them; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label map mark meter nobr output progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base col embed hr link meta param source track".split())
#: A start tag closes an open element of its own group.
CLOSES = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: These keep an element outside them from being closed from within.
SCOPES = set("table ul ol dl div section article main aside nav body html blockquote form".split())
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
QUOTED = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*')")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MARK = re.compile(r"data-main=\"([01])\"")
#: Parts of class, id and role names that tell what an element is for.
HINTS = {
    "content": "article content main post entry story body text prose",
    "menu": "nav menu breadcrumb breadcrumbs navigation tabs toc pagination pager",
    "frame": "header head footer foot banner contentinfo masthead copyright legal top bottom",
    "side": "sidebar side aside complementary widget related recommended popular rail",
    "notice": "notice cookie cookies consent alert message popup modal overlay gdpr warning",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner newsletter subscribe signup",
    "form": "form search login register contact",
    "reader": "comment comments reply replies discussion respond disqus share social",
}
HINT_OF = {word: hint for hint, words in HINTS.items() for word in words.split()}
#: Words that say nothing by themselves. A name with any other word beside its hints, such as "related-work", is a topic.
GENERIC = set("area bar block box btn button buttons center column container css desktop div fixed global group id inner item items js left level links list main mobile module outer page panel primary right row secondary section site slot sticky sub unit widget wrap wrapper".split())
BODY_TAG = re.compile(r"<body[\s>]", re.IGNORECASE)


#: The chance of a run of text to be content by its parent's label, the odds of a page's root, and the weight of the
#: look of one run, which says little beside that of the others.
RUN_ENTRY, ROOT_ODDS, RUN_WEIGHT = (0.01, 0.99), 0.25, 0.6


@dataclass
class Page:
    """The nodes of a page in page order: parents, features, labels of a labelled page, and the text of runs."""

    parents: list[int]
    looks: list[tuple[str, ...]]
    labels: list[int]
    texts: list[str | None]


@dataclass
class Tag:
    """A tag and its place in the page; comments and whole raw elements have no name."""

    start: int
    end: int
    closes: bool = False
    name: str = ""
    attributes: str = ""


def _tags(source: str) -> list[Tag]:
    """All markup of a page, with each unseen element as one nameless tag.

    An unseen element without an end tag of its own, before the element around
    it ends, hides nothing; only scripts and styles then run to the page's end.
    """
    tags: list[Tag] = []
    open_tags: list[tuple[str, int]] = []
    still_open: Counter[str] = Counter()
    at = 0
    while markup := MARKUP.search(source, at):
        tag = Tag(markup.start(), markup.end(), bool(markup[1]), (markup[2] or "").lower(), markup[3] or "")
        if tag.name in RAW_END and not tag.closes:
            end = RAW_END[tag.name].search(source, tag.end)
            if end and end[1]:
                tag = Tag(tag.start, end.end())
            elif tag.name in ("script", "style"):
                tag = Tag(tag.start, len(source))
        elif tag.closes and still_open[tag.name]:
            name = ""
            while name != tag.name:
                name, place = open_tags.pop()
                still_open[name] -= 1
            if name in UNSEEN:
                tag = Tag(tags[place].start, tag.end)
                del tags[place:]
        elif tag.name and not (tag.closes or tag.name in INLINE or tag.name in EMPTY or _is_empty_drawing(tag)):
            open_tags.append((tag.name, len(tags)))
            still_open[tag.name] += 1
        tags.append(tag)
        at = tag.end
    return tags


def _is_empty_drawing(tag: Tag) -> bool:
    return tag.name in ("svg", "math") and tag.attributes.endswith("/")


def parse(source: str) -> Page:
    """Split a page into its block elements and runs of text; broken markup is closed as browsers do."""
    if not BODY_TAG.search(source):
        source = "<body>" + source
    page = Page([-1], [("root",)], [0], [None])
    open_nodes, open_tags = [0], ["root"]
    run: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_run() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            look = (f"length:{min(10, len(text).bit_length())}", f"links:{min(4, 4 * linked // len(text))}", f"ends:{text[-1] in '.!?:'}")
            _add(page, open_nodes[-1], look, page.labels[open_nodes[-1]], text)
        run.clear()
        linked = 0

    def close(place: int) -> None:
        del open_nodes[place:], open_tags[place:]

    for markup in _tags(source):
        text, at = source[at : markup.start], markup.end
        run.append(text)
        linked += len(text) * in_link
        tag = markup.name
        if tag in UNSEEN:
            continue
        if tag in INLINE:
            in_link = in_link if tag != "a" else not markup.closes
            run.append(" " if tag == "br" else "")
        elif tag and markup.closes:
            end_run()
            if tag in open_tags[1:]:
                close(len(open_tags) - 1 - open_tags[::-1].index(tag))
            in_link = False
        elif tag:
            end_run()
            in_link = False
            if tag in EMPTY:
                continue
            closed = {"p", *CLOSES.get(tag, "").split()}
            for place in range(len(open_tags) - 1, 0, -1):
                if open_tags[place] in closed:
                    close(place)
                elif open_tags[place] in SCOPES:
                    break
            mark = MARK.search(markup.attributes) if "data-main" in markup.attributes else None
            parent = open_nodes[-1]
            _add(page, parent, _look(tag, markup.attributes), int(mark[1]) if mark else page.labels[parent], None)
            open_nodes.append(len(page.parents) - 1)
            open_tags.append(tag)
    run.append(source[at:])
    end_run()
    return page


def _add(page: Page, parent: int, look: tuple[str, ...], label: int, text: str | None) -> None:
    page.parents.append(parent)
    page.looks.append(look)
    page.labels.append(label)
    page.texts.append(text)


def _look(tag: str, attributes: str) -> tuple[str, ...]:
    if "<" in attributes:  # markup kept in a value says nothing of this element
        attributes = QUOTED.sub(lambda value: "" if "<" in value[0] else value[0], attributes)
    hints = set()
    for name in " ".join(ATTRIBUTE.findall(attributes)).split() if attributes else ():
        words = [word.lower() for word in WORDS.findall(name)]
        if all(word in HINT_OF or word in GENERIC for word in words):
            hints |= {f"hint:{HINT_OF[word]}" for word in words if word in HINT_OF}
    return (f"tag:{tag}", *sorted(hints))


class Entry(dict):
    """The chance of an element to be content when its parent is not and when it is, kept for each look once met."""

    def __init__(self, names: list[str], weights: list[np.ndarray]):
        super().__init__()
        self.names, self.weights = names, [dict(zip([*names, ""], w.tolist())) for w in weights]

    def __missing__(self, look: tuple[str, ...]) -> tuple[float, float]:
        odds = (sum(w.get(feature, 0.0) for feature in (*look, "")) for w in self.weights)
        found = self[look] = tuple(min(0.995, max(0.005, 1 / (1 + math.exp(-o)))) for o in odds)
        return found


@dataclass
class Model:
    """The potential of each parent and child by the child's look, and the odds that the look of a run of text adds."""

    entry: Entry
    run_odds: dict[str, float]

    def marginals(self, page: Page) -> list[float]:
        """Each node's odds to be content, by sum-product messages up and down the tree."""
        runs = [text is not None for text in page.texts]
        chances = [RUN_ENTRY if run else self.entry[look] for run, look in zip(runs, page.looks)]
        below = [math.exp(sum(self.run_odds.get(f, 0.0) for f in look)) if run else 1.0 for run, look in zip(runs, page.looks)]
        up = [1.0] * len(below)
        for node in range(len(below) - 1, 0, -1):
            outside, inside = chances[node]
            up[node] = (1 - inside + inside * below[node]) / (1 - outside + outside * below[node])
            below[page.parents[node]] = _bounded(below[page.parents[node]] * up[node])
        odds = below[:]
        odds[0] *= ROOT_ODDS
        for node in range(1, len(below)):
            outside, inside = chances[node]
            above = odds[page.parents[node]] / up[node]
            odds[node] = _bounded(below[node] * (above * inside + outside) / (above * (1 - inside) + 1 - outside))
        return odds

    def text(self, source: str | None) -> str:
        """The main text of a page, one line for each block."""
        page = parse(source or "")
        return "\n".join(text for text, odds in zip(page.texts, self.marginals(page)) if text and odds > 1)

    def extract(self, source: Column) -> Column:
        """The main text of the pages in column ``source``; empty if a page is null or has none."""
        model = self

        @F.arrow_udf("string")
        def texts(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in pages:
                yield pa.array([model.text(page.as_py()) for page in batch], pa.string())

        return texts(source)


def _bounded(odds: float) -> float:
    return min(max(odds, 1e-100), 1e100)


def train(pages: list[str] | None = None) -> Model:
    """Learn all potentials from labelled pages (by default those of ``page_samples``)."""
    parsed = [parse(page) for page in pages or labelled_pages()]
    nodes = [
        (look, page.labels[parent], label, text is not None)
        for page in parsed
        for look, parent, label, text in list(zip(page.looks, page.parents, page.labels, page.texts))[1:]
    ]
    names = sorted({f for look, _, _, run in nodes if not run for f in look})
    weights = []
    for side in (0, 1):
        rows = [(look, label) for look, above, label, run in nodes if above == side and not run]
        x = np.array([[name in look for name in names] for look, _ in rows], float)
        weights.append(logistic.fit(x, np.array([label for _, label in rows], float)))
    counts = [Counter(f for look, _, label, run in nodes if run and label == side for f in look) for side in (0, 1)]
    totals = [sum(label == side and run for _, _, label, run in nodes) for side in (0, 1)]
    run_odds = {
        f: RUN_WEIGHT * math.log((counts[1][f] + 1) / (totals[1] + 1) / ((counts[0][f] + 1) / (totals[0] + 1))) for f in counts[0] | counts[1]
    }
    return Model(Entry(names, weights), run_odds)
