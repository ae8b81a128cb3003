"""Parse a web page into blocks and runs of text, and measure them.

Only elements that form blocks become nodes.  Inline elements, line breaks
included, belong to the run of text around them.  Runs of text are the leaves.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label map mark meter "
    "nobr object output progress q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("button iframe noscript option script select style svg template textarea title".split())
CLOSED_BY_BLOCK = frozenset("button option select textarea title".split())
# Blocks that end an open drawing, whose own elements have other names.
ENDS_SVG = frozenset("body blockquote center dd div dl dt h1 h2 h3 h4 h5 h6 head hr li menu ol p pre table ul".split())
# An opening tag ends an open element of these kinds, up to the given container.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
}
TAG_KINDS = [
    "text", "body", "main", "article", "section", "div", "p", "heading", "list", "li", "table", "form", "nav",
    "header", "footer", "aside", "other",
]
KIND_OF = {
    **{f"h{n}": "heading" for n in range(1, 7)}, "ul": "list", "ol": "list", "dl": "list", "menu": "list", "dt": "li",
    "dd": "li", "td": "div", "th": "div", "tr": "table", "tbody": "table", "thead": "table", "blockquote": "p",
    "pre": "p", "html": "body", "fieldset": "form", "dialog": "aside",
}
# Words in class, id, role and label attributes, by what they usually mark.
ATTRIBUTE_WORDS = {
    "content": "article body content entry main page-content post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pagination pager tabs toolbar",
    "top": "banner brand head header logo masthead topbar",
    "bottom": "bottom colophon copyright foot footer legal",
    "side": "aside rail secondary sidebar sidenav widget widgets",
    "advert": "ad ads adsense advert advertisement advertising promo promoted promotion sponsor sponsored",
    "notice": "alert consent cookie cookies gdpr message modal notice notification overlay popup privacy warning",
    "comments": "comment comments commentlist discussion disqus feedback replies reply respond responses reviews thread",
    "form": "contact form login newsletter search signin signup subscribe subscription",
    "more": "author bio links more popular read recommended related share sharing social tags trending",
}
GROUPS = list(ATTRIBUTE_WORDS)
GROUP_OF = {word: i for i, words in enumerate(ATTRIBUTE_WORDS.values()) for word in words.split()}
SPACES = re.compile(r"\s+")
SENTENCE_END = re.compile(r"[.!?](?:\s|$)|[。！？]")


class PageTree(HTMLParser):
    """The nodes of a page in document order, each after its parent.

    ``parents``, ``kinds`` and ``marks`` (attribute groups as bits) describe every
    node, ``texts`` holds the text of runs with white space collapsed.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.kinds, self.marks, self.texts, self.linked = [-1], [1], [0], [""], [0]
        self.open = [("body", 0)]
        self.run: list[str] = []
        self.links = self.link_letters = 0
        self.unseen = ""
        self.feed(html)
        if self.rawdata.startswith("<!--"):
            self.rawdata = ""  # a comment without an end hides the rest of the page
        self.close()
        self.end_run()

    def add(self, kind: int, marks: int, text: str = "", linked: int = 0) -> int:
        self.parents.append(self.open[-1][1])
        self.kinds.append(kind)
        self.marks.append(marks)
        self.texts.append(text)
        self.linked.append(linked)
        return len(self.parents) - 1

    def end_run(self) -> None:
        if self.run:
            text = SPACES.sub(" ", "".join(self.run)).strip()
            if text:
                self.add(0, 0, text, self.link_letters)
            self.run = []
            self.link_letters = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.run.append(" ")
            return
        if self.unseen == "svg" and tag in ENDS_SVG:
            self.unseen = ""
        if self.unseen and (self.unseen not in CLOSED_BY_BLOCK or tag in UNSEEN):
            return
        self.unseen = tag if tag in UNSEEN else ""
        self.end_run()
        if tag in VOID or tag in UNSEEN or tag in ("html", "head", "body"):
            return
        self.links = 0
        if self.open[-1][0] == "p":
            self.open.pop()
        ended, within = ENDS.get(tag, ((), ()))
        for at in range(len(self.open) - 1, 0, -1):
            if not ended or self.open[at][0] in within:
                break
            if self.open[at][0] in ended:
                del self.open[at:]
                break
        marks = 0
        for name, value in attrs:
            if value and name in ("class", "id", "role", "aria-label"):
                for word in re.split(r"[^a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower()):
                    if word in GROUP_OF:
                        marks |= 1 << GROUP_OF[word]
        kind = KIND_OF.get(tag, tag)
        self.open.append((tag, self.add(TAG_KINDS.index(kind if kind in TAG_KINDS else "other"), marks)))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in UNSEEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == self.unseen:
            self.unseen = ""
        elif tag in INLINE:
            self.links -= tag == "a" and self.links > 0
        elif not self.unseen:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    self.end_run()
                    del self.open[at:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.run.append(data)
            if self.links:
                self.link_letters += len(data)


FEATURES = 3 * len(TAG_KINDS) + 2 * len(GROUPS) + 17


def bits(values: list[int], width: int) -> np.ndarray:
    return np.array(values, np.int64)[:, None] >> np.arange(width) & 1


def features(tree: PageTree) -> np.ndarray:
    """One row per node: its tag and attribute words and those of its ancestors, depth,
    place among its siblings, and length, links, sentences and density of its subtree."""
    size = len(tree.parents)
    sums = np.array(
        [
            [len(t), t.count(" ") + 1, len(SENTENCE_END.findall(t)), linked, 1] if t else [0, 0, 0, 0, 1]
            for t, linked in zip(tree.texts, tree.linked, strict=True)
        ]
    )
    depth, above, kinds_above, place, last = [0] * size, [0] * size, [0] * size, [0] * size, [-1] * size
    before, after, children = [-1] * size, [-1] * size, [0] * size
    for i in range(1, size):
        up = tree.parents[i]
        depth[i] = depth[up] + 1
        above[i] = above[up] | tree.marks[up]
        kinds_above[i] = kinds_above[up] | 1 << tree.kinds[up]
        before[i] = last[up]
        if last[up] >= 0:
            after[last[up]] = i
        place[i] = children[up]
        children[up] += 1
        last[up] = i
    # In document order a subtree is a stretch of nodes, which ends where its last child's ends.
    stop = list(range(1, size + 1))
    for i in range(size - 1, -1, -1):
        if last[i] >= 0:
            stop[i] = stop[last[i]]
    running = np.vstack([np.zeros(sums.shape[1], int), np.cumsum(sums, axis=0)])
    letters, words, ends, links, nodes = (running[stop] - running[:-1]).T
    up = np.maximum(tree.parents, 0)
    link_share = links / (letters + 1)
    size_of = np.log1p(letters)
    total = sums[:, 0].sum() + 1
    measures = [
        depth,
        place,
        place / np.maximum(1, np.array(children)[up] - 1),
        children,
        size_of,
        letters / total,
        letters / (letters[up] + 1),
        running[:-1, 0] / total,
        link_share,
        link_share[up],
        ends / (words + 1),
        words / nodes,
        np.log1p(nodes),
        *(np.where(np.array(side) < 0, -1, values[side]) for values in (size_of, link_share) for side in (before, after)),
    ]
    kinds = np.array(tree.kinds)
    return np.column_stack(
        [
            bits((1 << kinds).tolist(), len(TAG_KINDS)),
            bits(tree.marks, len(GROUPS)),
            bits(above, len(GROUPS)),
            bits(kinds_above, len(TAG_KINDS)),
            bits((1 << kinds[up]).tolist(), len(TAG_KINDS)),
            *measures,
        ]
    )
