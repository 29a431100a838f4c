"""Main text of web pages by a linear-chain conditional random field.

A page becomes the sequence of its leaf blocks: the texts between the edges of
block elements, in page order.  Each block has features of its ancestors (tags
and the words of their class, id and role) and of its own text.  The model
weighs them for the labels "main text" and "rest", together with how labels
follow each other.  It is trained on pages whose main text is known, and the
best labelling of a page is found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lpretain.llm.textwords import arrow_column

#: Elements that never hold readable text.
SILENT = {"script", "style", "template", "title", "head", "iframe", "object", "svg", "canvas", "math"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run inside a line; all others end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: An element that starts ends an open one of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
#: Elements that can stand in a head; any other ends an open one, whose end tag is optional.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
_WORDS = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Element(NamedTuple):
    """An open element: its parent and those of its features that no ancestor has."""

    parent: "Element | None"
    names: tuple[str, ...]


class Block(NamedTuple):
    text: str
    inside: Element | None
    linked: int  # characters inside links

    def path(self) -> set[str]:
        """Features of all ancestors."""
        names, element = set(), self.inside
        while element:
            names.update(element.names)
            element = element.parent
        return names


class _Blocks(HTMLParser):
    """Collects the leaf blocks of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, Element | None]] = []  # tags, and what they stand in
        self.inside: Element | None = None
        self.known: set[str] = set()  # features of all open elements
        self.parts: list[str] = []
        self.linked = self.links = self.silent = 0

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, self.inside, self.linked))
            self.parts, self.linked = [], 0

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._leave(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent and tag not in IN_HEAD:
            self.end_head()
        if tag in VOID:
            if tag in ("br", "hr"):
                self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            for kinds in ({"p"}, CLOSES.get(tag, set())):
                at = len(self.open) - 1
                while at >= 0 and self.open[at][0] in INLINE:
                    at -= 1
                if at >= 0 and self.open[at][0] in kinds:
                    self._leave(at)
        before = self.inside
        if tag not in INLINE:
            names = [f"tag:{tag}"]
            for name, value in attrs:
                if name in ("class", "id", "role", "itemprop") and value:
                    names += [f"is:{w}" for w in _WORDS.findall(_CAMEL.sub(" ", value).lower())]
                elif name == "hidden" or name == "style" and value and "display:none" in value.replace(" ", ""):
                    names.append("is:hidden")
            fresh = tuple(dict.fromkeys(n for n in names if n not in self.known))
            if fresh:  # else the element adds nothing to what it stands in
                self.known.update(fresh)
                self.inside = Element(before, fresh)
        self.open.append((tag, before))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if tag not in INLINE:
                    self.end_block()
                    self._leave(at)
                else:  # inline elements may end out of order
                    self.links -= tag == "a"
                    del self.open[at]
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def _leave(self, at: int) -> None:
        while self.inside is not self.open[at][1]:
            self.known.difference_update(self.inside.names)
            self.inside = self.inside.parent
        for tag, _ in self.open[at:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.silent and not data.isspace():
            self.end_head()
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def leaf_blocks(html: str) -> list[Block]:
    """The blocks of a page in page order; white space inside each is one space, and there are no empty ones."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def _own_features(block: Block, place: int, count: int) -> tuple[str, ...]:
    text, size = block.text, len(block.text)
    return (
        _LENGTHS[min((text.count(" ") + 1).bit_length(), 7)], _LINKED[min(4 * block.linked // size, 4)],
        "ends:sentence" if text[-1] in ".!?…:\"'”»)" else "ends:open", _COMMAS[min(text.count(","), 2)],
        "sign:copyright" if "©" in text else "sign:none", _PLACES[4 * place // count],
        "first" if place == 0 else "last" if place == count - 1 else "inside",
    )


_LENGTHS, _LINKED, _COMMAS, _PLACES = ([f"{name}:{i}" for i in range(8)] for name in ("words", "linked", "commas", "place"))


class PageModel(NamedTuple):
    """How much each feature, the page's start and each step between labels speak for main text over the rest."""

    features: dict[str, float]
    start: float
    follow: list[list[float]]  # from label to label

    def block_scores(self, blocks: list[Block], known: dict[tuple[str, ...], float]) -> list[float]:
        """How much speaks for main text in each block; `known` remembers the sums of blocks' own features."""
        out, sums = [], {id(None): 0.0}
        for i, block in enumerate(blocks):
            above, element = [], block.inside
            while id(element) not in sums:
                above.append(element)
                element = element.parent
            for element in reversed(above):
                sums[id(element)] = sums[id(element.parent)] + sum(self.features.get(f, 0.0) for f in element.names)
            names = _own_features(block, i, len(blocks))
            if (own := known.get(names)) is None:
                own = known[names] = sum(self.features.get(f, 0.0) for f in set(names))
            out.append(own + sums[id(block.inside)])
        return out


def viterbi(scores: list[float], start: float, follow: list[list[float]]) -> np.ndarray:
    """The best sequence of labels for one page, where label 0 always scores nothing."""
    (f00, f01), (f10, f11) = follow
    a, b = 0.0, scores[0] + start
    back = []
    for score in scores[1:]:
        to0, to1 = b + f10 > a + f00, b + f11 > a + f01
        back.append((to0, to1))
        a, b = (b + f10 if to0 else a + f00), (b + f11 if to1 else a + f01) + score
    label = int(b > a)
    labels = [label]
    for step in reversed(back):
        label = int(step[label])
        labels.append(label)
    return np.array(labels[::-1], bool)


def main_blocks(blocks: list[Block], main_text: str) -> np.ndarray:
    """Which blocks make up a known main text: those that follow each other in it."""
    labels, at = np.zeros(len(blocks), bool), 0
    main_text = " ".join(main_text.split())
    for i, block in enumerate(blocks):
        end = at + len(block.text)
        if main_text.startswith(block.text, at) and (end == len(main_text) or main_text[end] == " "):
            labels[i], at = True, end + 1
    return labels


def train(pages: list[tuple[str, str]], steps: int = 120, rate: float = 0.1, decay: float = 1e-3) -> PageModel:
    """Fit the model to pages of (html, main text) by gradient ascent on the likelihood of their labels."""
    sequences = [(b, main_blocks(b, text)) for html, text in pages if (b := leaf_blocks(html))]
    names: dict[str, int] = {}
    lengths = np.array([len(b) for b, _ in sequences])
    width, n = int(lengths.max(initial=1)), len(sequences)
    cells, ids = [], []
    for s, (blocks, _) in enumerate(sequences):
        for i, block in enumerate(blocks):
            for feature in sorted({*block.path(), *_own_features(block, i, len(blocks))}):
                cells.append(s * width + i)
                ids.append(names.setdefault(feature, len(names)))
    cells, ids = np.array(cells, np.int64), np.array(ids, np.int64)
    truth = np.zeros((n, width, 2))
    for s, (_, labels) in enumerate(sequences):
        truth[s, np.arange(len(labels)), labels.astype(int)] = 1
    real = (np.arange(width) < lengths[:, None])[..., None]
    seen = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    theta = np.zeros((len(names) + 3, 2))  # features, start, transitions
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1 if n else 1):
        scores = np.stack([np.bincount(cells, theta[ids, k], n * width) for k in (0, 1)], 1).reshape(n, width, 2) * real
        start, follow = theta[-3], theta[-2:]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + start
        for i in range(1, width):
            ahead[:, i] = np.logaddexp.reduce(ahead[:, i - 1, :, None] + follow, axis=1) + scores[:, i]
            ahead[:, i] = np.where(real[:, i], ahead[:, i], ahead[:, i - 1])
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        pairs = np.zeros((2, 2))
        for i in range(width - 2, -1, -1):
            next_scores = scores[:, i + 1] + behind[:, i + 1]
            joint = ahead[:, i, :, None] + follow + next_scores[:, None, :] - total[:, None, None]
            pairs += (np.exp(joint) * real[:, i + 1, :, None]).sum(axis=0)
            behind[:, i] = np.where(real[:, i + 1], np.logaddexp.reduce(follow + next_scores[:, None, :], axis=2), 0)
        gap = (truth - np.exp(ahead + behind - total[:, None, None])) * real
        flat = gap.reshape(-1, 2)
        grad = np.stack([np.bincount(ids, flat[cells, k], len(names)) for k in (0, 1)], 1)
        grad = np.concatenate([grad, gap[:, :1].sum(axis=0), seen - pairs]) / n - decay * theta
        first += 0.1 * (grad - first)
        second += 0.001 * (grad**2 - second)
        theta += rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    gains = (theta[:-2, 1] - theta[:-2, 0]).tolist()
    return PageModel(dict(zip(names, gains)), gains[-1], theta[-2:].tolist())


def main_text(html: str, model: PageModel, known: dict[tuple[str, ...], float] | None = None) -> str:
    """The blocks of a page that the model labels as main text, joined by one space."""
    blocks = leaf_blocks(html)
    if not blocks:
        return ""
    labels = viterbi(model.block_scores(blocks, {} if known is None else known), model.start, model.follow)
    return " ".join(b.text for b, kept in zip(blocks, labels) if kept)


def extract_main_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """page_id, url, text and n_chars (its code points) of every row of pages (page_id, url, html).

    A null or empty page, and one without main text, has an empty text.  Pages
    are read whole, in memory that grows with their length however deeply they
    are nested.  Repeated rows each get a row; an empty table gives none.  Other
    columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, ...], float] = {}
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                if len(known) > 100_000:
                    known.clear()
                texts = [main_text(html or "", model, known) for html in arrow_column(part, "html").to_pylist()]
                yield pa.record_batch([arrow_column(part, "page_id"), arrow_column(part, "url"), pa.array(texts, pa.string()),
                                       pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
