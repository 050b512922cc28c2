"""The main text of web pages, found by labelling every block of a page.

A page is cut into its leaf blocks.  Each block becomes a vector of its tag path, its
hashed words and its size, and a bidirectional LSTM (``block_labeller``) labels all
blocks of a page together, so a short paragraph inside an article and a short line
in a menu are told apart by what surrounds them.

The labeller is trained on pages of the same table.  Elements with a declared meaning
(``article``, ``nav``, ``footer``...) label their blocks.  Each training page is also
shown in other layouts, with containers renamed and boilerplate blocks added, so that
the labeller learns layouts which the table itself has few of.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm import block_labeller
from enrichkit.llm.texts import column, map_texts

# Elements without shown text, elements without an end tag, and elements inside a line.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object",
          "select", "textarea", "button"}
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var"}

# Containers of main text and of boilerplate, as pages name them: the training layouts.
MAIN_CONTAINERS = ["article", "main", "div content", "div post", "div entry content", "div article body",
                   "section story", "td text", "div main"]
OTHER_CONTAINERS = ["nav", "footer", "header", "aside", "form", "div ad", "div advert banner", "div sidebar",
                    "div menu", "div comments", "section comments", "ol comment list", "div cookie notice",
                    "div notice", "div related links", "div share social", "div newsletter signup",
                    "div breadcrumbs", "ul navigation", "div footer", "div header", "div promo sponsored",
                    "div popup", "div login form"]

DECLARED = {name for name in MAIN_CONTAINERS + OTHER_CONTAINERS if " " not in name}  # by tag alone

BUCKETS = 96  # hashed features each for path tokens and words
TRAINING_PAGES = 120
TRAINING_CHARS = 100_000  # longer pages are labelled, but not learned from
TRAINING_BLOCKS = 400  # the labeller learns from the first ones of a page


@lru_cache(maxsize=1 << 14)
def _features(container: str) -> int:
    """The container's hashed tokens as bits."""
    found = 0
    for token in re.findall(r"[a-z]+", container.lower()):
        found |= 1 << zlib.crc32(token.encode()) % BUCKETS
    return found


def _meaning(container: str) -> str:
    """The container as the lists above name it: a declared element by its tag, whatever its class or id."""
    tag = container.partition(" ")[0]
    return tag if tag in DECLARED else container


class Place:
    """A container on the way to a block: its tag, class and id words, and the container around it.

    Blocks and deeper containers share it, so that deep nesting costs no more than shallow."""

    __slots__ = ("around", "container", "features", "main")

    def __init__(self, around: Place | None, container: str) -> None:
        self.around, self.container = around, container
        # A bit for every hashed token on the way here, and what the innermost declared container says.
        self.features = _features(container) | (around.features if around else 0)
        meaning = _meaning(container)
        self.main = (False if meaning in OTHER_CONTAINERS else True if meaning in MAIN_CONTAINERS
                     else around.main if around else None)


class Block(NamedTuple):
    place: Place | None  # None outside of all containers
    text: str
    linked: float  # share of characters inside links


class _Blocks(HTMLParser):
    """Collects the leaf blocks; unclosed elements end where their container ends."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.count: Counter[str] = Counter()  # open elements by tag
        self.bars: list[tuple[int, Place]] = []  # the open elements that are not inside a line, by their depth
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.hidden = self.links = 0
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            place = self.bars[-1][1] if self.bars else None
            self.blocks.append(Block(place, text, min(1.0, self.linked / len(text))))
        self.pieces, self.linked = [], 0

    def close(self) -> None:
        super().close()
        self.end_block()

    def pop(self, depth: int) -> None:
        for tag in self.open[depth:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
            self.count[tag] -= 1
        del self.open[depth:]
        while self.bars and self.bars[-1][0] >= depth:
            self.bars.pop()

    def leave_head(self) -> None:
        """An unclosed head ends where something begins that cannot stand in it."""
        if self.open and self.open[-1] == "head":
            self.pop(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in VOID:
            self.pieces.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            while self.bars:
                depth = self.bars[-1][0]
                above = self.open[depth]
                repeated = above == tag and tag in ("p", "li", "tr", "td", "dt", "dd", "option")
                if repeated or above == "p":  # a paragraph ends at the next block
                    self.pop(depth)
                if repeated or above != "p":
                    break
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.bars.append((len(self.open), Place(self.bars[-1][1] if self.bars else None, f"{tag} {names}".strip())))
        self.open.append(tag)
        self.count[tag] += 1
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in VOID:
            self.end_block()
        if not self.count[tag]:
            return
        least = self.bars[-1][0] if tag in INLINE and self.bars else -1  # it ends within its block
        for depth in range(len(self.open) - 1, least, -1):
            if self.open[depth] == tag:
                self.pop(depth)
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.leave_head()
        if not self.hidden:
            self.pieces.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in page order; character references are decoded."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    return parser.blocks


def block_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """One row per block: tag path, share of hashed words, length, links and full stops."""
    vectors = np.zeros((len(blocks), 2 * BUCKETS + 3), np.float32)
    for row, block in zip(vectors, blocks):
        words = [zlib.crc32(word) % BUCKETS for word in block.text.lower().encode("utf-8", "replace").split()]
        features = (block.place.features if block.place else 0).to_bytes(BUCKETS // 8, "little")
        row[:BUCKETS] = np.unpackbits(np.frombuffer(features, np.uint8), bitorder="little")
        row[BUCKETS:-3] = np.bincount(words, minlength=BUCKETS) / len(words)
        row[-3:] = np.log1p(len(words)) / 5, block.linked, block.text[-1] in ".!?:;\"'»”。"
    return vectors


def _renamed(place: Place, names: dict[str, str], known: dict[Place, Place]) -> Place:
    """The place with its declared containers renamed; ``known`` holds those done before."""
    way, around = [], place
    while around and around not in known:
        way.append(around)
        around = around.around
    found = known.get(around)
    for old in reversed(way):
        found = known[old] = Place(found, names.get(_meaning(old.container), old.container))
    return found


def _layouts(blocks: Sequence[Block], rng: np.random.Generator, copies: int = 3) -> list[tuple[list, np.ndarray]]:
    """The labelled page as it is, and in other layouts."""
    labels = [block.place.main if block.place else None for block in blocks]
    if True not in labels:
        return []
    out = [([b for b, known in zip(blocks, labels) if known is not None],
            np.array([known for known in labels if known is not None], np.float32))]
    for _ in range(copies):
        names = {name: str(rng.choice(MAIN_CONTAINERS if name in MAIN_CONTAINERS else OTHER_CONTAINERS))
                 for name in MAIN_CONTAINERS + OTHER_CONTAINERS}
        page, wanted, renamed = [], [], {}
        for block, known in zip(blocks, labels):
            if known is None:
                continue
            place = _renamed(block.place, names, renamed)
            page.append(block._replace(place=place))
            wanted.append(known)
            if rng.random() < 0.25:  # a boilerplate block beside this one, also inside the article
                other = blocks[rng.integers(len(blocks))].text.split()[:int(rng.integers(1, 60))]
                beside = Place(Place(place.around, str(rng.choice(OTHER_CONTAINERS))), str(rng.choice(["p", "li", "div", "h3"])))
                for _ in range(int(rng.integers(1, 5))):
                    page.append(Block(beside, " ".join(other), float(rng.random() < 0.4)))
                    wanted.append(False)
        out.append((page, np.array(wanted, np.float32)))
    return out


def declared_text(blocks: Sequence[Block]) -> str:
    """The blocks declared as main text; if there are none, all but those declared as something else."""
    labels = [block.place.main if block.place else None for block in blocks]
    return " ".join(block.text for block, known in zip(blocks, labels) if known or known is None and True not in labels)


def train_labeller(pages: Sequence[str], seed: int = 0) -> block_labeller.Weights | None:
    """Fit the labeller on pages with declared elements; None if there are none."""
    rng = np.random.default_rng(seed)
    shown = [layout for html in pages for layout in _layouts(page_blocks(html)[:TRAINING_BLOCKS], rng)]
    if not shown:
        return None
    return block_labeller.train([block_vectors(page) for page, _ in shown], [wanted for _, wanted in shown])


def training_pages(pages: DataFrame, html: str = "html", limit: int = TRAINING_PAGES) -> list[str]:
    """At most ``limit`` distinct pages with an article and less than TRAINING_CHARS, the same ones on every run."""
    usable = pages.select(column(html).alias("html"), F.xxhash64(column(html)).alias("hash")).where(
        F.col("html").contains("<article") & (F.length("html") < TRAINING_CHARS))
    # Choose by hash first, so that only the chosen pages travel.
    chosen = [row.hash for row in usable.select("hash").distinct().orderBy("hash").limit(limit).collect()]
    found = usable.where(F.col("hash").isin(chosen)).dropDuplicates(["hash"]).collect()
    return [row.html for row in sorted(found, key=lambda row: row.hash)]


def extract_text(pages: DataFrame, html: str = "html", keep: Sequence[str] | None = None,
                 limit: int = TRAINING_PAGES) -> DataFrame:
    """Add ``text``, the blocks labelled as main text in page order, joined by spaces.

    The labeller is fitted on at most ``limit`` pages and then reads every block of
    every page.  A page without main text, an empty page and a null page give ''.  If
    no page declares an article, what each page declares decides.
    """
    weights = train_labeller(training_pages(pages, html, limit))

    def compute(sources: list) -> list[list[str]]:
        all_blocks = [page_blocks(source) for source in sources]
        if weights is None:
            return [[declared_text(blocks) for blocks in all_blocks]]
        chances = block_labeller.label(weights, [block_vectors(blocks) for blocks in all_blocks])
        return [[" ".join(block.text for block, chance in zip(blocks, found) if chance > 0.5)
                 for blocks, found in zip(all_blocks, chances)]]

    return map_texts(pages, html, compute, {"text": pa.string()}, keep)
