"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

Every run of thirteen benchmark words is a pattern.  The search looks at the last two
words of a thirteen-word frame: a shift table says how far the frame may move on when no
pattern has these words further left, which for most words is the whole frame.  Only
where the shift is zero is the frame's hash looked up among those of the patterns, and the
patterns found are compared with it word by word.
(Wu and Manber, "A fast algorithm for multi-pattern searching", 1994.)
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.texts import column, map_texts, words_of

WINDOW_WORDS = 13
# Every Python worker holds the tables of the whole benchmark, about ten bytes for each of its own.
MOST_BENCHMARK_BYTES = 128 << 20

_MIX, _SPREAD = 0x9E3779B1, 0x85EBCA6B


class Patterns:
    """Patterns of one length, kept as places in the benchmark's words, with the tables to find them.

    Words are numbers from 1; 0 is a word that the benchmark lacks."""

    def __init__(self, length: int, words: np.ndarray, starts: np.ndarray) -> None:
        self.length, self.words = length, words
        self.powers = np.full(length, _MIX, np.uint64) ** np.arange(length, dtype=np.uint64)
        hashes = np.zeros(len(starts), np.uint64)
        for k, power in enumerate(self.powers):
            hashes += words[starts + k] * power
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.starts = hashes[order], starts[order]
        # Endings of two words share a slot of the shift table now and then, which costs a comparison.
        self.bits = min(31, (4 * len(starts)).bit_length())
        shift = np.full(1 << self.bits, max(1, length - 1), np.uint8)
        for end in range(min(2, length), length + 1):  # the shortest shift comes last
            before = words[starts + end - 2] if length > 1 else np.zeros(len(starts), np.uint64)
            shift[self.slot(before, words[starts + end - 1])] = length - end
        self.shift = shift.tobytes()

    def slot(self, before, last):
        return ((before * _MIX + last) * _SPREAD & 0xFFFFFFFF) >> (32 - self.bits)

    def search(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(end of an occurrence, where its pattern stands in the benchmark) for all occurrences, in order."""
        text, shift, at = words.tolist(), self.shift, self.length
        while at <= len(text):
            last = text[at - 1]
            if not last:
                at += self.length
                continue
            skip = shift[self.slot(text[at - 2] if self.length > 1 else 0, last)]
            if not skip:
                frame = words[at - self.length:at]
                first, end = np.searchsorted(self.hashes, (frame * self.powers).sum() + np.arange(2, dtype=np.uint64))
                starts = self.starts[first:end]
                found = [start for start in starts if np.array_equal(self.words[start:start + self.length], frame)]
                if found:
                    yield at, np.array(found)
                skip = 1
            at += skip


class Benchmark:
    """The benchmark's items as one run of numbered words, and the patterns in it."""

    def __init__(self, items: Sequence[tuple[object, str | None]], window: int = WINDOW_WORDS) -> None:
        self.items, self.numbers = [item for item, _ in items], {}
        texts = [np.array([self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text)], np.uint64)
                 for _, text in items]
        self.starts = np.cumsum([0, *map(len, texts)])  # of each item, and the end
        words, places = np.concatenate([np.zeros(0, np.uint64), *texts]), {}
        for start, text in zip(self.starts.tolist(), texts):
            if len(text):
                length = min(window, len(text))
                places.setdefault(length, []).append(np.arange(start, start + len(text) - length + 1))
        self.patterns = [Patterns(length, words, np.concatenate(found)) for length, found in places.items()]

    def occurrences(self, text: Sequence[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Stretches of words inside any occurrence, merged and in order, and the items found."""
        words = np.fromiter((self.numbers.get(word, 0) for word in text), np.uint64, len(text))
        stretches, places = [], set()
        for patterns in self.patterns:
            for end, starts in patterns.search(words):
                stretches.append((end - patterns.length, end))
                places.update((np.searchsorted(self.starts, starts, "right") - 1).tolist())
        return merged(stretches), {self.items[place] for place in places}


def merged(stretches: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def read_benchmark(benchmark: DataFrame, item_id: str, text: str) -> list[tuple]:
    """The benchmark's items, after a check that they are few enough to send to every task."""
    items = benchmark.select(column(item_id), column(text)).where(column(text).isNotNull())
    size = items.agg(F.sum(F.octet_length(items[1]))).first()[0] or 0
    if size > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text, over {MOST_BENCHMARK_BYTES}; search for it in parts")
    return [tuple(row) for row in items.collect()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add what each text shares with the benchmark.

    ``n_words``; ``hits``, the stretches of words (from 0, end exclusive) that lie inside
    an occurrence; ``n_hit``, the words in them; ``items``, the benchmark items found, in
    the order of their ids as strings; ``contaminated``, whether at least one word in
    twenty is hit.  A null text has no words and no hits.
    """
    names = ["n_words", "hits", "n_hit", "items", "contaminated"]
    stretch = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    results = dict(zip(names, [pa.int64(), pa.list_(stretch), pa.int64(), pa.list_(pa.string()), pa.bool_()]))
    items = Benchmark(read_benchmark(benchmark, item_id, item_text))

    def compute(texts: list) -> tuple:
        rows = []
        for content in texts:
            words = words_of(content)
            hits, found = items.occurrences(words)
            n_hit = sum(end - start for start, end in hits)
            rows.append((len(words), [{"start": s, "end": e} for s, e in hits], n_hit,
                         sorted(map(str, found)),
                         n_hit > 0 and 20 * n_hit >= len(words)))
        return tuple(zip(*rows))

    return map_texts(docs, text, compute, results, keep)
