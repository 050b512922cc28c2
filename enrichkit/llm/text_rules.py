"""Reject repetitive and random text by how well it compresses.

Ordinary prose shrinks by a steady factor that grows with its length.  Text that
shrinks much more repeats itself; text that hardly shrinks is encoded or random data.
Both the whole document and its fixed chunks must lie in the band for their length, so
a long document cannot hide a spoilt stretch.

Tables, lists and text strewn with symbols shrink only a little more than prose, and how
much prose shrinks depends on what a corpus is about.  ``measure_strictness`` therefore
fits the upper limits to documents that are known to be good.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.texts import map_texts
from enrichkit.operators.ordinals import running_total

CHUNK_BYTES = 4_096
# (up to this many bytes, least and greatest ratio of plain to compressed size).  The greatest ratios lie about 1.3 times
# above those of good documents in English, French, German and Spanish.
BANDS = [(362, 1.1, 2.15), (512, 1.1, 2.3), (724, 1.3, 2.37), (1_024, 1.3, 2.5), (1_448, 1.3, 2.62), (2_048, 1.3, 2.7),
         (2_896, 1.45, 2.78), (4_096, 1.45, 2.87), (5_793, 1.45, 2.95), (8_192, 1.45, 3.02), (11_585, 1.45, 3.06),
         (16_384, 1.45, 3.1), (32_768, 1.5, 3.2), (131_072, 1.5, 3.35), (524_288, 1.5, 3.5), (float("inf"), 1.5, 3.7)]
GOOD_SHARE = 0.99  # of the good documents stay below the fitted limits
SPOILT_SHARE = 0.25  # of all chunks may lie outside their band
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"


def repeated_words(words: Sequence[bytes]) -> int:
    """Words that lie in a run of three words found more than once in the text."""
    runs = list(zip(words, words[1:], words[2:]))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    n = last = 0
    for at, run in enumerate(runs):
        if counts[run] > 1:
            n += at + 3 - max(at, last)
            last = at + 3
    return n


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def compression(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[bool, float]:
    """Whether ``data`` shrinks enough to be text, and how much, as a share of the greatest ratio for its length."""
    ratio = len(data) / len(compressor.compress(data))
    least, greatest = next((low, high) for most, low, high in BANDS if len(data) <= most)
    return ratio >= least, ratio / greatest


def compresses_like_prose(data: bytes, compressor: zstandard.ZstdCompressor, strictness: float = 1.0) -> bool:
    """The whole text lies in its band, and so do nearly all of its chunks."""
    def in_band(part: bytes) -> bool:
        enough, share = compression(part, compressor)
        return enough and share <= strictness

    if not data or not in_band(data):
        return False
    chunks = [data[at:at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)]
    # A short last chunk compresses by chance; it is judged with the whole text.
    spoilt = sum(not in_band(chunk) for chunk in chunks if len(chunk) == CHUNK_BYTES)
    return spoilt <= SPOILT_SHARE * len(chunks)


def measure_strictness(docs: DataFrame, text: str = "text", good: DataFrame | None = None) -> float:
    """The part of the greatest ratios that GOOD_SHARE of the good documents stay below.

    ``good`` lists the good documents by columns of ``docs``; without it all are good.  Each of them counts.  Texts are
    judged where they lie, and only their results are joined with ``good``.  1.0, the limits as they are, if no good
    document has a text.
    """
    def compute(texts: list) -> list[list]:
        compressor = zstandard.ZstdCompressor(level=3)
        return [[compression(content.encode(), compressor)[1] if content else None for content in texts]]

    keys = [] if good is None else good.columns
    shares = map_texts(docs, text, compute, {"share": pa.float64()}, keep=keys)
    if keys:
        shares = shares.join(good, keys, "left_semi")
    counts = shares.where("share IS NOT NULL").groupBy("share").agg(F.count("*").alias("n"))
    ranked = running_total(counts, "n", ["share"], "below")
    total = ranked.agg(F.sum("n")).first()[0]
    return ranked.where(F.col("below") < GOOD_SHARE * total).agg(F.max("share")).first()[0] if total else 1.0


def apply_text_rules(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None,
                     strictness: float = 1.0) -> DataFrame:
    """Add counts of words, symbols and repeats, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words in repeated runs.
    ``kept``: not failed, and the text compresses like prose.  ``strictness`` scales the greatest ratios.  A null text
    has no words.
    """
    def compute(texts: list) -> tuple:
        compressor = zstandard.ZstdCompressor(level=3)
        rows = []
        for content in texts:
            content = content or ""
            data = content.encode()
            words = data.split()
            n_repeats = repeated_words(words)
            failed = len(words) < 50 or 100 * n_repeats > 50 * len(words)
            kept = not failed and compresses_like_prose(data, compressor, strictness)
            rows.append((len(words), len(content) - sum(map(content.count, SPACES)), sum(map(content.count, SYMBOLS)),
                         repeated_lines(content), n_repeats, failed, kept))
        return tuple(zip(*rows))

    results = dict.fromkeys(["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], pa.int64())
    return map_texts(docs, text, compute, results | {"base_failed": pa.bool_(), "kept": pa.bool_()}, keep)
