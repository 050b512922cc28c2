"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters in order
of frequency.  A document's own list is compared with each profile by the out-of-place
distance: how far each n-gram is from its place in the profile, with the greatest
distance for one that the profile lacks.  The nearest profile names the language.
(Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994.)
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.llm.texts import column, map_texts, parts

PROFILE_LENGTH = 400
UNKNOWN = "und"
PIECE_CHARS = 1 << 20  # characters whose n-grams are counted at a time
CODE_BITS = 21  # a code point; three of them fit a 64-bit number


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letters_of(text: str) -> np.ndarray:
    """Lower-case code points, every run of other characters made one space, spaces around."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    kept = np.where(_letters()[codes], codes, 32)
    return kept[np.concatenate([[True], (kept[1:] != 32) | (kept[:-1] != 32)])].astype(np.int64)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three letters, as numbers, and their counts."""
    letters, found = letters_of(text), []
    for at in range(0, len(letters), PIECE_CHARS):
        piece = letters[at:at + PIECE_CHARS + 2]
        ones = piece[:PIECE_CHARS]
        twos = (piece[:-1] << CODE_BITS | piece[1:])[:PIECE_CHARS]
        threes = (twos[:len(piece) - 2] << CODE_BITS | piece[2:])[:PIECE_CHARS]
        # An n-gram may start or end a word but not span two.
        threes = threes[piece[1:-1][:len(threes)] != 32]
        found.append(np.unique(np.concatenate([ones[ones != 32], twos, threes]), return_counts=True))
    if len(found) == 1:
        return found[0]
    grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([n for _, n in found])).astype(np.int64)


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang",
                   length: int = PROFILE_LENGTH) -> dict[str, list[int]]:
    """The most frequent n-grams of each language, in order, over all labelled documents."""
    labelled = docs.where(column(lang).isNotNull() & column(text).isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, 1):
                texts: dict[str, list[str]] = {}
                for language, content in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    texts.setdefault(language, []).append(content)
                for language, contents in texts.items():
                    grams, counts = count_ngrams("\n".join(contents))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                        ["lang", "gram", "n"])

    counted = (labelled.select(column(lang).cast("string"), column(text).cast("string"))
               .mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counted.withColumn("place", place).where(F.col("place") <= length).orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, Sequence[int]], text: str = "text",
                      keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1: 1 is the profile's own order).

    A null text, a text without letters, and any text when no profile was learnt give
    ``und`` with score 0.  Of equally near profiles the first by name wins.
    """
    names = sorted(profiles)
    length = max(map(len, profiles.values()), default=0)
    grams = np.unique(np.concatenate([np.asarray(profiles[name], np.int64) for name in names])) if names else None
    # places[k, l]: the place of n-gram k in profile l; ``length`` or more for none.
    places = np.full((len(grams) + 1, len(names)), 2 * length, np.int64) if names else None
    for k, name in enumerate(names):
        places[np.searchsorted(grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def nearest(content: str | None) -> tuple[str, float]:
        found, counts = count_ngrams(content or "")
        if not names or not len(found):
            return UNKNOWN, 0.0
        top = found[np.argsort(-counts, kind="stable")[:length]]
        at = np.searchsorted(grams, top)
        at[(at == len(grams)) | (grams[np.minimum(at, len(grams) - 1)] != top)] = len(grams)
        distances = np.minimum(np.abs(places[at] - np.arange(len(top))[:, None]), length).sum(axis=0)
        best = int(np.argmin(distances))
        return names[best], 1 - float(distances[best]) / (length * len(top))

    def compute(contents: list) -> tuple:
        return tuple(zip(*map(nearest, contents)))

    return map_texts(docs, text, compute, {"lang_pred": pa.string(), "score": pa.float64()}, keep)
