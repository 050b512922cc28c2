"""Count the tokens of texts without keeping their ids.

Texts are handled in batches of near equal bytes, which bounds what a task holds and lets
all batches cost the same.  A text is cut before white space that follows another character:
no token reaches across such a place, so the parts' counts add up.  Long texts are cut there
to fit a batch, and all texts to encode each part only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.texts import column, map_texts, without

BATCH_BYTES = 1 << 20
KNOWN_CHARS = 64 << 20  # of parts whose counts a Python worker remembers
PIECE_CHARS = 1 << 16  # a text is cut at the first safe place after so many characters
_SAFE = re.compile(r"(?<=\S)(?=[ \n])")


@cache
def tokenizer(path: str):
    """One tokenizer per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's cores are Spark's to share
    from tokenizers import Tokenizer
    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text cut at safe places into pieces of about ``size`` characters."""
    start = 0
    while safe := _SAFE.search(text, start + size):
        yield text[start:safe.start()]
        start = safe.start()
    yield text[start:]


class PartCounts(dict):
    """The number of tokens of every part seen lately."""

    chars = 0

    def learn(self, parts: Iterable[str], encoder) -> None:
        """Encode the parts that are new, and forget the others if there are too many."""
        if self.chars > KNOWN_CHARS:
            self.clear()
            self.chars = 0
        new = list(set(parts).difference(self))
        self.update(zip(new, map(len, encoder.encode_batch_fast(new, add_special_tokens=False))))
        self.chars += sum(map(len, new))


@cache
def known_counts(tokenizer_path: str) -> PartCounts:
    """One per Python worker: what one task has counted serves the next."""
    return PartCounts()


def balanced(sizes: Sequence[int], most: int = BATCH_BYTES) -> Iterator[slice]:
    """Consecutive items in batches of near equal size, about ``most`` at most."""
    total = sum(sizes)
    batches = -(-total // most)
    first = held = done = 0
    for k, size in enumerate(sizes):
        held += size
        if held * batches >= total * (done + 1):
            yield slice(first, k + 1)
            first, done = k + 1, held * batches // total if total else 0
    if first < len(sizes):
        yield slice(first, len(sizes))


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (of the text in UTF-8) and ``n_tokens``.

    ``tokenizer_path`` is a file of the ``tokenizers`` library whose tokens hold white space
    at their start only.  Nothing is added to the texts and nothing is cut off; special
    tokens spelled out in a text count as that token.  A null text counts as empty.
    """
    def compute(texts: list) -> tuple[list[int]]:
        known, encoder, counts = known_counts(tokenizer_path), tokenizer(tokenizer_path), [0] * len(texts)
        owned = [(k, piece) for k, content in enumerate(texts) for piece in pieces(content or "")]
        for batch in balanced([len(piece.encode()) for _, piece in owned]):
            parts = [(k, _SAFE.split(piece)) for k, piece in owned[batch]]
            known.learn(chain.from_iterable(found for _, found in parts), encoder)
            for k, found in parts:
                counts[k] += sum(map(known.__getitem__, found))
        return (counts,)

    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length(column(text)), F.lit(0)).cast("long"))
    kept = None if keep is None else [*without(keep, ["n_bytes"]), "n_bytes"]
    return map_texts(sized, text, compute, {"n_tokens": pa.int64()}, kept)
