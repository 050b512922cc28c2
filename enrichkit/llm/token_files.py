"""Token ids of a corpus as one long array with compressed document boundaries.

A trainer reads ids by position and needs to know where each document starts.  Here
the ids of consecutive documents lie in one array per segment, and the boundaries are
kept in Elias-Fano form: about two bits per document plus the low bits, in place of a
table of 64-bit offsets.  Sampled positions let a reader find one boundary without
decoding the others.

Segments are rows of a Parquet table, so they lie wherever Spark can write, are
committed with the job, and are read in parallel.
"""

from __future__ import annotations

import os
import re
import string
import struct
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.llm.texts import column, parts

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEGMENT_IDS = 1 << 21  # ids after which a segment ends; a longer document is a segment alone
CACHED_WORDS = 1 << 20
SELECT_STEP = 256
MARKS = string.punctuation.encode()


@dataclass(frozen=True)
class EliasFano:
    """A sorted list of numbers from 0: low bits packed, high bits in unary."""

    count: int
    low_bits: int
    low: np.ndarray  # uint8, packed
    high: np.ndarray  # uint8, packed: number k sets bit (value >> low_bits) + k
    samples: np.ndarray  # uint32: position in ``high`` of every SELECT_STEP-th set bit

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        count, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        ones = (values >> low_bits) + np.arange(count)
        bits = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        bits[ones] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(count, low_bits, np.packbits(low.astype(np.uint8).ravel()), np.packbits(bits),
                   ones[::SELECT_STEP].astype(np.uint32))

    def select(self, k: int) -> int:
        """The k-th number, read from its sample on."""
        at = int(self.samples[k // SELECT_STEP])
        left, byte = k % SELECT_STEP, at // 8
        skipped = at % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + SELECT_STEP])[skipped:])
            if left < len(ones):
                one = byte * 8 + skipped + int(ones[left])
                break
            left, byte, skipped = left - len(ones), byte + SELECT_STEP, 0
        first = k * self.low_bits
        window = np.unpackbits(self.low[first // 8:(first + self.low_bits) // 8 + 1])[first % 8:][:self.low_bits]
        return ((one - k) << self.low_bits) + int(window @ (1 << np.arange(self.low_bits)))

    def decode(self) -> np.ndarray:
        """All numbers at once."""
        ones = np.flatnonzero(np.unpackbits(self.high))[:self.count]
        low = np.unpackbits(self.low)[:self.count * self.low_bits].reshape(self.count, self.low_bits)
        return ((ones - np.arange(self.count)) << self.low_bits) + low @ (1 << np.arange(self.low_bits))


_HEADER = struct.Struct("<4sBBHIIII")  # mark, id width, low bits, 0, documents, bytes of low, high, samples


def pack_segment(ids: np.ndarray, ends: np.ndarray) -> bytes:
    """Ids and the end of each document's ids as one block of bytes."""
    ends = EliasFano.encode(ends)
    arrays = [ends.low.tobytes(), ends.high.tobytes(), ends.samples.astype("<u4").tobytes()]
    head = _HEADER.pack(b"ids1", ids.dtype.itemsize, ends.low_bits, 0, ends.count, *map(len, arrays))
    return b"".join([head, *arrays, ids.astype(ids.dtype.newbyteorder("<")).tobytes()])


def unpack_segment(data: bytes) -> tuple[np.ndarray, EliasFano]:
    mark, width, low_bits, _, count, *sizes = _HEADER.unpack_from(data)
    if mark != b"ids1":
        raise ValueError("not a segment of token ids")
    at, arrays = _HEADER.size, []
    for size, kind in zip(sizes, ("u1", "u1", "<u4")):
        arrays.append(np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at))
        at += size
    return np.frombuffer(data, f"<u{width}", -1, at), EliasFano(count, low_bits, *arrays)


class WordIds(dict):
    """Ids of words (UTF-8) as native numbers.  A word is encoded when it is first looked up."""

    def __init__(self, tokenizer: Tokenizer, number: str) -> None:
        super().__init__()
        self.tokenizer, self.model, self.number = tokenizer, tokenizer.model, number
        self.separable = marks_stand_apart(tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(MARKS)
        if not (self.separable and letters.isalpha()):
            ids = self.pack(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        elif letters == word and word.islower():
            ids = self.pack([token.id for token in self.model.tokenize(word.decode())])
        else:
            ids = self[letters.lower()] + self[word[len(letters):]]
        self[word] = ids
        return ids

    def pack(self, ids: list[int]) -> bytes:
        return array(self.number, ids).tobytes()


def marks_stand_apart(tokenizer: Tokenizer) -> bool:
    """Whether ASCII letters followed by punctuation have the ids of the letters in lower case, then of the punctuation.

    Then lower-case letters need only the model, without normalizing and splitting, which take most of the time.
    """
    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    letters, marks = string.ascii_letters, MARKS.decode()
    if any(re.fullmatch(f"[A-Za-z]*[{re.escape(marks)}]*", token.content)
           for token in tokenizer.get_added_tokens_decoder().values()):
        return False
    plain = [token.id for token in tokenizer.model.tokenize(letters.lower())]
    return all(ids(letters + mark) == plain + ids(mark) for mark in [*marks, marks])


class WordEncoder:
    """Ids of whole texts by a ``tokenizers`` file whose tokens never hold white space.

    Such a tokenizer gives each run of characters between white space the same ids
    wherever it stands, so a run is encoded once and then looked up.
    """

    def __init__(self, tokenizer_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's cores are Spark's to share
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(tokenizer_path)
        self.width = np.dtype("u2" if tokenizer.get_vocab_size() <= 1 << 16 else "u4")
        self.known = WordIds(tokenizer, "H" if self.width.itemsize == 2 else "I")

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as native numbers of ``width``; none for null."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        return [b"".join(map(self.known.__getitem__, (text or "").encode().split())) for text in texts]


@cache
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder per Python worker: what one task has looked up serves the next."""
    return WordEncoder(tokenizer_path)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, add ``end_id`` to each, and write segments in ``doc_id`` order.

    The texts are put in order before they are encoded, so each is encoded once.  A
    null or empty text is a document of its end id alone; a null ``doc_id`` comes
    first; rows with equal ``doc_id`` stand in the order of their texts' hashes.
    """
    rows = docs.select(column(doc_id).cast("long").alias("doc_id"), column(text).cast("string").alias("text"),
                       F.xxhash64(column(text)).alias("text_hash"))
    ordered = rows.repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.width).tobytes()
        held: list[bytes] = []
        doc_ids: list[int | None] = []
        number = before = size = 0

        def segment() -> pa.RecordBatch:
            ends = np.cumsum([len(ids) for ids in held]) // encoder.width.itemsize
            data = pack_segment(np.frombuffer(b"".join(held), encoder.width), ends)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([before], pa.int64()),
                 pa.array([int(ends[-1])], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([data], pa.binary())], ["part", "segment", "before", "n_ids", "doc_ids", "data"])

        for batch in batches:
            for rows_now in parts(batch, 1):
                for key, ids in zip(rows_now.column(0).to_pylist(), encoder.encode(rows_now.column(1).to_pylist())):
                    held.append(ids + end)
                    doc_ids.append(key)
                    size += len(held[-1]) // encoder.width.itemsize
                    if size >= SEGMENT_IDS:
                        yield segment()
                        number, before, size = number + 1, before + size, 0
                        held.clear()
                        doc_ids = []
        if held:
            yield segment()

    (ordered.select("doc_id", "text")
     .mapInArrow(segments, "part int, segment int, before long, n_ids long, doc_ids array<long>, data binary")
     .write.option("compression", "zstd").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files.

    ``start`` counts the ids of all documents before it.  ``ids`` holds little-endian
    unsigned 32-bit numbers.
    """
    files = spark.read.parquet(path)
    # One number per file that a task wrote: small whatever the corpus holds.
    sizes = files.groupBy("part").agg(F.sum("n_ids")).collect()
    offsets, total = [], 0
    for part, n_ids in sorted(sizes):
        offsets.append((part, total))
        total += n_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, doc_ids, data = (batch.column(k)[row].as_py() for k in range(4))
                ids, boundaries = unpack_segment(data)
                ends = boundaries.decode()
                starts = np.concatenate([[0], ends[:-1]])
                wide = ids.astype("<u4")
                step = max(1, len(ends) * (1 << 20) // max(1, len(ids)))
                for at in range(0, len(ends), step):
                    some = range(at, min(at + step, len(ends)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part] * len(some), pa.int32()), pa.array(doc_ids[at:at + step], pa.int64()),
                         pa.array(starts[at:at + step] + before), pa.array((ends - starts)[at:at + step]),
                         pa.array([wide[starts[k]:ends[k]].tobytes() for k in some], pa.binary())],
                        ["part", "doc_id", "start", "n_tokens", "ids"])

    found = (files.select("part", "before", "doc_ids", "data")
             .mapInArrow(documents, "part int, doc_id long, start long, n_tokens long, ids binary"))
    parts_before = F.broadcast(spark.createDataFrame(offsets, "part int, part_start long"))
    return (found.join(parts_before, "part")
            .select("doc_id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def read_document(data: bytes, k: int) -> np.ndarray:
    """Ids of the k-th document of one segment, found by two selects."""
    ids, ends = unpack_segment(data)
    return ids[ends.select(k - 1) if k else 0:ends.select(k)]


