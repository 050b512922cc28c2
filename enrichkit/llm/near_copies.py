"""Classes of near-copies among texts, by Order MinHash and banded alignment.

A text is its sequence of five-word shingles, each labelled with how often it has
occurred before.  A sketch takes the few shingles with the least hash values and keeps
them in text order, so equal sketches need common shingles in a common order.  (Marçais
et al., "Locality-sensitive hashing for the edit distance", 2019.)

Texts that share a sketch are candidates.  A shared sketch may join thousands of texts,
so they are not paired with each other: each is compared with the group's most
connected text, which for edited copies is their original, and with the head of a small
random part of the group.  An alignment of the two shingle sequences inside a band then
gives their similarity, and linked texts form a class.

Texts that share a sketch with texts of other classes are then looked at again, without
any limit to the partners of a text.  All their shingles are put in one order, rare ones
first.  Two texts that are similar enough share one of their first shingles in this
order, and a passage that thousands of texts hold comes last, so it brings no texts
together unless it makes up nearly all of them.  (Xiao et al., "Efficient similarity
joins for near duplicate detection", 2008.)  Shingles counted in a few buckets bound how
many two texts can have in common, which rules out most other pairs before their words
are read.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.texts import column, map_texts, words_of
from enrichkit.operators.lookups import lookup
from enrichkit.session import saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
SKETCH_SHINGLES = 3
PART_TEXTS = 8  # texts in a random part of a group, on average
HOT_TEXTS = 1000  # texts of one sketch that are joined apart, by many tasks
RARITY_BINS = 1 << 20  # shingles are counted in so many bins to put rare ones first
BUCKETS = 64  # shingles are counted in so many buckets to bound what two texts have in common
BAND = 0.25  # how far apart two places may lie, as a share of the longer text


def word_hashes(text: str | None) -> np.ndarray:
    """One 32-bit number per word."""
    words = words_of(text)
    return np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, keeping distinct ones distinct."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(words: np.ndarray) -> np.ndarray:
    """A number per run of five words, labelled so that repeats differ; in text order."""
    size = min(SHINGLE_WORDS, len(words))
    found = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for k in range(size):
        found = _mix(found + words[k:k + len(found)].astype(np.uint64) + np.uint64(1))
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    repeats = np.flatnonzero(ordered[1:] == ordered[:-1]) + 1
    if len(repeats):
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        earlier = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
        found[order] = np.where(earlier > 0, _mix(ordered + earlier.astype(np.uint64)), ordered)
    return found


_SEEDS = _mix(np.arange(1, SKETCHES + 1, dtype=np.uint64))[:, None]


def sketches(found: np.ndarray) -> np.ndarray:
    """For each seed, a number made of the least shingles in text order."""
    least = np.broadcast_to(np.arange(min(len(found), SKETCH_SHINGLES)), (SKETCHES, min(len(found), SKETCH_SHINGLES)))
    if len(found) > SKETCH_SHINGLES:
        ranked = (found ^ _SEEDS) * np.uint64(0x9E3779B97F4A7C15)
        ranked ^= ranked >> np.uint64(32)
        least = np.sort(np.argpartition(ranked, SKETCH_SHINGLES - 1)[:, :SKETCH_SHINGLES])
    value = _SEEDS[:, 0]
    for shingle in found[least].T:
        value = _mix(value + shingle)
    return value


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles aligned in order within the band, over all shingles of both texts."""
    common, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(common) < SIMILARITY / (1 + SIMILARITY) * (len(a) + len(b)):
        return len(common) / max(1, len(a) + len(b) - len(common))  # too few, however they lie
    order = np.argsort(at_a)
    at_a, at_b = at_a[order], at_b[order]
    at_b = at_b[np.abs(at_a - at_b) <= BAND * max(len(a), len(b)) + SHINGLE_WORDS]
    if np.all(at_b[1:] > at_b[:-1]):
        aligned = len(at_b)
    else:  # longest increasing run of places
        ends: list[int] = []
        for place in at_b.tolist():
            k = bisect_left(ends, place)
            ends[k:k + 1] = [place]
        aligned = len(ends)
    return aligned / max(1, len(a) + len(b) - aligned)


def near_copy_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, class, class_id) for every row: near-copies share a ``class``.

    ``class_id`` is the least ``doc_id`` of the class, null if all are null; ``text_hash``
    is xxhash64 of the text.  Texts with the same words are always one class.  Texts without words are
    classed with equal texts only, and null counts as the empty text.
    """
    def compute(texts: list) -> tuple[list, list, list]:
        ids, words, keys, counts = [], [], [], []
        for content in texts:
            found = word_hashes(content)
            data = found.tobytes() if len(found) else (content or "").encode()
            ids.append(xxhash.xxh3_128_digest(data, seed=int(len(found) > 0)))
            words.append(found.astype(np.uint16).tobytes())
            runs = shingles(found)
            keys.append(sketches(runs).view(np.int64) if len(found) else [])
            counts.append(np.bincount((runs % BUCKETS).astype(np.int64), minlength=BUCKETS))
        return ids, words, keys, counts

    source = docs.select(column(doc_id).alias("doc_id"), F.xxhash64(column(text)).alias("text_hash"),
                         column(text).alias("text"))
    rows = saved(map_texts(source, "text", compute,
                           {"text_id": pa.binary(), "words": pa.binary(), "sketches": pa.list_(pa.int64()),
                            "counts": pa.list_(pa.int32())},
                           keep=["doc_id", "text_hash"]), "texts")
    # Copies fall away here: a hot text is one row per task before the shuffle.
    words = rows.select("text_id", "words").dropDuplicates(["text_id"])
    texts = rows.select("text_id", "sketches").dropDuplicates(["text_id"])
    counts = rows.select("text_id", "counts").dropDuplicates(["text_id"])
    groups = sketch_groups(texts)
    links = saved(verified(candidates(groups), words), "links")
    linked = connected_classes(links)
    more = saved(verified(separate_candidates(groups, linked, words, counts), words), "more-links")
    merged = connected_classes(between_classes(more, linked)).select(
        F.col("text_id").alias("class"), F.col("class").alias("merged"))
    firsts = rows.groupBy("text_id").agg(F.min("doc_id").alias("first_id"))
    firsts = (firsts.join(linked, "text_id", "left").withColumn("class", F.coalesce("class", "text_id"))
              .join(merged, "class", "left").withColumn("class", F.coalesce("merged", "class")))
    classes = firsts.join(firsts.groupBy("class").agg(F.min("first_id").alias("class_id")), "class")
    return (rows.select("doc_id", "text_hash", "text_id")
            .join(classes.select("text_id", "class", "class_id"), "text_id").drop("text_id"))


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of every class of near-copies, unchanged: the least ``doc_id``'s, null last."""
    classes = near_copy_classes(docs, doc_id, text)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = classes.groupBy("class").agg(F.min(rank).alias("kept")).select(
        F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    rows = docs.select(column(doc_id).alias("doc_id"), F.xxhash64(column(text)).alias("text_hash"),
                       F.struct(*map(column, docs.columns)).alias("row"))
    found = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")),
                      "left_semi")
    return found.dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def sketch_groups(texts: DataFrame) -> DataFrame:
    """One row per text and sketch that other texts have too, with the ``size`` of that group."""
    keyed = texts.select("text_id", F.posexplode("sketches").alias("n", "sketch"))
    groups = keyed.groupBy("sketch").agg(F.count("*").alias("size")).where("size > 1")
    return saved(of_groups(keyed, groups).drop("group_sketch"), "sketch-groups")


def of_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members whose sketch is in ``groups``, with the columns of that row.

    A sketch is made with its number ``n``, so it stands for both."""
    found = lookup(members, groups.withColumnRenamed("sketch", "group_sketch"), "sketch", "group_sketch",
                   broadcast=False, hot_rows=HOT_TEXTS)
    return found.where("group_sketch IS NOT NULL")


def candidates(members: DataFrame) -> DataFrame:
    """Distinct (text_id, head): two texts that may be near-copies.

    At most two heads per text and sketch, however large the groups are.
    """
    members = members.withColumn(
        "part", F.pmod(F.xxhash64("text_id", "n"), F.ceil(F.col("size") / PART_TEXTS)))
    # An original shares its sketches with most of its edited copies.
    central = members.groupBy("text_id").agg(F.sum(F.log2("size")).alias("links"))
    parts = members.join(central, "text_id").groupBy("n", "sketch", "part").agg(
        F.max(F.struct("links", "text_id")).alias("group_head"),
        F.max_by("text_id", F.xxhash64("text_id", "sketch")).alias("part_head"))
    heads = parts.groupBy("n", "sketch").agg(F.max("group_head")["text_id"].alias("head"))
    parts = parts.drop("group_head").join(heads, ["n", "sketch"])
    pairs = (members.join(parts, ["n", "sketch", "part"])
             .select("text_id", F.explode(F.array("head", "part_head")).alias("head")))
    return distinct_pairs(pairs.where("text_id != head"))


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("text_id", "head").alias("text_id"), F.greatest("text_id", "head").alias("head")).distinct()


def separate_candidates(members: DataFrame, classes: DataFrame, words: DataFrame, counts: DataFrame) -> DataFrame:
    """Distinct (text_id, head) that share a sketch group but no class yet, and may be similar enough.

    No pair of such texts that reaches SIMILARITY is left out, however large their groups are.
    """
    placed = members.where("size > 2").join(classes, "text_id", "left").withColumn("class", F.coalesce("class", "text_id"))
    mixed = placed.groupBy("sketch").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least != most")
    unsettled = of_groups(placed, mixed.select("sketch")).select("text_id", "class").distinct()
    unsettled = saved(unsettled.join(words, "text_id"), "unsettled")
    keyed = saved(first_shingles(unsettled, shingle_counts(unsettled)).select(
        "text_id", "class", "length", F.posexplode("firsts").alias("at", "shingle")), "first-shingles")

    # Two texts of a shingle's main class need no comparison, and there may be thousands.
    held = keyed.groupBy("shingle", "class").agg(F.count("*").alias("held"))
    main = held.groupBy("shingle").agg(F.max(F.struct("held", "class"))["class"].alias("main"),
                                       F.count("*").alias("classes")).where("classes > 1")
    keyed = keyed.join(main, "shingle").withColumn("outside", F.col("class") != F.col("main"))
    longer = keyed.select("shingle", "text_id", "class", "length", "at", F.explode(
        F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("outside"))
    # What follows the first common shingle has to suffice; in the shorter text that leaves fewer first ones.
    shorter = keyed.where(F.col("length") - F.col("at") >= least_common(F.col("length"), F.col("length"))).select(
        "shingle", "outside", F.col("text_id").alias("head"), F.col("class").alias("head_class"),
        F.col("length").alias("head_length"), F.col("at").alias("head_at"))
    following = F.least(F.col("length") - F.col("at"), F.col("head_length") - F.col("head_at"))
    pairs = distinct_pairs(longer.join(shorter, ["shingle", "outside"]).where(
        (F.col("class") != F.col("head_class")) & (F.col("head_length") <= F.col("length"))
        & (following >= least_common(F.col("length"), F.col("head_length")))))

    both = pairs.join(counts, "text_id").join(
        counts.select(F.col("text_id").alias("head"), F.col("counts").alias("head_counts")), "head")
    common = total(F.zip_with("counts", "head_counts", lambda a, b: F.least(a, b)))  # at most
    return both.where(common >= least_common(total("counts"), total("head_counts"))).select("text_id", "head")


def least_common(length: Column, other: Column) -> Column:
    """How many shingles two texts of these lengths have in common at SIMILARITY, rounding aside."""
    return SIMILARITY / (1 + SIMILARITY) * (length + other) - 1e-6


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall into each bin."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(RARITY_BINS, np.int64)
        for batch in batches:
            for data in batch.words:
                bins, found = np.unique(shingles(np.frombuffer(data, np.uint16)) % RARITY_BINS, return_counts=True)
                counts[bins.astype(np.int64)] += found
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"bin": used, "n": counts[used]})

    # A few MB, whatever the number of texts.
    found = texts.select("words").mapInPandas(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(RARITY_BINS, np.int64)
    counts[found["bin"].to_numpy()] = found["n"].to_numpy()
    return counts


def first_shingles(texts: DataFrame, counts: np.ndarray) -> DataFrame:
    """Each text's ``length`` in shingles and its ``firsts``: the rarest, of which similar texts share one."""
    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, firsts = [], []
            for data in batch.words:
                found = shingles(np.frombuffer(data, np.uint16))
                order = np.lexsort((found, counts[(found % RARITY_BINS).astype(np.int64)]))
                lengths.append(len(found))
                firsts.append(found[order[:int((1 - SIMILARITY) * len(found) + 1e-6) + 1]].view(np.int64))
            yield pd.DataFrame({"text_id": batch.text_id, "class": batch["class"], "length": lengths, "firsts": firsts})

    return texts.mapInPandas(choose, "text_id binary, class binary, length int, firsts array<long>")


def total(counts: Column | str) -> Column:
    return F.aggregate(counts, F.lit(0), lambda so_far, count: so_far + count)


def verified(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs whose aligned similarity reaches SIMILARITY."""
    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, np.ndarray] = {}
        for batch in batches:
            kept = []
            for text_id, head, a, b in zip(batch.text_id, batch["head"], batch.words, batch.head_words):
                if head not in known:
                    known = {head: shingles(np.frombuffer(b, np.uint16))}
                kept.append(aligned_similarity(shingles(np.frombuffer(a, np.uint16)), known[head]) >= SIMILARITY)
            yield batch.loc[kept, ["text_id", "head"]]

    # The original of thousands of copies is in thousands of pairs.
    pairs = saved(pairs, "pairs")
    both = lookup(pairs, words.select(F.col("text_id").alias("a"), "words"), "text_id", "a",
                  broadcast=False, hot_rows=HOT_TEXTS)
    both = lookup(both, words.select(F.col("text_id").alias("b"), F.col("words").alias("head_words")), "head", "b",
                  broadcast=False, hot_rows=HOT_TEXTS)
    return both.select("text_id", "head", "words", "head_words").mapInPandas(similar, "text_id binary, head binary")


def between_classes(links: DataFrame, classes: DataFrame) -> DataFrame:
    """The links with each text replaced by its class; a text without one stands for itself."""
    for end in ("text_id", "head"):
        named = classes.select(F.col("text_id").alias(end), "class")
        links = links.join(named, end, "left").withColumn(end, F.coalesce("class", end)).drop("class")
    return links.select("text_id", "head")


def connected_classes(links: DataFrame) -> DataFrame:
    """(text_id, class) for every linked text: the least text it is connected with.

    In each round a text takes the least text that a neighbour has, and then what that
    one has, so the distance covered doubles.
    """
    edges = links.select("text_id", "head").union(links.select("head", "text_id"))
    labels = saved(edges.groupBy("text_id").agg(F.least(F.min("head"), "text_id").alias("class")), "classes")
    while True:
        near = (edges.join(labels.select(F.col("text_id").alias("head"), "class"), "head")
                .groupBy("text_id").agg(F.min("class").alias("near")))
        nearer = labels.join(near, "text_id").select("text_id", "class", F.least("class", "near").alias("next"))
        moved = nearer.join(labels.select(F.col("text_id").alias("next"), F.col("class").alias("jump")), "next")
        moved = saved(moved.select("text_id", F.least("next", "jump").alias("class"), F.col("class").alias("old")), "classes")
        labels = moved.drop("old")
        if moved.where("class != old").isEmpty():
            return labels
