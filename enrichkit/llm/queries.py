"""The text operators applied to a folder of tables, with one result row per record.

Results are compact digests: counts, spans and checksums that can be compared between
runs without storing the texts again.
"""

from __future__ import annotations

import hashlib
import os
import string
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.llm import (chat_format, contamination, language, manifest, mixture, near_copies, page_text, secrets,
                           size_shards, text_rules, token_counts, token_files, whitening)
from enrichkit.llm.texts import map_texts
from enrichkit.session import checkpoint_dir

HELD_OUT_FOLDS = 5
END_OF_TEXT_ID = 2
SHARDS = 40
CONTEXT_TOKENS = 1024
RECORD_BYTES = 16  # what a shard stores for each document besides its text


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Format chats (conv_id, record) and digest what a reader of the text gets back."""
    def compute(texts: list) -> tuple:
        rows = []
        for formatted, spans in map(split_spans, texts):
            turns = chat_format.read_turns(formatted)
            loss = "".join(chat_format.unescape(formatted[start:end]) for start, end in spans)
            lines = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((len(turns), sha256(lines), len(loss), sha256(loss), len(formatted)))
        return tuple(zip(*rows))

    def split_spans(value: str) -> tuple[str, list[tuple[int, int]]]:
        spans, _, formatted = value.partition("\n")
        return formatted, [tuple(map(int, span.split("-"))) for span in spans.split()]

    formatted = chat_format.format_chats(chats, keep=["conv_id"])
    spans = F.transform("loss_spans", lambda span: F.concat_ws("-", span["start"], span["end"]))
    return map_texts(formatted.select("conv_id", F.concat(F.array_join(spans, " "), F.lit("\n"), "formatted").alias("text")),
                     "text", compute, {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
                                       "loss_sha256": pa.string(), "formatted_chars": pa.int64()}, keep=["conv_id"])


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def main_text_of_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's main text and its length in code points."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return page_text.extract_text(pages, keep=["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))


def token_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode the documents to token files and read back where each one lies."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_documents(spark, base_dir), path, tokenizer, END_OF_TEXT_ID)
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shard_documents(docs: DataFrame) -> DataFrame:
    """Put documents into shards of near equal bytes; equal texts stay together while they fit.

    ``docs`` has doc_id, size and text_hash, and whatever else is to be kept.
    """
    return size_shards.shard_by_size(docs, SHARDS, "size", group=["text_hash"], spread=["doc_id"])


def stored_bytes() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and its place there."""
    docs = read_documents(spark, base_dir).select(
        "doc_id", "text", stored_bytes().alias("size"), F.xxhash64("text").alias("text_hash"))
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    return shard_documents(docs).select("doc_id", "size", checksum, F.lit("bytes").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, by profiles of the documents that are not held out."""
    docs = read_documents(spark, base_dir)
    profiles = language.learn_profiles(docs.where(~held_out()))
    return language.identify_language(docs, profiles, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and all spans."""
    found = secrets.find_secrets(read_documents(spark, base_dir), keep=["doc_id"])
    plain = secrets.KINDS[:3]

    def of_kinds(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *(F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in plain),
                        F.sha2(joined(of_kinds(plain)), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def document_text_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept.

    The compression limits are fitted to all documents labelled good.
    """
    docs = read_documents(spark, base_dir)
    good = spark.read.parquet(f"{base_dir}/labels.parquet").where("quality = 1").select("doc_id")
    strictness = text_rules.measure_strictness(docs, good=good)
    return text_rules.apply_text_rules(docs, keep=["doc_id"], strictness=strictness)


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's class of near-copies, named by its least document id."""
    return near_copies.near_copy_classes(read_documents(spark, base_dir)).select("doc_id", "class_id")


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = read_documents(spark, base_dir).select("doc_id", "source", "text")
    parts = mixture.mix_sources(docs)
    words = F.coalesce(F.regexp_count("part", F.lit(mixture.WORD)), F.lit(0))
    taken = parts.groupBy("row.doc_id", "place", "size", "source_size", "target").agg(
        F.sum(F.when(F.col("shard").isNotNull(), words).otherwise(0)).cast("long").alias("taken"))
    return taken.drop("place")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document shares with the benchmark."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    found = contamination.find_contamination(read_documents(spark, base_dir), benchmark, keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's proof in the dataset's manifest, checked after some texts have lost their capitals."""
    docs = read_documents(spark, base_dir)
    values = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select("doc_id", "source", manifest.row_digest(*values).alias("leaf"),
                         F.when(held_out(), manifest.row_digest(*values[:-1], lowered)).alias("changed"))
    leaves = leaves.withColumn("found", F.coalesce("changed", "leaf"))
    return manifest.prove_rows(leaves, group="source", order="doc_id").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tokens every document has, and whether it outgrows one context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(read_documents(spark, base_dir), path, keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable embedding on the main components of the distinct vectors, one row per component."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "embedding")
    found = whitening.whiten(vectors, "embedding")
    return found.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "total", "deviation", "explained",
                        "identity_error").select(
        "vec_id", (F.col("at") + 1).alias("component"), F.col("total").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get("explained", "at").alias("explained"), "identity_error")
