"""Prepare a training corpus: five stages from raw documents to output shards.

Each stage takes the documents that the one before it kept, as read back from the files
it wrote, so a failed run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.llm import contamination, language, mixture, near_copies
from enrichkit.llm.queries import held_out, shard_documents, stored_bytes
from enrichkit.session import checkpoint_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without any text in a language."""
    profiles = language.learn_profiles(docs.where(~held_out()))
    if not profiles:  # no labels to learn from: any letters count as a language
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = language.identify_language(docs, profiles)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every class of near-copies."""
    return near_copies.keep_one_each(docs).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that benchmark passages make up in a notable part."""
    found = contamination.find_contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.where(~F.col("contaminated")).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each source's share: a row is the part of a document in one drawn block."""
    parts = mixture.mix_sources(docs.select(*COLUMNS)).where(F.col("shard").isNotNull())
    return parts.select("row.doc_id", F.col("part").alias("text"), "row.lang", "row.source",
                        F.length("part").cast("long").alias("n_chars"))


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with their output shard and place."""
    sized = docs.select(*COLUMNS, stored_bytes().alias("size"), F.xxhash64("text").alias("text_hash"))
    return shard_documents(sized).drop("text_hash")


STAGES = [("language identification", keep_known_languages), ("near-copies", drop_near_copies),
          ("benchmark decontamination", drop_contaminated), ("source mixture", mix), ("shards", shard)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table of ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
