"""Corpus preparation from raw documents to packed training sequences.

Every stage takes (spark, docs, folder) and works on what its predecessor kept.
``run`` writes each stage's result as Parquet to shared storage and reads it
again, so a stage that is lost to a failed executor starts from files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafeflow.llm import language, mixing, packing, simhash, suffixes
from cafeflow.llm.queries import LANGUAGE_TARGETS
from cafeflow.session import checkpoint_root


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in any language; if no document names its language, those without a letter."""
    model = language.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # Numbered columns, since the language is added to them under names that the documents may have too.
    names = {c: "text" if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)}
    found = language.identify(docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]), model)
    return found.filter(F.col("lang_pred") != language.UNKNOWN).select(*[F.col(n).alias(c) for c, n in names.items()])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur earlier; a document stays even if little of it is left."""
    return suffixes.remove_repeats(docs, in_place=True).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that languages have their target share of tokens."""
    return mixing.resample(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_TARGETS)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("language_mix", mixed_languages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
