"""The corpus operators applied to whole tables of a folder, with compact result rows.

Every function takes (spark, folder), where ``folder`` holds one Parquet table
per name (``documents``, ``labels``, ``pages``, ``embeddings``). Tokenizer files
come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cafeflow.llm import embeddings, language, licenses, mixing, packing, search, simhash, suffixes, tokens, toxicity, warc
from cafeflow.session import checkpoint_root

# Share of the tokens that each language should have in a training mix.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Fold of a document, from its id; documents without id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _new_folder(spark: SparkSession, kind: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to repeat each document so that languages have their target share of tokens."""
    docs = _table(spark, folder, "documents")
    return mixing.mix(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_TARGETS).drop("key")


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Ten vectors of largest inner product for every hundredth vector."""
    return search.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the ids."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _fold(3) == 1
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").filter(~held_out)
    scored = toxicity.score(docs, toxicity.fit(docs.join(labels, "doc_id")))
    return scored.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back."""
    archives = _new_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the ids."""
    docs, held_out = _table(spark, folder, "documents"), _fold(4) == 2
    model = language.fit(docs.filter(~held_out))
    return language.identify(docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages that occur earlier."""
    docs = _table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    return suffixes.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, through a new digest cache."""
    return tokens.token_counts(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), _new_folder(spark, "token-counts")
                               ).drop("text_digest")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    return packing.piece_digests(packing.pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or granted in every document."""
    docs = _table(spark, folder, "documents")
    return licenses.scan(docs, licenses.build_index(docs))
