"""Token counts behind a digest cache: texts counted before are looked up, only new ones are encoded."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafeflow.llm.common import as_batch, text_slices

CACHE_SCHEMA = "text_digest string, tokenizer string, n_tokens long"
# Words whose counts a task remembers before it starts afresh.
REMEMBERED = 1 << 19


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file; counts made with another file are never reused."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def count_tokens(texts: list[str], tokenizer, seen: dict[str, int]) -> list[int]:
    """Tokens of each text, for tokenizers that drop white space and never join words across it.

    ``seen`` keeps the counts of words between calls, so a word is encoded once.
    """
    split = [t.replace("\n", " ").split(" ") for t in texts]
    if len(seen) > REMEMBERED:
        seen.clear()
    new = list({w for words in split for w in words if w not in seen})
    for at in range(0, len(new), 1 << 16):
        part = new[at:at + (1 << 16)]
        seen.update(zip(part, map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False))))
    return [sum(map(seen.__getitem__, words)) for words in split]


def encode_counts(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """``text_digest`` and ``n_tokens`` of the rows (``text_digest``, ``text``)."""
    schema = pa.schema([("text_digest", pa.string()), ("n_tokens", pa.int64())])

    def run(batches):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, seen = None, {}
        for batch in text_slices(batches):
            tokenizer = tokenizer or Tokenizer.from_file(tokenizer_path)
            yield as_batch(schema, batch.column("text_digest"),
                           count_tokens(batch.column("text").to_pylist(), tokenizer, seen))

    return texts.select("text_digest", "text").mapInArrow(run, "text_digest string, n_tokens long")


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Counts stored in ``folder``, one row per text and tokenizer; empty if nothing is stored yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs may have stored the same text; their counts are equal.
    return (spark.read.schema(CACHE_SCHEMA).parquet(folder)
            .groupBy("text_digest", "tokenizer").agg(F.max("n_tokens").alias("n_tokens")))


def token_counts(docs: DataFrame, tokenizer_path: str, cache: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    ``cache`` is a folder on shared storage. Texts are known by the digest of
    their content; those without a stored count for this tokenizer file are
    encoded once each, however many documents hold them, and appended. Null
    texts count as empty. Repeated rows stay, and further columns are ignored.
    ``tokenizer_path`` must exist on every executor.
    """
    version = tokenizer_version(tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    # Line ends do not change a count, so texts that differ in them share one entry.
    content = F.replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    keyed = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(content, 256).alias("text_digest"), content.alias("text"))
    known = read_cache(docs.sparkSession, cache).filter(F.col("tokenizer") == version).select("text_digest", "n_tokens")
    # Copies are dropped before the join, on the side that reads them, so a frequent text stays one row.
    misses = keyed.select("text_digest", "text").dropDuplicates(["text_digest"]).join(known, "text_digest", "left_anti")
    (encode_counts(misses, tokenizer_path).select("text_digest", F.lit(version).alias("tokenizer"), "n_tokens")
     .write.mode("append").parquet(cache))
    stored = read_cache(docs.sparkSession, cache).filter(F.col("tokenizer") == version).select("text_digest", "n_tokens")
    return (keyed.drop("text").join(stored, "text_digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "text_digest"))
