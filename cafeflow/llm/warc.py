"""WARC archives: written by Spark's text writer, read back through verified record boundaries.

An archive is cut at every ``WARC/1.0`` line, which a payload may hold as well.
Each cut is a candidate record, whose header names the offset of its successor.
Only candidates reachable from the start of the file are records; they are found
by pointer jumping, which doubles the distance covered in every step.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cafeflow.llm.common import saved

MAGIC = "WARC/1.0\r\n"
CLOSE = "\r\n\r\n"
BROADCAST_ROWS = 100_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(date: str) -> Column:
    """Text of a record, without the blank lines that close it."""
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))
    head = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        # A line break in a URL would end its header line.
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.sha1("payload"), F.lit("\r\nX-Payload-Length: "), F.octet_length("payload").cast("string"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"),
                                 F.lit(f">\r\nWARC-Profile: {REVISIT_PROFILE}"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body).cast("string")


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 1000, records_per_file: int = 4096, date: str | None = None) -> None:
    """Write one record for each row (``page_id``, ``url``, ``html``) to gzipped archives in ``folder``.

    Of equal payloads of at least ``revisit_from`` bytes the one with the largest
    page_id is stored and the others refer to it. Null payloads are empty.
    ``date`` is the capture time, now unless given.
    """
    rows = (pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
            .withColumn("content", F.when(F.octet_length("payload") >= revisit_from, F.sha2("payload", 256))))
    # The list of revisits is built from digests alone. Pages meet it without a shuffle while it is short.
    known = rows.filter("content is not null").select("page_id", "content")
    latest = known.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = saved(known.join(latest.drop("n"), "content").filter("page_id < refers_to").distinct())
    revisits = F.broadcast(revisits) if revisits.count() <= BROADCAST_ROWS else revisits
    (rows.join(revisits, ["page_id", "content"], "left")
     .select(_record(date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("value"))
     .write.option("lineSep", CLOSE).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder))


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Text between magic lines: ``file``, ``line`` (its order in the file), ``raw``."""
    # A block of a large plain file is read by a task of its own, so order by block first.
    return (spark.read.option("lineSep", MAGIC).text(folder)
            .select(F.col("_metadata.file_path").alias("file"),
                    F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("line"),
                    F.col("value").cast("binary").alias("raw")))


def _placed(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``begin``, the offset of the magic line before each one, given ``size`` in bytes."""
    before = Window.partitionBy("file").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("begin", F.sum(F.col("size") + len(MAGIC)).over(before) - len(MAGIC)).filter("begin is not null")


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every place in the archives of ``folder`` that looks like a record, with its header fields.

    ``begin`` is the offset of its magic line and ``next`` the offset where the
    header puts the next record, null without a valid length. ``payload_digest``
    is null if the payload goes on after the next magic line.
    """
    split = F.locate(CLOSE, F.col("raw").cast("string"))
    # Offsets count bytes: the header is cut off as text and measured as bytes.
    header = F.substring_index(F.col("raw").cast("string"), CLOSE, 1)
    parsed = (_pieces(spark, folder).withColumn("header", F.when(split > 0, header)).withColumn("size", F.octet_length("raw").cast("long"))
              .withColumn("length", _field("Content-Length").try_cast("long"))
              .withColumn("skip", F.octet_length("header").cast("long") + len(CLOSE)))
    payload = F.substring(F.col("raw"), (F.col("skip") + 1).cast("int"), F.col("length").cast("int"))
    whole = F.col("length") <= F.col("size") - F.col("skip")
    fields = parsed.select(
        "file", "line", "size", "length", "skip", _field("WARC-Type").alias("record_type"),
        F.regexp_extract("header", r"WARC-Record-ID: <urn:page:(-?\d+)>", 1).try_cast("long").alias("page_id"),
        F.regexp_extract("header", r"WARC-Refers-To: <urn:page:(-?\d+)>", 1).try_cast("long").alias("refers_to"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("stated_digest"),
        _field("X-Payload-Length").try_cast("long").alias("stated_bytes"), F.when(whole, F.sha1(payload)).alias("payload_digest"))
    return _placed(fields).withColumn("next", F.when(F.col("length") >= 0, F.col("begin") + len(MAGIC) + F.col("skip") + F.col("length") + len(CLOSE)))


def _reachable(links: DataFrame) -> DataFrame:
    """Offsets (``file``, ``begin``) on the chain of ``next`` that starts at offset 0 of each file."""
    marked = saved(links.select("file", "begin", F.col("next").alias("jump"), (F.col("begin") == 0).alias("reached")))
    while True:
        # Records reached so far mark those one jump ahead; then every jump doubles.
        ahead = marked.filter("reached and jump is not null").select("file", F.col("jump").alias("begin"), F.lit(True).alias("hit"))
        far = marked.select("file", F.col("begin").alias("jump"), F.col("jump").alias("further"))
        step = saved(marked.join(ahead, ["file", "begin"], "left").join(far, ["file", "jump"], "left")
                     .select("file", "begin", F.col("further").alias("jump"), (F.col("reached") | F.col("hit").isNotNull()).alias("reached")))
        if not step.filter("jump is not null").limit(1).count():
            return step.filter("reached").select("file", "begin")
        marked = step


def _rejoined(spark: SparkSession, folder: str, broken: DataFrame) -> DataFrame:
    """Digests of payloads that hold magic lines, put together from their pieces."""
    spans = broken.select("file", F.col("begin").alias("record"), "next", "skip", "length")
    pieces = (_placed(_pieces(spark, folder).withColumn("size", F.octet_length("raw").cast("long"))).join(spans, "file")
              .filter("begin >= record and begin < next"))
    texts = F.transform(F.sort_array(F.collect_list(F.struct("begin", "raw"))), lambda p: p["raw"].cast("string"))
    body = F.concat_ws(MAGIC, texts).cast("binary")
    return (pieces.groupBy("file", "record", "skip", "length").agg(body.alias("body"))
            .select("file", F.col("record").alias("begin"),
                    F.sha1(F.substring("body", (F.col("skip") + 1).cast("int"), F.col("length").cast("int"))).alias("joined_digest")))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record in the archives of ``folder``.

    ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in hex, of the
    payload as read, or as stated by a revisit), ``record_type`` and
    ``refers_to`` (null for responses). Text inside a payload that looks like a
    record is not one.
    """
    found = saved(candidates(spark, folder))
    records = saved(found.join(_reachable(found), ["file", "begin"]))
    broken = records.filter("payload_digest is null and length is not null")
    if not broken.isEmpty():
        records = (records.join(_rejoined(spark, folder, broken), ["file", "begin"], "left")
                   .withColumn("payload_digest", F.coalesce("payload_digest", "joined_digest")))
    revisit = F.col("record_type") == "revisit"
    return records.select("page_id", F.when(revisit, F.col("stated_bytes")).otherwise(F.col("length")).alias("payload_bytes"),
                          F.when(revisit, F.col("stated_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
                          "record_type", "refers_to")
