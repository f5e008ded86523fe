"""Near-duplicate documents by SimHash: fingerprints of word shingles that differ in few bits.

Two fingerprints that differ in at most ``d`` of 64 bits agree on at least
``s`` of ``d + s`` blocks (pigeonhole), so each fingerprint is filed under every
choice of ``s`` blocks and only fingerprints filed together are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cafeflow.llm.common import as_batch, connected_components, group_bounds, saved, text_slices, unused_names, whole_groups

SHINGLE_SEED = 42
# Shingles whose bits are counted at a time, so that a very long text needs no more memory.
CHUNK = 1 << 16
# Fingerprints of one block that are compared in one go; more are compared by several tasks.
CROWD = 8192


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the lower-cased (A-Z) text over shingles of ``words`` words; 0 without words.

    Words are separated by ASCII white space and joined by one space. A text
    of fewer words is one shingle. A bit is set if more than half of all
    shingles, repeats included, have it set in their 64-bit XXHash.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    lo, hi = starts[:n].tolist(), ends[len(parts) - n:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        hashes = np.array([digest(joined[a:b], SHINGLE_SEED) for a, b in zip(lo[at:at + CHUNK], hi[at:at + CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and signed 64-bit ``fingerprint`` of every row of ``docs``."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches):
        for batch in text_slices(batches):
            yield as_batch(schema, batch.column("doc_id"), batch.column("text_key"),
                           [fingerprint(t, words) for t in batch.column("text").to_pylist()])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, fingerprint long")


def _bits_apart(x: np.ndarray, y) -> np.ndarray:
    # Counting bits of signed numbers would count those of their magnitude.
    return np.bitwise_count((x ^ y).view(np.uint64))


def _spanning_links(group: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """True links that connect all linked fingerprints of one block, at most one per merge."""
    label, links = np.arange(len(group)), []
    for i in range(1, len(group)):
        near = np.flatnonzero(_bits_apart(group[:i], group[i]) <= max_bits)
        if len(near):
            roots, first = np.unique(label[near], return_index=True)
            links += [(group[i], group[j]) for j in near[first]]
            if len(roots) > 1:
                label[:i][np.isin(label[:i], roots)] = roots[0]
            label[i] = roots[0]
    return links


def split_crowds(sized: DataFrame) -> DataFrame:
    """Blocks of more than CROWD fingerprints as smaller ``block``s in which any two of them still meet.

    ``sized`` has the number of fingerprints ``n`` of each ``block``. They are
    dealt to parts of about CROWD, and each pair of parts is a block of its own.
    """
    parts, other = F.ceil(F.col("n") / CROWD).cast("int"), F.col("other")
    dealt = (sized.filter(F.col("n") > CROWD).withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))).filter(F.col("part") != other))
    return dealt.select(F.xxhash64("block", F.least("part", other), F.greatest("part", other)).alias("block"), "fingerprint")


def block_links(fps: DataFrame, max_bits: int, shared: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect every pair within ``max_bits`` bits.

    A crowded block yields only links that join groups not joined before, so
    the output stays in proportion to the fingerprints, not to their pairs.
    """
    count = max_bits + shared
    edges = [64 * i // count for i in range(count + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in
              (sum(chosen) for chosen in combinations(masks, shared))]
    keyed = fps.select("fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("table", "mask")
                       ).select(F.xxhash64("table", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("block"), "fingerprint")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches):
        for table in whole_groups(batches, "block"):
            fp = table.column("fingerprint").to_numpy()
            starts, sizes = group_bounds(table.column("block").to_numpy())
            pairs = starts[sizes == 2]
            near = pairs[_bits_apart(fp[pairs], fp[pairs + 1]) <= max_bits]
            links = list(zip(fp[near], fp[near + 1]))
            for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
                links += _spanning_links(fp[s:s + n], max_bits)
            yield as_batch(schema, [x for x, _ in links], [y for _, y in links])

    sized = keyed.repartition("block").withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("block")))
    usual = sized.filter(F.col("n") <= CROWD).select("block", "fingerprint").sortWithinPartitions("block")
    crowds = split_crowds(sized).repartition("block").sortWithinPartitions("block")
    return usual.mapInArrow(run, "a long, b long").union(crowds.mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, ``group`` and ``text_key`` of every row of ``docs``.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable by links, the document's
    own included. Null and blank texts have fingerprint zero and link like any
    other. Rows without doc_id take part as members and never name a
    component. ``group`` is the component's smallest fingerprint, as a signed
    number. An empty table gives no rows; further columns are ignored.
    """
    marked = saved(fingerprints(docs, words))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    roots = connected_components(block_links(distinct, max_bits))
    classed = saved(distinct.join(roots, distinct.fingerprint == roots.node, "left")
                    .select("fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")))
    named = (classed.join(classed.groupBy("root").agg(F.min("first_doc").alias("component_id")), "root")
             .select("fingerprint", "component_id", F.col("root").alias("group")))
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "group", "text_key")


def keep_one(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest doc_id."""
    doc, key = unused_names(docs, "doc", "key")
    last = F.lit((1 << 63) - 1)
    first = F.min(F.struct(F.coalesce("doc_id", last).alias(doc), F.col("text_key").alias(key)))
    chosen = near_duplicates(docs, words, max_bits).groupBy("group").agg(first.alias("first")).select(f"first.{doc}", f"first.{key}")
    keyed = docs.withColumns({doc: F.coalesce(F.col("doc_id").cast("long"), last), key: F.xxhash64("text")})
    return keyed.join(chosen, [doc, key], "left_semi").dropDuplicates([doc, key]).drop(doc, key)
