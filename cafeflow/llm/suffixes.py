"""Removal of passages that occur earlier in the corpus, by sorting suffixes one bucket at a time.

Every text position that begins a string of ``length`` bytes is a suffix to
place. Strings are dealt to buckets by the smallest hash of the 8-byte pieces
inside them, so equal strings meet in one bucket and neighbouring strings mostly
travel together as one stretch of text. A bucket is a few megabytes whatever the
size of the corpus, and is sorted on its own:

1. Positions of a difference cover are ranked first. For any two positions some
   shift below its period puts both in the cover, so equal strings always share
   an equal cover string; suffixes near no repeated one are unique and drop out.
2. The other suffixes are sorted by a hash of their string, and ties are
   confirmed byte by byte. All but the earliest of equal strings are covered.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cafeflow.llm.common import as_batch, text_slices, unused_names

PIECE = 8
# A difference cover modulo 57: every residue is the difference of two of these.
COVER, PERIOD = np.array([0, 1, 3, 13, 32, 36, 43, 52]), 57
SLICE_BYTES = 8 << 20
BUCKET_BYTES = 6 << 20
HEAVY_BITS = 20
_CODEC = partial(pa.Codec, "zstd", compression_level=5)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _words(text: bytes) -> np.ndarray:
    """The eight bytes from every position of ``text``, which ends in eight spare bytes."""
    return np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))


def _mix(seed: np.ndarray, word: np.ndarray) -> np.ndarray:
    out = (seed ^ word) * _ODD
    return out ^ (out >> np.uint64(29))


def _string_hash(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the ``length`` bytes from each position (at least eight)."""
    out = np.full(len(at), length, np.uint64)
    for shift in [*range(0, length - 8, 8), length - 8]:
        out = _mix(out, words[at + shift])
    return out


def _piece_hash(text: bytes, heavy: np.ndarray | None) -> np.ndarray:
    """32-bit hash of the piece at every position; pieces found in many documents sort last."""
    words = _words(text)
    last = PIECE - 8  # two words, which may overlap, hold a piece
    out = (_mix(_mix(words[:len(words) - last], np.uint64(PIECE)), words[last:]) >> np.uint64(32)).astype(np.uint32)
    if heavy is not None:
        out = (out >> np.uint32(1)) | (heavy[out & np.uint32((1 << HEAVY_BITS) - 1)].astype(np.uint32) << np.uint32(31))
    return out


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def stretches(texts: list[bytes], length: int, heavy: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring strings with the same smallest piece: text number, begin, end, that piece's hash."""
    joined = b"".join(texts) + bytes(length + 16)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.cumsum(sizes) - sizes
    count = np.maximum(0, sizes - length + 1)  # strings of each text
    least = _sliding_min(_piece_hash(joined, heavy), length - PIECE + 1)
    owner = np.flatnonzero(count)
    fresh = np.concatenate([[True], least[1:] != least[:-1]])
    fresh[begin[owner]] = True
    inside = np.zeros(len(least) + 1, np.int8)
    np.add.at(inside, begin[owner], 1)
    np.add.at(inside, (begin + count)[owner], -1)
    start = np.flatnonzero(fresh & (np.cumsum(inside[:-1]) > 0))
    text = np.searchsorted(begin[owner], start, "right") - 1
    text = owner[text]
    stop = np.minimum(np.append(start[1:], len(joined)), (begin + count)[text]) + length - 1
    return text, start - begin[text], stop - begin[text], least[start]


def covered_spans(text: bytes, doc: np.ndarray, key: np.ndarray, start: np.ndarray, size: np.ndarray, length: int):
    """Spans of one bucket whose strings start earlier too, as arrays (doc, key, begin, end).

    ``text`` joins the stretches of the bucket; stretch ``i`` has ``size[i]``
    bytes and lies at ``start[i]`` of document ``doc[i]``. Earlier means a
    smaller (doc, start), not an earlier stretch.
    """
    words = _words(text + bytes(length + 8))
    first = np.cumsum(size) - size
    # 1. Rank the cover sample and mark the suffixes near repeated cover strings.
    sample = (np.arange(0, len(text), PERIOD)[:, None] + COVER).ravel()
    sample = sample[sample < len(text)]
    rank = _string_hash(words, sample, length - PERIOD + 1)
    order = np.argsort(rank)
    same = np.diff(rank[order]) == 0
    repeated = np.zeros(len(rank), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    mark = np.zeros(len(text) + PERIOD + 1, np.int32)
    hits = sample[repeated]
    np.add.at(mark, np.maximum(0, hits - PERIOD + 1), 1)
    np.add.at(mark, hits + 1, -1)
    near = np.cumsum(mark[:len(text)]) > 0
    ends = np.zeros(len(text) + 1, np.int8)  # the last length - 1 bytes of a stretch begin no string
    ends[first] += 1
    ends[first + size - length + 1] -= 1
    at = np.flatnonzero(near & (np.cumsum(ends[:-1]) > 0))
    if not len(at):
        return tuple(np.empty(0, np.int64) for _ in range(4))
    # 2. Sort the suffixes and find the earliest of each group of equal ones.
    value = _string_hash(words, at, length)
    order = np.argsort(value)
    value, at = value[order], at[order]
    groups = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
    sizes = np.diff(np.append(groups, len(at)))
    tied = np.repeat(sizes > 1, sizes)
    at, sizes = at[tied], sizes[sizes > 1]
    if not len(at):
        return tuple(np.empty(0, np.int64) for _ in range(4))
    groups = np.cumsum(sizes) - sizes
    model = np.repeat(at[groups], sizes)
    equal = np.ones(len(at), bool)
    for shift in [*range(0, length - 8, 8), length - 8]:
        equal &= words[at + shift] == words[model + shift]
    owner = np.searchsorted(first, at, "right") - 1
    place = start[owner] + at - first[owner]
    # Stretches come in any order, so the earliest string is looked up by document and place.
    later = doc[owner] > np.repeat(np.minimum.reduceat(doc[owner], groups), sizes)
    covered = later | (place > np.repeat(np.minimum.reduceat(np.where(later, np.iinfo(np.int64).max, place), groups), sizes))
    if not equal.all():  # different strings with one hash: settle their groups by the strings themselves
        group = np.repeat(np.arange(len(sizes)), sizes)
        for g in np.unique(group[~equal]):
            seen = {}
            for i in sorted(np.flatnonzero(group == g), key=lambda i: (doc[owner[i]], place[i])):
                here = (doc[owner[i]], place[i])
                covered[i] = seen.setdefault(text[at[i]:at[i] + length], here) < here
    at = np.sort(at[covered])
    if not len(at):
        return tuple(np.empty(0, np.int64) for _ in range(4))
    owner = np.searchsorted(first, at, "right") - 1
    run = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(owner) > 0)]))
    last = np.append(run[1:], len(at)) - 1
    owner = owner[run]
    return doc[owner], key[owner], start[owner] + at[run] - first[owner], start[owner] + at[last] - first[owner] + length


def _heavy_pieces(docs: DataFrame, rows: int, sample_rows: int = 2000, share: float = 0.01) -> np.ndarray:
    """Hash slots of pieces that more than ``share`` of about ``sample_rows`` documents hold.

    They serve as smallest piece only where nothing else is left, so a line that
    many documents share does not fill one bucket. Results do not depend on them.
    """
    schema = pa.schema([("slots", pa.binary())])

    def run(batches):
        held, seen = np.zeros(1 << HEAVY_BITS, np.int32), 0
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            for text in batch.column("text").to_pylist():
                hashes = _piece_hash(text + bytes(16), None) & np.uint32((1 << HEAVY_BITS) - 1)
                held[np.unique(hashes)] += 1
                seen += 1
        yield as_batch(schema, [np.packbits(held > max(3, share * seen)).tobytes()])

    chosen = docs.filter(F.pmod(F.xxhash64("key", "doc"), F.lit(1_000_003)) < min(1.0, sample_rows / max(1, rows)) * 1_000_003)
    found = chosen.select("text").repartition(1).mapInArrow(run, "slots binary").first()
    return np.unpackbits(np.frombuffer(found.slots, np.uint8)).astype(bool) if found else np.zeros(1 << HEAVY_BITS, bool)


def find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """Spans (``doc``, ``key``, ``begin``, ``end``) of the rows (``doc``, ``key``, binary ``text``) that start earlier too."""
    rows, total = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    buckets = max(1, int(3.4 * (total or 0) / BUCKET_BYTES))
    heavy = _heavy_pieces(docs, rows)
    schema = pa.schema([("bucket", pa.int32()), ("heads", pa.int64()), ("size", pa.int64()), ("packed", pa.binary())])
    span_schema = pa.schema([("doc", pa.int64()), ("key", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())])

    def deal(batches):
        for number, batch in enumerate(text_slices(batches, max_bytes=SLICE_BYTES)):
            doc, key = batch.column("doc").to_numpy(), batch.column("key").to_numpy()
            order = np.argsort(doc, kind="stable")
            doc, key, raw = doc[order], key[order], batch.column("text")
            texts = [raw[i].as_py() for i in order.tolist()]
            text, begin, end, piece = stretches(texts, length, heavy)
            # A stretch seen before in this slice is covered whole and goes no further.
            seen, parts, again = {}, [], np.zeros(len(text), bool)
            for i, (t, b, e) in enumerate(zip(text.tolist(), begin.tolist(), end.tolist())):
                part = texts[t][b:e]
                parts.append(part)
                if (j := seen.setdefault(part, i)) != i and (doc[text[j]], begin[j]) < (doc[t], b):
                    again[i] = True
            heads = np.column_stack([doc[text], key[text], begin, end]).astype("<i8")
            bucket = _mix(piece.astype(np.uint64), np.uint64(1)) % np.uint64(buckets)
            left = np.flatnonzero(~again)
            left = left[np.argsort(bucket[left], kind="stable")]
            cuts = np.flatnonzero(np.concatenate([[True], np.diff(bucket[left]) != 0])).tolist() if len(left) else []
            out = []
            for lo, hi in zip(cuts, [*cuts[1:], len(left)]):
                joined = b"".join(parts[i] for i in left[lo:hi].tolist())
                out.append((int(bucket[left[lo]]), *_packed(heads[left[lo:hi]], joined)))
            if again.any():
                out.append((int(doc[0] + number) % buckets, *_packed(_merged(heads[again]), b"")))
            if out:
                yield as_batch(schema, *zip(*out))

    def settle(table: pa.Table) -> pa.Table:
        heads, texts, done = [], [], []
        for row in zip(*(table.column(c).to_pylist() for c in ("heads", "size", "packed"))):
            head, text = _unpacked(*row)
            (heads if text else done).append(head)
            texts.append(text)
        spans = done
        if heads:
            head = np.concatenate(heads)
            spans = [*done, np.column_stack(covered_spans(b"".join(texts), head[:, 0], head[:, 1], head[:, 2], head[:, 3] - head[:, 2], length))]
        return pa.Table.from_batches([as_batch(span_schema, *np.concatenate(spans).T.copy())])

    return (docs.mapInArrow(deal, "bucket int, heads long, size long, packed binary")
            .groupBy("bucket").applyInArrow(settle, "doc long, key long, begin long, end long"))


def _packed(heads: np.ndarray, text: bytes) -> tuple[int, int, bytes]:
    """Number of heads, size before compression, and heads column by column with their text, compressed."""
    whole = heads[:, 0].astype("<i8").tobytes() + heads[:, 1:].T.astype("<i4").tobytes() + text
    return len(heads), len(whole), _CODEC().compress(whole, asbytes=True)


def _unpacked(count: int, size: int, packed: bytes) -> tuple[np.ndarray, bytes]:
    whole = _CODEC().decompress(packed, size, asbytes=True)
    rest = np.frombuffer(whole, "<i4", 3 * count, 8 * count).reshape(3, count)
    return np.column_stack([np.frombuffer(whole, "<i8", count), *rest]), whole[20 * count:]


def _merged(spans: np.ndarray) -> np.ndarray:
    """Rows (doc, key, begin, end), with overlapping and touching spans of a document joined."""
    spans = spans[np.lexsort((spans[:, 2], spans[:, 1], spans[:, 0]))]
    # Ends grow within a document, because all its spans come from stretches in order.
    fresh = np.concatenate([[True], (np.diff(spans[:, 0]) != 0) | (np.diff(spans[:, 1]) != 0) | (spans[1:, 2] > spans[:-1, 3])])
    out = spans[fresh].copy()
    out[:, 3] = np.maximum.reduceat(spans[:, 3], np.flatnonzero(fresh))
    return out


def remove_repeats(docs: DataFrame, length: int = 100, in_place: bool = False) -> DataFrame:
    """All columns of ``docs`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    With ``in_place`` the result has the columns of ``docs``, and ``text`` is what
    stays of it without characters that were cut in two.

    A byte is removed if a string of ``length`` bytes over it also starts
    earlier: in a document with a smaller doc_id, or earlier in the same one.
    Strings are judged on the texts as given and never cross documents. ``kept``
    joins the bytes that stay. Null texts count as empty, a null doc_id as the
    smallest. Rows with equal doc_id and text are one document given twice, and
    both stay. Columns of ``docs`` with
    the added names are replaced, unless nothing is added.
    """
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    kept = docs if in_place else docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added])
    text, doc = F.coalesce("text", F.lit("")).cast("binary"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    spans = find_repeats(docs.select(doc.alias("doc"), F.hash("text").cast("long").alias("key"), text.alias("text")), length)
    doc_name, key_name, found = unused_names(kept, "doc", "key", "spans")
    lists = spans.groupBy(F.col("doc").alias(doc_name), F.col("key").alias(key_name)).agg(F.collect_list(F.struct("begin", "end")).alias(found))
    joined = (kept.withColumns({doc_name: doc, key_name: F.hash("text").cast("long")}).join(lists, [doc_name, key_name], "left")
              .select(*[F.col(f"`{c}`") for c in kept.columns], found))
    if in_place:
        def clean(batches):
            for batch in text_slices(batches):
                texts = [t if not s else _without(t, s)[0].decode("utf-8", "ignore")
                         for t, s in zip(batch.column("text").to_pylist(), batch.column(found).to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(texts, c.type) if n == "text" else c for n, c in zip(batch.schema.names, batch.columns)][:-1],
                                                 names=batch.schema.names[:-1])

        return joined.mapInArrow(clean, kept.schema)
    schema = StructType([*kept.schema, *StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")])

    def cut(batches):
        for batch in text_slices(batches):
            out = [_without(t, s) for t, s in zip(batch.column("text").to_pylist(), batch.column(found).to_pylist())]
            columns = [pa.array(list(c), t) for c, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], *added])

    return joined.mapInArrow(cut, schema)


def _without(text: str | None, spans: list[dict] | None) -> tuple[bytes, int, int, int]:
    raw, pieces, at, removed, runs = (text or "").encode("utf-8", "surrogatepass"), [], 0, 0, 0
    for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
        if begin > at or not runs:
            pieces.append(raw[at:begin])
            runs += 1
            at = begin
        removed += max(0, end - at)
        at = max(at, end)
    return b"".join([*pieces, raw[at:]]), len(raw), removed, runs
