"""Packing of token sequences along a space-filling curve.

A document is projected from its hashed tokens to a point in three dimensions.
Documents are range-partitioned and sorted by the point's position on a
Hilbert curve, so that similar documents become neighbours, and each range is
cut into full sequences. The few tokens left at the end of a range form
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafeflow.llm.common import as_batch, text_slices

DIMS = 3
BITS = 15
END_ID = 0
SLICE_BYTES = 4 << 20
# Low bits of the sort key, from a hash of doc_id and text length: they spread a group of copies over ranges.
TIE_BITS = 63 - DIMS * BITS


class Encoder:
    """Token ids of a byte-level BPE file of the tokenizers library, by a faster engine with equal ids."""

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        import json

        import tiktoken

        self.path, self.exact = path, None
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        try:
            ids = self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern engine gives up on very long runs of white space
            from tokenizers import Tokenizer

            self.exact = self.exact or Tokenizer.from_file(self.path)
            ids = self.exact.encode(text, add_special_tokens=False).ids
        return np.append(np.asarray(ids, "<u4"), np.uint32(END_ID))


def token_directions(size: int = 1 << 16) -> np.ndarray:
    """A fixed pseudo-random direction in ``DIMS`` dimensions for every hashed token id."""
    return np.random.default_rng(7).standard_normal((size, DIMS)).astype(np.float32)


def project(ids: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return directions[ids % len(directions)].mean(axis=0, dtype=np.float64)


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of integer points, one per row, with ``bits`` bits a coordinate."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for d in range(len(x)):
            inside = (x[d] & bit) != 0
            swap = np.where(inside, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[d] ^= swap
    for d in range(1, len(x)):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(len(x)):
            index = (index << 1) | ((x[d] >> level) & 1)
    return index


def curve_keys(points: np.ndarray, centre: np.ndarray, spread: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """Sort keys: curve position of points scaled to the grid, then the tie bits."""
    grid = np.clip((points - centre) / (6 * spread) + 0.5, 0, 1 - 1e-9) * (1 << BITS)
    return (hilbert_index(grid) << TIE_BITS) | (ties & ((1 << TIE_BITS) - 1))


# Sampled documents for each range: a few dozen bytes each at the driver.
RANGE_SAMPLE = 16
SAMPLE_SLOTS = 1 << 40


def _projected(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    schema = pa.schema([("point", pa.list_(pa.float64())), ("tie", pa.int64())])

    def run(batches):
        encode, directions = None, token_directions()
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            encode = encode or Encoder(tokenizer_path)
            yield as_batch(schema, [project(encode(t), directions) for t in batch.column("text").to_pylist()],
                           batch.column("tie"))

    return docs.mapInArrow(run, "point array<double>, tie long")


def pack(docs: DataFrame, tokenizer_path: str, length: int = 1024, range_bytes: int = 32 << 20,
         sample_rows: int = 4000) -> DataFrame:
    """Pieces of all documents in sequences of at most ``length`` tokens.

    Every document is encoded whole (a null text as an empty one) and closed by
    token 0; each token lies in exactly one piece. Returns ``doc_id``, ``start``
    (tokens of the document before the piece), ``ids`` (little-endian unsigned
    32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Repeated rows are packed as often as they occur. An empty table gives no
    rows. The curve is cut into ranges of about ``range_bytes`` of text, one for
    each task. Its scale and the cuts come from ``sample_rows`` documents chosen by
    hash, or RANGE_SAMPLE for each range if that is more; they decide how evenly
    ranges fill and nothing else.
    """
    tie = F.xxhash64("doc_id", F.length("text"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), tie.alias("tie"))
    count, size = rows.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()

    def sampled(n: int) -> tuple[np.ndarray, np.ndarray]:
        """Points and ties of about ``n`` documents."""
        chosen = rows.filter(F.pmod(F.xxhash64("tie"), F.lit(SAMPLE_SLOTS)) < min(1.0, n / max(1, count)) * SAMPLE_SLOTS)
        found = _projected(chosen.select("text", "tie"), tokenizer_path).toArrow()
        return found.column("point").combine_chunks().flatten().to_numpy().reshape(-1, DIMS), found.column("tie").to_numpy()

    ranges = max(1, int((size or 0) // range_bytes))
    points, ties = sampled(max(sample_rows, RANGE_SAMPLE * ranges))
    centre = points.mean(axis=0) if len(points) else np.zeros(DIMS)
    spread = np.maximum(points.std(axis=0), 1e-6) if len(points) else np.ones(DIMS)
    keys = np.sort(curve_keys(points, centre, spread, ties)) if len(points) else np.zeros(1, np.int64)
    bounds = keys[(np.arange(1, ranges) * len(keys)) // ranges]

    encoded_schema = pa.schema([("range", pa.int32()), ("key", pa.int64()), ("doc_id", pa.int64()), ("ids", pa.binary())])

    def encode_all(batches):
        encode, directions = None, token_directions()
        # Ids of small vocabularies travel in two bytes.
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            encode = encode or Encoder(tokenizer_path)
            width = "<u2" if encode.fast.n_vocab <= 1 << 16 else "<u4"
            ids = [encode(t) for t in batch.column("text").to_pylist()]
            keys = curve_keys(np.array([project(x, directions) for x in ids]), centre, spread, batch.column("tie").to_numpy())
            yield as_batch(encoded_schema, np.searchsorted(bounds, keys, "right").astype(np.int32), keys,
                           batch.column("doc_id"), [width[2:].encode() + x.astype(width).tobytes() for x in ids])

    piece_schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                              ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def cut(batches):
        packer = _Packer(length)
        for batch in batches:
            for part, doc, ids in zip(*(batch.column(c).to_pylist() for c in ("range", "doc_id", "ids"))):
                packer.add(part, doc, np.frombuffer(ids, f"<u{ids[:1].decode()}", offset=1).astype("<u4"))
            if packer.done:
                yield as_batch(piece_schema, *zip(*packer.take()))
        packer.close()
        if packer.done:
            yield as_batch(piece_schema, *zip(*packer.take()))

    return (rows.mapInArrow(encode_all, "range int, key long, doc_id long, ids binary")
            .repartitionById(ranges, F.col("range")).sortWithinPartitions("key", "doc_id")
            .mapInArrow(cut, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"))


class _Packer:
    """Cuts the documents of each range, in order, into sequences."""

    def __init__(self, length: int):
        self.length, self.range, self.number, self.open, self.filled, self.done = length, None, 0, [], 0, []

    def add(self, part: int, doc: int | None, ids: np.ndarray) -> None:
        if part != self.range:
            self.close()
            self.range, self.number = part, 0
        start = 0
        while start < len(ids):
            piece = ids[start:start + self.length - self.filled]
            self.open.append((doc, start, piece, len(ids)))
            start, self.filled = start + len(piece), self.filled + len(piece)
            if self.filled == self.length:
                self._emit(self.length)

    def _emit(self, size: int) -> None:
        """Close a sequence of ``size`` tokens from the front of the open pieces."""
        at, rest = 0, []
        for doc, start, piece, total in self.open:
            head = piece[:size - at]
            if len(head):
                self.done.append((doc, start, head.tobytes(), total, (self.range << 36) + self.number, at))
                at += len(head)
            if len(head) < len(piece):
                rest.append((doc, start + len(head), piece[len(head):], total))
        self.open, self.filled, self.number = rest, self.filled - size, self.number + 1

    def close(self) -> None:
        while self.filled:
            self._emit(1 << (self.filled.bit_length() - 1))

    def take(self) -> list[tuple]:
        done, self.done = self.done, []
        return done


def piece_digests(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``length`` and the CRC-32 of their ids instead of the ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
