"""Near-duplicate vectors by lattice hashing: projections decoded to points of the E8 lattice.

In each of several tables a vector is projected to eight dimensions and filed
under the nearest lattice point and the nearest one of the lattice's other
half. Vectors filed together are compared by their exact cosine. Large cells are
split into blocks, and each pair of blocks is compared on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cafeflow.llm.common import as_batch, connected_components, group_bounds, saved, whole_groups

ROWS = 1024
BLOCK_ROWS = 8192


def finite(embedding: str):
    """Whether a vector column is neither null nor empty and holds finite numbers only."""
    whole = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(embedding) > 0) & whole, F.lit(False))


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer point whose coordinates have an even sum."""
    point = np.rint(x)
    off = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def lattice_points(x: np.ndarray) -> np.ndarray:
    """The two E8 points to file ``x`` under, doubled to integers: nearest first, then that of the other half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    swap = (((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1))[:, None]
    return (2 * np.stack([np.where(swap, half, whole), np.where(swap, whole, half)], axis=1)).astype(np.int64)


def lattice_cells(unit: np.ndarray, tables: int, width: float) -> np.ndarray:
    """Keys of the cells of unit vectors, shaped (row, table, cell)."""
    random, size = np.random.default_rng(11), unit.shape[1]
    out = np.empty((len(unit), tables, 2), np.int64)
    factors = random.integers(1, 1 << 62, 8) | 1
    for t in range(tables):
        plane, shift = random.standard_normal((size, 8)) / np.sqrt(size) / width, 2 * random.random(8)
        out[:, t] = ((lattice_points(unit @ plane + shift) * factors).sum(axis=2) * 1000003 + t) * 0x5851F42D4C957F2D
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_size(vectors: pa.Array):
    """The vectors of each length as one matrix, with their rows."""
    ends, values = vectors.offsets.to_numpy(), vectors.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(ends)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, values[ends[at][:, None] + np.arange(size)]


def in_blocks(filed: DataFrame, sizes: DataFrame) -> DataFrame:
    """``filed`` with ``part``, the rows to compare in one go, and ``side``.

    ``sizes`` has the number of rows (``n``) of every ``cell``. A cell of up to
    BLOCK_ROWS rows is one part. A larger one is dealt to blocks of about that
    size, with a part for each block and each pair of blocks. Side 0 is compared
    with itself, side 1 with side 2, so any two rows of a cell are compared once.
    """
    large = sizes.filter(F.col("n") > BLOCK_ROWS).select("cell", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    block, other = F.pmod(F.xxhash64("packed"), F.col("blocks")).cast("int"), F.col("other")
    dealt = (filed.join(F.broadcast(large), "cell", "left").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))))
    part = F.when(F.col("blocks").isNull(), F.col("cell")).otherwise(F.xxhash64("cell", F.least("block", other), F.greatest("block", other)))
    side = F.when(F.col("block") < other, 1).when(F.col("block") > other, 2).otherwise(0)
    return dealt.select(*filed.columns, part.alias("part"), side.alias("side"))


def _near_pairs(unit, starts, sizes, side, least):
    """Pairs of rows of one part, and of different sides where it has sides, whose cosine is at least ``least``.

    Parts of the same size are compared together, a large one in strips.
    """
    for n in np.unique(sizes[sizes > 1]):
        first = starts[sizes == n]
        if n <= ROWS:
            step = max(1, min(ROWS * ROWS // (n * n), 8 * ROWS // n))
            for lo in range(0, len(first), step):
                rows = first[lo:lo + step, None] + np.arange(n)
                x = unit[rows]
                part, a, b = np.nonzero(x @ x.transpose(0, 2, 1) >= least)
                part, a, b = part[a < b], a[a < b], b[a < b]
                a, b = rows[part, a], rows[part, b]
                apart = (side[a] == 0) | (side[a] != side[b])
                yield a[apart], b[apart]
            continue
        for s in first:
            cut = int((side[s:s + n] == 1).sum())
            if side[s] and cut in (0, n):
                continue
            for lo in range(s, s + (cut or n), ROWS):
                hi, against = min(lo + ROWS, s + (cut or n)), max(lo, s + cut)
                a, b = np.nonzero(unit[lo:hi] @ unit[against:s + n].T >= least)
                a, b = a + lo, b + against
                yield a[a < b], b[a < b]


def _links(ids, weight, unit, part, side, cell, least, tables, width):
    """Links found in whole parts: per row its neighbours, and pairs that join what is linked.

    Rows may meet in several cells; their link counts in the smallest one.
    """
    count, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    cells, known = np.empty((len(ids), tables, 2), np.int64), np.zeros(len(ids), bool)
    starts, sizes = group_bounds(part)
    for near_a, near_b in _near_pairs(unit, starts, sizes, side, least):
        new = np.zeros(len(ids), bool)
        new[near_a] = new[near_b] = True
        new &= ~known
        if new.any():
            cells[new], known[new] = lattice_cells(unit[new], tables, width), True
        for at in range(0, len(near_a), 1 << 16):
            x, y = near_a[at:at + (1 << 16)], near_b[at:at + (1 << 16)]
            common = np.where((cells[x][:, :, :, None] == cells[y][:, :, None, :]).any(axis=3), cells[x], np.iinfo(np.int64).max)
            here = common.reshape(len(x), -1).min(axis=1) == cell[x]
            np.add.at(count, x[here], weight[y[here]])
            np.add.at(count, y[here], weight[x[here]])
            while len(x):  # neighbours take over the smaller label until all linked rows share one
                low = np.minimum(label[x], label[y])
                open_ = label[x] != label[y]
                if not open_.any():
                    break
                np.minimum.at(label, label[x], low)
                np.minimum.at(label, label[y], low)
                label = label[label]
    while (label != label[label]).any():
        label = label[label]
    moved, linked = label != np.arange(len(ids)), count > 0
    return (np.concatenate([ids[linked], ids[moved]]), np.concatenate([ids[linked], ids[label[moved]]]),
            np.concatenate([count[linked], np.zeros(moved.sum(), np.int64)]))


def near_duplicates(vectors: DataFrame, least: float = 0.9, tables: int = 10, width: float = 0.2) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Two vectors link if their cosine, in double precision, is at least
    ``least`` and they share a cell in one of ``tables`` tables; ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest
    vec_id reachable and ``kept`` marks its row. ``width`` is the cell size:
    smaller cells cost recall and save comparisons. Copies of a vector are
    compared once. Null, empty, zero and non-finite vectors link with nothing,
    vectors of different sizes do not link. A repeated vec_id counts as a row each time.
    """
    size_schema = pa.schema([("cell", pa.int64()), ("n", pa.int64())])
    schema = pa.schema([("cell", pa.int64()), ("id", pa.int64()), ("weight", pa.int64()), ("packed", pa.binary())])
    link_schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])
    # Vectors travel in their own precision and are compared in double precision.
    number = "<f4" if vectors.schema["embedding"].dataType.elementType == T.FloatType() else "<f8"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    takes_part = F.col("vec_id").isNotNull() & finite("embedding") & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    good = rows.filter(takes_part)
    classes = saved(good.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight")))

    def file(batches):
        for batch in batches:
            ids, weight = batch.column("id").to_numpy(), batch.column("weight").to_numpy()
            for at, x in _by_size(batch.column("embedding")):
                for lo in range(0, len(at), ROWS):
                    part, some = at[lo:lo + ROWS], x[lo:lo + ROWS]
                    cells = lattice_cells(_unit(some), tables, width).reshape(len(part), -1)
                    copies = np.repeat(np.arange(len(part)), cells.shape[1])
                    packed = pa.array([v.tobytes() for v in some.astype(number)], pa.binary())
                    yield as_batch(schema, cells.ravel(), ids[part][copies], weight[part][copies], packed.take(pa.array(copies)))

    def count_cells(batches):
        for batch in file(batches):
            yield as_batch(size_schema, *np.unique(batch.column("cell").to_numpy(), return_counts=True))

    def compare(batches):
        for table in whole_groups(batches, "part"):
            _, rows = group_bounds(table.column("part").to_numpy())
            table = table.filter(pa.array(np.repeat(rows > 1, rows)))
            packed = table.column("packed").to_pylist()
            sizes = np.fromiter(map(len, packed), np.int64, len(packed))
            columns = [table.column(c).to_numpy() for c in ("id", "weight", "part", "side", "cell")]
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                unit = _unit(np.frombuffer(b"".join(packed[i] for i in at), number).reshape(len(at), -1))
                ids, weight, part, side, cell = (c[at] for c in columns)
                yield as_batch(link_schema, *_links(ids, weight, unit, part, side, cell, least, tables, width))

    filed = classes.mapInArrow(file, "cell long, id long, weight long, packed binary")
    sizes = classes.mapInArrow(count_cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = saved(in_blocks(filed, sizes).repartition("part").sortWithinPartitions("part", "side").mapInArrow(compare, "a long, b long, n long"))
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    roots = connected_components(found.select("a", "b"))
    classed = (classes.join(counts, "id", "left").join(roots, classes.id == roots.node, "left")
               .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                       F.coalesce("root", "id").alias("component_id")))
    linked = good.join(classed, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.filter(~takes_part).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
