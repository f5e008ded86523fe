"""Exact top-k search by inner product with an M-tree of paged metric nodes.

Integer vectors get one more coordinate that lifts them onto a sphere, where a
larger inner product with a query means a smaller distance. Routing vectors
divide the space into nodes, each node into shelves of bounded size, and each
shelf into pages of vectors at similar distance from the routing vector. Shelves
and pages keep their range of those distances, and members their own, so the
triangle inequality rules them out without computing a distance. Queries visit
the most promising page first, and after it only what may hold something better.
A query travels once to each shelf it visits, not to each page.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cafeflow.llm.common import as_batch, saved
from cafeflow.llm.embeddings import finite

ROUTES = 64
PAGE_ROWS = 2048
QUERY_BLOCK = 256
# Distances are rounded numbers while scores are exact, so bounds get this much room.
SLACK = 1e-6
EXACT = 1 << 53


def _matrix(packed: list[bytes]) -> np.ndarray:
    return np.stack([np.frombuffer(p, "<i8") for p in packed])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows; in floating point where that is exact."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _gap():
    """Least distance from a query to a vector whose distance from the routing vector is in a range."""
    return F.greatest(F.lit(0.0), F.col("low") - F.col("distance"), F.col("distance") - F.col("high"))


@dataclass
class Routes:
    """Routing vectors on the sphere whose squared radius is ``norm``."""
    norm: float
    vectors: np.ndarray

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """Members of the tree as points of the sphere."""
        return np.column_stack([x, np.sqrt(np.maximum(0, self.norm - (x.astype(np.float64) ** 2).sum(axis=1)))])

    def distances(self, points: np.ndarray) -> np.ndarray:
        routes = self.lifted(self.vectors)
        squares = (points ** 2).sum(axis=1)[:, None] + (routes ** 2).sum(axis=1) - 2 * points @ routes.T
        return np.sqrt(np.maximum(0, squares))


class Tree:
    """An M-tree over all rows (``vec_id``, ``packed``) of equally long integer vectors."""

    def __init__(self, vectors: DataFrame):
        # The squared length of the longest vector is the radius of the sphere, squared.
        norm = float(vectors.agg(F.max("square")).first()[0] or 0)
        chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(ROUTES).select("packed").toArrow()
        self.routes = Routes(norm, _matrix(chosen.column("packed").to_pylist()))
        self.pages = saved(self._pages(vectors))

    def _pages(self, vectors: DataFrame) -> DataFrame:
        schema = pa.schema([("node", pa.int32()), ("parent", pa.float64()), ("vec_id", pa.int64()), ("packed", pa.binary())])

        routes = self.routes

        def assign(batches):
            for batch in batches:
                if batch.num_rows:
                    x = _matrix(batch.column("packed").to_pylist())
                    d = routes.distances(routes.lifted(x))
                    node = d.argmin(axis=1)
                    yield as_batch(schema, node.astype(np.int32), d[np.arange(len(x)), node], batch.column("vec_id"), batch.column("packed"))

        members = saved(vectors.select("vec_id", "packed").mapInArrow(assign, "node int, parent double, vec_id long, packed binary"))
        steps = [i / ROUTES for i in range(1, ROUTES)]
        rings = members.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.percentile_approx("parent", steps, 1000).alias("bounds"))
        wanted = F.ceil(F.col("size") / PAGE_ROWS)
        ring = F.floor(F.size(F.filter("bounds", lambda b: b < F.col("parent"))) * F.least(wanted, F.lit(ROUTES)) / ROUTES)
        # A node with many pages is dealt out to shelves by hash, so that equal distances do not fill one of them.
        shelf = F.pmod(F.xxhash64("vec_id"), F.greatest(F.lit(1), F.ceil(wanted / ROUTES)))
        page_schema = pa.schema([("node", pa.int32()), ("shelf", pa.int64()), ("page", pa.int64()), ("low", pa.float64()), ("high", pa.float64()),
                                 ("ids", pa.binary()), ("parents", pa.binary()), ("vectors", pa.binary())])

        def build(table: pa.Table):
            for lo in range(0, table.num_rows, PAGE_ROWS):  # copies of one vector may overfill a page
                rows = table.slice(lo, PAGE_ROWS)
                parent = rows.column("parent").to_numpy()
                yield (rows.column("node")[0].as_py(), rows.column("shelf")[0].as_py(), (rows.column("ring")[0].as_py() << 40) + lo // PAGE_ROWS, parent.min(), parent.max(),
                       rows.column("vec_id").to_numpy().astype("<i8").tobytes(), parent.astype("<f8").tobytes(),
                       b"".join(rows.column("packed").to_pylist()))

        return (members.join(rings, "node").select("node", shelf.cast("long").alias("shelf"), ring.cast("long").alias("ring"), "parent", "vec_id", "packed")
                .groupBy("node", "shelf", "ring")
                .applyInArrow(lambda t: pa.Table.from_batches([as_batch(page_schema, *zip(*build(t)))]),
                              "node int, shelf long, page long, low double, high double, ids binary, parents binary, vectors binary"))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """The ``k`` best rows (``query_id``, ``vec_id``, ``score``) of each row (``vec_id``, ``packed``) of ``queries``."""
        blocks = -(-queries.count() // QUERY_BLOCK) or 1
        found = saved(self._visit(self._nearest_page(queries.withColumn("reach", F.lit(float("inf")))), ["node", "shelf", "page"], k, blocks))
        reached = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.sort_array(F.collect_list("score"), False).alias("scores"))
        # The k-th best score so far bounds the distance at which anything better can lie.
        square = F.lit(self.routes.norm) + F.col("square") - 2.0 * F.try_element_at("scores", F.lit(k))
        radius = F.when(square.isNotNull(), F.sqrt(F.greatest(F.lit(0.0), square)))
        bounded = (queries.join(reached, "vec_id", "left")
                   .select(*queries.columns, F.coalesce(radius * (1 + SLACK) + SLACK, F.lit(float("inf"))).alias("reach")))
        rest = self._visit(self._shelves_within_reach(bounded), ["node", "shelf"], k, blocks)
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.union(rest).distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    def _routed(self, queries: DataFrame, nodes: int) -> DataFrame:
        """Queries with their distance to the routing vectors of the nearest ``nodes`` nodes."""
        schema = pa.schema([("node", pa.int32()), ("distance", pa.float64()), ("query_id", pa.int64()), ("reach", pa.float64()), ("query", pa.binary())])

        routes = self.routes

        def route(batches):
            for batch in batches:
                if batch.num_rows:
                    x = _matrix(batch.column("packed").to_pylist())
                    d = routes.distances(np.column_stack([x, np.zeros(len(x))]))
                    near = np.argsort(d, axis=1, kind="stable")[:, :nodes]
                    n = near.shape[1]
                    yield as_batch(schema, near.ravel().astype(np.int32), np.take_along_axis(d, near, 1).ravel(),
                                   np.repeat(batch.column("vec_id").to_numpy(), n), np.repeat(batch.column("reach").to_numpy(), n),
                                   [p for p in batch.column("packed").to_pylist() for _ in range(n)])

        return queries.select("vec_id", "reach", "packed").mapInArrow(route, "node int, distance double, query_id long, reach double, query binary")

    def _nearest_page(self, queries: DataFrame) -> DataFrame:
        """Queries and the most promising page of their nearest node."""
        order = F.struct(_gap().alias("gap"), "shelf", "page")
        return (self._routed(queries, 1).join(self.pages.select("node", "shelf", "page", "low", "high"), "node")
                .groupBy("node", "distance", "query_id", "reach", "query").agg(F.min(order).alias("best"))
                .select("node", "best.shelf", "best.page", "distance", "query_id", "reach", "query"))

    def _shelves_within_reach(self, queries: DataFrame) -> DataFrame:
        """Queries and all shelves that may hold a vector within their reach."""
        shelves = self.pages.groupBy("node", "shelf").agg(F.min("low").alias("low"), F.max("high").alias("high"))
        return self._routed(queries, ROUTES).join(shelves, "node").filter(_gap() <= F.col("reach")).drop("low", "high")

    def _visit(self, pairs: DataFrame, place: list[str], k: int, blocks: int) -> DataFrame:
        """The ``k`` best rows of every page at the ``place`` of a query, as far as they are within its reach."""
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

        def scan(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    ids, parents = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["parents"], "<f8")
                    vectors = np.frombuffer(row["vectors"], "<i8").reshape(len(ids), -1)
                    asked = row["asked"]
                    distance, reach = (np.array([q[c] for q in asked]) for c in ("distance", "reach"))
                    possible = np.abs(distance[:, None] - parents) <= reach[:, None]
                    use = np.flatnonzero(possible.any(axis=0))
                    if not len(use):
                        continue
                    scores = _products(_matrix([q["query"] for q in asked]), vectors[use])
                    for q, mine, ok in zip(asked, scores, possible[:, use]):
                        at = np.flatnonzero(ok & (ids[use] != q["query_id"]))
                        at = at[np.lexsort((ids[use][at], -mine[at]))[:k]]
                        yield as_batch(schema, np.full(len(at), q["query_id"]), ids[use][at], mine[at])

        # Queries meet the pages in blocks of bounded size.
        blocks = (pairs.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).groupBy(*place, "block")
                  .agg(F.collect_list(F.struct("query_id", "distance", "reach", "query")).alias("asked")))
        return (blocks.join(self.pages.select("node", "shelf", "page", "ids", "parents", "vectors"), place)
                .select("ids", "parents", "vectors", "asked").mapInArrow(scan, "query_id long, vec_id long, score long"))


def packed_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id``, ``packed`` floor(scale * x) as 64-bit integers, ``square`` and ``size`` of the finite vectors."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    whole = rows.filter(F.col("vec_id").isNotNull() & finite("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("embedding"))
    schema = pa.schema([("vec_id", pa.int64()), ("packed", pa.binary()), ("square", pa.float64()), ("size", pa.int32())])

    def pack(batches):
        for batch in batches:
            x = [np.array(v, "<i8") for v in batch.column("embedding").to_pylist()]
            yield as_batch(schema, batch.column("vec_id"), [v.tobytes() for v in x], [float((v.astype(float) ** 2).sum()) for v in x], [len(v) for v in x])

    return whole.mapInArrow(pack, "vec_id long, packed binary, square double, size int")


def top_k(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """The ``k`` rows of largest integer inner product for every row of ``vectors`` that meets ``is_query``.

    Components are turned into floor(1024 * x). Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller vec_id, and a
    query never finds its own vec_id. With fewer candidates all are returned.
    Vectors that are null, empty or hold null or non-finite components take no
    part. Vectors are compared with those of their own length, each length in a
    tree of its own. A repeated row counts once.
    """
    rows = saved(packed_vectors(vectors).dropDuplicates(["vec_id", "packed"]))
    sizes = rows.groupBy("size").agg(F.count(F.lit(1)).alias("n"), F.count_if(is_query).alias("asked")).filter("n > 1 and asked > 0")
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for size in [r.size for r in sizes.select("size").orderBy("size").collect()]:
        alike = rows.filter(F.col("size") == size)
        found = found.union(Tree(alike).search(alike.filter(is_query), k).select("query_id", "rank", "vec_id", "score"))
    return found
