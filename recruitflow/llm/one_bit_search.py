"""Nearest neighbours by randomly rotated one-bit codes.

Every vector, taken from the common centre and rotated at random, keeps one bit
per dimension and two scalars: its length, and how well its bits point in its
direction. They give an estimate of the distance to a query with an error bound.
Only vectors whose distance could be below that of the best ones so far are
compared exactly, so the result's distances are exact.

Defined results: vectors that are null, zero, of another length than most, or hold null or non-finite
components take no part; a query's own id is never its neighbour; equal
distances go to the smaller id; an empty table has no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recruitflow.session import work_dir

#: Rows from which the centre is taken.
CENTRE_ROWS = 2000
#: Queries held against the index in one pass.
QUERY_BLOCK = 4096
#: Width of the error bound, in standard deviations of the estimate.
BOUND = 4.0
INDEX = "vec_id long, code binary, length float, fit float, embedding array<float>"
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The vectors that take part, and their number of dimensions."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    good = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    )
    most = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = most["size"] if most else 0
    return good.where(F.size("embedding") == dimensions), dimensions


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


class Coder:
    def __init__(self, centre: np.ndarray, seed: int = 0):
        self.centre = centre
        self.rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(centre),) * 2))[0]

    def rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Directions from the centre, rotated, and distances from it."""
        away = vectors - self.centre
        lengths = np.linalg.norm(away, axis=1)
        return (away / np.maximum(lengths, 1e-30)[:, None]) @ self.rotation, lengths

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed bits, lengths, and the inner product of each direction with that of its bits."""
        directions, lengths = self.rotate(vectors)
        return np.packbits(directions > 0, axis=1), lengths, np.abs(directions).sum(1) / np.sqrt(len(self.centre))


def build_index(vectors: DataFrame, dimensions: int, coder: Coder) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, lengths, fits = coder.encode(matrix(batch.column("embedding"), dimensions))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(lengths, pa.float32()), pa.array(fits, pa.float32()), batch.column("embedding")],
                    ["vec_id", "code", "length", "fit", "embedding"],
                )

    return vectors.mapInArrow(encode, INDEX)


class Best:
    """The nearest vectors of one query so far."""

    def __init__(self, query_id: int, vector: np.ndarray, k: int):
        self.query_id, self.vector, self.k = query_id, vector.astype(float), k
        self.ids, self.distances = np.zeros(0, np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        distances = np.sqrt(((vectors.astype(float) - self.vector) ** 2).sum(1))
        ids, distances = np.concatenate([self.ids, ids]), np.concatenate([self.distances, distances])
        order = np.lexsort((ids, distances))[: self.k]
        self.ids, self.distances = ids[order], distances[order]

    def offer(self, ids: np.ndarray, vectors: np.ndarray, estimates: np.ndarray, errors: np.ndarray) -> None:
        """Compare exactly what may be near: squared distances are within `errors` of `estimates`."""
        other = ids != self.query_id
        if len(self.ids) < self.k:
            first = np.argsort(np.where(other, estimates, np.inf), kind="stable")[: self.k]
            first = first[other[first]]
            self.add(ids[first], vectors[first])
            other[first] = False
        limit = self.distances[-1] ** 2 if len(self.ids) == self.k else np.inf
        near = np.flatnonzero(other & (estimates - errors <= limit))
        if len(near):
            self.add(ids[near], vectors[near])


def search(index: DataFrame, queries: list[tuple[int, list[float]]], coder: Coder, k: int) -> DataFrame:
    """The `k` nearest vectors of each query within every part of the index."""
    dimensions = len(coder.centre)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        originals = np.array([q[1] for q in queries], np.float32)
        directions, away = coder.rotate(originals)
        best = [Best(q[0], v, k) for q, v in zip(queries, originals)]
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                ids, vectors = batch.column("vec_id").to_numpy(), matrix(batch.column("embedding"), dimensions)
                packed = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
                bits = np.unpackbits(packed, axis=1, count=dimensions).astype(np.float32) * 2 - 1
                length, fit = batch.column("length").to_numpy().astype(float), np.maximum(batch.column("fit").to_numpy(), 1e-6).astype(float)
                spread = BOUND * np.sqrt(np.maximum(1 - fit**2, 0) / max(dimensions - 1, 1)) / fit + 1e-5
                for i, query in enumerate(best):
                    cosine = bits @ directions[i].astype(np.float32) / np.sqrt(dimensions) / fit
                    scale = 2 * length * away[i]
                    query.offer(ids, vectors, length**2 + away[i] ** 2 - scale * cosine, scale * spread + 1e-6)
        for query in best:
            if len(query.ids):
                yield pa.RecordBatch.from_pydict({"query_id": np.full(len(query.ids), query.query_id), "vec_id": query.ids, "score": query.distances})

    return index.mapInArrow(scan, FOUND)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """`query_id`, `rank`, `vec_id` and `score` (distance) of the `k` nearest of `vectors` (vec_id, embedding) to those that `is_query` picks."""
    good, dimensions = usable(vectors)
    sample = good.orderBy(F.xxhash64("vec_id")).limit(CENTRE_ROWS).select("embedding").collect()
    coder = Coder(np.array([r.embedding for r in sample], float).mean(0) if sample else np.zeros(dimensions))
    index = build_index(good, dimensions, coder).checkpoint()
    queries = good.where(is_query)
    count = queries.count() // QUERY_BLOCK + 1
    folder = work_dir(vectors.sparkSession, "neighbours")
    for i in range(count):  # each block is written before the next is collected, so that the driver holds one at a time
        block = [tuple(r) for r in queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(count)) == i).select("vec_id", "embedding").collect()]
        search(index, block, coder, k).write.parquet(f"{folder}/{i}")
    found = vectors.sparkSession.read.schema(FOUND).parquet(*(f"{folder}/{i}" for i in range(count)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
