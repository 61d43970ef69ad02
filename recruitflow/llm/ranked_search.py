"""Exact ranked search of documents for the terms of each query, through ball trees.

A document is a sparse vector over the queries' terms; its score for a query is the
inner product with the query's term weights. Every task builds trees over its own
documents: a node is a ball with a centre and a radius, which bounds the score of all
documents inside. Subtrees are visited best first, and those that cannot reach the results
so far are left out. Leaves are scored in integers, so results are exact.

Queries are searched in blocks of a fixed size, each against all documents, so what
tasks hold does not grow with the number of queries. Term statistics cover all documents.

Defined results: null texts have no terms and are never found, nor do they find anything;
of equal scores the smaller `doc_id` comes first, a missing one last. Repeated queries
are searched once; different texts under one `item_id` are searched apart. Other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from math import floor, inf, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Terms are runs of ASCII letters and digits and all characters beyond ASCII; only A-Z are lower-cased.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
PLAIN = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))
#: Characters of queries that tasks hold at a time.
BLOCK_CHARS = 1 << 20
TREE, LEAF = 4096, 48  # documents


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


class Queries(NamedTuple):
    """A block of queries: their terms as numbers with the times they occur, one after another."""

    vocabulary: dict[bytes, int]
    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def read_queries(texts: list[str]) -> Queries:
    vocabulary: dict[bytes, int] = {}
    counted = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms(text)) for text in texts]
    flat = lambda part: np.array([x for c in counted for x in part(c)], np.int64)
    return Queries(vocabulary, np.cumsum([0, *map(len, counted)]), flat(Counter.keys), flat(Counter.values))


def term_counts(text: Column, vocabulary: dict[bytes, int]) -> Column:
    """`n`, the number of all terms of a text, and the `terms` of the vocabulary in it with their `counts`."""
    kind = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def count(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = terms(text.as_py())
            known = np.array([i for i in map(vocabulary.get, found) if i is not None], np.int32)
            ids, counts = np.unique(known, return_counts=True)
            rows.append({"n": len(found), "terms": ids, "counts": counts.astype(np.int32)})
        return pa.array(rows, kind)

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "struct<n:long,terms:array<int>,counts:array<int>>").asNondeterministic()(text)


class Vectors(NamedTuple):
    """Sparse rows, one after another; none is empty."""

    ids: np.ndarray  # `doc_id`s, in an array of objects
    starts: np.ndarray  # with the end of the last row
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[rows] - ends + sizes, sizes)
        return Vectors(self.ids[rows], np.append(0, ends), self.terms[at], self.values[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.terms], self.starts[:-1])


class Ball(NamedTuple):
    most: np.ndarray  # the highest score that a document inside could reach, for each query
    inside: tuple[Ball, Ball] | Vectors


class Search:
    """The best documents so far for a block of queries with weighted terms."""

    def __init__(self, queries: Queries, weights: np.ndarray, k: int):
        self.size, self.k = len(queries.vocabulary), k
        self.queries, self.weights = queries, queries.counts * weights[queries.terms]
        self.live = np.flatnonzero(np.diff(queries.starts))  # a query without terms finds nothing
        squares = np.add.reduceat(self.weights.astype(float) ** 2, queries.starts[self.live]) if len(self.live) else np.zeros(0)
        self.norms = np.sqrt(squares)
        self.best: list[list[tuple[int, float]]] = [[] for _ in self.live]  # heaps of (score, -doc_id), the worst on top

    def ball(self, rows: Vectors) -> Ball:
        """A tree over the rows. Radii and bounds are rounded up by more than the error of their sums."""
        squares = np.add.reduceat(rows.values.astype(float) ** 2, rows.starts[:-1])
        centre = np.bincount(rows.terms, rows.values, self.size) / len(rows.ids)
        distances = lambda point: squares - 2 * rows.dot(point) + point @ point
        from_centre = distances(centre)
        slack = 1e-11 * (squares.max() + centre @ centre)
        radius = np.sqrt(max(from_centre.max(), 0.0) + slack)
        products = np.add.reduceat(self.weights * centre[self.queries.terms], self.queries.starts[self.live])
        most = (products + self.norms * radius) * (1 + 1e-9) + 1
        if len(rows.ids) <= LEAF:
            return Ball(most, rows)
        one = self._dense(rows, int(from_centre.argmax()))
        other = self._dense(rows, int(distances(one).argmax()))
        order = np.argsort(distances(one) - distances(other), kind="stable")
        half = int(np.clip((distances(one) < distances(other)).sum(), len(order) // 4, len(order) - len(order) // 4))
        return Ball(most, (self.ball(rows.take(order[:half])), self.ball(rows.take(order[half:]))))

    def _dense(self, rows: Vectors, row: int) -> np.ndarray:
        point, part = np.zeros(self.size), slice(rows.starts[row], rows.starts[row + 1])
        point[rows.terms[part]] = rows.values[part]
        return point

    def visit(self, rows: Vectors) -> None:
        """Hold every query against the documents of one tree."""
        root = self.ball(rows)
        dense = np.zeros(self.size, np.int64)
        for place, query in enumerate(self.live):
            part = slice(self.queries.starts[query], self.queries.starts[query + 1])
            dense[self.queries.terms[part]] = self.weights[part]
            best, waiting = self.best[place], [(-root.most[place], 0, root)]
            while waiting:
                most, _, ball = heapq.heappop(waiting)
                if len(best) == self.k and -most < best[0][0]:
                    break
                if isinstance(ball.inside, Vectors):
                    self._score(ball.inside, dense, best)
                else:
                    for side, child in enumerate(ball.inside):
                        heapq.heappush(waiting, (-child.most[place], id(child), child))
            dense[self.queries.terms[part]] = 0

    def _score(self, rows: Vectors, dense: np.ndarray, best: list) -> None:
        scores = rows.dot(dense)
        for row in np.flatnonzero(scores >= (best[0][0] if len(best) == self.k else 1)).tolist():
            found = int(scores[row]), -inf if rows.ids[row] is None else -rows.ids[row]
            if len(best) < self.k:
                heapq.heappush(best, found)
            else:
                heapq.heappushpop(best, found)


def _search_block(documents: DataFrame, items: list[tuple[int | None, str]], k: int) -> DataFrame:
    queries = read_queries([text for _, text in items])
    counted = documents.select("doc_id", term_counts(F.col("text"), queries.vocabulary).alias("c")).select("doc_id", "c.*").checkpoint()
    full, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # terms of the queries only
    weights = np.array([floor(1000 * log((2 * full + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(queries.vocabulary))], np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(queries, weights, k)
        for batch in batches:
            for at in range(0, len(batch), TREE):
                ids, n, found, counts = batch.slice(at, TREE).columns
                sizes = found.value_lengths().to_numpy()
                times = counts.flatten().to_numpy().astype(np.int64)
                length = np.repeat(25 + 75 * n.to_numpy() * full // total, sizes)
                values = 1_000_000_000 * times // (1000 * times + 8 * length)
                search.visit(Vectors(np.array(ids.to_pylist(), object), np.append(0, np.cumsum(sizes)), found.flatten().to_numpy(), values))
        rows = [(int(query), *items[query][:1], None if key == -inf else -key, score) for query, best in zip(search.live, search.best) for score, key in best]
        yield pa.RecordBatch.from_pydict({name: pa.array(column, pa.int64()) for name, column in zip(("query", "item_id", "doc_id", "score"), zip(*rows) if rows else [()] * 4)})

    found = counted.where("size(terms) > 0").select("doc_id", "n", "terms", "counts").mapInArrow(find, "query long, item_id long, doc_id long, score long")
    # Every task returns k rows a query at most.
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score").checkpoint()


def ranked(documents: DataFrame, queries: DataFrame, k: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`item_id`, `rank`, `doc_id` and `score`: the `k` best of `documents` (doc_id, text) for each of `queries` (item_id, text)."""
    items = queries.select("item_id", "text").where("text is not null").distinct()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    result = None
    for block in range(blocks):  # the driver holds one block at a time
        found = _search_block(documents, [tuple(r) for r in items.where(part == block).collect()], k)
        result = found if result is None else result.union(found)
    return result
