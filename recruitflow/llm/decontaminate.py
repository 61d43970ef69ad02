"""Find benchmark items in documents, also where their passages were reordered.

Texts are compared as lower-case words. An item becomes a candidate when the
document shares enough of its word sequences (seeds) to reach the wanted
coverage. Greedy string tiling then covers the item with the longest matches,
each word of either text used once: running Karp-Rabin looks for matches of a
given length by rolling hashes, marks the longest first, and halves the length
down to that of a seed. An item counts as leaked when tiles cover the wanted share of its words.

Benchmarks are indexed in blocks of a fixed size, and each block is held against
all documents, so what tasks receive does not grow with the benchmark.

Defined results: null, empty or wordless items and texts never match; items
shorter than a seed must occur whole; repeated rows each give their own result.
Other columns are ignored.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)
WORDS = re.compile(r"\w+").findall
LEAK = "item_id long, coverage double, tiles int"
#: Characters of benchmark text that tasks hold at a time.
BLOCK_CHARS = 32 << 20


def window_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """The Karp-Rabin hash of every run of `length` numbers."""
    n = max(len(ids) - length + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for i in range(length):
        hashes = hashes * BASE + ids[i : i + n]
    return hashes


def tile(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (start in item, start in text, length) of matches of at least `least` words."""
    tiles = []
    item, text = item.copy(), text.copy()  # marked words become numbers that equal nothing
    length = len(item)
    while length >= least:
        places = defaultdict(list)
        for at, value in enumerate(window_hashes(item, length).tolist()):
            places[value].append(at)
        hashes = window_hashes(text, length)
        found = []
        for at in np.flatnonzero(np.isin(hashes, np.fromiter(places, np.uint64, len(places)))).tolist():
            for start in places[int(hashes[at])]:
                most = min(len(item) - start, len(text) - at)
                differ = np.flatnonzero(item[start : start + most] != text[at : at + most])
                size = int(differ[0]) if len(differ) else most
                if size >= length:
                    found.append((-size, start, at))
        marked = False
        heapq.heapify(found)
        while found:
            size, start, at = heapq.heappop(found)
            ours, theirs = item[start : start - size], text[at : at - size]
            # Where other tiles have taken a part of it, the rest waits for its turn by its own length.
            ends = np.flatnonzero(np.append(ours != theirs, True))
            if ends[0] == -size:
                ours[:], theirs[:] = np.uint64(2**64 - 1), np.uint64(0)
                tiles.append((start, at, -size))
                marked = True
            else:
                for first, end in pairwise([-1, *ends.tolist()]):
                    if end - first > length:
                        heapq.heappush(found, (first + 1 - end, start + first + 1, at + first + 1))
        if not marked:
            length = max(length // 2, least) if length > least else 0
    return tiles


class Benchmark:
    """An index of the items' seeds by hash."""

    def __init__(self, items: list[tuple[int, str | None]], seed: int, coverage: float):
        self.seed, self.coverage = seed, coverage
        self.vocabulary: dict[str, int] = {}
        self.items = [(key, np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in WORDS((text or "").lower())], np.uint64)) for key, text in items]
        self.seeds = {}
        for length in {min(seed, len(words)) for _, words in self.items} - {0}:
            fitting = [i for i, (_, words) in enumerate(self.items) if min(seed, len(words)) == length]
            hashes = [window_hashes(self.items[i][1], length) for i in fitting]
            owner = np.repeat(fitting, [len(h) for h in hashes])
            place = np.concatenate([np.arange(len(h)) for h in hashes])
            order = np.argsort(flat := np.concatenate(hashes), kind="stable")
            self.seeds[length] = flat[order], owner[order], place[order]

    def leaks(self, text: str | None) -> list[dict]:
        words = WORDS((text or "").lower())
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))
        found = []
        for length, (seeds, owner, place) in self.seeds.items():
            hashes = window_hashes(ids, length)
            at = np.searchsorted(seeds, hashes)
            hit = seeds[np.minimum(at, len(seeds) - 1)] == hashes
            if not hit.any():
                continue
            shared = np.isin(seeds, hashes[hit])
            items, places = owner[shared], place[shared]
            order = np.lexsort((places, items))
            items, places = items[order], places[order]
            # Each seed covers its words up to the next seed of its item.
            reach = np.where(np.diff(items, append=-1) == 0, np.minimum(np.diff(places, append=0), length), length)
            covered = np.bincount(items, reach)
            for i in np.flatnonzero(covered).tolist():
                key, item = self.items[i]
                if covered[i] >= self.coverage * len(item):
                    near = np.flatnonzero(np.isin(hashes, window_hashes(item, length)))
                    tiles = tile(item, self._around(ids, near, length), length)
                    share = sum(t[2] for t in tiles) / len(item)
                    if share >= self.coverage:
                        found.append({"item_id": key, "coverage": share, "tiles": len(tiles)})
        return found

    @staticmethod
    def _around(ids: np.ndarray, near: np.ndarray, length: int) -> np.ndarray:
        """The words that seeds cover; each gap between them shrinks to one zero."""
        edge = np.zeros(len(ids) + 1, np.int64)
        np.add.at(edge, near, 1)
        np.add.at(edge, near + length, -1)
        inside = np.cumsum(edge[:-1]) > 0
        kept = inside | np.concatenate([[False], inside[:-1]])
        return np.where(inside, ids, np.uint64(0))[kept]


def block_count(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> int:
    """Parts of about `block_chars` characters in which `benchmark` (item_id, text) is indexed."""
    return (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1


def blocks(benchmark: DataFrame, count: int, seed: int, coverage: float) -> Iterator[Benchmark]:
    """Indexes of `count` parts of a benchmark, read one at a time."""
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for i in range(count):
        yield Benchmark([tuple(r) for r in benchmark.where(part == i).select("item_id", "text").collect()], seed, coverage)


def leaks(text: Column, block: Benchmark) -> Column:
    """The items of a block that leaked into a text, as an array of structs (item_id, coverage, tiles)."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())]))

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([block.leaks(t.as_py()) for t in texts], kind)

    find.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, "array<struct<item_id:long,coverage:double,tiles:int>>").asNondeterministic()(text)


# With several blocks, each one's results are saved before the next is read, so that the driver holds one at a time.


def contaminated(documents: DataFrame, benchmark: DataFrame, seed: int = 5, coverage: float = 0.8, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`doc_id`, `item_id`, `coverage` and `tiles` for each item found in `documents` (doc_id, text)."""
    count, result = block_count(benchmark, block_chars), None
    for block in blocks(benchmark, count, seed, coverage):
        found = documents.select("doc_id", F.inline(leaks(F.col("text"), block)))
        found = found.checkpoint() if count > 1 else found
        result = result.union(found) if result else found
    return result


def without_leaks(documents: DataFrame, benchmark: DataFrame, seed: int = 5, coverage: float = 0.8, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of `documents` into which no benchmark item leaked."""
    count = block_count(benchmark, block_chars)
    for block in blocks(benchmark, count, seed, coverage):
        documents = documents.where(F.size(leaks(F.col("text"), block)) == 0)
        documents = documents.checkpoint() if count > 1 else documents
    return documents
