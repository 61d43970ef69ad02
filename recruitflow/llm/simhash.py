"""SimHash fingerprints of whole texts, and the groups of texts whose fingerprints are close.

A fingerprint has 64 bits. Its 32 two-bit segments are mapped to the number of
ones in each: between two such vectors the Manhattan distance is at most the
number of differing bits. Close pairs therefore differ by at most one in one half
of their vectors, and meet in a cell of a grid over that half. Crowded cells are split
by the fingerprint's 16-bit quarters, of which close pairs share at least one. Inside a cell the
bits themselves are compared, and only links that connect new fingerprints are kept,
so large groups of copies never turn into all their pairs.

Defined results: a null or blank text has fingerprint zero and is linked like
any other; rows that repeat a `doc_id` are judged by their own texts; a document
without `doc_id` takes the component of its fingerprint, null if all members
lack one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recruitflow.llm.components import connected_components

SEED = 42
BLOCK = 1 << 14  # shingles hashed at a time
#: Fingerprints from which a grid cell is split.
CROWDED = 4096


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """64 bits, each set if it is set in over half of the shingles' XXH64 values."""
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    if len(words) < words_per_shingle:
        words, words_per_shingle = [b" ".join(words)], 1
    shingles = words if words_per_shingle == 1 else map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    n = len(words) - words_per_shingle + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words_per_shingle: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words_per_shingle) for t in texts], pa.int64())

    prints.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(prints, "long")(text)


def cells(bits: Column) -> Column:
    """The grid cells of a fingerprint: for each half its own cell and those one step up.

    A cell number holds the half (bit 32) and the counts of its 16 segments, two bits each.
    """
    ones = lambda half: half - F.shiftrightunsigned(half, 1).bitwiseAND(F.lit(0x55555555))
    low, high = bits.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(bits, 32)
    halves = F.array(ones(low), ones(high) + F.lit(1 << 32))
    steps = F.array(*(F.lit(1 << 2 * i).cast("long") for i in range(16)))
    up = lambda cell: F.filter(steps, lambda step: cell.bitwiseAND(step * 2) == 0)  # a segment holds two ones at most
    return F.flatten(F.transform(halves, lambda cell: F.concat(F.array(cell), F.transform(up(cell), lambda step: cell + step))))


def close_links(bits: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links (positions) that connect all fingerprints reachable by steps of at most `most` bits."""
    bits = bits.view(np.uint64)  # of a negative number, bitwise_count takes the absolute value
    links, waiting, left = [], [], np.arange(len(bits))
    while len(left):
        if not waiting:
            waiting, left = [left[0]], left[1:]
        at = waiting.pop()
        near = np.bitwise_count(bits[left] ^ bits[at]) <= most
        found = left[near]
        links += [(at, x) for x in found]
        waiting += found.tolist()
        left = left[~near]
    return links


def link_cells(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links within each cell, from rows (cell, bits) that arrive cell by cell."""
    held = [np.zeros(0, np.int64)] * 2
    for batch in chain(batches, [None]):
        if batch is not None:
            held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
        cell, bits = held
        starts = np.flatnonzero(np.diff(cell, prepend=cell[:1] - 1)) if len(cell) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(cell))
        if batch is not None:
            starts, ends = starts[:-1], ends[:-1]  # the last cell may go on
        shared = ends - starts > 1
        links = [(a + x, a + y) for a, b in zip(starts[shared].tolist(), ends[shared].tolist()) for x, y in close_links(bits[a:b], most)]
        done = int(ends[-1]) if len(ends) else 0
        if links:
            a, b = np.array(links).T
            yield pa.RecordBatch.from_pydict({"a": bits[a], "b": bits[b]})
        held = [h[done:] for h in held]


def split_crowded(gridded: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """The rows (cell, bits) with cells of more than `crowded` fingerprints replaced by four smaller ones for each."""
    large = gridded.groupBy("cell").count().where(F.col("count") > crowded).select("cell", F.lit(True).alias("crowded"))
    quarters = F.array(*(F.xxhash64("cell", F.lit(i), F.shiftrightunsigned("bits", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)))
    return gridded.join(large, "cell", "left").select(F.explode(F.when(F.col("crowded"), quarters).otherwise(F.array("cell"))).alias("cell"), "bits")


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, most_bits: int = 3, crowded: int = CROWDED) -> DataFrame:
    """`doc_id`, `fingerprint` (16 hex digits), `component_id` (the smallest linked doc_id) and `text_hash` of `documents` (doc_id, text)."""
    if not 0 <= most_bits <= 3:
        raise ValueError("the grid finds pairs of up to 3 differing bits")
    prints = documents.select("doc_id", fingerprints(F.col("text"), words_per_shingle).alias("bits"), F.xxhash64("text").alias("text_hash")).checkpoint()
    groups = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    gridded = split_crowded(groups.select(F.explode(cells(F.col("bits"))).alias("cell"), "bits"), crowded)
    found = gridded.repartition("cell").sortWithinPartitions("cell").mapInArrow(lambda batches: link_cells(batches, most_bits), "a long, b long")
    components = connected_components(found).toDF("bits", "component")
    merged = groups.join(components, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = merged.groupBy("component").agg(F.min("first").alias("component_id"))
    named = merged.join(smallest, "component").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def without_near_duplicates(documents: DataFrame, words_per_shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """Of each group of near duplicates in `documents` the one with the smallest id; those without an id stay, equal ones once."""
    copies = near_duplicates(documents, words_per_shingle, most_bits).where("doc_id <> component_id").select("doc_id", "text_hash")
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    return rows.join(copies, ["doc_id", "text_hash"], "left_anti").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
