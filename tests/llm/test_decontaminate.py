import random

import numpy as np

from recruitflow.llm.decontaminate import block_count, blocks, contaminated, tile, without_leaks
from tests.llm.odd_rows import LONG, ROWS, documents


def covered_by_plain_search(item, text, least):
    item, text, covered = list(item), list(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return covered
        item[i : i + n], text[j : j + n], covered = [None] * n, [0] * n, covered + n


def test_tiles_equal_plain_search():
    rng = random.Random(3)
    for _ in range(5000):
        item, text = ([rng.randint(1, 3) for _ in range(rng.randint(3, n))] for n in (14, 18))
        tiles = tile(np.array(item, np.uint64), np.array(text, np.uint64), 3)
        assert sum(t[2] for t in tiles) == covered_by_plain_search(item, text, 3)
        assert all(item[a : a + n] == text[b : b + n] for a, b, n in tiles)


ITEM = "the quick brown fox jumps over a lazy dog while seven small birds sing in old green trees"


def test_finds_reordered_passages(spark):
    words = ITEM.split()
    texts = [(10, f"before {ITEM.upper()}! after"), (11, " ".join(words[9:]) + " and then " + " ".join(words[:9])), (12, " ".join(words[:9])), (13, " ".join(reversed(words)))]
    docs = documents(spark, ROWS + texts)
    benchmark = spark.createDataFrame([(1, ITEM), (2, "Seen TWICE"), (3, None), (4, ""), (5, "not in any text of these")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contaminated(docs, benchmark).collect()}
    assert set(found) == {(10, 1), (11, 1), (4, 2), (5, 2)}
    assert found[11, 1].tiles == 2 and found[11, 1].coverage == 1.0
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 6, 8, 12, 13]
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark, block_chars=40).collect()} == set(found)
    assert sorted(map(str, without_leaks(docs, benchmark, block_chars=40).collect())) == sorted(map(str, kept.collect()))
    assert contaminated(docs, benchmark.limit(0)).count() == 0 and len(LONG) > 10_000


def test_blocks_hold_every_item_once(spark):
    benchmark = spark.createDataFrame([(i, ITEM) for i in range(20)], "item_id long, text string")
    parts = list(blocks(benchmark, block_count(benchmark, 500), 5, 0.8))
    assert len(parts) > 2 and sorted(key for p in parts for key, _ in p.items) == list(range(20))
