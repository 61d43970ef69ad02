import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from recruitflow.llm.components import connected_components
from recruitflow.llm.simhash import cells, close_links, link_cells, near_duplicates, split_crowded, without_near_duplicates
from tests.llm.odd_rows import ROWS, documents


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(len(words) - 2, min(len(words), 1)))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            least = min(found[b] for b in nodes if a == b or linked(a, b))
            changed |= least < found[a]
            found[a] = least
    return found


def smallest_ids(found):
    return {r.doc_id: r.component_id for r in found.collect()}


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [r for r in ROWS if r[0]]
    for group in range(6):
        words = [f"w{rng.randint(0, 10_000)}" for _ in range(300)]
        for copy in range(8):
            words[rng.randrange(300)] = f"edit{copy}"
            rows.append((100 + group * 10 + copy, " ".join(words)))
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert smallest_ids(near_duplicates(documents(spark, rows), crowded=3)) == expected
    found = near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) < len(rows) - 10


def test_missing_ids_and_empty_table(spark):
    found = near_duplicates(documents(spark, [(None, "a b"), (3, "A b"), (None, "alone here")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 3), (3, 3)]
    assert near_duplicates(documents(spark).limit(0)).count() == 0


def test_links_connect_what_is_close():
    bits = np.random.default_rng(1).integers(0, 1 << 9, 200)
    links = close_links(bits, 2)
    assert len(links) < len(bits) and all((int(bits[a]) ^ int(bits[b])).bit_count() <= 2 for a, b in links)


def test_links_count_the_sign_bit_like_any_other():
    one = 0x123456789ABCDEF
    for flipped, close in [((63,), True), ((63, 0), True), ((63, 5, 62), True), ((63, 5, 40, 62), False), (range(64), False)]:
        other = one ^ sum(1 << b for b in flipped)
        for pair in ([one, other], [other, one]):
            assert bool(close_links(np.array(pair, np.uint64).view(np.int64), 3)) == close


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 180)] + [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3), (180, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 181)}, **{i: 500 for i in range(500, 560)}}


def test_crowded_cells_lose_no_link(spark):
    rng = random.Random(11)
    # All segments but a few hold a single one, so that most fingerprints share their cells.
    prints = [sum(rng.choice((1, 2)) << 2 * i for i in range(32)) for _ in range(300)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints[:100]]
    prints = sorted({p - (p >> 63 << 64) for p in prints})
    gridded = spark.createDataFrame([(p,) for p in prints], "bits long").select(F.explode(cells(F.col("bits"))).alias("cell"), "bits")
    split = split_crowded(gridded, 20).repartition("cell").sortWithinPartitions("cell")
    largest = lambda rows: rows.groupBy("cell").count().agg(F.max("count")).first()[0]
    assert largest(split) < 20 < 300 < largest(gridded)
    links = [tuple(r) for r in split.mapInArrow(lambda batches: link_cells(batches, 3), "a long, b long").collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= 3 for a, b in links)
    linked = {p: {p} for p in prints}
    for a, b in links:
        linked[a].add(b), linked[b].add(a)
    expected = smallest_reachable(prints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    assert smallest_reachable(prints, lambda a, b: b in linked[a]) == expected


def test_an_id_with_different_texts_joins_no_groups(spark):
    rng = random.Random(12)
    one, other = (" ".join(f"w{rng.randint(0, 10_000)}" for _ in range(80)) for _ in range(2))
    rows = [(5, one), (5, other), (6, one), (7, other), (7, "alone here now"), (5, one), (8, "last of all"), (None, one), (None, "x y"), (None, "x y")]
    found = near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 5), (5, 5), (5, 5), (5, 5), (6, 5), (7, 5), (7, 7), (8, 8)]
    assert len({r.fingerprint for r in found if r.component_id == 5}) == 2
    kept = without_near_duplicates(documents(spark, rows))
    assert kept.columns == documents(spark).columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(5, one), (5, other), (7, "alone here now"), (8, "last of all"), (0, one), (0, "x y")])
