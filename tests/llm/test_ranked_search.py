import random
import re
from collections import Counter
from math import floor, log

from recruitflow.llm.ranked_search import ranked
from tests.llm.odd_rows import ROWS, documents

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERMS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, k):
    counted = [(i, Counter(plain_terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for (doc, counts), size in zip(counted, sizes):
            m = 25 + 75 * size * n // total
            score = sum(floor(1000 * log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in plain_terms(text) if t in counts)
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        found += [(item, place, None if none else doc, -score) for place, (score, none, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def test_results_equal_scoring_every_document(spark):
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdfgé" for b in "aouÉ" for c in "rst9"]
    text = lambda most: rng.choice([" ", "-", "\n_"]).join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(1, most)))
    docs = ROWS + [(i, text(60)) for i in range(100, 900)]
    docs += [(i + 1000, t) for i, t in docs[-200:]] + [(None, docs[50][1])]  # equal scores
    items = [(i, text(12).upper() if i % 2 else text(12)) for i in range(25)] + [(30, None), (31, " . "), (32, "unheard of"), (None, "one alpha TEXT"), (33, "x " * 50)]
    queries = spark.createDataFrame(items + items[:2], "item_id long, text string").selectExpr("*", "1 AS doc_id", "2 AS score")
    expected = plain_search(docs, items, 10)
    for block_chars in (1 << 20, 300):
        found = ranked(documents(spark, docs).repartition(3), queries, block_chars=block_chars)
        assert sorted(map(tuple, found.collect()), key=str) == expected


def test_empty_tables(spark):
    queries = spark.createDataFrame([(1, "one text")], "item_id long, text string")
    assert ranked(documents(spark).limit(0), queries).count() == 0
    assert ranked(documents(spark), queries.limit(0)).count() == 0
