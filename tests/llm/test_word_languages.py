import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from recruitflow.llm import word_languages as W
from recruitflow.llm.labelled import remainder
from tests.llm.odd_rows import LONG, documents

# Languages made up for the test.
SYLLABLES = {"aa": ["bo", "lu", "mi", "ta"], "bb": ["stra", "kro", "fli", "ta"], "cc": ["zho", "щи", "жа", "mi"]}


def speak(rng, language, words):
    return [("".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))) for _ in range(words)]


def test_forward_backward_equals_all_label_sequences():
    rng = np.random.default_rng(1)
    for length, starts in [(1, [0]), (7, [0]), (7, [0, 1, 5]), (6, [0, 3])]:
        scores, transitions = rng.normal(0, 3, (length, 3)), rng.normal(0, 2, (3, 3))
        expected = np.zeros((length, 3))
        for labels in product(range(3), repeat=length):
            weight = np.exp(sum(scores[i, x] for i, x in enumerate(labels)) + sum(transitions[labels[i - 1], labels[i]] for i in range(length) if i not in starts))
            expected[range(length), labels] += weight
        found = W.forward_backward(scores, transitions, np.array(starts)).chances()
        assert np.allclose(found, expected / expected.sum(1, keepdims=True))


def test_features_do_not_depend_on_neighbours():
    alone, together = W.describe(["été"]), W.describe(["ab", "été", "x"])
    assert sorted(alone.slots) == sorted(together.slots[together.words == 1]) and len(alone.slots) == 1 + 4 + 3 + 2


def test_texts_and_code_switched_words(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(speak(rng, lang, rng.randint(1, 60))).capitalize() + ".", lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), [8, 1, 1], k=900))]
    mixed = speak(rng, "aa", 12) + speak(rng, "bb", 12) + speak(rng, "cc", 12)
    odd = [(2000, None, "aa"), (2001, "", "aa"), (2002, "12 ½ ²!", "bb"), (None, LONG, None), (2003, "mita", "aa"), (2004, "x", None), (2005, " ".join(speak(rng, "bb", 400_000)), None), (2006, "щи" * 5000, None)]
    docs = spark.createDataFrame(rows + odd + [(3000, " ".join(mixed), None)] + rows[:3], "doc_id long, text string, lang string").selectExpr("*", "1 AS score", "2 AS row", "3 AS found")
    model = W.fit(docs, remainder(4) != 2)
    judged = docs.select("doc_id", "lang", (remainder(4) == 2).alias("held"), model.identify(F.col("text")).alias("r")).collect()
    assert len(judged) == len(rows) + len(odd) + 4 and all(0 <= r.r.score <= 1 for r in judged)
    held = [r.lang == r.r.lang for r in judged if r.held and r.doc_id < 900]
    assert sum(held) > 0.98 * len(held)
    found = {r.doc_id: tuple(r.r) for r in judged}
    assert found[2000] == found[2001] == found[2002] == ("und", 0.0)
    assert found[2005][0] == "bb" and found[2006][0] == "cc"
    words = docs.where("doc_id = 3000").select(model.label(F.col("text")).alias("w")).first().w
    assert [w.word for w in words] == mixed
    assert sum(w.lang == lang for w, lang in zip(words, ["aa"] * 12 + ["bb"] * 12 + ["cc"] * 12)) >= 34


def test_nothing_to_learn_from(spark):
    docs = documents(spark)
    for usable in (F.lit(False), F.lit(None).cast("boolean")):
        judged = docs.select(W.fit(docs, usable).identify(F.col("text")).alias("r")).select("r.*").distinct().collect()
        assert [tuple(r) for r in judged] == [("und", 0.0)]
    assert docs.limit(0).select(W.fit(docs, F.lit(True)).identify(F.col("text"))).count() == 0
    only = docs.select(W.fit(docs, F.lit(True)).identify(F.lit("one text")).alias("r")).first().r
    assert (only.lang, only.score) == ("en", 1.0)
