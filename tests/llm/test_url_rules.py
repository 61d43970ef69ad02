import math
import random
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from recruitflow.llm import url_rules
from recruitflow.llm.url_rules import Rule, judge

RULES = [Rule(True, "org/"), Rule(False, "example.org/es/"), Rule(False, "example.org/en/1")]


def test_rules_and_model(spark):
    good = [f"http://news{i}.example.org/en/{i + 2}0" for i in range(20, 60)]
    bad = [f"http://shop{i}.example.org/es/win-{i}" for i in range(40)]
    urls = [*good, *bad, "http://news7.example.net/en/77", "http://shop7.example.net/es/win-7", "HTTP://A.Example.ORG/en/12?x=/es/", "http://notorg/es/", None, "", "no scheme", "x\n://B.org#/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 AS score", "2 AS host")
    rows = {urls[r.page_id]: r for r in judge(pages, RULES).collect()}
    assert len(rows) == len(urls)
    for url in good[:20]:
        assert rows[url].rule == ("example.org/en/1" if urlsplit(url).path.startswith("/en/1") else "org/")
    assert {rows[u].verdict for u in bad} == {"block"}
    assert rows["http://news7.example.net/en/77"].verdict == "allow" and rows["http://shop7.example.net/es/win-7"].verdict == "block"
    assert rows["http://news7.example.net/en/77"].rule is None
    odd = rows["HTTP://A.Example.ORG/en/12?x=/es/"]
    assert (odd.host, odd.path, odd.rule, odd.verdict) == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert (rows["x\n://B.org#/es/"].host, rows["x\n://B.org#/es/"].path) == ("b.org", "")
    assert all((rows[u].host, rows[u].path, rows[u].rule) == ("", "", None) for u in (None, "", "no scheme"))


def test_without_examples_all_is_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, None)], "page_id long, url string")
    assert [r.verdict for r in judge(pages, RULES).collect()] == ["allow", "allow"]
    assert judge(pages.limit(0), RULES).count() == 0


def test_model_equals_plain_smoothing(spark):
    rng = random.Random(2)
    urls = [("".join(rng.choices("abc/.é", k=rng.randint(0, 12))), rng.random() < 0.6) for _ in range(60)]
    symbols, known = url_rules.SYMBOLS, url_rules.ALPHABET
    code = lambda text: [0, 0, *(known.index(c) + 1 if c in known else symbols - 1 for c in text)]

    def chance(grams, first, before, last):
        """Counts after each context, backed off by how many followers it had."""
        single = (sum(g[2] == last for g in grams) + 1) / (len(grams) + symbols)
        for context in ((before,), (first, before)):
            after = [g[2] for g in grams if g[2 - len(context) : 2] == context]
            single = (after.count(last) + len(set(after)) * single) / (len(after) + len(set(after))) if after else single
        return single

    grams = {allow: [tuple(c[i : i + 3]) for t, a in urls if a == allow for c in [code(t)] for i in range(len(c) - 2)] for allow in (True, False)}
    model = url_rules.markov_model(spark.createDataFrame(urls, "url string, allow boolean"))
    long = "http://" + "abc/" * 5000
    texts = [t for t, _ in urls[:15]] + ["zz:9", "", None]
    found = spark.createDataFrame([(t,) for t in [*texts, texts[0], long]], "url string").select("url", url_rules.score(F.col("url"), model).alias("score")).collect()
    assert len(found) == len(texts) + 2 and found[-1].score is not None
    for r in found[:-1]:
        c = code(r.url or "")
        parts = [math.log(chance(grams[True], *c[i : i + 3]) / chance(grams[False], *c[i : i + 3])) for i in range(len(c) - 2)]
        assert abs(r.score - sum(parts) / max(len(parts), 1)) < 1e-4
