"""Judge URLs by host and path rules, and by a character language model where no rule fits.

The URLs that the rules decide train two variable-order Markov models, one of
allowed and one of blocked URLs: the chance of a character after the two before
it, smoothed with the chances after one and after none. A URL's score is the mean
difference of the two log-likelihoods per character. The threshold between the
verdicts is the one that best separates the URLs which the rules decide.

Defined results: a null URL, or one without `://`, has an empty host and path,
and the model judges its characters as they are. Without examples of both
verdicts every other URL is allowed. Other columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters that the models tell apart; all others count as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789/:.-_?=&%#"
SYMBOLS = len(ALPHABET) + 2  # with the start of a URL (0) and other characters (the last)
#: Width and number of the score classes between which the threshold is chosen.
STEP, CLASSES = 0.01, 2000


class Rule(NamedTuple):
    """`pattern` is a host, which includes its subdomains, and the start of a path: `example.org/news/`."""

    allow: bool
    pattern: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits (of equal ones the last given) as a struct (allow, pattern), null if none does."""
    fits = F.lit(None).cast("struct<allow:boolean,pattern:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        domain, slash, start = rule.pattern.partition("/")
        hit = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fits = F.when(hit, F.struct(F.lit(rule.allow).alias("allow"), F.lit(rule.pattern).alias("pattern"))).otherwise(fits)
    return fits


def trigrams(url: Column) -> Column:
    """A number for each character with the two before it."""
    letters = F.split(F.lower(F.coalesce(url, F.lit(""))), "")
    codes = F.transform(F.filter(letters, lambda c: c != ""), lambda c: F.coalesce(F.nullif(F.instr(F.lit(ALPHABET), c), F.lit(0)), F.lit(SYMBOLS - 1)))
    before = lambda n: F.concat(F.array_repeat(F.lit(0), n), codes)
    triples = F.arrays_zip(before(2).alias("a"), before(1).alias("b"), before(0).alias("c"))  # null where the shorter ones have ended
    return F.transform(F.filter(triples, lambda x: x["c"].isNotNull()), lambda x: (x["a"] * SYMBOLS + x["b"]) * SYMBOLS + x["c"])


def _smoothed(kind: str) -> Column:
    """The chance of each trigram's last character after the two before it, from the counts in column `kind`.

    The counts after a shorter context weigh as much as the longer one had different followers (Witten and Bell).
    """
    within = lambda value, *keys: value.over(Window.partitionBy(*keys))
    n, seen = F.sum(kind), F.when(F.col(kind) > 0, F.col("last"))
    blend = lambda count, context, followers, shorter: F.when(context > 0, (count + followers * shorter) / (context + followers)).otherwise(shorter)
    single = (within(n, "last") + 1) / (within(n, "every") + SYMBOLS)
    pair = blend(within(n, "before", "last"), within(n, "before"), F.size(within(F.collect_set(seen), "before")), single)
    return blend(F.col(kind), within(n, "first", "before"), within(F.count(seen), "first", "before"), pair)


def markov_model(examples: DataFrame) -> Column | None:
    """Fit both models to `examples` (url, allow); returns an array with the log-likelihood difference of every trigram.

    Its length is fixed by the alphabet (about 110,000), whatever the number of URLs.
    None if one of the verdicts has no example.
    """
    count = lambda allow: F.count(F.when(F.col("allow") == allow, 1))
    counts = examples.select("allow", F.explode(trigrams(F.col("url"))).alias("gram")).groupBy("gram").agg(count(True).alias("good"), count(False).alias("bad"))
    letter = lambda place: F.floor(F.col("id") / SYMBOLS**place) % SYMBOLS
    every = examples.sparkSession.range(SYMBOLS**3).select(F.col("id").alias("gram"), letter(2).alias("first"), letter(1).alias("before"), letter(0).alias("last"), F.lit(0).alias("every"))
    table = every.join(counts, "gram", "left").na.fill(0)
    ratios = table.select("gram", "good", "bad", F.round(F.log(_smoothed("good") / _smoothed("bad")), 4).cast("string").alias("ratio"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("gram", "ratio"))), lambda x: x["ratio"])
    row = ratios.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), F.array_join(ordered, ",").alias("ratios")).first()
    return F.split(F.lit(row.ratios), ",").cast("array<double>") if row.good and row.bad else None


def score(url: Column, model: Column) -> Column:
    """Mean log-likelihood difference per character; 0 without characters."""
    grams = trigrams(url)
    total = F.aggregate(grams, F.lit(0.0), lambda sum_, gram: sum_ + F.get(model, gram))
    return total / F.greatest(F.size(grams), F.lit(1))


def threshold(scored: DataFrame) -> float:
    """The score from which URLs are best allowed, by examples (score, allow): the middle of the best range."""
    cell = F.greatest(F.lit(-CLASSES), F.least(F.lit(CLASSES), F.floor(F.col("score") / STEP)))
    share = lambda allow: F.count(F.when(F.col("allow") == allow, 1))
    classes = scored.groupBy(cell.alias("cell")).agg(share(True).alias("good"), share(False).alias("bad")).orderBy("cell").collect()  # 2 * CLASSES + 1 rows at most
    good, bad = sum(c.good for c in classes), sum(c.bad for c in classes)
    gain, best = 0.0, (0.0, classes[0].cell, classes[0].cell)
    for c, after in zip(classes, classes[1:]):
        gain += c.bad / bad - c.good / good
        best = max(best, (gain, c.cell + 1, after.cell), key=lambda b: b[0])
    return (best[1] + best[2]) / 2 * STEP


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """`page_id`, `host`, `path`, `rule` (null if none fits), `verdict` and `score` (null under a rule) of `pages` (page_id, url)."""
    host, path = split_url(F.col("url"))
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    examples = ruled.where("fit is not null").select("url", F.col("fit.allow").alias("allow"))
    model = markov_model(examples)
    if model is None:
        value, allowed = F.lit(None).cast("double"), F.lit(True)
    else:
        least = threshold(examples.select(score(F.col("url"), model).alias("score"), "allow"))
        value = F.when(F.col("fit").isNull(), score(F.col("url"), model))
        allowed = F.col("score") >= least
    verdict = F.when(F.coalesce(F.col("fit.allow"), allowed), "allow").otherwise("block")
    return ruled.withColumn("score", value).select("page_id", "host", "path", F.col("fit.pattern").alias("rule"), verdict.alias("verdict"), "score")
