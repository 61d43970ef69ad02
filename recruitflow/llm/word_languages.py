"""Tell the language of every word, also in code-switched texts, and so of the text as a whole.

A linear-chain conditional random field: a word speaks for a language by its beginning,
its ending, its letter sequences, the word itself, and by a lexicon of words seen in one
language only; learned transitions say how readily the language changes from
one word to the next. Forward-backward gives each word's chances. A text's
language is the one with the largest expected share of its words.

Many texts run through forward-backward as one chain that starts anew at each text. The chain is cut
into blocks that advance side by side, so that its length costs few steps.

The field is trained on passages of a bounded sample of texts, joined across languages.
Whole texts are judged; runs of letters beyond 24 count as several words.

Defined results: null texts and texts without letters are `und` with score 0, as is every
text if there was nothing to learn from. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts of each language that are learned from, about; passages taken from each, spread over the text; and their words.
SAMPLE_ROWS, PASSAGES, PASSAGE_WORDS = 300, 4, 16
WORDS = re.compile(r"[^\W\d_]{1,24}").findall
UNKNOWN = "und"
BITS = 18
EDGE = "<"  # before, between and after words
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Words in one run of forward-backward, and words whose scores a worker remembers.
RUN, REMEMBERED = 1 << 18, 300_000


class Described(NamedTuple):
    """The features of some words: pairs of a word's place and a slot of the weights."""

    words: np.ndarray
    slots: np.ndarray
    hashes: np.ndarray  # of the words themselves


def describe(words: list[str]) -> Described:
    """Beginnings, endings and inner sequences of up to four characters, and whole words."""
    codes = np.frombuffer((EDGE + EDGE.join(words) + EDGE).encode("utf-32-le"), np.uint32).astype(np.uint64)
    edges = codes == ord(EDGE)
    place = np.cumsum(edges) - 1
    starts = np.flatnonzero(edges)
    powers = np.cumprod(np.full(int(np.diff(starts).max()) + 1, MIX))
    hashes = np.add.reduceat(codes * powers[np.arange(len(codes)) - starts[place]], starts)[:-1]
    owners, found = [np.arange(len(words))], [hashes * MIX]
    for size in (2, 3, 4):
        last = len(codes) - size + 1
        grams = np.full(max(last, 0), size, np.uint64)
        for i in range(size):
            grams = (grams + codes[i : i + last]) * MIX
        whole = place[size - 2 : size - 2 + last] == place[:last]  # no edge inside
        owners.append(place[:last][whole])
        found.append(grams[whole] * MIX)
    return Described(np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), hashes)


class Chain(NamedTuple):
    """Forward and backward chances of every word (rows) and label; their products are in proportion to the label's chance."""

    forward: np.ndarray
    backward: np.ndarray
    likely: np.ndarray

    def chances(self) -> np.ndarray:
        both = self.forward * self.backward
        return both / both.sum(1, keepdims=True)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray) -> Chain:
    """Run over words with log `scores` by label; the words at `starts` begin a text and depend on no other."""
    n, k = scores.shape
    steps = max(int(n**0.5), 1)
    blocks = -(-n // steps)
    likely, first = np.ones((blocks * steps, k)), np.zeros(blocks * steps, bool)
    likely[:n], first[starts], first[n:] = np.exp(scores - scores.max(1, keepdims=True)), True, True
    likely, first = likely.reshape(blocks, steps, k), first.reshape(blocks, steps, 1, 1)
    follow, anew = np.exp(transitions), np.full((k, k), 1 / k)
    move = lambda step: np.where(first[:, step], anew, follow)
    scaled = lambda x: x / x.max(tuple(range(1, x.ndim)), keepdims=True)

    through = np.broadcast_to(np.eye(k), (blocks, k, k))
    for step in range(steps):
        through = scaled(through @ move(step) * likely[:, step, None])
    enter, leave = np.ones((blocks, 1, k)), np.ones((blocks, k, 1))
    for block in range(1, blocks):
        enter[block] = enter[block - 1] @ through[block - 1]
        enter[block] /= enter[block].max()
        leave[-block - 1] = through[-block] @ leave[-block]
        leave[-block - 1] /= leave[-block - 1].max()
    forward, backward = np.empty_like(likely), np.empty_like(likely)
    for step in range(steps):
        enter = scaled(enter @ move(step) * likely[:, step, None])
        forward[:, step] = enter[:, 0]
        back = steps - 1 - step
        backward[:, back] = leave[:, :, 0]
        leave = scaled(move(back) @ (likely[:, back, :, None] * leave))
    return Chain(*(x.reshape(-1, k)[:n] for x in (forward, backward, likely)))


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # slot by language; those after the hashed slots stand for the lexicon of each language
    transitions: np.ndarray
    lexicon: np.ndarray  # sorted hashes of words seen in one language
    of_language: np.ndarray

    def features(self, words: list[str]) -> Described:
        found = describe(words)
        if not len(self.lexicon):
            return found
        at = np.minimum(np.searchsorted(self.lexicon, found.hashes), len(self.lexicon) - 1)
        listed = np.flatnonzero(self.lexicon[at] == found.hashes)
        return found._replace(words=np.append(found.words, listed), slots=np.append(found.slots, (1 << BITS) + self.of_language[at[listed]]))

    def scores(self, found: Described) -> np.ndarray:
        size = len(found.hashes)
        return np.column_stack([np.bincount(found.words, w[found.slots], size) for w in self.weights.T])

    def identify(self, text: Column) -> Column:
        """The language of a text (`lang`) and its expected share of the words (`score`)."""
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

        def judge(words: list[str], chances: np.ndarray | None) -> dict:
            if chances is None:
                return {"lang": UNKNOWN, "score": 0.0}
            shares = chances.mean(0)
            return {"lang": self.languages[int(shares.argmax())], "score": round(float(shares.max()), 6)}

        return self._over_texts(judge, kind, "struct<lang:string,score:double>")(text)

    def label(self, text: Column) -> Column:
        """Every word of a text with its likeliest language."""
        kind = pa.list_(pa.struct([("word", pa.string()), ("lang", pa.string())]))

        def name(words: list[str], chances: np.ndarray | None) -> list[dict]:
            best = [UNKNOWN] * len(words) if chances is None else [self.languages[i] for i in chances.argmax(1)]
            return [{"word": w, "lang": x} for w, x in zip(words, best)]

        return self._over_texts(name, kind, "array<struct<word:string,lang:string>>")(text)

    def _over_texts(self, result, kind: pa.DataType, sql_type: str):
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            labeller = Labeller(self)
            for texts in batches:
                done, waiting, words = [], [], 0
                for text in texts:
                    found = WORDS((text.as_py() or "").lower())
                    waiting.append(found if any(map(str.isalpha, found)) or any(map(str.isalpha, "".join(found))) else [])
                    words += len(found)
                    if words >= RUN:
                        done += map(result, waiting, labeller.chances(waiting))
                        waiting, words = [], 0
                done += map(result, waiting, labeller.chances(waiting))
                yield pa.array(done, kind)

        run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(run, sql_type).asNondeterministic()


class Labeller:
    """Applies a model to texts given as words, and remembers the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known: dict[str, int] = {}
        self.table = np.zeros((0, len(model.languages)))

    def _scores(self, words: list[str]) -> np.ndarray:
        fresh = list(set(words) - self.known.keys())
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known, self.table, fresh = {}, self.table[:0], list(set(words))
        if fresh:
            self.known.update(zip(fresh, range(len(self.table), len(self.table) + len(fresh))))
            self.table = np.concatenate([self.table, self.model.scores(self.model.features(fresh))])
        return self.table[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def chances(self, texts: list[list[str]]) -> list[np.ndarray | None]:
        """The chances of each text's words by language; none for texts without words, or without a model."""
        if not self.model.languages:
            return [None] * len(texts)
        # Very long texts take several runs, so that memory stays bounded.
        runs = [text[at : at + RUN] for text in texts for at in range(0, len(text), RUN)]
        found: list[np.ndarray] = []
        while runs:
            some, size = [], 0
            while runs and (not some or size + len(runs[0]) <= 2 * RUN):
                some.append(runs.pop(0))
                size += len(some[-1])
            ends = np.cumsum([len(r) for r in some])
            chances = forward_backward(self._scores(list(chain(*some))), self.model.transitions, np.append(0, ends[:-1])).chances()
            found += np.split(chances, ends[:-1])
        left = iter(found)
        return [np.concatenate([next(left) for _ in range(0, len(text), RUN)]) if text else None for text in texts]


def learn_lexicon(passages: list[tuple[int, list[str]]], languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and languages of the words that stand in three passages at least, all of one language."""
    seen: dict[str, np.ndarray] = {}
    for language, words in passages:
        for word in set(words):
            seen.setdefault(word, np.zeros(languages, np.int64))[language] += 1
    clear = {w: int(c.argmax()) for w, c in seen.items() if c.max() >= 3 and c.max() == c.sum()}
    hashes = describe(list(clear)).hashes if clear else np.zeros(0, np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.array(list(clear.values()), np.int64)[order]


def train(passages: list[tuple[int, list[str]]], languages: list[str], rounds: int = 20, rate: float = 0.2, decay: float = 1e-3) -> LanguageModel:
    """Fit a field to passages (language, words) by gradient steps with adaptive rates (Adam)."""
    k = len(languages)
    model = LanguageModel(languages, np.zeros(((1 << BITS) + k, k)), np.zeros((k, k)), *learn_lexicon(passages, k))
    distinct = list(dict.fromkeys(w for _, words in passages for w in words))
    places = {w: i for i, w in enumerate(distinct)}
    words = np.array([places[w] for _, found in passages for w in found])
    labels = np.repeat([language for language, _ in passages], [len(found) for _, found in passages])
    # Three passages in a row make one text, so that languages change now and then.
    starts = np.cumsum([0, *(len(found) for _, found in passages)])[:-1:3]
    inside = np.setdiff1d(np.arange(1, len(words)), starts)
    features = model.features(distinct)
    used, slots = np.unique(features.slots, return_inverse=True)
    truth = np.eye(k)[labels]
    changes = np.zeros((k, k))
    np.add.at(changes, (labels[inside - 1], labels[inside]), 1)
    values = [np.zeros((len(used), k)), np.zeros((k, k))]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for turn in range(1, rounds + 1):
        scores = np.column_stack([np.bincount(features.words, v[slots], len(distinct)) for v in values[0].T])
        chain_ = forward_backward(scores[words], values[1], starts)
        error = truth - chain_.chances()
        by_word = [np.bincount(words, e, len(distinct)) for e in error.T]
        pairs = chain_.forward[inside - 1, :, None] * np.exp(values[1]) * (chain_.likely * chain_.backward)[inside, None]
        expected = (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
        slopes = [np.column_stack([np.bincount(slots, b[features.words], len(used)) for b in by_word]), changes - expected]
        for value, slope, mean, square in zip(values, slopes, means, squares):
            slope = slope - decay * len(words) / len(used) * value
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    model.weights[used] = values[0]
    return model._replace(weights=model.weights.astype(np.float32), transitions=values[1])


def passages(text: Column) -> Column:
    """Passages of a text, spread evenly over it, as lists of words."""

    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = WORDS((text.as_py() or "").lower())
            last = max(len(words) - PASSAGE_WORDS, 0)
            at = sorted({last * i // (PASSAGES - 1) for i in range(PASSAGES)})
            rows.append([words[a : min(a + PASSAGE_WORDS, b)] for a, b in pairwise([*at, len(words)]) if words])
        return pa.array(rows, pa.list_(pa.list_(pa.string())))

    cut.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(cut, "array<array<string>>")(text)


def fit(documents: DataFrame, usable: Column, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from the rows of `documents` (doc_id, text, lang) that `usable` picks; about `sample_rows` texts of each language."""
    known = documents.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # one row for each language
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(sample_rows / counts[lang], 1.0))))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    sample = known.select("lang", "text", draw.alias("draw")).where(F.col("draw") < share[F.col("lang")])
    sample = sample.groupBy(F.xxhash64("text").alias("key")).agg(F.min(F.struct("lang", "text")).alias("row"))  # copies are no further evidence
    rows = sample.select("key", "row.lang", passages(F.col("row.text")).alias("found")).collect()
    rows.sort(key=lambda r: (r.key, r.lang))
    index = {lang: i for i, lang in enumerate(languages)}
    # Every text's first passage, then the second ones and so on: neighbours come from different texts.
    ordered = [(index[r.lang], r.found[i]) for i in range(PASSAGES) for r in rows if len(r.found) > i]
    return train(ordered, languages) if ordered else fit(documents, F.lit(False))
