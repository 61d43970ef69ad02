"""Quality scores from a linear model over n-grams: Naive Bayes support vectors.

A text is the set of its n-grams: words and word pairs, and runs of up to three
token shapes (lower case, capitals, digits, the symbols themselves), where a repeated
token has a shape of its own. Each n-gram weighs the log ratio of its frequencies
in good and bad labelled texts. A linear hinge-loss model over these weights is
fitted by dual coordinate descent, and a logistic curve turns its output into a
chance, on rows held back from the fit.

N-grams are hashed into a fixed number of slots, so the model has a fixed size.
Defined results: null and empty texts are scored like any other; with labels of
one class only, or none, every text gets the share of good labels (0 without labels).
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recruitflow.llm.labelled import labelled_sample

#: Labelled rows that the model is fitted on, and bytes of their n-grams, at most.
SAMPLE_ROWS, SAMPLE_BYTES = 8_000, 128 << 20
SLOTS = 1 << 20
TOKENS = re.compile(r"\w+|[^\w\s]+").findall
#: Hashed tokens that a worker remembers before it starts afresh.
REMEMBERED = 300_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class Codes(dict):
    """The number of a token: a hash of its lower-case form, and in the lowest 8 bits its shape."""

    def __missing__(self, token: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        if not (token[0].isalnum() or token[0] == "_"):
            shape = 8 + zlib.crc32(token[:3].encode()) % 120
        elif token.isdigit():
            shape = 1
        else:
            shape = 2 if token.islower() else 3 if token[1:].islower() or len(token) == 1 else 4 if token.isupper() else 5
        code = self[token] = zlib.crc32(token.lower().encode()) << 8 | shape
        return code


codes = Codes()


def ngrams(text: str) -> np.ndarray:
    """The slots of a text's n-grams, each once."""
    tokens = TOKENS(text)
    code = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
    words, shapes = code >> np.uint64(8), code & np.uint64(127)
    shapes[1:] += np.uint64(128) * (words[1:] == words[:-1])
    lines = text.split("\n")
    # How varied the tokens and lines are, in tenths.
    varied = [len(np.unique(words)) * 10 // max(len(words), 1), 16 + len(set(lines)) * 10 // len(lines), 32 + len(tokens).bit_length()]
    parts = [np.array(varied, np.uint64) * MIX, words * MIX + np.uint64(1), (words[:-1] * MIX + words[1:]) * MIX + np.uint64(2)]
    runs = shapes
    for n in range(3):
        parts.append((runs + np.uint64(3 + n)) * MIX)
        runs = runs[:-1] * np.uint64(256) + shapes[n + 1 :]
    return np.unique(np.concatenate(parts) >> np.uint64(44)).astype(np.int32)


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, slots: int, cost: float = 1.0, rounds: int = 15) -> np.ndarray:
    """Weights of a linear hinge-loss model with squared regularisation; rows are (slots, values), signs 1 or -1."""
    weights, alphas = np.zeros(slots), np.zeros(len(rows))
    squares = np.array([values @ values for _, values in rows])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)).tolist():
            at, values = rows[i]
            if squares[i] == 0:
                continue
            slope = signs[i] * (weights[at] @ values) - 1
            alpha = min(max(alphas[i] - slope / squares[i], 0.0), cost)
            if alpha != alphas[i]:
                weights[at] += (alpha - alphas[i]) * signs[i] * values
                alphas[i] = alpha
    return weights


def logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into chances (Platt), by Newton's method with slightly softened labels."""
    good = labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    inputs, curve = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        gradient = inputs.T @ (chance - target) + 1e-3 * curve
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        curve -= np.clip(np.linalg.solve(bend, gradient), -2, 2)
    return float(curve[0]), float(curve[1])


class QualityModel(NamedTuple):
    share: float  # of good labels
    weights: np.ndarray | None = None
    slope: float = 0.0
    offset: float = 0.0

    def margin(self, slots: np.ndarray) -> float:
        return float(self.weights[slots].sum()) / len(slots) ** 0.5

    def score(self, text: Column) -> Column:
        """The chance that a text is good."""
        if self.weights is None:
            return F.lit(self.share)
        model = self

        def scores(texts: pa.Array) -> pa.Array:
            margins = np.array([model.margin(ngrams(t.as_py() or "")) for t in texts], float)
            return pa.array(1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -30, 30))), pa.float64())

        scores.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        return F.arrow_udf(scores, "double").asNondeterministic()(text)


def train(rows: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit the model to the n-gram slots and labels (1 good, 0 bad) of some texts."""
    share = float(labels.mean()) if len(labels) else 0.0
    if share in (0.0, 1.0):
        return QualityModel(share)
    held = np.arange(len(rows)) % 5 == 0  # to fit the curve, on texts that the weights have not seen
    fitted = held if len(set(labels[~held])) < 2 else ~held
    known, truth = [r for r, f in zip(rows, fitted) if f], labels[fitted]
    counts = [np.bincount(np.concatenate([r for r, y in zip(known, truth) if y == k] or [[]]).astype(np.int64), minlength=SLOTS) + 1.0 for k in (0, 1)]
    ratio = np.log(counts[1] / (truth.sum() + 2)) - np.log(counts[0] / (len(truth) - truth.sum() + 2))
    ratio[counts[0] + counts[1] < 4] = 0.0  # seen once: no evidence
    scaled = [(r, ratio[r] / len(r) ** 0.5) for r in known]
    weights = dual_coordinate_descent(scaled, np.where(truth > 0, 1.0, -1.0), SLOTS) * ratio
    model = QualityModel(share, weights.astype(np.float32))
    slope, offset = logistic_curve(np.array([model.margin(r) for r, h in zip(rows, held) if h]), labels[held])
    return model._replace(slope=slope, offset=offset)


def fit(documents: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES) -> QualityModel:
    """Learn from the rows of `labels` (doc_id, quality) that `usable` picks."""

    def slots(texts: pa.Array) -> pa.Array:
        return pa.array([ngrams(t.as_py()).tobytes() for t in texts], pa.binary())

    slots.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    sample = labelled_sample(documents, labels, "quality", usable, sample_rows)
    order = F.xxhash64("doc_id", "text").alias("order")
    described = sample.select(order, "label", F.arrow_udf(slots, "binary")("text").alias("slots")).checkpoint()
    # Very long texts have many n-grams: the driver takes rows until their total reaches the limit.
    sizes = sorted(described.select("order", F.length("slots")).collect())
    taken = np.searchsorted(np.cumsum([size for _, size in sizes]), sample_bytes, "right")
    if taken < len(sizes):
        described = described.where(F.col("order") < sizes[taken][0])
    rows = sorted(described.collect())
    return train([np.frombuffer(r.slots, np.int32) for r in rows], np.array([r.label for r in rows]))
