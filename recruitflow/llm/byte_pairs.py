"""Byte-level BPE: encode whole texts into token ids and decode them again.

Tokens are found with an Aho-Corasick automaton over the bytes (as Latin-1
characters). Encoding takes the longest token at each position and steps back
to a shorter one when two neighbours could not stand side by side in a merged
sequence. A text's prefix has only one valid encoding, so every position is
tried once and the time is linear; the outcome equals applying all merges in
rank order.

Defined results: a null or empty text has no ids and decodes to no bytes.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are cut before encoding: contractions, words, numbers, symbols and white space, each with one leading space at most.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space inside or at the end of a run of white space, where a text can't be cut at its spaces.
LOOSE_SPACE = re.compile(r"\s (?=\s|\Z)")
#: Encoded words and checked neighbours that a worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Bytes of ids that a worker gathers before it hands them on.
SLICE = 4 << 20


class Remembered(dict):
    """A dictionary that computes missing values and is emptied when full."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class BytePairs:
    """An encoder for ranks given as {token bytes: id}, which must hold all single bytes; texts are cut by `SPLIT`."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.automaton.make_automaton()
        self.split = regex.compile(SPLIT).findall
        self.halves = Remembered(lambda token: self.merge(self.tokens[token], 2))
        self.neighbours = Remembered(self._can_meet)
        self.pieces = Remembered(self._packed_piece)
        self.words = Remembered(self._packed)
        # A space and letters are one match of the pattern.
        self.spaced = Remembered(lambda word: self._packed_piece(" " + word) if word.isalpha() else self._packed(" " + word))

    def merge(self, text: bytes, least: int = 1) -> list[int]:
        """Apply the merges in rank order until `least` parts are left: plain and quadratic, for short texts."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > least:
            ranked = [(self.ranks.get(a + b, len(self.tokens)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranked)
            if rank == len(self.tokens):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _can_meet(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves these two tokens side by side.

        Undoes the merges at their border, newest first. If the parts that then
        meet would have merged before the merge just undone, the tokens never arise.
        """
        left, right = pair
        newest = len(self.tokens)
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], newest) < newest:
                return False
            whole_left, whole_right = len(self.tokens[left]) > 1, len(self.tokens[right]) > 1
            if whole_left and (left > right or not whole_right):
                newest, left = left, self.halves[left][1]
            elif whole_right:
                newest, right = right + 1, self.halves[right][0]  # of equal merges the left one comes first
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        characters = piece.decode("latin-1")
        longest = [token for _, (_, token) in self.automaton.iter_long(characters)]
        if all(map(self.neighbours.__getitem__, zip(longest, longest[1:]))):
            return longest
        starting: list[list[tuple[int, int]]] = [[] for _ in piece]  # shortest first
        for last, found in self.automaton.iter(characters):
            starting[last - found[0]].append(found)
        ids: list[int] = []
        at, dead = 0, bytearray(len(piece))
        while at < len(piece):
            options = starting[at]
            while options:
                further, token = options.pop()
                if not dead[at + further] and (not ids or self.neighbours[ids[-1], token]):
                    ids.append(token)
                    at += further + 1
                    break
            else:
                dead[at - 1] = 1
                at -= len(self.tokens[ids.pop()])
        return ids

    def _packed_piece(self, piece: str) -> bytes:
        return array("i", self.encode_piece(piece.encode())).tobytes()

    def _packed(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, packed as 32-bit integers."""
        if LOOSE_SPACE.search(text):
            return self._packed(text)
        first, *rest = text.split(" ")  # no match of the pattern runs across these spaces
        return self.words[first] + b"".join(map(self.spaced.__getitem__, rest))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load(path: str) -> BytePairs:
    """The encoder of a rank file."""
    return BytePairs(read_ranks(path))


@lru_cache(maxsize=2)
def load_tokens(path: str) -> dict[int, bytes]:
    """The bytes of each id of a rank file: all that decoding needs."""
    return {rank: token for token, rank in read_ranks(path).items()}


def _packed_texts(batches: Iterator[pa.Array], ranks_path: str) -> Iterator[list[bytes]]:
    """The packed ids of all texts, in lists that hold little more than `SLICE` bytes."""
    pairs = load(ranks_path)
    for texts in batches:
        packed, size = [], 0
        for text in texts:
            packed.append(pairs.encode(text.as_py() or ""))
            size += len(packed[-1])
            if size > SLICE:
                yield packed
                packed, size = [], 0
        if packed:
            yield packed


def _id_lists(packed: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "i4")))


# The functions are marked as non-deterministic so that a plan which uses a result twice computes it once.


def encode(text: Column, ranks_path: str) -> Column:
    """The token ids of a text column, by a rank file that all executors find under `ranks_path`."""
    ids = lambda batches: map(_id_lists, _packed_texts(batches, ranks_path))
    return F.arrow_udf(_typed(ids), "array<int>").asNondeterministic()(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that a column of token ids stands for."""

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = load_tokens(ranks_path).__getitem__
        for lists in batches:
            yield pa.array([b"".join(map(token, x.values.to_numpy(zero_copy_only=False).tolist())) if x.is_valid else b"" for x in lists], pa.binary())

    return F.arrow_udf(_typed(texts), "binary").asNondeterministic()(ids)


def encode_and_decode(text: Column, ranks_path: str) -> Column:
    """`ids` and what they decode to (`decoded`), in one pass: the ids, larger than the text, are not sent to a second worker."""
    kind = "struct<ids:array<int>,decoded:binary>"

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = load_tokens(ranks_path).__getitem__
        for packed in _packed_texts(batches, ranks_path):
            decoded = pa.array([b"".join(map(token, array("i", ids))) for ids in packed], pa.binary())
            yield pa.StructArray.from_arrays([_id_lists(packed), decoded], ["ids", "decoded"])

    return F.arrow_udf(_typed(both), kind).asNondeterministic()(text)


def _typed(function):
    """Spark tells iterator functions by type hints, which must be objects here, not text."""
    function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return function
