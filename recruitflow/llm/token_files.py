"""Token-id files for training loaders: one flat id array per file, with coded document boundaries.

A file holds the ids of its documents one after another as little-endian
16- or 32-bit integers, then the Elias-Fano codes of the documents' ends and of
their ids, then a JSON footer with the sizes of these parts, the footer's
length (4 bytes) and the format's name. Files cover ascending ranges of `doc_id`, and a manifest
lists them with the number of ids before each.

Defined results: a null or empty text has only the end id; documents without a
`doc_id` come first; repeated ids keep all their rows, ordered by text; an
empty table gives no files. Other columns are ignored.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recruitflow.llm import shared_files
from recruitflow.llm.elias_fano import EliasFano

FORMAT = b"TOKENS01"
#: Encoded words that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
MANIFEST = "path string, first_doc long, documents long, ids long"


class WordTokenizer:
    """A tokenizer that drops white space, applied to each distinct word once.

    It must ignore case, and keep words and the marks after them apart, as
    vocabularies with word ends do; then a text's ids are those of its words in order.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {"": b""}
        self.marks = {"": b"", **{m: self._apply([m])[0] for m in ",."}}

    def _apply(self, texts: list[str]) -> list[bytes]:
        kind = self.dtype.char
        return [array(kind, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _core(self, word: str) -> str:
        """The word as the tokenizer sees it: in lower case, and without a comma or full stop after its letters."""
        if word[-1] in ",." and word[:-1].lower().isalpha():
            word = word[:-1]
        return word.lower() if word.isascii() else word

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.words) > REMEMBERED:
            self.words = {"": b""}
        known = self.words
        unknown = set(chain.from_iterable(split)).difference(known)
        new = list({self._core(w) for w in unknown}.difference(known))
        known.update(zip(new, self._apply(new)))
        for word in unknown.difference(new):
            core = self._core(word)
            known[word] = known[core] + self.marks[word[len(core) :]]
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def load(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def write_tokens(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode `documents` (doc_id, text), each closed by `end_id`, into files under `folder`; returns the manifest."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        tokenizer = load(tokenizer_path)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        uri = shared_files.new_file(folder, ".tokens")
        store, path = shared_files.locate(uri)
        lengths, keys = [], []
        with store.open_output_stream(path, compression=None) as out:
            while batch is not None:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    coded = tokenizer.encode([t or "" for t in part.column("text").to_pylist()])
                    lengths.append(np.array([len(c) // tokenizer.dtype.itemsize + 1 for c in coded]))
                    out.write(b"".join(x for c in coded for x in (c, end)))
                keys.append(batch.column("doc_id"))
                batch = next(batches, None)
            ends = np.cumsum(np.concatenate(lengths))
            known = pa.chunked_array(keys).drop_null().to_numpy()
            first = int(known[0]) if len(known) else None
            boundaries, ids = EliasFano.of(ends), EliasFano.of(known - (first or 0))
            parts = [*boundaries.parts(), *ids.parts()]
            footer = json.dumps({
                "id_bytes": tokenizer.dtype.itemsize, "ids": int(ends[-1]), "documents": len(ends), "without_id": len(ends) - len(known),
                "first_doc": first, "low_bits": [boundaries.low_bits, ids.low_bits], "part_bytes": [len(p) for p in parts],
            }).encode()
            out.write(b"".join([*parts, footer, len(footer).to_bytes(4, "little"), FORMAT]))
        yield pa.RecordBatch.from_pydict({"path": [uri], "first_doc": pa.array([first if len(ends) == len(known) else None], pa.int64()), "documents": [len(ends)], "ids": [int(ends[-1])]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = shared_files.commit(ordered.mapInArrow(write, MANIFEST), folder)
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        size = file.size()
        tail = file.read_at(12, size - 12)
        if tail[4:] != FORMAT:
            raise ValueError("not a token file")
        length = int.from_bytes(tail[:4], "little")
        self.about = json.loads(file.read_at(length, size - 12 - length))
        sizes = self.about["part_bytes"]
        coded = np.frombuffer(file.read_at(sum(sizes), size - 12 - length - sum(sizes)), np.uint8)
        ends_low, ends_high, ids_low, ids_high = np.split(coded, np.cumsum(sizes)[:3])
        n, without = self.about["documents"], self.about["without_id"]
        self.ends = EliasFano(n, self.about["low_bits"][0], ends_low, ends_high)
        self.doc_ids = EliasFano(n - without, self.about["low_bits"][1], ids_low, ids_high)

    def documents(self, start: int, stop: int) -> tuple[list[int | None], np.ndarray, np.ndarray]:
        """Doc ids, `stop - start + 1` boundaries and the ids of documents `start` to `stop` (exclusive)."""
        without, width = self.about["without_id"], self.about["id_bytes"]
        known = self.doc_ids.select(max(start - without, 0), max(stop - without, 0)) + (self.about["first_doc"] or 0)
        bounds = np.concatenate([self.ends.select(start - 1, start) if start else [0], self.ends.select(start, stop)]).astype(np.int64)
        ids = np.frombuffer(self.file.read_at(int(bounds[-1] - bounds[0]) * width, int(bounds[0]) * width), f"<u{width}")
        return [None] * (stop - start - len(known)) + known.tolist(), bounds, ids


def read_tokens(files: DataFrame, batch_documents: int = 500) -> DataFrame:
    """Every document of the files in a manifest: `doc_id`, `start` (ids before it in all files), `n_tokens`,
    and `ids` packed as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                store, path = shared_files.locate(entry["path"])
                with store.open_input_file(path) as opened:
                    file = TokenFile(opened)
                    for at in range(0, entry["documents"], batch_documents):
                        keys, bounds, ids = file.documents(at, min(at + batch_documents, entry["documents"]))
                        packed = ids.astype("<u4").tobytes()
                        cuts = ((bounds - bounds[0]) * 4).tolist()
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array(keys, pa.int64()), "start": bounds[:-1] + entry["start"], "n_tokens": np.diff(bounds),
                            "ids": pa.array([packed[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                        })

    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
