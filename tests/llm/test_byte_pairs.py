import os
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from recruitflow.llm import byte_pairs
from tests.llm.odd_rows import LONG, documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def reference():
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.load(RANKS).ranks, special_tokens={})


def test_equals_merging_in_rank_order():
    pairs, expected, rng = byte_pairs.load(RANKS), reference(), random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(" \n\taabcdetheinon'sTX019.,=-\x1c éß漢😀\u0301\x85", k=rng.randint(0, 40)))
        ids = np.frombuffer(pairs.encode(text), "i4").tolist()
        assert ids == expected.encode_ordinary(text), repr(text)


def test_odd_rows(spark):
    coded = documents(spark).select("doc_id", "text", byte_pairs.encode(F.col("text"), RANKS).alias("coded"))
    rows = coded.withColumn("decoded", byte_pairs.decode(F.col("coded"), RANKS)).collect()
    expected = reference()
    assert len(rows) == 8 and any(r.text == LONG for r in rows)
    for r in rows:
        assert r.coded == expected.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_one_pass_equals_two(spark):
    coded = documents(spark).select("text", byte_pairs.encode_and_decode(F.col("text"), RANKS).alias("coded")).select("*", "coded.*").collect()
    expected = reference()
    assert len(coded) == 8
    for r in coded:
        assert r.ids == expected.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
