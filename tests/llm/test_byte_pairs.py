"""Byte-level BPE against the tiktoken library. All texts are made up for the tests."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from medledger.llm.byte_pairs import PATTERN, byte_pairs, decode_bytes, encode_bytes

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD_TEXTS = [None, "", " ", "\n\n  x", "It's THEY'LL 12345 …!?", "日本語のテキスト 한국어 עברית", "<|endoftext|>", "a\0b c",
             "x" * 60_000, " " * 50_000 + "é" * 20_000, "again and again\n" * 60_000]


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_every_slot_of_the_hash_belongs_to_one_token():
    vocabulary = byte_pairs(RANKS)
    assert sorted(vocabulary.hash.order) == list(range(len(vocabulary.ranks)))
    assert vocabulary._known(vocabulary.tokens).tolist() == list(range(len(vocabulary.tokens)))


@settings(max_examples=200, deadline=None)
@given(text=st.text(max_size=80))
def test_any_text_has_the_tokens_of_the_library(library, text):
    ids = byte_pairs(RANKS).encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


def test_columns_are_encoded_whole_and_decoded_to_the_same_bytes(spark, library):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS * 2)], "id long, ids string").repartition(2)
    rows = rows.select("id", encode_bytes("ids", RANKS).alias("out"))
    found = {r["id"]: r for r in rows.select("id", "out", decode_bytes("out", RANKS).alias("back")).collect()}
    assert len(found) == 2 * len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS * 2):
        assert np.frombuffer(found[i]["out"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(found[i]["back"]).decode() == (text or "")


def test_an_empty_table_has_no_tokens(spark):
    rows = spark.createDataFrame([], "text string").select(encode_bytes("text", RANKS).alias("ids"))
    assert rows.select(decode_bytes("ids", RANKS)).collect() == []
    assert spark.range(1).select(decode_bytes(F.lit(None).cast("binary"), RANKS)).first()[0] == b""
