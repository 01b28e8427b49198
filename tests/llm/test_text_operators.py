"""Operators on single texts, against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medledger.llm import language_model
from medledger.llm.arrays import BLANKS, runs, text_bytes
from medledger.llm.encoder import Encoder
from medledger.llm.language import Parser, language, learn_languages, suffix_automaton
from medledger.llm.language_model import score_texts
from medledger.llm.repetition import measure, repetition
from medledger.llm.token_counts import token_count

ODD_TEXTS = [None, "", " ", "\n\n", "one", "Word word WORD", "a b c d e f g h " * 3, "x y  z\t \n q",
             "l 1\nl 1\n \nl 1", "éÉ 日本語 | # $", "<|endoftext|> a<|endoftext|>b", "w" * 300_000,
             "again and again " * 20_000]
texts = st.lists(st.one_of(st.none(), st.text("aBé \n\t| ", max_size=60)), max_size=12)


def words(text):
    return (text or "").encode().split()


@settings(max_examples=60, deadline=None)
@given(texts)
def test_runs_are_the_words_of_each_text(rows):
    data, bounds = text_bytes(pa.array(rows, pa.string()))
    starts, ends, keys = runs(data, bounds, BLANKS)
    assert [bytes(data[a:b]) for a, b in zip(starts, ends)] == [w for t in rows for w in words(t)]
    assert len(set(keys.tolist())) == len({w for t in rows for w in words(t)})


def repeated(text, n=8):
    w, seen = words(text), {}
    for i in range(len(w) - n + 1):
        seen.setdefault(tuple(w[i:i + n]), []).append(i)
    return len({j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + n)})


def test_repetition_figures_match_a_plain_count():
    found = measure(pa.array(ODD_TEXTS))
    for i, text in enumerate(ODD_TEXTS):
        lines = [line for line in (text or "").split("\n") if words(line)]
        assert found["n_words"][i] == len(words(text))
        assert found["word_chars"][i] == sum(len(w.decode()) for w in words(text))
        assert found["n_symbols"][i] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert found["n_dup_lines"][i] == len(lines) - len(set(lines))
        assert found["n_repeat_words"][i] == repeated(text)


def test_repetition_keeps_varied_text_and_drops_cycles(spark):
    varied = " ".join(f"w{i}" for i in range(60))
    cycle = " ".join(f"{w} " * 7 for w in ("in", "of", "at", "to", "by"))
    rows = spark.createDataFrame([(1, varied), (2, cycle), (3, None)], "id int, text string")
    assert {r.id: r.kept for r in rows.select("id", repetition("text")["kept"].alias("kept")).collect()} == {
        1: True, 2: False, 3: False}
    assert rows.limit(0).select(repetition("text")).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_tokens_of_the_whole_text(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, encoder = Tokenizer.from_file(path), Encoder(path)

    @settings(max_examples=60, deadline=None)
    @given(st.lists(st.text("ab' \n\t\r  ́Eé.1\x1c", max_size=40), max_size=8))
    def same(rows):
        column = pa.array(rows, pa.string())
        ids, counts = encoder.encode(column)
        want = [plain.encode(t, add_special_tokens=False).ids for t in rows]
        assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])][:len(rows)] == want or not rows
        assert encoder.count(column).tolist() == list(map(len, want))

    same()


def test_token_counts_of_odd_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = spark.createDataFrame(list(enumerate(ODD_TEXTS[:-2])), "id int, text string")
    plain = Tokenizer.from_file(path)
    got = {r.id: r.n for r in rows.select("id", token_count("text", path).alias("n")).collect()}
    assert got == {i: len(plain.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD_TEXTS[:-2])}


def test_suffix_automaton_reads_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2, 1]
    steps = suffix_automaton(text)
    inside = {tuple(text[i:j]) for i in range(len(text)) for j in range(i, len(text) + 1)}
    for size in range(5):
        for word in np.ndindex(*[3] * size):
            at = 0
            for symbol in word:
                at = steps[at].get(symbol + 1) if at is not None else None
            assert (at is not None) == (tuple(s + 1 for s in word) in inside)


def test_phrases_match_a_greedy_parse():
    sample = {"x": "abcab cab abd", "y": "ddcc bbaa"}
    parser = Parser(sample)
    letters = lambda t: "".join(c if c.isalpha() else " " for c in t.lower())
    for text in ("abcabd", "dcba zz", "", "Ab, cab", "q"):
        for i, name in enumerate(parser.languages):
            known, rest, phrases = letters(sample[name]), letters(text), 0
            while rest:
                n = next((n for n in range(len(rest), 0, -1) if rest[:n] in known), 1)
                rest, phrases = rest[n:], phrases + 1
            assert parser.phrases(pa.array([text]))[i, 0] == pytest.approx(phrases * parser.bits[i])


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    parser = learn_languages(docs.where(~held_out))
    found = docs.where(held_out & F.col("lang").isNotNull() & (F.length("text") > 40)).select(
        "lang", language("text", parser).alias("p"))
    assert found.agg(F.avg((F.col("lang") == F.col("p.lang_pred")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string").select(language("text", parser).alias("p"))
    assert {(r.p.lang_pred, r.p.score) for r in odd.collect()} == {("und", 0.0)}


def backoff_model(texts):
    """Word and pair counts of the texts, and the probability of a token in the state of the one before."""
    tokens = lambda text: [*(w.lower() for w in words(text)), None]  # bytes fold A-Z only; None is the end
    one, two = Counter(), Counter()
    for text in texts:
        line = tokens(text)
        one.update(line)
        two.update(zip([None, *line], line))

    def probability(state, token):
        root = (one[token] + 0.5) / (one.total() + 0.5 * (len(one) + 1))
        if not one[state]:
            return root
        own = 0.6 * one[state] / (one[state] + 5)
        return own * two[state, token] / one[state] + (1 - own) * root

    return tokens, one, probability


@pytest.mark.parametrize("block_bytes", [100_000, 8 << 20])
def test_model_scores_equal_a_plain_backoff_model(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    learned = [*ODD_TEXTS, "a b a", "a B c", "a b a", "b"]
    asked = [*ODD_TEXTS, "a", "c zz a b", "zz", "b a " * 500]
    rows = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(learned + asked)],
                                 "doc_id int, text string, block string, key string")
    tokens, one, probability = backoff_model(learned)
    assert sum(probability(b"a", t) for t in [*one, b"never seen"]) == pytest.approx(1.0)
    got = {r.doc_id: r for r in score_texts(rows, F.col("doc_id") < len(learned)).collect()}
    assert len(got) == len(learned + asked)
    for i, text in enumerate(learned + asked):
        line, r = tokens(text), got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            i >= len(learned), len(line), sum(one[t] > 0 for t in line), one.total())
        assert r.score == pytest.approx(sum(math.log10(probability(s, t)) for s, t in zip([None, *line], line)))
        assert r.base_score == pytest.approx(sum(
            math.log10((one[t] + 0.5) / (one.total() + 0.5 * (len(one) + 1))) for t in line))


def test_model_without_rows_or_training_texts(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id int, text string")
    assert score_texts(rows.limit(0), F.lit(True)).count() == 0
    untaught = score_texts(rows, F.lit(None).cast("boolean")).collect()
    assert [(r.train_tokens, r.n_known, r.score) for r in untaught] == [(0, 0, 0.0)] * 2


def test_model_prefers_held_out_text_to_single_words(spark, sf001):
    scores = score_texts(spark.read.parquet(f"{sf001}/documents.parquet"), F.col("doc_id") % 5 != 1)
    total = scores.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]
