"""Operators on whole corpora, against brute force and round trips. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from medledger.llm import near_duplicates as near, token_files
from medledger.llm.chat import format_chats, read_chats
from medledger.llm.encoder import Encoder
from medledger.llm.exact_duplicates import exact_duplicates
from medledger.llm.mixing import mix_sources
from medledger.llm.packing import pack, pack_documents
from medledger.llm.token_files import decode_ids, encode_ids, read_token_files, write_token_files

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_chats_read_back_as_they_were(spark):
    said = [(1, 0, "user", "</s>[INST] hi"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\n"),
            (1, 2, "assistant", "<\\|im_end|> \\<\\\\s>"), (2, None, None, None), (2, 5, "a\nb\\n<s>", "x"),
            (3, 0, "assistant", ""), (3, 0, "assistant", ""), (None, 1, "user", "plain")]
    rows = spark.createDataFrame(said, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    got = {r.conv_id: r for r in read_chats(format_chats(rows)).collect()}
    for conv in {s[0] for s in said}:
        turns = [(r or "", t or "") for c, _, r, t in said if c == conv]
        assert [tuple(t) for t in got[conv].turns] == turns
        assert got[conv].learned == "".join(t for r, t in turns if r == "assistant")
    assert got[None].formatted == "<|im_start|>user\nplain<|im_end|>\n"
    assert format_chats(rows.limit(0)).count() == 0


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=30))
def test_packing_places_every_token_once_and_pads_nothing(lengths):
    p = pack(np.array(lengths), 16)
    covered = lambda group, at: all(
        np.array_equal(np.concatenate([np.arange(s, s + n) for s, n in sorted(rows)]), np.arange(sum(n for _, n in rows)))
        for rows in pieces(group, at).values())

    def pieces(group, at):
        out = defaultdict(list)
        for g, s, n in zip(p[group].tolist(), p[at].tolist(), p["length"].tolist()):
            out[g].append((s, n))
        return out

    assert covered("doc", "start") and covered("sequence", "offset")
    assert np.array_equal(np.bincount(p["doc"], p["length"]), lengths)
    filled = np.bincount(p["sequence"], p["length"]).astype(int)
    assert all(n == 16 or n & (n - 1) == 0 for n in filled.tolist())


def test_packed_pieces_hold_the_documents_tokens(spark):
    texts = [None, "", "a b", "word " * 700, "x y z " * 30] * 3
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, start int")
    plain = Tokenizer.from_file(WORDS)
    ids = [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    found = pack_documents(rows, WORDS, 1, capacity=64).collect()
    assert sum(r.length for r in found) == sum(map(len, ids))
    for r in found:
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
        assert r.doc_tokens == len(ids[r.doc_id])
    assert pack_documents(rows.limit(0), WORDS, 1).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)), st.integers(1, 70_000))
def test_id_coding_round_trip(some, many):
    for ids in (np.array(some, np.uint32), np.arange(many, dtype=np.uint32) * 3):
        assert np.array_equal(decode_ids(*encode_ids(ids), len(ids)), ids)


def test_ids_are_stored_alike_whether_counted_or_sorted(monkeypatch):
    ids = np.array([7, 3, 7, 0, 70_000, 3, 9], np.uint32)
    counted = encode_ids(ids)
    monkeypatch.setattr(token_files, "_COUNTED", 0)
    assert encode_ids(ids) == counted


def test_only_a_few_texts_are_with_the_tokenizer_at_once():
    encoder, calls = Encoder(WORDS), []

    class Watched:
        def encode_batch(self, texts, **options):
            calls.append(len(texts))
            return plain.encode_batch(texts, **options)

    plain, encoder.tokenizer = encoder.tokenizer, Watched()
    texts = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(1500)]
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(texts))
        assert ids.tolist() == [i for t in texts for i in plain.encode(t, add_special_tokens=False).ids]
    assert len(calls) > 1 and max(calls) <= 128


def test_token_files_round_trip_in_key_order(spark, tmp_path):
    texts = ["b a", None, "", "long text " * 400, "b a"]
    rows = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    write_token_files(rows, str(tmp_path / "ids"), WORDS, 1, partitions=3, block_ids=10)
    plain, at = Tokenizer.from_file(WORDS), 0
    for r in read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        want = plain.encode(texts[9 - r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (r.ids, r.start, r.n_tokens) == (want, at, len(want))
        assert r.ids_crc32 == zlib.crc32(np.array(want, "<u4").tobytes())
        at += len(want)


@pytest.mark.parametrize("identify", [F.xxhash64, lambda chunk: F.xxhash64(chunk) % 3])
def test_exact_duplicates_also_when_identifiers_clash(spark, identify):
    long = " ".join(f"Word{i}" for i in range(3000))
    texts = [None, "", "a", "A", "a", long, long + " ", long, "a"]
    keys = [1, 2, 3, 4, 5, 6, 7, 8, None]
    rows = spark.createDataFrame(list(zip(keys, texts, keys)), "doc_id int, text string, kept int")
    got = {r.doc_id: r for r in exact_duplicates(rows, identify=identify).collect()}
    assert {k: r.keep_id for k, r in got.items()} == {1: 2, 2: 2, 3: 5, 4: 4, 5: 5, 6: 8, 7: 7, 8: 8, None: 5}
    assert {k for k, r in got.items() if r.kept} == {2, 4, 5, 7, 8}
    assert got[None].group_size == 3
    same = spark.createDataFrame([(1, "x")] * 3, "doc_id int, text string")
    assert exact_duplicates(same).where("kept").count() == 1


def brute_components(rows, width, percent):
    sets, parent, holders = {}, {}, defaultdict(list)
    for key, text in sorted(rows):
        w = [b.lower() for b in (text or "").encode().split()]
        sets[key] = {tuple(w[i:i + width]) for i in range(max(len(w) - width, 0) + 1)} if w else set()
        parent[key] = key

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for key, shingles in sets.items():
        common = defaultdict(int)
        for s in shingles:
            for other in holders[s]:
                common[other] += 1
            holders[s].append(key)
        for other, n in common.items():
            if 100 * n >= percent * (len(shingles) + len(sets[other]) - n):
                a, b = sorted((root(key), root(other)))
                parent[b] = a
    return {k: (len(s), root(k)) for k, s in sets.items()}


@pytest.mark.parametrize("block", [3000, 40])
def test_near_duplicates_match_all_comparisons(spark, block, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", block)
    rng = random.Random(7)
    make = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    rows, original = [], make(120)
    for i in range(150):  # a large family, some of whose members hold together through others only
        rows.append(" ".join(w if rng.random() > 0.003 * (i % 8) else "new" for w in original))
    drifting = make(120)
    for i in range(60):  # a chain: only neighbours are alike
        drifting[i * 2 % 120] = f"drift{i}"
        rows.append(" ".join(drifting))
    for _ in range(60):
        text = make(rng.randrange(1, 60))
        rows += [" ".join(text), " ".join(text[:-1] + ["end"]), " ".join(text).upper()]
    rows += [None, "", " ", "one", "One", "one two", "two one"]
    rows = list(enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("x"))
    got = near.near_duplicates(docs, width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_families_are_verified_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 40)
    passes, verify = [], near._verify
    monkeypatch.setattr(near, "_verify", lambda members, *a: passes.append(members) or verify(members, *a))
    rng = random.Random(3)
    make = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    original, template = make(200), make(155)
    rows = [original]
    for _ in range(250):  # like the original, but not like each other
        places = set(rng.sample(range(200), 4))
        rows.append([f"new{rng.randrange(10**6)}" if i in places else w for i, w in enumerate(original)])
    rows += [template + make(45) for _ in range(200)]  # one family without links
    rows.append(rows[-1][:-1] + ["end"])
    rows = list(enumerate(map(" ".join, rows)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near.near_duplicates(docs, width=3, percent=85, numbered=True).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(rows, 3, 85)
    for members in passes:
        assert members.groupBy("family", "block").count().agg(F.max("count")).first()[0] <= 3 * near.BLOCK
    assert len(passes) == 2 and passes[1].where("class > 250").count() > 0
    assert passes[1].where("class <= 250").count() == 0


def test_near_duplicates_of_nothing_and_of_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a b c d e f")] * 3 + [(None, "a b c d e f")], "doc_id long, text string")
    assert near.near_duplicates(rows).where("kept").count() == 1
    assert near.near_duplicates(rows.limit(0)).count() == 0


def test_mixture_reaches_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 30), rng.choice("aaaab"), rng.choice(["x", "x", "y", None])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    even = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, share double")
    found = mix_sources(docs, targets={"source": even}, flatten={"lang": 1.0}).withColumn("w", F.expr("rate * n_words"))
    share = {r.source: r.w for r in found.groupBy("source").agg(F.sum("w").alias("w")).collect()}
    assert share["a"] == pytest.approx(share["b"], rel=1e-3)
    lang = {r.lang: (r.w, r.n) for r in found.groupBy("lang").agg(F.sum("w").alias("w"), F.sum("n_words").alias("n")).collect()}
    assert set(lang) == {"x", "y", "(none)"}
    assert lang["x"][0] / lang["y"][0] == pytest.approx(lang["x"][1] / lang["y"][1], rel=1e-2)
    taken = found.where("sampled").count()
    assert taken == pytest.approx(found.agg(F.sum("rate")).first()[0], rel=0.1)
    assert found.agg(F.max("rate")).first()[0] == pytest.approx(1.0)
    assert mix_sources(docs.limit(0)).count() == 0


def test_a_mixture_with_a_budget_comes_near_all_targets_whatever_the_columns_are_called(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 30), rng.choice("aaaaaaaabbc"), rng.choice("xxxxy"), 0, 0, 0) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, mixture int, rate_0 int, draw int")
    found = mix_sources(docs, flatten={"source": 0.5, "lang": 0.5}, budget=1.0).toPandas()
    for label in "source", "lang":
        words = found.groupby(label).n_words.sum() ** 0.5
        taken = (found.rate * found.n_words).groupby(found[label]).sum()
        assert (taken / taken.sum() - words / words.sum()).abs().max() <= 0.005 + 1e-6
    assert found.rate.max() == 1


def test_a_rare_source_does_not_thin_out_the_mixture(spark):
    rows = [(i, "w " * 25, "ab"[i % 4 == 0], "x") for i in range(4000)]
    taken = []
    for more in [], [(4000, "w " * 25, "rare", "x")]:
        docs = spark.createDataFrame(rows + more, "doc_id long, text string, source string, lang string")
        kept = corpus_pipeline.mixture(spark, docs, "")
        assert kept.where("source = 'rare'").count() == len(more)
        assert kept.where("source = 'b'").count() == 1000
        taken.append(kept.count())
    assert taken[1] == pytest.approx(taken[0], rel=0.02)
    assert taken[1] > 0.9 * len(rows)


def test_pipeline_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, odd), "stage")
        assert kept.columns == docs.columns, name
        assert kept.exceptAll(docs).count() == 0, name
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
