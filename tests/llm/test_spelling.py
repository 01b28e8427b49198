"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from medledger.llm import spelling
from medledger.llm.spelling import letter_runs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:] and len(a) == len(b)


def compare_all(counts: dict[str, int], factor: int = 5) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= factor * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def occurrences(spark, counts):
    return spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, times int").selectExpr(
        "word", "explode(sequence(1, times)) AS root").repartition(7)


@pytest.fixture(scope="module")
def vocabulary():
    rnd, counts = random.Random(5), {}
    for _ in range(150):
        word = "".join(rnd.choice("abé") for _ in range(rnd.randrange(6, 11)))
        counts[word] = rnd.choice([5, 6, 30, 150, 800])
    return counts | {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "aaaaaaaaa": 625, "station": 40, "statiom": 5, "ztation": 8}


@pytest.mark.parametrize("limits", [(100_000, 20_000), (60, 4)])
def test_variants_equal_a_comparison_of_all_pairs(spark, vocabulary, monkeypatch, limits):
    """Also when shards are small and common halves are dealt over several."""
    monkeypatch.setattr(spelling, "SHARD_WORDS", limits[0])
    monkeypatch.setattr(spelling, "HALF_WORDS", limits[1])
    rare = {"statior": 4, "cat": 50}
    got = spelling_variants(occurrences(spark, vocabulary | rare)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == compare_all(vocabulary) and len(got) == len(vocabulary)


def test_an_index_finds_words_with_the_same_ending():
    codes = lambda w: np.array([ord(c) for c in w])
    index = spelling.EndingIndex([codes(w) for w in ("abcxyz", "bcxyz", "zbcxyz", "abcxyy")])
    who, what = index.near([codes("abcxyz"), codes("abxyz")], np.array([3, 3]))
    assert list(zip(who.tolist(), what.tolist())) == [(0, 1), (0, 2), (1, 0)]


def test_letter_runs_and_odd_tables(spark):
    rows = spark.createDataFrame([(None,), ("",), ("Ünd Straße-X7y",)], "text string").select(letter_runs("text"))
    assert [r[0] for r in rows.collect()] == [None, [], ["Ünd", "straße", "x", "y"]]
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
    assert spelling_variants(spark.createDataFrame([(None,)] * 9, "word string")).collect() == []
    alone = spelling_variants(spark.createDataFrame([("lonely",)] * 5, "word string")).collect()
    assert [tuple(r) for r in alone] == [("lonely", None, "lonely", 5, 0, None)]
