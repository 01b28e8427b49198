"""Spelling variants: words that differ from a much more frequent one by a single character.

Two words one edit apart share their first or their second half exactly. So every word looks for
others in two ways: from the end, matching the second half exactly and the first with one error, and from the front,
the other way round. Both ways use a full-text index of the words of one shard, the second
over reversed words. The index sorts all endings of all words. The endings that start with what has
been read so far are one interval of that order, and reading one more character moves it to another.

Words are dealt to shards by the halves they could share, so no task holds the whole vocabulary, and
pairs of words never leave the task that finds them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..runtime import materialize

#: Indexed words per shard, and words that one half may bring into a shard before it is dealt over several.
SHARD_WORDS, HALF_WORDS = 100_000, 20_000
#: Words that search at once, which bounds the memory of a search.
_AT_ONCE = 20_000
_LETTER_RUN = "[A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: str | Column) -> Column:
    """The longest runs of Latin letters in ``text``, with only A-Z lower-cased; null for a null text."""
    text = F.translate(F.col(text) if isinstance(text, str) else text, _CAPITALS, _CAPITALS.lower())
    return F.regexp_extract_all(text, F.lit(f"({_LETTER_RUN})"), F.lit(1))


class EndingIndex:
    """All endings of different words in sorted order, each with the character in front of it."""

    def __init__(self, words: list[np.ndarray]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        stops = np.cumsum(lengths + 1)
        text = np.zeros(int(stops[-1]), np.int64)
        inside = np.ones(len(text), bool)
        inside[stops - 1] = False
        text[inside] = np.concatenate(words)
        self.word = np.repeat(np.arange(len(words)), lengths + 1)
        # Ranks by the first 1, 2, 4 ... characters; word ends differ from each other, so none looks past its own.
        rank = text + len(words)
        rank[stops - 1] = np.arange(len(words))
        step, longest = 1, int(lengths.max()) + 1
        while True:
            behind = np.zeros(len(text), np.int64)
            behind[:-step] = rank[step:] + 1
            order = np.lexsort((behind, rank))
            new = np.concatenate([[False], (np.diff(rank[order]) != 0) | (np.diff(behind[order]) != 0)])
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(new)
            step *= 2
            if step >= longest:
                break
        self.order = order
        # 0 stands in front of a whole word.
        self.front = np.where(order > 0, text[order - 1], 0)
        self.letters = np.unique(text[inside])
        self.size = len(text)
        self.places = np.sort(self.front * (self.size + 1) + np.arange(self.size))

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of the endings in each interval with ``letter`` put in front; empty if there is none."""
        return tuple(np.searchsorted(self.places, letter * (self.size + 1) + at) for at in (low, high))

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an interval's number and a letter that may stand in front of one of its endings."""
        width, n = high - low, len(self.letters)
        wide, narrow = np.flatnonzero(width > n), np.flatnonzero(width <= n)
        owner = np.repeat(narrow, width[narrow])
        at = np.arange(len(owner)) + np.repeat(low[narrow] - np.cumsum(width[narrow]) + width[narrow], width[narrow])
        pairs = np.unique(owner << 32 | self.front[at])
        pairs = pairs[pairs & 0xFFFFFFFF > 0]
        return (np.concatenate([pairs >> 32, np.repeat(wide, n)]),
                np.concatenate([pairs & 0xFFFFFFFF, np.tile(self.letters, len(wide))]))

    def near(self, words: list[np.ndarray], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (searching word, indexed word) one edit apart whose last ``exact`` characters are the same."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.zeros((len(words), int(lengths.max())), np.int64)
        letters[np.arange(letters.shape[1]) < lengths[:, None]] = np.concatenate(words)
        # A search is: its word, how many characters are still to read, and its interval of endings.
        who, left = np.arange(len(words)), lengths.copy()
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.word[-1] + 1)
        once = [np.zeros(0, np.int64)] * 4
        found = []
        while len(who) or len(once[0]):
            # Searches with their error behind them read on exactly; at the start of both words they have a match.
            done = once[1] == 0
            found.append(self._whole(*(x[done] for x in (once[0], once[2], once[3]))))
            once = self._read(letters, *(x[~done] for x in once))
            # Searches that have read the exact part may make their error here: another letter, one more, or one less.
            may = left <= lengths[who] - exact[who]
            w, l, a, b = who[may], left[may], low[may], high[may]
            one, letter = self.letters_before(a, b)
            a2, b2 = self.extend(a[one], b[one], letter)
            other = (l[one] > 0) & (letter != letters[w[one], l[one] - 1])
            less = l > 0
            branches = [once, [w[one], l[one], a2, b2], [w[one][other], l[one][other] - 1, a2[other], b2[other]],
                        [w[less], l[less] - 1, a[less], b[less]]]
            once = [np.concatenate(x) for x in zip(*branches)]
            once = [x[once[2] < once[3]] for x in once]
            more = left > 0
            who, left, low, high = self._read(letters, who[more], left[more], low[more], high[more])
        pairs = np.unique(np.concatenate([a << 32 | b for a, b in found]))
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _read(self, letters, who, left, low, high):
        """The searches after one more character of their words, without those that found nothing."""
        low, high = self.extend(low, high, letters[who, left - 1])
        some = low < high
        return who[some], left[some] - 1, low[some], high[some]

    def _whole(self, who, low, high):
        """Pairs of a search's word and an indexed word that is one of the endings in its interval."""
        owner = np.repeat(who, high - low)
        at = np.arange(len(owner)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low)
        whole = self.front[at] == 0
        return owner[whole], self.word[self.order[at[whole]]]


def _search(shard: pa.Table, factor: int) -> pa.Table:
    """For every searching word of a shard: its near words there, and the best of those at least ``factor`` times as frequent."""
    words, n = shard["word"].to_pylist(), shard["n"].to_numpy()
    exact, searches, front = (shard[c].to_numpy() for c in ("exact", "searches", "front"))
    codes = [np.frombuffer(w.encode("utf-32-le"), np.uint32).astype(np.int64)[::-1 if f else 1] for w, f in zip(words, front)]
    # A word may be here for several halves, and search here for several parts of one.
    entries = {(words[i], exact[i]) for i in np.flatnonzero(~searches).tolist()}
    indexed, asking = (np.fromiter({words[i]: i for i in np.flatnonzero(some).tolist()}.values(), np.int64)
                       for some in (~searches, searches))
    out = {"word": [], "n_near": [], "form_n": [], "form": []}
    if not len(indexed) or not len(asking):
        return pa.table(out, _FOUND)
    index = EndingIndex([codes[i] for i in indexed])
    for start in range(0, len(asking), _AT_ONCE):
        some = asking[start:start + _AT_ONCE]
        best: dict[int, list] = {}
        for a, b in zip(*(x.tolist() for x in index.near([codes[i] for i in some], exact[some]))):
            i, j = some[a], indexed[b]
            # Every pair counts once: in the shard where the second word is for the half that they share, and from the end
            # if they share both halves.
            if (words[j], exact[i]) not in entries or front[i] and words[j].endswith(words[i][exact[i]:]):
                continue
            found = best.setdefault(i, [0, 0, ""])
            found[0] += 1
            if n[j] >= factor * n[i] and (-n[j], words[j]) < (-found[1], found[2]):
                found[1:] = int(n[j]), words[j]
        for i, (near, form_n, form) in best.items():
            for name, value in zip(out, (words[i], near, form_n or None, form or None)):
                out[name].append(value)
    return pa.table(out, _FOUND)


_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])


def near_words(vocabulary: DataFrame, factor: int) -> DataFrame:
    """``word``, ``n_near``, ``form``, ``form_n`` of each word of ``vocabulary`` (``word``, ``n``) that has near words.

    Words must differ from each other and have at least two characters.
    """
    length = F.length("word")
    half = lambda size, front: F.substring("word", F.lit(1), size) if front else F.substring("word", length - size + 1, size)

    def entries(front: bool) -> Column:
        # Words one shorter, as long, and one longer may ask for a half; that gives two sizes.
        own = F.floor(length / 2) if front else F.ceil(length / 2)
        sizes = F.array_distinct(F.transform(
            F.array(length - 1, length, length + 1), lambda m: F.floor(m / 2) if front else F.ceil(m / 2)))
        entry = lambda size, searches: F.struct(
            F.lit(front).alias("front"), half(size.cast("int"), front).alias("half"), size.cast("long").alias("exact"),
            F.lit(searches).alias("searches"))
        return F.concat(F.transform(sizes, lambda s: entry(s, False)), F.array(entry(own, True)))

    rows = materialize(vocabulary.select("word", "n", F.inline(F.concat(entries(True), entries(False)))), "halves")
    # Halves with very many words are dealt over parts; the words that search for them go to all parts.
    common = rows.where("NOT searches").groupBy("front", "half").count().where(F.col("count") > HALF_WORDS).select(
        "front", "half", F.ceil(F.col("count") / HALF_WORDS).cast("int").alias("parts"))
    shards = max(1, math.ceil(rows.where("NOT searches").count() / 2 / SHARD_WORDS))
    rows = rows.join(common, ["front", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.when(F.col("searches"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")))
    rows = rows.withColumn("part", F.explode(part)).withColumn("shard", F.pmod(F.xxhash64("half", "part"), F.lit(shards)))
    found = rows.select("front", "shard", "word", "n", "exact", "searches").groupBy("front", "shard").applyInArrow(
        lambda shard: _search(shard, factor), "word string, n_near long, form_n long, form string")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form"))))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: where following ``form`` from a word ends. Forms must not lead in a circle.

    Each round doubles the steps taken, so there are few even for long chains.
    """
    links = materialize(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(links.join(further, "root", "left"), "forms")
        links = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            break
    return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, word: str = "word", shortest: int = 6, least: int = 5, factor: int = 5) -> DataFrame:
    """Group the spelling variants among ``words``, a table with one row per occurrence.

    Only words with at least ``shortest`` characters and ``least`` occurrences count. Returns one row per different word:

    * ``word``, ``n`` (occurrences), ``n_near`` (words that differ by one inserted, deleted or replaced character);
    * ``form``, ``form_n``: the most frequent near word (of equals the first in character order), if it is at
      least ``factor`` times as frequent as the word, else null;
    * ``root``: the last word when forms are followed from one to the next, the word itself if it has none.

    Null words are passed over. ``shortest`` must be 2 or more and ``factor`` above 1.
    """
    counts = words.select(F.col(word).alias("word")).where(F.length("word") >= shortest).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    counts = materialize(counts, "vocabulary")
    found = materialize(counts.join(near_words(counts, factor), "word", "left"), "near-words")
    return with_roots(found).select("word", "form", "root", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
