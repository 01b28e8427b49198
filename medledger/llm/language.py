"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur in a language's sample. Text
of that language needs few phrases, any other many: the number of phrases
times the bits to point at one estimates the cross entropy. A suffix automaton
of each sample knows all phrases; its transitions lie in one table, so numpy walks
through thousands of text segments at once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from .arrays import slices, text_bytes

#: The labelled sample: so many rows per language, and a passage of so many characters of each.
SAMPLE_ROWS, SAMPLE_CHARS = 200, 250
#: Texts are walked through in segments of so many bytes; a phrase ends where its segment does.
SEGMENT = 512
UNKNOWN = "und"
_BREAK, _PAD = 0, 1


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``symbols`` from state 0."""
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = steps[at][symbol]
            if length[to] > length[at] + 1:  # split the state: only its short strings end here too
                copy = len(steps)
                steps.append(dict(steps[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and steps[at].get(symbol) == to:
                    steps[at][symbol] = copy
                    at = link[at]
                link[to] = to = copy
            link[new] = to
        last = new
    return steps


class Parser:
    """Counts the phrases that texts need in each language of ``samples`` (language to text)."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        data = {name: np.frombuffer(samples[name].lower().encode(), np.uint8) for name in self.languages}
        used = np.unique(np.concatenate([*data.values(), np.zeros(0, np.uint8)]))
        letters = [b for b in used if b >= 0x80 or chr(b).isalpha()]
        # letters of the samples have symbols of their own, other ASCII characters share one, unknown bytes another
        self.symbol = np.full(256, len(letters) + 2, np.int32)
        self.symbol[:0x80] = _BREAK
        self.symbol[ord("a"):ord("z") + 1] = len(letters) + 2
        self.symbol[letters] = np.arange(2, len(letters) + 2)
        width = self.width = len(letters) + 3
        tables, self.roots, start = [], [], 0
        for name in self.languages:
            steps = suffix_automaton(self.symbol[data[name]].tolist())
            table = np.full((len(steps), width), -1, np.int64)
            for state, arcs in enumerate(steps):
                table[state, list(arcs)] = list(arcs.values())
            # a symbol that does not continue the phrase begins the next one; entries hold 2 * target + new phrase
            root = np.maximum(table[0], 0)
            new = table < 0
            new[0] = True
            table = np.where(table < 0, root, table)
            table[:, _PAD], new[:, _PAD] = np.arange(len(steps)), False
            tables.append(((table + start) * width * 2 + new).astype(np.int32))
            self.roots.append(start * width)
            start += len(steps)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)
        self.bits = np.array([math.log2(max(len(data[name]), 2)) for name in self.languages])

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Phrases by language and text, times the bits that point at a place in the language's sample."""
        data, bounds = text_bytes(pc.utf8_lower(texts))
        lengths = np.diff(bounds)
        n = -(-lengths // SEGMENT)
        owner = np.repeat(np.arange(len(lengths)), n)
        begin = bounds[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * SEGMENT
        stop = np.minimum(begin + SEGMENT, bounds[owner + 1])
        symbols = np.append(self.symbol[data], _PAD)
        at = np.repeat(np.array(self.roots, np.int32)[:, None], len(owner), axis=1)
        count = np.zeros(at.shape, np.int32)
        for step in range(int((stop - begin).max(initial=0))):
            place = begin + step
            found = self.table[at + symbols[np.where(place < stop, place, len(data))]]
            count += found & 1
            at = found >> 1
        return np.stack([np.bincount(owner, c, len(lengths)) for c in count]) * self.bits[:, None]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence of every text."""
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        needed = self.phrases(pc.fill_null(texts, ""))
        best = np.argmin(needed, axis=0)
        least = np.sort(needed, axis=0)
        score = least[1] / np.maximum(least[0] + least[1], 1e-9) if len(least) > 1 else np.ones(len(texts))
        return (np.where(lettered, np.array(self.languages, object)[best], UNKNOWN), np.where(lettered, score, 0.0))


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> Parser:
    """A parser from a bounded sample of ``labelled``: passages of at most ``SAMPLE_ROWS`` texts per language.

    Rows are chosen by a hash of their text, so the sample does not depend on
    their order. Rows without text or language are passed over.
    """
    rows = labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).where(
        "language is not null and length(text) > 0").select("language", "text", F.xxhash64("text").alias("draw"))
    start = F.pmod("draw", F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    rows = rows.select("language", "draw", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("passage"))
    chosen = rows.withColumn("n", F.row_number().over(Window.partitionBy("language").orderBy("draw", "passage"))
                             ).where(F.col("n") <= SAMPLE_ROWS)
    samples: dict[str, list[str]] = {}
    for row in chosen.orderBy("language", "n").collect():
        samples.setdefault(row.language, []).append(row.passage)
    return Parser({name: "\n".join(passages) for name, passages in samples.items()})


def language(text: str | Column, parser: Parser) -> Column:
    """A struct with ``lang_pred`` and ``score`` (0 to 1) of the whole ``text``.

    Null texts and texts without a letter are ``und`` with score 0. Of
    languages that need equally few phrases the first by name wins.
    """
    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [parser.predict(part) for part in slices(texts)]
        names, scores = (np.concatenate(x) for x in zip(*found))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang_pred", "score"])

    return predict(text)
