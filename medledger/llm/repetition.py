"""Quality rules on repetition inside a text.

A text that says the same thing again and again teaches a model little. Rolling
hashes of several n-gram lengths find the windows of words that occur more than
once in a text; the rules look at the share of its characters inside such
windows, and inside repeated lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from .arrays import BLANKS, LINE_ENDS, mix, runs, slices, text_bytes, windows

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
BASE_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Largest share of a text's characters inside n-grams that occur more than once, by n.
MAX_COVERED = {5: 0.40, 8: 0.35, 12: 0.30}
#: Largest share of a text's characters inside lines that repeat an earlier line.
MAX_LINE_COVERED = 0.30

FIGURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "line_covered double, ngram_covered array<double>, base_failed boolean, kept boolean")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the keys that occur more than once, and of those that occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_, later


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Code points in each run: bytes that do not continue a character."""
    if not len(starts):
        return np.zeros(0, np.int64)
    leads = np.append((data & 0xC0) != 0x80, False)
    return np.add.reduceat(leads, np.stack([starts, ends], axis=1).ravel(), dtype=np.int64)[::2]


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The repetition figures of every text, by column name."""
    data, bounds = text_bytes(texts)
    n = len(texts)
    starts, ends, words = runs(data, bounds, BLANKS)
    text_of = np.searchsorted(bounds, starts, "right") - 1
    first_word = np.searchsorted(starts, bounds)
    n_words = np.diff(first_word)
    chars = _characters(data, starts, ends)
    word_chars = np.bincount(text_of, chars, n)
    # equal keys in different texts are no repetition: the text's number goes into the key
    own = lambda keys, text: keys ^ mix(text.astype(np.uint64) + np.uint64(1))
    covered, repeat_words = [], None
    for size in MAX_COVERED:
        at, keys = windows(words, first_word, size)
        at = at[_repeats(own(keys, text_of[at]))[0]]
        depth = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + size, minlength=len(words) + 1)
        inside = np.cumsum(depth[:len(words)]) > 0
        covered.append(np.bincount(text_of, chars * inside, n) / np.maximum(word_chars, 1))
        if size == BASE_WINDOW:
            repeat_words = np.bincount(text_of[inside], minlength=n)
    line_starts, line_ends, lines = runs(data, bounds, LINE_ENDS)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, lines = line_starts[filled], line_ends[filled], lines[filled]
    line_text = np.searchsorted(bounds, line_starts, "right") - 1
    again = _repeats(own(lines, line_text))[1]
    before = np.concatenate([[0], np.cumsum(chars)])
    line_chars = before[np.searchsorted(starts, line_ends)] - before[np.searchsorted(starts, line_starts)]
    line_covered = np.bincount(line_text, line_chars * again, n) / np.maximum(word_chars, 1)
    base_failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * n_words)
    passed = line_covered <= MAX_LINE_COVERED
    for limit, share in zip(MAX_COVERED.values(), covered):
        passed &= share <= limit
    return {
        "n_words": n_words,
        "word_chars": word_chars.astype(np.int64),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(SYMBOLS[data]), bounds)),
        "n_dup_lines": np.bincount(line_text[again], minlength=n),
        "n_repeat_words": repeat_words,
        "line_covered": line_covered,
        "ngram_covered": np.stack(covered, axis=1),
        "base_failed": base_failed,
        "kept": ~base_failed & passed,
    }


def repetition(text: str | Column) -> Column:
    """A struct with the repetition figures of ``text`` and the verdict ``kept``.

    Words are runs without ASCII white space. A null or empty text has no
    words and fails. Equal texts get equal figures.
    """

    @F.arrow_udf(f"struct<{FIGURES.replace(' ', ':').replace(',:', ',')}>")
    def figures(texts: pa.Array) -> pa.Array:
        parts = [measure(part) for part in slices(texts)]
        joined = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
        joined["ngram_covered"] = list(joined["ngram_covered"])
        return pa.StructArray.from_arrays(
            [pa.array(v, pa.list_(pa.float64()) if name == "ngram_covered" else None) for name, v in joined.items()],
            names=list(joined))

    return figures(text)
