"""Token IDs of whole texts from a tokenizer file, with repeated pieces encoded once.

A text may be cut before any blank or line feed that follows a visible
character without changing its tokens, as long as the tokenizer never joins a
word to the white space after it. Most pieces between such places recur, so
each worker encodes a piece once, many pieces per library call, and looks it
up from then on.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator
from operator import itemgetter
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .arrays import slices

if TYPE_CHECKING:
    from tokenizers import Encoding

#: Pieces, and characters in them, that a worker remembers before it starts over; bounds its memory, not the texts.
REMEMBERED, REMEMBERED_CHARS = 1_000_000, 32_000_000
_PIECES = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
# white space other than blank and line feed in front of one of them: cut only after visible characters
_IRREGULAR = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000][ \n]")
_SAFE = re.compile(r"(?<=\S)(?=[ \n])")
# texts in which a blank follows other white space, a line feed follows any but line feeds, or that hold the mark
_UNEVEN = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] |[ \t\r\f\x0b\x1c-\x1f\x{85}\p{Z}]\n|\x00"
_MARK = "\0"
_GROUP, _CALL = 64, 128  # pieces joined for the library, and joined pieces in a call
#: Bytes of text cut at once: the more, the fewer pieces to look up, but a worker then needs some 30 times as much memory.
_SLICE_BYTES = 2 << 20


def pieces(text: str) -> list[str]:
    """``text`` cut at places that no token spans."""
    if _IRREGULAR.search(text):
        return [p for p in _SAFE.split(text) if p]
    return _PIECES.findall(text)


def _cut(texts: pa.Array) -> pa.Array:
    """The pieces of every text, as lists. A piece after ``_MARK`` or with line feeds in front is complete, any other
    lacks the blank in front of it.

    Texts with single blanks between words and lines are cut by Arrow, the others one by one.
    """
    uneven = pc.match_substring_regex(texts, _UNEVEN)
    even = texts.filter(pc.invert(uneven))
    marked = pc.binary_join_element_wise(pa.scalar(_MARK, even.type), even, pa.scalar("", even.type))
    cut = pc.split_pattern(pc.replace_substring_regex(marked, r"\n+", r" \0"), " ")
    if len(even) == len(texts):
        return cut
    others = [[_MARK + p for p in pieces(t)] for t in texts.filter(uneven).to_pylist()]
    order = np.argsort(np.argsort(uneven.to_numpy(zero_copy_only=False), kind="stable"))
    return pa.concat_arrays([cut, pa.array(others, cut.type)]).take(pa.array(order))


class Encoder:
    """Encodes texts with the tokenizer stored at ``path``; use :func:`encoder` to share one per worker."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left behind
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {_MARK: 0}  # by the form that _cut gives a piece; the first one is empty
        self.chars = 0
        self.ids = np.zeros(0, np.uint32)
        self.lengths = np.zeros(1, np.int64)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, new: list[str]) -> None:
        """Encode pieces not met before, joined where the next one brings its own white space."""
        alone, joined = {}, {}
        for cut in new:
            piece = cut[1:] if cut[:1] == _MARK else cut if cut[:1] == "\n" else " " + cut
            # a piece that ends in white space or begins with a word could merge with its neighbour
            (alone if piece[0] not in " \n" or piece[-1].isspace() else joined)[cut] = piece
        together = list(joined.values())
        groups = [[p] for p in alone.values()] + [together[i:i + _GROUP] for i in range(0, len(together), _GROUP)]
        ids, lengths = [self.ids], [self.lengths]
        for group, found in zip(groups, self._encoded(groups)):
            ids.append(np.array(found.ids, np.uint32))
            if len(group) == 1:
                lengths.append(np.array([len(ids[-1])]))
            else:
                begins = np.cumsum([0, *map(len, group)])
                at = np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(ids[-1]))
                lengths.append(np.diff(np.searchsorted(at, begins)))
        known = len(self.number)
        self.chars += sum(map(len, new))
        self.number.update(zip([*alone, *joined], range(known, known + len(new))))
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _encoded(self, groups: list[list[str]]) -> Iterator[Encoding]:
        """What the library gives for each group; its results are large, so only a few are held at once."""
        for i in range(0, len(groups), _CALL):
            yield from self.tokenizer.encode_batch(["".join(g) for g in groups[i:i + _CALL]], add_special_tokens=False)

    def _numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of every piece of every text, and how many pieces each text has."""
        cut = _cut(pc.fill_null(texts, "").cast(pa.large_string()))
        found = cut.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False)
        if len(self.number) > REMEMBERED or self.chars > REMEMBERED_CHARS:
            self._forget()
        numbers = np.fromiter(map(self.number.get, words, itertools.repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(numbers < 0)
        if len(missing):
            new = words[missing].tolist()
            self._learn(new)
            numbers[missing] = np.fromiter(map(self.number.__getitem__, new), np.int64, len(new))
        return numbers[found.indices.to_numpy()], cut.value_lengths().to_numpy()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens per text; null counts as empty."""
        numbers, counts = self._numbers(texts)
        before = np.concatenate([[0], np.cumsum(self.lengths[numbers])])
        ends = np.cumsum(counts)
        return before[ends] - before[ends - counts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token IDs in a row, and the number of tokens per text."""
        numbers, counts = self._numbers(texts)
        lengths = self.lengths[numbers]
        before = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(self.starts[numbers] - before, lengths)
        ends = np.cumsum(counts)
        before = np.append(before, lengths.sum())
        return self.ids[at], before[ends] - before[ends - counts]


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder per tokenizer file and worker process."""
    return Encoder(path)


def closed_ids(encoder: Encoder, texts: pa.Array, end_id: int):
    """For slices of ``texts``: token IDs with ``end_id`` after each text, and each text's number of IDs.

    Null counts as empty.
    """
    for part in slices(texts, _SLICE_BYTES):
        ids, counts = encoder.encode(part)
        yield np.insert(ids, np.cumsum(counts), end_id), counts + 1
