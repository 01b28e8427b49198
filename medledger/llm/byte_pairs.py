"""Byte-level BPE from a file of token ranks: texts to token IDs, and back.

A text is split into pre-tokens by a pattern. Most of them are tokens
themselves. A minimal perfect hash finds these: every token of the
vocabulary has a slot of its own, so one look at the slot tells whether a pre-token is known. The others
are merged from single bytes, which are linked to their neighbours while a heap names the next pair to join.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, functions as F

from .arrays import mix, slices

#: The split pattern that belongs to the rank files: contractions, words, numbers and signs with the blank in
#: front of them, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens handled at once, which bounds the memory that a long text takes.
_AT_ONCE = 500_000
#: Merged pre-tokens that a worker remembers, if they have at most this many bytes.
_REMEMBERED, _REMEMBERED_BYTES = 300_000, 64
#: Bytes of short texts handled at once.
_SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15


def _raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all entries in a row, and where each starts (one more entry than there are); null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


class PerfectHash:
    """A slot for each of ``n`` different keys: every slot from 0 to n - 1 belongs to exactly one."""

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.moves = np.zeros(n, np.int64)
        slots = np.full(n, -1)
        group = (keys % np.uint64(n)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        sizes = np.bincount(group, minlength=n)
        starts = np.cumsum(sizes) - sizes
        # Groups of keys are given a move that takes all of them to free slots, the largest groups first.
        for g in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
            mine = order[starts[g]:starts[g] + sizes[g]]
            move = 1
            while True:
                to = self._moved(keys[mine], move)
                if len(set(to.tolist())) == len(mine) and (slots[to] < 0).all():
                    break
                move += 1
            slots[to], self.moves[g] = mine, move
        # Single keys take what is left: their group stores the slot itself.
        alone, free = order[starts[sizes == 1]], np.flatnonzero(slots < 0)
        slots[free], self.moves[group[alone]] = alone, -free - 1
        self.order = slots

    def _moved(self, keys: np.ndarray, move) -> np.ndarray:
        move = np.asarray(move).astype(np.uint64) * np.uint64(_BASE)
        return (mix(keys ^ move) % np.uint64(len(self.moves))).astype(np.int64)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; that of an unknown key belongs to some other."""
        move = self.moves[(keys % np.uint64(len(self.moves))).astype(np.int64)]
        return np.where(move < 0, -move - 1, self._moved(keys, np.maximum(move, 0)))


class BytePairs:
    """The vocabulary of a rank file; use :func:`byte_pairs` to share one per worker."""

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.pattern = regex.compile(pattern)
        tokens, ids = list(self.ranks), np.fromiter(self.ranks.values(), np.int64)
        by_id = np.full(ids.max() + 1, b"", object)
        by_id[ids] = tokens
        self.tokens = pa.array(by_id, pa.large_binary())
        self.longest = max(map(len, tokens))
        self.powers = np.multiply.accumulate(np.full(self.longest, _BASE, np.uint64))
        words = pa.array(tokens, pa.large_binary())
        self.hash = PerfectHash(self._keys(words))
        self.in_slot = words.take(pa.array(self.hash.order))
        self.id_in_slot = ids[self.hash.order]
        self.remembered = functools.lru_cache(_REMEMBERED)(self.merge)

    def _keys(self, words: pa.Array) -> np.ndarray:
        """64-bit hashes of byte strings that are neither empty nor longer than the longest token."""
        data, bounds = _raw(words)
        place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
        return mix(np.add.reduceat((data + np.uint64(1)) * self.powers[place], bounds[:-1]))

    def merge(self, word: bytes) -> list[int]:
        """The tokens of one pre-token: of all neighbouring parts that form a token, that of lowest rank is joined, the first
        one of equals, until none is left."""
        n, rank = len(word), self.ranks.get
        # A part starts where `after` is not 0 and ends where the next one starts.
        after, before = list(range(1, n + 1)), list(range(-1, n))
        # Rank and place in one number, so the heap compares whole numbers.
        heap = [r * n + i for i in range(n - 1) if (r := rank(word[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            r, i = divmod(heappop(heap), n)
            middle = after[i]
            if not middle or middle == n or rank(word[i:after[middle]]) != r:
                continue  # one of the two parts has been joined to another since
            end = after[i] = after[middle]
            after[middle], before[end] = 0, i
            if end < n and (r := rank(word[i:after[end]])) is not None:
                heappush(heap, r * n + i)
            if i and (r := rank(word[before[i]:end])) is not None:
                heappush(heap, r * n + before[i])
        out, i = [], 0
        while i < n:
            out.append(self.ranks[word[i:after[i]]])
            i = after[i]
        return out

    def _known(self, words: pa.Array) -> np.ndarray:
        """The ID of every pre-token that is a token, -1 for the others."""
        ids = np.full(len(words), -1)
        fits = np.flatnonzero(pc.binary_length(words).to_numpy() <= self.longest)
        if len(fits):
            some = words.take(pa.array(fits))
            slots = self.hash.slot(self._keys(some))
            same = pc.equal(self.in_slot.take(pa.array(slots)), some).to_numpy(zero_copy_only=False)
            ids[fits[same]] = self.id_in_slot[slots[same]]
        return ids

    def _ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token IDs of the pre-tokens in a row, and how many each has."""
        found = pa.array(words, pa.large_string()).dictionary_encode()
        different = found.dictionary.cast(pa.large_binary())
        first = self._known(different)
        lengths = np.ones(len(first), np.int64)
        unknown = first < 0
        merged = [self.remembered(w) if len(w) <= _REMEMBERED_BYTES else self.merge(w)
                  for w in different.filter(pa.array(unknown)).to_pylist()]
        lengths[unknown] = np.fromiter(map(len, merged), np.int64, len(merged))
        ids = np.repeat(first, lengths)
        ids[ids < 0] = np.fromiter(chain.from_iterable(merged), np.int64)
        starts, at = np.cumsum(lengths) - lengths, found.indices.to_numpy()
        counts = lengths[at]
        return ids[np.arange(counts.sum()) + np.repeat(starts[at] - np.cumsum(counts) + counts, counts)].astype("<u4"), counts

    def encode(self, text: str) -> bytes:
        """The token IDs of a text as little-endian 32-bit numbers."""
        words = (m.group() for m in self.pattern.finditer(text))
        return b"".join(self._ids(some)[0].tobytes() for some in iter(lambda: list(islice(words, _AT_ONCE)), []))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """As :meth:`encode`, for many short texts at once."""
        words = [self.pattern.findall(t) for t in texts]
        ids, counts = self._ids(list(chain.from_iterable(words)))
        ends = np.cumsum([0, *map(len, words)])
        ends = np.concatenate([[0], np.cumsum(counts)])[ends] * 4
        ids = ids.tobytes()
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each row of token IDs stands for."""
        data, bounds = _raw(ids)
        parts = self.tokens.take(pa.array(data.view("<u4")))
        bytes_, at = _raw(parts)
        offsets = pa.py_buffer(at[bounds // 4].astype(np.int64).tobytes())
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, offsets, pa.py_buffer(bytes_.tobytes())])


@functools.cache
def byte_pairs(path: str, pattern: str = PATTERN) -> BytePairs:
    """One vocabulary per rank file and worker process."""
    return BytePairs(path, pattern)


def _encoded(vocabulary: BytePairs, texts: pa.Array) -> Iterator[bytes]:
    for part in slices(texts, _SLICE_BYTES):
        part = ["" if t is None else t for t in part.to_pylist()]
        yield from vocabulary.encode_all(part) if len(part) > 1 else map(vocabulary.encode, part)


def encode_bytes(text: str | Column, ranks: str, pattern: str = PATTERN) -> Column:
    """The token IDs of the whole ``text``, as little-endian 32-bit numbers in a row.

    ``ranks`` is the path of a rank file, which must exist on every worker. Strings of special tokens are ordinary
    text. A null or empty text has no tokens.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(_encoded(byte_pairs(ranks, pattern), texts), pa.binary())

    # Declared as not repeatable, so that Spark never encodes a text once for every use of its IDs.
    return encode.asNondeterministic()(text)


def decode_bytes(ids: str | Column, ranks: str) -> Column:
    """The bytes that the token IDs made by :func:`encode_bytes` stand for; null gives none."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays([byte_pairs(ranks).decode(part).cast(pa.binary()) for part in slices(rows)])

    return decode(ids)
