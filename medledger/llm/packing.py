"""Packing tokenized documents into training sequences of a fixed capacity.

Lengths fall into reciprocal-capacity classes: a document longer than
capacity / (k + 1) and at most capacity / k belongs to class k, and a sequence
of class k takes k documents, whatever their exact lengths. No search for a fit is
needed, so every worker packs its own documents in one pass. The room
that is left in those sequences is filled with documents that may be cut.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .encoder import closed_ids, encoder

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack(lengths: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Cut and place documents of the given ``lengths`` (at least 1): one entry per piece.

    ``doc``, ``start``, ``length`` say what a piece is; ``sequence``, ``offset``
    where it lies. All sequences are full, except that the last tokens form
    sequences whose lengths are powers of two, which need no padding either.
    """
    doc = np.arange(len(lengths))
    whole, rest = np.divmod(lengths, capacity)
    # full-length cuts of long documents are sequences of their own
    long_doc = np.repeat(doc, whole)
    long_start = (np.arange(len(long_doc)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    doc = doc[rest > 0]
    size = rest[doc]
    kind = capacity // size
    order = np.lexsort((doc, kind))
    doc, size, kind = doc[order], size[order], kind[order]
    # the n-th sequence of class k takes the k documents from n * k on; a class's incomplete last one is filler
    first = np.searchsorted(kind, kind)
    count = np.searchsorted(kind, kind, "right") - first
    place = np.arange(len(kind)) - first
    placed = place < count // kind * kind
    opens = placed & (place % kind == 0)
    bin_of = np.cumsum(opens) - 1
    used = np.bincount(bin_of[placed], size[placed], int(opens.sum())).astype(np.int64)
    # open sequences until the filler covers the room in those that stay; small documents are the first to be cut
    filler = size[~placed].sum() + np.concatenate([[0], np.cumsum(used[::-1])])
    room = np.concatenate([[0], np.cumsum(capacity - used)])[::-1]
    stay = len(used) - int(np.argmax(filler >= room))
    placed &= bin_of < stay
    before = np.cumsum(np.where(placed, size, 0)) - np.where(placed, size, 0)
    offset = before - np.concatenate([[0], np.cumsum(used)])[np.maximum(bin_of, 0)]
    # lay the filler on one line and the free room on another, then cut the filler at every end of a room
    tokens = int(size[~placed].sum())
    free = capacity - used[:stay]
    left = tokens - int(free.sum())
    tail = [1 << b for b in reversed(range(capacity.bit_length())) if left % capacity >> b & 1]
    rooms = np.concatenate([free, np.full(left // capacity, capacity), tail]).astype(np.int64)
    room_start = np.cumsum(rooms) - rooms
    cut_doc, cut_size = doc[~placed], size[~placed]
    doc_start = np.cumsum(cut_size) - cut_size
    cuts = np.unique(np.concatenate([room_start[rooms > 0], doc_start]))
    piece_length = np.diff(np.append(cuts, tokens))
    into = np.searchsorted(np.cumsum(rooms), cuts, "right")
    of = np.searchsorted(doc_start, cuts, "right") - 1
    in_room = cuts - room_start[into] + np.concatenate([used[:stay], np.zeros(len(rooms) - stay, np.int64)])[into]
    base = lengths - rest
    return {
        "doc": np.concatenate([long_doc, doc[placed], cut_doc[of]]),
        "start": np.concatenate([long_start, base[doc[placed]], base[cut_doc[of]] + cuts - doc_start[of]]),
        "length": np.concatenate([np.full(len(long_doc), capacity), size[placed], piece_length]),
        "sequence": np.concatenate([np.arange(len(long_doc)), len(long_doc) + bin_of[placed], len(long_doc) + into]),
        "offset": np.concatenate([np.zeros(len(long_doc), np.int64), offset[placed], in_room]),
    }


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, key: str = "doc_id",
                   text: str = "text", together: int = 4_000_000) -> DataFrame:
    """One row per piece of a document: ``key``, its start and length in the document's token IDs,
    the CRC of those IDs (32-bit, little-endian), the document's number of IDs, and where the piece lies.

    ``end_id`` follows every document, so null and empty texts have one ID.
    Each task packs ``together`` IDs at a time, in one pass and without a
    shuffle; a longer document counts as one such load. Sequence IDs hold the
    partition and are the same when a lost task runs again. Repeated keys and
    rows are packed one by one; an empty table gives no pieces. Other columns
    of ``docs`` are not read.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        keys, ids, counts = [], [], []

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            all_ids, lengths = np.concatenate(ids).astype("<u4"), np.concatenate(counts)
            p = pack(lengths, capacity)
            begin = (np.cumsum(lengths) - lengths)[p["doc"]] + p["start"]
            data = memoryview(all_ids).cast("B")
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begin.tolist(), (begin + p["length"]).tolist())]
            out = pa.RecordBatch.from_arrays(
                [pa.concat_arrays(keys).take(pa.array(p["doc"])), pa.array(p["start"]), pa.array(p["length"]),
                 pa.array(crc, pa.int64()), pa.array(lengths[p["doc"]]), pa.array(p["sequence"] + sequence),
                 pa.array(p["offset"])], names=[key, *(c.split()[0] for c in PIECES.split(", "))])
            sequence += int(p["sequence"].max()) + 1
            for held in (keys, ids, counts):
                held.clear()
            return out

        for batch in batches:
            at = 0
            for part_ids, part_counts in closed_ids(encoder(tokenizer), batch.column("text"), end_id):
                if len(part_counts):
                    keys.append(batch.column("key").slice(at, len(part_counts)))
                    ids.append(part_ids)
                    counts.append(part_counts)
                    at += len(part_counts)
                if sum(map(len, ids)) >= together:
                    yield packed()
        if ids:
            yield packed()

    return rows.mapInArrow(run, f"`{key}` {key_type}, {PIECES}")
