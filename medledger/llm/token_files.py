"""Token IDs of a corpus in compact binary blocks.

The table has one row per block of consecutive documents, in ascending key
order. A block ranks its token IDs by frequency and stores the ranks in one to
four bytes each. Control bytes, apart from the data, hold the lengths
of four ranks each, two bits per rank, so numpy decodes a block by table
lookup. Blocks lie in Parquet files, which Spark commits as a whole and finds on
any storage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .encoder import closed_ids, encoder

BLOCK = ("part long, block long, before long, n_ids long, counts binary, ranked binary, "
         "control binary, data binary")
#: IDs below this, as those of any usual vocabulary, are counted without sorting them.
_COUNTED = 1 << 20
_WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ranked IDs, control bytes and data bytes of ``ids``."""
    if ids.max(initial=0) < _COUNTED:
        found, place, counts = np.arange(_COUNTED), ids, np.bincount(ids)
    else:
        found, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.empty(len(counts), np.uint32)
    rank[order] = np.arange(len(order))
    ranks = rank[place].astype("<u4")
    width = 1 + (ranks > 0xFF) + (ranks > 0xFFFF).astype(int) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < width[:, None]]
    codes = np.zeros(-len(ids) % 4 + len(ids), np.uint8)
    codes[:len(ids)] = width - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    return found[order].astype("<u4").tobytes(), control.astype(np.uint8).tobytes(), data.tobytes()


def decode_ids(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` IDs that :func:`encode_ids` stored."""
    width = _WIDTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    start = np.cumsum(width) - width
    stored = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    ranks = stored[start].astype(np.uint32)
    for byte in range(1, 4):
        longer = np.flatnonzero(width > byte)
        ranks[longer] |= stored[start[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return np.frombuffer(ranked, "<u4")[ranks]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text", partitions: int | None = None, block_ids: int = 1_000_000) -> None:
    """Encode every text, add ``end_id`` after it, and write the IDs to a new folder ``path`` by ascending key.

    Null texts count as empty; null keys come first; rows with equal keys lie
    in the order of their texts' hashes, so even a key that many rows share is
    spread over files. Texts move once, and are encoded once, after they moved.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    order = ["key", F.xxhash64("text")]
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    key_type = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before = TaskContext.get().partitionId(), 0, 0
        keys, ids, counts = [], [], []

        def stored() -> pa.RecordBatch:
            nonlocal block, before
            together, lengths = np.concatenate(ids), np.concatenate(counts)
            joined = pa.concat_arrays(keys)
            out = pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(joined)], pa.int32()), joined),
                 *(pa.array([v]) for v in (part, block, before, len(together), lengths.astype("<i8").tobytes(),
                                           *encode_ids(together)))],
                names=["keys", *(c.split()[0] for c in BLOCK.split(", "))])
            block, before = block + 1, before + len(together)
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
                if sum(map(len, ids)) >= block_ids:
                    yield stored()
        if ids:
            yield stored()

    rows.mapInArrow(run, f"keys array<{key_type}>, {BLOCK}").write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """One row per stored document: ``key``, ``start`` (IDs of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of its IDs as 32-bit little-endian numbers) and, if asked for, ``ids``."""
    blocks = spark.read.parquet(path)
    # one row per file part, each small
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    offsets = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("part_start"))
    key_type = blocks.schema["keys"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                b = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = decode_ids(*(b[c].as_py() for c in ("ranked", "control", "data", "n_ids"))).astype(np.int32)
                counts = np.frombuffer(b["counts"].as_py(), "<i8")
                ends = np.cumsum(counts)
                data = memoryview(ids.astype("<i4")).cast("B")
                crc = [zlib.crc32(data[4 * a:4 * e]) for a, e in zip((ends - counts).tolist(), ends.tolist())]
                columns = {key: b["keys"].values,
                           "start": pa.array(ends - counts + b["before"].as_py() + b["part_start"].as_py()),
                           "n_tokens": pa.array(counts), "ids_crc32": pa.array(crc, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_pydict(columns)

    return blocks.join(offsets, "part").mapInArrow(
        run, f"`{key}` {key_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
