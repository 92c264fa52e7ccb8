"""A compact file format for token ids, with random access.

Every id takes the fewest bits that hold the vocabulary. Eight ids of ``b``
bits fill exactly ``b`` bytes, so ids are packed and unpacked eight columns at
a time with whole-array shifts, and any block can be read on its own.

A shard is ``header | block offsets | packed blocks``, all little-endian:

* header: magic ``TOKB``, bits per id, ids per block, number of ids, number of
  blocks (five unsigned 64-bit integers after the four letters and padding);
* block offsets: where each block starts, counted from the first block.

Shards are stored as rows of a Parquet table, in document order, beside the
bounds of their documents. Spark's writer commits them, so a lost executor
leaves no half-written shard.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.llm.tokens import encoder

BLOCK_IDS = 4096
SHARD_IDS = 1 << 21
_HEADER = struct.Struct("<4s4xQQQQ")

SHARDS = T.StructType([
    T.StructField("part", T.LongType()),
    T.StructField("shard", T.LongType()),
    T.StructField("n_ids", T.LongType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("bounds", T.ArrayType(T.LongType())),
    T.StructField("payload", T.BinaryType()),
])

DOCUMENTS = T.StructType([
    T.StructField("part", T.LongType()),
    T.StructField("shard", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("in_shard", T.LongType()),
    T.StructField("n_tokens", T.LongType()),
    T.StructField("ids_crc32", T.LongType()),
])


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, padded with zeros to a multiple of eight ids."""
    columns = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    columns.reshape(-1)[:len(ids)] = ids
    packed = np.zeros((len(columns), bits), np.uint8)
    for i in range(8):
        for byte in range(i * bits // 8, -(-(i + 1) * bits // 8)):
            shift = 8 * byte - i * bits
            part = columns[:, i] >> np.uint64(shift) if shift >= 0 else columns[:, i] << np.uint64(-shift)
            packed[:, byte] |= part.astype(np.uint8)
    return packed.tobytes()


def unpack_bits(data: bytes | memoryview, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``data``."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    ids = np.zeros((len(packed), 8), np.uint64)
    for i in range(8):
        for byte in range(i * bits // 8, -(-(i + 1) * bits // 8)):
            shift, part = 8 * byte - i * bits, packed[:, byte].astype(np.uint64)
            ids[:, i] |= part << np.uint64(shift) if shift >= 0 else part >> np.uint64(-shift)
    return (ids & np.uint64((1 << bits) - 1)).astype(np.uint32).reshape(-1)[:count]


def encode_shard(ids: np.ndarray, vocab_size: int) -> bytes:
    """The bytes of a shard. ``vocab_size`` is one more than the largest id that may occur."""
    bits = max(1, int(vocab_size - 1).bit_length())
    blocks = [pack_bits(ids[at:at + BLOCK_IDS], bits) for at in range(0, len(ids), BLOCK_IDS)]
    offsets = np.cumsum([0, *map(len, blocks)])[:-1].astype("<u8")
    return b"".join([_HEADER.pack(b"TOKB", bits, BLOCK_IDS, len(ids), len(blocks)), offsets.tobytes(), *blocks])


def read_ids(shard: bytes, low: int = 0, high: int | None = None) -> np.ndarray:
    """Ids ``low`` to ``high`` of a shard; only the blocks that hold them are unpacked."""
    magic, bits, per_block, n_ids, n_blocks = _HEADER.unpack_from(shard)
    if magic != b"TOKB":
        raise ValueError("not a token shard")
    high = n_ids if high is None else min(high, n_ids)
    if low >= high:
        return np.empty(0, np.uint32)
    offsets = np.frombuffer(shard, "<u8", n_blocks, _HEADER.size)
    first, last = low // per_block, (high - 1) // per_block
    body = memoryview(shard)[_HEADER.size + 8 * n_blocks:]
    end = int(offsets[last + 1]) if last + 1 < n_blocks else len(body)
    return unpack_bits(body[int(offsets[first]):end], bits, high - first * per_block)[low - first * per_block:]


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document and write the shards in ascending document order.

    ``end_id`` closes each document. A null or empty text holds only that id.
    Repeated rows are written once each; null document ids come first. Other
    columns are ignored. A document is never split between shards.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        parts: list[np.ndarray] = []
        bounds = [0]

        def shard() -> pa.RecordBatch:
            payload = encode_shard(np.concatenate(parts), max(encoder(definition).vocab_size, end_id + 1))
            row = {"part": part, "shard": number, "n_ids": bounds[-1], "doc_ids": keys, "bounds": bounds,
                   "payload": payload}
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([row[n]], k) for n, k in zip(SHARDS.names, kinds, strict=True)], names=SHARDS.names)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, own = encoder(definition).encode(batch.column(1).slice(at, 256).to_pylist(), end_id)
                keys += batch.column(0).slice(at, 256).to_pylist()
                parts.append(ids)
                bounds += (own[1:] + bounds[-1]).tolist()
                if bounds[-1] >= SHARD_IDS:
                    yield shard()
                    keys, parts, bounds, number = [], [], [0], number + 1
        if keys:
            yield shard()

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shards, SHARDS)
     .write.option("compression", "uncompressed").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: its first id among all stored ids, its length and the CRC-32 of its ids.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, number, keys, bounds, payload = (c[row].as_py() for c in batch.columns)
                ids = read_ids(payload).astype("<u4", copy=False)
                sums = [zlib.crc32(ids[low:high]) for low, high in zip(bounds, bounds[1:])]
                columns = [[part] * len(keys), [number] * len(keys), keys, bounds[:-1], np.diff(bounds), sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=DOCUMENTS.names)

    stored = spark.read.parquet(path)
    # Ids before a shard: those of earlier partitions, then those of earlier shards of its own.
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier("part")), F.lit(0)).alias("before_part")))
    offsets = (stored.select("part", "shard", F.coalesce(F.sum("n_ids").over(earlier("part", "shard")), F.lit(0)).alias("before"))
               .join(parts, "part"))
    return (stored.select("part", "shard", "doc_ids", "bounds", "payload").mapInArrow(documents, DOCUMENTS)
            .join(offsets, ["part", "shard"])
            .select("doc_id", (F.col("before_part") + F.col("before") + F.col("in_shard")).alias("start"),
                    "n_tokens", "ids_crc32"))
