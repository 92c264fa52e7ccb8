"""Pack documents into training sequences by minimum bin slack.

Documents longer than a sequence fill whole sequences on their own. What is
left of each document is packed: the longest waiting piece opens a sequence,
and a subset-sum search over the lengths of the others finds the selection
that leaves the least room. Reachable sums are the bits of one integer, so
adding a length to all of them is one shift.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.llm.tokens import CACHE_BYTES, encoder

# Pieces that wait for a partner. More of them fill sequences better and take more memory.
WAITING = 4096

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ids", T.BinaryType()),
])


def fullest_selection(counts: Counter, room: int) -> list[int]:
    """Lengths, each used at most ``counts`` times, with the largest sum within ``room``."""
    reach, within, steps = 1, (1 << room + 1) - 1, []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        for _ in range(min(counts[length], room // length)):
            more = reach | reach << length & within
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
        if reach >> room & 1:
            break
    rest, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> rest & 1:
            chosen.append(length)
            rest -= length
    return chosen


class Packer:
    """Sequences of ``capacity`` ids from pieces ``(doc_id, start, doc_tokens, ids)``."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.sequence = first_sequence
        self.waiting: dict[int, list] = defaultdict(list)
        self.counts: Counter = Counter()
        self.size = 0

    def add(self, piece: tuple) -> None:
        length = len(piece[3])
        self.waiting[length].append(piece)
        self.counts[length] += 1
        self.size += 1

    def _take(self, length: int) -> tuple:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.counts[length]
        self.size -= 1
        return self.waiting[length].pop()

    def emit(self, pieces: Iterable[tuple]) -> Iterator[tuple]:
        """Rows of one sequence."""
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            yield doc_id, start, len(ids), doc_tokens, self.sequence, offset, ids.tobytes()
            offset += len(ids)
        self.sequence += 1

    def fill(self) -> Iterator[tuple]:
        """Rows of the next sequence, or of several short ones if nothing else waits."""
        pieces = [self._take(max(self.counts))]
        room = self.capacity - len(pieces[0][3])
        for length in fullest_selection(self.counts, room):
            pieces.append(self._take(length))
            room -= length
        if room and self.counts:
            # No selection fits exactly, and every waiting piece is longer than the gap.
            doc_id, start, doc_tokens, ids = self._take(min(self.counts))
            pieces.append((doc_id, start, doc_tokens, ids[:room]))
            self.add((doc_id, start + room, doc_tokens, ids[room:]))
            room = 0
        yield from self.emit(pieces) if not room else self.split(pieces)

    def split(self, pieces: list[tuple]) -> Iterator[tuple]:
        """The last ids, cut into sequences whose lengths are powers of two and need no padding."""
        left = sum(len(p[3]) for p in pieces)
        while left:
            size = 1 << left.bit_length() - 1
            left -= size
            own = []
            while size:
                doc_id, start, doc_tokens, ids = pieces.pop(0)
                own.append((doc_id, start, doc_tokens, ids[:size]))
                if len(ids) > size:
                    pieces.insert(0, (doc_id, start + size, doc_tokens, ids[size:]))
                size -= len(own[-1][3])
            yield from self.emit(own)


def pack_documents(docs: DataFrame, definition: str, capacity: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", cache_bytes: int = CACHE_BYTES) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``capacity`` ids.

    One row per piece: the document, the piece's first id within it
    (``start``), its length, the ids of the whole document with its end id
    (``doc_tokens``), the sequence, the place in it (``offset``, from 0
    without gaps) and the ids as little-endian unsigned 32-bit integers.

    Each input partition is packed on its own and without a shuffle; read the
    documents from files, so that a repeated task sees the same rows. Only
    the last ids of a partition can't fill a sequence: they become sequences
    whose lengths are powers of two. ``capacity`` must be one, too. A worker
    keeps the ids of words in about ``cache_bytes``; with less it encodes more of them again.

    A null or empty text holds only its end id. Repeated rows are packed once
    for each row, a null document id stays null, other columns are ignored,
    and no documents give no rows.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError("capacity must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []

        def table(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names=PIECES.names)

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for at in range(0, len(keys), 256):
                texts = batch.column(1).slice(at, 256).to_pylist()
                ids, bounds = encoder(definition, cache_bytes=cache_bytes).encode(texts, end_id)
                ids = ids.astype("<u4", copy=False)
                for key, low, high in zip(keys[at:at + 256], bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    own, whole = ids[low:high], (high - low) // capacity * capacity
                    for start in range(0, whole, capacity):
                        rows += packer.emit([(key, start, high - low, own[start:start + capacity])])
                    if whole < high - low:
                        packer.add((key, whole, high - low, own[whole:].copy()))
                while packer.size > WAITING:
                    rows += packer.fill()
                if rows:
                    yield table(rows)
                    rows = []
        while packer.size:
            rows += packer.fill()
            if len(rows) > WAITING:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(pack, PIECES))


def with_checksum(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
