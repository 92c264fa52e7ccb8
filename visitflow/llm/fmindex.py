"""Benchmark decontamination with an FM-index for each shard of the corpus.

Test items are cut into windows of consecutive words. Each shard of documents
gets a compressed full-text index over its words: the Burrows-Wheeler
transform in a wavelet matrix, with sampled suffix positions. All windows are
searched backwards at once, a word at a time; the places found are merged into
the spans to remove.

Words that no window holds can't be part of a match. They only end a run of
words, and runs shorter than the shortest window are left out of the index. So
the index of a shard holds only those stretches of it that could match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.session import new_work_dir

# Words of test items that are searched in one pass over the documents; they take some 600 bytes each.
PASS_WORDS = 250_000
# Words of documents in one shard's index.
SHARD_WORDS = 2_000_000
SAMPLE = 8

_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
                    for c in range(256))

HITS = T.StructType([
    T.StructField("row", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("n_words", T.LongType()),
    T.StructField("starts", T.ArrayType(T.LongType())),
    T.StructField("ends", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start = np.zeros_like(end)
        for bit, before, zeros in self.levels:
            one = symbol >> bit & 1 > 0
            start, end = (np.where(one, zeros + before[x], x - before[x]) for x in (start, end))
        return end - start

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position and how often it occurs before it."""
        symbol, start, here = np.zeros_like(at), np.zeros_like(at), at
        for bit, before, zeros in self.levels:
            one = before[here + 1] > before[here]
            symbol = symbol | one.astype(at.dtype) << bit
            start, here = (np.where(one, zeros + before[x], x - before[x]) for x in (start, here))
        return symbol, here - start


class FMIndex:
    """Full-text index of a sequence of symbols from 1 on, in runs that each end with a 0."""

    def __init__(self, text: np.ndarray):
        size = len(text)
        ends = text == 0
        # Sort suffixes by twice as many symbols each time. A run's end sorts before all symbols, by position.
        order = np.where(ends, np.cumsum(ends) - 1, text + int(ends.sum()) - 1).astype(np.int64)
        rank = np.unique(order, return_inverse=True)[1]
        step = 1
        while size and rank.max() + 1 < size:
            after = np.zeros(size, np.int64)
            after[:-step] = rank[step:] + 1
            rank = np.unique(rank * (size + 1) + after, return_inverse=True)[1]
            step *= 2
        suffixes = np.empty(size, np.int64)
        suffixes[rank] = np.arange(size)
        last = text[suffixes - 1]                   # the symbol before each suffix
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1))])
        self.matrix = WaveletMatrix(last.astype(np.int64), max(1, int(text.max(initial=0)).bit_length()))
        sampled = (suffixes % SAMPLE == 0) | (last == 0)
        self.sampled_before = np.concatenate([[0], np.cumsum(sampled)])
        self.samples = suffixes[sampled]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For patterns in the rows of a matrix, aligned to its right edge: the range of suffixes each begins."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.first[-1])
        for back in range(1, patterns.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbol = patterns[live, -back]
            known = symbol < len(self.first) - 1
            symbol = np.where(known, symbol, 0)
            for edge in (low, high):
                edge[live] = np.where(known, self.first[symbol] + self.matrix.rank(symbol, edge[live]), 0)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each suffix, by stepping back to a sampled one."""
        places, left = np.zeros(len(rows), np.int64), np.arange(len(rows))
        steps = 0
        while len(left):
            done = self.sampled_before[rows + 1] > self.sampled_before[rows]
            places[left[done]] = self.samples[self.sampled_before[rows[done]]] + steps
            left, rows = left[~done], rows[~done]
            symbol, before = self.matrix.access(rows)
            rows = self.first[symbol] + before
            steps += 1
        return places


class Phrases:
    """Windows of test items as rows of word numbers, each with the items that hold it."""

    def __init__(self, items: list[tuple[str, str | None]], width: int):
        self.words: dict[bytes, int] = {}
        windows: dict[tuple, set[str]] = {}
        for item, text in items:
            numbers = [self.words.setdefault(w, len(self.words) + 1) for w in words_of(text)]
            size = min(width, len(numbers))
            for at in range(len(numbers) - size + 1 if size else 0):
                windows.setdefault(tuple(numbers[at:at + size]), set()).add(item)
        self.items = [sorted(x) for x in windows.values()]
        self.lengths = np.fromiter(map(len, windows), np.int64, len(windows))
        self.patterns = np.zeros((len(windows), width), np.int64)
        for row, window in enumerate(windows):
            self.patterns[row, width - len(window):] = window

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows in a text of word numbers, 0 for unknown words: the window and its first word of each match."""
        shortest = int(self.lengths.min())
        edges = np.flatnonzero(np.diff(np.concatenate([[0], numbers > 0, [0]])))
        begin, end = edges[::2], edges[1::2]
        long = end - begin >= shortest
        begin, size = begin[long], (end - begin)[long] + 1
        if not len(begin):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        source = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
        text = np.append(numbers, 0)[source]
        index = FMIndex(text)
        low, high = index.search(self.patterns, self.lengths)
        count = np.maximum(high - low, 0)
        rows = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return np.repeat(np.arange(len(low)), count), source[index.locate(rows)]


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans joined."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[new], ends[np.concatenate([new[1:], [True]])]


def _search(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """One row per document with its matches; spans count words."""
    shared = docs.sparkSession.sparkContext.broadcast(phrases)  # at most PASS_WORDS words

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value

        def shard(keys: list[tuple], texts: list[np.ndarray]) -> pa.RecordBatch:
            sizes = np.array([len(t) for t in texts])
            first = np.cumsum(sizes + 1) - sizes - 1
            numbers = np.zeros(int((sizes + 1).sum()), np.int64)
            for at, text in zip(first, texts, strict=True):
                numbers[at:at + len(text)] = text
            window, place = phrases.find(numbers) if len(phrases.items) else (np.empty(0, int), np.empty(0, int))
            doc = np.searchsorted(first, place, "right") - 1
            order = np.argsort(doc, kind="stable")
            doc, window, place = doc[order], window[order], place[order] - first[doc[order]]
            bounds = np.searchsorted(doc, np.arange(len(keys) + 1))
            columns: list[list] = [[], [], []]
            for low, high in zip(bounds, bounds[1:]):
                if low == high:
                    values = [], [], []
                else:
                    own = window[low:high]
                    values = (*_merged(place[low:high], place[low:high] + phrases.lengths[own]),
                              sorted({item for w in set(own.tolist()) for item in phrases.items[w]}))
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            longs = pa.list_(pa.int64())
            kinds = [pa.int64()] * 3 + [longs, longs, pa.list_(pa.string())]
            values = [[k[0] for k in keys], [k[1] for k in keys], sizes, *columns]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names=HITS.names)

        keys, texts, size = [], [], 0
        for batch in batches:
            for row, doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = words_of(text.as_py())
                # 0 for a word that no window holds
                texts.append(np.fromiter((phrases.words.get(w, 0) for w in words), np.int32, len(words)))
                keys.append((row, doc))
                size += len(words)
                if size >= SHARD_WORDS:
                    yield shard(keys, texts)
                    keys, texts, size = [], [], 0
        if keys:
            yield shard(keys, texts)

    return docs.mapInArrow(search, HITS)


def _passes(items: DataFrame, width: int) -> Iterator[Phrases]:
    """The test items in groups of bounded size; at least one group."""
    group: list[tuple[str, str | None]] = []
    size = 0
    for row in items.toLocalIterator():
        group.append((row.item, row.text))
        size += len(row.text or "") // 2
        if size >= PASS_WORDS:
            yield Phrases(group, width)
            group, size = [], 0
    yield Phrases(group, width)


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id",
                       item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Where documents repeat test items.

    A window is ``width`` consecutive words of an item; an item of fewer words
    is one window. One row per document: ``doc_id``, ``n_words``, ``spans``
    (merged, as first word and word after the last), ``n_hit`` (words inside
    them) and ``items`` (ids, as strings in ascending order, of items that have a window here).

    The test items are searched in groups of bounded size, each group in one
    pass over the documents. A null or empty text has no words and no spans,
    and neither has any text if there are no items. Repeated documents are
    reported once for each row, items without an id are searched as ``null``,
    and other columns are ignored.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), text_col)
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"), F.col(text_col).alias("text"))
    groups = _passes(items, width)
    phrases, more = next(groups), next(groups, None)
    found = _search(docs, phrases)
    if more:
        # Each pass is written before the next group of items is read, so only two are held at a time.
        path = new_work_dir(docs.sparkSession, "passes")
        found.write.parquet(path)
        while more:
            _search(docs, more).write.mode("append").parquet(path)
            more = next(groups, None)
        found = docs.sparkSession.read.parquet(path)
        found = found.groupBy("row", "doc_id", "n_words").agg(
            *(F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends")),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return found.select("doc_id", "n_words", _spans().alias("spans"), "items").withColumn(
        "n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]))


def _spans():
    """Spans of all passes in order, joined where they overlap or touch."""
    spans = F.array_sort(F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end")))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def join(done, span):
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when((F.size(done) > 0) & (last["end"] >= span["start"]),
                       F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
                .otherwise(F.concat(done, F.array(span))))

    return F.aggregate(spans, none, join)
