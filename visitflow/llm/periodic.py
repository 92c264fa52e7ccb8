"""Periodic runs of words: stretches that repeat one sequence over and over.

The suffix automaton of a text has a state for each set of word sequences
that end at the same places, and its suffix links form a tree. Words are
appended in turn: each one gives the path from the state of the text so far
up to the root its own place as last occurrence. The segments of that path
that had the same last occurrence before tell how far back, and over how many
words, the text that ends here was seen last. Where it was seen no farther
back than it is long, the two occurrences join into a square, and the longest
such stretch with its period is a run. Segments are kept as the splay trees
of link-cut access, so an appended word changes few of them on average.

Every sequence of a few words within a run occurs in it again. So a text is
first cut at those that it holds only once, which no run can cross; most prose
has nothing left after that.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_automaton(words: Sequence) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and greatest length of every state, and the state of every prefix."""
    steps, link, size, prefixes = [{}], [-1], [0], []
    last = 0
    for word in words:
        new = len(steps)
        steps.append({})
        size.append(size[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            to = steps[at][word]
            if size[to] > size[at] + 1:
                part = len(steps)
                steps.append(steps[to].copy())
                size.append(size[at] + 1)
                link.append(link[to])
                link[to] = part
                while at >= 0 and steps[at].get(word) == to:
                    steps[at][word] = part
                    at = link[at]
                to = part
            link[new] = to
        prefixes.append(new)
        last = new
    return link, size, prefixes


def runs_of(words: Sequence, exponent: int, least: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``exponent`` periods and ``least`` words."""
    link, size, prefixes = suffix_automaton(words)
    # States of shorter sequences can't show a run; without them the tree falls apart into small ones.
    shortest = min(max(least, exponent * period) - period for period in range(1, least + 1))
    up = [to if to >= 0 and size[to] >= shortest else -1 for to in link]
    # Each segment is a splay tree from its shallowest state (left) to its deepest; its root knows the last occurrence.
    left, right, seen = [-1] * len(up), [-1] * len(up), [-1] * len(up)

    def rotate(node: int) -> None:
        above = up[node]
        top = up[above]
        if left[above] == node:
            left[above] = moved = right[node]
            right[node] = above
        else:
            right[above] = moved = left[node]
            left[node] = above
        if moved >= 0:
            up[moved] = above
        if top >= 0:
            if left[top] == above:
                left[top] = node
            elif right[top] == above:
                right[top] = node
        up[above], up[node], seen[node] = node, top, seen[above]

    def splay(node: int) -> None:
        while (above := up[node]) >= 0 and (left[above] == node or right[above] == node):
            top = up[above]
            if top >= 0 and (left[top] == above or right[top] == above):
                rotate(above if (left[top] == above) == (left[above] == node) else node)
            rotate(node)

    runs = []
    for place in range(shortest - 1, len(words)):
        below, at = -1, prefixes[place]
        while at >= 0:
            splay(at)
            if seen[at] >= 0:
                period, length = place - seen[at], size[at] + place - seen[at]
                # A run is reported at its last word.
                if length >= max(least, exponent * period) and (place + 1 == len(words) or words[place + 1] != words[place + 1 - period]):
                    runs.append((place + 1 - length, length, period))
            if right[at] >= 0:
                seen[right[at]] = seen[at]
            right[at] = below
            below, at = at, up[at]
        seen[below] = place
    return runs


def repeated_stretches(words: list[bytes], width: int, least: int) -> list[tuple[int, int]]:
    """Bounds of the stretches of at least ``least`` words whose sequences of ``width`` words all occur again."""
    if len(words) < max(width, least):
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(grams)]
    ordered = np.sort(grams)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return []
    again = np.isin(grams, repeated).astype(np.int64)
    change = np.zeros(len(words) + 1, np.int64)
    change[:len(grams)] += again
    change[width:] -= again
    inside = np.concatenate([[0], np.cumsum(change) > 0])
    starts, ends = np.flatnonzero(np.diff(inside) > 0), np.flatnonzero(np.diff(inside) < 0)
    return [(s, e) for s, e in zip(starts.tolist(), ends.tolist(), strict=True) if e - s >= least]


def find_runs(docs: DataFrame, exponent: int = 4, least: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of each text, and the text without their repetitions.

    One row per document: ``doc_id``; ``runs``, an array of ``start`` (number
    of the first word, from 0), ``length`` and smallest ``period`` in words, by
    start and then period; and ``collapsed``, the words joined by one space,
    without those that a run holds after its first period. A run has at least
    ``exponent`` (2 or more) periods and ``least`` words, and can't be extended.

    Words are runs of anything but ASCII white space. A null or empty text has
    no run and collapses to an empty text. Repeated rows and null ids are kept
    as they are, other columns are ignored. A task needs some 500 bytes for
    each word of the longest repeated stretch of one text.
    """
    if exponent < 2 or least < 1:
        raise ValueError("a run has at least two periods and one word")
    width = min(max(least, exponent * period) - 2 * period + 1 for period in range(1, least + 1))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, bounds, texts = [], [0], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                runs = sorted(((start + begin, length, period) for begin, end in repeated_stretches(words, width, least)
                               for start, length, period in runs_of(words[begin:end], exponent, least)), key=lambda r: (r[0], r[2]))
                if runs:
                    change = np.zeros(len(words) + 1, np.int64)
                    start, length, period = np.array(runs).T
                    np.add.at(change, start + period, 1)
                    np.add.at(change, start + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                found += runs
                bounds.append(len(found))
                texts.append(b" ".join(words))
            fields = [pa.array(column, pa.int64()) for column in (zip(*found) if found else ((), (), ()))]
            runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUN)))
            yield pa.RecordBatch.from_arrays([batch.column(0), runs, pa.array(texts, pa.binary())], names=["doc_id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(find, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
            .withColumn("collapsed", F.col("collapsed").cast("string")))


def strongest_run(runs: F.Column) -> F.Column:
    """The run with the most periods, compared exactly; of equals the first. Null without runs."""
    return F.aggregate(runs, F.get(runs, 0), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
