"""Quality rules on repetition within a text.

Rolling hashes of word sequences of several lengths show which sequences a
text holds again, and how many of its characters lie inside them. A text is
repetitive if sequences or lines that it holds often cover too much of it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sequences and lines count against a text when it holds them so often: a title repeated at the end is no fault.
OFTEN = 3
# The largest share of characters that repeated sequences of so many words may cover.
REPEATED_SEQUENCES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# The largest share of lines that may be repeated ones, and of characters in them.
REPEATED_LINES, REPEATED_LINE_CHARS = 0.30, 0.20
WINDOW = 3
SYMBOLS = b"#*$%&|<>"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Bytes of UTF-8 that begin a character.
_FIRST = np.arange(256) & 0xC0 != 0x80


def _covered(grams: np.ndarray, width: int, times: int) -> np.ndarray:
    """For each word whether it lies in a sequence that occurs at least ``times`` times."""
    order = np.argsort(grams, kind="stable")
    group = np.concatenate([[0], np.cumsum(grams[order[1:]] != grams[order[:-1]])])
    often = np.zeros(len(grams), np.int64)
    often[order] = np.bincount(group)[group] >= times
    change = np.zeros(len(grams) + width, np.int64)
    change[:len(grams)] += often
    change[width:] -= often
    return np.cumsum(change[:-1]) > 0


def _measure(text: bytes) -> tuple:
    """Words, their characters, symbols, repeated lines, repeated words, and the largest excess over a rule's limit."""
    codes = np.frombuffer(text, np.uint8)
    space = np.concatenate([[True], _SPACE[codes], [True]])
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    chars = np.concatenate([[0], np.cumsum(_FIRST[codes])])
    sizes = chars[ends] - chars[starts]
    total = int(sizes.sum())
    lines = Counter(line for line in text.split(b"\n") if line and not line.isspace())
    often = {line: count for line, count in lines.items() if count >= OFTEN}
    often_chars = sum(count * int(np.count_nonzero(_FIRST[np.frombuffer(b"".join(line.split()), np.uint8)])) for line, count in often.items())
    excess = max(sum(often.values()) / lines.total() / REPEATED_LINES, often_chars / total / REPEATED_LINE_CHARS) if often else 0.0

    hashes = np.fromiter(map(hash, text.split()), np.int64, len(starts)).view(np.uint64)
    repeated = 0
    grams = hashes
    for width in range(2, max(REPEATED_SEQUENCES) + 1):
        if len(hashes) < width:
            break
        grams = grams[:-1] * _BASE + hashes[width - 1:]
        if width == WINDOW:
            repeated = int(np.count_nonzero(_covered(grams, width, 2)))
            if not repeated:
                break   # then no longer sequence occurs twice
        elif width in REPEATED_SEQUENCES:
            share = int(sizes[_covered(grams, width, OFTEN)].sum()) / total
            excess = max(excess, share / REPEATED_SEQUENCES[width])
            if not share:
                break
    return len(starts), total, sum(map(text.count, map(bytes, zip(SYMBOLS)))), lines.total() - len(lines), repeated, excess


def measure_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much each text repeats itself, and whether that breaks a rule.

    One row per document: ``doc_id``, ``n_words``, ``word_chars`` (characters
    in words), ``n_symbols`` (characters of ``SYMBOLS``), ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words`` (words in
    sequences of ``WINDOW`` words that occur twice or more) and ``excess``, the
    largest share of the text in repeated lines or sequences, divided by the
    share that its rule allows: above 1 the text is repetitive.

    Words are runs of anything but ASCII white space. A null or empty text has
    zeros throughout. Repeated rows and null ids are kept as they are, other
    columns are ignored.
    """
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "excess"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_measure(text.as_py() or b"") for text in batch.column(1)]
            columns = [pa.array(column, pa.int64()) for column in list(zip(*rows))[:5]] if rows else [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array([r[5] for r in rows], pa.float64())], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(measure, f"doc_id {kind}, " + ", ".join(f"{name} long" for name in names[1:6]) + ", excess double"))
