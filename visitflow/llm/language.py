"""Language identification by rank-order profiles.

A language is described by its most frequent letter sequences of one to three
letters, most frequent first. A text gets the language whose profile its own
ranking differs from least, summed over how far each sequence is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.workers import kept

UNKNOWN = "und"
PROFILE = 300
# Distinct counts a task gathers before it hands them on.
_PENDING = 500_000


def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return kept("letters", lambda: np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences of one to three letters and their counts.

    A sequence is packed into one number, 21 bits for a letter; a zero stands
    for a word's edge. Letters are compared in lower case.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]]).astype(np.int64)
    inside = codes > 0
    codes = codes[inside | np.concatenate([[True], inside[:-1]])]
    one = codes[codes > 0]
    two = codes[:-1] << 21 | codes[1:]
    three = (two[:-1] << 21 | codes[2:])[codes[1:-1] > 0]
    return np.unique(np.concatenate([one, two, three]), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``PROFILE`` most frequent sequences, most frequent first, ties by number."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


def learn_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """The profile of each language, from the counts over all given texts.

    Rows without a language or text are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[str, list] = {}
        size = 0

        def merged() -> Iterator[pa.RecordBatch]:
            for lang, parts in pending.items():
                grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                total = np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(total)],
                                                 names=["lang", "gram", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = gram_counts(text.as_py())
                pending.setdefault(lang, []).append(part)
                size += len(part[0])
                if size > _PENDING:
                    yield from merged()
                    pending, size = {}, 0
        yield from merged()

    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= PROFILE).orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams) for lang, grams in profiles.items()}


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The closest profile of each text: ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` runs from 0 (nothing in common with any profile) to 1 (the same
    ranking). A null text, or one without a letter, is ``und`` with score 0,
    and so is every text if there is no profile; equal distances go to the
    first language by name. Repeated rows and null ids are kept as they are,
    other columns are ignored.
    """
    names = sorted(profiles)
    order = {name: np.argsort(profiles[name]) for name in names}

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for text in batch.column(1):
                own = most_frequent(*gram_counts(text.as_py()))
                own = own[own > 0]
                best, least = UNKNOWN, PROFILE * len(own)
                for name in names if len(own) else []:
                    sorted_grams = profiles[name][order[name]]
                    at = np.minimum(np.searchsorted(sorted_grams, own), len(sorted_grams) - 1)
                    moved = np.abs(order[name][at] - np.arange(len(own)))
                    distance = int(np.where(sorted_grams[at] == own, moved, PROFILE).sum())
                    if distance < least or best == UNKNOWN:
                        best, least = name, distance
                found.append(best)
                scores.append(1 - least / (PROFILE * len(own)) if len(own) else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double"))
