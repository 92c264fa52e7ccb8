"""A text quality classifier from subword embeddings.

A word is the mean of learned vectors, one for the word and one for each of
its character sequences, found by hashing. A document is the mean of its
words, and a softmax layer turns it into class probabilities. Both are fitted
by plain stochastic gradient descent on a bounded sample of labelled texts.

Since everything before the softmax is a mean, a fitted model needs only one
number for each vector, and scoring a word already seen is a table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.minhash import mix, word_hashes

BUCKETS = 1 << 18
GRAMS = (1, 2, 3, 4)
# A word that repeats the one before it counts as this bucket too.
AGAIN = 0
WORD_CACHE = 400_000


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its character sequences, and where each word's begin."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(lengths)
    text = np.frombuffer(b"".join(b"<" + w + b">" for w in words), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    buckets, owners = [word_hashes(words)], [np.arange(len(words))]
    grams = np.zeros(len(text), np.uint64)
    for size in range(1, max(GRAMS) + 1):
        grams = mix(grams[:len(text) - size + 1] * np.uint64(0x2545F4914F6CDD1D) + text[size - 1:] + np.uint64(1))
        if size in GRAMS and len(grams):
            inside = np.arange(len(grams)) + size <= ends[owner[:len(grams)]]
            buckets.append(grams[inside])
            owners.append(owner[:len(grams)][inside])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    features = (np.concatenate(buckets)[order] >> np.uint64(20)).astype(np.int64) % (BUCKETS - 1) + 1
    return features, np.searchsorted(owners[order], np.arange(len(words)))


def _document(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and the weight of each in its mean."""
    words = (text or "").encode().split()
    if not words:
        return np.empty(0, np.int64), np.empty(0)
    numbers: dict[bytes, int] = {}
    place = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    features, starts = word_features(list(numbers))
    sizes = np.diff(np.append(starts, len(features)))
    weight = np.repeat(np.bincount(place) / sizes, sizes)
    total = np.bincount(np.append(features, AGAIN), np.append(weight, (place[1:] == place[:-1]).sum()))
    buckets = np.flatnonzero(total)
    return buckets, total[buckets] / len(words)


def fit(texts: list[str | None], labels: list[int], size: int = 8, epochs: int = 4, rate: float = 2.0,
        seed: int = 7) -> tuple[np.ndarray, float]:
    """Train on texts with labels 0 and 1; the score of each bucket and the bias, as log odds of label 1."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    documents = [_document(t) for t in texts]
    steps, done = epochs * len(texts), 0
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            buckets, weights = documents[i]
            weights = weights.astype(np.float32)
            hidden = weights @ vectors[buckets]
            out = np.exp((logits := hidden @ layer + bias) - logits.max())
            error = out / out.sum()
            error[labels[i]] -= 1
            step = np.float32(rate * (1 - done / steps))
            vectors[buckets] -= step * np.outer(weights, layer @ error)
            layer -= step * np.outer(hidden, error)
            bias -= np.float32(0.1) * step * error
            done += 1
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str = "doc_id",
                    text_col: str = "text") -> tuple[list[str | None], list[int]]:
    """Texts and labels of at most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("key"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(rows))
    found = (docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "key")
             .select("key", "text", "label").toPandas().sort_values("key"))
    return found["text"].where(found["text"].notna(), None).tolist(), found["label"].tolist()


class _Scores(dict):
    """The score of each word seen, and the words still to be scored."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def __init__(self):
        super().__init__()
        self.fresh: list[bytes] = []
        self.values = np.empty(0)

    def settle(self, buckets: np.ndarray) -> None:
        if self.fresh:
            features, starts = word_features(self.fresh)
            sizes = np.diff(np.append(starts, len(features)))
            self.values = np.concatenate([self.values, np.add.reduceat(buckets[features], starts) / sizes])
            self.fresh = []


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The probability of label 1 for each whole text: ``doc_id`` and ``score``.

    A null or empty text gets the probability that the bias alone gives.
    Repeated rows and null ids are kept as they are, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers, whatever the corpus

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, bias = shared.value
        known = _Scores()
        for batch in batches:
            odds = np.full(batch.num_rows, bias)
            for at in range(0, batch.num_rows, 512):
                if len(known) > WORD_CACHE:
                    known = _Scores()
                places = []
                for text in batch.column(1).slice(at, 512).to_pylist():
                    words = (text or "").encode().split()
                    places.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
                known.settle(buckets)
                for i, place in enumerate(places, at):
                    if len(place):
                        again = (place[1:] == place[:-1]).sum() * buckets[AGAIN]
                        odds[i] += (known.values[place].sum() + again) / len(place)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-odds)))], names=["doc_id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(score, f"doc_id {kind}, score double"))
