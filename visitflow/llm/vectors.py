"""Near-duplicate embeddings by product quantisation.

Vectors of length one are filed in coarse lists by their nearest centroid, and
what is left of each is stored as one code for each part of the vector. A
query looks up its distance to every code once and adds up table entries for
every vector of a list; only pairs that could be close enough are compared
exactly.

No pair in reach is missed by the codes: each vector knows how far its code is
off, and that distance is allowed for. A vector searches every list whose
border is no farther than a close vector could lie beyond it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.components import grouped_by_row, local_roots
from visitflow.operators.components import connected_components
from visitflow.session import new_work_dir

# Vectors that the centroids and codes are fitted on. All vectors are indexed.
SAMPLE = 10_000
PARTS, CODES = 8, 256
# Rows of one list that are compared with those of another in one task.
TILE = 1024


class Codebook(NamedTuple):
    lists: np.ndarray       # centroids of the coarse lists
    parts: list[np.ndarray]     # per part of a vector: the columns it covers
    codes: list[np.ndarray]     # per part: the values of each code


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0)


def _centroids(x: np.ndarray, count: int, rng: np.random.Generator, passes: int = 8) -> np.ndarray:
    """Means of ``count`` groups of near rows."""
    means = x[rng.choice(len(x), min(count, len(x)), replace=False)]
    for _ in range(passes):
        group = _distances(x, means).argmin(1)
        size = np.bincount(group, minlength=len(means))
        total = np.zeros_like(means)
        np.add.at(total, group, x)
        means = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], means)
    return means


def fit_codebook(sample: np.ndarray, lists: int, seed: int = 3) -> Codebook:
    """Centroids of the lists, and codes of what is left of each part, from vectors of length one."""
    rng = np.random.default_rng(seed)
    means = _centroids(sample, lists, rng)
    rest = sample - means[_distances(sample, means).argmin(1)]
    parts = np.array_split(np.arange(sample.shape[1]), min(PARTS, sample.shape[1]))
    return Codebook(means, parts, [_centroids(rest[:, p], CODES, rng) for p in parts])


def unit_rows(column: pa.Array, size: int) -> np.ndarray:
    """The vectors in double precision, scaled to length one."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _linked(one: np.ndarray, other: np.ndarray, code: np.ndarray, off: np.ndarray, book: Codebook, home: int,
            least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with a cosine of at least ``least``; ``code`` and ``off`` belong to ``other``."""
    rest = one - book.lists[home]
    square = np.zeros((len(one), len(other)))
    for part, values, codes in zip(book.parts, book.codes, code.T, strict=True):
        square += _distances(rest[:, part], values)[:, codes]
    reach = math.sqrt(2 - 2 * least) + off + 1e-6
    left, right = np.nonzero(square <= reach * reach)
    near = [np.einsum("ij,ij->i", one[left[i:i + TILE * 16]], other[right[i:i + TILE * 16]]) >= least
            for i in range(0, len(left), TILE * 16)]
    near = np.concatenate(near) if near else np.empty(0, bool)
    return left[near], right[near]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """Groups of vectors of one label, linked by a cosine of at least ``least``.

    One row per vector: ``vec_id``, ``n_links`` (other vectors linked to it
    directly), ``component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (whether it is the first one of its group).

    Vectors that are null, empty, zero or hold null or non-finite components,
    and rows without a label link with nothing. Vectors of different lengths
    never link; each length is searched in turn. Rows that repeat an id are
    vectors of their own, of which one is kept; rows without an id are left
    out. Other columns are ignored, and an empty table gives an empty result.

    Equal vectors are one class, of which one is compared. Pairs are counted
    where they are found; only a tree of links leaves each task.
    """
    vectors = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
                             F.col(label_col).alias("label")).where("vec_id is not null")
    return grouped_by_row(vectors, "vec_id", lambda rows: _grouped(rows, least))


def _grouped(vectors: DataFrame, least: float) -> DataFrame:
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    usable = vectors.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    found = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")).limit(0)
    for size, count in usable.groupBy(F.size("vector")).count().collect():
        found = found.union(_linked_of_size(usable.where(F.size("vector") == size), size, count, least))
    return (vectors.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _linked_of_size(usable: DataFrame, size: int, count: int, least: float) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of usable vectors that all have ``size`` components."""
    spark = usable.sparkSession
    classes = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    path = new_work_dir(spark, "vectors")
    usable.join(classes, ["label", "vector"]).write.parquet(path)
    members = spark.read.parquet(path)
    firsts = members.where("vec_id = first").select("vec_id", "label", "vector", "copies")

    sample = firsts.select("vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow().column(0).combine_chunks()
    book = fit_codebook(unit_rows(sample, size), max(1, round(math.sqrt(count) / 8)))
    shared = spark.sparkContext.broadcast(book)
    distance = math.sqrt(2 - 2 * least)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = shared.value
        between = 2 * np.sqrt(_distances(book.lists, book.lists))
        for batch in batches:
            x = unit_rows(batch.column(2), size)
            away = _distances(x, book.lists)
            home = away.argmin(1)
            rest = x - book.lists[home]
            code = np.stack([_distances(rest[:, p], v).argmin(1) for p, v in zip(book.parts, book.codes, strict=True)], 1)
            error = rest - np.concatenate([v[c] for v, c in zip(book.codes, code.T, strict=True)], 1)
            near = away - away.min(1, keepdims=True) <= distance * between[home] + 1e-9
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), pa.array(home, pa.int32()),
                 pa.array([np.flatnonzero(n) for n in near], pa.list_(pa.int32())),
                 pa.array([r.tobytes() for r in code.astype(np.uint8)], pa.binary()),
                 pa.array(np.sqrt((error * error).sum(1))), pa.array([r.tobytes() for r in x], pa.binary())],
                names=["vec_id", "label", "copies", "list", "near", "code", "off", "unit"])

    kind = firsts.schema["label"].dataType.simpleString()
    path = new_work_dir(spark, "index")
    (firsts.select("vec_id", "label", "vector", "copies")
     .mapInArrow(index, f"vec_id long, label {kind}, copies long, list int, near array<int>, code binary, off double, unit binary")
     .write.parquet(path))
    filed = spark.read.parquet(path)

    # Long lists are dealt into tiles; each pair of tiles within reach is one group.
    tiles = (filed.groupBy("label", "list").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")))
    there = tiles.groupBy("label").agg(F.map_from_entries(F.collect_list(F.struct("list", "tiles"))).alias("tiles"))
    own = F.struct(F.col("list"), F.pmod(F.xxhash64("vec_id"), F.col("tiles")[F.col("list")]).cast("int").alias("tile"))
    targets = F.flatten(F.transform(F.filter("near", lambda c: F.map_contains_key("tiles", c)), lambda c: F.transform(
        F.sequence(F.lit(0), F.col("tiles")[c] - 1), lambda t: F.struct(c.alias("list"), t.alias("tile")))))
    dealt = (filed.join(there, "label").withColumn("own", own).withColumn("target", F.explode(targets))
             .select("label", F.least("own", "target").alias("low"), F.greatest("own", "target").alias("high"),
                     (F.col("own") > F.col("target")).alias("upper"), "vec_id", "copies", "code", "off", "unit"))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, copies = (rows[c].to_numpy() for c in ("vec_id", "copies"))
        units = np.frombuffer(b"".join(rows["unit"].to_pylist()), np.float64).reshape(-1, size)
        upper = rows["upper"].to_numpy()
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        order = np.argsort(ids)
        one, other = (order, order) if low == high else (order[~upper[order]], order[upper[order]])
        code = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        left, right = _linked(units[one], units[other], code[other], rows["off"].to_numpy()[other], shared.value, high["list"], least)
        left, right = one[left], other[right]
        if low == high:
            left, right = left[left != right], right[left != right]
            links = np.bincount(left, copies[right], len(ids))
        else:
            links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
        root = local_roots(len(ids), left, right)
        found = np.flatnonzero(links)
        return pa.table({"a": ids[found], "b": ids[root[found]], "links": links[found].astype(np.int64)})

    path = new_work_dir(spark, "links")
    dealt.groupBy("label", "low", "high").applyInArrow(compare, "a long, b long, links long").write.parquet(path)
    links = spark.read.parquet(path)
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "first")
    return (members.select("vec_id", "first", "copies").join(counts, "first", "left").join(groups, "first", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component_id", "first").alias("component_id")))
