"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles. One permutation scatters the
shingles over a ring; a second one, read from the place of a shingle onwards,
gives the values of that shingle under all shifts of the ring at once, so a
signature is one minimum over rows of a table. Bands of the signature find
candidates, and a link counts only after both whole shingle sets are compared.

Copies are linked first: documents of equal sets form one class, and only its
smallest id is compared further. Within a bucket every document is compared
with the bucket's smallest id. What remains apart after that is dealt into
tiles of bounded size; a task counts the shared shingles of all pairs of two
tiles at once and hands on a tree of the links it finds. A large group of near
copies therefore costs a few comparisons per document, and one of documents
that are alike but not linked never becomes a table of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.llm.components import grouped_by_row, local_roots
from visitflow.operators.components import connected_components
from visitflow.llm.workers import kept
from visitflow.session import new_work_dir

RING = 1 << 22
SHIFTS = 256
ROWS, BANDS = 5, 28     # a pair at similarity 0.8 shares a band with probability 0.99998
SKETCH_WORDS = SHIFTS // 64
# Bits of 256 in which sketches may differ: 26 are expected at similarity 0.8, with a deviation of 5.
SKETCH_BITS_APART = 56
# Documents, and shingles of documents, in one side of a comparison.
TILE_DOCS, TILE_SHINGLES = 512, 250_000
_BLOCK = 1 << 20

SIGNATURES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_high", T.LongType()),
    T.StructField("set_low", T.LongType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
    T.StructField("sketch", T.ArrayType(T.LongType())),
])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, and powers of an odd base and of its inverse modulo 2**64."""
    return kept("minhash", _make_tables)[:3]


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and the shifted one continued past its end for all shifts."""
    return kept("minhash", _make_tables)[3:]


def _make_tables() -> tuple[np.ndarray, ...]:
    base = 0x9E3779B97F4A7C15
    up, down = np.full(_BLOCK, base, np.uint64), np.full(_BLOCK, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    rng = np.random.default_rng(20)
    scatter, ring = rng.permutation(RING).astype(np.uint32), rng.permutation(RING).astype(np.uint32)
    return values, *powers, scatter, np.lib.stride_tricks.sliding_window_view(np.concatenate([ring, ring[:SHIFTS - 1]]), SHIFTS)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not words:
        return np.empty(0, np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    if ends[-1] > _BLOCK:
        if len(words) == 1:
            return np.frombuffer(blake2b(words[0], digest_size=8).digest(), np.uint64)
        half = len(words) // 2
        return np.concatenate([word_hashes(words[:half]), word_hashes(words[half:])])
    values, up, down = _powers()
    codes = values[np.frombuffer(b"".join(words), np.uint8)]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up[:len(codes)], dtype=np.uint64)])
    return mix((total[ends] - total[ends - lengths]) * down[ends - lengths])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one shingle."""
    hashes = word_hashes((text or "").encode().lower().split())
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    shingles = np.full(count, size, np.uint64)
    for i in range(size):
        shingles = mix(shingles * np.uint64(0x2545F4914F6CDD1D) + hashes[i:i + count])
    return np.unique(shingles)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One minimum for each shift of the ring."""
    scatter, ring = _permutations()
    places = scatter[(shingles >> np.uint64(40)).astype(np.int64) % RING]
    return np.min([ring[places[i:i + 4096]].min(axis=0) for i in range(0, len(places), 4096)], axis=0)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Set size, set fingerprint, band keys and bit sketch of each document."""
    band = np.arange(BANDS, dtype=np.uint64)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, bands, sketches = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                prints.append((np.add.reduce(shingles), np.add.reduce(mix(shingles))))
                if not len(shingles):
                    bands.append([])
                    sketches.append([])
                    continue
                values = signature(shingles)
                keys = band
                for column in values[:ROWS * BANDS].reshape(BANDS, ROWS).T:
                    keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + column)
                bands.append(keys.view(np.int64))
                sketches.append(np.packbits(mix(values.astype(np.uint64)) & np.uint64(1) > 0).view(np.int64))
            prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                 pa.array(bands, longs), pa.array(sketches, longs)], names=SIGNATURES.names)

    return docs.select("doc_id", "text").mapInArrow(compute, SIGNATURES)


def _close(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches of two rows allow the similarity."""
    apart = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_WORDS))
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return (small * 100 >= large * percent) & (apart <= SKETCH_BITS_APART)


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose whole shingle sets reach the similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            keep = []
            for texts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                known = {t: known[t] if t in known else shingle_set(t, words) for t in texts}
                one, other = (known[t] for t in texts)
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    texts = docs.select("doc_id", "text")
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


PAIR = ["bucket", "low", "high"]


def _possible_links(rows: pa.RecordBatch, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two tiles of a bucket, or of one, whose sizes and sketches allow a link between different groups."""
    ids, own, tile, size = (rows[c].to_numpy() for c in ("doc_id", "own", "tile", "n_shingles"))
    bucket, low, high = (rows[c][0].as_py() for c in PAIR)
    one, other = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
    a, b = size[one][:, None], size[other]
    possible = (own[one][:, None] != own[other]) & (np.minimum(a, b) * 100 >= np.maximum(a, b) * percent)
    left, right = np.nonzero(np.triu(possible, 1) if low == high else possible)
    left, right = one[left], other[right]
    sketch = rows["sketch"].flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
    near = np.bitwise_count(sketch[left] ^ sketch[right]).sum(1) <= SKETCH_BITS_APART
    left, right = left[near], right[near]
    # A pair is compared in the first bucket it shares.
    bands = rows["bands"].flatten().to_numpy().reshape(-1, BANDS)
    first = bands[left, (bands[left] == bands[right]).argmax(1)] == bucket
    return left[first], right[first]


def _links_of_tiles(rows: pa.RecordBatch, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A tree of the links between documents of two tiles of a bucket, or of one tile."""
    ids, size = rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy()
    left, right = _possible_links(rows, percent)
    if not len(left):
        return left, right

    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]]
    involved, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    known, codes = np.unique(np.concatenate([sets[i] for i in involved]), return_inverse=True)
    codes = np.split(codes, np.cumsum(size[involved])[:-1])
    own = np.zeros(len(known), bool)
    linked = np.zeros(len(left), bool)
    starts = np.flatnonzero(np.diff(left, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(left)]):
        mine = codes[place[start]]
        own[mine] = True
        others = [codes[p] for p in place[len(left) + start:len(left) + end]]
        both = np.add.reduceat(own[np.concatenate(others)], np.cumsum([0, *map(len, others[:-1])]), dtype=np.int64)
        linked[start:end] = 100 * both >= percent * (len(mine) + size[right[start:end]] - both)
        own[mine] = False
    roots = local_roots(len(ids), left[linked], right[linked])
    found = np.flatnonzero(roots != np.arange(len(roots)))
    return ids[found], ids[roots[found]]


def _by_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """All rows of each pair of tiles, from sorted batches; a list for each batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in PAIR], 1)
        starts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        groups = []
        for start, end in zip([0, *starts], [*starts, len(batch)]):
            part = batch.slice(start, end - start)
            if held and len(part) and any(held[0][c][0] != part[c][0] for c in PAIR):
                groups.append(pa.concat_batches(held))
                held = []
            if len(part):
                held.append(part)
        yield groups
    yield [pa.concat_batches(held)] if held else []


def links_within_buckets(placed: DataFrame, signed: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between documents of a bucket that belong to different groups (``own``) so far."""
    spark = docs.sparkSession

    def stored(df: DataFrame, purpose: str) -> DataFrame:
        path = new_work_dir(spark, purpose)
        df.write.parquet(path)
        return spark.read.parquet(path)

    tiles = F.ceil(F.greatest(F.count("*") / TILE_DOCS, F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("tiles")
    mixed = placed.groupBy("bucket").agg(F.min("own").alias("least"), F.max("own").alias("most"), tiles).where("least <> most")
    placed = stored(placed.join(mixed, "bucket").select("bucket", "doc_id", "own", "tiles"), "mixed")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _by_tiles(batches):
            for rows in groups:
                if len(rows) > 1 and len(found := np.unique(np.concatenate(_possible_links(rows, percent)))):
                    yield rows.take(pa.array(found))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _by_tiles(batches):
            for rows in groups:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in _links_of_tiles(rows, percent)], names=["a", "b"])

    # Sizes and sketches go first; whole sets only follow for documents that could have a link there.
    tile = F.pmod(F.xxhash64("doc_id"), "tiles").cast("int")
    dealt = (placed.withColumn("tile", tile).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("bucket", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"), "tile", "doc_id", "own")
             .join(signed.select("doc_id", "n_shingles", "sketch", "bands"), "doc_id"))
    # Rows of one pair of tiles lie together, so many small buckets share a task.
    together = lambda df: df.repartition(*PAIR).sortWithinPartitions(*PAIR, "doc_id")
    possible = stored(together(dealt).mapInArrow(candidates, dealt.schema), "possible")
    sets = (docs.join(possible.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "text")
            .mapInArrow(shingles, "doc_id long, shingles binary"))
    return together(possible.join(stored(sets, "sets"), "doc_id")).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of documents linked by ``100 * intersection >= percent * union`` of their shingle sets.

    One row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id reachable over links, its own included)
    and ``kept`` (whether it is the first one of its group). Words are runs of
    anything but ASCII white space, with A-Z in lower case.

    Rows that repeat an id are documents of their own, of which one is kept if
    they are linked; rows without an id are left out. A null text,
    or one without words, has an empty set and links with nothing. A text of
    fewer than ``words`` words is one shingle. Other columns are ignored, and
    an empty table gives an empty result. ``percent`` must be 80 or more, as
    bands and sketches would miss links of less similar documents.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more")
    docs = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .where("doc_id is not null"))
    return grouped_by_row(docs, "doc_id", lambda rows: _grouped(rows, words, percent))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    spark = docs.sparkSession
    path = new_work_dir(spark, "signatures")
    signatures(docs, words).write.parquet(path)
    signed = spark.read.parquet(path)

    same_set = ["n_shingles", "set_high", "set_low"]
    classes = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first"))
    copies = signed.join(classes, same_set).where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    path = new_work_dir(spark, "copies")
    copies.write.parquet(path)
    copies = spark.read.parquet(path)
    firsts = (signed.where("n_shingles > 0")
              .join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti"))
    traits = firsts.select("doc_id", "n_shingles", "sketch")

    def possible(pairs: DataFrame) -> DataFrame:
        return (pairs.distinct().join(traits.select(F.col("doc_id").alias("a"), F.struct("n_shingles", "sketch").alias("x")), "a")
                .join(traits.select(F.col("doc_id").alias("b"), F.struct("n_shingles", "sketch").alias("y")), "b")
                .where(_close("x", "y", percent)).select("a", "b"))

    # Each document against the smallest id of every bucket it is in.
    members = firsts.select(F.explode("bands").alias("bucket"), "doc_id")
    heads = members.groupBy("bucket").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    path = new_work_dir(spark, "buckets")
    members.join(heads.select("bucket", "head"), "bucket").write.parquet(path)
    members = spark.read.parquet(path)
    tried = possible(members.where("doc_id <> head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")))
    path = new_work_dir(spark, "links")
    confirmed(tried, docs, words, percent).write.parquet(path)
    links = spark.read.parquet(path)

    # Documents of a bucket that are still apart.
    found = connected_components(links)
    placed = (members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("bucket", "doc_id", F.coalesce("component_id", "doc_id").alias("own"))
              .join(firsts.select("doc_id", "n_shingles"), "doc_id"))
    late = links_within_buckets(placed, firsts, docs, words, percent)

    found = connected_components(copies.union(links).union(late))
    return (signed.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
