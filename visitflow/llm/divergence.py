"""How far the word use of corpus sources diverges, audited by cube partitioning.

Every pair of sources of a language is compared over every term. That work is
a cube of sources, sources and terms, cut into cells of a block of sources,
another one and a block of terms. Each task owns one cell: it gets the slices
of term counts that its two source blocks have in its term block, and sums
the divergence of all its pairs over these terms. The partial sums of a pair
are then added up along the term axis.

A slice is copied to as many cells as there are source blocks, and a cell has
a fixed size, so memory is bounded and more data only makes more cells.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.ranking import top_k_per_group
from visitflow.session import new_work_dir

# Documents of a language that a term must occur in.
TERM_DOCUMENTS = 3
# Shares are counted in billionths.
SCALE = 1_000_000_000
# About how many sources and terms a cell has on each of its axes.
BLOCK_SOURCES, BLOCK_TERMS = 32, 20_000
# Distinct counts a task gathers before it hands them on.
_PENDING = 500_000
# ASCII letters in lower case and all other characters stay, the rest separates terms.
_TERM_BYTES = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n`` and in how many ``documents`` the term is; each group also has a row of an empty term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0

        def merged() -> Iterator[pa.RecordBatch]:
            for (lang, source), (uses, documents) in total.items():
                terms = [b"", *uses]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms, pa.binary()),
                     pa.array([0, *uses.values()], pa.int64()), pa.array([0, *map(documents.__getitem__, uses)], pa.int64())],
                    names=["lang", "source", "term", "n", "documents"])

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                own = Counter(text.as_py().translate(_TERM_BYTES).split())
                uses, documents = total.setdefault((lang, source), (Counter(), Counter()))
                size -= len(uses)
                uses.update(own)
                documents.update(own.keys())
                size += len(uses)
                if size > _PENDING:
                    yield from merged()
                    total, size = {}, 0
        yield from merged()

    found = (docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
             .withColumn("text", F.col("text").cast("binary"))
             .mapInArrow(count, "lang string, source string, term binary, n long, documents long"))
    return found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(n: str, total: str, terms: str) -> F.Column:
    """``1 + floor(SCALE * (n + 1) / (total + terms))``, exact at any size."""
    return F.expr(f"1 + (cast({SCALE} as decimal(20,0)) * (cast({n} as decimal(18,0)) + 1)) div cast({total} + {terms} as decimal(20,0))")


def _cell(key: tuple, table: pa.Table) -> pa.Table:
    """Partial sums ``(p - q)^2 / q`` over the terms of one cell, for every pair of its sources."""
    row, column = key[1].as_py(), key[2].as_py()
    terms = table["term_id"].to_numpy()
    fill = terms < 0    # one row for each source, with the share of the terms it lacks
    ids, blocks, shares = (table[c].to_numpy() for c in ("source_id", "block", "share"))
    sources = ids[fill]
    order = np.argsort(sources)
    known, at = np.unique(terms[~fill], return_inverse=True)
    table = np.repeat(shares[fill][order][:, None], len(known), axis=1)
    table[np.searchsorted(sources[order], ids[~fill]), at] = shares[~fill]
    sources, blocks = sources[order], blocks[fill][order]
    found = []
    for p, (source, block) in enumerate(zip(sources, blocks)):
        others = np.flatnonzero((blocks == (row + column - block)) & (sources != source))
        for q in others:
            apart = table[p] - table[q]
            found.append((source, sources[q], int((apart * apart // table[q]).sum()), len(known)))
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * 4)], names=["source_id", "other_id", "part", "terms"])


def audit_sources(docs: DataFrame, term_documents: int = TERM_DOCUMENTS, top_terms: int = 200) -> DataFrame:
    """How far each source of a language is from the others, and the terms it overuses.

    A source's share of a term is ``p = 1 + floor(10^9 (n + 1) / (N + V))``,
    with its ``n`` uses of the term, its ``N`` uses of all terms, and the ``V``
    terms found in at least ``term_documents`` documents of the language. Its
    divergence from a share ``q`` is ``floor((p - q)^2 / q)``.

    Rows of part ``pair`` hold the divergence from each other source of the
    language, summed over all terms; rows of part ``term`` the ``top_terms``
    terms that the source uses more than the whole language does, with the
    divergence from it. Columns: ``lang, source, part, item, value, rank``, by
    falling value and then item.

    ``docs`` has ``lang, source, text``; nulls count as empty texts, other
    columns are ignored, and repeated rows count each time. Terms are runs of
    ASCII letters, in lower case, and of characters beyond ASCII. A source
    without terms is compared too. A language with one source has no pairs, and
    without terms all divergences are 0.
    """
    counts = _stored(term_counts(docs), "term-counts")
    kept = _stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
                   .where(F.col("documents") >= term_documents).select("lang", "term", "lang_n").withColumn("term_id", F.monotonically_increasing_id()),
                   "terms")
    uses = _stored(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "term_id", "n", "lang_n"), "term-uses")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = counts.groupBy("lang", "source").agg(F.lit(1)).select("lang", "source")
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).cast("int").alias("blocks"))
    groups = _stored(
        groups.join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").join(sizes, "lang").na.fill(0, ["total", "terms", "lang_total"])
        .withColumns({"source_id": F.monotonically_increasing_id(), "block": F.pmod(F.xxhash64("source"), "blocks").cast("int"),
                      "term_blocks": F.ceil(F.col("terms") / BLOCK_TERMS).cast("int")}), "sources")

    # The slices of each source, with one row more in each term block for the terms that it lacks.
    about = groups.where("terms > 0")
    used = uses.join(about, ["lang", "source"]).withColumn("term_block", F.pmod(F.xxhash64("term_id"), "term_blocks").cast("int"))
    lacked = about.select("*", F.lit(-1).cast("long").alias("term_id"), F.lit(0).cast("long").alias("n"), F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("term_block"))
    columns = ["lang", "source_id", "block", "blocks", "term_block", "term_id", _share("n", "total", "terms").alias("share")]
    slices = used.select(*columns).union(lacked.select(*columns))
    cells = (slices.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("lang", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "term_block", "source_id", "block", "term_id", "share"))
    parts = cells.groupBy("lang", "row", "column", "term_block").applyInArrow(_cell, "source_id long, other_id long, part long, terms long")
    sums = parts.groupBy("source_id", "other_id").agg(F.sum("part").alias("part"), F.sum("terms").alias("seen"))

    # Terms that neither block of a cell uses are in no slice; each adds the same.
    one = groups.select("lang", "source", "source_id", "terms", F.when(F.col("terms") > 0, _share("0", "total", "terms")).alias("p"))
    other = one.select("lang", F.col("source").alias("item"), F.col("source_id").alias("other_id"), F.col("p").alias("q"))
    pairs = (one.join(other, "lang").where("source_id <> other_id").join(sums, ["source_id", "other_id"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce(F.expr("part + (terms - seen) * (((p - q) * (p - q)) div q)"), F.lit(0)).cast("long").alias("value")))
    order = [F.desc("value"), F.asc("item")]
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))

    p, q = _share("n", "total", "terms"), _share("lang_n", "lang_total", "terms")
    over = (uses.join(about.select("lang", "source", "total", "terms", "lang_total"), ["lang", "source"]).where("n > 0")
            .withColumns({"p": p, "q": q}).where("p > q")
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div q").alias("value")))
    terms = top_k_per_group(over, ["lang", "source"], order, top_terms, ["item"])
    return pairs.unionByName(terms)
