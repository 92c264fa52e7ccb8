"""Components, near-duplicate documents and near-duplicate vectors against brute force."""

import math
import random
import re

import numpy as np
import pytest

from visitflow.llm import minhash, vectors
from visitflow.llm.minhash import near_duplicates
from visitflow.operators.components import connected_components


def reachable(nodes, links):
    """The smallest node reachable from each."""
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_components_of_random_graphs_paths_and_stars(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(2000, i) for i in range(1900, 1990)] + [(5, 5)]
    want = reachable({n for link in links for n in link}, links)
    got = connected_components(spark.createDataFrame(links + links[:9] + [(None, 3)], "a long, b long")).collect()
    assert {r.node: r.component_id for r in got} == {n: c for n, c in want.items() if n != c}
    assert len(got) == len({r.node for r in got})


def edited(words, changes, rng):
    words = list(words)
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"new{rng.randrange(10**6)}"
    return words


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(11)
    text = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    rows = [None, "", " \n", "one", "One", "one two", "ONE two\tthree", "É b c d e", "é b c d e"]
    for size in (40, 200, 900):
        base = text(size)
        # A shared passage, light edits around the limit, copies, and a chain of growing edits.
        rows += [" ".join(edited(base, c, rng)) for c in range(size // 20) for _ in range(4)] + [" ".join(base).upper()] * 3
        for _ in range(8):
            base = edited(base, max(1, size // 60), rng)
            rows.append(" ".join(base))
        rows += [" ".join(text(size // 3) + base[:size // 2]) for _ in range(6)]
    docs = [(i * 3, t, "x", i) for i, t in enumerate(rows)]
    rng.shuffle(docs)
    for size in (4, 5):
        sets = {d[0]: shingles(d[1], size) for d in docs}
        links = [(a, b) for a in sets for b in sets
                 if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        want = reachable(sets, links)
        frame = spark.createDataFrame([*docs, (None, "one", "x", 1)], "doc_id long, text string, bands string, n_shingles int")
        got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(frame, size).collect()}
        assert got == {d: (len(s), want[d], want[d] == d) for d, s in sets.items()}


def test_alike_documents_that_are_not_linked(spark, monkeypatch):
    """A large bucket, in many tiles, of documents about 0.7 similar with a few links among them."""
    monkeypatch.setattr(minhash, "TILE_DOCS", 20)
    rng = random.Random(12)
    base = [f"w{i}" for i in range(120)]
    rows = [edited(base, 5, rng) for _ in range(150)]
    rows += [edited(r, 1, rng) for r in rows[:30]]
    docs = [(i, " ".join(r)) for i, r in enumerate(rows)]
    sets = {i: shingles(t, 5) for i, t in docs}
    want = reachable(sets, [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])])
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == want and len({*want.values()}) > 20


def test_repeated_ids_are_rows_of_their_own(spark):
    docs = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (5, "A b c"), (7, "other"), (9, None), (9, None)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == [
        (5, 1, 5, True), (7, 1, 5, False), (7, 1, 5, False), (7, 1, 7, True), (9, 0, 9, True), (9, 0, 9, True)]
    rows = spark.createDataFrame([(3, [1.0, 2.0], 1), (3, [1.0, 2.0], 1), (4, [2.0, 4.0], 1), (8, [1.0, 2.0, 3.0], 1), (9, [1.0, 2.0, 3.0], 1)],
                                 "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, vectors.near_duplicate_vectors(rows).collect())) == [
        (3, 2, 3, False), (3, 2, 3, True), (4, 2, 3, False), (8, 1, 8, True), (9, 1, 8, False)]


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_similarities_that_bands_would_miss_are_refused(spark):
    with pytest.raises(ValueError, match="80 or more"):
        near_duplicates(spark.createDataFrame([], "doc_id long, text string"), percent=79)


def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 40)
    rng = np.random.default_rng(4)
    rows = []
    for label in (1, 2, None):
        x = rng.normal(size=(150, 24))
        near = x[0] + rng.normal(size=(120, 24)) * 0.12 * np.linalg.norm(x[0]) / math.sqrt(24)  # a large group of near copies
        pairs = x[1:40] * rng.uniform(0.1, 9, (39, 1)) + rng.normal(size=(39, 24)) * 0.1
        rows += [(v.tolist(), label) for v in np.concatenate([x, near, pairs, x[:5], x[:5]])]
    bad = [None, [], [0.0] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [None] + [1.0] * 23]
    rows += [(v, 1) for v in bad + bad]
    frame = spark.createDataFrame([(i, v, n, "x") for i, (v, n) in enumerate(rows)],
                                  "vec_id long, embedding array<float>, label int, copies string")
    good = {i: np.array(v, np.float32).astype(float) for i, (v, n) in enumerate(rows) if n and v not in bad}
    links = []
    for label in (1, 2):
        ids = [i for i in good if rows[i][1] == label]
        x = np.stack([good[i] / np.linalg.norm(good[i]) for i in ids])
        links += [(ids[a], ids[b]) for a, b in np.argwhere(np.triu(x @ x.T >= 0.98, 1))]
    want = reachable(range(len(rows)), links)
    count = np.bincount(np.array(links).ravel(), minlength=len(rows))
    got = {r.vec_id: tuple(r)[1:] for r in vectors.near_duplicate_vectors(frame).collect()}
    assert got == {i: (count[i], want[i], want[i] == i) for i in range(len(rows))}


def test_links_across_lists_of_a_group_that_varies_in_few_directions(spark):
    rng = np.random.default_rng(7)
    size, count = 256, 1500
    axes = np.linalg.qr(rng.normal(size=(size, 3)))[0].T
    x = (axes[0] + rng.uniform(-0.4, 0.4, (count, 2)) @ axes[1:]).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    got = {r.vec_id: r.n_links for r in vectors.near_duplicate_vectors(frame).collect()}
    assert got == dict(enumerate(linked.sum(1) - 1))


def test_no_usable_vectors(spark):
    kind = "vec_id long, embedding array<float>, label int"
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], kind)).collect() == []
    rows = vectors.near_duplicate_vectors(spark.createDataFrame([(3, None, 1), (4, [1.0], None)], kind)).collect()
    assert sorted(map(tuple, rows)) == [(3, 0, 3, True), (4, 0, 4, True)]
