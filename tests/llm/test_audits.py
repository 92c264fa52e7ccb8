"""Periodic runs, repetition rules and source divergence against plain versions, on texts that the tests make up."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from visitflow.llm import divergence, periodic, repetition

SCHEMA = "doc_id long, text string, lang string, source string, runs int"


def plain_runs(words, exponent, least):
    found = []
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            if len(stretch) >= max(least, exponent * period) and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, len(stretch), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize(("exponent", "least"), [(4, 6), (2, 1), (3, 2)])
def test_periodic_runs_match_brute_force(spark, exponent, least):
    rng = random.Random(11)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x " + "a b " * 4 + "a", "É é " * 9000]
    for _ in range(300):
        own = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 40))]
        at, period = rng.randrange(len(own)), rng.randint(1, 7)
        texts.append("\t".join(own[:at] + (own[at:at + period] * 40)[:rng.randint(0, 40)] + own[at:]))
    docs = spark.createDataFrame([*((i, t, "en", "x", 1) for i, t in enumerate(texts)), (None, "a " * 9, None, None, None)], SCHEMA)
    got = periodic.find_runs(docs, exponent, least).withColumn("best", periodic.strongest_run(F.col("runs"))).collect()
    assert len(got) == len(texts) + 1 and [tuple(r) for r in got[-1].runs] == [(0, 9, 1)]
    for row in got[:-1]:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = plain_runs(words, exponent, least) if len(words) < 1000 else [(0, len(words), 2)]
        assert [tuple(r) for r in row.runs] == runs, texts[row.doc_id]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (row.best and tuple(row.best)) == best
    assert periodic.find_runs(docs.limit(0)).collect() == []


def plain_repetition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = Counter(line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines.total() - len(lines), len(repeated)


def test_repetition_matches_plain_counts(spark):
    rng = random.Random(12)
    texts = [None, "", "\n \n", "one", "ñ|ñ ñ|ñ ñ|ñ ñ|ñ", "a b\na b\na b \n\na b"]
    texts += ["".join(rng.choice(["a", "b", "é😀", "#", " ", " ", "\n", "\r", " "]) for _ in range(rng.randint(1, 120))) for _ in range(300)]
    fresh = lambda n: " ".join(f"w{rng.randrange(10 ** 9)}" for _ in range(n))
    line, passage = fresh(9), fresh(12)
    clean = [fresh(400), f"{line}\n{fresh(60)}\n{line}", fresh(20_000)]
    looped = ["\n".join(f"{line}\n{fresh(12)}" for _ in range(9)), " ".join(f"{fresh(9)} {passage}" for _ in range(6))]
    texts += clean + looped
    docs = spark.createDataFrame([(i, t, "en", "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = repetition.measure_repetition(docs).collect()
    assert [tuple(r)[:6] for r in got] == [(i, *plain_repetition(t)) for i, t in enumerate(texts)]
    assert [r.excess > 1 for r in got[-5:]] == [False] * 3 + [True] * 2
    assert repetition.measure_repetition(docs.limit(0)).collect() == []


def plain_audit(rows, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(uses):
            total = sum(uses[t] for t in kept)
            return {t: 1 + 10 ** 9 * (uses[t] + 1) // (total + len(kept)) for t in kept}

        own = {source: shares(uses) for (group, source), uses in counts.items() if group == lang}
        whole = shares(sum((uses for (group, _), uses in counts.items() if group == lang), Counter()))
        apart = lambda p, q: (p - q) ** 2 // q
        for source, p in own.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), other) for other, q in own.items() if other != source]
            terms = [(-apart(p[t], whole[t]), t) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, values in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                found += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(found)


@pytest.mark.parametrize(("sources", "terms"), [(32, 20_000), (2, 7)])
def test_divergence_matches_plain_version_for_any_blocks(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", sources)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", terms)
    rng = random.Random(13)
    words = [f"{a}{b}" for a in "aBcÉ" for b in "xyzñ字"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "fr", None]), f"s{rng.randrange(7)}", 1) for i in range(150)]
    rows += [(1, None, "en", None, None), (1, "12 !", "en", "empty", 1), (None, "alone", "de", "one", 1), (2, "rare", "it", "a", 1), (2, "rare", "it", "b", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, divergence.audit_sources(docs, top_terms=5).collect())) == plain_audit(rows, 5)
    assert divergence.audit_sources(docs.limit(0)).collect() == []
