"""What each corpus query returns, column by column, against plain versions over small tables that the tests make up."""

import hashlib
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from visitflow.llm import queries
from visitflow.llm.tokens import read_tokenizer

WORDS = {"en": "the of and house water green children morning thing which", "de": "der und nicht schule wasser grün kinder morgen ding welche"}
# Numbers and addresses made up for the tests.
PRIVATE = ["mail a.b@example.org, or x@y.z.", "from 10.0.0.255 and 300.1.1.1 to 1.2.3.4.5", "pay 4111 1111 1111 1111 or 4111 1111 1111 1112",
           "+49 (30) 1234-5678 or +1 23", "é😀 +4930123456789 c@d.ee 9.9.9.9", "@ + 1.2.3 ++49", "4111-1111-1111-1111@example.com"]
PASSAGE = "One passage of ten words that only the benchmark should hold"
ITEMS = [(3, PASSAGE + " and its end"), (20, PASSAGE), (4, "short item"), (5, None), (6, "12 + 3"), (7, "never seen before in any of these documents at all")]


def texts():
    rng = random.Random(31)
    own = [None, "", " \n", "...", "short ITEM!", f"x {PASSAGE.upper()}, and more", f"{PASSAGE} and its end; {PASSAGE}", *PRIVATE]
    for i in range(90):
        own.append(" ".join(rng.choice(WORDS["en" if i % 2 else "de"].split()) for _ in range(rng.randint(5, 90))))
    return own + own[20:30] + [own[40] + " end", "a b a b a b # $\na b\na b"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    docs = [(7 * i + 1, t, (None if i % 9 == 0 else "en" if i % 2 else "de"), f"s{i % 3}", len(t or "")) for i, t in enumerate(texts())]
    write = lambda name, rows, kind: spark.createDataFrame(rows, kind).write.parquet(f"{path}/{name}.parquet")
    write("documents", docs, "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(d[0], i % 2, 0) for i, d in enumerate(docs)], "doc_id long, quality int, toxic int")
    write("benchmark", ITEMS, "item_id long, text string")
    write("pages", [(1, "u", f"<nav>no</nav><article><p>{'é😀 ' * 90}</p></article>"), (2, None, None)], "page_id long, url string, html string")
    write("embeddings", [(i, [math.cos(i / 9), math.sin(i / 9)], 1) for i in range(12)] + [(50, None, 1), (51, [1.0, 0.0], None)],
          "vec_id long, embedding array<float>, label int")
    return str(path), {d[0]: d[1] for d in docs}


def rows(query, spark, tables):
    """The rows of a query, after a check that each document has one."""
    got = query(spark, tables[0]).collect()
    assert sorted(r.doc_id for r in got) == sorted(tables[1])
    return got


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def test_quality_columns(spark, tables):
    for r in rows(queries.document_quality, spark, tables):
        assert r.held_out == (fold(r.doc_id, 5) == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def test_language_columns(spark, tables):
    for r in rows(queries.document_language, spark, tables):
        letters = any(c.isalpha() for c in tables[1][r.doc_id] or "")
        assert r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1
        assert r.lang_pred in WORDS if letters else r.lang_pred == "und"


def test_main_text_columns(spark, tables):
    text = ("é😀 " * 90).strip()
    assert sorted(map(tuple, queries.page_main_text(spark, tables[0]).select("page_id", "url", "text", "n_chars").collect())) == [
        (1, "u", text, len(text)), (2, None, "", 0)]


def test_linked_embedding_columns(spark, tables):
    # Neighbours are 1/9 apart, with a cosine above 0.99; those two apart have one of 0.975.
    want = [(i, 1 + (0 < i < 11), 0, i == 0) for i in range(12)] + [(50, 0, 50, True), (51, 0, 51, True)]
    assert sorted(map(tuple, queries.linked_embeddings(spark, tables[0]).select("vec_id", "n_links", "component_id", "kept").collect())) == want


def test_near_duplicate_columns(spark, tables):
    sets = {}
    for doc, text in tables[1].items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            near = [group[b] for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
            group[a] = min([group[a], *near])
    got = rows(queries.near_duplicate_documents, spark, tables)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(d, len(s), group[d], group[d] == d) for d, s in sets.items()}


def plain_personal(text):
    luhn = lambda digits: sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return [(kind, m.start(), m.end()) for kind, (form, valid) in kinds.items() for m in re.finditer(form, text) if valid(m)]


def test_personal_data_columns(spark, tables):
    seen = set()
    for r in rows(queries.personal_data, spark, tables):
        found = plain_personal(tables[1][r.doc_id] or "")
        seen.update(kind for kind, _, _ in found)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == kind for s in found) for kind in ("email", "ip", "card", "phone"))
        spans = [":".join(map(str, s)) for s in sorted(found, key=lambda s: (s[1], ("email", "ip", "card", "phone").index(s[0])))]
        assert r.base_sha256 == sha256(spans) and set(spans) <= set(r.spans.split(",")), tables[1][r.doc_id]
    assert seen == {"email", "ip", "card", "phone"}


def plain_ids(name, tables, end):
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    return {d: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for d, t in tables[1].items()}


def test_packed_sequence_columns(spark, tables):
    want = plain_ids("byte_bpe_50k.json", tables, 0)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, tables[0]).collect():
        assert r.doc_tokens == len(want[r.doc_id]) and r.ids_crc32 == zlib.crc32(want[r.doc_id][r.start:r.start + r.length])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == want.keys()
    sizes = {**{("doc", d): len(ids) for d, ids in want.items()}, **{("sequence", s): sum(n for _, n in own) for s, own in sequences.items()}}
    for (kind, key), size in sizes.items():
        own = sorted((pieces if kind == "doc" else sequences)[key])
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) == size
        assert kind == "doc" or size <= 1024


def test_bit_packed_token_columns(spark, tables):
    at, want = 0, []
    for doc, ids in sorted(plain_ids("word_bpe_49k.json", tables, 1).items()):
        want.append((doc, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    assert sorted((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in rows(queries.bit_packed_tokens, spark, tables)) == want


def test_benchmark_overlap_columns(spark, tables):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for item, text in ITEMS:
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(item))
    dirty = 0
    for r in rows(queries.benchmark_overlap, spark, tables):
        words, hit, items = split(tables[1][r.doc_id]), set(), set()
        for window, own in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    items |= own
        dirty += bool(hit)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(items), sha256(sorted(items)), bool(hit))
    assert dirty == 3


def test_repetition_columns(spark, tables):
    for r in rows(queries.text_repetition, spark, tables):
        assert r.n_words == len(re.findall(r"[^\x20\x09-\x0D]+", tables[1][r.doc_id] or ""))
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept)


def test_divergence_covers_every_group(spark, tables):
    got = queries.source_divergence(spark, tables[0]).collect()
    pairs = {(r.lang, r.source, r.item) for r in got if r.part == "pair"}
    assert pairs == {(lang, a, b) for lang, own in {"": ["s0"], "en": ["s0", "s1", "s2"], "de": ["s0", "s1", "s2"]}.items() for a in own for b in own if a != b}
    assert all(r.rank <= 200 and r.value >= 0 for r in got if r.part == "term")
