"""Token ids, packed sequences and token files against plain encoding."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from visitflow.llm import packing, tokenfile
from visitflow.llm.tokens import CachedEncoder, read_tokenizer

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]
# Made up to hold white space, marks and special strings in awkward places.
TEXTS = [None, "", " ", "a", "The cat, the cat; THE CAT!", "a  b\n\n c .,x's! it's. ", "  x", "x ", "½, ٣.٤ 中文。 é! ́a",
         "<|endoftext|> a<|endoftext|>|, b", "\0 a", "a\xa0 b. \x1c c", "don't'll stop. 12,5 %", "ΟΔΟΣ. ΣΑΣ", "word " * 3000, "x" * 5000]
SCHEMA = "doc_id long, text string, ids string, sequence_id int"


def plain_ids(name, texts, end):
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for t in texts]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_cached_ids_are_the_tokenizers_own(name):
    encoder = CachedEncoder(read_tokenizer(name))
    for texts in (TEXTS, TEXTS[::-1]):
        ids, bounds = encoder.encode(texts, 7)
        assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == plain_ids(name, texts, 7)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_words_are_known_again_after_a_line_break(name):
    words = ["the", "Él", "señor", "größe", "cat", "ÿx"]
    texts = [f"{a} {b}.\n{c} {a}\n{b}" for a, b, c in itertools.product(words, repeat=3)]
    encoder = CachedEncoder(read_tokenizer(name))
    ids, bounds = encoder.encode(texts, 7)
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == plain_ids(name, texts, 7)
    assert len(encoder._pieces) < 8 * len(words)


@pytest.mark.parametrize("cache_bytes", [0, 4000, 40_000])
def test_ids_stay_right_as_the_cache_is_trimmed(cache_bytes):
    rng = random.Random(5)
    encoder = CachedEncoder(read_tokenizer(TOKENIZERS[0]), cache_bytes=cache_bytes)
    for _ in range(40):
        texts = [" ".join(f"word{rng.randrange(1 << rng.randrange(12))}{rng.choice(['', ',', '.'])}" for _ in range(20)) for _ in range(5)]
        ids, bounds = encoder.encode(texts, 7)
        assert [ids[a:b].tolist() for a, b in itertools.pairwise(bounds)] == plain_ids(TOKENIZERS[0], texts, 7)


def test_selection_fills_best():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        room = rng.randint(0, 60)
        chosen = packing.fullest_selection(Counter(lengths), room)
        assert not Counter(chosen) - Counter(lengths)
        sums = {sum(c) for n in range(len(lengths) + 1) for c in itertools.combinations(lengths, n)}
        assert sum(chosen) == max(s for s in sums if s <= room)


def packed_rows(spark, rows, capacity):
    docs = spark.createDataFrame(rows, SCHEMA)
    return packing.pack_documents(docs, read_tokenizer(TOKENIZERS[0]), capacity).collect()


@pytest.mark.parametrize("capacity", [16, 1024])
def test_every_id_is_packed_once_without_padding(spark, capacity):
    rows = [(i, t, "other", 1) for i, t in enumerate(TEXTS * 3)]
    want = dict(enumerate(plain_ids(TOKENIZERS[0], [r[1] for r in rows], 0)))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed_rows(spark, rows, capacity):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == want[r.doc_id][r.start:r.start + r.length] and r.doc_tokens == len(want[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, ids in want.items():
        assert [i for s, n in sorted(pieces[doc]) for i in range(s, s + n)] == list(range(len(ids)))
    for own in sequences.values():
        size = sum(n for _, n in own)
        assert [i for s, n in sorted(own) for i in range(s, s + n)] == list(range(size))
        assert size <= capacity and size & size - 1 == 0


def test_packing_keeps_repeated_rows_and_null_ids(spark):
    rows = packed_rows(spark, [(1, "a b", "", 1), (1, "a b", "", 1), (None, "c", "", 1)], 1024)
    assert Counter(r.doc_id for r in rows for _ in range(r.length)) == {1: 6, None: 2}
    assert packed_rows(spark, [], 1024) == []


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_packed_bits_round_trip_with_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 2 * tokenfile.BLOCK_IDS + 77, dtype=np.uint32)
    shard = tokenfile.encode_shard(ids, 1 << bits)
    assert len(shard) <= len(ids) * bits / 8 + 100
    for low, high in ((0, None), (0, 0), (5, 6), (tokenfile.BLOCK_IDS - 1, tokenfile.BLOCK_IDS + 1), (9000, 10_000)):
        assert (tokenfile.read_ids(shard, low, high) == ids[low:high]).all()


def test_token_files_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(tokenfile, "SHARD_IDS", 50)
    order = random.Random(2).sample(range(100, 100 + len(TEXTS)), len(TEXTS))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(order, TEXTS)], SCHEMA).repartition(3)
    tokenfile.write_tokens(docs, scratch + "/tokens", read_tokenizer(TOKENIZERS[1]))
    got = tokenfile.read_documents(spark, scratch + "/tokens").orderBy("start").collect()
    at, want = 0, dict(zip(order, plain_ids(TOKENIZERS[1], TEXTS, 1)))
    for row, doc in zip(got, sorted(order), strict=True):
        assert tuple(row) == (doc, at, len(want[doc]), zlib.crc32(np.array(want[doc], "<u4")))
        at += len(want[doc])


def test_no_documents_make_an_empty_token_file(spark, scratch):
    tokenfile.write_tokens(spark.createDataFrame([], SCHEMA), scratch + "/tokens", read_tokenizer(TOKENIZERS[1]))
    assert tokenfile.read_documents(spark, scratch + "/tokens").collect() == []
