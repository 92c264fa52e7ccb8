"""Documents in flat token files against a plain scan."""

import numpy as np
import pytest

from visitflow.llm import separators


@pytest.mark.parametrize(("width", "block"), [(2, 8 << 20), (2, 64), (4, 36)])
def test_documents_of_flat_files(spark, scratch, monkeypatch, width, block):
    monkeypatch.setattr(separators, "BLOCK_BYTES", block)
    rng = np.random.default_rng(width)
    files = {"a": rng.integers(0, 6, 1000), "b": np.full(200, 3), "c": np.full(50, 5), "d": np.array([], int), "e": np.array([5, 1])}
    for name, ids in files.items():
        ids.astype(f"<u{width}").tofile(f"{scratch}/{name}.bin")
    want = []
    for name, ids in files.items():
        start = number = 0
        for at in [*np.flatnonzero(ids == 5), *([len(ids)] if len(ids) and ids[-1] != 5 else [])]:
            want.append((name, number, start, at - start))
            start, number = at + 1, number + 1
    got = separators.document_lengths(spark, scratch, 5, width).collect()
    assert sorted((r.file[-5:-4], *tuple(r)[1:]) for r in got) == sorted(want)
