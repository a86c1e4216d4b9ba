"""Document lengths against a plain split, with blocks of all sizes."""

import random
from itertools import groupby

import numpy as np
import pytest

from gridscore.llm.token_counts import document_lengths


def plain(tokens):
    rows, first = [], 0
    for at, token in enumerate(tokens + [0] * (bool(tokens) and tokens[-1] != 0)):
        if token == 0:
            rows.append((len(rows), first, at - first))
            first = at + 1
    return rows


@pytest.mark.parametrize("block_bytes", [2, 7, 64, 1 << 20])
def test_lengths(spark, tmp_path, block_bytes):
    rng = random.Random(14)
    files = [[], [0], [5], [0, 0, 7]] + [[rng.choice([0, 1, 2, 65535, 256]) for _ in range(rng.randint(1, 200))] for _ in range(6)]
    files += [[1] * 150 + [0] + [1] * 100]
    rows = []
    for n, tokens in enumerate(files):
        (tmp_path / str(n)).write_bytes(np.array(tokens, "<u2").tobytes())
        rows.append((str(tmp_path / str(n)), 2 * len(tokens)))
    found = sorted(document_lengths(spark.createDataFrame(rows, "path string, bytes long"), 0, 2, block_bytes).collect())
    by_path = {p: [tuple(r)[1:] for r in g] for p, g in groupby(found, lambda r: r.path)}
    assert by_path == {path: plain(tokens) for (path, _), tokens in zip(rows, files) if tokens}


def test_no_files(spark):
    assert document_lengths(spark.createDataFrame([], "path string, bytes long"), 0).count() == 0
