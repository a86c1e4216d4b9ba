"""Hard negatives against a plain search with Python's whole numbers."""

import math
import random

import numpy as np
import pytest

from gridscore.llm import hard_negatives as hn


def plain(rows):
    """Scores every pair one by one; rows are (vec_id, label, embedding)."""
    usable = [(n, v, label, [math.floor(256 * x) for x in e]) for n, (v, label, e) in enumerate(rows)
              if None not in (v, label, e) and all(x is not None and math.isfinite(x) for x in e)]
    out = []
    for n, a, label, vector in usable:
        if a % 100:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, w)), v, m, other == label) for m, v, other, w in usable)
        for score, positive, *_ in [s for s in scored if s[3] and s[2] != n][:5]:
            near = [s for s in scored if not s[3] and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            out += [(a, positive, rank, v, -score, -s) for rank, (s, v, *_) in enumerate(near, 1)]
    return sorted(out)


def embeddings(seed):
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    rows = [(n, n % 3, [m + rng.gauss(0, 0.7) for m in rng.choice(middles)]) for n in range(900)]
    rows += [(900 + n, n % 3, rows[0][2]) for n in range(30)]  # ties
    rows += [rows[100], rows[200], (300, 1, None), (400, None, rows[5][2]), (None, 1, rows[5][2]), (1000, 1, []),
             (1100, 1, [float("nan")] * 12), (1200, 2, [float("inf")] + [0.0] * 11), (1300, 0, [None, 1.0]), (1400, 0, [3.0, 1.0])]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("rows,anchors", [(hn.ROWS, hn.ANCHORS), (50, 3)])
def test_matches_a_plain_search(spark, monkeypatch, rows, anchors):
    monkeypatch.setattr(hn, "ROWS", rows)
    monkeypatch.setattr(hn, "ANCHORS", anchors)
    given = embeddings(5)
    table = spark.createDataFrame([(*r, "x") for r in given], "vec_id long, label int, embedding array<float>, rank string")
    given = [tuple(r)[:3] for r in table.collect()]  # as 32-bit numbers
    assert sorted(tuple(r) for r in hn.mined_negatives(table).collect()) == plain(given)


def test_scores_are_exact_for_large_and_long_vectors():
    rng = np.random.default_rng(6)
    for size, length in ((10, 3000), (30_000_000, 700), (1, 1)):
        a, b = (rng.integers(-size, size + 1, (7, length)) for _ in range(2))
        largest = max((m.astype(object) ** 2).sum(axis=1).max() for m in (a, b))
        want = a.astype(object) @ b.astype(object).T
        assert (hn.exact_scores(a, b, hn.primes_for(float(largest))) == want).all()
    with pytest.raises(ValueError):
        hn.primes_for(1e19)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hn.mined_negatives(empty).count() == 0
