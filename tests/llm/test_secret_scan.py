"""Secrets against a plain search, and random strings against ordinary ones.

All passwords, keys and tokens here are made up for these tests.
"""

import hashlib
import random
import re
import string

import pytest

from gridscore.llm import secret_scan

PARTS = ["token", "API_KEY", "apikey", "Password", "secret", '"', "'", ":", "=", "  ", " ", "abc", "a1b2c3", "AKIA", "K7" * 8,
         "0123456789abcdef", "\n", "é", "漢字", "ſecret=abcdefgh", "toKen=abcdefgh", "x-y_z.", "\t"]


@pytest.fixture(scope="module")
def model(spark):
    prose = [("the quick brown fox jumps over the lazy dog and reads a long story about its neighbours " * 50, False), (None, None)]
    return secret_scan.train(secret_scan.generated_samples(spark, 2000).union(
        spark.createDataFrame(prose, "text string, random boolean")))


def plain(text):
    """(start, end, kind) by the patterns as they are stated, letter by letter."""
    name = "|".join("".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)
                    for word in ("password", "passwd", "secret", "token", "api_?key"))
    stated = [("assign", f"""({name})["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
              ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    spans = [(m.start(), n, m.end(), kind) for n, (kind, pattern, group, least) in enumerate(stated)
             for m in re.finditer(pattern, text) if len(m.group(group)) >= least]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def test_report_matches_a_plain_search(spark, tmp_path):
    rng = random.Random(3)
    texts = [None, "", "token=token:abcdef", "secret = " + "x" * 100_000, "deadbeef" * 3] + [
        "".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(300)]
    rows = [(n, text, "kept") for n, text in enumerate(texts)] + [(1, "", "twice")]
    spark.createDataFrame(rows, "doc_id long, text string, secrets string").write.parquet(f"{tmp_path}/documents.parquet")
    found = secret_scan.secret_report(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        want = plain(texts[r.doc_id] or "")
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == want
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex")]


def test_random_strings_are_told_from_ordinary_ones(model):
    rng = random.Random(4)
    secrets = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=rng.randint(24, 64))) for _ in range(500)]
    ordinary = ["the_quick_brown_fox_jumps", "theQuickBrownFoxJumpsOver", "LAZY_DOG_READS_ABOUT_IT", "1234567890123456789",
                "2024-01-15_2024-02-15", "items.about.neighbours.html", "=" * 40, "-" * 80, "item_1234567_item_89"]
    caught = sum(secret_scan.evidence(s, model) >= secret_scan.LEAST_EVIDENCE for s in secrets)
    assert caught >= 0.98 * len(secrets)
    assert [s for s in ordinary if secret_scan.evidence(s, model) >= secret_scan.LEAST_EVIDENCE] == []
    text = f"é {secrets[0]} and token={secrets[1]}"
    assert [(text[a:b], kind) for a, b, kind in secret_scan.secret_spans(text, model) if kind == "random"] == [(secrets[0], "random")]


def test_empty_table(spark, model):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert secret_scan.find_secrets(empty, model).columns == ["doc_id", "text", "secrets"]
    assert secret_scan.find_secrets(empty, model).count() == 0
