"""Phrases against a plain search, and notices with edits."""

import random
import re

from gridscore.llm import license_scan

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for p, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(p.split())] == p.split()]
    return (len(words), len(places), min(places, default=(None,))[0], max(places, default=(None,))[0],
            ",".join(sorted({x for _, x in places})))


def test_phrases(spark, tmp_path):
    rng = random.Random(10)
    parts = ["under the MIT License", "Apache License, Version 2", "CC BY-NC 4.0", "under the", "mit", "é", "cc", "by nc", "x\n"]
    texts = [None, "", "mit", "cc by", "cc by nc cc by nc"] + [
        " ".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(150)] + ["under the mit license. " * 20_000]
    rows = [(i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[:7], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = license_scan.license_report(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + 7
    for r in found:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
        assert 0 <= r.score <= 1 and (r.score == 1 or not r.n_base)


def test_edited_notices(spark):
    rng = random.Random(11)
    rows = []
    for n, notice in enumerate(license_scan.NOTICES):
        words = notice.text.split()
        if not notice.exact and len(words) > 15:
            words[9:10] = []
            words.insert(5, "really")
        filler = [f"w{rng.randrange(999)}" for _ in range(60)]
        rows.append((n, " ".join(filler[:30] + words + filler[30:])))
    rows += [(100, "free software under the terms of a license is a copy of the software"), (None, None)]
    found = license_scan.notice_spans(spark.createDataFrame(rows, "doc_id long, text string")).where("label IS NOT NULL").collect()
    by_row = {n: {r.label for r in found if r.doc_id == n} for n in range(101)}
    for n, notice in enumerate(license_scan.NOTICES):
        assert notice.label in by_row[n]
        assert {r.first for r in found if r.doc_id == n and r.label == notice.label} <= set(range(30, 34))
    assert not by_row[100]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert license_scan.notice_spans(empty).count() == 0


def test_related_licenses(spark):
    cc = "This work is licensed under a Creative Commons {} 4.0 International License."
    gnu = "This work is licensed under the GNU {}, version {}."
    texts = {
        cc.format("Attribution"): {"cc-by"},
        cc.format("Attribution-NonCommercial"): {"cc-by-nc"},
        cc.format("Attribution-ShareAlike"): {"cc-by-sa"},
        cc.format("Attribution-NonCommercial-ShareAlike"): {"cc-by-nc-sa"},
        cc.format("Attribution-NoDerivatives"): {"cc-by-nd"},
        gnu.format("General Public License", 3): {"gpl-3"},
        gnu.format("General Public Licence", 3): {"gpl-3"},
        gnu.format("General Public License", 2): {"gpl-2"},
        gnu.format("Lesser General Public License", 3): {"lgpl-3"},
        gnu.format("Lesser General Public License", 2.1): {"lgpl-2.1"},
        gnu.format("Affero General Public License", 3): {"agpl-3"},
    }
    rows = [(i, f"some words before it. {text} And 2 or 3 more after it.") for i, text in enumerate(texts)]
    found = license_scan.notice_spans(spark.createDataFrame(rows, "doc_id long, text string")).where("label IS NOT NULL").collect()
    assert {text: {r.label for r in found if r.doc_id == i} for i, text in enumerate(texts)} == texts
