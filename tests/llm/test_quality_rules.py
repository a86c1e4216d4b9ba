"""Counts against a plain count, and the divergence rule on made-up prose."""

import random
import re
from collections import Counter

from gridscore.llm import quality_rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated)]


def test_counts(spark):
    rng = random.Random(8)
    pick = lambda: "".join(rng.choices(["of the", "é ", "\n", " \n", "A# b", "漢字\t", "\r", "x", "|", " "], k=rng.randint(0, 90)))
    texts = [None, "", " ", "\n\n", "a", "a\n", "a\na\n a\na", "a b c d " * 6] + [pick() for _ in range(150)] + ["w x\n" * 90_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: list(r.counts[:5]) for r in quality_rules.with_counts(frame).collect()}
    assert found == {n: plain_counts(t) for n, t in enumerate(texts)}


def test_verdicts(spark):
    rng = random.Random(9)
    prose = lambda n: " ".join(rng.choice("the of and river house walked slowly into quiet old".split()) for _ in range(n))
    rows = [(i, prose(300), "en") for i in range(40)]
    rows += [(100, "$#% 99 " * 150, "en"), (101, " ".join(f"QX{i}Z!!" for i in range(300)), "en"),
             (102, prose(5), "en"), (103, None, None), (104, prose(9) + " " + prose(12), None),
             (105, "same eight words come here again and again " * 9, "en")]
    found = {r.doc_id: r for r in quality_rules.judged(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [i for i, r in found.items() if not r.kept] == [i for i in found if i in {100, 101, 102, 103, 105}]
    assert {i for i, r in found.items() if r.base_failed} == {100, 102, 103, 105}
    assert quality_rules.judged(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_short_texts_of_another_kind(spark):
    """All texts here are made up."""
    rng = random.Random(10)
    names = "river house walked slowly into quiet old garden".split()
    common = {"en": "the of and to in is".split(), "de": "der die und das von mit".split()}
    prose = lambda lang, n: " ".join(rng.choice(common[lang] if rng.random() < .4 else names) for _ in range(n))
    rows = [(i, prose(lang, rng.randint(60, 400)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    rows += [(200 + i, prose("de", 90), "en") for i in range(5)]
    rows += [(300 + i, " ".join(rng.choices(names, k=90)), "en") for i in range(5)]
    rows += [(400 + i, prose("en", 30), "en") for i in range(5)]
    found = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == {*range(200, 205), *range(300, 305)}
