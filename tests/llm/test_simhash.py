"""Fingerprints and components against pairwise comparison."""

import itertools
import random
import re

import xxhash
from pyspark.sql import functions as F

from gridscore.llm import simhash
from gridscore.llm.components import smallest_reachable


def components(nodes, linked):
    """Smallest node reachable from each node, by merging sets."""
    home = {n: {n} for n in nodes}
    for a, b in itertools.combinations(home, 2):
        if linked(a, b) and home[a] is not home[b]:
            home[a] |= home[b]
            for n in home[b]:
                home[n] = home[a]
    return {n: min(s) for n, s in home.items()}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]), 42)
              for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_hide_any_two_bits():
    masks = simhash.covering_masks()
    for a, b in itertools.combinations(range(64), 2):
        assert any(not m >> a & 1 and not m >> b & 1 for m in masks)


def test_fingerprints():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one\ttwo", "É é x y\x0bZ"]
    texts += [" ".join(rng.choices("ab cd Ef g".split(), k=n)) for n in (3, 4, 50, 70_000)]
    for text in texts:
        assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_components_of_links(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(i, i + 1) for i in range(1000, 1100)] + [(7, 7), (None, 1), (1, None), links[0]]
    found = {r.node: r.smallest for r in smallest_reachable(
        spark.createDataFrame(links, "a long, b long")).collect()}
    known = set(links)
    nodes = {x for link in links if None not in link for x in link}
    wanted = components(nodes, lambda a, b: (a, b) in known or (b, a) in known)
    assert found == {n: s for n, s in wanted.items() if n != s}
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).count() == 0


def check_components(spark, prints):
    signed = lambda f: f - (f >> 63 << 64)
    rows = [(i, signed(f)) for i, f in enumerate(prints)] + [(None, signed(prints[0]))]
    found = {r.doc_id: r.component_id for r in simhash.with_component(
        spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()}
    near = components(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {k: v for k, v in found.items() if k is not None} == near and None in found


def test_components_of_fingerprints(spark):
    rng = random.Random(3)
    prints = [0, 0, 2**64 - 1]
    for _ in range(60):
        prints.append(rng.choice(prints) ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) & (2**64 - 1)
                      if rng.random() < .7 else rng.getrandbits(64))
    check_components(spark, prints)


def test_many_close_fingerprints(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(9) << 20 | rng.getrandbits(3) << 50 for _ in range(330)]
    check_components(spark, prints)


def test_one_document_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(3, text, "b"), (2, text.upper(), "a"), (9, "something else entirely is here", None),
            (4, None, "c"), (5, "", "d"), (None, "no id", "e")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").withColumn(
        "component_id", F.lit(1))
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 4, 9]
    assert simhash.drop_near_duplicates(documents.where("false")).count() == 0
