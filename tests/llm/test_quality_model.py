"""Held-out accuracy on made-up texts, and odd inputs."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from gridscore.llm import quality_model


def made_up(n, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    good = [i % 3 > 0 for i in range(n)]
    texts = [" ".join(rng.choices(words + ["the"] * 20, k=rng.randint(5, 80))) if g else
             " ".join(w + rng.choice(["$$", "##"]) for w in rng.choices(words, k=rng.randint(5, 80))) for g in good]
    return texts, good


def tables(spark, texts, good):
    documents = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    return documents, spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")


def test_held_out_accuracy(spark):
    texts, good = made_up(900, 1)
    documents, labels = tables(spark, texts, good)
    # What a held-out label says must not matter.
    flipped = labels.withColumn("quality", quality_model.held_out().cast("int").bitwiseXOR(labels.quality))
    for given in (labels, flipped):
        scored = quality_model.with_score(documents, quality_model.train(documents, given), "p")
        rows = scored.where(quality_model.held_out()).collect()
        assert 100 < len(rows) < 260
        assert np.mean([(r.p >= .5) == good[r.doc_id] for r in rows]) > 0.97
    kept = quality_model.drop_low_quality(documents, labels)
    assert kept.columns == documents.columns and abs(kept.count() - sum(good)) < 20


def test_bounded_training(spark):
    texts, good = made_up(600, 2)
    documents, labels = tables(spark, texts, good)
    model = quality_model.train(documents, labels, max_rows=200)
    assert np.mean((model.scores(spark.createDataFrame([(t,) for t in texts], "text string").toArrow()["text"]
                                 .combine_chunks()) >= .5) == np.array(good)) > 0.95


def test_odd_inputs(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, "x " * 50_000), (3, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (9, 0)], "doc_id long, quality int")
    for given, wanted in ((labels, {1.0}), (labels.where("false"), {0.5})):
        scored = quality_model.with_score(documents, quality_model.train(documents, given)).collect()
        assert len(scored) == 5 and {round(r.score, 6) for r in scored} == wanted
    empty = documents.where("false")
    assert quality_model.drop_low_quality(empty, labels).count() == 0


def test_sampling_works_at_any_size(spark):
    ids = spark.range(100_000).withColumnRenamed("id", "doc_id")
    assert quality_model.drawn_part(ids, 1.0).count() == 100_000
    assert abs(quality_model.drawn_part(ids, 0.1).count() - 10_000) < 600
    hashes = sorted(r[0] for r in ids.selectExpr("xxhash64(doc_id)").collect())
    part = (hashes[2] + 2**63 + 2048) / 2**64
    assert quality_model.drawn_part(ids, part).count() == 3


def test_a_fit_takes_little_more_memory_than_its_features():
    rng = np.random.default_rng(0)
    features = [np.unique(rng.integers(0, 20_000, 4000)).astype(np.int32) for _ in range(1500)]
    good = np.arange(1500) % 2 == 0
    tracemalloc.start()
    quality_model.fitted(features, good)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000  # 5.4 million features of 4 bytes, and three tables of 17 MB


def test_memory_while_scoring():
    texts = pa.array([f"Text {n} has a few words, and some marks. " * 25 for n in range(4000)])
    model = quality_model.fitted([], np.zeros(0, bool))
    model.squares[:] = 1
    tracemalloc.start()
    model.scores(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6
