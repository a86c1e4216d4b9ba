"""The pipeline as a whole, on a small folder of made-up tables."""

import random

import corpus_pipeline


def test_stages_keep_what_they_should(spark, tmp_path):
    rng = random.Random(18)
    words = [f"{a}{b}" for a in "bcdfghjklm" for b in ("an", "er", "ing", "o", "u")]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    junk = lambda: " ".join(w + "$$#" for w in rng.choices(words, k=60))
    item = prose(20)
    texts = {i: prose(60) for i in range(200)} | {i: junk() for i in range(200, 300)}
    texts |= {300: texts[7], 301: f"{prose(20)} {item}", 302: f"{texts[8]}\n{prose(30)}"}
    spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(0, 300)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clashing = spark.read.parquet(f"{tmp_path}/documents.parquet").selectExpr(
        "*", "1 AS score", "2 AS overlap", "3 AS repeated_lines", "4 AS fingerprint").limit(60)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, clashing, str(tmp_path))
        assert found.columns == clashing.columns
        assert {tuple(r)[5:] for r in found.collect()} == {(1, 2, 3, 4)}
        assert stage(spark, clashing.where("false"), str(tmp_path)).count() == 0
    kept = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(kept.keys() & set(range(200))) >= 198 and not kept.keys() & set(range(200, 300))
    assert 301 not in kept and 0 < kept[302] < kept[8]
    assert kept.get(300, 0) == 0  # the copy lost its only line
