"""Benchmark passages in documents, against a search window by window."""

import hashlib
import random
import re

from gridscore.llm import decontamination


def expected(text, items, window=13):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                               re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = cut(text), set(), set()
    for name, item in items:
        item = cut(item)
        size = min(window, len(item))
        passages = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in passages:
                hit |= set(range(i, i + size))
                found |= {name} - {None}
    return len(words), len(hit), sorted(map(str, found))


def sample():
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["ab", "Cd", "é", "x1", "the", "of"]) for _ in range(n))
    items = [(i, some(rng.choice([3, 12, 13, 14, 40]))) for i in range(20)]
    items += [(1, some(30)), (None, some(15)), (90, None), (91, ""), (92, "..."), (93, "solo")]
    texts = [None, "", "?!", "one solo word"]
    for n in range(60):
        name, item = rng.choice(items[:22])
        words = item.split()
        a, b = sorted(rng.sample(range(len(words) + 1), 2))
        texts.append(f"{some(rng.randint(0, 30))}-{', '.join(words[a:b]).upper()}\n{some(rng.randint(0, 9))}")
    texts += texts[-3:] + [some(30_000)]
    return items, texts


def frames(spark, items, texts):
    return (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
            spark.createDataFrame(items, "item_id long, text string"))


def check(found, items, texts):
    rows = found.select("doc_id", "overlap", decontamination.hit_words("overlap").alias("hit")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        got = row.overlap.n_words, row.hit, row.overlap.items
        assert got == expected(texts[row.doc_id], items)


def test_every_shared_passage_is_found(spark):
    items, texts = sample()
    check(decontamination.with_overlap(*frames(spark, items, texts)), items, texts)


def test_a_large_benchmark_is_searched_in_blocks(spark):
    items, texts = sample()
    check(decontamination.with_overlap(*frames(spark, items, texts), block_chars=700), items, texts)


def test_empty_tables_and_clashing_columns(spark):
    documents, benchmark = frames(spark, [(1, "a b c")], ["a b c", None])
    assert decontamination.drop_contaminated(documents, benchmark.where("false")).count() == 2
    assert decontamination.drop_contaminated(documents.where("false"), benchmark).count() == 0
    clash = documents.selectExpr("*", "1 AS n_words", "2 AS overlap", "3 AS item_id")
    left = decontamination.drop_contaminated(clash, benchmark)
    assert left.columns == clash.columns and left.collect() == [(1, None, 1, 2, 3)]


def test_report(spark, tmp_path):
    documents, benchmark = frames(spark, [(2, "a b c"), (10, "b c d")], ["x " * 70 + "a b c d", "a b c d"])
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = hashlib.sha256(b"10,2").hexdigest()
    assert sorted(decontamination.contamination_report(spark, str(tmp_path)).collect()) == [
        (0, 74, 4, 2, ids, True), (1, 4, 4, 2, ids, True)]
