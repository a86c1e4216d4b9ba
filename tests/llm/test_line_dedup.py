"""Repeated lines against a comparison of all pairs."""

import random

from gridscore.llm import line_dedup
from pyspark.sql import functions as F


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line):
    line = list(line)
    for _ in range(rng.randint(0, 4)):
        at = rng.randrange(len(line))
        line[at:at + rng.randint(0, 1)] = rng.choice(["", "é", "a", "b"])
    return "".join(line)


def lines(seed, n):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        out.append(edited(rng, rng.choice(out)) if out and rng.random() < .8 else
                   "".join(rng.choices("abp é", k=rng.randint(20, 45))))
    return out


def test_links(spark):
    some = sorted({x.strip() for x in lines(15, 300)} - {""} | {"p" * 31, "p" * 32, "ep" * 15}) + ["x" * 20_000, "x" * 20_001 + "y"]
    frame = spark.createDataFrame([(i, x, len(x)) for i, x in enumerate(some)], "id long, line string, size int").withColumn("letters", line_dedup.letter_counts("line"))
    found = {tuple(r) for r in line_dedup.near_links(frame).collect()}
    near = {(i, j) for j in range(len(some) - 2) for i in range(j)
            if abs(len(some[i]) - len(some[j])) <= 2 and distance(some[i], some[j]) <= 2}
    assert found == near | {(len(some) - 2, len(some) - 1)} and len(near) > 60


def partners(a, b):
    return a == b or min(len(a), len(b)) >= line_dedup.MIN_CHARS and distance(a, b) <= 2


def test_repeated_lines(spark):
    rng = random.Random(16)
    pool = lines(17, 60) + ["All rights reserved.", "Home", "a b"]
    texts = [None, "", "\n"] + ["\n".join(rng.choices(pool, k=rng.randint(1, 6))) for _ in range(40)]
    documents = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)] + [(None, pool[0], 1, 2)],
                                      "doc_id long, text string, repeated int, id int")
    places = [(i, at, line.strip(" ")) for i, t in enumerate(texts) for at, line in enumerate((t or "").split("\n"))
              if line.strip(" ")]
    home, links = {p: p for p in places}, dict.fromkeys(places, 0)
    for j, b in enumerate(places):
        for a in places[:j]:
            if partners(a[2], b[2]):
                links[a] += 1
                links[b] += 1
                old, new = sorted((home[a], home[b]), reverse=True)
                home.update({p: new for p, h in home.items() if h == old})

    members = line_dedup.line_members(documents.where("doc_id IS NOT NULL")).collect()
    assert {(r.doc_id, r.line): (r.links, r.repeated) for r in members} == {
        p[:2]: (n, home[p] != p) for p, n in links.items() if n}
    assert len(members) == sum(n > 0 for n in links.values())
    first = {r["class"]: (r.doc_id, r.line) for r in members if not r.repeated}
    assert {(r.doc_id, r.line): first[r["class"]] for r in members} == {p[:2]: home[p][:2] for p, n in links.items() if n}

    word = lambda line: len(line) < line_dedup.MIN_CHARS and " " not in line
    again = {(i, at) for (i, at, line), first in home.items() if (i, at, line) != first and not word(line)}
    wanted = {i: None if t is None else "\n".join(x for at, x in enumerate(t.split("\n")) if (i, at) not in again)
              for i, t in enumerate(texts)} | {None: pool[0]}
    found = line_dedup.drop_repeated_lines(documents)
    assert found.columns == documents.columns
    assert {r.doc_id: r.text for r in found.collect()} == wanted
    assert line_dedup.drop_repeated_lines(documents.where(F.lit(False))).count() == 0
