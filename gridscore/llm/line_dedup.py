"""Finds lines that repeat across documents, give or take `EDITS` characters.

Two lines within EDITS edits of each other, one of them cut into EDITS + 1
segments, share at least one segment unchanged, and at a place that differs
by no more than the edits on either side allow.  So every line's segments are
indexed under their line's length, and every line looks up only the
substrings that could be such a segment of a line as long as it or shorter.

An edit changes how often at most two letters occur, once each.  Lines whose
counts of some frequent letters differ by more than that are no candidates,
so that many variants of one line don't all have to be compared in full.

Candidates are verified by edit distance.  What both lines begin and end with
is taken off.  The rest is compared within a band of 2 * EDITS + 1 diagonals:
a number's bits tell which diagonals are reached with so many edits, and each
character moves all of them at once.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridscore.llm.columns import unused_name
from gridscore.llm.components import smallest_reachable
from gridscore.operators.joins import maybe_broadcast
from gridscore.sources.scratch import fresh_folder, materialize

EDITS = 2
# Shorter lines are too easily alike by chance, and match only if they are equal.
MIN_CHARS = 25
# Lines to verify (16 bytes each) that are sent to all tasks; more are dealt out.
MAX_SENT = 1_000_000

# The letters counted.  A line's counts, modulo 16, fill one number.
COUNTED = "etaoinsrhldcumgp"


def letter_counts(line: str) -> Column:
    counts = [f"shiftleft(CAST(octet_length({line}) - octet_length(replace({line}, '{c}', '')) AS BIGINT) & 15, {4 * n})"
              for n, c in enumerate(COUNTED)]
    return F.expr(" | ".join(counts))


def _alike(a: str, b: str) -> Column:
    """Whether two lines' letter counts are as close as EDITS edits leave them."""
    count = lambda line, n: f"(shiftrightunsigned({line}, {4 * n}) & 15)"
    apart = [f"({count(a, n)} - {count(b, n)}) & 15" for n in range(len(COUNTED))]
    return F.expr(f"{' + '.join(f'least({d}, 16 - ({d}))' for d in apart)} <= {2 * EDITS}")


def _segment(size: str, n: int) -> tuple[str, str]:
    """Where segment `n` of a line of so many characters begins, from 0, and its length."""
    parts = EDITS + 1
    longer = f"{parts - n} <= {size} % {parts}"  # the last segments take what is left over
    return f"{n} * ({size} DIV {parts}) + greatest(0, {n - parts} + {size} % {parts})", f"{size} DIV {parts} + int({longer})"


def _index_keys() -> str:
    keys = []
    for n in range(EDITS + 1):
        start, length = _segment("size", n)
        keys.append(f"xxhash64(size, {n}, substr(line, 1 + {start}, {length}))")
    return f"array({', '.join(keys)})"


def _lookup_keys() -> str:
    """The substrings that can be a segment of a line at most EDITS characters shorter.

    `n` segments come before it, so if none of those is unchanged they hold
    `n` edits or more; the same is true of those after it.  This bounds how
    far it can have moved.
    """
    keys = []
    for shorter in range(EDITS + 1):
        for n in range(EDITS + 1):
            start, length = _segment(f"(size - {shorter})", n)
            for moved in range(max(-n, shorter - (EDITS - n)), min(n, shorter + (EDITS - n)) + 1):
                keys.append(f"xxhash64(size - {shorter}, {n}, substr(line, 1 + {start} + {moved}, {length}))")
    return f"array({', '.join(keys)})"


def _let(name: str, value: str, result: str) -> str:
    """SQL that works out `value` once and uses it as `name` in `result`."""
    return f"element_at(transform(array({value}), {name} -> {result}), 1)"


def _without_common_start(pair: str) -> str:
    """Takes off what x and y of a pair both begin with (16,383 characters at most), and turns the rest round."""
    steps = ", ".join(str(1 << n) for n in range(13, -1, -1))
    shared = (f"aggregate(array({steps}), 0, (n, step) -> "
              f"IF(substr({pair}.x, n + 1, step) = substr({pair}.y, n + 1, step), n + step, n))")
    return _let("n", shared, f"struct(reverse(substr({pair}.x, n + 1)) AS x, reverse(substr({pair}.y, n + 1)) AS y)")


def _within_edits() -> Column:
    """Whether EDITS edits or fewer turn column `x` into column `y`.

    After i characters of x, bit EDITS + d of reached[e] tells whether they
    can become the first i + d characters of y with at most e edits.
    """
    diagonals = range(-EDITS, EDITS + 1)
    band = (1 << 2 * EDITS + 1) - 1
    begin = ", ".join(str(sum(1 << EDITS + d for d in range(e + 1))) for e in range(EDITS + 1))
    same = " + ".join(f"IF(c.x[i] <=> get(c.y, i + {d}), {1 << EDITS + d}, 0)" for d in diagonals)
    # With one more character of x: the same one in y, or one edit more than before (another
    # character in y, or none), or one edit more than now (one more character in y).
    step = "array_append(now, ((r[{e}] & m) | r[{p}] | shiftright(r[{p}], 1) | now[{p}] | shiftleft(now[{p}], 1)) & {band})"
    moved = "now"
    for e in range(EDITS, 0, -1):
        moved = _let("now", step.format(e=e, p=e - 1, band=band), moved)
    moved = _let("m", same, _let("now", "array(r[0] & m)", moved))
    reached = f"aggregate(slice(sequence(0, size(c.x)), 1, size(c.x)), array({begin}), (r, i) -> IF(r[{EDITS}] = 0, r, {moved}))"
    verdict = (f"abs(size(c.x) - size(c.y)) <= {EDITS} AND "
               f"shiftright({reached}[{EDITS}], {EDITS} + size(c.y) - size(c.x)) % 2 = 1")
    characters = lambda text: f"IF({text} = '', array(), split({text}, ''))"
    return F.expr(_let("p", "struct(x, y)", _let("q", _without_common_start("p"), _let(
        "t", _without_common_start("q"), _let(
            "c", f"struct({characters('t.x')} AS x, {characters('t.y')} AS y)", verdict)))))


def near_links(lines: DataFrame) -> DataFrame:
    """All pairs `a`, `b` of ids of different lines within EDITS edits.

    The rows have `id`, `line`, its `size` in characters and its `letters` (from `letter_counts`).
    """
    index = lines.select(F.col("id").alias("a"), F.col("letters").alias("x"), F.explode(F.expr(_index_keys())).alias("key"))
    lookups = lines.select(F.col("id").alias("b"), F.col("letters").alias("y"), F.explode(F.expr(_lookup_keys())).alias("key"))
    pairs = materialize(lookups.join(index, "key").where((F.col("a") != F.col("b")) & _alike("x", "y")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "line-ids")
    texts = materialize(lines.select("id", "line").join(
        maybe_broadcast(wanted, wanted.count() <= MAX_SENT), "id", "left_semi"), "line-texts")
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("x")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("line").alias("y")), "b")
    return both.where(_within_edits()).select("a", "b")


def line_members(documents: DataFrame) -> DataFrame:
    """Every line that has a partner, another line within EDITS edits: one row for each place where it stands.

    `doc_id` and `line` (its number, from 0) tell the place, `links` how many
    other places hold a partner, and `class` is one number for all lines that
    partners connect, also over several steps.  `repeated` is false for the
    first place of each class: the one in the document with the smallest
    doc_id, and there the topmost.

    Lines are what line feeds part, without blanks around them; empty ones
    don't count.  Lines under MIN_CHARS characters have only equal partners.
    Null texts have no lines.  Rows with the same doc_id are one document, so
    a line that all of them hold at one place is listed for each, but repeats
    nothing.  Lines are told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    every = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).select(
        "doc_id", "at", F.trim("line").alias("line")).where("line != ''")
    places = materialize(every.select("doc_id", "at", F.xxhash64("line").alias("id")), "line-places")
    path = fresh_folder(spark, "lines")
    distinct = every.where(F.length("line") >= MIN_CHARS).select("line").distinct().select(
        F.xxhash64("line").alias("id"), "line", F.length("line").alias("size"), letter_counts("line").alias("letters"))
    distinct.write.option("compression", "zstd").parquet(path)
    near = materialize(near_links(spark.read.schema(distinct.schema).parquet(path)), "line-links")
    alike = smallest_reachable(near).withColumnRenamed("node", "id")

    firsts = materialize(places.groupBy("id").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")), "line-firsts")
    partners = near.union(near.select("b", "a")).join(firsts.select(F.col("id").alias("b"), "n"), "b").groupBy(
        F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    shared = firsts.join(partners, "id", "left").join(alike, "id", "left").select(
        "id", "first", F.coalesce("smallest", "id").alias("class"),
        (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("links")).where("links > 0").withColumn(
        "first", F.min("first").over(Window.partitionBy("class")))
    return places.join(materialize(shared, "line-classes"), "id").select(
        "doc_id", F.col("at").alias("line"), "class", "links",
        (~F.struct("doc_id", "at").eqNullSafe(F.col("first"))).alias("repeated"))


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """All lines that have partners, with their classes and numbers of links."""
    return line_members(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without the lines that stand earlier; all rows and columns stay.

    Single words under MIN_CHARS characters stay too: they repeat by chance.
    So do documents without a doc_id.
    """
    lines = unused_name(documents, "repeated_lines")
    repeated = line_members(documents.where("doc_id IS NOT NULL").select("doc_id", "text")).where("repeated").groupBy(
        "doc_id").agg(F.collect_set("line").alias(lines))
    word = f"length(trim(line)) < {MIN_CHARS} AND NOT contains(trim(line), ' ')"
    rest = F.expr(f"array_join(filter(split(text, '\n'), (line, at) -> NOT array_contains({lines}, at) OR ({word})), '\n')")
    return documents.join(repeated, "doc_id", "left").withColumn(
        "text", F.when(F.col(lines).isNull(), F.col("text")).otherwise(rest)).select(*documents.columns)
