"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each set if it is set in most hashes of a text's
word shingles, so texts that share most shingles differ in few bits.
Documents link if their fingerprints differ in `RADIUS` bits or fewer.

Candidates come from covering locality-sensitive hashing.  Every bit
position has a vector of RADIUS + 1 bits, and each non-zero vector v gives a
mask of the positions whose vector has an odd product with v.  Whatever
RADIUS positions two fingerprints differ in, some v is orthogonal to all of
them, so the pair agrees under that mask: no pair within the radius is lost.

Equal fingerprints are one node, so exact copies cost nothing.  Masked
values that many different fingerprints share are not compared pair by pair:
their members meet instead at the at most 65 fingerprints within one bit of
each, which bounds every group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridscore.llm.columns import with_group_figure
from gridscore.llm.components import smallest_reachable
from gridscore.sources.scratch import materialize

BITS = 64
RADIUS = 2
SHINGLE = 3
SEED = 42
# Fingerprints under one masked value that are compared pair by pair.
PAIRWISE = 64

_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text, as a signed 64-bit number; 0 without words.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle, len(words))
    starts = np.concatenate([[0], after])[:len(words) - size + 1].tolist()
    ends = (after[size - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 1 << 16):
        part = np.array([digest(joined[a:b], SEED) for a, b in
                         zip(starts[at:at + (1 << 16)], ends[at:at + (1 << 16)])], ">u8")
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def with_fingerprint(documents: DataFrame, column: str = "fingerprint", shingle: int = SHINGLE) -> DataFrame:
    """Adds the fingerprint of each document's `text` as a bigint."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return documents.withColumn(column, fingerprints("text"))


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks of which at least one hides any `radius` bit positions, as signed numbers."""
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(BITS)]
    masks = [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2)
             for v in range(1, 2 ** (radius + 1))]
    return [m - (m >> 63 << 64) for m in masks]


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links `a`, `b` that connect exactly the distinct `fingerprint` values
    which steps of at most RADIUS bits connect."""
    masked = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in covering_masks()])
    tables = fingerprints.select("fingerprint", F.posexplode(masked).alias("mask", "value"))
    shared = materialize(with_group_figure(tables, ["mask", "value"], F.count("fingerprint").alias("n")).where("n > 1"),
                         "simhash-buckets")
    few = shared.where(F.col("n") <= PAIRWISE)
    pairs = (few.select("mask", "value", F.col("fingerprint").alias("a"))
             .join(few.select("mask", "value", F.col("fingerprint").alias("b")), ["mask", "value"])
             .where((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS)).select("a", "b"))
    # Two fingerprints are within two bits of each other if and only if some
    # value is within one bit of both.
    crowded = shared.where(F.col("n") > PAIRWISE).select("fingerprint").distinct()
    near = crowded.select("fingerprint", F.explode(F.expr(
        f"concat(array(fingerprint), transform(sequence(0, {BITS - 1}), "
        "i -> fingerprint ^ shiftleft(1L, i)))")).alias("between"))
    groups = near.groupBy("between").agg(F.collect_list("fingerprint").alias("members"))
    stars = groups.where("size(members) > 1").select(
        F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a != b")
    return pairs.union(stars).distinct()


def with_component(documents: DataFrame) -> DataFrame:
    """Adds to (`doc_id`, `fingerprint`) rows the `component_id`: the smallest
    doc_id among all documents that links lead to, itself included.

    Rows without a doc_id belong to their component but never name it; a
    component without any doc_id has none.  Repeated rows stay.
    """
    documents = materialize(documents.select("doc_id", "fingerprint"), "simhash-fingerprints")
    nodes = materialize(documents.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest_id")),
                        "simhash-nodes")
    joined = smallest_reachable(near_links(nodes)).withColumnRenamed("node", "fingerprint")
    homes = nodes.join(joined, "fingerprint", "left").withColumn(
        "home", F.coalesce("smallest", "fingerprint"))
    labels = with_group_figure(homes, ["home"], F.min("smallest_id").alias("component_id")).select("fingerprint", "component_id")
    return documents.join(materialize(labels, "simhash-components"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint (16 hex digits) and component of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_component(with_fingerprint(documents)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keeps of every component the document with the smallest doc_id.

    Rows that repeat a doc_id are the same document and stay or go together;
    documents without a doc_id stay.
    """
    found = with_component(with_fingerprint(documents.select("doc_id", "text")))
    dropped = found.where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
