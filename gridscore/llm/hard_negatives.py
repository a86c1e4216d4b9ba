"""Mines hard negatives: vectors of other labels that come near an anchor's positives.

Scores are exact inner products of whole numbers.  They come from fast float32
matrix products all the same: each vector is kept modulo several small primes,
the products of these remainders are small enough to be exact, and the Chinese
remainder theorem gives the signed score back.

The anchors are a stated share of the rows.  They are written once, and every
task passes over them, a block at a time, with the rows it holds: no row is
sent anywhere but the few that a task selects.  One pass finds each anchor's
positives, another the negatives within the window that each positive sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridscore.llm.files import located
from gridscore.sources.scratch import fresh_folder

# A product of two remainders is below 2**14, so float32 adds up 1,024 of them exactly.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
EXACT_LENGTH = 1024
# Rows a task compares at once, and anchors they are compared with at once.
ROWS, ANCHORS = 16_384, 512


def primes_for(largest_square: float) -> list[int]:
    """As many primes as it takes to tell all scores apart, given the largest inner product of a row with itself."""
    product = 1
    for n, prime in enumerate(PRIMES, 1):
        product *= prime
        if product > 2 * largest_square + 1:
            return list(PRIMES[:n])
    raise ValueError("scores of these vectors do not fit into 64 bits")


def exact_scores(rows: np.ndarray, anchors: np.ndarray, primes: list[int]) -> np.ndarray:
    """All inner products of whole-number vectors, as int64, one row per row and one column per anchor.

    The remainders are combined prime by prime: `score` is right modulo the
    product of the primes so far, and the next one adds a multiple of that.
    """
    score = np.zeros((len(rows), len(anchors)), np.int64)
    product = 1
    for prime in primes:
        left, right = ((m % prime - prime // 2).astype(np.float32) for m in (rows + prime // 2, anchors + prime // 2))
        rest = np.zeros(score.shape, np.int64)
        for at in range(0, rows.shape[1], EXACT_LENGTH):
            part = slice(at, at + EXACT_LENGTH)
            rest += (left[:, part] @ right[:, part].T).astype(np.int64)
        step = (rest - score) % prime * pow(product % prime, -1, prime) % prime
        score += np.where(step > prime // 2, step - prime, step) * product
        product *= prime
    return score


def best(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The `k` highest-scoring of the places `among`, earlier ones first where scores are equal."""
    if len(among) > k:
        values = scores[among]
        least = np.partition(values, len(values) - k)[len(values) - k]
        above = among[values > least]
        among = np.concatenate([above, among[values == least][:k - len(above)]])
    return among


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    values = np.asarray(column.flatten())
    lengths = np.asarray(column.value_lengths())
    out = np.zeros((len(column), length), np.int64)
    out[np.arange(length) < lengths[:, None]] = values
    return out


def _tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Consecutive batches joined to tables of about as many rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(b) for b in held) >= rows:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _against_anchors(rows: DataFrame, anchors: str, length: int, primes: list[int],
                     select: Callable, schema: str) -> DataFrame:
    """Scores `rows` against all anchors written at `anchors`.

    `select(scores, same label, ids, row numbers, anchor)` gives the output rows for one anchor.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = located(anchors)
        for table in _tables(batches, ROWS):
            table = table.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            ids, numbers, labels = (np.asarray(table[c]) for c in ("vec_id", "row", "label"))
            vectors = _matrix(table["vector"].combine_chunks(), length)
            for block in ds.dataset(place, filesystem=system, format="parquet").to_batches(batch_size=ANCHORS):
                if not len(block):
                    continue
                scores = exact_scores(vectors, _matrix(block.column("vector"), length), primes)
                found = []
                about = block.select([c for c in block.schema.names if c != "vector"]).to_pylist()
                for anchor, column in zip(about, np.ascontiguousarray(scores.T)):
                    found += select(column, labels == anchor["label"], ids, numbers, anchor)
                columns = zip(*found) if found else [[] for _ in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in map(list, columns)], names)

    return rows.mapInArrow(scored, schema)


def _first(rows: DataFrame, keys: list[str], prefix: str, k: int) -> DataFrame:
    """The first `k` rows per key by falling score, then by id, with their `rank`."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{prefix}_score"), f"{prefix}_id", f"{prefix}_row")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: str, n_positives: int = 5, n_negatives: int = 10,
                   lowest: int = 30, highest: int = 90) -> DataFrame:
    """The negatives for every anchor and positive of (`vec_id`, `label`, `vector`) rows.

    `vector` holds whole numbers, and `is_anchor` is a condition on a row in
    SQL.  An anchor's positives are the `n_positives` best other rows of its
    label.  For each of them, the result has the `n_negatives` best rows of
    other labels that score from `lowest` to `highest` percent of the positive.
    Equal scores go by the smaller vec_id.

    Rows with a null id, label, vector or component take no part.  Repeated
    rows are rows of their own, as anchors too.  A shorter vector counts as if
    it ended in zeros.
    """
    spark = vectors.sparkSession
    folder = fresh_folder(spark, "hard-negatives")
    whole = "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    vectors.where(whole).selectExpr("monotonically_increasing_id() AS row", "CAST(vec_id AS BIGINT) AS vec_id", "CAST(label AS BIGINT) AS label",
                                    "CAST(vector AS ARRAY<BIGINT>) AS vector").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.where(is_anchor).withColumnsRenamed({"row": "anchor", "vec_id": "anchor_id"}).write.parquet(f"{folder}/anchors")
    square = "aggregate(vector, 0.0D, (total, x) -> total + CAST(x AS DOUBLE) * x)"
    length, largest = rows.selectExpr("coalesce(max(size(vector)), 0)", f"coalesce(max({square}), 0.0D)").first()
    primes = primes_for(largest)

    def positives(scores, same, ids, numbers, anchor):
        others = np.flatnonzero(same & (numbers != anchor["anchor"]))
        return [(anchor["anchor"], ids[i], numbers[i], scores[i]) for i in best(scores, others, n_positives)]

    found = _against_anchors(rows, f"{folder}/anchors", length, primes, positives,
                             "anchor bigint, positive_id bigint, positive_row bigint, positive_score bigint")
    per_anchor = _first(found, ["anchor"], "positive", n_positives).groupBy("anchor").agg(
        F.collect_list(F.struct("positive_row", "positive_id", "positive_score")).alias("positives"))
    spark.read.parquet(f"{folder}/anchors").join(per_anchor, "anchor").write.parquet(f"{folder}/windows")

    def negatives(scores, same, ids, numbers, anchor):
        others = np.flatnonzero(~same)
        values, chosen = scores[others], []
        for p in anchor["positives"]:
            least, most = -(-lowest * p["positive_score"] // 100), highest * p["positive_score"] // 100
            inside = others[(values >= least) & (values <= most)]
            chosen += [(anchor["anchor"], anchor["anchor_id"], *p.values(), ids[i], numbers[i], scores[i])
                       for i in best(scores, inside, n_negatives)]
        return chosen

    found = _against_anchors(rows, f"{folder}/windows", length, primes, negatives,
                             "anchor bigint, anchor_id bigint, positive_row bigint, positive_id bigint, "
                             "positive_score bigint, negative_id bigint, negative_row bigint, negative_score bigint")
    return _first(found, ["anchor", "positive_row"], "negative", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth of (`vec_id`, `label`, `embedding`) rows, components in steps of 1/256.

    Rows with a component that is null or not finite take no part.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    steps = embeddings.where(finite).selectExpr(
        "vec_id", "label", "transform(embedding, x -> floor(256 * CAST(x AS DOUBLE))) AS vector")
    return hard_negatives(steps, "vec_id % 100 = 0")
