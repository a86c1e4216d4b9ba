"""A linear quality classifier: Naive Bayes features, hinge loss.

Features are the words, marks and pairs of neighbours that a text holds,
however often, and whether any word comes three times in a row.  Each is scaled by its Naive Bayes log-count ratio between
good and bad training texts, texts are scaled to unit length, and a linear
support vector machine is fitted by dual coordinate descent.  Its margins on
training texts that it did not see are turned into probabilities.

The model is fitted on at most about `MAX_TRAINING_ROWS` labelled texts,
drawn by a hash of their id; every text is then scored where it lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridscore.llm import text_scan
from gridscore.llm.columns import unused_name

MAX_TRAINING_ROWS = 10_000
# Training texts that must hold a feature.
MIN_TEXTS = 5
# Probability of being good from which on a text is taken for good.
THRESHOLD = 0.3

_BUCKETS = 1 << 22
_PASSES = 15
_COST = 1.0
# Words are 1, runs of punctuation and symbols 2.
_TOKENS = np.where(text_scan.ALPHANUMERIC, 1, np.where(text_scan.NOT_BLANK, 2, 0)).astype(np.uint8)


def _features(piece: text_scan.Piece) -> tuple[np.ndarray, np.ndarray]:
    """The features of each text of a piece, repeats included: text and bucket."""
    tokens = text_scan.words(piece, _TOKENS, False)
    pairs = text_scan.runs_hashed(tokens.hashes, 2)
    whole = tokens.whole_runs(2)
    # Whatever word it is, the same one three times in a row is one feature.
    same = pairs[1:] == pairs[:-1]
    pairs[1:][same & (tokens.hashes[2:] == tokens.hashes[1:-1])[:len(same)]] = 1
    texts = np.concatenate([tokens.text_of, tokens.text_of[:len(whole)][whole]])
    return texts, (np.concatenate([tokens.hashes, pairs[whole]]) % np.uint64(_BUCKETS)).astype(np.int64)


@dataclass
class Model:
    """Per bucket the weight and squared scale of its feature, and the way from margin to probability."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for piece in text_scan.pieces(texts):
            text, bucket = _features(piece)
            known = self.squares[bucket] > 0
            text, bucket = np.divmod(np.unique(text[known] * _BUCKETS + bucket[known]), _BUCKETS)
            total = np.bincount(text, self.weights[bucket], piece.rows)
            length = np.sqrt(np.bincount(text, self.squares[bucket], piece.rows))
            out.append(total / np.maximum(length, 1e-9) + self.bias)
        return _probability(np.concatenate(out), self.slope, self.offset)


def _probability(margins: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * margins + offset, -500, 500)))


def _support_vectors(rows: list[np.ndarray], lengths: np.ndarray, ratios: np.ndarray, signs: np.ndarray,
                     costs: np.ndarray) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss; rows are features, whose ratios are scaled to unit length."""
    weights, bias, alphas = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_PASSES):
        for i in rng.permutation(len(rows)):
            at, values = rows[i], ratios[rows[i]] / lengths[i]
            slack = signs[i] * (weights[at] @ values + bias) - 1
            alpha = min(max(alphas[i] - slack / 2, 0.0), costs[i])  # with the bias, rows have squared length 2
            if change := (alpha - alphas[i]) * signs[i]:
                weights[at] += change * values
                bias += change
                alphas[i] = alpha
    return weights, bias


def _calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through margins, by Newton's method."""
    # Targets short of 0 and 1 keep the curve finite where classes part cleanly.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, b = np.stack([margins, np.ones(len(margins))], 1), np.zeros(2)
    for _ in range(50):
        p = _probability(margins, *b)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * b)
        b += step
        if abs(step).max() < 1e-6:
            break
    return float(b[0]), float(b[1])


def fitted(features: list[np.ndarray], good: np.ndarray) -> Model:
    """Fits a model to texts given as arrays of distinct feature buckets; the list is used up.

    With texts of one class only, or none, every score is that class, or 0.5.
    """
    weights, squares = np.zeros((2, _BUCKETS), np.float32)
    if good.all() or not good.any():
        return Model(weights, squares, 0.0, 0.0, 0.0 if not len(good) else 30.0 if good.all() else -30.0)
    # Only buckets that occur are worked with.  All others count once per class, like unseen ones.
    number = np.zeros(_BUCKETS, np.int32)
    for buckets in features:
        number[buckets] = 1
    occurring = np.flatnonzero(number)
    number[occurring] = np.arange(len(occurring))
    counts = np.ones((2, len(occurring)))
    for buckets, is_good in zip(features, good):
        counts[int(is_good)][number[buckets]] += 1
    sums = counts.sum(axis=1) + _BUCKETS - len(occurring)
    ratios = np.log(counts[1] / sums[1]) - np.log(counts[0] / sums[0])
    ratios[counts[0] + counts[1] - 2 < MIN_TEXTS] = 0
    # Each text keeps its features only; their values are worked out when needed, as they take several times the memory.
    rows, lengths = [], np.zeros(len(features))
    for i, buckets in enumerate(features):
        rows.append(number[buckets][ratios[number[buckets]] != 0])
        features[i] = None
        values = ratios[rows[i]]
        lengths[i] = max(np.sqrt(values @ values), 1e-9)
    signs = np.where(good, 1.0, -1.0)
    costs = _COST * len(good) / 2 / np.where(good, good.sum(), (~good).sum())  # both classes weigh the same
    kept_out = np.arange(len(rows)) % 5 == 0
    learn = np.flatnonzero(~kept_out)
    plane, bias = _support_vectors([rows[i] for i in learn], lengths[learn], ratios, signs[learn], costs[learn])
    margins = np.array([plane[at] @ (ratios[at] / length) + bias for at, length in zip(rows, lengths)])
    slope, offset = _calibrated(margins[kept_out], good[kept_out])
    weights[occurring], squares[occurring] = plane * ratios, ratios ** 2
    return Model(weights, squares, bias, slope, offset)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by their id, that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def drawn_part(labels: DataFrame, part: float) -> DataFrame:
    """The rows whose hashed `doc_id` lies in the first `part` of all 64-bit numbers, however small that is."""
    return labels if part >= 1 else labels.where(F.xxhash64("doc_id") < int(part * 2**64) - 2**63)


def train(documents: DataFrame, labels: DataFrame, label: str = "quality",
          max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Fits a model to `documents` (`doc_id`, `text`) whose `label` in `labels` is 1 or 0.

    Rows without an id or label are left out, and so are held-out documents.
    Beyond `max_rows` labelled rows a part of about that size is used.
    """
    labels = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select(
        "doc_id", (F.col(label) == 1).alias("good"))
    drawn = drawn_part(labels, max_rows / max(labels.count(), max_rows))

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        out = []
        for piece in text_scan.pieces(texts):
            text, bucket = _features(piece)
            text, bucket = np.divmod(np.unique(text * _BUCKETS + bucket), _BUCKETS)
            out += [b.astype(np.int32).tobytes() for b in
                    np.split(bucket, np.searchsorted(text, np.arange(1, piece.rows)))]
        return pa.array(out, pa.binary())

    # The drawn labels are bounded by `max_rows`, so they go to the documents.
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        "doc_id", "good", features("text").alias("features")).collect()
    rows.sort(key=lambda r: (r.doc_id, r.features))
    features, good = [np.frombuffer(r.features, np.int32) for r in rows], np.array([r.good for r in rows], bool)
    del rows
    return fitted(features, good)


def with_score(documents: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Adds the probability that each row's `text` is good; null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return documents.withColumn(column, score("text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and the class it is taken for."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents taken for good, with the columns they came with."""
    score = unused_name(documents, "score")
    scored = with_score(documents, train(documents, labels), score)
    return scored.where(F.col(score) >= THRESHOLD).drop(score)
