"""Finds passwords, keys and tokens in texts.

Three patterns find secrets that have a telling form or name.  For all others,
two character Markov models are compared: one of random strings and one of
ordinary identifiers, words and numbers, both trained from labelled samples.
A long string of identifier characters counts as secret if the random model
explains it a million times better.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridscore.llm.text_scan import pieces, words

# Pattern of each kind, the group that holds the secret, and its least length.
# A match that is too short is dropped, but still used up.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
RANDOM = "random"
# Shorter strings hold too little evidence, whatever their characters.
SHORTEST_RANDOM = 16
LEAST_EVIDENCE = np.log(1e6)
# Generated samples of each kind.  All texts of the corpus are samples too.
GENERATED = 20_000

ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
_CODES = np.zeros(256, np.int16)
_CODES[np.frombuffer(ALPHABET, np.uint8)] = np.arange(1, len(ALPHABET) + 1)
_CAPITALS = _CODES.copy()
_CAPITALS[ord("a"):ord("z") + 1] = _CODES[ord("A"):ord("Z") + 1]
_UNBROKEN = (_CODES > 0) & (_CODES <= ALPHABET.index(b"9") + 1)  # letters and digits
_SIZE = len(ALPHABET) + 1
_LONG = re.compile("[A-Za-z0-9+/_.=-]{%d,}" % SHORTEST_RANDOM)


def generated_samples(spark: SparkSession, n: int = GENERATED) -> DataFrame:
    """(`text`, `random`): random strings in the usual encodings, and ordinary numbers, dates, numbered names and rulers."""
    digest = "sha2(CAST(id AS STRING), 256)"
    return spark.range(n).selectExpr(f"""stack(8,
        {digest}, true, upper({digest}), true, base64(unhex({digest})), true,
        CAST(id * 7919 AS STRING), false, CAST(date_add(DATE'1990-01-01', CAST(id AS INT)) AS STRING), false,
        concat('item_', id), false, concat('v', id % 9, '.', id % 23, '.', id % 7), false,
        repeat(substr('-=_.+/', CAST(id % 6 AS INT) + 1, 1), 20), false) AS (text, random)""")


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts neighbouring characters, in ordinary texts also as if in capitals and with blanks as underscores."""
    counts = np.zeros((2, _SIZE * _SIZE), np.int64)
    for batch in batches:
        is_random = np.asarray(batch.column("random").to_pylist(), bool)
        for label in (False, True):
            for piece in pieces(batch.column("text").filter(pa.array(is_random == label))):
                codes = _CODES[piece.data]
                if not label:
                    # Unbroken long strings are what the models are to judge, so none of them is an ordinary sample.
                    found = words(piece, _UNBROKEN, False)
                    long = found.ends - found.starts >= SHORTEST_RANDOM
                    inside = np.zeros(len(codes) + 1, np.int64)
                    np.add.at(inside, found.starts[long], 1)
                    np.add.at(inside, found.ends[long], -1)
                    keep = np.cumsum(inside[:-1]) == 0
                    joined = np.where(piece.data == 0x20, _CODES[ord("_")], codes) * keep
                    _count(counts[0], joined)
                    _count(counts[0], _CAPITALS[piece.data] * keep)
                else:
                    _count(counts[1], codes)
    label, pair = np.nonzero(counts)
    yield pa.RecordBatch.from_pydict({"random": label == 1, "pair": pair, "n": counts[label, pair]})


def _count(counts: np.ndarray, codes: np.ndarray) -> None:
    before, after = codes[:-1].astype(np.int64), codes[1:]
    both = (before > 0) & (after > 0)
    counts += np.bincount(before[both] * _SIZE + after[both], minlength=len(counts))


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of every character after every other, random against ordinary.

    `samples` has `text` and `random` (null counts as ordinary).  Only the
    counts of character pairs, at most some 10,000 rows, reach the driver.
    Pairs never seen count once.
    """
    rows = samples.select("text", F.coalesce("random", F.lit(False)).alias("random")).mapInArrow(
        _pairs, "random boolean, pair bigint, n bigint").groupBy("random", "pair").agg(F.sum("n").alias("n")).collect()
    counts = np.ones((2, _SIZE * _SIZE))
    for row in rows:
        counts[int(row.random), row.pair] += row.n
    counts = counts.reshape(2, _SIZE, _SIZE)[:, :, 1:]
    ordinary, random = np.log(counts / counts.sum(axis=2, keepdims=True))
    return np.pad(random - ordinary, ((0, 0), (1, 0)))


def evidence(text: str, model: np.ndarray) -> float:
    """How much better the random model explains a string of identifier characters, as a logarithm."""
    codes = _CODES[np.frombuffer(text.encode(), np.uint8)]
    return float(model[codes[:-1], codes[1:]].sum())


def secret_spans(text: str, model: np.ndarray) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret, in order.  Random strings that touch a pattern's match aren't told again."""
    found = [(*m.span(), kind) for kind, (pattern, group, least) in PATTERNS.items()
             for m in pattern.finditer(text) if len(m[group]) >= least]
    known = list(found)
    for m in _LONG.finditer(text):
        start, end = m.span()
        if evidence(m[0], model) >= LEAST_EVIDENCE and not any(a < end and start < b for a, b, _ in known):
            found.append((start, end, RANDOM))
    order = [*PATTERNS, RANDOM]
    return sorted(found, key=lambda span: (span[0], order.index(span[2])))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(documents: DataFrame, model: np.ndarray, text: str = "text", into: str = "secrets") -> DataFrame:
    """`documents` with the secrets of each text: kind, start and end in code points, in order of start.

    Null and empty texts have none.  Other columns stay as they are; a column
    named `into` is replaced.
    """
    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": kind, "start": start, "end": end} for start, end, kind in
                          secret_spans(value.as_py() or "", model)] for value in texts], _SPANS)

    return documents.withColumn(into, spans(text))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets each pattern finds, a digest of their places, and all secrets as text."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train(documents.select("text", F.lit(False).alias("random")).unionByName(generated_samples(spark)))
    listed = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    known = f"filter(secrets, s -> s.kind != '{RANDOM}')"
    return find_secrets(documents, model).selectExpr(
        "doc_id", *[f"CAST(size(filter(secrets, s -> s.kind = '{kind}')) AS BIGINT) AS n_{kind}" for kind in PATTERNS],
        f"sha2({listed.format(known)}, 256) AS base_sha256", f"{listed.format('secrets')} AS spans")
