"""Finds benchmark passages in documents by winnowed fingerprints.

A passage is a run of `WINDOW` consecutive words of a benchmark item (all of
its words, if it has fewer).  Both sides are winnowed: from every window the
k-gram with the smallest hash is kept as a fingerprint.  Equal windows keep
equal fingerprints, so every shared passage has at least one in common,
while only about a quarter of all k-grams is looked up.  Each common
fingerprint is then extended word by word in both directions, and counts if
the shared span is as long as a passage.

Benchmarks are small beside the documents: their fingerprints go to all
tasks, and documents are scanned in place, without a shuffle.  Benchmarks
beyond `BLOCK_CHARS` are split into blocks of bounded size, and one scan is
made for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridscore.llm import text_scan
from gridscore.llm.columns import unused_name
from gridscore.sources.scratch import materialize

WINDOW = 13
# Characters of benchmark text whose fingerprints are held by a task at once.
BLOCK_CHARS = 50_000_000

OVERLAP = "struct<n_words: bigint, spans: array<struct<first: int, last: int>>, items: array<string>>"
_OVERLAP_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
    ("items", pa.list_(pa.string()))])


def _fingerprints(words: text_scan.Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the k-grams that winnowing keeps."""
    k = (window + 1) // 2
    grams = text_scan.runs_hashed(words.hashes, k)
    whole = words.whole_runs(window)
    n, reach = len(whole), window - k + 1
    least = grams[:n].copy()
    for j in range(1, reach):
        np.minimum(least, grams[j:j + n], out=least)
    kept = np.zeros(len(grams), bool)
    for j in range(reach):
        kept[j:j + n] |= whole & (grams[j:j + n] == least)
    at = np.flatnonzero(kept)
    return at, grams[at]


class PassageIndex:
    """The fingerprints of some benchmark items, ready for lookup.

    `levels` has, for each passage length, the sorted fingerprints, where in
    the items they stand, and a table that rules most hashes out at once.
    Places with the same words around them are looked up as one.
    """

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int = WINDOW):
        self.ids = ids
        found = [text_scan.words(p, text_scan.ALPHANUMERIC, True)
                 for p in text_scan.pieces(pa.array(texts, pa.string()))]
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *(w.hashes for w in found)])
        counts = np.concatenate([np.zeros(0, np.int64), *(w.counts for w in found)])
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.levels = {}
        lengths = np.minimum(counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            self.levels[length] = self._level(np.flatnonzero(lengths == length), length)

    def _level(self, items: np.ndarray, length: int) -> tuple:
        word_lists = [self.hashes[self.first[i]:self.first[i + 1]] for i in items]
        sizes = np.array([len(w) for w in word_lists])
        own_first = np.concatenate([[0], np.cumsum(sizes)])
        words = text_scan.Words(np.arange(own_first[-1]), np.arange(own_first[-1]),
                                np.concatenate(word_lists), own_first)
        at, grams = _fingerprints(words, length)
        item = items[words.text_of[at]]
        place = at - own_first[words.text_of[at]] + self.first[item]
        # The words within reach decide what a place can match.
        reach = length - (length + 1) // 2
        around = grams.copy()
        for step in range(-reach, length):
            to = place + step
            inside = (to >= self.first[item]) & (to < self.first[item + 1])
            near = np.where(inside, self.hashes[np.clip(to, 0, len(self.hashes) - 1)], 0)
            around = text_scan.mixed(around + near.astype(np.uint64))
        order = np.lexsort((item, around, grams))
        grams, around, item, place = grams[order], around[order], item[order], place[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (around[1:] != around[:-1])
        groups = np.flatnonzero(new)
        owners = np.split(item, groups[1:])
        possible = np.zeros(1 << 20, bool)
        possible[grams & np.uint64((1 << 20) - 1)] = True
        return grams[groups], place[groups], item[groups], owners, possible

    def search(self, words: text_scan.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Shared spans (first word, word after the last) and, separately, pairs
        of text and item that share one."""
        spans, pairs = [], []
        for length, (grams, places, homes, owners, possible) in self.levels.items():
            at, hashes = _fingerprints(words, length)
            likely = possible[hashes & np.uint64((1 << 20) - 1)]
            at, hashes = at[likely], hashes[likely]
            low = np.searchsorted(grams, hashes, "left")
            many = np.searchsorted(grams, hashes, "right") - low
            at = np.repeat(at, many)
            if not len(at):
                continue
            group = np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
            k = (length + 1) // 2
            there, item, text = places[group], homes[group], words.text_of[at]
            left = self._extended(words, at, there, text, item, -1, length - k)
            right = self._extended(words, at + k - 1, there + k - 1, text, item, 1, length - k)
            long = left + k + right >= length
            spans.append(np.stack([(at - left)[long], (at + k + right)[long]]))
            hits = np.unique(np.stack([text[long], group[long]]), axis=1)
            pairs += [np.stack([np.full(len(owners[g]), t), owners[g]]) for t, g in hits.T]
        if not pairs:
            return (np.zeros(0, np.int64),) * 4
        first, last = np.unique(np.concatenate(spans, axis=1), axis=1)
        text, item = np.unique(np.concatenate(pairs, axis=1), axis=1)
        return first, last, text, item

    def _extended(self, words, at, there, text, item, step: int, most: int) -> np.ndarray:
        """How many more words agree in one direction, `most` at most."""
        grown, going = np.zeros(len(at), np.int64), np.ones(len(at), bool)
        for n in range(1, most + 1):
            a, b = at + step * n, there + step * n
            going &= ((a >= words.first[text]) & (a < words.first[text + 1])
                      & (b >= self.first[item]) & (b < self.first[item + 1]))
            going[going] = words.hashes[a[going]] == self.hashes[b[going]]
            grown += going
        return grown

    def overlaps(self, texts: pa.Array) -> pa.Array:
        """For each text its number of words, shared spans and items."""
        n_words, spans, span_counts, items, item_counts = [], [], [], [], []
        for piece in text_scan.pieces(texts):
            words = text_scan.words(piece, text_scan.ALPHANUMERIC, True)
            first, last, text, item = self.search(words)
            home = words.text_of[first]
            n_words.append(words.counts)
            spans.append(np.stack([first, last]) - words.first[home])
            span_counts.append(np.bincount(home, minlength=piece.rows))
            items += [self.ids[i] for i in item]
            item_counts.append(np.bincount(text, minlength=piece.rows))
        first, last = np.concatenate([np.zeros((2, 0), np.int64), *spans], axis=1).astype(np.int32)
        offsets = lambda counts: pa.array(np.concatenate([[0], *counts]).cumsum(), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *n_words])),
             pa.ListArray.from_arrays(offsets(span_counts), pa.StructArray.from_arrays(
                 [pa.array(first), pa.array(last)], ["first", "last"])),
             pa.ListArray.from_arrays(offsets(item_counts), pa.array(items, pa.string()))],
            fields=list(_OVERLAP_TYPE))


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[pd.DataFrame]:
    """The benchmark's items, in blocks of about `block_chars` characters."""
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()


def _scan(spark: SparkSession, block: pd.DataFrame, window: int) -> Callable:
    index = spark.sparkContext.broadcast(PassageIndex(list(block["id"]), list(block["text"]), window))

    @F.arrow_udf(OVERLAP)
    def overlaps(texts: pa.Array) -> pa.Array:
        return index.value.overlaps(texts)

    return overlaps


def with_overlap(documents: DataFrame, benchmark: DataFrame, column: str = "overlap",
                 window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Adds what each document's `text` shares with the benchmark's items.

    `column` becomes a struct: `n_words`; `spans`, the shared runs of words
    (first word from 0, word after the last), which may overlap; `items`, the
    distinct ids of items of which a passage occurs, sorted as strings.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A null or empty text has no words.  Items without words
    match nothing; an item without an id marks spans but is not listed; rows
    with the same id are one item.  Repeated documents are each scanned, and
    all other columns stay, except one that is already called `column`.
    """
    blocks: list[str] = []
    for block in _blocks(benchmark, block_chars):
        name = f"{column}_{len(blocks)}_"
        if blocks:
            documents = materialize(documents, "overlap")
        documents = documents.withColumn(name, _scan(documents.sparkSession, block, window)("text"))
        blocks.append(name)
    parts = [F.col(name) for name in blocks]
    return documents.withColumn(column, F.struct(
        parts[0]["n_words"].alias("n_words"),
        F.array_distinct(F.concat(*[p["spans"] for p in parts])).alias("spans"),
        F.array_sort(F.array_distinct(F.array_compact(F.concat(*[p["items"] for p in parts])))
                     ).alias("items"))).drop(*blocks)


def hit_words(overlap: str) -> F.Column:
    """How many words the spans of an overlap column cover together."""
    return F.expr(f"""CAST(size(array_distinct(flatten(transform({overlap}.spans,
        s -> sequence(s.first, s.last - 1))))) AS BIGINT)""")


def contaminated(n_hit: F.Column, n_words: F.Column) -> F.Column:
    """A document is contaminated if a twentieth of its words or more is benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and whether that is too much.

    One row per document: its words, those inside benchmark passages, the
    number of items found and the SHA-256 of their comma-joined ids.
    """
    found = with_overlap(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))
    counted = found.select("doc_id", F.col("overlap.n_words").alias("n_words"),
                           hit_words("overlap").alias("n_hit"), F.col("overlap.items").alias("items"))
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with the columns they came with."""
    overlap = unused_name(documents, "overlap")
    found = with_overlap(documents, benchmark, overlap)
    return found.where(~contaminated(hit_words(overlap), F.col(f"{overlap}.n_words"))).drop(overlap)
