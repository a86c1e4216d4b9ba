"""Rule-based quality filter with language-reference histograms.

Two kinds of rules reject a text:

* counts: too few words, or too large a part of them in word sequences that
  the text repeats;
* divergence: the text's mix of character classes, or its share of each very
  common word, lies far from what texts of its language have.  The distance
  is Jensen-Shannon's, from 0 (same mix) to 1 (nothing in common).  A short
  text may lie farther off, by what words drawn at random from its
  language's mix would do at its length.

A language's reference is the mean mix of all its documents, so one scan
writes each document's counts, and the references and verdicts come from
that narrow table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridscore.llm import text_scan
from gridscore.operators.joins import MAX_BROADCAST_ROWS, maybe_broadcast
from gridscore.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEATED_RUN = 8

# How far a long text may lie from its language's mix of characters, or of common
# words, and how many times the distance expected by chance is added for its length.
# The characters of a word depend on each other, so words are what counts as drawn.
CHARACTER_DISTANCE, CHARACTER_SPREAD = 0.14, 2.5
COMMON_DISTANCE, COMMON_SPREAD = 0.08, 1.7

# The most frequent words of English, French, German and Spanish.
COMMON_WORDS = """
the of and to in a is that for it was on with as be by at this are from or an
le la les de des du et en un une que qui est pour dans sur pas au par plus il elle
der die das und den von zu mit sich dem des auf für ist im nicht ein eine als auch
el los las del y por con para una es se no lo su al como más
""".split()

# Characters by kind; all beyond ASCII are one more kind, and so are all others.
CHARACTER_KINDS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                   " \t", "\n\r", ".,;:?!'\"()-", "#*$%&|<>"]

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_KIND = np.full(256, len(CHARACTER_KINDS) + 1)
_KIND[0x80:] = len(CHARACTER_KINDS)
for _n, _characters in enumerate(CHARACTER_KINDS):
    _KIND[list(_characters.encode())] = _n
_KINDS = len(CHARACTER_KINDS) + 2

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_COUNTS_TYPE = (f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}, "
                "characters: array<bigint>, common: array<bigint>>")


def _common_hashes() -> np.ndarray:
    words = list(dict.fromkeys(COMMON_WORDS))
    piece = next(text_scan.pieces(pa.array([" ".join(words)])))
    return text_scan.words(piece, text_scan.NOT_BLANK, True).hashes


def _tally(rows: np.ndarray, kinds: np.ndarray, n_rows: int, n_kinds: int) -> np.ndarray:
    return np.bincount(rows * n_kinds + kinds, minlength=n_rows * n_kinds).reshape(n_rows, n_kinds)


def _repeated_lines(piece: text_scan.Piece, words: text_scan.Words) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(piece.data == 10)
    starts = np.sort(np.concatenate([piece.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([piece.bounds[1:], breaks]))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(piece.bounds, starts, "right") - 1
    keys = text_scan.mixed(piece.hashed(starts, ends) + text.astype(np.uint64))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(text[again], minlength=piece.rows)


def _repeated_words(words: text_scan.Words, n_rows: int) -> np.ndarray:
    """Per text, words inside runs of REPEATED_RUN words that it holds more than once."""
    runs = np.flatnonzero(words.whole_runs(REPEATED_RUN))
    keys = text_scan.runs_hashed(words.hashes, REPEATED_RUN)[runs]
    keys = text_scan.mixed(keys + words.text_of[runs].astype(np.uint64))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    runs = runs[times[which] > 1]
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    depth[runs] += 1
    depth[runs + REPEATED_RUN] -= 1  # runs are distinct, so no place is written twice
    return np.bincount(words.text_of[np.cumsum(depth[:-1]) > 0], minlength=n_rows)


def _counted(piece: text_scan.Piece, common: np.ndarray) -> list[np.ndarray]:
    words = text_scan.words(piece, text_scan.NOT_BLANK, False)
    begins_character = (piece.data & 0xC0) != 0x80
    in_words = begins_character & text_scan.NOT_BLANK[piece.data]
    text = np.repeat(np.arange(piece.rows), np.diff(piece.bounds))[begins_character]
    characters = _tally(text, _KIND[piece.data[begins_character]], piece.rows, _KINDS)
    folded = piece.hashed(words.starts, words.ends, fold_case=True)
    order = np.argsort(common)
    at = np.minimum(np.searchsorted(common[order], folded), len(common) - 1)
    which = np.where(common[order][at] == folded, order[at], len(common))
    return [words.counts, piece.count(in_words), piece.count(_SYMBOLS[piece.data]),
            _repeated_lines(piece, words), _repeated_words(words, piece.rows),
            characters, _tally(words.text_of, which, piece.rows, len(common) + 1)]


def with_counts(documents: DataFrame, column: str = "counts") -> DataFrame:
    """Adds the counts that the rules use, as a struct.

    Words are runs without ASCII white space.  `word_chars` are their
    characters, `n_symbols` the characters of ``#*$%&|<>``, `n_dup_lines`
    lines with a word that equal an earlier line, and `n_repeat_words` words
    in runs of eight that the text holds more than once.  `characters` and
    `common` count its characters by kind and its common words.  A null text
    counts as empty.
    """

    @F.arrow_udf(_COUNTS_TYPE)
    def counts(texts: pa.Array) -> pa.Array:
        common = _common_hashes()
        found = [_counted(piece, common) for piece in text_scan.pieces(texts)]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 5 + [
            np.zeros((0, 1), np.int64)] * 2
        lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(c) + 1) * c.shape[1], pa.int32()),
                                          pa.array(c.ravel())) for c in columns[5:]]
        return pa.StructArray.from_arrays([*map(pa.array, columns[:5]), *lists],
                                          [*COUNTS, "characters", "common"])

    return documents.withColumn(column, counts("text"))


def _share(counts: str) -> str:
    return f"transform({counts}, v -> v / greatest(1D, aggregate({counts}, 0D, (s, v) -> s + v)))"


def _distance(a: str, b: str) -> Column:
    """Jensen-Shannon distance (base 2) between an array of counts and one of shares."""
    part = lambda x, y: f"IF({x} > 0, {x} * log2(2 * {x} / ({x} + {y})), 0D)"
    terms = f"zip_with({_share(a)}, {b}, (p, q) -> ({part('p', 'q')} + {part('q', 'p')}) / 2)"
    return F.expr(f"sqrt(greatest(0D, aggregate({terms}, 0D, (s, v) -> s + v)))")


def _allowed(mean: str, distance: float, spread: float) -> Column:
    """The greatest distance from `mean` that a text of `n_words` words may have.

    The squared distance of n draws from their source is the sum of
    (1 - p) / (8 n ln 2) over all kinds, p being a kind's share.  A kind too
    rare to be drawn adds p / 2.
    """
    chance = f"aggregate({mean}, 0D, (s, p) -> s + least(p / 2, (1 - p) / (8 * ln(2) * greatest(n_words, 1))))"
    return F.expr(f"sqrt({distance ** 2} + {spread ** 2} * {chance})")


def judged(documents: DataFrame) -> DataFrame:
    """Judges (`doc_id`, `lang`, `text`) rows: their counts, `base_failed` by the
    count rules, both distances, and `kept`.

    Documents without a language are compared with others without one.
    Repeated rows are judged alike, and each counts for its language.
    """
    counted = materialize(with_counts(documents.select("doc_id", "lang", "text")).select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "counts.*"), "quality-counts")
    # Each document counts by its shares, so that long ones don't decide alone.
    sums = [F.array(*[F.sum(F.col(c)[i] / F.greatest(F.lit(1), F.col(total))) for i in range(n)]).alias(f"{c}_mean")
            for c, total, n in (("characters", "word_chars", _KINDS),
                                ("common", "n_words", len(set(COMMON_WORDS)) + 1))]
    means = materialize(counted.where(F.col("n_words") >= MIN_WORDS).groupBy("lang").agg(*sums).select(
        "lang", *[F.expr(_share(c)).alias(c) for c in ("characters_mean", "common_mean")]), "quality-references")
    means = maybe_broadcast(means, means.count() <= MAX_BROADCAST_ROWS)
    far = counted.join(means, "lang", "left").select(
        "doc_id", *COUNTS, _distance("characters", "characters_mean").alias("character_distance"),
        _distance("common", "common_mean").alias("common_distance"),
        _allowed("characters_mean", CHARACTER_DISTANCE, CHARACTER_SPREAD).alias("character_limit"),
        _allowed("common_mean", COMMON_DISTANCE, COMMON_SPREAD).alias("common_limit"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))

    near = F.coalesce(F.expr("character_distance <= character_limit AND common_distance <= common_limit"), F.lit(True))
    return far.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & near).drop(
        "character_limit", "common_limit")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "character_distance", "common_distance")
