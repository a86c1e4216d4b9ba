"""Byte-level BPE encoding of texts with shared prefixes encoded once.

The BPE encoding of a word's prefix is the start of an encoding that ends in
one particular token.  So a single token per position, the last one, is all
the state that encoding needs: the next position's last token is the one
token that ends there and would stay apart from the last token before it.

The distinct words of a batch form a trie.  Walking it depth first, which is
the order of the sorted words, each state is computed once for all words that
share the prefix.  Encoded words are kept for later batches.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# About how many bytes of encoded words a task keeps at most, and as much again of older ones.
# Words not seen for long are given up.  Spark keeps a task's process for later ones, so this memory
# stays taken while tasks of other kinds run.
KEPT_BYTES = 32 << 20
# Most pairs of tokens that a task remembers to stay apart.
KEPT_PAIRS = 800_000
# Characters of text whose words are encoded together.
TOGETHER = 1 << 20
# Texts of an Arrow batch that are Python strings at the same time.
TEXTS_AT_ONCE = 1024

# How texts are split into words before merging.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A blank before anything but white space always begins a word.  So texts can be cut there, and
# what stands between blanks (a word with its marks, mostly) needs to be split and encoded once.
_BLANK = regex.compile(r" (?=\P{White_Space})")
_WHITE_SPACE = regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x3001))))


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(other)}


def _bytes_kept(texts: set[str]) -> int:
    """About what texts and their encodings take: two objects each, and up to six bytes a character."""
    return 200 * len(texts) + 6 * sum(map(len, texts))


class _Memory:
    """Encodings by text.  Once they fill KEPT_BYTES, only those used again stay for another round."""

    def __init__(self) -> None:
        self.size = 0
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def unknown(self, texts: set[str]) -> set[str]:
        """The texts not known; all others are in `recent` from now on."""
        new = texts.difference(self.recent)
        self.size += _bytes_kept(new)
        if self.size > KEPT_BYTES:
            self.recent, self.older, new = {}, self.recent, texts
            self.size = _bytes_kept(texts)
        again = new & self.older.keys()
        self.recent.update(zip(again, map(self.older.__getitem__, again)))
        return new - again


class Bpe:
    """Encodes and decodes with a byte-level BPE vocabulary in the JSON format
    of the `tokenizers` library.  Special tokens found in a text are kept as such."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        ids = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in [*ids.items(), *((s.encode(), i) for s, i in special.items())]:
            self.bytes_of[i] = token
        self.ids = ids
        # How each token is made, and when: tokens of one byte come before all merges.
        self.made = [-1] * len(self.bytes_of)
        self.halves = [(-1, -1)] * len(self.bytes_of)
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = (bytes(letters[c] for c in half) for half in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = ids[a + b]
            if self.made[whole] != -1:
                raise ValueError("a token of this vocabulary can be merged in two ways")
            self.merges[ids[a], ids[b]] = self.made[whole] = rank
            self.halves[whole] = ids[a], ids[b]
        # A token that BPE does not make of its own bytes never occurs.
        for whole in sorted(ids.values(), key=self.made.__getitem__):
            left, right = self.halves[whole]
            if left >= 0 and not (self.bytes_of[left] in ids and self.bytes_of[right] in ids
                                  and self._stay_apart(left, right, self.made[whole])):
                del ids[self.bytes_of[whole]]
        self.lengths = [len(t) for t in self.bytes_of]
        self.beginnings = {t[:n] for t in ids for n in range(len(t) + 1)}
        self.nodes, self.node_of, self.endings, self.steps = [b""], {b"": 0}, [[]], {}
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.bytes_of))]
        self.special = {s: self.packed[i] for s, i in special.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")"
                                      ) if special else None
        self.apart: dict[int, bool] = {}
        self.words = _Memory()
        self.after_blank = _Memory()  # what stands between blanks, encoded with the blank before it

    def _stay_apart(self, left: int, right: int, limit: int = 1 << 62) -> bool:
        """Whether merges before the `limit`-th leave two neighbouring tokens as they are.

        Merges are undone from the latest on.  The tokens would have met if
        the parts then facing each other had merged before that.
        """
        made, halves = self.made, self.halves
        while True:
            if self.merges.get((left, right), limit) < limit:
                return False
            if made[left] > made[right]:
                limit, left = made[left], halves[left][1]
            elif made[right] >= 0:  # of equal merges the left one comes first
                limit, right = made[right] + 1, halves[right][0]
            else:
                return True

    def _followed(self, step: int) -> int:
        """Where a byte leads from a node, given as node * 256 + byte.

        A node stands for the longest end of the text so far that begins a
        token; `endings` has the tokens that end there, longest first.
        """
        end = self.nodes[step >> 8] + bytes([step & 255])
        while end not in self.beginnings:
            end = end[1:]
        if end not in self.node_of:
            self.node_of[end] = len(self.nodes)
            self.nodes.append(end)
            self.endings.append([(self.ids[end[n:]], len(end) - n) for n in range(len(end)) if end[n:] in self.ids])
        self.steps[step] = self.node_of[end]
        return self.steps[step]

    def _learn(self, words: set[str]) -> None:
        """Encodes words, depth first along the trie of their bytes."""
        steps, endings, apart = self.steps, self.endings, self.apart
        # For each node of the path down to the current one: the tokens that may end there, and the one that does.
        before, nodes, last = b"", [0], [-1]
        for word in sorted(w.encode() for w in words):
            shared = len(os.path.commonprefix((before, word)))
            del nodes[shared + 1:], last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                step = nodes[-1] << 8 | word[end - 1]
                node = steps.get(step) or self._followed(step)
                nodes.append(node)
                for token, length in endings[node]:
                    if length == end:
                        break
                    pair = last[end - length] << 32 | token
                    stays = apart.get(pair)
                    if stays is None:
                        stays = apart[pair] = self._stay_apart(last[end - length], token)
                    if stays:
                        break
                last.append(token)
            tokens, end = [], len(word)
            while end:
                tokens.append(self.packed[last[end]])
                end -= self.lengths[last[end]]
            tokens.reverse()
            self.words.recent[word.decode()] = b"".join(tokens)
            before = word
        if len(apart) > KEPT_PAIRS:
            apart.clear()

    def _between_blanks(self, text: str) -> Iterator[list[str]]:
        """A text without special tokens, cut at blanks, in lists of bounded size."""
        start = 0
        while start < len(text):
            cut = _BLANK.search(text, start + TOGETHER) if len(text) > start + TOGETHER else None
            part = text[start:cut.start()] if cut else text[start:]
            start += len(part)
            plain = not part.endswith(" ") and not any(" " + c in part for c in _WHITE_SPACE)
            yield part.split(" ") if plain else _BLANK.split(part)

    def _joined(self, lists: list[list[str]]) -> list[bytes]:
        """The ids of texts that are cut at blanks."""
        first_words = [_WORDS.findall(texts[0]) for texts in lists]
        words = {text: _WORDS.findall(" " + text) for text in self.after_blank.unknown(set(chain.from_iterable(islice(texts, 1, None) for texts in lists)))}
        self._learn(self.words.unknown(set(chain.from_iterable(chain(words.values(), first_words)))))
        of_word, after_blank = self.words.recent.__getitem__, self.after_blank.recent
        for text, parts in words.items():
            after_blank[text] = b"".join(map(of_word, parts))
        return [b"".join(chain(map(of_word, first), map(after_blank.__getitem__, islice(texts, 1, None))))
                for first, texts in zip(first_words, lists)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting, lists, size = [], [], 0

        def finish() -> None:
            for (ids, at), found in zip(waiting, self._joined(lists)):
                ids[at] = found
            waiting.clear()
            lists.clear()

        for ids, text in zip(out, texts):
            for n, part in enumerate(self.specials.split(text) if self.specials else [text]):
                if n % 2:
                    ids.append(self.special[part])
                    continue
                for cut in self._between_blanks(part):
                    waiting.append((ids, len(ids)))
                    ids.append(b"")
                    lists.append(cut)
                size += len(part)
                if size > TOGETHER:
                    finish()
                    size = 0
        finish()
        return [b"".join(ids) for ids in out]

    def encode_array(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of an Arrow array, null like empty, a part of them at a time."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            yield from self.encode([t or "" for t in texts.slice(start, TEXTS_AT_ONCE).to_pylist()])

    def decode(self, ids: bytes) -> str:
        """The text of some ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


class SharedBpe:
    """A vocabulary sent to all tasks once; each Python process builds its own encoder with `get`."""

    built: dict[str, Bpe] = {}

    def __init__(self, spark: SparkSession, path: str | None = None):
        text = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")
        self.name, self.text = hashlib.sha256(text.encode()).hexdigest(), spark.sparkContext.broadcast(text)

    def get(self) -> Bpe:
        if self.name not in self.built:
            self.built[self.name] = Bpe(self.text.value)
        return self.built[self.name]


def with_ids(documents: DataFrame, column: str = "ids", vocabulary: str | None = None) -> DataFrame:
    """Adds the token ids of each row's `text`, packed as little-endian 32-bit numbers.

    `vocabulary` is the path of a byte-level BPE vocabulary (JSON), readable
    where the job is started; the default is byte_bpe_50k.json in the folder
    that TOKENIZER_DIR names.  A null text has no ids, like an empty one.
    """
    shared = SharedBpe(documents.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(list(shared.get().encode_array(texts)), pa.binary())

    return documents.withColumn(column, encode("text"))


def with_text(encoded: DataFrame, column: str = "decoded", ids: str = "ids",
              vocabulary: str | None = None) -> DataFrame:
    """Adds the text that packed token ids stand for, special tokens included; null ids give an empty text."""
    shared = SharedBpe(encoded.sparkSession, vocabulary)

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        bpe = shared.get()
        return pa.array([bpe.decode(i.as_py() or b"") for i in packed], pa.string())

    return encoded.withColumn(column, decode(ids))


def round_trip_digests(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encodes each text and decodes its ids again: `doc_id`, `n_tokens` and digests of both.

    One process does both for a row, so that a task holds one encoder, and
    ids and texts don't travel back.
    """
    shared = SharedBpe(documents.sparkSession, vocabulary)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.get()
        for batch in batches:
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                    for ids in bpe.encode_array(batch.column("text"))]
            counts, of_ids, of_text = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        digests, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document and decodes the ids again: token counts and digests of both."""
    return round_trip_digests(spark.read.parquet(f"{folder}/documents.parquet"))
