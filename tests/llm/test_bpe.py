"""BPE encoding against the tokenizers library."""

import os
import random
import sys
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridscore.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def own():
    with open(PATH, encoding="utf-8") as f:
        return bpe.Bpe(f.read())


def check(library, own, texts):
    for text, ids in zip(texts, own.encode(texts)):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == wanted, text[:80]
        assert own.decode(ids) == library.decode(wanted, skip_special_tokens=False)


def test_every_character_is_split_alike(library, own):
    every = [chr(c) for c in range(1, sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = ["a" + " ".join(every[i:i + 997]) + "b  c" for i in range(0, 0x20000, 997)]
    check(library, own, texts)


def test_random_strings(library, own):
    rng = random.Random(6)
    letters = ["a", "aa", "e", "in", "the", "ing", " ", "  ", "\n", "\t", "'s", "'ll", "é", "ß", "1", "20", "!",
               "--", "<|endoftext|>", "<|", "A", "TH", "漢", "🙂", " ", "\x1c", "\x85", "\0"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["", "<|endoftext|>", "<|endoftext|><|endoftext|> ", "a" * 5000, "ab" * 3000, " " * 4000]
    check(library, own, texts)


def test_small_memory(library, own, monkeypatch):
    monkeypatch.setattr(bpe, "TOGETHER", 50)
    monkeypatch.setattr(bpe, "KEPT_BYTES", 5000)
    rng = random.Random(7)
    check(library, own, ["".join(rng.choices(["of the", " ", "\n", "x1", "é,", "  the"], k=400)) for _ in range(30)])


def test_encodings_of_many_words_are_given_up():
    with open(PATH, encoding="utf-8") as f:
        encoder = bpe.Bpe(f.read())
    rng = random.Random(8)
    for _ in range(8):
        encoder.encode([" ".join("".join(rng.choices("aeinorst", k=9)) for _ in range(50_000))])
    kept = [texts for m in (encoder.words, encoder.after_blank) for texts in (m.recent, m.older)]
    assert sum(200 * len(texts) + 6 * sum(map(len, texts)) for texts in kept) < 140e6


def test_round_trip_of_a_table(spark):
    rows = [(1, "Hello <|endoftext|> world", "x"), (2, None, "y"), (2, "", "y"), (None, "a\r\n b", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = bpe.with_text(bpe.with_ids(frame, "packed"), ids="packed")
    assert [r.decoded for r in found.collect()] == [r[1] or "" for r in rows]
    assert found.columns == ["doc_id", "text", "ids", "packed", "decoded"]
    assert bpe.with_ids(frame.where("false")).count() == 0

def test_digests_of_a_table(spark):
    texts = ["Hello <|endoftext|> world", None, "", "a\r\n b"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = [r.ids for r in bpe.with_ids(frame).orderBy("doc_id").collect()]
    wanted = [(n, len(i) // 4, sha256(i).hexdigest(), sha256((t or "").encode()).hexdigest())
              for n, (i, t) in enumerate(zip(ids, texts))]
    assert sorted(map(tuple, bpe.round_trip_digests(frame).collect())) == wanted
    assert bpe.round_trip_digests(frame.where("false")).count() == 0
