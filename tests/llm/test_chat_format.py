"""Chat formatting against plain digests, with other templates, and on odd rows.

All conversations here are made up for these tests.
"""

import hashlib
import random

from gridscore.llm import chat_format

PARTS = ["</s>", "<s>[user]", "[INST]", "\\", "\\\\", "]", "é", "漢", "\n", "ok", "<", ""]


def conversations(seed):
    rng = random.Random(seed)
    for conv_id in range(25):
        for turn in range(rng.choice([1, 2, 5, 90])):
            yield (conv_id, turn, rng.choice(["user", "assistant", "system", "]</s>"]),
                   "".join(rng.choices(PARTS, k=rng.randint(0, 8))))


def test_digests(spark):
    rows = list(conversations(12)) + [(None, 1, None, None), (99, 3, "assistant", None), (99, None, "user", "first")]
    rows += [(77, 5, "assistant", f"{i:04}") for i in range(200)] + [(78, 0, "assistant", "twice")] * 2
    shuffled = random.Random(0).sample(rows, len(rows))
    found = {r.conv_id: r for r in chat_format.conversation_digests(
        spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string")).collect()}
    assert found.keys() == {r[0] for r in rows}
    for conv_id, r in found.items():
        turns = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == conv_id))
        every = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(every.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r.formatted_chars > len(every)


def test_other_templates():
    turns = [("system", "Be brief"), ("user", "Hi"), ("assistant", "Hello there"), ("user", "Bye"), ("assistant", "")]
    plain = lambda turns: "BEGIN " + "".join(f"{role}: {text}\n" for role, text in turns)
    text, spans, rewrites = chat_format.rendered(turns, plain)
    assert [text[a:b] for a, b in spans] == ["Hello there", ""] and not rewrites
    only_last = lambda turns: "".join(f"{r}: {t if n == len(turns) else '...'}\n" for n, (r, t) in enumerate(turns, 1))
    assert chat_format.rendered(turns, only_last) == (only_last(turns), [], True)


def test_texts_that_look_like_the_template():
    texts = ["<b>bold</b>", "\n", "<|im_end|>", "", "<", "[/INST]", "</s>", " a ", "x", "y", "xy", "Assistant:", "im_end|>\n<|im_start|>"]
    templates = [
        lambda turns: "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in turns),
        lambda turns: "".join(f"<s>[INST] {t} [/INST]" if r == "user" else f"{t}</s>" for r, t in turns),
        lambda turns: "".join(f"\n\n{r.capitalize()}: {t}" for r, t in turns)]
    for template in templates:
        turns = [turn for text in texts for turn in (("user", text), ("assistant", text))]
        formatted, spans, rewrites = chat_format.rendered(turns, template)
        assert not rewrites and [formatted[a:b] for a, b in spans] == texts


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string, part int, formatted int")
    assert chat_format.conversation_digests(empty).count() == 0


def test_long_conversations_are_one_sample(spark):
    def template(turns):
        shown = [(r, t) for r, t in turns if r != "late"] if len(turns) > 70 else turns
        return "BEGIN " + "".join(f"{r}: {t} ({turns[0][1]})\n" for r, t in shown)

    rows = [(1, n, ["user", "assistant"][n % 2] if n else "system", f"text {n}") for n in range(100)]
    rows += [(2, n, r, t) for _, n, r, t in rows[:80] if n != 40] + [(2, 40, "late", "gone")]
    rows += [(3, n, "assistant" if n else "user", f"at {n}") for n in (0, 32, 64)]
    found = {r.conv_id: r for r in chat_format.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), template).collect()}
    assert {i: (r.n_turns, r.rewrites_history) for i, r in found.items()} == {1: (100, False), 2: (80, True), 3: (3, False)}
    for conv_id, r in found.items():
        turns = [(role, text) for c, _, role, text in sorted(rows) if c == conv_id]
        assert r.formatted == template(turns)
        learned = [] if r.rewrites_history else [text for role, text in turns if role == "assistant"]
        assert [r.formatted[a:b] for a, b in r.learned] == learned
