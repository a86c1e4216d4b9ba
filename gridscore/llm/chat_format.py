"""Formats conversations with a chat template and marks what to train on.

A template is a black box from turns to text.  Each conversation is rendered
once for every number of turns, and consecutive outputs are compared: what
the longer one adds is the new turn's span.  An output that does not begin
with the one before it shows a template that rewrites history; then no span
is right, so none is given and the sample is marked.  Inside an assistant's
span, the text itself lies where two renderings with other texts begin to
differ, up to where they agree again.

A conversation is one sample, however long.  Rendering every prefix takes time
that grows with the square of the turns, so the prefixes of a long one are
dealt out to tasks, `PREFIXES` at a time.  Every task has all turns before them.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIXES = 32
# Texts without a common character, for finding where a template puts a text.
PROBES = ("x", "y")
LEARNED_ROLE = "assistant"

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

_ESCAPED = re.compile(r"[\\<\[\]]")
_TURN = re.compile(r"<s>\[((?:[^\\\]]|\\.)*)\]((?:[^\\<]|\\.)*)</s>\n", re.DOTALL)


def escape(text: str) -> str:
    """Puts a backslash before every character that a control string begins or ends with."""
    return _ESCAPED.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def default_template(turns: Turns) -> str:
    """``<s>[role]text</s>`` and a line break for each turn; no text can imitate these marks."""
    return "".join(f"<s>[{escape(role)}]{escape(text)}</s>\n" for role, text in turns)


def read_back(formatted: str) -> Turns:
    """The turns that the default template has formatted."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def rendered(turns: Turns, template: Template = default_template, first: int = 0,
             stop: int | None = None) -> tuple[str, list[tuple[int, int]], bool]:
    """The formatted turns, the spans of learned texts, and whether the template rewrites history.

    With `first` and `stop`, only turns from `first` to before `stop` are looked
    at, and what is formatted ends with them unless the template rewrites history.
    """
    spans, before = [], template(turns[:first])
    for n, (role, text) in enumerate(turns[first:stop], first):
        output = template(turns[:n + 1])
        if not output.startswith(before):
            return template(turns), [], True
        if role == LEARNED_ROLE:
            a, b = (template([*turns[:n], (role, probe)])[len(before):] for probe in PROBES)
            start = len(os.path.commonprefix([a, b]))
            after = len(os.path.commonprefix([a[start:][::-1], b[start:][::-1]]))
            stop = len(output) - after
            spans.append((min(len(before) + start, stop), stop))
        before = output
    return before, spans, False


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _output(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


_SPANS = "array<struct<start: bigint, stop: bigint>>"
_PART = f"conv_id bigint, first bigint, n_turns bigint, formatted string, learned {_SPANS}, rewrites_history boolean"
_PART_SCHEMA = pa.schema([
    *((c, pa.int64()) for c in ("conv_id", "first", "n_turns")), ("formatted", pa.string()),
    ("learned", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
    ("rewrites_history", pa.bool_())])


def format_conversations(conversations: DataFrame, template: Template = default_template) -> DataFrame:
    """Formats (`conv_id`, `turn`, `role`, `text`) rows into one sample per conversation.

    `learned` has the spans of assistant texts in `formatted`.  Turns are in
    order of `turn`, those without one first, equal ones by role and text;
    repeated rows are turns of their own.  Null roles and texts are empty.
    Rows without a conv_id form one conversation.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            turns = [(turn["role"], turn["text"]) for turn in row["turns"]]
            first, stop = row["first"], row["first"] + PREFIXES
            formatted, learned, rewrites = rendered(turns, template, first, stop)
            yield _output([{
                "conv_id": row["conv_id"], "first": first, "n_turns": len(turns),
                "formatted": formatted if stop >= len(turns) else None,
                "learned": [{"start": a, "stop": b} for a, b in learned], "rewrites_history": rewrites}], _PART_SCHEMA)

    whole = conversations.select(
        F.col("conv_id").cast("long"), F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("turn")
    ).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    dealt = whole.select("conv_id", "turns", F.explode(F.expr(f"sequence(0, size(turns) - 1, {PREFIXES})")).alias("first"))
    return dealt.repartition("conv_id", "first").mapInArrow(parts, _PART).groupBy("conv_id").agg(
        F.max_by("formatted", "first").alias("formatted"),
        F.sort_array(F.flatten(F.collect_list("learned"))).alias("learned"),
        F.bool_or("rewrites_history").alias("rewrites_history"), F.max("n_turns").alias("n_turns")).select(
        "conv_id", "n_turns", "formatted", F.when(F.col("rewrites_history"), F.expr(f"CAST(array() AS {_SPANS})")).otherwise(
            F.col("learned")).alias("learned"), "rewrites_history")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations with the default template and checks the output by reading it back.

    Per conversation: its turns, the SHA-256 of all roles and texts (a line
    break after each), length and SHA-256 of the texts to learn from, and
    the length of the formatted sample.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sample in _rows(batches):
            turns, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = 0
            formatted = sample["formatted"]
            for role, text in read_back(formatted):
                n_turns += 1
                turns.update(f"{role}\n{text}\n".encode())
            for span in sample["learned"]:
                text = unescape(formatted[span["start"]:span["stop"]])
                loss_chars += len(text)
                learned.update(text.encode())
            yield _output([{"conv_id": sample["conv_id"], "n_turns": n_turns, "turns_sha256": turns.hexdigest(),
                            "loss_chars": loss_chars, "loss_sha256": learned.hexdigest(),
                            "formatted_chars": len(formatted)}], schema)

    kinds = {"conv_id": "bigint", "n_turns": "bigint", "turns_sha256": "string", "loss_chars": "bigint",
             "loss_sha256": "string", "formatted_chars": "bigint"}
    schema = pa.schema([(c, pa.int64() if k == "bigint" else pa.string()) for c, k in kinds.items()])
    return format_conversations(conversations).mapInArrow(digests, ", ".join(f"{c} {k}" for c, k in kinds.items()))
