"""Chat formatting with a loss mask, for any template.

A template is a function from a conversation's turns to one string; nothing
else is known about it. The conversation is rendered turn by turn: what a
longer prefix adds to the output is the span of its last turn. Where the
outputs of two prefixes part before the end of the shorter one, the template
rewrites history, and no mask over the earlier turns would hold; such
conversations are marked and have no loss spans. The text within a turn's span
is found by rendering the turn once more with a single character in its place.

``instruct_template`` is a template whose output can be read back: control
strings inside texts are escaped, and ``read_turns`` undoes that.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# A character of the private use area takes a text's place.
PROBE = "\ue000"

# Control strings, with any number of escaping backslashes after the first character.
_CONTROL = re.compile(r"([<\[])(\\*)(?=/?s>|/?INST\]|/?ROLE[ \]])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=/?s>|/?INST\]|/?ROLE[ \]])")
_TURN = re.compile(
    r"<s>\[INST\] (?P<user>.*?) \[/INST\]|<s>(?P<assistant>.*?)</s>|\[ROLE (?P<role>(?:[^\\\]]|\\.)*)\](?P<text>.*?)\[/ROLE\]", re.S)


def escape(text: str) -> str:
    """Put one more backslash into each control string."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def instruct_template(turns: list[Turn]) -> str:
    """Instructions in ``[INST]`` marks, answers up to ``</s>``; other roles are named."""
    out = []
    for role, text in turns:
        text = escape(text)
        if role == "user":
            out.append(f"<s>[INST] {text} [/INST]")
        elif role == "assistant":
            out.append(f"<s>{text}</s>")
        else:
            name = re.sub(r"([\\\]])", r"\\\1", role)
            out.append(f"[ROLE {name}]{text}[/ROLE]")
    return "".join(out)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``instruct_template`` was given."""
    turns = []
    for m in _TURN.finditer(formatted):
        if m["user"] is not None:
            turns.append(("user", unescape(m["user"])))
        elif m["assistant"] is not None:
            turns.append(("assistant", unescape(m["assistant"])))
        else:
            turns.append((re.sub(r"\\(.)", r"\1", m["role"], flags=re.S), unescape(m["text"])))
    return turns


def text_spans(template: Template, turns: list[Turn]) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and where each turn's text lies in it; None if the template rewrites history."""
    before, spans = template([]), []
    for i, (role, _) in enumerate(turns):
        now = template(turns[:i + 1])
        if not now.startswith(before):
            return template(turns), None
        probed = template([*turns[:i], (role, PROBE)])
        # The texts before may hold the same character; this turn's comes after them.
        start = probed.find(PROBE, len(before))
        after = len(probed) - start - 1
        if start < 0 or len(now) - after < start or os.path.commonprefix([now, probed[:start]]) != probed[:start]:
            return template(turns), None
        spans.append((start, len(now) - after))
        before = now
    return before, spans


def formatted(conversations: DataFrame, template: Template = instruct_template, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Render each conversation of ``conversations`` (conv_id, turn, role, text; other columns are ignored).

    Rows are taken by turn, null first, then by role and text; repeated rows
    are turns like others. Null roles and texts count as empty. Returns
    ``conv_id``, ``n_turns``, ``formatted``, ``loss_spans`` (start and end of
    each text of a ``learned`` role, in code points) and ``rewrites_history``;
    where that is true, ``loss_spans`` is null.
    """
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, texts, masks = [], [], []
            for rows in batch.column(1).to_pylist():
                conversation = [(r["role"], r["text"]) for r in rows]
                text, spans = text_spans(template, conversation)
                counts.append(len(rows))
                texts.append(text)
                masks.append(None if spans is None else [
                    {"start": a, "end": b} for (a, b), (role, _) in zip(spans, conversation) if role in learned])
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(texts, pa.string()),
                 pa.array(masks, pa.list_(span)), pa.array([m is None for m in masks])],
                names=["conv_id", "n_turns", "formatted", "loss_spans", "rewrites_history"])

    return turns.mapInArrow(
        run, "conv_id long, n_turns long, formatted string, loss_spans array<struct<start: long, end: long>>, "
             "rewrites_history boolean")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as lengths and SHA-256 digests.

    ``turns_sha256`` is taken over role, line break, text and line break of
    each turn; ``loss_chars`` and ``loss_sha256`` over the text under the loss
    mask, without escapes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append((
                    conv_id, len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted(conversations).select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
