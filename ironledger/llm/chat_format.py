"""Formatting conversations with a chat template that is treated as a black box.

A template is any function from turns to one string. Rendering the conversation
turn by turn shows where each turn lies: what the new output adds to the last
one. If the last output is not a prefix of the new one, the template rewrites
history. Inside a turn, a second rendering with a probe character for its text
shows where the text starts.

A black box has to render each prefix whole, so time grows with the square of a
conversation's turns; memory grows with its length alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.session import ship_functions

Turns = list[tuple[str, str]]


class Formatted(NamedTuple):
    """Output, span of each turn, span of each turn's text, and whether history was rewritten."""

    output: str
    turns: list[tuple[int, int]]
    texts: list[tuple[int, int]]
    rewrites: bool


def escaped(text: str) -> str:
    """Text in which no control string can begin: ``<|`` gets a backslash, ``<\\\\|`` one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "<" in text else text


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: Turns) -> str:
    """Each turn between ``<|im_start|>`` with its role and ``<|im_end|>``."""
    return "".join(
        f"<|im_start|>{escaped(role).replace(chr(10), '<|n|>')}\n{escaped(text)}<|im_end|>\n" for role, text in turns)


def read_turns(output: str) -> Turns:
    """The turns that ``marked_turns`` was given."""
    found = re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", output, re.DOTALL)
    return [(unescaped(role.replace("<|n|>", "\n")), unescaped(text)) for role, text in found]


def formatted(turns: Turns, template: Callable[[Turns], str] = marked_turns) -> Formatted:
    """Render a conversation turn by turn and locate its turns and their texts."""
    last, spans, texts, rewrites = template([]), [], [], False
    for k, (role, text) in enumerate(turns):
        output = template(turns[: k + 1])
        rewrites = rewrites or not output.startswith(last)
        known = 0 if rewrites else len(last)
        probed = template([*turns[:k], (role, "\x02" if text.startswith("\x01") else "\x01")])
        # The text starts where the outputs part; what follows the probe follows the text too.
        start = known + len(commonprefix([output[known:], probed[known:]]))
        spans.append((known, len(output)))
        texts.append((start, len(output) - (len(probed) - start - 1)))
        last = output
    return Formatted(last, spans, texts, rewrites)


def _rendered(template: Callable[[Turns], str]):
    def run(batches):
        for batch in batches:
            rows = []
            for conversation in batch.column("turns").to_pylist():
                done = formatted([(t["role"], t["text"]) for t in conversation], template)
                loss = [span for t, span in zip(conversation, done.texts, strict=True) if t["role"] == "assistant"]
                rows.append((done.output, [{"start": a, "end": b} for a, b in done.turns],
                             [{"start": a, "end": b} for a, b in loss], done.rewrites))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *[pa.array(c, t) for c, t in zip(columns, (pa.string(), span, span, pa.bool_()), strict=True)]],
                names=["conv_id", "formatted", "turn_spans", "loss_spans", "rewrites_history"])

    return run


def formatted_conversations(turns: DataFrame, template: Callable[[Turns], str] = marked_turns) -> DataFrame:
    """Format conversations and mask the assistant's texts for the loss.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Rows
    are put in order of turn, then role and text. Null roles and texts count as
    empty, a null conv_id as a conversation of its own.

    Returns one row per conversation: conv_id, formatted, turn_spans, loss_spans
    (start and end in code points) and rewrites_history.
    """
    ship_functions()
    empty = F.lit("")
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role"), empty).alias("role"),
        F.coalesce(F.col("text"), empty).alias("text"))
    rows = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    span = "array<struct<start: long, end: long>>"
    return rows.mapInArrow(
        _rendered(template), f"conv_id long, formatted string, turn_spans {span}, loss_spans {span}, rewrites_history boolean")


def _read_back(batches):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for batch in batches:
        rows = []
        for output, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
            turns = read_turns(output)
            loss = "".join(unescaped(output[s["start"] : s["end"]]) for s in spans)
            rows.append((len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(loss), sha(loss), len(output)))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *[pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]],
            names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns and loss texts of each conversation, read back from its formatted form."""
    return formatted_conversations(turns).mapInArrow(
        _read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
