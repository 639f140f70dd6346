"""Formatting conversations for training, with a mask of what the model learns.

The template is a black box that renders a list of messages. Successive
prefixes of a conversation are rendered, and where one output continues the
other, the added part is the new turn's span. A template that changes what it
had written before is found out by the same comparison.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

Message = tuple[str, str]
Template = Callable[[list[Message]], str]

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    r"""Text in which no control string begins: `<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line, without control strings."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\([\\n])", lambda m: "\n" if m[1] == "n" else "\\", unescape(role))


def chat_markup(messages: list[Message]) -> str:
    """Each turn between control strings, its role on the first line."""
    return "".join(f"{START}{escape_role(role)}\n{escape(text)}{END}\n" for role, text in messages)


def format_turns(turns: DataFrame, template: Template = chat_markup) -> DataFrame:
    """One row per turn: conv_id, place (0, 1, ...), role, formatted (what the
    turn adds to the conversation), begin and end (its span, in characters) and
    rewrites (the template changed earlier output when this turn came).

    All earlier turns are rendered with each turn, as a template may change any
    of them, so a conversation takes time with the square of its turns. Where a
    template rewrites, `formatted` is the whole new rendering and begins at 0.
    Turns go by turn, then role and text; null texts and roles are empty, a
    null turn comes first, and rows without conv_id form one conversation."""
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, old = object(), ""
        turns: list[Message] = []
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text")), strict=True):
                if conv != now:
                    now, old, turns = conv, "", []
                turns.append((role, text))
                new = template(list(turns))
                added = new.removeprefix(old)
                rows.append({"conv_id": conv, "place": len(turns) - 1, "role": role, "formatted": added, "begin": len(new) - len(added), "end": len(new), "rewrites": not new.startswith(old)})
                old = new
            yield pa.RecordBatch.from_pylist(rows, kind)

    kind = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("formatted", pa.string()), ("begin", pa.int64()), ("end", pa.int64()), ("rewrites", pa.bool_())])
    plain = turns.select(F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = plain.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(spans, "conv_id bigint, place bigint, role string, formatted string, begin bigint, end bigint, rewrites boolean")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the output of `format_turns` with `chat_markup` says, per conversation:
    n_turns, turns_sha256 (role, line feed, text, line feed for each turn),
    loss_chars and loss_sha256 (the assistant's texts) and formatted_chars."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: dict | None = None

        def closed(conv: dict) -> dict:
            return conv | {k: conv[k].hexdigest() for k in ("turns_sha256", "loss_sha256")}

        for batch in batches:
            done = []
            for conv_id, place, part in zip(*(batch[name].to_pylist() for name in ("conv_id", "place", "formatted")), strict=True):
                if place == 0:
                    done += [closed(now)] if now else []
                    now = {"conv_id": conv_id, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                for role, text in TURN.findall(part):
                    role, text = unescape_role(role), unescape(text)
                    now["n_turns"] += 1
                    now["turns_sha256"].update(f"{role}\n{text}\n".encode())
                    if role == "assistant":
                        now["loss_chars"] += len(text)
                        now["loss_sha256"].update(text.encode())
                now["formatted_chars"] += len(part)
            yield pa.RecordBatch.from_pylist(done, kind)
        if now:
            yield pa.RecordBatch.from_pylist([closed(now)], kind)

    kind = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.mapInArrow(digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
