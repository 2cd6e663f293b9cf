"""Chat conversations as training windows of bounded length, with a mask of what to learn.

Turns are added to a window while the running sum of their tokens stays within the budget, so a
window always ends between turns. Each further window starts with the system turn and a few
turns of history; the loss mask leaves out whatever an earlier window has already taught.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"
WINDOW_SCHEMA = "conv_id long, window long, text string, loss array<struct<start:bigint,end:bigint>>, repeated long, tokens long"

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_TOKEN = re.compile(r"\w+|[^\w\s]")


def escape(text: str) -> str:
    """Break up control strings: a backslash goes between ``<`` and ``|``, one more where there are some."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line: ``escape``, with line feeds and backslashes written out."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    """Undo ``escape_role``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def count_tokens(text: str) -> int:
    """Words and punctuation marks, a stand-in for a tokenizer's count."""
    return sum(1 for _ in _TOKEN.finditer(text))


def windows(turns: Iterator[tuple[str, str]], budget: int, history: int) -> Iterator[dict]:
    """Split one conversation's (role, text) turns into windows; only one window is held at a time.

    The system turn is repeated in every window. History is repeated as far as it fits into half of
    the budget with the system turn, and into the whole budget with the next turn. Only a turn that
    does not fit beside the system turn makes a window longer than the budget.
    """
    system, held, total, repeated = None, [], 0, 0

    def emit():
        text, loss, at = [], [], 0
        for k, (role, body, _) in enumerate(held):
            head, body = f"{START}{escape_role(role)}\n", escape(body)
            if role == "assistant" and k >= repeated:
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            text.append(f"{head}{body}{END}\n")
            at += len(text[-1])
        return {"text": "".join(text), "loss": loss, "repeated": repeated, "tokens": total}

    for role, body in turns:
        turn = (role, body, count_tokens(body))
        if len(held) > repeated and total + turn[2] > budget:
            yield emit()
            kept = [system] if system else []
            room, recent = min(budget // 2, budget - turn[2]) - sum(t[2] for t in kept), []
            for old in reversed(held[-history:] if history else []):
                if old is system or old[2] > room:
                    break
                recent.insert(0, old)
                room -= old[2]
            held = kept + recent
            repeated, total = len(held), sum(t[2] for t in held)
        if role == "system" and system is None:
            system = turn
        held.append(turn)
        total += turn[2]
    if len(held) > repeated:
        yield emit()


def _rows(batches) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from batch.slice(at, 1000).to_pylist()


def _in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_chats(conversations: DataFrame, budget: int = 1024, history: int = 2) -> DataFrame:
    """Training windows of all conversations: conv_id, window, text, loss, repeated, tokens.

    ``conversations`` holds conv_id, turn, role and text. Rows go by turn, those without one
    last; ties go by role and text, and repeated rows are repeated turns. Null roles and texts
    count as empty, and rows without a conv_id form one conversation. ``loss`` lists the spans of
    ``text`` to learn, ``repeated`` counts the leading turns known from earlier windows.
    """
    ship_package(conversations.sparkSession)
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                        ("loss", pa.list_(kind)), ("repeated", pa.int64()), ("tokens", pa.int64())])

    def run(batches):
        def made():
            for conv, turns in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                pairs = ((r["role"] or "", r["text"] or "") for r in turns)
                for number, window in enumerate(windows(pairs, budget, history)):
                    yield {"conv_id": conv, "window": number, **window}
        yield from _in_batches(made(), schema)

    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
            .mapInArrow(run, WINDOW_SCHEMA))


def read_chats(formatted: DataFrame) -> DataFrame:
    """What formatted windows hold, one row per conversation, read from their texts and masks alone.

    Rows: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn in order),
    loss_chars and loss_sha256 (all text under the mask), formatted_chars. Digests are updated
    window by window, so a conversation of any length takes little memory.
    """
    ship_package(formatted.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches):
        def made():
            for conv, parts in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                turns, learned = hashlib.sha256(), hashlib.sha256()
                count = loss_chars = chars = 0
                for part in parts:
                    chars += len(part["text"])
                    for role, text in _TURN.findall(part["text"])[part["repeated"]:]:
                        count += 1
                        turns.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode("utf-8", "surrogatepass"))
                    for span in part["loss"]:
                        text = unescape(part["text"][span["start"]:span["end"]])
                        loss_chars += len(text)
                        learned.update(text.encode("utf-8", "surrogatepass"))
                yield {"conv_id": conv, "n_turns": count, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                       "loss_sha256": learned.hexdigest(), "formatted_chars": chars}
        yield from _in_batches(made(), schema)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                             "formatted_chars long"))
