"""Formats conversations for training, with attachments and a loss mask.

A turn is written as its role and content between marks. Content is text, or
typed parts: text, images, audio and documents. A part that isn't text becomes
a placeholder; what it refers to, and how many tokens a model will put in the
placeholder's stead, are recorded beside the text.

Marks and other control strings that occur inside a text are escaped with a
backslash after their first character, and one that already has backslashes
there gets one more, so that every text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


@dataclass(frozen=True)
class TokenCosts:
    """Tokens that a model spends on an attachment."""

    image_patch: int = 28
    audio_tokens_per_second: float = 25.0
    document_tokens_per_page: int = 1024


class PartVisitor:
    """Turns the parts of one message into text, noting each attachment."""

    def __init__(self, costs: TokenCosts) -> None:
        self.costs = costs
        self.attachments: list[dict] = []

    def visit(self, part: dict | None, turn: int) -> str:
        part = part or {}
        kind = part.get("type") or "text"
        if kind == "text":
            return escape(part.get("text") or "")
        count: Callable[[dict], int] | None = getattr(self, f"{kind}_tokens", None)
        if count is None:
            raise ValueError(f"unknown part type {kind!r}")
        self.attachments.append({"turn": turn, "type": kind, "uri": part.get("uri"), "tokens": count(part)})
        return f"<|{kind}|>"

    def image_tokens(self, part: dict) -> int:
        patches = lambda side: math.ceil((part.get(side) or 0) / self.costs.image_patch)
        return max(1, patches("width") * patches("height"))

    def audio_tokens(self, part: dict) -> int:
        return max(1, math.ceil((part.get("seconds") or 0) * self.costs.audio_tokens_per_second))

    def document_tokens(self, part: dict) -> int:
        return max(1, (part.get("pages") or 0) * self.costs.document_tokens_per_page)


def joined_texts(parts: list[dict | None]) -> list[dict]:
    """The parts with neighbouring texts made one, so that no control string can hide across their border."""
    out: list[dict] = []
    for part in parts:
        part = part or {}
        if (part.get("type") or "text") != "text":
            out.append(part)
        elif out and out[-1].get("type") == "text":
            out[-1]["text"] += part.get("text") or ""
        else:
            out.append({"type": "text", "text": part.get("text") or ""})
    return out


def format_turns(turns: list[dict], costs: TokenCosts, learned: str) -> dict:
    visitor, out, loss, size = PartVisitor(costs), [], [], 0
    for n, turn in enumerate(turns):
        parts = turn.get("parts") or [{"type": "text", "text": turn["text"]}]
        head = f"{TURN}{escape(turn['role'] or '')}{TEXT}"
        body = "".join(visitor.visit(p, n) for p in joined_texts(parts))
        if turn["role"] == learned:
            loss.append({"start": size + len(head), "end": size + len(head) + len(body)})
        out += [head, body, END]
        size += len(head) + len(body) + len(END)
    return {"formatted": "".join(out), "loss": loss, "attachments": visitor.attachments}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` pairs of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FORMATTED = pa.struct([
    ("formatted", pa.string()),
    ("loss", _SPANS),
    ("attachments", pa.list_(pa.struct([("turn", pa.int32()), ("type", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())]))),
])


def format_conversations(turns: DataFrame, costs: TokenCosts = TokenCosts(), learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss, attachments``.

    ``turns`` has ``conv_id, turn, role, text`` and may have ``parts``, an array
    of ``type, text, uri, width, height, seconds, pages`` that replaces the text
    where it isn't empty; a part of another type than text, image, audio or
    document fails the job. Turns stand in order of ``turn``, null first; equal
    numbers by role and text, and rows that repeat stay. Null roles and texts
    are empty; null ids form one conversation. ``loss`` holds the code point
    spans of the contents of ``learned_role``. Other columns are ignored.
    """
    fields = ["turn", "role", "text", *(["parts"] if "parts" in turns.columns else [])]
    whole = turns.select("conv_id", F.struct(*fields).alias("t")).groupBy("conv_id").agg(F.collect_list("t").alias("t"))

    def formatted(conversations: pa.Array) -> pa.Array:
        def ordered(rows: list[dict]) -> list[dict]:
            key = lambda r: (r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or "")
            return sorted(rows, key=key)

        return pa.array([format_turns(ordered(c), costs, learned_role) for c in conversations.to_pylist()], _FORMATTED)

    out = (
        "formatted string, loss array<struct<start:bigint,end:bigint>>,"
        " attachments array<struct<turn:int,type:string,uri:string,tokens:bigint>>"
    )
    return whole.select("conv_id", F.arrow_udf(formatted, out)("t").alias("c")).select("conv_id", "c.*")


_DIGESTS = pa.struct([
    ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())
])


def _digests(formatted: pa.Array, loss: pa.Array) -> pa.Array:
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    rows = []
    for text, spans in zip(formatted.to_pylist(), loss.to_pylist()):
        turns = read_turns(text)
        learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
        told = sha("".join(f"{role}\n{said}\n" for role, said in turns))
        rows.append({"n_turns": len(turns), "turns_sha256": told, "loss_chars": len(learned), "loss_sha256": sha(learned)})
    return pa.array(rows, _DIGESTS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back and return digests of its turns and of the text under the loss mask."""
    fields = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string"
    read = format_conversations(turns).withColumn("d", F.arrow_udf(_digests, fields)("formatted", "loss"))
    return read.select("conv_id", "d.*", F.length("formatted").cast("long").alias("formatted_chars"))
