"""Finds benchmark items in documents, small edits included.

An item that may differ in ``k`` characters is cut into ``k + 1`` pieces: at
least one piece stands unchanged in any match. One automaton finds the pieces
of all items in a text, and a bit-parallel edit distance verifies the
surroundings of each hit. Short items must also begin and end where words do.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type


# Characters of scripts that put no spaces between words; each counts as a word.
_SINGLE = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_LETTER = re.compile(rf"[^\W{_SINGLE}]")
_WORD = re.compile(rf"[{_SINGLE}]|[^\W{_SINGLE}]+")


def normalised(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def distances(pattern: str, text: str, from_start: bool = False) -> Iterator[int]:
    """Smallest edit distance between ``pattern`` and a part of ``text``, for each character that the part may end with.

    With ``from_start``, the part is all of the text up to there. Bit ``i`` of the vectors says whether the distance rises or falls from row
    ``i`` to ``i + 1`` of the current column (Myers' algorithm).
    """
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        where[c] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rises, falls, score = full, 0, len(pattern)
    for c in text:
        same = where.get(c, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        up = falls | (full & ~(level | rises))
        down = rises & level
        score += bool(up & last) - bool(down & last)
        yield score
        up, down = (up << 1 | from_start) & full, (down << 1) & full
        rises = down | (full & ~((same | falls) | up))
        falls = up & (same | falls)


def closest(pattern: str, text: str, most: int) -> int | None:
    """Smallest edit distance between ``pattern`` and any part of ``text``, or None above ``most``."""
    best = min(distances(pattern, text), default=len(pattern))
    return best if best <= most else None


def between_words(text: str, at: int) -> bool:
    """Whether no word goes on from the character before ``at`` to the one there."""
    return not (0 < at < len(text) and _LETTER.match(text[at - 1]) and _LETTER.match(text[at]))


def closest_words(pattern: str, text: str, starts: Iterable[int], most: int) -> int | None:
    """As ``closest``, for parts that begin within ``most`` of one of the ``starts`` and cut no word."""
    best = most + 1
    for first in sorted({s + shift for s in starts for shift in range(-most, most + 1)}):
        if best and 0 <= first < len(text) and between_words(text, first):
            part = text[first : first + len(pattern) + most]
            for end, distance in enumerate(distances(pattern, part, from_start=True), first + 1):
                if distance < best and between_words(text, end):
                    best = distance
    return best if best <= most else None


class Items:
    """A block of benchmark items, ready to be found in texts."""

    def __init__(self, items: Iterable[tuple[object, str]], error_rate: float, least_chars: int) -> None:
        self.items = [(key, text, int(len(text) * error_rate)) for key, text in items]
        self.least_chars, self.whole = least_chars, defaultdict(list)
        pieces = defaultdict(list)
        for n, (key, text, most) in enumerate(self.items):
            if len(text) < least_chars and len(_WORD.findall(text)) < 2:
                self.whole[text].append(key)
                continue
            cuts = [len(text) * i // (most + 1) for i in range(most + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        if pieces:
            self.automaton.make_automaton()

    def found(self, text: str) -> list[dict]:
        hits = defaultdict(set)
        if len(self.automaton):
            for end, (length, owners) in self.automaton.iter(text):
                for n, offset in owners:
                    hits[n].add(end + 1 - length - offset)
        out = [{"item_id": key, "distance": 0} for key in self.whole.get(text, ())]
        for n, starts in hits.items():
            key, item, most = self.items[n]
            if len(item) < self.least_chars:
                if (near := closest_words(item, text, starts, most)) is not None:
                    out.append({"item_id": key, "distance": near})
                continue
            best, seen = 0 if item in text else None, None
            for start in sorted(starts) if best is None else ():
                if seen is not None and start - seen <= most:
                    continue  # the window around the last start reaches as far
                seen = start
                near = closest(item, text[max(0, start - most) : start + len(item) + 3 * most], most)
                best = near if best is None else best if near is None else min(best, near)
            if best is not None:
                out.append({"item_id": key, "distance": best})
        return out


def item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[object, str]]]:
    """Items that have text, in lists of about ``block_chars`` characters at most."""
    block, size = [], 0
    for key, text in items.select("item_id", "text").toLocalIterator():
        if text := normalised(text):
            if block and size + len(text) > block_chars:
                yield block
                block, size = [], 0
            block.append((key, text))
            size += len(text)
    if block:
        yield block


def _finder(block: Broadcast, error_rate: float, least_chars: int, kind: pa.DataType) -> Callable:
    def matches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = Items(block.value, error_rate, least_chars)
        for batch in texts:
            yield pa.array([items.found(normalised(t.as_py())) for t in batch], kind)

    return matches


def match_items(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.05, least_chars: int = 40, block_chars: int = 4_000_000
) -> DataFrame:
    """Add ``items``, an array of ``item_id, distance``, to every document (empty when clean).

    Texts are compared in lower case with white space collapsed. An item
    matches within ``error_rate`` edits per character anywhere in the text; one
    shorter than ``least_chars`` only where it cuts no word. A single word says
    too little to be a quotation, so it only matches a document that says
    nothing else. Null and empty items match nothing, null texts hold nothing, repeated
    items are each reported.

    Items reach the executors in blocks of ``block_chars``, so a task's memory
    doesn't grow with the benchmark; each block reads the documents once.
    """
    key = items.schema["item_id"].dataType
    kind = pa.list_(pa.struct([("item_id", to_arrow_type(key)), ("distance", pa.int32())]))
    returned = f"array<struct<item_id:{key.simpleString()},distance:int>>"
    found = [F.array().cast(returned)]
    for block in item_blocks(items, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        found.append(F.arrow_udf(_finder(shared, error_rate, least_chars, kind), returned)("text"))
    return docs.withColumn("items", F.concat(*found))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per benchmark item found in a document: ``doc_id, item_id, distance``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return match_items(docs, items).select("doc_id", F.inline("items"))
