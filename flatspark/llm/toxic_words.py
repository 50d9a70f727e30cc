"""Finds toxic text by words that begin as only the words of text labelled toxic do.

Such text may be well written otherwise, so a language model of good text isn't
surprised by it. As in the lower orders of a Kneser-Ney model, a beginning of a
word counts once for every different word before it: what stands in many copies
of one text counts little, what is said everywhere counts much.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatspark.sources.storage import materialize

SHORTEST, LONGEST = 3, 6  # characters of a word's beginning


def toxic_starts(docs: DataFrame, labels: DataFrame, sample: int = 10_000, least_ratio: float = 30.0) -> DataFrame:
    """Beginnings of words that toxic text uses at least ``least_ratio`` times as often: ``start, weight, share``.

    ``labels`` has ``doc_id, toxic`` (1 or 0; others are ignored). It is fitted
    on at most ``sample`` documents of either label, chosen by a hash of their
    id. ``weight`` is the logarithm of the ratio, ``share`` the part of toxic
    text's words that begin so. What only one toxic document says proves
    nothing and is left out. Without toxic or without other labelled text the
    result is empty.
    """
    of = lambda label: labels.where(F.col("toxic") == label).select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    words = docs.select("doc_id", "text").join(F.broadcast(of(1).union(of(0))), "doc_id").select(
        "toxic", F.xxhash64("doc_id").alias("doc"), F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1).alias("words")
    )
    after = F.explode(F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before")))
    pairs = words.select("toxic", "doc", after.alias("pair")).where("pair.word IS NOT NULL")
    pairs = pairs.groupBy("toxic", F.left("pair.word", F.lit(LONGEST)).alias("word"), F.xxhash64("pair.before").alias("before"))
    pairs = pairs.agg(F.min("doc").alias("low"), F.max("doc").alias("high")).withColumns({
        side: F.when(F.col("toxic") == 1, F.col(side)) for side in ("low", "high")
    })
    merged = [F.min("low").alias("low"), F.max("high").alias("high")]
    counted = materialize(pairs.groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other"), *merged
    ))
    total = counted.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).first()
    toxic, other = (float(n or 0) for n in total)
    lengths = F.sequence(F.lit(SHORTEST), F.greatest(F.lit(SHORTEST), F.length("word")))
    starts = counted.select("*", F.explode(lengths).alias("n")).groupBy(F.expr("left(word, n)").alias("start"))
    starts = starts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), *merged).where("low < high")
    share = (F.col("toxic") - 0.75) / max(toxic, 1.0)
    ratio = share / ((F.col("other") + 1) / max(other, 1.0))
    return materialize(starts.where((ratio >= least_ratio) & F.lit(other > 0)).select("start", F.log(ratio).alias("weight"), share.alias("share")))


class Starts:
    """A block of beginnings, ready to be found in texts."""

    def __init__(self, table: pa.Table) -> None:
        known = {row["start"]: row for row in table.to_pylist()}
        # A word counts once, for its shortest known beginning.
        first = {s: r for s, r in known.items() if not any(s[:n] in known for n in range(1, len(s)))}
        self.share = sum(row["share"] for row in first.values())
        self.automaton = ahocorasick.Automaton()
        for start, row in first.items():
            self.automaton.add_word(start, (len(start), row["weight"]))
        if first:
            self.automaton.make_automaton()

    def evidence(self, text: str) -> float:
        """Log ratio of how likely toxic and other text have these words, and no more of them, in a text of its length."""
        text, total = text.lower(), 0.0
        if len(self.automaton):
            for end, (length, weight) in self.automaton.iter(text):
                at = end - length
                if at < 0 or not text[at].isalpha():
                    total += weight
        return total - self.share * (text.count(" ") + 1)


def _finder(starts: Broadcast) -> Callable:
    def evidence(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block = Starts(starts.value)
        for batch in texts:
            yield pa.array(np.array([block.evidence(t.as_py() or "") for t in batch], np.float64))

    return evidence


def toxicity(starts: DataFrame, text: str = "text", block: int = 200_000) -> Column:
    """How much likelier the words of a whole text are in toxic text, as a logarithm; at most 0 for null and empty texts.

    The beginnings reach the executors in blocks of about ``block``, so what a
    task holds doesn't grow with their number.
    """
    blocks = starts.count() // block + 1
    own = F.pmod(F.xxhash64(F.left("start", F.lit(SHORTEST))), F.lit(blocks))
    parts = []
    for i in range(blocks):
        shared = starts.sparkSession.sparkContext.broadcast(starts.where(own == i).toArrow())
        parts.append(F.arrow_udf(_finder(shared), "double")(text))
    return reduce(add, parts)
