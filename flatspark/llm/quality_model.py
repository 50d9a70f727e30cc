"""Scores text by a word n-gram model of trusted text and rejects what reads unlike it.

The model is interpolated modified Kneser-Ney over pairs of words: pairs count
as often as they occur, single words by how many different words precede them,
and each count is discounted by one of three amounts. Counts cover all trusted
text and are Spark aggregates.

The log probability of a text is a sum of one weight for each of its words and
word pairs, so documents are scored by joining their n-grams to the model. What
is frequent in the model would make hot keys; a bounded table of it is added up
where the text is read, and only the rest is joined.

Word pairs don't show toxic words in good prose, so these count against a
document too, and so does one word said over and over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatspark.llm.hashing import U64, Spans, signed
from flatspark.llm.toxic_words import toxic_starts, toxicity
from flatspark.sources.storage import freed_shuffles, materialize, stored, stored_in_parts, stored_meanwhile

HELD_OUT = 4  # one in so many trusted documents isn't counted and shows how new text of its language reads
SMALL = 500_000  # rows of a few numbers that may be broadcast; beyond, Spark chooses the join
START, END = 1, 2  # stand before and after the words of a text
LOW = 2**32 - 1
PARTS = 4  # n-grams are joined in so many steps, and the disk holds one step's shuffle at a time
FILTER_BITS = 27

# Bytes by kind: 0 parts words, 1 belongs to words, 2 is punctuation. All digits read as 0.
_KIND = np.full(256, 2, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_BYTE = np.arange(256, dtype=np.uint8)
_BYTE[48:58] = 48


def _sized(table: DataFrame, small: int = SMALL) -> DataFrame:
    """Have a stored table broadcast if it is small, so that the other side of a join isn't shuffled."""
    return F.broadcast(table) if table.count() <= small else table


def tokens(text: str) -> np.ndarray:
    """32-bit hashes of a text's words and runs of punctuation, in lower case, between ``START`` and ``END``."""
    data = _BYTE[np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)]
    kind = np.concatenate(([0], _KIND[data], [0]))
    edges = np.flatnonzero(kind[1:] != kind[:-1])
    starts, ends = edges[:-1], edges[1:]
    there = kind[starts + 1] > 0
    words = Spans(data).of(starts[there], ends[there]) >> U64(32) if there.any() else np.zeros(0, U64)
    return np.concatenate(([U64(START)], np.maximum(words, U64(END + 1)), [U64(END)]))


def pairs(words: np.ndarray) -> np.ndarray:
    """Every word (low half) after the one before it (high half)."""
    return (words[:-1] << U64(32)) | words[1:]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of word pairs, added up over some million words before they are shuffled."""

    def counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
        known, times = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(signed(known)), pa.array(times)], ["gram", "n"])

    waiting, size = [], 0
    for batch in batches:
        for text in batch.column("text"):
            words = tokens(text.as_py())
            if len(words) > 2:
                waiting.append(pairs(words))
                size += len(words)
            if size > 4_000_000:
                yield counted(waiting)
                waiting, size = [], 0
    if waiting:
        yield counted(waiting)


def _discount(level: DataFrame) -> Column:
    """The amount taken from a count of one, two or more, by how many n-grams have small counts."""
    c = level.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first()
    share = c[0] / (c[0] + 2 * c[1]) if c[0] else 0.5
    # Very small texts may lack a count; the discount then stays within what its count allows.
    amount = lambda i: i - (i + 1) * share * c[i] / c[i - 1] if c[i - 1] else i * 0.5
    amounts = F.array(*[F.lit(float(min(max(amount(i), 0.1), i - 0.1))) for i in (1, 2, 3)])
    return amounts[F.least("n", F.lit(3)).cast("int") - 1]


def kneser_ney(texts: DataFrame, small_vocabulary: int = SMALL) -> DataFrame:
    """Model ``gram, n, weight`` of the column ``text``; null texts and those without words are ignored.

    The weights of a text's n-grams add up to its log probability. They are its
    word pairs, its words, ``START`` and ``END`` among them, and the empty
    n-gram (0) once for each word and ``END``. An n-gram that the model lacks
    weighs nothing. In detail: the empty n-gram has the log probability of a
    word never seen; a word adds what its own differs by, and what is left for
    unknown words after it; a known pair replaces both by its own probability.

    The vocabulary is broadcast up to ``small_vocabulary`` words; beyond, Spark
    chooses the joins.
    """
    counted = texts.where("text IS NOT NULL").select("text").mapInArrow(_count_pairs, "gram long, n long")
    with stored_meanwhile(counted.groupBy("gram").agg(F.sum("n").alias("n")), "word-pairs") as counted:
        return _weights(counted, small_vocabulary)


def _weights(counted: DataFrame, small_vocabulary: int) -> DataFrame:
    """The model of counted word pairs ``gram, n``."""
    before, word = F.shiftrightunsigned("gram", 32), F.col("gram").bitwiseAND(F.lit(LOW))
    cut = _discount(counted)
    contexts = counted.groupBy(before.alias("word")).agg(F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("share"))
    words = materialize(counted.groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n")))
    cut_word = _discount(words)
    size, total, left = words.agg(F.count(F.lit(1)), F.sum("n"), F.sum(cut_word)).first()
    unseen = (left / total if size else 1.0) / (size + 1.0)
    words = words.select("word", ((F.col("n") - cut_word) / F.lit(float(total or 1)) + F.lit(unseen)).alias("p"))
    vocabulary = stored(words.join(contexts, "word", "full"), "vocabulary")
    first = _sized(vocabulary.where("total IS NOT NULL").select(F.col("word").alias("before"), "total", "share"), small_vocabulary)
    second = _sized(vocabulary.where("p IS NOT NULL").select("word", "p"), small_vocabulary)
    rest = F.col("share") * F.col("p")
    known = counted.withColumns({"before": before, "word": word})
    known = [known.where(F.pmod("word", F.lit(PARTS)) == i).join(first, "before").join(second, "word") for i in range(PARTS)]
    known = [part.select("gram", "n", F.log(((F.col("n") - cut) / F.col("total") + rest) / rest).cast("float").alias("weight")) for part in known]
    alone = F.coalesce(F.log(F.col("p") / unseen), F.lit(0.0)) + F.coalesce(F.log("share"), F.lit(0.0))
    single = vocabulary.select(F.col("word").alias("gram"), F.coalesce("total", F.lit(1)).alias("n"), alone.cast("float").alias("weight"))
    empty = words.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("gram"), F.lit(2**62).alias("n"), F.lit(float(np.log(unseen))).cast("float").alias("weight")
    )
    return stored_in_parts([*known, single.union(empty)], "language-model")


class Table:
    """Numbers by 64-bit key, in open addressing that numpy searches for many keys at once."""

    EMPTY = U64(2**64 - 1)

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, self.EMPTY), np.zeros(1 << self.bits, np.float32)
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = np.flatnonzero(self.keys[slots[left]] == self.EMPTY)
            _, first = np.unique(slots[left[free]], return_index=True)
            won = left[free[first]]
            self.keys[slots[won]], self.values[slots[won]] = keys[won], values[won]
            left = np.setdiff1d(left, won)
            slots[left] = (slots[left] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * U64(0x9E3779B97F4A7C15)) >> U64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of every key, 0 if unknown, and the places of the unknown ones."""
        slots, places = self._slots(keys), np.arange(len(keys))
        out, unknown = np.zeros(len(keys), np.float64), []
        while len(places):
            there = self.keys[slots]
            hit, empty = there == keys[places], there == self.EMPTY
            out[places[hit]] = self.values[slots[hit]]
            unknown.append(places[empty])
            on = ~(hit | empty)
            places, slots = places[on], (slots[on] + 1) & ((1 << self.bits) - 1)
        return out, np.concatenate(unknown) if unknown else places


def _look_up(frequent: Broadcast, filled: Broadcast) -> Callable:
    """Rows ``key, gram, share, usual``: the n-grams left to be joined, and once for each text what the others add up to."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bits = frequent.value, filled.value
        unseen = table.find(np.zeros(1, U64))[0][0]
        waiting, size = [], 0
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                words = tokens(text.as_py())
                if len(words) == 2:
                    continue
                share = -1 / (len(words) - 1) / np.log(2)
                grams = np.concatenate((pairs(words), words))
                values, left = table.find(grams)
                usual = share * (values.sum() + (len(words) - 1) * unseen)
                grams = grams[left]
                place = ((grams >> U64(32)) ^ ((grams & U64(LOW)) >> U64(32 - FILTER_BITS))) & U64(2**FILTER_BITS - 1)
                grams = signed(grams[(bits[place >> U64(6)] >> (place & U64(63))) & U64(1) == 1])
                # A text with nothing to join sends its key in place of an n-gram, with no weight.
                waiting.append((key, grams, share, usual) if len(grams) else (key, np.array([key]), 0.0, usual))
                size += max(1, len(grams))
                if size > 500_000:
                    yield rows(waiting)
                    waiting, size = [], 0
        if waiting:
            yield rows(waiting)

    def rows(waiting: list[tuple]) -> pa.RecordBatch:
        keys, grams, shares, usual = zip(*waiting)
        sizes = np.array([len(g) for g in grams])
        once = np.full(sizes.sum(), np.nan)
        once[np.cumsum(sizes) - sizes] = usual
        columns = [np.repeat(np.array(keys, np.int64), sizes), np.concatenate(grams), np.repeat(shares, sizes)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(once, from_pandas=True)], ["key", "gram", "share", "usual"])

    return look_up


def surprises(texts: DataFrame, model: DataFrame, frequent: int = 1_000_000) -> DataFrame:
    """``key, surprise`` of every different text with words: its bits per word under the model.

    ``key`` is the hash of the column ``text``. About ``frequent`` of the
    model's most frequent n-grams reach the executors as a table, and a bit
    filter of fixed size tells most of those that the model lacks; neither
    grows with the data or changes a result.
    """
    sc = model.sparkSession.sparkContext
    size = model.count()
    least = model.agg(F.percentile_approx("n", F.lit(1 - frequent / size), F.lit(100_000))).first()[0] if size > frequent else 0
    top = model.where(F.col("n") > least).select("gram", "weight").toArrow()
    table = Table(top["gram"].to_numpy().view(U64), top["weight"].to_numpy())
    rare = model.where(F.col("n") <= least).select("gram", "weight")
    place = F.shiftrightunsigned("gram", 32).bitwiseXOR(F.shiftright(F.col("gram").bitwiseAND(F.lit(LOW)), 32 - FILTER_BITS))
    place = place.bitwiseAND(F.lit(2**FILTER_BITS - 1))
    bit = F.expr("shiftleft(1L, int(place & 63))")
    with freed_shuffles(model.sparkSession):
        filled = rare.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(2**FILTER_BITS // 64, U64)
    bits[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(U64)
    keyed = texts.where("text IS NOT NULL").select(F.xxhash64("text").alias("key"), "text")
    look_up = _look_up(sc.broadcast(table), sc.broadcast(bits))
    # Copies of a text each send their n-grams.
    total = F.coalesce(F.sum(F.col("share") * F.col("weight")), F.lit(0.0)) + F.sum("usual")

    def scored(part: int) -> DataFrame:
        sent = keyed.where(F.pmod("key", F.lit(PARTS)) == part).mapInArrow(look_up, "key long, gram long, share double, usual double")
        # An n-gram is in the model once, so a task's share of it is small and needs no sorting.
        return sent.join(rare.hint("shuffle_hash"), "gram", "left").groupBy("key").agg((total / F.count("usual")).alias("surprise"))

    return stored_in_parts(map(scored, range(PARTS)), "surprises")


def add_surprise(docs: DataFrame, model: DataFrame, frequent: int = 1_000_000) -> DataFrame:
    """Add ``surprise`` of the column ``text`` to every document; null for null texts and those without words."""
    found = _sized(surprises(docs, model, frequent).withColumnRenamed("key", "_key"))
    docs = docs.drop("surprise")
    return docs.withColumn("_text_key", F.xxhash64("text")).join(found, F.col("_text_key") == F.col("_key"), "left").drop("_key", "_text_key")


def repeated(text: str) -> Column:
    """Part of a text's characters that are words which the next one repeats; null for null and empty texts."""
    rest = F.regexp_replace(text, r"(?<!\S)(\S++)(?=\s++\1(?!\S))", "")
    return F.when(F.length(text) > 0, (F.length(text) - F.length(rest)) / F.length(text))


def trusted(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled good and not toxic."""
    return labels.where("quality = 1 AND toxic = 0").select("doc_id").distinct()


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a trusted document is kept out of the count."""
    return F.pmod(F.xxhash64(doc_id), F.lit(HELD_OUT)) == 0


def train(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The model of trusted texts and the beginnings of toxic words.

    ``labels`` has ``doc_id, quality, toxic``; null ids are in neither.
    """
    with freed_shuffles(docs.sparkSession):
        good = docs.join(_sized(materialize(trusted(labels).where(~held_out()))), "doc_id", "left_semi")
        return kneser_ney(good), toxic_starts(docs, labels)


def judge(docs: DataFrame, model: DataFrame, starts: DataFrame) -> DataFrame:
    """Add ``surprise`` in bits per word, ``toxicity`` and the part ``repeated`` to every document."""
    return add_surprise(docs.withColumns({"toxicity": toxicity(starts), "repeated": repeated("text")}), model)


def accepted(
    scored: DataFrame, known_good: DataFrame, keep: float = 0.998, slack: float = 0.5, least_toxicity: float = 5.0, least_repeated: float = 0.2
) -> Column:
    """Condition on ``lang, surprise, toxicity, repeated`` that a document reads like trusted ones of its language.

    A text surprises a model less that was counted on it, so the limit of the
    surprise comes from trusted documents that were held out: the median of the
    language, plus what ``keep`` of all of them exceed their language's median
    by at most, plus ``slack`` bits. So a language with few documents borrows
    the spread of the others. The other limits are the ``keep`` quantiles of a
    language's trusted documents, but ``least_toxicity`` and ``least_repeated``
    at least. A language without such documents, null included, has the limits
    of all of them; without any, the surprise has no limit. Null texts and
    those without words say nothing and are never accepted.
    """
    known = scored.join(known_good, "doc_id", "left_semi").where("surprise IS NOT NULL")
    new = known.where(held_out())
    quantile = lambda c, share: F.percentile_approx(c, F.lit(share), F.lit(100_000))
    measures = [quantile(c, keep).alias(c) for c in ("toxicity", "repeated")]
    highest = new.agg(quantile("surprise", keep)).first()[0]
    surprise = F.lit(float("inf") if highest is None else highest)
    medians = {r[0]: r[1] for r in new.where("lang IS NOT NULL").groupBy("lang").agg(quantile("surprise", 0.5)).collect()}
    if medians:
        median = reduce(lambda rest, m: F.when(F.col("lang") == m[0], m[1]).otherwise(rest), medians.items(), F.lit(None).cast("double"))
        spread = new.select((F.col("surprise") - median).alias("above")).agg(quantile("above", keep)).first()[0]
        surprise = F.coalesce(median + spread, surprise)
    good = F.col("surprise") <= surprise + slack
    overall = known.agg(*measures).first()
    by_lang = known.where("lang IS NOT NULL").groupBy("lang").agg(*measures).collect()
    for c, least in (("toxicity", least_toxicity), ("repeated", least_repeated)):
        limit = F.lit(float("-inf") if overall[c] is None else overall[c])
        for row in by_lang:
            limit = F.when(F.col("lang") == row["lang"], row[c]).otherwise(limit)
        good &= F.col(c) <= F.greatest(limit, F.lit(least))
    return F.coalesce(good, F.lit(False))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality", "toxic")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surprise, toxicity and repetition of each document, and whether it reads like text labelled good and not toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = read_labels(spark, data_dir)
    scored = judge(docs, *train(docs, labels))
    scored = materialize(scored.select("doc_id", "lang", "surprise", "toxicity", "repeated"))
    return scored.withColumn("accepted", accepted(scored, trusted(labels)))
