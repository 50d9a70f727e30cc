"""Identifies the language of a text with averaged subword embeddings.

Every run of two to four letters of a word, its edges marked, is hashed to a row of an
embedding table. A text is the mean of its rows, and a linear softmax layer
turns that mean into language scores. Both layers are trained together by
stochastic gradient descent on a sample of labelled documents. A temperature
fitted on documents left out of the training makes the scores probabilities,
and the same documents set the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTHS = (2, 3, 4)
BITS = 16
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def subword_rows(text: str, piece: int = 1 << 20) -> Iterator[np.ndarray]:
    """Table rows of the text's subwords, in arrays for pieces of the text; none without letters."""
    text = text.lower()
    for start in range(0, len(text), piece):
        codes = np.frombuffer(text[start : start + piece].encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        # A non-letter ends a word, so one zero stands between words and at both ends.
        keep = letter | np.concatenate(([False], letter[:-1]))
        codes = np.concatenate((np.zeros(1, np.uint32), np.where(letter, codes, 0)[keep].astype(np.uint32), np.zeros(1, np.uint32)))
        inner = codes != 0
        rows, total = [], codes.copy()
        gap = np.zeros(len(codes), bool)
        for width in range(2, max(WIDTHS) + 1):
            n = len(codes) - width + 1
            if n <= 0:
                break
            total = total[:n] * np.uint32(0x01000193) + codes[width - 1 :] + np.uint32(width)
            gap = gap[:n] | ~inner[width - 2 : width - 2 + n] if width > 2 else gap[:n]
            if width in WIDTHS:
                rows.append((total[~gap] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
        yield np.concatenate(rows)


def subword_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    total = np.zeros(1 << BITS, np.int64)
    for rows in subword_rows(text):
        total += np.bincount(rows, minlength=1 << BITS)
    rows = np.flatnonzero(total)
    return rows, total[rows]


@dataclass
class Model:
    """Language scores of each subword (both layers multiplied out), with temperature and least accepted score."""

    langs: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float

    def logits(self, text: str) -> np.ndarray | None:
        total, n = np.zeros(len(self.langs)), 0
        for rows in subword_rows(text):
            total += [np.take(column, rows).sum(dtype=np.float64) for column in self.scores]
            n += len(rows)
        return total / n + self.bias if n else None

    def predict(self, text: str | None) -> dict:
        logits = self.logits(text or "") if self.langs else None
        if logits is None:
            return {"lang": UNKNOWN, "score": 0.0, "accepted": False}
        chances = _softmax(logits[None] / self.temperature)[0]
        best = int(np.argmax(chances))
        return {"lang": self.langs[best], "score": float(chances[best]), "accepted": bool(chances[best] >= self.least)}


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def train(
    examples: list[tuple[np.ndarray, np.ndarray, str]], width: int = 12, epochs: int = 6, rate: float = 0.5,
    error: float = 0.01, seed: int = 1,
) -> Model:
    """Fit the two layers to ``(rows, counts, language)`` of each text; every fifth text only calibrates."""
    rng = np.random.default_rng(seed)
    langs = sorted({lang for _, _, lang in examples})
    if not langs:
        return Model([], np.zeros((0, 1 << BITS)), np.zeros(0), 1.0, 1.0)
    table = rng.normal(0, 0.1, (1 << BITS, width)).astype(np.float32)
    layer, bias = np.zeros((width, len(langs)), np.float32), np.zeros(len(langs), np.float32)
    data = [(rows, (counts / counts.sum()).astype(np.float32), langs.index(lang)) for rows, counts, lang in examples]
    order = rng.permutation(len(data))
    held, fitted = order[::5] if len(data) >= 20 else order, order if len(data) < 20 else np.setdiff1d(order, order[::5])
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(fitted):
            rows, share, lang = data[i]
            mean = share @ table[rows]
            wrong = _softmax(mean @ layer + bias)
            wrong[lang] -= 1
            back = layer @ wrong
            layer -= step * np.outer(mean, wrong)
            bias -= step * 0.1 * wrong
            # A row's share is small; its own step is scaled up so that rare subwords learn too.
            table[rows] -= step * np.sqrt(share)[:, None] * back
    scores = np.ascontiguousarray((table @ layer).T)
    logits = np.array([scores[:, data[i][0]] @ data[i][1] + bias for i in held]).reshape(len(held), len(langs))
    truth = np.array([data[i][2] for i in held], int)
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean()
    temperature = min(np.geomspace(0.02, 5, 60), key=loss)
    # The least score such that accepted predictions on the calibration texts are wrong at most at the given rate.
    chances = _softmax(logits / temperature)
    by_score = np.argsort(-chances.max(axis=1))
    errors = np.cumsum(chances.argmax(axis=1)[by_score] != truth[by_score])
    good = np.flatnonzero(errors <= error * np.arange(1, len(errors) + 1))
    least = float(chances.max(axis=1)[by_score[good[-1]]]) if len(good) else 1.0
    return Model(langs, scores, bias, float(temperature), least)


def _counts(text: pa.Array) -> pa.Array:
    rows = [dict(zip(("rows", "counts"), subword_counts(t.as_py() or ""))) for t in text]
    return pa.array(rows, pa.struct([("rows", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))


def learn_languages(labelled: DataFrame, docs_per_language: int = 600, seed: int = 1) -> Model:
    """Train on ``text, lang``: about ``docs_per_language`` different texts of every language, chosen by a hash of the text.

    Copies of a text count once. This bounded sample is all that reaches the Spark driver, as subword counts
    of the whole texts. Rows without text, letters or label are left out;
    without any labelled text the model predicts ``und``.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    key = F.xxhash64(F.lit(seed), "text")
    texts = rows.groupBy("lang").agg(F.count_distinct(key).alias("n"))
    share = {r["lang"]: docs_per_language / r["n"] for r in texts.collect()}
    if not share:
        return train([], seed=seed)
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    chance = F.pmod(key, F.lit(1 << 30)) / F.lit(float(1 << 30))
    counts = F.arrow_udf(_counts, "rows array<int>, counts array<int>")("text")
    sample = rows.where(chance < shares[F.col("lang")]).distinct().select("lang", counts.alias("c")).toArrow()
    c = sample["c"].combine_chunks()
    texts = zip(c.field("rows"), c.field("counts"), sample["lang"].to_pylist())
    examples = [(r.values.to_numpy(), n.values.to_numpy(), lang) for r, n, lang in texts if len(r)]
    return train(sorted(examples, key=lambda e: (e[2], len(e[0]), e[1].sum(), e[0].tobytes())), seed=seed)


_PREDICTION = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])


def _predictor(model: Broadcast) -> Callable:
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([model.value.predict(t.as_py()) for t in batch], _PREDICTION)

    return predict


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``language``, a struct of ``lang, score, accepted``, from the whole ``text``.

    Null texts and texts without letters are ``und`` with score 0. An existing
    column of that name is replaced. The model has a fixed size for each
    language (65,536 subwords), so it is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    predict = F.arrow_udf(_predictor(shared), "lang string, score double, accepted boolean")
    return docs.withColumn("language", predict("text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents, by id, is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )
