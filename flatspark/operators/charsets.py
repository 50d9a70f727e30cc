"""Guesses the charset of files from how often each byte occurs in them.

The characters of readable lines give the frequencies of letters, digits and
signs. Written in a charset, they say how often every byte is to be expected,
after a plain and after a high byte. The charset that makes a file's own
counts likeliest is the guess, so no rule is needed for any single charset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES = ("windows-1252", "utf-8", "cp037")  # of two that fit alike, the first is taken
SYMBOLS = 512  # a byte, and whether a high byte stands before it


def _byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each byte of a file by whether a high byte precedes it in its line, gathered over a batch."""
    for batch in batches:
        lines = batch.column("raw").fill_null(b"")
        offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset : lines.offset + len(lines) + 1]
        if not len(lines) or offsets[0] == offsets[-1]:
            continue
        data = np.frombuffer(lines.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        after_high = np.concatenate(([False], data[:-1] >= 128))
        starts = (offsets[:-1] - offsets[0])[np.diff(offsets) > 0]
        after_high[starts] = False
        files = batch.column("file_id").dictionary_encode()
        file = np.repeat(files.indices.to_numpy().astype(np.int64), np.diff(offsets))
        counts = np.bincount(file * SYMBOLS + data + 256 * after_high, minlength=len(files.dictionary) * SYMBOLS)
        (found,) = np.nonzero(counts)
        columns = [files.dictionary.take(pa.array(found // SYMBOLS)), pa.array((found % SYMBOLS).astype(np.int32)), pa.array(counts[found].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["file_id", "symbol", "n"])


def _character_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each character stands in lines: read as UTF-8 where that works, else in the given charset."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for raw, charset in zip(batch.column("raw").to_pylist(), batch.column("charset").to_pylist()):
            try:
                counts.update((raw or b"").decode())
            except UnicodeDecodeError:
                counts.update(raw.decode(charset, "ignore"))
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["character", "n"])


def expected_bytes(characters: dict[str, int], charset: str, unexpected: float = 1e-5) -> np.ndarray:
    """Log probability of each symbol in text of these characters; ``unexpected`` is shared by all symbols."""
    weights = np.zeros(SYMBOLS)
    written = [(n, c.encode(charset, "ignore")) for c, n in characters.items()]
    total = sum(n for n, b in written if b) or 1
    high = sum(n for n, b in written if b and b[-1] >= 128) / total
    for n, data in written:
        for i, byte in enumerate(data):
            after = high if i == 0 else float(data[i - 1] >= 128)
            weights[byte] += n * (1 - after)
            weights[256 + byte] += n * after
    return np.log((1 - unexpected) * weights / max(weights.sum(), 1) + unexpected / SYMBOLS)


def guess_charsets(lines: DataFrame, readable: DataFrame, candidates: Sequence[str] = CANDIDATES) -> DataFrame:
    """The likeliest charset of each file: ``file_id, guessed, bytes, high_bytes, margin``.

    ``lines`` has ``file_id`` and ``raw``; ``readable`` has ``raw`` and the
    ``charset`` that its lines are said to be in. ``guessed`` is 'ascii' where
    only plain bytes occur and don't look like EBCDIC. ``margin`` is by how many
    bits the second best charset is less likely, for the whole file. Files
    without any byte have no row.
    """
    spark = lines.sparkSession
    known = readable.select("raw", "charset").mapInArrow(_character_counts, "character string, n long")
    # One row per distinct character, so never more than Unicode has.
    characters = dict(map(tuple, known.groupBy("character").agg(F.sum("n")).collect()))
    expected = [(c, place, s, float(p)) for place, c in enumerate(candidates) for s, p in enumerate(expected_bytes(characters, c))]
    expected = spark.createDataFrame(expected, "charset string, place int, symbol int, log_p double")
    id_type = lines.schema["file_id"].dataType.simpleString()
    counts = lines.select("file_id", "raw").mapInArrow(_byte_counts, f"file_id {id_type}, symbol int, n long")
    counts = counts.groupBy("file_id", "symbol").agg(F.sum("n").alias("n"))
    high = F.col("symbol") % 256 >= 128
    fit = counts.join(expected, "symbol").groupBy("file_id", "charset", "place").agg(
        F.sum(F.col("n") * F.col("log_p")).alias("fit"), F.sum("n").alias("bytes"), F.sum(F.when(high, F.col("n")).otherwise(0)).alias("high_bytes")
    )
    best = Window.partitionBy("file_id").orderBy(F.desc(F.round("fit", 3)), "place")
    ranked = fit.withColumns({"rank": F.row_number().over(best), "next": F.lead("fit").over(best)}).where("rank = 1")
    plain = (F.col("high_bytes") == 0) & (F.col("charset") != "cp037")
    return ranked.select(
        "file_id", F.when(plain, F.lit("ascii")).otherwise(F.col("charset")).alias("guessed"), "bytes", "high_bytes",
        ((F.col("fit") - F.col("next")) / float(np.log(2))).alias("margin"),
    )
