"""Work on every pair of rows of a large group, spread over many tasks.

A group is dealt into blocks, and each pair of blocks, a block with itself
included, is one unit of work. So no task holds more than two blocks, however
large a group is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, group: str, block: Column, blocks: Column) -> DataFrame:
    """Send every row to the units of its block: columns ``unit`` (low and high block) and ``side`` are added."""
    other = F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))).alias("_other")
    sent = rows.withColumn("_block", block.cast("int")).select("*", other)
    unit = F.struct(F.col(group).alias("group"), F.least("_block", "_other").alias("low"), F.greatest("_block", "_other").alias("high"))
    return sent.withColumns({"unit": unit, "side": F.col("_block") > F.col("_other")}).drop("_block", "_other")


def per_unit(rows: DataFrame, work: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each unit; small units share a task and a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.stack([batch.column("unit").field(i).to_numpy(zero_copy_only=False) for i in range(3)])
            starts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            if held and batch.num_rows and held[-1].column("unit")[-1] != batch.column("unit")[0]:
                starts = np.concatenate(([0], starts))
            at = 0
            for start in [*starts, batch.num_rows]:
                held.append(batch.slice(at, start - at))
                if start < batch.num_rows:
                    yield from done(held)
                    held = []
                at = start
        yield from done(held)

    def done(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in held if b.num_rows]
        out = work(pa.Table.from_batches(held)) if held else None
        if out is not None:
            yield from out.to_batches()

    return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(run, schema)


def joined_labels(rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
    """Smallest place that links reach from each of ``n`` places, by repeated minima over the link lists."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[rows], label[columns])
        new = label.copy()
        np.minimum.at(new, rows, least)
        np.minimum.at(new, columns, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new
