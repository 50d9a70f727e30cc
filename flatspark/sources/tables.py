"""Access to the landing tables stored as Parquet under one folder.

Each table ``name`` lives at ``<root>/<name>.parquet``. Reads are lazy, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Landing:
    """Lazy handles on the intake tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @property
    def layouts(self) -> DataFrame:
        return self.table("layouts")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def fw_lines(self) -> DataFrame:
        return self.table("fw_lines")

    @property
    def person_lines(self) -> DataFrame:
        return self.table("person_lines")

    @property
    def run_requests(self) -> DataFrame:
        return self.table("run_requests")


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out to ``flatspark.scan.partitions`` tasks if the session sets it; else leave them as scanned.

    Worth setting where an input is one Parquet row group, which a single task
    reads and would then parse alone.
    """
    partitions = df.sparkSession.conf.get("flatspark.scan.partitions", None)
    return df.repartition(int(partitions)) if partitions else df
