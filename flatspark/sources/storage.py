"""The shared work folder.

Job outputs, quarantines and checkpoints go under the folder that the cluster
names in ``spark.checkpoint.dir``; it must be visible to every executor (HDFS,
S3, a shared mount). Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The configured folder itself: Spark's own checkpoints get a new subfolder for each
    application, but outputs and the state of streams must be found again by the next one."""
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not named and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="flatspark-"))
    return named.rstrip("/") if named else sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """Stable output folder of a job for one input folder; reruns replace what the job owns there."""
    base = f"{work_root(spark)}/flatspark/{job}"
    return base if data_dir is None else f"{base}/{source_tag(data_dir)}"


def source_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so stateful jobs keep separate state per input."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{work_root(spark)}/flatspark/{job}/run-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def materialize(df):
    """Checkpoint ``df`` into the shared work folder and return the checkpointed frame.

    Used where one result feeds several outputs (files, a quarantine and the
    returned rows): it is computed once, and a lost executor re-reads the
    checkpoint instead of recomputing the whole lineage.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, job: str):
    """Write ``df`` as Parquet into the shared work folder and return the table.

    Unlike a checkpoint it is compressed, has a known size and carries no
    constraints of the plan that made it, which pile up over many rounds.
    """
    folder = run_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action when it ends.

    Otherwise they stay until the driver happens to collect its garbage, and
    those of several large steps are on disk together.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def stored_in_parts(parts: Iterable[DataFrame], job: str) -> DataFrame:
    """Like :func:`stored` for the union of ``parts``, written one after another.

    Only one part's shuffle files are on disk at a time.
    """
    folder = None
    for part in parts:
        folder = folder or run_dir(part.sparkSession, job)
        with freed_shuffles(part.sparkSession):
            part.write.mode("append").parquet(folder)
    return part.sparkSession.read.schema(part.schema).parquet(folder)


@contextmanager
def stored_meanwhile(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, but the table is deleted at the end of the block."""
    folder = run_dir(df.sparkSession, job)
    try:
        with freed_shuffles(df.sparkSession):
            df.write.parquet(folder)
        yield df.sparkSession.read.schema(df.schema).parquet(folder)
    finally:
        remove_own(df.sparkSession, folder)


def can_concat(spark: SparkSession, path: str) -> bool:
    """Whether the file system of ``path`` can join files without copying them."""
    p, fs = _fs_path(spark, path)
    return bool(fs.hasPathCapability(p, "fs.capability.paths.concat"))


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as programs on every machine open it, if it lies on a mounted disk; None for any other store."""
    p, fs = _fs_path(spark, path)
    return fs.makeQualified(p).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def concat(spark: SparkSession, target: str, parts: list[str]) -> None:
    """Append the files ``parts`` to the existing file ``target``; they cease to exist."""
    p, fs = _fs_path(spark, target)
    gateway = spark.sparkContext._gateway
    others = gateway.new_array(gateway.jvm.org.apache.hadoop.fs.Path, len(parts))
    for i, part in enumerate(parts):
        others[i] = _fs_path(spark, part)[0]
    fs.concat(p, others)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target`` in one step; an earlier file there is replaced."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    old, new = _fs_path(spark, source)[0], _fs_path(spark, target)
    new[1].mkdirs(new[0].getParent())
    option = jvm.org.apache.hadoop.fs.Options.Rename
    how = gateway.new_array(option, 1)
    how[0] = option.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(new[1].getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new[0], how)


def remove_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller itself made in this run."""
    p, fs = _fs_path(spark, folder)
    fs.delete(p, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within its file system; fails when that isn't possible."""
    p, fs = _fs_path(spark, source)
    if not fs.rename(p, _fs_path(spark, target)[0]):
        raise OSError(f"cannot rename {source} to {target}")


class FolderMover:
    """Makes and moves very many folders within the file system of ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.fs = _fs_path(spark, root)[1]
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def make(self, folder: str) -> None:
        self.fs.mkdirs(self.path(folder))

    def move(self, source: str, target: str) -> None:
        """Move a complete folder to ``target``; one that is already there stays as it is."""
        to = self.path(target)
        if not self.fs.exists(to) and not self.fs.rename(self.path(source), to):
            raise OSError(f"cannot move {source} to {target}")
