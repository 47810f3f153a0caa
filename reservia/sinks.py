"""Table writes.

``write_table`` writes a new Parquet table and refuses a path that already
exists, so it never deletes anything; ``append_rows`` adds rows to a table.
``replace_table`` is for outputs that are rewritten by reruns, must never be
seen half-written, or are computed from the table they replace: the new version
is written to a fresh sibling folder first (Spark's committer only publishes it
when every task has finished), and ``publish`` then swaps the folders with
file-system renames, the old version being moved aside rather than deleted.

A stop before the swap leaves the old table untouched. A stop between its two
renames leaves no table at the path; ``restore_table``, which ``publish`` and
``read_current`` call first, moves the old version back, so a rerun starts from
the same input and gives the same result. Old versions stay beside the table as
``<path>.previous-<id>`` until whoever runs the jobs removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new Parquet table at ``path``; fails if ``path`` already exists."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def restore_table(spark: SparkSession, path: str) -> None:
    """If a stopped swap left no table at ``path``, move the version it had set aside back."""
    fs, target, jvm = _fs(spark, path.rstrip("/"))
    if fs.exists(target) or not fs.exists(target.getParent()):
        return
    aside = [
        s for s in fs.listStatus(target.getParent())
        if s.getPath().getName().startswith(f"{target.getName()}.previous-")
    ]
    if aside:
        latest = max(aside, key=lambda s: s.getPath().getName())
        if not fs.rename(latest.getPath(), target):
            raise RuntimeError(f"could not restore {path}")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path``, also after a swap of it was stopped half-way."""
    restore_table(spark, path)
    return spark.read.parquet(path)


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Move the finished table ``staged`` to ``path``, setting an earlier one aside."""
    restore_table(spark, path)
    fs, target, jvm = _fs(spark, path.rstrip("/"))
    if fs.exists(target):
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"  # names sort by age
        previous = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.previous-{version}")
        if not fs.rename(target, previous):
            raise RuntimeError(f"could not move {path} aside")
    fs.mkdirs(target.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), target):
        raise RuntimeError(f"could not publish {staged} as {path}")


def replace_table(df: DataFrame, path: str) -> str:
    """Write ``df`` next to ``path`` and swap it in; returns ``path``."""
    staged = f"{path.rstrip('/')}.staged-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staged)
    publish(df.sparkSession, staged, path)
    return path


def append_rows(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the table at ``path``, which must have the same columns."""
    columns = read_current(df.sparkSession, path).columns
    if sorted(columns) != sorted(df.columns):
        raise ValueError(f"{path} has the columns {columns}, the new rows have {df.columns}")
    df.select(*columns).write.mode("append").parquet(path)
