"""Session helpers.

The library never sets cluster sizing itself; it only reads what the session
was configured with. ``scratch_dir`` hands out fresh folders under the shared
checkpoint folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir``, else from the folder set with
    ``SparkContext.setCheckpointDir``. Raises if neither is set: jobs that cut
    lineage or keep streaming state need a folder every executor can reach,
    never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/reservia/{purpose}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and return it read back.

    Used where one intermediate table feeds several branches of a job: the
    branches then scan the written columns (with column pruning) instead of
    each recomputing the shuffles that produced it, and the lineage is cut so
    a lost executor does not replay them.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query built and run inside as soon as it has ended.

    For jobs that run many queries in turn, whose files would otherwise add up
    until Spark happens to collect them. Each query must be run only once.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
