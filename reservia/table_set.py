"""Several tables that change together.

A table set is a folder with the data of its tables and, under ``_versions``,
one small file for each version of the whole set. That file names the folders
that hold each table. A load writes new folders first, which nobody reads yet,
and then commits the next version: one rename, after which all changed tables
are new. A load that stops at any step leaves the version before as it was.

Two loads can't both commit on top of the same version: the rename fails if the
file is already there, and the later one gets :class:`ConcurrentLoad`. This needs a
file system whose rename is atomic, such as HDFS. A folder without versions is
read as one folder for each table, so a set can start from plain tables.

A table may be kept in buckets: each row lies in the folder that the hash of its
key names. :func:`merge_rows` then rewrites only the buckets of the rows it is
given. Folders of earlier versions stay, so running queries can finish; whoever
runs the loads removes them in time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reservia.session import materialize

_VERSIONS = "_versions"
_BUCKET = "_bucket"


class ConcurrentLoad(RuntimeError):
    """Another load has committed since this one read the tables."""


@dataclass(frozen=True)
class TableSet:
    """One version of the tables under ``root``.

    ``folders`` names the data folders of each table, by bucket where it has
    any; ``buckets`` how many those are. Folders are relative to ``root``.
    """

    spark: SparkSession
    root: str
    version: int = 0
    folders: dict[str, dict[str, str]] = field(default_factory=dict)
    buckets: dict[str, int] = field(default_factory=dict)

    def paths(self, table: str) -> list[str]:
        named = self.folders.get(table, {"": table})
        return [f"{self.root}/{folder}" for folder in named.values()]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(*self.paths(table))


def _file_context(spark: SparkSession, root: str):
    """Hadoop's file context, whose rename never replaces a file, with its Path class."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm.org.apache.hadoop.fs.FileContext.getFileContext(path(root).toUri(), conf), path


def open_tables(spark: SparkSession, root: str) -> TableSet:
    """The current version of the tables under ``root``."""
    root = root.rstrip("/")
    files, path = _file_context(spark, root)
    folder = path(f"{root}/{_VERSIONS}")
    if not files.util().exists(folder):
        return TableSet(spark, root)
    names = [status.getPath().getName() for status in files.util().listStatus(folder)]
    versions = sorted(name for name in names if name.endswith(".json") and not name.startswith("."))
    if not versions:
        return TableSet(spark, root)
    text = spark.read.text(f"{root}/{_VERSIONS}/{versions[-1]}", wholetext=True).first()[0]
    return TableSet(spark, root, int(versions[-1].removesuffix(".json")), **json.loads(text))


def _bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _write_buckets(rows: DataFrame, root: str, folder: str) -> dict[str, str]:
    """Write rows by their ``_bucket``, and one folder without rows that keeps the columns."""
    rows.drop(_BUCKET).limit(0).write.parquet(f"{root}/{folder}/columns")
    rows.write.partitionBy(_BUCKET).parquet(f"{root}/{folder}/rows")
    files, path = _file_context(rows.sparkSession, root)
    names = [status.getPath().getName() for status in files.util().listStatus(path(f"{root}/{folder}/rows"))]
    used = {n.removeprefix(f"{_BUCKET}="): f"{folder}/rows/{n}" for n in names if n.startswith(f"{_BUCKET}=")}
    return used | {"columns": f"{folder}/columns"}


def stage(tables: TableSet, table: str, rows: DataFrame) -> dict[str, str]:
    """Write ``rows`` as a new folder of ``table``, for :func:`commit`; nobody reads it before."""
    folder = f"{table}-{uuid.uuid4().hex}"
    rows.write.parquet(f"{tables.root}/{folder}")
    return {"": folder}


def stage_buckets(tables: TableSet, table: str, rows: DataFrame, key: str, buckets: int) -> dict[str, str]:
    """As :func:`stage`, with one folder for each bucket of ``key``."""
    placed = rows.withColumn(_BUCKET, _bucket_of(key, buckets)).repartition(buckets, _BUCKET)
    return _write_buckets(placed, tables.root, f"{table}-{uuid.uuid4().hex}")


def commit(
    tables: TableSet, changed: Mapping[str, dict[str, str]], buckets: Mapping[str, int] | None = None
) -> TableSet:
    """Make the staged folders of all ``changed`` tables the current ones, at once.

    ``buckets`` gives the number of buckets of tables staged in some. Raises
    :class:`ConcurrentLoad` if ``tables`` is no longer the current version.
    """
    kept = {table: n for table, n in tables.buckets.items() if table not in changed}
    state = {"folders": {**tables.folders, **changed}, "buckets": {**kept, **(buckets or {})}}
    files, path = _file_context(tables.spark, tables.root)
    draft = f"{tables.root}/{_VERSIONS}/.{uuid.uuid4().hex}"
    named = f"{tables.root}/{_VERSIONS}/{tables.version + 1:010d}.json"
    jvm = tables.spark.sparkContext._jvm
    store = path(draft).getFileSystem(tables.spark.sparkContext._jsc.hadoopConfiguration())
    stream = store.create(path(draft), False)
    stream.write(bytearray(json.dumps(state, indent=1).encode()))
    stream.close()
    options = tables.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(path(draft), path(named), options)
    except Exception as error:
        if files.util().exists(path(named)):
            raise ConcurrentLoad(f"version {tables.version + 1} of {tables.root} is from another load") from error
        raise
    return TableSet(tables.spark, tables.root, tables.version + 1, **state)


@dataclass(frozen=True)
class Merge:
    """What a merge would change: the staged folders, and how many keys are new or changed."""

    folders: dict[str, str]
    buckets: int
    added: int
    updated: int


def merge_rows(tables: TableSet, table: str, rows: DataFrame, key: str, buckets: int = 64) -> Merge:
    """Stage ``table`` with ``rows`` in place of those with the same ``key``.

    ``rows`` have one row per key. Only buckets in which something changes are
    written anew; rows equal to the current one change nothing. The current
    rows are read from the buckets concerned and joined with the keys, which
    Spark broadcasts if they are few; then they are not shuffled. A table not
    yet in buckets is first dealt into ``buckets`` of them, without its exact copies.
    """
    n = tables.buckets.get(table)
    if n is None:
        folders = stage_buckets(tables, table, tables.read(table).dropDuplicates(), key, buckets)
        tables = TableSet(
            tables.spark, tables.root, tables.version, {**tables.folders, table: folders}, {**tables.buckets, table: buckets}
        )
        n = buckets
    folders = tables.folders[table]
    columns = tables.read(table).columns
    values = F.struct(*[c for c in columns if c != key])
    new = materialize(rows.select(*columns, _bucket_of(key, n).alias(_BUCKET)), "merge-rows")

    def read(numbers: list[int]) -> DataFrame:
        named = [folders[str(number)] for number in numbers if str(number) in folders]
        return tables.spark.read.parquet(*[f"{tables.root}/{folder}" for folder in [*named, folders["columns"]]])

    concerned = [row[0] for row in new.select(_BUCKET).distinct().collect()]  # as many as buckets, at most
    current = read(concerned).join(new.select(key), key, "left_semi").groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(values).alias("old")
    )
    current = materialize(current, "merge-current")
    same = new.withColumn("new", values).join(current, key).where("n_rows = 1 and old <=> new").select(key)
    changed = materialize(new.join(same, key, "left_anti"), "merge-changed")
    n_changed = changed.count()
    added = changed.join(current, key, "left_anti").count()
    if not n_changed:
        return Merge(folders, n, 0, 0)
    touched = [row[0] for row in changed.select(_BUCKET).distinct().collect()]
    kept = read(touched).join(changed.select(key), key, "left_anti").withColumn(_BUCKET, _bucket_of(key, n))
    placed = changed.repartition(len(touched), _BUCKET).select(*columns, _BUCKET)
    written = _write_buckets(kept.select(*columns, _BUCKET).union(placed), tables.root, f"{table}-{uuid.uuid4().hex}")
    return Merge({**folders, **written}, n, added, n_changed - added)
