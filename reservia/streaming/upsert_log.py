"""Keyed upserts from a stream into a Parquet table, exactly once.

Plain Parquet has no MERGE, so the target is kept as a log of micro-batches:
each batch's new or changed rows are appended to ``<target>/epoch=<batch id>``.
A replayed batch (after a failure between writing and committing the
checkpoint) appends the same rows to its own folder again; readers keep one
row per key, and copies of a row within an epoch are equal, so nothing is lost
or counted twice and nothing is ever deleted. Readers resolve the current row of each key with one
grouped ``max_by`` over the log (:func:`current_rows`); :func:`compact` writes
that resolved view as a plain table when the log has grown long.

Writes are proportional to each batch, not to the table, so the sink keeps up
however large the target grows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reservia.sinks import replace_table

EPOCH = "epoch"


def epoch_writer(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch to the log at ``target``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{target.rstrip('/')}/{EPOCH}={batch_id}")

    return write


def reduce_batch(batch: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """The latest row of each key within one batch (``order`` decides what is latest)."""
    cols = [c for c in batch.columns if c not in key]
    picked = batch.groupBy(*key).agg(F.max_by(F.struct(*cols), order).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def current_rows(
    spark: SparkSession,
    target: str,
    key: Sequence[str],
    order: Callable[[], Column] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The current row of each key in the log: the latest by ``order()``, else by batch."""
    log = spark.read.parquet(target)
    cols = list(columns) if columns else [c for c in log.columns if c != EPOCH]
    values = [c for c in cols if c not in key]
    rank = order() if order is not None else F.col(EPOCH)
    rank = F.struct(rank.alias("_o"), F.col(EPOCH).alias("_e"))
    picked = log.groupBy(*key).agg(F.max_by(F.struct(*values), rank).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*cols)


def compact(resolved: DataFrame, out_path: str) -> None:
    """Write the resolved current rows as a plain table at ``out_path`` (an earlier one is swapped out)."""
    replace_table(resolved, out_path)
