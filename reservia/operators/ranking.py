"""Dense 1-based ordinal over a whole DataFrame without a single-task window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
``global_row_number`` instead range-partitions the rows on the ordering
columns, sorts each partition, numbers rows inside their partition with
``monotonically_increasing_id`` (whose upper bits are the partition index and
lower bits the row index), and adds the row count of all earlier partitions.
The per-partition counts table has one row per partition, so broadcasting it
is bounded by the partition count, not by the data.

The numbered rows are written once, and both the counts and the result read
that copy. Planned twice, the range partitioning could draw other borders each
time, and rows and offsets would no longer fit together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservia.session import materialize

_ROW_BITS = 33


def global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n in ``order_by`` order (ascending unless the columns say otherwise)."""
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if num_partitions is None:
        ranged = df.repartitionByRange(*order)
    else:
        ranged = df.repartitionByRange(num_partitions, *order)
    numbered = ranged.sortWithinPartitions(*order).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    numbered = numbered.withColumn("_part", F.shiftright("_mid", _ROW_BITS)).withColumn(
        "_row", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    numbered = materialize(numbered, "row-numbers")
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: this window is small by construction.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_row") + F.lit(1))
        .drop("_mid", "_part", "_row", "_offset")
    )


def running_total(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str], amount: str, name: str = "upto"
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the group up to and including this one.

    As with :func:`global_row_number`, rows are range-partitioned and summed in
    each partition, and the sums of earlier partitions are added. So no task
    holds a whole group. ``order_by`` must tell the rows of a group apart.
    """
    order = [*group, *order_by]
    placed = materialize(
        df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "running-total"
    )
    sums = placed.groupBy(*group, "_part").agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*group, "_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn(name, F.sum(amount).over(inside)).join(sums, [*group, "_part"])
    return summed.withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before")
