"""Version history: every version of a record with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_versions(rows: DataFrame, key: str, valid_from: str) -> DataFrame:
    """Add ``version``, ``valid_to`` and ``changed`` to each version of each ``key``.

    Rows equal in ``key`` and ``valid_from`` are copies and count once. Versions
    are numbered from 1 in order of ``valid_from``. One is valid until the next
    begins; for the latest ``valid_to`` is NULL. ``changed`` names the columns, in
    ascending order, whose values differ from the version before. NULL equals
    NULL there and nothing else.
    """
    values = sorted(c for c in rows.columns if c not in (key, valid_from))
    order = Window.partitionBy(key).orderBy(valid_from)
    numbered = rows.dropDuplicates([key, valid_from]).select(
        "*",
        F.row_number().over(order).alias("version"),
        F.lead(valid_from).over(order).alias("valid_to"),
        F.lag(F.struct(*values)).over(order).alias("_before"),
    )
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values]
    changed = F.when(F.col("version") > 1, F.array_compact(F.array(*differing)))
    return numbered.withColumn("changed", F.coalesce(changed, F.array().cast("array<string>"))).drop("_before")
