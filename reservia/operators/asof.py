"""As-of lookups: the latest value known for a key by a given day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest_known(
    rows: DataFrame, known: DataFrame, key: str, day: str, known_day: str, values: Sequence[str]
) -> DataFrame:
    """Add to each row the ``known_day`` and ``values`` of its key's latest entry on or before ``day``.

    ``known`` has one row per key and day. Each pair of key and day that occurs
    in ``rows`` is looked up once, by carrying the last entry forward over the
    sorted days of the key. So a key with a large share of all rows costs no
    more than its number of days. Rows keep their number; without such an
    entry the new columns are NULL.
    """
    entry = F.struct(known_day, *values)
    days = rows.select(F.col(key).alias("_key"), F.col(day).alias("_day"), F.lit(True).alias("_asked")).distinct()
    entries = known.select(F.col(key).alias("_key"), F.col(known_day).alias("_day"), entry.alias("_entry"))
    # At equal days the entry comes first and counts already.
    order = Window.partitionBy("_key").orderBy("_day", F.col("_asked").asc_nulls_first())
    carried = days.unionByName(entries, allowMissingColumns=True).withColumn(
        "_entry", F.last("_entry", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    found = carried.where(F.col("_asked") & F.col("_entry").isNotNull()).select("_key", "_day", "_entry")
    joined = rows.join(found, (rows[key] == F.col("_key")) & (rows[day] == F.col("_day")), "left")
    return joined.select(*[rows[c] for c in rows.columns], *[F.col(f"_entry.{c}").alias(c) for c in (known_day, *values)])
