"""Lookups: fill columns from a key -> value table, resolve foreign keys, find orphans.

Lookup tables are deduplicated by key first (one grouped aggregate), so the
join never multiplies rows. Whether the lookup side is broadcast is left to
Spark's size-checked planning (``spark.sql.autoBroadcastJoinThreshold`` on the
static estimate, then adaptive execution on the measured size), so a lookup
table that grows past the threshold falls back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_lookup(ref: DataFrame, key: str, values: Sequence[str], order: str | None = None) -> DataFrame:
    """One row per non-NULL key; with ``order`` the row with the largest order wins (last duplicate)."""
    ref = ref.where(F.col(key).isNotNull())
    if order is None:
        picked = ref.groupBy(key).agg(F.max(F.struct(*values)).alias("_v"))
    else:
        picked = ref.groupBy(key).agg(F.max_by(F.struct(*values), F.col(order)).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{v}").alias(v) for v in values])


def lookup_fill_many(
    df: DataFrame,
    ref: DataFrame,
    key: str,
    targets: dict[str, str],
    where: Column | None = None,
    order: str | None = None,
    ref_key: str | None = None,
) -> DataFrame:
    """Overwrite each ``target`` column of ``df`` with ``ref``'s ``value`` for the row's key.

    ``targets`` maps target column -> value column of ``ref``. Rows matching
    ``where`` (all rows if None) take the looked-up value, NULL when the key is
    not found; other rows keep their values. All columns come from one join.
    """
    ref_key = ref_key or key
    values = list(dict.fromkeys(targets.values()))
    table = dedup_lookup(ref, ref_key, values, order).select(
        F.col(ref_key).alias("_lk"), *[F.col(v).alias(f"_lv_{v}") for v in values]
    )
    joined = df.join(table, df[key] == table["_lk"], "left")
    cond = where if where is not None else F.lit(True)
    out = joined.withColumns(
        {t: F.when(cond, F.col(f"_lv_{v}")).otherwise(F.col(t)) for t, v in targets.items()}
    )
    return out.drop("_lk", *[f"_lv_{v}" for v in values])


def lookup_fill(
    df: DataFrame,
    ref: DataFrame,
    key: str,
    value: str,
    target: str,
    where: Column | None = None,
    order: str | None = None,
) -> DataFrame:
    """Single-column form of :func:`lookup_fill_many`."""
    return lookup_fill_many(df, ref, key, {target: value}, where, order)


def resolve_fk(
    df: DataFrame,
    dim: DataFrame,
    natural_keys: Sequence[str],
    surrogate: str,
    out: str | None = None,
) -> DataFrame:
    """Add the dimension's surrogate key for each row's natural key (NULL when missing)."""
    out = out or surrogate
    d = dim.select(*[F.col(k).alias(f"_nk_{k}") for k in natural_keys], F.col(surrogate).alias("_sk"))
    cond = [df[k] == d[f"_nk_{k}"] for k in natural_keys]
    joined = df.join(d, cond, "left")
    return joined.drop(*[f"_nk_{k}" for k in natural_keys]).withColumnRenamed("_sk", out)


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``fk`` is absent from ``parent[pk]``."""
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_pk"), "left_anti")
