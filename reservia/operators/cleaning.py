"""Cleaning operators for the raw booking feed.

All of them are ``DataFrame -> DataFrame`` and take column names as arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservia.functions.dates import strict_date
from reservia.functions.money import MONEY


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows: rows equal in every column (NULLs equal) appear once."""
    return df.dropDuplicates()


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """Per ``key``, the row with the largest ``version`` value.

    Done as one grouped aggregate (``max_by`` over the whole row), which Spark
    computes partially before the shuffle, so each key crosses the network once
    per map task at most. Rows equal in key and version must be equal in all
    columns for the result to be unique.
    """
    cols = df.columns
    others = [c for c in cols if c != key]
    picked = df.groupBy(key).agg(
        F.max_by(F.struct(*others), F.col(version)).alias("_row")
    )
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*cols)


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each text column with the strict ``yyyy-MM-dd`` date it names, else NULL."""
    return df.withColumns({c: strict_date(c) for c in columns})


def single_value(values: Column, what: str) -> Column:
    """Aggregate: the only distinct non-NULL value; raises at run time if there are several."""
    return F.when(
        F.count_distinct(values) > 1,
        F.raise_error(F.lit(f"{what} holds more than one distinct value")),
    ).otherwise(F.max(values))


def constant_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: for each column, its single distinct valid date (NULL if none).

    The columns hold date text; invalid text is ignored. A column with two or
    more distinct valid dates makes the job fail.
    """
    return df.agg(*[single_value(strict_date(c), c).alias(c) for c in columns])


def fill_from_constants(df: DataFrame, constants: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill NULLs of ``columns`` from the one-row table ``constants``.

    ``constants`` is read as one scalar subquery (a struct of all columns), so
    it is computed once and inlined as a value, without a join.
    """
    row = constants.select(F.struct(*columns).alias("_c")).scalar()
    return df.withColumns({c: F.coalesce(F.col(c), row.getField(c)) for c in columns})


def impute_group_mean(
    df: DataFrame,
    value: str,
    group: Sequence[str],
    digits: int = 2,
    require_non_null: Sequence[str] = (),
    flag: str | None = None,
) -> DataFrame:
    """Fill NULL ``value`` with the mean of the non-NULL values of its group.

    The mean is exact (decimal) and rounded to ``digits``, halves away from
    zero. Rows whose ``require_non_null`` columns are NULL are not filled.
    ``value`` becomes decimal(16,4); existing values never change. ``flag``, if
    given, names a boolean column that is true exactly where a value was filled.

    The group mean is a grouped aggregate, so a hot group is combined partially
    on the map side, and only the rows to fill are joined with it.
    """
    key_cols = list(group)
    means = df.groupBy(*key_cols).agg(
        F.round(F.avg(F.col(value).cast(MONEY)), digits).alias("_group_mean")
    )
    missing = F.col(value).isNull()
    for c in require_non_null:
        missing = missing & F.col(c).isNotNull()
    lacking = df.where(missing)
    joined = lacking.join(means, [lacking[c].eqNullSafe(means[c]) for c in key_cols], "left")
    joined = joined.select(lacking["*"], means["_group_mean"]).unionByName(
        df.where(~missing).withColumn("_group_mean", F.lit(None).cast(means.schema["_group_mean"].dataType))
    )
    fill = F.col("_group_mean")
    out = joined.withColumn(
        "_filled", F.col(value).isNull() & fill.isNotNull()
    ).withColumn(value, F.coalesce(F.col(value).cast("decimal(16,4)"), fill.cast("decimal(16,4)")))
    if flag:
        out = out.withColumnRenamed("_filled", flag)
    else:
        out = out.drop("_filled")
    return out.drop("_group_mean")


def mode_rows(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per ``group``: the most frequent ``value`` (ties to the smaller), its count and the group size."""
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(group).agg(
        F.max(F.struct(F.col("_n"), (-F.col(value)).alias("_neg"))).alias("_best"),
        F.sum("_n").alias("total"),
    )
    return best.select(
        group,
        (-F.col("_best._neg")).alias(value),
        F.col("_best._n").alias("n"),
        "total",
    )
